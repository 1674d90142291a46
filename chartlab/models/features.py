"""Title indexing, feature vectors and the train/test split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.operators.ordered import row_index, with_window_columns
from chartlab.operators.skew import lookup_join
from chartlab.records.chart_rows import filter_trainable

FEATURES_EXPR = "array(title_indexed, double(streams)) AS features"


def with_title_index(counts: DataFrame, count_column: str) -> DataFrame:
    """Add a zero-based `title_indexed`, ordered by descending `count_column` and then title.

    `counts` has one row per title. The indices match `StringIndexer`'s, but stay in a table
    because the titles may not fit in one machine's memory.
    """
    indexed = with_window_columns(
        counts, [], [f"-{count_column}", "title"], title_indexed=row_index()
    )
    return indexed.withColumn("title_indexed", F.col("title_indexed").cast("double"))


def index_titles(rows: DataFrame) -> DataFrame:
    """Return each title with its row count and `title_indexed`."""
    counts = (
        rows.where("title IS NOT NULL")
        .groupBy("title")
        .agg(F.count("*").alias("n_rows"))
    )
    return with_title_index(counts, "n_rows")


def assemble_features(rows: DataFrame) -> DataFrame:
    """Return the trainable rows with `title_indexed` and `features` (title index, streams).

    Non-trainable rows still count towards the title frequencies that determine the index.
    """
    indexed = lookup_join(
        filter_trainable(rows), index_titles(rows).drop("n_rows"), ["title"]
    )
    return indexed.selectExpr("*", FEATURES_EXPR)


def split_rows(
    rows: DataFrame, train_weight: float = 0.8, test_weight: float = 0.2, seed: int = 0
) -> DataFrame:
    """Add `side`, assigning rows to 'train' or 'test' in proportion to the weights.

    The split uses a hash of the seed and `row_seq`. Unlike `randomSplit`, it does not change with
    the order or partitioning of the input, or when a task is retried.
    """
    if min(train_weight, test_weight) < 0 or train_weight + test_weight <= 0:
        raise ValueError("weights must not be negative, and one must be positive")
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_seq"), 11) / 2**53
    is_train = uniform_hash < train_weight / (train_weight + test_weight)
    return rows.withColumn("side", F.when(is_train, "train").otherwise("test"))
