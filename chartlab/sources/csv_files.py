"""Read CSV chart files into a table of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.checkpoints import checkpoint
from chartlab.functions.csv_text import (
    closes_multiline_field,
    has_odd_quotes,
    opens_multiline_field,
)
from chartlab.operators.ordered import next_value, row_index, with_window_columns
from chartlab.operators.skew import lookup_join
from chartlab.sources.tables import current_version_path
from chartlab.sources.text_files import (
    FILE_OPTIONS,
    STRIP_LINE_END_SQL,
    numbered,
    with_file_metadata,
)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all records under `path` in the `chart_csv_lines` schema, with a `chart_id` column.

    Records are read as text so that rejected ones can be quarantined unchanged. Multiline quoted
    fields are supported only if all of them in a file are well-formed, as they are in an export.
    Otherwise each line is one record, so a truncated line is not merged with the following lines.
    """
    text_df = spark.read.options(**FILE_OPTIONS).text(current_version_path(spark, path))
    lines = numbered(with_file_metadata(text_df))
    odd_quote_lines = checkpoint(lines.where(has_odd_quotes(F.col("line"))))
    if not odd_quote_lines.isEmpty():
        lines = _merge_multiline_records(
            lines, _find_multiline_records(odd_quote_lines)
        )
    return lines.withColumn("line", F.expr(STRIP_LINE_END_SQL))


def _find_multiline_records(odd_quote_lines: DataFrame) -> DataFrame:
    """Map each `line_id` in a multiline record to the ID of its first line, as `first`."""
    paired = with_window_columns(
        odd_quote_lines,
        ["file_id"],
        ["line_id"],
        n=row_index(),
        last=next_value("line_id"),
    )
    line = F.col("line")
    is_first = F.col("n") % 2 == 0
    is_valid_start = opens_multiline_field(line) & F.col("last").isNotNull()
    is_well_formed = F.when(is_first, is_valid_start).otherwise(
        closes_multiline_field(line)
    )
    paired = checkpoint(paired.withColumn("fits", is_well_formed).drop("line"))
    malformed_files = paired.where("NOT fits").select("file_id").distinct()
    records = lookup_join(
        paired.where(is_first), malformed_files, ["file_id"], "left_anti"
    )
    return records.selectExpr(
        "line_id AS first", "explode(sequence(line_id, last)) AS line_id"
    )


def _merge_multiline_records(lines: DataFrame, multiline_ids: DataFrame) -> DataFrame:
    joined = lookup_join(lines, multiline_ids, ["line_id"], "left")
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_id", "line")))["line"], "\n"
    )
    grouped = joined.where("first IS NOT NULL").groupBy("first", "file_id", "chart_id")
    multiline_records = grouped.agg(
        F.expr("min(line_no) AS line_no"), text.alias("line")
    )
    single_line_records = joined.where("first IS NULL").select(*lines.columns)
    return single_line_records.unionByName(
        multiline_records.withColumnRenamed("first", "line_id")
    )
