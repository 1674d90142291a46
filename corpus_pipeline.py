"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir). All but the last return the retained documents with their
input columns. IDs are expected to be unique and non-null. Rows that share an ID are kept or dropped
together, except that near-deduplication keeps only one of them.

Usage: spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.checkpoints import stored
from chartlab.llm.line_dedup import remove_repeated_lines
from chartlab.llm.near_dedup import group_near_duplicates
from chartlab.llm.packing import assemble_sequences
from chartlab.llm.quality import classify_quality
from chartlab.llm.queries import pack_documents
from chartlab.llm.tables import load, trusted_ids
from chartlab.session import job_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is far above the typical value for their language."""
    classified = classify_quality(docs, trusted_ids(spark, sf_dir))
    rejected = classified.where("NOT kept").select(F.col("doc_id").alias("rejected_id"))
    return docs.join(
        rejected, docs["doc_id"].eqNullSafe(rejected["rejected_id"]), "left_anti"
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans and drop documents left blank as a result.

    `n_chars` is recomputed where the text changes.
    """
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduplicated = remove_repeated_lines(wrapped)
    is_changed = F.size("removed_spans") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return (
        deduplicated.where(~is_changed | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles.

    Rows with a null ID are dropped.
    """
    groups = group_near_duplicates(docs, width=5, percent=80)
    first_ids = groups.where("kept").select(F.col("doc_id").alias("first_id"))
    retained = docs.join(
        first_ids, docs["doc_id"] == first_ids["first_id"], "left_semi"
    )
    return retained.dropDuplicates(["doc_id"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result before the next."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Write the training sequences of a data folder as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(job_session("corpus"), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
