"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the file or directory `<table>.parquet` in `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `doc_id` of each document labelled as good quality."""
    return load(spark, data_dir, "labels").where("quality = 1").select("doc_id")
