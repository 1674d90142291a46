"""Read input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartlab import schemas
from chartlab.session import get_conf_bytes
from chartlab.sinks.folders import Folder
from chartlab.sources.text_files import FILE_OPTIONS

BYTES_PER_BATCH = "spark.chartlab.maxBytesPerTrigger"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table from the file or folder `<table>.parquet` in `data_dir`."""
    return spark.read.schema(schemas.TABLES[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def load_for_parsing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load JSON or CSV text, repartitioning if needed since parsing costs far more than reading."""
    return spread(load(spark, data_dir, table))


def load_responses(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the saved playlist responses and video responses from `data_dir`."""
    return load(spark, data_dir, "playlist_responses"), load(
        spark, data_dir, "video_responses"
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table directly from `data_dir`, repartitioning it if it has too few splits."""
    batch_df = load(spark, data_dir, table)
    stream_df = stream_files(spark, f"{data_dir}/{table}.parquet", batch_df.schema)
    return (
        stream_df
        if _has_enough_partitions(batch_df)
        else _repartition_across_cores(stream_df)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition `df` by its first column if it has too few partitions to keep all cores busy."""
    return df if _has_enough_partitions(df) else _repartition_across_cores(df)


def read_files(
    spark: SparkSession, path: str, schema: str, fmt: str = "parquet"
) -> DataFrame:
    """Read Parquet or JSON Lines files at `path`, using the latest version if it is versioned."""
    reader = spark.read.format(fmt).schema(schema).option("mode", "FAILFAST")
    return reader.option("recursiveFileLookup", True).load(
        current_version_path(spark, path)
    )


def stream_files(
    spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet"
) -> DataFrame:
    """Stream a single file, or the files that land in a folder.

    Each micro-batch reads all new files, or the oldest up to `spark.chartlab.maxBytesPerTrigger`.
    """
    folder = Folder(spark, path)
    if folder.is_file():
        # The streaming file source only accepts a single file as a glob, so add braces.
        parent, slash, filename = path.rpartition("/")
        path = f"{parent}{slash}{{{filename}}}"
    elif not folder.exists():
        folder.create()
    reader = spark.readStream.format(fmt).schema(schema).option("mode", "FAILFAST")
    if spark.conf.get(BYTES_PER_BATCH, None):
        reader = reader.option(
            "maxBytesPerTrigger", get_conf_bytes(spark, BYTES_PER_BATCH)
        )
    return reader.options(**FILE_OPTIONS).load(path)


def current_version_path(spark: SparkSession, path: str) -> str:
    """Return the latest `version=N` folder under `path`, or `path` itself if there is none."""
    folder = Folder(spark, path)
    versions = folder.numbers("version")
    return folder.part("version", versions[-1]) if versions else path


def _repartition_across_cores(df: DataFrame) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, df[0])


def _has_enough_partitions(df: DataFrame) -> bool:
    return df.rdd.getNumPartitions() > df.sparkSession.sparkContext.defaultParallelism
