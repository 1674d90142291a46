"""SparkSession setup for command-line jobs and local mode.

Job results do not depend on these settings, including the time zone and ANSI mode.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Without the native Hadoop library, the defaults spawn several processes per streaming
# checkpoint file on local disk, where Hadoop already maintains its own checksums.
_LOCAL_DISK_CHECKPOINTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": "org.apache.spark.sql.execution.streaming"
    ".checkpointing.FileSystemBasedCheckpointFileManager",
}
_ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming"
    ".state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def job_session(name: str) -> SparkSession:
    """Get or create a job's session, leaving the master and resources to `spark-submit`."""
    spark = (
        SparkSession.builder.appName(f"chartlab {name}")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    configure_state_store(spark)
    return spark


def configure_state_store(spark: SparkSession) -> None:
    """Default to RocksDB so that streaming state, which grows with the data, stays off-heap."""
    for key, value in _ROCKSDB_STATE.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size setting such as 10m or 50GB into bytes."""
    match = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower())
    if not match:
        raise ValueError(f"{key} is not a size")
    return int(match[1]) * 1024 ** " kmgtp".index(match[2] or " ")


def local_session(
    cores: int = 8, memory: str = "8g", extra: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with any `extra` settings."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("chartlab")
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", 1000)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", cores)
        .config(map=_LOCAL_DISK_CHECKPOINTS | (extra or {}))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
