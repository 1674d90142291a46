"""Assign line numbers to text files, including large files read in parallel splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import checkpoint
from chartlab.operators.ordered import with_window_columns, sum_before
from chartlab.operators.skew import lookup_join

# Split on line feeds only, so that values can contain carriage returns.
FILE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
STRIP_LINE_END_SQL = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each `line` of a batch or streaming text source with its `file` and `split` offset."""
    metadata_cols = [
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
    ]
    return text_df.selectExpr(*metadata_cols, "value AS line")


def numbered(lines: DataFrame) -> DataFrame:
    """Number the lines and return line_id, file_id, line_no, line and chart_id.

    `lines` must come from `with_file_metadata` and still be in read order. `line_id` is a 0-based
    index across all files, ordered by path. `chart_id` comes from the file's `chart_id=N` partition
    folder and defaults to 0. Only one row per split is sorted to compute the starting offsets.
    """
    lines = checkpoint(lines.withColumn("place", F.monotonically_increasing_id()))
    splits = lines.groupBy("file", "split").agg(
        F.min("place").alias("first_place"), F.count("*").alias("n_lines")
    )
    splits = with_window_columns(
        splits, [], ["file", "split"], before=sum_before("n_lines")
    )
    splits = with_window_columns(
        splits, ["file"], ["split"], before_in_file=sum_before("n_lines")
    )
    chart_id_sql = (
        "coalesce(try_cast(regexp_extract(file, '/chart_id=(-?[0-9]+)/') AS bigint), 0)"
    )
    splits = splits.withColumn("chart_id", F.expr(chart_id_sql))
    return lookup_join(lines, splits, ["file", "split"]).selectExpr(
        "before + place - first_place AS line_id",
        "xxhash64(file) AS file_id",
        "before_in_file + place - first_place + 1 AS line_no",
        "line",
        "chart_id",
    )
