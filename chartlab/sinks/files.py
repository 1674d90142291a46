"""Text and CSV sinks for reports and exports. Each rerun writes the next `version=N`."""

from pyspark.sql import DataFrame

from chartlab.functions.csv_text import DIALECT
from chartlab.functions.text import format_report_text
from chartlab.schemas import CSV_HEADER, RECORD_FIELDS
from chartlab.sinks.folders import Folder

_RECORD_REPORT_FORMAT = (
    "%s - Likes: %s - Comments: %s - Number of streams: %s - Position: %s"
)


def overwrite_text(lines: DataFrame, path: str) -> None:
    """Write a single text column as UTF-8 files."""
    Folder(lines.sparkSession, path).add_version(lines.write.text)


def overwrite_record_report(rows: DataFrame, path: str) -> DataFrame:
    """Write one report line per chart row and return the `row_seq` and `line` columns."""
    line = format_report_text(
        _RECORD_REPORT_FORMAT, "title", "likes", "comments", "streams", "position"
    )
    report = rows.select("row_seq", line.alias("line"))
    overwrite_text(report.select("line"), path)
    return report


def overwrite_chart_csv(rows: DataFrame, path: str) -> None:
    """Write chart rows as CSV files with a header, partitioned by `chart_id`.

    Rows are range-partitioned, so a large chart is split into several files whose names sort in
    `row_seq` order.
    """
    sorted_rows = rows.orderBy("chart_id", "row_seq").select("chart_id", *RECORD_FIELDS)
    writer = sorted_rows.toDF("chart_id", *CSV_HEADER).write.partitionBy("chart_id")
    Folder(rows.sparkSession, path).add_version(
        writer.options(**DIALECT, header=True).csv
    )
