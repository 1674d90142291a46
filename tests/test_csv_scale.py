"""Test that the application parses its CSV table only once. All input is synthetic."""

from chartlab import schemas
from chartlab.plans.application import Application
from chartlab.sinks.files import overwrite_chart_csv
from chartlab.sources.tables import stream_files
from tests.support import (
    chart_row,
    executed_plans,
    create_df,
    append_parquet,
    message,
    values,
)


def test_csv_is_parsed_once_for_training_and_pruning(spark, tmp_path, output):
    csv_path = str(tmp_path / "csv")
    untrainable_row = chart_row(3, "bare", 0, 2, streams=None)
    rows = [chart_row(1, "old", 0), chart_row(2, "new", 5), untrainable_row]
    overwrite_chart_csv(create_df(spark, rows, schemas.CHART_ROWS), csv_path)
    topic_path = append_parquet(
        tmp_path / "topic", [message(0, 9, position=3)], schemas.MESSAGES
    )
    application = Application(spark, output)
    with executed_plans(spark) as plans:
        application.run_on_csv(
            stream_files(spark, topic_path, schemas.MESSAGES), csv_path
        )
    assert sum("from_csv" in plan for plan in plans) == 1
    assert values(application.trainer.models.read(), "title") == ["new", "old"]
    assert values(application.ingest.table.read(), "title") == [
        "Ann - Song",
        "bare",
        "new",
    ]
    (rejected_line,) = values(application.trainer.quarantine.read(), "line")
    assert ",bare," in rejected_line
