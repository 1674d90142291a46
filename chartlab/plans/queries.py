"""Batch job entry points that read from a data directory.

Each query runs its job in a new work directory and returns the output written there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.checkpoints import new_work_dir
from chartlab.functions.csv_text import join_fields
from chartlab.models.lines import SUMMARY_COLUMNS
from chartlab.plans import loading
from chartlab.plans.application import Application, run_pipeline
from chartlab.plans.producer import Producer
from chartlab.plans.pruning import Pruner, compute_pruning_losses
from chartlab.plans.repair import repair_messages
from chartlab.plans.training import DOCUMENT_COLUMNS, FitReporter, Trainer, WeeklyIndex
from chartlab.records import messages
from chartlab.records.csv_lines import chart_rows, parse_lines
from chartlab.schemas import RECORD_FIELDS, RECORD_TYPES
from chartlab.sinks.files import overwrite_chart_csv, overwrite_record_report
from chartlab.sources.csv_files import read_csv_lines
from chartlab.sources.replay import replay
from chartlab.sources.tables import load, load_for_parsing, load_responses, stream_table


def publish_chart_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a JSON message per chart entry in the saved responses and return them decoded."""
    producer = Producer(spark, new_work_dir(spark, "producer"))
    producer.publish(*load_responses(spark, data_dir))
    return messages.with_records(
        producer.topic.published(), "source_id AS poll_id", "chart_id"
    )


def publish_on_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming producer and return the published and quarantined counts per poll."""
    producer = Producer(spark, new_work_dir(spark, "producer"))
    playlists, videos = load_responses(spark, data_dir)
    replay(
        lambda polls: producer.start(polls, lambda: videos, interval=None), playlists
    )
    published = producer.topic.published().selectExpr(
        "source_id AS poll_id", "true AS sent"
    )
    counts = (
        published.unionByName(
            producer.quarantine.read().selectExpr("poll_id", "false AS sent")
        )
        .groupBy("poll_id")
        .agg(
            F.expr("count_if(sent) AS n_published"),
            F.expr("count_if(NOT sent) AS n_quarantined"),
        )
    )
    return (
        producer.polls().join(counts, "poll_id", "left").fillna(0, counts.columns[1:])
    )


def train_and_index_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the CSV chart files and return one prediction document per title."""
    trainer = Trainer(spark, new_work_dir(spark, "training"))
    trainer.train_on_csv(load_for_parsing(spark, data_dir, "chart_csv_lines"))
    return trainer.index.read().select("title", *DOCUMENT_COLUMNS)


def train_and_report_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label index, regression line and R-squared per title in the CSV chart files."""
    reporter = FitReporter(spark, new_work_dir(spark, "fit-report"))
    reporter.run(load_for_parsing(spark, data_dir, "chart_csv_lines"))
    return reporter.models.read().select("title", "title_indexed", *SUMMARY_COLUMNS)


def upsert_prediction_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain week by week and return the latest prediction document for each title."""
    index = WeeklyIndex(spark, new_work_dir(spark, "weekly-index"))
    index.catch_up(load(spark, data_dir, "chart_rows"))
    return index.read()


def start_up_train_then_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored rows, ingest the topic and return the updated chart table."""
    table = _run_first_start(
        spark, data_dir, new_work_dir(spark, "application")
    ).ingest.table
    return table.read().select(
        "origin", "seq", "chart_id", "position", "title", "streams"
    )


def restart_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction index after an application restart."""
    app_dir = new_work_dir(spark, "application")
    _run_first_start(spark, data_dir, app_dir)
    restarted = Application(spark, app_dir)
    restarted.run(stream_table(spark, data_dir, "topic_messages"))
    return restarted.trainer.index.read()


def responses_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build prediction documents from the saved responses, via messages and the pruned table."""
    trainer = run_pipeline(
        *load_responses(spark, data_dir), new_work_dir(spark, "chain")
    )
    row_counts = trainer.models.read().select("title", "n_rows")
    return row_counts.join(trainer.index.read().drop("run_no"), "title")


def import_chart_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV chart files and return every data line, with typed fields if accepted."""
    lines = load_for_parsing(spark, data_dir, "chart_csv_lines")
    chart_lines = lines.withColumn("chart_id", F.col("file_id"))
    table, quarantine = loading.import_csv(chart_lines, new_work_dir(spark, "import"))
    accepted = table.selectExpr(
        "row_seq AS line_id", "chart_id AS file_id", "true AS accepted", *RECORD_FIELDS
    )
    rejected = quarantine.selectExpr("line_id", "file_id", "false AS accepted")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def export_chart_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored rows to CSV and return the CSV record for each row."""
    rows = load(spark, data_dir, "chart_rows")
    overwrite_chart_csv(rows, new_work_dir(spark, "export"))
    return rows.select("row_seq", "chart_id", join_fields(RECORD_TYPES).alias("line"))


def reimport_exported_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the stored rows through CSV, parsing them as the training job does."""
    export_dir = new_work_dir(spark, "export")
    overwrite_chart_csv(load(spark, data_dir, "chart_rows"), export_dir)
    return chart_rows(parse_lines(read_csv_lines(spark, export_dir))).drop("row_seq")


def record_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one text report line per stored row."""
    return overwrite_record_report(
        load(spark, data_dir, "chart_rows"), new_work_dir(spark, "report")
    )


def backfill_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill typed chart rows from the retained topic, using the producer's timestamps."""
    topic = load_for_parsing(spark, data_dir, "topic_messages")
    return loading.backfill(topic, new_work_dir(spark, "backfill"))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return each with its rejection reason."""
    topic = load_for_parsing(spark, data_dir, "topic_messages")
    rejected = loading.quarantine_bad_messages(topic, new_work_dir(spark, "quarantine"))
    return rejected.select(
        "msg_offset", "chart_id", "reason", "field_name", messages.n_bytes()
    )


def repair_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid messages' records, forward-filled from the title's last valid message."""
    topic = load_for_parsing(spark, data_dir, "topic_messages")
    repaired = repair_messages(topic, new_work_dir(spark, "repaired"))
    return messages.with_records(repaired, "msg_offset", "chart_id", "donor_offset")


def merge_messages_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the replayed topic into the stored table and return the result."""
    rows = load(spark, data_dir, "chart_rows")
    topic = load_for_parsing(spark, data_dir, "topic_messages")
    merged = loading.merge_messages(rows, topic, new_work_dir(spark, "merged"))
    original_seq = "if(outcome = 'inserted', NULL, row_seq) AS row_seq"
    result = merged.selectExpr(
        original_seq, "msg_offset", "outcome", "chart_id", *RECORD_FIELDS
    )
    return result.drop("date_time")


def typed_sink_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw records to the document sink's schema, flagging values that overflow 32 bits."""
    topic = load_for_parsing(spark, data_dir, "topic_messages")
    return loading.index_documents(topic, new_work_dir(spark, "documents"))


def prune_chart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the table in one pass, keeping the full history of each position's current title."""
    pruner = Pruner(spark, new_work_dir(spark, "pruned"))
    pruner.keep_history(load(spark, data_dir, "chart_rows"))
    return pruner.table.read()


def replay_tenure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that would remain if the table were pruned after every record."""
    pruner = Pruner(spark, new_work_dir(spark, "pruned"))
    pruner.keep_tenure(load(spark, data_dir, "chart_rows"))
    return pruner.table.read()


def pruning_loss_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much training data each title retains after pruning, and which retain none."""
    return compute_pruning_losses(load(spark, data_dir, "chart_rows"))


def _run_first_start(spark: SparkSession, data_dir: str, app_dir: str) -> Application:
    application = Application(spark, app_dir)
    topic = stream_table(spark, data_dir, "topic_messages")
    application.run(topic, load(spark, data_dir, "chart_rows"))
    return application
