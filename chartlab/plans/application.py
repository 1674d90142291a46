"""Job orchestration: the long-running application and a one-shot, end-to-end pipeline."""

from pyspark.sql import DataFrame, SparkSession

from chartlab import schemas
from chartlab.plans.producer import Producer
from chartlab.plans.pruning import holder_history
from chartlab.plans.training import Trainer
from chartlab.records.chart_rows import get_rows_without_slot
from chartlab.records.csv_lines import chart_rows
from chartlab.sinks.files import overwrite_chart_csv
from chartlab.sinks.folders import Folder
from chartlab.sinks.tables import VersionedTable
from chartlab.sources.csv_files import read_csv_lines
from chartlab.streaming.chart_table import arrival_order
from chartlab.streaming.ingest import Ingest


class Application:
    """Trains on the chart table, then ingests the topic into the same table.

    All state is stored under `home`. On restart, the application retrains on the existing table,
    appends another set of documents and resumes the topic from where it stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        index: str | None = None,
        raw_index: str | None = None,
        own_clock: bool = False,
    ):
        self._home = home
        self.trainer = Trainer(spark, f"{home}/training", index)
        self.ingest = Ingest(spark, f"{home}/ingest", raw_index, own_clock)
        self.unusable_rows = VersionedTable(
            spark, f"{home}/unusable_rows", schemas.REJECTED_ROWS
        )

    def run(
        self,
        topic: DataFrame,
        seed_df: DataFrame | None = None,
        interval: str | None = None,
    ) -> None:
        """Train, then ingest until the stream ends. `seed_df` bootstraps the table if it is new."""
        if seed_df is None or self.ingest.table.exists():
            self._retrain()
        else:
            self.trainer.train(seed_df, seed_df["row_seq"])
            self._adopt(seed_df)
        self.ingest.run(topic, interval)

    def run_on_csv(
        self, topic: DataFrame, csv_path: str, interval: str | None = None
    ) -> None:
        """Like `run`, but bootstrap the table from the CSV files at `csv_path`, if any.

        After each compaction, including the one at the end of a bounded run, the table is exported
        as the next version of that directory, which can bootstrap an application with another
        `home`. If `csv_path` is a single file, the export goes to `home/csv`.
        """
        spark, table, csv_folder = (
            topic.sparkSession,
            self.ingest.table,
            Folder(topic.sparkSession, csv_path),
        )
        if table.exists() or not csv_folder.exists():
            self._retrain()
        else:
            lines = read_csv_lines(spark, csv_path)
            self.trainer.train_on_csv(
                lines, lambda parsed: self._adopt(chart_rows(parsed))
            )
        export_path = f"{self._home}/csv" if csv_folder.is_file() else csv_path
        is_exported = False

        def export_if_compact() -> None:
            nonlocal is_exported
            if is_exported := table.is_compact():
                overwrite_chart_csv(table.as_chart_rows(), export_path)

        self.ingest.start(topic, interval, export_if_compact).awaitTermination()
        if not is_exported:
            table.compact()
            export_if_compact()

    def _retrain(self) -> None:
        self.trainer.train(self.ingest.table.read(), arrival_order())

    def _adopt(self, seed_df: DataFrame) -> None:
        self.unusable_rows.replace(get_rows_without_slot(seed_df))
        self.ingest.table.adopt(holder_history(seed_df))


def run_pipeline(
    playlists: DataFrame, videos: DataFrame, home: str, index: str | None = None
) -> Trainer:
    """Publish saved responses, ingest the resulting messages and train on the pruned table."""
    spark = playlists.sparkSession
    producer = Producer(spark, f"{home}/producer")
    producer.publish(playlists, videos)
    ingest = Ingest(spark, f"{home}/ingest")
    ingest.run(producer.topic.stream())
    trainer = Trainer(spark, f"{home}/training", index)
    trainer.train(ingest.table.read(), arrival_order())
    return trainer
