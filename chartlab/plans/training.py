"""Training jobs: model tables, prediction documents and fit reports."""

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab import schemas
from chartlab.checkpoints import cached, checkpoint, new_work_dir
from chartlab.functions.times import week_start
from chartlab.models import lines
from chartlab.models.features import FEATURES_EXPR, index_titles
from chartlab.records.chart_rows import (
    IS_TRAINABLE,
    filter_valid_time,
    filter_trainable,
    get_untrainable_rows,
)
from chartlab.records.csv_lines import parse_lines
from chartlab.sinks.documents import open_index
from chartlab.sinks.files import overwrite_text
from chartlab.sinks.folders import Folder
from chartlab.sinks.tables import MergedTable, VersionedTable

DOCUMENT_COLUMNS = ["position", "prediction", "artist", "likes", "streams", "datetime"]
_DOCUMENT_SCHEMA = """
    position int, prediction double, artist string, likes bigint, streams bigint, datetime string
"""
_INDEX_SCHEMA = f"run_no int, title string, {_DOCUMENT_SCHEMA}"
_SCORED_LINES_SCHEMA = """
    line_id bigint, title string, features array<double>, position int, prediction double
"""


class Trainer:
    """Fits a model per title and indexes one prediction document for each.

    Each run overwrites `output/models` and appends its documents, tagged with `run_no`, to the
    index, which defaults to `output/predictions`.
    """

    def __init__(self, spark: SparkSession, output: str, index: str | None = None):
        self.models = VersionedTable(spark, f"{output}/models", lines.MODELS_SCHEMA)
        self.index = open_index(
            spark, index or f"{output}/predictions", _INDEX_SCHEMA, owner=output
        )
        self.quarantine = _open_line_quarantine(spark, output)

    def train(self, rows: DataFrame, arrival_order: Column) -> int:
        """Train on chart rows and return the run number.

        `arrival_order` determines the first row of each title.
        """
        fitted = checkpoint(
            lines.fit_with_documents(filter_trainable(rows), arrival_order)
        )
        run_no = self.models.replace(fitted)
        self.index.append(fitted.withColumn("run_no", F.lit(run_no)), run_no)
        return run_no

    def train_on_csv(
        self,
        csv_lines: DataFrame,
        after_training: Callable[[DataFrame], None] = lambda _: None,
    ) -> int:
        """Train on the lines of CSV chart files and quarantine the untrainable ones.

        The `after_training` callback receives the parsed lines so later steps need not reparse them.
        """
        # Only the quarantine needs the raw text, so null it out for trainable lines.
        rejected_text = F.expr(f"if({IS_TRAINABLE}, NULL, line)")
        rows = checkpoint(parse_lines(csv_lines).withColumn("line", rejected_text))
        self.quarantine.replace(_get_untrainable_lines(rows))
        run_no = self.train(rows, F.col("line_id"))
        after_training(rows)
        return run_no


class FitReporter:
    """Fits a model per title in CSV chart files and reports the fit without indexing documents.

    Each run overwrites `models`, `scored_rows`, `report` and `quarantine` under `output`.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._report = f"{output}/report"
        self.models = VersionedTable(
            spark, f"{output}/models", f"{lines.MODELS_SCHEMA}, title_indexed double"
        )
        self.scored_rows = VersionedTable(
            spark, f"{output}/scored_rows", _SCORED_LINES_SCHEMA
        )
        self.quarantine = _open_line_quarantine(spark, output)

    def run(self, csv_lines: DataFrame) -> None:
        """Label-encode the titles, fit the models, score the rows and report R-squared per title."""
        with cached(parse_lines(csv_lines)) as rows:
            self.quarantine.replace(_get_untrainable_lines(rows))
            training = filter_trainable(rows).select(
                "line_id", "title", "streams", "position"
            )
            title_indices = index_titles(rows).drop("n_rows")
            self.models.replace(lines.fit_lines(training).join(title_indices, "title"))
            scored = lines.score(training, self.models.read(), "title_indexed")
            self.scored_rows.replace(scored.selectExpr("*", FEATURES_EXPR))
        report_line = F.expr(
            "concat(title, ' - R-squared: ', coalesce(string(r2), 'NaN'))"
        )
        overwrite_text(self.models.read().select(report_line), self._report)


class WeeklyIndex:
    """A prediction index with one document per title, from the latest week the title appeared."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"title string, week_start date, n_versions bigint, {_DOCUMENT_SCHEMA}"
        self._table = MergedTable(spark, path, schema, _get_latest_documents)

    def read(self) -> DataFrame:
        """Return the current documents, each with its count of weekly versions."""
        return self._table.read()

    def catch_up(self, rows: DataFrame, cutoff: datetime.date | None = None) -> None:
        """Train separately on each week after the last committed one and upsert its documents.

        A committed week is never reprocessed, so pass the current week's Monday as `cutoff` while
        that week is incomplete. All weeks are fitted in one pass, then committed one at a time.
        """
        pending = filter_valid_time(filter_trainable(rows)).withColumn(
            "week_start", week_start(F.col("seen_at"))
        )
        pending = pending.withColumn("run", F.unix_date("week_start"))
        if (last_committed := self._table.last_batch()) is not None:
            pending = pending.where(F.col("run") > last_committed)
        if cutoff:
            pending = pending.where(F.col("week_start") < cutoff)
        fitted = lines.fit_with_documents(
            pending, F.col("row_seq"), "run", "week_start"
        )
        documents = fitted.selectExpr(
            "run", "title", "week_start", "1L AS n_versions", *DOCUMENT_COLUMNS
        )
        spark = rows.sparkSession
        staging = Folder(spark, new_work_dir(spark, "weeks"))
        documents.write.partitionBy("run").parquet(staging.path)
        reader = spark.read.schema(documents.drop("run").schema)
        for run in staging.numbers("run"):
            self._table.apply(reader.parquet(staging.part("run", run)), run)


def _get_latest_documents(stored: DataFrame) -> DataFrame:
    merged = stored.groupBy("title").agg(
        F.max("week_start").alias("week_start"),
        F.sum("n_versions").alias("n_versions"),
        F.max_by(F.struct(*DOCUMENT_COLUMNS), "week_start").alias("document"),
    )
    return merged.select("title", "week_start", "n_versions", "document.*")


def _open_line_quarantine(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output}/quarantine", f"{schemas.CSV_LINES}, reason string"
    )


def _get_untrainable_lines(rows: DataFrame) -> DataFrame:
    return get_untrainable_rows(rows).withColumn(
        "reason", F.expr("if(accepted, reason, 'wrong_shape')")
    )
