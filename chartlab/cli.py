"""Track ranked charts and model chart position as a function of popularity.

Streaming commands keep running unless --once is given.
"""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chartlab import catalog, schemas
from chartlab.models.lines import MODELS_SCHEMA
from chartlab.plans import loading
from chartlab.plans.application import Application, run_pipeline
from chartlab.plans.producer import POLL_INTERVAL, Producer
from chartlab.plans.pruning import Pruner
from chartlab.plans.repair import repair_messages
from chartlab.plans.training import FitReporter, Trainer, WeeklyIndex
from chartlab.session import job_session, settings
from chartlab.sinks.files import overwrite_chart_csv, overwrite_record_report
from chartlab.sinks.folders import Folder
from chartlab.sinks.tables import list_superseded_parts
from chartlab.sources.csv_files import read_csv_lines
from chartlab.sources.tables import BYTES_PER_BATCH, read_files, stream_files
from chartlab.sources.topics import open_topic
from chartlab.streaming import holders, monitors, scoring, transport
from chartlab.streaming.ingest import Ingest
from chartlab.streaming.videos import LatestVideoStats, ResponseMatcher, TrendingVideos

_TRIGGER_INTERVAL = "10 seconds"
# Single-source streaming jobs and their input file schemas; None means the job reads the topic.
_STREAM_CONSUMERS = {
    "archive": (transport.Archive, None),
    "drop-redeliveries": (transport.RedeliveryFilter, None),
    "frequent-artists": (monitors.FrequentArtists, None),
    "hourly-activity": (monitors.HourlyActivity, None),
    "latest-video-stats": (LatestVideoStats, schemas.VIDEO_RESPONSES),
    "models": (scoring.LiveModels, None),
    "poll-bursts": (monitors.PollBursts, None),
    "slot-holders": (holders.SlotHolders, schemas.CHART_ROWS),
    "trending-videos": (TrendingVideos, schemas.VIDEO_RESPONSES),
}
# Each command parameter becomes a CLI option; these are the argparse settings by parameter name.
_OPTIONS = {
    "batch_size": {"help": "the most bytes of files that one batch takes, such as 50g"},
    "before": {
        "help": "leave out weeks from this Monday on",
        "type": datetime.date.fromisoformat,
    },
    "csv": {"help": "a CSV chart file, a folder of them, or an export"},
    "data": {"help": "the folder that holds the input tables as <table>.parquet"},
    "form": {"help": "the format of the input files", "choices": ["parquet", "json"]},
    "index": {"help": "a folder, or connector:FORMAT:TARGET?option=value"},
    "interval": {"help": "the time between batches (default: %(default)s)"},
    "job": {"help": "what is kept up to date", "choices": list(_STREAM_CONSUMERS)},
    "job_output": {"help": "the output folder of the streaming job"},
    "lines": {"help": "the folder in which files of JSON lines land, under chart_id=N"},
    "models": {"help": "a stored model table"},
    "name": {"help": "the query, as shown by `list`"},
    "once": {"help": "take what is available, then stop", "action": "store_true"},
    "output": {"help": "the folder for the job's tables and checkpoint"},
    "own_clock": {
        "help": "time rows on arrival, not by their message",
        "action": "store_true",
    },
    "playlists": {"help": "saved playlist responses"},
    "posts": {"help": "the folder in which request bodies land"},
    "raw_index": {
        "help": "also index each record as it came: a folder or connector:..."
    },
    "source": {"help": "the topic or folder to follow"},
    "table": {"help": "a stored table"},
    "tenure": {"help": "prune as if after every row", "action": "store_true"},
    "topic": {"help": "a folder, or kafka://host:port/name?option=value"},
    "videos": {"help": "saved video responses"},
}
_COMMANDS: dict[str, Callable[..., None]] = {}


def main(argv: list[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command")
    if name == "list":
        for query_name, function in catalog.queries().items():
            print(f"{query_name}: {inspect.getdoc(function)}")
        return
    if options.pop("once", False):
        options["interval"] = None
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chartlab").setLevel(logging.INFO)
    spark = job_session(name)
    batch_size = options.pop("batch_size", None)
    with settings(spark, {BYTES_PER_BATCH: batch_size} if batch_size else {}):
        _COMMANDS[name](spark, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("chartlab", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        _, *params = inspect.signature(function).parameters.values()
        for param in params:
            kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **kwargs, **_OPTIONS[param.name]
            )
            if param.name == "interval":
                subparser.add_argument("--once", **_OPTIONS["once"])
                subparser.add_argument("--batch-size", **_OPTIONS["batch_size"])
    return parser


def _command(function: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def query(spark, name, data, output=None):
    """Run a named query; show the first rows, or write the full result as Parquet."""
    queries = catalog.queries()
    if name not in queries:
        raise SystemExit(f"there is no query {name}; see `chartlab list`")
    _deliver(queries[name](spark, data), output)


@_command
def publish(spark, playlists, videos, output, topic=None, form="parquet"):
    """Publish one message per entry for saved polls that have not been published yet."""
    Producer(spark, output, topic).publish(
        *_read_responses(spark, playlists, videos, form)
    )


@_command
def publish_on_schedule(
    spark, playlists, videos, output, topic=None, form="parquet", interval=POLL_INTERVAL
):
    """Publish newly saved polls immediately and then at each trigger interval."""
    Producer(spark, output, topic).start(
        stream_files(spark, playlists, schemas.PLAYLIST_RESPONSES, form),
        lambda: read_files(spark, videos, schemas.VIDEO_RESPONSES, form),
        interval,
    ).awaitTermination()


@_command
def collect(
    spark, posts, output, topic=None, form="parquet", interval=_TRIGGER_INTERVAL
):
    """Forward request bodies from the landing directory to the topic."""
    posts_df = stream_files(spark, posts, schemas.POSTS, form)
    transport.Collector(spark, output, topic).start(
        posts_df, interval
    ).awaitTermination()


@_command
def collect_lines(spark, lines, output, topic=None, interval=_TRIGGER_INTERVAL):
    """Forward raw records from JSON Lines files in the landing directory to the topic."""
    lines_df = stream_files(spark, lines, schemas.TEXT_LINES, "text")
    transport.Collector(spark, output, topic).start_on_lines(
        lines_df, interval
    ).awaitTermination()


@_command
def ingest(
    spark, topic, output, raw_index=None, own_clock=False, interval=_TRIGGER_INTERVAL
):
    """Append the topic's records to the chart table and prune it."""
    Ingest(spark, output, raw_index, own_clock).run(
        open_topic(spark, topic).stream(), interval
    )


@_command
def read_ingested(spark, job_output, output=None):
    """Show the table maintained by `ingest`, or export it as a chart table for batch commands."""
    _deliver(Ingest(spark, job_output).table.as_chart_rows(), output)


@_command
def train(spark, csv, output, index=None):
    """Fit a model per title from CSV chart files and index one prediction document for each."""
    Trainer(spark, output, index).train_on_csv(read_csv_lines(spark, csv))


@_command
def train_on_table(spark, table, output, index=None):
    """Fit a model per title from a chart table and index one prediction document for each."""
    chart_df = _read_chart_rows(spark, table)
    Trainer(spark, output, index).train(chart_df, chart_df["row_seq"])


@_command
def report_fit(spark, csv, output):
    """Fit a model per title from CSV chart files, score their rows and report R-squared."""
    FitReporter(spark, output).run(read_csv_lines(spark, csv))


@_command
def start(
    spark,
    topic,
    output,
    table=None,
    csv=None,
    index=None,
    raw_index=None,
    own_clock=False,
    interval=_TRIGGER_INTERVAL,
):
    """Train on the stored table or CSV files, then ingest the topic on top of that initial load."""
    if table and csv:
        raise SystemExit("give either --table or --csv")
    application = Application(spark, output, index, raw_index, own_clock)
    messages_df = open_topic(spark, topic).stream()
    if csv:
        application.run_on_csv(messages_df, csv, interval)
    else:
        existing_df = (
            _read_chart_rows(spark, table)
            if table and Folder(spark, table).exists()
            else None
        )
        application.run(messages_df, existing_df, interval)


@_command
def chain(spark, playlists, videos, output, index=None, form="parquet"):
    """Run the pipeline end to end: publish saved responses, ingest the messages and train."""
    run_pipeline(*_read_responses(spark, playlists, videos, form), output, index)


@_command
def score(spark, topic, models, output, index=None, interval=_TRIGGER_INTERVAL):
    """Predict the position of each incoming record using stored models."""
    job = scoring.MessageScorer(spark, output, index)
    models_df = read_files(spark, models, MODELS_SCHEMA)
    job.start(open_topic(spark, topic).stream(), models_df, interval).awaitTermination()


@_command
def follow(spark, job, source, output, form="parquet", interval=_TRIGGER_INTERVAL):
    """Incrementally update a table from the topic, the video responses or the chart rows."""
    job_class, schema = _STREAM_CONSUMERS[job]
    if schema:
        stream_df = stream_files(spark, source, schema, form)
    else:
        stream_df = open_topic(spark, source).stream()
    job_class(spark, output).start(stream_df, interval).awaitTermination()


@_command
def read_followed(spark, job, job_output, output=None):
    """Show the table maintained by `follow`, or write it as Parquet."""
    job_class, _ = _STREAM_CONSUMERS[job]
    _deliver(job_class(spark, job_output).read(), output)


@_command
def match_responses(
    spark, playlists, videos, output, form="parquet", interval=_TRIGGER_INTERVAL
):
    """Join the stream of playlist entries with the stream of video responses."""
    ResponseMatcher(spark, output).start(
        stream_files(spark, playlists, schemas.PLAYLIST_RESPONSES, form),
        stream_files(spark, videos, schemas.VIDEO_RESPONSES, form),
        interval,
    ).awaitTermination()


@_command
def import_csv(spark, csv, output):
    """Load CSV chart files into a chart table, quarantining malformed lines."""
    loading.import_csv(read_csv_lines(spark, csv), output)


@_command
def export_csv(spark, table, output):
    """Export a chart table as CSV, with separate files for each chart."""
    overwrite_chart_csv(_read_chart_rows(spark, table), output)


@_command
def report_records(spark, table, output):
    """Write a text report with one line per row of a chart table."""
    overwrite_record_report(_read_chart_rows(spark, table), output)


@_command
def prune(spark, table, output, tenure=False):
    """Prune a chart table so that each position holds one title."""
    pruner = Pruner(spark, output)
    (pruner.keep_tenure if tenure else pruner.keep_history)(
        _read_chart_rows(spark, table)
    )


@_command
def retrain_weekly(spark, table, output, before=None):
    """Train on each pending week and upsert its documents by title."""
    WeeklyIndex(spark, output).catch_up(_read_chart_rows(spark, table), before)


@_command
def backfill(spark, topic, output):
    """Backfill a typed table from the topic's retained records, without pruning."""
    loading.backfill(open_topic(spark, topic).read(), output)


@_command
def merge(spark, table, topic, output):
    """Upsert the topic's retained records into a chart table."""
    loading.merge_messages(
        _read_chart_rows(spark, table), open_topic(spark, topic).read(), output
    )


@_command
def quarantine(spark, topic, output):
    """Quarantine invalid messages retained in the topic, with their rejection reasons."""
    loading.quarantine_bad_messages(open_topic(spark, topic).read(), output)


@_command
def repair(spark, topic, output):
    """Repair invalid messages retained in the topic where possible, for `merge` or `backfill`."""
    repair_messages(open_topic(spark, topic).read(), output)


@_command
def index_documents(spark, topic, index):
    """Index the topic's retained records using the sink's eight-field schema."""
    loading.index_documents(open_topic(spark, topic).read(), index)


@_command
def superseded(spark, table):
    """List a table's superseded directories for a retention job to delete."""
    for path in list_superseded_parts(spark, table):
        print(path)


def _deliver(result_df: DataFrame, output: str | None) -> None:
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def _read_chart_rows(spark: SparkSession, table: str) -> DataFrame:
    return read_files(spark, table, schemas.CHART_ROWS)


def _read_responses(
    spark: SparkSession, playlists: str, videos: str, form: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_files(spark, playlists, schemas.PLAYLIST_RESPONSES, form),
        read_files(spark, videos, schemas.VIDEO_RESPONSES, form),
    )
