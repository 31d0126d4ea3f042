"""Command-line interface with one subcommand per job. Run ``python -m porchlight --help``."""

import argparse
import importlib
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from porchlight import rules
from porchlight.functions.tokens import TokenCipher
from porchlight.jobs import (
    cells,
    content,
    index,
    logs,
    neighbours,
    nights,
    profiles,
    tuning,
)
from porchlight.jobs.layout import ALL_TABLES
from porchlight.operators.cells import CellName, current
from porchlight.operators.factors import Training
from porchlight.operators.log_files import FILE_NAME_PATTERN
from porchlight.operators.messages import MAX_LINES_PER_MESSAGE
from porchlight.operators.vector_cells import Search
from porchlight.session import start_session
from porchlight.sources.database import ROWS_PER_WRITE, Database
from porchlight.sources.scratch import scratch_scope
from porchlight.sources.store import Store
from porchlight.sources.tables import Tables, load_catalog_tables, load_folder_tables
from porchlight.streaming import logs as log_streams
from porchlight.streaming import sources
from porchlight.streaming.batches import (
    DEFAULT_TRIGGER_INTERVAL,
    AVAILABLE_NOW,
    TriggerInterval,
)
from porchlight.streaming.cooccurrence import start_cooccurrence
from porchlight.streaming.index import start_index_stream
from porchlight.streaming.profiles import start_profile_stream
from porchlight.streaming.service import ProfileService
from porchlight.streaming.topics import (
    LATEST,
    STARTS,
    Feed,
    FolderTopic,
    KafkaTopic,
    KafkaRecordFolder,
    Subscription,
    Topic,
)

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

CIPHER_ENV_VARS = ("PORCHLIGHT_TOKEN_KEY", "PORCHLIGHT_TOKEN_IV")
DB_CREDENTIAL_ENV_VARS = {
    "user": "PORCHLIGHT_DATABASE_USER",
    "password": "PORCHLIGHT_DATABASE_PASSWORD",
}


def _cell_name(text: str) -> CellName:
    family, qualifier = text.split(":", 1)
    return family, qualifier


def _start(text: str) -> str | dict[int, int]:
    return (
        text
        if text in STARTS
        else dict(
            map(int, partition_offset.split(":"))
            for partition_offset in text.split(",")
        )
    )


_OPTIONS = {
    "tables": {
        "required": True,
        "help": "a folder of <name>.parquet tables, or catalog:<database>",
    },
    "history": {"required": True, "help": "history text files: a path or a glob"},
    "logs": {"required": True, "help": "the folder in which finished log files appear"},
    "changes": {
        "required": True,
        "help": "the folder in which Parquet files of listing versions appear",
    },
    "topic": {
        "required": True,
        "help": "a folder, kafka://<servers>/<topic> or, to read from, records:<folder>",
    },
    "files": {
        "required": True,
        "help": "the path of the daily files, such as /logs/access.%%Y%%m%%d.log",
    },
    "store": {
        "required": True,
        "help": "the folder of the store that the job works on",
    },
    "target": {"required": True, "help": "the folder to write to"},
    "checkpoint": {
        "required": True,
        "help": "the folder in which the stream saves its position",
    },
    "night": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the day that has ended, as 2024-03-10",
    },
    "name": {
        "required": True,
        "help": "a function of porchlight.plans, such as history.listing_neighbours",
    },
    "model": {
        "required": True,
        "help": "the folder of the store that keeps the factor model",
    },
    "pairs": {"required": True, "help": "a Parquet table of user_id and item_id"},
    "database": {
        "required": True,
        "help": f"a JDBC URL; the login is read from {', '.join(DB_CREDENTIAL_ENV_VARS.values())}",
    },
    "table": {"required": True, "help": "the database table to write to"},
    "users": {"help": "a Parquet table of user_id; by default all users"},
    "length": {
        "type": int,
        "default": neighbours.SUGGESTED_LISTINGS,
        "help": "suggestions per user",
    },
    "implicit": {
        "action": "store_true",
        "help": "take counts as signs of preference, not as ratings",
    },
    "factors": {
        "type": int,
        "default": Training.factors,
        "help": "the length of a factor vector",
    },
    "iterations": {
        "type": int,
        "default": Training.iterations,
        "help": "passes of alternating least squares",
    },
    "regularisation": {
        "type": float,
        "default": Training.regularisation,
        "help": "how strongly factors shrink",
    },
    "sizes": {
        "type": int,
        "nargs": "+",
        "default": tuning.SIZES,
        "help": "the lengths of factor vectors to try",
    },
    "regularisations": {
        "type": float,
        "nargs": "+",
        "default": tuning.REGULARISATIONS,
        "help": "the ones to try",
    },
    "seed": {
        "type": int,
        "default": Training.seed,
        "help": "the same seed gives the same model",
    },
    "rows-per-write": {
        "type": int,
        "default": ROWS_PER_WRITE,
        "help": "rows sent to the database at once",
    },
    "cell": {
        "type": _cell_name,
        "metavar": "FAMILY:QUALIFIER",
        "help": "another name for the neighbours' cell",
    },
    "suggestions-cell": {
        "type": _cell_name,
        "default": rules.USER_SUGGESTIONS_CELL,
        "metavar": "FAMILY:QUALIFIER",
    },
    "pattern": {
        "default": FILE_NAME_PATTERN,
        "help": "log file names, with groups for the day and the file's number",
    },
    "from-day": {
        "type": date.fromisoformat,
        "help": "pass over the files before this day",
    },
    "from-line": {
        "type": int,
        "default": 1,
        "help": "pass over that day's lines before this one",
    },
    "pause": {
        "type": float,
        "default": log_streams.POLL_INTERVAL_SECONDS,
        "help": "seconds between looks at the files",
    },
    "start": {
        "type": _start,
        "default": LATEST,
        "help": "a first start: earliest, latest or <partition>:<offset>,...",
    },
    "parts": {"type": int, "default": 1, "help": "commit in at least this many parts"},
    "batch-size": {
        "type": int,
        "help": "the most files, or Kafka messages, in one batch",
    },
    "publish-cells": {
        "action": "store_true",
        "help": "keep the store's JSON cells current too",
    },
    "marks": {"help": "the store that keeps the mark; by default the index's own"},
    "output": {
        "help": "a new Parquet folder for the result; by default its first rows are shown"
    },
    "user": {"help": "only this user"},
    "rate": {
        "action": "append",
        "default": [],
        "metavar": "TAG=RATE",
        "help": "another rate for a tag, or for need",
    },
    "feed": {
        "choices": logs.FEEDS,
        "default": "listing",
        "help": "what the history's items are",
    },
    "numeric": {"action": "store_true", "help": "accept only ids that are numbers"},
    "separator": {"default": "\t", "help": "the text between a line's fields"},
    "recall": {
        "type": float,
        "help": "search approximately, finding about this share of the true neighbours",
    },
    "run-length": {
        "type": int,
        "default": MAX_LINES_PER_MESSAGE,
        "help": "the most lines per message",
    },
    "interval": {
        "type": float,
        "default": DEFAULT_TRIGGER_INTERVAL,
        "help": "seconds between batches",
    },
    "once": {"action": "store_true", "help": "take what has arrived, then stop"},
}
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler.__name__.replace("_", "-")] = (handler, options)
        return handler

    return register


def _open_tables(spark: SparkSession, options: Options) -> Tables:
    scheme, _, database = options.tables.partition(":")
    return (
        load_catalog_tables(spark, database)
        if scheme == "catalog"
        else load_folder_tables(spark, options.tables)
    )


def _open_topic(options: Options) -> Topic:
    if options.topic.startswith("kafka://"):
        return KafkaTopic(*options.topic.removeprefix("kafka://").split("/", 1))
    return FolderTopic(options.topic)


def _open_feed(options: Options) -> Feed:
    scheme, _, folder = options.topic.partition(":")
    return KafkaRecordFolder(folder) if scheme == "records" else _open_topic(options)


def _build_subscription(options: Options) -> Subscription:
    return Subscription(options.checkpoint, options.start, options.batch_size)


def _open_log_source(spark: SparkSession, options: Options) -> sources.LogSource:
    return sources.log_files(spark, options.logs, options.batch_size, options.pattern)


def _cipher_from_env() -> TokenCipher:
    if not all(name in os.environ for name in CIPHER_ENV_VARS):
        raise SystemExit(
            f"set {' and '.join(CIPHER_ENV_VARS)} to read the log's tokens"
        )
    return TokenCipher(*(os.fsencode(os.environ[name]) for name in CIPHER_ENV_VARS))


def _parse_rates(options: Options) -> rules.Rates:
    return {
        tag: float(rate)
        for tag, rate in (setting.split("=") for setting in options.rate)
    }


def _get_trigger_interval(options: Options) -> TriggerInterval:
    return AVAILABLE_NOW if options.once else options.interval


@_register_command("history", "store", "feed", "cell", "numeric", "separator")
def item_neighbours(spark: SparkSession, options: Options) -> None:
    """Publish the "also viewed" list of every listing or community."""
    cell = (
        rules.SIMILAR_LISTINGS_CELL
        if options.numeric
        else rules.LISTING_NEIGHBOURS_CELL
    )
    cell = options.cell or (
        rules.COMMUNITY_NEIGHBOURS_CELL if options.feed == "community" else cell
    )
    store = Store(spark, options.store)
    rows_written = neighbours.publish_item_neighbours(
        options.history, store, cell, options.numeric, options.separator
    )
    print(f"{rows_written} rows written")


@_register_command(
    "history", "store", "cell", "suggestions-cell", "numeric", "separator"
)
def user_neighbours(spark: SparkSession, options: Options) -> None:
    """Publish similar users and recommended listings for every user."""
    store = Store(spark, options.store)
    cell_names = (options.cell or rules.USER_NEIGHBOURS_CELL, options.suggestions_cell)
    rows_written = neighbours.publish_user_neighbours(
        options.history, store, *cell_names, options.numeric, options.separator
    )
    print(f"{rows_written} rows written")


@_register_command("history", "store", "cell", "recall")
def similar_listings(spark: SparkSession, options: Options) -> None:
    """Train listing factors and publish the nearest neighbours of every listing."""
    search = Search(options.recall) if options.recall else None
    cell = options.cell or rules.SIMILAR_LISTINGS_CELL
    scored_count = neighbours.publish_similar_listings(
        options.history, Store(spark, options.store), cell, search=search
    )
    print(f"{scored_count} listings scored")


@_register_command(
    "history", "model", "implicit", "factors", "iterations", "regularisation", "seed"
)
def train_model(spark: SparkSession, options: Options) -> None:
    """Train user and listing factors on history files and save the model."""
    params = Training(
        options.factors,
        options.iterations,
        options.regularisation,
        options.implicit,
        seed=options.seed,
    )
    neighbours.train_from_history(options.history, Store(spark, options.model), params)


@_register_command("history", "model", "sizes", "regularisations", "seed")
def tune_model(spark: SparkSession, options: Options) -> None:
    """Tune hyperparameters on held-out ratings, save the best factor model and print each candidate's metrics."""
    param_grid = tuning.candidates(options.sizes, options.regularisations, options.seed)
    report_df = tuning.tune_from_history(
        options.history, Store(spark, options.model), param_grid
    )
    report_df.orderBy("candidate").show(len(param_grid))


@_register_command("model", "pairs", "target")
def predict_ratings(spark: SparkSession, options: Options) -> None:
    """Predict a rating for each user-listing pair using a saved model."""
    model_store = Store(spark, options.model)
    target_store = Store(spark, options.target)
    print(
        f"{neighbours.predict_ratings(model_store, spark.read.parquet(options.pairs), target_store)} rows written"
    )


@_register_command("model", "target", "users", "length")
def suggest_listings(spark: SparkSession, options: Options) -> None:
    """Recommend the listings with the highest predicted ratings using a saved model."""
    users_df = spark.read.parquet(options.users) if options.users else None
    model_store = Store(spark, options.model)
    target_store = Store(spark, options.target)
    print(
        f"{neighbours.suggest_listings(model_store, target_store, options.length, users_df)} rows written"
    )


@_register_command("store", "tables", "target", "length")
def suggest_by_tags(spark: SparkSession, options: Options) -> None:
    """Recommend, per user and city, the on-sale listings that best match the user's tag scores."""
    profile_store = Store(spark, options.store)
    target_store = Store(spark, options.target)
    print(
        f"{content.suggest_by_tags(profile_store, _open_tables(spark, options), target_store, options.length)} rows written"
    )


@_register_command("tables", "target")
def export_history(spark: SparkSession, options: Options) -> None:
    """Write the listing and community history files from the access log."""
    logs.export_history(
        _open_tables(spark, options), _cipher_from_env(), options.target
    )


@_register_command("tables", "store")
def audit_log(spark: SparkSession, options: Options) -> None:
    """Quarantine rejected log lines and print the outcome counts per day."""
    counts_df = logs.audit_log_lines(
        _open_tables(spark, options)["access_log"],
        _cipher_from_env(),
        Store(spark, options.store),
    )
    for row in counts_df.orderBy("log_day", "outcome").toLocalIterator():
        print(*row, sep="\t")


@_register_command("tables", "store", "marks")
def refresh_index(spark: SparkSession, options: Options) -> None:
    """Merge changed listings into the listing index; the first run is a full load."""
    index.refresh(
        _open_tables(spark, options),
        Store(spark, options.store),
        Store(spark, options.marks or options.store),
    )


@_register_command("tables", "database", "table", "store", "rows-per-write")
def publish_index(spark: SparkSession, options: Options) -> None:
    """Upsert changed listings into a serving database; the watermark is saved in the store."""
    credentials = {
        name: os.environ[env_var]
        for name, env_var in DB_CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    database = Database(
        options.database, credentials, rows_per_write=options.rows_per_write
    )
    rows_written = index.publish_changes(
        _open_tables(spark, options),
        database,
        options.table,
        Store(spark, options.store),
    )
    print(f"{rows_written} rows written")


@_register_command("tables", "store")
def import_profiles(spark: SparkSession, options: Options) -> None:
    """Populate a profile store from the table of JSON cells."""
    profiles.import_cells(
        current(_open_tables(spark, options)["profile_cells"]),
        Store(spark, options.store),
    )


@_register_command("store", "target")
def export_profiles(spark: SparkSession, options: Options) -> None:
    """Upsert a profile store into a store of JSON cells."""
    profiles.export_cells(Store(spark, options.store), Store(spark, options.target))


@_register_command("tables", "store")
def backfill_profiles(spark: SparkSession, options: Options) -> None:
    """Rebuild all scores from the full action history."""
    profiles.backfill(
        _open_tables(spark, options), _cipher_from_env(), Store(spark, options.store)
    )


@_register_command("tables", "store", "rate")
def replay_log(spark: SparkSession, options: Options) -> None:
    """Replay unprocessed days of the log into a profile store, applying decay after each day."""
    profiles.replay_log(
        _open_tables(spark, options),
        _cipher_from_env(),
        Store(spark, options.store),
        rates=_parse_rates(options),
    )


@_register_command("store", "night", "rate", "parts")
def decay_profiles(spark: SparkSession, options: Options) -> None:
    """Apply nightly decay to a profile store, catching up on missed nights, or resume an interrupted run."""
    nights_applied = nights.apply_nightly_decay(
        Store(spark, options.store), options.night, _parse_rates(options), options.parts
    )
    print(f"{nights_applied} nights applied")


@_register_command("store", "user", "rate")
def decay_user(spark: SparkSession, options: Options) -> None:
    """Apply one decay step to a single user in a profile store, independently of the nightly decay."""
    if options.user is None:
        raise SystemExit("name the user with --user")
    nights.decay_user(Store(spark, options.store), options.user, _parse_rates(options))


@_register_command("store", "night", "rate", "user")
def decay_cells(spark: SparkSession, options: Options) -> None:
    """Apply one night's decay to the profiles in a store of JSON cells."""
    cells.decay_profiles(
        Store(spark, options.store), options.night, _parse_rates(options), options.user
    )


@_register_command(
    "logs",
    "topic",
    "checkpoint",
    "pattern",
    "run-length",
    "batch-size",
    "interval",
    "once",
)
def ship_log(spark: SparkSession, options: Options) -> None:
    """Stream the log files and publish their lines to a topic."""
    source = _open_log_source(spark, options)
    topic = _open_topic(options)
    shipper = log_streams.start_shipper(
        source,
        topic,
        options.checkpoint,
        options.run_length,
        _get_trigger_interval(options),
    )
    shipper.awaitTermination()


@_register_command(
    "files", "topic", "store", "from-day", "from-line", "run-length", "pause", "once"
)
def tail_log(spark: SparkSession, options: Options) -> None:
    """Tail the daily log file and publish each complete line to a topic; the position is saved in the store."""
    start_position = sources.LogPosition(
        options.from_day or date.min, options.from_line
    )
    inputs = (
        options.files,
        _open_topic(options),
        Store(spark, options.store),
        start_position,
        options.run_length,
    )
    log_streams.start_follower(
        *inputs, AVAILABLE_NOW if options.once else options.pause
    ).awaitTermination()


@_register_command(
    "topic", "store", "checkpoint", "start", "batch-size", "interval", "once"
)
def relay_log(spark: SparkSession, options: Options) -> None:
    """Append log lines from a topic to a raw table exactly once."""
    store = Store(spark, options.store)
    log_streams.start_relay(
        _open_feed(options),
        store,
        _build_subscription(options),
        _get_trigger_interval(options),
    ).awaitTermination()


@_register_command(
    "logs",
    "store",
    "checkpoint",
    "pattern",
    "from-day",
    "batch-size",
    "interval",
    "once",
)
def ingest_log(spark: SparkSession, options: Options) -> None:
    """Stream the log files directly into a raw table."""
    store = Store(spark, options.store)
    if options.from_day:
        log_streams.save_position(store, sources.LogPosition(options.from_day))
    source = _open_log_source(spark, options)
    log_streams.start_ingest(
        source, store, options.checkpoint, _get_trigger_interval(options)
    ).awaitTermination()


@_register_command(
    "topic",
    "tables",
    "store",
    "checkpoint",
    "start",
    "batch-size",
    "publish-cells",
    "interval",
    "once",
)
def stream_profiles(spark: SparkSession, options: Options) -> None:
    """Continuously update a profile store from a topic of log lines written by the shipper or another producer."""
    source = sources.log_source_from_topic(
        spark, _open_feed(options), _build_subscription(options)
    )
    inputs = (
        source,
        _open_tables(spark, options),
        _cipher_from_env(),
        Store(spark, options.store),
        options.checkpoint,
    )
    start_profile_stream(
        *inputs, _get_trigger_interval(options), publish_cells=options.publish_cells
    ).awaitTermination()


@_register_command("history", "store", "checkpoint", "batch-size", "interval", "once")
def stream_cooccurrence(spark: SparkSession, options: Options) -> None:
    """Continuously update co-occurrence matrices from history files that arrive in one subfolder per feed."""
    lines_df = sources.read_history_stream(spark, options.history, options.batch_size)
    start_cooccurrence(
        lines_df,
        Store(spark, options.store),
        options.checkpoint,
        _get_trigger_interval(options),
    ).awaitTermination()


@_register_command(
    "changes", "tables", "store", "checkpoint", "batch-size", "interval", "once"
)
def stream_index(spark: SparkSession, options: Options) -> None:
    """Continuously update the index of first-party listings from a stream of listing versions."""
    versions_df = sources.read_table_stream(
        spark, options.changes, "inventory", options.batch_size
    )
    tables = _open_tables(spark, options)
    store = Store(spark, options.store)
    start_index_stream(
        versions_df, tables, store, options.checkpoint, _get_trigger_interval(options)
    ).awaitTermination()


@_register_command(
    "logs",
    "topic",
    "tables",
    "store",
    "checkpoint",
    "pattern",
    "batch-size",
    "interval",
    "rate",
)
def serve(spark: SparkSession, options: Options) -> None:
    """Run the log shipper, profile stream and nightly decay together until one of them fails."""
    inputs = (
        _open_log_source(spark, options),
        _open_topic(options),
        _open_tables(spark, options),
        _cipher_from_env(),
    )
    settings = {
        "interval": options.interval,
        "rates": _parse_rates(options),
        "batch_size": options.batch_size,
    }
    with ProfileService(
        *inputs, Store(spark, options.store), options.checkpoint, **settings
    ) as service:
        service.serve()


@_register_command("store")
def compact_store(spark: SparkSession, options: Options) -> None:
    """Compact each table of a store into one segment, and print the folders that are no longer needed."""
    store = Store(spark, options.store)
    store.compact(ALL_TABLES)
    for path in store.unused_folders():
        print(path)


@_register_command("name", "tables", "output")
def query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query over a folder of tables."""
    module_name, _, function_name = options.name.partition(".")
    result_df = getattr(
        importlib.import_module(f"porchlight.plans.{module_name}"), function_name
    )(spark, options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="porchlight", description="Personalisation jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and clean up the scratch tables it created."""
    options = build_parser().parse_args(argv)
    with scratch_scope():
        options.run(start_session(f"porchlight {options.command}"), options)
