"""The command line: ``python -m eventweir MODE ...``. ``@FILE`` stands for the options listed in that file."""

import argparse
import logging
import shlex
from collections.abc import Sequence
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from eventweir.functions import dates
from eventweir.functions.names import FALLBACK_TABLE
from eventweir.operators.events import parse_events
from eventweir.plans.fixed_schemas import first_write
from eventweir.plans.ingestion import (
    DEDUP_SCOPES,
    DEFAULT_SETTINGS,
    LoadSettings,
    load_messages,
    migrate,
    verify_load,
)
from eventweir.plans.recovery import recover
from eventweir.plans.resume import ingest_unread
from eventweir.queries import listing
from eventweir.sources.files import read_message_files
from eventweir.sources.kafka import (
    KafkaConnection,
    log_records_to_messages,
    read_kafka_stream,
)
from eventweir.sources.pubsub import read_subscription
from eventweir.sources.refused import refused_messages
from eventweir.sources.replay import ReplaySource
from eventweir.sources.tables import read_files, stream_files
from eventweir.streaming.ingestion import DEDUP_RETENTION, IngestionJob
from eventweir.streaming.panes import EarlyPaneEmitter, PaneSettings, with_heartbeat
from eventweir.warehouse.dataset import Dataset
from eventweir.warehouse.folders import Folder
from eventweir.warehouse.retry import DEFAULT_RETRY, RetryPolicy

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected subcommand. Unknown subcommands and options are reported before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.mode == "list":
        print(listing.render_overview())
        return 0
    if options.action is _run_stream and bool(options.subscription) == any(
        (options.topic, options.input, options.follow)
    ):
        parser.error(
            f"{options.mode} needs either --subscription, or --topic, --input or --follow"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("eventweir").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"eventweir {options.mode}").config(
        "spark.ui.enabled", options.ui
    )
    options.action(builder.getOrCreate(), options)
    return 0


def _run_migrate(spark: SparkSession, options: Options) -> None:
    dataset = _dataset(spark, options)
    if options.declare:
        dataset.catalog.declare(
            read_files(spark, options.declare, "dest_fields"), f"declared-{uuid4().hex}"
        )
    migrate(dataset)


def _run_stream(spark: SparkSession, options: Options) -> None:
    checkpoint = Folder(spark, options.checkpoint) if options.checkpoint else None
    job = IngestionJob(
        _dataset(spark, options), _settings(options), options.memory, checkpoint
    )
    if options.subscription:
        messages = read_subscription(spark, options.subscription, options.retention)
    elif options.input:
        messages = ReplaySource(_read_stored_log(spark, options), "seq", job.checkpoint)
    elif options.follow:
        messages = _subscribed_messages(
            stream_files(spark, options.follow, "kafka_records"), options
        )
    else:
        messages = read_kafka_stream(
            spark, KafkaConnection.of(options.topic, dict(options.kafka))
        )
    job.execute(options.mode, messages, options.interval).awaitTermination()


def _run_backfill(spark: SparkSession, options: Options) -> None:
    dataset = _dataset(spark, options)
    load_messages(
        _read_stored_log(spark, options), dataset, options.load_id, _settings(options)
    )
    verify_load(dataset, options.load_id)


def _run_resume(spark: SparkSession, options: Options) -> None:
    records = read_files(spark, options.input, "kafka_records")
    commits = read_files(spark, options.commits, "offset_commits")
    ingest_unread(
        records, commits, options.group, _dataset(spark, options), _settings(options)
    )


def _run_load_files(spark: SparkSession, options: Options) -> None:
    messages = read_message_files(spark, options.input)
    first_write(messages, _dataset(spark, options), options.load_id, _retry(options))


def _run_recover(spark: SparkSession, options: Options) -> None:
    rejected_messages = refused_messages(
        read_files(spark, options.input, "failed_inserts")
    )
    recover(
        rejected_messages, _dataset(spark, options), options.load_id, _settings(options)
    )


def _run_deduplicate(spark: SparkSession, options: Options) -> None:
    rejected_messages = refused_messages(
        stream_files(spark, options.follow, "failed_inserts")
    )
    events = parse_events(rejected_messages, "event_json", normalize=False).withColumn(
        "arrived_at", dates.now()
    )
    settings = PaneSettings(
        options.session_gap,
        options.disorder,
        options.firing_delay,
        "arrived_at",
        drop_late=True,
    )
    job = EarlyPaneEmitter(Folder(spark, options.output), settings)
    if options.interval:
        job.start(with_heartbeat(events), options.interval).awaitTermination()
    else:
        job.run_to_end(events)


def _run_report(spark: SparkSession, options: Options) -> None:
    result = options.query(spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _dataset(spark: SparkSession, options: Options) -> Dataset:
    return Dataset(
        spark,
        options.warehouse,
        options.dataset,
        options.project,
        options.fallback_table,
        options.database,
    )


def _retry(options: Options) -> RetryPolicy:
    return RetryPolicy(options.write_attempts, options.retry_wait, options.retry_growth)


def _settings(options: Options) -> LoadSettings:
    return LoadSettings(options.session_gap, options.dedup_scope, _retry(options))


def _read_stored_log(spark: SparkSession, options: Options) -> DataFrame:
    return _subscribed_messages(
        read_files(spark, options.input, "kafka_records"), options
    )


def _subscribed_messages(records: DataFrame, options: Options) -> DataFrame:
    return log_records_to_messages(
        KafkaConnection.of(options.topic).subscribed(records)
        if options.topic
        else records
    )


class _Parser(argparse.ArgumentParser):
    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        return shlex.split(arg_line, comments=True)


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser("eventweir", description=__doc__, fromfile_prefix_chars="@")
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page while the job runs"
    )
    subparsers = parser.add_subparsers(dest="mode", required=True)
    stream_options = [
        _add_dataset_options,
        _add_stream_options,
        _add_topic_option,
        _add_dedup_options,
        _add_retry_options,
    ]
    batch_options = [_add_dataset_options, _add_input_options, _add_retry_options]
    resume_options = [
        _add_dataset_options,
        _add_resume_options,
        _add_dedup_options,
        _add_retry_options,
    ]
    for name, action, option_groups, help_text in (
        (
            "migrate",
            _run_migrate,
            [_add_dataset_options, _add_migrate_options],
            "create or update the fallback table",
        ),
        ("run", _run_stream, stream_options, "stream messages into the dataset"),
        (
            "update",
            _run_stream,
            stream_options,
            "take over from a stopped run, with new settings or code",
        ),
        (
            "backfill",
            _run_backfill,
            [*batch_options, _add_topic_option, _add_dedup_options],
            "load a stored Kafka log once",
        ),
        (
            "resume",
            _run_resume,
            resume_options,
            "load what a consumer group hasn't read of a stored log, and commit",
        ),
        (
            "load-files",
            _run_load_files,
            batch_options,
            "load text files into the tables as they stand",
        ),
        (
            "recover",
            _run_recover,
            [*batch_options, _add_dedup_options],
            "widen tables for refused rows and write those again",
        ),
        (
            "deduplicate",
            _run_deduplicate,
            [_add_pane_options],
            "stream refused rows through sessions that fire early",
        ),
        (
            "report",
            _run_report,
            [_add_report_options],
            "run one of the ready-made queries",
        ),
    ):
        mode = subparsers.add_parser(name, help=help_text, description=help_text)
        mode.set_defaults(action=action)
        for add_options in option_groups:
            add_options(mode)
    subparsers.add_parser("list", help="say what each of the ready-made queries does")
    return parser


def _add_dataset_options(mode: argparse.ArgumentParser) -> None:
    mode.add_argument(
        "--warehouse", required=True, metavar="FOLDER", help="holds the datasets"
    )
    mode.add_argument("--project", help="the first part of table addresses")
    mode.add_argument("--dataset", default="events")
    mode.add_argument("--fallback-table", default=FALLBACK_TABLE, metavar="NAME")
    mode.add_argument(
        "--database",
        metavar="NAME",
        help="where in Spark's catalog other sessions find the tables",
    )


def _add_resume_options(mode: argparse.ArgumentParser) -> None:
    mode.add_argument("--input", required=True, metavar="PATH")
    mode.add_argument(
        "--commits",
        required=True,
        metavar="PATH",
        help="the offsets that consumer groups committed",
    )
    mode.add_argument(
        "--group",
        required=True,
        metavar="ID",
        help="the consumer group to take over from",
    )


def _add_migrate_options(mode: argparse.ArgumentParser) -> None:
    mode.add_argument(
        "--declare",
        metavar="PATH",
        help="Parquet rows with columns to create ahead of their events",
    )


def _add_topic_option(mode: argparse.ArgumentParser) -> None:
    mode.add_argument(
        "--topic", action="append", help="a Kafka topic to read; may be repeated"
    )


def _add_input_options(mode: argparse.ArgumentParser) -> None:
    mode.add_argument("--input", required=True, metavar="PATH")
    mode.add_argument(
        "--load-id",
        required=True,
        metavar="NAME",
        help="running the same id again adds nothing",
    )


def _add_stream_options(mode: argparse.ArgumentParser) -> None:
    mode.add_argument(
        "--kafka",
        type=_parse_property,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    log_source_group = mode.add_mutually_exclusive_group()
    log_source_group.add_argument(
        "--input",
        metavar="PATH",
        help="a complete Kafka log, streamed in the order of its ids",
    )
    log_source_group.add_argument(
        "--follow",
        metavar="FOLDER",
        help="a growing Kafka log, streamed as its files arrive",
    )
    mode.add_argument(
        "--subscription",
        metavar="FOLDER",
        help="where a Pub/Sub subscription is exported to",
    )
    mode.add_argument(
        "--retention",
        type=_parse_minutes,
        metavar="MINUTES",
        help="how long the subscription redelivers",
    )
    mode.add_argument(
        "--checkpoint",
        metavar="FOLDER",
        help="keeps the progress; by default inside the dataset",
    )
    mode.add_argument(
        "--interval",
        help="between batches, like '1 minute'; without it the job ends once caught up",
    )
    mode.add_argument(
        "--memory",
        type=_parse_minutes,
        default=DEDUP_RETENTION,
        metavar="MINUTES",
        help="how long events are recalled",
    )


def _add_dedup_options(mode: argparse.ArgumentParser) -> None:
    mode.add_argument(
        "--session-gap",
        type=_parse_minutes,
        default=DEFAULT_SETTINGS.session_gap,
        metavar="MINUTES",
    )
    mode.add_argument(
        "--dedup-scope", choices=DEDUP_SCOPES, default=DEFAULT_SETTINGS.dedup_scope
    )


def _add_pane_options(mode: argparse.ArgumentParser) -> None:
    mode.add_argument(
        "--follow",
        required=True,
        metavar="FOLDER",
        help="where files of refused rows arrive",
    )
    mode.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="gets the emitted rows and the late ones",
    )
    mode.add_argument(
        "--interval",
        help="between batches; without it all sessions are closed once caught up",
    )
    mode.add_argument(
        "--session-gap",
        type=_parse_minutes,
        default=PaneSettings.gap,
        metavar="MINUTES",
    )
    mode.add_argument(
        "--firing-delay",
        type=_parse_minutes,
        default=PaneSettings.firing_delay,
        metavar="MINUTES",
    )
    mode.add_argument(
        "--disorder",
        type=_parse_minutes,
        default=PaneSettings.disorder,
        metavar="MINUTES",
    )


def _add_retry_options(mode: argparse.ArgumentParser) -> None:
    mode.add_argument(
        "--write-attempts", type=int, default=DEFAULT_RETRY.max_attempts, metavar="N"
    )
    mode.add_argument(
        "--retry-wait",
        type=float,
        default=DEFAULT_RETRY.wait_seconds,
        metavar="SECONDS",
    )
    mode.add_argument(
        "--retry-growth", type=float, default=DEFAULT_RETRY.growth, metavar="FACTOR"
    )


def _add_report_options(mode: argparse.ArgumentParser) -> None:
    mode.add_argument(
        "query",
        type=_resolve_query,
        help="module and function, like event_schemas.schema_drift",
    )
    mode.add_argument(
        "--tables", required=True, metavar="FOLDER", help="holds the stored tables"
    )
    mode.add_argument(
        "--output",
        metavar="FOLDER",
        help="gets the result as Parquet; without it some rows are shown",
    )


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _parse_property(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _resolve_query(name: str) -> listing.Query:
    queries = listing.all_queries()
    if name not in queries:
        raise argparse.ArgumentTypeError(
            f"there is no query {name!r}; see 'eventweir list'"
        )
    return queries[name]
