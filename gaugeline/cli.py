"""Command-line interface for streaming jobs, batch jobs on user-supplied files, and named queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas, settings, targets
from gaugeline.formats import JSON_LINES, PARQUET, csv_format
from gaugeline.jobs import archiving, documents, loads
from gaugeline.jobs.plant_run import STAGE_NAMES, run_plant
from gaugeline.jobs.retention import expire_readings
from gaugeline.jobs.scoring import SCORERS
from gaugeline.operators.lookups import PAGE_SIZE, Span
from gaugeline.plans import Query, catalog
from gaugeline.plant import DOCUMENT_BASE_URL, KNOWN_FEEDS, MAIN_FEEDS, Feed
from gaugeline.session import build_session, session_settings
from gaugeline.sinks.archive import DailyArchive
from gaugeline.sinks.console import Console
from gaugeline.sinks.tables import SnapshotTable
from gaugeline.sources import files, streams
from gaugeline.sources.tables import read_table
from gaugeline.streaming.ingest import (
    MESSAGE_KEY,
    ingest_topics,
    ingest_with_quarantine,
    republish,
)
from gaugeline.streaming.monitoring import open_residual_report, monitor_vibration
from gaugeline.streaming.runner import WRITE_INTERVAL, Run
from gaugeline.streaming.serving import publish_minute_means
from gaugeline.streaming.telemetry import store_running_profiles, read_telemetry_stream
from gaugeline.streaming.views import LIVE_VIEWS, MINUTE_REPORT

Arguments = argparse.Namespace
AddCommand = Callable[..., argparse.ArgumentParser]

_FORMATS = {"parquet": PARQUET, "json": JSON_LINES, "csv": csv_format(header=True)}
_SOURCE_HELP = "kafka://host:port, or the path of a message log in Parquet"
_DROP_FOLDER_HELP = "folder of headerless telemetry CSV files"
_DATA_HELP = "folder with the plant's tables"
_STORE_HELP = (
    "a folder, mongodb://host/database.collection or cassandra://host/keyspace.table"
)
_TARGET_HELP = f"{_STORE_HELP}, or console[:ROWS]"
_TIME_RANGE_FORMAT = "YYYYMMDDHHMMSStoYYYYMMDDHHMMSS"


def _build_run_config(args: Arguments) -> Run:
    return Run(args.checkpoint, args.every)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    feeds = [Feed(*feed) for feed in args.feed] or (
        KNOWN_FEEDS if args.quarantine else MAIN_FEEDS
    )
    if args.provider:
        messages = streams.read_provider_messages(
            spark, args.provider, args.source, dict(args.option), dict(args.column)
        )
    else:
        # Subscribe to all topics when quarantining, so messages from unknown topics are captured too.
        patterns = [] if args.quarantine else [feed.pattern for feed in feeds]
        messages = streams.read_message_stream(spark, args.source, patterns=patterns)
    target = targets.open_sink(spark, args.target, MESSAGE_KEY)
    if args.quarantine:
        quarantine = targets.open_sink(spark, args.quarantine, MESSAGE_KEY)
        ingest_with_quarantine(
            messages, target, quarantine, _build_run_config(args), feeds
        ).awaitTermination()
    else:
        ingest_topics(
            messages, target, _build_run_config(args), feeds
        ).awaitTermination()


def _keep_view(spark: SparkSession, args: Arguments) -> None:
    view = LIVE_VIEWS[args.view]
    external_sink = targets.open_external(args.target, view.key)
    table = (
        view.forwarding_to(spark, external_sink, args.checkpoint)
        if external_sink
        else view.table(spark, args.target)
    )
    view.keep_current(
        view.subscribe(spark, args.source), table, args.checkpoint, args.every
    ).awaitTermination()


def _profile_files(spark: SparkSession, args: Arguments) -> None:
    sink = targets.open_sink(spark, args.target, ["batch_id", "machine_id"])
    store_running_profiles(
        read_telemetry_stream(spark, args.source), sink, _build_run_config(args)
    ).awaitTermination()


def _monitor(spark: SparkSession, args: Arguments) -> None:
    report = open_residual_report(spark, args.target)
    monitor_vibration(
        read_telemetry_stream(spark, args.source),
        args.model,
        report,
        _build_run_config(args),
    ).awaitTermination()


def _store_lines(spark: SparkSession, args: Arguments) -> None:
    lines = streams.line_stream(spark, args.source)
    _build_run_config(args).into(
        lines, targets.open_sink(spark, args.target)
    ).awaitTermination()


def _republish(spark: SparkSession, args: Arguments) -> None:
    df = streams.read_parquet_stream(
        spark, args.source, spark.read.parquet(args.source, mergeSchema=True).schema
    )
    key_col = args.key or ("doc_id" if "doc_id" in df.columns else "machine")
    republish(
        df,
        key_col,
        targets.open_topic(spark, args.target, args.topic),
        _build_run_config(args),
    ).awaitTermination()


def _publish_means(spark: SparkSession, args: Arguments) -> None:
    if (args.span is None) != (args.answer is None):
        raise ValueError("--span and --answer go together")
    collection = documents.document_collection(spark, args.target)
    publish_minute_means(
        MINUTE_REPORT.subscribe(spark, args.source), collection, _build_run_config(args)
    ).awaitTermination()
    if args.span:
        documents.write_paginated_response(
            collection.read(), args.span, args.answer, args.size
        )


def _add_stream_commands(add_command: AddCommand) -> None:
    def add_stream(
        name: str, handler: Callable, help_text: str, **required_options: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(
            name,
            handler,
            help_text,
            **required_options,
            checkpoint="shared folder for the job's progress",
        )
        trigger_group = subparser.add_mutually_exclusive_group()
        trigger_group.add_argument(
            "--every",
            default=WRITE_INTERVAL,
            help="time between batches (default: %(default)s)",
        )
        trigger_group.add_argument(
            "--once",
            dest="every",
            action="store_const",
            const=None,
            help="catch up, then stop",
        )
        return subparser

    ingest = add_stream(
        "ingest",
        _ingest,
        "decode sensor topics into one collection",
        source=_SOURCE_HELP,
        target=_TARGET_HELP,
    )
    ingest.add_argument(
        "--feed",
        nargs=3,
        action="append",
        default=[],
        metavar=("TOPIC_PATTERN", "MEMBER", "MEASURE"),
        help="topics, their JSON member and its stored name (default: the main topics; with --quarantine, all known)",
    )
    ingest.add_argument(
        "--quarantine",
        help="read every topic, and keep faulty and unknown messages in this target",
    )
    ingest.add_argument(
        "--provider", help="name of a stream provider, whose address --source then is"
    )
    _add_key_value_option(ingest, "--option", "an option of the provider")
    _add_key_value_option(
        ingest,
        "--column",
        "a message column, such as payload, as an expression over the provider's columns",
    )
    view = add_stream(
        "view",
        _keep_view,
        "keep a live aggregate of the topics",
        source=_SOURCE_HELP,
        target=_TARGET_HELP,
    )
    view.add_argument("view", choices=LIVE_VIEWS)
    add_stream(
        "profile",
        _profile_files,
        "store running machine profiles",
        source=_DROP_FOLDER_HELP,
        target=_TARGET_HELP,
    )
    add_stream(
        "monitor",
        _monitor,
        "report daily how far machines depart from their vibration models",
        source=_DROP_FOLDER_HELP,
        target="folder of the report",
        model="folder with the result of the query vibration_regression",
    )
    add_stream(
        "lines",
        _store_lines,
        "store the lines of a feed",
        source="socket://host:port or a folder",
        target=_TARGET_HELP,
    )
    republish_parser = add_stream(
        "republish",
        _republish,
        "publish every row of a collection as a message",
        source="a Parquet file or folder",
        target="kafka://host:port, or a folder",
        topic="name of the outgoing topic",
    )
    republish_parser.add_argument(
        "--key",
        help="column for the message key (default: doc_id if there is one, else machine)",
    )
    publish_means = add_stream(
        "publish-means",
        _publish_means,
        "write minute means into documents",
        source=_SOURCE_HELP,
        target="their folder",
    )
    _add_pagination_options(publish_means)
    publish_means.add_argument(
        "--answer", help="with --once: folder for all pages of the span, as JSON"
    )


def _write_result(df: DataFrame, args: Arguments) -> None:
    output_table = args.output and SnapshotTable(
        df.sparkSession, args.output, file_format=_FORMATS[args.format]
    )
    (output_table or Console(args.max_rows)).write(df)


def _load_process_sensors(spark: SparkSession, args: Arguments) -> None:
    readings = loads.load_process_sensors(
        spark, args.source, SnapshotTable(spark, f"{args.output}/summary")
    )
    SnapshotTable(spark, f"{args.output}/readings").write(readings)


def _load_shop_floor(spark: SparkSession, args: Arguments) -> None:
    target = targets.open_external(args.target, ["record_id"]) or SnapshotTable(
        spark, args.target
    )
    loads.load_shop_floor(spark, args.source, target)


def _inspect(spark: SparkSession, args: Arguments) -> None:
    _write_result(
        loads.inspect_csv_files(
            spark, {path: path for path in args.paths}, args.separator
        ),
        args,
    )


def _validate(spark: SparkSession, args: Arguments) -> None:
    valid_table, quarantine_table = (
        SnapshotTable(spark, f"{args.output}/{name}")
        for name in ("telemetry", "quarantine")
    )
    report = loads.validate_telemetry_files(
        files.read_numbered_lines(spark, args.source), valid_table, quarantine_table
    )
    Console(then=SnapshotTable(spark, f"{args.output}/report")).write(report)


def _archive(spark: SparkSession, args: Arguments) -> None:
    archive = DailyArchive(spark, args.archive, file_format=csv_format(header=False))
    archiving.archive_telemetry(files.read_telemetry_csv(spark, args.source), archive)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    archive = DailyArchive(spark, args.archive, schemas.ARCHIVED_TELEMETRY)
    daily_counts = archiving.backfill(
        archive, files.read_telemetry_csv(spark, args.source)
    )
    Console().write(daily_counts.filter("rows_added > 0").orderBy("date"))


def _upsert(spark: SparkSession, args: Arguments) -> None:
    external_sink = targets.open_external(args.target, ["doc_id"], keep_fields=True)
    updates = targets.read_collection(spark, args.source, schemas.DOCUMENT_UPDATES)
    collection = external_sink or documents.document_collection(spark, args.target)
    documents.upsert_documents(updates, collection, SnapshotTable(spark, args.rejects))


def _page(spark: SparkSession, args: Arguments) -> None:
    docs = targets.read_collection(spark, args.collection, schemas.DOCUMENTS)
    if args.span is None:
        documents.write_list_response(docs, args.answer, args.size, args.base_url)
    elif args.all_pages:
        documents.write_paginated_response(docs, args.span, args.answer, args.size)
    else:
        documents.write_range_response(
            docs, args.span, args.answer, args.size, args.base_url
        )


def _report(spark: SparkSession, args: Arguments) -> None:
    view = LIVE_VIEWS[args.view]
    _write_result(view.read(view.table(spark, args.table)), args)


def _expire(spark: SparkSession, args: Arguments) -> None:
    expire_readings(spark, args.collection, datetime.fromisoformat(args.before))


def _score(spark: SparkSession, args: Arguments) -> None:
    table_name, scorer = SCORERS[args.name]
    _write_result(scorer(read_table(spark, args.data, table_name), args.model), args)


def _run_plant(spark: SparkSession, args: Arguments) -> None:
    Console().write(run_plant(spark, args.data, args.output, args.stages))


def _query(spark: SparkSession, args: Arguments) -> None:
    query = catalog()[args.name]
    with session_settings(spark, {settings.OUTPUT_DIR: args.keep} if args.keep else {}):
        result = query(
            spark,
            args.data,
            **{
                name: _parse_parameter(query, name, raw_value)
                for name, raw_value in args.set
            },
        )
    _write_result(result, args)


def _parse_parameter(query: Query, name: str, raw_value: str) -> object:
    """Parse a query parameter by its type annotation: strings as is, dates and datetimes as ISO 8601, else JSON."""
    parameters = inspect.signature(query).parameters
    if name not in parameters:
        raise ValueError(
            f"{query.__name__} has no parameter {name!r}, only {list(parameters)[2:]}"
        )
    parsers = {
        str: str,
        str | None: str,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
    }
    return parsers.get(parameters[name].annotation, json.loads)(raw_value)


def _add_batch_commands(add_command: AddCommand) -> None:
    csv_help = "CSV file or folder, with a header"
    add_command(
        "load-process",
        _load_process_sensors,
        "screen and sum up process readings",
        source=csv_help,
        output="folder",
    )
    add_command(
        "load-events",
        _load_shop_floor,
        "link events to their predecessors",
        source=csv_help,
        target=_TARGET_HELP,
    )
    inspect_parser = _add_output_options(
        add_command(
            "inspect", _inspect, "describe the columns of CSV files of unknown schema"
        )
    )
    inspect_parser.add_argument("paths", nargs="+", metavar="PATH", help=csv_help)
    inspect_parser.add_argument("--separator", default=",")
    add_command(
        "validate",
        _validate,
        "sort lines into typed rows and a quarantine",
        source=_DROP_FOLDER_HELP,
        output="folder",
    )
    add_command(
        "archive",
        _archive,
        "write telemetry as CSV files by day",
        source=_DROP_FOLDER_HELP,
        archive="its folder",
    )
    add_command(
        "backfill",
        _backfill,
        "merge files into a Parquet archive",
        source=_DROP_FOLDER_HELP,
        archive="its folder",
    )
    add_command(
        "upsert",
        _upsert,
        "write incomplete documents into a collection, keeping its other fields",
        source="the updates, in Parquet",
        target=_TARGET_HELP,
        rejects="folder for updates without a key",
    )
    page = add_command(
        "page",
        _page,
        "answer a request for documents",
        collection=_STORE_HELP,
        answer="folder for the JSON",
    )
    _add_pagination_options(page)
    page.add_argument(
        "--all-pages",
        action="store_true",
        help="the whole span, newest first, not just one page",
    )
    page.add_argument("--base-url", default=DOCUMENT_BASE_URL)
    report = _add_output_options(
        add_command(
            "report",
            _report,
            "read a live view, newest first",
            table="the view's folder",
        )
    )
    report.add_argument("view", choices=LIVE_VIEWS)
    add_command(
        "expire",
        _expire,
        "replace old readings by hourly summaries",
        collection="their folder",
        before="ISO time",
    )
    score = _add_output_options(
        add_command(
            "score",
            _score,
            "apply a stored model",
            model="the model's folder",
            data=_DATA_HELP,
        )
    )
    score.add_argument("name", choices=SCORERS, help="the query that trained the model")
    run = add_command(
        "run",
        _run_plant,
        "run the plant's stages in order",
        data=_DATA_HELP,
        output="folder for their results",
    )
    run.add_argument("--stages", nargs="+", choices=STAGE_NAMES, default=STAGE_NAMES)
    query = _add_output_options(
        add_command("query", _query, "run a named query", data=_DATA_HELP)
    )
    query.add_argument("name", choices=catalog(), metavar="NAME")
    query.add_argument(
        "--keep", help="folder in which to keep models, rejects and other side outputs"
    )
    _add_key_value_option(
        query, "--set", "a parameter of the query, as shown by the command list"
    )


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=pair,
        metavar="NAME=VALUE",
        help=help_text,
    )


def _add_pagination_options(parser: argparse.ArgumentParser) -> None:
    def span(text: str) -> str:
        Span.parse(text)
        return text

    parser.add_argument("--span", type=span, help=_TIME_RANGE_FORMAT)
    parser.add_argument(
        "--size",
        type=int,
        default=PAGE_SIZE,
        help="documents per page (default: %(default)s)",
    )


def _add_output_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("--output", help="folder for the result (default: print it)")
    parser.add_argument("--format", choices=_FORMATS, default="parquet")
    parser.add_argument("--max-rows", type=int, help="print no more rows than this")
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gaugeline", description="Factory sensor and shop-floor data on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--package",
        action="append",
        default=[],
        help="Maven coordinates of a connector",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable | None, help_text: str, **required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=handler)
        for option, option_help in required_options.items():
            subparser.add_argument(f"--{option}", required=True, help=option_help)
        return subparser

    _add_stream_commands(add_command)
    _add_batch_commands(add_command)
    add_command("list", None, "list the named queries and their parameters")
    return parser


def _describe(query: Query) -> str:
    parameters = "".join(
        f" [{name}]" for name in list(inspect.signature(query).parameters)[2:]
    )
    return f"{query.__name__:30} {query.__doc__.splitlines()[0]}{parameters}\n"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Job exceptions propagate and terminate the process."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print("".join(map(_describe, catalog().values())), end="")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gaugeline").setLevel(logging.INFO)
    args.action(
        build_session(f"gaugeline {args.command}", args.master, args.package), args
    )
