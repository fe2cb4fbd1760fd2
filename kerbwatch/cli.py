"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kerbwatch import plans
from kerbwatch.functions.clock import SLACK_SECONDS
from kerbwatch.jobs import (
    agents,
    detection,
    dispatching,
    documents,
    events,
    explanations,
)
from kerbwatch.jobs.backfill import Dispatcher, backfill
from kerbwatch.jobs.compression import CompressedStore
from kerbwatch.jobs.indexing import MESSAGE_ENTRY_SCHEMA, StoredIndex
from kerbwatch.jobs.work_orders import CREW_ORDERS_RULE, record_work_orders
from kerbwatch.models.word_hashing import WORD_HASHING
from kerbwatch.operators import notes
from kerbwatch.operators.quantization import SHORTLIST_SIZE
from kerbwatch.operators.scoring import Detector
from kerbwatch.session import build_session
from kerbwatch.sources import files, kafka
from kerbwatch.sources.event_log import EventFiles, EventLog
from kerbwatch.sources.inputs import read_table, stream_table
from kerbwatch.sources.kafka import EventTopic
from kerbwatch.streaming.detection import (
    chart_scores,
    count_arrivals,
    detect_surges,
    measure_windows,
    track_incidents,
)
from kerbwatch.streaming.dispatching import (
    RosterLoader,
    maintain_vector_store,
    log_agent_actions,
    respond_after_backfill,
    respond_to_events,
    send_requests,
    track_latency,
)
from kerbwatch.streaming.documents import (
    index_documents,
    index_replies,
    build_store_index,
    index_vectors,
    search_store,
)
from kerbwatch.streaming.events import (
    deduplicate,
    ingest,
    write_rejected_records,
    track_vehicles,
)
from kerbwatch.streaming.handover import Handover
from kerbwatch.streaming.job import StreamJob
from kerbwatch.streaming.losses import LossCounter, Losses

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]

# Standalone streaming jobs and their input tables.
_STREAM_JOBS = {
    "ingest": (ingest, ["ride_event_lines"]),
    "deduplicate": (deduplicate, ["ride_events"]),
    "vehicles": (track_vehicles, ["ride_events"]),
    "windows": (measure_windows, ["ride_events"]),
    "scores": (chart_scores, ["ride_events"]),
    "surges": (detect_surges, ["ride_events"]),
    "incidents": (track_incidents, ["surge_alerts"]),
    "index": (index_documents, ["event_documents"]),
    "vectors": (index_vectors, ["document_vectors"]),
    "replies": (index_replies, ["embedding_replies"]),
    "outbox": (send_requests, ["surge_alerts"]),
    "agent-actions": (log_agent_actions, ["agent_calls"]),
    "latency": (track_latency, ["surge_alerts", "agent_calls"]),
}
_WINDOWED_JOBS = (measure_windows, chart_scores, detect_surges)
_REPORT_INTERVAL_SECONDS = 60


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries in ``kerbwatch.plans``, keyed by name."""
    infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = [
        pkgutil.resolve_name(info.name)
        for info in infos
        if not info.name.endswith("_sql")
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_events(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.events:
        return events.event_table(spark, args.events).required().read()
    return read_table(spark, args.data_dir, "ride_events")


def _read_messages(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.notes:
        parsed = notes.with_message_id(
            notes.parse_notes(files.read_notes(spark, args.notes))
        )
        return parsed.selectExpr("message_id", "document_id", "chunk AS document_text")
    return read_table(spark, args.data_dir, "event_documents")


def _build_event_log(args: Arguments, ledger: str | None = None) -> EventLog | None:
    options = dict(args.option)
    if args.brokers:
        return EventTopic(args.brokers, args.topic, args.schema_id, options, ledger)
    return EventFiles(args.log, args.schema_id, options) if args.log else None


def _read_event_stream(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, list[StreamJob]]:
    """Return the event stream and the job, if any, that writes the source's rejected records."""
    if event_log := _build_event_log(args):
        event_stream, rejected = kafka.decode(
            event_log.follow(spark, args.root), args.schema_id
        )
    elif args.uploads:
        lines = files.stream_lines(spark, args.uploads)
        event_stream, rejected = kafka.decode(
            lines.selectExpr("file_name AS key", "line AS value")
        )
    elif args.events:
        # On each start, publish the table's newly added rows to a job-local event log.
        job_log = EventFiles(f"{args.root}/log")
        job_log.publish(_read_events(spark, args))
        event_stream, rejected = kafka.decode(job_log.follow(spark, args.root))
    else:
        return stream_table(spark, args.data_dir, "ride_events"), []
    return event_stream, [write_rejected_records(rejected, args.root)]


def _build_roster_loader(spark: SparkSession, args: Arguments) -> RosterLoader:
    return partial(read_table, spark, args.data_dir, "swap_crews")


def _build_detector(args: Arguments) -> Detector:
    return Detector(
        **{field.name: getattr(args, field.name) for field in fields(Detector)}
    )


def _build_handover(spark: SparkSession, args: Arguments) -> Handover:
    return Handover(
        spark,
        args.root,
        args.table_prefix or "",
        _build_detector(args),
        args.slack_seconds,
    )


def _build_explainer(spark: SparkSession, args: Arguments) -> explanations.Explainer:
    index = StoredIndex(
        spark, f"{args.root}/index", MESSAGE_ENTRY_SCHEMA, args.embedder.dimensions
    )
    search_index = index if args.index else None
    return explanations.Explainer(
        args.embedder, args.writer, args.time_zone, search_index
    )


def _publish(spark: SparkSession, args: Arguments) -> int:
    """Load JSON-lines files into the event table, replacing its contents."""
    if args.dry_run:
        counts = events.check_upload(spark, args.data_path).first()
        print(
            f"dry run over {counts.total} lines: {counts.failed} aren't events,"
            f" {counts.would_publish} would be published"
        )
        return counts.exit_code
    report = events.publish(spark, args.data_path, args.target)
    print(f"{report.total} lines: {report.published} published, {report.failed} failed")
    if event_log := _build_event_log(args, args.ledger):
        result = event_log.publish(events.event_table(spark, args.target).read())
        print(
            f"{result.records} records for the log, of which {result.repeated} were sent before"
        )
    return report.exit_code


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write the events as time-ordered JSON-lines files."""
    print(f"exported to {events.export(_read_events(spark, args), args.output)}")


def _load_notes(spark: SparkSession, args: Arguments) -> None:
    """Rebuild a vector table from a folder of markdown notes."""
    report = documents.load_notes(spark, args.folder, args.target, args.embedder)
    print(
        f"{report.cleared} cleared, {report.found} found, {report.stored} stored,"
        f" {report.failed} failed"
    )


def _detect(spark: SparkSession, args: Arguments) -> None:
    """Detect surges in the events and write them to the target table."""
    table = detection.detect_surges(
        _read_events(spark, args), args.target, _build_detector(args)
    )
    print(f"{table.read().count()} surges in {table.versions.current()}")


def _explain(spark: SparkSession, args: Arguments) -> None:
    """Enrich surge alerts with explanations from the documents and store the result."""
    alerts = read_table(spark, args.data_dir, "surge_alerts")
    explainer = _build_explainer(spark, args)
    table = explanations.enrich_alerts(
        alerts, _read_messages(spark, args), args.root, explainer
    )
    print(f"{table.read().count()} explained surges in {table.versions.current()}")


def _dispatch(spark: SparkSession, args: Arguments) -> None:
    """Dispatch crews once per surge alert, using fixed rules or an agent."""
    alerts = read_table(spark, args.data_dir, "surge_alerts")
    crews = read_table(spark, args.data_dir, "swap_crews")
    if args.agent:
        table = agents.dispatch_by_agent(
            alerts, crews, args.root, args.agent, args.transport
        )
    else:
        table = dispatching.dispatch_alerts(alerts, crews, args.root, args.transport)
    print(f"{table.read().count()} answered surges in {table.path}")


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Detect, explain and dispatch in one batch run."""
    actions = backfill(
        _read_events(spark, args),
        _read_messages(spark, args),
        read_table(spark, args.data_dir, "swap_crews"),
        args.root,
        _build_detector(args),
        _build_explainer(spark, args),
        Dispatcher(args.agent, args.transport),
    )
    print(f"{actions.read().count()} actions in {actions.path}")


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Detect, explain and dispatch in a streaming pipeline."""
    handover = _build_handover(spark, args)
    if args.since:
        handover.backfill(_read_events(spark, args), args.since)
    elif handover.is_done():
        raise ValueError(
            f"{args.root} began with a backfill; resume it with the same --since"
        )
    explainer = _build_explainer(spark, args)
    dispatcher = Dispatcher(args.agent, args.transport)
    explainer = replace(explainer, texts=explanations.text_table(spark, args.root))
    event_stream, jobs = _read_event_stream(spark, args)
    if args.vectors:
        vectors = documents.note_table(spark, args.vectors).required()
        explainer.prepare(vectors.read())
    else:
        document_stream = stream_table(spark, args.data_dir, "event_documents")
        jobs.append(
            maintain_vector_store(
                document_stream, args.root, explainer, args.table_prefix
            )
        )
        jobs[-1].catch_up()
        vectors = jobs[-1].output
    inputs = event_stream, vectors, _build_roster_loader(spark, args)
    if args.since:
        jobs.append(handover.count_arrivals(event_stream))
        jobs.append(respond_after_backfill(handover, *inputs, explainer, dispatcher))
    else:
        settings = (
            _build_detector(args),
            explainer,
            dispatcher,
            args.slack_seconds,
            args.table_prefix,
        )
        jobs.append(count_arrivals(event_stream, args.root, args.window_seconds))
        jobs.append(respond_to_events(*inputs, args.root, *settings))
    _run_streams(spark, args, jobs)


def _hand_over(spark: SparkSession, args: Arguments) -> None:
    """Score events before a cutover time in batch, then switch to streaming."""
    handover = _build_handover(spark, args)
    handover.backfill(_read_events(spark, args), args.time)
    event_stream, jobs = _read_event_stream(spark, args)
    jobs += [handover.count_arrivals(event_stream), handover.score_live(event_stream)]
    _run_streams(spark, args, [*jobs, handover.raise_surges()])


def _work_orders(spark: SparkSession, args: Arguments) -> None:
    """Expand agent responses into work orders and store them."""
    calls = read_table(spark, args.data_dir, "agent_calls")
    table = record_work_orders(calls, args.target, args.rule)
    print(f"{table.read().count()} work orders in {table.versions.current()}")


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run one streaming job on the tables in the data directory."""
    build_job, input_tables = _STREAM_JOBS[args.job]
    if build_job is send_requests:
        build_job = partial(
            build_job,
            roster=_build_roster_loader(spark, args),
            transport=args.transport,
        )
    elif build_job is index_documents:
        build_job = partial(build_job, embedder=args.embedder)
    elif build_job is track_latency:
        build_job = partial(build_job, max_delay=args.max_delay)
    streams = [stream_table(spark, args.data_dir, name) for name in input_tables]
    count_jobs = (
        [count_arrivals(*streams, args.root)] if build_job in _WINDOWED_JOBS else []
    )
    _run_streams(spark, args, [*count_jobs, build_job(*streams, root=args.root)])


def _run_streams(spark: SparkSession, args: Arguments, jobs: list[StreamJob]) -> None:
    counter = LossCounter(spark, args.root)

    def report_losses(last_reported: Losses) -> Losses:
        if (losses := counter.count()) != last_reported:
            log.warning("left out so far: %s", losses)
        return losses

    job, last_reported = reduce(StreamJob.then, jobs), Losses()
    if args.once:
        job.catch_up()
        report_losses(last_reported)
        print(f"{job.output.read().count()} rows in {job.output.path}")
    else:
        job.start(args.interval)
        while not spark.streams.awaitAnyTermination(_REPORT_INTERVAL_SECONDS):
            last_reported = report_losses(last_reported)


def _build_index(spark: SparkSession, args: Arguments) -> None:
    """Build a search index over the stored vectors, which "stream replies" then extends."""
    invalid_count = build_store_index(
        read_table(spark, args.data_dir, "document_vectors"), args.root
    )
    print(
        f"built the index in {args.root}, leaving out {invalid_count} unusable vectors"
    )


def _search(spark: SparkSession, args: Arguments) -> None:
    """Search the index for the nearest matches to each question embedding."""
    _write_or_show(
        search_store(read_table(spark, args.data_dir, "question_vectors"), args.root),
        args,
    )


def _compress(spark: SparkSession, args: Arguments) -> None:
    """Quantize the stored vectors, keeping the full vectors and texts for lookup by id."""
    store = CompressedStore(spark, args.target)
    write = store.extend if args.extend else store.build
    write(read_table(spark, args.data_dir, "document_vectors"))
    print(store.size())


def _search_codes(spark: SparkSession, args: Arguments) -> None:
    """Search a compressed store for the nearest matches to each question embedding."""
    questions = read_table(spark, args.data_dir, "question_vectors")
    _write_or_show(
        CompressedStore(spark, args.store).search(questions, limit=args.candidates),
        args,
    )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query and show its first rows or write the full result."""
    _write_or_show(named_queries()[args.name](spark, args.data_dir), args)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# Argument definitions shared across subcommands, keyed by name.
_MODEL_ARG_KWARGS = {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}
_OPTIONS = {
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "job": {
        "choices": list(_STREAM_JOBS),
        "metavar": "job",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "the folder of input tables"},
    "data_path": {"help": "a JSON-lines file, a folder of them, or an export"},
    "folder": {"help": "the folder of markdown notes"},
    "target": {"help": "the table to write"},
    "output": {"help": "the folder to write"},
    "root": {"help": "the folder for the job's tables"},
    "store": {"help": "a folder that compress has written"},
    "time": {
        "type": _instant,
        "help": "like 2025-04-14T18:02:30; UTC unless it has an offset",
    },
    "--since": {
        "type": _instant,
        "help": "backfill up to this time, and answer later surges",
    },
    "--extend": {
        "action": "store_true",
        "help": "add new vectors instead of starting afresh",
    },
    "--candidates": {
        "type": int,
        "default": SHORTLIST_SIZE,
        "help": "full vectors read per question",
    },
    "--rule": {
        **_MODEL_ARG_KWARGS,
        "default": CREW_ORDERS_RULE,
        "help": "your PythonRule or SqlRule",
    },
    "--max-delay": {
        "default": "7 days",
        "help": "how long alerts and answers wait for each other",
    },
    "--output": {"help": "a new folder for the result as Parquet"},
    "--dry-run": {"action": "store_true", "help": "only check and count the lines"},
    "--events": {"help": "a published event table to read instead of ride_events"},
    "--uploads": {
        "help": "a folder of JSON-lines files to follow instead of ride_events"
    },
    "--notes": {
        "help": "a folder of markdown notes to read instead of event_documents"
    },
    "--vectors": {
        "help": "a table from load-notes to search instead of event_documents"
    },
    "--index": {
        "action": "store_true",
        "help": "search an index instead of all vectors",
    },
    "--table-prefix": {
        "help": "declare the growing tables in the catalog, with this prefix"
    },
    "--log": {"help": "a folder that serves as the event topic"},
    "--option": {
        "action": "append",
        "default": [],
        "type": _setting,
        "metavar": "KEY=VALUE",
        "help": "an option of the topic's connector; put logins in a file and pass it as @FILE",
    },
    "--brokers": {"help": "Kafka bootstrap servers of the event topic"},
    "--topic": {"default": EventTopic.name, "help": "the name of the event topic"},
    "--ledger": {"help": "a folder in which to remember what the topic has been sent"},
    "--schema-id": {
        "type": int,
        "help": "the topic's values are Avro with this registry id",
    },
    "--window-seconds": {
        "type": int,
        "default": Detector.window_seconds,
        "help": "window length",
    },
    "--min-history": {
        "type": int,
        "default": Detector.min_history,
        "help": "windows of warm-up",
    },
    "--max-history": {
        "type": int,
        "default": Detector.max_history,
        "help": "windows remembered",
    },
    "--confidence": {
        "type": float,
        "default": Detector.confidence,
        "help": "band, in percent",
    },
    "--seasonal": {
        "action": "store_true",
        "help": "take out trend and daily season first",
    },
    "--autoregressive": {
        "action": "store_true",
        "help": "forecast from the latest window",
    },
    "--slack-seconds": {
        "type": int,
        "default": SLACK_SECONDS,
        "help": "wait for late events",
    },
    "--embedder": {
        **_MODEL_ARG_KWARGS,
        "default": WORD_HASHING,
        "help": "your Embedder",
    },
    "--writer": {**_MODEL_ARG_KWARGS, "help": "your Model that words causes"},
    "--agent": {
        **_MODEL_ARG_KWARGS,
        "help": "your Model that acts as the dispatch agent",
    },
    "--transport": {**_MODEL_ARG_KWARGS, "help": "your Model that delivers requests"},
    "--time-zone": {"help": "the time zone of the documents' clock times, if not UTC"},
    "--interval": {"default": "1 second", "help": "time between micro-batches"},
    "--once": {"action": "store_true", "help": "stop after catching up"},
}
_TOPIC_ARGS = ("--brokers", "--topic", "--log", "--schema-id", "--option")
_DETECTOR_ARGS = tuple(
    f"--{field.name.replace('_', '-')}" for field in fields(Detector)
)
_EXPLAINER_ARGS = ("--embedder", "--writer", "--time-zone", "--index")
_PIPELINE_ARGS = (
    "data_dir",
    "root",
    *_DETECTOR_ARGS,
    *_EXPLAINER_ARGS,
    "--agent",
    "--transport",
)
_TRIGGER_ARGS = ("--interval", "--once")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbwatch", fromfile_prefix_chars="@")
    parser.add_argument(
        "-v", "--verbose", action="store_true", help="log what the jobs do"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    add_command(
        "publish",
        _publish,
        "data_path",
        "target",
        "--dry-run",
        *_TOPIC_ARGS,
        "--ledger",
    )
    add_command("export", _export, "data_dir", "output", "--events")
    add_command("load-notes", _load_notes, "folder", "target", "--embedder")
    add_command("detect", _detect, "data_dir", "target", "--events", *_DETECTOR_ARGS)
    add_command("explain", _explain, "data_dir", "root", "--notes", *_EXPLAINER_ARGS)
    add_command("dispatch", _dispatch, "data_dir", "root", "--agent", "--transport")
    add_command("backfill", _backfill, *_PIPELINE_ARGS, "--events", "--notes")
    streaming_args = (
        "--events",
        "--uploads",
        *_TOPIC_ARGS,
        "--slack-seconds",
        "--table-prefix",
        *_TRIGGER_ARGS,
    )
    add_command(
        "watch", _watch, *_PIPELINE_ARGS, "--vectors", "--since", *streaming_args
    )
    add_command(
        "hand-over",
        _hand_over,
        "data_dir",
        "root",
        "time",
        *_DETECTOR_ARGS,
        *streaming_args,
    )
    add_command("work-orders", _work_orders, "data_dir", "target", "--rule")
    add_command("build-index", _build_index, "data_dir", "root")
    add_command("search", _search, "data_dir", "root", "--output")
    add_command("compress", _compress, "data_dir", "target", "--extend")
    add_command(
        "search-codes", _search_codes, "data_dir", "store", "--candidates", "--output"
    )
    job_args = ("--embedder", "--transport", "--max-delay")
    add_command("stream", _stream, "job", "data_dir", "root", *job_args, *_TRIGGER_ARGS)
    add_command("query", _query, "name", "data_dir", "--output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbwatch").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        return (
            args.command(SparkSession.getActiveSession() or build_session(), args) or 0
        )
    except (
        AnalysisException,
        FileNotFoundError,
        ValueError,
        dispatching.DeliveryError,
    ) as error:
        log.error("%s", error, exc_info=args.verbose)
        return 1
