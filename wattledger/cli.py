"""Command-line interface: one subcommand per job, plus `plan` to run a plan on a snapshot."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.event import ddl
from wattledger.jobs import (
    forecast,
    ingest,
    operation,
    publish,
    refine,
    registry,
    reporting,
)
from wattledger.models.forecaster import BoostedTrees
from wattledger.operators.refinement import LATE_ARRIVAL
from wattledger.plans.catalog import all_plans
from wattledger.plans.sandbox import DEFAULT_RUN_TIME
from wattledger.session import build_session
from wattledger.sources import tables
from wattledger.sources.lakehouse import Lakehouse
from wattledger.sources.message_log import MessageLog
from wattledger.sources.snapshot import EXPORT_NAMES, Snapshot
from wattledger.sources.table import TARGET_FILE_BYTES
from wattledger.streaming.batches import Progress
from wattledger.streaming.messages import stream_ingest
from wattledger.streaming.readings import stream_usage

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 200


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_TABLES = {spec.name: spec for spec in (*tables.CORE_TABLES, *tables.OPTIONAL_TABLES)}
_OPTIONS = {
    "at": {
        "type": _parse_timestamp,
        "help": "the time to stamp on this run; now by default",
    },
    "snapshot": {"required": True, "help": "folder of Parquet exports"},
    "table": {
        "required": True,
        "choices": _TABLES,
        "metavar": "NAME",
        "help": "a table's name",
    },
    "reads": {"required": True, "help": "Parquet data of meter reads"},
    "log": {"required": True, "help": "folder of the message log"},
    "group": {"default": ingest.BRONZE_LOADER, "help": "consumer group"},
    "partitions": {"nargs": "+", "help": "only these partitions; all by default"},
    "drain": {"action": "store_true", "help": "repeat until no backlog is left"},
    "landed-after": {
        "type": _parse_timestamp,
        "help": "refine only the rows that landed after this",
    },
    "late-hours": {
        "type": int,
        "help": "quarantine readings that land later than this",
    },
    "reasons": {
        "nargs": "+",
        "default": [LATE_ARRIVAL],
        "help": "quarantine reasons to replay",
    },
    "models": {"required": True, "help": "folder for saved models"},
    "trees": {
        "type": int,
        "default": BoostedTrees.trees,
        "help": "number of boosted trees",
    },
    "model": {"required": True, "help": "path of a saved model"},
    "version": {"default": forecast.DEFAULT_VERSION, "help": "label for the forecasts"},
    "checkpoint": {"required": True, "help": "folder for the stream's progress"},
    "every": {
        "help": "keep running at this interval, such as '1 minute', instead of draining"
    },
    "file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "size to merge files to",
    },
    "output": {
        "help": "write all rows to this new folder instead of showing the first ones"
    },
    "yes": {
        "action": "store_true",
        "required": True,
        "help": "confirm that all data may be lost",
    },
}


def _open_message_log(lake: Lakehouse, args: Arguments) -> MessageLog:
    return MessageLog(lake.spark, args.log, headers=publish.READING_HEADERS)


def _load_meter_reads(lake: Lakehouse, args: Arguments) -> DataFrame:
    return lake.spark.read.schema(ddl(tables.READ_COLUMNS)).parquet(args.reads)


def _build_consumer(args: Arguments) -> ingest.Consumer:
    return ingest.Consumer(args.group, args.partitions and tuple(args.partitions))


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _create(lake: Lakehouse, _: Arguments) -> None:
    """Create any missing schemas and tables."""
    lake.create()


def _reset(lake: Lakehouse, _: Arguments) -> None:
    """Drop and recreate all tables, deleting their data."""
    lake.drop_tables()
    lake.create()


def _load(lake: Lakehouse, args: Arguments) -> None:
    """Populate empty tables from a snapshot."""
    empty_specs = [spec for spec in EXPORT_NAMES if lake.read(spec).isEmpty()]
    Snapshot(lake.spark, args.snapshot).load_into(lake, empty_specs)
    print(f"Loaded: {', '.join(spec.name for spec in empty_specs) or 'nothing'}")


def _export(lake: Lakehouse, args: Arguments) -> None:
    """Export the stored tables to a new snapshot."""
    Snapshot(lake.spark, args.snapshot).export_from(lake)


def _status(lake: Lakehouse, _: Arguments) -> None:
    """Show the size of each table."""
    lake.inventory().show(truncate=False)


def _compact(lake: Lakehouse, args: Arguments) -> None:
    """Compact small files in a table or in selected partitions."""
    lake.table(_TABLES[args.table]).compact(args.partitions, args.file_bytes)


def _publish(lake: Lakehouse, args: Arguments) -> None:
    """Publish meter reads as events."""
    publish.publish_readings(
        lake, _load_meter_reads(lake, args), _open_message_log(lake, args), args.at
    )


def _ingest(lake: Lakehouse, args: Arguments) -> None:
    """Ingest new messages into Bronze and commit their offsets."""
    consume = ingest.drain if args.drain else ingest.ingest
    consume(lake, _open_message_log(lake, args).read(), _build_consumer(args), args.at)


def _refine(lake: Lakehouse, args: Arguments) -> None:
    """Refine Bronze into quarantine, Silver and Gold."""
    if args.landed_after is None:
        refine.refine(lake, args.at, args.late_hours)
    else:
        refine.refine_ingested_after(lake, args.landed_after, args.at, args.late_hours)


def _replay(lake: Lakehouse, args: Arguments) -> None:
    """Revalidate quarantined readings and merge the valid ones into Silver and Gold."""
    refine.replay_quarantine(lake, args.reasons, args.at).groupBy(
        "outcome"
    ).count().show()


def _train(lake: Lakehouse, args: Arguments) -> None:
    """Train, evaluate and save a model, then print its path."""
    print(
        forecast.train(lake, args.models, args.at, BoostedTrees(args.trees)).model_path
    )


def _score(lake: Lakehouse, args: Arguments) -> None:
    """Forecast each meter's next interval with a saved model."""
    forecast.score(lake, args.model, args.version, args.at)


def _promote(lake: Lakehouse, args: Arguments) -> None:
    """Train and register a model, approving it only if it outperforms the approved model."""
    training_run = forecast.train(lake, args.models, args.at, BoostedTrees(args.trees))
    registry.register(lake, training_run, args.version, args.at)


def _models(lake: Lakehouse, args: Arguments) -> None:
    """Show the registered models, newest first."""
    _write_or_show(
        lake.read(tables.MODEL_REGISTRY).orderBy("trained_at", ascending=False), args
    )


def _pin(lake: Lakehouse, args: Arguments) -> None:
    """Pin a registered model version for scoring, disabling automatic promotion."""
    registry.pin(lake, args.version)


def _unpin(lake: Lakehouse, _: Arguments) -> None:
    """Unpin the approved model so that better models can be promoted."""
    registry.unpin(lake)


def _report(lake: Lakehouse, _: Arguments) -> None:
    """Refresh the KPI and dashboard tables."""
    reporting.refresh_layer_kpis(lake)
    reporting.refresh_dashboard_tables(lake)


def _dashboard(lake: Lakehouse, args: Arguments) -> None:
    """Show dashboard panels for the fleet, last 24 hours, segments and latest forecasts."""
    for title, panel in reporting.live_panels(lake, args.at).items():
        print(title)
        panel.show(_MAX_DISPLAY_ROWS, truncate=False)


def _alerts(lake: Lakehouse, args: Arguments) -> None:
    """Show alerts for consumer lag, stalls, high quarantine rates and model drift."""
    alerts = reporting.alerts(
        lake, _open_message_log(lake, args).read(), args.group, args.at
    )
    _write_or_show(alerts.orderBy("alert", "subject"), args)


def _cycle(lake: Lakehouse, args: Arguments) -> None:
    """Ingest, refine, score and refresh the KPIs."""
    messages = _open_message_log(lake, args).read()
    operation.run_cycle(
        lake,
        messages,
        _build_consumer(args),
        args.model,
        args.version,
        args.at,
        args.late_hours,
    )


def _run_due(lake: Lakehouse, args: Arguments) -> None:
    """Run the scheduled jobs that are due; call this every few minutes."""
    scheduler = operation.Operation(
        lake,
        _load_meter_reads(lake, args),
        _open_message_log(lake, args),
        args.models,
        args.checkpoint,
        consumer=ingest.Consumer(args.group),
        learner=BoostedTrees(args.trees),
        late_after_hours=args.late_hours,
    )
    for job, outcome in scheduler.run_due(args.at).items():
        print(f"{job}: {outcome}")


def _stream_ingest(lake: Lakehouse, args: Arguments) -> None:
    """Stream the message log into Bronze."""
    messages = _open_message_log(lake, args).read_stream()
    progress = Progress(args.checkpoint, args.every)
    stream_ingest(lake, messages, _build_consumer(args), progress).awaitTermination()


def _stream_usage(lake: Lakehouse, args: Arguments) -> None:
    """Stream Bronze into quarantine, Silver and Gold."""
    bronze = lake.table(tables.BRONZE).read_stream()
    progress = Progress(args.checkpoint, args.every)
    stream_usage(lake, bronze, progress, args.late_hours).awaitTermination()


_JOBS: dict[str, tuple[Callable[[Lakehouse, Arguments], None], Sequence[str]]] = {
    "create": (_create, ()),
    "reset": (_reset, ("yes",)),
    "load": (_load, ("snapshot",)),
    "export": (_export, ("snapshot",)),
    "status": (_status, ()),
    "compact": (_compact, ("table", "partitions", "file-bytes")),
    "publish": (_publish, ("reads", "log", "at")),
    "ingest": (_ingest, ("log", "group", "partitions", "drain", "at")),
    "refine": (_refine, ("landed-after", "late-hours", "at")),
    "replay": (_replay, ("reasons", "at")),
    "train": (_train, ("models", "trees", "at")),
    "score": (_score, ("model", "version", "at")),
    "promote": (_promote, ("models", "version", "trees", "at")),
    "models": (_models, ("output",)),
    "pin": (_pin, ("version",)),
    "unpin": (_unpin, ()),
    "report": (_report, ()),
    "dashboard": (_dashboard, ("at",)),
    "alerts": (_alerts, ("log", "group", "output", "at")),
    "cycle": (
        _cycle,
        ("log", "group", "partitions", "model", "version", "late-hours", "at"),
    ),
    "run-due": (
        _run_due,
        ("reads", "log", "group", "models", "checkpoint", "trees", "late-hours", "at"),
    ),
    "stream-ingest": (
        _stream_ingest,
        ("log", "group", "partitions", "checkpoint", "every"),
    ),
    "stream-usage": (_stream_usage, ("late-hours", "checkpoint", "every")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattledger", description="Run the metering lakehouse."
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument("namespace", help="prefix of the four schemas")
        job_parser.add_argument(
            "--location", help="folder for new schemas; the warehouse by default"
        )
        for option in options:
            job_parser.add_argument(f"--{option}", **_OPTIONS[option])
        job_parser.set_defaults(at=datetime.now(UTC))

    subparsers.add_parser("plans", help="List the plans.")
    plan_parser = subparsers.add_parser(
        "plan", help="Run a plan over a snapshot folder."
    )
    plan_parser.add_argument("name", choices=all_plans(), metavar="NAME")
    plan_parser.add_argument("snapshot", help="folder of Parquet exports")
    plan_parser.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    plan_parser.add_argument(
        "--at", type=_parse_timestamp, default=DEFAULT_RUN_TIME, help="the plan's clock"
    )
    return parser


def _run_plan(spark: SparkSession, args: Arguments) -> None:
    plan = all_plans()[args.name]
    plan_kwargs = (
        {"run_at": args.at} if "run_at" in inspect.signature(plan).parameters else {}
    )
    result = plan(spark, args.snapshot, **plan_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in all_plans().items():
            print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("wattledger").setLevel(logging.INFO)
    spark = spark or build_session(f"wattledger {args.command}", dict(args.conf or ()))
    if args.command == "plan":
        _run_plan(spark, args)
    else:
        job, _ = _JOBS[args.command]
        job(Lakehouse(spark, args.namespace, args.location), args)
