"""Command-line interface. See ``python -m ticklake --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession

from ticklake import dashboard, maintenance
from ticklake.functions.wire import VERSION_FIELDS
from ticklake.operators.refine import QUALITY_GATES
from ticklake.plans.catalog import discover_jobs
from ticklake.producer import publish
from ticklake.registry import LOG_ORDER, SchemaRegistry
from ticklake.schemas import as_schema
from ticklake.session import build_session
from ticklake.sources.datasets import read_dataset
from ticklake.sources.lake import FORMATS, Lake
from ticklake.sources.topics import FileTopic, KafkaTopic, Topic
from ticklake.streaming.ingest import start_ingest
from ticklake.streaming.job import AVAILABLE_NOW, DEFAULT_TRIGGER

_TOPIC_HELP = "a folder of Parquet files, or kafka://host:port/name with connector options as its query string"
_DATA_HELP = "the folder with the input datasets"
_LAKE_HELP = "the folder with the layers, the registry and the checkpoint"


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Return a Kafka topic for a ``kafka://`` address, or a file-backed topic for a folder path."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FileTopic(spark, address)
    return KafkaTopic(
        spark, url.netloc, url.path.lstrip("/"), options=dict(parse_qsl(url.query))
    )


def _open_file_lake(spark: SparkSession, root: str) -> Lake:
    lake = Lake(spark, root)
    if lake.table_format == "delta":
        raise SystemExit(
            "this command works on a table's files, which Delta manages itself"
        )
    return lake


def _jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run a ready-made job over the input datasets."""
    job = discover_jobs()[args.job]
    options = {"output_dir": args.output_dir} if args.output_dir else {}
    if not options.keys() <= inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.job} keeps no tables; use --save to store its result")
    result_df = job(build_session(), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False)


def _publish(args: argparse.Namespace) -> None:
    """Replay the tick history onto a topic."""
    spark = build_session()
    ticks_df = read_dataset(spark, args.data_dir, "tick_history")
    ratings_df = (
        read_dataset(spark, args.data_dir, "symbol_ratings")
        if args.schema_version == "v2"
        else None
    )
    sent_count = publish(
        ticks_df,
        open_topic(spark, args.topic),
        args.schema_version,
        ratings_df,
        args.malformed_every,
    )
    print(f"sent {sent_count} messages")


def _ingest(args: argparse.Namespace) -> None:
    """Stream a topic into a lake and register new fields, continuing where the last run stopped."""
    spark = build_session()
    start_ingest(
        open_topic(spark, args.topic),
        Lake(spark, args.lake, table_format=args.format),
        f"{args.lake}/checkpoint",
        args.trigger,
        gate=QUALITY_GATES[args.gate],
        registry_path=f"{args.lake}/registry",
    ).awaitTermination()


def _monitor(args: argparse.Namespace) -> None:
    """Show a lake's figures and its newest rows, rejects and schema changes."""
    spark = build_session()
    if args.preview:
        panels = dashboard.preview_latest(_open_file_lake(spark, args.lake))
    else:
        change_log_df = SchemaRegistry(spark, f"{args.lake}/registry").change_log()
        panels = dashboard.build_dashboard(
            Lake(spark, args.lake), change_log_df, LOG_ORDER
        )
    for name, panel_df in panels.items():
        print(name)
        panel_df.show(args.rows, truncate=False)


def _reprocess(args: argparse.Namespace) -> None:
    """Move the dead letters whose only fault is a quoted price into silver. Stop the ingest first."""
    maintenance.reprocess_dead_letters(Lake(build_session(), args.lake)).groupBy(
        "status"
    ).count().show()


def _rebuild(args: argparse.Namespace) -> None:
    """Derive silver and the dead letters from bronze again. Stop the ingest first."""
    lake = Lake(build_session(), args.lake)
    maintenance.rebuild_from_bronze(lake.bronze.read(), lake, QUALITY_GATES[args.gate])


def _promote(args: argparse.Namespace) -> None:
    """Give payload fields a column in every layer, for stored and for future messages. Stop the ingest first."""
    lake = Lake(build_session(), args.lake)
    maintenance.backfill_fields(lake, as_schema(args.fields))


def _convert(args: argparse.Namespace) -> None:
    """Move a lake to another table format, in which the ingest then continues. Stop the ingest first."""
    maintenance.convert(Lake(build_session(), args.lake), args.format)


def _compact(args: argparse.Namespace) -> None:
    """Merge what a lake has gained since its last compaction into few large files. Stop the ingest first."""
    for table in _open_file_lake(build_session(), args.lake).tables:
        file_count = (
            maintenance.compact(table, whole=args.whole)
            .groupBy()
            .sum("files")
            .first()[0]
        )
        print(f"{table.location().path}: compacted {file_count or 0} files")


def _export(args: argparse.Namespace) -> None:
    """Copy a lake's layers, with their partitions, into another format."""
    for name, table in Lake(build_session(), args.lake).layers.items():
        table.read().write.format(args.format).partitionBy(*table.partition_by).save(
            f"{args.target}/{name}"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``action`` to a handler that takes the parsed arguments."""
    parser = argparse.ArgumentParser(
        prog="ticklake", description="Ingest, monitor and analyse a tick feed."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, **positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for arg_name, help_text in positionals.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    add_command("jobs", _jobs)

    run = add_command("run", _run)
    run.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="a name that the jobs command lists",
    )
    run.add_argument("data_dir", help=_DATA_HELP)
    run.add_argument(
        "--output-dir", help="where the job keeps its tables and checkpoint"
    )
    run.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    run.add_argument("--rows", type=int, default=20, help="how many rows to show")

    replay = add_command("publish", _publish, data_dir=_DATA_HELP, topic=_TOPIC_HELP)
    replay.add_argument("--schema-version", choices=VERSION_FIELDS, default="v1")
    replay.add_argument(
        "--malformed-every",
        type=int,
        help="corrupt one message in this many, as a drill",
    )

    ingest = add_command("ingest", _ingest, topic=_TOPIC_HELP, lake=_LAKE_HELP)
    ingest.add_argument(
        "--trigger",
        default=DEFAULT_TRIGGER,
        help=f"an interval, or {AVAILABLE_NOW} to catch up once",
    )
    ingest.add_argument(
        "--gate",
        choices=QUALITY_GATES,
        default="filter",
        help="what a message must pass to reach silver",
    )
    ingest.add_argument(
        "--format",
        choices=FORMATS,
        help="the table format of a new lake; parquet by default",
    )

    monitor = add_command("monitor", _monitor, lake=_LAKE_HELP)
    monitor.add_argument(
        "--rows", type=int, default=500, help="how many rows of each panel to show"
    )
    monitor.add_argument(
        "--preview",
        action="store_true",
        help="show only the newest rows of the five newest files",
    )

    add_command("reprocess", _reprocess, lake=_LAKE_HELP)
    add_command(
        "promote",
        _promote,
        lake=_LAKE_HELP,
        fields="names and types, such as 'route_code string'",
    )
    add_command("convert", _convert, lake=_LAKE_HELP).add_argument(
        "format", choices=FORMATS
    )

    rebuild = add_command("rebuild", _rebuild, lake=_LAKE_HELP)
    rebuild.add_argument(
        "--gate",
        choices=QUALITY_GATES,
        default="filter",
        help="what a message must pass to reach silver",
    )

    compact = add_command("compact", _compact, lake=_LAKE_HELP)
    compact.add_argument(
        "--whole",
        action="store_true",
        help="rewrite all loads, so that older folders can go",
    )

    export = add_command(
        "export", _export, lake=_LAKE_HELP, target="a new folder for the copies"
    )
    export.add_argument(
        "--format",
        default="parquet",
        help="any that the session can write, such as delta or orc",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ticklake").setLevel(logging.INFO)
    args.action(args)
