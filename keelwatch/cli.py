"""Command-line interface for running batch jobs, streaming jobs, reports and queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from keelwatch.churn.models import FOREST_PARTITIONS
from keelwatch.config import DEFAULT_AS_OF, DEFAULT_SCORING, DEFAULT_SEED, ScoringConfig
from keelwatch.deployment import BATCH_JOBS, STREAMS, Deployment
from keelwatch.errors import KeelwatchError
from keelwatch.plans import layers, reporting
from keelwatch.queries.index import all_queries
from keelwatch.runtime import session_builder
from keelwatch.sources.demo import generate_tables
from keelwatch.sources.extracts import Extracts
from keelwatch.sources.schemas import RAW_TABLES
from keelwatch.sources.warehouse import LAYERS, Warehouse

log = logging.getLogger("keelwatch")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.command(session_builder().getOrCreate(), arguments)
    except KeelwatchError as error:
        log.error("%s", error)
        return 1
    return 0


def _run_batch_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    BATCH_JOBS[arguments.name](_build_deployment(spark, arguments))


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    STREAMS[arguments.name](
        _build_deployment(spark, arguments), arguments.every
    ).awaitTermination()


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = all_queries()[arguments.name]
    query_params = inspect.signature(query).parameters
    if arguments.scoring and "config" not in query_params:
        raise KeelwatchError(f"{arguments.name} takes no scoring settings")
    options = {"as_of": arguments.as_of, "config": arguments.scoring}
    query_kwargs = {
        name: value for name, value in options.items() if value and name in query_params
    }
    _show_or_save(query(spark, arguments.input, **query_kwargs), arguments.output)


def _run_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = _build_warehouse(spark, arguments)
    report_filter = _build_selection(arguments)
    _show_or_save(
        reporting.build_gold_report(warehouse, arguments.name, report_filter),
        arguments.output,
    )


def _write_report_pack(spark: SparkSession, arguments: argparse.Namespace) -> None:
    reporting.write_report_pack(
        _build_warehouse(spark, arguments), arguments.name, _build_selection(arguments)
    )


def _run_retune(spark: SparkSession, arguments: argparse.Namespace) -> None:
    changes_df = layers.publish_retuned_scores(
        _build_warehouse(spark, arguments), arguments.scoring
    )
    _show_or_save(changes_df, arguments.output)


def _drop_tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    tables = [(arguments.layer, name) for name in arguments.tables]
    layers.retire_tables(_build_warehouse(spark, arguments), tables).show(
        100, truncate=False
    )


def _show_or_save(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _generate_raw_data(spark: SparkSession, arguments: argparse.Namespace) -> None:
    tables = generate_tables(spark, arguments.accounts, arguments.as_of, arguments.seed)
    for spec, df in zip(RAW_TABLES, tables):
        df.write.parquet(Extracts(spark, arguments.output).path(spec))


def _build_deployment(spark: SparkSession, arguments: argparse.Namespace) -> Deployment:
    warehouse = Warehouse.prefixed(
        spark, arguments.output, arguments.prefix, arguments.buckets
    )
    extracts = Extracts(spark, arguments.input)
    options = arguments.scoring, arguments.first_night, arguments.forest_partitions
    return Deployment(extracts, warehouse, arguments.as_of, *options)


def _build_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    return Warehouse.prefixed(spark, arguments.warehouse, arguments.prefix)


def _build_selection(arguments: argparse.Namespace) -> reporting.ReportFilter:
    filter_values = arguments.segment, arguments.plan, arguments.region, arguments.band
    return reporting.ReportFilter(*filter_values, arguments.account)


def _load_scoring_config(path: str) -> ScoringConfig:
    try:
        return ScoringConfig(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="keelwatch", description="Account health analytics."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, choices: dict | None = None
    ):
        epilog_lines = (
            f"  {key:32}{_get_help_text(choice)}"
            for key, choice in (choices or {}).items()
        )
        command_parser = subparsers.add_parser(
            name,
            help=help_text,
            epilog="\n".join(epilog_lines),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command_parser.set_defaults(command=handler)
        if choices:
            command_parser.add_argument(
                "name", choices=choices, metavar="NAME", help="one of those below"
            )
            command_parser.add_argument(
                "--input", required=True, help="folder of source extracts"
            )
        return command_parser

    run = add_command("run", _run_batch_job, "run a batch job", BATCH_JOBS)
    stream = add_command("stream", _run_stream, "run a streaming job", STREAMS)
    stream.add_argument("--every", help="batch interval; without it, catch up and stop")
    for subparser in (run, stream):
        subparser.add_argument(
            "--output", required=True, help="location of the warehouse"
        )
        subparser.add_argument(
            "--as-of", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
        )
        subparser.add_argument(
            "--prefix", default="", help="put in front of the layers' names"
        )
        subparser.add_argument(
            "--buckets", type=int, help="parts of a new keyed table; default: cores"
        )
        subparser.add_argument(
            "--scoring",
            type=_load_scoring_config,
            default=DEFAULT_SCORING,
            help="JSON file of settings",
        )
        subparser.set_defaults(first_night=None, forest_partitions=FOREST_PARTITIONS)
    run.add_argument(
        "--first-night", type=date.fromisoformat, help="of `nights`; default: as-of"
    )
    run.add_argument(
        "--forest-partitions", type=int, help="tasks that train the churn forest"
    )

    report = add_command(
        "report", _run_report, "show or save a report on the stored scores"
    )
    report.add_argument("name", choices=reporting.REPORT_NAMES)
    pack = add_command(
        "pack", _write_report_pack, "write the morning reports on the stored scores"
    )
    pack.add_argument("name", help="the pack's folder below reports/packs")
    for subparser in (report, pack):
        for option in ("--segment", "--plan", "--region", "--band"):
            subparser.add_argument(
                option, action="append", default=[], help="may be repeated"
            )
        subparser.add_argument("--account", help="account name for the detail report")
    retune = add_command(
        "retune", _run_retune, "publish gold under new settings; show call list changes"
    )
    retune.add_argument(
        "--scoring", type=_load_scoring_config, required=True, help="JSON file"
    )
    drop = add_command("drop", _drop_tables, "drop stored tables")
    drop.add_argument("layer", choices=LAYERS)
    drop.add_argument("tables", nargs="+", metavar="TABLE")
    for subparser in (report, pack, retune, drop):
        subparser.add_argument(
            "--warehouse", required=True, help="location of the warehouse"
        )
        subparser.add_argument(
            "--prefix", default="", help="put in front of the layers' names"
        )

    query = add_command(
        "query", _run_query, "show or save the result of a query", all_queries()
    )
    query.add_argument(
        "--scoring", type=_load_scoring_config, help="JSON file of settings"
    )
    for subparser in (query, report, retune):
        subparser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
    generate = add_command(
        "generate", _generate_raw_data, "write made-up extracts for a demonstration"
    )
    generate.add_argument("--output", required=True, help="folder for the new extracts")
    generate.add_argument("--accounts", type=int, default=500)
    generate.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for subparser in (query, generate):
        subparser.add_argument(
            "--as-of",
            default=DEFAULT_AS_OF,
            type=date.fromisoformat,
            metavar="YYYY-MM-DD",
        )
    return parser


def _get_help_text(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("%", "%%")
