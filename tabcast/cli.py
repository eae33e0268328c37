"""Command-line interface to list jobs, run a batch or streaming job, or merge a delivery."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace

from pyspark.sql import SparkSession

from tabcast.plans.deliveries.monthly_counts import merge_sales_delivery
from tabcast.plans.registry import all_jobs
from tabcast.session import build_session, build_local_session
from tabcast.sources.outputs import JobOutputs
from tabcast.sources.tables import read_table
from tabcast.streaming.jobs import read_table_stream
from tabcast.streaming.passengers import score_arriving_passengers
from tabcast.streaming.sales import (
    collect_unusual_sales,
    track_forecast_inputs,
    track_shop_revenue,
)

# Streaming job name -> (job builder, streaming source table, static tables).
_STREAMS = {
    "shop_revenue": (track_shop_revenue, "daily_sales", ["shops"]),
    "unusual_sales": (collect_unusual_sales, "daily_sales", ["shops", "item_catalog"]),
    "forecast_inputs": (track_forecast_inputs, "daily_sales", ["forecast_keys"]),
    "survival_scores": (
        score_arriving_passengers,
        "passengers_test",
        ["passengers_train"],
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabcast").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="folder with the input tables")
    common.add_argument("--out", required=True, help="folder for the results")
    common.add_argument(
        "--cores", type=int, help="run on this machine alone, with so many cores"
    )
    tunable = argparse.ArgumentParser(add_help=False, parents=[common])
    tunable.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    parser = argparse.ArgumentParser(prog="tabcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe the jobs").set_defaults(
        command=_list_jobs
    )

    run = subparsers.add_parser(
        "run", parents=[tunable], help="run a job and store its result"
    )
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.set_defaults(command=_run_job)

    stream = subparsers.add_parser(
        "stream", parents=[tunable], help="process arriving files"
    )
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--follow", action="store_true", help="keep waiting for further files"
    )
    stream.set_defaults(command=_run_stream)

    merge = subparsers.add_parser(
        "merge",
        parents=[common],
        help="add a delivery of daily_sales to the monthly counts",
    )
    merge.add_argument("delivery_id")
    merge.set_defaults(command=_merge)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        defaults = "".join(
            f" [{key}={value}]" for key, value in _get_tunable_parameters(job).items()
        )
        print(f"{name}{defaults}\n    {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.job]
    parameters = _parse_parameters(job, arguments.set)
    spark = _create_session(arguments)
    if "out_dir" in inspect.signature(job).parameters:
        job(spark, arguments.data, out_dir=arguments.out, **parameters).show()
    else:
        result = job(spark, arguments.data, **parameters)
        JobOutputs(spark, arguments.out).write_table(arguments.job, result).show()


def _run_stream(arguments: argparse.Namespace) -> None:
    build_job, source_table, static_tables = _STREAMS[arguments.job]
    parameters = _parse_parameters(build_job, arguments.set)
    spark = _create_session(arguments)
    static_dfs = [read_table(spark, arguments.data, name) for name in static_tables]
    stream_df = read_table_stream(spark, arguments.landing, source_table)
    job = build_job(stream_df, *static_dfs, arguments.out, **parameters)
    if arguments.follow:
        job.start()
        job.spark.streams.awaitAnyTermination()
    else:
        job.catch_up().show()


def _merge(arguments: argparse.Namespace) -> None:
    sales = read_table(_create_session(arguments), arguments.data, "daily_sales")
    is_new = merge_sales_delivery(arguments.out, arguments.delivery_id, sales)
    print(
        f"{arguments.delivery_id} {'is now merged' if is_new else 'was merged before'}"
    )


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_local_session(arguments.cores) if arguments.cores else build_session()


def _get_defaults(job: Callable) -> dict[str, object]:
    return {name: p.default for name, p in inspect.signature(job).parameters.items()}


def _get_tunable_parameters(job: Callable) -> dict[str, object]:
    """Map ``--set`` parameters to their defaults, keying dataclass fields as ``settings.field``."""
    parameters = {}
    for name, default in _get_defaults(job).items():
        if is_dataclass(default):
            parameters |= {
                f"{name}.{field}": value for field, value in asdict(default).items()
            }
        elif isinstance(default, int | float | str):
            parameters[name] = default
        elif isinstance(default, tuple) and all(
            isinstance(part, str) for part in default
        ):
            parameters[name] = default
    return parameters


def _parse_parameters(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    defaults = _get_tunable_parameters(job)
    overrides = {}
    for assignment in assignments:
        key, _, raw_value = assignment.partition("=")
        name, _, field = key.partition(".")
        try:
            value_type = type(defaults[key])
            value = (
                tuple(raw_value.split(","))
                if value_type is tuple
                else value_type(raw_value)
            )
            settings = overrides.get(name, _get_defaults(job)[name])
            overrides[name] = replace(settings, **{field: value}) if field else value
        except (KeyError, ValueError):
            raise SystemExit(
                f"Cannot set {assignment}; the parameters are {defaults}"
            ) from None
    return overrides
