"""The command line: load or import orders, show the dashboard, look them up or run any job."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs import discover_jobs
from orderloom.plans.imports import import_lines
from orderloom.plans.kpis import TOP_LIMIT, all_kpis
from orderloom.plans.load import append_export, landed, replace_store
from orderloom.plans.lookups import find_orders, update_index
from orderloom.plans.maintenance import upsert_export
from orderloom.session import build_session
from orderloom.sources.csv_export import CsvExport, ExportError
from orderloom.sources.json_lines import read_numbered_lines
from orderloom.sources.store import OrderStore
from orderloom.sources.workspace import save

_FILTER_ARGS = ("status", "state", "city", "category", "bought_from", "bought_before")
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    arguments = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    try:
        for step in arguments.steps:
            step(spark, arguments)
    except ExportError as error:
        raise SystemExit(str(error)) from error


def _run_load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    source = CsvExport(arguments.source, time_format=arguments.time_format)
    store = OrderStore(spark, arguments.store)
    with landed(spark, source) as export:
        if arguments.mode == "replace":
            print(replace_store(store, export))
        elif arguments.mode == "append":
            print(append_export(store, export))
        else:
            upsert_export(store, export).groupBy("action").count().show()
    update_index(store)


def _run_import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    store = OrderStore(spark, arguments.store)
    import_lines(store, read_numbered_lines(spark, arguments.source)).groupBy(
        "outcome"
    ).count().show()
    update_index(store)


def _run_dashboard(spark: SparkSession, arguments: argparse.Namespace) -> None:
    orders = _open_existing_store(spark, arguments.store).read()
    for name, kpi_df in all_kpis(orders, arguments.limit).items():
        print(name)
        kpi_df.show(max(arguments.limit, _MAX_DISPLAY_ROWS), truncate=False)


def _run_find(spark: SparkSession, arguments: argparse.Namespace) -> None:
    filters = {name: getattr(arguments, name) for name in _FILTER_ARGS}
    matching_orders = find_orders(
        _open_existing_store(spark, arguments.store), **filters
    )
    _save_if_requested(matching_orders, arguments).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.name]
    result = job(spark, arguments.data, **_parse_job_options(job, arguments.set))
    _save_if_requested(result, arguments).show(_MAX_DISPLAY_ROWS)


def _save_if_requested(result: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    return save(result, arguments.result) if arguments.result else result


def _parse_job_options(job: Callable, settings: Sequence[str]) -> dict[str, str | int]:
    """Parse ``name=value`` strings into job kwargs, casting to int where the default is an int."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    defaults = {parameter.name: parameter.default for parameter in parameters}
    options = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"the job has no option {name!r}; it takes {list(defaults)}"
            )
        options[name] = int(value) if isinstance(defaults[name], int) else value
    return options


def _open_existing_store(spark: SparkSession, root: str) -> OrderStore:
    store = OrderStore(spark, root)
    if not store.exists():
        raise SystemExit(f"nothing has been loaded into {root}")
    return store


def _build_parser() -> argparse.ArgumentParser:
    store_args, load_args, dashboard_args, job_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    store_args.add_argument("--store", required=True, help="folder of the order store")
    load_args.add_argument(
        "--source", required=True, help="folder with the five CSV sources"
    )
    load_args.add_argument(
        "--mode", choices=["replace", "append", "upsert"], default="replace"
    )
    load_args.add_argument(
        "--time-format", help="Spark datetime pattern, if dates are not ISO text"
    )
    dashboard_args.add_argument(
        "--limit", type=int, default=TOP_LIMIT, help="rows per revenue ranking"
    )
    job_args.add_argument(
        "--data", required=True, help="folder of <table>.parquet entries"
    )
    job_args.add_argument(
        "--set", nargs="+", default=[], metavar="NAME=VALUE", help="job options"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--result", help="new folder for the whole result, as Parquet"
    )

    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, help_text: str, parents: list, *steps: Callable):
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(steps=steps)
        return subparser

    add_command(
        "run",
        "load, then show the dashboard",
        [load_args, store_args, dashboard_args],
        _run_load,
        _run_dashboard,
    )
    add_command(
        "load", "load a CSV export into the store", [load_args, store_args], _run_load
    )
    add_command(
        "dashboard",
        "show the five KPIs of the store",
        [store_args, dashboard_args],
        _run_dashboard,
    )
    import_parser = add_command(
        "import", "insert documents from JSON lines", [store_args], _run_import
    )
    import_parser.add_argument(
        "--source", required=True, help="file or folder of JSON lines"
    )
    find_parser = add_command(
        "find", "look up stored orders", [store_args, output_args], _run_find
    )
    for filter_name in _FILTER_ARGS:
        find_parser.add_argument(f"--{filter_name.replace('_', '-')}")
    job_parser = add_command("job", "run a job on a folder of Parquet tables", [], _job)
    job_subparsers = job_parser.add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, job in sorted(discover_jobs().items()):
        help_text = job.__doc__
        job_subparsers.add_parser(
            name, help=help_text, description=help_text, parents=[job_args, output_args]
        )
    return parser
