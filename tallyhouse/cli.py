"""Command-line interface: ``python -m tallyhouse <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse import lasting
from tallyhouse.dashboard import views
from tallyhouse.dashboard.requests import answer_requests
from tallyhouse.dataset import SalesData
from tallyhouse.intake.exports import load_exports
from tallyhouse.operators.ordering import sort_by_key
from tallyhouse.plans.cleaning_job import run_cleaning
from tallyhouse.plans.consolidation import consolidate_orders
from tallyhouse.plans.full_refresh import FullRefresh
from tallyhouse.plans.repair_job import run_repair
from tallyhouse.plans.reporting_job import run_reporting
from tallyhouse.registry import all_queries
from tallyhouse.schemas import REPORT_REQUESTS, REPORTS
from tallyhouse.session import get_session
from tallyhouse.sources.csv_files import InputError, write_csv
from tallyhouse.sources.json_files import write_json_records
from tallyhouse.sources.parquet_files import read_parquet, store_parquet
from tallyhouse.sources.report_store import ReportError, ReportStore

HEADLINE = "headline"
MAX_DISPLAY_ROWS = 100

_WRITERS = {"parquet": store_parquet, "csv": write_csv, "json": write_json_records}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        options.run(options)
    except (FileNotFoundError, InputError, ReportError) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Clean sales data and report on it, with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, handler, *parents):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--out",
        help="a new folder for the whole result; without it the first rows are shown",
    )
    output_parser.add_argument("--format", choices=_WRITERS, default="parquet")

    clean_parser = add_command("clean", _clean)
    clean_parser.add_argument("raw_dir", help="holds customers.csv and orders.csv")
    clean_parser.add_argument("clean_dir")

    report_parser = add_command("report", _report)
    report_parser.add_argument("clean_dir")
    report_parser.add_argument("catalogue_dir", help="holds products.csv")
    report_parser.add_argument("report_dir")

    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument(
        "root", help="holds the three CSV inputs in its folder raw"
    )
    refresh_parser.add_argument(
        "--rebuild", action="store_true", help="also redo stages that are up to date"
    )

    view_parser = add_command("view", _view, output_parser)
    view_parser.add_argument("report_dir")
    view_parser.add_argument("name", choices=[*REPORTS, HEADLINE])
    view_parser.add_argument(
        "--start", help="first month of monthly_revenue, as YYYY-MM"
    )
    view_parser.add_argument("--end", help="last month of monthly_revenue, as YYYY-MM")
    view_parser.add_argument("--search", help="part of a name in top_customers")
    view_parser.add_argument(
        "--sort",
        choices=views.SORT_KEYS,
        default="total_spend",
        help="sort key of top_customers",
    )
    view_parser.add_argument("--direction", choices=views.DIRECTIONS)

    answer_parser = add_command("answer", _answer, output_parser)
    answer_parser.add_argument("report_dir")
    answer_parser.add_argument("requests", help="a Parquet table of dashboard requests")

    load_parser = add_command("load", _load)
    load_parser.add_argument(
        "raw_dir", help="holds customers.csv, orders.csv and products.csv"
    )
    load_parser.add_argument("data_dir", help="gets the three Parquet tables")

    for name, handler in (("consolidate", _consolidate), ("repair", _repair)):
        job_parser = add_command(name, handler)
        job_parser.add_argument("data_dir", help="holds the Parquet tables")
        job_parser.add_argument("out_dir")

    for name, handler, jobs in (
        ("merge", _merge, lasting.MERGE_TARGETS),
        ("stream", _stream, lasting.STREAMING_JOBS),
    ):
        job_parser = add_command(name, handler, output_parser)
        job_parser.add_argument("name", choices=jobs)
        job_parser.add_argument(
            "data_dir", help="holds the Parquet tables to start from"
        )
        job_parser.add_argument(
            "arrivals", help="a Parquet table or folder with the new rows"
        )
        job_parser.add_argument(
            "state_dir", help="where the job keeps its tables from one run to the next"
        )

    query_parser = add_command("query", _query, output_parser)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir", help="holds the Parquet tables")

    add_command("queries", _queries)
    return parser


def _clean(options: argparse.Namespace) -> None:
    """Clean the raw customer and order exports."""
    run_cleaning(get_session(), options.raw_dir, options.clean_dir)


def _report(options: argparse.Namespace) -> None:
    """Build the four reports from the clean tables."""
    run_reporting(
        get_session(), options.clean_dir, options.catalogue_dir, options.report_dir
    )


def _refresh(options: argparse.Namespace) -> None:
    """Run the cleaning and reporting stages, resuming where a previous run stopped."""
    FullRefresh(get_session(), options.root).run(options.rebuild)


def _view(options: argparse.Namespace) -> None:
    """Show a stored report, filtered and sorted, or the headline totals."""
    store = ReportStore(get_session(), options.report_dir)
    df = (
        views.compute_headline_totals(store.load_all())
        if options.name == HEADLINE
        else store.load(options.name)
    )
    if options.name == "monthly_revenue":
        df = views.filter_revenue_by_month_range(df, options.start, options.end)
    if options.name == "top_customers":
        df = views.sort_customers(
            views.search_customers(df, options.search), options.sort, options.direction
        )
    else:
        df = sort_by_key(df)
    _write_or_show(df, options)


def _answer(options: argparse.Namespace) -> None:
    """Answer a table of dashboard requests from the stored reports."""
    requests = read_parquet(get_session(), [options.requests], REPORT_REQUESTS)
    _write_or_show(answer_requests(requests, options.report_dir), options)


def _load(options: argparse.Namespace) -> None:
    """Load the three CSV exports into the Parquet tables that the other commands read."""
    load_exports(get_session(), options.raw_dir, options.data_dir)


def _consolidate(options: argparse.Namespace) -> None:
    """Build one clean order table from the raw export, update feed, shop files and web orders."""
    data = SalesData(get_session(), options.data_dir)
    consolidate_orders(
        data.raw_orders,
        data.order_updates,
        data.order_files,
        data.web_orders,
        options.out_dir,
    )


def _repair(options: argparse.Namespace) -> None:
    """Repair invalid keys, deduplicate the orders and write the result."""
    data = SalesData(get_session(), options.data_dir)
    run_repair(data.orders, data.customers, data.products, options.out_dir)


def _merge(options: argparse.Namespace) -> None:
    """Merge a batch of changes or incoming files into a stored table."""
    data = SalesData(get_session(), options.data_dir)
    _write_or_show(
        lasting.merge(options.name, data, options.arrivals, options.state_dir), options
    )


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job until it has processed all new files in a directory."""
    data = SalesData(get_session(), options.data_dir)
    _write_or_show(
        lasting.catch_up(options.name, data, options.arrivals, options.state_dir),
        options,
    )


def _query(options: argparse.Namespace) -> None:
    """Run a named query on a directory of Parquet tables."""
    _write_or_show(
        all_queries()[options.name](get_session(), options.data_dir), options
    )


def _queries(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.out:
        _WRITERS[options.format](df, options.out, "errorifexists")
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=60)
