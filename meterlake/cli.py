"""The command line: build the layers, report on them, and run saved queries and jobs."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from meterlake.operators.quality import building_checks, ticket_checks
from meterlake.plans import (
    adhoc,
    building_analyses,
    buildings_layer,
    context_layer,
    household_layer,
)
from meterlake.queries.catalog import get_saved_queries
from meterlake.queries.inputs import BASELINE_YEAR, REPORT_YEAR
from meterlake.queries.settings import format_default_settings, parse_settings
from meterlake.rules import DEFAULT_RULES, Rules
from meterlake.session import build_session
from meterlake.sources.store import GRAINS, Store


def _output_result(result_df: DataFrame, name: str, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(f"{args.output}/{name}")
    else:
        print(name)
        result_df.show(args.rows, truncate=False)


def _apply_rule_overrides(rules: Rules, args: Namespace) -> Rules:
    if args.tariff is not None:
        rules = replace(rules, tariff_eur_per_kwh=args.tariff)
    if args.peak_hours:
        first_hour, last_hour = args.peak_hours
        rules = replace(rules, peak_first_hour=first_hour, peak_last_hour=last_hour)
    return rules


def _build_household(args: Namespace) -> None:
    """Build the household layer from semicolon-separated minute files."""
    rules = _apply_rule_overrides(DEFAULT_RULES, args)
    household_layer.build_household_layer(
        build_session(), args.input, args.store, rules
    )


def _build_buildings(args: Namespace) -> None:
    """Build the buildings layer from a folder of wide meter files and metadata."""
    buildings_layer.build_buildings_layer(
        build_session(), args.input, args.store, args.metadata
    )


def _load_context(args: Namespace) -> None:
    """Load ticket and measure CSV files beside the buildings layer."""
    spark = build_session()
    context_layer.load_context_layer(
        spark,
        args.tickets,
        args.measures,
        args.store,
        args.as_of,
        args.targets,
        args.requests,
    )


def _update_rules(args: Namespace) -> None:
    """Republish the household layer under a new tariff or peak hours."""
    spark = build_session()
    rules = _apply_rule_overrides(
        household_layer.open_household_layer(spark, args.store).rules, args
    )
    _output_result(
        household_layer.republish_with_rules(spark, args.store, rules),
        "rule_change",
        args,
    )


def _run_household_reports(args: Namespace) -> None:
    """Run the seven stock reports on the household layer."""
    reports = household_layer.stock_reports(build_session(), args.store, args.year)
    for name, report_df in reports.items():
        _output_result(report_df, name, args)


def _run_building_reports(args: Namespace) -> None:
    """Run the ten stock reports on the buildings, goals and tickets in a store."""
    spark = build_session()
    reports = building_analyses.stock_reports(
        spark,
        args.store,
        range(args.baseline_year, args.year + 1),
        context_layer.read_targets(spark, args.targets) if args.targets else None,
        names=args.report,
        usage=args.usage,
        site_id=args.site,
        priorities=args.priority,
        meter_store=Store(spark, args.meter_store) if args.meter_store else None,
    )
    for name, report_df in reports.items():
        _output_result(report_df, name, args)


def _run_quality_checks(args: Namespace) -> None:
    """Run the quality checks of the layers in a store."""
    stored_layers = adhoc.publish_stored_layers(build_session(), args.store)
    layers = {layer.name: layer for layer in stored_layers}
    if household := layers.get(household_layer.NAME):
        _output_result(
            household_layer.check_household_layer(household), "household_checks", args
        )
    if buildings := layers.get(buildings_layer.LAYER_NAME):
        dim_building = buildings["dim_building"]
        _output_result(
            building_checks(buildings["stg_meter_readings"], dim_building),
            "buildings_checks",
            args,
        )
        if context := layers.get(context_layer.NAME):
            _output_result(
                ticket_checks(context["work_orders"], dim_building),
                "context_checks",
                args,
            )


def _run_sql(args: Namespace) -> None:
    """Run a read-only SQL query over the layers in a store."""
    spark = build_session()
    adhoc.publish_stored_layers(spark, args.store)
    _output_result(adhoc.run_read_only(spark, args.statement), "result", args)


def _run_query(args: Namespace) -> None:
    """Run a saved query or job over a built store or a folder of input tables."""
    query = get_saved_queries().get(args.name)
    if query is None:
        raise ValueError(f"There is no saved query {args.name}; see the list command")
    if args.store and "store" not in inspect.signature(query).parameters:
        raise ValueError(f"{args.name} takes no store")
    options = parse_settings(query, args.set)
    spark = build_session()
    if args.store:
        options["store"] = Store(spark, args.store, args.grain)
    _output_result(query(spark, args.data_dir, **options), args.name, args)


def _compact_tables(args: Namespace) -> None:
    """Merge the small folders that loads and streams have appended to a store's tables."""
    store = Store(build_session(), args.store)
    if not store.version:
        raise FileNotFoundError(f"There is no store in {args.store}")
    with store.transaction() as txn:
        rewritten_counts = {table: txn.compact(table) for table in txn.tables}
    for table, row_count in rewritten_counts.items():
        print(f"{table:32}{row_count} rows rewritten")


def _list_unused_folders(args: Namespace) -> None:
    """List the folders in a store that no table uses any more."""
    for folder in Store(build_session(), args.store).unused_folders():
        print(folder)


def _list_queries(_: Namespace) -> None:
    """List the saved queries and jobs, with their settings and defaults."""
    for name, query in get_saved_queries().items():
        print(f"{name:32}{query.__doc__}")
        for setting in format_default_settings(query):
            print(f"{'':34}--set {setting}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="meterlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, positionals: str, *parents: ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        for argument in positionals.split():
            subparser.add_argument(argument)
        subparser.set_defaults(run=handler)
        return subparser

    output_options = ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", help="write whole results as Parquet below this folder"
    )
    output_options.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )
    rule_options = ArgumentParser(add_help=False)
    rule_options.add_argument("--tariff", type=float, help="EUR per kWh")
    rule_options.add_argument(
        "--peak-hours", type=int, nargs=2, metavar=("FIRST", "LAST")
    )

    add_command("build-household", _build_household, "input store", rule_options)
    buildings_parser = add_command("build-buildings", _build_buildings, "input store")
    buildings_parser.add_argument(
        "--metadata", help="default: metadata.csv in the input folder"
    )
    context_parser = add_command(
        "load-context", _load_context, "tickets measures store"
    )
    context_parser.add_argument(
        "--targets", help="a CSV file of site_id and target_eui"
    )
    context_parser.add_argument(
        "--requests", help="a CSV file of the help desk's service requests"
    )
    context_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today()
    )
    add_command("change-rules", _update_rules, "store", rule_options, output_options)
    reports_parser = add_command(
        "reports", _run_household_reports, "store", output_options
    )
    reports_parser.add_argument("--year", type=int, help="read only this year")
    analyses_parser = add_command(
        "building-reports", _run_building_reports, "store", output_options
    )
    analyses_parser.add_argument(
        "--report", action="append", choices=building_analyses.REPORT_KEYS
    )
    analyses_parser.add_argument("--baseline-year", type=int, default=BASELINE_YEAR)
    analyses_parser.add_argument("--year", type=int, default=REPORT_YEAR)
    analyses_parser.add_argument(
        "--targets", help="a CSV file; default: the targets in the store"
    )
    analyses_parser.add_argument("--usage", help="of the hourly profile")
    analyses_parser.add_argument("--site", help="of the monthly trend")
    analyses_parser.add_argument(
        "--priority", action="append", help="of the tickets' consumption"
    )
    analyses_parser.add_argument(
        "--meter-store", help="read this store's upserted readings instead"
    )
    add_command("check", _run_quality_checks, "store", output_options)
    add_command("sql", _run_sql, "store statement", output_options)
    query_parser = add_command("query", _run_query, "name data_dir", output_options)
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="see the list command",
    )
    query_parser.add_argument(
        "--store", help="keep the job's tables here, and resume from them"
    )
    query_parser.add_argument(
        "--grain", choices=GRAINS, default="day", help="of a new store"
    )
    add_command("compact", _compact_tables, "store")
    add_command("unused", _list_unused_folders, "store")
    add_command("list", _list_queries, "")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    try:
        args.run(args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"meterlake: {error}", file=sys.stderr)
        return 1
    return 0
