"""The command line: one command per job. Paths may be on any file system that Spark can reach."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from haulhouse.learning.fuel_cost import estimate_fuel_costs
from haulhouse.learning.late_delivery import estimate_late_risk
from haulhouse.learning.segments import segment_clients
from haulhouse.model.feeds import FEEDS
from haulhouse.plans import audits, bronze, deliveries, dictionary, quality, silver
from haulhouse.plans.gold.store import StarSchema
from haulhouse.plans.warehouse import Warehouse, load_gold
from haulhouse.reports import dispatch, fleet, locations, network, partners, shipments
from haulhouse.reports.mart import GoldMart, Mart
from haulhouse.session import get_or_create_session, run_concurrently
from haulhouse.sources.landing import (
    CsvDialect,
    LandingZone,
    MissingFeedError,
    UnreadableFileError,
    write_csv,
)
from haulhouse.sources.tables import Layer, write_table
from haulhouse.streaming.dimensions import DriverDimensionStream, VehicleStatusStream
from haulhouse.streaming.landing import BronzeStream, SilverStream
from haulhouse.streaming.shipments import (
    DailyDeliveriesStream,
    DispatchMatchStream,
    ShipmentStatusStream,
)

BRONZE_CHECKS = {
    "rule-counts": lambda bronze_tables: quality.build_rule_report(
        bronze_tables, silver.build_silver_views(bronze_tables)
    ),
    "dropped-rows": quality.dropped_rows,
    "flagged-rows": quality.flagged_rows,
    "cast-failures": quality.cast_failures,
    "delivery-times": quality.delivery_times,
    "repeated-shipments": quality.repeated_shipments,
    "repeated-dispatches": quality.repeated_dispatches,
    "temperature-conflicts": lambda bronze_tables: quality.find_temperature_conflicts(
        bronze_tables, silver.build_silver_views(bronze_tables)
    ),
    "daily-types": deliveries.daily_types,
    "type-changes": deliveries.type_changes,
    "lineage": lambda bronze_tables: dictionary.build_column_lineage(
        bronze_tables, silver.build_silver_views(bronze_tables)
    ),
}

SILVER_AUDITS = {
    "unique-keys": audits.unique_keys,
    "foreign-keys": audits.foreign_keys,
    "late-parents": audits.late_parents,
    "required-columns": audits.required_columns,
    "domains": audits.domains,
    "text-lengths": audits.text_lengths,
    "subtypes": audits.subtypes,
    "quick-profile": dictionary.quick_profile,
    "hot-keys": dictionary.hot_keys,
}

REPORTS = {
    "calendar-rollup": shipments.calendar_rollup,
    "measure-quantiles": shipments.measure_quantiles,
    "on-time-delivery": shipments.on_time_delivery,
    "tender-fulfilment": shipments.tender_fulfilment,
    "daily-backlog": shipments.daily_backlog,
    "client-ranking": partners.client_ranking,
    "client-groups": partners.client_groups,
    "carrier-scorecard": partners.carrier_scorecard,
    "driver-workload": dispatch.driver_workload,
    "dispatch-fanout": dispatch.dispatch_fanout,
    "vehicle-roles": dispatch.vehicle_roles,
    "compliance-violations": dispatch.compliance_violations,
    "service-due": fleet.service_due,
    "service-history": fleet.service_history,
    "truck-costs": fleet.truck_costs,
    "vehicle-at-delivery": fleet.vehicle_at_delivery,
    "top-lanes": network.top_lanes,
    "hub-reach": network.hub_reach,
    "location-spellings": locations.match_spellings,
    "fuel-costs": lambda mart: estimate_fuel_costs(mart).rows,
    "late-risk": lambda mart: estimate_late_risk(mart).rows,
    "client-segments": segment_clients,
}

STREAMS = {
    **{
        f"bronze-{name}": partial(BronzeStream, feed=feed)
        for name, feed in FEEDS.items()
    },
    **{
        f"silver-{name}": partial(SilverStream, feed=feed)
        for name, feed in FEEDS.items()
    },
    "driver-dimension": DriverDimensionStream,
    "vehicle-status": VehicleStatusStream,
    "shipment-status": ShipmentStatusStream,
    "daily-deliveries": DailyDeliveriesStream,
    "dispatch-match": DispatchMatchStream,
}

_FOLDER_OPTIONS = {
    "landing": "folder in which the CSV files arrive",
    "bronze": "Bronze folder",
    "silver": "Silver folder",
    "gold": "Gold folder",
    "logs": "folder for the JSON logs",
    "warehouse": "folder that holds all three layers",
    "inbox": "folder with a subfolder of arriving files per feed",
    "output": "where to write the result",
}
_FLAG_OPTIONS = {
    "csv": "the input is CSV files and not Parquet",
    "empty-as-null": "read a quoted empty CSV cell as null",
    "partial": "don't insist on a file for each of the twelve feeds",
    "skip-unchanged": "don't land days again whose files haven't changed",
    "unknown-members": "give dimensions an N/A member, and store its key in place of null",
    "keep-running": "wait for more files instead of stopping when all are processed",
}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land CSV files in Bronze."""
    bronze.ingest(
        spark,
        args.landing,
        args.bronze,
        () if args.partial else FEEDS,
        args.skip_unchanged,
        _build_dialect(args),
    )


def _check_deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report missing files, malformed records and changed headers in a new folder."""
    landing = LandingZone(spark, args.landing, dialect=_build_dialect(args))
    deliveries.log_missing_deliveries(
        deliveries.delivery_calendar(landing), f"{args.output}/missing_deliveries"
    )
    write_table(deliveries.header_changes(landing), f"{args.output}/header_changes")

    def check_feed(name: str) -> None:
        counts_df = deliveries.check_format(
            landing, FEEDS[name], f"{args.output}/malformed_records/dataset={name}"
        )
        write_table(counts_df, f"{args.output}/record_counts/dataset={name}")

    run_concurrently(
        spark, [partial(check_feed, name) for name in FEEDS if name in landing.files]
    )


def _refresh_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean Bronze into Silver, and log rule violations and row counts."""
    silver.refresh_silver(_load_bronze_tables(spark, args), args.silver, args.logs)


def _write_data_dictionary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a data dictionary of Silver and its index to a new folder, as Parquet and as CSV."""
    dictionary_df = dictionary.write_dictionary(
        spark, args.silver, args.output
    ).orderBy("table_name", "ordinal")
    index_df = dictionary.write_dictionary_index(
        spark, args.silver, args.output
    ).orderBy("ordinal")
    write_csv(dictionary_df.coalesce(1), f"{args.output}/data_dictionary_csv")
    write_csv(index_df.coalesce(1), f"{args.output}/dictionary_index_csv")


def _load_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the star schema from Silver and audit it."""
    load_gold(spark, args.silver, args.gold, args.unknown_members)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild Bronze, Silver and Gold from all CSV files, and audit the star schema."""
    _build_warehouse(spark, args).rebuild(args.landing)


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load new and changed CSV files into all layers, resuming an interrupted run, and log all checks."""
    _build_warehouse(spark, args).update(
        args.landing, args.day, () if args.partial else FEEDS
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the star schema tables and register them in the catalog."""
    StarSchema(spark, args.gold).publish(args.database)


def _list_superseded_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the Gold folders that no recent table version references and that can be removed."""
    for table in StarSchema(spark, args.gold).tables.values():
        for folder in table.superseded():
            print(folder)


def _check_bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one quality report on Bronze to a new folder."""
    write_table(BRONZE_CHECKS[args.name](_load_bronze_tables(spark, args)), args.output)


def _audit_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one audit of Silver to a new folder."""
    write_table(
        SILVER_AUDITS[args.name](silver.read_silver(spark, args.silver)), args.output
    )


def _write_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one business report to a new folder."""
    tables = silver.read_silver(spark, args.silver)
    mart = GoldMart(tables, StarSchema(spark, args.gold)) if args.gold else Mart(tables)
    with mart.scratch:
        write_table(REPORTS[args.name](mart), args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job, or restart it from its checkpoint."""
    dialect = _build_dialect(args) if args.csv else None
    writer = STREAMS[args.name](spark, args.output).writer(
        args.inbox, args.max_files, dialect
    )
    (
        writer if args.keep_running else writer.trigger(availableNow=True)
    ).start().awaitTermination()


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, args.unknown_members, _build_dialect(args), args.database
    )


def _build_dialect(args: argparse.Namespace) -> CsvDialect:
    return CsvDialect(args.empty_as_null)


def _load_bronze_tables(spark: SparkSession, args: argparse.Namespace) -> Layer:
    if args.csv:
        return bronze.csv_tables(spark, args.bronze, dialect=_build_dialect(args))
    return bronze.Bronze(spark, args.bronze).tables()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="haulhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            if option in _FOLDER_OPTIONS:
                subparser.add_argument(
                    f"--{option}",
                    required=True,
                    metavar="PATH",
                    help=_FOLDER_OPTIONS[option],
                )
            else:
                subparser.add_argument(
                    f"--{option}", action="store_true", help=_FLAG_OPTIONS[option]
                )
        return subparser

    update_parser = add_command(
        "update",
        _update,
        "landing",
        "warehouse",
        "partial",
        "unknown-members",
        "empty-as-null",
    )
    update_parser.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the day of new undated files; by default today",
    )
    for job_parser in (
        update_parser,
        add_command(
            "rebuild",
            _rebuild,
            "landing",
            "warehouse",
            "unknown-members",
            "empty-as-null",
        ),
    ):
        job_parser.add_argument(
            "--database", help="publish the star's tables under this name afterwards"
        )
    add_command(
        "ingest",
        _ingest,
        "landing",
        "bronze",
        "partial",
        "skip-unchanged",
        "empty-as-null",
    )
    add_command(
        "silver", _refresh_silver, "bronze", "silver", "logs", "csv", "empty-as-null"
    )
    add_command("gold", _load_gold, "silver", "gold", "unknown-members")
    add_command("publish", _publish, "gold").add_argument("--database", required=True)
    add_command("superseded", _list_superseded_folders, "gold")
    add_command("dictionary", _write_data_dictionary, "silver", "output")
    add_command("deliveries", _check_deliveries, "landing", "output", "empty-as-null")
    quality_parser = add_command(
        "quality", _check_bronze, "bronze", "output", "csv", "empty-as-null"
    )
    quality_parser.add_argument("name", choices=BRONZE_CHECKS)
    add_command("audit", _audit_silver, "silver", "output").add_argument(
        "name", choices=SILVER_AUDITS
    )
    report_parser = add_command("report", _write_report, "silver", "output")
    report_parser.add_argument("name", choices=REPORTS)
    report_parser.add_argument(
        "--gold",
        metavar="PATH",
        help="read the loaded star instead of deriving it from Silver",
    )
    stream_parser = add_command(
        "stream", _stream, "inbox", "output", "keep-running", "csv", "empty-as-null"
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files in one increment"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("haulhouse").setLevel(logging.INFO)
    try:
        args.run(get_or_create_session(), args)
    except (MissingFeedError, UnreadableFileError) as error:
        raise SystemExit(f"haulhouse: {error}") from error
