"""Validate shipments and build their fact rows, using natural keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, to_date, when

from haulhouse.functions.addresses import address_hash
from haulhouse.functions.times import date_key
from haulhouse.model.feeds import FEEDS
from haulhouse.model.star import FIRST_DAY, LAST_DAY
from haulhouse.operators.joins import deduplicate_bridge, lookup_join, merge_subtypes
from haulhouse.operators.latest import blank_unless_tied, get_latest_records
from haulhouse.plans.silver import get_current_records
from haulhouse.sources.scratch import ScratchSpace
from haulhouse.sources.tables import LOAD_DATE, Layer

# These columns aren't loaded into the fact table, but they break ties between a tender's same-day rows.
TENDER_TIE_BREAKERS = [
    name
    for name in FEEDS["tender"].columns
    if name not in ("tender_id", "weight_lbs", "client_id")
]
_ADDRESS_HASHES = {"_pickup_hash": "pickup_point", "_delivery_hash": "delivery_point"}

# Reject conditions by reason. The first match is reported, and tender conditions take precedence.
_TENDER_REJECT_CONDITIONS = {
    "no_tender": "has_tender IS NULL",
    "no_client": "has_client IS NULL",
}
_SHIPMENT_REJECT_CONDITIONS = {
    "no_date": f"delivery_date IS NULL OR date(delivery_date) NOT BETWEEN DATE'{FIRST_DAY}' AND DATE'{LAST_DAY}'",
    "no_location": "pickup_address IS NULL OR delivery_address IS NULL",
    "no_subtype": "shipment_type = ''",
    "both_subtypes": "shipment_type NOT IN ('Internal', 'Brokered')",
}


def assess_shipments(silver: Layer, with_dispatch: bool = False) -> DataFrame:
    """Return one row per shipment with its current values, and a reject ``reason`` if it fails validation.

    ``with_dispatch`` adds ``driver_id`` and ``vehicle_id`` for internal shipments. They come from the
    dispatch with the lowest driver and truck ids, so that teams and relays don't fan out the join.

    Joins on the shipment id run first to reuse the partitioning from deduplication. Only the
    tender join, where standing orders are hot keys, needs another shuffle.
    """
    return join_tenders(
        assess_shipment_transport(
            get_latest_shipments(silver["shipment"]), silver, with_dispatch
        ),
        silver,
    )


def get_latest_shipments(history: DataFrame) -> DataFrame:
    """Return the latest record for each shipment, with its Silver row count in ``silver_rows``."""
    return get_latest_records(history, "shipment_id", count("*").alias("silver_rows"))


def get_latest_hashed_shipments(history: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``get_latest_shipments`` with hashed addresses. The address text is shuffled only to break ties."""
    hashed_df = history.withColumns(
        {name: address_hash(col(source)) for name, source in _ADDRESS_HASHES.items()}
    )
    pruned_df = blank_unless_tied(
        hashed_df,
        "shipment_id",
        [*_ADDRESS_HASHES.values(), "assigned_driver_id"],
        scratch,
    )
    return (
        get_latest_shipments(pruned_df)
        .drop(*_ADDRESS_HASHES.values())
        .withColumnsRenamed(_ADDRESS_HASHES)
    )


def assess_shipment_transport(
    shipments: DataFrame, silver: Layer, with_dispatch: bool
) -> DataFrame:
    """Derive the columns and reject ``reason`` that don't depend on the tender (step 1 of ``assess_shipments``)."""
    subtype_dfs = {
        subtype: get_current_records(silver, table).withColumnRenamed(
            f"{table}_id", "shipment_id"
        )
        for subtype, table in (
            ("Internal", "internal_shipment"),
            ("Brokered", "brokered_shipment"),
        )
    }
    shipments = merge_subtypes(
        shipments, subtype_dfs, "shipment_id"
    ).withColumnsRenamed(
        {
            "subtypes": "shipment_type",
            "pickup_point": "pickup_address",
            "delivery_point": "delivery_address",
        }
    )
    if with_dispatch:
        dispatches = deduplicate_bridge(
            silver["dispatch"], "shipment_id", "driver_id", "truck_id"
        )
        is_internal = col("shipment_type") == "Internal"
        dispatch_columns = {
            "driver_id": when(is_internal, col("driver_id")),
            "vehicle_id": when(is_internal, col("truck_id")),
        }
        shipments = (
            shipments.join(dispatches, "shipment_id", "left")
            .withColumns(dispatch_columns)
            .drop("truck_id")
        )
    # Validate before the next shuffle, so that the address columns can be pruned if they aren't selected.
    derived_columns = {
        "reason": _first_reject_reason(_SHIPMENT_REJECT_CONDITIONS),
        "delivery_date_key": date_key(to_date("delivery_date")),
    }
    return shipments.withColumns(derived_columns).drop(
        "assigned_driver_id", "brokered_status", LOAD_DATE
    )


def join_tenders(
    shipments: DataFrame, silver: Layer, client_keys: DataFrame | None = None
) -> DataFrame:
    """Join shipments to their tenders and finalize the reject ``reason`` (step 2 of ``assess_shipments``).

    Only ``tender_id`` and ``reason`` are required from step 1. ``client_keys`` must have one row per
    ``client_id``, and is joined to the shipments through their tenders.
    """
    clients = (
        silver["client"]
        .select("client_id")
        .distinct()
        .withColumn("has_client", lit(True))
    )
    if client_keys is not None:
        clients = clients.join(client_keys, "client_id", "left")
    tenders = get_current_records(
        silver, "tender", "expected_delivery_date", "weight_lbs", "client_id"
    )
    tenders = lookup_join(tenders, clients, "client_id").withColumn(
        "has_tender", lit(True)
    )

    reason = coalesce(_first_reject_reason(_TENDER_REJECT_CONDITIONS), "reason")
    return (
        lookup_join(shipments, tenders, "tender_id")
        .withColumn("reason", reason)
        .drop("has_tender", "has_client")
    )


def _first_reject_reason(conditions: Mapping[str, str]) -> Column:
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return expr(f"CASE {cases} END")


def get_accepted_shipments(assessed_df: DataFrame) -> DataFrame:
    """Return the shipments that passed validation."""
    return assessed_df.where("reason IS NULL").drop("reason", "silver_rows")


def get_rejected_shipments(assessed_df: DataFrame, silver: Layer) -> DataFrame:
    """Return the shipments that failed validation, plus one row counting any Silver rows with a null shipment id."""
    null_id_summary = (
        silver["shipment"]
        .where("shipment_id IS NULL")
        .selectExpr("'no_shipment_id' AS reason", "count(1) AS silver_rows")
    )
    rejected_df = assessed_df.where("reason IS NOT NULL").select(
        "shipment_id", "tender_id", "reason", "silver_rows"
    )
    return rejected_df.unionByName(
        null_id_summary.where("silver_rows > 0"), allowMissingColumns=True
    )
