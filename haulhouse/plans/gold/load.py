"""Resumable full and incremental loads of the star schema from Silver."""

from collections.abc import Collection, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from haulhouse.functions.addresses import address_hash
from haulhouse.model.feeds import FEEDS
from haulhouse.model.star import (
    DIM_CARRIER,
    DIM_CLIENT,
    DIM_DATE,
    DIM_DRIVER,
    DIM_LOCATION,
    DIM_VEHICLE,
    DIM_VEHICLE_SERVICE,
    FACT_SHIPMENTS,
    FIRST_DAY,
    GOLD_TABLES,
    LAST_DAY,
    UNKNOWN_KEY,
    UNKNOWN_VALUES,
    GoldTable,
)
from haulhouse.operators.constraints import find_duplicate_keys
from haulhouse.operators.dimensions import (
    SOURCE_DATE,
    build_calendar,
    merge_scd2,
    merge_scd1,
)
from haulhouse.operators.joins import filter_by_keys, lookup_join, multi_lookup_join
from haulhouse.operators.key_set import KeySet
from haulhouse.operators.latest import blank_unless_tied, get_earliest_records
from haulhouse.operators.merge import insert_new_rows, merge, allocate_surrogate_keys
from haulhouse.plans.gold import facts
from haulhouse.plans.gold.members import (
    SCD2_VEHICLE_COLUMNS,
    VEHICLE_FEEDS,
    extract_locations,
    build_vehicle_snapshots,
)
from haulhouse.plans.gold.store import (
    DIMENSION_BY_FOREIGN_KEY,
    HELD_SERVICE_EVENTS,
    NATURAL_KEYS,
    NULLABLE_FOREIGN_KEYS,
    REJECTED_SHIPMENTS,
    StarSchema,
    get_key_mapping,
)
from haulhouse.session import run_concurrently
from haulhouse.sources.scratch import ScratchSpace
from haulhouse.sources.tables import (
    LOAD_DATE,
    Layer,
    create_literal_df,
    to_schema_ddl,
    union_all,
)

DIMENSIONS = tuple(name for name in GOLD_TABLES if name != FACT_SHIPMENTS.name)
FACT_DIMENSIONS = tuple(dict.fromkeys(DIMENSION_BY_FOREIGN_KEY.values()))

_SHIPMENT_FEEDS = ("shipment", "internal_shipment", "brokered_shipment", "dispatch")
# (feed, foreign key column, parent feed) for each reference from a shipment to a dimension member.
_DIMENSION_REFERENCES = (
    ("tender", "client_id", "client"),
    ("brokered_shipment", "carrier_id", "third_party_carrier"),
    ("dispatch", "driver_id", "driver"),
    ("dispatch", "truck_id", "vehicle"),
)
# A step that quarantines rows writes its quarantine table last, so that write marks the step as complete.
_QUARANTINE_TABLE_BY_TARGET = {
    FACT_SHIPMENTS.name: REJECTED_SHIPMENTS,
    DIM_VEHICLE_SERVICE.name: HELD_SERVICE_EVENTS,
}


class _StagedRows(NamedTuple):
    """Rows staged for surrogate key lookup. ``touched`` holds the ids to restate, or None for all or only new ids."""

    rows: DataFrame
    touched: KeySet | None = None


class _StagedShipments(NamedTuple):
    """Shipments staged for the join to the tenders in ``history`` and for surrogate key lookup."""

    hauled: DataFrame
    history: Layer
    touched: KeySet | None
    hashed_addresses: bool


class StarSchemaLoader:
    """Runs one load of the star schema. The load is idempotent and writes only changed rows.

    Args:
        star: The tables to load.
        silver: All Silver rows received so far.
        arrivals: The complete days of ``silver`` that are new since the last load, in any order.
            Only the rows they affect are recomputed. If omitted, a full load is run.
        number: A load number from ``StarSchema.begin_load``, to resume that load and skip completed steps.
        unknown_members: Add an N/A member to the fact's dimensions, and use its key for null foreign keys.
        withdrawn: The previous contents of any redelivered days in ``arrivals``. Records affected by these
            rows or by ``arrivals``, including service events, are restated from ``silver``, or deleted
            if they no longer exist there.
    """

    def __init__(
        self,
        star: StarSchema,
        silver: Layer,
        arrivals: Layer | None = None,
        number: int | None = None,
        unknown_members: bool = False,
        withdrawn: Layer | None = None,
    ):
        self.spark = star.spark
        self.star = star
        self.silver = silver
        self.is_increment = arrivals is not None
        self.arrivals = arrivals or silver
        self.withdrawn = withdrawn
        self.changed = self.arrivals.map(
            lambda name, df: df.unionByName(withdrawn[name]) if withdrawn else df
        )
        self.number = number or star.begin_load()
        self.unknown_members = unknown_members

    def run(self, tables: Collection[str] = GOLD_TABLES) -> StarSchema:
        """Create and load the tables in dependency order, running independent steps concurrently.

        The fact table and the service events need the dimensions only for key lookups, so their rows
        are staged while the dimensions load.
        """
        for name in tables:
            self.star.tables[name].create()
        pending_tables = [
            name
            for name in tables
            if not self.star.tables[
                _QUARANTINE_TABLE_BY_TARGET.get(name, name)
            ].has_load(self.number)
        ]
        with ScratchSpace(self.spark) as scratch:
            independent_steps = {
                DIM_DATE.name: self._load_calendar,
                DIM_DRIVER.name: partial(self._overwrite_members, DIM_DRIVER, "driver"),
                DIM_CLIENT.name: partial(self._overwrite_members, DIM_CLIENT, "client"),
                DIM_CARRIER.name: partial(
                    self._overwrite_members, DIM_CARRIER, "third_party_carrier"
                ),
                DIM_LOCATION.name: self._load_locations,
                DIM_VEHICLE.name: partial(self._load_vehicles, scratch),
                DIM_VEHICLE_SERVICE.name: partial(self._assess_events, scratch),
                FACT_SHIPMENTS.name: partial(
                    self._assess_shipments,
                    scratch,
                    hash_addresses=not self.is_increment,
                ),
            }
            dependent_steps = {
                DIM_VEHICLE_SERVICE.name: partial(self._load_events, scratch),
                FACT_SHIPMENTS.name: partial(self._load_fact, scratch),
            }

            results = run_concurrently(
                self.spark, [independent_steps[name] for name in pending_tables]
            )
            if self.unknown_members and FACT_SHIPMENTS.name in pending_tables:
                run_concurrently(
                    self.spark,
                    [
                        partial(self._add_unknown_member, name)
                        for name in FACT_DIMENSIONS
                    ],
                )
            remaining_steps = [
                partial(dependent_steps[name], staged)
                for name, staged in zip(pending_tables, results)
                if name in dependent_steps
            ]
            run_concurrently(self.spark, remaining_steps)
        return self.star

    def _merge(
        self,
        table: GoldTable,
        source_df: DataFrame,
        replacing: DataFrame | None = None,
        in_ranges: bool = False,
    ) -> None:
        target = self.star.tables[table.name]
        if not target.has_load(self.number):
            defaults = {
                field.name: field.default for field in table.fields if field.default
            }
            merge(
                target,
                source_df,
                table.natural_key,
                self.number,
                replacing,
                defaults,
                in_ranges,
            )

    def _insert(self, table: GoldTable, source_df: DataFrame) -> None:
        target = self.star.tables[table.name]
        if not target.has_load(self.number):
            insert_new_rows(target, source_df, table.natural_key, self.number)

    def _load_calendar(self) -> None:
        self._insert(DIM_DATE, build_calendar(self.spark, FIRST_DAY, LAST_DAY))

    def _load_locations(self) -> None:
        self._insert(DIM_LOCATION, extract_locations(self.arrivals["shipment"]))

    def _overwrite_members(self, table: GoldTable, feed: str) -> None:
        (key,) = table.natural_key
        existing_df = self.star.members(table.name)
        if self.withdrawn:
            affected_keys = self.changed[feed].select(key).distinct()
            source_df = merge_scd1(
                existing_df.limit(0),
                filter_by_keys(self.silver[feed], key, affected_keys),
                key,
                table.attributes,
            )
            self._merge(
                table,
                source_df,
                replacing=filter_by_keys(existing_df, key, affected_keys),
            )
            return
        if not self.is_increment:
            # In a full load Silver overrides the existing values, since their source day may have been corrected.
            existing_df = existing_df.withColumn(SOURCE_DATE, lit(None).cast("date"))
        self._merge(
            table, merge_scd1(existing_df, self.arrivals[feed], key, table.attributes)
        )

    def _load_vehicles(self, scratch: ScratchSpace) -> None:
        """Rebuild the full SCD2 history of each affected vehicle, so late-arriving data needs no special handling."""
        history = self.silver
        existing_df = self.star.members(DIM_VEHICLE.name)
        if self.is_increment:
            changed_ids = union_all(
                self.changed[name].select("vehicle_id") for name in VEHICLE_FEEDS
            )
            affected_keys = scratch.keep(changed_ids.distinct())
            history = history.map(
                lambda _, df: filter_by_keys(df, "vehicle_id", affected_keys)
            )
            existing_df = filter_by_keys(existing_df, "vehicle_id", affected_keys)
        baseline_df = existing_df.limit(0) if self.withdrawn else existing_df
        source_df = merge_scd2(
            baseline_df,
            build_vehicle_snapshots(history),
            "vehicle_id",
            SCD2_VEHICLE_COLUMNS,
        )
        self._merge(DIM_VEHICLE, source_df, replacing=existing_df)

    def _add_unknown_member(self, name: str) -> None:
        table = GOLD_TABLES[name]
        target = self.star.tables[name]
        if target.read().where(f"{table.primary_key} = {UNKNOWN_KEY}").isEmpty():
            values = {
                field.name: UNKNOWN_VALUES[field.data_type]
                for field in table.fields
                if field.required
            }
            unknown_member = create_literal_df(
                self.spark,
                [values | {"is_current": True}],
                to_schema_ddl(target.columns),
            )
            target.insert(unknown_member, target.version().load)

    def _orphaned(self, feed: str, foreign_key: str, parent_feed: str) -> DataFrame:
        """Return a feed's Silver rows whose foreign key references a parent with all of its rows withdrawn."""
        (key,) = FEEDS[parent_feed].key
        deleted_keys = (
            self.withdrawn[parent_feed]
            .select(key)
            .distinct()
            .join(self.silver[parent_feed], key, "left_anti")
        )
        return filter_by_keys(self.silver[feed], foreign_key, deleted_keys)

    def _assess_events(self, scratch: ScratchSpace) -> _StagedRows:
        """Stage the earliest record of each service event that is not yet loaded or is affected by a correction."""
        key = "service_event_id"
        quarantined_df = self.star.read(HELD_SERVICE_EVENTS).drop("reason")
        events = self.changed["service_event"].unionByName(quarantined_df)
        if self.withdrawn:
            events = events.unionByName(
                self._orphaned("service_event", "vehicle_id", "vehicle")
            )
            affected_keys = KeySet(events.select(key), scratch)
            history = affected_keys.select(self.silver["service_event"], key)
            return _StagedRows(
                scratch.keep(get_earliest_records(history, key)), affected_keys
            )
        new_events = get_earliest_records(events, key).join(
            self.star.read(DIM_VEHICLE_SERVICE.name), key, "left_anti"
        )
        return _StagedRows(scratch.keep(new_events))

    def _load_events(self, scratch: ScratchSpace, staged: _StagedRows) -> None:
        """Load service events against their vehicle's current version, and quarantine unmatched events."""
        self._leave_removed_versions(DIM_VEHICLE_SERVICE)
        key, (events, affected_keys) = "service_event_id", staged
        joined_df = scratch.keep(
            lookup_join(events, self._current_keys("vehicle_key"), "vehicle_id")
        )
        matched_df = joined_df.where("vehicle_key IS NOT NULL").drop(LOAD_DATE)
        if affected_keys:
            existing_df = affected_keys.select(
                self.star.read(DIM_VEHICLE_SERVICE.name), key
            )
            self._merge(
                DIM_VEHICLE_SERVICE,
                self._in_kept_versions(matched_df, existing_df, key).drop("vehicle_id"),
                existing_df,
            )
        else:
            self._insert(DIM_VEHICLE_SERVICE, matched_df.drop("vehicle_id"))
        reason = "if(vehicle_id IS NULL, 'no_vehicle_id', 'unknown_vehicle') AS reason"
        unmatched_df = joined_df.where("vehicle_key IS NULL").selectExpr(
            *events.columns, reason
        )
        self.star.tables[HELD_SERVICE_EVENTS].overwrite(unmatched_df, self.number)

    def _assess_shipments(
        self, scratch: ScratchSpace, hash_addresses: bool
    ) -> _StagedShipments:
        """Stage all shipments, or only the affected ones in an incremental load, once for both the fact and rejects."""
        prune_tie_breakers = partial(
            blank_unless_tied,
            key="tender_id",
            columns=facts.TENDER_TIE_BREAKERS,
            scratch=scratch,
        )
        if self.is_increment:
            affected_keys = KeySet(self._touched_shipments(scratch), scratch)
            pruned_feeds = {
                name: affected_keys.select(self.silver[name], FEEDS[name].key[0])
                for name in _SHIPMENT_FEEDS
            }
            tender_keys = KeySet(pruned_feeds["shipment"].select("tender_id"), scratch)
            pruned_feeds["tender"] = prune_tie_breakers(
                tender_keys.near(self.silver["tender"], "tender_id")
            )
        else:
            pruned_feeds, affected_keys = {
                "tender": prune_tie_breakers(self.silver["tender"])
            }, None
        history = self.silver.map(lambda name, df: pruned_feeds.get(name, df))
        shipment_history = history["shipment"]
        latest_df = (
            facts.get_latest_hashed_shipments(shipment_history, scratch)
            if hash_addresses
            else facts.get_latest_shipments(shipment_history)
        )
        transport_df = scratch.keep(
            facts.assess_shipment_transport(
                latest_df, history, with_dispatch=True
            ).drop("delivery_date")
        )
        return _StagedShipments(transport_df, history, affected_keys, hash_addresses)

    def _touched_shipments(self, scratch: ScratchSpace) -> DataFrame:
        """Return the ids of facts and rejects that may be affected by shipment, tender or dimension changes."""
        changed_feeds = {
            name: self.changed[name] for name in (*_SHIPMENT_FEEDS, "tender")
        }
        for feed, foreign_key, parent_feed in (
            _DIMENSION_REFERENCES if self.withdrawn else ()
        ):
            changed_feeds[feed] = changed_feeds[feed].unionByName(
                self._orphaned(feed, foreign_key, parent_feed)
            )
        retry_dfs = [
            KeySet(changed_feeds.pop("tender").select("tender_id"), scratch).select(
                self.silver["shipment"], "tender_id"
            ),
            self.star.tables[FACT_SHIPMENTS.name].read().where("awaits_member"),
            self.star.read(REJECTED_SHIPMENTS).where("reason = 'no_client'"),
        ]
        changed_id_dfs = [
            df.select(FEEDS[name].key[0]).toDF("shipment_id")
            for name, df in changed_feeds.items()
        ]
        return union_all(
            changed_id_dfs + [df.select("shipment_id") for df in retry_dfs]
        )

    def _load_fact(self, scratch: ScratchSpace, staged: _StagedShipments) -> None:
        """Merge valid shipments into the fact table, and write the others to the rejects table."""
        self._leave_removed_versions(FACT_SHIPMENTS)
        if staged.hashed_addresses and not self._hashes_identify_locations():
            staged = self._assess_shipments(scratch, hash_addresses=False)
        transport_df, history, affected_keys, hashed_addresses = staged
        # Only these columns are needed for validation, so keep the detail columns out of the tender join's shuffle.
        validation_columns = ("tender_id", "reason", "silver_rows")
        joined_df = facts.join_tenders(
            transport_df.select("shipment_id", *validation_columns),
            history,
            self._current_keys("client_key"),
        )
        assessed_df = scratch.keep(
            joined_df.drop("expected_delivery_date", "client_id")
        )
        details_df = transport_df.where("reason IS NULL").drop(*validation_columns)
        existing_df = self.star.tables[FACT_SHIPMENTS.name].read()
        rejected_df = facts.get_rejected_shipments(assessed_df, self.silver)
        if affected_keys:
            existing_df = affected_keys.select(existing_df, "shipment_id")
        is_initial_load = self.star.tables[FACT_SHIPMENTS.name].version().is_empty
        source_df = self._with_surrogate_keys(
            facts.get_accepted_shipments(assessed_df),
            details_df,
            existing_df,
            hashed_addresses,
            in_ranges=is_initial_load,
        )
        self._merge(
            FACT_SHIPMENTS, source_df, replacing=existing_df, in_ranges=is_initial_load
        )
        self._store_rejects(rejected_df, affected_keys)

    def _hashes_identify_locations(self) -> bool:
        """Return whether the location dimension contains this load's addresses and has no hash collisions."""
        hashes = self.star.members(DIM_LOCATION.name).select(
            address_hash(col("full_address")).alias("hash")
        )
        return (
            self.star.tables[DIM_LOCATION.name].has_load(self.number)
            and find_duplicate_keys(hashes, ["hash"]).isEmpty()
        )

    def _store_rejects(
        self, rejected_df: DataFrame, affected_keys: KeySet | None
    ) -> None:
        """Write the rejects. An incremental load replaces only affected shipments and the null-id summary row."""
        target = self.star.tables[REJECTED_SHIPMENTS]
        if affected_keys:
            existing_df = target.read()
            replaced_df = affected_keys.select(existing_df, "shipment_id").unionByName(
                existing_df.where("shipment_id IS NULL")
            )
            target.restate(replaced_df, rejected_df, self.number)
        else:
            target.overwrite(rejected_df, self.number)

    def _with_surrogate_keys(
        self,
        accepted_df: DataFrame,
        details_df: DataFrame,
        existing_df: DataFrame,
        hashed_addresses: bool,
        in_ranges: bool,
    ) -> DataFrame:
        lookups = {
            natural_key: self._current_keys(key)
            for key, natural_key in NATURAL_KEYS.items()
            if key != "client_key"
        }
        for address_column in (
            ("pickup_address", "delivery_address") if hashed_addresses else ()
        ):
            lookups[address_column] = lookups[address_column].withColumn(
                address_column, address_hash(col(address_column))
            )
        shipment_keys = allocate_surrogate_keys(
            self.star.tables[FACT_SHIPMENTS.name],
            accepted_df.select("shipment_id"),
            existing_df,
        )
        # Count the non-null natural keys up front, so the ids needn't be shuffled with the detail columns.
        details_df = details_df.withColumn(
            "_named",
            _count_non_null_columns(NATURAL_KEYS[key] for key in NULLABLE_FOREIGN_KEYS),
        )
        extra_dfs = [accepted_df.withColumn("_accepted", lit(True)), shipment_keys]
        shipments = multi_lookup_join(
            details_df, "shipment_id", lookups, extra_dfs, in_ranges
        ).where("_accepted")
        resolved_df = self._in_kept_versions(shipments, existing_df, "shipment_id")
        resolved_df = resolved_df.withColumn(
            "awaits_member",
            _count_non_null_columns(NULLABLE_FOREIGN_KEYS) < col("_named"),
        )
        resolved_df = resolved_df.drop("_named", "_accepted", *NATURAL_KEYS.values())
        return (
            resolved_df.fillna(UNKNOWN_KEY, list(NATURAL_KEYS))
            if self.unknown_members
            else resolved_df
        )

    def _in_kept_versions(
        self, df: DataFrame, existing_df: DataFrame, key: str
    ) -> DataFrame:
        """Preserve each existing row's ``vehicle_key`` (its SCD2 version) unless its ``vehicle_id`` has changed."""
        versions = self.star.members(DIM_VEHICLE.name).selectExpr(
            "vehicle_key AS kept_key", "vehicle_id AS kept_id"
        )
        existing_versions = lookup_join(
            existing_df.selectExpr(key, "vehicle_key AS kept_key"),
            versions,
            "kept_key",
            "inner",
        )
        vehicle_key = expr("if(kept_id = vehicle_id, kept_key, vehicle_key)")
        return (
            df.join(existing_versions, key, "left")
            .withColumn("vehicle_key", vehicle_key)
            .drop("kept_key", "kept_id")
        )

    def _current_keys(self, foreign_key: str) -> DataFrame:
        return get_key_mapping(
            self.star.current_members(DIMENSION_BY_FOREIGN_KEY[foreign_key]),
            foreign_key,
        )

    def _leave_removed_versions(self, table: GoldTable) -> None:
        """Remap rows from vehicle versions deleted by late-arriving data to the vehicle's current version."""
        target = self.star.tables[table.name]
        last_load = target.version().load
        deleted_versions = self.star.tables[DIM_VEHICLE.name].deleted_since(last_load)
        if deleted_versions is not None:
            orphaned_df = lookup_join(
                target.read(),
                get_key_mapping(deleted_versions, "vehicle_key"),
                "vehicle_key",
                "inner",
            )
            remapped_df = lookup_join(
                orphaned_df.drop("vehicle_key"),
                self._current_keys("vehicle_key"),
                "vehicle_id",
                "inner",
            )
            target.upsert(remapped_df, last_load)


def _count_non_null_columns(columns: Iterable[str]) -> Column:
    return expr(" + ".join(f"int({name} IS NOT NULL)" for name in columns))
