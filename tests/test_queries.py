"""Test each query against its reference SQL, or against results computed in Python from reference queries."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import date
from decimal import Decimal
from itertools import pairwise

import pytest

from haulhouse.model.star import GOLD_TABLES, MEASURES
from haulhouse.queries import bronze, gold, quality, reports, silver, streams
from haulhouse.reports.published import service_events
from tests.helpers import (
    assert_columns_match,
    assert_rows_equal,
    assert_valid_surrogate_key,
    run_reference_query,
)

EARLY_BATCH_FILTER = "batch_date < DATE '2026-02-01'"

FULLY_SPECIFIED_QUERIES = [
    bronze.file_existence_check,
    bronze.csv_scan,
    bronze.csv_type_inference,
    bronze.schema_drift_log,
    silver.reconciliation_summary,
    silver.silver_incremental_load,
    silver.silver_vehicle,
    silver.silver_trucks,
    silver.silver_trailers,
    silver.silver_service_event,
    silver.silver_driver,
    silver.silver_client,
    silver.silver_third_party_carrier,
    silver.silver_tender,
    silver.silver_shipment,
    silver.silver_internal_shipment,
    silver.silver_brokered_shipment,
    silver.silver_dispatch,
    silver.current_shipments,
    silver.dictionary_index,
    quality.quality_rule_counts,
    quality.quarantine_dropped_rows,
    quality.flagged_rows,
    quality.cast_failure_report,
    quality.parse_mixed_dates,
    quality.duplicate_shipment_keys,
    quality.duplicate_dispatch_keys,
    quality.temperature_consistency,
    quality.layer_control_totals,
    quality.check_unique,
    quality.check_foreign_keys,
    quality.late_arriving_parents,
    quality.check_not_null,
    quality.check_domain,
    quality.check_length,
    quality.check_subtypes,
    gold.warehouse_end_to_end,
    gold.gold_star_load,
    gold.dim_date,
    gold.driver_change_log,
    gold.surrogate_key_assignment,
    gold.star_aggregate,
    gold.fact_rejects,
    gold.fact_unknown_members,
    reports.shipment_calendar_rollup,
    reports.on_time_delivery,
    reports.tender_fulfilment,
    reports.daily_shipment_backlog,
    reports.client_volume_ranking,
    reports.carrier_scorecard,
    reports.duplicate_client_groups,
    reports.driver_workload,
    reports.dispatch_fanout,
    reports.trailer_cross_check,
    reports.dispatch_compliance,
    reports.truck_operating_cost,
    reports.vehicle_service_history,
    reports.vehicle_as_of_delivery,
    reports.fleet_service_due,
    reports.top_lanes,
    streams.stream_bronze_ingest,
    streams.stream_silver_tender,
    streams.stream_shipment_status,
    streams.stream_vehicle_status_history,
    streams.stream_daily_deliveries,
    streams.stream_dispatch_match,
]


@pytest.mark.parametrize("query", FULLY_SPECIFIED_QUERIES)
def test_query_matches_reference_sql(spark, archive, query, request):
    result = query(spark, archive)
    expected = run_reference_query(archive, query.__name__)
    assert expected or request.config.getoption("--archive")
    assert not expected or result.columns == list(expected[0].__fields__)
    assert_rows_equal(result, expected)


@pytest.mark.parametrize(
    ("query", "statement", "surrogate"),
    [
        (gold.dim_driver, "dim_driver", "driver_key"),
        (gold.dim_client, "dim_client", "client_key"),
        (gold.dim_carrier, "dim_carrier", "carrier_key"),
        (gold.dim_vehicle, "dim_vehicle", "vehicle_key"),
        (gold.dim_vehicle_service, "dim_vehicle_service", "service_key"),
        (gold.dim_location, "dim_location", "location_key"),
        (gold.fact_shipments, "fact_shipments", "shipment_key"),
        (gold.apply_mapping, "apply_mapping", "summary_key"),
        (streams.stream_dim_driver, "dim_driver", "driver_key"),
    ],
)
def test_query_matches_reference_sql_except_surrogate_key(
    spark, archive, query, statement, surrogate
):
    result = query(spark, archive)
    assert_columns_match(result, run_reference_query(archive, statement))
    assert_valid_surrogate_key(result, surrogate)


@pytest.mark.parametrize(
    ("query", "holds"),
    [
        (bronze.bronze_ingest, "file_count >= 1 AND ingestion_timestamp IS NOT NULL"),
        (
            bronze.bronze_verbatim_rows,
            "source_filename LIKE '%.csv' AND ingestion_timestamp IS NOT NULL",
        ),
        (silver.silver_refresh, "logged_at IS NOT NULL"),
        (silver.column_lineage, "transformation_rule != '' AND notes != ''"),
        (silver.data_dictionary, "description != '' AND sample_values IS NOT NULL"),
    ],
)
def test_query_matches_reference_sql_except_unspecified_columns(
    spark, archive, query, holds
):
    result = query(spark, archive)
    assert_columns_match(result, run_reference_query(archive, query.__name__))
    assert result.where(f"({holds}) IS NOT TRUE").isEmpty()


def test_order_customer_keys_map_one_to_one_to_customer_ids(spark, archive):
    result = gold.orders_mapping(spark, archive)
    assert_columns_match(result, run_reference_query(archive, "orders_mapping"))
    customers_df = result.select("customer_key", "customer_id").dropna("all").distinct()
    assert_valid_surrogate_key(customers_df, "customer_key")
    assert customers_df.count() == customers_df.select("customer_id").distinct().count()


def test_warehouse_restart_loads_all_rows_and_preserves_keys(spark, archive):
    initial_counts = {
        row.table_name: row.row_count
        for row in run_reference_query(archive, "gold_star_load", EARLY_BATCH_FILTER)
    }
    final_counts = run_reference_query(archive, "gold_star_load")
    expected = [
        (row.table_name, initial_counts[row.table_name], row.row_count, 0, 0)
        for row in final_counts
    ]
    assert_rows_equal(gold.warehouse_restart(spark, archive), expected)


def test_gold_audit_reports_only_length_violations_inherited_from_silver(
    spark, archive
):
    violations = {
        row[:3]: row.violations
        for row in gold.gold_constraint_audit(spark, archive).collect()
    }
    for table_name, table_spec in GOLD_TABLES.items():
        reference_rows = run_reference_query(archive, table_name)
        for field in table_spec.fields:
            if field.max_length:
                too_long_count = sum(
                    len(record[field.name] or "") > field.max_length
                    for record in reference_rows
                )
                assert (
                    violations.pop((table_name, "length", field.name)) == too_long_count
                )
    assert {constraint for _, constraint, _ in violations} >= {
        "primary_key",
        "foreign_key",
        "not_null",
        "subtype_null",
    }
    assert not any(violations.values())


def _classify_change(before, after, labels: str) -> str:
    added, removed, changed, unchanged = labels.split()
    return (
        added
        if before is None
        else removed if after is None else changed if before != after else unchanged
    )


def test_vehicle_history_backfill_matches_full_load(spark, archive):
    exclude_week_filter = (
        "batch_date NOT BETWEEN DATE '2026-01-12' AND DATE '2026-01-18'"
    )
    before, after = (
        {
            (row.vehicle_id, row.effective_date): row
            for row in run_reference_query(archive, "dim_vehicle", batch_filter)
        }
        for batch_filter in (exclude_week_filter, "true")
    )
    expected = []
    for key, row in (before | after).items():
        action = _classify_change(
            before.get(key), after.get(key), "added removed changed kept"
        )
        expected.append((*key, action, row.vehicle_status, row.expiry_date))
    result = gold.vehicle_history_backfill(spark, archive)
    assert_rows_equal(result.drop("vehicle_key"), expected)
    assert_valid_surrogate_key(result, "vehicle_key")


def test_incremental_fact_upsert_matches_full_load(spark, archive):
    run_filters = (EARLY_BATCH_FILTER, "true")
    before, after = (
        {
            row.shipment_id: row
            for row in run_reference_query(archive, "fact_shipments", run_filter)
        }
        for run_filter in run_filters
    )
    versions_before, versions_after = (
        {
            row.vehicle_id: row.effective_date
            for row in run_reference_query(archive, "dim_vehicle", run_filter)
            if row.is_current
        }
        for run_filter in run_filters
    )

    def get_expected_vehicle_version(old, new) -> date | None:
        if new is None:
            return None
        return (
            versions_before
            if old and old.vehicle_id == new.vehicle_id
            else versions_after
        ).get(new.vehicle_id)

    expected = []
    for shipment_id in before | after:
        old, new = before.get(shipment_id), after.get(shipment_id)
        action = _classify_change(old, new, "inserted deleted updated unchanged")
        expected.append(
            (
                shipment_id,
                action,
                old and old.delivery_status,
                new and new.delivery_status,
                get_expected_vehicle_version(old, new),
            )
        )
    result = gold.fact_incremental_upsert(spark, archive)
    assert_rows_equal(result.drop("shipment_key"), expected)
    assert_valid_surrogate_key(result, "shipment_key")


def _iter_referenced_vehicle_versions(
    archive: str, run_filters: tuple[str, ...]
) -> Iterator[dict]:
    """Yield, for each run, a mapping from facts and service events to the vehicle version they reference, if any."""
    references = {}
    for run_filter in run_filters:
        versions = {
            (row.vehicle_id, row.effective_date): row.is_current
            for row in run_reference_query(archive, "dim_vehicle", run_filter)
        }
        current_versions = {
            version[0]: version
            for version, is_current in versions.items()
            if is_current
        }
        previous_references, references = references, {}
        for table_name, key_column in (
            ("fact_shipments", "shipment_id"),
            ("dim_vehicle_service", "service_event_id"),
        ):
            for row in run_reference_query(archive, table_name, run_filter):
                if row.vehicle_id is not None:
                    old_version = previous_references.get((table_name, row[key_column]))
                    is_still_valid = (
                        old_version in versions and old_version[0] == row.vehicle_id
                    )
                    references[table_name, row[key_column]] = (
                        old_version
                        if is_still_valid
                        else current_versions[row.vehicle_id]
                    )
        yield references


def test_vehicle_backfill_updates_foreign_keys(spark, archive):
    backfill_filter = "batch_date BETWEEN '2026-01-12' AND '2026-01-18' AND feed IN ('vehicle', 'trucks', 'trailers')"
    _, before, after = _iter_referenced_vehicle_versions(
        archive,
        (
            f"{EARLY_BATCH_FILTER} AND NOT ({backfill_filter})",
            f"NOT ({backfill_filter})",
            "true",
        ),
    )
    expected = []
    for record_key, (vehicle_id, effective_date) in after.items():
        old_version = before.get(record_key)
        action = _classify_change(
            old_version, after[record_key], "linked - repointed kept"
        )
        expected.append(
            (
                *record_key,
                vehicle_id,
                action,
                old_version and old_version[1],
                effective_date,
            )
        )
    assert_rows_equal(gold.fact_after_vehicle_backfill(spark, archive), expected)


def test_publish_replaces_existing_catalog_tables_on_each_run(spark, archive):
    spark.sql("CREATE DATABASE IF NOT EXISTS gold")
    spark.sql("CREATE TABLE gold.dim_vehicle USING parquet AS SELECT 1 AS other")
    expected = []
    for run_number, (run_filter, references) in enumerate(
        zip(
            (EARLY_BATCH_FILTER, "true"),
            _iter_referenced_vehicle_versions(archive, (EARLY_BATCH_FILTER, "true")),
        ),
        start=1,
    ):
        reference_counts = Counter(
            (table_name, version) for (table_name, _), version in references.items()
        )
        events_by_version = defaultdict(list)
        for event in run_reference_query(archive, "dim_vehicle_service", run_filter):
            events_by_version[
                references["dim_vehicle_service", event.service_event_id]
            ].append(event)
        for row in run_reference_query(archive, "dim_vehicle", run_filter):
            version = row.vehicle_id, row.effective_date
            last_service_date = max(
                filter(
                    None, (event.service_date for event in events_by_version[version])
                ),
                default=None,
            )
            costs = [
                event.mechanic_cost_usd
                for event in events_by_version[version]
                if event.mechanic_cost_usd is not None
            ]
            service_stats = (
                len(events_by_version[version]),
                last_service_date,
                sum(costs) if costs else None,
            )
            expected.append(
                (
                    run_number,
                    *version,
                    row.is_current,
                    *service_stats,
                    reference_counts["fact_shipments", version],
                )
            )
    result = gold.gold_publish(spark, archive)
    assert_rows_equal(result.drop("vehicle_key"), expected)
    assert_valid_surrogate_key(
        result.select("vehicle_key", "vehicle_id", "effective_date").distinct(),
        "vehicle_key",
    )
    for row in result.where("run_number = 2").orderBy("service_events").tail(1):
        assert (
            service_events(spark, "gold", row.vehicle_key).count() == row.service_events
        )


def test_daily_update_logs_metrics_for_each_run(spark, archive):
    file_checks = run_reference_query(archive, "file_existence_check")
    *_, second_run_start, third_run_start = (
        date.max,
        date.max,
        *sorted({row.load_date for row in file_checks if row.status == "present"}),
    )
    expected, missing_counts = [], Counter()
    for run_number, (start, end) in enumerate(
        pairwise([date.min, second_run_start, third_run_start, date.max]), start=1
    ):
        cumulative_filter, run_filter = (
            f"batch_date < '{end}'",
            f"batch_date >= '{start}' AND batch_date < '{end}'",
        )
        run_file_checks = run_reference_query(
            archive, "file_existence_check", cumulative_filter
        )
        previous_missing_counts = missing_counts
        missing_counts = Counter(
            row.dataset for row in run_file_checks if row.status == "missing"
        )
        drift_counts = Counter(
            row.dataset
            for row in run_reference_query(
                archive, "schema_drift_log", cumulative_filter
            )
            if row.load_date >= start
        )
        for name, bronze_count, silver_count, *_ in run_reference_query(
            archive, "silver_refresh", run_filter
        ):
            totals = {
                "bronze_rows": bronze_count,
                "silver_rows": silver_count,
                "missing_days": missing_counts[name] - previous_missing_counts[name],
            }
            expected += [
                (run_number, check, name, total)
                for check, total in (totals | {"drift": drift_counts[name]}).items()
            ]
        mismatch_count = len(
            run_reference_query(
                archive,
                "temperature_consistency",
                f"if(feed = 'tender', {cumulative_filter}, {run_filter})",
            )
        )
        for rule_row in run_reference_query(archive, "quality_rule_counts", run_filter):
            total = (
                mismatch_count if rule_row.rule == "mismatch" else rule_row.violations
            )
            expected.append(
                (run_number, "rule_violations", ".".join(rule_row[:3]), total)
            )
        for name, row_count, *_ in run_reference_query(
            archive, "gold_star_load", cumulative_filter
        ):
            expected += [
                (run_number, "gold_rows", name, row_count),
                (run_number, "constraint_violations", name, 0),
            ]
    assert_rows_equal(gold.warehouse_daily_update(spark, archive), expected)


def test_hub_reach_matches_breadth_first_search(spark, archive):
    shipments = run_reference_query(archive, "current_shipments")
    legs = [
        leg
        for leg in shipments
        if leg.pickup_point and leg.delivery_point and leg.distance_miles is not None
    ]
    pickup_counts = Counter(leg.pickup_point for leg in legs)
    frontier = {
        hub: Decimal(0)
        for hub in sorted(pickup_counts, key=lambda hub: (-pickup_counts[hub], hub))[:1]
    }
    visited, hops = {}, 0
    while frontier:
        visited |= {
            address: (address, hops, miles) for address, miles in frontier.items()
        }
        candidate_distances = defaultdict(list)
        for leg in legs:
            if leg.pickup_point in frontier and leg.delivery_point not in visited:
                candidate_distances[leg.delivery_point].append(
                    frontier[leg.pickup_point] + leg.distance_miles
                )
        frontier, hops = {
            address: min(miles) for address, miles in candidate_distances.items()
        }, hops + 1
    assert_rows_equal(reports.hub_reach(spark, archive), visited.values())


def test_distinct_estimates_are_within_five_percent(spark, archive):
    exact_profiles = {
        (row.table_name, row.column_name): row
        for row in run_reference_query(archive, "data_dictionary")
    }
    row_counts = {
        row.table_name: row.silver_count
        for row in run_reference_query(archive, "silver_refresh")
    }
    estimates = silver.approx_distinct_profile(spark, archive).collect()
    assert len(estimates) == len(exact_profiles)
    for row in estimates:
        expected = exact_profiles[row.table_name, row.column_name]
        assert (row.row_count, row.null_count) == (
            row_counts[row.table_name],
            expected.null_count,
        )
        assert row.distinct_estimate == pytest.approx(
            expected.distinct_count, rel=0.05, abs=2
        )
        assert min(row.row_count, 1) <= row.distinct_estimate <= row.row_count


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark, archive):
    groups = defaultdict(list)
    for fact in run_reference_query(archive, "accepted_shipments"):
        for measure in MEASURES:
            if fact[measure] is not None:
                groups[fact.shipment_type, measure].append(fact[measure])
    estimates = reports.approx_measure_quantiles(spark, archive).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = sorted(groups[row.shipment_type, row.measure])
        value_count = len(values)
        assert (row.value_count, row.min_value, row.max_value) == (
            value_count,
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == estimate
            ]
            assert any(
                abs(rank - quantile * value_count) <= 0.002 * value_count + 1
                for rank in ranks
            )


def test_frequent_keys_include_common_values_and_exclude_rare_values(spark, archive):
    estimates = {
        row[:3]: row for row in silver.approx_frequent_keys(spark, archive).collect()
    }
    shipment_columns = [
        ("shipment", name) for name in ("tender_id", "pickup_point", "delivery_point")
    ]
    for name, column in [
        *shipment_columns,
        ("tender", "client_id"),
        ("brokered_shipment", "carrier_id"),
    ]:
        counts = Counter(
            str(row[column])
            for row in run_reference_query(archive, f"silver_{name}")
            if row[column] is not None
        )
        non_null_count = counts.total()
        for value, count in counts.items():
            row = estimates.pop((name, column, value), None)
            if row is None:
                assert count < 0.01 * non_null_count
            else:
                assert count >= 0.005 * non_null_count
                assert row.filled_rows == non_null_count
                assert abs(row.estimated_rows - count) <= 0.005 * non_null_count
    assert not estimates
