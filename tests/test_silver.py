"""Test the Silver feed model, refresh logs and quarantine output."""

import json

import pytest

from haulhouse.model.feeds import FEEDS
from haulhouse.plans.archive import open_archive
from haulhouse.plans.quality import dropped_rows
from haulhouse.plans.silver import SilverLog, refresh_silver
from tests.helpers import assert_rows_equal, day, make_raw_feeds, run_reference_query


def test_feed_model_defines_all_columns_and_rules():
    assert sum(len(feed.mapping) for feed in FEEDS.values()) == 77
    assert (
        sum(
            len(feed.rules) + feed.report_duplicates + len(feed.same_as_parent)
            for feed in FEEDS.values()
        )
        == 24
    )


def test_refresh_logs_every_rule_and_table(spark, archive, tmp_path):
    refresh_silver(
        open_archive(spark, archive), str(tmp_path / "silver"), str(tmp_path / "logs")
    )
    assert_rows_equal(
        SilverLog(spark, str(tmp_path / "logs")).violations(),
        run_reference_query(archive, "quality_rule_counts"),
    )
    log_records = json.loads((tmp_path / "logs/reconciliation.json").read_text())
    assert [record["table"] for record in log_records] == list(FEEDS)
    assert list(log_records[0]) == [
        "table",
        "bronze_count",
        "silver_count",
        "status",
        "timestamp",
    ]


def test_quarantine_preserves_full_raw_record(spark):
    raw_feeds = make_raw_feeds(
        spark, internal_shipment=[(day(1), {"fuel_costs": " -3"})]
    )
    (dropped_row,) = dropped_rows(raw_feeds).collect()
    assert json.loads(dropped_row.record) == {
        "internal_shipment_id": None,
        "fuel_costs": " -3",
    }
