"""Test operators on small tables against hand-computed or brute-force results."""

import random
from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from haulhouse.operators import (
    constraints,
    dimensions,
    graph,
    joins,
    latest,
    mapping,
    ordered,
    profile,
    rules,
)
from haulhouse.operators.keys import fresh_key
from haulhouse.operators.mapping import MappingEntry
from haulhouse.operators.rules import RuleAction
from haulhouse.sources.scratch import ScratchSpace
from tests.helpers import assert_rows_equal, day, spark_settings, table

# Disable AQE partition coalescing so a small table spans multiple partitions, as a large one would.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def scratch(spark):
    with ScratchSpace(spark) as scratch_space:
        yield scratch_space


class TestRules:
    RULES = (
        rules.required("id"),
        rules.require_positive("weight", RuleAction.DROP),
        rules.require_positive("miles", RuleAction.DROP),
        rules.require_non_negative("margin", RuleAction.FLAG),
        rules.require_in_range("age", 0, 120, RuleAction.NULLIFY),
    )

    @pytest.fixture
    def rows(self, spark):
        return table(
            spark,
            "id string, weight string, miles string, margin string, age string",
            [
                (None, "0", "1", "-1", "1"),
                ("both", "0", "-1", "-1", "1"),
                ("", "0.004", None, "-0.001", "121"),
                ("unreadable", "N/A", "-", "x", "120"),
            ],
        )

    def test_keeps_nulls_blanks_and_unparseable_numbers(self, rows):
        expected = [
            ("", "0.004", None, "-0.001", None),
            ("unreadable", "N/A", "-", "x", "120"),
        ]
        assert_rows_equal(rules.apply_rules(rows, self.RULES), expected)

    def test_only_missing_key_excludes_row_from_later_rules(self, rows):
        counts_df = rules.count_violations(rows, self.RULES).select(
            "column_name", "violations"
        )
        assert_rows_equal(
            counts_df,
            [("id", 1), ("weight", 1), ("miles", 1), ("margin", 2), ("age", 1)],
        )

    def test_reports_one_reason_per_dropped_row(self, rows):
        dropped_df = rules.get_dropped_rows(rows, self.RULES).select(
            "id", "column_name", "rule", "bad_value"
        )
        assert_rows_equal(
            dropped_df,
            [(None, "id", "missing", None), ("both", "weight", "non_positive", "0")],
        )

    def test_flags_only_retained_rows(self, rows):
        flagged_df = rules.get_flagged_rows(rows, self.RULES).select(
            "id", "action", "bad_value"
        )
        assert_rows_equal(flagged_df, [("", "flag", "-0.001"), ("", "nullify", "121")])

    def test_empty_rule_list_drops_and_flags_nothing(self, rows):
        assert rules.apply_rules(rows, []).count() == 4
        assert rules.get_dropped_rows(rows, []).isEmpty()
        assert rules.get_flagged_rows(rows, []).isEmpty()

    def test_validates_typed_columns(self, spark):
        amounts_df = table(spark, "amount double", [(-1e-9,), (0.0,), (1e21,)])
        assert_rows_equal(
            rules.apply_rules(
                amounts_df, [rules.require_non_negative("amount", RuleAction.DROP)]
            ),
            [(0.0,), (1e21,)],
        )


class TestMapping:
    def test_entries_can_reference_earlier_target_columns(self, spark):
        source_df = table(
            spark,
            "`Unit.Price` string, kind string",
            [("1.005", "a"), ("x", "a"), ("2", None)],
        )
        entries = [
            MappingEntry("kind", mapping.DIRECT, "kind"),
            MappingEntry("Unit.Price", mapping.DECIMAL, "price"),
            MappingEntry("price", mapping.default(Decimal(5)), "price"),
            MappingEntry("price", mapping.aggregate_with("Sum", F.sum), "total"),
            MappingEntry("kind", mapping.SURROGATE_KEY, "key"),
        ]
        result = mapping.apply_mapping(source_df, entries, grain=["kind"])
        assert result.columns == ["key", "kind", "total"]
        assert_rows_equal(
            result.drop("key"), [("a", Decimal("6.01")), (None, Decimal(2))]
        )

    def test_entry_accepts_string_and_typed_source_columns(self, spark):
        entries = [MappingEntry("id", mapping.ID, "id")]
        assert_rows_equal(
            mapping.apply_mapping(table(spark, "id string", [("12.0",)]), entries),
            [(12,)],
        )
        assert_rows_equal(
            mapping.apply_mapping(table(spark, "ID int", [(12,)]), entries), [(12,)]
        )


class TestChoosingRows:
    @pytest.fixture
    def history(self, spark):
        return table(
            spark,
            "id int, name string, flag boolean, load_date date",
            [
                (1, "old", True, day(1)),
                (1, None, None, day(2)),
                (2, None, False, day(1)),
                (2, "\U0001f69a", False, day(1)),
                (2, "～", None, day(1)),
                (2, "～", True, day(1)),
                (None, "nobody", True, day(3)),
            ],
        )

    def test_latest_records_break_ties_by_ascending_code_point_with_nulls_last(
        self, history
    ):
        latest_df = latest.get_latest_records(history, "id", count("*").alias("rows"))
        assert_rows_equal(
            latest_df, [(1, None, None, day(2), 2), (2, "～", True, day(1), 4)]
        )

    def test_earliest_records_and_daily_deduplication(self, history):
        earliest_rows = [(1, "old", True, day(1)), (2, "～", True, day(1))]
        assert_rows_equal(latest.get_earliest_records(history, "id"), earliest_rows)
        assert_rows_equal(
            latest.deduplicate_daily(history, "id"),
            [*earliest_rows, (1, None, None, day(2))],
        )


class TestDimensions:
    STATES = "id int, load_date date, status string, miles int"

    def test_scd1_overwrites_with_null_and_late_row_only_updates_effective_date(
        self, spark
    ):
        existing_df = table(
            spark,
            "id int, name string, source_date date, effective_date date",
            [
                (1, "a", day(5), day(2)),
                (2, "b", day(5), day(2)),
                (3, "absent", day(5), day(2)),
            ],
        )
        batch_df = table(
            spark,
            "id int, name string, load_date date",
            [(1, None, day(6)), (2, "late", day(1))],
        )
        merged_df = dimensions.merge_scd1(existing_df, batch_df, "id", ["name"])
        assert_rows_equal(
            merged_df, [(1, None, day(6), day(2)), (2, "b", day(5), day(1))]
        )

    def test_scd2_creates_versions_only_when_tracked_columns_change(self, spark):
        states = [
            (1, day(1), None, 1),
            (1, day(2), None, 2),
            (1, day(4), "on", 3),
            (1, day(6), None, None),
        ]
        assert_rows_equal(
            dimensions.build_scd2_versions(
                table(spark, self.STATES, states), "id", ["status"]
            ),
            [
                (1, None, 2, day(1), day(4), False),
                (1, "on", 3, day(4), day(6), False),
                (1, None, None, day(6), None, True),
            ],
        )

    def test_scd2_incremental_merge_matches_full_build_and_is_idempotent(self, spark):
        rng = random.Random(3)
        rows = [
            (
                member_id,
                day(day_number),
                rng.choice(["on", "off", None]),
                rng.randrange(9),
            )
            for member_id in range(12)
            for day_number in rng.sample(range(1, 20), rng.randrange(1, 9))
        ]
        states_df = table(spark, self.STATES, rows)
        expected = dimensions.build_scd2_versions(states_df, "id", ["status"]).collect()
        early_df = states_df.where("day(load_date) < 10")
        late_df = states_df.where("day(load_date) >= 10")
        merged_df = dimensions.merge_scd2(
            dimensions.build_scd2_versions(early_df, "id", ["status"]),
            late_df,
            "id",
            ["status"],
        )
        assert_rows_equal(merged_df, expected)
        assert_rows_equal(
            dimensions.merge_scd2(merged_df, late_df, "id", ["status"]), expected
        )

    def test_calendar_derives_date_attributes(self, spark):
        calendar_df = dimensions.build_calendar(
            spark, date(2026, 3, 7), date(2026, 3, 7)
        )
        assert_rows_equal(
            calendar_df,
            [(20260307, date(2026, 3, 7), 7, 3, "March", 1, 2026, "Saturday", True)],
        )


class TestKeysAndOrder:
    def test_surrogate_keys_are_unique_and_independent_of_partitioning(self, spark):
        def generate_keys(num_partitions: int) -> dict:
            return dict(
                spark.range(5000, numPartitions=num_partitions)
                .select("id", fresh_key("id", after=70))
                .collect()
            )

        assert generate_keys(3) == generate_keys(11)
        assert len(set(generate_keys(3).values())) == 5000
        assert min(generate_keys(3).values()) > 70

    def test_row_numbers_are_consecutive_across_partitions(self, spark, scratch):
        squares_df = spark.range(1000, numPartitions=5).selectExpr(
            "(999 - id) * (999 - id) AS value"
        )
        with spark_settings(spark, NO_COALESCE_CONF):
            numbered_df = ordered.add_row_numbers(
                squares_df, ["value"], "number", scratch, after=10
            )
        assert_rows_equal(
            numbered_df, [(root * root, root + 11) for root in range(1000)]
        )

    def test_running_values_continue_across_partitions_of_skewed_group(
        self, spark, scratch
    ):
        rng = random.Random(5)
        rows = [
            (rng.choice("aaaaaabcd"), time, rng.choice([None, 1, 20]))
            for time in range(400)
        ]
        groups = defaultdict(list)
        for row in rows:
            groups[row[0]].append(row)
        expected = []
        for group_rows in groups.values():
            amounts = [amount for _, _, amount in group_rows]
            totals = accumulate(amount or 0 for amount in amounts)
            expected += [
                (*row, total, previous)
                for row, total, previous in zip(group_rows, totals, [None, *amounts])
            ]

        visits_df = table(spark, "owner string, time int, amount int", rows)
        amount = col("amount")
        with spark_settings(spark, NO_COALESCE_CONF):
            result = ordered.add_running_values(
                visits_df,
                "owner",
                ["time"],
                scratch,
                {"total": amount},
                {"last": amount},
            )
        assert_rows_equal(result, expected)


class TestJoins:
    def test_as_of_join_matches_versions_across_month_boundaries(self, spark):
        march = date(2026, 3, 1)
        versions_df = table(
            spark,
            "id int, status string, effective_date date, expiry_date date, is_current boolean",
            [
                (1, "a", day(5), day(9), False),
                (1, "b", day(9), march, False),
                (1, "c", march, None, True),
            ],
        )
        expected = {
            day(4): None,
            day(5): "a",
            day(8): "a",
            day(9): "b",
            date(2026, 2, 28): "b",
            march: "c",
        }
        events_df = table(
            spark,
            "id int, on_day date",
            [(2, day(5)), *((1, as_of_date) for as_of_date in expected)],
        )
        joined_df = joins.join_version_as_of(events_df, versions_df, "id", "on_day")
        assert_rows_equal(joined_df.select("on_day", "as_of.status"), expected.items())

    def test_replicates_rows_exactly_n_times(self, spark):
        counts = [("a", 1), ("b", 1024), ("c", 1025), ("d", 5000)]
        replicated_df = joins.replicate_rows(
            table(spark, "name string, n int", counts), col("n")
        )
        assert_rows_equal(replicated_df.groupBy("name").count(), counts)

    def test_counts_parent_mismatches_without_materializing_pairs(self, spark):
        child_df = spark.range(100_000).selectExpr("7 AS id", "'cold' AS need")
        parent_df = spark.range(90_000).selectExpr(
            "7 AS id", "array('cold', 'warm', NULL)[id % 3] AS need"
        )
        assert_rows_equal(
            constraints.find_parent_mismatches(child_df, parent_df, "id", "need"),
            [(7, "cold", "warm", 3 * 10**9)],
        )
        assert_rows_equal(
            constraints.count_parent_mismatches(child_df, parent_df, "id", "need"),
            [(3 * 10**9,)],
        )


class TestGraphs:
    def test_connected_components_of_long_chain_star_and_cycle(self, spark, scratch):
        chain = random.Random(1).sample(range(100, 200), 100)
        edges = [
            *pairwise(chain),
            *((999, leaf) for leaf in range(300, 400)),
            (1, 2),
            (2, 3),
            (3, 1),
            (3, 1),
            (5, 5),
        ]
        components_df = graph.connected_components(
            table(spark, "node bigint, other bigint", edges), scratch
        )
        expected = [(node, 100) for node in range(101, 200)] + [
            (node, 300) for node in (*range(301, 400), 999)
        ]
        assert_rows_equal(components_df, [*expected, (2, 1), (3, 1)])

    def test_shortest_paths_minimize_hops_before_distance(self, spark, scratch):
        edges = [
            ("a", "b", 1),
            ("b", "c", 1),
            ("a", "c", 9),
            ("c", "d", 1),
            ("b", "d", 20),
        ]
        edges += [("d", "a", 1), ("unreachable", "a", 1)]
        edges_df = table(spark, "origin string, destination string, length int", edges)
        paths_df = graph.find_shortest_paths(
            edges_df, table(spark, "node string", [("a",)]), scratch
        )
        assert_rows_equal(
            paths_df, [("a", 0, 0), ("b", 1, 1), ("c", 1, 9), ("d", 2, 10)]
        )

    def test_shortest_paths_traverse_entire_chain(self, spark, scratch):
        chain_df = spark.range(10).selectExpr(
            "id AS origin", "id + 1 AS destination", "2 AS length"
        )
        paths_df = graph.find_shortest_paths(
            chain_df, spark.range(1).toDF("node"), scratch
        )
        assert_rows_equal(paths_df, [(node, node, 2 * node) for node in range(11)])


class TestProfiles:
    def test_null_counts_as_distinct_but_is_excluded_from_samples(self, spark):
        df = table(
            spark,
            "letter string, n int",
            [("b", 1), ("a", 2), ("a", 3), (None, 4), (None, 4)],
        )
        result = profile.profile_columns({"full": df, "empty": df.select("n").limit(0)})
        assert_rows_equal(
            result.select(
                "table_name",
                "column_name",
                "null_count",
                "distinct_count",
                "sample_values",
            ),
            [
                ("full", "letter", 2, 3, "a, b"),
                ("full", "n", 0, 4, "4, 1, 2"),
                ("empty", "n", 0, 0, ""),
            ],
        )

    def test_rejects_frequency_threshold_below_sketch_precision(self, spark):
        with pytest.raises(ValueError, match="share"):
            profile.estimate_frequent_values(spark.range(1), ["id"], share=0.0001)
