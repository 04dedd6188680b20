"""Tests for the ML models: held-out accuracy against simple baselines, label leakage and degenerate inputs."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from haulhouse.learning.fuel_cost import fit_fuel_costs
from haulhouse.learning.late_delivery import compute_roc_auc, fit_late_risk
from haulhouse.learning.segments import assign_segments
from haulhouse.queries import learning
from tests.helpers import assert_rows_equal, run_reference_query, table

PROFILE_SCHEMA = "client_id bigint, avg_weight_lbs double, avg_distance_miles double, cold_share double"


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def hauls(spark):
    """Return shipments whose fuel cost and lateness correlate with distance, with a few nulls and outliers."""
    return spark.range(600, numPartitions=2).selectExpr(
        "id AS shipment_id",
        "CAST(CASE id % 101 WHEN 1 THEN 9.9e7 WHEN 2 THEN NULL ELSE 100 + id END AS decimal(10,2)) AS distance_miles",
        "CAST(CASE id % 103 WHEN 1 THEN 99999999 WHEN 2 THEN NULL ELSE 9000 END AS decimal(10,2)) AS weight_lbs",
        "CAST(if(id = 7, 99999999, 70 + id / 2) AS decimal(10,2)) AS fuel_cost_usd",
        "if(id % 2 = 0, 'Frozen', NULL) AS temp_requirements",
        "if(id % 3 = 0, 'Diesel', 'Steam') AS engine_type",
        "'Brokered' AS shipment_type",
        "nullif(id % 7, 0) AS carrier_id",
        "id + pmod(hash(id), 200) > 400 AS is_late",
    )


def get_expected_split(shipment_id: int, label: object) -> str:
    return "unlabelled" if label is None else "train" if shipment_id % 5 else "test"


def pairwise_auc(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def test_fuel_model_beats_flat_rate_baseline_on_test_split(spark, sample):
    facts = {
        row.shipment_id: row
        for row in run_reference_query(sample, "fact_shipments")
        if row.shipment_type == "Internal"
    }
    rows = learning.fuel_cost_estimate(spark, sample).collect()
    expected = [
        (
            shipment_id,
            get_expected_split(shipment_id, fact.fuel_cost_usd),
            fact.fuel_cost_usd,
        )
        for shipment_id, fact in facts.items()
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert all(0 <= row.estimated_cost_usd < 1e8 for row in rows)

    train_facts = [facts[row.shipment_id] for row in rows if row.split == "train"]
    facts_with_distance = [
        fact for fact in train_facts if fact.distance_miles is not None
    ]
    cost_per_mile = sum(fact.fuel_cost_usd for fact in facts_with_distance) / sum(
        fact.distance_miles for fact in facts_with_distance
    )
    mean_cost = sum(fact.fuel_cost_usd for fact in train_facts) / len(train_facts)

    def predict_flat_rate(fact) -> Decimal:
        return (
            mean_cost
            if fact.distance_miles is None
            else fact.distance_miles * cost_per_mile
        )

    test_rows = [row for row in rows if row.split == "test"]
    model_error = sum(
        abs(row.estimated_cost_usd - float(row.fuel_cost_usd)) for row in test_rows
    )
    assert model_error < 0.6 * float(
        sum(
            abs(predict_flat_rate(facts[row.shipment_id]) - row.fuel_cost_usd)
            for row in test_rows
        )
    )


def test_fuel_model_ignores_outliers_and_test_labels(hauls):
    estimates = (
        fit_fuel_costs(hauls).rows.select("shipment_id", "estimated_cost_usd").collect()
    )
    assert dict(estimates)[300] == pytest.approx(220, rel=0.02)
    altered_labels_df = hauls.withColumn(
        "fuel_cost_usd", expr("if(shipment_id % 5 = 0, 1, fuel_cost_usd)")
    )
    assert_rows_equal(
        fit_fuel_costs(altered_labels_df).rows.select(
            "shipment_id", "estimated_cost_usd"
        ),
        estimates,
    )


@pytest.mark.parametrize("size", [30, 3000])
def test_fuel_model_does_not_clip_rare_long_hauls_at_any_dataset_size(
    spark, hauls, size
):
    miles = expr("if(id % 29 = 10, 2500, 20 + id * 7 % 100)")
    shipments_df = spark.range(size).select(
        col("id").alias("shipment_id"),
        miles.cast("decimal(10,2)").alias("distance_miles"),
        (30 + 0.7 * miles).cast("decimal(10,2)").alias("fuel_cost_usd"),
    )
    result = fit_fuel_costs(
        hauls.limit(0).unionByName(shipments_df, allowMissingColumns=True)
    )
    assert result.test_metrics["model"] == "regression"
    assert result.rows.where(
        "shipment_id = 10"
    ).first().estimated_cost_usd == pytest.approx(1780, rel=0.02)


def test_late_risk_matches_late_rate_of_outlier_carrier(spark, hauls):
    shipments_df = spark.range(60_000).selectExpr(
        "id AS shipment_id",
        "id div 5 % 10 AS carrier_id",
        "pmod(hash(id), 100) < if(carrier_id = 0, 50, 2) AS is_late",
    )
    train_df = fit_late_risk(
        hauls.limit(0).unionByName(shipments_df, allowMissingColumns=True)
    ).rows.where("split = 'train'")
    bias, max_probability = train_df.selectExpr(
        "avg(late_probability - int(is_late))", "max(late_probability)"
    ).first()
    assert (bias, max_probability) == (
        pytest.approx(0, abs=0.002),
        pytest.approx(0.5, abs=0.02),
    )


def test_fuel_model_selects_baseline_when_flat_rate_is_exact(hauls):
    flat_rate_df = hauls.withColumn(
        "fuel_cost_usd", expr("CAST(distance_miles / 2 AS decimal(10,2))")
    )
    metrics = fit_fuel_costs(flat_rate_df).test_metrics
    assert (metrics["model"], metrics["model_mean_absolute_error"]) == ("baseline", 0)


@pytest.mark.parametrize(
    "change",
    [
        "NULL AS fuel_cost_usd",
        "0 AS fuel_cost_usd",
        "5 AS fuel_cost_usd",
        "NULL AS distance_miles",
    ],
)
def test_fuel_model_handles_degenerate_training_data(hauls, change):
    value, column = change.split(" AS ")
    scored_df = fit_fuel_costs(
        hauls.withColumn(column, expr(value).cast("decimal(10,2)"))
    ).rows
    assert scored_df.where("estimated_cost_usd BETWEEN 0 AND 1e8").count() == 600


def test_late_risk_beats_distance_baseline_and_is_calibrated(spark, sample):
    facts = {
        row.shipment_id: row
        for row in run_reference_query(sample, "accepted_shipments")
        if row.expected_delivery_date
    }
    labels = {
        shipment_id: (
            fact.delivery_date > fact.expected_delivery_date
            if fact.delivery_status == "Delivered"
            else None
        )
        for shipment_id, fact in facts.items()
    }
    rows = learning.late_delivery_risk(spark, sample).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [
            (shipment_id, get_expected_split(shipment_id, is_late), is_late)
            for shipment_id, is_late in labels.items()
        ],
    )
    assert all(0 <= row.late_probability <= 1 for row in rows)

    train_rows, test_rows = (
        [row for row in rows if row.split == split] for split in ("train", "test")
    )
    assert np.mean(
        [row.late_probability - row.is_late for row in train_rows]
    ) == pytest.approx(0, abs=0.01)
    test_labels = [row.is_late for row in test_rows]
    baseline_auc = pairwise_auc(
        [float(facts[row.shipment_id].distance_miles or 0) for row in test_rows],
        test_labels,
    )
    assert (
        pairwise_auc([row.late_probability for row in test_rows], test_labels)
        > baseline_auc + 0.01
    )


def test_late_risk_ignores_test_labels(hauls):
    def fit_and_score(df):
        return (
            fit_late_risk(df).rows.select("shipment_id", "late_probability").collect()
        )

    assert_rows_equal(
        fit_and_score(
            hauls.withColumn("is_late", expr("is_late != (shipment_id % 5 = 0)"))
        ),
        fit_and_score(hauls),
    )


@pytest.mark.parametrize(("label", "probability"), [(True, 1), (False, 0), (None, 0.5)])
def test_late_risk_handles_constant_or_null_labels(hauls, label, probability):
    rows = fit_late_risk(
        hauls.withColumn("is_late", lit(label).cast("boolean"))
    ).rows.collect()
    assert [row.late_probability for row in rows] == pytest.approx(
        [probability] * 600, abs=0.01
    )


def test_roc_auc_counts_ties_as_half(spark):
    scores = [0.0, 0.2, 0.2, 0.7, 0.9, 0.0]
    labels = [True, True, False, False, True, False]
    df = table(spark, "score double, late boolean", zip([None, *scores[1:]], labels))
    metrics = compute_roc_auc(df, "late", {"auc": col("score")})
    assert metrics == {"auc": pytest.approx(pairwise_auc(scores, labels))}


def test_clients_are_assigned_to_nearest_centroid(spark, sample):
    segments_df = learning.client_segments(spark, sample)
    assert_rows_equal(
        segments_df.drop("segment"), run_reference_query(sample, "client_profiles")
    )
    values = np.array([row[1:] for row in segments_df.collect()])
    features, segments = values[:, :3], values[:, 3]
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == {1, 2, 3, 4}
    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
    )
    nearest_segments = (
        np.linalg.norm(scaled_features[:, None] - centroids, axis=2).argmin(axis=1) + 1
    )
    assert (nearest_segments == segments).mean() > 0.98


@pytest.mark.parametrize("points", [0, 1, 3, 4])
def test_assigns_one_segment_per_profile_with_at_most_k_distinct_profiles(
    spark, points
):
    weights = [0.1, 0.2, 0.3, 9e7][:points]
    clients = [
        (client_id, weight, 0.1, 0.0)
        for client_id, weight in enumerate(weights[:1] * 50 + weights)
    ]
    segments_df = (
        assign_segments(table(spark, PROFILE_SCHEMA, clients), 4)
        .select("avg_weight_lbs", "segment")
        .distinct()
    )
    assert sorted(row.segment for row in segments_df.collect()) == list(
        range(1, points + 1)
    )
