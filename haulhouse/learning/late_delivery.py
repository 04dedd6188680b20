"""Predict the probability that a shipment misses the expected delivery time on its tender."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    count_if,
    exp,
    expr,
    floor,
    inline,
    lit,
    sequence,
    signum,
    sort_array,
    struct,
    transform,
)

from haulhouse.learning.common import (
    ScoringResult,
    diminishing,
    build_training_data,
    one_hot_encode,
    linear_score,
    scale_by_median,
    split,
)
from haulhouse.model.vocabulary import COLD_CHAIN_TEMPERATURES
from haulhouse.operators.joins import lookup_join
from haulhouse.reports.mart import Mart

log = logging.getLogger(__name__)

# Prior precision (inverse variance) of the per-carrier log-odds offsets.
_CARRIER_PRIOR = 2.0
_OVERALL_PRIOR = 1e-3
# Number of bisection steps in the offset search, and decimal places used to bin the log-odds.
_SEARCH_STEPS = 24
_LOG_ODDS_DECIMALS = 2
# Scores within roughly this relative tolerance are treated as ties when computing AUC.
_SCORE_PRECISION = 1e-4


def estimate_late_risk(mart: Mart) -> ScoringResult:
    """Score every shipment in the fact table whose tender has an expected delivery time."""
    label_expr = "if(delivery_status = 'Delivered', delivery_date > expected_delivery_date, NULL) AS is_late"
    feature_cols = (
        "distance_miles",
        "weight_lbs",
        "temp_requirements",
        "shipment_type",
        "carrier_id",
    )
    return fit_late_risk(
        mart.scratch.keep(
            _join_known_carriers(mart).selectExpr(
                "shipment_id", label_expr, *feature_cols
            )
        )
    )


def _join_known_carriers(mart: Mart) -> DataFrame:
    carriers_df = mart.carriers().selectExpr("carrier_id", "carrier_id AS known_id")
    return lookup_join(mart.promised_facts(), carriers_df, "carrier_id").withColumn(
        "carrier_id", col("known_id")
    )


def fit_late_risk(shipments_df: DataFrame) -> ScoringResult:
    """Fit on the training split of a materialized DataFrame and predict ``late_probability`` for all rows.

    A logistic regression models distance, weight, refrigeration and shipment type. A per-carrier offset
    then adjusts the log-odds, with stronger shrinkage for carriers with fewer loads. Offsets are joined
    from a lookup table rather than encoded as features, so carrier cardinality is unbounded. A final global
    offset calibrates the mean training probability to the observed late rate. The baseline ranks by distance.
    """
    is_train = "split = 'train'"
    shipments_df = shipments_df.withColumn("split", split(col("is_late")))
    shipments_df = shipments_df.withColumn(
        "log_odds", _fit_log_odds(shipments_df.where(is_train))
    )

    carrier_train_df = shipments_df.where(is_train).where("carrier_id IS NOT NULL")
    shipments_df = lookup_join(
        shipments_df,
        _fit_group_offsets(carrier_train_df, ["carrier_id"], _CARRIER_PRIOR),
        "carrier_id",
    )
    shipments_df = shipments_df.withColumn(
        "log_odds", expr("log_odds + coalesce(shift, 0)")
    )
    global_offset = _fit_group_offsets(
        shipments_df.where(is_train), [], _OVERALL_PRIOR
    ).first()["shift"]

    scored_df = shipments_df.withColumn(
        "late_probability", F.round(_sigmoid(col("log_odds") + global_offset), 6)
    )
    scores = {
        "model_auc": col("late_probability"),
        "baseline_auc": col("distance_miles").cast("double"),
    }
    metrics = compute_roc_auc(scored_df.where("split = 'test'"), "is_late", scores)
    log.info("late delivery model: %s", metrics)
    return ScoringResult(
        scored_df.select("shipment_id", "split", "is_late", "late_probability"), metrics
    )


def _fit_log_odds(train_df: DataFrame) -> Column:
    late_count, on_time_count = train_df.selectExpr(
        "count_if(is_late)", "count_if(NOT is_late)"
    ).first()
    if not late_count or not on_time_count:
        return F.log(lit((late_count + 0.5) / (on_time_count + 0.5)))
    features = list(
        map(
            diminishing,
            scale_by_median(train_df, [col("distance_miles"), col("weight_lbs")]),
        )
    )
    features += one_hot_encode(
        "temp_requirements", COLD_CHAIN_TEMPERATURES
    ) + one_hot_encode("shipment_type", ["Brokered"])
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(
        build_training_data(train_df, features, col("is_late"))
    )
    return linear_score(features, model.coefficients, model.intercept)


def _fit_group_offsets(
    train_df: DataFrame, group_cols: list[str], prior_precision: float
) -> DataFrame:
    """Return each group's log-odds offset (``shift``) that maximizes the penalized likelihood.

    Each group is aggregated into a log-odds histogram whose size doesn't depend on the row count. The
    gradient decreases monotonically with the offset, so bisection finds its root and cannot diverge.
    """
    bins_df = train_df.groupBy(
        *group_cols, F.round("log_odds", _LOG_ODDS_DECIMALS).alias("at")
    )
    bins_df = bins_df.agg(count("*").alias("rows"), count_if("is_late").alias("late"))
    histograms_df = bins_df.groupBy(*group_cols).agg(
        sort_array(collect_list(struct("at", "rows", "late"))).alias("bars")
    )

    def refine_offset(offset: Column, step: Column) -> Column:
        residuals = transform(
            "bars",
            lambda bucket: bucket["late"]
            - bucket["rows"] * _sigmoid(bucket["at"] + offset),
        )
        return (
            offset
            + signum(
                aggregate(residuals, -prior_precision * offset, lambda acc, x: acc + x)
            )
            * 8
            * 0.5**step
        )

    offset = aggregate(sequence(lit(0), lit(_SEARCH_STEPS)), lit(0.0), refine_offset)
    return histograms_df.select(*group_cols, offset.alias("shift"))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def compute_roc_auc(
    df: DataFrame, label_col: str, scores: dict[str, Column]
) -> dict[str, float | None]:
    """Compute ROC AUC for each non-negative score, giving ties half credit and treating null scores as 0.

    Scores are binned into a log-scale histogram whose size doesn't depend on the row count.
    """
    bin_exprs = [
        struct(
            lit(name).alias("score"),
            floor(F.log(score) / _SCORE_PRECISION).alias("bar"),
        )
        for name, score in scores.items()
    ]
    histogram_df = (
        df.select(label_col, inline(array(*bin_exprs)))
        .groupBy("score", "bar")
        .agg(
            expr(f"double(count_if({label_col})) AS yes"),
            expr(f"double(count_if(NOT {label_col})) AS no"),
        )
    )
    negatives_below = (
        F.sum("no").over(Window.partitionBy("score").orderBy("bar")) - col("no") / 2
    )
    auc = expr("try_divide(sum(yes * beaten), sum(yes) * sum(no))")
    auc_df = (
        histogram_df.withColumn("beaten", negatives_below).groupBy("score").agg(auc)
    )
    return dict.fromkeys(scores) | dict(auc_df.collect())
