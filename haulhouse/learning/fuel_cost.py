"""Fuel cost model for own-fleet shipments, used to impute missing costs and detect implausible ones."""

import logging
import math
from itertools import takewhile
from operator import itemgetter

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    when,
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
from haulhouse.model.vocabulary import COLD_CHAIN_TEMPERATURES, ENGINE_TYPE
from haulhouse.operators.joins import lookup_join
from haulhouse.reports.mart import Mart

log = logging.getLogger(__name__)

# The relative error at which a row's weight is halved.
_CAUCHY_LOSS_SCALE = 0.3
# Reweighting stops when the relative change in coefficients is within this tolerance, or at the iteration limit.
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 20


def estimate_fuel_costs(mart: Mart) -> ScoringResult:
    """Estimate the fuel cost of every own-fleet shipment in the fact table."""
    engines_df = mart.vehicles().where("is_current").select("vehicle_id", "engine_type")
    shipments_df = lookup_join(
        mart.facts("vehicle_id").where("shipment_type = 'Internal'"),
        engines_df,
        "vehicle_id",
    )
    feature_cols = ("distance_miles", "weight_lbs", "temp_requirements", "engine_type")
    return fit_fuel_costs(
        mart.scratch.keep(
            shipments_df.select("shipment_id", "fuel_cost_usd", *feature_cols)
        )
    )


def fit_fuel_costs(shipments_df: DataFrame) -> ScoringResult:
    """Fit on the training split of a materialized DataFrame and predict ``estimated_cost_usd`` for all rows.

    Cost is modelled as a fixed amount plus a per-mile rate that depends on engine type, weight and refrigeration.
    The baseline uses a flat per-mile rate and is selected instead if its training error is lower.
    """
    cost = col("fuel_cost_usd").cast("double")
    shipments_df = shipments_df.withColumn("split", split(cost))
    train_df = shipments_df.where("split = 'train'")
    shipments_df, predictions = shipments_df.withColumn(
        "baseline", _fit_flat_rate_baseline(train_df)
    ), {"baseline": col("baseline")}
    if not train_df.isEmpty():
        predictions["regression"] = F.round(_fit_robust_regression(train_df, cost), 2)
        shipments_df = shipments_df.withColumn(
            "distance_miles",
            _mask_distance_outliers(train_df, cost, predictions["regression"]),
        )

    mae_exprs = [
        avg(F.abs(cost - prediction)).alias(name)
        for name, prediction in predictions.items()
    ]
    mae_by_split = {
        row["split"]: row.asDict()
        for row in shipments_df.groupBy("split").agg(*mae_exprs).collect()
    }
    train_mae = mae_by_split.get("train", {})
    test_mae = mae_by_split.get("test", {})
    best_model = min(predictions, key=lambda name: train_mae.get(name, 0))
    metrics = {
        "model": best_model,
        "model_mean_absolute_error": test_mae.get(best_model),
        "baseline_mean_absolute_error": test_mae.get("baseline"),
    }
    log.info("fuel cost model: %s", metrics)
    prediction = predictions[best_model].alias("estimated_cost_usd")
    return ScoringResult(
        shipments_df.select("shipment_id", "split", "fuel_cost_usd", prediction),
        metrics,
    )


def _fit_flat_rate_baseline(train_df: DataFrame) -> Column:
    """Predict distance times the training set's cost per mile, falling back to its mean cost."""
    cost_per_mile, mean_cost = train_df.selectExpr(
        "try_divide(double(sum(fuel_cost_usd) FILTER (WHERE distance_miles IS NOT NULL)), sum(distance_miles))",
        "double(avg(fuel_cost_usd))",
    ).first()
    return coalesce(
        col("distance_miles") * lit(cost_per_mile).cast("double"), lit(mean_cost or 0.0)
    )


def _mask_distance_outliers(
    train_df: DataFrame, cost: Column, prediction: Column
) -> Column:
    """Null out distances in the highest log2 bins when the training costs indicate data entry errors.

    A bin is treated as erroneous if masking its distances lowers the prediction error. Genuine long hauls are kept.
    """
    distance = col("distance_miles")
    abs_error = F.abs(cost - prediction)
    unmasked_df = train_df.withColumns(
        {"octave": floor(log2(distance)), "error": abs_error}
    )
    masked_df = unmasked_df.withColumn(
        "distance_miles", lit(None).cast("double")
    ).dropna(subset="octave")
    bin_flags = sorted(
        masked_df.groupBy("octave").agg(F.sum(abs_error) < F.sum("error")).collect(),
        reverse=True,
    )
    outlier_bins = [bin_id for bin_id, _ in takewhile(itemgetter(1), bin_flags)]
    return when(distance < 2.0 ** min(outlier_bins, default=math.inf), distance)


def _fit_robust_regression(train_df: DataFrame, cost: Column) -> Column:
    """Fit a regression with Cauchy loss on the relative error, using iteratively reweighted least squares (IRLS).

    Initial weights decrease with distance and cost so that extreme outliers cannot dominate the first fit.
    """
    scaled_distance, scaled_weight, scaled_cost = scale_by_median(
        train_df, [col("distance_miles"), col("weight_lbs"), cost]
    )
    indicators = [
        lit(1.0),
        *one_hot_encode("engine_type", ENGINE_TYPE.words),
        *one_hot_encode("temp_requirements", COLD_CHAIN_TEMPERATURES),
    ]
    features = [
        indicator * term
        for indicator in indicators
        for term in (scaled_distance, scaled_distance * diminishing(scaled_weight))
    ]
    # Light regularization keeps the normal equations solvable when an engine type or temperature never occurs.
    regression = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight")

    sample_weight = (1 + scaled_distance + scaled_cost) ** -2
    coefficients = np.zeros(len(features))
    for _ in range(_MAX_ITERATIONS):
        model = regression.fit(
            build_training_data(train_df, features, cost, sample_weight)
        )
        prediction = greatest(
            linear_score(features, model.coefficients, model.intercept), lit(0.0)
        )
        prev_coefficients = coefficients
        coefficients = model.coefficients.toArray()
        if np.linalg.norm(
            coefficients - prev_coefficients
        ) <= _CONVERGENCE_TOLERANCE * np.linalg.norm(coefficients):
            break
        scaled_residual = (cost - prediction) / (
            _CAUCHY_LOSS_SCALE * (least(cost, prediction) + 1)
        )
        sample_weight = 1 / ((1 + scaled_distance) ** 2 * (1 + scaled_residual**2))
    return prediction
