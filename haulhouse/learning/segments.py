"""Client segmentation by shipment weight, distance and cold-chain share."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    stddev_pop,
    struct,
)

from haulhouse.model.vocabulary import COLD_CHAIN_TEMPERATURES
from haulhouse.reports.mart import Mart

log = logging.getLogger(__name__)

FEATURES = ("avg_weight_lbs", "avg_distance_miles", "cold_share")

# k-means can produce an empty cluster, in which case it is retried with the next seed.
_SEEDS = range(1, 11)


def segment_clients(mart: Mart, num_segments: int = 4) -> DataFrame:
    """Return the features and ``segment`` of each client that has shipments with both a weight and a distance."""
    is_cold_chain = col("temp_requirements").isin(*COLD_CHAIN_TEMPERATURES)
    profiles_df = (
        mart.facts("client_id")
        .dropna(subset=["weight_lbs", "distance_miles"])
        .groupBy("client_id")
        .agg(
            # Divide exact sums so that clients with identical shipments get identical features.
            expr("double(sum(weight_lbs) / count(1)) AS avg_weight_lbs"),
            expr("double(sum(distance_miles) / count(1)) AS avg_distance_miles"),
            (count_if(is_cold_chain) / count("*")).alias("cold_share"),
        )
    )
    return assign_segments(mart.scratch.keep(profiles_df), num_segments)


def assign_segments(profiles_df: DataFrame, num_segments: int) -> DataFrame:
    """Cluster a materialized DataFrame with k-means on standardized ``FEATURES``, numbering segments from 1."""
    num_segments = profiles_df.select(*FEATURES).distinct().limit(num_segments).count()
    if num_segments < 2:
        return profiles_df.withColumn("segment", lit(1))

    feature_stats = profiles_df.select(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_features = [
        (col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    features_df = profiles_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    for seed in _SEEDS:
        model = KMeans(
            k=num_segments, seed=seed, initSteps=num_segments, maxIter=100
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            break
    else:
        log.warning(
            "k-means filled fewer than %d segments from each of %d starts",
            num_segments,
            len(_SEEDS),
        )
    return model.transform(features_df).select(
        *profiles_df.columns, expr("prediction + 1 AS segment")
    )
