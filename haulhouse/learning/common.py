"""Shared helpers for the supervised models: train/test split, outlier-robust features and scoring results."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    log2,
    posexplode,
    when,
)

# Hold out every fifth shipment ID, so split assignments stay stable as the data grows.
TEST_SPLIT_MODULUS = 5

# The multiple of the median at which a saturated feature is half its linear value.
_HALF_SATURATION = 8
_BINS_PER_OCTAVE = 8


@dataclass(frozen=True)
class ScoringResult:
    """Predictions for all rows, plus test set metrics for the model and a simple baseline."""

    rows: DataFrame
    test_metrics: dict


def split(label: Column) -> Column:
    """Assign each shipment to the ``train`` or ``test`` split, or to ``unlabelled`` if its label is null."""
    is_test = col("shipment_id") % TEST_SPLIT_MODULUS == 0
    return when(label.isNull(), "unlabelled").when(is_test, "test").otherwise("train")


def scale_by_median(df: DataFrame, columns: Sequence[Column]) -> list[Column]:
    """Divide each positive-valued column by its median in ``df``, imputing nulls as 1.

    The median is approximated from a log-scale histogram, which has at most a few hundred bins and,
    unlike a quantile sketch, doesn't depend on row order.
    """
    bin_exprs = [
        floor(log2(column.cast("double")) * _BINS_PER_OCTAVE) for column in columns
    ]
    bin_counts = (
        df.select(posexplode(array(*bin_exprs)))
        .dropna()
        .groupBy("pos", "col")
        .count()
        .collect()
    )
    histograms = [
        sorted((bin_id, count) for pos, bin_id, count in bin_counts if pos == index)
        for index in range(len(columns))
    ]
    return [
        coalesce(column.cast("double") / _histogram_median(histogram), lit(1.0))
        for column, histogram in zip(columns, histograms)
    ]


def _histogram_median(histogram: Sequence[tuple[int, int]]) -> float:
    """Return the upper edge of the bin containing the median, or 1 if the histogram is empty."""
    bin_ids, counts = zip(*histogram) if histogram else ([-1], [1])
    cumulative_counts = list(accumulate(counts))
    return 2 ** (
        (bin_ids[bisect_left(cumulative_counts, cumulative_counts[-1] / 2)] + 1)
        / _BINS_PER_OCTAVE
    )


def diminishing(scaled_value: Column) -> Column:
    """Apply a saturating transform to a median-scaled value: nearly linear around 1, flattening for larger values."""
    return scaled_value / (1 + scaled_value / _HALF_SATURATION)


def one_hot_encode(column: str, categories: Sequence[str]) -> list[Column]:
    """Return one 0/1 indicator per category. Nulls and unknown categories encode as all zeros."""
    return [col(column).eqNullSafe(category).cast("double") for category in categories]


def build_training_data(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | float = 1.0,
) -> DataFrame:
    """Build a DataFrame with the ``features``, ``label`` and ``weight`` columns that Spark ML expects."""
    columns = (array_to_vector(array(*features)), label.cast("double"), lit(weight))
    return df.select(*columns).toDF("features", "label", "weight")


def linear_score(
    features: Sequence[Column], coefficients: Sequence[float], intercept: float
) -> Column:
    """Express a fitted linear model as a column expression, so scoring stays in whole-stage codegen."""
    return reduce(
        add,
        (
            feature * float(coefficient)
            for feature, coefficient in zip(features, coefficients)
        ),
        lit(intercept),
    )
