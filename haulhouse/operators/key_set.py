"""Key filters built from a small batch, used to skip most of the data in a large table."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, isnotnull, shiftright

from haulhouse.functions.text import quoted
from haulhouse.operators.joins import filter_by_keys
from haulhouse.sources.scratch import ScratchSpace
from haulhouse.sources.tables import observe_row_count

# Keys are collected as at most 2 ** 12 + 1 buckets, which are merged into at most _MAX_RANGES ranges.
_BUCKET_BITS = 12
_MAX_RANGES = 32

# Spark automatically broadcasts key sets up to this size, so a bitmap filter would add no benefit.
_SMALL_KEY_SET_SIZE = 20_000
# Maximum number of 64-bit words in a bitmap. Prime, so evenly spaced keys don't collide in a few words.
_BITMAP_WORDS = 1_048_573


class BitmapFilter:
    """An approximate membership filter for integer keys, backed by a bitmap small enough to broadcast.

    There are no false negatives. False positives occur when two values map to the same bit.
    """

    def __init__(
        self, keys_df: DataFrame, scratch: ScratchSpace, words: int = _BITMAP_WORDS
    ):
        self._words = words
        word_index, bit_mask = self._place("key")
        bitmap_df = (
            keys_df.toDF("key")
            .dropna()
            .groupBy(word_index.alias("_word"))
            .agg(bit_or(bit_mask).alias("_bits"))
        )
        self._bitmap = broadcast(scratch.keep(bitmap_df))

    def select(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows that match the filter, without a shuffle."""
        return df.join(self._bitmap, self._passes(key), "left_semi")

    def mark(self, df: DataFrame, key: str, flag_column: str) -> DataFrame:
        """Add a boolean column indicating whether each row matches the filter."""
        joined_df = df.join(self._bitmap, self._passes(key), "left")
        return joined_df.withColumn(flag_column, isnotnull("_word")).drop(
            "_word", "_bits"
        )

    def _passes(self, key: str) -> Column:
        word_index, bit_mask = self._place(key)
        return (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)

    def _place(self, key: str) -> tuple[Column, Column]:
        key_sql = f"bigint({quoted(key)})"
        return expr(f"pmod(shiftright({key_sql}, 6), {self._words})"), expr(
            f"shiftleft(1L, int({key_sql} & 63))"
        )


class KeySet:
    """The distinct non-null keys of a DataFrame with a single integer column, materialized once."""

    def __init__(self, keys_df: DataFrame, scratch: ScratchSpace):
        distinct_df, stats = observe_row_count(
            keys_df.toDF("key").dropna().distinct(),
            expr("array(min(key), max(key)) AS ends"),
        )
        self._keys = scratch.keep(distinct_df)
        self._ranges = self._cover(*stats.get["ends"]) if stats.get["rows"] else []
        self._sieve = (
            BitmapFilter(self._keys, scratch)
            if stats.get["rows"] > _SMALL_KEY_SET_SIZE
            else None
        )

    def select(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is in the set. Parquet files sorted by the key benefit from page skipping."""
        candidates_df = self.near(df, key)
        return (
            filter_by_keys(candidates_df, key, self._keys)
            if self._sieve
            else candidates_df
        )

    def near(self, df: DataFrame, key: str) -> DataFrame:
        """Return a superset of the rows from ``select``, without a shuffle regardless of the number of keys."""
        range_predicate = " OR ".join(
            f"{quoted(key)} >= {low}L AND {quoted(key)} <= {high}L"
            for low, high in self._ranges
        )
        pruned_df = df.where(range_predicate or "false")
        return (
            self._sieve.select(pruned_df, key)
            if self._sieve
            else filter_by_keys(pruned_df, key, self._keys)
        )

    def _cover(self, min_key: int, max_key: int) -> list[tuple[int, int]]:
        """Compute ranges that cover all keys and exclude the largest gaps between them."""
        bucket_id = shiftright(
            "key", max((max_key - min_key).bit_length() - _BUCKET_BITS, 0)
        )
        buckets = sorted(
            row[1:]
            for row in self._keys.groupBy(bucket_id)
            .agg(F.min("key"), F.max("key"))
            .collect()
        )
        indices_by_gap = sorted(
            range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
        )
        split_points = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(buckets)]
        return [
            (buckets[start][0], buckets[end - 1][1])
            for start, end in pairwise(split_points)
        ]
