"""Test task input prefetching and the size check before a broadcast join."""

import time
from threading import Event

import pytest

from haulhouse.llm.runtime import (
    MAX_BROADCAST_BYTES,
    materialize_for_join,
    prefetch_batches,
)
from haulhouse.sources.scratch import ScratchSpace
from tests.helpers import get_final_plan, spark_settings


def test_prefetch_is_bounded_and_preserves_order_when_task_stalls():
    fetched, prefetch_started = [], Event()

    def generate_batches():
        for i in range(100):
            fetched.append(i)
            yield i
            prefetch_started.set()

    batches = prefetch_batches(generate_batches(), patience=0.02)
    assert next(batches) == 0
    assert prefetch_started.wait(10)
    time.sleep(0.3)
    assert len(fetched) < 15
    assert list(batches) == list(range(1, 100))


def test_prefetch_propagates_input_errors():
    with pytest.raises(ZeroDivisionError):
        list(prefetch_batches(1 / divisor for divisor in (1, 0)))


@pytest.mark.parametrize(("rows", "broadcast"), [(4, True), (5, False)])
def test_broadcasts_only_tables_within_size_limit(spark, rows, broadcast):
    with ScratchSpace(spark) as scratch, spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        lookup_df = materialize_for_join(
            spark.range(rows), scratch, MAX_BROADCAST_BYTES // 4
        )
        assert (
            "Broadcast" in get_final_plan(spark.range(9).join(lookup_df, "id"))
        ) == broadcast
