"""Deterministic surrogate key generation, independent of partitioning and task retries."""

from pyspark.sql import Column, Window
from pyspark.sql.functions import lit, pmod, row_number, when, xxhash64

# Upper bound on key generation parallelism. A trillion rows yield about 15 million per bucket.
NUM_SALT_BUCKETS = 65536


def fresh_key(
    *natural_key: Column | str, after: int = 0, among: Column | None = None
) -> Column:
    """Generate a unique ``bigint`` greater than ``after`` for each row. Natural keys must be unique.

    Rows are hashed into buckets, and bucket ``i`` assigns the keys ``i + 1``, ``i + 1 + NUM_SALT_BUCKETS``
    and so on, offset by ``after``. This needs one balanced shuffle and no global sort or counting pass,
    but leaves gaps. Use ``ordered.add_row_numbers`` when consecutive numbers are required.
    If the condition ``among`` is given, only rows that satisfy it get a key.
    """
    bucket_id = pmod(xxhash64(*natural_key), lit(NUM_SALT_BUCKETS))
    bucket_window = (
        Window.partitionBy(bucket_id)
        if among is None
        else Window.partitionBy(bucket_id, among)
    )
    row_index = (
        row_number().over(bucket_window.orderBy(*natural_key)).cast("bigint") - 1
    )
    surrogate_key = row_index * NUM_SALT_BUCKETS + bucket_id + (after + 1)
    return surrogate_key if among is None else when(among, surrogate_key)
