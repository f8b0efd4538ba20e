"""Explicit row placement across partitions.

Each function returns the rows placed by a real repartition, with ``part`` set to
``spark_partition_id()`` after the exchange, so the placement can be inspected.

* ``by_key``     -- hash by key: equal keys share a partition
* ``shuffle``    -- seeded pseudo-random placement, stable on task retry
* ``rebalance``  -- round-robin over a global row number: sizes differ by at most one
* ``rescale``    -- each shard's rows round-robin over its own group of partitions
* ``broadcast``  -- every row copied into every partition
* ``global_one`` -- everything into partition 0, for small results with one writer
* ``custom``     -- a caller's expression is the partition index itself (no re-hash)

``repartitionById`` places a row in exactly the partition its integer id names
(``pmod`` of it), which is what ``custom``, ``rescale`` and ``broadcast`` need;
``repartition(n, expr)`` would hash the expression again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators.scan import Buckets, RunningAgg, running_aggregate


def _with_part(df: DataFrame, out: str = "part") -> DataFrame:
    return df.withColumn(out, F.spark_partition_id())


def by_key(df: DataFrame, n: int, key: str | Column) -> DataFrame:
    """Hash-partition by ``key`` into ``n`` partitions (null is one key)."""
    return _with_part(df.repartition(n, key))


def custom(df: DataFrame, n: int, part: Column) -> DataFrame:
    """Place each row in partition ``part`` (an integer expression, taken modulo ``n``)."""
    return _with_part(df.repartitionById(n, F.pmod(part, F.lit(n)).cast("int")))


def shuffle(df: DataFrame, n: int, key: str | Column, seed: int = 0) -> DataFrame:
    """Pseudo-random placement from a seeded hash of a unique key; the same on retry."""
    k = F.col(key) if isinstance(key, str) else key
    return custom(df, n, F.xxhash64(k, F.lit(int(seed))))


def rebalance(df: DataFrame, n: int, order_by: str, buckets: Buckets | None = None) -> DataFrame:
    """Round-robin by global row number in ``order_by`` order; sizes differ by at most one.

    The row number is a key-less running count from the prefix scan, so no task
    ever numbers the whole table.
    """
    numbered = running_aggregate(df, {"__pos": RunningAgg("count", F.lit(1))}, [order_by], None, buckets)
    placed = custom(numbered, n, F.col("__pos") - F.lit(1))
    return placed.drop("__pos")


def rescale(df: DataFrame, shard: str, order_by: str, shards: int, fanout: int,
            buckets: Buckets | None = None) -> DataFrame:
    """Shard ``k``'s rows go round-robin (in ``order_by`` order) to partitions ``k*f .. k*f+f-1``."""
    numbered = running_aggregate(df, {"__pos": RunningAgg("count", F.lit(1))}, [order_by], [shard], buckets)
    target = F.col(shard) * F.lit(fanout) + F.pmod(F.col("__pos") - F.lit(1), F.lit(fanout))
    return custom(numbered, shards * fanout, target).drop("__pos")


def broadcast_rows(df: DataFrame, n: int) -> DataFrame:
    """Copy every row into each of ``n`` partitions; ``part`` is the copy's partition."""
    copies = df.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return _with_part(copies.repartitionById(n, F.col("__copy"))).drop("__copy")


def global_one(df: DataFrame) -> DataFrame:
    """All rows into the single partition 0; meant for small results."""
    return _with_part(df.repartition(1))
