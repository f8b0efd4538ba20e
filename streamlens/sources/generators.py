"""Reproducible synthetic sources: clicks, random integers and sharded ranges.

Randomness comes from a seeded hash of each row's id, never from ``rand()``, so a
row is the same whatever the cluster size and however often a task is retried.
The hash is the first 8 hex digits of ``md5("seed:id:field")``, an unsigned 32-bit
number that plain SQL engines can reproduce.

Each generator has a batch form over ``spark.range`` and a streaming form over
the ``rate`` source, whose ``value`` column plays the role of the row id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default user names (any three) and URLs of the click generator.
DEFAULT_USERS = ("ann", "ben", "cy")
DEFAULT_URLS = ("./home", "./carts", "./pro", "./prod?id=100", "./prod?id=10")


def hash32(seed: int, row_id: Column, field: str) -> Column:
    """An unsigned 32-bit hash of ``seed:id:field`` (first 8 hex digits of its MD5)."""
    text = F.concat_ws(":", F.lit(str(seed)), row_id.cast("string"), F.lit(field))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def pick(values: tuple[str, ...] | list[str], seed: int, row_id: Column, field: str) -> Column:
    """One element of ``values``, chosen uniformly by the hash."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(hash32(seed, row_id, field), F.lit(len(values))) + 1).cast("int"))


def _clicks_from_ids(ids: DataFrame, id_col: str, seed: int, users, urls, start_ms: int, step_ms: int) -> DataFrame:
    rid = F.col(id_col)
    return ids.select(
        rid.cast("long").alias("seq"),
        pick(users, seed, rid, "user").alias("user_name"),
        pick(urls, seed, rid, "url").alias("url"),
        (F.lit(int(start_ms)) + rid.cast("long") * F.lit(int(step_ms))).alias("ts_ms"),
    )


def generate_clicks(spark: SparkSession, n: int, seed: int = 0, users=DEFAULT_USERS, urls=DEFAULT_URLS,
                    start_ms: int = 0, step_ms: int = 1000, num_partitions: int | None = None) -> DataFrame:
    """``n`` clicks: seq 0..n-1, uniform user and URL, ``ts_ms = start_ms + seq * step_ms``."""
    ids = spark.range(0, int(n), 1, num_partitions)
    return _clicks_from_ids(ids, "id", seed, list(users), list(urls), start_ms, step_ms)


def stream_clicks(spark: SparkSession, rows_per_second: int, seed: int = 0, users=DEFAULT_USERS,
                  urls=DEFAULT_URLS, start_ms: int = 0, step_ms: int = 1000) -> DataFrame:
    """The same clicks as an endless, rate-limited stream."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(int(rows_per_second))).load()
    return _clicks_from_ids(rate, "value", seed, list(users), list(urls), start_ms, step_ms)


def _ints_from_ids(ids: DataFrame, id_col: str, seed: int, shard: Column) -> DataFrame:
    rid = F.col(id_col)
    return ids.select(
        rid.cast("long").alias("id"),
        shard.cast("int").alias("shard"),
        (hash32(seed, rid, "value") - F.lit(1 << 31)).cast("int").alias("value"),
    )


def generate_ints(spark: SparkSession, n: int, seed: int = 0, shards: int = 2) -> DataFrame:
    """``n`` signed 32-bit integers, uniform over the whole range, from ``shards`` tasks.

    Ids are split into ``shards`` contiguous ranges, one per task; ``shard`` is the
    task that produced the row.
    """
    ids = spark.range(0, int(n), 1, int(shards))
    return _ints_from_ids(ids, "id", seed, F.spark_partition_id())


def stream_ints(spark: SparkSession, rows_per_second: int, seed: int = 0, shards: int = 2) -> DataFrame:
    """The same integers as an endless, rate-limited stream from ``shards`` source tasks."""
    rate = (
        spark.readStream.format("rate")
        .option("rowsPerSecond", str(int(rows_per_second)))
        .option("numPartitions", str(int(shards)))
        .load()
    )
    return _ints_from_ids(rate, "value", seed, F.spark_partition_id())


def sharded_range(spark: SparkSession, lo: int, hi: int, shards: int = 2, tasks_per_shard: int = 1) -> DataFrame:
    """Integers ``lo..hi`` (inclusive); shard ``k`` emits the values congruent to ``k``.

    Each shard is its own strided range, read by its own task(s), so no shuffle
    moves rows between shards.
    """
    parts = []
    for k in range(int(shards)):
        first = lo + ((k - lo) % shards)
        if first > hi:
            continue
        parts.append(
            spark.range(first, int(hi) + 1, int(shards), int(tasks_per_shard)).select(
                F.col("id").alias("value"), F.lit(k).cast("int").alias("shard")
            )
        )
    if not parts:
        return spark.range(0).select(F.col("id").alias("value"), F.lit(0).cast("int").alias("shard"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out
