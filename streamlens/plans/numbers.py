"""Batch jobs over the ``number_feed`` table (integers from a two-way parallel source).

Each is a function of ``(spark, data_dir)``; ``*_SQL`` constants state the result
in plain SQL where it can be stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens import tables
from streamlens.operators import partitioning, running


def _numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.number_feed(spark, data_dir)


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 64-bit sum of value per source shard."""
    return running.group_sum(_numbers(spark, data_dir), "src_shard", "value")


GROUP_SUM_SQL = "SELECT src_shard, CAST(sum(CAST(value AS BIGINT)) AS BIGINT) AS total FROM number_feed GROUP BY src_shard"


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running 64-bit total of value per shard, one row per number in id order.

    Only two keys exist, so a keyed window would put half the table in one task;
    the prefix scan splits each shard into id ranges instead.
    """
    nums = _numbers(spark, data_dir).select("num_id", "src_shard", "value")
    return running.running_sum(nums, "src_shard", "value", "num_id").select("num_id", "src_shard", "total")


RUNNING_SUM_SQL = """
SELECT num_id, src_shard,
       CAST(sum(CAST(value AS BIGINT)) OVER (PARTITION BY src_shard ORDER BY num_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM number_feed
"""


def running_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global running top-1 by value; on equal value the newer number leads."""
    nums = _numbers(spark, data_dir).select("num_id", "value")
    led = running.running_leader(nums, "value", "num_id", [])
    return led.select("num_id", "leader_num_id", "leader_value").withColumnRenamed("leader_num_id", "leader_id")


RUNNING_LEADER_SQL = """
WITH l AS (SELECT num_id, max({'v': value, 'i': num_id}) OVER (ORDER BY num_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m FROM number_feed)
SELECT num_id, m.i AS leader_id, m.v AS leader_value FROM l
"""


def partition_custom(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Rows placed by ``value mod 2`` (non-negative) into ``n`` partitions, not re-hashed."""
    nums = _numbers(spark, data_dir).select("num_id", "value")
    return partitioning.custom(nums, n, F.pmod(F.col("value"), F.lit(2)))


PARTITION_CUSTOM_SQL = "SELECT num_id, value, CAST(((value % 2) + 2) % 2 AS INTEGER) AS part FROM number_feed"


def partition_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows in partition 0 of a single-partition result."""
    return partitioning.global_one(_numbers(spark, data_dir).select("num_id", "value"))


PARTITION_GLOBAL_SQL = "SELECT num_id, value, 0 AS part FROM number_feed"


def partition_broadcast(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Every row copied into each of ``n`` partitions."""
    return partitioning.broadcast_rows(_numbers(spark, data_dir).select("num_id", "value"), n)


PARTITION_BROADCAST_SQL = "SELECT num_id, value, CAST(p AS INTEGER) AS part FROM number_feed, range(4) t(p)"


def partition_rescale(spark: SparkSession, data_dir: str, fanout: int = 2, shards: int = 2) -> DataFrame:
    """Each source shard's rows round-robin (in id order) over its own ``fanout`` partitions."""
    nums = _numbers(spark, data_dir).select("num_id", "src_shard")
    return partitioning.rescale(nums, "src_shard", "num_id", shards, fanout).select("num_id", "src_shard", "part")


PARTITION_RESCALE_SQL = """
SELECT num_id, src_shard,
       CAST(src_shard * 2 + (row_number() OVER (PARTITION BY src_shard ORDER BY num_id) - 1) % 2 AS INTEGER) AS part
FROM number_feed
"""


def partition_shuffle(spark: SparkSession, data_dir: str, n: int = 8, seed: int = 7) -> DataFrame:
    """Seeded pseudo-random placement over ``n`` partitions, the same on every retry."""
    nums = _numbers(spark, data_dir).select("num_id")
    return partitioning.shuffle(nums, n, "num_id", seed)
