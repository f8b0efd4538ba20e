"""Jobs that run caller-supplied Python over the click table.

Each job passes a small example function to the corresponding wrapper of
:mod:`streamlens.functions.udfs`; the examples restate native operators, so the
results can be checked against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from streamlens import tables
from streamlens.functions import udfs
from streamlens.plans.clicks import HOT_USER


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.click_events(spark, data_dir)


def user_of(row: dict):
    """Example one-to-one function: a click to its user name."""
    return row["user_name"]


def is_hot_user(row: dict) -> bool:
    """Example predicate: the click's user is exactly the hot user."""
    return row["user_name"] == HOT_USER


def click_fields(row: dict) -> list:
    """Example one-to-many function: user, URL and event time digits."""
    ts = row["ts_ms"]
    return [row["user_name"], row["url"], None if ts is None else str(int(ts))]


def add_counts(acc: dict, row: dict) -> dict:
    """Example reduce function: keep the accumulator's user and add the counts."""
    return {"user_name": acc["user_name"], "cnt": acc["cnt"] + row["cnt"]}


def utf16_units(text) -> int | None:
    """Length of a string in UTF-16 code units."""
    if text is None:
        return None
    return len(text.encode("utf-16-le")) // 2


class UrlLength:
    """Example function with setup and teardown: URL length in UTF-16 units."""

    def open(self, task_index: int) -> None:
        self.task_index = task_index

    def map(self, row: dict):
        return utf16_units(row["url"])

    def close(self) -> None:
        self.task_index = None


def udf_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's one-to-one function per click: ``(seq, result)``."""
    return udfs.map_rows(_clicks(spark, data_dir), user_of, StringType(), ["user_name"], keep=["seq"])


def udf_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks kept by a caller's predicate, all columns unchanged."""
    return udfs.filter_rows(_clicks(spark, data_dir), is_hot_user, ["user_name"])


def udtf_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's one-to-many function: ``(seq, pos, value)`` per emitted value."""
    return udfs.flat_map_rows(_clicks(spark, data_dir), click_fields, "seq", StringType(),
                              ["user_name", "url", "ts_ms"])


def udaf_running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's reduce folded over each user's ``(user_name, 1)`` pairs in arrival order.

    Adding counts is associative, so the hot user's clicks are folded in parallel
    chunks and joined by a carry.
    """
    pairs = _clicks(spark, data_dir).selectExpr("seq", "user_name", "CAST(1 AS BIGINT) AS cnt")
    schema = StructType([StructField("user_name", StringType()), StructField("cnt", LongType())])
    return udfs.running_reduce(pairs, "user_name", "seq", add_counts, schema, associative=True)


def udf_rich_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's per-row function with per-task setup and teardown and the task index."""
    return udfs.map_with_setup(_clicks(spark, data_dir), UrlLength, IntegerType(), "seq", ["url"], out="url_len")
