"""Keyed scans with buckets small enough that the busiest users are split.

With a 300-row bucket target the hot user (thousands of clicks) and a few others are
split into buckets while the long tail stays whole, so both paths meet in one run.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from streamlens import tables
from streamlens.operators import event_time, running
from streamlens.operators.scan import hot_key_threshold, plan_buckets
from streamlens.plans import clicks, numbers
from streamlens.plans.clicks import most_active

TARGET = 300


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    c = tables.click_events(spark, odd_dir)
    return c, plan_buckets(c, "seq", rows_per_bucket=TARGET), duck(odd_dir)


def test_threshold_splits_some_keys(odd):
    c, b, _ = odd
    threshold = hot_key_threshold(b)
    counts = [r["n"] for r in c.groupBy("user_name").agg(F.count(F.lit(1)).alias("n")).collect()]
    assert 0 < sum(n > threshold for n in counts) < len(counts)


def test_running_count_with_split_keys(odd):
    c, b, con = odd
    out = running.running_count(c.select("seq", "user_name"), "user_name", "seq", buckets=b)
    assert_same(out, con, clicks.RUNNING_COUNT_SQL)


def test_running_max_and_max_by_with_split_keys(odd):
    c, b, con = odd
    cols = c.select("seq", "user_name", "url", "ts_ms")
    mx = running.running_max(cols, "user_name", "ts_ms", "seq", ["url"], buckets=b)
    assert_same(mx.select("seq", "user_name", "url", "ts_ms"), con, clicks.RUNNING_MAX_SQL)
    mb = running.running_max_by(cols, "user_name", "ts_ms", "seq", ["url"], buckets=b)
    assert_same(mb.select("seq", "user_name", "max_seq", "url", "ts_ms"), con, clicks.RUNNING_MAX_BY_SQL)


def test_most_active_user_with_split_keys(odd):
    c, b, con = odd
    assert_same(most_active(c.select("seq", "user_name"), "user_name", ["seq"], ["seq"], b), con,
                clicks.MOST_ACTIVE_USER_SQL)


def test_running_sum_with_split_shards(spark, odd_dir):
    nums = tables.number_feed(spark, odd_dir)
    b = plan_buckets(nums, "num_id", rows_per_bucket=TARGET)
    out = running.running_sum(nums, "src_shard", "value", "num_id", buckets=b).select("num_id", "src_shard", "total")
    assert_same(out, duck(odd_dir), numbers.RUNNING_SUM_SQL)


def test_sessions_with_split_keys(odd):
    c, _, con = odd
    timed = c.select("seq", "user_name", "ts_ms").where("ts_ms IS NOT NULL")
    b = plan_buckets(timed, "ts_ms", rows_per_bucket=TARGET)
    out = event_time.session_summary(event_time.sessionize(timed, "user_name", buckets=b), "user_name")
    assert_same(out, con, clicks.USER_SESSIONS_SQL)


def test_associative_running_reduce_with_split_keys(spark, odd_dir, monkeypatch):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from streamlens.functions import udfs
    from streamlens.operators import scan
    from streamlens.plans.udfs import add_counts

    pairs = tables.click_events(spark, odd_dir).selectExpr("seq", "user_name", "CAST(1 AS BIGINT) AS cnt")
    schema = StructType([StructField("user_name", StringType()), StructField("cnt", LongType())])
    original = scan.plan_buckets
    monkeypatch.setattr(scan, "plan_buckets", lambda df, col, *a, **k: original(df, col, rows_per_bucket=TARGET))
    out = udfs.running_reduce(pairs, "user_name", "seq", add_counts, schema, associative=True)
    assert_same(out, duck(odd_dir), clicks.RUNNING_COUNT_SQL)
    sequential = udfs.running_reduce(pairs, "user_name", "seq", add_counts, schema)
    assert_same(sequential, duck(odd_dir), clicks.RUNNING_COUNT_SQL)
