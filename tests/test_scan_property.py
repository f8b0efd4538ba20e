"""The bucketed prefix scan equals a sequential fold, with tiny buckets to force carries."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamlens.operators.scan import RunningAgg, plan_buckets, running_aggregate

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "A", " a", None]),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=5)),
    ),
    min_size=1,
    max_size=40,
)


def fold(rows, exclusive=False):
    """Per row (in seq order): count, sum, max and min of its key so far."""
    state, out = {}, []
    for seq, key, v in rows:
        cnt, total, mx, mn = state.get(key, (0, None, None, None))
        before = (cnt, total, mx, mn)
        cnt += 1
        if v is not None:
            total = v if total is None else total + v
            mx = v if mx is None else max(mx, v)
            mn = v if mn is None else min(mn, v)
        state[key] = (cnt, total, mx, mn)
        out.append((seq, before if exclusive else state[key]))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, gap=st.integers(min_value=1, max_value=5), width=st.integers(min_value=1, max_value=4))
def test_keyed_scan_equals_fold(spark, rows, gap, width):
    data = [(i * gap + 3, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, v long")
    aggs = {
        "cnt": RunningAgg("count", F.lit(1)),
        "total": RunningAgg("sum", F.col("v")),
        "mx": RunningAgg("max", F.col("v")),
        "mn": RunningAgg("min", F.col("v")),
    }
    buckets = plan_buckets(df, "seq", rows_per_bucket=width)
    got = {r["seq"]: (r["cnt"], r["total"], r["mx"], r["mn"])
           for r in running_aggregate(df, aggs, ["seq"], ["k"], buckets).collect()}
    assert got == dict(fold(data))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, width=st.integers(min_value=1, max_value=4))
def test_global_exclusive_scan_equals_fold(spark, rows, width):
    data = [(i, None, v) for i, (_, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, v long")
    aggs = {"cnt": RunningAgg("count", F.lit(1), exclusive=True), "mx": RunningAgg("max", F.col("v"), exclusive=True)}
    buckets = plan_buckets(df, "seq", rows_per_bucket=width)
    got = {r["seq"]: (r["cnt"], r["mx"]) for r in running_aggregate(df, aggs, ["seq"], None, buckets).collect()}
    want = {seq: (s[0], s[2]) for seq, s in fold(data, exclusive=True)}
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=st.lists(st.integers(min_value=0, max_value=3), min_size=1, max_size=30), width=st.integers(1, 3))
def test_global_leader_newer_wins_ties(spark, vals, width):
    df = spark.createDataFrame(list(enumerate(vals)), "seq long, v long")
    best = F.struct(F.col("v").alias("v"), F.col("seq").alias("s"))
    out = running_aggregate(df, {"b": RunningAgg("max", best)}, ["seq"], None, plan_buckets(df, "seq", width))
    got = {r["seq"]: r["b"]["s"] for r in out.collect()}
    lead, want = None, {}
    for i, v in enumerate(vals):
        if lead is None or not vals[lead] > v:
            lead = i
        want[i] = lead
    assert got == want
