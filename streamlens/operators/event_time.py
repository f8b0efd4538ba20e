"""Event time and watermark audits.

A watermark is a progress marker: "no event at or before this time is expected any
more".  The policies here only *observe* it.  Each audit keeps every row and adds

* ``wm_ms``   -- the watermark after this row (null until the first one is declared;
                 it never decreases), and
* ``is_late`` -- ``ts_ms <= `` the watermark before this row (false when there is
                 none yet, null when ``ts_ms`` is null).

Policies:

* monotonic   -- largest event time so far minus 1 ms (ordered input)
* bounded     -- largest event time so far minus a fixed delay minus 1 ms
* punctuated  -- ``ts - 1`` declared only by marker rows
* from source  -- the source declares ``ts - 1`` after every row (same as monotonic)
* periodic    -- the bounded watermark, published only at the end of each tick

Row-by-row policies are running maxima over the arrival order, computed with the
bucketed prefix scan, so no task holds the whole table.  For Spark's own
watermark, which drops late rows from stateful operators, use
:func:`native_watermark`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators.scan import Buckets, RunningAgg, balance, hot_keys, plan_buckets, running_aggregate
from streamlens.session import checkpoint_root


def assign_event_time(df: DataFrame, ts_ms: str = "ts_ms", out: str = "event_time") -> DataFrame:
    """Add the event time as a timestamp from an epoch-millisecond column."""
    return df.withColumn(out, F.timestamp_millis(F.col(ts_ms)))


def native_watermark(df: DataFrame, event_time: str, delay_ms: int) -> DataFrame:
    """Spark's own watermark, matching a ``max - delay - 1`` boundary.

    Spark drops rows with ``event_time <= max - delay`` from stateful operators; one
    extra millisecond of delay gives the ``max - delay - 1`` boundary of the audits.
    """
    return df.withWatermark(event_time, f"{int(delay_ms) + 1} milliseconds")


def audit_declared(df: DataFrame, declared: Column, order_by: str = "seq", ts_ms: str = "ts_ms",
                   buckets: Buckets | None = None) -> DataFrame:
    """Audit rows against a watermark that is the running maximum of ``declared``.

    ``declared`` is the watermark a row declares (null for none).  Returns the input
    columns plus ``wm_ms`` and ``is_late``.
    """
    scanned = running_aggregate(
        df,
        {
            "wm_ms": RunningAgg("max", declared),
            "__wm_before": RunningAgg("max", declared, exclusive=True),
        },
        [order_by],
        None,
        buckets,
    )
    ts = F.col(ts_ms)
    is_late = F.when(ts.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(ts <= F.col("__wm_before"), F.lit(False))
    )
    return scanned.select(*df.columns, "wm_ms", is_late.alias("is_late"))


def watermark_bounded(df: DataFrame, delay_ms: int = 2000, order_by: str = "seq", ts_ms: str = "ts_ms",
                      buckets: Buckets | None = None) -> DataFrame:
    """Largest event time so far minus ``delay_ms`` minus 1."""
    return audit_declared(df, F.col(ts_ms) - F.lit(int(delay_ms)) - F.lit(1), order_by, ts_ms, buckets)


def watermark_monotonic(df: DataFrame, order_by: str = "seq", ts_ms: str = "ts_ms",
                        buckets: Buckets | None = None) -> DataFrame:
    """Largest event time so far minus 1: the bounded policy with no delay."""
    return watermark_bounded(df, 0, order_by, ts_ms, buckets)


def watermark_from_source(df: DataFrame, declared: str | Column | None = None, order_by: str = "seq",
                          ts_ms: str = "ts_ms", buckets: Buckets | None = None) -> DataFrame:
    """The source declares a watermark with each row (``ts_ms - 1`` unless given)."""
    if declared is None:
        decl = F.col(ts_ms) - F.lit(1)
    else:
        decl = F.col(declared) if isinstance(declared, str) else declared
    return audit_declared(df, decl, order_by, ts_ms, buckets)


def watermark_punctuated(df: DataFrame, marker: Column, order_by: str = "seq", ts_ms: str = "ts_ms",
                         buckets: Buckets | None = None) -> DataFrame:
    """Only rows where ``marker`` is true declare ``ts_ms - 1``."""
    decl = F.when(marker, F.col(ts_ms) - F.lit(1))
    return audit_declared(df, decl, order_by, ts_ms, buckets)


def watermark_periodic(df: DataFrame, tick: Column, delay_ms: int = 5000, ts_ms: str = "ts_ms",
                       tick_order: str = "__tick") -> DataFrame:
    """The bounded watermark, published only at the end of each tick.

    ``tick`` numbers the publishing periods and must not decrease along the arrival
    order.  A row sees the watermark published at the end of the latest earlier
    tick that has rows: the largest ``ts_ms`` over all earlier ticks minus
    ``delay_ms`` minus 1.  The per-tick maxima are a small grouped table; their
    running maximum uses the prefix scan over tick numbers, and the result is joined
    back by tick.
    """
    ticked = df.withColumn(tick_order, tick.cast("long"))
    per_tick = ticked.groupBy(tick_order).agg(F.max(ts_ms).alias("__tick_max"))
    published = running_aggregate(
        per_tick, {"__seen": RunningAgg("max", F.col("__tick_max"), exclusive=True)}, [tick_order]
    ).select(tick_order, (F.col("__seen") - F.lit(int(delay_ms)) - F.lit(1)).alias("wm_ms"))
    ts = F.col(ts_ms)
    is_late = F.when(ts.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(ts <= F.col("wm_ms"), F.lit(False))
    )
    return ticked.join(published, tick_order, "left").select(*df.columns, "wm_ms", is_late.alias("is_late"))


def delays_for_shares(df: DataFrame, per_mille: list[int], order_by: str = "seq", ts_ms: str = "ts_ms") -> DataFrame:
    """For each allowed number of late rows per thousand, the smallest delay of :func:`watermark_bounded` that keeps it.

    A row is late under a delay if it lies further than that behind the largest time before it, so one audit gives
    the answer for all delays: its rows are counted by how far they lie behind, and the counts are added up.
    Returns ``per_mille``, ``delay_ms``, ``late`` and ``clicks``; rows without a time are left out.
    """
    checkpoint_root(df.sparkSession)
    timed = df.where(F.col(ts_ms).isNotNull()).select(order_by, ts_ms)
    seen = running_aggregate(timed, {"seen": RunningAgg("max", F.col(ts_ms), exclusive=True)}, [order_by])
    behind = F.greatest(F.lit(0).cast("long"), F.col("seen") - F.col(ts_ms)).alias("behind")
    # A delay of 0 can always be chosen, even if no row is in time.
    none = df.sparkSession.range(1).select(F.col("id").alias("behind"), F.lit(0).cast("long").alias("n"))
    counts = seen.groupBy(behind).agg(F.count(F.lit(1)).alias("n")).unionByName(none).groupBy("behind").agg(F.sum("n").alias("n"))
    counts = counts.checkpoint()
    total = counts.agg(F.sum("n")).first()[0]
    later = running_aggregate(counts, {"upto": RunningAgg("sum", F.col("n"))}, ["behind"])
    late = F.lit(total) - F.col("upto")
    best = later.agg(*[F.min(F.when(late * 1000 <= F.lit(share * total), F.struct("behind", late.alias("late")))).alias(f"d{k}")
                       for k, share in enumerate(per_mille)])
    rows = F.array(*[F.struct(F.lit(share).cast("int").alias("per_mille"), F.col(f"d{k}.behind").alias("delay_ms"),
                              F.col(f"d{k}.late").alias("late"), F.lit(total).cast("long").alias("clicks"))
                     for k, share in enumerate(per_mille)])
    return best.select(F.inline(rows))


def clock_audit(clicks: DataFrame, clients: DataFrame, delay_ms: int = 2000) -> DataFrame:
    """Per client, late clicks under :func:`watermark_bounded` and how many of them its clock alone made late.

    ``clicks`` has seq, ts_ms and arrival_ms, and ``clients`` names by seq the client that set ts_ms.  A client's
    ``clock_ms`` is the least time between a click and its arrival: above 0 its clock runs behind.  A late click
    is ``late_by_clock`` if it would have been in time with the clock put right.
    """
    audited = watermark_bounded(clicks.select("seq", "ts_ms", "arrival_ms"), delay_ms).where(F.col("ts_ms").isNotNull())
    # A late click doesn't move the watermark, so wm_ms is also the watermark before it.
    behind = F.when(F.col("is_late"), F.col("wm_ms") - F.col("ts_ms"))
    named = audited.join(clients.where("client_id IS NOT NULL").select("seq", "client_id"), "seq")
    # Clicks that are late by the same time are counted together, before a client's rows meet.
    counts = named.groupBy("client_id", behind.alias("behind")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.col("arrival_ms") - F.col("ts_ms")).alias("least"))
    known = counts.withColumn("clock_ms", F.min("least").over(Window.partitionBy("client_id")))
    late = F.col("behind").isNotNull()
    return known.groupBy("client_id").agg(
        F.sum("n").alias("clicks"), F.first("clock_ms").alias("clock_ms"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late"),
        F.sum(F.when(late & (F.col("behind") < F.col("clock_ms")), F.col("n")).otherwise(0)).alias("late_by_clock"))


def late_by_hour(audited: DataFrame, ts_ms: str = "ts_ms") -> DataFrame:
    """Clicks and late clicks per UTC event-time hour of an audited table."""
    hour_ms = F.floor(F.col(ts_ms) / F.lit(3600000)) * F.lit(3600000)
    return (
        audited.where(F.col(ts_ms).isNotNull())
        .groupBy(F.timestamp_millis(hour_ms).alias("hour"))
        .agg(F.count(F.lit(1)).alias("clicks"), F.count(F.when(F.col("is_late"), 1)).alias("late"))
    )


def sessionize(df: DataFrame, key: str, ts_ms: str = "ts_ms", gap_ms: int = 30 * 60 * 1000,
               tiebreak: str = "seq", buckets: Buckets | None = None) -> DataFrame:
    """Number each key's sessions: a new session starts after ``gap_ms`` without rows.

    Rows are taken in event-time order (``ts_ms``, then ``tiebreak``); rows without
    an event time are left out.  The previous row's time in that order is the
    running maximum of the earlier rows, and the session number is the running count
    of session starts, so both come from the prefix scan and a key with a third of
    the rows never lands in one task.  Adds ``session`` (1, 2, ... per key) and
    ``session_start`` (true on a session's first row).
    """
    timed = df.where(F.col(ts_ms).isNotNull())
    order = [ts_ms, tiebreak]
    if buckets is None:
        # Event times come from clients: one far in the past or future must not crowd the others.
        buckets = balance(timed, ts_ms, plan_buckets(timed, ts_ms))
    # Both scans cover the same rows and keys, so they share the hot keys.
    hot = hot_keys(timed, [key], buckets)
    prev = running_aggregate(timed, {"__prev": RunningAgg("max", F.col(ts_ms), exclusive=True)}, order, [key],
                             buckets, hot=hot)
    starts = prev.withColumn(
        "session_start", F.col("__prev").isNull() | (F.col(ts_ms) - F.col("__prev") > F.lit(int(gap_ms)))
    ).drop("__prev")
    numbered = running_aggregate(
        starts, {"session": RunningAgg("sum", F.col("session_start").cast("long"))}, order, [key], buckets, hot=hot
    )
    return numbered


def session_summary(sessions: DataFrame, key: str, ts_ms: str = "ts_ms") -> DataFrame:
    """One row per key and session: clicks, first and last event time."""
    return sessions.groupBy(key, "session").agg(
        F.count(F.lit(1)).alias("clicks"), F.min(ts_ms).alias("start_ms"), F.max(ts_ms).alias("end_ms")
    )
