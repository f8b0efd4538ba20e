"""Keyed aggregates: final per-key values and rolling values emitted for every row.

Rolling aggregates emit one output row per input row, in the arrival order given by
an ``order_by`` column (DataFrames have no implicit order).  All of them run on the
bucketed prefix scan of :mod:`streamlens.operators.scan`, so a hot key or a global
(key-less) aggregate never lands in a single task.  Keys are compared exactly and
null-safely: a null key is one key of its own.

Final aggregates (``group_sum``, ``final_*``, ``key_totals``) are plain grouped
aggregates with map-side partial aggregation, so a hot key is pre-combined in every
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.scan import Buckets, RunningAgg, running_aggregate


def group_sum(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """One final row per key with the exact 64-bit sum of ``value``."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("long")).alias(out))


def key_totals(df: DataFrame, key: str, out: str = "cnt") -> DataFrame:
    """Rows per key (null key included): the final value of :func:`running_count`."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def running_sum(df: DataFrame, key: str, value: str, order_by: str, out: str = "total",
                buckets: Buckets | None = None) -> DataFrame:
    """Running 64-bit total of ``value`` per key, one row per input row."""
    return running_aggregate(
        df, {out: RunningAgg("sum", F.col(value).cast("long"))}, [order_by], [key], buckets
    )


def running_count(df: DataFrame, key: str, order_by: str | list[str], out: str = "cnt",
                  buckets: Buckets | None = None) -> DataFrame:
    """Rows of the key so far, this one included: 1, 2, ... per key."""
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    return running_aggregate(df, {out: RunningAgg("count", F.lit(1))}, order, [key], buckets)


def running_max(df: DataFrame, key: str, value: str, order_by: str, carried: list[str],
                buckets: Buckets | None = None) -> DataFrame:
    """Running maximum of ``value`` per key, other fields kept from the key's first row.

    The output row carries the ``carried`` columns of the key's first row (smallest
    ``order_by``) and the largest non-null ``value`` so far, so a row may match no
    input row; this is the rolling ``max(field)`` of keyed streams.
    """
    first = F.struct(F.col(order_by).alias("o"), *[F.col(c) for c in carried])
    scanned = running_aggregate(
        df,
        {"__max": RunningAgg("max", F.col(value)), "__first": RunningAgg("min", first)},
        [order_by],
        [key],
        buckets,
    )
    keep = [c for c in df.columns if c not in carried and c != value]
    return scanned.select(
        *keep, *[F.col(f"__first.{c}").alias(c) for c in carried], F.col("__max").alias(value)
    )


def running_max_by(df: DataFrame, key: str, value: str, order_by: str, payload: list[str],
                   chosen_order: str = "max_seq", buckets: Buckets | None = None) -> DataFrame:
    """Per key, the whole row holding the largest ``value`` so far.

    A non-null value beats null, and on a tie the earlier row stays; when all values
    so far are null the key's first row is chosen.  The chosen row's ``order_by`` is
    returned as ``chosen_order`` with its ``value`` and ``payload`` columns.
    """
    # Struct order: null sorts first, so max() prefers non-null, then the larger
    # value, then the larger negated order, i.e. the earlier row.
    best = F.struct(
        F.col(value).alias("v"),
        (-F.col(order_by)).alias("neg_o"),
        F.col(order_by).alias("o"),
        *[F.col(c).alias(f"p_{c}") for c in payload],
    )
    scanned = running_aggregate(df, {"__best": RunningAgg("max", best)}, [order_by], [key], buckets)
    keep = [c for c in df.columns if c not in payload and c != value]
    return scanned.select(
        *keep,
        F.col("__best.o").alias(chosen_order),
        *[F.col(f"__best.p_{c}").alias(c) for c in payload],
        F.col("__best.v").alias(value),
    )


def running_leader(df: DataFrame, value: str, order_by: str, payload: list[str],
                   buckets: Buckets | None = None, prefix: str = "leader_") -> DataFrame:
    """Global running top-1: after each row, the row with the largest ``value`` so far.

    The comparison is strict, so on equal value the newer row (larger ``order_by``)
    becomes the leader.  Returns the input columns plus ``{prefix}{order_by}``,
    ``{prefix}{value}`` and the leader's ``payload`` columns, each prefixed.
    """
    best = F.struct(
        F.col(value).alias("v"), F.col(order_by).alias("o"), *[F.col(c).alias(f"p_{c}") for c in payload]
    )
    scanned = running_aggregate(df, {"__lead": RunningAgg("max", best)}, [order_by], None, buckets)
    return scanned.select(
        *df.columns,
        F.col("__lead.o").alias(f"{prefix}{order_by}"),
        F.col("__lead.v").alias(f"{prefix}{value}"),
        *[F.col(f"__lead.p_{c}").alias(f"{prefix}{c}") for c in payload],
    )


def final_max_by(df: DataFrame, key: str, value: str, order_by: str, payload: list[str]) -> DataFrame:
    """Per key, the row with the largest ``value``; non-null beats null, earlier wins ties.

    Equal to the last :func:`running_max_by` row of each key.  A grouped ``max`` of a
    struct, partially aggregated before the shuffle.
    """
    best = F.struct(
        F.col(value).alias("v"), (-F.col(order_by)).alias("neg_o"), F.col(order_by).alias("o"),
        *[F.col(c).alias(f"p_{c}") for c in payload],
    )
    return df.groupBy(key).agg(F.max(best).alias("b")).select(
        key, F.col("b.o").alias(order_by), *[F.col(f"b.p_{c}").alias(c) for c in payload], F.col("b.v").alias(value)
    )


def final_max(df: DataFrame, key: str, value: str, order_by: str, carried: list[str]) -> DataFrame:
    """Per key, the largest non-null ``value`` with the ``carried`` fields of the first row."""
    first = F.struct(F.col(order_by).alias("o"), *[F.col(c) for c in carried])
    return df.groupBy(key).agg(F.min(first).alias("f"), F.max(value).alias(value)).select(
        key, *[F.col(f"f.{c}").alias(c) for c in carried], value
    )


def latest_by_arrival(df: DataFrame, key: str, value: str, order_by: str) -> DataFrame:
    """Per key, ``value`` of the row that arrived last (largest ``order_by``)."""
    return df.groupBy(key).agg(F.max_by(F.col(value), F.col(order_by)).alias(value),
                               F.max(order_by).alias(order_by))
