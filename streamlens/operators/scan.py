"""Skew-proof running (prefix) aggregates over an arrival order.

A running aggregate emits, for every row, the aggregate of its key's rows up to
that row in a given order.  ``Window.partitionBy(key).orderBy(seq)`` computes this,
but it puts every row of one key into one task: a key holding a third of the table
makes one task read a third of the table, and a global aggregate (no key) reads all
of it in one task.

``running_aggregate`` instead splits the order column into ranges ("buckets") and
works in three distributed steps:

1. a window over ``(key, bucket)`` gives the running aggregate inside each bucket;
2. a grouped aggregate gives one summary row per ``(key, bucket)``, and a window over
   that much smaller table combines each bucket's predecessors into a carry;
3. the carry is joined back on ``(key, bucket)`` and merged with the in-bucket value.

Only *hot* keys are split: keys with more rows than ``max(rows_per_bucket,
rows / MAX_BUCKETS)``, found by a partially aggregated count per key.  There are at
most ``MAX_BUCKETS`` of them, so that table is broadcast with a proven bound.  Every
other key stays in one bucket and needs no carry, so the summary and the carry only
cover hot keys, and a long tail of small keys costs one shuffle.

No window partition holds more than one bucket of a hot key or all rows of a cold
key, and the bucket width is derived from the row count so that buckets hold about
``rows_per_bucket`` rows.  The aggregates are associative (sum, count, min, max,
also of structs), which is what makes the carry exact.  The input is read more than
once, so it must be deterministic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1 << 20
MAX_BUCKETS = 1 << 16

_KEY = "__scan_key"
_BUCKET = "__scan_bucket"
_HOT = "__scan_hot"


@dataclass(frozen=True)
class RunningAgg:
    """One running aggregate: ``kind`` is sum, count, min or max.

    ``exclusive`` aggregates the rows strictly before the current row instead of
    up to and including it.
    """

    kind: str
    value: Column | str
    exclusive: bool = False


@dataclass(frozen=True)
class Buckets:
    """Equal-width ranges of a numeric order column: ``floor((c - lo) / width)``.

    With ``pieces``, each given by its first value, width and number of ranges, every piece has its own
    width; see :func:`balance`.
    """

    lo: int
    width: int
    count: int
    rows: int = 0
    target: int = ROWS_PER_BUCKET
    pieces: tuple[tuple[int, int, int], ...] = ()

    def of(self, col: Column | str) -> Column:
        """The bucket number, by exact integer division (monotone in ``col``)."""
        c = (F.col(col) if isinstance(col, str) else col).cast("long")

        def number(lo: int, width: int, before: int) -> Column:
            offset = c - F.lit(lo)
            # offset - remainder is an exact multiple of width, so the rounded quotient is exact.
            return F.round((offset - F.pmod(offset, F.lit(width))) / F.lit(width)).cast("long") + F.lit(before)

        def search(pieces: list[tuple[int, int, int]]) -> Column:
            if len(pieces) == 1:
                return number(*pieces[0])
            half = len(pieces) // 2
            return F.when(c < F.lit(pieces[half][0]), search(pieces[:half])).otherwise(search(pieces[half:]))

        before = accumulate((count for _, _, count in self.pieces), initial=0)
        placed = [(lo, width, done) for (lo, width, _), done in zip(self.pieces, before)]
        return search(placed or [(self.lo, self.width, 0)])


def plan_buckets(df: DataFrame, col: str, rows_per_bucket: int = ROWS_PER_BUCKET,
                 max_buckets: int = MAX_BUCKETS, min_buckets: int | None = None,
                 groups: tuple[str, str] | None = None) -> Buckets:
    """Choose bucket ranges for ``col`` from its minimum, maximum and row count.

    One aggregate over a single column; the result is three numbers.  Buckets hold
    about ``rows_per_bucket`` rows, but there are at least ``min_buckets`` of them
    (default: the session's parallelism) so that a small input still spreads over
    all cores, and at most ``max_buckets``, which bounds the size of the carry table.

    When the rows were summed up before, ``df`` can hold their groups: ``col`` is then the smallest value
    of a group, and ``groups`` names the columns with its largest value and its number of rows.
    """
    highest, n = (groups[0], F.sum(groups[1])) if groups else (col, F.count(col))
    row = df.agg(F.min(col).alias("lo"), F.max(highest).alias("hi"), n.alias("n")).first()
    lo, hi, n = row["lo"], row["hi"], row["n"]
    if lo is None:
        return Buckets(0, 1, 1, 0, rows_per_bucket)
    if min_buckets is None:
        min_buckets = df.sparkSession.sparkContext.defaultParallelism
    span = int(hi) - int(lo) + 1
    want = math.ceil(n / max(1, rows_per_bucket))
    want = max(1, min(max_buckets, max(want, min(min_buckets, n))))
    width = max(1, math.ceil(span / want))
    return Buckets(int(lo), width, math.ceil(span / width), int(n), int(rows_per_bucket))


def balance(df: DataFrame, col: str, buckets: Buckets, most: int = 4) -> Buckets:
    """Split ranges that hold over ``most`` times their share of rows, as they do beside a far outlier.

    Each pass counts the rows of every range and cuts the crowded ones between their own smallest and largest value.
    Only crowded ranges come to the driver, fewer than a ``most``-th of all.  Equal values stay together.
    """
    share = max(1, math.ceil(buckets.rows / buckets.count))
    while True:
        crowded = (
            df.groupBy(buckets.of(col).alias("bucket")).agg(F.count(col).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi"))
            .where((F.col("n") > F.lit(most * share)) & (F.col("lo") < F.col("hi"))).orderBy("bucket").collect()
        )
        if not crowded:
            return buckets
        pieces: list[tuple[int, int, int]] = []
        before = 0
        for lo, width, count in buckets.pieces or ((buckets.lo, buckets.width, buckets.count),):
            done = 0
            for row in crowded:
                place = row["bucket"] - before
                if 0 <= place < count:
                    if place > done:
                        pieces.append((lo + done * width, width, place - done))
                    span = int(row["hi"]) - int(row["lo"]) + 1
                    fine = math.ceil(span / math.ceil(row["n"] / share))
                    pieces.append((int(row["lo"]), fine, math.ceil(span / fine)))
                    done = place + 1
            if done < count:
                pieces.append((lo + done * width, width, count - done))
            before += count
        buckets = replace(buckets, pieces=tuple(pieces), count=sum(count for _, _, count in pieces))


def hot_key_threshold(buckets: Buckets) -> int:
    """Keys with more rows than this are split into buckets; at most MAX_BUCKETS keys can be."""
    return max(int(buckets.target), math.ceil(buckets.rows / MAX_BUCKETS))


def key_column(partition_by: list[Column | str]) -> Column:
    """The struct key of a scan: a null field stays a value of its own in windows, groups and joins."""
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in partition_by])


def hot_keys(df: DataFrame, partition_by: list[Column | str], buckets: Buckets, rows: str | None = None) -> DataFrame:
    """Keys with more rows than :func:`hot_key_threshold`: at most MAX_BUCKETS of them.

    Scans over the same rows and keys can share one such table.  When ``df`` holds groups of rows,
    ``rows`` names the column with their number.
    """
    return (
        df.select(key_column(partition_by).alias(_KEY), (F.col(rows) if rows else F.lit(1)).alias("__rows"))
        .groupBy(_KEY).agg(F.sum("__rows").alias("__n"))
        .where(F.col("__n") > F.lit(hot_key_threshold(buckets)))
        .select(_KEY, F.lit(True).alias(_HOT))
    )


def _agg(kind: str, c: Column) -> Column:
    if kind in ("sum", "count"):
        return F.sum(c)
    if kind == "max":
        return F.max(c)
    if kind == "min":
        return F.min(c)
    raise ValueError(f"unsupported running aggregate kind {kind!r}")


def _merge(kind: str, carry: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "sum":
        return F.when(carry.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
        )
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def running_aggregate(
    df: DataFrame,
    aggs: dict[str, RunningAgg],
    order_by: list[str],
    partition_by: list[Column | str] | None = None,
    buckets: Buckets | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add one column per entry of ``aggs`` holding its running value.

    ``order_by`` must give a total order of each key's rows; its first column must
    be numeric and non-null, and is the column split into buckets.  Keys are
    compared null-safely: a null key is one key of its own.  ``buckets``, when given,
    must be planned on the rows of ``df`` (their row count bounds the hot keys), and
    ``hot``, when given, must come from :func:`hot_keys` over the same rows and keys.
    """
    partition_by = list(partition_by or [])
    bucket_col = order_by[0]
    if buckets is None:
        buckets = plan_buckets(df, bucket_col, rows_per_bucket)

    keys: list[str] = []
    if partition_by:
        keyed = df.withColumn(_KEY, key_column(partition_by))
        keys = [_KEY]
        if hot is None:
            hot = hot_keys(df, partition_by, buckets)
        # At most rows / threshold <= MAX_BUCKETS hot keys: a bounded broadcast.
        keyed = keyed.join(F.broadcast(hot), [_KEY], "left")
        keyed = keyed.withColumn(_BUCKET, F.when(F.col(_HOT), buckets.of(bucket_col)).otherwise(F.lit(0).cast("long")))
        split = keyed.where(F.col(_HOT))
    else:
        keyed = df.withColumn(_BUCKET, buckets.of(bucket_col))
        split = keyed

    def value_of(spec: RunningAgg) -> Column:
        v = F.col(spec.value) if isinstance(spec.value, str) else spec.value
        return F.lit(1).cast("long") if spec.kind == "count" else v

    inclusive = Window.partitionBy(*keys, _BUCKET).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    exclusive = Window.partitionBy(*keys, _BUCKET).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.select(
        "*",
        *[
            _agg(spec.kind, value_of(spec)).over(exclusive if spec.exclusive else inclusive).alias(f"__l_{name}")
            for name, spec in aggs.items()
        ],
    )

    # One summary value per aggregate and bucket; exclusive and inclusive share it.
    # Keys kept in one bucket have nothing before it, so only split keys need one.
    summary = split.groupBy(*keys, _BUCKET).agg(
        *[_agg(spec.kind, value_of(spec)).alias(f"__s_{name}") for name, spec in aggs.items()]
    )
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys,
        _BUCKET,
        *[_agg(spec.kind, F.col(f"__s_{name}")).over(before).alias(f"__c_{name}") for name, spec in aggs.items()],
    )
    if not keys:
        # Without a key the carry has one row per bucket, and the bucket count is capped.
        carry = F.broadcast(carry)

    joined = local.join(carry, [*keys, _BUCKET], "left")
    out = joined.select(
        *df.columns,
        *[
            _merge(spec.kind, F.col(f"__c_{name}"), F.col(f"__l_{name}")).alias(name)
            for name, spec in aggs.items()
        ],
    )
    return out
