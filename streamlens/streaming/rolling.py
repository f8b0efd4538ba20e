"""Rolling values per key that go on from one micro-batch to the next.

Each micro-batch runs the prefix scan of :mod:`streamlens.operators.scan`, which splits hot keys.
What earlier batches left of a key enters the scan as one more row, before the key's first new one.
A batch then stores the values of the keys it touched.  Every ``SNAPSHOT_EVERY`` batches the values
of all keys are written together, so that no batch reads a long row of folders.

A batch only reads what the batches before it stored, so a replayed batch gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.scan import RunningAgg, key_column, running_aggregate
from streamlens.streaming.carry import BatchCarry, committed_attempt, new_attempt, write_batch

SNAPSHOT_EVERY = 16
#: Numbers that one row is expanded to at a time.
CHUNK = 1 << 16

_AGGREGATES = {"sum": F.sum, "max": F.max, "min": F.min}


def _stored(spark: SparkSession, folder: str, key: str, batch_id: int) -> DataFrame | None:
    """The newest values of every key before ``batch_id``, or None before the first batch."""
    found = []
    for k in range(batch_id - 1, -1, -1):
        snapshot = committed_attempt(spark, f"{folder}/snapshots", k) if (k + 1) % SNAPSHOT_EVERY == 0 else None
        path = snapshot or committed_attempt(spark, folder, k)
        if path is not None:
            found.append(spark.read.parquet(path).withColumn("__batch", F.lit(k)))
        if snapshot is not None:
            break
    if not found:
        return None
    log = found[0]
    for part in found[1:]:
        log = log.unionByName(part)
    values = [c for c in log.columns if c not in (key, "__batch")]
    newest = log.groupBy(key).agg(F.max_by(F.struct(*values), "__batch").alias("__row"))
    return newest.select(key, *[F.col(f"__row.{c}").alias(c) for c in values])


def values_before(spark: SparkSession, folder: str, key: str, batch_id: int) -> DataFrame | None:
    """The values that the batches before ``batch_id`` left, with a snapshot where one is due."""
    stored = _stored(spark, folder, key, batch_id)
    if stored is None or batch_id % SNAPSHOT_EVERY:
        return stored
    path = new_attempt(f"{folder}/snapshots", batch_id - 1)
    stored.write.parquet(path)
    return spark.read.parquet(path)


def _only_keys_of(values: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    touched = batch.select(key_column([key]).alias("__touched")).distinct()
    return values.join(touched, key_column([F.col(key)]) == F.col("__touched"), "left_semi")


def check_order(batch: DataFrame, batch_id: int, order: str, folder: str) -> int:
    """The batch's smallest ``order``; an error if an earlier batch went further than that."""
    carry = BatchCarry(batch.sparkSession, folder)
    low, high = batch.agg(F.min(order), F.max(order)).first()
    before = carry.before(batch_id)
    reached = before["reached"] if before is not None else None
    if None not in (low, reached) and low < reached:
        raise ValueError(f"micro-batches must follow {order}: batch {batch_id} starts at {low}, after {reached} was read")
    reached = max((v for v in (high, reached) if v is not None), default=None)
    carry.save(batch_id, batch.sparkSession.createDataFrame([(reached,)], "reached long"))
    return low or 0


def roll(batch: DataFrame, batch_id: int, key: str, order: str, values: dict[str, tuple[str, Column]],
         folder: str) -> DataFrame:
    """Add each key's running ``values`` (name to kind and column) to the rows of a micro-batch.

    Kinds are sum, max and min.  ``folder`` keeps what later batches need.
    """
    spark = batch.sparkSession
    low = check_order(batch, batch_id, order, f"{folder}/order")
    rows = batch.select("*", *[column.alias(f"__v_{name}") for name, (_, column) in values.items()],
                        F.lit(True).alias("__new"))
    held = values_before(spark, f"{folder}/values", key, batch_id)
    if held is not None:
        earlier = _only_keys_of(held, batch, key).withColumn(order, F.lit(low - 1)).withColumn("__new", F.lit(False))
        rows = rows.unionByName(earlier, allowMissingColumns=True)
    totals = rows.groupBy(key).agg(*[_AGGREGATES[kind](f"__v_{name}").alias(f"__v_{name}") for name, (kind, _) in values.items()])
    write_batch(totals, f"{folder}/values", batch_id)
    scans = {name: RunningAgg(kind, F.col(f"__v_{name}")) for name, (kind, _) in values.items()}
    return running_aggregate(rows, scans, [order], [key]).where("__new").select(*batch.columns, *values)


def count_up(keys: DataFrame, batch_id: int, key: str, out: str, folder: str) -> DataFrame:
    """One row for each row of ``keys``, numbered on from the key's earlier batches: 1, 2, ...

    Rows of a key are alike, so they are counted and expanded again, in chunks that are dealt out.
    """
    new = keys.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    held = values_before(keys.sparkSession, folder, key, batch_id)
    if held is None:
        counted = new.withColumn("__from", F.lit(0).cast("long"))
    else:
        held = held.select(key_column([key]).alias("__k"), F.col("__total").alias("__from"))
        counted = new.join(held, key_column([F.col(key)]) == F.col("__k"), "left").drop("__k").fillna(0, "__from")
    write_batch(counted.select(key, (F.col("__from") + F.col("__n")).alias("__total")), folder, batch_id)
    last = F.col("__from") + F.col("__n")
    chunks = counted.select(key, last.alias("__last"), F.explode(F.sequence(F.col("__from") + 1, last, F.lit(CHUNK).cast("long"))).alias("__first"))
    numbers = F.sequence("__first", F.least(F.col("__last"), F.col("__first") + F.lit(CHUNK - 1)))
    return chunks.repartition(key, "__first").select(key, F.explode(numbers).alias(out))
