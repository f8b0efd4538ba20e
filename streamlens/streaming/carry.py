"""Per-batch outputs and global running state for ``foreachBatch`` streams.

A global running aggregate over a stream is serial by nature, but the rows of one
micro-batch need not be: each batch is scanned with the distributed prefix scan,
and only a one-row carry (the aggregate of all earlier batches) moves between
batches.

Every write of a batch goes to a new folder ``<folder>/batch_id=k/attempt=<id>``;
nothing is overwritten or deleted.  A replayed batch reads the same carry and
computes the same rows, so readers may take any committed attempt (one with
Spark's ``_SUCCESS`` marker) of each batch: the job is idempotent per batch.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def literal(value, dtype: DataType) -> Column:
    """A typed literal, structs included, from a collected Python value."""
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, StructType):
        return F.struct(*[literal(value[f.name], f.dataType).alias(f.name) for f in dtype.fields])
    return F.lit(value).cast(dtype)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix``."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)
            if s.isDirectory() and s.getPath().getName().startswith(prefix)]


def _committed(spark: SparkSession, path: str) -> bool:
    fs, p, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def new_attempt(folder: str, batch_id: int, part: str = "batch_id") -> str:
    """A fresh folder for one attempt at writing batch ``batch_id``."""
    return f"{folder.rstrip('/')}/{part}={int(batch_id)}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_attempt(spark: SparkSession, folder: str, batch_id: int, part: str = "batch_id") -> str | None:
    """One committed attempt of batch ``batch_id``, or None."""
    base = f"{folder.rstrip('/')}/{part}={int(batch_id)}"
    for name in sorted(_children(spark, base, "attempt=")):
        if _committed(spark, f"{base}/{name}"):
            return f"{base}/{name}"
    return None


def committed_batches(spark: SparkSession, folder: str, part: str = "batch_id") -> dict[int, str]:
    """Batch id to one committed attempt folder, for every batch written under ``folder``."""
    out = {}
    for name in _children(spark, folder, f"{part}="):
        k = int(name[len(part) + 1:])
        path = committed_attempt(spark, folder, k, part)
        if path is not None:
            out[k] = path
    return out


def write_batch(df: DataFrame, folder: str, batch_id: int) -> str:
    """Write one micro-batch's output to a new attempt folder and return its path."""
    path = new_attempt(folder, batch_id)
    df.write.parquet(path)
    return path


def read_attempts(spark: SparkSession, folder: str, paths: dict[int, str]) -> DataFrame | None:
    """The rows of the given attempt folders in one scan, with the batch id as a column."""
    if not paths:
        return None
    rows = spark.read.option("basePath", folder.rstrip("/")).parquet(*[p for _, p in sorted(paths.items())])
    return rows.drop("attempt")


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All micro-batch outputs written by :func:`write_batch`, one attempt per batch."""
    rows = read_attempts(spark, folder, committed_batches(spark, folder))
    if rows is None:
        raise FileNotFoundError(f"no committed batches under {folder}")
    return rows.drop("batch_id")


class BatchCarry:
    """One row of running state per batch id, kept in a folder under the checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def before(self, batch_id: int) -> Row | None:
        """The carry left by the latest earlier batch, or None before the first.

        Batch ids run consecutively, so the previous batch's folder is read
        directly; only if it is missing are all stored carries searched.
        """
        if batch_id <= 0:
            return None
        path = committed_attempt(self.spark, self.folder, batch_id - 1)
        if path is None:
            earlier = [k for k in committed_batches(self.spark, self.folder) if k < batch_id]
            if not earlier:
                return None
            path = committed_attempt(self.spark, self.folder, max(earlier))
        rows = self.spark.read.parquet(path).collect()
        return rows[0] if rows else None

    def save(self, batch_id: int, carry: DataFrame) -> None:
        """Store a one-row DataFrame as the carry after ``batch_id``."""
        carry.coalesce(1).write.parquet(new_attempt(self.folder, batch_id))
