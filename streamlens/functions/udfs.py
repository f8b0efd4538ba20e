"""Caller-supplied Python functions applied to DataFrames, Arrow-batched.

* :func:`map_rows`      -- one-to-one function with a declared result type
* :func:`filter_rows`   -- predicate; false or null drops the row
* :func:`flat_map_rows` -- one-to-many function, zero or more values per row
* :func:`running_reduce` -- fold of a reduce function over each key's rows in order
* :func:`map_with_setup` -- per-row function with per-task ``open``/``close`` hooks and
  the task index

Functions receive one row's values (a dict of column name to value), so callers
write per-row logic while Spark moves rows to Python in Arrow batches.  The
operators elsewhere in the library never use these: they are for caller code only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import BooleanType, DataType, IntegerType, LongType, StringType, StructField, StructType

from streamlens.session import ship_package


def _batch(rows: list[dict], schema: StructType) -> pa.RecordBatch:
    """Rows as an Arrow batch; Arrow keeps whole numbers exact beside nulls, unlike pandas."""
    return pa.RecordBatch.from_pylist(rows, schema=to_arrow_schema(schema))


def _row_function(fn: Callable[[dict], object], return_type: DataType | str, cols: list[str]) -> Column:
    """A column of ``fn(row)`` over the ``cols`` values."""
    result_type = to_arrow_type(DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type)

    @F.arrow_udf(return_type)
    def apply(rows: pa.Array) -> pa.Array:
        return pa.array([fn(r) for r in rows.to_pylist()], result_type)

    return apply(F.struct(*[F.col(c) for c in cols]))


def map_rows(df: DataFrame, fn: Callable[[dict], object], return_type: DataType | str, cols: list[str],
             out: str = "result", keep: list[str] | None = None) -> DataFrame:
    """Add ``out = fn(row)`` for each row, ``row`` holding the ``cols`` values."""
    ship_package(df.sparkSession)
    return df.select(*(keep if keep is not None else df.columns), _row_function(fn, return_type, cols).alias(out))


def predicate_column(fn: Callable[[dict], bool], cols: list[str]) -> Column:
    """A boolean column of ``fn(row)`` over the ``cols`` values."""
    return _row_function(fn, "boolean", cols)


def filter_rows(df: DataFrame, fn: Callable[[dict], bool], cols: list[str]) -> DataFrame:
    """Rows for which ``fn(row)`` is true; false and null drop the row."""
    ship_package(df.sparkSession)
    return df.where(predicate_column(fn, cols) == F.lit(True))


def flat_map_rows(df: DataFrame, fn: Callable[[dict], list], key: str, value_type: DataType = StringType(),
                  cols: list[str] | None = None) -> DataFrame:
    """``(key, pos, value)`` for each value of ``fn(row)``; an empty list gives no rows."""
    ship_package(df.sparkSession)
    cols = cols or df.columns
    key_type = df.schema[key].dataType
    schema = StructType(
        [StructField(key, key_type), StructField("pos", IntegerType()), StructField("value", value_type)]
    )
    needed = list(dict.fromkeys([key, *cols]))

    arrow_schema = to_arrow_schema(schema)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Arrow keeps whole numbers exact beside nulls; pandas would turn them into floats.
        for batch in batches:
            rows = [(r[key], i, v) for r in batch.to_pylist() for i, v in enumerate(fn({c: r[c] for c in cols}) or [])]
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, arrow_schema)], schema=arrow_schema)

    return df.select(*needed).mapInArrow(per_batch, schema)


def running_reduce(df: DataFrame, key: str, order_by: str, fn: Callable[[dict, dict], dict], schema: StructType,
                   num_partitions: int | None = None, associative: bool = False) -> DataFrame:
    """Emit the accumulator after every row of a fold of ``fn`` over each key in order.

    A key's first row is emitted unchanged; each later row emits
    ``fn(previous_accumulator, row)``.  The output rows carry ``order_by`` and the
    accumulator fields of ``schema``.

    By default ``fn`` may be neither commutative nor associative, so each key is
    folded in one task: rows are hash-partitioned by key, sorted by ``(key,
    order_by)`` within partitions and streamed through the fold in Arrow batches,
    keeping only the current key's accumulator in memory.

    With ``associative=True`` (``fn(fn(a, b), c) == fn(a, fn(b, c))`` on records of
    ``schema``) hot keys are split like the prefix scan does: each arrival-order chunk
    of a hot key is folded on its own, the chunk results of each key are folded in
    order into a carry, and every row's accumulator becomes ``fn(carry, local)``.
    """
    ship_package(df.sparkSession)
    if associative:
        return _split_running_reduce(df, key, order_by, fn, schema)
    fields = [f.name for f in schema.fields]
    out_schema = StructType([df.schema[order_by], *[f for f in schema.fields if f.name != order_by]])
    keyed = df.withColumn("__k", F.struct(F.col(key)))
    parts = keyed.repartition(num_partitions, "__k") if num_partitions else keyed.repartition("__k")
    ordered = parts.sortWithinPartitions("__k", order_by).drop("__k")

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, acc = object(), None
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                if r[key] != current_key:
                    current_key, acc = r[key], {f: r.get(f) for f in fields}
                else:
                    acc = fn(acc, r)
                out.append({order_by: r[order_by], **{f: acc.get(f) for f in fields if f != order_by}})
            yield _batch(out, out_schema)

    return ordered.mapInArrow(per_partition, out_schema)


def _split_running_reduce(df: DataFrame, key: str, order_by: str, fn: Callable[[dict, dict], dict],
                          schema: StructType) -> DataFrame:
    """The associative running fold with hot keys split into arrival-order chunks."""
    from streamlens.operators.scan import hot_key_threshold, plan_buckets

    acc_fields = [f for f in schema.fields if f.name != order_by]
    names = [f.name for f in acc_fields]
    key_type = df.schema[key].dataType
    out_schema = StructType([df.schema[order_by], *acc_fields])

    buckets = plan_buckets(df, order_by)
    k = F.struct(F.col(key))
    hot = (
        df.groupBy(k.alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > F.lit(hot_key_threshold(buckets)))
        .select("__k", F.lit(True).alias("__hot"))
    )
    # At most MAX_BUCKETS hot keys: a bounded broadcast.
    keyed = df.withColumn("__k", k).join(F.broadcast(hot), ["__k"], "left")
    keyed = keyed.withColumn("__hot", F.coalesce(F.col("__hot"), F.lit(False)))
    keyed = keyed.withColumn("__b", F.when(F.col("__hot"), buckets.of(order_by)).otherwise(F.lit(0).cast("long")))
    local_schema = StructType([*out_schema.fields, StructField("__key", key_type), StructField("__b", LongType()),
                               StructField("__hot", BooleanType())])

    def fold_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, acc = object(), None
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                chunk = (r[key], r["__b"])
                if chunk != current:
                    current, acc = chunk, {f: r.get(f) for f in names}
                else:
                    acc = fn(acc, r)
                out.append({order_by: r[order_by], **{f: acc.get(f) for f in names},
                            "__key": r[key], "__b": r["__b"], "__hot": r["__hot"]})
            yield _batch(out, local_schema)

    def fold(rows: DataFrame) -> DataFrame:
        ordered = rows.repartition("__k", "__b").sortWithinPartitions("__k", "__b", order_by).drop("__k")
        return ordered.mapInArrow(fold_chunks, local_schema)

    local = fold(keyed)
    # Each hot key's chunk results, folded in chunk order into the carry of later chunks.
    last = fold(keyed.where("__hot")).groupBy("__key", "__b").agg(
        F.max_by(F.struct(*names), F.col(order_by)).alias("__s"))
    last = last.select("__key", "__b", *[F.col(f"__s.{n}").alias(n) for n in names])
    carry_schema = StructType([StructField("__key", key_type), StructField("__b", LongType()),
                               *[StructField(f"__c_{f.name}", f.dataType) for f in acc_fields]])

    def fold_carry(chunks: pa.Table) -> pa.Table:
        out, acc = [], None
        for chunk in chunks.sort_by("__b").to_pylist():
            r = {n: chunk[n] for n in names}
            if acc is not None:
                out.append({"__key": chunk["__key"], "__b": chunk["__b"], **{f"__c_{n}": acc.get(n) for n in names}})
            acc = r if acc is None else fn(acc, r)
        return pa.Table.from_batches([_batch(out, carry_schema)])

    carry = last.groupBy("__key").applyInArrow(fold_carry, carry_schema).withColumnRenamed("__key", "__ck") \
        .withColumnRenamed("__b", "__cb")
    joined = local.join(carry, local["__key"].eqNullSafe(carry["__ck"]) & (local["__b"] == carry["__cb"]), "left")

    def apply_carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                acc = {n: r[n] for n in names}
                if r["__cb"] is not None:
                    acc = fn({n: r[f"__c_{n}"] for n in names}, acc)
                out.append({order_by: r[order_by], **{n: acc.get(n) for n in names}})
            yield _batch(out, out_schema)

    return joined.mapInArrow(apply_carry, out_schema)


def map_with_setup(df: DataFrame, make: Callable[[], object], return_type: DataType, key: str,
                   cols: list[str], out: str = "result", task_col: str = "task") -> DataFrame:
    """Apply ``fn = make()`` per task with setup and teardown, tagging the task index.

    ``make()`` returns an object with ``map(row)`` and optional ``open(task_index)``
    and ``close()``.  ``open`` runs once per task before its first row, ``close``
    once after its last row, also when the task fails.
    """
    ship_package(df.sparkSession)
    schema = StructType(
        [StructField(key, df.schema[key].dataType), StructField(out, return_type), StructField(task_col, IntegerType())]
    )
    needed = list(dict.fromkeys([key, *cols]))

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        index = ctx.partitionId() if ctx else 0
        fn = make()
        if hasattr(fn, "open"):
            fn.open(index)
        try:
            for batch in batches:
                yield _batch([{key: r[key], out: fn.map({c: r[c] for c in cols}), task_col: index}
                              for r in batch.to_pylist()], schema)
        finally:
            if hasattr(fn, "close"):
                fn.close()

    return df.select(*needed).mapInArrow(per_partition, schema)

