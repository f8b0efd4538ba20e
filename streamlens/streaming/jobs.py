"""Streaming jobs: each starts a checkpointed query from a streaming DataFrame.

* Keyed rolling aggregates run the prefix scan on every micro-batch and keep each
  key's values between batches (:mod:`streamlens.streaming.rolling`).
* Global rolling aggregates and audits run in ``foreachBatch`` over the prefix
  scan with a one-row carry between batches (:mod:`streamlens.streaming.carry`).
* Keyed tables (totals, latest values) are maintained as upsert logs: each
  micro-batch writes its changed keys to its own sub-folder, and readers take the
  newest row per key, so a replayed batch is idempotent.

Every function returns the started ``StreamingQuery``; pass
``trigger={"availableNow": True}`` to consume what is present and stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.functions.text import (
    MAX_RENDERABLE_MS,
    MIN_RENDERABLE_MS,
    event_line,
    parse_click_text,
    split_words,
)
from streamlens.operators.scan import RunningAgg, plan_buckets, running_aggregate
from streamlens.session import enable_state_store, ship_package
from streamlens.sources.messages import MESSAGE_ID, distinct_messages, message_lines
from streamlens.streaming.carry import (
    BatchCarry,
    committed_attempt,
    committed_batches,
    literal,
    new_attempt,
    read_attempts,
    read_batches,
    write_batch,
)
from streamlens.streaming.rolling import check_order, count_up, roll

AVAILABLE_NOW = {"availableNow": True}


def _active() -> SparkSession:
    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


def _start(writer, checkpoint: str, trigger: dict | None):
    ship_package(getattr(writer, "_spark", None) or _active())
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def start_batches(df: DataFrame, per_batch: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Call ``per_batch(batch, batch_id)`` for every micro-batch."""
    return _start(df.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- keyed rolling values

def _keyed(df: DataFrame, key: str, order: str, values: dict, out: str, checkpoint: str, trigger: dict | None,
           columns: list) -> StreamingQuery:
    """Write ``columns`` of every row, with its key's running ``values``; read them with ``read_batches``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = roll(batch, batch_id, key, order, values, f"{checkpoint.rstrip('/')}/rolling")
        write_batch(rows.select(*columns), out, batch_id)
        batch.unpersist()

    return _start(df.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def running_count(clicks: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per click: the user's running click count (users exact, null one user)."""
    values = {"cnt": ("sum", F.lit(1).cast("long"))}
    return _keyed(clicks.select("seq", "user_name"), "user_name", "seq", values, out, checkpoint, trigger,
                  ["seq", "user_name", "cnt"])


def running_sum(numbers: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per number: the running 64-bit total of its shard."""
    values = {"total": ("sum", F.col("value").cast("long"))}
    return _keyed(numbers.select("num_id", "src_shard", "value"), "src_shard", "num_id", values, out, checkpoint,
                  trigger, ["num_id", "src_shard", "total"])


def running_max(clicks: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per click: the user's largest event time so far, on the user's first URL."""
    values = {"first": ("min", F.struct("seq", "url")), "latest": ("max", F.col("ts_ms"))}
    return _keyed(clicks.select("seq", "user_name", "url", "ts_ms"), "user_name", "seq", values, out, checkpoint,
                  trigger, ["seq", "user_name", F.col("first.url").alias("url"), F.col("latest").alias("ts_ms")])


def running_max_by(clicks: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per click: the user's click with the latest event time so far, the earlier one on a tie."""
    best = F.struct("ts_ms", (-F.col("seq")).alias("back"), "url")
    return _keyed(clicks.select("seq", "user_name", "url", "ts_ms"), "user_name", "seq", {"best": ("max", best)}, out,
                  checkpoint, trigger, ["seq", "user_name", (-F.col("best.back")).alias("max_seq"),
                                        F.col("best.url").alias("url"), F.col("best.ts_ms").alias("ts_ms")])


def word_occurrences(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per token occurrence: ``(word, count so far)``; a word seen n times yields 1..n."""
    tokens = lines.select(F.explode(split_words(F.col("value"))).alias("word"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(count_up(batch, batch_id, "word", "cnt", f"{checkpoint.rstrip('/')}/rolling"), out, batch_id)

    return _start(tokens.writeStream.foreachBatch(per_batch), checkpoint, trigger)


# ---------------------------------------------------------------- global rolling state

def _global_scan(spark: SparkSession, batch: DataFrame, batch_id: int, carry: BatchCarry, order: str,
                 aggs: dict[str, RunningAgg]):
    """Scan one batch and merge the carry of earlier batches into every aggregate."""
    prev = carry.before(batch_id)
    scanned = running_aggregate(batch, aggs, [order], None, plan_buckets(batch, order))
    merged = scanned
    for name, spec in aggs.items():
        dtype = scanned.schema[name].dataType
        c = literal(prev[name] if prev is not None else None, dtype)
        if spec.kind in ("sum", "count"):
            merged = merged.withColumn(
                name, F.when(F.col(name).isNull() & c.isNull(), F.lit(None))
                .otherwise(F.coalesce(c, F.lit(0)) + F.coalesce(F.col(name), F.lit(0)))
            )
        elif spec.kind == "max":
            merged = merged.withColumn(name, F.greatest(c, F.col(name)))
        else:
            merged = merged.withColumn(name, F.least(c, F.col(name)))
    return merged, prev


def _save_carry(spark: SparkSession, batch: DataFrame, batch_id: int, carry: BatchCarry, prev,
                aggs: dict[str, str]) -> None:
    """Carry after this batch: the batch's totals merged with the earlier carry."""
    kinds = {"max": F.max, "min": F.min, "sum": F.sum}
    totals = batch.agg(*[kinds[k](F.col(c)).alias(n) for n, (k, c) in aggs.items()])
    if prev is not None:
        for n, (k, _) in aggs.items():
            c = literal(prev[n], totals.schema[n].dataType)
            merge = F.greatest if k == "max" else F.least if k == "min" else None
            totals = totals.withColumn(n, merge(c, F.col(n)) if merge else F.coalesce(c, F.lit(0)) + F.coalesce(F.col(n), F.lit(0)))
    carry.save(batch_id, totals)


def running_leader(numbers: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per number: the global leader (largest value, newer winning ties) after it."""
    spark = numbers.sparkSession
    carry = BatchCarry(spark, f"{checkpoint}/carry")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        check_order(batch, batch_id, "num_id", f"{checkpoint}/order")
        best = F.struct(F.col("value").alias("v"), F.col("num_id").alias("o"))
        rows = batch.select("num_id", "value", best.alias("__best"))
        merged, prev = _global_scan(spark, rows, batch_id, carry, "num_id", {"lead": RunningAgg("max", F.col("__best"))})
        write_batch(merged.select("num_id", F.col("lead.o").alias("leader_id"), F.col("lead.v").alias("leader_value")),
                    out, batch_id)
        _save_carry(spark, rows, batch_id, carry, prev, {"lead": ("max", "__best")})

    return _start(numbers.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def watermark_audit(clicks: DataFrame, declared, out: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Per click: ``wm_ms`` and ``is_late`` against the running maximum of ``declared``."""
    spark = clicks.sparkSession
    carry = BatchCarry(spark, f"{checkpoint}/carry")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        check_order(batch, batch_id, "seq", f"{checkpoint}/order")
        rows = batch.select("seq", "ts_ms", declared.alias("__decl"))
        aggs = {"wm_ms": RunningAgg("max", F.col("__decl")),
                "wm_before": RunningAgg("max", F.col("__decl"), exclusive=True)}
        prev = carry.before(batch_id)
        scanned = running_aggregate(rows, aggs, ["seq"], None, plan_buckets(rows, "seq"))
        c = literal(prev["wm_ms"] if prev is not None else None, "long")
        wm = F.greatest(c, F.col("wm_ms"))
        before = F.greatest(c, F.col("wm_before"))
        ts = F.col("ts_ms")
        late = F.when(ts.isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(ts <= before, F.lit(False)))
        write_batch(scanned.select("seq", "ts_ms", wm.alias("wm_ms"), late.alias("is_late")), out, batch_id)
        _save_carry(spark, rows, batch_id, carry, prev, {"wm_ms": ("max", "__decl")})

    return _start(clicks.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def watermark_periodic(clicks: DataFrame, out: str, checkpoint: str, delay_ms: int = 5000, period_ms: int = 200,
                       trigger: dict | None = None) -> StreamingQuery:
    """Per click: the watermark published at the end of the latest earlier tick.

    Ticks are periods of the ingest clock (``arrival_ms // period_ms``), which never
    decreases along the stream.  A tick may span two micro-batches, so the carry
    keeps the last tick seen, its maximum so far and the maximum over all ticks
    before it; the result does not depend on where batches are cut and equals the
    batch audit.
    """
    spark = clicks.sparkSession
    carry = BatchCarry(spark, f"{checkpoint}/carry")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        check_order(batch, batch_id, "seq", f"{checkpoint}/order")
        prev = carry.before(batch_id)
        ticked = batch.withColumn("__tick", F.floor(F.col("arrival_ms") / F.lit(int(period_ms))).cast("long"))
        per_tick = ticked.groupBy("__tick").agg(F.max("ts_ms").alias("__mx"))
        base = None
        if prev is not None and prev["last_tick"] is not None:
            base = prev["before_last"]
            held = spark.createDataFrame([(int(prev["last_tick"]), prev["last_max"])], "__tick long, __mx long")
            per_tick = per_tick.unionByName(held).groupBy("__tick").agg(F.max("__mx").alias("__mx"))
        seen = running_aggregate(per_tick, {"__seen": RunningAgg("max", F.col("__mx"), exclusive=True)}, ["__tick"])
        seen = seen.withColumn("__seen", F.greatest(literal(base, "long"), F.col("__seen"))).cache()
        wm = F.col("__seen") - F.lit(int(delay_ms)) - F.lit(1)
        ts = F.col("ts_ms")
        late = F.when(ts.isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(ts <= wm, F.lit(False)))
        audited = ticked.join(seen.select("__tick", "__seen"), "__tick", "left")
        write_batch(audited.select("seq", "ts_ms", wm.alias("wm_ms"), late.alias("is_late")), out, batch_id)
        last = seen.orderBy(F.col("__tick").desc()).limit(1).collect()
        if last:
            row = last[0]
            state_row = spark.createDataFrame(
                [(int(row["__tick"]), row["__mx"], row["__seen"])], "last_tick long, last_max long, before_last long")
        else:
            state_row = spark.createDataFrame(
                [(prev["last_tick"], prev["last_max"], prev["before_last"])] if prev is not None else [(None, None, None)],
                "last_tick long, last_max long, before_last long")
        carry.save(batch_id, state_row)
        seen.unpersist()

    return _start(clicks.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def most_active_user(clicks: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per click: the user with the most clicks so far (newer pair winning ties).

    The pairs of user and count of a batch are first written under the checkpoint; the
    global leader is a scan over them with the previous leader carried in.
    """
    spark = clicks.sparkSession
    carry = BatchCarry(spark, f"{checkpoint}/carry")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        counted = roll(batch, batch_id, "user_name", "seq", {"cnt": ("sum", F.lit(1).cast("long"))}, f"{checkpoint}/rolling")
        rows = spark.read.parquet(write_batch(counted, f"{checkpoint}/pairs", batch_id))
        batch.unpersist()
        best = F.struct(F.col("cnt").alias("c"), F.col("seq").alias("s"), F.col("user_name").alias("u"))
        rows = rows.select("seq", best.alias("__pair"))
        merged, prev = _global_scan(spark, rows, batch_id, carry, "seq", {"lead": RunningAgg("max", F.col("__pair"))})
        write_batch(merged.select("seq", F.col("lead.u").alias("user_name"), F.col("lead.c").alias("cnt")), out, batch_id)
        _save_carry(spark, rows, batch_id, carry, prev, {"lead": ("max", "__pair")})

    return _start(clicks.select("seq", "user_name").writeStream.foreachBatch(per_batch), checkpoint, trigger)


# ---------------------------------------------------------------- keyed tables (upsert logs)

def key_counts(df: DataFrame, key: str, out: str, checkpoint: str, trigger: dict | None = None,
               value: str = "cnt", compact_every: int = 0) -> StreamingQuery:
    """Rows per key, kept as streaming aggregation state; changed counts are upserted.

    Each micro-batch's updated counts go to their own sub-folder of ``out``; see
    :func:`read_upserts` for the table view.  With ``compact_every`` the table is
    snapshotted every that many batches, so reads skip the older batch folders.
    """
    enable_state_store(df.sparkSession)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(value))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)
        _maybe_compact(batch.sparkSession, out, key, "batch_id", batch_id, compact_every)

    return _start(counts.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint, trigger)


def word_counts(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                compact_every: int = 0) -> StreamingQuery:
    """Per-word counts over a line stream, upserted every micro-batch."""
    tokens = lines.select(F.explode(split_words(F.col("value"))).alias("word"))
    return key_counts(tokens, "word", out, checkpoint, trigger, compact_every=compact_every)


def latest_by_order(df: DataFrame, key: str, value: str, order: str, out: str, checkpoint: str,
                    trigger: dict | None = None, compact_every: int = 0,
                    deliver: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Per key, ``value`` of the row with the largest ``order``, merged from every batch.

    Stateless per batch: each batch's per-key winner is appended to its own
    sub-folder, and the table is the winner over all batches, so batches may come
    in any order and replays change nothing.  ``deliver`` is called after each batch with
    the table's rows of the batch's keys.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        newest = update_latest(batch, batch_id, key, value, order, out, compact_every)
        if deliver is not None:
            deliver(newest)

    return _start(df.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def update_latest(batch: DataFrame, batch_id: int, key: str, value: str, order: str, out: str, compact_every: int = 0) -> DataFrame:
    """Add a micro-batch to the log of :func:`latest_by_order`; the table's rows of the batch's keys."""
    winners = batch.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key).agg(
        F.max(order).alias(order), F.max_by(value, order).alias(value)
    )
    spark = batch.sparkSession
    path = write_batch(winners, out, batch_id)
    _maybe_compact(spark, out, key, order, batch_id, compact_every)
    if batch_id == 0 and len(committed_batches(spark, out)) == 1:
        return spark.read.parquet(path)
    return read_upserts(spark, out, key, newest_by=order).join(spark.read.parquet(path), key, "left_semi")


SNAPSHOTS = "_snapshots"


def snapshot_ids(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids covered by the committed snapshots of an upsert log."""
    return sorted(committed_batches(spark, f"{folder.rstrip('/')}/{SNAPSHOTS}", part="upto"))


def _log_since_snapshot(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """The newest committed snapshot plus the batches written after it (one attempt each); also how many these are."""
    batches = committed_batches(spark, folder)
    snaps = committed_batches(spark, f"{folder.rstrip('/')}/{SNAPSHOTS}", part="upto")
    upto = max(snaps) if snaps else None
    later = {k: p for k, p in batches.items() if upto is None or k > upto}
    log = read_attempts(spark, folder, later)
    if upto is None:
        if log is None:
            raise FileNotFoundError(f"no committed batches under {folder}")
        return log, len(later)
    snap = spark.read.parquet(snaps[upto])
    return snap if log is None else log.unionByName(snap), 1 + len(later)


def _newest(log: DataFrame, key: str, newest_by: str) -> DataFrame:
    cols = [c for c in log.columns if c != key]
    row = F.max_by(F.struct(*cols), F.col(newest_by)).alias("__row")
    return log.groupBy(key).agg(row).select(key, *[F.col(f"__row.{c}").alias(c) for c in cols])


def compact_upserts(spark: SparkSession, folder: str, key: str, newest_by: str, upto: int) -> None:
    """Snapshot the keyed table of batches up to ``upto``; later reads start from it."""
    log = _log_since_snapshot(spark, folder)[0].where(F.col("batch_id") <= F.lit(int(upto)))
    _newest(log, key, newest_by).write.parquet(new_attempt(f"{folder.rstrip('/')}/{SNAPSHOTS}", upto, part="upto"))


def _maybe_compact(spark: SparkSession, folder: str, key: str, newest_by: str, batch_id: int, every: int) -> None:
    if every and (int(batch_id) + 1) % int(every) == 0:
        compact_upserts(spark, folder, key, newest_by, batch_id)


def read_upserts(spark: SparkSession, folder: str, key: str, newest_by: str = "batch_id") -> DataFrame:
    """The keyed table of an upsert log: per key, the row with the largest ``newest_by``.

    Batches and snapshots have one row per key, so a log that is only one of them is the table already.
    """
    log, parts = _log_since_snapshot(spark, folder)
    return (log if parts == 1 else _newest(log, key, newest_by)).drop("batch_id")


# ---------------------------------------------------------------- message ingest and ETL

def _highest_offsets(spark: SparkSession, folder: str, before: int) -> DataFrame | None:
    """The highest offset of each topic partition in the batches before ``before``."""
    path = committed_attempt(spark, folder, before - 1) if before > 0 else None
    return None if path is None else spark.read.parquet(path)


def _land_messages(messages: DataFrame, shape: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
                   trigger: dict | None, partition_by: list[str], after: Callable[[str, int], None] | None = None) -> StreamingQuery:
    """Write ``shape(new messages)`` of every micro-batch to ``out``, each message once.

    A message above the highest landed offset of its topic partition is new, however late
    its partition runs.  Only lower ones are looked up among the landed messages, whose
    offsets are read from the lowest one in question on.
    """
    highs = f"{checkpoint.rstrip('/')}/highest-offsets"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = distinct_messages(batch)
        offsets = batch.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("highest"))
        known = _highest_offsets(spark, highs, batch_id)
        if known is not None:
            again = batch.join(known, "kafka_partition").where("kafka_offset <= highest")
            lowest = again.agg(F.min("kafka_offset")).first()[0]
            earlier = {} if lowest is None else {k: path for k, path in committed_batches(spark, out).items() if k < batch_id}
            if earlier:
                landed = spark.read.schema("kafka_partition int, kafka_offset long").option("basePath", out) \
                    .parquet(*earlier.values()).where(F.col("kafka_offset") >= lowest)
                fresh = fresh.join(landed.select(*MESSAGE_ID), MESSAGE_ID, "left_anti")
            offsets = offsets.unionByName(known).groupBy("kafka_partition").agg(F.max("highest").alias("highest"))
        path = new_attempt(out, batch_id)
        shape(fresh).write.partitionBy(*partition_by).parquet(path)
        if after is not None:
            after(path, batch_id)
        offsets.write.parquet(new_attempt(highs, batch_id))

    return _start(messages.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def ingest_messages(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land each distinct message's text in a table; read it with ``read_batches``."""
    return _land_messages(messages, message_lines, out, checkpoint, trigger, [])


def click_records(messages: DataFrame) -> DataFrame:
    """Parsed and rendered clicks of distinct messages, with an ``error`` for bad ones.

    Good rows have ``line = Event{user='U', url='P', timestamp=T}``; a time outside
    years 1 to 9999 cannot be rendered and is an error ('bad_time').
    """
    p = parse_click_text(F.col("value"))
    ts = p["ts_ms"]
    error = F.coalesce(
        p["error"], F.when((ts < F.lit(MIN_RENDERABLE_MS)) | (ts > F.lit(MAX_RENDERABLE_MS)), F.lit("bad_time"))
    )
    return messages.select(
        "kafka_partition",
        "kafka_offset",
        p["user_name"].alias("user_name"),
        p["url"].alias("url"),
        ts.alias("ts_ms"),
        F.when(error.isNull(), event_line(p["user_name"], p["url"], ts)).alias("line"),
        error.alias("error"),
    )


def click_line_etl(messages: DataFrame, out: str, checkpoint: str, publish=None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Parse, render and publish clicks; bad messages are quarantined with a reason.

    Each micro-batch is written once, partitioned by ``status``: ``ok`` rows carry the
    rendered line, ``quarantined`` rows keep the partition, offset and ``error``.
    ``publish(good_rows, batch_id)`` then sends the lines on (for example to a topic
    with :func:`streamlens.sinks.outputs.write_topic`), reading the written rows.
    See :func:`read_click_lines`.
    """
    spark = messages.sparkSession

    def records(batch: DataFrame) -> DataFrame:
        status = F.when(F.col("error").isNull(), F.lit("ok")).otherwise(F.lit("quarantined"))
        return click_records(batch).withColumn("status", status)

    def send(path: str, batch_id: int) -> None:
        # A batch without new messages writes no files, so the columns are named here.
        good = spark.read.schema(records(messages).schema).parquet(path).where(F.col("status") == "ok")
        publish(good.drop("status", "error"), batch_id)

    return _land_messages(messages, records, out, checkpoint, trigger, ["status"], send if publish else None)


def read_click_lines(spark: SparkSession, out: str, quarantined: bool = False) -> DataFrame:
    """The published click lines of :func:`click_line_etl`, or its quarantined messages."""
    rows = read_batches(spark, out)
    if quarantined:
        return rows.where(F.col("status") == "quarantined").select(
            "kafka_partition", "kafka_offset", F.col("error").alias("reason"))
    return rows.where(F.col("status") == "ok").drop("status", "error")


def copy_lines(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a line stream to a Parquet table (exactly-once file sink)."""
    return _start(lines.writeStream.format("parquet").option("path", out), checkpoint, trigger)


def windowed_counts_with_drop(clicks: DataFrame, out: str, checkpoint: str, delay_ms: int = 2000,
                              window: str = "1 minute", trigger: dict | None = None) -> StreamingQuery:
    """Clicks per event-time window under Spark's own watermark, which discards late rows.

    Windows are emitted once final (append mode); rows older than the watermark when
    they arrive never reach a window.
    """
    timed = clicks.where(F.col("ts_ms").isNotNull()).withColumn("event_time", F.timestamp_millis("ts_ms"))
    counted = (
        timed.withWatermark("event_time", f"{int(delay_ms) + 1} milliseconds")
        .groupBy(F.window("event_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("clicks"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "clicks")
    )
    return _start(counted.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, trigger)


def with_discarded(kept: DataFrame, clicks: DataFrame, window: str = "1 minute") -> DataFrame:
    """Add ``discarded`` to the windows of :func:`windowed_counts_with_drop`, from all ``clicks`` of the stream.

    A closed window whose clicks all came too late has none in ``clicks``.
    """
    arrived = clicks.where(F.col("ts_ms").isNotNull()).groupBy(F.window(F.timestamp_millis("ts_ms"), window).alias("w")) \
        .agg(F.count(F.lit(1)).alias("arrived"))
    arrived = arrived.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "arrived")
    closed = arrived.join(F.broadcast(kept.agg(F.max("window_end").alias("closed"))), F.col("window_end") <= F.col("closed"))
    counted = F.coalesce(F.col("clicks"), F.lit(0).cast("long"))
    return closed.join(kept, ["window_start", "window_end"], "left").select(
        "window_start", "window_end", counted.alias("clicks"), (F.col("arrived") - counted).alias("discarded"))


def windowed_user_counts(clicks: DataFrame, out: str, checkpoint: str, delay_ms: int = 2000,
                         window: str = "1 minute", trigger: dict | None = None) -> StreamingQuery:
    """Clicks per user and tumbling event-time window, each window emitted once final.

    Spark's watermark (largest event time minus ``delay_ms`` minus 1 ms) closes
    windows and discards clicks that arrive after their window closed.  The
    aggregation is partial before the shuffle, so a hot user's clicks are combined in
    every task.
    """
    enable_state_store(clicks.sparkSession)
    timed = clicks.where(F.col("ts_ms").isNotNull()).withColumn("event_time", F.timestamp_millis("ts_ms"))
    counted = (
        timed.withWatermark("event_time", f"{int(delay_ms) + 1} milliseconds")
        .groupBy("user_name", F.window("event_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("clicks"))
        .select("user_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "clicks")
    )
    return _start(counted.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, trigger)


def windowed_counts_with_discards(clicks: DataFrame, out: str, checkpoint: str, delay_ms: int = 2000, window_ms: int = 60_000,
                                  trigger: dict | None = None) -> StreamingQuery:
    """Clicks per user and event-time window, and those discarded because their window had closed.

    A window closes at the click that brings the largest event time so far to its end plus ``delay_ms``.  Each click is
    held against the clicks before it, not against those of earlier batches, so the cut of batches doesn't matter.
    Batches must follow ``seq``.  Read the counts with :func:`read_counts_with_discards`.
    """
    carry = BatchCarry(clicks.sparkSession, f"{checkpoint}/carry")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        check_order(batch, batch_id, "seq", f"{checkpoint}/order")
        rows = batch.where("ts_ms IS NOT NULL").select("seq", "user_name", "ts_ms")
        before = {"before": RunningAgg("max", F.col("ts_ms"), exclusive=True)}
        prev = carry.before(batch_id)
        scanned = running_aggregate(rows, before, ["seq"], None, plan_buckets(rows, "seq"))
        reached = F.greatest(literal(prev["latest"] if prev is not None else None, "long"), F.col("before"))
        start = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(window_ms))
        closed = F.coalesce(reached >= start + window_ms + delay_ms, F.lit(False))
        counts = scanned.groupBy("user_name", start.alias("start")).agg(
            F.count_if(~closed).alias("cnt"), F.count_if(closed).alias("discarded"))
        write_batch(counts, out, batch_id)
        _save_carry(spark, rows, batch_id, carry, prev, {"latest": ("max", "ts_ms")})

    return _start(clicks.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def read_counts_with_discards(spark: SparkSession, out: str) -> DataFrame:
    """The windows of :func:`windowed_counts_with_discards`, open ones included; batches add up."""
    sums = read_batches(spark, out).groupBy("user_name", "start").agg(F.sum("cnt").alias("cnt"), F.sum("discarded").alias("discarded"))
    return sums.select("user_name", F.timestamp_millis("start").alias("window_start"), "cnt", "discarded")
