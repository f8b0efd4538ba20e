"""Report carts that users leave, while clicks stream in.

A cart click waits for its user's next click on the cart or the checkout.  Its case closes once the largest event time so
far, of all users, lies its waiting time and a delay behind it; only clicks that arrived until then count.

A batch keeps the clicks whose case may still be open and hands them to the next one, so what is kept spans
the waiting time, not the stream's age.  Each batch reports the carts that it closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.functions.text import page_of
from streamlens.operators.scan import RunningAgg, running_aggregate
from streamlens.streaming.carry import committed_attempt, write_batch
from streamlens.streaming.jobs import start_batches
from streamlens.streaming.rolling import check_order

CART, CHECKOUT = "./cart", "./checkout"


def earliest_followers(visits: DataFrame, wait_ms: int) -> DataFrame:
    """Per cart click of ``visits``: the smallest ``before`` of its user's visits up to ``wait_ms`` later, as ``follower``.

    Visits lie in slots as wide as the wait.  Those that follow a cart are the rest of its slot and the beginning of the
    next one; a running minimum from each side finds both, in one pass over a user's slot.
    """
    slot = F.floor(F.col("ts_ms") / wait_ms)
    placed = visits.withColumn("slot", slot).withColumn("asks", F.lit(None).cast("long"))
    carts = placed.where("cart")
    later = Window.partitionBy("user_name", "slot").orderBy(F.desc("ts_ms"), F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    rest = placed.withColumn("follower", F.min("before").over(later)).where("cart").select("seq", "follower")
    # A cart asks the next slot at the end of its wait; at equal times it comes after all visits.
    asking = carts.select("user_name", (F.col("slot") + 1).alias("slot"), (F.col("ts_ms") + wait_ms).alias("ts_ms"),
                          F.col("seq").alias("asks"))
    earlier = Window.partitionBy("user_name", "slot").orderBy("ts_ms", F.asc_nulls_first("asks")).rowsBetween(Window.unboundedPreceding, -1)
    begun = placed.unionByName(asking, allowMissingColumns=True).withColumn("follower", F.min("before").over(earlier)).where(
        "asks IS NOT NULL").select(F.col("asks").alias("seq"), "follower")
    return rest.unionByName(begun).groupBy("seq").agg(F.min("follower").alias("follower"))


def abandoned_carts(clicks: DataFrame, out: str, checkpoint: str, wait_ms: int = 1_800_000, delay_ms: int = 2000,
                    trigger: dict | None = None) -> StreamingQuery:
    """Write ``seq``, ``user_name`` and ``ts_ms`` of each abandoned cart click; read them with ``read_batches``.

    Batches must follow ``seq``.  Clicks without a user, URL or time are left out.
    """
    held = f"{checkpoint.rstrip('/')}/open-carts"
    closes = F.col("ts_ms") + wait_ms + delay_ms

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        check_order(batch, batch_id, "seq", f"{checkpoint.rstrip('/')}/order")
        known = batch.where("user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL")
        path = committed_attempt(spark, held, batch_id - 1) if batch_id else None
        earlier = None if path is None else spark.read.parquet(path)
        # The kept rows tell how far the stream has come; the smallest number stands for no time at all.
        start = -2**63 if earlier is None else earlier.agg(F.max("reached")).first()[0]
        reached = max(start, known.agg(F.max("ts_ms")).first()[0] or start)
        seen = running_aggregate(known.select("seq", "user_name", "url", "ts_ms"), {"before": RunningAgg("max", F.col("ts_ms"), exclusive=True)}, ["seq"])
        visits = seen.where(page_of("url").isin(CART, CHECKOUT)).select(
            "seq", "user_name", "ts_ms", (page_of("url") == CART).alias("cart"), F.greatest(F.lit(start), "before").alias("before"))
        if earlier is not None:
            visits = visits.unionByName(earlier.where("seq IS NOT NULL").drop("reached"))
        visits = visits.persist()
        closed = visits.where(F.col("cart") & (F.col("before") < closes) & (closes <= reached))
        left = closed.join(earliest_followers(visits, wait_ms), "seq").where(F.col("follower").isNull() | (F.col("follower") >= closes))
        write_batch(left.select("seq", "user_name", "ts_ms"), out, batch_id)
        mark = spark.range(1).select(F.lit(reached).cast("long").alias("reached"))
        still = visits.where(closes > reached).withColumn("reached", F.lit(reached).cast("long"))
        write_batch(still.unionByName(mark, allowMissingColumns=True), held, batch_id)
        visits.unpersist()

    return start_batches(clicks, per_batch, checkpoint, trigger)
