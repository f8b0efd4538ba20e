"""An hourly report of clicks and users per page, kept current from the raw clicks topic.

Each micro-batch lands its new messages once and quarantines bad ones (:func:`streamlens.streaming.jobs.click_line_etl`).
It then adds its clicks per hour, page and user to a log, and reports the pages that it touched anew, from all that
the log has for their hours.  Late clicks thus correct past hours, and distinct users stay exact.

The log and the report are folders by day, so a batch only reads the days that its clicks fall on.  A row tells its batch
and attempt; a batch that runs again writes the same rows as a newer attempt, and only the newest one counts.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.functions.text import page_of
from streamlens.streaming.jobs import click_line_etl

_HOUR = 3_600_000
_PAGE = ["day", "hour", "page"]


def _append(rows: DataFrame, folder: str, batch_id: int, attempt: int) -> None:
    stamped = rows.withColumn("batch", F.lit(int(batch_id)).cast("long")).withColumn("attempt", F.lit(attempt).cast("long"))
    # Rows of a day come together, so that a batch writes few files.
    stamped.repartition("day", F.pmod(F.xxhash64("page"), F.lit(16))).write.mode("append").partitionBy("day").parquet(folder)


def _read(spark: SparkSession, folder: str, columns: str, days: list[int] | None = None) -> DataFrame:
    schema = f"hour long, page string, {columns}, batch long, attempt long, day int"
    paths = [folder] if days is None else [f"{folder}/day={day}" for day in days]
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths)


def _update(clicks: DataFrame, batch_id: int, log: str, report: str) -> None:
    """Add a batch of good clicks to the log and report its pages anew."""
    spark, attempt = clicks.sparkSession, time.time_ns()
    hour = F.floor(F.col("ts_ms") / _HOUR)
    new = clicks.groupBy(F.floor(hour / 24).cast("int").alias("day"), hour.alias("hour"), page_of("url").alias("page"), "user_name").agg(
        F.count(F.lit(1)).alias("clicks")).persist()
    days = [row["day"] for row in new.select("day").distinct().collect()]
    if days:
        _append(new, log, batch_id, attempt)
        seen = _read(spark, log, "user_name string, clicks long", days).where(F.col("batch") <= batch_id)
        touched = seen.join(new.select(*_PAGE).distinct(), _PAGE, "left_semi")
        by_batch = touched.groupBy(*_PAGE, "user_name", "batch").agg(F.max_by("clicks", "attempt").alias("clicks"))
        by_user = by_batch.groupBy(*_PAGE, "user_name").agg(F.sum("clicks").alias("clicks"))
        _append(by_user.groupBy(*_PAGE).agg(F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("users")), report, batch_id, attempt)
    new.unpersist()


def page_traffic(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the report under ``out`` current; read it with :func:`read_page_traffic`.

    ``out`` also holds the landed messages: ``read_click_lines(spark, f"{out}/messages", quarantined=True)`` gives the
    partition, offset and reason of the bad ones.
    """
    def publish(good: DataFrame, batch_id: int) -> None:
        _update(good, batch_id, f"{out}/log", f"{out}/report")

    return click_line_etl(messages, f"{out}/messages", checkpoint, publish, trigger)


def read_page_traffic(spark: SparkSession, out: str) -> DataFrame:
    """The report as it stands: ``hour``, ``page``, ``clicks`` and ``users``."""
    rows = _read(spark, f"{out}/report", "clicks long, users long")
    newest = rows.groupBy(*_PAGE).agg(F.max_by(F.struct("clicks", "users"), F.struct("batch", "attempt")).alias("row"))
    return newest.select(F.timestamp_millis(F.col("hour") * _HOUR).alias("hour"), "page", "row.clicks", "row.users")
