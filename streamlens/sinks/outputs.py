"""Console, rolling text file, message topic and JDBC sinks.

Each sink has a payload step (a DataFrame function doing the data work) and a
writer built on Spark's own connectors.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from streamlens.operators.scan import RunningAgg, hot_keys, plan_buckets, running_aggregate
from streamlens.session import ship_package

GIB = 1 << 30


# ---------------------------------------------------------------- console

def console_prefix(label: str, tasks: int) -> Column:
    """``label> `` with one task, ``label:N> `` with several (N is the 1-based task)."""
    if tasks <= 1:
        return F.lit(f"{label}> " if label else "")
    n = (F.spark_partition_id() + 1).cast("string")
    return F.concat(F.lit(f"{label}:" if label else ""), n, F.lit("> "))


def console_lines(df: DataFrame, text: str, label: str = "") -> DataFrame:
    """The lines a console print would show, split into ``prefix`` and ``body``.

    A null text prints as ``null``.
    """
    tasks = df.rdd.getNumPartitions()
    return df.select(console_prefix(label, tasks).alias("prefix"),
                     F.coalesce(F.col(text), F.lit("null")).alias("body"))


def print_console(df: DataFrame, text: str, label: str = "") -> None:
    """Print every row's text with its task prefix to the output of the task."""
    ship_package(df.sparkSession)
    lines = console_lines(df, text, label)

    def per_partition(rows):
        for r in rows:
            print(r["prefix"] + r["body"])

    lines.foreachPartition(per_partition)


def stream_console(df: DataFrame, text: str, checkpoint: str, label: str = "", trigger: dict | None = None):
    """Streaming form: every micro-batch's lines are printed with their task prefix."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        print_console(batch, text, label)

    w = df.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start()


# ---------------------------------------------------------------- rolling text files

def hourly_bucket(ms: Column) -> Column:
    """``yyyy-MM-dd--HH`` of epoch milliseconds in UTC, the folder of that hour."""
    hour = F.floor(ms / F.lit(3600000))
    day = F.floor(hour / F.lit(24))
    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit("--"),
        F.lpad((hour - day * F.lit(24)).cast("string"), 2, "0"),
    )


def records_per_file(target_bytes: int = GIB, avg_line_bytes: int = 128) -> int:
    """Row cap for a part file, estimated from a byte target and a typical line size."""
    return max(1, int(target_bytes) // max(1, int(avg_line_bytes)))


def _one_line(line: str) -> Column:
    """The line itself; an error if it holds a newline, which would split it."""
    broken = F.raise_error(F.concat(F.lit("a line holds a newline: "), F.substring(line, 1, 200)))
    return F.when(F.contains(line, F.lit("\n")), broken).otherwise(F.col(line))


def part_files(lines: DataFrame, line: str, bucket: str, order: str, target_bytes: int) -> tuple[DataFrame, int]:
    """Add ``__file``, the number of the part file that each line belongs to; also how many files there are.

    The running sum of a bucket's bytes decides where a file ends.  A file may start with a line that crosses
    the cut before it, so cuts leave room for the longest line, and a file has at most ``target_bytes`` unless a
    single line has more.  Only buckets of more than one file need the running sum.
    """
    size = F.octet_length(line).cast("long") + 1
    # A row for each bucket, that is, for each hour.
    sums = lines.groupBy(bucket).agg(
        F.sum(size).alias("bytes"), F.max(size).alias("longest"), F.min(order).cast("long").alias("lowest"),
        F.max(order).cast("long").alias("highest"), F.count(order).alias("rows")).collect()
    longest = max((row["longest"] or 0 for row in sums), default=0)
    cut = target_bytes - longest if longest < target_bytes else target_bytes
    parts = [max(1, math.ceil((row["bytes"] or 0) / cut)) for row in sums]
    firsts = list(accumulate(parts, initial=0))
    buckets = lines.sparkSession.createDataFrame(
        [(row[0], first, n, row["lowest"], row["highest"], row["rows"]) for row, first, n in zip(sums, firsts, parts)],
        "__bucket string, __first int, __parts long, __lowest long, __highest long, __rows long")

    same = F.col(bucket).eqNullSafe(F.col("__bucket"))
    columns = [*lines.columns, "__file"]
    whole = lines.join(F.broadcast(buckets.where("__parts = 1")), same).withColumn("__file", F.col("__first"))
    large = buckets.where("__parts > 1")
    ranges = plan_buckets(large, "__lowest", groups=("__highest", "__rows"))
    hot = hot_keys(large, [F.col("__bucket").alias(bucket)], ranges, rows="__rows")
    summed = running_aggregate(lines.join(F.broadcast(large), same, "left_semi"), {"__upto": RunningAgg("sum", size)}, [order], [bucket], ranges, hot=hot)
    part = F.floor((F.col("__upto") - 1) / F.lit(cut)).cast("int")
    cut_up = summed.join(F.broadcast(large), same).withColumn("__file", F.col("__first") + part)
    return whole.select(*columns).unionByName(cut_up.select(*columns)), firsts[-1]


def write_rolling_text(lines: DataFrame, path: str, line: str = "line", bucket: str = "bucket", order: str = "seq",
                       target_bytes: int = GIB) -> None:
    """Write text lines into one folder per ``bucket``, in part files of at most ``target_bytes``.

    ``order`` is a numeric column that tells the lines of a bucket apart.  Spark commits part files only when
    the job commits, so readers never see a half-written file.  Lines must not contain a newline, which a
    line format cannot carry.
    """
    filed, n_files = part_files(lines, line, bucket, order, target_bytes)
    (
        filed.repartitionById(max(1, n_files), "__file")
        .select(_one_line(line).alias("value"), F.col(bucket).alias("bucket"))
        .write.mode("append")
        .partitionBy("bucket")
        .option("lineSep", "\n")
        .text(path)
    )


def stream_rolling_text(lines: DataFrame, path: str, checkpoint: str, line: str = "line", bucket: str = "bucket",
                        roll_interval: str = "15 minutes", target_bytes: int = GIB, avg_line_bytes: int = 128):
    """Streaming form: each trigger (the roll interval) commits new part files per folder.

    Here a file's size is estimated from the typical length of a line.
    """
    return (
        lines.select(_one_line(line).alias("value"), F.col(bucket).alias("bucket"))
        .writeStream.format("text")
        .partitionBy("bucket")
        .option("lineSep", "\n")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", records_per_file(target_bytes, avg_line_bytes))
        .trigger(processingTime=roll_interval)
        .start()
    )


def read_rolling_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the written folders back: ``bucket`` and ``line``."""
    schema = StructType([StructField("value", StringType()), StructField("bucket", StringType())])
    return spark.read.schema(schema).option("lineSep", "\n").text(path).select("bucket", F.col("value").alias("line"))


# ---------------------------------------------------------------- message topic

def topic_messages(df: DataFrame, text: str) -> DataFrame:
    """Unkeyed messages: a null ``key`` and the text's UTF-8 bytes as ``value``."""
    return df.where(F.col(text).isNotNull()).select(
        F.lit(None).cast("binary").alias("key"), F.encode(F.col(text), "UTF-8").alias("value")
    )


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str = "events") -> None:
    """Publish messages with Spark's Kafka connector (needs its package on the classpath)."""
    (
        messages.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def topic_publisher(bootstrap_servers: str, topic: str = "events", text: str = "line"):
    """A ``publish(batch, batch_id)`` callback sending each batch's lines to ``topic``.

    For ``foreachBatch`` jobs such as the click line ETL; delivery is at least once,
    since a replayed batch is published again.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_topic(topic_messages(batch, text), bootstrap_servers, topic)

    return publish


def stream_topic(messages: DataFrame, bootstrap_servers: str, checkpoint: str, topic: str = "events"):
    """Streaming form of :func:`write_topic`; offsets and progress live in the checkpoint."""
    return (
        messages.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )


# ---------------------------------------------------------------- JDBC

def jdbc_rows(clicks: DataFrame) -> DataFrame:
    """The ``(user, url)`` rows inserted per click; the timestamp is dropped."""
    return clicks.select(F.col("user_name").alias("user"), F.col("url"))


def write_jdbc(rows: DataFrame, url: str, table: str, user: str, password: str,
               batch_size: int = 1000, driver: str | None = None) -> None:
    """Append rows in batched inserts; host, user and password are arguments."""
    props = {"user": user, "password": password, "batchsize": str(int(batch_size))}
    if driver:
        props["driver"] = driver
    rows.write.jdbc(url, table, mode="append", properties=props)


def stream_jdbc(rows: DataFrame, url: str, table: str, user: str, password: str, checkpoint: str,
                batch_size: int = 1000, driver: str | None = None):
    """Streaming form: every micro-batch is appended through :func:`write_jdbc`."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_jdbc(batch, url, table, user, password, batch_size, driver)

    return rows.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).start()
