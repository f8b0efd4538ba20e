"""Table names, schemas and readers for the four raw tables of the workload.

* ``click_events``   -- clicks in arrival order: seq, user_name, url, ts_ms, arrival_ms
* ``click_messages`` -- the raw ``clicks`` topic as a message log (Kafka columns)
* ``text_lines``     -- lines of text files: line_id, doc_path, line_no, value
* ``number_feed``    -- integers from a two-way parallel source: num_id, src_shard, value
* ``events`` and ``documents`` -- a shared event log and document corpus

Readers only name the table; column pruning and filter pushdown into the Parquet
scan come from the operators that use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CLICK_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("user_name", StringType()),
        StructField("url", StringType()),
        StructField("ts_ms", LongType()),
        StructField("arrival_ms", LongType()),
    ]
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("topic", StringType()),
        StructField("kafka_ts", TimestampType()),
        StructField("msg_key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

TEXT_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("doc_path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("value", StringType()),
    ]
)

NUMBER_SCHEMA = StructType(
    [
        StructField("num_id", LongType()),
        StructField("src_shard", IntegerType()),
        StructField("value", IntegerType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_events")


def click_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_messages")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def number_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "number_feed")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events")


#: Bytes of files in one micro-batch.
BATCH_BYTES = 8 << 30


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None,
                 max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Read one table of ``data_dir`` as a file stream.

    A table stored as a folder of part files is read as it is.  For a table that is one
    file, its folder is read with a filter on the file's name, as a stream needs a folder.
    """
    if schema is None:
        schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return reader.parquet(table_path(data_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").option("recursiveFileLookup", "false").parquet(data_dir)


def events_as_clicks(ev: DataFrame) -> DataFrame:
    """Adapt the shared event log to clicks: user_name is 'u' and the user id."""
    return ev.select(
        "event_id",
        "ts",
        "user_id",
        F.concat(F.lit("u"), F.col("user_id").cast("string")).alias("user_name"),
    )
