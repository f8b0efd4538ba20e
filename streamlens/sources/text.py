"""Line sources: text files (batch and stream), in-memory collections and sockets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from streamlens.session import list_in_few_tasks


def _strip_cr(lines: DataFrame) -> DataFrame:
    return lines.select(F.regexp_replace(F.col("value"), "\r\\z", "").alias("value"))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: ``value``.

    Lines end at ``\\n``; a carriage return just before it is removed too.  Nothing
    else is trimmed (a carriage return inside a line stays), and empty lines give
    empty values.
    """
    list_in_few_tasks(spark)
    return _strip_cr(spark.read.option("lineSep", "\n").text(path))


def stream_text(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The text files under ``path`` as a stream of lines, split as in :func:`read_text`.

    Each file is read once.  Run it with ``trigger(availableNow=True)`` to consume
    the files present and stop; the checkpoint remembers the files read, so the
    next run picks up only new ones.
    """
    list_in_few_tasks(spark)
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return _strip_cr(reader.load(path))


def from_collection(spark: SparkSession, values: list, schema: StructType | str, num_partitions: int | None = None) -> DataFrame:
    """An in-memory list as a table: ``seq`` (0-based list position) and the element's fields.

    Elements may be plain values (one field) or tuples/rows matching ``schema``.
    Equal elements give separate rows; nulls are kept.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = []
    for i, v in enumerate(values):
        fields = tuple(v) if isinstance(v, (tuple, list)) else (v,)
        rows.append((i, *fields))
    full = StructType([StructField("seq", LongType(), False), *schema.fields])
    df = spark.createDataFrame(rows, full)
    return df.repartition(num_partitions) if num_partitions else df


def stream_collection(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A collection written to ``path`` (see :func:`from_collection`) replayed as a stream."""
    return spark.readStream.schema(schema).parquet(path)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP peer as an unbounded stream: ``value``.

    One connection with no replay, so it is not fault tolerant; use a file or
    message-log source where restarts must not lose lines.
    """
    return spark.readStream.format("socket").option("host", host).option("port", int(port)).load()


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add the source file of each line, for jobs that need to tell files apart."""
    return df.withColumn("file", F.input_file_name())
