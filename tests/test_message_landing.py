"""Messages land once each, across restarts and however far a topic partition lags behind."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from streamlens.functions.udfs import flat_map_rows
from streamlens.streaming import jobs

SCHEMA = "kafka_partition int, kafka_offset long, topic string, kafka_ts timestamp, msg_key binary, value binary"


def _messages(partition, offsets, day):
    """Made-up click messages of one topic partition."""
    at = datetime(2026, 3, day)
    return [(partition, k, "clicks", at + timedelta(seconds=k), None, f"ann,./home,{k}".encode()) for k in offsets]


@pytest.mark.parametrize("job", ["ingest", "etl"])
def test_late_partitions_and_copies_across_restarts(spark, tmp_path, job):
    source, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    groups = [
        _messages(0, range(0, 10), 8),
        _messages(1, range(0, 10), 2),  # six days behind
        _messages(0, range(5, 15), 8) + _messages(1, [3, 3, 12], 2),  # copies and new ones
        _messages(0, range(0, 3), 8),  # copies only
        _messages(1, [11, 12], 2),  # 11 arrives after 12
    ]
    for group in groups:
        spark.createDataFrame(group, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).parquet(source)
        start = jobs.ingest_messages if job == "ingest" else jobs.click_line_etl
        jobs.run_to_end(start(stream, out, checkpoint))
    rows = jobs.read_batches(spark, out) if job == "ingest" else jobs.read_click_lines(spark, out)
    got = sorted((r["kafka_partition"], r["kafka_offset"]) for r in rows.collect())
    assert got == [(0, k) for k in range(15)] + [(1, k) for k in [*range(10), 11, 12]]


def test_large_integers_beside_nulls_stay_exact(spark):
    rows = spark.createDataFrame([(1, 2**53 + 1), (2, None)], StructType([StructField("id", LongType()), StructField("n", LongType())]))
    found = flat_map_rows(rows.coalesce(1), lambda r: [str(r["n"])], "id", cols=["n"])
    assert sorted((r["id"], r["value"]) for r in found.collect()) == [(1, "9007199254740993"), (2, "None")]
