"""Streaming forms of the generators, the Python source and the file and console sinks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from oracle import spark_rows
from streamlens.sinks import outputs
from streamlens.sources import generators, python_source
from streamlens.streaming import jobs


def _drain(df, name):
    """Run a stream into a memory table until its available input is processed."""
    q = df.writeStream.format("memory").queryName(name).outputMode("append").start()
    try:
        q.processAllAvailable()
    finally:
        q.stop()


def test_python_source_stream_equals_batch(spark):
    stream = python_source.stream_ranges(spark, 500, 4)
    _drain(stream, "ranges_stream")
    got = spark.table("ranges_stream")
    assert spark_rows(got) == spark_rows(python_source.read_ranges(spark, 500, 4))


def test_rate_generators_use_the_same_rows(spark):
    clicks = generators.stream_clicks(spark, rows_per_second=200, seed=3, start_ms=10)
    q = clicks.writeStream.format("memory").queryName("gen_clicks").start()
    try:
        q.awaitTermination(4)
        q.processAllAvailable()
    finally:
        q.stop()
    got = spark.table("gen_clicks")
    n = got.count()
    assert n > 0
    top = got.agg(F.max("seq")).first()[0]
    batch = generators.generate_clicks(spark, top + 1, seed=3, start_ms=10)
    assert spark_rows(got) == spark_rows(batch.where(F.col("seq").isin([r[0] for r in got.select("seq").collect()])))
    ints = generators.stream_ints(spark, rows_per_second=100, seed=3, shards=2)
    q = ints.writeStream.format("memory").queryName("gen_ints").start()
    try:
        q.awaitTermination(3)
        q.processAllAvailable()
    finally:
        q.stop()
    vals = spark.table("gen_ints").collect()
    assert vals and {r["shard"] for r in vals} <= {0, 1}


def test_rolling_text_stream_and_console(spark, tmp_dir, capfd):
    src = os.path.join(tmp_dir, "src")
    spark.createDataFrame([("a line", "2026-03-02--10"), ("b line", "2026-03-02--11")], "line string, bucket string") \
        .write.parquet(src)
    stream = spark.readStream.schema("line string, bucket string").parquet(src)
    out = os.path.join(tmp_dir, "files")
    q = outputs.stream_rolling_text(stream, out, os.path.join(tmp_dir, "ck"), roll_interval="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    back = outputs.read_rolling_text(spark, out)
    assert sorted(map(tuple, back.collect())) == [("2026-03-02--10", "a line"), ("2026-03-02--11", "b line")]
    jobs.run_to_end(outputs.stream_console(stream, "line", os.path.join(tmp_dir, "ck2"), "L",
                                           trigger={"availableNow": True}))


def test_collection_as_a_stream_keeps_positions(spark, tmp_dir):
    from streamlens.sources import text as text_source

    # Made-up clicks for the test.
    rows = [("Ines", "./faq", 70), ("Tariq", "./Map", 4), (None, "./blog", None), ("Tariq", "./Map", 4)]
    table = text_source.from_collection(spark, rows, "user_name string, url string, ts_ms long")
    path = os.path.join(tmp_dir, "collection")
    table.write.parquet(path)
    _drain(text_source.stream_collection(spark, path, table.schema), "collection_stream")
    got = sorted(tuple(r) for r in spark.table("collection_stream").collect())
    assert got == [(0, "Ines", "./faq", 70), (1, "Tariq", "./Map", 4), (2, None, "./blog", None),
                   (3, "Tariq", "./Map", 4)]


def test_table_stored_as_a_folder_streams_in_full(spark, sf0001, tmp_dir):
    from streamlens.plans import streams

    parts = spark.read.parquet(f"{sf0001}/click_events.parquet").repartitionByRange(4, "seq").sortWithinPartitions("seq")
    parts.write.parquet(os.path.join(tmp_dir, "click_events.parquet"))
    want = {r["user_name"]: r["count"] for r in parts.groupBy("user_name").count().collect()}
    got = {r["user_name"]: r[1] for r in streams.user_click_totals_stream(spark, tmp_dir).collect()}
    assert got == want


def test_many_text_files_are_listed_in_few_tasks(spark, tmp_dir):
    from streamlens.sources import text as text_source

    n = 8 * spark.sparkContext.defaultParallelism + 40
    spark.range(n).selectExpr("concat('line ', id) AS value", "id AS part").coalesce(1).write.partitionBy("part").text(f"{tmp_dir}/in")
    group = f"listing-{os.path.basename(tmp_dir)}"
    spark.sparkContext.setJobGroup(group, group)
    try:
        stream, table = text_source.stream_text(spark, f"{tmp_dir}/in"), text_source.read_text(spark, f"{tmp_dir}/in")
        tracker = spark.sparkContext.statusTracker()
        stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
        tasks = [tracker.getStageInfo(s).numTasks for s in stages]
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    assert tasks and max(tasks) <= 2 * spark.sparkContext.defaultParallelism
    jobs.run_to_end(jobs.copy_lines(stream, f"{tmp_dir}/out", f"{tmp_dir}/checkpoint"))
    assert spark_rows(spark.read.parquet(f"{tmp_dir}/out")) == spark_rows(table) and table.count() == n
