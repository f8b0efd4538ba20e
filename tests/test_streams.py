"""Streams equal their batch counterparts when input arrives in groups with restarts.

The input table is split into groups by arrival order; each group is added to the
source folder and the stream is run to the end of the input and stopped, then
restarted from the same checkpoint for the next group.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import spark_rows
from streamlens import tables
from streamlens.plans import clicks, numbers, text
from streamlens.streaming import jobs
from streamlens.streaming.carry import read_batches


def _groups(df, order: str, n: int = 3):
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) // n + 1
    return [df.where((F.col(order) >= lo + g * step) & (F.col(order) < lo + (g + 1) * step)) for g in range(n)]


def _run_in_groups(spark, groups, schema, folder, start_job):
    """Add each group as new files, then run the stream to the end of the input."""
    src, ck = os.path.join(folder, "in"), os.path.join(folder, "checkpoint")
    for i, g in enumerate(groups):
        g.repartition(2).write.mode("append").parquet(os.path.join(src, f"group-{i}"))
        stream = spark.readStream.schema(schema).parquet(os.path.join(src, "*"))
        jobs.run_to_end(start_job(stream, ck))


@pytest.fixture(scope="module")
def odd_clicks(spark, odd_dir):
    return tables.click_events(spark, odd_dir)


def test_keyed_running_streams_survive_restarts(spark, odd_dir, odd_clicks, tmp_dir):
    out = os.path.join(tmp_dir, "out")
    _run_in_groups(spark, _groups(odd_clicks, "seq"), tables.CLICK_SCHEMA, tmp_dir,
                   lambda s, ck: jobs.running_count(s, out, ck))
    assert spark_rows(read_batches(spark, out)) == spark_rows(clicks.running_count(spark, odd_dir))


def test_max_by_stream_survives_restarts(spark, odd_dir, odd_clicks, tmp_dir):
    out = os.path.join(tmp_dir, "out")
    _run_in_groups(spark, _groups(odd_clicks, "seq"), tables.CLICK_SCHEMA, tmp_dir,
                   lambda s, ck: jobs.running_max_by(s, out, ck))
    assert spark_rows(read_batches(spark, out)) == spark_rows(clicks.running_max_by(spark, odd_dir))


def test_most_active_user_stream_survives_restarts(spark, odd_dir, odd_clicks, tmp_dir):
    out = os.path.join(tmp_dir, "out")
    _run_in_groups(spark, _groups(odd_clicks, "seq"), tables.CLICK_SCHEMA, tmp_dir,
                   lambda s, ck: jobs.most_active_user(s, out, ck))
    assert spark_rows(read_batches(spark, out)) == spark_rows(clicks.most_active_user(spark, odd_dir))


def test_global_leader_and_audit_streams_survive_restarts(spark, odd_dir, odd_clicks, tmp_dir):
    nums = tables.number_feed(spark, odd_dir)
    lead = os.path.join(tmp_dir, "lead")
    _run_in_groups(spark, _groups(nums, "num_id"), tables.NUMBER_SCHEMA, os.path.join(tmp_dir, "n"),
                   lambda s, ck: jobs.running_leader(s, lead, ck))
    assert spark_rows(read_batches(spark, lead)) == spark_rows(numbers.running_leader(spark, odd_dir))
    audit = os.path.join(tmp_dir, "audit")
    declared = F.col("ts_ms") - F.lit(2001)
    _run_in_groups(spark, _groups(odd_clicks, "seq"), tables.CLICK_SCHEMA, os.path.join(tmp_dir, "c"),
                   lambda s, ck: jobs.watermark_audit(s, declared, audit, ck))
    assert spark_rows(read_batches(spark, audit)) == spark_rows(clicks.watermark_bounded(spark, odd_dir))


def test_periodic_watermark_stream_with_ticks_across_batches(spark, odd_dir, odd_clicks, tmp_dir):
    out = os.path.join(tmp_dir, "periodic")
    _run_in_groups(spark, _groups(odd_clicks, "seq", 4), tables.CLICK_SCHEMA, tmp_dir,
                   lambda s, ck: jobs.watermark_periodic(s, out, ck, 5000, 200))
    assert spark_rows(read_batches(spark, out)) == spark_rows(clicks.watermark_periodic(spark, odd_dir))


def test_word_counts_stream_survives_restarts(spark, odd_dir, tmp_dir):
    lines = tables.text_lines(spark, odd_dir)
    counts = os.path.join(tmp_dir, "counts")
    _run_in_groups(spark, _groups(lines, "line_id"), tables.TEXT_LINE_SCHEMA, tmp_dir,
                   lambda s, ck: jobs.word_counts(s.select("value"), counts, ck))
    assert spark_rows(jobs.read_upserts(spark, counts, "word")) == spark_rows(text.wordcount_batch(spark, odd_dir))


def test_replayed_batch_is_read_once(spark, tmp_dir):
    from streamlens.streaming.carry import BatchCarry, read_batches, write_batch

    folder = os.path.join(tmp_dir, "out")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "seq long, v string")
    write_batch(rows, folder, 0)
    write_batch(rows, folder, 0)  # the same batch written again, as after a failure before commit
    write_batch(rows.where("seq = 1"), folder, 1)
    assert sorted(map(tuple, read_batches(spark, folder).collect())) == [(1, "a"), (1, "a"), (2, "b")]
    carry = BatchCarry(spark, os.path.join(tmp_dir, "carry"))
    assert carry.before(0) is None and carry.before(1) is None
    carry.save(0, spark.createDataFrame([(5,)], "m long"))
    carry.save(2, spark.createDataFrame([(9,)], "m long"))
    assert carry.before(1)["m"] == 5 and carry.before(3)["m"] == 9 and carry.before(2)["m"] == 5
