"""Streams over tables whose files were written out of order equal their batch versions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import spark_rows
from streamlens import tables
from streamlens.plans import clicks, numbers, streams
from streamlens.streaming.replay import plan_groups

JOBS = [
    (streams.running_count_stream, clicks.running_count),
    (streams.running_max_stream, clicks.running_max),
    (streams.running_max_by_stream, clicks.running_max_by),
    (streams.most_active_user_stream, clicks.most_active_user),
    (streams.watermark_bounded_stream, clicks.watermark_bounded),
    (streams.watermark_punctuated_stream, clicks.watermark_punctuated),
    (streams.watermark_periodic_stream, clicks.watermark_periodic),
    (streams.running_sum_stream, numbers.running_sum),
    (streams.running_leader_stream, numbers.running_leader),
]


@pytest.fixture(scope="module")
def backwards(spark, odd_dir, tmp_path_factory):
    """The click and number tables as four files each, the latest rows written first."""
    folder = str(tmp_path_factory.mktemp("backwards"))
    for name, order in (("click_events", "seq"), ("number_feed", "num_id")):
        table = tables.read_table(spark, odd_dir, name)
        cuts = table.approxQuantile(order, [0.25, 0.5, 0.75], 0.01)
        part = sum((F.col(order) > cut).cast("int") for cut in cuts)
        for k in (3, 2, 1, 0):
            table.where(part == k).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("stream,batch", JOBS, ids=[f.__name__ for f, _ in JOBS])
def test_files_written_backwards_give_the_batch_result(spark, odd_dir, backwards, stream, batch):
    assert spark_rows(stream(spark, backwards, batch_bytes=1)) == spark_rows(batch(spark, odd_dir))


def test_overlapping_files_share_a_group():
    ranges = [("d", 5, 40, 50), ("a", 5, 0, 9), ("c", 5, 15, 30), ("b", 5, 8, 20), ("e", 5, 51, 60), ("none", 5, None, None)]
    assert [g.files for g in plan_groups(ranges, 1)] == [["none"], ["a", "b", "c"], ["d"], ["e"]]
    assert [g.files for g in plan_groups(ranges, 10)] == [["none", "a", "b", "c"], ["d", "e"]]
    assert plan_groups([], 10) == []
