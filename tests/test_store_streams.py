"""Click streams delivered to stores, against recording clients."""

from __future__ import annotations

import os

from streamlens import tables
from streamlens.streaming import jobs, stores
from test_sinks import RecordingClient, _calls

# Clicks made up for the test.
OLDER = [(1, "ann", "/old", 10, 1), (2, "bo", "/only", 20, 2), (3, None, "/nobody", 30, 3)]
NEWER = [(4, "ann", "/mid", 40, 4), (5, "ann", "/new", 50, 5), (6, "cy", None, 60, 6)]


def _deliver(spark, folder, batches, start):
    """Run the stream once for each batch; the calls of each run."""
    calls = []
    for i, rows in enumerate(batches):
        seen = os.path.join(folder, f"calls-{i}")
        os.makedirs(seen)
        spark.createDataFrame(rows, tables.CLICK_SCHEMA).write.parquet(os.path.join(folder, "in", f"b{i}"))
        stream = spark.readStream.schema(tables.CLICK_SCHEMA).parquet(os.path.join(folder, "in", "*"))
        jobs.run_to_end(start(stream, lambda seen=seen: RecordingClient(seen), os.path.join(folder, "checkpoint")))
        calls.append([c for c in _calls(seen) if c["op"] != "close"])
    return calls


def test_older_batch_never_replaces_a_newer_url(spark, tmp_dir):
    first, second = _deliver(spark, tmp_dir, [NEWER, OLDER], stores.stream_latest_urls)
    assert {k: v for c in first for k, v in c["mapping"].items()} == {"ann": "/new"}
    assert {k: v for c in second for k, v in c["mapping"].items()} == {"ann": "/new", "bo": "/only"}


def test_each_click_is_one_document(spark, tmp_dir):
    calls = _deliver(spark, tmp_dir, [OLDER, NEWER], stores.stream_search)
    got = {d["id"]: d["body"] for batch in calls for c in batch for d in c["docs"]}
    assert got == {seq: {user: url} for seq, user, url, _, _ in OLDER + NEWER if user is not None}


def test_records_become_cells(spark, tmp_dir):
    calls = _deliver(spark, tmp_dir, [OLDER + OLDER], lambda s, client, ck: stores.stream_cells(s, client, ck, record="url"))
    got = sorted(cell for c in calls[0] for cell in map(tuple, c["cells"]))
    assert got == [("rowkey", "info", url, "1") for url in ("/nobody", "/old", "/only")]
