"""Sink writers against recording clients, and writer lifecycle laws.

The clients below are made up for the tests: they append every call as a JSON line
to files in a folder, since writers run in Spark's Python worker processes.
"""

from __future__ import annotations

import glob
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F


class RecordingClient:
    """A fake store client: every call becomes one JSON line in its own file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"client-{uuid.uuid4().hex}.jsonl")

    def _log(self, **call):
        with open(self.path, "a", encoding="utf-8") as fh:
            fh.write(json.dumps(call) + "\n")

    def hset(self, name, mapping):
        self._log(op="hset", name=name, mapping=mapping)

    def bulk_index(self, index, docs):
        self._log(op="bulk", index=index, docs=docs)

    def put_cells(self, table, cells):
        self._log(op="put", table=table, cells=cells)

    def close(self):
        self._log(op="close")


def _calls(folder):
    out = []
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(path, encoding="utf-8") as fh:
            out.extend(json.loads(line) for line in fh)
    return out


class _Recorder:
    """A writer that records its lifecycle calls to a file; fails on a chosen row."""

    def __init__(self, folder, fail_on=None):
        self.folder, self.fail_on = folder, fail_on

    def open(self, partition_id, epoch_id):
        self.path = os.path.join(self.folder, f"w-{partition_id}-{uuid.uuid4().hex}.log")
        with open(self.path, "a") as fh:
            fh.write("open\n")
        return True

    def process(self, row):
        if row["line"] == self.fail_on:
            raise ValueError("made-up failure for the test")
        with open(self.path, "a") as fh:
            fh.write("row\n")

    def close(self, error):
        with open(self.path, "a") as fh:
            fh.write("close-error\n" if error else "close\n")


class _Hooked:
    """A made-up per-row function that logs its set-up and teardown to a file per task."""

    folder = None
    fail_on = None

    def open(self, task_index):
        self.path = os.path.join(self.folder, f"t{task_index}-{uuid.uuid4().hex}.log")
        with open(self.path, "a") as fh:
            fh.write("open\n")

    def map(self, row):
        if row["url"] == self.fail_on:
            raise ValueError("made-up failure for the test")
        return len(row["url"])

    def close(self):
        with open(self.path, "a") as fh:
            fh.write("close\n")


def test_setup_and_teardown_once_per_task(spark, tmp_dir):
    from pyspark.sql.types import IntegerType

    from streamlens.functions.udfs import map_with_setup

    df = spark.createDataFrame([(i, f"/p{i}") for i in range(10)], "seq long, url string").repartition(2)

    def make(folder=tmp_dir, fail_on=None):
        h = _Hooked()
        h.folder, h.fail_on = folder, fail_on
        return h

    out = map_with_setup(df, make, IntegerType(), "seq", ["url"], out="n").collect()
    assert len(out) == 10 and {r["task"] for r in out} == {0, 1}
    logs = [open(p).read().split() for p in glob.glob(os.path.join(tmp_dir, "*.log"))]
    assert sorted(logs) == [["open", "close"], ["open", "close"]]
    failing = os.path.join(tmp_dir, "failing")
    os.makedirs(failing)
    with pytest.raises(Exception):
        map_with_setup(df, lambda: make(failing, "/p3"), IntegerType(), "seq", ["url"], out="n").collect()
    failed_logs = [open(p).read().split() for p in glob.glob(os.path.join(failing, "*.log"))]
    assert failed_logs and all(log[-1] == "close" for log in failed_logs)
