"""Rolling values of keyed streams equal a row-by-row fold, however the batches are cut."""

from __future__ import annotations

import os
import random

import pytest

from streamlens import tables
from streamlens.streaming import jobs, rolling
from streamlens.streaming.carry import read_batches


def _made_up_clicks(n: int) -> list[tuple]:
    """Clicks made up for the test, with nulls, ties and one user with most of them."""
    draw = random.Random(5)
    users = ["busy"] * 6 + ["a", " a", "A", None]
    return [(10 * i, draw.choice(users), draw.choice(["/x", "/y", None]), draw.choice([None, 1, 2, 3, i]), i) for i in range(n)]


def _fold(rows: list[tuple]) -> tuple[dict, dict, dict]:
    count, first, latest, best = {}, {}, {}, {}
    counts, maxima, chosen = {}, {}, {}
    for seq, user, url, ts, _ in rows:
        counts[seq] = count[user] = count.get(user, 0) + 1
        first.setdefault(user, url)
        if ts is not None:
            latest[user] = max(ts, latest.get(user, ts))
        maxima[seq] = first[user], latest.get(user)
        held = best.get(user)
        if held is None or (ts is not None and (held[2] is None or ts > held[2])):
            best[user] = seq, url, ts
        chosen[seq] = best[user]
    return counts, maxima, chosen


def _stream_each(spark, batches, folder, start):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, tables.CLICK_SCHEMA).write.parquet(os.path.join(folder, "in", f"b{i}"))
        start(spark.readStream.schema(tables.CLICK_SCHEMA).parquet(os.path.join(folder, "in", "*")), os.path.join(folder, "checkpoint"))


def test_keyed_streams_equal_a_fold(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(rolling, "SNAPSHOT_EVERY", 2)
    rows = _made_up_clicks(300)
    out = {name: os.path.join(tmp_dir, name) for name in ("count", "max", "max_by")}

    def start(stream, checkpoint):
        jobs.run_to_end(jobs.running_count(stream, out["count"], f"{checkpoint}/count"))
        jobs.run_to_end(jobs.running_max(stream, out["max"], f"{checkpoint}/max"))
        jobs.run_to_end(jobs.running_max_by(stream, out["max_by"], f"{checkpoint}/max_by"))

    _stream_each(spark, [rows[:7], rows[7:8], rows[8:150], rows[150:160], rows[160:]], tmp_dir, start)
    counts, maxima, chosen = _fold(rows)
    got = read_batches(spark, out["count"]).collect()
    assert len(got) == len(rows) and {r["seq"]: r["cnt"] for r in got} == counts
    got = read_batches(spark, out["max"]).collect()
    assert len(got) == len(rows) and {r["seq"]: (r["url"], r["ts_ms"]) for r in got} == maxima
    got = read_batches(spark, out["max_by"]).collect()
    assert len(got) == len(rows) and {r["seq"]: (r["max_seq"], r["url"], r["ts_ms"]) for r in got} == chosen


def test_replayed_batch_gives_the_same_values(spark, tmp_dir):
    first = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "seq long, user_name string")
    second = spark.createDataFrame([(4, "a"), (5, None)], "seq long, user_name string")
    one = {"cnt": ("sum", rolling.F.lit(1))}
    rolling.roll(first, 0, "user_name", "seq", one, tmp_dir)
    for _ in range(2):
        got = rolling.roll(second, 1, "user_name", "seq", one, tmp_dir).collect()
        assert sorted((r["seq"], r["cnt"]) for r in got) == [(4, 3), (5, 2)]


def test_batches_out_of_order_are_reported(spark, tmp_dir):
    rows = _made_up_clicks(40)
    with pytest.raises(Exception, match="micro-batches must follow seq"):
        _stream_each(spark, [rows[20:], rows[:20]], tmp_dir,
                     lambda s, ck: jobs.run_to_end(jobs.running_count(s, os.path.join(tmp_dir, "out"), ck)))


def test_occurrences_are_numbered_on_in_chunks(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(rolling, "CHUNK", 3)
    for batch_id, words in enumerate([["a"] * 7 + ["b", ""], ["a"] * 4 + ["c"], ["b"]]):
        batch = spark.createDataFrame([(w,) for w in words], "word string")
        rolling.count_up(batch, batch_id, "word", "cnt", f"{tmp_dir}/kept") \
            .write.parquet(f"{tmp_dir}/out/{batch_id}")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_dir}/out/*").collect())
    assert got == [("", 1), *[("a", i) for i in range(1, 12)], ("b", 1), ("b", 2), ("c", 1)]
