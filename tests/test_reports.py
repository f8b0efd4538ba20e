"""Laws of the visitor, traffic and index reports: batches, order, restarts and hot keys don't change them.

All clicks and lines written here are made up for the tests.
"""

from __future__ import annotations

import functools
import math
import os
import random
import re
import urllib.parse
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck, spark_rows
from streamlens import tables
from streamlens.operators import event_time, visitors, words
from streamlens.operators.scan import balance, plan_buckets
from streamlens.plans import streams
from streamlens.sinks import outputs
from streamlens.streaming import jobs, stores
from streamlens.streaming.carry import read_batches
from streamlens.streaming.carts import abandoned_carts
from streamlens.streaming.traffic import page_traffic, read_page_traffic


def _in_groups(spark, groups, folder, start):
    """Add each group of rows to the source folder and run the stream to the end of it."""
    for k, rows in enumerate(groups):
        rows.coalesce(1).write.parquet(os.path.join(folder, "in", f"group-{k}"))
        stream = spark.readStream.schema(rows.schema).parquet(os.path.join(folder, "in", "*"))
        jobs.run_to_end(start(stream, os.path.join(folder, "checkpoint")))


def test_page_traffic_is_corrected_by_late_batches(spark, odd_dir, tmp_dir):
    messages = tables.click_messages(spark, odd_dir)
    part = F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(3))
    out = os.path.join(tmp_dir, "out")
    # The last group brings messages that had landed before.
    groups = [messages.where(part == k) for k in (2, 0, 1)] + [messages.where(part == 0)]
    _in_groups(spark, groups, tmp_dir, lambda stream, ck: page_traffic(stream, out, ck))
    assert_same(read_page_traffic(spark, out), duck(odd_dir), streams.TOPIC_PAGE_TRAFFIC_SQL)
    assert jobs.read_click_lines(spark, f"{out}/messages", quarantined=True).count() > 0


def test_closed_minutes_do_not_depend_on_batches(spark, odd_dir, tmp_dir):
    clicks = tables.click_events(spark, odd_dir)
    lo, hi = clicks.agg(F.min("seq"), F.max("seq")).first()
    part = F.floor((F.col("seq") - lo) * 5 / (hi - lo + 1))
    out = os.path.join(tmp_dir, "out")
    _in_groups(spark, [clicks.where(part == k) for k in range(5)], tmp_dir,
               lambda stream, ck: jobs.windowed_counts_with_discards(stream, out, ck))
    got = jobs.read_counts_with_discards(spark, out)
    assert_same(got, duck(odd_dir), streams.USER_WINDOW_COUNTS_LATE_SQL)
    assert got.where("discarded > 0").count() > 0


def test_abandoned_carts_do_not_depend_on_batches(spark, tmp_dir):
    rng, at, rows = random.Random(4), 0, []
    for seq in range(1500):
        at += rng.randrange(600_000)
        late = rng.choice([0, 0, 0, rng.randrange(4_000_000)])
        page = rng.choice(["./cart", "./cart?x", "./checkout", "./carts", "./home"])
        rows.append((seq, rng.choice(["hot", "a", "b", "c", None]), page, (at - late) // 1000 * 1000, seq))
    clicks = spark.createDataFrame(rows, tables.CLICK_SCHEMA)
    out = os.path.join(tmp_dir, "out")
    _in_groups(spark, [clicks.where(F.floor(F.col("seq") / 375) == k) for k in range(4)], tmp_dir,
               lambda stream, ck: abandoned_carts(stream, out, ck))
    clicks.coalesce(1).write.parquet(os.path.join(tmp_dir, "table"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW click_events AS SELECT * FROM read_parquet('{tmp_dir}/table/*.parquet')")
    got = read_batches(spark, out)
    assert got.count() > 100
    assert_same(got, con, streams.ABANDONED_CARTS_SQL)


def test_a_stop_between_two_stores_loses_nothing(spark, odd_dir, tmp_dir):
    kept, failed = stores.table_stores(f"{tmp_dir}/stores"), []

    def documents(rows, batch_id):
        if not failed:
            failed.append(batch_id)
            raise RuntimeError("made-up failure of the search store")
        kept.documents(rows, batch_id)

    clicks = tables.stream_table(spark, odd_dir, "click_events", tables.CLICK_SCHEMA)
    broken = stores.ClickStores(kept.latest, documents, kept.cells)
    with pytest.raises(Exception, match="made-up failure"):
        jobs.run_to_end(stores.stream_click_stores(clicks, broken, f"{tmp_dir}/checkpoint"))
    jobs.run_to_end(stores.stream_click_stores(clicks, broken, f"{tmp_dir}/checkpoint"))
    assert_same(stores.read_table_stores(spark, f"{tmp_dir}/stores"), duck(odd_dir), streams.CLICK_STORES_SQL)


def test_stores_are_merged_only_when_several_batches_filled_them(spark, tmp_dir):
    first = [(4, "ann", "/new", 40, 4), (5, None, "/nobody", 50, 5), (6, "cy", None, None, 6), (6, "cy", None, None, 6), (7, "", "", 70, 7)]
    second = [*first[:3], (1, "ann", "/old", 10, 1), (8, "", "/later", 80, 8), (9, "bo", "/only", 40, 9)]
    kept = stores.table_stores(f"{tmp_dir}/stores")
    for k, (rows, exchanges) in enumerate([(first, 1), (second, 3)]):
        spark.createDataFrame(rows, tables.CLICK_SCHEMA).write.parquet(f"{tmp_dir}/in/{k}")
        stream = spark.readStream.schema(tables.CLICK_SCHEMA).parquet(f"{tmp_dir}/in/*")
        jobs.run_to_end(stores.stream_click_stores(stream, kept, f"{tmp_dir}/checkpoint"))
        held = stores.read_table_stores(spark, f"{tmp_dir}/stores")
        # One exchange brings together the documents of clicks that came twice.
        assert held._jdf.queryExecution().executedPlan().toString().count("Exchange ") == exchanges
        con = duckdb.connect()
        con.execute(f"CREATE VIEW click_events AS SELECT DISTINCT * FROM read_parquet('{tmp_dir}/in/*/*.parquet')")
        assert_same(held, con, streams.CLICK_STORES_SQL)


def test_chosen_delay_marks_as_many_clicks_late(spark, odd_dir):
    few = spark.createDataFrame(list(enumerate([1000, 400, 2000, 1990])), "seq long, ts_ms long")
    got = event_time.delays_for_shares(few, [250, 0]).collect()
    assert [tuple(r) for r in got] == [(250, 10, 1, 4), (0, 600, 0, 4)]
    clicks = tables.click_events(spark, odd_dir).select("seq", "ts_ms")
    row = event_time.delays_for_shares(clicks, [10]).first()
    assert event_time.watermark_bounded(clicks, row["delay_ms"]).where("is_late").count() == row["late"] > 0
    assert [tuple(r) for r in event_time.delays_for_shares(few.limit(0), [5]).collect()] == [(5, 0, 0, 0)]


def test_funnel_of_a_hot_user_in_many_chunks(spark):
    rng = random.Random(2)
    pages = ["a", "b", "c"]
    rows = [(k, rng.choice(["hot", "hot", f"u{k % 40}"]), rng.choice([*"abcx", "a?x=1", "/a"]), rng.randrange(3 * 86_400_000) // 1000 * 1000)
            for k in range(3000)]
    want = {}
    for seq, user, url, ts in sorted(rows, key=lambda r: (r[3], r[0])):
        done = want.setdefault((ts // 86_400_000, user), 0)
        want[ts // 86_400_000, user] = done + (done < 3 and url.split("?")[0] == pages[done])
    clicks = spark.createDataFrame([*rows, (9001, None, "a", 5), (9002, "u", None, 5), (9003, "u", "a", None)],
                                   "seq long, user_name string, url string, ts_ms long")
    got = visitors.funnel(clicks, pages, rows_per_chunk=50).collect()
    assert {(r["day"].day - 1, r["step"]): r["users"] for r in got} == {
        (day, k): sum(d == day and done >= k for (d, _), done in want.items()) for day in range(3) for k in (1, 2, 3)}


def test_an_outlier_does_not_crowd_the_other_rows(spark):
    times = spark.range(20_000).select((F.col("id") * 7).alias("t")).unionByName(
        spark.createDataFrame([(10**15,), (-(10**12),), (None,)], "t long"))
    buckets = balance(times, "t", plan_buckets(times, "t", rows_per_bucket=500))
    placed = times.where("t IS NOT NULL").select("t", buckets.of("t").alias("b"))
    sizes = placed.groupBy("b").agg(F.count("t").alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi")).orderBy("b").collect()
    assert max(r["n"] for r in sizes) <= 4 * 500 and 0 <= sizes[0]["b"] and sizes[-1]["b"] < buckets.count
    assert all(a["hi"] < b["lo"] for a, b in zip(sizes, sizes[1:]))


def test_a_look_up_reads_one_folder_of_the_index(spark, odd_dir, tmp_dir):
    places = words.word_places(tables.text_lines(spark, odd_dir))
    path = os.path.join(tmp_dir, "index")
    words.write_word_index(places, path, buckets=8)
    word = places.where("cnt > 1 AND word <> ''").first()["word"]
    found = words.look_up(spark, path, word, buckets=8)
    assert spark_rows(found) == spark_rows(places.where(F.col("word") == word))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word," in plan


def _word_lines(spark):
    rng = random.Random(8)
    rows = [(f"file {k % 40}", k // 40, " ".join(rng.choice(["the", "a", "", f"w{k % 40 // 3}", f"x{rng.randrange(30)}"]) for _ in range(9)) + ".")
            for k in range(400)]
    return rows, spark.createDataFrame(rows, "doc_path string, line_no int, value string")


def test_an_index_of_more_words_is_made_by_more_tasks(spark):
    rows, lines = _word_lines(spark)
    tasks = words.task_count(lines, words_per_task=50)
    assert tasks == 3600 / 50
    want = {}
    for path, line_no, value in rows:
        for word in value.split(" "):
            want.setdefault((word, path), []).append(line_no)
    places = words.word_places(lines, tasks=tasks)
    assert places.rdd.getNumPartitions() == tasks
    assert {(r["word"], r["doc_path"]): (r["cnt"], r["lines"]) for r in places.collect()} == {
        k: (len(v), sorted(set(v))) for k, v in want.items()}


def test_words_are_dealt_once_for_an_index(spark, tmp_dir, monkeypatch):
    rows, _ = _word_lines(spark)
    odd = [*rows, *rows[:50], ("file 1", 90, None), (None, 1, "the the a"), ("file 2", None, "the"), ("file 3", 91, ""), ("file 3", 92, "  ")]
    lines = spark.createDataFrame(odd, "doc_path string, line_no int, value string")
    places = words.word_places(lines, tasks=6, buckets=8)
    plan = places.sortWithinPartitions("bucket", "word", "doc_path")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "rangepartitioning" in plan
    with monkeypatch.context() as patched:
        patched.setattr(type(places), "repartitionByRange", None)
        words.write_word_index(places, tmp_dir + "/index", buckets=8)
    want = words.word_places(lines)
    assert spark_rows(spark.read.parquet(tmp_dir + "/index").drop("bucket")) == spark_rows(want)
    assert spark_rows(words.look_up(spark, tmp_dir + "/index", "the", buckets=8)) == spark_rows(want.where("word = 'the'"))


def test_keywords_of_more_words_are_found_by_more_tasks(spark):
    rows, lines = _word_lines(spark)
    held = {}
    for path, _, value in rows:
        held.setdefault(path, Counter()).update(w for w in value.split(" ") if w)
    files = Counter(w for c in held.values() for w in c)
    want = set()
    for path, c in held.items():
        best = sorted((-round(n * math.log(40 / files[w]), 6), w) for w, n in c.items() if files[w] < 40)[:5]
        want |= {(path, i, w, c[w], -score) for i, (score, w) in enumerate(best, 1)}
    # With 12 words a task, the files of a common word are dealt to several tasks.
    got = words.file_keywords(lines, k=5, words_per_task=12)
    assert got.rdd.getNumPartitions() == 3600 / 12
    assert {tuple(r) for r in got.collect()} == want


def test_part_files_stay_under_their_limit(spark, tmp_dir):
    rng = random.Random(5)
    lines = [(k, rng.choice("ab"), "x" * rng.choice([0, 3, 10, 900])) for k in range(2000)]
    outputs.write_rolling_text(spark.createDataFrame(lines, "seq long, bucket string, line string").repartition(3), tmp_dir + "/out", target_bytes=5000)
    files = [os.path.join(d, f) for d, _, names in os.walk(tmp_dir + "/out") for f in names if f.endswith(".txt")]
    assert max(map(os.path.getsize, files)) <= 5000 and len(files) < 3 * sum(len(t) + 1 for _, _, t in lines) / 5000
    assert spark_rows(outputs.read_rolling_text(spark, tmp_dir + "/out")) == spark_rows(
        spark.createDataFrame([(b, t) for _, b, t in lines], "bucket string, line string"))


@pytest.mark.parametrize("rows_per_range", [1 << 20, 50])
def test_part_files_of_large_small_and_unnamed_buckets(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(outputs, "plan_buckets", functools.partial(plan_buckets, rows_per_bucket=rows_per_range))
    # Every line comes twice, with the same number.
    lines = 2 * [(k, b, "x" * (k % 50)) for k in range(1000) for b in ["large", "small" if k % 100 == 0 else None]]
    frame = spark.createDataFrame(lines, "seq long, bucket string, line string").repartition(3)
    filed, n = outputs.part_files(frame, "line", "bucket", "seq", 3000)
    files = {}
    for row in filed.collect():
        files.setdefault((row["bucket"], row["__file"]), []).append(row)
    assert sorted(k for _, k in files) == list(range(n))
    assert all(sum(len(r["line"]) + 1 for r in rows) <= 3000 for rows in files.values())
    assert Counter(b for b, _ in files)["small"] == 1 and Counter(tuple(r[:3]) for rows in files.values() for r in rows) == Counter(lines)
    # The files of a bucket follow each other in the order of its lines.
    spans = sorted((k, min(r["seq"] for r in rows), max(r["seq"] for r in rows)) for (b, k), rows in files.items() if b == "large")
    assert len(spans) > 1 and all(a[2] <= b[1] for a, b in zip(spans, spans[1:]))
    assert outputs.part_files(frame.limit(0), "line", "bucket", "seq", 3000)[1] == 0


def test_lines_are_read_once_to_size_their_files_and_once_to_write_them(spark, tmp_dir):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = spark.createDataFrame([(k, f"hour {k % 3}", f"line {k}") for k in range(600)], "seq long, bucket string, line string")
    outputs.write_rolling_text(lines.mapInArrow(counted, lines.schema), tmp_dir + "/out")
    assert read.value == 2 * 600
    assert outputs.read_rolling_text(spark, tmp_dir + "/out").count() == 600


def _phrase(url):
    rest = url[len(visitors.SEARCH):]
    if re.search("%(?![0-9A-Fa-f]{2})", rest):
        return rest
    try:
        return urllib.parse.unquote_to_bytes(rest.replace("+", " ")).decode()
    except UnicodeDecodeError:
        return rest


def test_searches_reach_products_like_a_plain_scan(spark, odd_dir):
    odd = [(10**9, "u", "./search?q=%E2%82%AC+a", 1), (10**9 + 1, "u", "./search?q=%E2%82+a", 2), (10**9 + 2, "u", "./search?q=%+5", 3),
           (10**9 + 3, "u", "./search?q=%ef%bf%bd", 3), (10**9 + 4, "u", "./prod?", 3), (10**9 + 5, "u", "./search?q=", 4)]
    clicks = tables.click_events(spark, odd_dir).select("seq", "user_name", "url", "ts_ms")
    clicks = clicks.unionByName(spark.createDataFrame(odd, "seq long, user_name string, url string, ts_ms long"))
    once = {}
    for seq, user, url, ts in clicks.collect():
        if None not in (user, url, ts):
            once[user, url, ts] = min(seq, once.get((user, url, ts), seq))
    want, following = {}, {}
    for user, ts, seq, url in sorted(((u, t, s, url) for (u, url, t), s in once.items()), key=lambda r: r[:3], reverse=True):
        if url.startswith("./prod?"):
            following[user] = ts
        elif url.startswith(visitors.SEARCH):
            row = want.setdefault(_phrase(url), [0, set(), 0])
            row[0] += 1
            row[1].add(user)
            row[2] += user in following and following[user] - ts <= 1_800_000
            following.pop(user, None)
    got = {r["phrase"]: tuple(r)[1:] for r in visitors.search_success(clicks).collect()}
    assert got == {phrase: (n, len(users), ok) for phrase, (n, users, ok) in want.items()}
