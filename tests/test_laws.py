"""Jobs without a SQL statement: checked against brute-force Python versions and laws."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from streamlens.plans import clicks, messages, streams, udfs
from streamlens.sources import generators, python_source, text as text_source


def _table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


# ---------------------------------------------------------------- brute-force parsing

def _java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def parse_by_hand(value):
    """The parse rules applied one message at a time."""
    if value is None:
        return None, None, None, "null_value"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None, None, None, "not_utf8"
    fields = text.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 3:
        return None, None, None, "too_few_fields"
    m = _java_trim(fields[2])
    body = m[1:] if m[:1] in "+-" and m else m
    if not body or not all("0" <= ch <= "9" for ch in body) or not (-(2 ** 63) <= int(m) < 2 ** 63):
        return None, None, None, "bad_millis"
    return _java_trim(fields[0]), _java_trim(fields[1]), int(m), None


def test_parse_click_lines_equals_brute_force(spark, odd_dir):
    want = Counter(
        (m["kafka_partition"], m["kafka_offset"], *parse_by_hand(m["value"])) for m in _table(odd_dir, "click_messages")
    )
    got = Counter(tuple(r) for r in messages.parse_click_lines(spark, odd_dir).collect())
    assert got == want


def _render(user, url, ts):
    import datetime as dt

    t = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)
    frac = f"{t.microsecond // 1000:03d}".rstrip("0") or "0"
    return f"Event{{user='{user}', url='{url}', timestamp={t:%Y-%m-%d %H:%M:%S}.{frac}}}"


def test_click_line_etl_equals_brute_force(spark, odd_dir):
    seen, want = set(), Counter()
    for m in _table(odd_dir, "click_messages"):
        ident = (m["kafka_partition"], m["kafka_offset"])
        if ident in seen:
            continue
        seen.add(ident)
        user, url, ts, err = parse_by_hand(m["value"])
        if err is None and -62135596800000 <= ts <= 253402300799999:
            want[(*ident, user, url, ts, _render(user, url, ts))] += 1
    got = Counter(tuple(r) for r in streams.click_line_etl(spark, odd_dir).select(
        "kafka_partition", "kafka_offset", "user_name", "url", "ts_ms", "line").collect())
    assert got == want


def test_ingest_lands_each_message_once(spark, odd_dir):
    want = {}
    for m in _table(odd_dir, "click_messages"):
        v = m["value"]
        want[(m["kafka_partition"], m["kafka_offset"])] = None if v is None else bytes(v).decode("utf-8", "replace")
    got = {(r["kafka_partition"], r["kafka_offset"]): r["line"]
           for r in streams.kafka_clicks_ingest(spark, odd_dir).collect()}
    rows = streams.kafka_clicks_ingest(spark, odd_dir).count()
    assert rows == len(want) and got == want


# ---------------------------------------------------------------- placement laws


def test_generators_are_reproducible(spark):
    c1 = generators.generate_clicks(spark, 20000, seed=5, start_ms=1000, num_partitions=3)
    c2 = generators.generate_clicks(spark, 20000, seed=5, start_ms=1000, num_partitions=7)
    assert sorted(map(tuple, c1.collect())) == sorted(map(tuple, c2.collect()))
    users = Counter(r["user_name"] for r in c1.collect())
    assert set(users) == set(generators.DEFAULT_USERS)
    urls = Counter(r["url"] for r in c1.collect())
    assert set(urls) == set(generators.DEFAULT_URLS)
    assert all(abs(v / 20000 - 1 / 5) < 0.1 / 5 for v in urls.values())
    assert all(abs(v / 20000 - 1 / 3) < 0.1 / 3 for v in users.values())
    assert c1.agg(F.min("ts_ms"), F.max("ts_ms")).first() == (1000, 1000 + 19999 * 1000)
    ints = generators.generate_ints(spark, 4000, seed=1, shards=2).collect()
    assert {r["shard"] for r in ints} == {0, 1} and sorted(r["id"] for r in ints) == list(range(4000))
    assert any(r["value"] < 0 for r in ints) and any(r["value"] > 0 for r in ints)


def test_python_source_reads_contiguous_parts(spark):
    rows = python_source.read_ranges(spark, 1000, 4).collect()
    assert sorted(r["id"] for r in rows) == list(range(1000))
    by_part = {}
    for r in rows:
        by_part.setdefault(r["part"], []).append(r["id"])
    assert set(by_part) == {0, 1, 2, 3}
    for ids in by_part.values():
        assert max(ids) - min(ids) + 1 == len(ids)


def test_rich_map_runs_per_task(spark, odd_dir):
    out = udfs.udf_rich_map(spark, odd_dir)
    want = {r["seq"]: udfs.utf16_units(r["url"]) for r in clicks.url_length(spark, odd_dir).select(
        "seq", F.col("seq").alias("s")).join(spark.read.parquet(os.path.join(odd_dir, "click_events.parquet")),
                                               "seq").collect()}
    got = out.collect()
    assert {r["seq"]: r["url_len"] for r in got} == want
    n = spark.read.parquet(os.path.join(odd_dir, "click_events.parquet")).rdd.getNumPartitions()
    assert {r["task"] for r in got} <= set(range(n))


def test_native_watermark_drops_only_late_rows(spark, odd_dir, tmp_dir):
    from streamlens import tables
    from streamlens.streaming import jobs

    windows = streams.watermark_native_drop(spark, odd_dir)
    total = windows.agg(F.sum("clicks")).first()[0]
    timed = spark.read.parquet(os.path.join(odd_dir, "click_events.parquet")).where("ts_ms IS NOT NULL").count()
    assert 0 < total <= timed
    # Made-up clicks in four batches: the watermark set by the first batches discards
    # the click at 1 s in the third batch, while clicks within the delay are kept.
    src, out, ck = (os.path.join(tmp_dir, p) for p in ("in", "out", "ck"))
    batches = [[(1, "u", "/a", 600_000, 1)], [(2, "u", "/a", 1_200_000, 2)],
               [(3, "u", "/a", 1_000, 3), (4, "u", "/a", 1_199_000, 4)], [(5, "u", "/a", 9_000_000, 5)]]
    for b, rows in enumerate(batches):
        spark.createDataFrame(rows, tables.CLICK_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"b{b}"))
    stream = spark.readStream.schema(tables.CLICK_SCHEMA).option("maxFilesPerTrigger", "1").parquet(
        os.path.join(src, "*"))
    jobs.run_to_end(jobs.windowed_counts_with_drop(stream, out, ck, delay_ms=2000, window="1 minute"))
    got = {r["window_start"].timestamp() * 1000: r["clicks"] for r in spark.read.parquet(out).collect()}
    assert got.get(0.0) is None  # the late click at 1 s was discarded
    assert got[600_000.0] == 1 and got[1_140_000.0] == 1 and got[1_200_000.0] == 1


def test_text_reader_keeps_inner_carriage_returns(spark, tmp_dir):
    path = os.path.join(tmp_dir, "f.txt")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("a\rb\r\n\n  x \r\r\nlast")
    got = [r[0] for r in text_source.read_text(spark, path).collect()]
    assert got == ["a\rb", "", "  x \r", "last"]


def test_socket_source_is_a_stream(spark):
    df = text_source.socket_lines(spark, "localhost", 9)
    assert df.isStreaming and df.columns == ["value"]


def test_package_is_shipped_to_workers(spark):
    import zipfile

    from streamlens import session

    session.ship_package(spark)
    archive = spark.sparkContext.environment["PYTHONPATH"].split(os.pathsep)[0]
    names = zipfile.ZipFile(archive).namelist()
    assert "streamlens/__init__.py" in names and "streamlens/streaming/jobs.py" in names
    assert not any("__pycache__" in n for n in names)


def test_wordcount_files_reads_folders_and_writes_a_table(spark, tmp_dir):
    from streamlens.plans import text

    src = os.path.join(tmp_dir, "in")
    os.makedirs(src)
    # Made-up lines for the test.
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("to be  or\r\nnot to be\n\n")
    out = os.path.join(tmp_dir, "counts")
    got = {r["word"]: r["cnt"] for r in text.wordcount_files(spark, src, out).collect()}
    assert got == {"to": 2, "be": 2, "": 2, "or": 1, "not": 1}
    assert os.path.isdir(out)


def test_wordcount_stream_from_a_folder(spark, tmp_dir):
    from streamlens.plans import streams
    from streamlens.streaming import jobs

    src = os.path.join(tmp_dir, "lines")
    os.makedirs(src)
    with open(os.path.join(src, "1.txt"), "w", encoding="utf-8") as fh:
        fh.write("a b a\n")
    out, ck = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ck")
    jobs.run_to_end(streams.wordcount_lines_stream(spark, out, ck, folder=src, trigger={"availableNow": True}))
    with open(os.path.join(src, "2.txt"), "w", encoding="utf-8") as fh:
        fh.write("b c\n")
    jobs.run_to_end(streams.wordcount_lines_stream(spark, out, ck, folder=src, trigger={"availableNow": True}))
    got = {r["word"]: r["cnt"] for r in jobs.read_upserts(spark, out, "word").collect()}
    assert got == {"a": 2, "b": 2, "c": 1}


def test_click_line_etl_quarantines_with_reasons(spark, odd_dir, tmp_dir):
    from streamlens import tables
    from streamlens.streaming import jobs

    out, ck = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ck")
    published = os.path.join(tmp_dir, "published")
    stream = tables.stream_table(spark, odd_dir, "click_messages", tables.MESSAGE_SCHEMA)
    jobs.run_to_end(jobs.click_line_etl(stream, out, ck, publish=lambda df, b: df.write.parquet(
        os.path.join(published, str(b)))))
    bad = jobs.read_click_lines(spark, out, quarantined=True)
    good = jobs.read_click_lines(spark, out)
    distinct = {(m["kafka_partition"], m["kafka_offset"]) for m in _table(odd_dir, "click_messages")}
    assert good.count() + bad.count() == len(distinct)
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"not_utf8", "null_value", "too_few_fields", "bad_millis", "bad_time"} and reasons
    assert spark.read.parquet(os.path.join(published, "*")).count() == good.count()
