"""Small hand-made inputs with expected outputs worked out by hand.

All names, URLs and times here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from streamlens.functions.text import event_line, event_time_text, parse_click_text, split_words, utf16_length
from streamlens.operators import event_time, partitioning, running, transforms
from streamlens.plans.clicks import most_active
from streamlens.sinks import stores
from streamlens.sources import generators
from streamlens.sources.text import from_collection

CLICKS = "user_name string, url string, ts_ms long"

# A late click, one much later still, a tie for the largest time and a missing URL.
MIXED = [
    ("zoe", "/maps", 700),
    ("zoe", "/rates", 650),
    ("kim", None, 90),
    ("zoe", "/maps?z=3", 700),
    ("kim", "/faq", 4100),
    ("zoe", "/exit", 7200),
]


def by_seq(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


def test_running_max_keeps_first_record(spark):
    out = running.running_max(from_collection(spark, MIXED, CLICKS), "user_name", "ts_ms", "seq", ["url"])
    assert by_seq(out, "url", "ts_ms") == [
        ("/maps", 700), ("/maps", 700), (None, 90), ("/maps", 700), (None, 4100), ("/maps", 7200)]


def test_watermarks_of_mixed_clicks(spark):
    df = from_collection(spark, MIXED, CLICKS)
    monotonic = by_seq(event_time.watermark_monotonic(df), "wm_ms", "is_late")
    assert monotonic == [(699, False), (699, True), (699, True), (699, False), (4099, False), (7199, False)]
    assert by_seq(event_time.watermark_from_source(df), "wm_ms", "is_late") == monotonic
    assert by_seq(event_time.watermark_bounded(df, 500), "wm_ms", "is_late") == [
        (199, False), (199, False), (199, True), (199, False), (3599, False), (6699, False)]
    periodic = by_seq(event_time.watermark_periodic(df, F.floor(F.col("seq") / 2), 100), "wm_ms", "is_late")
    assert periodic == [(None, False), (None, False), (599, True), (599, False), (599, False), (599, False)]
    punctuated = by_seq(event_time.watermark_punctuated(df, F.col("user_name") == "kim"), "wm_ms", "is_late")
    assert punctuated == [(None, False), (None, False), (89, False), (89, False), (4099, False), (4099, False)]


def test_render_and_latest_url(spark):
    df = from_collection(spark, MIXED, CLICKS)
    line = df.where("seq = 3").select(event_line("user_name", "url", "ts_ms")).first()[0]
    assert line == "Event{user='zoe', url='/maps?z=3', timestamp=1970-01-01 00:00:00.7}"
    hashed = {r["user_name"]: r["url"] for r in stores.latest_url_hash(df).collect()}
    assert hashed == {"zoe": "/exit", "kim": "/faq"}
    assert [r["body"] for r in stores.search_documents(df).orderBy("doc_id").collect()][1:3] == ['{"zoe":"/rates"}', '{"kim":null}']


def test_most_active_user_ties_go_to_newer_pair(spark):
    df = from_collection(spark, list("kmkmmtttt"), "user_name string")
    out = most_active(df, "user_name", ["seq"], ["seq"])
    assert by_seq(out, "user_name", "cnt") == [
        ("k", 1), ("m", 1), ("k", 2), ("m", 2), ("m", 3), ("m", 3), ("m", 3), ("t", 3), ("t", 4)]
    small = from_collection(spark, ["a", "a", "b", "b", "c"], "user_name string")
    assert by_seq(most_active(small, "user_name", ["seq"], ["seq"]), "user_name", "cnt") == [
        ("a", 1), ("a", 2), ("a", 2), ("b", 2), ("b", 2)]


def test_most_active_user_counts_equal_rows_one_by_one(spark):
    same = spark.range(8000).select(F.lit("u").alias("user_name"), F.lit(5).cast("long").alias("seq"))
    counts = [r["cnt"] for r in most_active(same, "user_name", ["seq"], ["seq"]).collect()]
    assert sorted(counts) == list(range(1, 8001))


def test_running_max_and_max_by_on_ties(spark):
    df = from_collection(spark, [("u", "/a", 100), ("u", "/b", 300), ("u", "/c", 300), ("u", "/d", 200)], CLICKS)
    mx = running.running_max(df, "user_name", "ts_ms", "seq", ["url"])
    assert by_seq(mx, "url", "ts_ms") == [("/a", 100), ("/a", 300), ("/a", 300), ("/a", 300)]
    mb = running.running_max_by(df, "user_name", "ts_ms", "seq", ["url"])
    assert by_seq(mb, "url", "ts_ms") == [("/a", 100), ("/b", 300), ("/b", 300), ("/b", 300)]
    assert [r["url"] for r in stores.latest_url_hash(df).collect()] == ["/d"]


def test_bounded_watermark_edge(spark):
    df = from_collection(spark, [10000, 7999, 8000, 8001], "ts_ms long")
    out = by_seq(event_time.watermark_bounded(df, 2000), "ts_ms", "is_late")
    assert [r[0] for r in out if r[1]] == [7999]
    none = from_collection(spark, [("x", 5), ("y", 6)], "user_name string, ts_ms long")
    punct = by_seq(event_time.watermark_punctuated(none, F.col("user_name") == "Nina"), "wm_ms", "is_late")
    assert punct == [(None, False), (None, False)]


def test_split_words_like_java(spark):
    cases = {"a  b": ["a", "", "b"], " a": ["", "a"], "a b  ": ["a", "b"], "": [""], "  ": [], "a\tb": ["a\tb"]}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["w"] for r in df.select("v", split_words("v").alias("w")).collect()}
    assert got == cases


def test_parse_click_text_rules(spark):
    cases = [" a , /x , +7 ", "a,/x,7,extra", "a,/x", "a,/x,", "a,/x,1.5", "a,,7", "a,/x, ", "a,/x,,7",
             "a,/x,99999999999999999999"]
    df = spark.createDataFrame([(bytearray(c.encode()),) for c in cases] + [(None,), (bytearray(b"a,\xff,1"),)],
                               "v binary")
    got = [tuple(r["p"]) for r in df.select(parse_click_text("v").alias("p")).collect()]
    assert got == [
        ("a", "/x", 7, None), ("a", "/x", 7, None),
        (None, None, None, "too_few_fields"), (None, None, None, "too_few_fields"),
        (None, None, None, "bad_millis"), ("a", "", 7, None), (None, None, None, "bad_millis"),
        (None, None, None, "bad_millis"), (None, None, None, "bad_millis"),
        (None, None, None, "null_value"), (None, None, None, "not_utf8"),
    ]


def test_time_text_and_utf16_length(spark):
    df = spark.createDataFrame([(10,), (1000,), (3300,), (3210,), (1234,), (-1,)], "t long")
    got = [r[0] for r in df.select(event_time_text("t")).collect()]
    assert [g.split(":")[-1] for g in got[:5]] == ["00.01", "01.0", "03.3", "03.21", "01.234"]
    assert got[2] == "1970-01-01 00:00:03.3"
    assert got[5] == "1969-12-31 23:59:59.999"
    s = spark.createDataFrame([("a\U0001F600",), ("",), (None,), ("é",)], "u string")
    assert [r[0] for r in s.select(utf16_length("u")).collect()] == [3, 0, None, 2]


def test_small_transforms(spark):
    rows = from_collection(spark, [("ulla", "/a b", 5), ("bo", None, 60), ("ulla", "", 7_000_000)], CLICKS)
    assert [r[0] for r in transforms.map_project(rows).collect()] == ["ulla", "bo", "ulla"]
    assert transforms.filter_equals(rows, "user_name", "bo").count() == 1
    assert transforms.flatmap_fields(rows).count() == 9
    some = transforms.flatmap_conditional(rows, "bo", "ulla").orderBy("seq", "pos").collect()
    assert [r["value"] for r in some] == ["ulla", "/a b", "5", None, "ulla", "", "7000000"]
    assert by_seq(transforms.url_length(rows), "url_len") == [(4,), (None,), (0,)]


def test_collection_keeps_order_and_duplicates(spark):
    ints = from_collection(spark, [8, -1, None, 8], "value int")
    assert [tuple(r) for r in ints.orderBy("seq").collect()] == [(0, 8), (1, -1), (2, None), (3, 8)]


def test_partition_placement(spark):
    ints = spark.range(1, 9).select(F.col("id").alias("v"))
    placed = partitioning.custom(ints, 4, F.col("v") % 2).collect()
    assert {r["v"]: r["part"] for r in placed} == {v: v % 2 for v in range(1, 9)}
    shards = generators.sharded_range(spark, 1, 8, 2)
    assert sorted(r["value"] for r in shards.where("shard = 0").collect()) == [2, 4, 6, 8]
    feed = shards.select(F.col("value").alias("num_id"), F.col("shard").alias("src_shard"))
    parts = partitioning.rescale(feed, "src_shard", "num_id", 2, 2).collect()
    groups = {}
    for r in parts:
        groups.setdefault(r["part"], []).append(r["num_id"])
    assert {k: sorted(v) for k, v in groups.items()} == {0: [2, 6], 1: [4, 8], 2: [1, 5], 3: [3, 7]}
    assert sorted(r["value"] for r in generators.sharded_range(spark, -3, -1, 2).where("shard = 1").collect()) == [-3, -1]


def test_wide_column_cells_collapse(spark):
    recs = spark.createDataFrame([("hello",), ("world",), ("hello",), ("",)], "value string")
    cells = sorted(tuple(r) for r in stores.wide_column_cells(recs).collect())
    assert cells == [("rowkey", "info", "", "1"), ("rowkey", "info", "hello", "1"), ("rowkey", "info", "world", "1")]


def test_empty_and_all_null_inputs(spark):
    empty = spark.createDataFrame([], "seq long, user_name string, url string, ts_ms long")
    assert running.running_count(empty, "user_name", "seq").count() == 0
    assert event_time.watermark_bounded(empty, 2000).count() == 0
    assert most_active(empty, "user_name", ["seq"], ["seq"]).count() == 0
    nulls = from_collection(spark, [("a", None, None), (None, None, None), ("a", "/x", None)], CLICKS)
    audited = by_seq(event_time.watermark_bounded(nulls, 2000), "wm_ms", "is_late")
    assert audited == [(None, None)] * 3
    best = by_seq(running.running_max_by(nulls, "user_name", "ts_ms", "seq", ["url"]), "max_seq", "url", "ts_ms")
    assert best == [(0, None, None), (1, None, None), (0, None, None)]
