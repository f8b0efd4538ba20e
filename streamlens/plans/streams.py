"""Streaming jobs over the tables, each a function of ``(spark, data_dir)``.

Each job reads its table as a file stream, runs the checkpointed streaming query until
the input present is consumed (``availableNow``), and returns what its sink holds.
Jobs whose result depends on the order of rows read the table's files in that order.
Checkpoints and sinks go to fresh folders under the session's checkpoint folder.  A
restart with new input resumes from the same checkpoint; the tests exercise that with
input split over several runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens import session, tables
from streamlens.plans.clicks import FORMAT_CLICK_LINES_SQL, HOT_USER
from streamlens.streaming import jobs, stores
from streamlens.streaming.carry import read_batches
from streamlens.streaming.carts import abandoned_carts
from streamlens.streaming.replay import replay
from streamlens.streaming.traffic import page_traffic, read_page_traffic


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = session.scratch_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def _in_order(spark: SparkSession, data_dir: str, name: str, order: str, job: Callable[[DataFrame, str, str], StreamingQuery],
              batch_bytes: int) -> DataFrame:
    """What ``job`` writes when it is given a table in micro-batches that follow ``order``."""
    out, ck = _dirs(spark, job.__name__.replace("_", "-"))
    replay(tables.read_table(spark, data_dir, name), order, lambda rows: job(rows, out, ck), ck, batch_bytes)
    return read_batches(spark, out)


def _clicks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.stream_table(spark, data_dir, "click_events", tables.CLICK_SCHEMA)


def _lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.stream_table(spark, data_dir, "text_lines", tables.TEXT_LINE_SCHEMA)


def _messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.stream_table(spark, data_dir, "click_messages", tables.MESSAGE_SCHEMA)


def _file_sink(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)


def running_count_stream(spark: SparkSession, data_dir: str, batch_bytes: int = tables.BATCH_BYTES) -> DataFrame:
    """Each user's running click count over a click stream, one row per click."""
    return _in_order(spark, data_dir, "click_events", "seq", jobs.running_count, batch_bytes)


def running_sum_stream(spark: SparkSession, data_dir: str, batch_bytes: int = tables.BATCH_BYTES) -> DataFrame:
    """Running total per shard over an integer stream, one row per number."""
    return _in_order(spark, data_dir, "number_feed", "num_id", jobs.running_sum, batch_bytes)


def running_max_stream(spark: SparkSession, data_dir: str, batch_bytes: int = tables.BATCH_BYTES) -> DataFrame:
    """Per click, the user's largest event time so far on the user's first URL."""
    return _in_order(spark, data_dir, "click_events", "seq", jobs.running_max, batch_bytes)


def running_max_by_stream(spark: SparkSession, data_dir: str, batch_bytes: int = tables.BATCH_BYTES) -> DataFrame:
    """Per click, the user's click with the latest event time so far."""
    return _in_order(spark, data_dir, "click_events", "seq", jobs.running_max_by, batch_bytes)


def running_leader_stream(spark: SparkSession, data_dir: str, batch_bytes: int = tables.BATCH_BYTES) -> DataFrame:
    """Global running top-1 over an integer stream, one row per number."""
    return _in_order(spark, data_dir, "number_feed", "num_id", jobs.running_leader, batch_bytes)


def most_active_user_stream(spark: SparkSession, data_dir: str, batch_bytes: int = tables.BATCH_BYTES) -> DataFrame:
    """The most-active-user report over a click stream, one leader row per click."""
    return _in_order(spark, data_dir, "click_events", "seq", jobs.most_active_user, batch_bytes)


def watermark_bounded_stream(spark: SparkSession, data_dir: str, delay_ms: int = 2000,
                             batch_bytes: int = tables.BATCH_BYTES) -> DataFrame:
    """Bounded-delay lateness audit over a click stream."""
    declared = F.col("ts_ms") - F.lit(int(delay_ms)) - F.lit(1)

    def watermark_bounded(rows: DataFrame, out: str, ck: str) -> StreamingQuery:
        return jobs.watermark_audit(rows, declared, out, ck)

    return _in_order(spark, data_dir, "click_events", "seq", watermark_bounded, batch_bytes)


def watermark_punctuated_stream(spark: SparkSession, data_dir: str, marker: str = HOT_USER,
                                batch_bytes: int = tables.BATCH_BYTES) -> DataFrame:
    """Marker-driven lateness audit over a click stream."""
    declared = F.when(F.col("user_name") == F.lit(marker), F.col("ts_ms") - F.lit(1))

    def watermark_punctuated(rows: DataFrame, out: str, ck: str) -> StreamingQuery:
        return jobs.watermark_audit(rows, declared, out, ck)

    return _in_order(spark, data_dir, "click_events", "seq", watermark_punctuated, batch_bytes)


def watermark_periodic_stream(spark: SparkSession, data_dir: str, delay_ms: int = 5000,
                              period_ms: int = 200, batch_bytes: int = tables.BATCH_BYTES) -> DataFrame:
    """The periodic watermark published at every tick of the ingest clock of a click stream."""

    def watermark_periodic(rows: DataFrame, out: str, ck: str) -> StreamingQuery:
        return jobs.watermark_periodic(rows, out, ck, delay_ms, period_ms)

    return _in_order(spark, data_dir, "click_events", "seq", watermark_periodic, batch_bytes)


def watermark_native_drop(spark: SparkSession, data_dir: str, delay_ms: int = 2000) -> DataFrame:
    """Clicks per event-time minute, with Spark's watermark discarding late clicks."""
    out, ck = _dirs(spark, "watermark-native-drop")
    jobs.run_to_end(jobs.windowed_counts_with_drop(_clicks_stream(spark, data_dir), out, ck, delay_ms))
    return _file_sink(spark, out)


def user_click_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user click totals upserted from a click stream."""
    out, ck = _dirs(spark, "user-click-totals-stream")
    jobs.run_to_end(jobs.key_counts(_clicks_stream(spark, data_dir).select("user_name"), "user_name", out, ck))
    return jobs.read_upserts(spark, out, "user_name")


def latest_url_per_user_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's URL of the last-arrived click, merged from a click stream."""
    out, ck = _dirs(spark, "latest-url-stream")
    clicks = _clicks_stream(spark, data_dir).select("seq", "user_name", "url")
    jobs.run_to_end(jobs.latest_by_order(clicks, "user_name", "url", "seq", out, ck))
    return jobs.read_upserts(spark, out, "user_name", newest_by="seq").select("user_name", "seq", "url")


def wordcount_unbounded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-word counts kept over a line stream; the final table of upserted counts."""
    out, ck = _dirs(spark, "wordcount-unbounded-stream")
    jobs.run_to_end(jobs.word_counts(_lines_stream(spark, data_dir).select("value"), out, ck))
    return jobs.read_upserts(spark, out, "word")


def wordcount_bounded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """A running count per word emitted at every occurrence, over a finite line stream."""
    out, ck = _dirs(spark, "wordcount-bounded-stream")
    jobs.run_to_end(jobs.word_occurrences(_lines_stream(spark, data_dir).select("value"), out, ck))
    return read_batches(spark, out)


def user_window_counts_stream(spark: SparkSession, data_dir: str, delay_ms: int = 2000) -> DataFrame:
    """Clicks per user and event-time minute over a click stream, windows closed by the watermark."""
    out, ck = _dirs(spark, "user-window-counts")
    jobs.run_to_end(jobs.windowed_user_counts(_clicks_stream(spark, data_dir), out, ck, delay_ms))
    return _file_sink(spark, out)


def wordcount_lines_stream(spark: SparkSession, out: str, checkpoint: str, folder: str | None = None,
                           host: str | None = None, port: int | None = None, trigger: dict | None = None):
    """Endless per-word counts from text files in ``folder`` or lines from ``host:port``.

    Returns the running query; :func:`streamlens.streaming.jobs.read_upserts` reads the
    counts table.  A socket source has no replay, so only the folder source survives
    a restart without losing lines.
    """
    from streamlens.sources import text as text_source

    if folder is not None:
        lines = text_source.stream_text(spark, folder)
    elif host is not None and port is not None:
        lines = text_source.socket_lines(spark, host, port)
    else:
        raise ValueError("give a folder, or a host and a port")
    return jobs.word_counts(lines, out, checkpoint, trigger)


def kafka_clicks_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message of the clicks log landed as text in a table."""
    out, ck = _dirs(spark, "clicks-ingest")
    jobs.run_to_end(jobs.ingest_messages(_messages_stream(spark, data_dir), out, ck))
    return jobs.read_batches(spark, out)


def click_line_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed and rendered clicks of the message log; bad messages quarantined."""
    out, ck = _dirs(spark, "click-line-etl")
    jobs.run_to_end(jobs.click_line_etl(_messages_stream(spark, data_dir), out, ck))
    return jobs.read_click_lines(spark, out)


def topic_page_traffic(spark: SparkSession, data_dir: str, batch_bytes: int = tables.BATCH_BYTES) -> DataFrame:
    """Clicks and distinct users per UTC hour and page, kept current from the raw clicks topic."""
    out, ck = _dirs(spark, "topic-page-traffic")
    messages = tables.stream_table(spark, data_dir, "click_messages", tables.MESSAGE_SCHEMA, batch_bytes)
    jobs.run_to_end(page_traffic(messages, out, ck))
    return read_page_traffic(spark, out)


TOPIC_PAGE_TRAFFIC_SQL = r"""
WITH texts AS (
  SELECT DISTINCT kafka_partition, kafka_offset, topic, value FROM click_messages
  WHERE value IS NOT NULL AND regexp_full_match(hex(value), '([0-7][0-9A-F]|(C[2-9A-F]|D.)[89AB].|E.([89AB].){2}|F.([89AB].){3})*')),
fields AS (SELECT string_split(decode(value), ',') AS f FROM texts),
clicks AS (
  SELECT trim(f[1], ' ' || chr(9) || chr(13)) AS user_name, trim(f[2], ' ' || chr(9) || chr(13)) AS url,
         TRY_CAST(regexp_extract(trim(f[3], ' ' || chr(9) || chr(13)), '^[+-]?[0-9]+$') AS BIGINT) AS ts_ms
  FROM fields WHERE len(f) >= 3)
SELECT make_timestamp((ts_ms // 3600000) * 3600000 * 1000) AS hour, string_split(url, '?')[1] AS page,
       count(*) AS clicks, count(DISTINCT user_name) AS users
FROM clicks WHERE ts_ms IS NOT NULL GROUP BY ALL
"""


def user_window_counts_late_stream(spark: SparkSession, data_dir: str, delay_ms: int = 2000,
                                   batch_bytes: int = tables.BATCH_BYTES) -> DataFrame:
    """Clicks per user and event-time minute, and those discarded because their minute had closed before them."""
    out, ck = _dirs(spark, "user-window-counts-late")
    clicks = tables.click_events(spark, data_dir)
    replay(clicks, "seq", lambda rows: jobs.windowed_counts_with_discards(rows, out, ck, delay_ms), ck, batch_bytes)
    return jobs.read_counts_with_discards(spark, out).withColumnRenamed("window_start", "minute")


USER_WINDOW_COUNTS_LATE_SQL = """
WITH c AS (SELECT user_name, ts_ms, (ts_ms // 60000) * 60000 AS start,
                  max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM click_events)
SELECT user_name, make_timestamp(start * 1000) AS minute,
       count(*) FILTER (WHERE before IS NULL OR before < start + 62000) AS cnt,
       count(*) FILTER (WHERE before >= start + 62000) AS discarded
FROM c WHERE ts_ms IS NOT NULL GROUP BY user_name, start
"""


def click_stores_stream(spark: SparkSession, data_dir: str, batch_bytes: int = tables.BATCH_BYTES) -> DataFrame:
    """What a key-value hash, a search index and a wide-column table hold after a click stream was delivered to all three."""
    out, ck = _dirs(spark, "click-stores")
    clicks = tables.stream_table(spark, data_dir, "click_events", tables.CLICK_SCHEMA, batch_bytes)
    jobs.run_to_end(stores.stream_click_stores(clicks, stores.table_stores(out), ck))
    return stores.read_table_stores(spark, out)


CLICK_STORES_SQL = f"""
SELECT 'hash' AS store, 'clicks' AS id, user_name AS name, max(struct_pack(s := seq, u := url)).u AS value
FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL GROUP BY user_name
UNION ALL SELECT 'index', CAST(seq AS VARCHAR), user_name, url FROM click_events WHERE user_name IS NOT NULL
UNION ALL SELECT DISTINCT 'wide', 'rowkey', line, '1' FROM ({FORMAT_CLICK_LINES_SQL}) WHERE line IS NOT NULL
"""


def abandoned_carts_stream(spark: SparkSession, data_dir: str, wait_ms: int = 1_800_000, delay_ms: int = 2000,
                           batch_bytes: int = tables.BATCH_BYTES) -> DataFrame:
    """Cart clicks whose user went neither on to checkout nor back to the cart in time."""
    out, ck = _dirs(spark, "abandoned-carts")
    replay(tables.click_events(spark, data_dir), "seq", lambda rows: abandoned_carts(rows, out, ck, wait_ms, delay_ms), ck, batch_bytes)
    return read_batches(spark, out)


ABANDONED_CARTS_SQL = """
WITH e AS (SELECT seq, user_name, ts_ms, string_split(url, '?')[1] AS page, ts_ms + 1802000 AS closes,
                  max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before, max(ts_ms) OVER () AS last
           FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL),
v AS (SELECT * FROM e WHERE page IN ('./cart', './checkout'))
SELECT seq, user_name, ts_ms FROM v c
WHERE page = './cart' AND (before IS NULL OR before < closes) AND closes <= last AND NOT EXISTS (
  SELECT 1 FROM v f WHERE f.user_name = c.user_name AND (f.ts_ms > c.ts_ms OR f.ts_ms = c.ts_ms AND f.seq > c.seq)
    AND f.ts_ms <= c.ts_ms + 1800000 AND (f.before IS NULL OR f.before < c.closes))
"""
