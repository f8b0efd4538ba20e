"""Batch jobs over the ``click_events`` table, each a function of ``(spark, data_dir)``.

Every job reads the whole table; Catalyst prunes the columns each one needs from
the Parquet scan.  Where plain SQL can state a job's result, a constant named
``*_SQL`` beside it gives that result over views named like the tables; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens import tables
from streamlens.operators import event_time, running, transforms, visitors
from streamlens.operators.scan import RunningAgg, plan_buckets, running_aggregate

HOT_USER = "mika_r7"
HOT_USER_OTHER_CASE = "Mika_R7"


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.click_events(spark, data_dir)


# ---------------------------------------------------------------- projections

def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's event time as a timestamp from its epoch milliseconds."""
    return event_time.assign_event_time(_clicks(spark, data_dir).select("seq", "ts_ms"))


ASSIGN_EVENT_TIME_SQL = "SELECT seq, ts_ms, make_timestamp(ts_ms * 1000) AS event_time FROM click_events"


def map_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click to its user name, unchanged."""
    return transforms.map_project(_clicks(spark, data_dir), "user_name")


MAP_PROJECT_SQL = "SELECT user_name FROM click_events"


def map_to_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click to ``(user_name, 1)``."""
    return transforms.map_to_pair(_clicks(spark, data_dir), "user_name")


MAP_TO_PAIR_SQL = "SELECT user_name, CAST(1 AS BIGINT) AS one FROM click_events"


def filter_equals(spark: SparkSession, data_dir: str, user: str = HOT_USER) -> DataFrame:
    """The clicks of one user, compared exactly; the predicate reaches the scan."""
    return transforms.filter_equals(_clicks(spark, data_dir), "user_name", user)


FILTER_EQUALS_SQL = f"SELECT * FROM click_events WHERE user_name = '{HOT_USER}'"


def flatmap_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three text rows per click: user, URL and event-time digits."""
    return transforms.flatmap_fields(_clicks(spark, data_dir))


FLATMAP_FIELDS_SQL = """
SELECT seq, 0 AS pos, user_name AS value FROM click_events
UNION ALL SELECT seq, 1, url FROM click_events
UNION ALL SELECT seq, 2, CAST(ts_ms AS VARCHAR) FROM click_events
"""


def flatmap_conditional(spark: SparkSession, data_dir: str, url_user: str = HOT_USER,
                        all_user: str = HOT_USER_OTHER_CASE) -> DataFrame:
    """The URL for one user's clicks, all three fields for another's, nothing for the rest."""
    return transforms.flatmap_conditional(_clicks(spark, data_dir), url_user, all_user)


FLATMAP_CONDITIONAL_SQL = f"""
SELECT seq, 0 AS pos, url AS value FROM click_events WHERE user_name = '{HOT_USER}'
UNION ALL SELECT seq, 0, user_name FROM click_events WHERE user_name = '{HOT_USER_OTHER_CASE}'
UNION ALL SELECT seq, 1, url FROM click_events WHERE user_name = '{HOT_USER_OTHER_CASE}'
UNION ALL SELECT seq, 2, CAST(ts_ms AS VARCHAR) FROM click_events WHERE user_name = '{HOT_USER_OTHER_CASE}'
"""


def format_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click rendered as ``Event{user='U', url='P', timestamp=T}``."""
    return transforms.format_click_lines(_clicks(spark, data_dir))


EVENT_LINE_SQL = (
    "'Event{user=''' || coalesce(user_name, 'null') || ''', url=''' || coalesce(url, 'null')"
    " || ''', timestamp=' || regexp_replace(strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S.%g'),"
    " '0{1,2}$', '') || '}'"
)
FORMAT_CLICK_LINES_SQL = f"SELECT seq, {EVENT_LINE_SQL} AS line FROM click_events"


def url_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL length in UTF-16 code units."""
    return transforms.url_length(_clicks(spark, data_dir))


URL_LENGTH_SQL = (
    "SELECT seq, CAST(length(url) + length(regexp_replace(url, '[\\x{0}-\\x{FFFF}]', '', 'g')) AS INTEGER)"
    " AS url_len FROM click_events"
)


# ---------------------------------------------------------------- keyed aggregates

def user_click_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per exact user name, null users counted together."""
    return running.key_totals(_clicks(spark, data_dir), "user_name")


USER_CLICK_TOTALS_SQL = "SELECT user_name, count(*) AS cnt FROM click_events GROUP BY user_name"


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each click, the user's clicks so far including this one."""
    clicks = _clicks(spark, data_dir).select("seq", "user_name")
    return running.running_count(clicks, "user_name", "seq")


RUNNING_COUNT_SQL = """
SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS cnt FROM click_events
"""


def running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and click, the largest event time so far on the user's first URL."""
    clicks = _clicks(spark, data_dir).select("seq", "user_name", "url", "ts_ms")
    return running.running_max(clicks, "user_name", "ts_ms", "seq", ["url"]).select(
        "seq", "user_name", "url", "ts_ms"
    )


RUNNING_MAX_SQL = """
SELECT seq, user_name,
       first_value(url) OVER (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS url,
       max(ts_ms) OVER (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts_ms
FROM click_events
"""


def final_max_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the largest event time on the first click's URL."""
    clicks = _clicks(spark, data_dir).select("seq", "user_name", "url", "ts_ms")
    return running.final_max(clicks, "user_name", "ts_ms", "seq", ["url"])


FINAL_MAX_PER_USER_SQL = """
SELECT user_name, min({'s': seq, 'u': url}).u AS url, max(ts_ms) AS ts_ms FROM click_events GROUP BY user_name
"""


def running_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and click, the whole click with the latest event time so far."""
    clicks = _clicks(spark, data_dir).select("seq", "user_name", "url", "ts_ms")
    return running.running_max_by(clicks, "user_name", "ts_ms", "seq", ["url"]).select(
        "seq", "user_name", "max_seq", "url", "ts_ms"
    )


_BEST_CLICK = "struct_pack(nn := ts_ms IS NOT NULL, v := coalesce(ts_ms, 0), n := -seq, s := seq, u := url, t := ts_ms)"
RUNNING_MAX_BY_SQL = f"""
WITH r AS (
  SELECT seq, user_name,
         max({_BEST_CLICK}) OVER (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM click_events)
SELECT seq, user_name, b.s AS max_seq, b.u AS url, b.t AS ts_ms FROM r
"""


def final_max_by_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the click with the latest event time, earlier arrival winning ties."""
    clicks = _clicks(spark, data_dir).select("seq", "user_name", "url", "ts_ms")
    return running.final_max_by(clicks, "user_name", "ts_ms", "seq", ["url"]).select(
        "user_name", "seq", "url", "ts_ms"
    )


FINAL_MAX_BY_PER_USER_SQL = f"""
WITH r AS (SELECT user_name, max({_BEST_CLICK}) AS b FROM click_events GROUP BY user_name)
SELECT user_name, b.s AS seq, b.u AS url, b.t AS ts_ms FROM r
"""


# ---------------------------------------------------------------- most active user

def most_active(pairs_src: DataFrame, key: str, order_by: list[str], keep: list[str],
                buckets=None) -> DataFrame:
    """Leader after every row: the ``(key, cnt)`` pair with the largest running count.

    Step one numbers each key's rows (keyed prefix scan); step two takes the global
    running maximum of ``(cnt, order...)`` (key-less prefix scan), so on equal counts
    the newer pair wins.  ``keep`` columns of the row are returned with the leader's
    ``user_name`` and ``cnt``.
    """
    counted = running_aggregate(pairs_src, {"cnt": RunningAgg("count", F.lit(1))}, order_by, [key], buckets)
    pair = F.struct(F.col("cnt").alias("c"), *[F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)],
                    F.col(key).alias("k"))
    # The count orders rows that are equal otherwise as the first step numbered them.
    led = running_aggregate(counted, {"__lead": RunningAgg("max", pair)}, [*order_by, "cnt"], None, buckets)
    return led.select(*keep, F.col("__lead.k").alias("user_name"), F.col("__lead.c").alias("cnt"))


def most_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every click, the user with the most clicks so far and that count."""
    clicks = _clicks(spark, data_dir).select("seq", "user_name")
    buckets = plan_buckets(clicks, "seq")
    return most_active(clicks, "user_name", ["seq"], ["seq"], buckets)


MOST_ACTIVE_USER_SQL = """
WITH c AS (SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS cnt FROM click_events),
l AS (SELECT seq, max({'c': cnt, 's': seq, 'u': user_name}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m FROM c)
SELECT seq, m.u AS user_name, m.c AS cnt FROM l
"""


def most_active_user_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leader after the last click: largest total, the latest last click winning ties.

    A grouped aggregate and a global ``max`` of ``(total, last seq)``, both partially
    aggregated, instead of the per-click report.
    """
    clicks = _clicks(spark, data_dir).select("seq", "user_name")
    per_user = clicks.groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"), F.max("seq").alias("last"))
    best = per_user.agg(F.max(F.struct("cnt", "last", "user_name")).alias("b"))
    return best.where(F.col("b").isNotNull()).select(F.col("b.user_name").alias("user_name"), F.col("b.cnt").alias("cnt"))


MOST_ACTIVE_USER_FINAL_SQL = """
WITH u AS (SELECT user_name, count(*) AS cnt, max(seq) AS last FROM click_events GROUP BY user_name)
SELECT user_name, cnt FROM u ORDER BY cnt DESC, last DESC LIMIT 1
"""


def most_active_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-active-user report over the shared event log; users are 'u' + user id.

    Rows are ordered by event_id, then ts, then user_id (nulls first); rows equal in
    all three are interchangeable and give the same multiset of leader rows.
    """
    ev = tables.events_as_clicks(tables.events(spark, data_dir))
    order = ["event_id", "ts", "user_id"]
    buckets = plan_buckets(ev, "event_id")
    return most_active(ev, "user_name", order, ["event_id"], buckets)


MOST_ACTIVE_USER_EVENTS_SQL = """
WITH e AS (SELECT event_id, ts, user_id, 'u' || CAST(user_id AS VARCHAR) AS user_name FROM events),
c AS (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY event_id, ts NULLS FIRST, user_id NULLS FIRST) AS cnt FROM e),
l AS (SELECT event_id, max({'c': cnt, 'e': event_id, 'tn': ts IS NOT NULL, 't': coalesce(ts, TIMESTAMP '1970-01-01'),
                            'un': user_id IS NOT NULL, 'ui': coalesce(user_id, 0), 'u': user_name})
             OVER (ORDER BY event_id, ts NULLS FIRST, user_id NULLS FIRST, cnt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
      FROM c)
SELECT event_id, m.u AS user_name, m.c AS cnt FROM l
"""


# ---------------------------------------------------------------- watermarks

def _audit_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clicks(spark, data_dir).select("seq", "ts_ms")


def watermark_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness audit against the largest event time so far minus 1 ms."""
    return event_time.watermark_monotonic(_audit_input(spark, data_dir))


def watermark_bounded(spark: SparkSession, data_dir: str, delay_ms: int = 2000) -> DataFrame:
    """Lateness audit tolerating ``delay_ms`` of out-of-order event time."""
    return event_time.watermark_bounded(_audit_input(spark, data_dir), delay_ms)


def watermark_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness audit where the source declares ``ts - 1`` after every click."""
    return event_time.watermark_from_source(_audit_input(spark, data_dir))


def watermark_punctuated(spark: SparkSession, data_dir: str, marker: str = HOT_USER) -> DataFrame:
    """Lateness audit where only clicks of the marker user advance the watermark."""
    clicks = _clicks(spark, data_dir).select("seq", "user_name", "ts_ms")
    audited = event_time.watermark_punctuated(clicks, F.col("user_name") == F.lit(marker))
    return audited.select("seq", "ts_ms", "wm_ms", "is_late")


def watermark_periodic(spark: SparkSession, data_dir: str, delay_ms: int = 5000, period_ms: int = 200) -> DataFrame:
    """Lateness audit against a watermark published at the end of each arrival tick."""
    clicks = _clicks(spark, data_dir).select("seq", "ts_ms", "arrival_ms")
    tick = F.floor(F.col("arrival_ms") / F.lit(int(period_ms)))
    audited = event_time.watermark_periodic(clicks, tick, delay_ms)
    return audited.select("seq", "ts_ms", "wm_ms", "is_late")


def late_clicks_by_hour(spark: SparkSession, data_dir: str, delay_ms: int = 2000) -> DataFrame:
    """Clicks and late clicks per event-time hour under the bounded watermark."""
    return event_time.late_by_hour(event_time.watermark_bounded(_audit_input(spark, data_dir), delay_ms))


def _wm_sql(declared: str, cols: str = "seq, ts_ms") -> str:
    return f"""
WITH d AS (SELECT {cols}, {declared} AS decl FROM click_events),
w AS (SELECT seq, ts_ms,
             max(decl) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wm_ms,
             max(decl) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM d)
SELECT seq, ts_ms, wm_ms, CASE WHEN ts_ms IS NULL THEN NULL ELSE coalesce(ts_ms <= before, false) END AS is_late FROM w
"""


WATERMARK_MONOTONIC_SQL = _wm_sql("ts_ms - 1")
WATERMARK_BOUNDED_SQL = _wm_sql("ts_ms - 2000 - 1")
WATERMARK_FROM_SOURCE_SQL = _wm_sql("ts_ms - 1")
WATERMARK_PUNCTUATED_SQL = _wm_sql(f"CASE WHEN user_name = '{HOT_USER}' THEN ts_ms - 1 END", "seq, ts_ms, user_name")
WATERMARK_PERIODIC_SQL = """
WITH t AS (SELECT seq, ts_ms, floor(arrival_ms / 200) AS tick FROM click_events),
m AS (SELECT tick, max(ts_ms) AS mx FROM t GROUP BY tick),
p AS (SELECT tick, max(mx) OVER (ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 - 1 AS wm_ms FROM m)
SELECT seq, ts_ms, wm_ms, CASE WHEN ts_ms IS NULL THEN NULL ELSE coalesce(ts_ms <= wm_ms, false) END AS is_late
FROM t JOIN p USING (tick)
"""
LATE_CLICKS_BY_HOUR_SQL = f"""
WITH a AS ({WATERMARK_BOUNDED_SQL})
SELECT make_timestamp((ts_ms // 3600000) * 3600000 * 1000) AS hour, count(*) AS clicks,
       count(*) FILTER (WHERE is_late) AS late
FROM a WHERE ts_ms IS NOT NULL GROUP BY 1
"""


# ---------------------------------------------------------------- lateness and sessions per user

def late_clicks_by_user(spark: SparkSession, data_dir: str, delay_ms: int = 2000) -> DataFrame:
    """Per user: clicks with an event time and those late under the bounded watermark.

    Users whose clicks are often late point at clients with a bad clock or a slow
    network; the audit runs over the whole table in arrival order, then groups.
    """
    clicks = _clicks(spark, data_dir).select("seq", "user_name", "ts_ms")
    audited = event_time.watermark_bounded(clicks, delay_ms)
    return (
        audited.where(F.col("ts_ms").isNotNull())
        .groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("clicks"), F.count(F.when(F.col("is_late"), 1)).alias("late"))
    )


LATE_CLICKS_BY_USER_SQL = f"""
WITH a AS (
  SELECT c.user_name, w.ts_ms, w.is_late FROM ({WATERMARK_BOUNDED_SQL}) w JOIN click_events c USING (seq))
SELECT user_name, count(*) AS clicks, count(*) FILTER (WHERE is_late) AS late FROM a
WHERE ts_ms IS NOT NULL GROUP BY user_name
"""


def user_sessions(spark: SparkSession, data_dir: str, gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    """Per user session (a new one after 30 minutes without clicks, in event time):
    clicks, first and last event time."""
    clicks = _clicks(spark, data_dir).select("seq", "user_name", "ts_ms")
    timed = clicks.where(F.col("ts_ms").isNotNull())
    sessions = event_time.sessionize(timed, "user_name", "ts_ms", gap_ms)
    return event_time.session_summary(sessions, "user_name")


USER_SESSIONS_SQL = """
WITH t AS (SELECT seq, user_name, ts_ms,
                  lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) AS prev FROM click_events
           WHERE ts_ms IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 1800000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY user_name ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
      FROM t)
SELECT user_name, session, count(*) AS clicks, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms
FROM s GROUP BY user_name, session
"""


# ---------------------------------------------------------------- cleaning and reports

def dedup_clicks(spark: SparkSession, data_dir: str, window_ms: int = 60000) -> DataFrame:
    """Clicks without re-sends: a click equal in user, URL and event time to one that
    arrived at most a minute earlier is dropped; clicks with a null field are kept."""
    return transforms.drop_resent(_clicks(spark, data_dir), window_ms=window_ms)


DEDUP_CLICKS_SQL = """
WITH c AS (SELECT *, lag(arrival_ms) OVER (PARTITION BY user_name, url, ts_ms ORDER BY seq) AS prev FROM click_events
           WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL)
SELECT seq, user_name, url, ts_ms, arrival_ms FROM c WHERE prev IS NULL OR arrival_ms - prev > 60000
UNION ALL
SELECT seq, user_name, url, ts_ms, arrival_ms FROM click_events
WHERE user_name IS NULL OR url IS NULL OR ts_ms IS NULL
"""


def top_urls(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most clicked URLs (ties by URL text), a distributed top-k of a grouped count."""
    counts = _clicks(spark, data_dir).where(F.col("url").isNotNull()).groupBy("url").agg(
        F.count(F.lit(1)).alias("clicks"))
    return counts.orderBy(F.col("clicks").desc(), F.col("url").asc()).limit(int(k))


TOP_URLS_SQL = """
SELECT url, count(*) AS clicks FROM click_events WHERE url IS NOT NULL GROUP BY url ORDER BY clicks DESC, url LIMIT 10
"""


def hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users (exact names, null not counted) per UTC event-time hour."""
    c = _clicks(spark, data_dir).where(F.col("ts_ms").isNotNull() & F.col("user_name").isNotNull())
    hour = F.timestamp_millis(F.floor(F.col("ts_ms") / F.lit(3600000)) * F.lit(3600000)).alias("hour")
    pairs = c.select(hour, "user_name").distinct()
    return pairs.groupBy("hour").agg(F.count(F.lit(1)).alias("users"))


HOURLY_ACTIVE_USERS_SQL = """
SELECT make_timestamp((ts_ms // 3600000) * 3600000 * 1000) AS hour, count(DISTINCT user_name) AS users
FROM click_events WHERE ts_ms IS NOT NULL AND user_name IS NOT NULL GROUP BY 1
"""


# Closed windows only: a window is final once the watermark (largest event time
# minus 2001 ms, after the whole table) has passed its end.
USER_WINDOW_COUNTS_SQL = """
WITH m AS (SELECT max(ts_ms) - 2001 AS wm FROM click_events)
SELECT user_name, make_timestamp((ts_ms // 60000) * 60000 * 1000) AS window_start,
       make_timestamp((ts_ms // 60000 + 1) * 60000 * 1000) AS window_end, count(*) AS clicks
FROM click_events, m WHERE ts_ms IS NOT NULL AND (ts_ms // 60000 + 1) * 60000 <= wm GROUP BY ALL
"""


# ---------------------------------------------------------------- visitors

ALLOWED_PER_MILLE = (100, 50, 10, 5, 1, 0)


def choose_watermark_delay(spark: SparkSession, data_dir: str, per_mille: tuple[int, ...] = ALLOWED_PER_MILLE) -> DataFrame:
    """How long a watermark must wait so that at most so many clicks per thousand come late."""
    return event_time.delays_for_shares(_audit_input(spark, data_dir), list(per_mille))


CHOOSE_WATERMARK_DELAY_SQL = """
WITH c AS (SELECT greatest(0, coalesce(max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts_ms, 0)) AS behind
           FROM click_events WHERE ts_ms IS NOT NULL),
h AS (SELECT behind, count(*) AS n FROM c GROUP BY behind UNION ALL SELECT 0, 0),
l AS (SELECT behind, (SELECT count(*) FROM c) - sum(n) OVER (ORDER BY behind) AS late FROM h),
p AS (SELECT unnest([100, 50, 10, 5, 1, 0])::INTEGER AS per_mille)
SELECT per_mille, min(behind)::BIGINT AS delay_ms, max(late)::BIGINT AS late, (SELECT count(*) FROM c) AS clicks
FROM p, l WHERE late * 1000 <= per_mille * (SELECT count(*) FROM c) GROUP BY per_mille
"""

FUNNEL = ("./prod", "./cart", "./checkout")


def checkout_funnel(spark: SparkSession, data_dir: str, pages: tuple[str, ...] = FUNNEL) -> DataFrame:
    """Per UTC day and step, the users who clicked the funnel's pages up to that step in order."""
    return visitors.funnel(_clicks(spark, data_dir).select("seq", "user_name", "url", "ts_ms"), list(pages))


CHECKOUT_FUNNEL_SQL = """
WITH c AS (SELECT user_name, string_split(url, '?')[1] AS page, struct_pack(t := ts_ms, s := seq) AS moment,
                  CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day
           FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL),
s1 AS (SELECT day, user_name, min(moment) AS moment FROM c WHERE page = './prod' GROUP BY ALL),
s2 AS (SELECT c.day, c.user_name, min(c.moment) AS moment FROM c JOIN s1 USING (day, user_name) WHERE page = './cart' AND c.moment > s1.moment GROUP BY ALL),
s3 AS (SELECT c.day, c.user_name, min(c.moment) AS moment FROM c JOIN s2 USING (day, user_name) WHERE page = './checkout' AND c.moment > s2.moment GROUP BY ALL),
r AS (SELECT day, 1 AS step FROM s1 UNION ALL SELECT day, 2 FROM s2 UNION ALL SELECT day, 3 FROM s3),
p AS (SELECT unnest([1, 2, 3]) AS step, unnest(['./prod', './cart', './checkout']) AS page)
SELECT d.day, p.step, p.page, (SELECT count(*) FROM r WHERE r.day = d.day AND r.step = p.step) AS users
FROM (SELECT DISTINCT day FROM c) d, p
"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the users who first clicked on each UTC day, how many clicked again so many days later."""
    return visitors.retention(_clicks(spark, data_dir).select("user_name", "ts_ms"))


USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_name, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day FROM click_events
           WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
f AS (SELECT *, min(day) OVER (PARTITION BY user_name) AS first_day FROM d)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, count(*) AS users,
       (SELECT count(DISTINCT user_name) FROM f g WHERE g.first_day = f.first_day) AS new_users
FROM f GROUP BY first_day, day
"""


def search_success(spark: SparkSession, data_dir: str, wait_ms: int = 1_800_000) -> DataFrame:
    """Per search phrase, how often visitors searched for it and then reached a product page."""
    return visitors.search_success(_clicks(spark, data_dir).select("seq", "user_name", "url", "ts_ms"), wait_ms)


def client_clock_audit(spark: SparkSession, data_dir: str, delay_ms: int = 2000) -> DataFrame:
    """Per client, clicks that came late because of its clock, beside all its late clicks."""
    return event_time.clock_audit(_clicks(spark, data_dir), tables.read_table(spark, data_dir, "click_clients"), delay_ms)


CLIENT_CLOCK_AUDIT_SQL = f"""
WITH c AS (SELECT client_id, ts_ms, is_late, wm_ms, min(arrival_ms - ts_ms) OVER (PARTITION BY client_id) AS clock_ms
           FROM ({WATERMARK_BOUNDED_SQL}) JOIN click_clients USING (seq) JOIN (SELECT seq, arrival_ms FROM click_events) USING (seq)
           WHERE ts_ms IS NOT NULL AND client_id IS NOT NULL)
SELECT client_id, count(*) AS clicks, any_value(clock_ms) AS clock_ms, count(*) FILTER (WHERE is_late) AS late,
       count(*) FILTER (WHERE is_late AND ts_ms + clock_ms > wm_ms) AS late_by_clock
FROM c GROUP BY client_id
"""
