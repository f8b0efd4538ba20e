"""Row transforms over clicks and text lines: projections, filters and flat maps.

Every function is a native column expression (no Python per row), works unchanged on
batch and streaming DataFrames, and lets Catalyst push filters and column pruning
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.text import event_line, parse_click_text, split_words, utf16_length


def map_project(df: DataFrame, col: str = "user_name") -> DataFrame:
    """Each row to one field, unchanged."""
    return df.select(col)


def map_to_pair(df: DataFrame, key: str = "user_name", one: str = "one") -> DataFrame:
    """Each row to ``(key, 1L)``, ready for counting."""
    return df.select(key, F.lit(1).cast("long").alias(one))


def filter_equals(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly (case, spaces and code points matter)."""
    return df.where(F.col(col) == F.lit(value))


def flatmap_fields(df: DataFrame, key: str = "seq", fields: tuple[str, ...] = ("user_name", "url", "ts_ms")) -> DataFrame:
    """One text row per field: ``(key, pos, value)``; null fields give null values."""
    arr = F.array(*[F.col(c).cast("string") for c in fields])
    return df.select(key, F.posexplode(arr).alias("pos", "value"))


def flatmap_conditional(df: DataFrame, url_user: str, all_user: str, key: str = "seq") -> DataFrame:
    """The URL for clicks of ``url_user``, all three fields for ``all_user``, else nothing.

    ``url_user`` is tested first, so it wins when both names are equal.
    """
    arr = (
        F.when(F.col("user_name") == F.lit(url_user), F.array(F.col("url")))
        .when(
            F.col("user_name") == F.lit(all_user),
            F.array(F.col("user_name"), F.col("url"), F.col("ts_ms").cast("string")),
        )
    )
    return df.select(key, F.posexplode(arr).alias("pos", "value"))


def tokenize_words(df: DataFrame, text: str = "value", key: str = "line_id") -> DataFrame:
    """``(key, pos, word, 1)`` per token of a single-space split."""
    return df.select(
        key, F.posexplode(split_words(F.col(text))).alias("pos", "word")
    ).withColumn("one", F.lit(1).cast("long"))


def url_length(df: DataFrame, key: str = "seq", url: str = "url", out: str = "url_len") -> DataFrame:
    """URL length in UTF-16 code units, as Java's ``String.length``."""
    return df.select(key, utf16_length(F.col(url)).alias(out))


def format_click_lines(df: DataFrame, key: str = "seq", out: str = "line") -> DataFrame:
    """Render ``Event{user='U', url='P', timestamp=T}``; null time gives a null line."""
    return df.select(key, event_line("user_name", "url", "ts_ms").alias(out))


def parse_click_lines(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``user,url,millis`` bodies, one row per input with an ``error`` column."""
    p = parse_click_text(F.col(value))
    return df.select(
        *keep,
        p["user_name"].alias("user_name"),
        p["url"].alias("url"),
        p["ts_ms"].alias("ts_ms"),
        p["error"].alias("error"),
    )


def drop_resent(df: DataFrame, fields: tuple[str, ...] = ("user_name", "url", "ts_ms"), order_by: str = "seq",
                arrival: str = "arrival_ms", window_ms: int = 60000) -> DataFrame:
    """Drop re-sent rows: equal ``fields`` to a row that arrived at most ``window_ms`` earlier.

    A chain of re-sends keeps only its first row.  Rows with a null in ``fields``
    cannot be told apart from genuine repeats and are all kept.  Groups of equal
    fields are small (an exact millisecond per user and URL), so the window over
    them never concentrates a hot user in one task.  Batch only: streams reject
    analytic windows (use ``dropDuplicatesWithinWatermark`` there).
    """
    complete = F.lit(True)
    for c in fields:
        complete = complete & F.col(c).isNotNull()
    w = Window.partitionBy(*fields).orderBy(order_by)
    prev = F.lag(F.col(arrival)).over(w)
    keyed = df.where(complete)
    kept = keyed.withColumn("__prev", prev).where(
        F.col("__prev").isNull() | (F.col(arrival) - F.col("__prev") > F.lit(int(window_ms)))
    ).drop("__prev")
    return kept.unionByName(df.where(~complete))
