"""Column expressions for tokenising, parsing and rendering click and text records.

All are built-in Spark expressions, so they stay inside whole-stage code generation
and work unchanged on batch and streaming DataFrames.  Several reproduce the exact
behaviour of Java's string methods, which click producers written in Java follow,
where Spark's own functions differ:

* ``split_words``   -- ``String.split(" ")``: trailing empty tokens are dropped
* ``java_trim``     -- ``String.trim()``: strips every character up to U+0020
* ``utf16_length``  -- ``String.length()``: UTF-16 code units, not code points
* ``event_time_text`` -- ``java.sql.Timestamp.toString()`` in UTC
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest and largest epoch milliseconds of years 1 to 9999 (UTC).
MIN_RENDERABLE_MS = -62135596800000
MAX_RENDERABLE_MS = 253402300799999

_MS_PER_DAY = 86400000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(line: Column | str) -> Column:
    """Tokens of a line split on the single space U+0020, as ``String.split(" ")``.

    Leading and doubled spaces give empty tokens, trailing empty tokens are dropped,
    an empty line gives one empty token and a line of only spaces gives none.
    """
    s = _c(line)
    trimmed = F.rtrim(s)  # trims U+0020 only
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_lines(text: Column | str) -> Column:
    """Lines of a text split on U+000A only; a trailing newline gives a final empty line."""
    return F.split(_c(text), "\n", -1)


def page_of(url: Column | str) -> Column:
    """A URL up to, not including, its first question mark."""
    return F.substring_index(_c(url), "?", 1)


_UP_TO_SPACE = "".join(map(chr, range(0x21)))


def java_trim(s: Column | str) -> Column:
    """Strip every character from U+0000 to U+0020 at both ends."""
    return F.btrim(_c(s), F.lit(_UP_TO_SPACE))


def utf16_length(s: Column | str) -> Column:
    """Length in UTF-16 code units: characters above U+FFFF count twice."""
    return (F.octet_length(F.encode(_c(s), "UTF-16BE")) / 2).cast("int")


def event_time_text(ts_ms: Column | str) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.F`` in UTC.

    F is the three millisecond digits with trailing zeros removed, one digit kept
    (3300 ms gives ``00:00:03.3``, 10 ms gives ``00:00:00.01``).  Computed from the
    number alone, so the session time zone does not matter.
    """
    ms = _c(ts_ms).cast("long")
    days = F.floor(ms / F.lit(_MS_PER_DAY))
    in_day = ms - days * F.lit(_MS_PER_DAY)
    date = F.date_from_unix_date(days.cast("int")).cast("string")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    frac = F.regexp_replace(F.lpad((in_day % 1000).cast("string"), 3, "0"), "0{1,2}$", "")
    return F.concat(
        date,
        F.lit(" "),
        two(F.floor(in_day / 3600000)),
        F.lit(":"),
        two(F.floor(in_day / 60000) % 60),
        F.lit(":"),
        two(F.floor(in_day / 1000) % 60),
        F.lit("."),
        frac,
    )


def event_line(user: Column | str, url: Column | str, ts_ms: Column | str) -> Column:
    """``Event{user='U', url='P', timestamp=T}``; null user or url print as null.

    The line is null when ``ts_ms`` is null.
    """
    return F.concat(
        F.lit("Event{user='"),
        F.coalesce(_c(user), F.lit("null")),
        F.lit("', url='"),
        F.coalesce(_c(url), F.lit("null")),
        F.lit("', timestamp="),
        event_time_text(ts_ms),
        F.lit("}"),
    )


def parse_click_text(value: Column | str) -> Column:
    """Parse a binary ``user,url,millis`` message body into a struct with an error.

    The body must be UTF-8 ('not_utf8'; a null body is 'null_value').  It splits on
    ',' with trailing empty fields dropped; fewer than three fields is
    'too_few_fields' and fields past the third are ignored.  Each field is trimmed
    of U+0000..U+0020; millis must be an optional sign and ASCII digits within the
    bigint range ('bad_millis').  Failed rows have null fields.
    """
    v = _c(value)
    text = v.cast("string")
    # Dropping trailing empty fields is dropping trailing commas before the split.
    parts = F.split(F.rtrim(text, F.lit(",")), ",", -1)
    user = java_trim(F.get(parts, 0))
    url = java_trim(F.get(parts, 1))
    millis_text = java_trim(F.get(parts, 2))
    millis = F.when(millis_text.rlike(r"^[+-]?[0-9]+$"), millis_text.try_cast("long"))
    error = (
        F.when(v.isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(F.size(parts) < 3, F.lit("too_few_fields"))
        .when(millis.isNull(), F.lit("bad_millis"))
    )
    ok = error.isNull()
    return F.struct(
        F.when(ok, user).alias("user_name"),
        F.when(ok, url).alias("url"),
        F.when(ok, millis).alias("ts_ms"),
        error.alias("error"),
    )


def decode_utf8_lenient(value: Column | str) -> Column:
    """Binary to text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(_c(value).cast("string"))
