"""Reports on what users do over their clicks: steps reached in order, return visits and searches.

Users are told apart by their exact names.  Days are UTC dates of the event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.text import page_of
from streamlens.operators.scan import RunningAgg, balance, plan_buckets, running_aggregate

_DAY = 86_400_000


def _day(ts_ms: str = "ts_ms") -> F.Column:
    return F.date_from_unix_date(F.floor(F.col(ts_ms) / _DAY).cast("int"))


def steps_reached(visits: DataFrame, n_steps: int, rows_per_chunk: int | None = None) -> DataFrame:
    """Per ``day`` and ``user_name``, the last of ``n_steps`` steps that the user took in order.

    ``visits`` has a row for each click on a step's page: day, user_name, ts_ms, seq and ``step`` from 1.
    Clicks are cut into chunks by time.  A chunk is summed up by where it leads from each step,
    and the sums are put together in order, so a user with very many clicks is spread over many tasks.
    """
    size = {} if rows_per_chunk is None else {"rows_per_bucket": rows_per_chunk}
    chunks = balance(visits, "ts_ms", plan_buckets(visits, "ts_ms", **size))
    clicks = F.array_sort(F.collect_list(F.struct("ts_ms", "seq", "step")))
    leads = [F.aggregate("clicks", F.lit(done), lambda at, click: F.when(click.step == at + 1, at + 1).otherwise(at))
             for done in range(n_steps + 1)]
    summed = (
        visits.groupBy("day", "user_name", chunks.of("ts_ms").alias("chunk")).agg(clicks.alias("clicks"))
        .select("day", "user_name", "chunk", F.array(*leads).alias("leads"))
    )
    reached = F.aggregate("chunks", F.lit(0), lambda at, chunk: F.get(chunk.leads, at))
    return summed.groupBy("day", "user_name").agg(F.array_sort(F.collect_list(F.struct("chunk", "leads"))).alias("chunks")).select(
        "day", "user_name", reached.alias("reached"))


def funnel(clicks: DataFrame, pages: list[str], rows_per_chunk: int | None = None) -> DataFrame:
    """Per day and step of ``pages``, the ``users`` who clicked the pages up to it in order of time.

    Other clicks may lie between.  Clicks without a user, URL or time are left out; each day with others has all steps.
    """
    known = clicks.where("user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL").withColumn("day", _day())
    step = F.array_position(F.array(*[F.lit(page) for page in pages]), page_of("url")).cast("int")
    visits = known.select("day", "user_name", "ts_ms", "seq", step.alias("step")).where("step > 0")
    users = (
        steps_reached(visits, len(pages), rows_per_chunk).where("reached > 0")
        .select("day", F.explode(F.sequence(F.lit(1), "reached")).alias("step")).groupBy("day", "step").agg(F.count(F.lit(1)).alias("users"))
    )
    names = F.array(*[F.struct(F.lit(k + 1).alias("step"), F.lit(page).alias("page")) for k, page in enumerate(pages)])
    days = known.select("day").distinct().select("day", F.inline(names))
    return days.join(users, ["day", "step"], "left").select("day", "step", "page", F.coalesce("users", F.lit(0).cast("long")).alias("users"))


def retention(clicks: DataFrame) -> DataFrame:
    """Per first day and ``days_after``, the new users of that day who clicked then, beside all ``new_users``.

    A user's days are gathered before the shuffle, so many clicks of one user are one short list.
    """
    known = clicks.where("user_name IS NOT NULL AND ts_ms IS NOT NULL")
    days = known.groupBy("user_name").agg(F.collect_set(_day()).alias("days"))
    visits = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = visits.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after")).agg(F.count(F.lit(1)).alias("users"))
    # A row for each pair of days, however many users there are.
    return counts.withColumn("new_users", F.max("users").over(Window.partitionBy("first_day")))


SEARCH, PRODUCT = "./search?q=", "./prod?"


def search_phrase(url: str) -> F.Column:
    """The phrase of a search URL: '+' is a space and %XX a byte of UTF-8 text.

    What can't be decoded so stays as it is in the URL.
    """
    rest = F.substring(F.col(url), len(SEARCH) + 1, 2**31 - 1)
    decoded = F.try_url_decode(rest)
    # Bytes that are no UTF-8 text are decoded to a mark, which the URL can also hold itself.
    marks = F.regexp_count(rest, F.lit("(?i)%EF%BF%BD|\uFFFD"))
    whole = ~F.rlike(rest, F.lit("%(?![0-9A-Fa-f]{2})")) & (F.regexp_count(decoded, F.lit("\uFFFD")) == marks)
    return F.when(whole, decoded).otherwise(rest)


def search_success(clicks: DataFrame, wait_ms: int = 1_800_000) -> DataFrame:
    """Per search phrase: ``searches``, distinct ``users`` and ``successes``.

    A search succeeds if its user clicks a product at most ``wait_ms`` later and before their next search, in order of
    time.  Clicks equal in user, URL and time count once.  What comes next is found by a scan from the latest
    click back, which splits users with very many clicks.
    """
    known = clicks.where("user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL")
    known = known.where(F.col("url").startswith(SEARCH) | F.col("url").startswith(PRODUCT))
    once = known.groupBy("user_name", "url", "ts_ms").agg(F.min("seq").alias("seq"))
    back = once.select("*", (-F.col("ts_ms")).alias("back_ms"), (-F.col("seq")).alias("back_seq"))
    place, searched = F.struct("ts_ms", "seq"), F.col("url").startswith(SEARCH)
    following = {"search": RunningAgg("min", F.when(searched, place), exclusive=True),
                 "product": RunningAgg("min", F.when(~searched, place), exclusive=True)}
    order = ["back_ms", "back_seq"]
    scanned = running_aggregate(back, following, order, ["user_name"], balance(back, "back_ms", plan_buckets(back, "back_ms")))
    reached = (F.col("product.ts_ms") - F.col("ts_ms") <= wait_ms) & (F.col("search").isNull() | (F.col("product") < F.col("search")))
    by_user = scanned.where(searched).groupBy(search_phrase("url").alias("phrase"), "user_name").agg(
        F.count(F.lit(1)).alias("searches"), F.count_if(reached).alias("successes"))
    return by_user.groupBy("phrase").agg(
        F.sum("searches").alias("searches"), F.count(F.lit(1)).alias("users"), F.sum("successes").alias("successes"))
