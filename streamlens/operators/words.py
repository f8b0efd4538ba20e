"""Word counting over lines of text.

Tokens come from :func:`streamlens.functions.text.split_words` (single-space split,
no case folding or normalisation).  Counting is a grouped aggregate with map-side
partial aggregation, so very frequent words are combined in every task before the
shuffle and never concentrate raw rows in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.text import split_lines, split_words


def words(df: DataFrame, text: str = "value") -> DataFrame:
    """One row per token: ``word``."""
    return df.select(F.explode(split_words(F.col(text))).alias("word"))


def document_lines(df: DataFrame, text: str = "text") -> DataFrame:
    """One row per line of each document: ``value``; a null text gives no lines."""
    return df.select(F.explode(split_lines(F.col(text))).alias("value"))


def word_counts(df: DataFrame, text: str = "value") -> DataFrame:
    """``(word, cnt)`` per distinct token, the empty string included."""
    return words(df, text).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_counts(counts: DataFrame) -> DataFrame:
    """Expand final ``(word, cnt)`` into the rows ``cnt = 1..n`` a running count emits.

    A running count emits one row per occurrence with the count so far; the set of
    those rows depends only on each word's total, not on arrival order.
    """
    return counts.select("word", F.explode(F.sequence(F.lit(1).cast("long"), F.col("cnt"))).alias("cnt"))


#: Words that one task groups or sorts, up to MAX_TASKS tasks.
WORDS_PER_TASK = 1 << 19
MAX_TASKS = 1 << 16


def task_count(lines: DataFrame, text: str = "value", words_per_task: int = WORDS_PER_TASK) -> int:
    """Tasks among which to deal the words of ``lines``, so that the memory of one doesn't grow with the collection."""
    spaces = F.length(text) - F.length(F.replace(F.col(text), F.lit(" "), F.lit("")))
    n = lines.agg(F.sum(spaces + 1)).first()[0] or 0
    return min(MAX_TASKS, max(lines.sparkSession.sparkContext.defaultParallelism, math.ceil(n / words_per_task)))


def word_places(lines: DataFrame, text: str = "value", file: str = "doc_path", line_no: str = "line_no",
                tasks: int | None = None, buckets: int | None = None) -> DataFrame:
    """Per word and file: ``word``, ``doc_path``, ``cnt`` and the ``lines`` that hold it, each once, ascending.

    Words are dealt to ``tasks`` (by default :func:`task_count`) before they are grouped: few repeat within a part
    of the input, so grouping them there first would take memory and save little.

    With ``buckets``, the number of folders of an index, words are dealt in the order of that index and keep their
    ``bucket``, so :func:`write_word_index` needn't deal the places again.
    """
    found = lines.select(F.explode(split_words(F.col(text))).alias("word"), F.col(file).alias("doc_path"), F.col(line_no).alias("line_no"))
    tasks = tasks or task_count(lines, text)
    order = ["word", "doc_path"]
    if buckets:
        bucket = _bucket(F.col("word"), buckets)
        # Ranges are cut by a sample and so less even than hashed parts; half as many again keep the largest one small.
        dealt = found.repartitionByRange(math.ceil(1.5 * tasks), bucket, *order).withColumn("bucket", bucket)
        order = ["bucket", *order]
    else:
        dealt = found.repartition(tasks, *order)
    return dealt.groupBy(*order).agg(F.count(F.lit(1)).alias("cnt"), F.array_sort(F.collect_set("line_no")).alias("lines"))


def file_keywords(lines: DataFrame, k: int = 10, text: str = "value", file: str = "doc_path",
                  words_per_task: int = WORDS_PER_TASK) -> DataFrame:
    """Per file, the ``k`` words that set it apart: ``doc_path``, ``position``, ``word``, ``cnt`` and ``score``.

    A word scores its count in the file times the logarithm of all files per file that holds it.  Words that
    every file holds, and the empty word, are never keywords; equal scores are ordered by word.
    """
    n_files = lines.select(file).distinct().count()
    tasks = task_count(lines, text, words_per_task)
    counts = lines.select(F.col(file).alias("doc_path"), F.explode(split_words(F.col(text))).alias("word")).where("word <> ''") \
        .repartition(tasks, "word", "doc_path").groupBy("word", "doc_path").agg(F.count(F.lit(1)).alias("cnt"))
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") < n_files)
    # A word's files are dealt into slots, so that one held by very many files doesn't meet them all in one task.
    slots = 1 << (n_files // words_per_task).bit_length()
    holders = holders.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long")))).repartition(tasks, "word", "slot")
    counts = counts.withColumn("slot", F.xxhash64("doc_path").bitwiseAND(F.lit(slots - 1).cast("long"))).repartition(tasks, "word", "slot")
    scored = counts.join(holders, ["word", "slot"]) \
        .withColumn("score", F.round(F.col("cnt") * F.log(F.lit(float(n_files)) / F.col("files")), 6))
    best = Window.partitionBy("doc_path").orderBy(F.col("score").desc(), "word")
    return scored.repartition(tasks, "doc_path").withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select(
        "doc_path", "position", "word", "cnt", "score")


#: Folders of a word index; choose more for a large collection, as a look-up reads one.
INDEX_BUCKETS = 64


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def write_word_index(places: DataFrame, path: str, buckets: int = INDEX_BUCKETS, tasks: int | None = None) -> None:
    """Write the places of words as a table for :func:`look_up`.

    Words are dealt into folders by hash and sorted, so a reader skips all other folders and most of its own.
    Rows are spread by range, which splits a word that very many files hold.  Give the :func:`task_count` of a large
    collection as ``tasks``; by default the session's number of shuffle partitions holds.  Places that have their
    ``bucket`` from :func:`word_places` are spread already.
    """
    order = ["bucket", "word", "doc_path"]
    if "bucket" not in places.columns:
        placed = places.withColumn("bucket", _bucket(F.col("word"), buckets))
        places = placed.repartitionByRange(tasks, *order) if tasks else placed.repartitionByRange(*order)
    places.sortWithinPartitions(*order).write.partitionBy("bucket").parquet(path)


def look_up(spark: SparkSession, path: str, word: str, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """The files and lines that hold ``word``; ``buckets`` is the number that the index was written with."""
    index = spark.read.parquet(path)
    return index.where((F.col("bucket") == _bucket(F.lit(word), buckets)) & (F.col("word") == word)).drop("bucket")
