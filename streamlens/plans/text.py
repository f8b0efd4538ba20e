"""Batch jobs over text: the ``text_lines`` files and the ``documents`` corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens import session, tables
from streamlens.operators import transforms, words
from streamlens.sources import text as text_source


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, pos, word, 1)`` per single-space token of every line."""
    return transforms.tokenize_words(tables.text_lines(spark, data_dir), "value", "line_id")


WORD_SPLIT_SQL = "CASE WHEN {s} = '' THEN [''] WHEN rtrim({s}, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim({s}, ' '), ' ') END"

TOKENIZE_WORDS_SQL = f"""
WITH t AS (SELECT line_id, {WORD_SPLIT_SQL.format(s='value')} AS ws FROM text_lines)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, ws[i] AS word, CAST(1 AS BIGINT) AS one
FROM t, range(1, len(ws) + 1) r(i)
"""


def wordcount_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every single-space token over all lines."""
    return words.word_counts(tables.text_lines(spark, data_dir), "value")


WORDCOUNT_BATCH_SQL = f"""
SELECT w AS word, count(*) AS cnt FROM (SELECT unnest({WORD_SPLIT_SQL.format(s='value')}) AS w FROM text_lines) GROUP BY w
"""


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which files and lines hold each word, written as a table for look-ups by word and read back."""
    path = session.scratch_dir(spark, "word-index")
    lines = tables.text_lines(spark, data_dir)
    tasks = words.task_count(lines)
    words.write_word_index(words.word_places(lines, tasks=tasks, buckets=words.INDEX_BUCKETS), path, tasks=tasks)
    return spark.read.parquet(path).drop("bucket")


WORD_INDEX_SQL = f"""
WITH w AS (SELECT doc_path, line_no, unnest({WORD_SPLIT_SQL.format(s='value')}) AS word FROM text_lines)
SELECT word, doc_path, count(*) AS cnt, list_sort(list(DISTINCT line_no)) AS lines FROM w GROUP BY word, doc_path
"""


def file_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The words that set each text file apart from the rest of the collection."""
    return words.file_keywords(tables.text_lines(spark, data_dir), k)


FILE_KEYWORDS_SQL = f"""
WITH c AS (SELECT word, doc_path, cnt FROM ({WORD_INDEX_SQL}) WHERE word <> ''),
n AS (SELECT count(DISTINCT doc_path) AS n FROM text_lines),
s AS (SELECT *, round(cnt * ln(n / count(*) OVER (PARTITION BY word)), 6) AS score, count(*) OVER (PARTITION BY word) AS files FROM c, n)
SELECT doc_path, CAST(row_number() OVER (PARTITION BY doc_path ORDER BY score DESC, word) AS INTEGER) AS position, word, cnt, score
FROM s WHERE files < n QUALIFY position <= 10
"""


WORDCOUNT_BOUNDED_SQL = f"""
WITH c AS ({WORDCOUNT_BATCH_SQL}) SELECT word, i AS cnt FROM c, range(1, cnt + 1) r(i)
"""


def wordcount_files(spark: SparkSession, input_path: str, output_path: str | None = None) -> DataFrame:
    """Word counts of a folder of text files; written as Parquet when ``output_path`` is given.

    An existing ``output_path`` is an error: the job never replaces what is there.
    """
    counts = words.word_counts(text_source.read_text(spark, input_path), "value")
    if output_path:
        counts.write.parquet(output_path)
        return spark.read.parquet(output_path)
    return counts


def wordcount_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token over every newline-separated line of every document."""
    lines = words.document_lines(tables.documents(spark, data_dir), "text")
    return words.word_counts(lines, "value")


WORDCOUNT_DOCUMENTS_SQL = f"""
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL)
SELECT w AS word, count(*) AS cnt FROM (SELECT unnest({WORD_SPLIT_SQL.format(s='line')}) AS w FROM l) GROUP BY w
"""


def line_multiset(lines: DataFrame) -> DataFrame:
    """Only the line text of a text source, for comparison with the table it came from."""
    return lines.select(F.col("value"))
