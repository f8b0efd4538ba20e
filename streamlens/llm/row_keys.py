"""Tell the rows of a table apart, even where its ids don't."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW = "__row"


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``__row``, a number that no two rows share: ``doc_id``, unless it is null or repeated somewhere.

    In that case all rows are numbered in the order of the table, so no id brings rows together in one task.
    The table must give its rows in the same order each time, as written files do.
    """
    odd = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("doc_id IS NULL OR n > 1")
    return docs.withColumn(ROW, F.col("doc_id").cast("long") if odd.isEmpty() else F.monotonically_increasing_id())


def as_documents(keyed: DataFrame) -> DataFrame:
    """The texts of :func:`with_row_key`'s rows, with the row key as their id."""
    return keyed.select(F.col(ROW).alias("doc_id"), "text")
