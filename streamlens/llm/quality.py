"""Text quality classifier: histogram gradient-boosted trees over document statistics.

Every text becomes a row of statistics (lengths, shares of character classes, repetition).
Trees are grown on binned statistics of a bounded sample of labelled documents, flattened
into arrays, and walked for whole Arrow batches at once.  Scores depend on the text alone.

Null and empty texts have all-zero statistics and a defined score.  Rows with the same
text get the same score.  With no usable labels every score is 0.5.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.tokens import shingle_hashes, word_bounds, word_hashes
from streamlens.session import ship_package
from streamlens.tables import read_table

#: Labelled documents that the trees are fitted on, at most.
TRAINING_ROWS = 20_000
#: A document is kept from this score on.
KEEP_FROM = 0.7

_CLASSES = {
    "letters": re.compile(rb"[A-Za-z\x80-\xff]"),
    "upper": re.compile(rb"[A-Z]"),
    "digits": re.compile(rb"[0-9]"),
    "stops": re.compile(rb"[.,;:]"),
    "marks": re.compile(rb"[!?]"),
    "symbols": re.compile(rb"[#$%&*+/<=>@\\^_`|~{}\[\]]"),
}
_CLASS_TABLE = np.array([[bool(p.match(bytes([b]))) for b in range(256)] for p in _CLASSES.values()])
STATISTICS = (
    "log_bytes", "log_words", "mean_word_bytes", "long_words", *_CLASSES,
    "white", "distinct_words", "distinct_triples", "top_word", "distinct_lines", "mean_line_words",
)


def statistics(text: bytes | None) -> np.ndarray:
    """The statistics of one UTF-8 text, in the order of ``STATISTICS``."""
    if not text:
        return np.zeros(len(STATISTICS))
    data = np.frombuffer(text, dtype=np.uint8)
    counts = np.bincount(data, minlength=256)
    starts, ends = word_bounds(data)
    words = word_hashes(text)
    n_bytes, n_words = len(data), max(1, len(words))
    lengths = ends - starts
    _, repeats = np.unique(words, return_counts=True)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return np.array([
        math.log1p(n_bytes),
        math.log1p(len(words)),
        lengths.sum() / n_words,
        (lengths > 20).sum() / n_words,
        *(_CLASS_TABLE @ counts / n_bytes),
        1 - lengths.sum() / n_bytes,
        len(repeats) / n_words,
        len(shingle_hashes(words, 3)) / max(1, len(words) - 2),
        repeats.max(initial=0) / n_words,
        len(set(lines)) / max(1, len(lines)),
        len(words) / max(1, len(lines)),
    ])


@dataclass
class Forest:
    """Trees of equal depth, each stored as a complete binary tree in flat arrays."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # go right if the value is above
    leaf: np.ndarray  # trees x leaves
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.base)
        inner, at = self.feature.shape[1], np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_forest(rows: np.ndarray, labels: np.ndarray, *, trees: int = 80, depth: int = 4,
               rate: float = 0.15, bins: int = 64, ridge: float = 2.0) -> Forest:
    """Boost ``trees`` trees on the logistic loss, choosing splits from binned sums."""
    inner, leaves = 2**depth - 1, 2**depth
    rate_one = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
    forest = Forest(np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf),
                    np.zeros((trees, leaves)), math.log(rate_one / (1 - rate_one)))
    if len(np.unique(labels)) < 2:
        return forest
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, rows.T)], axis=1)
    width, n_features = bins, rows.shape[1]
    total = np.full(len(rows), forest.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * n_features + np.arange(n_features)) * width + binned
            shape = (count, n_features, width)
            size = count * n_features * width
            g = np.bincount(cell.ravel(), np.repeat(slope, n_features), size).reshape(shape).cumsum(axis=2)
            h = np.bincount(cell.ravel(), np.repeat(curve, n_features), size).reshape(shape).cumsum(axis=2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (g_all - g)**2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            gain[(h < 1) | (h_all - h < 1)] = 0
            for k, best in enumerate(gain.reshape(count, -1).argmax(axis=1)):
                f, b = divmod(int(best), width)
                if gain[k, f, b] > 1e-6 and b < len(edges[f]):
                    forest.feature[t, first + k] = f
                    forest.threshold[t, first + k] = edges[f][b]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), forest.feature[t][node]] > forest.threshold[t][node])
        at = node - inner
        g, h = np.bincount(at, slope, leaves), np.bincount(at, curve, leaves)
        forest.leaf[t] = rate * g / (h + ridge)
        total += forest.leaf[t][at]
    return forest


def add_statistics(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """``keep`` columns and the statistics of each text as an array column ``stats``."""
    slim = docs.select(*keep, F.col(text).cast("binary").alias("text_bytes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t).tolist() for t in batch.column("text_bytes").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(stats, pa.list_(pa.float64()))], [*keep, "stats"])

    kinds = dict(slim.dtypes)
    return slim.mapInArrow(run, ", ".join([f"`{c}` {kinds[c]}" for c in keep] + ["stats array<double>"]))


def train(docs: DataFrame, labels: DataFrame, *, rows: int = TRAINING_ROWS) -> Forest:
    """Fit the trees on at most ``rows`` documents with a 0/1 label, chosen by a hash of doc_id.

    ``labels`` has ``doc_id`` and ``label``; null labels and documents with both labels
    are left out.
    """
    ship_package(docs.sparkSession)
    sample = (
        labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("top"))
        .where("label = top")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    # The sample has at most `rows` rows of two numbers, so it can be sent to every task.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "label")), "doc_id")
    known = add_statistics(chosen, "text", ["doc_id", "label"]).toPandas().sort_values("doc_id", kind="stable")
    stats = np.array(known["stats"].tolist(), dtype=float).reshape(-1, len(STATISTICS))
    return fit_forest(stats, known["label"].to_numpy(dtype=float))


def quality_score(spark: SparkSession, forest: Forest, text: str = "text") -> F.Column:
    """The probability that a text is good, computed for whole Arrow batches."""
    ship_package(spark)
    model = spark.sparkContext.broadcast(forest)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            stats = np.array([statistics(t) for t in batch], dtype=float).reshape(-1, len(STATISTICS))
            yield pd.Series(model.value.score(stats))

    return score(F.col(text).cast("binary"))


def held_out() -> F.Column:
    """Whether a document belongs to the fourth that the classifier never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learnt from the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    forest = train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scored = docs.select("doc_id", quality_score(spark, forest).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents whose quality score is below ``KEEP_FROM``."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    forest = train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return docs.where(quality_score(spark, forest) >= KEEP_FROM)
