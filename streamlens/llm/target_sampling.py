"""Draw the documents that look most like a target text, by hashed n-gram importance weights.

Words and pairs and triples of words are hashed into buckets.  A bucket gains weight where the target has a larger
share of its n-grams in it than the corpus has.  A document weighs what its n-grams gain together; with
seeded Gumbel noise on top, taking the highest scores is sampling without replacement in proportion to the weights.

Texts are worked on in columns with Arrow: lower-cased, split, flattened and encoded as numbers of a dictionary.  Shifted
numbers form n-grams, of which each distinct one is hashed once: its CRC comes from those of its parts.

Words are runs of ASCII letters and digits and of any characters beyond ASCII.  Null and empty texts have
none and weigh 0.  Repeated rows count as often as they stand there.  An empty corpus or target gives no error.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.session import checkpoint_root, ship_package
from streamlens.tables import read_table

#: Words of the longest n-gram, and buckets that n-grams are hashed into.
LONGEST, BUCKETS = 3, 10_000
#: Documents with fewer words are never drawn; of the others this many in a hundred are.
LEAST_WORDS, PERCENT = 20, 5
#: Bytes of text in one group of rows.
GROUP_BYTES = 8 << 20
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The polynomial of CRC-32, its bits reversed.
_POLYNOMIAL = 0xEDB88320


@functools.lru_cache(maxsize=1)
def _zero_bytes() -> np.ndarray:
    """For k = 0, 1, ...: what 2**k zero bytes make of each byte of a CRC register, as 4 tables of 256."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, (byte >> 1) ^ np.uint32(_POLYNOMIAL), byte >> 1)
    places = np.arange(256, dtype=np.uint32)
    tables = [np.stack([byte, places, places << 8, places << 16]).astype(np.uint32)]  # one zero byte moves the others down
    for _ in range(31):
        tables.append(np.stack([_apply(tables[-1], row) for row in tables[-1]]))
    return np.stack(tables)


def _apply(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


def join_crcs(first: np.ndarray, second: np.ndarray, second_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of strings put together, from those of their parts and the length of the second parts."""
    moved, left = first.astype(np.uint32), second_bytes.astype(np.int64)
    for table in _zero_bytes():
        if not left.any():
            break
        odd = (left & 1).astype(bool)
        moved = np.where(odd, _apply(table, moved), moved)
        left = left >> 1
    return moved ^ second


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of words, and for all n-grams their text's row and bucket."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), _BREAKS)
    row = pc.list_parent_indices(lists).to_numpy()
    words = pc.list_flatten(lists)
    real = pc.not_equal(words, "")
    words, row = words.filter(real).dictionary_encode(), row[real.to_numpy(zero_copy_only=False)]
    names = [b" " + word.encode() for word in words.dictionary.to_pylist()]
    spaced = np.array([zlib.crc32(name) for name in names], dtype=np.uint32)
    size = np.array([len(name) for name in names], dtype=np.int64)
    crcs = np.array([zlib.crc32(name[1:]) for name in names], dtype=np.uint32)
    number = words.indices.to_numpy().astype(np.int64)
    gram, rows, buckets = number, [row], [crcs[number] % BUCKETS]
    for length in range(2, LONGEST + 1):
        # The n-grams so far, each with the word that follows it in the same text.
        later = number[length - 1:]
        whole = row[length - 1:] == row[:len(later)]
        pairs = pa.array(gram[:len(later)] * max(1, len(names)) + later).dictionary_encode()
        distinct = pairs.dictionary.to_numpy()
        before, word = distinct // max(1, len(names)), distinct % max(1, len(names))
        crcs = join_crcs(crcs[before], spaced[word], size[word])
        gram = pairs.indices.to_numpy().astype(np.int64)
        rows.append(row[:len(later)][whole])
        buckets.append((crcs % BUCKETS)[gram][whole])
    return np.bincount(row, minlength=len(texts)), np.concatenate(rows), np.concatenate(buckets)


def _groups(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Rows of a batch in groups of bounded text; a longer text is a group of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy())
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + GROUP_BYTES, side="right")))
        yield batch.slice(first, end - first)
        first = end


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """N-grams of all texts in each bucket.  Tasks count for themselves; the result has one number per bucket."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for group in _groups(batch, 0):
                total += np.bincount(ngram_buckets(group.column(0))[2], minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier a bucket is in the target, with one n-gram added to each."""
    s_all, t_all = float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + BUCKETS) / ((s + 1.0) * (t_all + BUCKETS))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (its n-grams) and ``weight`` of every row of ``docs``."""
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _groups(batch, 1):
                n_words, row, bucket = ngram_buckets(group.column(1))
                # Sums of whole numbers below 2**53 are exact in doubles.
                weight = np.bincount(row, weights=gains[bucket], minlength=len(n_words)).astype(np.int64)
                n_features = np.bincount(row, minlength=len(n_words))
                yield pa.RecordBatch.from_arrays([group.column(0), pa.array(n_words), pa.array(n_features), pa.array(weight)],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def with_rank(rows: DataFrame, order: list[F.Column], name: str = "rank") -> DataFrame:
    """Number all rows 1, 2, 3... in an order, without bringing them together in one task.

    Rows are dealt into ranges and written to the checkpoint folder; a row's number is its place in its range
    after the sizes of the ranges before.
    """
    checkpoint_root(rows.sparkSession)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(parts, *order).withColumn("__part", F.spark_partition_id()).checkpoint()
    sizes = sorted(dealt.groupBy("__part").count().collect())  # a row for each range
    before = [(part, sum_before) for (part, _), sum_before in zip(sizes, accumulate((n for _, n in sizes), initial=0))]
    offsets = rows.sparkSession.createDataFrame(before, "__part int, __before long")
    place = F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    numbered = dealt.join(F.broadcast(offsets), "__part")
    return numbered.withColumn(name, F.col("__before") + place).drop("__part", "__before")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = 42) -> DataFrame:
    """Weigh all rows and draw ``percent`` in a hundred of those with enough words.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which is null for rows that aren't drawn.
    The noise depends on ``seed`` and the id alone, so reruns agree; equal scores go to the smaller id.
    Rows with a null id get the noise of the id 'null'.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))
    checkpoint_root(docs.sparkSession)
    scored = weigh(docs, target).withColumn("score", F.col("weight") + noise).checkpoint()
    able = scored.where(F.col("n_words") >= LEAST_WORDS)
    most = percent * able.count() // 100
    ranked = with_rank(able, [F.col("score").desc(), F.col("doc_id").asc()])
    rank = F.when(F.col("rank") <= most, F.col("rank"))
    others = scored.where(F.col("n_words") < LEAST_WORDS).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", rank).unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")


def document_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their weight towards the benchmark's texts, and the rank of those drawn."""
    return draw_like_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
