"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of word shingles.  Instead of hashing a set anew for each lookup table,
two small collections of bands are computed, and every pair of a left and a right band keys one
table: 9 + 9 bands of 3 hashes give 81 tables of 6 hashes from 54 instead of 486 hashes.  Two
sets of similarity 0.8 meet in a table with probability 0.997, more alike ones almost surely.

Candidates are confirmed on their full sets.  Documents with equal sets count as one class, so
exact copies never form pairs.  In a table cell, all are first compared with the smallest id.
Where that leaves members in different components, the cells of one smallest id are compared as a
group: in blocks of bounded size, by matrix products that count common shingles.

Null and empty texts have no shingles and are linked with nothing.  Ids should be unique; rows without one
are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.components import connected_components
from streamlens.llm.row_keys import ROW, as_documents, with_row_key
from streamlens.llm.tokens import mix, shingle_hashes, word_hashes
from streamlens.session import checkpoint_root, ship_package
from streamlens.tables import read_table

#: Words in a shingle and least similarity in percent.
SHINGLE, PERCENT = 5, 80
BANDS, BAND_HASHES = 9, 3
#: Documents that are compared with each other at a time, from each of two blocks.
BLOCK = 384
#: Slots that the copies of one text are dealt into.
CLASS_SLOTS = 16
_STEP = 4096
_MULTIPLIERS = np.random.default_rng(71).integers(1, 2**63, 2 * BANDS * BAND_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bands(shingles: np.ndarray) -> np.ndarray:
    """The left and right band keys of a set of shingle hashes."""
    least = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), _STEP):  # bounds the memory that a long text needs
        block = shingles[at:at + _STEP] * _MULTIPLIERS[:, None]
        np.minimum(least, block.min(axis=1), out=least)
    keys = np.zeros(2 * BANDS, dtype=np.uint64)
    for column in mix(least).reshape(2 * BANDS, BAND_HASHES).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def sketch(docs: DataFrame, width: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles``, two hashes of the whole set and the ``bands`` of each document."""
    slim = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found = shingle_hashes(word_hashes(text), width)
                sums = found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)
                rows.append((len(found), *(int(s.astype(np.int64)) for s in sums), bands(found) if len(found) else []))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]),
                pa.array(columns[3], pa.list_(pa.int64()))], ["doc_id", "n_shingles", "sum_a", "sum_b", "bands"])

    return slim.mapInArrow(run, "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>")


def shared_cells(sets: DataFrame) -> DataFrame:
    """Table cells that hold several of ``sets``: ``cell``, ``id`` and the smallest id, ``first``."""
    left, right = F.slice("bands", 1, BANDS), F.slice("bands", BANDS + 1, BANDS)
    keys = F.flatten(F.transform(left, lambda x, i: F.transform(right, lambda y, j: F.xxhash64(x, y, i * BANDS + j))))
    cells = sets.select("id", F.explode(keys).alias("cell"))
    several = cells.groupBy("cell").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return cells.join(several.select("cell", "first"), "cell")


def confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for batch in batches:
            keep = []
            for text_a, text_b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
                if text_a != last:
                    last, last_set = text_a, shingle_hashes(word_hashes(text_a), width)
                other = shingle_hashes(word_hashes(text_b), width)
                both_have = len(np.intersect1d(last_set, other, assume_unique=True))
                keep.append(100 * both_have >= percent * (len(last_set) + len(other) - both_have))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, counted by products of 0/1 matrices."""
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = seen[column] > 1  # others add to no intersection of different sets
    rank = np.cumsum(seen > 1) - 1
    row, column = row[shared], rank[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for at in range(0, int((seen > 1).sum()), _STEP):
        low, high = np.searchsorted(column, [at, at + _STEP])
        has = np.zeros((len(sets), _STEP), dtype=np.float32)
        has[row[low:high], column[low:high] - at] = 1
        common += has @ has.T
    return common


def compare_groups(stars: DataFrame, found: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between members of a group that are in different components so far.

    ``stars`` has ``first`` and ``id``: the ids that share a table cell whose smallest id is
    ``first``.  A group is dealt into blocks, and each pair of blocks is one task's work.
    """
    placed = stars.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = placed.groupBy("first").agg(
        F.count(F.lit(1)).alias("members"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low < high").select("first", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (
        placed.join(apart, "first").withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("first", "id", "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .join(texts.select("id", "text"), "id")
    )

    def run(table: pa.Table) -> pa.Table:
        ids, component = (table.column(c).to_numpy() for c in ("id", "component"))
        sets = [shingle_hashes(word_hashes(t), width) for t in table.column("text").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        common = overlaps(sets).astype(np.int64)
        close = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        x, y = np.nonzero(np.triu(close, 1) & (component[:, None] != component[None, :]))
        return pa.table({"a": ids[x], "b": ids[y]})

    return dealt.groupBy("first", "i", "j").applyInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, *, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id linked through similar documents."""
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    docs = docs.where("doc_id IS NOT NULL")
    sketches = sketch(docs, width).checkpoint()
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = sketches.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.max("doc_id").alias("last")).where("id < last").drop("last")
    # Copies look up their class in one of several slots, so that a large class is not one task's work.
    slots = classes.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(CLASS_SLOTS - 1))))
    dealt = sketches.select("doc_id", *same, F.pmod(F.xxhash64("doc_id"), F.lit(CLASS_SLOTS)).cast("int").alias("slot"))
    # A class's smallest id has its bands, too; equal sets have equal bands.
    members = dealt.join(slots, [*same, "slot"], "left").select(
        "doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("id")).checkpoint()
    heads = members.where("doc_id = id AND n_shingles > 0").select("id", "n_shingles")
    cells = shared_cells(heads.join(sketches.select(F.col("doc_id").alias("id"), "bands"), "id")).checkpoint()

    involved = cells.select("id").distinct()
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text")) \
        .join(involved, "id").join(heads, "id").dropDuplicates(["id"]).checkpoint()
    sizes_a = heads.select(F.col("id").alias("a"), F.col("n_shingles").alias("n_a"))
    sizes_b = heads.select(F.col("id").alias("b"), F.col("n_shingles").alias("n_b"))

    def check(pairs: DataFrame) -> DataFrame:
        close = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
        sized = pairs.join(sizes_a, "a").join(sizes_b, "b").where(close)
        return confirm(sized.select("a", "b"), texts, width, percent).checkpoint()

    stars = cells.where("id > first").select("first", "id").distinct().checkpoint()
    links = check(stars.select(F.col("first").alias("a"), F.col("id").alias("b")))
    found = connected_components(links).checkpoint()

    more_links = compare_groups(stars, found, texts, width, percent).checkpoint()
    if not more_links.isEmpty():
        found = connected_components(links.unionByName(more_links)).checkpoint()
    return members.join(found, "id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicates of every document, on shingles of four words, and the one kept."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), width=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop all near-duplicates but the one with the smallest id, or the first one if ids are null or repeated."""
    keyed = with_row_key(docs)
    extra = near_duplicates(as_documents(keyed)).where("doc_id <> component_id").select(F.col("doc_id").alias(ROW))
    return keyed.join(extra, ROW, "left_anti").select(*docs.columns)
