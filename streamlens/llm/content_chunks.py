"""Remove passages that repeat across documents, with content-defined chunks.

A gear rolling hash over the last 32 bytes decides where a chunk ends, so an insertion moves only
the borders near it and later chunks are the same again.  Chunks are compared by digest; the
first occurrence by document id and position stays.

Null and empty texts have no chunks.  Ids should be unique; rows without one are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import ship_package
from streamlens.tables import read_table

#: Bytes of a chunk: at least, at most, and on average beyond the least.
LEAST, MOST, MEAN = 32, 1024, 32
#: Neighbouring repeated chunks are taken out if they have this many bytes together.
LEAST_RUN = 64
_GEAR = np.random.default_rng(5).integers(0, 2**32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the gear hash of the 32 bytes up to it, built by doubling the window."""
    hashes, width = _GEAR[data], 1
    while width < 32:
        shifted = np.zeros_like(hashes)
        shifted[width:] = hashes[:-width] << np.uint32(width)
        hashes, width = hashes + shifted, 2 * width
    return hashes


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of a text end; the last one ends with the text."""
    if not data:
        return []
    triggers = np.flatnonzero(gear_hashes(np.frombuffer(data, dtype=np.uint8)) < np.uint32(2**32 // MEAN)) + 1
    ends, start = [], 0
    for end in triggers.tolist():
        while end - start > MOST:
            start += MOST
            ends.append(start)
        if end - start >= LEAST:
            ends.append(end)
            start = end
    while len(data) - start > MOST:
        start += MOST
        ends.append(start)
    if start < len(data):
        ends.append(len(data))
    return ends


def chunks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``size`` and ``digest`` of every chunk."""
    slim = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, sizes, digests = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                start = 0
                for end in chunk_ends(text or b""):
                    ids.append(doc_id)
                    starts.append(start)
                    sizes.append(end - start)
                    digests.append(hashlib.blake2b(text[start:end], digest_size=12).digest())
                    start = end
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int32()),
                 pa.array(digests, pa.binary())], ["doc_id", "start", "size", "digest"])

    return slim.mapInArrow(run, "doc_id long, start long, size int, digest binary")


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``size`` of the chunks that stand earlier in the corpus, too."""
    ship_package(docs.sparkSession)
    found = chunks(docs)
    first = found.groupBy("digest").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("places")).where("places > 1")
    return found.join(first, "digest").where(F.struct("doc_id", "start") > F.col("first")).select("doc_id", "start", "size")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each document's ``kept`` bytes, with ``n_bytes``, ``n_removed`` and the ``n_spans`` taken out."""
    docs = docs.where("doc_id IS NOT NULL")
    removed = repeated_chunks(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("removed"))
    slim = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()):
                runs: list[list[int]] = []
                for span in spans or []:
                    if runs and runs[-1][1] == span["start"]:
                        runs[-1][1] += span["size"]
                    else:
                        runs.append([span["start"], span["start"] + span["size"]])
                runs = [run for run in runs if run[1] - run[0] >= LEAST_RUN]
                pieces, at = [], 0
                for start, end in runs:
                    pieces.append(text[at:start])
                    at = end
                kept = b"".join([*pieces, text[at:]])
                rows.append((len(text), len(text) - len(kept), len(runs), kept))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return slim.join(removed, "doc_id", "left").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that every document repeats from earlier ones, and the digest of what is left."""
    found = without_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
