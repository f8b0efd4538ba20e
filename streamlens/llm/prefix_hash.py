"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text holds the polynomial hash of every prefix modulo a prime.  From
it the hash of any span follows in constant time, so spans compare without reading them and
the longest common extension of two places is found by binary search.

A fingerprint holds the length and hash of the whole text and, for every bin of hash values,
the smallest hash of its spans of eight characters (fewer in texts below 32 characters).  Equal texts have equal fingerprints; the
share of equal bins estimates how much of two texts is alike.

Null counts as the empty text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.tokens import mix
from streamlens.session import ship_package
from streamlens.tables import read_table

PRIME = (1 << 31) - 1
BASES = (911_382_323, 1_337_694_211)
SPAN, BINS = 8, 64
_LOW = np.uint64(PRIME)
_BITS = np.uint64(31)
_BLOCK = 1 << 16
_NONE = np.uint64(2**64 - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _fold(values: np.ndarray) -> np.ndarray:
    """Values below 2**63 to an equal remainder below 2**33."""
    return (values & _LOW) + (values >> _BITS)


def _reduce(values: np.ndarray) -> np.ndarray:
    """Values below 2**63 modulo the prime."""
    values = _fold(_fold(values))
    values[values >= _LOW] -= _LOW
    return values


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, dtype=np.uint64)
    done = 1
    while done < count:
        step = np.uint64(pow(base, done, PRIME))
        more = min(done, count - done)
        out[done:done + more] = _reduce(out[:more] * step)
        done += more
    return out


_UP = [_powers(b, _BLOCK) for b in BASES]
_DOWN = [_powers(pow(b, -1, PRIME), _BLOCK) for b in BASES]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)


def _powers_of(tables: list[np.ndarray], bases: tuple[int, ...], which: int, count: int) -> np.ndarray:
    """The first ``count`` powers; long texts extend the table block by block."""
    if count <= _BLOCK:
        return tables[which][:count]
    blocks, base = -(-count // _BLOCK), bases[which]
    return np.concatenate([
        _reduce(tables[which] * np.uint64(pow(base, k * _BLOCK, PRIME))) for k in range(blocks)])[:count]


class PrefixHash:
    """Hashes of all spans of one text, modulo one prime to one base."""

    def __init__(self, chars: np.ndarray, which: int = 0):
        self.which, self.base, self.size = which, BASES[which], len(chars)
        terms = _fold((chars + np.uint64(1)) * _powers_of(_UP, BASES, which, len(chars)))
        self.sums = np.zeros(len(chars) + 1, dtype=np.uint64)
        # Each term is below 2**33, so 2**30 of them add up without overflow.
        np.cumsum(terms, out=self.sums[1:])

    def span(self, start: int, end: int) -> int:
        """The hash of characters ``start`` to ``end`` (exclusive), wherever they stand."""
        gap = int(self.sums[end] - self.sums[start]) % PRIME
        return gap * pow(self.base, -start, PRIME) % PRIME

    def spans(self, width: int) -> np.ndarray:
        """The hashes of all spans of ``width`` characters."""
        count = self.size - width + 1
        gaps = self.sums[width:] - self.sums[:count]
        inverses = tuple(pow(b, -1, PRIME) for b in BASES)
        return _reduce(_fold(gaps) * _powers_of(_DOWN, inverses, self.which, count))

    def common_extension(self, start: int, other: PrefixHash, other_start: int) -> int:
        """How many characters from ``start`` on equal those of ``other`` from ``other_start`` on."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def _least_in_bins(hashes: np.ndarray) -> np.ndarray:
    """The smallest of sorted hashes in each bin of leading bits; all ones where there is none."""
    at = np.searchsorted(hashes, np.arange(BINS, dtype=np.uint64) << np.uint64(58))
    padded = np.append(hashes, _NONE)
    least = padded[at]
    return np.where(least >> np.uint64(58) == np.arange(BINS, dtype=np.uint64), least, _NONE)


def fingerprint(text: str | None) -> str:
    """The fingerprint of a text; no text counts as an empty one."""
    return fingerprint_and_prefixes(text or "")[0]


def fingerprint_and_prefixes(text: str) -> tuple[str, PrefixHash]:
    """Length and hash of the text, then four hex digits for each bin of span hashes; also its prefix hashes.

    The second and later occurrences of a span count as spans of their own, so that
    repetitive texts are weighed by their length.
    """
    chars = code_points(text)
    first = PrefixHash(chars)
    if not len(chars):
        return f"0-{0:016x}-{'0' * 4 * BINS}", first
    whole = (first.span(0, len(chars)) << 31) | PrefixHash(chars, 1).span(0, len(chars))
    hashes = np.sort((first.spans(max(1, min(SPAN, len(chars) // 4))) + np.uint64(1)) * _SPREAD)
    again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    least = _least_in_bins(hashes)
    if len(again):
        turn = (again - np.searchsorted(hashes, hashes[again])).astype(np.uint64)
        least = np.minimum(least, _least_in_bins(np.sort(mix(hashes[again] + turn))))
    # Bins without a span stay 0; 1 is added to the others so that they never are.
    digits = np.where(least == _NONE, 0, mix(least) % np.uint64(65535) + np.uint64(1)).astype(">u2")
    return f"{len(chars)}-{whole:016x}-{digits.tobytes().hex()}", first


def likeness(one: str, other: str) -> float:
    """Share of common spans that two fingerprints suggest: 1 for equal texts, 0 for unlike ones."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x.rpartition("-")[2]), dtype=">u2") for x in (one, other))
    used = (a > 0) | (b > 0)
    alike = float(((a == b) & used).sum() / max(1, used.sum()))
    return 2 * alike / (1 + alike)  # from shared among all spans to shared in each text


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of the following text."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def with_following(docs: DataFrame) -> DataFrame:
    """Deal documents into stretches of consecutive ids, each ending with its successor.

    Returns ``stretch``, ``extra``, ``doc_id`` and ``text``.  ``extra`` marks the copy of the
    next stretch's first document (after the last stretch: the very first one).  Only ids
    are read to place the cuts, and texts are shuffled once.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    quantiles = docs.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.25 / parts)
    cuts = np.unique(np.array(quantiles, dtype=np.int64))

    @F.pandas_udf("int")
    def stretch_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(), side="right").astype(np.int32))

    dealt = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    # One row for each stretch, whatever the size of the table.
    heads = dealt.select("doc_id", stretch_of("doc_id").alias("stretch")).groupBy("stretch").agg(F.min("doc_id"))
    firsts = sorted((row[1], row[0]) for row in heads.collect())
    copied_to = {first: firsts[k - 1][1] for k, (first, _) in enumerate(firsts)}

    @F.pandas_udf("array<int>")
    def places_of(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, ids.to_numpy(), side="right")
        return pd.Series([[s, copied_to[i]] if i in copied_to else [s] for i, s in zip(ids, own.tolist())])

    return dealt.select(F.posexplode(places_of("doc_id")).alias("extra", "stretch"), "doc_id", "text").select(
        "stretch", (F.col("extra") == 1).alias("extra"), "doc_id", "text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text, whose last half comes from the next document.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited``, ``near_next`` and ``same_start``, the number of characters with which both the
    document and its edited text begin.  Rows without an id are left out, as they have no
    successor; rows that share an id follow each other by text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double, same_start long")
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the document that waits for its successor
        for batch in batches:
            out = []
            for stretch, extra, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                mark, prefixes = fingerprint_and_prefixes(text)
                if held and held[0] == stretch:
                    _, before_id, before, before_mark, before_prefixes = held
                    changed = edited(before, text)
                    changed_mark, changed_prefixes = fingerprint_and_prefixes(changed)
                    digest = hashlib.sha256(changed.encode("utf-8")).hexdigest()
                    out.append((before_id, len(before), digest, before_mark, changed_mark,
                                likeness(before_mark, changed_mark), likeness(before_mark, mark),
                                before_prefixes.common_extension(0, changed_prefixes, 0)))
                # Of a repeated first document only one copy serves as the successor.
                held = None if extra else (stretch, doc_id, text, mark, prefixes)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)

    order = ["stretch", "extra", "doc_id", "text"]
    return with_following(docs).repartition("stretch").sortWithinPartitions(*order).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and with the next document."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
