"""Find stretches of words that repeat with a period, and keep their first period only.

Words are appended to a text one by one or in groups, and squares (a stretch followed by its copy) are caught online.
Each completed block of a power of two of words has a catcher.  When appended words end with a copy of the
block, between one and two block lengths after it, the two places are compared word by word in both
directions.  A match that later words extend stays open; squares of one period that touch are thus one run.
A run of four periods or more always holds a whole block and its copy, so none is missed.

Words are separated by ASCII white space and compared exactly.  Null and empty texts have no words and no runs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.tokens import mix
from streamlens.session import ship_package

#: Times that a run holds its period at least, and words that it has at least.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Words of a text that are appended at a time.
GROUP = 1 << 17
_BASE = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=32)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        factors = np.full(count, base, dtype=np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


class SquareCatchers:
    """The runs of a growing sequence of word numbers."""

    def __init__(self) -> None:
        self.words = np.empty(0, dtype=np.int64)
        self.sums = np.zeros(1, dtype=np.uint64)  # prefix sums of words weighted by place
        self.open: dict[int, int] = {}  # period to start, for matches that reach the last word
        self.closed: dict[tuple[int, int], int] = {}  # start and end to period

    def _matching(self, start: int, period: int, step: int) -> int:
        """How many words from ``start`` on, in the direction of ``step``, equal those a period later."""
        ahead = self.words[period:]
        own = self.words[:len(ahead)]
        own, ahead = (own[start:], ahead[start:]) if step > 0 else (own[:start + 1][::-1], ahead[:start + 1][::-1])
        done, size = 0, 64
        while done < len(own):
            differ = own[done:done + size] != ahead[done:done + size]
            if differ.any():
                return done + int(differ.argmax())
            done, size = done + size, 2 * size
        return len(own)

    def _keep(self, start: int, end: int, period: int) -> None:
        """Close a match; of the periods of one run the smallest counts."""
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
            self.closed[start, end] = min(period, self.closed.get((start, end), period))

    def _inside_runs(self, starts: np.ndarray, ends: np.ndarray, most: int) -> np.ndarray:
        """Whether each span lies in a known run with a period below ``most``."""
        total = len(self.words)
        runs = [span for span, period in self.closed.items() if period < most]
        runs += [(s, total) for p, s in self.open.items() if p < most and total - s >= LEAST_PERIODS * p]
        if not runs:
            return np.zeros(len(starts), dtype=bool)
        first, last = np.array(sorted(runs)).T
        reach = np.append(np.maximum.accumulate(last), 0)
        return reach[np.searchsorted(first, starts, side="right") - 1] >= ends

    def _copies(self, size: int, old: int) -> tuple[np.ndarray, np.ndarray]:
        """Completed blocks of ``size`` words of which words after the first ``old`` complete a copy, and its place."""
        places = np.arange(max(size, old - size + 1), len(self.words) - size + 1)
        if not len(places):
            return places, places
        _, back = _powers(1 << int(len(self.words)).bit_length())
        row = places // size - 1
        blocks = np.arange(row[0], row[-1] + 1) * size
        found = (self.sums[places + size] - self.sums[places]) * back[places]
        asked = (self.sums[blocks + size] - self.sums[blocks]) * back[blocks]
        same = found == asked[row - row[0]]
        return row[same] * size, places[same]

    def append(self, words: np.ndarray) -> None:
        old = len(self.words)
        self.words = np.concatenate((self.words, words))
        total = len(self.words)
        forth, _ = _powers(1 << total.bit_length())
        weighted = mix(words.astype(np.uint64) + np.uint64(1)) * forth[old:total]
        self.sums = np.concatenate((self.sums, self.sums[-1] + np.cumsum(weighted, dtype=np.uint64)))
        for period, start in list(self.open.items()):
            end = old + self._matching(old - period, period, 1)
            if end < total:
                del self.open[period]
                self._keep(start, end, period)
        size = 1
        while LEAST_PERIODS * size <= total:
            blocks, copies = self._copies(size, old)
            if len(blocks):
                # A longer period inside a run of a shorter one is a multiple of it.
                new = ~self._inside_runs(blocks, copies + size, size)
                self._catch(blocks[new], copies[new])
            size *= 2

    def _catch(self, blocks: np.ndarray, copies: np.ndarray) -> None:
        reached: dict[int, int] = {}
        for block, copy in zip(blocks.tolist(), copies.tolist()):
            period = copy - block
            if period in self.open or block < reached.get(period, 0):
                continue
            ahead = self._matching(block, period, 1)
            start, end = block - self._matching(block - 1, period, -1) if block else 0, copy + ahead
            reached[period] = block + ahead
            if end == len(self.words):
                self.open[period] = start
            else:
                self._keep(start, end, period)

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and period of the runs among the words so far, in order."""
        found = SquareCatchers()
        found.closed = dict(self.closed)
        for period, start in self.open.items():
            found._keep(start, len(self.words), period)
        return sorted((start, end - start, period) for (start, end), period in found.closed.items())


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of each run of a text's words."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)
    catchers = SquareCatchers()
    for first in range(0, len(ids), GROUP):
        catchers.append(ids[first:first + GROUP])
    return catchers.runs()


def first_periods(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that repeat a run's first period."""
    if not runs:
        return words
    drop = np.zeros(len(words), dtype=bool)
    for start, length, period in runs:
        drop[start + period:start + length] = True
    return [words[k] for k in np.flatnonzero(~drop).tolist()]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, its ``runs`` (start, length and period) and the ``collapsed`` text.

    The collapsed text has one space between words.  Rows are treated one by one, so repeated ids, null ids and
    empty tables need no rule of their own.
    """
    ship_package(docs.sparkSession)
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in batch.column(1).to_pylist():
                words = (text or "").encode().split()  # bytes are split at ASCII white space only
                runs = find_runs(words) if len(words) >= LEAST_WORDS else []
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                texts.append(b" ".join(first_periods(words, runs)).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, run_type), pa.array(texts, pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per row: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of equal length the first counts, then the one with the smallest period.
    """
    line = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("back"), (-r.period).alias("less"))))
    rows = collapse_runs(docs).withColumn("longest", longest)
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"), "longest.length",
        (-F.col("longest.less")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.less")).cast("long").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(line, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
