"""Byte-level BPE tokens of whole texts, encoded and decoded by DuckDB inside each Spark task.

A text is cut into words by the tokenizer's split pattern.  A word starts as one row per byte; a
recursive query joins neighbouring rows with the merge table, contracts each word's leftmost pair of the
smallest rank, and stops when no pair is left.  Decoding joins ids with the vocabulary and puts the
bytes together in order.  Words repeat, so a worker process keeps those it knows and only asks for new ones.

Ids are packed as little-endian unsigned 32-bit integers, the layout of token files for training.
Null and empty texts have no ids.  Repeated rows, and rows without an id, are encoded like any other.
The vocabulary is a file of base64 tokens and ranks, one per line, in the layout of the tiktoken library.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
import re
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import ship_package
from streamlens.tables import read_table

#: How texts are cut into words before pairs are merged.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Words, or runs of ids, in one query.
QUERY_WORDS = 1 << 15
#: Bytes from which a word (say, a million spaces) is contracted with a heap: the query takes a step for each merge.
LONG_WORD = 256
#: Pieces of text that a worker process keeps.
MOST_KNOWN = 600_000
#: Characters of text that are encoded together.
SLICE_CHARS = 4 << 20

_GAP = re.compile(r"\s ")
_CUT = re.compile(r"(?<!\s) ")
_WORDS = regex.compile(SPLIT_PATTERN)

# A row's place is its word's number and, in the lower 20 bits, its first byte in the word.  A merge packs
# the merged id, which is also its rank, with the offsets of both rows, so the least one is the leftmost of least rank.
_CONTRACT = """
WITH RECURSIVE steps(place, id, done) AS (
    SELECT place, id, false FROM word_bytes
    UNION ALL (
        WITH pairs AS (
            SELECT place, id, lead(id) OVER by_place AS next_id, lead(place) OVER by_place AS next_place
            FROM steps WHERE NOT done WINDOW by_place AS (ORDER BY place)),
        ranked AS MATERIALIZED (
            SELECT place, pairs.id, (merged << 40) | ((place & 1048575) << 20) | (next_place & 1048575) AS merge
            FROM pairs LEFT JOIN merges ON pair = CASE WHEN place >> 20 = next_place >> 20 THEN (pairs.id << 20) | next_id END),
        best AS (SELECT place >> 20 AS word, min(merge) AS merge FROM ranked GROUP BY ALL)
        SELECT place, CASE WHEN place & 1048575 = (best.merge >> 20) & 1048575 THEN best.merge >> 40 ELSE id END, best.merge IS NULL
        FROM ranked JOIN best ON place >> 20 = word
        WHERE best.merge IS NULL OR place & 1048575 <> best.merge & 1048575))
SELECT place >> 20 AS word, id FROM steps WHERE done ORDER BY place
"""
# One thread aggregates the rows in the order in which they come, which is faster than an order in string_agg.
_DECODE = """
SELECT text, string_agg(bytes, '') AS bytes
FROM (SELECT text, place, bytes FROM text_ids JOIN vocabulary USING (id) ORDER BY place) GROUP BY text
"""


def _numbered(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items laid end to end: each element's item, and its place in the item."""
    items = np.repeat(np.arange(len(lengths)), lengths)
    return items, np.arange(len(items)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class Codec:
    """Encodes and decodes with one vocabulary; ``vocabulary`` is the content of its file."""

    def __init__(self, vocabulary: bytes):
        pairs = (line.split() for line in vocabulary.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.known: dict[str, dict[str, bytes]] = {"": {}, " ": {}}
        self.duck = duckdb.connect(config={"threads": 1, "memory_limit": "512MB", "temp_directory": ""})
        merges = [(self.ranks[t[:k]] << 20 | self.ranks[t[k:]], rank) for t, rank in self.ranks.items()
                  for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks]
        self._table("merge_rows", pair=[m[0] for m in merges], merged=[m[1] for m in merges])
        self.duck.execute("CREATE TABLE merges AS SELECT * FROM merge_rows")
        # Each byte is the character with its number, as DuckDB joins text only.
        self._table("token_rows", id=list(self.tokens), bytes=[t.decode("latin-1") for t in self.tokens.values()])
        self.duck.execute("CREATE TABLE vocabulary AS SELECT * FROM token_rows")

    def _table(self, name: str, **columns) -> None:
        self.duck.register(name, pa.table(columns))

    def _contract_long(self, word: bytes) -> bytes:
        """The ids of one word, by a heap of its pairs."""
        ids = self.byte_ids[np.frombuffer(word, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(ids):
                a, b = ids[i], ids[after[i]]
                merged = self.ranks.get(self.tokens[a] + self.tokens[b])
                if merged is not None:
                    heapq.heappush(heap, (merged, i, a, b))

        for i in range(len(ids)):
            offer(i)
        while heap:
            merged, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # one of the two was merged since
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return np.array([i for i in ids if i >= 0], dtype="<u4").tobytes()

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The packed ids of distinct words; one that is a token as a whole isn't taken apart."""
        found: dict[str, bytes] = {}
        open_words: list[tuple[str, bytes]] = []
        for word in words:
            data = word.encode()
            if data in self.ranks:
                found[word] = self.ranks[data].to_bytes(4, "little")
            elif len(data) >= LONG_WORD:
                found[word] = self._contract_long(data)
            else:
                open_words.append((word, data))
        for first in range(0, len(open_words), QUERY_WORDS):
            some = open_words[first:first + QUERY_WORDS]
            item, offset = _numbered(np.array([len(data) for _, data in some]))
            joined = np.frombuffer(b"".join(data for _, data in some), dtype=np.uint8)
            self._table("word_bytes", place=item << 20 | offset, id=self.byte_ids[joined])
            rows = self.duck.sql(_CONTRACT).to_arrow_table()
            ids = rows["id"].to_numpy().astype("<u4").tobytes()
            ends = (4 * np.cumsum(np.bincount(rows["word"].to_numpy(), minlength=len(some)))).tolist()
            found.update((word, ids[a:b]) for (word, _), a, b in zip(some, [0, *ends], ends))
        return found

    def _learn(self, lead: str, pieces: set[str]) -> None:
        """Encode the pieces that aren't known yet; each stands after ``lead``."""
        known = self.known[lead]
        if len(known) > MOST_KNOWN:
            known.clear()
        new = pieces - known.keys()
        cut = {p: [lead + p] if p.isalpha() else _WORDS.findall(lead + p) for p in new}
        words = self.encode_words(list({word for parts in cut.values() for word in parts}))
        known.update((p, b"".join([words[word] for word in parts])) for p, parts in cut.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text.

        A space that no white space precedes always begins a word, so texts are first cut there.
        """
        cut = [_CUT.split(text) if _GAP.search(text) else text.split(" ") for text in texts]
        self._learn("", {pieces[0] for pieces in cut})
        self._learn(" ", set().union(*(pieces[1:] for pieces in cut)))
        first, later = self.known[""], self.known[" "]
        return [first[pieces[0]] + b"".join([later[p] for p in pieces[1:]]) for pieces in cut]

    def decode(self, packed: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        text, place = _numbered(np.array([len(ids) // 4 for ids in packed]))
        self._table("text_ids", text=text, place=np.arange(len(place)), id=np.frombuffer(b"".join(packed), dtype="<u4").astype(np.int64))
        decoded = dict(zip(*(column.to_pylist() for column in self.duck.sql(_DECODE).to_arrow_table().columns)))
        return [decoded.get(k, "").encode("latin-1") for k in range(len(packed))]


@functools.lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> Codec:
    """One codec for all tasks of a worker process."""
    return Codec(vocabulary)


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    first, chars = 0, 0
    for k, text in enumerate(texts):
        if chars and chars + len(text) > SLICE_CHARS:
            yield first, k
            first, chars = k, 0
        chars += len(text)
    if first < len(texts):
        yield first, len(texts)


def tokenize(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode ``text`` and decode it again: ``doc_id``, ``ids`` and ``decoded`` (both binary).

    The vocabulary is read here and sent with the function; its size doesn't depend on the corpus.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary_path, "rb") as file:
        vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for first, end in _slices(texts):
                ids = own.encode(texts[first:end])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(ids, pa.binary()), pa.array(own.decode(ids), pa.binary())],
                    ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Number and digests of every document's token ids, and the digest of the text decoded from them."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return tokenize(read_table(spark, data_dir, "documents"), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
