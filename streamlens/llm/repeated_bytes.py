"""Remove every passage of 50 bytes or more that stands in an earlier document, too.

The corpus is parsed into phrases at triggers of a rolling hash: of the places inside a 50-byte
string, the one with the smallest hash.  Equal strings have their trigger at the same place, so they
lie in phrases with the same trigger.  A phrase reaches 49 bytes into the next one, which is as far
as the order of the parse can matter to a string of 50 bytes.

Only phrases whose trigger occurs in several documents can repeat; first the triggers alone are
exchanged to find them.  Each distinct phrase enters the dictionary once, with its smallest document
id.  The dictionary is dealt out and sorted by trigger; within a trigger its suffixes are sorted by
their first 50 bytes, and each run of equal ones gets its smallest document id.  Most triggers have a
single distinct phrase, whose suffixes need no sorting.  Exact copies of a text are settled beforehand.

All exchanges are rows of fixed size or of one phrase, at most one for each phrase of a block, and
Spark sorts them with spilling, so neither their number per block nor a task's memory grows with the
corpus.  The strings of a trigger with very many phrases are compared one by one, as rows of their own.

Texts travel in compressed blocks.  Null and empty texts have no bytes, and an empty table gives an
empty result.  Ids should be unique; rows without one are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.tokens import mix
from streamlens.session import checkpoint_root, ship_package
from streamlens.tables import read_table

#: Bytes of a repeated string, and of the trigger inside it.
LENGTH, TRIGGER = 50, 20
#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20
#: Phrases whose suffixes are sorted at a time.
CHUNK = 1 << 16
#: Phrases of one trigger that are sorted together; the strings of a trigger with more are compared one by one.
CROWD = 1 << 15
#: Slots that the copies of one text, or of a very common string, are dealt into.
COPY_SLOTS = 16
_ODD = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(23).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all strings of ``width`` bytes, put together from powers of two."""
    count = len(data) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total, done = np.zeros(count, dtype=np.uint64), 0
    part, size = _VALUES[data], 1
    while True:
        if width & size:
            total = total * np.uint64(pow(_ODD, size, 2**64)) + part[done:done + count]
            done += size
        if 2 * size > width:
            return mix(total)
        part = part[:-size] * np.uint64(pow(_ODD, size, 2**64)) + part[size:]
        size *= 2


def phrases(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parse texts that lie one after the other and end at ``ends``.

    Returns for each phrase its first string's place, the number of its strings and the hash
    of its trigger.  No string crosses the end of a text.
    """
    hashes = window_hashes(data, TRIGGER)
    reach, count = LENGTH - TRIGGER + 1, len(data) - LENGTH + 1
    if count <= 0:
        return (np.empty(0, dtype=np.int64),) * 2 + (np.empty(0, dtype=np.uint64),)
    place_bits = np.uint64(max(1, int(len(data)).bit_length()))
    # Hash first, then place: the least value is the leftmost of the smallest hashes.
    least = (hashes >> place_bits << place_bits) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= reach:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:count], least[reach - size:reach - size + count])
    inside = np.ones(count, dtype=bool)
    for end in ends[:-1].tolist():
        inside[max(0, end - LENGTH + 1):end] = False
    first = inside.copy()
    first[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(first)
    strings = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else starts
    return starts, strings, hashes[(least[starts] & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)]


def _unpack(row: dict) -> tuple[bytes, np.ndarray]:
    ends = np.frombuffer(row["ends"], dtype=np.int64)
    return pa.decompress(row["texts"], int(ends[-1]), "zstd", asbytes=True), ends


def _trigger_keys(hashes: np.ndarray) -> np.ndarray:
    """48 bits of each trigger's hash: triggers that share them by chance only cost time."""
    return (hashes >> np.uint64(16)).view(np.int64)


def pack_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of whole documents: ``block``, ``ids``, ``ends`` and compressed ``texts``."""
    slim = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 33, [], [], 0
        codec = pa.Codec("zstd", compression_level=9)

        def packed() -> pa.RecordBatch:
            ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
            return pa.RecordBatch.from_pydict({
                "block": [number], "ids": [np.array(ids, dtype=np.int64).tobytes()], "ends": [ends.tobytes()],
                "texts": [codec.compress(b"".join(texts), asbytes=True)]})

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text = text or b""
                if texts and size + len(text) > BLOCK_BYTES:
                    yield packed()
                    number, ids, texts, size = number + 1, [], [], 0
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
        if texts:
            yield packed()

    return slim.mapInArrow(run, "block long, ids binary, ends binary, texts binary")


def block_triggers(blocks: DataFrame) -> DataFrame:
    """Each block's distinct triggers, the number of their ``phrases``, and 1 or 2 (several) for its ``texts`` with it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                texts, ends = _unpack(row)
                starts, _, hashes = phrases(np.frombuffer(texts, dtype=np.uint8), ends)
                hashes = _trigger_keys(hashes)
                order = np.argsort(hashes, kind="stable")
                ranked, text = hashes[order], np.searchsorted(ends, starts, side="right")[order]
                heads = np.flatnonzero(np.diff(ranked, prepend=~ranked[:1]) != 0)
                after = np.append(heads[1:], len(ranked))[:len(heads)]
                yield pa.RecordBatch.from_pydict({
                    "trigger": ranked[heads], "block": np.full(len(heads), row["block"]),
                    "phrases": (after - heads).astype(np.int32), "texts": 1 + (text[heads] < text[after - 1]).astype(np.int32)})

    return blocks.mapInArrow(run, "trigger long, block long, phrases int, texts int")


def shared_triggers(blocks: DataFrame, crowd: int = CROWD) -> DataFrame:
    """For each block, its ``triggers`` that several texts have; those with over ``crowd`` phrases are in ``crowded``."""
    everywhere = Window.partitionBy("trigger")
    found = block_triggers(blocks).select(
        "trigger", "block", F.sum("texts").over(everywhere).alias("texts"), F.sum("phrases").over(everywhere).alias("phrases"))
    few = F.col("phrases") <= crowd
    return found.where("texts > 1").groupBy("block").agg(
        F.collect_list(F.when(few, F.col("trigger"))).alias("triggers"),
        F.collect_list(F.when(~few, F.col("trigger"))).alias("crowded"))


def known_phrases(blocks: DataFrame, triggers: DataFrame) -> DataFrame:
    """The phrases of each block that have one of its ``triggers``.

    A distinct phrase is given where the block's smallest document id has it.  Where others of the
    block have it again, all its strings repeat: such rows have their ``mask`` already, no
    ``phrase`` or ``owner``, and one number of the block for a trigger.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                texts, ends = _unpack(row)
                data, ids = np.frombuffer(texts, dtype=np.uint8), np.frombuffer(row["ids"], dtype=np.int64)
                starts, strings, hashes = phrases(data, ends)
                known, hashes = np.sort(np.array(row["triggers"], dtype=np.int64)), _trigger_keys(hashes)
                keep = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
                starts, strings, hashes = starts[keep], strings[keep], hashes[keep]
                size = strings + LENGTH - 1
                edges = np.concatenate(([0], np.cumsum(size)))
                places = np.arange(edges[-1]) + np.repeat(starts - edges[:-1], size)
                phrase = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data[places])])
                code = phrase.dictionary_encode().indices.to_numpy()
                owner = ids[np.searchsorted(ends, starts, side="right")]
                least = np.full(len(starts), np.iinfo(np.int64).max)
                np.minimum.at(least, code, owner)
                again = owner > least[code]
                aside = _trigger_keys(mix(np.array([row["block"]], dtype=np.uint64)))[0]
                for chosen, settled in ((np.flatnonzero(~again), False), (np.flatnonzero(again), True)):
                    count = len(chosen)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(count, aside) if settled else hashes[chosen]),
                        pa.nulls(count, pa.binary()) if settled else phrase.take(pa.array(chosen)).cast(pa.binary()),
                        pa.array(np.full(count, row["block"])), pa.array(starts[chosen].astype(np.int32)),
                        pa.nulls(count, pa.int64()) if settled else pa.array(owner[chosen]),
                        pa.array(((1 << strings[chosen]) - 1).astype(np.int32)) if settled else pa.nulls(count, pa.int32())],
                        ["trigger", "phrase", "block", "place", "owner", "mask"])

    return blocks.join(triggers, "block").mapInArrow(
        run, "trigger long, phrase binary, block long, place int, owner long, mask int")


def sort_suffixes(data: np.ndarray, starts: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes of phrases by their first 50 bytes.

    Returns the order, and where in it each run of equal ones begins.
    """
    at = np.arange(strings.sum()) + np.repeat(starts - np.cumsum(strings) + strings, strings)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at].view(f"S{LENGTH}").ravel()
    order = np.argsort(suffixes)
    ranked = suffixes[order]
    return order, np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))


def repeated_strings(found: pa.Table) -> pa.Table:
    """``block``, ``place`` and ``mask`` of phrases: a bit for each string that a smaller document id has, too.

    ``found`` has all phrases of its triggers.
    """
    dictionary = found.column("phrase").combine_chunks().cast(pa.large_binary()).dictionary_encode()
    code, owner = dictionary.indices.to_numpy(), found.column("owner").to_numpy()
    _, edges, data = dictionary.dictionary.buffers()
    edges = np.frombuffer(edges, dtype=np.int64)[:len(dictionary.dictionary) + 1]
    strings = np.diff(edges) - LENGTH + 1
    first = np.full(len(strings), np.iinfo(np.int64).max)
    np.minimum.at(first, code, owner)
    trigger = np.empty(len(strings), dtype=np.int64)
    trigger[code] = found.column("trigger").to_numpy()
    _, group, phrases_of = np.unique(trigger, return_inverse=True, return_counts=True)
    several = np.flatnonzero(phrases_of[group] > 1)
    earlier = np.zeros(len(strings), dtype=np.int64)
    if len(several):
        number = strings[several]
        order, heads = sort_suffixes(np.frombuffer(data, dtype=np.uint8), edges[several], number)
        holder = np.repeat(first[several], number)
        least = np.empty_like(holder)
        least[order] = np.repeat(np.minimum.reduceat(holder[order], heads), np.diff(np.append(heads, len(order))))
        begin = np.cumsum(number) - number
        turn = np.arange(len(holder)) - np.repeat(begin, number)
        earlier[several] = np.add.reduceat((least < holder).astype(np.int64) << turn, begin)
    mask = np.where(owner > first[code], (1 << strings[code]) - 1, earlier[code]).astype(np.int32)
    return found.select(["block", "place"]).append_column("mask", pa.array(mask)).filter(pa.array(mask != 0))


def _whole_triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut rows in the order of their triggers into tables that part no trigger."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        if len(held) >= CHUNK:
            triggers = held.column("trigger").to_numpy()
            cut = int(np.searchsorted(triggers, triggers[-1]))
            yield held.slice(0, cut)
            held = held.slice(cut)
    if held is not None:
        yield held


def dictionary_repeats(found: DataFrame) -> DataFrame:
    """Marks for the phrases of :func:`known_phrases`: ``block``, ``place`` and ``mask``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_triggers(batches):
            settled = table.column("mask").is_valid()
            yield from table.filter(settled).select(["block", "place", "mask"]).to_batches()
            phrases_left = table.filter(table.column("mask").is_null())
            if len(phrases_left):
                yield from repeated_strings(phrases_left).to_batches()

    return found.repartition("trigger").sortWithinPartitions("trigger").mapInArrow(run, "block long, place int, mask int")


def crowded_repeats(found: DataFrame) -> DataFrame:
    """The same marks, with every string a row: for triggers that have too many phrases for a task."""
    turns = F.sequence(F.lit(0), F.octet_length("phrase") - LENGTH)
    each = found.where("mask IS NULL").select(
        "block", "place", "owner", F.posexplode(F.transform(turns, lambda k: F.substring("phrase", k + 1, F.lit(LENGTH)))).alias("turn", "string"))
    least = each.groupBy("string").agg(F.min("owner").alias("least"), F.max("owner").alias("last")).where("least < last")
    # A string that very many phrases have looks up its least id in several slots.
    slots = least.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(COPY_SLOTS - 1))))
    dealt = each.withColumn("slot", F.pmod(F.xxhash64("block", "place"), F.lit(COPY_SLOTS)).cast("int"))
    marks = dealt.join(slots, ["string", "slot"]).where("owner > least").groupBy("block", "place").agg(
        F.sum(F.expr("shiftleft(1, turn)")).cast("int").alias("mask"))
    return marks.unionByName(found.where("mask IS NOT NULL").select("block", "place", "mask"))


def without_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every document."""
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    whole = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = docs.where("doc_id IS NOT NULL")
    size = F.octet_length(whole).cast("long")
    keyed = docs.select("doc_id", size.alias("n_bytes"), F.unhex(F.sha2(whole, 256)).alias("digest"),
                        F.when(size < LENGTH, whole).otherwise(F.lit(b"")).alias("kept"))
    firsts = keyed.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Copies look up their first in one of several slots, so that a large group is not one task's work.
    slots = firsts.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(COPY_SLOTS - 1))))
    dealt = keyed.withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_SLOTS)).cast("int"))
    copies = dealt.join(slots, ["digest", "slot"]).where(F.col("doc_id") > F.col("first")) \
        .select("doc_id", "n_bytes", "kept").checkpoint()

    blocks = pack_blocks(docs.join(copies.select("doc_id"), "doc_id", "left_anti")).checkpoint()
    shared = shared_triggers(blocks, crowd).checkpoint()
    marks = dictionary_repeats(known_phrases(blocks, shared.where("size(triggers) > 0").select("block", "triggers")))
    crowds = shared.where("size(crowded) > 0").select("block", F.col("crowded").alias("triggers"))
    if not crowds.isEmpty():
        marks = marks.unionByName(crowded_repeats(known_phrases(blocks, crowds).checkpoint()))
    by_block = marks.groupBy("block").agg(F.collect_list(F.struct("place", "mask")).alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, marks in zip(batch.select(["ids", "ends", "texts"]).to_pylist(), batch.column("marks")):
                texts, ends = _unpack(row)
                begins = np.zeros(len(texts) + LENGTH, dtype=np.int32)
                if marks.is_valid:
                    place, mask = (marks.values.field(k).to_numpy() for k in ("place", "mask"))
                    for turn in range(LENGTH - TRIGGER + 1):
                        begins[LENGTH + place[mask >> turn & 1 == 1] + turn] = 1
                begun = np.cumsum(begins)
                gone, data, start, out = begun[LENGTH:] > begun[:-LENGTH], np.frombuffer(texts, dtype=np.uint8), 0, []
                for doc_id, end in zip(np.frombuffer(row["ids"], dtype=np.int64).tolist(), ends.tolist()):
                    mask = gone[start:end]
                    spans = int((np.diff(mask.astype(np.int8), prepend=0) == 1).sum())
                    out.append((doc_id, end - start, int(mask.sum()), spans, data[start:end][~mask].tobytes()))
                    start = end
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kept = blocks.join(by_block, "block", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    # An earlier copy covers a whole text, unless it is shorter than the strings that count.
    covered = F.col("n_bytes") >= LENGTH
    settled = copies.select("doc_id", "n_bytes", F.when(covered, F.col("n_bytes")).otherwise(0).alias("n_removed"),
                            covered.cast("long").alias("n_spans"), "kept")
    return kept.unionByName(settled)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that an earlier one has, too, and the digest of what is left."""
    found = without_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
