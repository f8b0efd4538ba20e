"""Mix sources to target weights by fitting exact token budgets.

Each source gets a target number of words.  Whole passes over a source are taken first;
the rest of its target is a subset-sum problem over the exact document lengths.  Documents
are counted by length, a share of every length is taken so that the mix looks like the
source, and a bounded knapsack over the documents left fills the rest as far as any mix can.
Which documents of a length are taken follows from a seeded hash of the document id.

Null texts have no words.  A null source is a source of its own, ordered last.  Equal rows
are interchangeable, so results do not depend on their order.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.row_keys import ROW, with_row_key
from streamlens.session import checkpoint_root, ship_package
from streamlens.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words, and copies of a document at most.
SHARE, MOST_COPIES = 1.5, 2
#: Words that the knapsack fits at first, at least.
FIT_WORDS = 2048


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Weights repeat along the sources in code-point order.  Targets share ``share`` of all
    words by weight; what would exceed ``most`` times a source's size is shared anew
    among the others until none is above.
    """
    parts = sources.repartitionByRange(sources.sparkSession.sparkContext.defaultParallelism,
                                       F.asc_nulls_last("source"))
    placed = (
        parts.sortWithinPartitions(F.asc_nulls_last("source"))
        .withColumn("place", F.monotonically_increasing_id()).checkpoint()
    )
    # One row for each partition: how many sources come before it.
    part, offsets, before = F.shiftright("place", 33), {}, 0
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        offsets[row["part"]] = before - (row["part"] << 33)
        before += row["count"]
    if not offsets:
        return placed.select("source", "source_size", F.lit(0.0).alias("target"))
    shift = F.create_map(*(F.lit(x) for pair in offsets.items() for x in pair))
    turn = (F.col("place") + shift[part]) % len(weights)
    weighted = placed.withColumn("weight", F.array(*(F.lit(float(w)) for w in weights))[turn.cast("int")])

    full = F.col("source_size") * float(most)
    level = 0.0  # words for each unit of weight
    while True:
        capped = F.col("weight") * level >= full
        row = weighted.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(capped, full).otherwise(0.0)).alias("capped"),
            F.sum(F.when(~capped, F.col("weight")).otherwise(0.0)).alias("weight"),
        ).first()
        if not row["weight"]:
            break
        raised = (row["words"] * share - row["capped"]) / row["weight"]
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return weighted.select("source", "source_size", F.least(full, F.col("weight") * level).alias("target"))


def _share(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """A proportional share of every length, from the longest down, of at most ``budget`` words."""
    words, taken = sizes * counts, np.zeros(len(sizes), dtype=np.int64)
    rate, goal, used = max(0, budget) / max(1, int(words.sum())), 0.0, 0
    for k, size in enumerate(sizes.tolist()):
        goal += rate * words[k]
        taken[k] = min(counts[k], max(0, int((goal - used) // size)))
        used += int(taken[k]) * size
    return taken


def _fill(sizes: np.ndarray, free: np.ndarray, left: int) -> tuple[np.ndarray, int]:
    """Bounded knapsack: documents with the largest reachable sum up to ``left``, and what it misses."""
    reached = np.zeros(left + 1, dtype=bool)
    reached[0] = True
    made_by = np.full(left + 1, -1, dtype=np.int32)  # the length whose copy completes a sum
    for k in np.flatnonzero((sizes <= left) & (free > 0)):
        if reached[left]:
            break
        size, most = int(sizes[k]), int(min(free[k], left // sizes[k]))
        now, copies = reached.copy(), 0
        while copies < most:
            more = min(copies + 1, most - copies)
            now[more * size:] |= now[:-more * size]
            copies += more
        made_by[now & ~reached] = k
        reached = now
    at = left - int(reached[::-1].argmax())
    missed, chosen = left - at, np.zeros(len(sizes), dtype=np.int64)
    while at:
        chosen[made_by[at]] += 1
        at -= int(sizes[made_by[at]])
    return chosen, missed


def fit_counts(sizes: np.ndarray, counts: np.ndarray, budget: int, fit_words: int = FIT_WORDS) -> np.ndarray:
    """How many documents of each length to take for the largest sum of words up to ``budget``.

    ``sizes`` are distinct and positive.  A proportional share of every length is taken, and the
    knapsack fills the words kept back: at first ``fit_words`` or the longest document, then
    twice as many each time, until it meets the budget or no mix can come closer.

    The share misses the budget by less than the longest length L.  Put in the right order, the
    changes from it to the best mix keep their running sum within 2L values; a value met twice
    encloses changes that can be left out.  So fewer than 2L documents of a length need to change.
    """
    if not len(sizes):
        return np.zeros(0, dtype=np.int64)
    order = np.argsort(-sizes)
    unit = int(np.gcd.reduce(sizes))
    sizes, counts = sizes[order] // unit, counts[order]
    budget = int(min(max(0, budget) // unit, (sizes * counts).sum()))
    share, longest = _share(sizes, counts, budget), int(sizes[0])
    settled = np.maximum(0, share - 2 * longest)
    back = max(fit_words // unit, longest)
    while True:
        taken = np.clip(_share(sizes, counts, budget - back), settled, share)
        chosen, missed = _fill(sizes, counts - taken, budget - int((taken * sizes).sum()))
        if not missed or (taken == settled).all():
            break
        back *= 2
    result = np.empty_like(taken)
    result[order] = taken + chosen
    return result


def mix_documents(sized: DataFrame, *, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                  most: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """Copies of each document that the mix takes.

    ``sized`` has ``doc_id``, ``source`` and ``size``.  Returns those columns with
    ``source_size``, ``target`` (its source's) and ``copies``, from 0 to ``most``.
    """
    spark = sized.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    sized = sized.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")).checkpoint()
    # Documents of one length are dealt into slots by hash, so that no task gets a whole length.
    slots = max(16, int(sized.count() ** 0.5))
    order = F.xxhash64(F.lit(seed), "doc_id")
    dealt = sized.withColumn("order", order).withColumn("slot", F.pmod("order", F.lit(slots)))
    keys = ["source", "size", "slot"]
    held = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("held")).checkpoint()

    lengths = held.groupBy("source", "size").agg(F.sum("held").alias("n"))
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sources, weights, share, most).checkpoint()

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        sizes, counts = rows["size"].to_numpy(), rows["n"].to_numpy()
        words = int(rows["source_size"].iloc[0])
        target = round(float(rows["target"].iloc[0]))
        passes = min(most, target // words) if words else 0
        some = sizes > 0
        extra = np.zeros(len(rows), dtype=np.int64)
        extra[some] = fit_counts(sizes[some], counts[some], target - passes * words if passes < most else 0)
        return rows[["source", "size", "source_size", "target"]].assign(passes=passes, extra=extra)

    same_source = F.col("l.source").eqNullSafe(F.col("t.source"))
    plan = (
        lengths.alias("l").join(targets.alias("t"), same_source)
        .select("l.source", "l.size", "l.n", "t.source_size", "t.target")
        .groupBy("source")  # one row for each distinct length, not for each document
        .applyInPandas(fit, "source string, size long, source_size long, target double, passes long, extra long")
    )
    earlier = Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    quota = (
        held.withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0))).alias("h")
        .join(plan.alias("p"), F.col("h.source").eqNullSafe(F.col("p.source")) & (F.col("h.size") == F.col("p.size")))
        .select("h.source", "h.size", "h.slot", "source_size", "target", "passes",
                (F.col("extra") - F.col("before")).alias("quota"))
    )
    ranked = dealt.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy("order", "doc_id")))
    same = F.col("d.source").eqNullSafe(F.col("q.source")) & (F.col("d.size") == F.col("q.size")) \
        & (F.col("d.slot") == F.col("q.slot"))
    return ranked.alias("d").join(quota.alias("q"), same).select(
        "d.doc_id", "d.source", "d.size", "source_size", "target",
        (F.col("passes") + (F.col("rank") <= F.col("quota")).cast("long")).alias("copies"))


def word_count(text: str) -> F.Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_documents(docs.select("doc_id", "source", word_count("text").alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, with the number of copies that training should see."""
    keyed = with_row_key(docs)
    mixed = mix_documents(keyed.select(F.col(ROW).alias("doc_id"), "source", word_count("text").alias("size")))
    taken = mixed.where("copies > 0").select(F.col("doc_id").alias(ROW), F.col("copies").alias("copies_in_mix"))
    kept = [c for c in docs.columns if c != "copies_in_mix"]
    return keyed.select(ROW, *kept).join(taken, ROW).select(*kept, "copies_in_mix")
