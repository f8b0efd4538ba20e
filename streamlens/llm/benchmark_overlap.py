"""Find benchmark passages in a corpus with a positional inverted index.

The index stores, for chosen terms, every place where the corpus has them, with the words around
each place.  A benchmark phrase is looked up by its rarest term: the list of that term,
shifted by the term's offset in the phrase, gives the places where the phrase could start, and
the stored neighbours are intersected with the other terms.  Lists of frequent words are never read.

Words are runs of ASCII letters and digits and of any other characters beyond ASCII, with A-Z
lower-cased.  Null and empty texts have no words.  Benchmark items without an id or words are
left out, and repeated items count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.row_keys import ROW, as_documents, with_row_key
from streamlens.session import checkpoint_root
from streamlens.tables import read_table

#: Consecutive words that count as a leaked passage.
WINDOW = 10
#: Phrases sent to every task at a time; more are looked up in further blocks.
BLOCK_PHRASES = 200_000
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: str) -> F.Column:
    """The words of a text in order."""
    whole = F.coalesce(F.col(text), F.lit(""))
    # lower() also changes letters beyond ASCII, but is faster where there are none.
    lowered = F.when(F.octet_length(whole) == F.length(whole), F.lower(whole)).otherwise(
        F.translate(whole, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, _BREAKS), "")


def item_phrases(items: DataFrame, width: int = WINDOW) -> DataFrame:
    """All distinct windows of ``width`` words: ``phrase`` (an array) and its ``items``.

    An item with fewer words, but not none, is one window.
    """
    words = items.where("item_id IS NOT NULL").select("item_id", text_words("text").alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - width + 1))
    return (
        words.select("item_id", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", F.col("start"), width).alias("phrase"))
        .agg(F.collect_set("item_id").alias("items"))
    )


def rarest_terms(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add the ``term`` of each phrase that is rarest in the corpus, and its ``offset``.

    Phrases with a term that the corpus lacks occur nowhere and are dropped.
    """
    terms = phrases.select(F.explode("phrase").alias("term")).distinct()
    counts = (
        docs.select(F.explode_outer(text_words("text")).alias("term"))
        .join(F.broadcast(terms), "term").groupBy("term").agg(F.count(F.lit(1)).alias("places"))
    )
    keyed = phrases.withColumn("phrase_id", F.xxhash64("phrase"))
    placed = keyed.select("phrase_id", "phrase", "items", F.posexplode("phrase").alias("offset", "term"))
    rarity = F.struct("places", "offset", "term")
    return (
        placed.join(counts, "term", "left")
        .groupBy("phrase_id", "phrase").agg(
            F.first("items").alias("items"), F.min(rarity).alias("rarest"), F.count_if(F.col("places").isNull()).alias("absent"))
        .where("absent = 0")
        .select("phrase", "items", "rarest.term", "rarest.offset")
    )


def positional_index(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Places of ``terms`` in all texts: ``term``, ``doc_id``, ``pos`` and the words around it.

    ``near`` holds up to ``reach`` words on each side; the term is word ``at`` of it.  (The outer
    explode spares the check for empty arrays, for which texts would be split twice.)
    """
    words = docs.select("doc_id", text_words("text").alias("words"))
    places = words.select("doc_id", "words", F.posexplode_outer("words").alias("pos", "term")).join(F.broadcast(terms), "term")
    first = F.greatest(F.lit(0), F.col("pos") - reach)
    return places.select("term", "doc_id", "pos", (F.col("pos") - first).alias("at"),
                         F.slice("words", first + 1, F.col("pos") - first + reach + 1).alias("near"))


def phrase_matches(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Places where a phrase stands word for word: ``doc_id``, ``start``, ``size`` and ``items``."""
    begin = F.col("at") - F.col("offset")
    same = F.slice("near", begin + 1, F.size("phrase")) == F.col("phrase")
    return (
        index.join(F.broadcast(phrases), "term").where(begin >= 0).where(same)
        .select("doc_id", (F.col("pos") - F.col("offset")).alias("start"), F.size("phrase").alias("size"), "items")
    )


def proximity_matches(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Places whose neighbourhood holds all terms of a phrase in any order: ``doc_id``, ``pos``, ``items``."""
    together = F.size(F.array_except("phrase", "near")) == 0
    return index.join(F.broadcast(phrases), "term").where(together).select("doc_id", "pos", "items")


def find_passages(docs: DataFrame, items: DataFrame, width: int = WINDOW) -> DataFrame:
    """Per document with benchmark windows: ``n_hit`` words inside them and the ``items``."""
    checkpoint_root(docs.sparkSession)
    phrases = rarest_terms(docs, item_phrases(items, width).checkpoint()).checkpoint()
    blocks = max(1, -(-phrases.count() // BLOCK_PHRASES))
    hits = None
    for block in range(blocks):
        some = phrases.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == block)
        index = positional_index(docs, some.select("term").distinct(), width - 1).checkpoint()
        found = phrase_matches(index, some)
        hits = found if hits is None else hits.unionByName(found)
    before = Window.partitionBy("doc_id").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    covered = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    return hits.withColumn("covered", covered).groupBy("doc_id").agg(
        F.sum("covered").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))


def document_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage, and from which items."""
    docs = read_table(spark, data_dir, "documents")
    passages = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    n_words = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return (
        docs.select("doc_id", F.coalesce(n_words, F.lit(0)).cast("long").alias("n_words"))
        .join(passages, "doc_id", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.greatest(F.lit(0), F.coalesce(F.size("items"), F.lit(0))).cast("long").alias("n_items"),
                F.sha2(F.coalesce(names, F.lit("")), 256).alias("items_sha256"),
                F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))
    )


def drop_overlapping_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    keyed = with_row_key(docs)
    passages = find_passages(as_documents(keyed), read_table(spark, data_dir, "benchmark"))
    return keyed.join(passages.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(*docs.columns)
