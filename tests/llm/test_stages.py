"""Each stage of a corpus pipeline treats rows by themselves, whatever their ids; all texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from streamlens.llm import benchmark_overlap, mixing, near_dups, quality, secrets

SCHEMA = "doc_id long, text string, source string, n_chars long"


def sentence(rng, words):
    return " ".join("".join(rng.choice("abdeinorst") for _ in range(rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def rng():
    return random.Random(12)


def table(spark, rows):
    return spark.createDataFrame([(i, t, "web", len(t or "")) for i, t in rows], SCHEMA).coalesce(1)


def kept(result, docs):
    assert result.columns[:len(docs.columns)] == docs.columns
    return Counter((r["doc_id"], r["text"]) for r in result.collect())


def test_one_of_each_group_stays(spark, rng):
    one, two, three = (sentence(rng, 60) for _ in range(3))
    docs = table(spark, [(1, one), (1, one), (1, two), (None, three), (None, three + " end"), (None, None), (2, None), (2, "")])
    got = kept(near_dups.keep_one_of_each(spark, docs, ""), docs)
    assert got == Counter([(1, one), (1, two), (None, three), (None, None), (2, None), (2, "")])
    assert near_dups.keep_one_of_each(spark, docs.limit(0), "").count() == 0


def test_only_rows_with_benchmark_passages_go(spark, rng, tmp_dir):
    leak, clean = sentence(rng, 12), sentence(rng, 30)
    spark.createDataFrame([(7, leak)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    docs = table(spark, [(1, f"so {leak} on"), (1, clean), (1, clean), (None, leak), (None, clean), (3, None)])
    got = kept(benchmark_overlap.drop_overlapping_documents(spark, docs, tmp_dir), docs)
    assert got == Counter([(1, clean), (1, clean), (None, clean), (3, None)])
    assert benchmark_overlap.drop_overlapping_documents(spark, docs.limit(0), tmp_dir).count() == 0


def test_the_mix_takes_each_row_by_itself(spark, rng):
    rows = [(k % 4 or None, sentence(rng, 10)) for k in range(40)] + [(9, None)]
    docs = table(spark, rows)
    result = mixing.take_mix(spark, docs, "").collect()
    assert all(n <= Counter(rows)[row] for row, n in Counter((r["doc_id"], r["text"]) for r in result).items())
    assert sum(10 * r["copies_in_mix"] for r in result if r["text"]) == 600  # 150 % of 400 words
    assert mixing.take_mix(spark, docs.limit(0), "").count() == 0


def test_redaction_and_quality_keep_repeated_rows(spark, rng, tmp_dir):
    good = [sentence(rng, 80) + "." for _ in range(30)]
    junk = ["$$ 00 " * rng.randint(20, 60) for _ in range(30)]
    labelled = [(k, t) for k, t in enumerate(good + junk)]
    table(spark, labelled).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(k, int(k < 30), 0) for k, _ in labelled], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_dir}/labels.parquet")
    docs = table(spark, [*labelled, (1, good[1]), (None, good[2]), (None, good[2]), (None, junk[0])])
    got = kept(quality.keep_good_documents(spark, docs, tmp_dir), docs)
    assert got == Counter([*enumerate(good), (1, good[1]), (None, good[2]), (None, good[2])])
    assert quality.keep_good_documents(spark, docs.limit(0), tmp_dir).count() == 0
    assert secrets.redact_secrets(spark, docs, tmp_dir).count() == docs.count()
