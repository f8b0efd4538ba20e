"""Token ids, periodic runs and target sampling against plain versions; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

from streamlens.llm import byte_pairs, periodic_runs, target_sampling

SCHEMA = "doc_id long, text string, word string, place int, ids string, runs int, score long, rank int"


def rows_of(spark, texts):
    """Texts beside columns whose names the operators use inside, too; some ids are null or repeated."""
    return spark.createDataFrame([(i, t, "w", 1, "i", 2, 3, 4) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["alpha", "Beta", "gamma's", "don't", "été", "中文字", "x1", "42", "²", "--", "😀", "á"]
    found = [(None, "no id"), (None, None), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (4, "two  spaces \n end ")]
    for k in range(40):
        body = rng.choices(words, k=rng.randint(1, 60))
        found.append((10 + k, rng.choice([" ", "  ", "\n", " \n"]).join(body) + " " + " ".join(body[:5] * rng.randint(0, 6))))
    return [*found, (99, " ".join(rng.choices(words, k=20_000))), (100, "z" * 5000), (101, " " * 3000 + "z")]


def test_token_ids_equal_those_of_the_tokenizer_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)
    with open(path, "rb") as file:
        ranks = byte_pairs.Codec(file.read()).ranks
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist()), bytes(r["decoded"]).decode())
                  for r in byte_pairs.tokenize(rows_of(spark, texts), path).collect())
    assert got == Counter((i, tuple(library.encode_ordinary(t or "")), t or "") for i, t in texts)
    assert byte_pairs.tokenize(rows_of(spark, []), path).count() == 0


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_are_the_same_however_words_are_appended():
    rng = random.Random(3)
    for _ in range(1500):
        kinds, size = rng.choice([1, 2, 3, 5, 50]), rng.randint(0, 90)
        words = [rng.randrange(kinds) for _ in range(size)]
        if size:
            a, p = rng.randrange(size), rng.randint(1, 9)
            words = words[:a] + (words[a:a + p] * 20)[:size - a] + words[:rng.randint(0, 5)]
        catchers, done = periodic_runs.SquareCatchers(), 0
        while done < len(words):
            step = rng.choice([1, 2, 7, 100])
            catchers.append(np.array(words[done:done + step]))
            done += step
        assert catchers.runs() == plain_runs(words)


def test_a_million_equal_words_are_one_run():
    assert periodic_runs.find_runs([b"a"] * 1_000_000) == [(0, 1_000_000, 1)]


def test_collapsed_texts_keep_the_first_period(spark, texts):
    def collapsed(words, runs):
        return " ".join(w for k, w in enumerate(words) if not any(s + p <= k < s + n for s, n, p in runs))

    want = Counter()
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) < 1000:
            runs = plain_runs(words)
            want[i, tuple(runs), collapsed(words, runs)] += 1
    got = periodic_runs.collapse_runs(rows_of(spark, [(i, t) for i, t in texts if i != 99])).collect()
    assert Counter((r["doc_id"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in got) == want
    assert periodic_runs.collapse_runs(rows_of(spark, [])).count() == 0


def test_the_longest_run_is_reported(spark):
    # Two runs of eight words: the first one counts.
    rows = rows_of(spark, [(1, "a b a b a b a b x c d c d c d c d"), (2, "a b")])
    first, none = sorted(periodic_runs.summarize_runs(rows).collect())
    digest = hashlib.sha256
    assert tuple(first) == (1, 2, 0, 8, 2, 4000, digest(b"0,8,2\n9,8,2\n").hexdigest(), digest(b"a b x c d").hexdigest())
    assert tuple(none) == (2, 0, None, None, None, None, digest(b"").hexdigest(), digest(b"a b").hexdigest())


def test_weights_and_draws_equal_a_plain_version(spark, texts):
    def buckets(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        grams = [" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(g.encode()) % 10_000 for g in grams]

    rows = [(i, t) for i, t in texts if i is not None and i != 4] + [(1000 + k, f"alpha beta {k} " * 8) for k in range(40)]
    target = [(1, "alpha beta"), (1, "alpha beta"), (2, None)]
    corpus, wanted = (Counter(b for _, t in side for b in buckets(t)[1]) for side in (rows, target))
    s_all, t_all = corpus.total() + 10_000, wanted.total() + 10_000
    want = {}
    for i, text in rows:
        n_words, own = buckets(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in own)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words]
    able = sorted((i for i in want if want[i][3] >= 20), key=lambda i: (-want[i][2], i))
    drawn = {i: k + 1 for k, i in enumerate(able[:30 * len(able) // 100])}
    got = target_sampling.draw_like_target(rows_of(spark, rows), rows_of(spark, target), percent=30).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == {i: (*w[:3], drawn.get(i)) for i, w in want.items()}
    assert len(got) == len(rows) and len(drawn) > 10


def test_odd_rows_and_empty_tables_are_sampled_without_errors(spark, texts):
    got = target_sampling.draw_like_target(rows_of(spark, texts), rows_of(spark, []), percent=100).collect()
    assert len(got) == len(texts)
    ranks = sorted(r["rank"] for r in got if r["rank"] is not None)
    assert ranks == list(range(1, len(ranks) + 1)) and ranks
    assert target_sampling.draw_like_target(rows_of(spark, []), rows_of(spark, texts)).count() == 0
