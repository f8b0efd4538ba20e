"""Trained operators by accuracy on held-out rows, URL verdicts, and the pipeline on its own rows."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from streamlens.llm import main_text, quality, url_trust


def test_quality_on_held_out_labels(spark, sf001):
    scored = quality.document_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) / len(rows) > 0.95
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_forest_without_labels_is_undecided():
    forest = quality.fit_forest(np.empty((0, len(quality.STATISTICS))), np.empty(0))
    assert forest.score(np.array([quality.statistics(t) for t in (None, b"", b"a b")])).tolist() == [0.5] * 3


def test_labeller_on_unseen_layouts():
    model, rng = main_text.train_labeller(), np.random.default_rng(500)
    right = total = 0
    for _ in range(150):
        blocks, labels = main_text.generated_page(rng)
        scores = model.scores([blocks])[:, 0]
        right, total = right + ((scores >= 0.5) == np.array(labels)).sum(), total + len(labels)
    assert right / total > 0.97


def test_page_texts_of_odd_pages(spark):
    page = ("<html><head><title>T</title></head><body><nav><ul><li><a href='/a'>Home</a></ul></nav><article><h1>A &amp; B</h1>"
            "<p>One <b>two</b>three\n four.<script>x()</script><p>Fi&#118;e six seven eight.</article><footer>&copy; me</footer>")
    rows = [(1, "u", page, 5), (2, None, None, 5), (3, "u", "", 5), (4, "u", "<nav>", 5)]
    got = main_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")).collect()
    text = "A & B One twothree four. Five six seven eight."
    assert {r["page_id"]: (r["text"], r["n_chars"]) for r in got} == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


def test_unclosed_tags_lose_no_text():
    def texts(html):
        return [block.text for block in main_text.page_blocks(html)]

    assert texts("<html><head><title>T</title><p>One.<p>Two.") == ["One.", "Two."]
    assert texts("<head><title>T</title><meta charset=x>One.") == ["One."]
    assert texts("<head><title>T</head><p>One.") == texts("<head><title>T<body><p>One.") == ["One."]
    for tag in ("button", "svg", "iframe", "textarea", "noscript", "template"):
        assert texts(f"<div><{tag}></div><p>One.</p><{tag}>x</{tag}><p>Two.") == ["One.", "Two."]
        assert texts(f"<article><p>One.</p><{tag}><p>Two.</p><p>Three.</p></article>Four.") == ["One.", "Two.", "Three.", "Four."]
        assert texts(f"<p>One <{tag}><div>x</div></{tag}>two.</p>") == ["One two."]
    model = main_text.train_labeller()
    body = "".join(f"<p>Sentence number {k} of the article says a little more.</p>" for k in range(4))
    whole, cut = main_text.main_texts([f"<html><head><title>T</title>{end}<article>{body}</article>" for end in ("</head><body>", "")], model)
    assert "number 3" in whole and "number 0" in cut and "number 3" in cut


def test_url_rules_and_spread_distrust(spark):
    link = '<a href="https://Bad.example.com/x">'
    rows = [(k, f"http://bad.example.com/de/{k}", None) for k in range(40)]
    rows += [(100, "http://bad.example.com/en/", ""), (101, "http://farm.net/a?b", link * 50), (102, "https://A.org", None),
             (103, "https://A.org/x", "<a href='//b.net'>"), (104, None, None), (105, "no scheme", ""), (106, "x://example.org/es/1#f", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_trust.judge_pages(pages).collect()}
    assert len(got) == len(rows)
    assert got[0] == ("bad.example.com", "/de/0", "com/de/", "block")
    assert got[100] == ("bad.example.com", "/en/", None, "block")
    assert got[101] == ("farm.net", "/a", None, "block")  # it links to a blocked host
    assert got[102] == ("a.org", "", None, "allow") and got[103] == ("a.org", "/x", "org/", "allow")
    assert got[104] == got[105] == ("", "", None, "allow")
    assert got[106] == ("example.org", "/es/1", "example.org/es/", "block")
    assert url_trust.judge_pages(pages.limit(0)).count() == 0


def test_url_verdicts_do_not_depend_on_crawl_depth(spark):
    def link(host):
        return f"<a href='//{host}/'>"

    def site(name, times):
        """Two blocked pages and one that no rule decides, and a host that links only there."""
        bad, farm = f"{name}.com", f"{name}-farm.net"
        return [(f"http://{bad}/de/", None), (f"http://{bad}/de/x", None), (f"http://{bad}/en/", None),
                (f"http://{farm}/", link(bad))] * times

    some = [("http://mixed.com/de/", None), ("http://mixed.com/fr/", None), ("http://mixed.com/en/", None)]
    portal = [("http://portal.net/", link("small.com") + "".join(link(f"other{k}.net") for k in range(9)))]
    rows = site("small", 1) + site("large", 30) + some + portal
    pages = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "page_id long, url string, html string")
    got = {(r["host"], r["path"]): (r["verdict"], round(r["distrust"], 9)) for r in url_trust.judge_pages(pages).collect()}
    for host, path in (("{}.com", "/en/"), ("{}-farm.net", "/")):
        assert got[host.format("small"), path] == got[host.format("large"), path]
        assert got[host.format("small"), path][0] == "block"
    assert got["mixed.com", "/en/"][0] == got["portal.net", "/"][0] == "allow"


def test_trust_walks_equal_a_plain_walk_and_lose_nothing(spark):
    links = {("a", "b"): 3, ("a", "c"): 1, ("b", "a"): 2, ("c", "d"): 1, ("e", "d"): 5, ("e", "a"): 5}
    seeds = {"a": (1.0, 0.0), "b": (0.0, 0.0), "c": (0.25, 0.5), "e": (0.0, 0.0), "f": (0.0, 1.0)}  # d has no pages
    hosts = "abcdef"
    out = {h: sum(n for (src, _), n in links.items() if src == h) for h in hosts}
    share = {(s, d): n / out[s] for (s, d), n in links.items()} | {(h, h): 1.0 for h in hosts if not out[h]}
    start = {h: (seeds.get(h, (0, 0))[0], 1.0, seeds.get(h, (0, 0))[1]) for h in hosts}
    state = start
    for _ in range(url_trust.STEPS):
        state = {h: tuple(0.15 * start[h][k] + 0.85 * sum(
            n * state[s if k < 2 else d][k] for (s, d), n in share.items() if (d if k < 2 else s) == h) for k in range(3)) for h in hosts}
    got = {r["host"]: (r["walked"], r["rank"], r["distrust"], r["trust"]) for r in url_trust.spread_trust(
        spark.createDataFrame([(*k, n) for k, n in links.items()], "src string, dst string, links long"),
        spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double")).collect()}
    assert got == {h: pytest.approx((*v, v[0] / v[1])) for h, v in state.items()}
    assert sum(v[0] for v in got.values()) == pytest.approx(1.25) and sum(v[1] for v in got.values()) == pytest.approx(6)


def test_one_blocked_page_does_not_block_its_host(spark):
    rows = [(0, "http://shop.com/de/", None)] + [(k, f"http://shop.com/en/{k}", None) for k in range(1, 11)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in url_trust.judge_pages(pages).collect()}
    assert got == {0: "block"} | dict.fromkeys(range(1, 11), "allow")


def test_pipeline_keeps_columns_and_takes_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    mixed = corpus_pipeline.run(spark, sf0001)
    assert mixed.columns == [*docs.columns, "copies_in_mix"]
    assert 0 < mixed.count() < docs.count()
