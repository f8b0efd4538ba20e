"""Extract the main text of web pages with a recurrent block labeller.

A page becomes the sequence of its text blocks.  Each block is described by its tag path (tags,
classes and ids of what it stands in), hashed words and a few measures.  A bidirectional LSTM
reads the whole sequence and decides for every block whether it belongs to the article.

The network is trained on generated page layouts: articles, and menus, headers, footers, sidebars,
notices, adverts, forms and reader comments around and inside them, under many usual names.

Null and empty pages, and pages without article blocks, have an empty text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from streamlens.session import ship_package
from streamlens.tables import read_table

PATH_SLOTS, WORD_SLOTS, MEASURES, HIDDEN = 512, 64, 4, 16
INPUTS = PATH_SLOTS + WORD_SLOTS + MEASURES
#: Generated pages in a training step, and steps.
PAGES, STEPS = 24, 160

_BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td
tfoot th thead tr ul""".split())
#: Elements whose text isn't the page's, and those of them that stand in a page's head.
_SILENT = {"script", "style", "template", "noscript", "title", "textarea", "svg", "iframe", "button"}
_HEAD = {"script", "style", "template", "noscript", "title"}
_LEAVES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dd", "dt", "option"}
_EMPTY = {"br", "hr", "img", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed", "track"}


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: int = 0  # characters inside links


@dataclass
class Silent:
    """An open silent element, and what had been read when it began."""

    tag: str
    depth: int
    blocks: int
    pieces: list[str]  # with what follows; the first ``before`` stood there
    before: int
    linked: int
    in_link: bool


class BlockParser(HTMLParser):
    """Collects the text blocks of a page; unclosed and misplaced tags are tolerated.

    What a silent element holds is dropped when its end tag comes.  If an enclosing block or the
    page ends first, the end tag is missing and the text is kept.  Only an unclosed script or style
    takes the rest of the page, as in browsers: what follows can't be told from code.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.pieces: list[str] = []
        self.silent: list[Silent] = []
        self.in_link, self.linked = False, 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            path = tuple(name for _, names in self.open for name in names)
            self.blocks.append(Block(path, text, self.linked))
        self.pieces, self.linked = [], 0

    def drop_silent(self, at: int) -> None:
        """Go back to where the silent element at ``at`` began."""
        began = self.silent[at]
        del self.silent[at:], self.blocks[began.blocks:], self.open[began.depth:], began.pieces[began.before:]
        self.pieces, self.linked, self.in_link = began.pieces, began.linked, began.in_link

    def end_head(self) -> None:
        """The head ends unclosed elements in it, such as a title."""
        if self.silent and self.silent[0].tag in _HEAD and len(self.blocks) == self.silent[0].blocks:
            self.drop_silent(0)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body":
            self.end_head()
        if tag in _SILENT:
            self.silent.append(Silent(
                tag, len(self.open), len(self.blocks), self.pieces, len(self.pieces), self.linked, self.in_link))
        elif tag == "br":
            self.pieces.append(" ")
        elif tag == "a":
            self.in_link = True
        elif tag in _BLOCKS:
            self.end_block()
            self.in_link = False
            outside = self.silent[-1].depth if self.silent else 0
            if len(self.open) > outside and self.open[-1][0] in _LEAVES and (tag in _LEAVES or self.open[-1][0] == "p"):
                self.open.pop()
            if tag not in _EMPTY:
                named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
                self.open.append((tag, (tag, *re.findall(r"[^\W\d_]+", named))))

    def handle_endtag(self, tag: str) -> None:
        if tag == "head":
            self.end_head()
        elif tag in _SILENT:
            at = next((k for k in range(len(self.silent) - 1, -1, -1) if self.silent[k].tag == tag), None)
            if at is not None:
                self.drop_silent(at)
        elif tag == "a":
            self.in_link = False
        elif tag in _BLOCKS:
            self.end_block()
            at = next((k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] == tag), None)
            if at is not None:
                del self.open[at:]
                while self.silent and self.silent[-1].depth > at:
                    self.silent.pop()

    def handle_data(self, data: str) -> None:
        if self.cdata_elem is None:
            self.pieces.append(data)
            self.linked += len(data) * self.in_link


def page_blocks(html: str | None) -> list[Block]:
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


@lru_cache(maxsize=65_536)
def path_slots(path: tuple[str, ...]) -> list[int]:
    """The distinct input slots of a tag path's names."""
    return sorted({zlib.crc32(name.encode("utf-8", "replace")) % PATH_SLOTS for name in path})


def content_inputs(blocks: list[Block]) -> np.ndarray:
    """Shares of hashed words and measures, one row for each block."""
    words = [list(map(zlib.crc32, block.text.lower().encode("utf-8", "replace").split())) for block in blocks]
    counts, sizes = np.array([len(w) for w in words]), np.array([len(block.text) for block in blocks])
    slots = np.fromiter(chain.from_iterable(words), dtype=np.int64, count=counts.sum()) % WORD_SLOTS
    rows = np.empty((len(blocks), WORD_SLOTS + MEASURES), dtype=np.float32)
    cells = np.repeat(np.arange(len(blocks)) * WORD_SLOTS, counts) + slots
    rows[:, :WORD_SLOTS] = np.bincount(cells, minlength=len(blocks) * WORD_SLOTS).reshape(-1, WORD_SLOTS) / counts[:, None]
    rows[:, WORD_SLOTS] = np.log1p(sizes) / 6
    rows[:, WORD_SLOTS + 1] = np.array([block.linked for block in blocks]) / sizes
    rows[:, WORD_SLOTS + 2] = np.log1p(counts) / 4
    rows[:, WORD_SLOTS + 3] = [block.text[-1] in ".!?" for block in blocks]
    return rows


def block_inputs(blocks: list[Block]) -> np.ndarray:
    """One row of inputs for each block."""
    paths = np.zeros((len(blocks), PATH_SLOTS), dtype=np.float32)
    for row, block in zip(paths, blocks):
        row[path_slots(block.path)] = 1
    return np.concatenate([paths, content_inputs(blocks)], axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM with one output for each block."""

    def __init__(self, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.weights = {}
        for way in ("on", "back"):
            self.weights[f"{way}_in"] = rng.normal(0, 0.1, (INPUTS, 4 * HIDDEN))
            self.weights[f"{way}_state"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
            self.weights[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
        self.weights["out"] = rng.normal(0, 0.2, 2 * HIDDEN)
        self.weights["out_bias"] = np.zeros(1)

    def _read(self, way: str, gates_in: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step, and what training needs; ``gates_in`` has (steps, pages, gates)."""
        state_weights, steps = self.weights[f"{way}_state"], []
        h = c = np.zeros((gates_in.shape[1], HIDDEN))
        states = np.empty((*gates_in.shape[:2], HIDDEN))
        for t in range(len(gates_in)):
            gates = gates_in[t] + h @ state_weights
            opened = _sigmoid(gates[:, :3 * HIDDEN])
            i, f, o = (opened[:, k * HIDDEN:(k + 1) * HIDDEN] for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN:])
            before_h, before_c = h, c
            c = f * c + i * g
            h = o * np.tanh(c)
            states[t] = h
            steps.append((i, f, o, g, c, before_h, before_c))
        return states, steps

    def _gates(self, way: str, x: np.ndarray) -> np.ndarray:
        return x @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]

    def scores(self, pages: list[list[Block]]) -> np.ndarray:
        """The score of every block (blocks, pages) of pages with equally many blocks.

        Few tag paths occur, so each one's part of the gates is summed once.
        """
        blocks = [page[t] for t in range(len(pages[0])) for page in pages]
        numbers = {path: k for k, path in enumerate(dict.fromkeys(block.path for block in blocks))}
        at, content, states = [numbers[block.path] for block in blocks], content_inputs(blocks), []
        for way, turn in (("on", 1), ("back", -1)):
            weights = self.weights[f"{way}_in"]
            by_path = np.stack([weights[path_slots(path)].sum(axis=0) for path in numbers])
            gates = by_path[at] + content @ weights[PATH_SLOTS:] + self.weights[f"{way}_bias"]
            states.append(self._read(way, gates.reshape(-1, len(pages), 4 * HIDDEN)[::turn])[0][::turn])
        return _sigmoid(np.concatenate(states, axis=2) @ self.weights["out"] + self.weights["out_bias"])

    def gradients(self, x: np.ndarray, wanted: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss over the blocks that ``counts`` marks."""
        runs = {"on": self._read("on", self._gates("on", x)), "back": self._read("back", self._gates("back", x[::-1]))}
        both = np.concatenate([runs["on"][0], runs["back"][0][::-1]], axis=2)
        error = (_sigmoid(both @ self.weights["out"] + self.weights["out_bias"]) - wanted) * counts / counts.sum()
        slopes = {"out": np.einsum("tp,tph->h", error, both), "out_bias": error.sum(keepdims=True).reshape(1)}
        from_out = error[:, :, None] * self.weights["out"]
        for way, part, inputs in (("on", from_out[:, :, :HIDDEN], x), ("back", from_out[::-1, :, HIDDEN:], x[::-1])):
            state_weights = self.weights[f"{way}_state"]
            gate_slopes = np.empty((*x.shape[:2], 4 * HIDDEN))
            slope_state = np.zeros_like(state_weights)
            dh = dc = np.zeros((x.shape[1], HIDDEN))
            for t in range(len(x) - 1, -1, -1):
                i, f, o, g, c, before_h, before_c = runs[way][1][t]
                dh, tanh_c = dh + part[t], np.tanh(c)
                dc = dc + dh * o * (1 - tanh_c**2)
                gate_slopes[t] = np.concatenate([
                    dc * g * i * (1 - i), dc * before_c * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                slope_state += before_h.T @ gate_slopes[t]
                dh, dc = gate_slopes[t] @ state_weights.T, dc * f
            slopes[f"{way}_in"] = np.tensordot(inputs, gate_slopes, axes=([0, 1], [0, 1]))
            slopes[f"{way}_state"], slopes[f"{way}_bias"] = slope_state, gate_slopes.sum(axis=(0, 1))
        return slopes


#: Usual names of what holds an article, and of what doesn't belong to it.
_ARTICLE = """article|main|main article|div content|div main content|div post|div article body|div entry content|section story|
div text|td content|div page content|section article|div post body|main content|section""".replace("\n", "").split("|")
_OTHER = """nav|nav menu|ul menu|div menu|div navigation|div navbar|div breadcrumb|header|div header|header site header|div masthead|
footer|div footer|footer site footer|div copyright|aside|div sidebar|aside sidebar|div widget|div related|section related|div ad|div ads|
div advert|div advertisement|div banner|div sponsored|div promo|div cookie|div cookie notice|div consent|div notice|div alert|div popup|
form|form search|form login|div newsletter|div subscribe|div signup|div comments|section comments|div comment|ol commentlist|article comment|
li comment|div reply|div share|div social|div tags|div disclaimer""".replace("\n", "").split("|")
_CUES = """menu home about contact search login subscribe newsletter cookie cookies accept privacy copyright share follow comment comments reply
advertisement sponsored related read more terms sign""".split()


@lru_cache(maxsize=1)
def _invented_words() -> list[str]:
    rng = np.random.default_rng(11)
    return ["".join(rng.choice(list("abcdefghiklmnoprstuvw"), rng.integers(2, 9))) for _ in range(5000)]


def generated_page(rng: np.random.Generator) -> tuple[list[Block], list[int]]:
    """The blocks of an invented page, and which of them are the article's."""
    def text(low: int, high: int, cues: float) -> str:
        words = _invented_words()
        chosen = rng.integers(len(words), size=rng.integers(low, high))
        said = rng.random(len(chosen)) < cues
        return " ".join(_CUES[k % len(_CUES)] if cue else words[k] for k, cue in zip(chosen.tolist(), said.tolist()))

    frame = ["html", "body"] + ["div"] * int(rng.integers(0, 3)) + (["container"] if rng.random() < 0.3 else [])
    blocks, labels = [], []

    def other(inside: list[str]) -> None:
        path = inside + _OTHER[rng.integers(len(_OTHER))].split()
        links = rng.random() < 0.5
        for _ in range(rng.integers(1, 7 if links else 4)):
            said = text(1, 5, 0.3) if links else text(2, 40, 0.1) + "." * int(rng.integers(0, 2))
            leaf = ["ul", "li"] if links else [[], ["p"], ["div"], ["span"]][rng.integers(4)]
            blocks.append(Block(tuple(path + leaf), said, len(said) if links else 0))
            labels.append(0)

    for _ in range(rng.integers(0, 5)):
        other(frame)
    body = frame + _ARTICLE[rng.integers(len(_ARTICLE))].split()
    for k in range(rng.integers(1, 12)):
        leaf = ["h1"] if k == 0 and rng.random() < 0.7 else [["p"], ["p"], ["p"], ["h2"], ["li"], ["blockquote"], [], ["div"], ["td"]][rng.integers(9)]
        said = text(1, 12, 0) if leaf[:1] in (["h1"], ["h2"]) else text(1, 90, 0.01) + "." * int(rng.integers(0, 2))
        blocks.append(Block(tuple(body + leaf), said, int(len(said) * rng.random() * 0.3) if rng.random() < 0.2 else 0))
        labels.append(1)
        if rng.random() < 0.08:
            other(body)
    for _ in range(rng.integers(0, 5)):
        other(frame)
    return blocks, labels


@lru_cache(maxsize=2)
def train_labeller(steps: int = STEPS, pages: int = PAGES, seed: int = 3) -> Labeller:
    """Fit the network on generated pages with Adam; the same seed gives the same network."""
    rng, model = np.random.default_rng(seed), Labeller(seed)
    mean = {k: np.zeros_like(w) for k, w in model.weights.items()}
    square = {k: np.zeros_like(w) for k, w in model.weights.items()}
    for step in range(1, steps + 1):
        made = [generated_page(rng) for _ in range(pages)]
        longest = max(len(b) for b, _ in made)
        x, wanted, counts = np.zeros((longest, pages, INPUTS)), np.zeros((longest, pages)), np.zeros((longest, pages))
        for p, (blocks, labels) in enumerate(made):
            x[:len(blocks), p], wanted[:len(blocks), p], counts[:len(blocks), p] = block_inputs(blocks), labels, 1
        for k, slope in model.gradients(x, wanted, counts).items():
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope**2
            model.weights[k] -= 0.02 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def main_texts(pages: list[str | None], model: Labeller) -> list[str]:
    """For each page, the article's blocks in page order, joined by spaces.

    Pages with equally many blocks are read side by side, so none needs padding.
    """
    parsed, texts = [page_blocks(html) for html in pages], [""] * len(pages)
    alike: dict[int, list[int]] = {}
    for k, blocks in enumerate(parsed):
        alike.setdefault(len(blocks), []).append(k)
    alike.pop(0, None)
    for members in alike.values():
        for at in range(0, len(members), 64):
            some = members[at:at + 64]
            scores = model.scores([parsed[k] for k in some])
            for k, own in zip(some, scores.T):
                texts[k] = " ".join(block.text for block, score in zip(parsed[k], own) if score >= 0.5)
    return texts


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the article's ``text`` and its length ``n_chars`` for every page."""
    spark = pages.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(train_labeller())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = main_texts(batch.column("html").to_pylist(), model.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_pages(read_table(spark, data_dir, "pages"))
