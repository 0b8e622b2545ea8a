"""Main text of web pages from a recurrent block labeller.

A page becomes the sequence of its text blocks, each with the path of tags around
it and its words. A bidirectional LSTM in numpy reads the whole sequence and decides for
each block whether it belongs to the article. Pages have no such labels, so the network is
trained on pages that are composed here: articles and the usual surroundings (menus, notices, adverts,
comments and so on) in many layouts, with the meaning of tags and class names
left out at random, so that the neighbours and the form of a block count, too.
"""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.common import read_table

_TAG = re.compile(r"<!--.*?(?:-->|$)|<(script|style|textarea)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|$)"
                  r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)(?:>|$)|<[!?][^>]*(?:>|$)", re.S | re.I)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strong sub sup "
                    "time tt u var wbr br img".split())
# Tags whose text isn't shown as text, and those among them that can't hold a block, so that one ends them.
_HIDDEN = frozenset("template noscript svg select button".split())
_WITHOUT_BLOCKS = frozenset("svg select button".split())
_BLOCKS = frozenset("address article aside blockquote body dd details div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                    "header hr li main nav ol p pre section table tbody td th tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags that a new one of the same kind ends.
_CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}
_SPACE = re.compile(r"\s+")

PATH_SIZE, WORD_SIZE, FORM_SIZE = 48, 16, 8
INPUT = PATH_SIZE + WORD_SIZE + FORM_SIZE
UNITS = 16
_WORD_START = zlib.crc32(b"word:")
# Blocks count as the article's from these log-odds on: to lose a paragraph is worse
# than to keep a stray line.
LEAST_ODDS = -2.0


@lru_cache(1 << 16)
def _level_place(name: str) -> tuple[int, float]:
    code = zlib.crc32(f"path:{name}".encode())
    return code % PATH_SIZE, 1.0 if code >> 16 & 1 else -1.0


@dataclass
class Level:
    """An open tag with the hashed names of all levels down to it."""

    tag: str
    names: np.ndarray
    count: int

    def below(self, tag: str, names: list[str]) -> Level:
        if tag in _INLINE:
            return Level(tag, self.names, self.count)
        total = self.names.copy()
        for name in (tag, *names):
            place, sign = _level_place(name)
            total[place] += sign
        return Level(tag, total, self.count + 1 + len(names))


class OpenTags:
    """The open tags of a page; closing and looking up one takes no longer on deep pages."""

    def __init__(self):
        self.levels = [Level("", np.zeros(PATH_SIZE, np.float32), 0)]
        self.places: dict[str, list[int]] = {}

    def open(self, tag: str, names: list[str] = ()) -> None:
        self.places.setdefault(tag, []).append(len(self.levels))
        self.levels.append(self.levels[-1].below(tag, names))

    def last(self, *tags: str) -> int:
        """Place of the innermost of these tags, 0 if none is open."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def close_from(self, place: int) -> None:
        while len(self.levels) > place:
            self.places[self.levels.pop().tag].pop()


@dataclass
class Block:
    """A run of text without a block tag in it, the level it lies in, and its linked characters."""

    around: Level
    in_paragraph: bool
    text: str
    linked: int = 0


def page_blocks(page: str) -> list[Block]:
    """The page's text blocks in order; scripts, styles, comments and form fields have none."""
    blocks: list[Block] = []
    tags = OpenTags()
    parts: list[str] = []
    linked = at = 0
    hidden = 0  # place of the tag that hides the text

    def end_block() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text and not tags.last("head", "title"):
            place = len(tags.levels) - 1
            while tags.levels[place].tag in _INLINE:
                place -= 1
            blocks.append(Block(tags.levels[place], tags.levels[place].tag == "p", text, linked))
        parts.clear()
        linked = 0

    for found in _TAG.finditer(page):
        piece = page[at: found.start()]
        at = found.end()
        if piece and not hidden:
            parts.append(piece)
            linked += len(piece) if tags.last("a") else 0
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if hidden and not found[2] and tag in _BLOCKS and tags.levels[hidden].tag in _WITHOUT_BLOCKS:
            tags.close_from(hidden)
            hidden = 0
        if not found[2] and (hidden or tag in _HIDDEN):
            if tag not in _VOID and not (found[4] or "").endswith("/"):
                hidden = hidden or len(tags.levels)
                tags.open(tag)
            continue
        if hidden and tag == tags.levels[hidden].tag:
            tags.close_from(hidden)
            hidden = 0
            continue
        if hidden and tags.last(tag) > hidden:
            tags.close_from(tags.last(tag))
            continue
        if tag not in _INLINE:
            end_block()
        if found[2]:
            if tags.last(tag):
                tags.close_from(tags.last(tag))
        elif tag not in _VOID:
            if tag not in _INLINE:
                ended = _CLOSED_BY.get(tag, ())
                while tags.levels[-1].tag in _INLINE or tags.levels[-1].tag in ended:
                    tags.close_from(len(tags.levels) - 1)
            tags.open(tag, [n.lower() for m in _NAMES.findall(found[4] or "") for n in re.split(r"[\s_-]+", "".join(m)) if n])
        hidden = hidden if hidden < len(tags.levels) else 0
    if not hidden:
        parts.append(page[at:])
    end_block()
    return blocks


def block_features(block: Block) -> np.ndarray:
    """Hashed names of all levels around the block, hashed words, and the block's form.

    The sum over many names is scaled down by the root of their number, that over many words to a fixed length.
    """
    x = np.zeros(INPUT, np.float32)
    x[:PATH_SIZE] = block.around.names * min(1, (24 / max(block.around.count, 1)) ** 0.5)
    words = block.text.lower().split()
    sums = [0] * WORD_SIZE
    for word in words:
        code = zlib.crc32(word.encode(), _WORD_START)
        sums[code % WORD_SIZE] += 1 if code >> 16 & 1 else -1
    length = sum(v * v for v in sums) ** 0.5
    x[PATH_SIZE: PATH_SIZE + WORD_SIZE] = [v * min(0.25, 0.9 / max(length, 1)) for v in sums]
    n = len(block.text)
    x[-FORM_SIZE:] = (np.log1p(n) / 5, min(block.linked / n, 1), len(words) > 8, block.text[-1] in ".!?:;\"”»",
                      n / max(len(words), 1) / 8, "©" in block.text, block.in_paragraph, 1)
    return np.clip(x, -2, 2)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


@dataclass
class BlockLabeller:
    """A bidirectional LSTM with a logistic output per block."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def untrained(cls, seed: int = 3) -> BlockLabeller:
        draw = np.random.default_rng(seed)
        w = {"out": np.append(draw.normal(0, 0.2, 2 * UNITS), 0)}
        for way in ("ahead", "back"):
            w[way] = draw.normal(0, 0.15, (INPUT + UNITS, 4 * UNITS))
            w[way + "_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], UNITS)  # remembers at first
        return cls(w)

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """x: steps, pages, inputs. Returns the outputs and what the gradient needs."""
        h = c = np.zeros((x.shape[1], UNITS))
        w, outputs, steps = self.weights[way], np.zeros((*x.shape[:2], UNITS)), []
        given = x @ w[:INPUT] + self.weights[way + "_bias"]
        for t in range(len(x)) if way == "ahead" else reversed(range(len(x))):
            gates = given[t] + h @ w[INPUT:]
            i, f, o = (_sigmoid(gates[:, k * UNITS: (k + 1) * UNITS]) for k in range(3))
            g = np.tanh(gates[:, 3 * UNITS:])
            m = mask[t][:, None]
            new = f * c + i * g
            steps.append((t, h, c, i, f, o, g, new, m))
            c = np.where(m, new, c)
            h = np.where(m, o * np.tanh(new), h)
            outputs[t] = h
        return outputs, steps

    def log_odds(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run(way, x, mask)[0] for way in ("ahead", "back")], axis=2)
        return both @ self.weights["out"][:-1] + self.weights["out"][-1]

    def gradient(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        runs = {way: self._run(way, x, mask) for way in ("ahead", "back")}
        both = np.concatenate([runs[way][0] for way in ("ahead", "back")], axis=2)
        error = (_sigmoid(both @ self.weights["out"][:-1] + self.weights["out"][-1]) - labels) * mask / mask.sum()
        grad = {"out": np.append((both * error[..., None]).sum((0, 1)), error.sum())}
        for k, way in enumerate(("ahead", "back")):
            w = self.weights[way]
            from_out = error[..., None] * self.weights["out"][k * UNITS: (k + 1) * UNITS]
            dw, db = np.zeros_like(w), np.zeros(4 * UNITS)
            dh = dc = np.zeros((x.shape[1], UNITS))
            for t, h, c, i, f, o, g, new, m in reversed(runs[way][1]):
                dh = dh + from_out[t]
                tanh = np.tanh(new)
                d_new = (dc + dh * o * (1 - tanh**2)) * m
                gates = np.concatenate((d_new * g * i * (1 - i), d_new * c * f * (1 - f),
                                        dh * m * tanh * o * (1 - o), d_new * i * (1 - g**2)), axis=1)
                dw[:INPUT] += x[t].T @ gates
                dw[INPUT:] += h.T @ gates
                db += gates.sum(0)
                dh = np.where(m, 0, dh) + gates @ w[INPUT:].T
                dc = np.where(m, d_new * f, dc)
            grad[way], grad[way + "_bias"] = dw, db
        return grad


def batch_pages(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Features (steps, pages, inputs) and where a page has a block."""
    steps = max(map(len, pages))
    x, mask = np.zeros((steps, len(pages), INPUT), np.float32), np.zeros((steps, len(pages)), bool)
    for k, blocks in enumerate(pages):
        x[: len(blocks), k] = [block_features(b) for b in blocks]
        mask[: len(blocks), k] = True
    return x, mask


@lru_cache(1)
def trained_labeller(pages: int = 2400, epochs: int = 6) -> BlockLabeller:
    """Train on composed pages; the same settings always give the same network."""
    from wordtally.llm.composed_pages import compose_page
    labeller = BlockLabeller.untrained()
    draw = np.random.default_rng(17)
    composed = [compose_page(draw) for _ in range(pages)]
    batches = []
    for at in range(0, pages, 32):
        found = [(page_blocks(page), article) for page, article in composed[at: at + 32]]
        x, mask = batch_pages([blocks for blocks, _ in found])
        labels = np.zeros(mask.shape)
        for k, (blocks, article) in enumerate(found):
            labels[: len(blocks), k] = [b.text in article for b in blocks]
        batches.append((x, mask, labels))
    first = {k: np.zeros_like(w) for k, w in labeller.weights.items()}
    second = {k: np.zeros_like(w) for k, w in labeller.weights.items()}
    step = 0
    for epoch in range(epochs):
        for i in draw.permutation(len(batches)):
            step += 1
            for k, g in labeller.gradient(*batches[i]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                labeller.weights[k] -= 0.02 / (1 + epoch) * (first[k] / (1 - 0.9**step)) / (
                    np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return labeller


def article_texts(pages: list[str | None], labeller: BlockLabeller) -> list[str]:
    """The article blocks of each page, joined by line feeds."""
    found = [page_blocks(p or "") for p in pages]
    texts = [""] * len(pages)
    # Pages of like length share a batch, and a very long one is alone in its own.
    order = sorted((i for i in range(len(found)) if found[i]), key=lambda i: len(found[i]))
    at = 0
    while at < len(order):
        longest = len(found[order[min(at + 127, len(order) - 1)]])
        size = 128 if longest <= 400 else 1
        some = order[at: at + size]
        odds = labeller.log_odds(*batch_pages([found[i] for i in some]))
        for k, i in enumerate(some):
            texts[i] = "\n".join(b.text for b, o in zip(found[i], odds[:, k]) if o > LEAST_ODDS)
        at += size
    return texts


def main_texts(pages: DataFrame, page: str = "html") -> DataFrame:
    """The main text of every page.

    Returns one row per input row: ``page`` (a struct of all its columns, so no name can
    clash) and text: the article's blocks in page order, one per line, white space
    within a block made one space, character references decoded. Null and empty
    pages, and pages without an article, have an empty text. Nothing is cut off.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained_labeller())

    @F.pandas_udf("string")
    def extract(html_texts):
        import pandas as pd
        return pd.Series([t for at in range(0, len(html_texts), 512)
                          for t in article_texts(html_texts[at: at + 512].tolist(), shared.value)], dtype=object)

    return pages.select(F.struct("*").alias("page"), extract(F.col(page).cast("string")).alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    found = main_texts(read_table(spark, root, "pages"))
    return found.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))
