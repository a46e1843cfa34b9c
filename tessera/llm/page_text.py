"""Extract the main text of web pages with a recurrent network over their blocks."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm import texts

INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
WITHOUT_TEXT = {"head", "noscript", "script", "style", "template", "title"}
IN_HEAD = {"base", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
"""Elements that a head can hold; any other one ends it, since its end tag may be left out."""
WITHOUT_END = set("area base br col embed hr img input link meta param source track wbr".split())
PATH_SIZE, WORD_SIZE = 256, 32
PATH_NAMES = 100
"""Innermost tags and classes that a block's path holds at most."""
HIDDEN = 16
TRAINING_PAGES = 900
"""Made-up pages that the network is trained on."""
UNFAMILIAR = 0.4
"""Share of them whose class names mean nothing."""


class Blocks(HTMLParser):
    """The text blocks of a page in order, each with the tags and classes around it and its share of link text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[tuple[str, ...], str, float]] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []  # each open element with the path down to it
        self.names = Counter()
        self.pieces: list[str] = []
        self.silent = self.links = self.linked = 0

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self.end_head()
        if tag == "br":
            self.pieces.append(" ")
        elif tag == "a":
            self.links += 1
        if tag in INLINE or tag in WITHOUT_END and tag != "hr":
            return
        self.flush()
        if self.open and tag in ("p", "li", "option") and self.open[-1][0] == tag:
            self.leave(tag)
        if tag in WITHOUT_END:
            return
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        path = self.open[-1][1] if self.open else ()
        deeper = joined(path, (tag, *("." + w for w in re.findall("[a-z]+", named.lower()))))
        self.open.append((tag, path if deeper == path else deeper))
        self.names[tag] += 1
        self.silent += tag in WITHOUT_TEXT

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag not in INLINE:
            self.flush()
            if self.names[tag]:
                self.leave(tag)

    def leave(self, tag: str) -> None:
        while self.open:
            name, _ = self.open.pop()
            self.names[name] -= 1
            self.silent -= name in WITHOUT_TEXT
            if name == tag:
                break

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.leave("head")

    def handle_data(self, data):
        if data.strip(" \t\r\n\f\ufeff"):
            self.end_head()
        if not self.silent:
            self.pieces.append(data)
            self.linked += len(data) * (self.links > 0)

    def flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.found.append((self.open[-1][1] if self.open else (), text, min(1.0, self.linked / len(text))))
        self.pieces, self.linked, self.links = [], 0, 0


def joined(path: tuple[str, ...], names: tuple[str, ...]) -> tuple[str, ...]:
    """A path with one more element; tags and classes that return move to its end, so it stays short however deep a page nests."""
    return tuple(dict.fromkeys((*reversed(names), *reversed(path))))[:PATH_NAMES][::-1]


def blocks_of(html: str) -> list[tuple[tuple[str, ...], str, float]]:
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.found


@lru_cache(maxsize=50_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH_SIZE, np.float32)
    for token in {*path, "last " + next((x for x in reversed(path) if x[0] != "."), "")}:
        if token[0] == "." and token not in KNOWN_CLASSES:
            continue
        half = PATH_SIZE // 2  # classes stay away from tags, and two places keep tokens apart
        for place in divmod(zlib.crc32(token.encode()) % half**2, half):
            vector[place + half * (token[0] == ".")] += 1
    return vector


def features(pages: list[list[tuple[tuple[str, ...], str, float]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the network reads: the vectors of the distinct tag paths, each block's path, and the rest of each block's vector.

    The rest is its hashed words, length, links and sentence marks, and its surroundings' share of the page.
    """
    blocks = [block for page in pages for block in page]
    data, offsets = texts.utf8(pa.array([text for _, text, _ in blocks], pa.string()))
    words, counts = texts.word_hashes(data, offsets)
    slot = np.repeat(np.arange(len(blocks)), counts) * WORD_SIZE + (words % np.uint64(WORD_SIZE)).astype(np.int64)
    hashed = np.bincount(slot, minlength=len(blocks) * WORD_SIZE).reshape(-1, WORD_SIZE).astype(np.float32) / np.maximum(1, counts)[:, None].astype(np.float32)
    marks = np.diff(np.concatenate(([0], np.cumsum(np.isin(data, np.frombuffer(b".,;:!?", np.uint8)))))[offsets])
    numbers: dict[tuple[str, ...], int] = {}
    own = np.fromiter((numbers.setdefault(path, len(numbers)) for path, _, _ in blocks), np.int64, len(blocks))
    links = np.fromiter((link for _, _, link in blocks), np.float32, len(blocks))
    more = np.stack([np.minimum(1.25, np.log1p(counts) / 4), links, np.minimum(1, marks / 5), *_shares(pages, counts, own, list(numbers))], axis=1)
    return np.array([_path_vector(path) for path in numbers], np.float32).reshape(-1, PATH_SIZE), own, np.hstack([hashed, more.astype(np.float32)])


def vectors(pages: list[list[tuple[tuple[str, ...], str, float]]]) -> np.ndarray:
    """The whole vector of each block."""
    paths, own, rest = features(pages)
    return np.hstack([paths[own], rest])


def _shares(pages: list, counts: np.ndarray, own: np.ndarray, paths: list[tuple[str, ...]]) -> list[np.ndarray]:
    """Share of a page's words that stand under the same path as each block, and under the same parent."""
    page = np.repeat(np.arange(len(pages)), [len(p) for p in pages])
    totals = np.maximum(1, np.bincount(page, counts, len(pages)))
    parents: dict[tuple[str, ...], int] = {}
    above = np.array([parents.setdefault(path[:-1], len(parents)) for path in paths], np.int64)
    shares = []
    for place in (own, above[own] if len(own) else own):
        _, group = np.unique(page * (len(paths) + 1) + place, return_inverse=True)
        shares.append(np.bincount(group, counts)[group] / totals[page] if len(own) else np.zeros(0))
    return shares


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Lstm:
    """One direction of the network over sequences of unequal length, the longest first."""

    def __init__(self, rng: np.random.Generator, size: int):
        scale = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = [scale(size, 4 * HIDDEN), scale(HIDDEN, 4 * HIDDEN), np.zeros(4 * HIDDEN, np.float32)]
        self.weights[2][HIDDEN : 2 * HIDDEN] = 1  # remember by default

    def read(self, projected: np.ndarray, starts: np.ndarray, active: np.ndarray) -> np.ndarray:
        """The outputs for inputs already multiplied by the weights; nothing is kept for training."""
        out = np.zeros((len(projected), HIDDEN), np.float32)
        h = c = np.zeros((len(starts), HIDDEN), np.float32)
        for t, n in enumerate(active):
            at = starts[:n] + t
            z = projected[at] + h[:n] @ self.weights[1]
            take, keep, show = np.split(_sigmoid(z[:, : 3 * HIDDEN]), 3, axis=1)
            c = keep * c[:n] + take * np.tanh(z[:, 3 * HIDDEN :])
            out[at] = h = show * np.tanh(c)
        return out

    def forward(self, x: np.ndarray, starts: np.ndarray, active: np.ndarray) -> np.ndarray:
        projected = x @ self.weights[0] + self.weights[2]
        out, cells = np.zeros((2, len(x), HIDDEN), np.float32)
        gates = np.zeros((len(x), 4 * HIDDEN), np.float32)
        h = c = np.zeros((len(starts), HIDDEN), np.float32)
        for t, n in enumerate(active):
            at = starts[:n] + t
            z = projected[at] + h[:n] @ self.weights[1]
            gates[at] = g = np.concatenate([_sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])], axis=1)
            take, keep, show, new = np.split(g, 4, axis=1)
            c = keep * c[:n] + take * new
            h = show * np.tanh(c)
            out[at], cells[at] = h, c
        self.seen = x, starts, active, out, cells, gates
        return out

    def backward(self, slope: np.ndarray) -> list[np.ndarray]:
        x, starts, active, out, cells, gates = self.seen
        dz = np.zeros_like(gates)
        before = np.zeros_like(out)
        dh = dc = np.zeros((0, HIDDEN), np.float32)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            at = starts[:n] + t
            grown = np.zeros((2, n, HIDDEN), np.float32)
            grown[0, : len(dh)], grown[1, : len(dc)] = dh, dc
            dh, dc = grown[0] + slope[at], grown[1]
            take, keep, show, new = np.split(gates[at], 4, axis=1)
            bent = np.tanh(cells[at])
            dc = dc + dh * show * (1 - bent**2)
            last = cells[at - 1] if t else np.zeros_like(dc)
            before[at] = out[at - 1] if t else 0
            dz[at] = np.concatenate([dc * new * take * (1 - take), dc * last * keep * (1 - keep), dh * bent * show * (1 - show), dc * take * (1 - new**2)], axis=1)
            dh, dc = dz[at] @ self.weights[1].T, dc * keep
        return [x.T @ dz, before.T @ dz, dz.sum(axis=0)]


class BlockLabeller:
    """A network that reads a page's blocks in both directions and tells which are main text."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.ways = [Lstm(rng, PATH_SIZE + WORD_SIZE + 5) for _ in range(2)]
        self.top = [(rng.standard_normal(2 * HIDDEN) / 6).astype(np.float32), np.zeros(1, np.float32)]

    def score(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How likely each block is main text; ``lengths`` has the number of blocks of each page."""
        starts, order, active, self.mirror = self.layout(lengths)
        ahead = self.ways[0].forward(x, starts[order], active)
        back = self.ways[1].forward(x[self.mirror], starts[order], active)[self.mirror]
        self.both = np.hstack([ahead, back])
        return _sigmoid(self.both @ self.top[0] + self.top[1])

    @staticmethod
    def layout(lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where pages start, their order by length, how many reach each step, and each block's place read backwards."""
        starts = np.cumsum(lengths) - lengths
        active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(1, lengths.max(initial=0) + 1))
        mirror = np.repeat(2 * starts + lengths - 1, lengths) - np.arange(lengths.sum())
        return starts, np.argsort(-lengths, kind="stable"), active, mirror

    def main_text(self, pages: list[list[tuple[tuple[str, ...], str, float]]]) -> np.ndarray:
        """Which blocks are main text, in memory of about half a kilobyte a block."""
        starts, order, active, mirror = self.layout(np.array([len(blocks) for blocks in pages]))
        paths, own, rest = features(pages)
        total = np.full(len(own), self.top[1][0], np.float32)
        for i, way in enumerate(self.ways):
            by_path = paths @ way.weights[0][:PATH_SIZE] + way.weights[2]
            at = mirror if i else slice(None)
            projected = rest[at] @ way.weights[0][PATH_SIZE:]
            projected += by_path[own[at]]
            total += (way.read(projected, starts[order], active) @ self.top[0][i * HIDDEN : (i + 1) * HIDDEN])[at]
        return total > 0

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = 20, at_once: int = 40) -> BlockLabeller:
        """Train on pages of block vectors and labels by Adam."""
        rng = np.random.default_rng(2)
        weights = [w for part in (self.ways[0].weights, self.ways[1].weights, self.top) for w in part]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for epoch in range(epochs):
            rate = 0.015 * (1 - epoch / epochs) + 0.0005
            order = rng.permutation(len(pages))
            for some in np.split(order, range(at_once, len(order), at_once)):
                x, y = (np.concatenate([pages[i][j] for i in some]) for j in range(2))
                error = ((self.score(x, np.array([len(pages[i][1]) for i in some])) - y) / len(y)).astype(np.float32)
                slope = error[:, None] * self.top[0]
                slopes = [*self.ways[0].backward(slope[:, :HIDDEN]), *self.ways[1].backward(slope[self.mirror, HIDDEN:])]
                slopes += [self.both.T @ error, error.sum(keepdims=True)]
                step += 1
                for w, d, m, v in zip(weights, slopes, first, second, strict=True):
                    m += 0.1 * (d - m)
                    v += 0.001 * (d * d - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        for way in self.ways:
            del way.seen
        del self.mirror, self.both
        return self


MAIN = ["article", "main", "div .content", "div .post .body", "section .entry", "div .article .text", "div .story", "main article", "div #", "div .main .content article"]
MENU = ["nav", "div .menu", "ul .navigation", "div .nav .bar", "header nav", "div .breadcrumbs", "div .tabs"]
ASIDE = [
    "aside", "div .sidebar", "div .ad", "div .ads .banner", "div .sponsored", "div .promo", "div .cookie .notice", "div .notice", "div .consent .banner", "div .alert",
    "div .related", "div .share", "div .newsletter", "form", "form .search", "div .signup form", "div .widget", "section .recommended", "div .popup", "div .subscribe",
]
COMMENTS = ["section .comments", "div .comments", "ol .comment .list", "div .comment", "div .discussion", "section .responses", "div .disqus .thread", "div .reader .comments"]
EDGES = {"header": ["header", "div .header", "div .masthead", "div .banner"], "footer": ["footer", "div .footer", "div .copyright", "div .legal .footer"]}

SECTIONS = {"article", "aside", "footer", "header", "main", "nav", "section"}

KNOWN_CLASSES = {x for options in (MAIN, MENU, ASIDE, COMMENTS, *EDGES.values()) for path in options for x in path.split() if x[0] == "."}
"""Class names that the training pages use; the network has learned nothing about others and does not see them."""


def made_up_page(rng: np.random.Generator, unfamiliar: float = 0.0) -> tuple[list, np.ndarray]:
    """Blocks of an invented page, and which of them are its article.

    With the probability ``unfamiliar`` the page's classes get names that mean
    nothing, and mostly its sectioning tags are plain too, so that the network
    learns to go by place, length, links and shares of the text as well.
    """
    strange = rng.random() < unfamiliar
    plain = strange and rng.random() < 0.7
    renamed: dict[str, str] = {}

    def disguise(names):
        if not strange:
            return names
        named = [x if x[0] == "." or not plain or x not in SECTIONS else "div" for x in names]
        if plain and not any(x[0] == "." for x in names):
            named.append("." + "".join(names))
        return [renamed.setdefault(x, f".{x[1:]}zq") if x[0] == "." else x for x in named]

    blocks, labels = [], []
    known = ["".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(1, 9))) for _ in range(300)]
    usual = 1 / np.arange(1, 301)  # a few words make up much of any text
    wrap = [[], ["div"], ["div", ".wrapper"], ["div", ".page", ".container"]][rng.integers(4)]
    pick = lambda options: disguise(options[rng.integers(len(options))].replace("#", "").split())

    def add(path, tag, low, high, main, link=0.0):
        words = rng.choice(known, int(np.exp(rng.uniform(np.log(low), np.log(high + 1)))), p=usual / usual.sum())
        ends = "." if rng.random() < (0.9 if main or high > 20 else 0.3) else ""
        text = " ".join(w + ("," if rng.random() < 0.06 and high > 20 else "." if rng.random() < 0.08 and high > 20 else "") for w in words) + ends
        blocks.append((joined((), ("html", "body", *wrap, *path, *tag.split())), text, float(link)))
        labels.append(main)

    def extra(path=()):
        kind = rng.random()
        if kind < 0.3:
            for _ in range(rng.integers(3, 10)):
                add([*path, *pick(MENU)], ["ul li", "li", "div", ""][rng.integers(4)], 1, 4, False, 1)
        else:
            own = pick(ASIDE)
            for _ in range(rng.integers(1, 5)):
                add([*path, *own], ["p", "", "div", "h3", "ul li"][rng.integers(5)], 1, 80, False, rng.random() < 0.4)

    if rng.random() < 0.6:
        add(pick(EDGES["header"]), ["", "h1", "p", "div"][rng.integers(4)], 1, 12, False, rng.random() < 0.5)
    for _ in range(rng.integers(0, 4)):
        extra()
    body = pick(MAIN)
    if rng.random() < 0.8:
        add([*body, *(["header"] if rng.random() < 0.2 else [])], ["h1", "h2"][rng.random() < 0.2], 1, 15, True)
    for _ in range(rng.integers(1, 20)):
        add(body, rng.choice(["p", "p", "p", "p", "", "h2", "h3", "ul li", "blockquote p", "div", "pre", "table tr td", "figure figcaption"]), 1, 150, True, rng.random() < 0.03)
        if rng.random() < 0.15:
            extra(body)
    if rng.random() < 0.5:
        own = [*(body if rng.random() < 0.5 else []), *pick(COMMENTS)]
        for _ in range(rng.integers(1, 12)):
            add(own, ["p", "li p", "div p", "article p", "div", "h3"][rng.integers(6)], 1, 80, False)
    for _ in range(rng.integers(0, 3)):
        extra()
    if rng.random() < 0.8:
        for _ in range(rng.integers(1, 4)):
            add(pick(EDGES["footer"]), ["", "p", "div", "ul li"][rng.integers(4)], 1, 40, False, rng.random() < 0.3)
    return blocks, np.array(labels, np.float32)


def train_labeller(pages: int = TRAINING_PAGES, seed: int = 3) -> BlockLabeller:
    """A labeller trained on ``pages`` made-up pages, the same on every run."""
    rng = np.random.default_rng(seed)
    made = [made_up_page(rng, UNFAMILIAR) for _ in range(pages)]
    return BlockLabeller().fit([(vectors([blocks]), labels) for blocks, labels in made])


def extract_text(pages: DataFrame, labeller: BlockLabeller, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with their main text as ``text`` and its length as ``n_chars``.

    A page is cut into blocks of text at its block-level tags.  The network
    reads the whole sequence of blocks, as tag paths, hashed words and lengths,
    in both directions and labels every block; those of the article are joined
    in page order with an empty line between them.  Character references are
    decoded and white space inside a block becomes one space.  A page that is
    NULL or empty or has no main text gives an empty text.  All rows stay;
    ``keep`` limits the other columns (by default all but ``html``), and columns
    named like the results are replaced.
    """
    table = pages.sparkSession.sparkContext.broadcast(labeller)
    carried = [c for c in (pages.columns if keep is None else keep) if c.lower() not in {"text", "n_chars", html.lower()}]
    source = pages.select(*[pages[f"`{c}`"] for c in carried], pages[html].alias("_html"))

    def run(batches):
        for batch in batches:
            for piece in texts.pieces(batch, len(carried)):
                found = [blocks_of(page or "") for page in piece.column(len(carried)).to_pylist()]
                lengths = np.array([len(blocks) for blocks in found])
                every = [block for blocks in found for block in blocks]
                main = table.value.main_text(found) if every else np.zeros(0, bool)
                ends = np.cumsum(lengths)
                joined = ["\n\n".join(every[i][1] for i in range(a, b) if main[i]) for a, b in zip(ends - lengths, ends, strict=True)]
                sizes = pa.array([len(text) for text in joined], pa.int64())
                yield pa.RecordBatch.from_arrays([*piece.columns[:-1], pa.array(joined, pa.string()), sizes], [*carried, "text", "n_chars"])

    return source.mapInArrow(run, T.StructType([*source.schema[:-1], *T.StructType.fromDDL("text string, n_chars long")]))
