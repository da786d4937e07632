"""Main text of web pages: a recurrent network labels every block with the whole page in view.

A page is parsed into blocks of text, each with the path of tags it lies in and
their class and id names.  Path names and words are hashed into vectors, next to how
long a block is, how much of it is links and how much of it is punctuated.  A
bidirectional LSTM reads the page's sequence of vectors and tells main text from
menus, headers, footers, sidebars, notices, adverts, forms and comments.

The network is trained in numpy on invented layouts; no page of the corpus is learned
from.  Some use the names that pages commonly give to their parts.  In the others names
say nothing, so that the network has to go by what the blocks around look like.

A null or empty page, or one without main text, gives an empty string.  Rows are
independent of each other, so repeated rows and empty tables need no special case.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.tables import read_table, unused_name, with_results

PATH_SIZE, WORD_SIZE, HIDDEN = 384, 16, 16
INPUT = PATH_SIZE + WORD_SIZE + 5
MAIN = ["article", "main", "div.main", "div.content", "div.post", "div.entry", "section.article-body", "div.story"]
OTHER = [
    "nav", "header", "footer", "aside", "form", "div.ad", "div.ads", "div.advert", "div.sponsored", "div.promo",
    "div.menu", "div.sidebar", "div.cookie", "div.notice", "div.banner", "div.comments", "section.comments",
    "div.comment", "ul.menu", "div.footer", "div.header", "div.related", "div.share", "div.newsletter", "div.breadcrumb",
]  # parts of pages that hold no main text
INNER = ["p", "p", "p", "h1", "h2", "li", "div", "blockquote", "b", "td", "a"]
UNSEEN = {"script", "style", "template", "noscript", "head", "title", "svg", "iframe", "object", "select", "button", "textarea"}
PUNCTUATION = set(".,;:!?")
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "em", "font", "i", "img", "kbd", "mark", "q", "s", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr"}
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
}
"""Tags that end open ones of the same list or table, as their end tags can be left out."""
HOLDERS = {"ul", "ol", "dl", "table", "select"}
IN_HEAD = {"base", "basefont", "bgsound", "html", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
"""Tags that may stand in a page's head; any other one ends it, as </head> can be left out."""


class Block(NamedTuple):
    """A text with the hashed names of the path it lies in (as bits) and the share of it that is links."""

    path: int
    text: str
    linked: float


class BlockParser(HTMLParser):
    """Collects a page's blocks, in time that grows with the page's length only."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []  # each with the names of its whole path
        self.counts: Counter[str] = Counter()
        self.unseen = 0
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.path, self.filled, self.linked = 0, False, 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as <![CDATA[ have no meaning in a page: they end at the next > as comments do."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def end_block(self) -> None:
        if self.filled:
            text = "".join(self.pieces)
            self.blocks.append(Block(self.path, " ".join(text.split()), self.linked / len(text)))
        self.pieces, self.filled, self.linked = [], False, 0

    def close_from(self, place: int) -> None:
        """Close the open element at ``place`` and all within it."""
        for tag, _ in self.open[place:]:
            self.counts[tag] -= 1
            self.unseen -= tag in UNSEEN
        del self.open[place:]

    def close_nearest(self, tags: set[str], until: set[str] | None = None, within: set[str] | None = None) -> None:
        """Close the innermost open element of ``tags``, unless one of ``until``, or one not of ``within``, lies inside it."""
        if any(map(self.counts.__getitem__, tags)):
            for place in reversed(range(len(self.open))):
                tag = self.open[place][0]
                if tag in tags:
                    return self.close_from(place)
                if (until and tag in until) or (within and tag not in within):
                    return None
        return None

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.close_from(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag not in INLINE:
            self.end_block()
            self.close_nearest({"p"}, within=INLINE)
            if tag in CLOSES:
                self.close_nearest(CLOSES[tag], until=HOLDERS)
        elif tag == "br":
            self.pieces.append(" ")
        if tag not in EMPTY:
            named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            names = path_bits([tag, *re.findall(r"[a-z]+|[0-9]+", named.lower())])
            self.open.append((tag, names | (self.open[-1][1] if self.open else 0)))
            self.counts[tag] += 1
            self.unseen += tag in UNSEEN

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.close_nearest({tag})

    def handle_data(self, data: str) -> None:
        if has_text := not data.isspace():
            self.end_head()
        if not self.unseen:
            if has_text and not self.filled:
                self.path, self.filled = self.open[-1][1] if self.open else 0, True
            self.linked += len(data) if self.counts["a"] else 0
            self.pieces.append(data)


def page_blocks(html: str | None) -> list[Block]:
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


@lru_cache(maxsize=100_000)
def place_of(name: str, size: int) -> int:
    return zlib.crc32(name.encode()) % size


def path_bits(names: list[str]) -> int:
    bits = 0
    for name in names:
        bits |= 1 << place_of(name, PATH_SIZE)
    return bits


TEXT_TAGS = path_bits(["p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "li", "b", "i", "em", "strong", "a", "span"])
"""Tags that say what a text is, not which part of the page it belongs to."""


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row for each block: the names of its path, its words' shares, and what it looks like.

    That is its length, against the page's longest block too, that of the longest block in
    the same part of the page, the share of it that is links, and how many of its words
    end in punctuation.
    """
    rows = np.zeros((len(blocks), INPUT), np.float32)
    paths = b"".join(block.path.to_bytes(PATH_SIZE // 8, "little") for block in blocks)
    rows[:, :PATH_SIZE] = np.unpackbits(np.frombuffer(paths, np.uint8), bitorder="little").reshape(-1, PATH_SIZE)
    for row, block in zip(rows, blocks, strict=True):
        words = block.text.split(" ")
        places = [zlib.crc32(word.encode()) % WORD_SIZE for word in words]
        row[PATH_SIZE:-5] = np.bincount(places, minlength=WORD_SIZE) / len(words)
        row[-5:] = np.log1p(len(words)) / 5, 0, 0, block.linked, sum(word[-1:] in PUNCTUATION for word in words) / len(words)
    longest: dict[int, float] = {}
    for block, length in zip(blocks, rows[:, -5].tolist(), strict=True):
        part = block.path & ~TEXT_TAGS
        longest[part] = max(length, longest.get(part, 0))
    rows[:, -4] = rows[:, -5]
    rows[:, -3] = [longest[block.path & ~TEXT_TAGS] for block in blocks]
    rows[:, -4:-2] /= rows[:, -5].max(initial=1e-9)
    return rows


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class BlockLabeller:
    """A bidirectional LSTM with one output for each block: the chance that it is main text."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {"v": rng.normal(size=2 * HIDDEN) * 0.1, "c": np.zeros(1)}
        for way in "fb":
            self.weights["W" + way] = rng.normal(size=(INPUT + HIDDEN + 1, 4 * HIDDEN)) * 0.15

    def states(self, rows: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """The state after each block, in page order; gates are input, forget, output and candidate.

        ``rows`` holds one page, or several with the same number of blocks.
        """
        weights = self.weights["W" + way]
        given = rows @ weights[:INPUT] + weights[-1]
        *pages, blocks, _ = rows.shape
        state, cell, out = np.zeros((*pages, HIDDEN)), np.zeros((*pages, HIDDEN)), np.empty((*pages, blocks, HIDDEN))
        for place in range(blocks) if way == "f" else reversed(range(blocks)):
            sums = given[..., place, :] + state @ weights[INPUT:-1]
            gates, new = sigmoid(sums[..., : 3 * HIDDEN]), np.tanh(sums[..., 3 * HIDDEN :])
            before, earlier = cell, state
            cell = gates[..., HIDDEN : 2 * HIDDEN] * cell + gates[..., :HIDDEN] * new
            state = gates[..., 2 * HIDDEN :] * np.tanh(cell)
            out[..., place, :] = state
            if trace is not None:
                trace.append((place, earlier, before, gates, new, cell))
        return out

    def chances(self, rows: np.ndarray) -> np.ndarray:
        hidden = np.concatenate([self.states(rows, "f"), self.states(rows, "b")], axis=-1)
        return sigmoid(hidden @ self.weights["v"] + self.weights["c"])

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over a page's blocks, by backpropagation through time."""
        traces = {"f": [], "b": []}
        hidden = np.concatenate([self.states(rows, way, traces[way]) for way in "fb"], axis=1)
        wrong = (sigmoid(hidden @ self.weights["v"] + self.weights["c"]) - labels) / len(rows)
        found = {"v": wrong @ hidden, "c": wrong.sum(keepdims=True)}
        back = np.outer(wrong, self.weights["v"])
        for way, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            weights, slope = self.weights["W" + way], np.zeros_like(self.weights["W" + way])
            to_state, to_cell = np.zeros(HIDDEN), np.zeros(HIDDEN)
            for place, earlier, before, gates, new, cell in reversed(traces[way]):
                enter, keep, leave = gates.reshape(3, HIDDEN)
                to_state, squashed = to_state + back[place, part], np.tanh(cell)
                to_cell = to_cell + to_state * leave * (1 - squashed**2)
                to_gates = np.concatenate([to_cell * new, to_cell * before, to_state * squashed]) * gates * (1 - gates)
                sums = np.append(to_gates, to_cell * enter * (1 - new**2))
                slope += np.outer(np.concatenate([rows[place], earlier, [1]]), sums)
                to_state, to_cell = weights[INPUT:-1] @ sums, to_cell * keep
            found["W" + way] = slope
        return found


def random_text(rng: np.random.Generator, words: int, punctuated: bool) -> str:
    numbers = rng.integers(1 << 20, size=max(1, words)).tolist()
    text = " ".join(f"{number}," if punctuated and number % 8 == 0 else str(number) for number in numbers)
    return text + "." if punctuated else text


def named_layout(rng: np.random.Generator) -> tuple[list[Block], list[int]]:
    """Blocks of an invented page whose parts have telling names, and whether each is main text."""
    pick = lambda names: names[rng.integers(len(names))]
    parts = [pick(OTHER) for _ in range(rng.integers(0, 4))] + [pick(MAIN)] + [pick(OTHER) for _ in range(rng.integers(0, 4))]
    page, blocks, labels = pick([["html", "body"], ["body"], []]), [], []
    for part in parts:
        path = [*page, *re.findall("[a-z]+", part)]
        inside = re.findall("[a-z]+", pick(OTHER)) if part in MAIN and rng.random() < 0.3 else None
        for _ in range(rng.integers(1, 8)):
            nested = inside if inside and rng.random() < 0.3 else []
            text = random_text(rng, int(np.exp(rng.uniform(0, 5))), rng.random() < 0.7)
            blocks.append(Block(path_bits([*path, *nested, pick(INNER)]), text, float(rng.random() < 0.2)))
            labels.append(int(part in MAIN and not nested))
    return blocks, labels


def nameless_layout(rng: np.random.Generator) -> tuple[list[Block], list[int]]:
    """The same for a page whose names say nothing: lists of links and short notes surround an article."""
    pick = lambda names: names[rng.integers(len(names))]
    kinds = [pick(["links", "note"]) for _ in range(rng.integers(0, 4))] + ["main"] + [pick(["links", "note"]) for _ in range(rng.integers(0, 4))]
    shared = [*pick([["html", "body"], ["body"], []]), *pick([["div"], ["table", "tbody", "tr", "td"], ["center"], ["div", "div"]])]
    blocks, labels = [], []
    for kind in kinds:
        path = [*shared, pick(["div", "td", "section"]), f"name{rng.integers(1 << 20)}"]
        if kind == "main":
            sizes = [rng.integers(2, 15)] * int(rng.random() < 0.7) + [int(np.exp(rng.uniform(1, 5.3))) for _ in range(rng.integers(1, 9))]
            sizes[rng.integers(len(sizes))] = rng.integers(40, 200)
            looks = [(size, place > 0 or size > 15, 0.1 * (rng.random() < 0.2)) for place, size in enumerate(sizes)]
        elif kind == "links":
            looks = [(rng.integers(1, 6), False, 1.0) for _ in range(rng.integers(2, 10))]
        else:
            looks = [(rng.integers(2, 16), rng.random() < 0.7, 0.5 * (rng.random() < 0.3)) for _ in range(rng.integers(1, 3))]
        for words, punctuated, linked in looks:
            inner = pick(["li", "a", "div"]) if kind == "links" else pick(["p", "p", "div", "h1", "h2"])
            blocks.append(Block(path_bits([*path, inner]), random_text(rng, int(words), bool(punctuated)), float(linked)))
            labels.append(int(kind == "main"))
    return blocks, labels


def train_labeller(pages: int = 6000, seed: int = 0) -> BlockLabeller:
    """A network trained with Adam on invented pages, one at a time."""
    rng, network = np.random.default_rng(seed), BlockLabeller(seed)
    mean = {name: np.zeros_like(value) for name, value in network.weights.items()}
    square = {name: np.zeros_like(value) for name, value in network.weights.items()}
    for step in range(1, pages + 1):
        blocks, labels = nameless_layout(rng) if step % 4 == 0 else named_layout(rng)
        rate = 0.01 * (1 - step / (pages + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for name, slope in network.gradients(block_vectors(blocks), np.array(labels)).items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.001 * (slope**2 - square[name])
            network.weights[name] -= rate * mean[name] / (np.sqrt(square[name]) + 1e-8)
    return network


def extract_main_text(pages: DataFrame, network: BlockLabeller) -> DataFrame:
    """``pages`` (with a column html) with a column text: main blocks in page order, one to a line."""

    def main_texts(pages: list[str | None]) -> list[list[str]]:
        parsed, texts, by_length = [page_blocks(html) for html in pages], [""] * len(pages), {}
        for page, blocks in enumerate(parsed):
            by_length.setdefault(len(blocks), []).append(page)
        for length, alike in by_length.items():
            if length:
                chances = network.chances(np.stack([block_vectors(parsed[page]) for page in alike]))
                for page, chance in zip(alike, chances, strict=True):
                    main = [block.text for block, is_main in zip(parsed[page], chance >= 0.5, strict=True) if is_main]
                    texts[page] = "\n".join(main)
        return [texts]

    text = unused_name(pages, "text")
    return with_results(pages, "html", lambda: main_texts, f"`{text}` string")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    pages = read_table(spark, base_dir, "pages", "page_id", "url", "html")
    return extract_main_text(pages, train_labeller()).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
