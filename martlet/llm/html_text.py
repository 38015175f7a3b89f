"""Main text of web pages: a linear-chain conditional random field over DOM leaf blocks."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.tables import text_or_empty

# Elements that start and end a block; all others are part of the running text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html iframe legend li main menu nav ol option p pre section "
    "select summary table tbody td tfoot th thead title tr ul".split()
)
# Elements without an end tag, and those whose content is no text of the page.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN_TAGS = frozenset("head iframe noscript object script style svg template textarea title".split())
# A new one of these ends an open one of the same kind.
SIBLING_TAGS = {
    "p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
# Only these, and elements inside them, can close themselves with a slash.
DRAWING_TAGS = frozenset({"svg", "math"})
CLOSES_PARAGRAPH = BLOCK_TAGS - {"button", "body", "html", "head", "td", "th", "tr", "option", "caption"}

WHITE_SPACE = re.compile(r"\s+")
COMMENT = re.compile(r"<!--(?:-?>|.*?--!?>)", re.DOTALL)
NAME_PARTS = re.compile(r"[a-z]{2,}")


@dataclass
class Block:
    """A stretch of text between block borders, with the elements around it."""

    text: str
    path: tuple[str, ...]
    names: tuple[str, ...]
    link_share: float


class BlockParser(HTMLParser):
    """Collects the text blocks of a page in order; broken markup is read as far as it goes."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.hidden = self.links = 0
        self.text: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = WHITE_SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            path = tuple(tag for tag, _ in self.open if tag in BLOCK_TAGS)
            names = tuple(dict.fromkeys(n for _, own in self.open for n in own))
            self.blocks.append(Block(text, path, names, min(1.0, self.linked / len(text))))
        self.text, self.linked = [], 0

    def close(self) -> None:
        super().close()
        self.end_block()

    def _leave(self, depth: int) -> None:
        while len(self.open) > depth:
            tag, _ = self.open.pop()
            self.hidden -= tag in UNSEEN_TAGS
            self.links -= tag == "a"

    def _last(self, tags: Iterable[str], within: frozenset[str]) -> int | None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in tags:
                return depth
            if self.open[depth][0] in within:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            closed = SIBLING_TAGS.get(tag, set()) | ({"p"} if tag in CLOSES_PARAGRAPH else set())
            around = frozenset({"ul", "ol", "dl", "table", "select", "article", "section", "div"}) - closed
            while closed and (depth := self._last(closed, around)) is not None:
                self._leave(depth)
        if tag == "body":
            self._leave(0)
        if tag in VOID_TAGS:
            self.text.append(" " if tag == "br" else "")
            return
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "aria-label")).lower()
        self.open.append((tag, tuple(dict.fromkeys(NAME_PARTS.findall(named)))))
        self.hidden += tag in UNSEEN_TAGS
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self._last(DRAWING_TAGS, frozenset()) is not None:
            self._leave(len(self.open) - 1)

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Where the comment at ``i`` ends; one that nothing ends runs to the end of the page, as in browsers."""
        comment = COMMENT.match(self.rawdata, i)
        return comment.end() if comment else len(self.rawdata)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        depth = self._last({tag}, frozenset())
        if depth is not None and tag not in VOID_TAGS:
            self._leave(depth)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data.strip()) if self.links else 0


def blocks_of(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


def features(block: Block) -> list[str]:
    """What the field knows of a block: its elements, their names, and coarse facts of its text."""
    words = block.text.split(" ")
    marks = sum(block.text.count(c) for c in ".!?,;:")
    return [
        *(f"in {tag}" for tag in dict.fromkeys(block.path)),
        *(f"named {name}" for name in block.names),
        f"tag {block.path[-1] if block.path else 'none'}",
        f"words {min(len(words).bit_length(), 7)}",
        f"links {int(block.link_share * 3.99)}",
        f"marks {min(marks.bit_length(), 4)}",
        f"ends {block.text[-1] if block.text[-1] in '.!?:,' else 'open'}",
        "any",
    ]


class BlockField:
    """The conditional random field: feature weights for two labels and weights for label pairs."""

    def __init__(self, names: Sequence[str]):
        self.number = {f: i for i, f in enumerate(names)}
        self.weights = np.zeros((len(self.number), 2))
        self.pairs = np.zeros((2, 2))

    def numbered(self, blocks: Sequence[Block]) -> list[list[int]]:
        return [[self.number[f] for f in features(b) if f in self.number] for b in blocks]

    def scores(self, page: list[list[int]]) -> np.ndarray:
        return np.array([self.weights[f].sum(axis=0) for f in page]).reshape(-1, 2)

    def decode(self, page: list[list[int]]) -> list[int]:
        """The likeliest labels of a page's blocks (Viterbi)."""
        if not page:
            return []
        back, best = [], (0.0, 0.0)
        (aa, ab), (ba, bb) = self.pairs.tolist()
        for a, b in self.scores(page).tolist():
            to_a, to_b = (best[0] + aa, best[1] + ba), (best[0] + ab, best[1] + bb)
            if not back:
                to_a = to_b = (0.0, 0.0)
            back.append((int(to_a[1] > to_a[0]), int(to_b[1] > to_b[0])))
            best = (a + max(to_a), b + max(to_b))
        labels = [int(best[1] > best[0])]
        for step in reversed(back[1:]):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def expected(self, page: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of each block, and the expected number of each label pair."""
        scores = self.scores(page)
        n = len(scores)
        ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
        ahead[0] = scores[0]
        for i in range(1, n):
            ahead[i] = scores[i] + np.logaddexp(*(ahead[i - 1][:, None] + self.pairs))
        for i in range(n - 2, -1, -1):
            behind[i] = np.logaddexp(*(self.pairs + scores[i + 1] + behind[i + 1]).T)
        total = np.logaddexp(*ahead[-1])
        both = ahead[:-1, :, None] + self.pairs + (scores[1:] + behind[1:])[:, None, :] - total
        return np.exp(ahead + behind - total), np.exp(both).sum(axis=0)

    def fit(self, pages: Sequence[tuple[list[list[int]], list[int]]], rounds: int = 30, rate: float = 0.5) -> None:
        """Raise the likelihood of the labels page by page, with steps that shrink for frequent features (AdaGrad)."""
        seen, seen_pairs = np.full_like(self.weights, 1e-2), np.full_like(self.pairs, 1e-2)
        order = np.random.default_rng(7)
        for _ in range(rounds):
            for k in order.permutation(len(pages)):
                page, labels = pages[k]
                expected, pairs = self.expected(page)
                slope = np.zeros_like(self.weights)
                error = np.eye(2)[labels] - expected
                for found, e in zip(page, error):
                    slope[found] += e
                slope -= 1e-3 * self.weights
                true_pairs = np.zeros((2, 2))
                np.add.at(true_pairs, (labels[:-1], labels[1:]), 1)
                seen += slope**2
                seen_pairs += (true_pairs - pairs) ** 2
                self.weights += rate * slope / np.sqrt(seen)
                self.pairs += rate * (true_pairs - pairs) / np.sqrt(seen_pairs)


def train_block_field(pages: Iterable[tuple[str, str]]) -> BlockField:
    """Train on pages with their main text, one block a line.

    A block counts as main text when its text is the next line still missing.
    """
    examples = []
    for html, text in pages:
        blocks, missing = blocks_of(html), text.split("\n")
        labels = []
        for block in blocks:
            labels.append(int(bool(missing) and block.text == missing[0]))
            missing = missing[labels[-1] :]
        if blocks:
            examples.append((blocks, labels))
    field = BlockField(sorted({f for blocks, _ in examples for b in blocks for f in features(b)}))
    field.fit([(field.numbered(blocks), labels) for blocks, labels in examples])
    return field


def main_text(html: str, field: BlockField) -> str:
    blocks = blocks_of(html)
    return "\n".join(b.text for b, label in zip(blocks, field.decode(field.numbered(blocks))) if label)


def with_main_text(
    pages: DataFrame, labelled: DataFrame, html_col: str = "html", text_col: str = "text", max_labelled: int = 2_000
) -> DataFrame:
    """Adds the main text of each page, learnt from labelled pages.

    ``labelled`` holds ``html`` and ``text`` (the main text, one block a line); the
    field is trained on at most ``max_labelled`` of its rows, picked by a hash.
    Pages are read whole.  A null or empty page, and one without main text, gives
    an empty text.  Repeated rows stay; a column named ``text_col`` is replaced.
    """
    examples = labelled.select("html", "text").dropna().orderBy(F.xxhash64("html"), "html").limit(max_labelled).collect()
    field = pages.sparkSession.sparkContext.broadcast(train_block_field((r["html"], r["text"]) for r in examples))

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(lambda html: main_text(html, field.value))

    return pages.withColumn(text_col, extract(text_or_empty(html_col)))
