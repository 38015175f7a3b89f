"""Benchmark passages in training texts, found with a generalised suffix automaton."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import fresh, read_table, text_or_empty

# A word: digits, lower-case letters and everything beyond ASCII.
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

# The same over UTF-8 bytes, as a table: capitals become small, all that parts words becomes a space.
BYTES_OF_WORDS = bytes(b if b > 0x7F else ord(c) if (c := chr(b).lower()).isalnum() else 0x20 for b in range(256))

# Words of the benchmark that one automaton holds (about 0.2 GB in a worker). Texts
# are searched with one after the other if the benchmark is larger.
WORDS_PER_AUTOMATON = 300_000

# Words of a text inside benchmark windows, the ranges they form, and the items they come from.
Overlap = tuple[int, list[tuple[int, int]], list[str]]


def words_of(text: str) -> list[bytes]:
    """The words of a text in lower case, as UTF-8."""
    return text.encode("utf-8", "replace").translate(BYTES_OF_WORDS).split()


class BenchmarkAutomaton:
    """A suffix automaton of all items' words that finds their windows in a stream of words.

    A window is ``window`` consecutive words of an item, or the whole of an item
    that is shorter.  States know the longest word sequence they stand for
    (``length``) and the state of its longest shorter suffix (``link``).
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: dict[int, set[str]] = {}
        self.shorter: dict[int, set[str]] = {}
        self.shortest = window
        for item, words in items:
            numbers = [self.numbers.setdefault(w, len(self.numbers)) for w in words]
            state = 0
            for position, number in enumerate(numbers, 1):
                state = self._append(state, number)
                if position >= window:
                    self.ends.setdefault(state, set()).add(item)
            if 0 < len(numbers) < window:
                self.shorter.setdefault(state, set()).add(item)
                self.shortest = min(self.shortest, len(numbers))
        self.below: dict[int, list[int]] = {}
        for state, link in enumerate(self.link):
            self.below.setdefault(link, []).append(state)
        self._found: dict[int, frozenset[str]] = {}

    def _state(self, length: int, link: int, steps: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(steps)
        return len(self.length) - 1

    def _split(self, source: int, number: int, target: int) -> int:
        """A state of its own for the shorter sequences of ``target`` that ``source`` leads to."""
        copy = self._state(self.length[source] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while source >= 0 and self.next[source].get(number) == target:
            self.next[source][number] = copy
            source = self.link[source]
        return copy

    def _append(self, last: int, number: int) -> int:
        """Add one word after the sequence of ``last``; items share the states of common sequences."""
        known = self.next[last].get(number)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, number, known)
        new, source = self._state(self.length[last] + 1, 0, {}), last
        while source >= 0 and number not in self.next[source]:
            self.next[source][number] = new
            source = self.link[source]
        if source >= 0:
            target = self.next[source][number]
            exact = self.length[target] == self.length[source] + 1
            self.link[new] = target if exact else self._split(source, number, target)
        return new

    def _items_of(self, state: int) -> frozenset[str]:
        """Items that hold the state's sequence: they end in the state or in one whose suffix it is."""
        if state not in self._found:
            found, rest = set(), [state]
            while rest:
                s = rest.pop()
                found |= self.ends.get(s, set())
                rest.extend(self.below.get(s, ()))
            self._found[state] = frozenset(found)
        return self._found[state]

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges covered by windows (end exclusive, merged, ascending) and the items they come from."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        position = 0
        for known, run in groupby(map(self.numbers.get, words), key=lambda n: n is not None):
            numbers = list(run)
            if known and len(numbers) >= self.shortest:
                self._search_run(numbers, position, spans, items)
            position += len(numbers)
        return spans, items

    def _search_run(self, numbers: list[int], offset: int, spans: list[tuple[int, int]], items: set[str]) -> None:
        steps, link, length, window = self.next, self.link, self.length, self.window
        state = matched = 0
        for end, number in enumerate(numbers, offset + 1):
            while state and number not in steps[state]:
                state = link[state]
                matched = length[state]
            state = steps[state].get(number, 0)
            matched = matched + 1 if state else 0
            covered = 0
            if matched >= window:
                while length[link[state]] >= window:
                    state = link[state]
                    matched = length[state]
                covered = window
                items |= self._items_of(state)
            if self.shorter and matched >= self.shortest:
                s = state
                while s > 0:
                    if s in self.shorter and length[s] <= matched:
                        covered = max(covered, length[s])
                        items |= self.shorter[s]
                    s = link[s]
            if covered:
                start = end - covered
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))


def automata(benchmark: DataFrame, window: int, id_col: str, text_col: str) -> Iterator[BenchmarkAutomaton]:
    """Automata over all items, each of a bounded number of words; rows arrive one partition at a time."""
    block: list[tuple[str, list[bytes]]] = []
    size = 0
    rows = benchmark.select(F.col(f"`{id_col}`").cast("string"), text_or_empty(text_col))
    for item, text in rows.toLocalIterator():
        words = words_of(text)
        if block and size + len(words) > WORDS_PER_AUTOMATON:
            yield BenchmarkAutomaton(block, window)
            block, size = [], 0
        block.append((item or "", words))
        size += len(words)
    yield BenchmarkAutomaton(block, window)


def search_of(benchmark: DataFrame, window: int, id_col: str, text_col: str) -> Callable[[list[bytes]], Overlap]:
    """A function for tasks that finds in a text's words what they share with the whole benchmark."""
    context = benchmark.sparkSession.sparkContext
    shared = [context.broadcast(automaton) for automaton in automata(benchmark, window, id_col, text_col)]

    def search(words: list[bytes]) -> Overlap:
        found = [automaton.value.search(words) for automaton in shared]
        spans = merged(span for spans, _ in found for span in spans)
        return sum(end - start for start, end in spans), spans, sorted(set().union(*(items for _, items in found)))

    return search


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    overlap_col: str = "overlap",
) -> DataFrame:
    """Adds to each document what it shares with the benchmark.

    The new struct column holds ``n_words``, ``n_hit`` (words inside windows of
    the benchmark), ``spans`` (their merged word ranges) and ``items`` (ids as
    strings, sorted).  Null texts have no words; benchmark items without words
    match nothing; repeated rows and items are each treated alike.  A column that
    already has the name of the new one is replaced.
    """
    search = search_of(benchmark, window, item_id_col, item_text_col)

    @F.pandas_udf("n_words long, n_hit long, spans array<struct<start:int,end:int>>, items array<string>")
    def overlap(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for words in map(words_of, texts):
                n_hit, spans, items = search(words)
                rows.append((len(words), n_hit, [{"start": a, "end": b} for a, b in spans], items))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items"])

    return docs.withColumn(overlap_col, overlap(text_or_empty(text_col)))


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges that overlap or touch joined into one each, ascending."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and joined[-1][1] >= start:
            start, end = joined[-1][0], max(end, joined.pop()[1])
        joined.append((start, end))
    return joined


def remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the given ranges and what stands between them."""
    places = [(m.start(), m.end()) for m in WORD.finditer(text.translate(UPPER_TO_LOWER))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return "".join(kept) + text[at:]


def decontaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Documents without benchmark passages, in their own columns.

    Passages of at least ``window`` benchmark words are cut from the text.  A
    document that consists of them to more than ``max_coverage`` goes altogether.
    Documents without a hit stay as they are, null texts included.  One Python function
    searches and cuts, so a task keeps a single worker busy.
    """
    (column,) = fresh(docs, "cleaned")
    search = search_of(benchmark, window, "item_id", "text")

    @F.pandas_udf("kept boolean, rest string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = words_of(text)
                n_hit, spans, _ = search(words)
                kept = n_hit <= max_coverage * len(words)
                rows.append((kept, remove_spans(text, spans) if kept and spans else None))
            yield pd.DataFrame(rows, columns=["kept", "rest"])

    # Spark would run a deterministic function again for the filter, in a Python worker of its own.
    found = docs.withColumn(column, clean.asNondeterministic()(text_or_empty(text_col)))
    return found.filter(F.col(column).kept).withColumn(text_col, F.coalesce(F.col(column).rest, F.col(f"`{text_col}`"))).drop(column)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in windows of ten benchmark words, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = F.col("overlap")
    return benchmark_overlap(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        found.n_words.alias("n_words"),
        found.n_hit.alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        (found.n_hit > 0).alias("contaminated"),
    )
