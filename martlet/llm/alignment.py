"""Which tokens of two vocabularies cover the same bytes of a text, over a whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.tables import read_table, stored, text_or_empty
from martlet.llm.vocabularies import Vocabulary, vocabulary_of

# Characters of text that are aligned together: what a task holds in memory.
CHARS_PER_BLOCK = 1_000_000

# Row numbers in a block of texts and token pairs share one 64-bit number.
PAIR_BITS = 40


def spans(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each token when the tokens stand one after the other."""
    ends = np.cumsum(sizes[ids], dtype=np.int64)
    return ends - sizes[ids], ends


def coalesced(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of each interval's group; a group ends where no interval reaches on."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    breaks = np.zeros(len(order), dtype=np.int64)
    breaks[1:] = starts[order][1:] >= reached[:-1]
    groups = np.empty(len(order), dtype=np.int64)
    groups[order] = np.cumsum(breaks)
    return groups


def overlaps(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, as positions on both sides."""
    first = np.searchsorted(right[1], left[0], side="right")
    n = np.searchsorted(right[0], left[1], side="left") - first
    before = np.cumsum(n) - n
    return np.repeat(np.arange(len(n)), n), np.arange(n.sum()) + np.repeat(first - before, n)


class Aligner:
    """Aligns blocks of texts between two vocabularies, ``left`` and ``right``."""

    def __init__(self, left: Vocabulary, right: Vocabulary):
        self.left, self.right = left, right
        self.sizes = [np.array(list(map(len, v.tokens)), dtype=np.int64) for v in (left, right)]
        # Each id with what may follow it: another token of its side, or the other side.
        self.left_text = [f"{i}{mark}" for i in range(len(left.tokens)) for mark in ",|"]
        self.right_text = [f"{i}{mark}" for i in range(len(right.tokens)) for mark in ",;"]

    def ids(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both sides' ids of a text, or none if either side does not give back its bytes."""
        if text:
            whole = (" " + text).encode()
            found = self.left.encode(" " + text), self.right.encode(text)
            sides = zip((self.left, self.right), found)
            if all(v.exact or b"".join(map(v.tokens.__getitem__, ids.tolist())) == whole for v, ids in sides):
                return found
        return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.uint32)

    def block(self, texts: list[str]) -> dict[str, object]:
        """The alignment of all texts as if they were one; texts share no group."""
        both = [self.ids(text) for text in texts]
        left, right = (np.concatenate([ids[side] for ids in both]).astype(np.int64) for side in (0, 1))
        n_left, n_right = (np.array([len(ids[side]) for ids in both]) for side in (0, 1))
        row = np.repeat(np.arange(len(texts)), n_left)
        left_spans, right_spans = spans(left, self.sizes[0]), spans(right, self.sizes[1])
        groups = coalesced(*map(np.concatenate, zip(left_spans, right_spans)))
        left_groups, right_groups = groups[: len(left)], groups[len(left) :]

        from_left, from_right = overlaps(left_spans, right_spans)
        pair = left[from_left] * len(self.right.tokens) + right[from_right]
        held, times = np.unique(row[from_left] << PAIR_BITS | pair, return_counts=True)
        pairs, place, holders = np.unique(held & ((1 << PAIR_BITS) - 1), return_inverse=True, return_counts=True)
        rows = np.arange(len(texts))
        return {
            "n_left": n_left,
            "n_right": n_right,
            "n_groups": np.bincount(row[np.flatnonzero(np.diff(left_groups, prepend=-1))], minlength=len(texts)),
            "groups": self.group_texts(left, right, left_groups, right_groups, n_left + n_right),
            "n_pairs": np.diff(np.searchsorted(held >> PAIR_BITS, [*rows, len(texts)])),
            "places": place.astype("<u4").tobytes(),
            "times": times.astype("<u4").tobytes(),
            "pairs": pairs,
            "holders": holders,
        }

    def group_texts(self, left, right, left_groups, right_groups, n_tokens) -> list[str]:
        """Per text its groups, such as ``1,2|7;3|8,9``."""
        tokens = np.empty(len(left) + len(right), dtype=object)
        ends = [np.append(np.diff(groups) > 0, True)[: len(groups)] for groups in (left_groups, right_groups)]
        at_left = np.arange(len(left)) + np.searchsorted(right_groups, left_groups, side="left")
        at_right = np.arange(len(right)) + np.searchsorted(left_groups, right_groups, side="right")
        tokens[at_left] = list(map(self.left_text.__getitem__, (2 * left + ends[0]).tolist()))
        tokens[at_right] = list(map(self.right_text.__getitem__, (2 * right + ends[1]).tolist()))
        written, borders = tokens.tolist(), [0, *np.cumsum(n_tokens).tolist()]
        return ["".join(written[start:stop])[:-1] for start, stop in zip(borders, borders[1:])]


def aligned_blocks(
    docs: DataFrame, left: Callable[[], Vocabulary], right: Callable[[], Vocabulary], id_col: str, text_col: str
) -> DataFrame:
    """One row for each block of documents: arrays over its documents, and over the token pairs linked in it."""

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(left(), right())
        task, blocks, ids, texts, chars = TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pd.DataFrame:
            return pd.DataFrame([{"block": task << 32 | blocks, "doc_id": ids, **aligner.block(texts)}])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["body"]):
                ids.append(doc_id)
                texts.append(text)
                chars += len(text) + 1
                if chars >= CHARS_PER_BLOCK:
                    yield row()
                    blocks, ids, texts, chars = blocks + 1, [], [], 0
        if texts:
            yield row()

    # Ids travel as text, since pandas would turn whole numbers among nulls into fractions.
    rows = docs.select(F.col(f"`{id_col}`").cast("string").alias("doc_id"), text_or_empty(text_col).alias("body"))
    return rows.mapInPandas(
        align,
        "block long, doc_id array<string>, n_left array<long>, n_right array<long>, n_groups array<long>, "
        "groups array<string>, n_pairs array<long>, places binary, times binary, pairs array<long>, holders array<long>",
    )


def pair_counts(blocks: DataFrame, right_size: int) -> DataFrame:
    """Per pair of linked ids: how many documents hold it, and whether no other pair of its left id has more."""
    totals = blocks.select(F.inline(F.arrays_zip("pairs", "holders"))).groupBy("pairs").agg(F.sum("holders").alias("held"))
    # A left id has at most as many partners as the right vocabulary has entries.
    partners = Window.partitionBy(F.floor(F.col("pairs") / right_size))
    return totals.select(F.col("pairs").alias("pair"), "held", (F.col("held") == F.max("held").over(partners)).alias("best"))


def token_alignment(
    docs: DataFrame,
    left_path: str | None = None,
    right_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    shape: Callable[[Column], Column] = lambda groups: groups,
) -> DataFrame:
    """Aligns the tokens of two vocabularies in every document, and weighs the links by the corpus.

    The left file is a byte-level vocabulary and gets a space and the text, the right
    one a piece model, which adds the space itself.  Special tokens in a text are
    plain text.  Where both sides end a token at the same byte, a group ends.
    Tokens are linked if they share a byte.  A pair of ids counts once for each
    document that links it.

    Per row of ``docs``: ``doc_id, n_left, n_right`` (tokens), ``n_groups, n_links,
    n_best`` (links to the partner that its left id has in most documents, or one of
    them), ``count_sum`` (documents that hold the pair, summed over the links) and
    ``groups`` (``1,2|7;3|8,9``: left ids, right ids; next group), passed through
    ``shape`` before it is stored.  Null and empty texts, and texts that either
    side does not give back byte by byte, have no tokens.  Repeated rows count each
    time, other columns are ignored.

    Documents are aligned in blocks.  A block sends each of its pairs once, so a pair
    that every document holds costs one row per block.
    """
    spark = docs.sparkSession
    left = vocabulary_of(spark, "byte_bpe_50k.json", left_path)
    right = vocabulary_of(spark, "piece_bpe_32k.model", right_path)
    blocks = aligned_blocks(docs, left, right, id_col, text_col)
    blocks = stored(blocks.withColumn("groups", F.transform("groups", shape)), "aligned-blocks")

    counts = pair_counts(blocks, len(right().tokens))
    wanted = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    answers = (
        wanted.join(counts, "pair")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("place", "held", "best"))).alias("answer"))
        .select("block", F.col("answer.held").alias("held"), F.col("answer.best").alias("best"))
    )

    @F.pandas_udf("n_links array<long>, n_best array<long>, count_sum array<long>")
    def weigh(n_pairs: pd.Series, places: pd.Series, times: pd.Series, held: pd.Series, best: pd.Series) -> pd.DataFrame:
        rows = []
        for sizes, place, n, documents, top in zip(n_pairs, places, times, held, best):
            ends = np.cumsum(sizes)
            if not ends[-1]:
                rows.append((0 * ends,) * 3)
                continue
            place, n = np.frombuffer(place, dtype="<u4"), np.frombuffer(n, dtype="<u4").astype(np.int64)
            totals = (np.append(0, np.cumsum(x)) for x in (n, n * top[place], n * documents[place]))
            rows.append(tuple(total[ends] - total[ends - sizes] for total in totals))
        return pd.DataFrame(rows, columns=["n_links", "n_best", "count_sum"])

    weighed = blocks.drop("pairs", "holders").join(answers, "block", "left").withColumn(
        "weight", weigh("n_pairs", "places", "times", "held", "best")
    )
    fields = ["doc_id", "n_left", "n_right", "n_groups", "groups"]
    each = F.arrays_zip(*fields, *(F.col(f"weight.{c}").alias(c) for c in ("n_links", "n_best", "count_sum")))
    return weighed.select(F.inline(each)).select(
        F.col("doc_id").cast(docs.schema[id_col].dataType), "n_left", "n_right", "n_groups", "n_links", "n_best", "count_sum", "groups"
    )


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """All documents aligned between a byte-level and a word-piece vocabulary, with a digest of the groups."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    aligned = token_alignment(read_table(spark, folder, "documents"), shape=digest)
    return aligned.withColumnsRenamed({"n_left": "n_a", "n_right": "n_b", "groups": "groups_sha256"})
