"""Hard negatives for contrastive training, searched in R-trees over the vectors.

Vectors are rounded down to whole steps, so that scores (inner products) are exact
integers and every run gives the same answer.  The vectors are dealt by label and
first coordinate, and each part of bounded size is packed into an R-tree.  A box's
borders give an interval for the inner product with any query.  Boxes outside it
are left out, and nothing else is, so the search is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.tables import stored

# Vectors in a leaf, and boxes in a box above it.
LEAF_ROWS = 256
FANOUT = 8

# Numbers in the vectors of one tree: what a task holds of the corpus at once.
TREE_VALUES = 4_000_000

# Anchors that are searched for in one pass over the corpus, and at once in a tree.
ANCHORS_PER_PASS = 50_000
ANCHORS_AT_ONCE = 2_048

# Whole numbers up to here are exact in a 64-bit floating-point number.
EXACT = 2**53


def matrix(rows: list[np.ndarray] | pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of one matrix; missing last coordinates are zero."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def percent_of(score: np.ndarray, percent: int) -> np.ndarray:
    """That part of each score, rounded down; no product leaves 64 bits."""
    return score // 100 * percent + score % 100 * percent // 100


def tiles(points: np.ndarray, coordinates: list[int], leaf_rows: int) -> np.ndarray:
    """An order of the points in which each run of ``leaf_rows`` lies close together (sort-tile-recursive)."""
    leaves = -(-len(points) // leaf_rows)
    if leaves <= 1 or not coordinates:
        return np.arange(len(points))
    order = np.argsort(points[:, coordinates[0]], kind="stable")
    slabs = int(np.ceil(leaves ** (1 / len(coordinates))))
    size = -(-leaves // slabs) * leaf_rows
    parts = [order[at : at + size] for at in range(0, len(order), size)]
    return np.concatenate([part[tiles(points[part], coordinates[1:], leaf_rows)] for part in parts])


class Tree:
    """An R-tree over labelled vectors.  Level 0 are the leaves, the last level is the root."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        by_label = np.argsort(labels, kind="stable")
        runs = np.split(by_label, np.flatnonzero(np.diff(labels[by_label])) + 1)
        widest = np.argsort(-points.std(axis=0), kind="stable")
        cuts = max(1, int(np.ceil(np.log2(max(1, len(points) / leaf_rows)))))
        order = np.concatenate([run[tiles(points[run], widest[:cuts].tolist(), leaf_rows)] for run in runs])
        self.ids, self.labels, self.points, self.leaf_rows = ids[order], labels[order], points[order], leaf_rows
        lows = highs = np.column_stack([self.labels, self.points])
        self.levels, step = [], leaf_rows
        while not self.levels or len(lows) > 1:
            edges = np.arange(0, len(lows), step)
            lows, highs = np.minimum.reduceat(lows, edges), np.maximum.reduceat(highs, edges)
            self.levels.append((lows, highs))
            step = FANOUT


@dataclass
class Search:
    """The best rows found so far for some anchors, each with one or more windows of allowed scores.

    With ``same``, only rows of the anchor's own label count, without it only others.
    """

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    floors: np.ndarray
    ceilings: np.ndarray
    keep: int
    same: bool

    def __post_init__(self) -> None:
        shape = (*self.floors.shape, self.keep)
        self.scores, self.found = np.full(shape, -np.inf, self.points.dtype), np.zeros(shape, dtype=np.int64)
        self.up, self.down = np.maximum(self.points, 0), np.minimum(self.points, 0)

    def open(self, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, float]:
        """Which of the anchors ``at`` a box may still serve, and the highest score that it may hold."""
        most = self.up[at] @ high[1:] + self.down[at] @ low[1:]
        least = self.up[at] @ low[1:] + self.down[at] @ high[1:]
        # A box is left out if it lies strictly below the worst row kept: equal scores may have smaller ids.
        needed = np.maximum(self.floors[at], self.scores[at, :, -1])
        within = ((most[:, None] >= needed) & (least[:, None] <= self.ceilings[at])).any(axis=1)
        labels = self.labels[at]
        fits = (labels >= low[0]) & (labels <= high[0]) if self.same else (labels != low[0]) | (labels != high[0])
        alive = within & fits
        return at[alive], most[alive].max(initial=-np.inf)

    def scan(self, at: np.ndarray, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> None:
        """Compare anchors with the rows of a leaf."""
        scores = self.points[at] @ points.T
        allowed = (self.labels[at, None] == labels) == self.same
        allowed &= self.ids[at, None] != ids
        for window in range(self.floors.shape[1]):
            needed = np.maximum(self.floors[at, window], self.scores[at, window, -1])
            anchor, row = np.nonzero(allowed & (scores >= needed[:, None]) & (scores <= self.ceilings[at, window, None]))
            if len(anchor):
                self.merge(at, window, anchor, scores[anchor, row], ids[row])

    def merge(self, at: np.ndarray, window: int, anchor: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Keep the best of the rows so far and the new ones, by falling score, then ascending id."""
        changed = np.unique(anchor)
        anchor = np.concatenate([np.repeat(changed, self.keep), anchor])
        scores = np.concatenate([self.scores[at[changed], window].ravel(), scores])
        ids = np.concatenate([self.found[at[changed], window].ravel(), ids])
        order = np.lexsort((ids, -scores, anchor))
        firsts = np.searchsorted(anchor[order], changed)
        best = order[firsts[:, None] + np.arange(self.keep)]
        self.scores[at[changed], window], self.found[at[changed], window] = scores[best], ids[best]

    def visit(self, tree: Tree) -> None:
        """Best first: the box with the highest possible score is opened next."""
        for start in range(0, len(self.ids), ANCHORS_AT_ONCE):
            anchors = np.arange(start, min(start + ANCHORS_AT_ONCE, len(self.ids)))
            queue = [(-np.inf, len(tree.levels) - 1, 0, anchors)]
            while queue:
                _, level, box, at = heapq.heappop(queue)
                at, _ = self.open(at, *(borders[box] for borders in tree.levels[level]))
                if not len(at):
                    continue
                if not level:
                    rows = slice(box * tree.leaf_rows, (box + 1) * tree.leaf_rows)
                    self.scan(at, tree.ids[rows], tree.labels[rows], tree.points[rows])
                    continue
                lows, highs = tree.levels[level - 1]
                for child in range(box * FANOUT, min((box + 1) * FANOUT, len(lows))):
                    alive, most = self.open(at, lows[child], highs[child])
                    if len(alive):
                        heapq.heappush(queue, (-most, level - 1, child, alive))

    def results(self) -> pd.DataFrame:
        anchor, window, place = np.nonzero(self.scores > -np.inf)
        return pd.DataFrame(
            {
                "anchor_id": self.ids[anchor],
                "goal": window,
                "found_id": self.found[anchor, window, place],
                "score": self.scores[anchor, window, place].astype(np.int64),
            }
        )


def best_matches(corpus: DataFrame, width: int, search: Search) -> DataFrame:
    """The best rows of the whole corpus for the anchors of a search: ``anchor_id, goal, found_id, score, rank``."""
    shared = corpus.sparkSession.sparkContext.broadcast(search)
    tree_rows = max(LEAF_ROWS, TREE_VALUES // max(1, width))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mine = Search(**{name: getattr(shared.value, name) for name in Search.__dataclass_fields__})
        held, rows = [], 0

        def visit() -> None:
            part = pd.concat(held)
            mine.visit(Tree(part["id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"], width)))

        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= tree_rows:
                visit()
                held, rows = [], 0
        if rows:
            visit()
        yield mine.results()

    found = corpus.mapInPandas(look, "anchor_id long, goal int, found_id long, score long")
    order = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.keep)


def usable_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str, steps: int) -> DataFrame:
    """``id, label, vector`` (whole steps) of the rows that can take part."""
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col(f"`{id_col}`").isNotNull() & F.col(f"`{label_col}`").isNotNull() & ~broken).select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.col(f"`{label_col}`").cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x * steps).cast("double")).alias("vector"),
    )


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    low_percent: int = 80,
    high_percent: int = 100,
    steps: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels that score nearly as high.

    Scores are inner products of the vectors in whole ``1/steps``; higher ones come
    first, ties by the smaller id.  An anchor is a row whose id, in column ``id``,
    satisfies ``is_anchor``.  Its positives are its first other rows with the same
    label.  A negative scores between ``low_percent`` and ``high_percent`` of the
    positive.  Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, and fewer rows where there are fewer matches.

    Rows without an id, label or vector, or with a null or non-finite component, take
    no part.  Shorter vectors count as if filled up with zeros.  A repeated row is
    found each time, but is one anchor; of rows that share an anchor's id, the one
    with the smallest label and vector stands for it.  An empty table gives no rows.

    Every anchor is compared with the whole corpus, in passes that hold a bounded
    number of anchors.
    """
    usable = usable_vectors(rows, id_col, label_col, vector_col, steps)
    # The first tiles of the trees; ids part rows with equal vectors.
    corpus = stored(usable.repartitionByRange("label", F.get("vector", F.lit(0)), "id"), "vectors-by-label")
    largest = F.array_max(F.transform("vector", F.abs))
    width, most = corpus.agg(F.max(F.size("vector")), F.max(largest)).first()
    anchors = corpus.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    passes = -(-anchors.count() // ANCHORS_PER_PASS)
    width, exact = width or 0, (width or 0) * (most or 0) ** 2 < EXACT

    results = []
    for number in range(max(1, passes)):
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(max(1, passes))) == number).toPandas()
        points = matrix(chosen["vector"], width)
        # Long floating-point numbers are slower, but hold every score that fits 64 bits.
        points = points if exact else points.astype(np.longdouble)
        shown = chosen["id"].to_numpy(np.int64), chosen["label"].to_numpy(np.int64), points
        anywhere = np.full((len(chosen), 1), np.inf)
        near = best_matches(corpus, width, Search(*shown, -anywhere, anywhere, positives, True)).drop("goal")
        near = near.withColumnsRenamed({"found_id": "positive_id", "score": "positive_score", "rank": "goal"}).toPandas()

        floors, ceilings = np.full((2, len(chosen), positives), np.inf, points.dtype)
        at = pd.Index(shown[0]).get_indexer(near["anchor_id"]), near["goal"].to_numpy(np.int64) - 1
        score = near["positive_score"].to_numpy(np.int64)
        floors[at], ceilings[at] = -percent_of(-score, low_percent), percent_of(score, high_percent)
        goals = corpus.sparkSession.createDataFrame(
            near.assign(goal=at[1]), "anchor_id long, positive_id long, positive_score long, goal int"
        )
        found = best_matches(corpus, width, Search(*shown, floors, ceilings, negatives, False))
        named = found.join(F.broadcast(goals), ["anchor_id", "goal"]).select(
            "anchor_id",
            "positive_id",
            "rank",
            F.col("found_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
        results.append(named if passes <= 1 else stored(named, "hard-negatives"))
    return reduce(DataFrame.unionByName, results)
