"""Toxic documents, learnt from confirmed examples and unlabelled text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import fresh, read_table, text_or_empty

WORD = re.compile(r"\w+")

# Lengths of word beginnings that count as features of their own, so that a stem
# is known under endings that no example has.
STEMS = range(3, 8)

# Features must stand in so many toxic examples, and exceed their share in other
# text by so many standard errors.
LEAST_EXAMPLES, LEAST_EXCESS = 4, 5.0

# Chunks of text whose features a Python worker remembers before it starts anew.
REMEMBERED_CHUNKS = 200_000


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings; a trailing ``*`` says that letters follow."""
    return [word, *(f"{word[:n]}*" for n in STEMS if n < len(word))]


def chunks_of(text: str) -> set[str]:
    """The distinct stretches between white space, in lower case."""
    return set(text.lower().split())


def features_of(text: str) -> set[str]:
    return {f for chunk in chunks_of(text) for word in WORD.findall(chunk) for f in word_features(word)}


class KnownFeatures(dict):
    """Finds numbered features in texts; maps each chunk of text to the numbers in it."""

    def __init__(self, names: Iterable[str]):
        self.number = {f: i for i, f in enumerate(names)}

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_CHUNKS:
            self.clear()
        number = self.number
        words = WORD.findall(chunk)
        self[chunk] = known = tuple(number[f] for w in words for f in word_features(w) if f in number)
        return known

    def of(self, text: str) -> np.ndarray:
        """The distinct features of a whole text, ascending."""
        found = {i for known in map(self.__getitem__, chunks_of(text)) if known for i in known}
        return np.array(sorted(found), dtype=np.int32)


def telling_features(toxic: np.ndarray, n_toxic: int, other: np.ndarray, n_other: int) -> np.ndarray:
    """Numbers of the features that are clearly more frequent in toxic examples than in text at large."""
    share, usual = toxic / n_toxic, (other + 1) / (n_other + 2)
    error = np.sqrt(usual * (1 - usual) * (1 / n_toxic + 1 / (n_other + 2)))
    telling = (toxic >= LEAST_EXAMPLES) & (share - usual >= LEAST_EXCESS * error) & (share >= 2 * usual)
    return np.flatnonzero(telling)


def counts_by_fold(found: Sequence[np.ndarray], folds: int, width: int) -> np.ndarray:
    """How many texts of each fold have each feature."""
    counts = np.zeros((folds, width), dtype=np.int64)
    for i, features in enumerate(found):
        counts[i % folds, features] += 1
    return counts


class Incidence:
    """Which texts have which features, for products with weights in numpy alone."""

    def __init__(self, found: Sequence[np.ndarray], chosen: np.ndarray, width: int):
        place = np.full(width, -1)
        place[chosen] = np.arange(len(chosen))
        columns = place[np.concatenate(found)]
        rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
        self.rows, self.columns = rows[columns >= 0], columns[columns >= 0]
        self.height, self.width = len(found), len(chosen)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.height)

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.width)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_nonnegative_pu(
    toxic: Incidence, unlabelled: Incidence, prior: float, steps: int = 400, rate: float = 0.1, decay: float = 1e-3
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier from positive and unlabelled rows.

    Unlabelled text holds a share ``prior`` of toxic rows.  The risk of clean text
    is therefore the risk of the unlabelled rows as clean, less ``prior`` times
    that of the toxic ones as clean.  This difference can't be negative in truth;
    where fitting pushes it below zero, the step goes back up instead.
    """
    weights, bias = np.zeros(toxic.width), float(np.log(prior / (1 - prior)))
    speed, size = np.zeros(toxic.width + 1), np.zeros(toxic.width + 1)
    for step in range(1, steps + 1):
        p, u = toxic.times(weights) + bias, unlabelled.times(weights) + bias
        as_clean_p, as_clean_u = sigmoid(p) / toxic.height, sigmoid(u) / unlabelled.height
        clean_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        if clean_risk >= 0:
            from_toxic = -prior * sigmoid(-p) / toxic.height - prior * as_clean_p
            from_rest = as_clean_u
        else:
            from_toxic, from_rest = prior * as_clean_p, -as_clean_u
        slope = toxic.transposed_times(from_toxic) + unlabelled.transposed_times(from_rest) + decay * prior * weights
        slope = np.append(slope, from_toxic.sum() + from_rest.sum())
        speed = 0.9 * speed + 0.1 * slope
        size = 0.999 * size + 0.001 * slope**2
        move = rate * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, bias_for(prior, unlabelled.times(weights))


def bias_for(prior: float, scores: np.ndarray) -> float:
    """The bias with which unlabelled rows are toxic with probability ``prior`` on average."""
    low, high = -60.0, 60.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if sigmoid(scores + middle).mean() > prior else (middle, high)
    return low


@dataclass
class ToxicityModel:
    """Several classifiers, each with the features that its own examples tell; scores are their mean."""

    names: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def scorer(self) -> Callable[[str], float]:
        """A function that scores whole texts and remembers the chunks it has seen."""
        known = KnownFeatures(self.names)
        return lambda text: float(sigmoid(self.bias + self.weights[known.of(text)].sum(axis=0)).mean())


def fit_toxicity(toxic: Sequence[str], unlabelled: Sequence[str], prior: float, folds: int = 5) -> ToxicityModel:
    """Train one classifier without each fold of the examples.

    A feature that only a few examples share by chance is missing from some of
    them, so the mean trusts it less.  Copies of a text count once, since they
    would pass for independent examples.  Without toxic examples every text scores
    the prior.
    """
    prior = min(max(prior, 1e-4), 0.9)
    toxic, unlabelled = list(dict.fromkeys(toxic)), list(dict.fromkeys(unlabelled))
    frequent = Counter(f for text in toxic for f in features_of(text))
    names = sorted(f for f, n in frequent.items() if n >= LEAST_EXAMPLES)
    known = KnownFeatures(names)
    here, there = [known.of(t) for t in toxic], [known.of(t) for t in unlabelled]
    in_toxic, in_rest = counts_by_fold(here, folds, len(names)), counts_by_fold(there, folds, len(names))
    weights, bias = np.zeros((len(names), folds)), np.full(folds, np.log(prior / (1 - prior)))
    for fold in range(folds):
        p = [d for i, d in enumerate(here) if i % folds != fold]
        u = [d for i, d in enumerate(there) if i % folds != fold]
        if not p or not u:
            continue
        chosen = telling_features(in_toxic.sum(0) - in_toxic[fold], len(p), in_rest.sum(0) - in_rest[fold], len(u))
        rows = [Incidence(part, chosen, len(names)) for part in (p, u)]
        weights[chosen, fold], bias[fold] = fit_nonnegative_pu(*rows, prior)
    used = np.flatnonzero(weights.any(axis=1))
    return ToxicityModel([names[i] for i in used], weights[used], bias)


def toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    learnable: Column,
    max_toxic: int = 3_000,
    max_unlabelled: int = 8_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on labelled documents.

    ``learnable`` says by the column ``doc`` whose labels may be used.  The share
    of toxic documents is counted over all those labels.  The fit itself uses
    whole texts of at most ``max_toxic`` toxic and ``max_unlabelled`` other
    documents, picked by a hash of their ids.  Labels that are null say nothing.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("doc"), text_or_empty(text_col).alias("body")).filter(learnable)
    known = labels.select(F.col(f"`{id_col}`").alias("doc"), F.col("toxic").cast("int").alias("toxic")).filter(learnable)
    known = known.dropna().groupBy("doc").agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0]

    def picked(rows: DataFrame, most: int) -> list[str]:
        ids = rows.select("doc").distinct().orderBy(F.xxhash64("doc"), "doc").limit(most)
        return [r["body"] for r in texts.join(F.broadcast(ids), "doc").orderBy(F.xxhash64("doc"), "doc", "body").limit(most).collect()]

    return fit_toxicity(picked(known.filter("toxic = 1"), max_toxic), picked(texts, max_unlabelled), prior or 0.0)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Adds a score from 0 to 1 for each whole text; null texts count as empty, repeated rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = shared.value.scorer()
        for texts in batches:
            yield texts.map(scorer)

    return docs.withColumn(score_col, score(text_or_empty(text_col)))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The documents that score below the threshold, in their own columns."""
    (column,) = fresh(docs, "toxicity")
    return with_toxicity(docs, model, text_col, column).filter(F.col(column) < threshold).drop(column)


def held_out(doc: str) -> Column:
    """Whether a document's label is kept for testing: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.encode(F.col(doc).cast("string"), "UTF-8")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, folder, "labels"), ~held_out("doc"))
    return with_toxicity(docs, model, score_col="score").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
