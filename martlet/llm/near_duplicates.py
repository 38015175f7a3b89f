"""Near-duplicate documents: circulant MinHash finds candidates, full shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.graph import connected_components
from martlet.llm.shingles import mixed, shingle_set
from martlet.llm.tables import fresh, read_table, stored, text_or_empty

# 24 bands of 4 coordinates each: two sets with a Jaccard similarity of 0.8 share
# no band once in 300,000 times, and less often the more alike they are.
BANDS, ROWS = 24, 4

# Documents of one bucket that are compared at a time; larger buckets are split
# into pairs of such blocks.
BLOCK = 500


def permuted(x: np.ndarray, key: int) -> np.ndarray:
    """A permutation of the 32-bit numbers."""
    x = x ^ np.uint32(key)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0x27D4EB2F)
    x ^= x >> np.uint32(16)
    return x


def circulant_signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """MinHash coordinates from two permutations.

    The first permutation places the shingles on a circle of 2**32 points.  For
    coordinate k the circle is turned by k points, and the second permutation
    gives the values whose minimum counts.
    """
    turns = np.arange(1, size + 1, dtype=np.uint32)
    lowest = np.full(size, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(shingles), 8192):
        places = permuted((shingles[start : start + 8192] >> np.uint64(32)).astype(np.uint32), 0x3C6EF372)
        lowest = np.minimum(lowest, permuted(places[:, None] + turns, 0x1F83D9AB).min(axis=0))
    return lowest


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band; bands never share a key by design."""
    rows = signature.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, row])
    return keys.view(np.int64)


def linked(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the first set of its group; links have a Jaccard similarity of ``percent`` or more."""
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = max(1, 8_000_000 // len(sets))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        has = np.zeros((len(sets), min(width, int(column[-1]) + 1 - low)), dtype=np.float32)
        has[row[part], column[part] - low] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common
    near = 100 * common.astype(np.float64) >= percent * union
    np.fill_diagonal(near, True)
    group = np.arange(len(sets))
    while True:
        lower = np.where(near, group[None, :], len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == group).all():
            return group.tolist()
        group = lower


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row ``doc_id, body_hash, n_shingles, component_id``.

    Two documents are linked when their shingle sets have a Jaccard similarity of
    at least ``percent`` hundredths; ``component_id`` is the smallest id that links
    lead to, the own one included.  Texts without words are linked with nothing.
    Null texts count as empty.  Rows that repeat an id share its component; a null
    id is reached like any other but never names a component that has others.

    Equal shingle sets are one node from the start, however many copies there are.
    The texts of nodes that share a bucket are gathered there, in blocks of bounded
    size, and compared within a task.  Only who belongs together leaves it, so a
    bucket of n near copies gives at most n rows for each pair of blocks.
    """

    @F.pandas_udf("n_shingles long, set_hash binary, bands array<long>")
    def profile(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                found = shingle_set(text, shingle_words)
                bands = band_keys(circulant_signature(found, BANDS * ROWS)) if len(found) else None
                rows.append((len(found), xxhash.xxh128_digest(found.tobytes()) if len(found) else None, bands))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_hash", "bands"])

    body = text_or_empty(text_col)
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.xxhash64(body).alias("body_hash"), body.alias("body"))
    profiles = stored(texts.select("doc_id", "body_hash", profile("body").alias("p")).select("doc_id", "body_hash", "p.*"), "profiles")
    nodes = stored(
        profiles.filter("n_shingles > 0")
        .groupBy("set_hash")
        .agg(F.min(F.struct("doc_id", "body_hash")).alias("source"), F.min("doc_id").alias("low"), F.min("bands").alias("bands")),
        "shingle-sets",
    )

    placed = nodes.select("set_hash", F.explode("bands").alias("bucket"))
    buckets = (
        placed.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.bit_xor(F.xxhash64("set_hash")).alias("who"),
            F.bit_xor(F.xxhash64("set_hash", F.lit(1))).alias("also"),
        )
        .filter("n > 1")
        .groupBy("n", "who", "also")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("set_hash"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    seats = (
        placed.join(stored(buckets, "shared-buckets").hint("merge"), "bucket")
        .select("bucket", "set_hash", block.alias("block"), other.alias("other"))
        .select("set_hash", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("tile"))
    )
    sources = nodes.select("set_hash", "source.*")
    seated = stored(seats.groupBy("set_hash").agg(F.collect_set("tile").alias("tiles")).join(sources, "set_hash"), "seats")
    wanted = seated.select(F.col("doc_id").alias("id"), F.col("body_hash").alias("hash"), "set_hash", "tiles")
    gathered = (
        texts.join(wanted.hint("merge"), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("body_hash") == F.col("hash")))
        .select(F.explode("tiles").alias("tile"), "set_hash", "body")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["tile"], batch["set_hash"], batch["body"]))
        for _, tile in groupby(rows, key=itemgetter(0)):
            sets = {bytes(node): shingle_set(text, shingle_words) for _, node, text in tile}
            names = list(sets)
            pairs = [(names[i], names[g]) for i, g in enumerate(linked(list(sets.values()), percent)) if i != g]
            if pairs:
                yield pd.DataFrame(pairs, columns=["a", "b"])

    pairs = gathered.mapInPandas(compare, "a binary, b binary").distinct()
    roots = connected_components(pairs)
    members = roots.join(nodes.select(F.col("set_hash").alias("node"), "low"), "node")
    named = members.join(members.groupBy("root").agg(F.min("low").alias("component")), "root").select(
        F.col("node").alias("set_hash"), "component"
    )
    known = stored(nodes.select("set_hash", "low").join(named, "set_hash", "left").select("set_hash", F.coalesce("component", "low").alias("component")), "components")
    return profiles.join(known, "set_hash", "left").select(
        "doc_id", "body_hash", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One document of each group of near duplicates, in its own columns: that with the smallest id.

    Texts without words all stay, since they resemble nothing; so do null texts.
    Rows that repeat an id and a text stay or go together.
    """
    doc, text_hash = fresh(docs, "near_doc", "near_text")
    groups = near_duplicate_groups(docs, shingle_words, percent, id_col, text_col)
    gone = groups.filter(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias(doc), F.col("body_hash").alias(text_hash)
    )
    same = F.xxhash64(text_or_empty(text_col)) == F.col(text_hash)
    return docs.join(stored(gone.distinct(), "near-duplicates").hint("merge"), F.col(f"`{id_col}`").eqNullSafe(F.col(doc)) & same, "left_anti")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents, on shingles of four words."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
