"""Shards of even row counts that keep linked documents together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.tables import read_table, stored, text_or_empty

# Rows that one task numbers at a time.
ROWS_PER_BUCKET = 50_000


def numbered(df: DataFrame, group: str, order: list[Column | str], rows: int, name: str) -> DataFrame:
    """Number the rows of each group from 0 without a gap, in tasks of bounded size.

    Rows are dealt into hash buckets by ``node``; the counts of earlier buckets
    shift the numbers inside a bucket.  ``rows`` is the number of rows of ``df``.
    """
    buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    dealt = df.withColumn("bucket", F.pmod(F.xxhash64("node"), F.lit(buckets)))
    earlier = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        dealt.groupBy(group, "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(group, "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "bucket").orderBy(*order, "node")) - 1
    return (
        dealt.withColumn("inside", inside)
        .join(shifts, [group, "bucket"])
        .withColumn(name, F.col("inside") + F.col("shift"))
        .drop("bucket", "inside", "shift")
    )


def sizes_of(labels: DataFrame, shards: int) -> list[int]:
    """Rows in each shard."""
    found = {r["shard"]: r["n"] for r in labels.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def by_shard(values: list[int], shard: Column) -> Column:
    """The value of a row's shard, from a list with one value for each shard."""
    return F.element_at(F.array(*map(F.lit, values)), shard + 1)


def propagated(nodes: DataFrame, links: DataFrame, shards: int, capacity: int, rounds: int) -> DataFrame:
    """Labels of linked nodes after moving them towards their neighbours' shards.

    ``nodes`` holds ``node, seed``; ``links`` holds ``node, other``.  A node moves
    to the shard where most of its neighbours are, while that shard has room below
    ``capacity``; those with the most neighbours there go first.  In even rounds
    nodes follow neighbours with a smaller id, in odd rounds the others, so that
    two neighbours never swap places for ever.  Stops when nothing moves.
    """
    labels = stored(nodes.select("node", F.pmod(F.xxhash64("seed"), F.lit(shards)).cast("int").alias("shard")), "labels")
    both = stored(
        links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct(), "links"
    )
    still = 0
    for turn in range(rounds):
        room = [max(0, capacity - n) for n in sizes_of(labels, shards)]
        follow = both.filter("other < node" if turn % 2 == 0 else "other > node")
        votes = (
            follow.join(labels.select(F.col("node").alias("other"), "shard"), "other")
            .groupBy("node", "shard")
            .agg(F.count(F.lit(1)).alias("votes"))
            .groupBy("node")
            .agg(F.max(F.struct("votes", (-F.col("shard")).alias("back"))).alias("best"))
            .select("node", "best.votes", (-F.col("best.back")).alias("goal"))
        )
        wishes = stored(votes.join(labels, "node").filter("goal <> shard"), "wishes")
        wanted = wishes.count()
        still = 0 if wanted and any(room) else still + 1
        if still == 2:
            break
        if still:
            continue
        moves = (
            numbered(wishes, "goal", [F.desc("votes")], wanted, "place")
            .filter(F.col("place") < by_shard(room, F.col("goal")))
            .select("node", "goal")
        )
        labels = stored(
            labels.join(moves, "node", "left").select("node", F.coalesce("goal", "shard").alias("shard")), "labels"
        )
    return labels


def balanced_shards(nodes: DataFrame, links: DataFrame, shards: int = 16, rounds: int = 6) -> DataFrame:
    """Put every node into a shard; shard sizes differ by one row at most.

    ``nodes`` holds a unique ``node`` and a ``seed`` that decides where it starts;
    ``links`` holds pairs ``node, other`` that had better share a shard.  Linked
    nodes move by label propagation.  All others have no wish, so they fill up
    the shards afterwards.  A group of links that is larger than a shard fills
    shards as far as they have room.  Returns ``node, shard, slot``; slots run
    from 0 without a gap in each shard.
    """
    total = nodes.count()
    goal = [total // shards + (s < total % shards) for s in range(shards)]
    ends = links.select("node").union(links.select("other")).distinct()
    linked = nodes.join(ends, "node", "left_semi")
    labels = propagated(linked, links, shards, total // shards, rounds)

    placed = stored(numbered(labels, "shard", [], total, "slot"), "placed")
    settled = placed.filter(F.col("slot") < by_shard(goal, F.col("shard")))
    taken = [min(a, b) for a, b in zip(sizes_of(placed, shards), goal)]
    starts = [sum(goal[:s]) - sum(taken[:s]) for s in range(shards)]

    free = nodes.select("node").join(settled, "node", "left_anti").withColumn("all", F.lit(0))
    turn = F.col("turn")
    shard = sum((turn >= F.lit(start)).cast("int") for start in starts[1:]) + F.lit(0)
    filled = numbered(free, "all", [], total, "turn").select("node", shard.cast("int").alias("shard"), "turn")
    filled = filled.select("node", "shard", (turn - by_shard(starts, F.col("shard")) + by_shard(taken, F.col("shard"))).alias("slot"))
    return settled.select("node", "shard", "slot").unionByName(filled)


def sharded_documents(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Shard and slot of every document; equal texts are linked and stay together where there is room.

    Returns ``doc_id, size`` (UTF-8 bytes and one for the end), ``text_crc32,
    law, shard, slot, grown_shard``.  The law is ``rows``: counts differ by one at
    most.  ``grown_shard`` is null, since one more shard means a new assignment.
    Null texts count as empty; repeated rows and null ids get slots of their own.
    """
    text = text_or_empty(text_col)
    rows = docs.select(
        F.monotonically_increasing_id().alias("node"),
        F.col(f"`{id_col}`").alias("doc_id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("digest"),
    )
    rows = stored(rows, "sized-documents")
    leads = stored(
        rows.groupBy("digest").agg(F.min("node").alias("other"), F.count(F.lit(1)).alias("n")).filter("n > 1"), "text-groups"
    )
    links = rows.select("node", "digest").join(leads, "digest").filter("node <> other").select("node", "other")
    seeded = rows.select("node", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("seed"))
    shares = stored(balanced_shards(seeded, stored(links, "text-links"), shards), "shards")
    return rows.join(shares, "node").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards."""
    return sharded_documents(read_table(spark, folder, "documents"))
