"""Exact duplicates by 128-bit content hash, confirmed on the texts themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import read_table, stored, text_or_empty

WHITE_SPACE = "[ \\t\\n\\x0B\\f\\r]+"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document of each group of equal texts stays.

    Texts are equal when they are identical after every run of white space
    became one space; a null text counts as empty.  The row with the smallest
    id stays.  Returns one row per input row: ``doc_id, keep_id, group_size,
    kept, text_sha256``.  Rows that repeat an id and a text all count in
    ``group_size`` and share one decision; a null id sorts after all others and
    stays only when its whole group has none.  Other columns are ignored.

    Groups form on the hash alone, so texts do not move for that.  Only then do
    the texts of groups with several rows meet the text of the group's first
    row.  A text that differs although its hash is equal forms a group of its
    own.
    """
    normal = F.regexp_replace(text_or_empty(text_col), WHITE_SPACE, " ")
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), normal.alias("body"))
    hashed = texts.select(
        "doc_id",
        F.unhex(F.md5("body")).alias("digest"),
        F.sha2("body", 256).alias("text_sha256"),
        "body",
    )
    rows = stored(hashed.drop("body"), "text-hashes")
    groups = stored(
        rows.groupBy("digest").agg(F.min("doc_id").alias("lead"), F.count(F.lit(1)).alias("n")).filter("n > 1"),
        "hash-groups",
    )

    lead = groups.select("digest", "lead").hint("merge")
    members = stored(hashed.select("doc_id", "digest", "body").join(lead, "digest"), "texts-with-copies")
    leads = (
        members.filter(F.col("doc_id").eqNullSafe(F.col("lead")))
        .groupBy("digest")
        .agg(F.min("body").alias("lead_body"))
    )
    collisions = stored(
        members.filter(~F.col("doc_id").eqNullSafe(F.col("lead")) | F.col("lead").isNull())
        .join(stored(leads, "lead-texts"), "digest")
        .filter(F.col("body") != F.col("lead_body"))
        .groupBy("digest", "body")
        .agg(F.min("doc_id").alias("own_keep"), F.count(F.lit(1)).alias("own_n"))
        .select("digest", F.sha2("body", 256).alias("text_sha256"), "own_keep", "own_n"),
        "hash-collisions",
    )
    moved = collisions.groupBy("digest").agg(F.sum("own_n").alias("moved"))

    sized = groups.join(moved, "digest", "left").select(
        "digest", "lead", (F.col("n") - F.coalesce("moved", F.lit(0))).alias("n")
    )
    keep = F.coalesce("own_keep", "lead", "doc_id")
    return (
        rows.join(stored(sized, "group-sizes"), "digest", "left")
        .join(collisions, ["digest", "text_sha256"], "left")
        .select(
            "doc_id",
            keep.alias("keep_id"),
            F.coalesce("own_n", "n", F.lit(1)).cast("long").alias("group_size"),
            F.col("doc_id").eqNullSafe(keep).alias("kept"),
            "text_sha256",
        )
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, folder, "documents"))
