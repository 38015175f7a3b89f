"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables it
may need besides the documents, and returns a DataFrame.  ``run`` writes every
result to the shared checkpoint folder and reads it again, so a failure costs
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.bpe import encode_documents
from martlet.llm.decontamination import decontaminated
from martlet.llm.line_dedup import without_repeated_runs
from martlet.llm.near_duplicates import without_near_duplicates
from martlet.llm.tables import read_table, stored
from martlet.llm.toxicity import held_out, toxicity_model, without_toxic


def measured(docs: DataFrame) -> DataFrame:
    """The documents with their length column, if they have one, brought up to date."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), F.col("n_chars")).cast(kind))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on the labelled ones takes for clean."""
    model = toxicity_model(docs, read_table(spark, folder, "labels"), ~held_out("doc"))
    return without_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one has."""
    return measured(without_repeated_runs(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark items."""
    return measured(decontaminated(docs, read_table(spark, folder, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents with their token ids."""
    encoded = encode_documents(docs)
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, over the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
