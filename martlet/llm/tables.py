"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.session import work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate once to the shared checkpoint folder and read it back.

    A lost executor then costs a re-read, and later joins see a table without
    a fixed partitioning, so adaptive execution can split their hot keys.  Where
    such a table meets whole texts, it carries a merge hint: its size follows the
    corpus, so it must never be broadcast.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Column names like ``names`` that the frame does not have yet."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def text_or_empty(column: str) -> Column:
    """The text as a string; null counts as empty."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


class BuiltOnce:
    """What ``build`` makes from the given values, made when first asked for."""

    def __init__(self, build: Callable, *given: object):
        self.build, self.given, self.made = build, given, None

    def get(self):
        if self.made is None:
            self.made = self.build(*self.given)
        return self.made


def built_in_workers(spark: SparkSession, build: Callable, *given: object) -> Callable:
    """A function that gives each Python worker its own ``build(*given)``, made once.

    Only the given values travel.  What was made lives as long as the broadcast
    that brought them, so a worker frees it when tasks of another job begin.
    """
    shared = spark.sparkContext.broadcast(BuiltOnce(build, *given))
    return lambda: shared.value.get()
