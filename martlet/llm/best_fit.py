"""Documents packed into the fewest sequences, over the whole corpus at once.

Best fit decreasing looks only at lengths, and a piece has at most as many tokens
as a sequence.  So the corpus is counted by length, equal pieces are placed
together, and the plan stays small however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.tables import read_table, stored, text_or_empty
from martlet.llm.vocabularies import vocabulary_of

NONE = 1 << 62


class OpenSequences:
    """Sequences by free room, under a segment tree that holds the least open room of each part.

    Sequences filled alike lie together as ``(first number, how many)``.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.least = [NONE] * (2 * self.size)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(self.size)]

    def _update(self, room: int) -> None:
        node = room + self.size
        self.least[node] = room if self.ranges[room] else NONE
        while node > 1:
            node >>= 1
            self.least[node] = min(self.least[2 * node], self.least[2 * node + 1])

    def tightest(self, needed: int) -> int | None:
        """The least open room that is at least ``needed``, in steps logarithmic in the capacity."""
        node = needed + self.size
        while self.least[node] == NONE:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        return self.least[node]

    def put(self, room: int, first: int, n: int) -> None:
        if n and room:
            self.ranges[room].append((first, n))
            self._update(room)

    def take(self, room: int) -> tuple[int, int]:
        taken = self.ranges[room].pop()
        self._update(room)
        return taken


def best_fit_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where best fit decreasing puts ``counts[length]`` pieces of each length.

    A row is a run of pieces placed alike: ``length, first piece, pieces per
    sequence, first sequence, offset``.  After a piece has gone into the tightest
    room, that sequence is the tightest for the next equal piece as well until it
    is full, so equal pieces can be placed together.
    """
    open_sequences, used, runs = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            room = open_sequences.tightest(length)
            if room is None:
                room = capacity
                first, n = used, -(-(total - done) // (capacity // length))
                used += n
            else:
                first, n = open_sequences.take(room)
            each = room // length
            full = min(n, (total - done) // each)
            runs.append((length, done, each, first, capacity - room))
            done += full * each
            open_sequences.put(room - each * length, first, full)
            if full < n:
                rest = min(total - done, each)
                done += rest
                open_sequences.put(room - rest * length, first + full, 1)
                open_sequences.put(room, first + full + 1, n - full - 1)
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def numbers_among_equals(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """How many pieces of the same length came before each one; ``seen`` counts on from batch to batch."""
    order = np.argsort(lengths, kind="stable")
    ascending = lengths[order]
    nth = np.empty(len(lengths), dtype=np.int64)
    nth[order] = np.arange(len(lengths)) - np.searchsorted(ascending, ascending) + seen[ascending]
    seen += np.bincount(lengths, minlength=len(seen))
    return nth


def token_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces only where they exceed ``capacity``.

    Per piece: ``doc_id, piece`` (from 0), ``start`` (ids of the document before
    it), ``length, token_ids`` (little-endian unsigned 32-bit integers), and its
    number among pieces of one length in its task (``task, nth``).  All pieces of a
    long document are full but the first one.  Null and empty texts have only the
    end id, repeated rows count each time, other columns are ignored.
    """
    vocabulary = vocabulary_of(docs.sparkSession, "byte_bpe_50k.json", tokenizer_path, special=True)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = vocabulary().encode
        seen, task = np.zeros(capacity + 1, dtype=np.int64), TaskContext.get().partitionId()
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["body"]):
                ids = np.concatenate([encode(text), end]).astype("<u4", copy=False)
                borders = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [
                    (doc_id, piece, start, stop - start, ids[start:stop].tobytes())
                    for piece, (start, stop) in enumerate(zip(borders, borders[1:]))
                ]
            pieces = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "token_ids"])
            yield pieces.assign(task=task, nth=numbers_among_equals(pieces["length"].to_numpy(np.int64), seen))

    # Ids travel as text, since pandas would turn whole numbers among nulls into fractions.
    rows = docs.select(F.col(f"`{id_col}`").cast("string").alias("doc_id"), text_or_empty(text_col).alias("body"))
    pieces = rows.mapInPandas(
        cut, "doc_id string, piece int, start long, length long, token_ids binary, task int, nth long"
    )
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))


def packed(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds to each piece its sequence and place there (``sequence_id, offset``), without gaps.

    ``pieces`` come from ``token_pieces``; columns may have been added or dropped.
    They are written once, so that their numbers stay as they are.  The counts by
    length and the plan made from them do not grow with the corpus.
    """
    pieces = stored(pieces, "token-pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(by_task.withColumn("before", F.coalesce(F.sum("pieces").over(earlier), F.lit(0))), "pieces-by-length")
    counts = {r["length"]: r["n"] for r in before.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    runs = best_fit_runs(counts, capacity)
    # One ascending number for a length and a piece's place among those of that length.
    span = max(counts.values(), default=0) + 1
    starts = runs[:, 0] * span + runs[:, 1]
    order = np.argsort(starts)
    plan = pieces.sparkSession.sparkContext.broadcast((starts[order], runs[order]))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        starts, runs = plan.value
        size, first, each, sequence, offset = runs[np.searchsorted(starts, length * span + nth, side="right") - 1].T
        within = nth.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + within // each, "offset": offset + within % each * size})

    columns = [c for c in pieces.columns if c not in ("task", "nth")]
    numbered = pieces.join(before.drop("pieces"), ["task", "length"])
    placed = numbered.withColumn("place", place(F.col("length"), F.col("nth") + F.col("before")))
    return placed.select(*(f"`{c}`" for c in columns), "place.*")


def sequences(packed_pieces: DataFrame) -> DataFrame:
    """One row per sequence: its ``token_ids``, ``n_tokens`` and the pieces in it, in order."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "token_ids")))
    return packed_pieces.groupBy("sequence_id").agg(inside.alias("inside")).select(
        "sequence_id",
        F.aggregate("inside", F.lit(b""), lambda ids, piece: F.concat(ids, piece["token_ids"])).alias("token_ids"),
        F.aggregate("inside", F.lit(0).cast("long"), lambda n, piece: n + piece["length"]).alias("n_tokens"),
        F.transform("inside", lambda piece: piece.dropFields("token_ids")).alias("pieces"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum for the ids of each piece."""
    pieces = token_pieces(read_table(spark, folder, "documents"))
    return packed(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
