"""Token sequences of one length, packed from whole documents."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import read_table, text_or_empty

# How the public byte-level vocabularies cut a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Tokens that are packed together at once: what a task holds in memory.
TOKENS_PER_BLOCK = 4_000_000

PACKED = (
    "input_ids binary, position_ids binary, cu_seqlens array<int>, n_tokens int, "
    "segments array<struct<doc_id:long,start:long,length:int>>"
)


class CapacityTree:
    """Open sequences by free room, in a segment tree over the room sizes.

    Each leaf holds the sequences with exactly that much room, each inner node
    how many lie below it, so the tightest fit is found in log(length) steps.
    """

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(self.size)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room that is at least ``needed``."""
        node = needed + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._add(room, -1)
        return room, self.open[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Indices of the pieces in each sequence; pieces are placed longest first where least room is left."""
    tree, sequences = CapacityTree(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room, sequence = tree.take(length) or (capacity, len(sequences))
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(piece)
        tree.put(room - length, sequence)
    return sequences


def pack_block(ids: list[int | None], tokens: list[np.ndarray], length: int, width: str = "<u2") -> pd.DataFrame:
    """Packed sequences of a block of documents.

    A document longer than a sequence is cut into full pieces and a rest; its
    segments name where each piece starts, so it can be put together again.
    """
    pieces = [(i, start, t[start : start + length]) for i, t in zip(ids, tokens) for start in range(0, len(t), length)]
    lengths = np.array([len(p) for _, _, p in pieces], dtype=np.int64)
    rows = []
    for sequence in best_fit_decreasing(lengths, length):
        parts = [pieces[i] for i in sequence]
        sizes = lengths[sequence]
        rows.append(
            (
                np.concatenate([p for _, _, p in parts]).astype(width).tobytes(),
                np.concatenate([np.arange(n, dtype=width) for n in sizes]).tobytes(),
                [0, *np.cumsum(sizes).tolist()],
                int(sizes.sum()),
                [{"doc_id": i, "start": start, "length": len(p)} for i, start, p in parts],
            )
        )
    return pd.DataFrame(rows, columns=["input_ids", "position_ids", "cu_seqlens", "n_tokens", "segments"])


@lru_cache(maxsize=2)
def worker_encoding(ranks: bytes) -> tiktoken.Encoding:
    """One encoding for each Python worker, kept from task to task."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def packed_sequences(
    docs: DataFrame,
    length: int = 2048,
    ranks_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """All tokens of all documents in sequences of at most ``length``, with little room left over.

    Per sequence: ``input_ids`` and ``position_ids`` (little-endian unsigned
    integers of 16 bits, or 32 where the vocabulary or the length needs them;
    positions start anew with each segment), ``cu_seqlens``
    (segment borders, from 0 to ``n_tokens``) and ``segments`` (document, offset
    in its tokens, length).  Every token appears once.  Null and empty texts have
    no tokens and so no segment, repeated rows are packed each time, and a
    missing id stays null.

    Packing needs no shuffle: each task packs the documents it reads in blocks of
    bounded size.  A text is encoded whole.
    """
    spark = docs.sparkSession
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = worker_encoding(ranks.value)
        encode = encoding.encode_ordinary
        width = "<u2" if max(encoding.n_vocab, length) <= 1 << 16 else "<u4"
        ids, tokens, held = [], [], 0
        for batch in batches:
            for i, text in zip(batch["doc_id"], batch["body"]):
                ids.append(None if pd.isna(i) else int(i))
                tokens.append(np.array(encode(text), dtype=width))
                held += len(tokens[-1])
                if held >= TOKENS_PER_BLOCK:
                    yield pack_block(ids, tokens, length, width)
                    ids, tokens, held = [], [], 0
        if held:
            yield pack_block(ids, tokens, length, width)

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), text_or_empty(text_col).alias("body"))
    return rows.mapInPandas(pack, PACKED)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed sequences of 2,048 tokens."""
    return packed_sequences(read_table(spark, folder, "documents"))
