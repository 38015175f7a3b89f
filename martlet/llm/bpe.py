"""Byte-pair encoding and decoding with a public vocabulary of word pieces."""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from tokenizers import normalizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import built_in_workers, read_table, text_or_empty

# Python's str.split() also cuts at these four control characters, which are no white space in Unicode.
SEPARATORS = regex.compile("[\\x1c-\\x1f]")
CHUNKS = regex.compile(r"\S+")

LOWER_CASE = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])

# Stands for a symbol that was joined to its left neighbour or that the vocabulary lacks.
GONE = -1

# Distinct words whose pieces a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 200_000


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


def merge_symbols(symbols: list[int], joins: dict[int, tuple[int, int]]) -> list[int]:
    """Join neighbouring symbols, the pair with the lowest rank first and the leftmost among equals.

    ``joins`` maps a pair of ids, ``first << 32 | second``, to its rank and the id
    of the joined symbol.  The symbols form a doubly linked list, and a priority
    queue holds the pairs that can be joined.  An entry whose symbols have changed
    since it was queued is stale and skipped.  A word of n symbols takes
    O(n log n) steps.
    """
    n = len(symbols)
    live, left, right = list(symbols), list(range(-1, n - 1)), list(range(1, n + 1))
    find, push, pop = joins.get, heapq.heappush, heapq.heappop
    queue = []
    for i in range(n - 1):
        pair = live[i] << 32 | live[i + 1]
        if join := find(pair):
            queue.append((join[0], i, pair, join[1]))
    heapq.heapify(queue)
    while queue:
        _, i, pair, joined = pop(queue)
        j = right[i]
        if j >= n or live[i] << 32 | live[j] != pair:
            continue
        live[i], live[j] = joined, GONE
        right[i] = k = right[j]
        if k < n:
            left[k] = i
            pair = joined << 32 | live[k]
            if join := find(pair):
                push(queue, (join[0], i, pair, join[1]))
        if (h := left[i]) >= 0:
            pair = live[h] << 32 | joined
            if join := find(pair):
                push(queue, (join[0], h, pair, join[1]))
    return [s for s in live if s != GONE]


class WordPieces(dict):
    """Maps a word to its token ids, as bytes; computed when first asked for."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        letters = byte_letters()
        self.inner = [vocabulary.get(letters[b], GONE) for b in range(256)]
        self.last = [vocabulary.get(letters[b] + word_end, GONE) for b in range(256)]
        self.joins = {vocabulary[a] << 32 | vocabulary[b]: (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        *head, tail = word.encode()
        inner = self.inner
        symbols = [inner[b] for b in head]
        symbols.append(self.last[tail])
        if GONE in symbols:
            symbols = [s for s in symbols if s != GONE]
        self[word] = ids = array("I", merge_symbols(symbols, self.joins)).tobytes()
        return ids


class ChunkIds(dict):
    """Maps a chunk of text between white space to its token ids, as bytes.

    No word of the split pattern spans white space, so chunks can be normalised,
    split and encoded one by one, and frequent ones only once.
    """

    def __init__(self, words: regex.Pattern, pieces: WordPieces):
        self.words, self.pieces = words, pieces

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        plain = chunk.lower() if chunk.isascii() else LOWER_CASE.normalize_str(chunk)
        self[chunk] = ids = b"".join(map(self.pieces.__getitem__, self.words.findall(plain)))
        return ids


class BpeCodec:
    """Encodes texts to token ids and back as a tokenizer file describes.

    It covers files with NFC, white-space folding and lower-casing as
    normalisers, a split pattern over a byte alphabet, an end-of-word suffix and
    no decoder, in which case decoded pieces stand one space apart.
    """

    def __init__(self, spec: str):
        tokenizer = json.loads(spec)
        model = tokenizer["model"]
        split = tokenizer["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.pieces = WordPieces(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.chunks = ChunkIds(regex.compile(split), self.pieces)
        self.strings = {i: s for s, i in (model["vocab"] | self.special).items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def encode(self, text: str) -> np.ndarray:
        """Token ids; special tokens count wherever they stand in the text."""
        sections = self.cut.split(text) if self.cut and "<|" in text else [text]
        found = []
        for section in sections:
            if section in self.special:
                found.append(array("I", [self.special[section]]).tobytes())
            else:
                chunks = CHUNKS.findall(section) if SEPARATORS.search(section) else section.split()
                found.extend(map(self.chunks.__getitem__, chunks))
        return np.frombuffer(b"".join(found), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary strings of the ids, one space apart."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))

    def digests(self, text: str) -> tuple[int, str, str]:
        """Token count, SHA-256 of the id bytes, SHA-256 of the decoded text."""
        ids = self.encode(text)
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(self.decode(ids).encode()).hexdigest()


def codec_of(spark: SparkSession, path: str) -> Callable[[], BpeCodec]:
    """Reads a tokenizer file on the driver and returns a function that gives a worker its codec.

    The file is a few megabytes whatever the corpus, so it travels as a broadcast
    and executors need no copy on disk.  Workers free the codec, with the words it
    has seen, when tasks of another job begin.
    """
    with open(path, encoding="utf-8") as f:
        return built_in_workers(spark, BpeCodec, f.read())


def tokenizer_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, path: str | None = None, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Adds the token ids of each text as little-endian unsigned 32-bit integers (a binary column).

    A null or empty text has no ids, that is, empty bytes.  All other columns and
    repeated rows stay; a column already named ``ids_col`` is replaced.
    """
    with open(tokenizer_path(path), encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # One codec for each task: workers that wait between tasks would keep its words in memory.
        encoder = BpeCodec(spec.value)
        for texts in batches:
            yield texts.map(lambda t: encoder.encode(t).tobytes())

    return docs.withColumn(ids_col, encode(text_or_empty(text_col)))


def decode_documents(docs: DataFrame, path: str | None = None, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Adds the text that each row's ids decode to; null ids give an empty text."""
    codec = codec_of(docs.sparkSession, tokenizer_path(path))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = codec()
        for ids in batches:
            yield ids.map(lambda b: decoder.decode(np.frombuffer(b or b"", dtype="<u4")))

    return docs.withColumn(text_col, decode(F.col(f"`{ids_col}`")))


def token_digests(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id, n_tokens, ids_sha256, decoded_sha256``, to compare corpora without their ids.

    Encodes and decodes in one pass over the texts.  Null texts count as empty,
    repeated rows stay, other columns are ignored.
    """
    codec = codec_of(docs.sparkSession, tokenizer_path(path))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        both = codec()
        for texts in batches:
            rows = [both.digests(t) for t in texts]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), digest(text_or_empty(text_col)).alias("d"))
    return rows.select("doc_id", "d.*")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return token_digests(read_table(spark, folder, "documents"))
