"""Encoders of public tokenizer files, as Spark's Python workers use them."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import SparkSession

from martlet.llm.bpe import byte_letters
from martlet.llm.packing import SPLIT_PATTERN
from martlet.llm.tables import built_in_workers


@dataclass(frozen=True)
class Vocabulary:
    """Token ids of a text, and the bytes that each id stands for.

    ``exact``: the bytes of a text's tokens are always those of the text.
    """

    encode: Callable[[str], np.ndarray]
    tokens: list[bytes]
    exact: bool


def byte_level(spec: bytes, special: bool) -> Vocabulary:
    """A byte-level BPE file.  ``special``: its special tokens count where they stand in a text."""
    tokenizer = json.loads(spec)
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    added = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    ranks = {
        bytes(map(byte_of.__getitem__, token)): i for token, i in tokenizer["model"]["vocab"].items() if token not in added
    }
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
    tokens = [b""] * (max([*ranks.values(), *added.values()]) + 1)
    for token, i in [*ranks.items(), *((token.encode(), i) for token, i in added.items())]:
        tokens[i] = token
    if special:
        return Vocabulary(lambda text: encoding.encode_to_numpy(text, allowed_special="all"), tokens, True)
    return Vocabulary(lambda text: encoding.encode_to_numpy(text, disallowed_special=()), tokens, True)


def word_pieces(spec: bytes) -> Vocabulary:
    """A piece model; it puts a space before each text, and pieces write spaces as U+2581."""
    model = sentencepiece.SentencePieceProcessor(model_proto=spec)
    tokens = [
        bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]
    return Vocabulary(lambda text: np.array(model.encode(text), dtype=np.uint32), tokens, False)


def vocabulary(spec: bytes, special: bool) -> Vocabulary:
    """The encoder that the contents of a tokenizer file describe."""
    return byte_level(spec, special) if spec.lstrip().startswith(b"{") else word_pieces(spec)


def vocabulary_of(spark: SparkSession, name: str, path: str | None = None, special: bool = False) -> Callable[[], Vocabulary]:
    """Reads a tokenizer file on the driver and returns a function that gives a worker its encoder.

    ``path`` defaults to ``name`` in the folder TOKENIZER_DIR.  The file is a few
    megabytes whatever the corpus, so it travels as a broadcast.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return built_in_workers(spark, vocabulary, f.read(), special)
