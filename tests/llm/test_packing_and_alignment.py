"""Best-fit packing of a whole corpus, and token alignment, against plain versions."""

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlet.llm import alignment
from martlet.llm.alignment import token_alignment
from martlet.llm.best_fit import best_fit_runs, packed, sequences, token_pieces

# Made-up texts, some with characters or words that tokenizers treat specially.
TEXTS = [
    "Plain words, and some more words.",
    "",
    None,
    "a  b\t\nc   ",
    "end <|endoftext|> of <s> text </s> <0x41>",
    "naïve café ﬁne ½ 東京 \U0001f600",
    "piece ▁ mark",
    "x" * 3_000,
    "word " * 5_000,
    "Plain words, and some more words.",
]


def documents(spark):
    rows = [(i, t, 7, "y") for i, t in enumerate(TEXTS)] + [(None, "no id", 7, "y"), (2**60 + 1, "large id", 7, "y"), (0, TEXTS[0], 7, "y")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, length int, block string")


def one_by_one(lengths, capacity):
    """Free room of each sequence when every piece, longest first, goes where least room is left."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_placing_equal_pieces_together_equals_placing_them_one_by_one(lengths):
    counts = {n: lengths.count(n) for n in set(lengths)}
    runs = best_fit_runs(counts, 20)
    filled = {}
    for length in counts:
        mine = runs[runs[:, 0] == length]
        for piece in range(counts[length]):
            _, first, each, sequence, offset = mine[np.searchsorted(mine[:, 1], piece, side="right") - 1]
            filled.setdefault(sequence + (piece - first) // each, []).append((offset + (piece - first) % each * length, length))
    for parts in filled.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
    assert sorted(20 - sum(length for _, length in parts) for parts in filled.values()) == one_by_one(lengths, 20)


def test_packed_tokens_are_those_of_the_texts(spark):
    rows, docs = documents(spark)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids_of = lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    pieces = packed(token_pieces(docs, 256), 256).cache()
    assert pieces.count() == sum(-(-len(ids_of(r[1])) // 256) for r in rows)

    wanted = {(r[0], at): ids_of(r[1]) for at, r in enumerate(rows)}
    whole = {}
    for p in pieces.where("doc_id > 0").orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(p["token_ids"], dtype="<u4").tolist()
        assert len(ids) == p["length"] == (256 if p["piece"] else len(ids)) and p["start"] == len(whole.get(p["doc_id"], []))
        whole.setdefault(p["doc_id"], []).extend(ids)
    assert whole == {i: ids for (i, _), ids in wanted.items() if i}

    joined = sequences(pieces).collect()
    assert sum(r["n_tokens"] for r in joined) == sum(map(len, wanted.values()))
    assert all(len(r["token_ids"]) == 4 * r["n_tokens"] <= 4 * 256 for r in joined)
    assert all([p["offset"] for p in r["pieces"]] == [0, *np.cumsum([p["length"] for p in r["pieces"]])[:-1]] for r in joined)
    lengths = [r["length"] for r in pieces.select("length").collect()]
    assert sorted(256 - r["n_tokens"] for r in joined) == one_by_one(lengths, 256)
    checksum = pieces.select(F.crc32("token_ids"), "token_ids").first()
    assert checksum[0] == zlib.crc32(checksum[1])


def test_no_documents_give_no_sequences(spark):
    _, docs = documents(spark)
    assert packed(token_pieces(docs.limit(0))).count() == 0


def aligned_plainly(texts):
    """Per text the counts and groups, by comparing every token with every other."""
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}

    def tokens(ids_and_bytes):
        at, out = 0, []
        for i, data in ids_and_bytes:
            out.append((i, at, at + len(data)))
            at += len(data)
        return out, b"".join(data for _, data in ids_and_bytes)

    rows = []
    for text in texts:
        encoded = left.encode(" " + (text or ""), add_special_tokens=False)
        a, a_bytes = tokens([(i, bytes(letters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)])
        pieces = [(i, right.id_to_piece(i)) for i in right.encode(text or "")]
        b, b_bytes = tokens([(i, bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces])
        if not text or not a_bytes == b_bytes == (" " + text).encode():
            rows.append(([], [], [], ""))
            continue
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        cuts = [0, *sorted({x[2] for x in a} & {y[2] for y in b})]
        groups = ";".join(
            "|".join(",".join(str(t[0]) for t in side if lo <= t[1] < hi) for side in (a, b)) for lo, hi in zip(cuts, cuts[1:])
        )
        rows.append((a, b, links, groups))
    held = {}
    for _, _, links, _ in rows:
        for pair in set(links):
            held[pair] = held.get(pair, 0) + 1
    best = {}
    for (i, _), n in held.items():
        best[i] = max(best.get(i, 0), n)
    return [
        (len(a), len(b), groups.count("|"), len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links), groups)
        for a, b, links, groups in rows
    ]


@pytest.mark.parametrize("chars_per_block", [4_000_000, 40])
def test_alignment_equals_a_plain_comparison(spark, monkeypatch, chars_per_block):
    monkeypatch.setattr(alignment, "CHARS_PER_BLOCK", chars_per_block)
    rows, docs = documents(spark)
    rows, docs = [r for r in rows if len(r[1] or "") < 10_000], docs.where("text IS NULL OR length(text) < 10000")
    got = [tuple(r) for r in token_alignment(docs).collect()]
    wanted = [(r[0], *x) for r, x in zip(rows, aligned_plainly([r[1] for r in rows]))]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_no_documents_give_no_alignment(spark):
    _, docs = documents(spark)
    assert token_alignment(docs.limit(0)).count() == 0
