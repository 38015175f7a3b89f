"""The text operators on small rows, against brute force and exact round trips.

All texts are made up for the tests, with nulls, empty texts, repeated rows and
missing ids among them.
"""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlet.llm.bpe import BpeCodec, decode_documents, encode_documents, token_digests
from martlet.llm.decontamination import BenchmarkAutomaton, benchmark_overlap, decontaminated
from martlet.llm.exact_duplicates import exact_duplicates
from martlet.llm.html_text import blocks_of, main_text, train_block_field, with_main_text
from martlet.llm.line_dedup import without_repeated_runs
from martlet.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from martlet.llm.packing import best_fit_decreasing, packed_sequences
from martlet.llm.personal_data import fixed_spans, fit_candidates, personal_data, redacted
from martlet.llm.sharding import sharded_documents
from martlet.llm.shingles import shingle_set
from martlet.llm.toxicity import fit_toxicity, with_toxicity, without_toxic

SCHEMA = "doc_id long, text string, runs string, body string, overlap string"


def documents(spark, rows):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    long = "alpha beta gamma delta. " * 3000
    return documents(spark, [(1, None), (2, ""), (3, " \n\t"), (4, long), (4, long), (None, "lone words here"), (5, "Hi.")])


def test_exact_duplicates_fold_white_space(spark, odd):
    docs = documents(spark, [(3, "a  b"), (1, "a\tb"), (2, "a b "), (7, None), (6, ""), (9, "a b"), (9, "a b")])
    found = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(docs).collect()}
    assert found == {(3, 1, 4, False), (1, 1, 4, True), (2, 2, 1, True), (7, 6, 2, False), (6, 6, 2, True), (9, 1, 4, False)}
    assert exact_duplicates(odd).count() == odd.count()
    assert exact_duplicates(odd.limit(0)).count() == 0


def test_line_dedup_keeps_the_first_occurrence(spark, odd):
    passage = "one two three. four five six. seven eight nine."
    docs = documents(spark, [(1, f"Start. {passage}\nown end"), (2, f"Else here. {passage}"), (3, passage), (4, "one two three. other"), (5, None)])
    kept = {r["doc_id"]: r["text"] for r in without_repeated_runs(docs, min_words=8).collect()}
    assert kept == {1: f"Start. {passage}\nown end", 2: "Else here. ", 3: "", 4: "one two three. other", 5: None}
    result = without_repeated_runs(odd)
    assert result.columns == odd.columns and result.count() == odd.count()
    assert without_repeated_runs(odd.limit(0)).count() == 0


def test_line_dedup_folds_white_space(spark):
    words = [f"w{i}" for i in range(60)]
    short = "  ".join(words[:30])
    docs = documents(spark, [(1, " ".join(words)), (2, "\t".join(words)), (3, "  ".join(words)), (4, f"{short}\nx"), (5, f"{short}\ny")])
    kept = {r["doc_id"]: r["text"] for r in without_repeated_runs(docs).collect()}
    assert kept == {1: " ".join(words), 2: "", 3: "", 4: f"{short}\nx", 5: f"{short}\ny"}


def test_line_dedup_finds_passages_inside_sentences(spark):
    passage = " ".join(f"w{i}" for i in range(50))
    docs = documents(spark, [(1, f"First we read {passage} and go on."), (2, f" Then\n{passage}  came again."), (3, passage[:-4] + " ends early")])
    kept = {r["doc_id"]: r["text"] for r in without_repeated_runs(docs).collect()}
    assert kept == {1: f"First we read {passage} and go on.", 2: " Then\ncame again.", 3: passage[:-4] + " ends early"}


def test_line_dedup_against_all_windows(spark):
    draw = random.Random(7)
    texts = []
    for i in range(150):
        words = draw.choices("abc" if i % 5 else "a", k=draw.randint(0, 30)) + [f"u{i}"] + draw.choices("abcdefgh", k=9)
        for _ in range(2 if texts else 0):
            source = draw.choice(texts)
            at, to = draw.randrange(len(source)), draw.randint(0, len(words))
            words[to:to] = source[at : at + draw.randint(5, 25)]
        texts.append(words)
    seen, expected = {}, {}
    for i, words in enumerate(texts):
        cut = set()
        for at in range(len(words) - 7):
            doc, first = seen.setdefault(tuple(words[at : at + 8]), (i, at))
            if (doc, first) != (i, at):
                cut |= set(range(max(at, first + 8) if doc == i else at, at + 8))
        expected[i] = [w for at, w in enumerate(words) if at not in cut]
    docs = documents(spark, [(i, " ".join(words)) for i, words in enumerate(texts)])
    assert {r["doc_id"]: r["text"].split() for r in without_repeated_runs(docs, min_words=8).collect()} == expected


def test_automaton_against_brute_force():
    draw = random.Random(3)
    for _ in range(400):
        items = [(str(i), draw.choices([b"a", b"b"], k=draw.randint(0, 9))) for i in range(4)]
        window, words = draw.randint(1, 5), draw.choices([b"a", b"b", b"z"], k=25)
        hit, found = set(), set()
        for item, own in items:
            size = min(window, len(own))
            for k in range(len(own) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == own[k : k + size]:
                        hit |= set(range(at, at + size))
                        found.add(item)
        spans, names = BenchmarkAutomaton(items, window).search(words)
        assert ({i for a, b in spans for i in range(a, b)}, names) == (hit, found)


def test_decontamination_cuts_passages_and_drops_copies(spark, odd, monkeypatch):
    benchmark = spark.createDataFrame([(1, "What is the capital of the far land?"), (2, None), (3, "Six by nine")], "item_id long, text string")
    docs = documents(spark, [(1, "Before it, what is THE capital of the far land? After it, many more words stand."), (2, "six, by; nine"), (3, "clean"), (4, None)])
    kept = {r["doc_id"]: r["text"] for r in decontaminated(docs, benchmark, window=5, max_coverage=0.6).collect()}
    assert kept == {1: "Before it, ? After it, many more words stand.", 3: "clean", 4: None}
    whole = benchmark_overlap(docs, benchmark, 5).select("doc_id", "overlap.*").orderBy("doc_id").collect()
    monkeypatch.setattr("martlet.llm.decontamination.WORDS_PER_AUTOMATON", 1)
    assert benchmark_overlap(docs, benchmark, 5).select("doc_id", "overlap.*").orderBy("doc_id").collect() == whole
    assert decontaminated(odd, benchmark.limit(0)).count() == odd.count()


def test_decontamination_needs_one_python_worker_for_each_task(spark, odd):
    benchmark = spark.createDataFrame([(1, "six by nine")], "item_id long, text string")
    plan = decontaminated(odd, benchmark)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_near_duplicates_against_all_pairs(spark, odd):
    draw = random.Random(5)
    base = [f"w{draw.randint(0, 400)}" for _ in range(60)]
    texts = []
    for i in range(60):
        words = list(base) if i % 3 else [f"v{draw.randint(0, 400)}" for _ in range(60)]
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(60)] = f"u{i}"
        texts.append(" ".join(words))
    texts += [texts[0], "", None]
    sets = [set(shingle_set(t or "", 4).tolist()) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            near = [root[j] for j, b in enumerate(sets) if a and 100 * len(a & b) >= 80 * len(a | b)]
            root[i] = min([root[i], *near])
    found = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(documents(spark, list(enumerate(texts))), 4).collect()}
    assert found == dict(enumerate(root))
    assert without_near_duplicates(odd).count() == odd.count()
    assert near_duplicate_groups(odd.limit(0)).count() == 0


def test_bpe_equals_the_tokenizers_library(spark, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    theirs = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        ours = BpeCodec(f.read())
    draw = random.Random(1)
    letters = [*map(chr, range(0x180)), *"Σςİǅ中½Ⅷ😀\x85 ", "<|endoftext|>", "'LL", *"     "]
    for text in ["", " ", "ab" * 4000, *("".join(draw.choices(letters, k=12)) for _ in range(3000))]:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text).tolist() == ids
        assert ours.decode(np.array(ids, dtype="<u4")) == theirs.decode(ids, skip_special_tokens=False)
    assert {r["n_tokens"] for r in token_digests(odd.filter("doc_id < 4")).collect()} == {0}
    back = decode_documents(encode_documents(odd)).filter("doc_id = 5").first()
    assert back["decoded"] == "hi</w> .</w>"


def test_packing_is_lossless(spark, odd):
    rows = packed_sequences(odd, length=64).collect()
    pieces = {}
    for r in rows:
        ids = np.frombuffer(r["input_ids"], dtype="<u2")
        places = np.frombuffer(r["position_ids"], dtype="<u2")
        assert len(ids) == len(places) == r["n_tokens"] == r["cu_seqlens"][-1] <= 64
        for s, a, b in zip(r["segments"], r["cu_seqlens"], r["cu_seqlens"][1:]):
            assert places[a:b].tolist() == list(range(b - a)) and b - a == s["length"]
            pieces.setdefault(s["doc_id"], []).append((s["start"], ids[a:b].tolist()))
    assert set(pieces) == {3, 4, 5, None}
    starts = sorted(s for s, _ in pieces[4])
    assert starts[0::2] == starts[1::2] and starts[0::2] == list(range(0, 64 * len(starts) // 2, 64))


def test_best_fit_takes_the_tightest_room():
    assert [sorted(s) for s in best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10)] == [[0, 2], [1, 3, 4]]


def test_shards_are_even_and_keep_copies_together(spark, odd):
    docs = documents(spark, [(i, f"text {i % 150}") for i in range(200)] + [(1000 + i, "hot") for i in range(100)])
    rows = sharded_documents(docs).join(docs, "doc_id").collect()
    slots, groups = {}, {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        groups.setdefault(r["text"], set()).add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {18, 19}
    assert sum(len(s) > 1 for t, s in groups.items() if t != "hot") <= 5
    assert sharded_documents(odd).count() == odd.count()
    assert sharded_documents(odd.limit(0)).count() == 0


def test_toxicity_learns_stems_from_positive_and_unlabelled_text(spark, odd):
    draw = random.Random(2)

    def text(toxic):
        words = ["".join(draw.choices("aeioulnst", k=5)) for _ in range(30)]
        return " ".join([*words, *([f"grumf{draw.choice('aeiou')}{draw.choice('lnst')}"] if toxic else [])])

    model = fit_toxicity([text(True) for _ in range(150)], [text(i % 8 == 0) for i in range(800)], 1 / 8)
    fresh = [(i, text(i % 2 == 0)) for i in range(200)]
    scores = {r["doc_id"]: r["toxicity"] for r in with_toxicity(documents(spark, fresh), model).collect()}
    right = sum((scores[i] >= 0.3) == (i % 2 == 0) for i in scores)
    assert right >= 195 and without_toxic(odd, model).count() == odd.count()
    assert fit_toxicity([], ["text"], 0.0).scorer()("") < 0.01


PAGE = '<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="x"><h1>{0}</h1><p>{1} <b>bold</b>&amp; more.<br>Next<p>{0} again.</div><footer>Made by us</footer>'


@pytest.mark.parametrize(
    "html, texts",
    [
        ('<p>a</p><svg width="1"/><p>b</p>', ["a", "b"]),
        ('<p>a <svg><path d="x"/><g/><text>no</text></svg>b</p>', ["a b"]),
        ("<div/><p>a</p><script/>no</script><p>b</p>", ["a", "b"]),
        ("<p>a<!-- no --!>b<!-->c<!-- > no -->d</p>", ["abcd"]),
        ("<p>a</p><!-- no <p>no</p>", ["a"]),
        ('<script>x = "<!--"</script><p>a</p>', ["a"]),
    ],
)
def test_blocks_of_odd_markup(html, texts):
    assert [block.text for block in blocks_of(html)] == texts


def test_main_text_of_unseen_pages(spark):
    draw = random.Random(4)
    lines = [" ".join(draw.choices(["lorem", "ipsum", "dolor,", "sit"], k=draw.randint(3, 20))) for _ in range(60)]
    pages = [(PAGE.format(a, b), f"{a}\n{b} bold& more. Next\n{a} again.") for a, b in zip(lines, lines[1:])]
    field = train_block_field(pages[:40])
    assert all(main_text(html, field) == text for html, text in pages[40:])
    assert main_text("", field) == "" and main_text("<p", field) == ""
    labelled = spark.createDataFrame(pages[:40], "html string, text string")
    rows = with_main_text(spark.createDataFrame([(None,), (pages[50][0],)], "html string"), labelled).collect()
    assert [r["text"] for r in rows] == ["", pages[50][1]]


def test_fixed_formats_against_plain_patterns():
    draw = random.Random(6)
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    ip = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    for _ in range(20000):
        text = "".join(draw.choices("a@.-+1 0(259)é", k=24))
        found = fixed_spans(text)
        assert found["email"] == [m.span() for m in re.finditer(email, text)]
        assert found["ip"] == [m.span() for m in re.finditer(ip, text) if all(int(p) < 256 for p in m[0].split("."))]
    assert fixed_spans("card 4111 1111 1111 1111, not 4111 1111 1111 1112")["card"] == [(5, 24)]


def test_candidates_need_their_context(spark, odd):
    draw = random.Random(8)
    texts, truths = [], []
    for i in range(400):
        number = f"{draw.randint(100, 999)}-{draw.randint(10, 99)}-{draw.randint(1000, 9999)}"
        before = f"{draw.choice(['her', 'his', 'the'])} {'insurance number' if i % 2 else 'spare part'} "
        texts.append(f"{before}{number} is here")
        truths.append({("national_id", len(before), len(before) + 11)} if i % 2 else set())
    model = fit_candidates(texts, truths)
    assert model.accepted("his insurance number 123-45-6789.", []) == [("national_id", 21, 32)]
    assert model.accepted("a spare part 123-45-6789.", []) == []
    labelled = spark.createDataFrame([(t, list(s)) for t, s in zip(texts, truths)], "text string, spans array<struct<kind:string,start:int,end:int>>")
    assert personal_data(odd, labelled).filter(F.col("personal_data.spans") == "").count() == odd.count()
    assert redacted("mail a@b.cd now", "email:5:11") == "mail [email] now"
