"""Personal data in texts: fixed formats, and candidates that boosted trees accept or reject."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.tables import text_or_empty

Span = tuple[int, int]

# Formats that always count, found from left to right without overlap.
FIXED_KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

# Formats that are personal only in some contexts. The patterns are broad; the trees decide.
CANDIDATES = {
    "bank_account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "birth_date": re.compile(r"\b(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})\b"),
    "local_phone": re.compile(r"(?<![\w.+-])\(?[0-9]{2,5}\)?(?:[ /-][0-9]{2,5}){1,4}(?![\w-]|\.[0-9])"),
    "national_id": re.compile(r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
}
SPELT_EMAIL = re.compile(r"[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?: ?(?:[\[(]dot[\])]|\.) ?[\w-]{1,63}){1,4}", re.I)
WORD = re.compile(r"[^\W\d_]{2,}")


def emails(text: str) -> Iterator[Span]:
    """Addresses, each with the longest local part that the one before leaves."""
    free, at = 0, text.find("@")
    while at >= 0:
        if at >= free and (domain := DOMAIN.match(text, at + 1)):
            start = at
            while start > free and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at:
                yield start, domain.end()
                free = domain.end()
        at = text.find("@", at + 1)


def small_parts(ip: str) -> bool:
    return all(len(p := part.lstrip("0")) <= 3 and int(p or "0") <= 255 for part in ip.split("."))


def passes_luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    doubled = sum(digits[0::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    return doubled % 10 == 0


def count_digits(text: str) -> int:
    return len(DIGIT.findall(text))


def fixed_spans(text: str) -> dict[str, list[Span]]:
    """Spans of the fixed formats; a match that fails its check is dropped and not tried again in part."""
    found: dict[str, list[Span]] = {kind: [] for kind in FIXED_KINDS}
    if "@" in text:
        found["email"] = list(emails(text))
    if DIGIT.search(text):
        found["ip"] = [m.span() for m in IP.finditer(text) if small_parts(m[0])]
        found["card"] = [m.span() for m in CARD.finditer(text) if 13 <= count_digits(m[0]) <= 19 and passes_luhn(m[0])]
        found["phone"] = [m.span() for m in PHONE.finditer(text) if 9 <= count_digits(m[0]) <= 15]
    return found


def candidate_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Everything that might be personal data of the other kinds; spans may overlap."""
    if DIGIT.search(text):
        for kind, pattern in CANDIDATES.items():
            yield from ((kind, *m.span()) for m in pattern.finditer(text))
    if "at]" in text or "at)" in text or "AT]" in text or "AT)" in text:
        yield from (("spelt_email", *m.span()) for m in SPELT_EMAIL.finditer(text))


def valid_account(text: str) -> bool:
    """The check digits of an international bank account number."""
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


KINDS = (*CANDIDATES, "spelt_email")


def context_words(text: str, start: int) -> list[str]:
    """The last words before a span, nearest first."""
    return [w.lower() for w in WORD.findall(text[max(0, start - 60) : start])][:-6:-1]


def describe(text: str, kind: str, start: int, end: int, cues: dict[str, int]) -> list[float]:
    """Format and context of a candidate as numbers."""
    span = text[start:end]
    near = [0.0] * len(cues)
    for distance, word in enumerate(context_words(text, start)):
        if word in cues:
            near[cues[word]] = max(near[cues[word]], 5.0 - distance)
    return [
        *(float(kind == k) for k in KINDS),
        float(end - start),
        float(count_digits(span)),
        float(len(re.findall(r"[^0-9A-Za-z]+", span))),
        float(span[:1] in "0("),
        float(kind == "bank_account" and valid_account(span)),
        float(text[end : end + 1].isalnum()),
        float(text[max(0, start - 2) : start].strip() in (":", "=", "#")),
        *near,
    ]


@dataclass
class Tree:
    """A regression tree of fixed depth, stored level by level."""

    column: list[int]
    limit: list[float]
    value: np.ndarray

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), dtype=np.int64)
        columns, limits = np.array(self.column), np.array(self.limit)
        for _ in range((len(columns) + 1).bit_length() - 1):
            node = 2 * node + 1 + (rows[np.arange(len(rows)), columns[node]] > limits[node])
        return node - len(columns)


def grow_tree(rows: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int) -> Tree:
    """Greedy splits by the gain of second-order boosting."""
    inner = 2**depth - 1
    column, limit = [0] * inner, [np.inf] * inner
    members = {0: np.arange(len(rows))}
    for node in range(inner):
        here = members.pop(node)
        best = 1e-6
        for c in range(rows.shape[1]):
            order = here[np.argsort(rows[here, c], kind="stable")]
            x, g, h = rows[order, c], np.cumsum(slope[order]), np.cumsum(curve[order])
            cut = np.flatnonzero(x[1:] > x[:-1])
            if len(cut):
                gain = g[cut] ** 2 / (h[cut] + 1) + (g[-1] - g[cut]) ** 2 / (h[-1] - h[cut] + 1) - g[-1] ** 2 / (h[-1] + 1)
                if gain.max() > best:
                    best, k = gain.max(), cut[gain.argmax()]
                    column[node], limit[node] = c, float(x[k] + x[k + 1]) / 2
        right = rows[here, column[node]] > limit[node]
        members[2 * node + 1], members[2 * node + 2] = here[~right], here[right]
    sums = [(slope[m].sum(), curve[m].sum()) for _, m in sorted(members.items())]
    return Tree(column, limit, np.array([g / (h + 1) for g, h in sums]))


@dataclass
class CandidateModel:
    """Boosted trees over candidates, with one threshold for each kind."""

    cues: dict[str, int] = field(default_factory=dict)
    trees: list[Tree] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total = sum((0.3 * t.value[t.leaves(rows)] for t in self.trees), np.zeros(len(rows)))
        return 1 / (1 + np.exp(-total))

    def accepted(self, text: str, taken: Iterable[Span]) -> list[tuple[str, int, int]]:
        """Candidates above their threshold, the surest first where they overlap; fixed spans stay untouched."""
        found = list(dict.fromkeys(candidate_spans(text))) if self.trees else []
        if not found:
            return []
        scores = self.scores(np.array([describe(text, *c, self.cues) for c in found]))
        used, chosen = sorted(taken), []
        for i in np.argsort(-scores, kind="stable"):
            kind, start, end = found[i]
            if scores[i] >= self.thresholds.get(kind, 2.0) and all(end <= a or start >= b for a, b in used):
                used.append((start, end))
                chosen.append(found[i])
        return sorted(chosen, key=lambda c: (KINDS.index(c[0]), c[1]))


def fit_candidates(
    texts: Sequence[str], truths: Sequence[set[tuple[str, int, int]]], trees: int = 40, depth: int = 3, precision: float = 0.98
) -> CandidateModel:
    """Train on texts with their true spans.

    Words that stand before several candidates become context features.  A
    quarter of the texts is left out of the fit and sets the thresholds: as low as
    ``precision`` allows for the kind, halfway to the next candidate.
    """
    found = [(i, c) for i, text in enumerate(texts) for c in dict.fromkeys(candidate_spans(text))]
    before = Counter(w for i, (_, start, _) in found for w in set(context_words(texts[i], start)))
    model = CandidateModel({w: k for k, (w, n) in enumerate(sorted(before.most_common(60))) if n >= 5})
    model.cues = {w: k for k, w in enumerate(model.cues)}
    if not found:
        return model
    rows = np.array([describe(texts[i], *c, model.cues) for i, c in found])
    truth = np.array([float(c in truths[i]) for i, c in found])
    kept_out = np.array([i % 4 == 3 for i, _ in found])
    total = np.zeros(len(rows))
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        tree = grow_tree(rows[~kept_out], (truth - chance)[~kept_out], (chance * (1 - chance))[~kept_out], depth)
        model.trees.append(tree)
        total += 0.3 * tree.value[tree.leaves(rows)]
    scores = 1 / (1 + np.exp(-total))
    for kind in KINDS:
        mine = kept_out & np.array([c[0] == kind for _, c in found])
        order = np.flatnonzero(mine)[np.argsort(-scores[mine], kind="stable")]
        right = np.cumsum(truth[order]) / np.arange(1, len(order) + 1)
        if len(good := np.flatnonzero(right >= precision)):
            ranked = [*scores[order], 0.0]
            model.thresholds[kind] = max(0.5, float(ranked[good[-1]] + ranked[good[-1] + 1]) / 2)
    return model


def listed(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame, labelled: DataFrame, text_col: str = "text", found_col: str = "personal_data", max_labelled: int = 5_000) -> DataFrame:
    """Adds the personal data of each whole text.

    ``labelled`` holds ``text`` and ``spans`` (kind, start, end) to learn the
    context-dependent kinds from, of which at most ``max_labelled`` rows, picked
    by a hash, are used.  The new struct column has a count for each fixed kind,
    ``base_sha256`` (of the fixed spans, listed as kind:start:end by kind and
    start) and ``spans`` (the fixed ones and then the accepted candidates, listed
    alike).  Places are code points, ends exclusive.  Null texts count as empty,
    repeated rows stay.
    """
    rows = labelled.select("text", "spans").dropna().orderBy(F.xxhash64("text"), "text").limit(max_labelled).collect()
    truths = [{(s["kind"], s["start"], s["end"]) for s in r["spans"]} for r in rows]
    model = docs.sparkSession.sparkContext.broadcast(fit_candidates([r["text"] for r in rows], truths))
    names = [*(f"n_{kind}" for kind in FIXED_KINDS), "base_sha256", "spans"]

    @F.pandas_udf(", ".join(f"n_{k} long" for k in FIXED_KINDS) + ", base_sha256 string, spans string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for text in texts:
                fixed = fixed_spans(text)
                base = [(kind, *span) for kind in FIXED_KINDS for span in fixed[kind]]
                more = model.value.accepted(text, [span for spans in fixed.values() for span in spans])
                digest = hashlib.sha256(listed(base).encode()).hexdigest()
                out.append((*(len(fixed[k]) for k in FIXED_KINDS), digest, listed([*base, *more])))
            yield pd.DataFrame(out, columns=names)

    return docs.withColumn(found_col, find(text_or_empty(text_col)))


def redacted(text: str, spans: str) -> str:
    """The text with each listed span replaced by its kind in brackets; of overlapping spans the first counts."""
    parts, at = [], 0
    for start, end, kind in sorted((int(a), int(b), kind) for kind, a, b in (s.split(":") for s in spans.split(",") if s)):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
            at = end
    return "".join(parts) + text[at:]
