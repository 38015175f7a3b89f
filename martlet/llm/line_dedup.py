"""Passages that repeat across documents, found by winnowing over word hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.tables import fresh, read_table, stored, text_or_empty

# A word with the white space after it; the first word also has what stands before it.
WORD = r"\s*\S+\s*"

# Low bits of a word's rank, which hold its place in the text.
PLACE = (1 << 31) - 1


def word_hashes(text: Column) -> Column:
    """One hash per word; words are what white space parts, however long it is."""
    words = F.split(F.btrim(text, F.lit(" \t\n\r\f\x0b")), r"\s+")
    return F.transform(words, lambda word: F.xxhash64(word))


def packed(hashes: Column) -> Column:
    """The hashes one behind the other, 16 hex digits each: any run of words is one cut away."""
    return F.array_join(F.transform(hashes, lambda h: F.hex(h.bitwiseOR(F.lit(-(1 << 63))))), "").cast("binary")


def run_hash(packed_words: Column, first: Column, n: Column | int) -> Column:
    """One hash for the ``n`` words from word number ``first`` on."""
    return F.xxhash64(F.substring(packed_words, first * 16 + 1, F.lit(n) * 16))


def choices(min_words: int) -> int:
    """How many words of a window may be its anchor: a power of two, about two thirds."""
    return 1 << (max(1, min_words * 2 // 3).bit_length() - 1)


def anchored_spans(texts: DataFrame, min_words: int) -> DataFrame:
    """Neighbouring windows of ``min_words`` words that have the same anchor, as one row.

    Takes ``doc, body_hash, body``.  The anchor of a window is the word of lowest
    rank (hash, then place) among its first ones, so equal windows have equal
    anchors.  Returns ``doc, body_hash``, ``at`` (word number where the first window
    starts), ``n`` (windows), ``anchor`` (hash of the anchor and the words after it
    that are in each of the windows) and ``span`` (hash of all words of the windows).
    """
    width = choices(min_words)
    ranked = texts.select("doc", "body_hash", word_hashes(F.col("body")).alias("words"))
    rank = F.transform("words", lambda h, at: h.bitwiseAND(F.lit(~PLACE)).bitwiseOR(at.cast("long")))
    ranked = ranked.withColumn("lowest", rank)
    step = 1
    while step < width:
        shifted = F.slice("lowest", step + 1, F.size("lowest"))
        ranked = ranked.withColumn("lowest", F.zip_with("lowest", shifted, lambda a, b: F.least(a, b)))
        step *= 2
    n_windows = F.size("words") - (min_words - 1)
    minima = F.array_distinct(F.slice("lowest", 1, F.greatest(n_windows, F.lit(0))))

    def place(lowest: Column) -> Column:
        return lowest.bitwiseAND(F.lit(PLACE)).cast("int")

    def start(lowest: Column, i: Column) -> Column:
        """A lower word is the anchor from when it comes into reach, a higher one when the last has left."""
        last = F.get("minima", i - 1)
        return F.when(i == 0, 0).when(lowest < last, place(lowest) - (width - 1)).otherwise(place(last) + 1)

    # A lambda's argument is computed once, a column that a lambda reads once for every call.
    def spans(words: Column) -> Column:
        def span(at: Column, i: Column) -> Column:
            n = F.coalesce(F.get("starts", i + 1), n_windows) - at
            return F.struct(
                at.alias("at"),
                n.alias("n"),
                run_hash(words, place(F.get("minima", i)), min_words - width + 1).alias("anchor"),
                run_hash(words, at, n + (min_words - 1)).alias("span"),
            )

        return F.transform("starts", span)

    ranked = ranked.withColumn("minima", minima).withColumn("starts", F.transform("minima", start))
    return ranked.select("doc", "body_hash", F.inline(F.flatten(F.transform(F.array(packed(F.col("words"))), spans))))


def windows_of(texts: DataFrame, spans: DataFrame, min_words: int) -> DataFrame:
    """Each window of the given spans: ``doc, body_hash, at, anchor, content`` (hash of its words)."""
    wanted = stored(
        spans.groupBy("doc", "body_hash").agg(F.collect_list(F.struct("at", "n", "anchor")).alias("spans")), "spans-to-compare"
    ).withColumnsRenamed({"doc": "span_doc", "body_hash": "span_hash"})
    same = F.col("doc").eqNullSafe(F.col("span_doc")) & (F.col("body_hash") == F.col("span_hash"))

    def windows(words: Column) -> Column:
        return F.flatten(F.transform("spans", lambda span: F.transform(
            F.sequence(span["at"], span["at"] + span["n"] - 1),
            lambda at: F.struct(
                at.alias("at"), span["anchor"].alias("anchor"), run_hash(words, at, min_words).alias("content")
            ),
        )))

    found = F.flatten(F.transform(F.array(packed(word_hashes(F.col("body")))), windows))
    return texts.join(wanted.hint("merge"), same).select("doc", "body_hash", F.inline(found))


def first_places(places: DataFrame, content: str) -> DataFrame:
    """Where each content stands first, with the number of its places: ``anchor, <content>, origin, times``."""
    return places.groupBy("anchor", content).agg(
        F.min(F.struct("doc", "body_hash", "at", "n")).alias("origin"), F.count(F.lit(1)).alias("times")
    )


def later_places(places: DataFrame, origins: DataFrame, content: str, min_words: int) -> DataFrame:
    """Word ranges of all places but the first: ``doc, body_hash, first, last``.

    Where a place overlaps the first one in the same text, only what comes after
    the first window there counts as repeated.
    """
    same_text = F.col("doc").eqNullSafe(F.col("origin.doc")) & (F.col("body_hash") == F.col("origin.body_hash"))
    after = F.greatest("at", F.col("origin.at") + min_words)
    return (
        places.join(origins.filter("times > 1").select("anchor", content, "origin").hint("merge"), ["anchor", content])
        .filter(~(same_text & (F.col("at") == F.col("origin.at"))))
        .select(
            "doc",
            "body_hash",
            F.when(same_text, after).otherwise(F.col("at")).alias("first"),
            (F.col("at") + F.col("n") + (min_words - 2)).alias("last"),
        )
    )


def repeated_runs(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of words that stand earlier in the corpus: ``doc, body_hash, first, last`` (word numbers).

    Earlier means in a document with a smaller id, or before in the same text.
    A run has at least ``min_words`` words and is as long as it can be.

    A word is in such a run if one of the windows around it repeats, and equal
    windows have equal anchors, so only spans whose anchor occurs again matter.
    Where a whole span repeats, so do all its windows.  Of spans that differ but
    share an anchor, such as those at the ends of a passage, the first place of
    each is compared window by window.
    """
    body = text_or_empty(text_col)
    texts = docs.select(F.col(f"`{id_col}`").alias("doc"), F.xxhash64(body).alias("body_hash"), body.alias("body"))
    spans = stored(anchored_spans(texts, min_words), "anchored-spans")

    again = stored(
        spans.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).filter("times > 1").select("anchor"),
        "repeated-anchors",
    )
    candidates = stored(spans.join(again.hint("merge"), "anchor"), "candidate-spans")
    origins = stored(first_places(candidates, "span"), "first-spans")
    mixed = stored(
        origins.groupBy("anchor").agg(F.count(F.lit(1)).alias("spans")).filter("spans > 1").select("anchor"), "anchors-of-several-spans"
    )
    to_compare = origins.join(mixed.hint("merge"), "anchor").select("anchor", "origin.*")
    windows = stored(windows_of(texts, to_compare, min_words).withColumn("n", F.lit(1)), "windows")
    first_windows = stored(first_places(windows, "content").filter("times > 1"), "first-windows")
    later = later_places(candidates, origins, "span", min_words).unionByName(
        later_places(windows, first_windows, "content", min_words)
    )

    order = Window.partitionBy("doc", "body_hash").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = later.withColumn("starts", (reached.isNull() | (F.col("first") > reached + 1)).cast("int"))
    return (
        starts.withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc", "body_hash", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("run")
    )


def without_runs(words: Column, runs: Column) -> Column:
    """The words, joined, without those of the given runs (ascending, apart)."""

    def before(run: Column, i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(runs, i - 1)["last"] + 1)
        return F.slice(words, start + 1, run["first"] - start)

    rest = F.slice(words, F.element_at(runs, -1)["last"] + 2, F.size(words))
    return F.array_join(F.concat(F.flatten(F.transform(runs, before)), rest), "")


def without_repeated_runs(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns, with later repeated runs of words cut from the texts.

    The first occurrence stays whole and so does everything else in a text, white
    space included.  A text that consists of repeated runs becomes empty.  Null
    texts stay null.  Rows that repeat an id and a text are one document and stay
    alike; of rows with one id and different texts, the order among them is fixed
    but arbitrary.  A null id comes first.
    """
    doc, text_hash, runs_col, words_col = fresh(docs, "run_doc", "run_text", "runs", "words")
    runs = (
        repeated_runs(docs, min_words, id_col, text_col)
        .groupBy("doc", "body_hash")
        .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias(runs_col))
        .withColumnsRenamed({"doc": doc, "body_hash": text_hash})
    )
    text = F.col(f"`{text_col}`").cast("string")
    same = F.xxhash64(text_or_empty(text_col)) == F.col(text_hash)
    joined = docs.join(stored(runs, "repeated-runs").hint("merge"), F.col(f"`{id_col}`").eqNullSafe(F.col(doc)) & same, "left")
    words = F.when(F.col(runs_col).isNotNull(), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    kept = without_runs(F.col(words_col), F.col(runs_col))
    return joined.withColumn(words_col, words).withColumn(
        text_col, F.when(F.col(runs_col).isNull(), text).otherwise(kept)
    ).select(*(f"`{c}`" for c in docs.columns))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of 50 words or more that an earlier one has."""
    return without_repeated_runs(read_table(spark, folder, "documents"))
