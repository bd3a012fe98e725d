"""Rule-based quality filter with cross-document line frequency.

Rules on one document: too few words, or too many words in repeated passages.
The rule across documents finds boilerplate: lines that many distinct documents
of a host share. They are removed, and a document with too little text left is
rejected. A line that stands in many different texts is only a candidate, since
these may be copies of one document with a few edits each. So they are counted
again by what they hold besides the candidates. Pages of one site differ there,
however much boilerplate they share; copies have nearly nothing there or nearly the same.

Everything is Spark expressions. Words are runs without ASCII white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.llm.storage import stored

SPACE = " \t\n\x0b\x0c\r"
WINDOW = 8  # words in a passage that counts as repeated
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A line is boilerplate where more distinct documents of the host hold it than both of these.
MAX_LINE_DOCUMENTS = 100
MAX_LINE_SHARE = 0.01
SIGNATURES = 8  # of a document; copies share at least one
SIGNATURE_PAIRS = 12  # word pairs in a signature
SAMPLE_PAIRS = 96  # word pairs of a document that signatures choose from


def words_of(text: Column) -> Column:
    """Words of a text in order; an empty array for null or blank text."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[ \\t-\\r]+")
    )


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words covered by 8-word windows that occur twice or more."""

    def window_hashes(hashes: Column) -> Column:
        last = F.size(hashes) - WINDOW
        return F.when(
            last >= 0,
            F.transform(
                F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]),
            ),
        ).otherwise(F.array().cast("array<bigint>"))

    def covered(windows: Column) -> Column:
        by_hash = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(by_hash, lambda pairs: _let(_repeats(pairs), _union_length))

    def _repeats(pairs: Column) -> Column:
        same = lambda i, h: F.coalesce(F.get(pairs, i)["h"] == h, F.lit(False))
        twice = F.filter(pairs, lambda x, i: same(i - 1, x["h"]) | same(i + 1, x["h"]))
        return F.array_sort(F.transform(twice, lambda x: x["i"]))

    def _union_length(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    any_repeat = lambda w: F.size(F.array_distinct(w)) < F.size(w)
    return _let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda hashes: _let(window_hashes(hashes), lambda w: F.when(any_repeat(w), covered(w)).otherwise(0)),
    )


def text_measures(words: Column, text: Column) -> dict[str, Column]:
    """The measures the rules look at, as long columns; zero for a text without words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    measures = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeated_words(words),
    }
    return {name: value.cast("long") for name, value in measures.items()}


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case and white space at its ends."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(SPACE))))


def line_keys(text: Column) -> Column:
    """Distinct hashes of a text's lines."""
    return F.array_distinct(F.transform(F.split(text, "\n"), line_key))


def copy_signatures(words: Column) -> Column:
    """Hashes of different choices of word pairs, of which copies with few edits share some."""
    pairs = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))
    sample = F.slice(F.sort_array(F.array_distinct(pairs)), 1, SAMPLE_PAIRS)

    def signature(hashes: Column, number: int) -> Column:
        mixed = F.sort_array(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(number))))
        return F.xxhash64(F.lit(number), F.slice(mixed, 1, SIGNATURE_PAIRS))

    return _let(sample, lambda hashes: F.array(*[signature(hashes, i) for i in range(SIGNATURES)]))


def edited_copies(rows: DataFrame) -> DataFrame:
    """Texts that other texts of their host nearly equal: ``host``, ``copy`` and the ``document`` they count as.

    ``rows`` has ``host``, ``text`` and its hash ``copy``. A text counts as the one with
    the smallest hash among those it shares a signature with. Links aren't followed
    further, so pages that are mostly boilerplate don't merge into one document.
    """
    signed = rows.select("host", "copy", F.explode(_let(words_of(F.col("text")), copy_signatures)).alias("signature"))
    signed = stored(signed.distinct(), "text-signatures")
    shared = signed.groupBy("host", "signature").agg(F.min("copy").alias("document"), F.count("*").alias("n"))
    shared = stored(shared.where("n > 1").drop("n"), "shared-signatures")
    shared = shared.withColumnRenamed("host", "of_host").withColumnRenamed("signature", "of_signature")
    same = F.col("host").eqNullSafe(F.col("of_host")) & (F.col("signature") == F.col("of_signature"))
    return signed.join(shared, same).groupBy("host", "copy").agg(F.min("document").alias("document"))


def candidate_lines(rows: DataFrame, max_documents: int, max_share: float) -> DataFrame:
    """Per host, the hashes ``candidates`` of lines in too many different texts, and its number ``size`` of texts.

    A host of d texts with n lines in all has at most n / (max_share * d) of them, so
    the array is bounded by the mean text, not by the host's size.
    """
    # the blank line's hash stands in every text once, and so counts the host's texts
    blank = line_key(F.lit(""))
    lines = F.explode(F.array_union(line_keys(F.col("text")), F.array(blank)))
    keys = rows.select("host", F.xxhash64("text").alias("document"), lines.alias("line")).distinct()
    held = keys.groupBy("host", "line").agg(F.count("*").alias("held"))
    held = stored(held.where(F.col("held") > max_documents), "common-lines")
    sizes = held.where(F.col("line") == blank).select(F.col("host").alias("sized_host"), F.col("held").alias("size"))
    often = held.where(F.col("line") != blank).join(sizes, F.col("host").eqNullSafe(F.col("sized_host")))
    often = often.where(F.col("held") > F.col("size") * max_share)
    return often.groupBy("host", "size").agg(F.collect_list("line").alias("candidates"))


def boilerplate_lines(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    max_documents: int = MAX_LINE_DOCUMENTS,
    max_share: float = MAX_LINE_SHARE,
) -> DataFrame:
    """Per host, the hashes of lines that too many of its distinct documents share.

    Returns ``host`` and ``lines`` (array of hashes), one row per host with such lines.
    """
    rows = docs.select(F.col(host).alias("host"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    found = stored(candidate_lines(rows, max_documents, max_share), "candidate-lines")
    found = found.withColumnRenamed("host", "of_host")
    held = rows.join(found, F.col("host").eqNullSafe(F.col("of_host")))
    held = held.withColumn("shared", F.array_intersect(line_keys(F.col("text")), "candidates")).where(F.size("shared") > 0)
    own = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("candidates", line_key(line)))
    held = held.select("host", "size", "shared", F.array_join(own, "\n").alias("text")).withColumn("copy", F.xxhash64("text"))

    copies = stored(edited_copies(held), "edited-copies")
    copies = copies.select(F.col("host").alias("copied_host"), F.col("copy").alias("of_copy"), "document")
    same = F.col("host").eqNullSafe(F.col("copied_host")) & (F.col("copy") == F.col("of_copy"))
    keys = held.select("host", "size", "copy", F.explode("shared").alias("line")).distinct().join(copies, same, "left")
    counted = keys.select("host", "size", F.coalesce("document", "copy").alias("document"), "line").distinct()
    counted = counted.groupBy("host", "size", "line").agg(F.count("*").alias("held"))
    often = (F.col("held") > max_documents) & (F.col("held") > F.col("size") * max_share)
    return counted.where(often).groupBy("host").agg(F.sort_array(F.collect_list("line")).alias("lines"))


def check_quality(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    min_words: int = MIN_WORDS,
    max_documents: int = MAX_LINE_DOCUMENTS,
    max_share: float = MAX_LINE_SHARE,
) -> DataFrame:
    """Add a struct column ``quality`` to every row: measures, cleaned text and verdict.

    Fields: the measures of ``text_measures``, ``base_failed``, ``clean_text``
    (without boilerplate lines), ``n_words_left`` and ``kept``. A null or empty
    text has no words and fails; a null host is a host of its own; repeated rows
    are judged alike. An existing column ``quality`` is replaced.
    """
    common = stored(boilerplate_lines(docs, text, host, max_documents, max_share), "boilerplate-lines")
    common = common.select(F.col("host").alias("__host"), F.col("lines").alias("__lines"))
    joined = docs.join(common, docs[host].eqNullSafe(common["__host"]), "left")
    content = F.col(text)
    kept_lines = F.array_join(
        F.filter(F.split(content, "\n"), lambda line: ~F.array_contains(F.col("__lines"), line_key(line))), "\n"
    )
    clean = F.when(F.col("__lines").isNull(), content).otherwise(kept_lines)
    measured = joined.withColumn("__words", words_of(content)).withColumn("__clean", clean)
    measured = measured.withColumn("__m", F.struct(*[v.alias(k) for k, v in text_measures(F.col("__words"), content).items()]))
    m = F.col("__m")
    failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    left = F.when(F.col("__lines").isNull(), m["n_words"]).otherwise(F.size(words_of(F.col("__clean"))).cast("long"))
    quality = F.struct(
        *[m[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        F.col("__clean").alias("clean_text"),
        left.alias("n_words_left"),
        (~failed & (left >= min_words)).alias("kept"),
    )
    return measured.withColumn("quality", quality).drop("__host", "__lines", "__words", "__clean", "__m")


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Only the documents the rules keep, without boilerplate lines; same columns."""
    checked = check_quality(docs.withColumnRenamed("quality", "__quality"), text, host)
    good = checked.where("quality.kept").withColumn(text, F.col("quality.clean_text")).drop("quality")
    good = good.withColumnRenamed("__quality", "quality")
    return with_length(good, text) if "n_chars" in docs.columns else good


def with_length(docs: DataFrame, text: str = "text") -> DataFrame:
    """Set ``n_chars`` to the length of the text, null for null."""
    return docs.withColumn("n_chars", F.length(text).cast("long"))
