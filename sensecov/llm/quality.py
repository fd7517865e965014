"""Quality rules for documents: repetition, and how far a text diverges from its language.

A text is compared with a reference of its language by two histograms: kinds of
characters, and the language's most common words against all others. References
are summed over the distinct texts of the corpus that pass the base rules, so that no
text becomes the language by its copies. The measure is the Jensen-Shannon distance,
from 0 (same shares) to 1 (nothing in common). Tables, symbol noise and word lists
lie far from running prose; short texts stray by chance and get more room.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensecov.llm.shared import SPACE, WORD, broadcast_if_small, settled

# The twenty most common words of running text, by language.
COMMON_WORDS = {
    "en": "the of and to a in is it that was for on are with as be this at from by",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au",
    "es": "de la que el en y a los del se las por un para con no una su al lo",
}

# Kinds of characters that are counted; white space and the rest, mostly small letters, follow as kinds of their own.
CHARACTER_KINDS = (r"\p{Lu}", r"\p{Nd}", r"[.,;:!?'\"()\-]", r"[#*$%&|<>]")
SYMBOLS = 3

WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the rules. A text of n words may lie ``word_distance + 1 / sqrt(n)`` from its language.

    Distances are looked at from ``least_words`` words on; texts with fewer only face the base rules.
    """

    least_base_words: int = 20
    most_repeated_percent: int = 30
    least_words: int = 50
    word_distance: float = 0.2
    character_distance: float = 0.26


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside windows of eight words that the text holds more than once.

    Windows are compared by a 64-bit hash. Texts where all differ end there; for
    the others, the starts of repeated windows are sorted and their union measured.
    """
    rows = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    windows = F.transform(
        F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - (WINDOW_WORDS - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, WINDOW_WORDS)]),
    )
    rows = rows.withColumn("windows", windows).drop("hashes")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed)).drop("windows")

    def again(x: Column, k: Column) -> Column:
        return x["h"].eqNullSafe(F.get("placed", k - 1)["h"]) | x["h"].eqNullSafe(F.get("placed", k + 1)["h"])

    starts = F.sort_array(F.transform(F.filter("placed", again), lambda x: x["i"]))
    rows = rows.withColumn("starts", starts).drop("placed")
    covered = F.transform("starts", lambda at, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("starts", k + 1) - at, F.lit(WINDOW_WORDS))))
    total = F.aggregate(covered, F.lit(0).cast("bigint"), lambda a, b: a + b)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("bigint"))).drop("starts")


def _histograms(rows: DataFrame) -> DataFrame:
    """Add word_counts and kind_counts from lang, text, words, n_words and word_chars."""
    lists = F.create_map(*[x for lang, words in COMMON_WORDS.items() for x in (F.lit(lang), F.array(*map(F.lit, words.split())))])
    rows = rows.withColumn("common", F.coalesce(F.element_at(lists, F.coalesce("lang", F.lit(""))), F.array().cast("array<string>")))
    rows = rows.withColumn("found", F.filter("words", lambda w: F.array_contains(F.col("common"), w)))
    counts = F.transform("common", lambda c: (F.size("found") - F.size(F.array_remove("found", c))).cast("bigint"))
    rows = rows.withColumn("kinds", F.array(*[F.regexp_count("text", F.lit(p)).cast("bigint") for p in CHARACTER_KINDS]))
    known = F.aggregate("kinds", F.lit(0).cast("bigint"), lambda a, b: a + b)
    return rows.select(
        "*",
        F.concat(counts, F.array(F.col("n_words") - F.size("found"))).alias("word_counts"),
        F.concat("kinds", F.array(F.char_length("text") - F.col("word_chars"), F.col("word_chars") - known)).alias("kind_counts"),
    ).drop("common", "found", "kinds")


def _case(text_col: str, lang_col: str) -> list[Column]:
    """Two hashes of all that a verdict depends on."""
    parts = F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.col(lang_col).cast("string")
    return [F.xxhash64(*parts), F.hash(*parts)]


def _features(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """What the rules look at, for each row."""
    rows = docs.select(
        F.array(*_case(text_col, lang_col)).alias("case"),
        F.col(id_col).alias("id"),
        F.col(lang_col).cast("string").alias("lang"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    rows = rows.withColumn("words", F.filter(F.split("text", SPACE), lambda w: w != ""))
    rows = rows.select("*", F.size("words").cast("bigint").alias("n_words"), F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"))
    rows = _repeated_words(_histograms(rows))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.regexp_like(line, F.lit(WORD))))
    duplicates = (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint")
    return rows.withColumn("n_dup_lines", duplicates).drop("text", "words", "lines")


def language_references(features: DataFrame) -> DataFrame:
    """One row per language: lang, word_reference, kind_reference (counts summed over the texts that pass the base rules).

    Each distinct text counts once, however many copies there are.
    Texts without a language form one of their own. Languages without a list of
    common words are told apart by the kinds of characters only.
    """

    def summed(column: str, bins: int) -> Column:
        return F.array(*[F.coalesce(F.sum(F.get(column, F.lit(i))), F.lit(0)) for i in range(bins)])

    bins = 1 + max(len(words.split()) for words in COMMON_WORDS.values())
    return (
        features.where(~F.col("base_failed"))
        .select("case", "lang", "word_counts", "kind_counts")
        .dropDuplicates(["case"])
        .groupBy("lang")
        .agg(summed("word_counts", bins).alias("word_reference"), summed("kind_counts", len(CHARACTER_KINDS) + 2).alias("kind_reference"))
    )


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Distance of two histograms given as arrays of counts; null if either is empty. Missing bins count as zero."""

    def shares(values: Column) -> Column:
        values = F.transform(values, lambda x: x.cast("double"))
        total = F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        return F.transform(values, lambda x: F.try_divide(x, total))

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def both(p: Column, q: Column) -> Column:
        p, q = F.coalesce(p, F.lit(0.0)), F.coalesce(q, F.lit(0.0))
        return part(p, q) + part(q, p)

    divergence = F.aggregate(F.zip_with(shares(counts), shares(reference), both), F.lit(0.0), lambda a, b: a + b) / 2
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _judged(docs: DataFrame, id_col: str, text_col: str, lang_col: str, limits: QualityLimits) -> DataFrame:
    repetitive = 100 * F.col("n_repeat_words") > limits.most_repeated_percent * F.col("n_words")
    features = _features(docs, id_col, text_col, lang_col).withColumn("base_failed", (F.col("n_words") < limits.least_base_words) | repetitive)
    features = settled(features)  # a few numbers for each row
    references = settled(language_references(features))
    references = broadcast_if_small(references, F.coalesce(F.octet_length("lang"), F.lit(0)) + 512)
    rows = features.alias("d").join(references.alias("r"), F.col("d.lang").eqNullSafe(F.col("r.lang")), "left")
    rows = rows.select(
        "d.*",
        F.get("kind_counts", F.lit(SYMBOLS)).alias("n_symbols"),
        jensen_shannon_distance(F.col("word_counts"), F.col("word_reference")).alias("word_distance"),
        jensen_shannon_distance(F.col("kind_counts"), F.col("kind_reference")).alias("character_distance"),
    )
    far = (F.col("word_distance") > limits.word_distance + 1 / F.sqrt("n_words")) | (F.col("character_distance") > limits.character_distance)
    diverges = (F.col("n_words") >= limits.least_words) & F.coalesce(far, F.lit(False))
    return rows.withColumn("kept", ~F.col("base_failed") & ~diverges)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """One row per input row: id, counts, distances and verdict.

    n_words; word_chars (characters in words); n_symbols; n_dup_lines (lines with
    a word that equal an earlier line); n_repeat_words; base_failed (too short or
    too repetitive); word_distance and character_distance from the language; kept.
    Null texts count as empty and fail. Repeated rows are judged alike. Other
    columns are ignored.
    """
    judged = _judged(docs, id_col, text_col, lang_col, limits)
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "word_distance", "character_distance", "kept"
    )


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The rows that pass every rule, all columns as they were.

    Null and empty texts fail; repeated rows stay or go together.
    """
    failed = _judged(docs, id_col, text_col, lang_col, limits).where(~F.col("kept"))
    failed = settled(failed.select(F.col("case").alias("failed_case")).distinct())
    failed = broadcast_if_small(failed, F.lit(48))
    return docs.join(failed, F.array(*_case(text_col, lang_col)) == failed["failed_case"], "left_anti")
