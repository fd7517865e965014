"""Repeated runs of lines, found by winnowing over line hashes.

A window is the shortest run of lines from a given line on, or up to a given line, that
has ``LEAST_WORDS`` words or more; a longer line is a window by itself. The smallest line
hash of a window is its fingerprint. A run that occurs twice has the same windows in both places, so the
same fingerprints too: every repeated run of ``LEAST_WORDS`` words or more is found.

Fingerprints are few, as neighbouring windows mostly share theirs. Places with equal
fingerprints are joined first. From there a match grows both ways over the windows
around the fingerprint, for as long as their lines occur earlier as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensecov.llm.shared import WORD, word_count, written

# Repeated runs with fewer words than this stay: headings, greetings and the like.
LEAST_WORDS = 20

# A key with more than this share of all rows is joined by broadcast: fewer than 10,000 keys can be.
FREQUENT_SHARE = 1e-4


def _window(lines: Column) -> Column:
    """The window that starts at the first of the lines: n lines, words, those of its first line, fingerprint (hash, offset), hash of its lines."""
    start = F.struct(
        F.lit(0).alias("n"),
        F.lit(0).cast("bigint").alias("words"),
        F.lit(0).cast("bigint").alias("first_words"),
        F.struct(F.lit(2**63 - 1).alias("hash"), F.lit(0).alias("offset")).alias("mark"),
        F.lit(0).cast("bigint").alias("key"),
    )

    def longer(window: Column, line: Column) -> Column:
        grown = F.struct(
            (window["n"] + 1).alias("n"),
            (window["words"] + line["words"]).alias("words"),
            F.when(window["n"] == 0, line["words"]).otherwise(window["first_words"]).alias("first_words"),
            F.least(window["mark"], F.struct(line["hash"].alias("hash"), window["n"].alias("offset"))).alias("mark"),
            F.xxhash64(window["key"], line["hash"]).alias("key"),
        )
        return F.when(window["words"] >= LEAST_WORDS, window).otherwise(grown)

    return F.aggregate(lines, start, longer)


def _windows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All windows of the documents: id, first and last line, place of the fingerprint, its hash, hash of the lines."""
    lines = F.transform(
        F.split(F.col(text_col).cast("string"), "\n"),
        lambda text, i: F.struct(i.alias("line"), word_count(text).alias("words"), F.xxhash64(text).alias("hash")),
    )
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.filter(lines, lambda line: line["words"] > 0).alias("lines"))
    # Each line has a word, so no window is longer than LEAST_WORDS lines.
    onward = F.transform("lines", lambda _, i: F.struct(i.alias("at"), F.lit(1).alias("step"), _window(F.slice("lines", i + 1, LEAST_WORDS)).alias("window")))
    before = F.transform(
        "lines",
        lambda _, i: F.struct(
            i.alias("at"),
            F.lit(-1).alias("step"),
            _window(F.reverse(F.slice("lines", F.greatest(i + 2 - LEAST_WORDS, F.lit(1)), F.least(i + 1, F.lit(LEAST_WORDS))))).alias("window"),
        ),
    )
    # A window up to a line that has too few words without that line is one from its first line on, too.
    full = F.concat(
        F.filter(onward, lambda w: w["window"]["words"] >= LEAST_WORDS),
        F.filter(before, lambda w: w["window"]["words"] - w["window"]["first_words"] >= LEAST_WORDS),
    )
    found = rows.select("id", "lines", F.explode(full).alias("w")).select("id", "lines", "w.at", "w.step", "w.window.*")
    end = F.col("at") + F.col("step") * (F.col("n") - 1)
    return found.select(
        "id",
        F.get("lines", F.least("at", end))["line"].alias("first_line"),
        # Lines without a word go with the run before them.
        F.coalesce(F.get("lines", F.greatest("at", end) + 1)["line"] - 1, F.get("lines", F.greatest("at", end))["line"]).alias("last_line"),
        F.get("lines", F.col("at") + F.col("step") * F.col("mark.offset"))["line"].alias("mark_line"),
        F.col("mark.hash").alias("mark"),
        F.xxhash64("key", "step").alias("key"),
    )


def _with_first_place(rows: DataFrame, keys: list[str], line: str) -> DataFrame:
    """The rows whose keys occur at several places (id, line), each with the first of these places."""
    place = F.struct("id", F.col(line).alias("line"))
    places = rows.groupBy(*keys).agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n"))
    repeated = written(places.where(F.col("first") != F.col("last")).drop("last"))
    limit = (repeated.agg(F.sum("n")).first()[0] or 0) * FREQUENT_SHARE
    frequent, others = (repeated.where(c).drop("n") for c in (F.col("n") > limit, F.col("n") <= limit))
    joined = rows.join(F.broadcast(frequent), keys, "left")
    return joined.where("first is not null").unionByName(joined.where("first is null").drop("first").join(others, keys))


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with lines to delete: id, lines (their sorted numbers, from 0).

    Deleted is every run of lines with ``LEAST_WORDS`` words or more that occurs earlier in
    the corpus (at a smaller id, or further up); shorter repeats stay. Lines without a word
    are passed over when runs are compared; those between a run and the next line go with it. Null and empty
    texts have no lines; rows without an id are left out; rows that repeat an id count as
    one place. Other columns are ignored.
    """
    windows = written(_windows(docs, id_col, text_col))
    near_marks = written(_with_first_place(windows, ["mark"], "mark_line").drop("first"))
    matches = _with_first_place(near_marks, ["mark", "key"], "first_line").where(F.struct("id", F.col("first_line").alias("line")) > F.col("first"))
    gone = matches.select("id", F.explode(F.sequence("first_line", "last_line")).alias("line"))
    return gone.groupBy("id").agg(F.sort_array(F.collect_set("line")).alias("lines")).withColumnRenamed("id", id_col)


def delete_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their repeated runs, all rows and columns as they were.

    Texts without such a run, null and empty ones included, stay as they are.
    """
    gone = repeated_runs(docs, id_col, text_col).select(F.col(id_col).alias("id"), "lines")
    rows = docs.select(F.struct("*").alias("doc")).join(gone, F.col(f"doc.`{id_col}`") == F.col("id"), "left")
    text = F.col(f"doc.`{text_col}`")
    left = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("lines", i))
    kept = F.when(F.col("lines").isNull(), text).otherwise(F.array_join(left, "\n"))
    return rows.select(*[(kept if c == text_col else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
