"""Mixing the sources of a corpus to target weights by repeating and thinning documents.

Words are summed per source, every source gets a target, and target over size is
its repetition rate. A document is taken floor(rate) times, plus once more when
a number drawn from a hash of its id falls below the rate's fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensecov.llm.shared import broadcast_if_small, settled, word_count

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Targets per source from a table (source, source_size) with one row per source.

    Sources in code-point order, null last, take the weights in turn and share
    the total size by them. No target exceeds ``most_repeats`` times its source;
    what is above is shared again by weight among the others. That ends where
    every target is min(most_repeats * size, level * weight) for one common
    level, which is the largest of (total - capped sizes) / (weights left) over
    all cuts of the sources ordered by size per weight.
    """
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most_repeats))

    def rest(total: Column, column: str) -> Column:
        return total - F.coalesce(F.sum(column).over(before), F.lit(0.0))

    level = rest(F.sum("source_size").over(every), "cap") / rest(F.sum("weight").over(every), "weight")
    return capped.withColumn("level", level).select(
        "source", "source_size", F.least("cap", F.max("level").over(every) * F.col("weight")).alias("target")
    )


def _with_copies(docs: DataFrame, id_col: str, source_col: str, text_col: str, carried: list[str], seed: int, **shares) -> DataFrame:
    rows = docs.select(
        F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in carried]).alias("row"),
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
    )
    targets = settled(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), **shares))
    targets = broadcast_if_small(targets, F.coalesce(F.octet_length("source"), F.lit(0)) + 64)
    joined = rows.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select("d.*", "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return joined.withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int"))


def copy_counts(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 0, **shares) -> DataFrame:
    """One row per input row: id, size, source_size, target, copies and taken (size times copies).

    Sizes count words; null texts have none. Documents of a null source form a
    source of their own. Rows that repeat an id share its draw, so reruns and
    repeated rows agree. Other columns are ignored. ``shares`` may set the
    ``weights`` and ``most_repeats`` of ``source_targets``.
    """
    return _with_copies(docs, id_col, source_col, text_col, [], seed, **shares).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 0, **shares) -> DataFrame:
    """The mixed corpus: every document as often as ``copy_counts`` says, all columns as they were."""
    mixed = _with_copies(docs, id_col, source_col, text_col, docs.columns, seed, **shares)
    repeated = mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
