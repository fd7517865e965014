"""Exact deduplication of texts, with a Bloom filter that spares unique rows the shuffle.

The first pass hashes every text and counts how often each bit of a Bloom filter
is set. A text that occurs twice sets all of its bits twice, so the filter of
bits set at least twice tells which rows may be repeated. The second pass tests
every row against that filter: rows that fail are certainly unique and pass
straight through; only the others are shuffled and grouped by their SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 32768  # one block of the filter; all bits of a text fall into one block
BITS_PER_TEXT = 3
FILTER_BITS_PER_ROW = 16


def _packed(docs: DataFrame, id_col: str, text_col: str, carried: list[str]) -> DataFrame:
    """Carried columns in one struct beside the working columns, so that names cannot clash."""
    return docs.select(
        F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in carried]).alias("row"),
        F.col(id_col).alias("id"),
        F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary"), 256).alias("sha"),
    )


def _place(blocks: int) -> tuple[Column, list[Column]]:
    """Block number and bit positions of a text in the filter, from one 64-bit hash of its SHA-256."""
    h = F.xxhash64("sha")
    bits = [F.shiftrightunsigned(h, 15 * i).bitwiseAND(BLOCK_BITS - 1) for i in range(BITS_PER_TEXT)]
    return F.pmod(F.xxhash64("sha", F.lit(1)), F.lit(blocks)), bits


def _repeated_bits(rows: DataFrame, blocks: int) -> DataFrame:
    """First pass: per block, the bitmap of bits that at least two rows set."""
    block, bits = _place(blocks)
    return (
        rows.select(block.alias("block"), F.explode(F.array_distinct(F.array(*bits))).alias("bit"))
        .groupBy("block", "bit")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .groupBy("block")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )


def _flagged(rows: DataFrame, max_filter_mb: int) -> DataFrame:
    """Second pass: add ``maybe``, true where every bit of the row is set twice or more."""
    blocks = max(1, min(rows.count() * FILTER_BITS_PER_ROW // BLOCK_BITS, max_filter_mb * 2**20 * 8 // BLOCK_BITS))
    block, bits = _place(blocks)

    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring(F.col("bitmap"), F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1

    every = is_set(bits[0])
    for bit in bits[1:]:
        every = every & is_set(bit)
    # At most ``max_filter_mb`` in all, by the number of blocks.
    return (
        rows.withColumn("block", block)
        .join(F.broadcast(_repeated_bits(rows, blocks)), "block", "left")
        .withColumn("maybe", F.coalesce(every, F.lit(False)))
        .drop("block", "bitmap")
    )


def _grouped(docs: DataFrame, id_col: str, text_col: str, carried: list[str], max_filter_mb: int) -> tuple[DataFrame, DataFrame]:
    """Rows that pass straight through, and the possibly repeated ones with their group's largest id and size."""
    rows = _flagged(_packed(docs, id_col, text_col, carried), max_filter_mb)
    alone, maybe = rows.where(~F.col("maybe")), rows.where("maybe")
    groups = maybe.groupBy("sha").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return (
        alone.select("row", "id", "sha", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size")),
        maybe.join(groups, "sha").select("row", "id", "sha", "keep_id", "group_size"),
    )


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_filter_mb: int = 128) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when every byte is; null counts as the empty text. Of equal
    texts the row with the largest id stays. Rows that also share the id, or
    that all lack one, get the same verdict. Other columns are ignored. The
    filter grows with the rows up to ``max_filter_mb``; a fuller filter only
    lets more rows into the shuffle and never changes the result.
    """
    alone, repeated = _grouped(docs, id_col, text_col, [], max_filter_mb)
    return alone.unionByName(repeated).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_filter_mb: int = 128) -> DataFrame:
    """The input with one row left of each set of equal texts, all columns as they were.

    The row with the largest id stays; of rows that repeat it, any one.
    """
    alone, repeated = _grouped(docs, id_col, text_col, docs.columns, max_filter_mb)
    kept = repeated.where(F.col("id").eqNullSafe(F.col("keep_id"))).dropDuplicates(["sha"])
    return alone.unionByName(kept).select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
