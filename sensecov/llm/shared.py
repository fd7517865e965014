"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensecov.session import shared_dir

# A word is a maximal run of characters other than the six ASCII white-space characters.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# Tables up to this size are broadcast; larger ones are joined by shuffling.
BROADCAST_BYTES = 8 << 20

# A bitmap of nodes takes 16 MB at most.
BITMAP_BLOCK, BITMAP_BLOCKS = 32768, 4096


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text; null counts as no words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def settled(table: DataFrame) -> DataFrame:
    """The table written once to the shared checkpoint folder, with its lineage cut.

    Later steps reread the files, so a lost executor costs no recomputation.
    """
    shared_dir(table.sparkSession)
    return table.checkpoint()


def broadcast_if_small(table: DataFrame, row_bytes: Column) -> DataFrame:
    """Mark a table for broadcast when its measured size allows, else leave the join to shuffle.

    ``row_bytes`` gives the size of one row; the table should be settled, as it is read here.
    """
    total = table.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(table) if total <= BROADCAST_BYTES else table


def written(table: DataFrame) -> DataFrame:
    """The table stored as Parquet in a new folder of the shared checkpoint folder, and read from there."""
    spark = table.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.parquet(path)


def possibly_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows whose node has its bit set in a bitmap of the wanted nodes: all wanted ones and few others.

    The bitmap is broadcast; it has BITMAP_BLOCKS blocks at most, whatever the number of nodes.
    """
    bit = F.pmod("node", F.lit(BITMAP_BLOCKS * BITMAP_BLOCK))
    block, inside = F.floor(bit / BITMAP_BLOCK), bit % BITMAP_BLOCK
    bitmap = wanted.groupBy(block.alias("part")).agg(F.bitmap_construct_agg(inside).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(inside, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("part", block).join(F.broadcast(bitmap), "part")
    return marked.where(F.getbit(byte, inside.bitwiseAND(7).cast("int")) == 1).select(*rows.columns)
