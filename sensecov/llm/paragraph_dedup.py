"""Near-duplicate paragraphs across documents, by MinHash bands and exact Jaccard similarity.

A paragraph is a line. Those under 25 words are compared with their neighbours as one
passage, and each for itself with its equals. Equal paragraphs go on as one. Two others
are alike if at least four fifths of all their five-word shingles are in both.
Bands of MinHash values bring such paragraphs together: at a similarity of 0.8,
one of twelve bands of four values agrees in 99.8 % of cases. Within a band the
shingles themselves are compared, and alike paragraphs form groups over chains of
links. The first place of each group in the corpus stays, the others are removed,
if they and their neighbours to remove have 25 words together. Shorter repeats, such
as headings and licence notes, are no copied paragraphs.

A paragraph that stays may still hold a passage of an earlier document, word for word.
Such passages of 50 words or more are removed from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from sensecov.llm.components import components
from sensecov.llm.copied_passages import copied_passages
from sensecov.llm.shared import possibly_in, settled, word_count, written
from sensecov.llm.word_hashes import shingle_hashes

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
LEAST_WORDS = 25
PASSAGE_LINES = 4  # short lines in a passage, on average
BANDS = 12
BAND_VALUES = 4
PORTION = 500  # paragraphs hashed at once

# Paragraphs of a band are compared in blocks of this many; those of a larger band meet in pairs of blocks.
BLOCK = 1024

# The hash family behind the MinHash values.
_RANDOM = np.random.default_rng(20240304)
_FACTORS = _RANDOM.integers(1, 1 << 63, BANDS * BAND_VALUES, dtype=np.uint64) | np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 1 << 63, BANDS * BAND_VALUES, dtype=np.uint64)


def shingle_sets(paragraphs: list[str]) -> list[np.ndarray]:
    """Sorted distinct hashes of each paragraph's shingles."""
    hashes, starts = shingle_hashes(paragraphs, SHINGLE_WORDS)
    return [np.unique(own) for own in np.split(hashes, starts[1:])]


def band_keys(paragraphs: list[str]) -> list[list[int]]:
    """For each paragraph, one signed 64-bit key for each band of MinHash values. A paragraph has a word at least."""
    hashes, starts = shingle_hashes(paragraphs, SHINGLE_WORDS)
    least = np.empty((len(paragraphs), len(_FACTORS)), np.uint64)
    for i, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
        mixed = hashes * factor + offset
        mixed ^= mixed >> np.uint64(32)
        least[:, i] = np.minimum.reduceat(mixed, starts)
    bands = least.view(f"V{8 * BAND_VALUES}").tolist()
    return [[xxhash.xxh64_intdigest(band, i) - (1 << 63) for i, band in enumerate(row)] for row in bands]


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, place, text) to (node, place, bands)."""
    for batch in batches:
        texts = batch.column(2)
        keys = [k for start in range(0, len(texts), PORTION) for k in band_keys(texts.slice(start, PORTION).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keys, pa.list_(pa.int64()))], ["node", "place", "bands"])


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether the Jaccard similarity of two sorted sets reaches the limit."""
    small, large = sorted((len(one), len(other)))
    if small < LEAST_SIMILARITY * large:
        return False
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return shared >= LEAST_SIMILARITY * (small + large - shared)


def _tree(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join all that is alike in one block: each member but the first of a component once."""
    left = list(range(len(sets)))
    while left:
        front = [left.pop(0)]
        while front and left:
            at, apart = front.pop(), []
            for other in left:
                if similar(sets[at], sets[other]):
                    yield at, other
                    front.append(other)
                else:
                    apart.append(other)
            left = apart


def _link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, node, text) sorted by block to links (a, b) within blocks."""
    block, nodes, sets = None, [], []

    def links() -> pa.RecordBatch:
        found = [(nodes[a], nodes[b]) for a, b in _tree(sets)]
        return pa.RecordBatch.from_arrays([pa.array([x[side] for x in found], pa.int64()) for side in (0, 1)], ["a", "b"])

    for batch in batches:
        texts = batch.column(2)
        found = (own for start in range(0, len(texts), PORTION) for own in shingle_sets(texts.slice(start, PORTION).to_pylist()))
        for key, node, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), found):
            if key != block:
                if len(nodes) > 1:
                    yield links()
                block, nodes, sets = key, [], []
            nodes.append(node)
            sets.append(own)
    if len(nodes) > 1:
        yield links()


def _alike(distinct: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) among nodes whose components are those of all similar pairs that share a band.

    ``distinct`` holds node, bands and the first place of each; ``texts`` has node, place and text of every place.
    Texts are fetched only for nodes that share a band with another.
    """
    members = distinct.select("node", F.explode("bands").alias("band"))
    # A band with one member links nothing. The members of a band of several blocks are
    # dealt over them, and every two blocks meet once.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")
    crowds = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band", blocks)
    members = settled(members.join(crowds, "band"))
    wanted = settled(members.select("node").distinct().join(distinct.select("node", "first"), "node"))
    members = members.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    block = F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("block")
    texts = possibly_in(texts, wanted).join(wanted, "node").where(F.col("place") == F.col("first")).select("node", "text")
    texts = members.select("node", block).join(texts, "node").select("block", "node", "text")
    return texts.repartition("block").sortWithinPartitions("block").mapInArrow(_link_blocks, "a long, b long")


def _passages(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, lines): each long line alone, and short neighbours together.

    A line is its number, its rank among lines with words, n_words and text.

    A passage of short lines ends after a line whose hash says so, hence at the same lines in every copy.
    """
    lines = F.transform(F.split(F.col(text_col).cast("string"), "\n"), lambda x, i: F.struct(i.alias("paragraph"), word_count(x).alias("n_words"), x.alias("text")))
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.filter(lines, lambda x: x["n_words"] > 0).alias("all"))
    rows = rows.withColumn("all", F.transform("all", lambda x, i: x.withField("rank", i)))

    def starts(x: Column, i: Column) -> Column:
        above = F.get("all", i - 1)
        return (i == 0) | (x["n_words"] >= LEAST_WORDS) | (above["n_words"] >= LEAST_WORDS) | (F.pmod(F.xxhash64(above["text"]), F.lit(PASSAGE_LINES)) == 0)

    rows = rows.withColumn("starts", F.filter(F.transform("all", lambda x, i: F.when(starts(x, i), i)), lambda i: i.isNotNull()))
    cut = F.transform("starts", lambda at, k: F.slice("all", at + 1, F.coalesce(F.get("starts", k + 1), F.size("all")) - at))
    return rows.select("id", F.explode(cut).alias("lines"))


def _repeated_short_lines(passages: DataFrame) -> DataFrame:
    """(id, paragraph, rank, n_words, kept) of short lines that equal an earlier one."""
    lines = passages.select("id", F.explode("lines").alias("line")).where(F.col("line.n_words") < LEAST_WORDS)
    lines = lines.select("id", "line.paragraph", "line.rank", "line.n_words", "line.node")
    place = F.struct("id", "paragraph")
    firsts = lines.groupBy("node").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where(F.col("kept") != F.col("last"))
    return lines.join(firsts, "node").where(place != F.col("kept")).select("id", "paragraph", "rank", "n_words", "kept")


def _long_stretches(found: DataFrame) -> DataFrame:
    """Lines to remove that have LEAST_WORDS words, alone or with the lines to remove right above and below."""
    above = F.row_number().over(Window.partitionBy("id").orderBy("paragraph"))
    found = found.withColumn("stretch", F.col("rank") - above)
    return found.withColumn("words", F.sum("n_words").over(Window.partitionBy("id", "stretch"))).where(F.col("words") >= LEAST_WORDS)


def _parts(passages: DataFrame) -> DataFrame:
    """Copied parts of lines, with those of a line that overlap or touch joined to one."""
    line = Window.partitionBy("id", "paragraph").orderBy("start", "n_words", "first_id", "first_paragraph")
    end = F.col("start") + F.col("n_words")
    reached = F.max(end).over(line.rowsBetween(Window.unboundedPreceding, -1))
    parts = passages.withColumn("end", end).withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    parts = parts.withColumn("part", F.sum("new").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    kept = F.struct(F.col("first_id").alias("id"), F.col("first_paragraph").alias("paragraph"))
    parts = parts.groupBy("id", "paragraph", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min(kept).alias("kept"))
    return parts.select("id", "paragraph", (F.col("end") - F.col("start")).cast("bigint").alias("n_words"), "kept", "start")


def repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per paragraph, or part of one, to remove: id, paragraph (line number from 0), n_words, first_id, first_paragraph, start.

    ``first_id`` and ``first_paragraph`` name the place that stays, for short lines
    perhaps the start of their passage: the smallest id, then the smallest line
    number. ``start`` is the number of words before the part to remove, 0 for whole
    paragraphs. Null and empty texts have no paragraphs; rows without an id are left out.
    Rows that repeat an id and text share their places, so nothing is removed for
    that. Other columns are ignored.
    """
    passages = _passages(docs, id_col, text_col)
    texts = passages.select("id", "lines", F.get("lines", F.lit(0))["paragraph"].alias("start"), F.array_join(F.transform("lines", lambda x: x["text"]), "\n").alias("text"))
    texts = texts.withColumn("node", F.xxhash64("text"))
    place = F.struct("id", F.col("start").alias("paragraph"))
    # The lines without their texts are read several times.
    numbers = F.transform("lines", lambda x: F.struct(x["paragraph"].alias("paragraph"), x["rank"].alias("rank"), x["n_words"].alias("n_words"), F.xxhash64(x["text"]).alias("node")))
    numbered = written(texts.select("id", "start", "node", numbers.alias("lines")))
    placed = texts.select("node", place.alias("place"), "text")
    schema = StructType([*placed.schema.fields[:2], StructField("bands", ArrayType(LongType()))])
    banded = placed.mapInArrow(_banded, schema)
    distinct = written(banded.groupBy("node").agg(F.first("bands").alias("bands"), F.min("place").alias("first"), F.count("*").alias("n")))
    reached = components(_alike(distinct, placed))
    grouped = distinct.select("node", "first", "n").join(reached, "node", "left")
    grouped = grouped.where("n > 1 or component is not null").withColumn("component", F.coalesce("component", "node"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("kept"))
    removed = settled(grouped.join(firsts, "component").select("node", "kept"))
    later = numbered.join(removed, "node").where(place != F.col("kept"))
    later = later.select("id", F.explode("lines").alias("line"), "kept").select("id", "line.paragraph", "line.rank", "line.n_words", "kept")
    found = later.unionByName(_repeated_short_lines(numbered)).groupBy("id", "paragraph")
    found = _long_stretches(found.agg(F.min("rank").alias("rank"), F.max("n_words").alias("n_words"), F.min("kept").alias("kept")))
    found = settled(found.select("id", "paragraph", "n_words", "kept", F.lit(0).alias("start")))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).dropna()
    found = found.unionByName(_parts(copied_passages(rows)).join(found, ["id", "paragraph"], "left_anti"))
    return found.select(F.col("id").alias(id_col), "paragraph", "n_words", F.col("kept.id").alias("first_id"), F.col("kept.paragraph").alias("first_paragraph"), "start")
