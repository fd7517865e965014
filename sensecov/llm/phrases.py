"""Phrases of two to four words that stand together more often than their parts suggest.

Frequent words are numbered by rank. Neighbouring numbers are counted in tiles of
a table: tiles that many pairs fall into as dense arrays, all others as sorted
lists of pairs. Frequent pairs are numbered by rank in turn, and two of them that
overlap make a longer phrase. So each size is counted like the one before, and
only phrases whose parts are all frequent are looked at.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensecov.llm.shared import settled

MIN_COUNT = 30
LONGEST = 4
TOP_PHRASES = 2000
SCORE_UNITS = 2_000_000
# A phrase goes if a longer one holds it in so many of 100 places.
INSIDE_PERCENT = 80
UNKNOWN = "und"

# Numbers sent to all tasks; what is frequent beyond them is known by a bitmap and numbered by its hash.
RANKED = 1 << 20
BITMAP_BLOCK = 32768
BITMAP_BLOCKS = 4096
BY_HASH = 1 << 62

TILE = 256  # numbers on a side
CORNER = 64  # tiles on a side that may be dense: those of the most frequent words
DENSE = TILE * TILE // 8  # pairs that make a tile dense

TEXT_AT_ONCE = 8 << 20
WORDS_AT_ONCE = 500_000
PAIRS_AT_ONCE = 4_000_000

# Small letters for capitals; one kind of space; a full stop for all that separates pieces.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz .........")


def _parts(text: bytes) -> Iterator[bytes]:
    """A text in plain form; a very long one in several parts, cut between pieces."""
    text = text.translate(_PLAIN)
    while len(text) > TEXT_AT_ONCE and (cut := text.find(b".", TEXT_AT_ONCE)) >= 0:
        yield text[:cut]
        text = text[cut + 1 :]
    yield text


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Languages with the words of many of their texts; a full stop stands between pieces."""
    waiting, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            for part in _parts(text.as_py()):
                waiting[lang.as_py()].append(part)
                size += len(part)
                if size > TEXT_AT_ONCE:
                    yield from ((k, b".".join(v).replace(b".", b" . ").split()) for k, v in waiting.items())
                    waiting, size = defaultdict(list), 0
    yield from ((k, b".".join(v).replace(b".", b" . ").split()) for k, v in waiting.items())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = defaultdict(Counter)

    def flushed() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            found.pop(b".", None)
            arrays = [pa.array([lang] * len(found), pa.string()), pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["lang", "word", "n"])
        counts.clear()

    for lang, words in _words(batches):
        counts[lang].update(words)
        if sum(map(len, counts.values())) > WORDS_AT_ONCE:
            yield from flushed()
    yield from flushed()


def _mixed(seed: np.ndarray | int, value: np.ndarray) -> np.ndarray:
    """XXH64 of 64-bit numbers, as Spark's xxhash64 has it."""
    p1, p2, p3, p4, p5 = map(np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turned(x: np.ndarray, bits: int) -> np.ndarray:
        return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    h = (np.asarray(seed, np.uint64) + p5 + np.uint64(8)) ^ (turned(value.astype(np.uint64) * p2, 31) * p1)
    h = turned(h, 27) * p1 + p4
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    return h ^ (h >> np.uint64(32))


@dataclass
class Numbers:
    """Numbers of frequent phrases by their hash: a rank from 1 on, or one made from the hash for those beyond."""

    hashes: np.ndarray
    ranks: np.ndarray
    beyond: np.ndarray | None

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 for phrases that are not frequent."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        place = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        ranked = self.hashes[place] == hashes
        if self.beyond is None:
            return np.where(ranked, self.ranks[place], -1)
        by_hash = hashes & (BY_HASH - 1) | BY_HASH
        bit = by_hash % (BITMAP_BLOCKS * BITMAP_BLOCK)
        known = self.beyond[bit >> 3] >> (bit & 7).astype(np.uint8) & 1
        return np.where(ranked, self.ranks[place], np.where(known == 1, by_hash, -1))


def _numbered(lang: str, words: list[bytes], levels: list[Numbers]) -> np.ndarray:
    """Numbers of the phrases that start at each word; -1 where one isn't frequent or would cross a border."""
    distinct, seed = set(words), xxhash.xxh64_intdigest(lang.encode(), 42)
    distinct.discard(b".")
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in distinct), np.uint64, len(distinct)).view(np.int64)
    number = dict(zip(distinct, levels[0].of(hashes).tolist()))
    number[b"."] = -1
    found = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    for level in levels[1:]:
        left, right = found[:-1], found[1:]
        found, both = np.full(len(left), -1), (left >= 0) & (right >= 0)
        found[both] = level.of(_mixed(_mixed(42, left[both]), right[both]).view(np.int64))
    return found


def _tiled(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct pairs with their counts: left, right, n."""
    sides = left // TILE, right // TILE
    corner = (sides[0] < CORNER) & (sides[1] < CORNER)
    tile = np.where(corner, sides[0] * CORNER + sides[1], CORNER * CORNER)
    sizes = np.bincount(tile, minlength=CORNER * CORNER + 1)
    sizes[-1] = 0
    dense = np.flatnonzero(sizes >= DENSE)
    slot = np.full(len(sizes), -1)
    slot[dense] = np.arange(len(dense))
    slots = slot[tile]
    inside = slots >= 0
    cells = np.bincount((slots[inside] * TILE + left[inside] % TILE) * TILE + right[inside] % TILE)
    filled = np.flatnonzero(cells)
    at = dense[filled // (TILE * TILE)] if len(dense) else filled
    yield at // CORNER * TILE + filled // TILE % TILE, at % CORNER * TILE + filled % TILE, cells[filled]

    left, right = left[~inside], right[~inside]
    ranked = (left <= RANKED) & (right <= RANKED)
    codes, n = np.unique(left[ranked] << 31 | right[ranked], return_counts=True)
    yield codes >> 31, codes & (1 << 31) - 1, n
    left, right = left[~ranked], right[~ranked]
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.r_[True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])][: len(left)])
    yield left[first], right[first], np.diff(np.r_[first, len(left)])


def _count_pairs(texts: DataFrame, levels: list[Numbers]) -> DataFrame:
    """(a, b, n) for neighbouring phrases a and b of the last level, over the whole corpus."""
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def flushed() -> Iterator[pa.RecordBatch]:
            for columns in _tiled(*(np.concatenate(side) for side in zip(*waiting))) if waiting else ():
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "n"])

        for lang, words in _words(batches):
            found = _numbered(lang, words, shared.value)
            both = (found[:-1] >= 0) & (found[1:] >= 0)
            waiting.append((found[:-1][both], found[1:][both]))
            size += len(waiting[-1][0])
            if size > PAIRS_AT_ONCE:
                yield from flushed()
                waiting, size = [], 0
        yield from flushed()

    return texts.mapInArrow(counted, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _rank(frequent: DataFrame, most: int) -> tuple[DataFrame, Numbers]:
    """Number frequent phrases (hash, n and more) by rank. At most ``most`` ranks and one bitmap reach the driver."""
    top = settled(frequent.select("hash", "n").orderBy(F.desc("n"), "hash").limit(most))
    top = settled(top.select("hash", F.row_number().over(Window.orderBy(F.desc("n"), "hash")).cast("bigint").alias("number")))
    by_hash = F.col("hash").bitwiseAND(BY_HASH - 1).bitwiseOR(BY_HASH)
    numbered = settled(frequent.join(top, "hash", "left").withColumn("number", F.coalesce("number", by_hash)))
    ranks = top.orderBy("hash").toArrow()
    beyond = None
    if ranks.num_rows == most:
        bit = F.col("number") % (BITMAP_BLOCKS * BITMAP_BLOCK)
        blocks = numbered.where(F.col("number") >= BY_HASH).groupBy(F.floor(bit / BITMAP_BLOCK).alias("block"))
        beyond = np.zeros(BITMAP_BLOCKS * BITMAP_BLOCK // 8, np.uint8)
        for row in blocks.agg(F.bitmap_construct_agg(bit % BITMAP_BLOCK).alias("bits")).toLocalIterator():
            beyond[row.block * BITMAP_BLOCK // 8 :][: BITMAP_BLOCK // 8] = np.frombuffer(row.bits, np.uint8)
    return numbered, Numbers(ranks["hash"].to_numpy(), ranks["number"].to_numpy(), beyond)


def _scored(phrases: DataFrame, size: int) -> DataFrame:
    """Add l, r and score of the cut that scores lowest: after the fewest words where cuts tie."""

    def cut(k: int) -> Column:
        l, r = F.get("heads", F.lit(k - 1)), F.get("tails", F.lit(size - k - 1))
        scaled = F.col("n").cast("decimal(19,0)") * F.lit(SCORE_UNITS).cast("decimal(7,0)")
        score = F.call_function("div", scaled, l.cast("decimal(19,0)") + r.cast("decimal(19,0)"))
        return F.struct(score.alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r"))

    return phrases.withColumn("cut", F.array_min(F.array(*map(cut, range(1, size))))).select(
        "lang", "phrase", "number", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"
    )


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top_phrases: int = TOP_PHRASES, ranked: int = RANKED
) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase lies within a piece of text between punctuation marks or line breaks
    and occurs ``min_count`` times or more (a). Its score compares that with how
    often its two parts occur (l and r), cut where this is least telling. Phrases
    that mostly stand inside one longer phrase go. The best ``top_phrases`` of
    each language are returned; ties go to the more frequent, then to the lesser
    text. n counts all words of the language.

    Null texts are empty; a null language is ``und``. Repeated rows count as often
    as they occur; other columns are ignored. Counts are exact. Frequent phrases
    are told apart by 64-bit hashes. ``ranked`` bounds what each task must know:
    more frequent phrases than that cost time, not results.
    """
    ranked = min(ranked, RANKED)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    words = texts.mapInArrow(_count_words, "lang string, word binary, n long").groupBy("lang", F.col("word").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
    words = settled(words)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))

    frequent = words.where(F.col("n") >= min_count).select("*", F.col("phrase").alias("last"), F.xxhash64("lang", "phrase").alias("hash"), F.array("n").alias("heads"), F.array("n").alias("tails"))
    shorter, numbers = _rank(frequent, ranked)
    levels, candidates = [numbers], []
    for size in range(2, LONGEST + 1):
        pairs = settled(_count_pairs(texts, levels).where(F.col("n") >= min_count))
        if candidates:
            longer = pairs.select(F.col("a").alias("number"), "n").union(pairs.select("b", "n")).groupBy("number").agg(F.max("n").alias("longer"))
            kept = candidates[-1].join(longer, "number", "left").where(F.coalesce(100 * F.col("longer") < INSIDE_PERCENT * F.col("a"), F.lit(True)))
            candidates[-1] = kept.drop("longer")
        left = shorter.select(F.col("number").alias("a"), "lang", "phrase", "heads")
        right = shorter.select(F.col("number").alias("b"), "last", "tails")
        phrases = pairs.join(left, "a").join(right, "b").select(
            "lang",
            F.concat_ws(" ", "phrase", "last").alias("phrase"),
            "last",
            "n",
            F.xxhash64("a", "b").alias("hash"),
            F.concat("heads", F.array("n")).alias("heads"),
            F.concat("tails", F.array("n")).alias("tails"),
        )
        shorter, numbers = _rank(phrases, ranked)
        levels.append(numbers)
        candidates.append(_scored(shorter, size))

    found = reduce(DataFrame.unionByName, candidates).drop("number")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each share of a language first, so that no task sorts all of a common one.
    found = found.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best))).where(F.col("rank") <= top_phrases)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top_phrases)
    numbers = [F.col(c).cast("bigint").alias(c) for c in ("a", "l", "r", "n", "score")]
    return found.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", *numbers)
