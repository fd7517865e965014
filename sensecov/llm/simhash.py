"""Near-duplicate documents by SimHash fingerprints, found with the pigeonring principle.

Two 64-bit fingerprints that differ in at most three bits are linked. Cut into a
ring of four 16-bit segments, such a pair has a segment from which the
differences, added up segment by segment, never exceed 0, 1, 2 and 3: each
chain of consecutive segments stays within its share of the three bits. So the
first segment of the chain is equal, and one half of the second is too; these 24
bits are the key under which candidates meet. Within a key, a pair must pass the
chain's budgets before its full distance is counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensecov.llm.components import components
from sensecov.llm.shared import broadcast_if_small, settled

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
SEGMENTS = 4
SEGMENT_BITS = 16

# Hashes of a long text are summed in portions of this many shingles.
PORTION = 1 << 16

# Groups up to this size are compared side by side with all others of their size.
SMALL_GROUP = 16

# Keys with more fingerprints than this are told apart by further bits.
LARGEST_GROUP = 8192


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, as an unsigned 64-bit number.

    Upper-case ASCII letters are lowered; words are split at ASCII white space.
    A text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total, counts = len(words) - size + 1, np.zeros(64, np.int64)
    for start in range(0, total, PORTION):
        part = words[start : min(start + PORTION, total) + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", len(part) - size + 1)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per input row: id, fp (the fingerprint's bits as a signed long), text_hash."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="uint64").astype("int64")

    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).alias("id"), simhash(text).alias("fp"), F.xxhash64(text).alias("text_hash"))


def _masks() -> list[dict[int, list[int]]]:
    """For each level, the equal bits that a pair may be found by, after those of the level above.

    A fingerprint is turned so that its chain starts at bit 0. The first level
    takes segment one and either half of segment two. At most three of the five
    other bytes differ, so two are equal; of the six half bytes then left, three
    are. The last level leaves 12 free bits, hence at most 4096 fingerprints a key.
    """
    levels = [{0: [0x00FFFFFF, 0xFF00FFFF]}]
    for width, pick in ((8, 2), (4, 3)):
        level = {}
        for above in [m for masks in levels[-1].values() for m in masks]:
            free = [((1 << width) - 1) << at for at in range(0, 64, width) if not above >> at & ((1 << width) - 1)]
            level[above] = [above | sum(chosen) for chosen in combinations(free, pick)]
        levels.append(level)
    return levels


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _within(difference: np.ndarray) -> np.ndarray:
    """Which turned differences keep to the chain's budgets, then to the full distance."""
    near = np.ones(len(difference), bool)
    for length in range(2, SEGMENTS + 1):
        chain = np.uint64((1 << SEGMENT_BITS * length) - 1)
        left = np.flatnonzero(near)
        near[left] = np.bitwise_count(difference[left] & chain) <= length * MAX_BITS // SEGMENTS
    return near


def _tree(fps: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join whatever is linked within one group: each member but the first of a component once."""
    left = np.arange(len(fps))
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = _within(fps[left] ^ fps[at])
            found, left = left[near], left[~near]
            if len(found):
                yield np.full(len(found), at), found
                front.extend(found)


def _links(keys: np.ndarray, nodes: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
    """Links among rows of equal keys; equal keys stand together."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    large = sizes > SMALL_GROUP
    found = [(start + a, start + b) for start, size in zip(starts[large], sizes[large]) for a, b in _tree(fps[start : start + size])]
    small = np.flatnonzero(np.repeat(~large, sizes))
    for apart in range(1, SMALL_GROUP):
        small = small[small < len(keys) - apart]
        small = small[keys[small] == keys[small + apart]]
        near = small[_within(fps[small] ^ fps[small + apart])]
        found.append((near, near + apart))
    a, b = (np.concatenate(side) for side in zip(*found))
    return pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from rows sorted by key; a group that goes on in the next batch waits for it."""
    held = [np.empty(0, np.int64)] * 3
    for batch in batches:
        rows = [np.concatenate([h, batch.column(i).to_numpy()]) for i, h in enumerate(held)]
        if not len(rows[0]):
            continue
        cut = int(np.searchsorted(rows[0], rows[0][-1]))
        held = [r[cut:] for r in rows]
        if cut:
            yield _links(rows[0][:cut], rows[1][:cut], rows[2][:cut].view(np.uint64))
    if len(held[0]):
        yield _links(held[0], held[1], held[2].view(np.uint64))


def _near_links(nodes: DataFrame) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of (node, fp) within three bits."""
    turned = [
        F.shiftrightunsigned("fp", SEGMENT_BITS * i).bitwiseOR(F.shiftleft("fp", 64 - SEGMENT_BITS * i)) if i else F.col("fp")
        for i in range(SEGMENTS)
    ]
    rows = nodes.select("node", F.posexplode(F.array(*turned)).alias("start", "fp"), F.lit(0).cast("bigint").alias("mask"))
    levels, links = _masks(), None
    for level in levels:
        below = F.create_map(*[x for above, masks in level.items() for x in (F.lit(_signed(above)), F.array(*[F.lit(_signed(m)) for m in masks]))])
        rows = rows.withColumn("mask", F.explode(F.element_at(below, F.col("mask"))))
        rows = rows.withColumn("key", F.xxhash64("start", "mask", F.col("fp").bitwiseAND(F.col("mask"))))
        crowded = settled(rows.groupBy("key").count().where(F.col("count") > LARGEST_GROUP).select("key"))
        last = level is levels[-1] or crowded.isEmpty()
        fitting = rows if last else rows.join(crowded, "key", "left_anti")
        grouped = fitting.select("key", "node", "fp").repartition("key").sortWithinPartitions("key")
        found = grouped.mapInArrow(_link_groups, "a long, b long")
        links = found if links is None else links.union(found)
        if last:
            break
        rows = rows.join(crowded, "key", "left_semi").drop("key")
    return links


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per input row: id, fp, text_hash, component_id."""
    marked = settled(fingerprints(docs, id_col, text_col))
    nodes = settled(marked.where("id is not null").groupBy("fp").agg(F.min("id").alias("node")))
    reached = components(_near_links(nodes))
    classes = nodes.join(reached, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    component = F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")
    return marked.join(classes, "fp", "left").select("id", "fp", "text_hash", component)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, fingerprint (16 hex digits), component_id.

    Documents whose fingerprints differ in at most three bits are linked, and
    ``component_id`` is the smallest id that a document reaches over links.
    Equal fingerprints are joined first, so copies cost nothing further. Texts
    without words, null ones included, share fingerprint 0 and link like any
    other. Rows without an id get no component and link nothing.
    """
    fingerprint_text = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return _grouped(docs, id_col, text_col).select(F.col("id").alias(id_col), fingerprint_text, "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input with one document left of each group of near duplicates: the one with the smallest id.

    All columns stay as they were; rows without an id stay too. Where an id is
    given to several texts, each text is judged by its own group.
    """
    found = _grouped(docs, id_col, text_col).where("id != component_id")
    gone = settled(found.select(F.col("id").alias("gone_id"), F.col("text_hash").alias("gone_hash")).distinct())
    gone = broadcast_if_small(gone, F.octet_length(F.col("gone_id").cast("string")) + 24)
    same = (docs[id_col] == gone["gone_id"]) & (F.xxhash64(docs[text_col].cast("string")) == gone["gone_hash"])
    return docs.join(gone, same, "left_anti")
