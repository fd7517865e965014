"""Passages that stand word for word in an earlier document, wherever its lines begin and end.

Each run of SHINGLE_WORDS words has a hash. The least hash of any WINDOW runs in a row
is an anchor, so two documents that share PASSAGE_WORDS words in a row share an anchor.
A document is compared with the first document that holds one of its anchors: from each
shared anchor, equal words are followed in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from sensecov.llm.shared import possibly_in, settled, written
from sensecov.llm.word_hashes import run_hashes, word_hashes

PASSAGE_WORDS = 50
SHINGLE_WORDS = 25
WINDOW = PASSAGE_WORDS - SHINGLE_WORDS + 1
PORTION = 50  # texts hashed at once


def _least(runs: np.ndarray, window: int) -> np.ndarray:
    """The least of each ``window`` values in a row."""
    span = 1
    while 2 * span <= window:
        runs, span = np.minimum(runs[span:], runs[:-span]), 2 * span
    return np.minimum(runs[window - span :], runs[: len(runs) - window + span])


def anchors(words: np.ndarray) -> np.ndarray:
    """The anchors of a text, given the hashes of its words."""
    runs = run_hashes(words, SHINGLE_WORDS)
    if not len(runs):
        return runs
    least = _least(runs, min(WINDOW, len(runs)))
    return least[np.concatenate([[True], least[1:] != least[:-1]])]


@lru_cache(8)
def _looked_up(text: str) -> tuple[np.ndarray, dict[int, int], np.ndarray]:
    """The hashes of a text's words, the first place of each anchor, and the number of words up to the end of each line."""
    words, ends = word_hashes(text.split("\n"))
    runs = run_hashes(words, SHINGLE_WORDS)
    at = np.flatnonzero(np.isin(runs, anchors(words)))[::-1]
    return words, dict(zip(runs[at].tolist(), at.tolist())), ends


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, anchors)."""
    for batch in batches:
        found = []
        for start in range(0, len(batch), PORTION):
            words, text_ends = word_hashes(batch.column(1).slice(start, PORTION).to_pylist())
            found += [anchors(own).view(np.int64) for own in np.split(words, text_ends[:-1])]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *found])))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "anchors"])


def shared_runs(text: str, first: str) -> Iterator[tuple[int, int, int]]:
    """(start, end, start in the first) of the runs of equal words around the anchors that two texts share."""
    (one, anchored, _), (other, places, _) = _looked_up(text), _looked_up(first)
    done = {}
    for anchor, at in sorted(anchored.items(), key=lambda x: x[1]):
        there = places.get(anchor)
        if there is None or at < done.get(at - there, 0):
            continue
        back = min(at, there)
        apart = np.flatnonzero(one[at - back : at] != other[there - back : there])
        start = at - back + (apart[-1] + 1 if len(apart) else 0)
        ahead = min(len(one) - at, len(other) - there)
        apart = np.flatnonzero(one[at : at + ahead] != other[there : there + ahead])
        end = at + (apart[0] if len(apart) else ahead)
        done[at - there] = end
        if end - start >= SHINGLE_WORDS:
            yield int(start), int(end), int(start - at + there)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, first_id, first_text) to the parts of lines that both texts hold."""
    for batch in batches:
        rows, parts = [], []
        for row, (text, first) in enumerate(zip(batch.column(1).to_pylist(), batch.column(3).to_pylist())):
            ends, first_ends = _looked_up(text)[2], _looked_up(first)[2]
            for start, end, there in shared_runs(text, first):
                while start < end:
                    line = int(np.searchsorted(ends, start, "right"))
                    begin, stop = int(ends[line - 1]) if line else 0, min(end, int(ends[line]))
                    rows.append(row)
                    parts.append((line, start - begin, stop - start, int(np.searchsorted(first_ends, there, "right"))))
                    start, there = stop, there + stop - start
        numbers = np.array(parts, np.int32).reshape(-1, 4).T
        taken = pa.array(rows, pa.int64())
        columns = [batch.column(0).take(taken), batch.column(2).take(taken), *map(pa.array, numbers)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "first_id", "paragraph", "start", "n_words", "first_paragraph"])


def copied_passages(docs: DataFrame) -> DataFrame:
    """The parts of lines that belong to a passage of an earlier document, for rows (id, text) without nulls.

    A row has id, first_id, paragraph (line number from 0), start (words of the line before the part),
    n_words and first_paragraph. Passages of PASSAGE_WORDS words or more are found, and some with
    SHINGLE_WORDS words. Parts found in several earlier documents may overlap.
    """
    id_field = docs.schema["id"]
    lists = written(docs.mapInArrow(_anchored, StructType([id_field, StructField("anchors", ArrayType(LongType()))])))
    places = lists.select("id", F.explode("anchors").alias("node"))
    firsts = places.groupBy("node").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id != last_id")
    firsts = settled(firsts.select("node", "first_id"))
    pairs = settled(possibly_in(places, firsts).join(firsts, "node").where("id != first_id").select("id", "first_id").distinct())
    wanted = pairs.select("id").union(pairs.select("first_id")).select(F.xxhash64("id").alias("node"))
    texts = possibly_in(docs.withColumn("node", F.xxhash64("id")), wanted).select("id", "text").distinct()
    first_texts = texts.select(F.col("id").alias("first_id"), F.col("text").alias("first_text"))
    both = pairs.join(first_texts, "first_id").join(texts, "id").select("id", "text", "first_id", "first_text")
    numbers = [StructField(name, IntegerType()) for name in ("paragraph", "start", "n_words", "first_paragraph")]
    return both.mapInArrow(_compared, StructType([id_field, StructField("first_id", id_field.dataType), *numbers]))
