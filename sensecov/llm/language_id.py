"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over windows of a text. Each keeps its strongest
answer in the window, and a softmax over these names the language. As every
input is one of 256 bytes, a filter is a table with one weight for each byte and
place, and a convolution is a sum of looked-up rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

WINDOW = 192  # bytes
WIDTHS = (2, 3, 4)  # of filters; the last is the greatest, and even
FILTERS = 16  # for each width
PLACES = WINDOW - WIDTHS[-1] + 1
UNKNOWN = "und"

# Which places of the widest filter each filter uses.
USED = np.repeat([[place < width for width in WIDTHS] for place in range(WIDTHS[-1])], FILTERS, axis=1)

# Training data: of so many documents a language, so many windows each.
SAMPLE_DOCUMENTS, SAMPLE_WINDOWS = 400, 3
EPOCHS, STEP_WINDOWS, RATE = 8, 32, 0.01

# Windows that are worked on at a time, so that their values stay in the processor's cache.
WINDOWS_AT_ONCE = 16
ROWS_AT_ONCE = 64


def _plain_bytes() -> np.ndarray:
    """What each byte counts as: small letters for capitals, a space for other ASCII characters, else itself."""
    plain = np.arange(256, dtype=np.uint8)
    for b in range(128):
        plain[b] = ord(chr(b).lower()) if chr(b).isalpha() else 0x20
    return plain


PLAIN = _plain_bytes()


def windows(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The whole text cut into windows, the last one filled up with zeros, and the bytes of text in each."""
    count = max(1, -(-len(text) // WINDOW))
    cut = np.zeros(count * WINDOW, np.uint8)
    cut[: len(text)] = PLAIN[np.frombuffer(text, np.uint8)]
    sizes = np.full(count, WINDOW)
    sizes[-1] = len(text) - (count - 1) * WINDOW
    return cut.reshape(count, WINDOW), sizes


@dataclass
class ByteNetwork:
    """``table`` holds a weight for each place in a filter, byte and filter; ``out`` leads from filters to languages."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @staticmethod
    def untrained(languages: list[str], draw: np.random.Generator) -> ByteNetwork:
        filters = len(USED[0])
        table = draw.normal(0, 0.1, (WIDTHS[-1], 256, filters)) * USED[:, None, :]
        out = draw.normal(0, 0.1, (filters, len(languages)))
        return ByteNetwork(languages, *(np.float32(x) for x in (table, np.zeros(filters), out, np.zeros(len(languages)))))

    def _softmax(self, strongest: np.ndarray) -> np.ndarray:
        scores = np.maximum(strongest, 0) @ self.out + self.out_bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    @cached_property
    def _pairs(self) -> list[np.ndarray]:
        """Weights of two neighbouring bytes at once, which halves the lookups."""
        both = [self.table[k][:, None] + self.table[k + 1][None] for k in range(0, WIDTHS[-1], 2)]
        return [b.reshape(65536, -1) for b in both]

    def probabilities(self, cut: np.ndarray) -> np.ndarray:
        """Windows x languages."""
        found = []
        for start in range(0, len(cut), WINDOWS_AT_ONCE):
            text = cut[start : start + WINDOWS_AT_ONCE].astype(np.intp)
            pair = text[:, :-1] * 256 + text[:, 1:]
            answers = self._pairs[0].take(pair[:, :PLACES], axis=0)
            for i, table in enumerate(self._pairs[1:], 1):
                answers += table.take(pair[:, 2 * i : 2 * i + PLACES], axis=0)
            found.append(self._softmax(answers.max(1) + self.bias))
        return np.vstack(found)

    def slopes(self, cut: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy for table, bias, out and out_bias. Only a filter's strongest place has one."""
        answers = sum(self.table[k][cut[:, k : k + PLACES]] for k in range(WIDTHS[-1]))
        strongest = answers.max(1) + self.bias
        wrong = self._softmax(strongest)
        wrong[np.arange(len(labels)), labels] -= 1
        wrong /= len(labels)
        back = (wrong @ self.out.T) * (strongest > 0)
        table, place = np.zeros_like(self.table), answers.argmax(1)
        rows, filters = np.arange(len(cut))[:, None], np.arange(len(self.bias))[None, :]
        for k in range(len(table)):
            np.add.at(table[k], (cut[rows, place + k], filters), back)
        return [table * USED[:, None, :], back.sum(0), np.maximum(strongest, 0).T @ wrong, wrong.sum(0)]


def train(cut: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 1) -> ByteNetwork:
    """A network fitted to labelled windows by gradient steps with momentum and scaling (Adam)."""
    draw = np.random.default_rng(seed)
    network = ByteNetwork.untrained(languages, draw)
    weights = [network.table, network.bias, network.out, network.out_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(cut))
        for start in range(0, len(order), STEP_WINDOWS):
            chosen, step = order[start : start + STEP_WINDOWS], step + 1
            text = cut[chosen]
            # Half of the windows are cut short, as short texts are.
            text[np.arange(WINDOW) >= draw.integers(4, 2 * WINDOW, (len(text), 1))] = 0
            for weight, slope, (mean, square) in zip(weights, network.slopes(text, labels[chosen]), moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                weight -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def held_out(id_col: str) -> Column:
    """True for a quarter of the documents, by their id: these are never learned from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2


def fit_network(docs: DataFrame, id_col: str, text_col: str, lang_col: str, sample_documents: int = SAMPLE_DOCUMENTS) -> ByteNetwork | None:
    """Train on a bounded sample: per language, windows spread over ``sample_documents`` documents. None without any.

    Windows are cut in the tasks, so the driver receives at most
    ``sample_documents`` x SAMPLE_WINDOWS x WINDOW bytes a language.
    """
    data = F.col(text_col).cast("string").cast("binary")
    beyond = F.greatest(F.octet_length(data) - WINDOW, F.lit(0))
    pieces = [F.substring(data, (beyond * i / (SAMPLE_WINDOWS - 1)).cast("int") + 1, F.lit(WINDOW)) for i in range(SAMPLE_WINDOWS)]
    known = docs.where(~F.coalesce(held_out(id_col), F.lit(False)) & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    rows = known.select(F.col(lang_col).cast("string").alias("lang"), F.xxhash64(id_col, text_col).alias("order"), F.array(*pieces).alias("pieces"))
    chosen = rows.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("order", "pieces"))).where(F.col("n") <= sample_documents)
    found = chosen.orderBy("lang", "n").select("lang", F.explode("pieces").alias("piece")).toArrow()
    if not found.num_rows:
        return None
    languages = sorted(set(found["lang"].to_pylist()))
    places = {lang: i for i, lang in enumerate(languages)}
    labels = np.array([places[lang] for lang in found["lang"].to_pylist()])
    return train(np.vstack([windows(piece)[0] for piece in found["piece"].to_pylist()]), labels, languages)


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """One row per input row: id, held_out, lang_pred and score.

    The network learns from labelled documents that are not held out. Every window
    of a whole text then gives its probabilities; their mean, weighted by the
    bytes in each window, names the language and is the score. Texts that are null or have
    no letters, and all texts if there was nothing to learn from, give ``und``
    with score 0. A null id is not held out. Repeated rows get equal answers;
    other columns are ignored.
    """
    network = fit_network(docs, id_col, text_col, lang_col, sample_documents)
    shared = docs.sparkSession.sparkContext.broadcast(network)
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col), F.when(text.rlike(r"\p{L}"), text).cast("binary").alias("data"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                answers = [_judge(network, data) for data in _cut_all(part.column(1))] if network else [(UNKNOWN, 0.0)] * part.num_rows
                languages, scores = zip(*answers)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], [id_col, "lang_pred", "score"])

    schema = StructType([rows.schema[0]]).add("lang_pred", StringType()).add("score", DoubleType())
    found = rows.mapInArrow(judged, schema)
    return found.select(id_col, F.coalesce(held_out(id_col), F.lit(False)).alias("held_out"), "lang_pred", "score")


def _cut_all(column: pa.Array) -> Iterator[bytes | None]:
    return (value.as_py() for value in column)


def _judge(network: ByteNetwork, data: bytes | None) -> tuple[str, float]:
    if data is None:
        return UNKNOWN, 0.0
    cut, sizes = windows(data)
    mean = sizes @ network.probabilities(cut) / sizes.sum()
    best = int(mean.argmax())
    return network.languages[best], float(min(mean[best], 1.0))
