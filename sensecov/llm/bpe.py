"""Byte-pair encoding and decoding of texts with a public tokenizer file.

A word's encoding is found by dynamic programming over its prefixes. Every
prefix of a word has one encoding, hence one last token. A token that ends a
prefix is that last token exactly if it fits behind the last token of what stands
before it. An automaton with suffix links over the vocabulary names the tokens
that end at each position; back-pointers from the whole word give its ids.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructType

TOKENIZER_FILE = "word_bpe_49k.json"

# Words whose encoding a task remembers, and as many pairs of tokens and pieces of words.
REMEMBERED_WORDS = 1 << 18

# Tokenizers tell letters and numbers by Unicode 16. These ranges were assigned later, or not at all, and count as signs,
# though the regex package may know them as letters or numbers.
LATER_SIGNS = (
    (0x558, 0x558), (0x58B, 0x58C), (0x88F, 0x88F), (0xC5C, 0xC5C), (0xCDC, 0xCDC), (0x208F, 0x208F), (0x209D, 0x209F),
    (0xA7CE, 0xA7CF), (0xA7D2, 0xA7D2), (0xA7D4, 0xA7D4), (0xA7DD, 0xA7DD), (0xA7E2, 0xA7E2), (0xA7F1, 0xA7F1), (0xAB6C, 0xAB6D),
    (0x107BB, 0x107BF), (0x10940, 0x10959), (0x10EC5, 0x10EC7), (0x10ED9, 0x10EEE), (0x11B0A, 0x11B0A), (0x11DB0, 0x11DDB),
    (0x11DF1, 0x11DF1), (0x16EA0, 0x16EB8), (0x16EBB, 0x16ED3), (0x16FF2, 0x16FF3), (0x187F8, 0x187FF), (0x18CD6, 0x18CDA),
    (0x18D09, 0x18D20), (0x18D80, 0x18DF2), (0x18E00, 0x19191), (0x191A0, 0x191D2), (0x1B123, 0x1B128), (0x1B168, 0x1B168),
    (0x1D6A6, 0x1D6A6), (0x1DF1F, 0x1DF24), (0x1DF2B, 0x1DF81), (0x1DF90, 0x1DF96), (0x1DFCD, 0x1DFFF), (0x1E6C0, 0x1E6DE),
    (0x1E6E0, 0x1E6E2), (0x1E6E4, 0x1E6E5), (0x1E6E7, 0x1E6ED), (0x1E6F0, 0x1E6F4), (0x1E6FE, 0x1E6FF), (0x2B73A, 0x2B73F),
    (0x2B81E, 0x2B81E), (0x2CEA2, 0x2CEAD), (0x323B0, 0x33479), (0x3D000, 0x3FC3F),
)
# Capitals that Python does not know yet, with their small letters.
LATER_CAPITALS = {
    **{0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B},
    **{c: c + 32 for c in range(0x10D50, 0x10D66)},
    **{c: c + 27 for c in range(0x16EA0, 0x16EB9)},
}

# Control characters that Python's split takes for white space and tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"

# Texts whose ids are held at a time.
ROWS_AT_ONCE = 64


def _byte_letters() -> dict[str, int]:
    """The byte that each printable letter of a byte-level vocabulary stands for.

    Printable Latin-1 bytes are written as themselves, the others in order as the letters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Encoder and decoder for a byte-level vocabulary that marks the ends of words."""

    def __init__(self, definition: dict):
        model = definition["model"]
        self.word_end, vocabulary = model["end_of_word_suffix"], model["vocab"]
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.written = {number: token for token, number in [*vocabulary.items(), *self.special.items()]}
        self.pieces = regex.compile(definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.signs = dict.fromkeys((c for first, last in LATER_SIGNS for c in range(first, last + 1)), "§")
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = vocabulary[left], vocabulary[right]
            self.ranks[pair] = rank
            self.parts[vocabulary[left + right]] = pair

        self.tokens, letters = ahocorasick.Automaton(), _byte_letters()
        sound: set[int] = {number for number in vocabulary.values() if number not in self.parts}
        for number, pair in self.parts.items():  # parts come before what is made of them
            if sound.issuperset(pair) and self._stay_apart(*pair, self.ranks[pair]):
                sound.add(number)
        for number in sound:
            symbols = self._symbols(self.written[number], letters)
            self.tokens.add_word(symbols, (number, len(symbols)))
        self.tokens.make_automaton()
        self.fits = lru_cache(REMEMBERED_WORDS)(self._stay_apart)
        self.encode_piece = lru_cache(REMEMBERED_WORDS)(self._encode_piece)
        self.encode_word = lru_cache(REMEMBERED_WORDS)(self._encode_word)

    def _encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of what stands between white space: letters, digits and other signs are encoded apart."""
        if word.isalpha():
            return self._encode_piece(word)
        if word.isascii():
            pieces = self.pieces.findall(word)
        else:
            word = word.translate(LATER_CAPITALS)
            pieces = [word[slice(*found.span())] for found in self.pieces.finditer(word.translate(self.signs))]
        return tuple(chain.from_iterable(map(self.encode_piece, pieces)))

    def forget(self) -> None:
        """Give back the memory of remembered words."""
        for remembered in (self.fits, self.encode_piece, self.encode_word):
            remembered.cache_clear()

    def _symbols(self, token: str, letters: dict[str, int]) -> str:
        """A token as one character per byte; the last byte of a word counts from 256 on."""
        body = token.removesuffix(self.word_end)
        symbols = [letters[x] for x in body]
        if body != token:
            symbols[-1] += 256
        return "".join(map(chr, symbols))

    def _stay_apart(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether merging never joins across the border of two tokens (before the merge of a given rank).

        The merges that made both tokens are undone from the last to the first.
        Whatever then meets at the border must not have a merge that would have
        come earlier. Equal merges run from left to right.
        """
        before = len(self.ranks) if before is None else before
        while self.ranks.get((left, right), before) >= before:
            in_left, in_right = self.parts.get(left), self.parts.get(right)
            if not in_left and not in_right:
                return True
            left_rank = self.ranks[in_left] if in_left else -1
            right_rank = self.ranks[in_right] if in_right else -1
            if left_rank > right_rank:
                before, left = left_rank, in_left[1]
            else:
                before, right = right_rank + 1, in_right[0]
        return False

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        symbols = piece.encode("utf-8").decode("latin-1")
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + 256)
        last: list[tuple[int, int] | None] = [None] * len(symbols)
        for end, match in self.tokens.iter(symbols):
            if not last[end]:
                start = end - match[1]
                if start < 0 or last[start] and self.fits(last[start][0], match[0]):
                    last[end] = match
        found, end = [], len(symbols) - 1
        while end >= 0:
            token, length = last[end]
            found.append(token)
            end -= length
        return tuple(reversed(found))

    def encode(self, text: str) -> list[int]:
        """The ids of a text. Special tokens written out in it count as such."""
        ids: list[int] = []
        for i, part in enumerate(self.specials.split(text)):
            if i % 2:
                ids.append(self.special[part])
            else:
                # One sigma for all places in a word, as letters are lowered one by one.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                for found in map(self.encode_word, plain.split() if not any(c in plain for c in SEPARATORS) else [plain]):
                    ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The written tokens with a space between them, word ends included: the file names no decoder."""
        return " ".join(map(self.written.__getitem__, ids))


@lru_cache(1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(json.loads(definition))


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ids (array of token ids), packed and decoded.

    ``packed`` holds the ids as little-endian 32-bit numbers, as token files store
    them; ``decoded`` is the text that the ids decode to.

    Null texts count as empty; they have no ids. Other columns are ignored. The
    tokenizer file is read where the job is built, from ``tokenizer_dir`` or else
    from the folder that the variable TOKENIZER_DIR names, and sent to each executor once.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                    part = batch.slice(start, ROWS_AT_ONCE)
                    ids = [tokenizer.encode(text.as_py() or "") for text in part.column(1)]
                    packed = pa.array([np.array(found, "<u4").tobytes() for found in ids], pa.binary())
                    decoded = pa.array(map(tokenizer.decode, ids), pa.string())
                    columns = [part.column(0), pa.array(ids, pa.list_(pa.int32())), packed, decoded]
                    yield pa.RecordBatch.from_arrays(columns, [id_col, "ids", "packed", "decoded"])
        finally:
            # Spark keeps the process for later tasks, of other jobs too.
            tokenizer.forget()

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    schema = StructType([rows.schema[0]]).add("ids", ArrayType(IntegerType())).add("packed", BinaryType()).add("decoded", StringType())
    return rows.mapInArrow(encoded, schema)
