"""Token ids of whole texts, remembered word by word.

For a byte-level BPE vocabulary that drops white space and ignores case, a
text's ids are the ids of its words in a row. Each Python worker keeps the ids
of the words it has met as ready bytes; only new words go through the
tokenizers library. Words of letters alone go straight to its BPE model, which
takes a third of the time of the whole chain of normalizers.
"""

from __future__ import annotations

import os
import re
import string
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankmart.llm.batches import small

# Words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 250_000

# Characters that str.split() treats as white space and the tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others follow from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in printable)
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


class WordTokenizer(dict):
    """Maps a word to its ids as little-endian bytes of the chosen integer type."""

    def __init__(self, path: str, dtype: str = "<u4"):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        # Control tokens can stand inside words; a text that may hold one is encoded whole.
        control = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.mark = os.path.commonprefix(control).rstrip(string.ascii_letters) if control else None
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.code = np.dtype(dtype).char
        self.short = [struct.Struct(f"<{n}{self.code}").pack for n in range(32)]

    def _pack(self, ids: list[int]) -> bytes:
        n = len(ids)
        return self.short[n](*ids) if n < len(self.short) else struct.pack(f"<{n}{self.code}", *ids)

    def _encode(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        # Letter by letter where a sigma may end the word, as str.lower() then picks another letter.
        lowered = "".join(map(str.lower, word)) if "Σ" in word else word.lower()
        stem = lowered.rstrip(string.punctuation)
        if not stem.isalpha() or not (word.isascii() or unicodedata.is_normalized("NFC", word)):
            ids = self._encode(word)
        elif stem != lowered:  # letters and the marks behind them are separate to the tokenizer
            ids = self[stem] + self[lowered[len(stem):]]
        else:
            plain = stem if stem.isascii() else stem.encode().decode("latin-1").translate(self.letters)
            ids = self._pack([token.id for token in self.model.tokenize(plain)])
        self[word] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """The ids of a whole text; null counts as empty."""
        if not text:
            return b""
        if _SEPARATORS.search(text) or (self.mark is not None and self.mark in text):
            return self._encode(text)
        if text.isascii():
            text = text.lower()  # so that a word is looked up in one spelling
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_tokenizer(path: str, dtype: str = "<u4") -> WordTokenizer:
    """One tokenizer per Python worker, kept between tasks."""
    return WordTokenizer(path, dtype)


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int, dtype: str = "<u4",
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, ids)`` of every document, ``end_id`` appended.

    ``ids`` holds integers of ``dtype`` as bytes. A null text has the end id only.
    """
    end = np.array([end_id], dtype=dtype).tobytes()
    width = np.dtype(dtype).itemsize

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path, dtype)
        for batch in small(batches):
            ids = [tokenizer.ids(value.as_py()) + end for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) // width for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    return (docs.selectExpr(f"CAST(`{key}` AS BIGINT) AS doc_id", f"`{text}` AS text")
            .mapInArrow(encode, "doc_id BIGINT, n_tokens BIGINT, ids BINARY"))


def ids_crc32(ids: np.ndarray, before: int = 0) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4"), before)
