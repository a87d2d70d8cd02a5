"""Documents rearranged so that a model learns to fill in their middle.

A text is cut in two places at word ends. The three marks that tell a model
which part follows are inserted at the cuts, and then neighbouring blocks change
places by three reversals in the same buffer: reverse each block, then both
together. The same rotation the other way round restores the text exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankmart.llm.batches import small

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
INFILL_PERCENT = 50     # documents that are rearranged
SUFFIX_FIRST_PERCENT = 80   # of these, documents whose suffix comes first
SEED = 42


def token_ends(text: bytes) -> np.ndarray:
    """Where the tokens of a UTF-8 text end: words with the white space before them, and white space at the end."""
    data = np.frombuffer(text, np.uint8)
    space = (data == 32) | (data - np.uint8(9) < 5)
    last = np.append(~space[:-1] & space[1:], True)[:len(data)]
    return np.flatnonzero(last) + 1


def exchange(buffer: bytearray, start: int, cut: int, stop: int) -> None:
    """Let the blocks before and behind ``cut`` change places within the buffer."""
    view = np.frombuffer(buffer, np.uint8)
    for a, b in ((start, cut), (cut, stop), (start, stop)):
        view[a:b] = view[a:b][::-1]


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text with its middle, from ``first`` to ``second``, moved to the end.

    ``form`` is psm (prefix, suffix, middle) or spm (suffix, prefix, middle).
    """
    buffer = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(buffer, middle if form == "psm" else 0, suffix, len(buffer))
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given; a plain one comes back as it is."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    start, cut = (output.index(SUFFIX), output.index(MIDDLE)) if form == "psm" else (0, output.index(PREFIX))
    exchange(buffer, start, cut, len(buffer))
    for mark in (PREFIX, MIDDLE, SUFFIX):
        at = buffer.index(mark)
        del buffer[at:at + len(mark)]
    return bytes(buffer)


def _choose(text: bytes, tokens: int, key: str) -> tuple[str, int, int]:
    """Form and numbers of tokens before both cuts, drawn from a hash of ``key``."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, two, infill, order = (int(digest[at:at + 8], 16) for at in range(0, 32, 8))
    first, second = sorted((one % (tokens + 1), two % (tokens + 1)))
    if not text or infill % 100 >= INFILL_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", first, second
    return "spm" if order % 100 < SUFFIX_FIRST_PERCENT else "psm", first, second


def _chars(text: bytes) -> int:
    return len(text.decode())


def infill_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Per document its number of tokens, form, lengths of prefix and middle in characters, and new text.

    ``docs`` has ``doc_id`` and ``text``. Cuts and form follow from seed and
    doc_id, so every run gives the same; rows with equal ids draw alike, also
    those without one. A text that is null, empty or holds one of the marks
    stays plain, null as the empty text; so do the documents not drawn, and
    plain ones have no lengths.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                text = text or b""
                ends = np.append(0, token_ends(text))
                form, first, second = _choose(text, len(ends) - 1, f"{seed}:{doc_id}")
                if form == "plain":
                    rows.append((len(ends) - 1, form, None, None, text))
                else:
                    first, second = int(ends[first]), int(ends[second])
                    rows.append((len(ends) - 1, form, _chars(text[:first]), _chars(text[first:second]),
                                 rearrange(text, first, second, form)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            columns[-1] = columns[-1].cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(
        run, "doc_id BIGINT, n BIGINT, form STRING, prefix_chars BIGINT, middle_chars BIGINT, text STRING")


def restore_documents(rearranged: DataFrame) -> DataFrame:
    """``rearranged`` with the original text as ``restored``, rebuilt from ``text`` and ``form`` alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            restored = [restore(text, form) for text, form in zip(texts, batch.column("form").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(restored, pa.binary()).cast(pa.string())],
                                             [*batch.schema.names, "restored"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rearranged.schema.fields)
    return rearranged.mapInArrow(run, f"{fields}, restored STRING")
