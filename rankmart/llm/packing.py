"""Hierarchical packing of documents into training windows of several lengths.

Windows have the lengths of ``TIERS``. A document first fills whole windows of
the longest tier; its rest is routed to the shortest tier that holds it. The
tiers are packed from long to short: each rest opens a window, and the room
left in it is filled with the longest rests of shorter tiers that fit, the last
of which is cut to close the window exactly. So every window is full. What is
left at the end of a lot of documents is cut to windows of powers of two, and
no padding is needed anywhere.

Windows are then dealt to step groups of about ``STEP_TOKENS`` tokens, long
windows first and each to the group with the fewest tokens so far, so that the
steps of a training run cost the same.

Packing runs where the documents are read, without a shuffle, over bounded
lots of documents.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rankmart.llm.tokens import ids_crc32, word_tokenizer

TIERS = (4096, 2048, 1024, 512)     # window lengths, powers of two
STEP_TOKENS = 64 * 4096             # tokens of one training step
LOT_TOKENS = 4_000_000              # tokens packed together

PIECES = ("doc_id BIGINT, start BIGINT, length BIGINT, ids_crc32 BIGINT, doc_tokens BIGINT, "
          "sequence_id BIGINT, offset BIGINT, window_length INT, step_group BIGINT")

Piece = tuple[int, int, int]        # document number, start, length


def pack_lot(sizes: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[Piece]]:
    """Full windows over documents of the given sizes, each a list of pieces."""
    longest = tiers[0]
    windows = [[(doc, at, longest)] for doc, size in enumerate(sizes)
               for at in range(0, size - longest + 1, longest)]
    rests = sorted((size % longest, doc, size - size % longest)
                   for doc, size in enumerate(sizes) if size % longest)

    def fill(length: int) -> list[Piece]:
        """Take the longest rests that fit; cut the next longer one to close the window."""
        window = []
        while length and rests:
            at = bisect_right(rests, (length, len(sizes))) - 1
            size, doc, start = rests.pop(max(at, 0))
            used = min(size, length)
            window.append((doc, start, used))
            if size > used:
                insort(rests, (size - used, doc, start + used))
            length -= used
        return window

    waiting = sum(size for size, _, _ in rests)
    while waiting >= longest:
        tier = min(t for t in tiers if t >= rests[-1][0])
        windows.append(fill(tier))
        waiting -= tier
    while waiting:
        length = 1 << (waiting.bit_length() - 1)
        windows.append(fill(length))
        waiting -= length
    return windows


def step_groups(lengths: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """The group of each window, all groups within one window of equal token counts."""
    groups = [(0, group) for group in range(max(1, round(sum(lengths) / step_tokens)))]
    chosen = [0] * len(lengths)
    for window in sorted(range(len(lengths)), key=lambda w: -lengths[w]):
        tokens, group = groups[0]
        heapq.heapreplace(groups, (tokens + lengths[window], group))
        chosen[window] = group
    return chosen


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document: where it starts there and where it lies in its window.

    Every document is encoded whole and gets ``end_id`` behind it; a null or
    empty text is the end id alone. A repeated doc_id is packed once per row.
    ``docs`` must give the same partitions each time it is read, as a scan of
    files does: window ids are made of the partition's number and a count.
    """
    end = np.array([end_id], "<u4").tobytes()

    def lots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
        tokenizer = word_tokenizer(tokenizer_path)
        keys, ids, tokens = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                ids.append(np.frombuffer(tokenizer.ids(text.as_py()) + end, "<u4"))
                tokens += len(ids[-1])
                if tokens >= LOT_TOKENS:
                    yield keys, ids
                    keys, ids, tokens = [], [], 0
        yield keys, ids

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        n_windows = n_groups = 0
        for keys, ids in lots(batches):
            windows = pack_lot([len(x) for x in ids], tiers)
            lengths = [sum(size for _, _, size in window) for window in windows]
            groups = step_groups(lengths, step_tokens)
            rows = []
            for number, window in enumerate(windows):
                offset = 0
                for doc, start, size in window:
                    rows.append((keys[doc], start, size, ids_crc32(ids[doc][start:start + size]), len(ids[doc]),
                                 first + n_windows + number, offset, lengths[number],
                                 first + n_groups + groups[number]))
                    offset += size
            n_windows += len(windows)
            n_groups += max(groups, default=-1) + 1
            if rows:
                kinds = [pa.int32() if name == "window_length" else pa.int64() for name in names]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    names = [column.split()[0] for column in PIECES.split(", ")]
    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(pack, PIECES)
