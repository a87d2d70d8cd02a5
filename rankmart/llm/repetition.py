"""Documents that repeat themselves, found with a suffix array.

All suffixes of a text are sorted by prefix doubling: by their first
``FIRST`` bytes, then by twice as many, as long as some still agree. Two
neighbours of that order share the longest prefix, and a suffix's deepest
common-prefix interval is as long as the longer of the two prefixes that it
shares with its neighbours. Each such interval that doesn't merely continue the
one before it in the text is a maximal repeated substring. The union of their
places is the covered part of the text.

Texts are sorted together in groups of a few hundred; a suffix only meets those
of its own text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankmart.llm.batches import small

LEAST_CHARS = 60        # shorter repeats are ordinary phrases
MOST_COVERED = 0.3      # share of a text that repeats may cover
MOST_REPEATED = 0.2     # share of a text that the longest repeat may have, ...
LONG_CHARS = 1000       # ... if it is longer than this
LEAST_WORDS = 50
MOST_REPEATED_WORDS = 50    # percent of the words in repeated windows of three

FIRST = 7               # bytes compared in the first sort; the eighth byte tells texts apart
TOGETHER = 1 << 20      # bytes sorted together, of at most 256 texts; a longer text is sorted alone
SYMBOLS = b"#*$%&|<>"
SPACES = b"\t\n\v\f\r "


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where groups of equal values begin."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])


def _sorted(keys: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys``, all from 0 to below ``limit``, and the keys in it."""
    bits = len(keys).bit_length()
    if limit << bits < 1 << 63:     # sorting numbers that end in their place is four times as fast
        both = np.sort(keys << bits | np.arange(len(keys)))
        return both & ((1 << bits) - 1), both >> bits
    order = np.argsort(keys)
    return order, keys[order]


def _tied(starts: np.ndarray, n: int) -> np.ndarray:
    """Places in groups of two or more, of the groups that begin at ``starts``."""
    sizes = np.diff(starts, append=n)
    return np.flatnonzero(np.repeat(sizes > 1, sizes))


def repeated_prefixes(data: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``least`` bytes stand twice in one text, and how many bytes from there do.

    ``data`` holds texts in UTF-8, one behind the other up to their ``ends``.
    ``least`` is ``FIRST`` or more.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    end = ends[text]
    # Zero stands for the end of a text, so a zero byte becomes one that UTF-8 never has.
    padded = np.zeros(n + 8, np.uint8)
    padded[:n] = np.where(data == 0, 255, data)
    key = np.ndarray(n, ">u8", padded, strides=(1,)).astype(np.uint64) >> np.uint64(8)
    beyond = 8 * np.maximum(np.arange(n) + FIRST - end, 0)
    key = key >> beyond.astype(np.uint64) << beyond.astype(np.uint64) | text.astype(np.uint64) << np.uint64(56)

    order = np.argsort(key.view(np.int64))
    starts = _starts(key[order])
    rank, ranks, width = np.empty(n, np.int32 if n < 1 << 31 else np.int64), [], FIRST
    rank[order] = np.repeat(starts, np.diff(starts, append=n))
    slots = _tied(starts, n)
    while len(slots):
        ranks.append((width, rank))
        suffix = order[slots]
        behind = suffix + width
        key = rank[suffix] * np.int64(n + 1)
        key += np.where(behind < end[suffix], rank[np.minimum(behind, n - 1)] + np.int64(1), 0)
        by_key, key = _sorted(key, (n + 1) ** 2)
        order[slots] = suffix[by_key]
        starts = _starts(key)
        rank = rank.copy()
        rank[order[slots]] = np.repeat(slots[starts], np.diff(starts, append=len(slots)))
        slots = slots[_tied(starts, len(slots))]
        width *= 2

    # Neighbours agree in as many bytes as the widths add up to at which their ranks were equal.
    a, b = order[:-1], order[1:]
    for width, known in ranks:
        if width <= least:
            near = known[a] == known[b]
            a, b = a[near], b[near]
    shared = np.zeros(len(a) if ranks else 0, np.int64)
    a, b = a[:len(shared)], b[:len(shared)]
    for width, known in [*reversed(ranks), *[(1, padded)] * (FIRST - 1)]:
        at, to = a + shared, b + shared
        inside = np.flatnonzero(np.maximum(at, to) < end[a])
        shared[inside[known[at[inside]] == known[to[inside]]]] += width
    longest = np.zeros(n, np.int64)
    longest[a] = shared
    longest[b] = np.maximum(longest[b], shared)
    places = np.flatnonzero(longest >= least)
    return places, longest[places]


def repeated_spans(data: np.ndarray, ends: np.ndarray, least: int = LEAST_CHARS) -> tuple[np.ndarray, ...]:
    """Parts of the texts covered by repeats of ``least`` characters or more.

    Returns the number of each part's text, its start and end in characters of
    that text, and the longest repeat that begins in it.
    """
    places, sizes = repeated_prefixes(data, ends, least)
    leads = np.append((data & 0xC0) != 0x80, True)      # where a character begins
    before = np.cumsum(leads) - leads                   # characters before each byte
    sizes, places = sizes[leads[places]], places[leads[places]]
    start, stop = before[places], before[places + sizes] - ~leads[places + sizes]
    places, start, stop = (x[stop - start >= least] for x in (places, start, stop))
    text = np.searchsorted(ends, places, side="right")
    reach = np.maximum.accumulate(stop)
    first = np.flatnonzero((start > np.append(-1, reach)[:-1]) | (np.diff(text, prepend=-1) > 0))
    last = np.append(first[1:], len(start))[:len(first)] - 1
    offset = before[np.append(0, ends)[text[first]]]
    longest = np.maximum.reduceat(stop - start, first) if len(first) else start
    return text[first], start[first] - offset, reach[last] - offset, longest


def _repeated_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Per text its number of words, and of those in a window of three that it holds twice or more."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    split = [text.split() for text in texts]
    sizes = np.array([len(words) for words in split])
    text = np.repeat(np.arange(len(texts)), sizes)
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, len(text))
    found = np.flatnonzero(text[:-2] == text[2:])
    number = text[found]
    for at in range(3):     # windows that agree in their first words are told apart by the next one
        limit = (int(number.max(initial=0)) + 1) * max(len(numbers), 1)
        order, keys = _sorted(number * len(numbers) + words[found + at], limit)
        starts = _starts(keys)
        tied = _tied(starts, len(keys))
        found, number = found[order[tied]], np.repeat(starts, np.diff(starts, append=len(keys)))[tied]
    marked = np.zeros(len(text), bool)
    for at in range(3):
        marked[found + at] = True
    return sizes, np.bincount(text[marked], minlength=len(texts))


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def judge(texts: list[bytes], least: int, most_covered: float, most_repeated: float) -> list[tuple]:
    """The columns of ``filter_repetitive`` for a few texts in UTF-8."""
    ends = np.cumsum([len(text) for text in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    leads = (data & 0xC0) != 0x80

    def per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(mask))[ends], prepend=0)

    chars = per_text(leads)
    kinds = np.zeros((2, 256), bool)
    kinds[0, list(SPACES)] = kinds[1, list(SYMBOLS)] = True
    word_chars, symbols = per_text(leads & ~kinds[0][data]), per_text(kinds[1][data])
    words, repeated = _repeated_words(texts)
    spans = [[] for _ in texts]
    longest = [0] * len(texts)
    for text, start, stop, size in zip(*(x.tolist() for x in repeated_spans(data, ends, least))):
        spans[text].append((start, stop))
        longest[text] = max(longest[text], size)
    rows = []
    for i, text in enumerate(texts):
        covered = sum(stop - start for start, stop in spans[i])
        failed = words[i] < LEAST_WORDS or 100 * repeated[i] > MOST_REPEATED_WORDS * words[i]
        kept = not failed and covered <= most_covered * chars[i] and longest[i] <= max(LONG_CHARS, most_repeated * chars[i])
        rows.append((words[i], word_chars[i], symbols[i], _repeated_lines(text), repeated[i], failed, kept,
                     covered, longest[i], [{"start": start, "stop": stop} for start, stop in spans[i]]))
    return rows


def groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Texts in order, as many together as are sorted at once."""
    group, size = [], 0
    for text in texts:
        if group and (size + len(text) > TOGETHER or len(group) == 256):
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


REPEAT = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
COLUMNS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
           "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "kept": pa.bool_(), "repeated_chars": pa.int64(),
           "longest_repeat": pa.int64(), "repeats": pa.list_(REPEAT)}


def filter_repetitive(docs: DataFrame, least: int = LEAST_CHARS, most_covered: float = MOST_COVERED,
                      most_repeated: float = MOST_REPEATED) -> DataFrame:
    """Per document its counts, the places that repeats cover, and whether to keep it.

    ``docs`` has ``doc_id`` and ``text``. Two plain rules come first
    (``base_failed``): fewer than ``LEAST_WORDS`` words, or too many words in
    repeated windows of three. Of the others, a text goes if repeats of
    ``least`` characters or more cover over ``most_covered`` of it, or if its
    longest repeat has over ``most_repeated`` of it and over ``LONG_CHARS``.
    Null and empty texts have no words and fail. Rows are judged one by one,
    also where doc_id is null or repeated.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            texts = [text or b"" for text in batch.column(1).cast(pa.binary()).to_pylist()]
            rows = [row for group in groups(texts) for row in judge(group, least, most_covered, most_repeated)]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(COLUMNS.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *COLUMNS])

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(
        run, "doc_id BIGINT, n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
             "n_repeat_words BIGINT, base_failed BOOLEAN, kept BOOLEAN, repeated_chars BIGINT, "
             "longest_repeat BIGINT, repeats ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>")
