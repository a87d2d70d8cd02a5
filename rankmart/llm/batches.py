"""Arrow batches of texts, cut so that a task holds few of them at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

ROWS = 1000


def small(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``; nothing is copied."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
