"""Token ids as canonical length-limited Huffman codes.

One codebook serves the whole corpus: ids are counted over all documents and
get code lengths of at most ``MAX_BITS`` bits (package-merge), from which the
codes follow in canonical order. A file holds the ids of a range of documents
in key order, cut into independent blocks. A block lists the bit length of
every ``SEGMENT`` ids, so that a reader knows the bit offset of each segment
and decodes all segments side by side through one lookup table.

File layout: blocks | documents, blocks and codebook as Arrow streams | their
three lengths and ``MAGIC``. Every file can be read on its own.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmart.llm import files
from rankmart.llm.tokens import encode_documents, ids_crc32
from rankmart.session import scratch_folder
from rankmart.sources.tables import remove_own_folder

MAX_BITS = 20               # longest code; the lookup table has 2**MAX_BITS entries
SEGMENT = 64                # ids between two bit-offset checkpoints
BLOCK_IDS = 1 << 18         # ids of an independent block
FILE_IDS = 8_000_000        # ids a file holds on average
MAGIC = b"THUF"
_TAIL = "<QQQ4s"


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code length of each symbol with none over ``max_bits`` (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.uint8)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols don't fit codes of {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    weights, is_leaf = leaves, [np.ones(n, bool)]
    for _ in range(max_bits - 1):
        even = len(weights) // 2 * 2
        both = np.concatenate([leaves, weights[:even:2] + weights[1:even:2]])
        place = np.argsort(both, kind="stable")
        weights = both[place]
        is_leaf.append(place < n)
    lengths, taken = np.zeros(n, np.uint8), 2 * n - 2
    for level in reversed(is_leaf):
        used = int(level[:taken].sum())
        lengths[order[:used]] += 1
        taken = 2 * (taken - used)
    return lengths


@dataclass(frozen=True)
class Codebook:
    """Symbols in canonical order (by length, then id) with their code lengths."""

    symbols: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_counts(cls, symbols: np.ndarray, counts: np.ndarray) -> Codebook:
        lengths = code_lengths(counts)
        order = np.lexsort((symbols, lengths))
        return cls(symbols[order].astype(np.uint32), lengths[order])

    def encoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Codes and their lengths, indexed by symbol."""
        steps = np.uint64(1) << (MAX_BITS - self.lengths.astype(np.uint64))
        starts = np.concatenate([[0], np.cumsum(steps)[:-1]]).astype(np.uint64)
        size = int(self.symbols.max(initial=0)) + 1
        codes, lengths = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        codes[self.symbols] = starts >> (MAX_BITS - self.lengths.astype(np.uint64))
        lengths[self.symbols] = self.lengths
        return codes, lengths

    def decoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and code length for every possible next ``MAX_BITS`` bits."""
        repeats = 1 << (MAX_BITS - self.lengths.astype(np.int64))
        free = (1 << MAX_BITS) - int(repeats.sum())  # codes no symbol uses (one symbol only)
        return (np.pad(np.repeat(self.symbols, repeats), (0, free)),
                np.pad(np.repeat(self.lengths, repeats), (0, free), constant_values=1))


def encode_block(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> bytes:
    """Segment bit lengths (16 bits each), then the codes as one string of bits."""
    size = lengths[ids]
    ends = np.cumsum(size)
    starts = ends - size
    marks = np.diff(ends[SEGMENT - 1::SEGMENT], prepend=np.uint64(0))
    if len(ids) % SEGMENT:
        marks = np.append(marks, ends[-1] - marks.sum())
    word, room = starts >> np.uint64(6), np.int64(64) - (starts & np.uint64(63)).astype(np.int64)
    shift = room - size.astype(np.int64)          # negative: the code goes on in the next word
    code = codes[ids]
    first = np.where(shift >= 0, code << np.maximum(shift, 0).astype(np.uint64),
                     code >> np.maximum(-shift, 0).astype(np.uint64))
    out = np.zeros(int(ends[-1] >> np.uint64(6)) + 2, np.uint64)
    groups = np.flatnonzero(np.diff(word, prepend=np.uint64(2**63)))
    out[word[groups]] = np.bitwise_or.reduceat(first, groups)
    over = np.flatnonzero(shift < 0)
    out[word[over] + np.uint64(1)] |= code[over] << (64 + shift[over]).astype(np.uint64)
    payload = out.astype(">u8").tobytes()[:(int(ends[-1]) + 7) // 8]
    return marks.astype("<u2").tobytes() + payload


def decode_block(data: bytes, n_ids: int, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids of a block; step i decodes the i-th id of every segment at once."""
    segments = -(-n_ids // SEGMENT)
    marks = np.frombuffer(data, "<u2", segments).astype(np.int64)
    at = np.cumsum(marks) - marks
    raw = np.frombuffer(data + bytes(8), np.uint8, offset=2 * segments).astype(np.uint32)
    window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    out = np.zeros((SEGMENT, segments), np.uint32)
    for step in range(SEGMENT):
        live = segments - (step >= (n_ids - 1) % SEGMENT + 1)  # the last segment may be shorter
        at = at[:live]
        bits = window[at >> 3] >> (32 - MAX_BITS - (at & 7)).astype(np.uint32) & ((1 << MAX_BITS) - 1)
        out[step, :live] = symbols[bits]
        at = at + lengths[bits]
    return out.T.reshape(-1)[:n_ids]


def _stream(**columns) -> bytes:
    table, sink = pa.table(columns), io.BytesIO()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue()


def _count_ids(encoded: DataFrame, dtype: str) -> Codebook:
    """The codebook of all ids. Counts are summed by Spark; one row per known id is collected."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for value in batch.column(0):
                found = np.bincount(np.frombuffer(value.as_buffer(), dtype), minlength=len(total))
                found[:len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], ["id", "n"])

    counts = (encoded.select("ids").mapInArrow(count, "id BIGINT, n BIGINT")
              .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    return Codebook.from_counts(counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64))


def write_ids(encoded: DataFrame, folder: str, dtype: str = "<u4") -> DataFrame:
    """Write ``(doc_id, n_tokens, ids)`` rows in ascending doc_id order; returns one row per file.

    ``encoded`` is read three times, so it should be a written table. A null
    doc_id sorts first. An empty table gives no files.
    """
    book = _count_ids(encoded, dtype)
    total = encoded.agg(F.sum("n_tokens")).first()[0] or 0

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, lengths = book.encoder()
        keys, sizes, blocks, waiting, n_waiting = [], [], [], [], 0
        name = out = None

        def flush(least: int) -> None:
            nonlocal waiting, n_waiting
            if n_waiting < least:
                return
            ids = np.concatenate(waiting)
            cut = len(ids) if least == 1 else len(ids) // BLOCK_IDS * BLOCK_IDS
            for at in range(0, cut, BLOCK_IDS):
                part = ids[at:min(at + BLOCK_IDS, cut)]
                data = encode_block(part, codes, lengths)
                blocks.append((len(data), len(part)))
                out.write(data)
            waiting, n_waiting = [ids[cut:]], len(ids) - cut

        for batch in batches:
            if out is None and batch.num_rows:
                name, out = files.create(folder, ".huf")
            keys.append(batch.column(0))
            sizes.append(batch.column(1))
            for value in batch.column(2):
                waiting.append(np.frombuffer(value.as_buffer(), dtype))
                n_waiting += len(waiting[-1])
                flush(BLOCK_IDS)
        if out is None:
            return
        flush(1)
        keys, sizes = pa.chunked_array(keys, pa.int64()), pa.chunked_array(sizes, pa.int64())
        parts = [_stream(doc_id=keys, n_tokens=sizes),
                 _stream(n_bytes=[b for b, _ in blocks], n_ids=[n for _, n in blocks]),
                 _stream(symbol=book.symbols, length=book.lengths)]
        out.write(b"".join(parts) + struct.pack(_TAIL, *map(len, parts), MAGIC))
        out.close()
        yield pa.RecordBatch.from_pylist([{
            "file": name, "first_doc": keys[0].as_py(), "n_ids": sum(n for _, n in blocks)}])

    files_wanted = max(1, -(-total // FILE_IDS))
    return (encoded.select("doc_id", "n_tokens", "ids")
            .repartitionByRange(files_wanted, "doc_id").sortWithinPartitions("doc_id")
            .mapInArrow(write, "file STRING, first_doc BIGINT, n_ids BIGINT"))


def read_file(name: str) -> Iterator[tuple[int | None, Iterator[np.ndarray]]]:
    """Documents of a file in order: the doc_id and its ids, piece by piece.

    Take all pieces of a document before the next one.
    """
    with files.open_file(name) as source:
        size = source.size()
        tail = struct.calcsize(_TAIL)
        source.seek(size - tail)
        *parts, magic = struct.unpack(_TAIL, source.read(tail))
        if magic != MAGIC:
            raise ValueError(f"{name} doesn't hold coded ids")
        source.seek(size - tail - sum(parts))
        docs, blocks, book = (pa.ipc.open_stream(source.read(n)).read_all() for n in parts)
        symbols, lengths = Codebook(book["symbol"].to_numpy(), book["length"].to_numpy()).decoder()
        source.seek(0)
        stream = (decode_block(source.read(n), m, symbols, lengths)
                  for n, m in zip(blocks["n_bytes"].to_pylist(), blocks["n_ids"].to_pylist()))
        left = np.zeros(0, np.uint32)

        def pieces(n: int) -> Iterator[np.ndarray]:
            nonlocal left
            while n:
                if not len(left):
                    left = next(stream)
                piece, left = left[:n], left[n:]
                n -= len(piece)
                yield piece

        for doc_id, n in zip(docs["doc_id"].to_pylist(), docs["n_tokens"].to_pylist()):
            yield doc_id, pieces(n)


def read_ids(written: DataFrame) -> DataFrame:
    """Decode all files of ``write_ids``: per document its start, length and checksum.

    ``start`` counts the ids of all documents before it in the whole corpus.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, rows = row["start"], []
                for doc_id, pieces in read_file(row["file"]):
                    n = crc = 0
                    for piece in pieces:
                        n, crc = n + len(piece), ids_crc32(piece, crc)
                    rows.append((doc_id, start, n, crc))
                    start += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "file").rowsBetween(
        Window.unboundedPreceding, -1)  # one row per file
    starts = written.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).cast("bigint"))
    return (starts.select("file", "start").repartition(max(1, written.count()))
            .mapInArrow(read, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"))


def round_trip(spark: SparkSession, docs: DataFrame, tokenizer_path: str, end_id: int,
               folder: str | None = None, dtype: str = "<u2") -> DataFrame:
    """Encode whole texts, write the coded files to ``folder`` and read every document back.

    ``dtype`` must hold every id: ``<u4`` for vocabularies of over 65,536 ids.

    The table of written files is kept in ``<folder>/files``. Texts that are
    null or empty have the end id only; a repeated doc_id keeps all its rows.
    """
    folder = folder or scratch_folder(spark, "ids")
    staged = scratch_folder(spark, "encoded")
    encode_documents(docs, tokenizer_path, end_id, dtype).write.option("compression", "zstd").parquet(staged)
    write_ids(spark.read.parquet(staged), folder, dtype).write.parquet(f"{folder}/files")
    remove_own_folder(spark, staged)
    return read_ids(spark.read.parquet(f"{folder}/files"))
