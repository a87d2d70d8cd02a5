"""Near-duplicate vectors by randomly rotated binary codes.

A vector is rotated at random and only the signs are kept, with a correction
factor: how far the signs' direction lies from the vector's own. Signs of one
vector times another rotated vector, divided by that factor, estimate the
cosine without bias, and the factor bounds the error. Pairs whose upper bound
stays below the threshold are dropped; the others are computed exactly.

Groups of sign bits from several rotations are the keys of buckets in which
vectors meet. Their size and number follow from the number of vectors, so that
a bucket of unrelated vectors stays small and a pair at the threshold is missed
once in ``1 / MISSED``. A crowded bucket is dealt to several tasks in blocks,
and tasks return counts of links and a chain of each cluster, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmart.llm.graph import connected_components, stored

MISSED = 1e-5       # chance to miss a pair at the threshold
IN_BUCKET = 40      # unrelated vectors in a bucket, about
BLOCK = 1000        # vectors of a crowded bucket compared with as many others in a task
CERTAINTY = 4.0     # width of the error bound


@lru_cache(maxsize=8)
def rotations(size: int, number: int) -> np.ndarray:
    """``number`` random rotations of vectors of this size, side by side."""
    random = np.random.default_rng(size)
    return np.hstack([np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(number)])


def band_plan(vectors: int, threshold: float) -> tuple[int, int]:
    """Bits of a bucket key and number of keys for this many vectors."""
    same = 1 - math.acos(threshold) / math.pi
    bits = min(30, max(4, math.ceil(math.log2(max(vectors, 1) / IN_BUCKET + 1))))
    return bits, math.ceil(math.log(MISSED) / math.log(1 - same ** bits))


def band_keys(units: np.ndarray, bits: int, bands: int) -> np.ndarray:
    """The bucket keys of unit vectors, one column per band."""
    size = units.shape[1]
    signs = units @ rotations(size, math.ceil(bits * bands / size))[:, :bits * bands] > 0
    return signs.reshape(-1, bands, bits) @ (1 << np.arange(bits))


def linked_pairs(units: np.ndarray, threshold: float, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``i < j`` with ``i < first`` whose cosine reaches the threshold."""
    size = units.shape[1]
    rotated = (units @ rotations(size, 1)).astype(np.float32)
    signs = np.where(rotated[:first] > 0, np.float32(1), np.float32(-1))
    factor = np.abs(rotated[:first]).sum(axis=1) / math.sqrt(size)
    estimate = signs @ rotated.T / (math.sqrt(size) * factor[:, None])
    error = CERTAINTY * np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor / math.sqrt(max(size - 1, 1)) + 1e-5
    a, b = np.nonzero(estimate + error[:, None] >= threshold)
    a, b = a[a < b], b[a < b]
    near = np.concatenate([np.einsum("ij,ij->i", units[a[at:at + 100_000]], units[b[at:at + 100_000]]) >= threshold
                           for at in range(0, len(a), 100_000)] or [np.zeros(0, bool)])
    return a[near], b[near]


def _chain(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` members the smallest member reachable by the pairs."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _classes(vectors: DataFrame) -> DataFrame:
    """``(vec_id, class_key, unit)``: usable vectors scaled to length one, others with a null key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, units = [], []
            for vec_id, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                plain = values.values if values.is_valid else None
                row = np.zeros(0) if plain is None or plain.null_count else plain.to_numpy().astype(float)
                top = np.abs(row).max(initial=0)
                usable = vec_id is not None and 0 < top < np.inf
                unit = row / top / np.linalg.norm(row / top) if usable else None
                keys.append(xxhash.xxh128_digest(unit.tobytes()) if usable else None)
                units.append(unit.tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary()), pa.array(units, pa.binary())],
                                             ["vec_id", "class_key", "unit"])

    return vectors.selectExpr("CAST(vec_id AS BIGINT) AS vec_id", "embedding").mapInArrow(
        run, "vec_id BIGINT, class_key BINARY, unit BINARY")


def _bands(classes: DataFrame, bits: int, bands: int) -> DataFrame:
    """One row per vector and bucket key: its band's number, size and key as one integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vec_id, unit in zip(batch.column(0), batch.column(1)):
                row = np.frombuffer(unit.as_buffer())
                keys = band_keys(row[None], bits, bands)[0] + (np.arange(bands) << 30) + (len(row) << 46)
                yield pa.RecordBatch.from_arrays([pa.array([vec_id.as_py()] * bands, pa.int64()), pa.array(keys)],
                                                 ["id", "band"])

    return classes.select("id", "unit").mapInArrow(run, "id BIGINT, band BIGINT")


def _compare(rows: DataFrame, threshold: float, bits: int, bands: int) -> DataFrame:
    """Links found in each bucket: per vector how many, and the smallest id of its cluster there."""
    def judge(members: list[dict]) -> pa.RecordBatch:
        members.sort(key=lambda m: (m["part"], m["id"]))
        units = np.array([np.frombuffer(m["unit"]) for m in members])
        ids, copies = np.array([m["id"] for m in members]), np.array([m["copies"] for m in members])
        two_blocks = members[0]["part"] != members[-1]["part"]
        first = sum(m["part"] == members[0]["part"] for m in members) if two_blocks else len(members)
        a, b = linked_pairs(units, threshold, first)
        if two_blocks:
            a, b = a[b >= first], b[b >= first]
        if len(a):  # a pair counts in the first bucket that it shares
            keys, band = band_keys(units, bits, bands), members[0]["band"] >> 30 & 0xFFFF
            new = np.concatenate([(keys[a[at:at + 50_000]] == keys[b[at:at + 50_000]]).argmax(axis=1) == band
                                  for at in range(0, len(a), 50_000)])
            a, b = a[new], b[new]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        order = np.argsort(ids, kind="stable")
        place = np.argsort(order)
        low = ids[order][_chain(place[a], place[b], len(ids))][place]
        some = links > 0
        return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(low[some]), pa.array(links[some].astype(int))],
                                          ["id", "low", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, current = [], None
        for batch in batches:
            for row in batch.to_pylist():
                key = row["band"], row["low_part"], row["high_part"]
                if key != current and members:
                    yield judge(members)
                    members = []
                current = key
                members.append(row)
        if members:
            yield judge(members)

    return rows.mapInArrow(run, "id BIGINT, low BIGINT, links BIGINT")


def near_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Per vector its number of links, its component and whether it is the one to keep.

    ``vectors`` has ``vec_id`` and ``embedding``. Two are linked if their cosine
    in double precision reaches ``threshold``; equal ones are compared once and
    counted as often as they occur. Vectors that are null, zero or hold null or
    non-finite values, and rows without vec_id, link with nothing and are kept.
    Vectors of different sizes are never linked.
    """
    known = stored(_classes(vectors), "vectors")
    classes = stored(known.filter("class_key IS NOT NULL").groupBy("class_key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("unit").alias("unit")), "vectors")
    bits, bands = band_plan(classes.count(), threshold)
    members = stored(_bands(classes, bits, bands), "vectors")
    crowds = stored(members.groupBy("band").count().filter("count > 1"), "vectors")
    # Members of a bucket with several blocks meet every block: once per pair of blocks.
    dealt = (members.join(crowds, "band").withColumn("parts", F.expr(f"CAST(ceil(count / {BLOCK}) AS INT)"))
             .withColumn("part", F.expr("CAST(pmod(xxhash64(id), parts) AS INT)"))
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
             .selectExpr("id", "band", "part", "least(part, other) AS low_part", "greatest(part, other) AS high_part"))
    where = ["band", "low_part", "high_part"]
    rows = (dealt.join(classes.select("id", "copies", "unit"), "id")
            .repartition(*where).sortWithinPartitions(*where))
    found = stored(_compare(rows, threshold, bits, bands), "vectors")
    components = connected_components(found.selectExpr("id AS a", "low AS b"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = stored(classes.select("class_key", "id", "copies").join(links, "id", "left").join(components, "id", "left")
                   .selectExpr("class_key", "copies - 1 + coalesce(links, 0) AS n_links",
                               "coalesce(component, id) AS component_id"), "vectors")
    alone = known.filter("class_key IS NULL").selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id")
    return (known.select("vec_id", "class_key").join(named, "class_key").drop("class_key").unionByName(alone)
            .withColumn("kept", F.coalesce(F.expr("vec_id = component_id"), F.lit(True))))
