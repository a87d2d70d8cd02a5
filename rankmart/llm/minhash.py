"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles. Documents with equal sets
are one class from the start. Of each class, ``BANDS * ROWS`` minima are taken;
groups of ``ROWS`` full minima are the band keys that bring candidates
together, and only the low ``BITS`` bits of each minimum are kept, packed in
integers. Counting equal positions in two such signatures and correcting for
chance collisions estimates the similarity, which drops unlikely pairs; the
others are compared on their whole sets.

A band key shared by many classes never makes all their pairs. First each
class is compared with one hub of each of its buckets, in a few rounds. Each round
draws its hubs anew, as one far from the others would leave a whole group
apart. Classes that are still in another component than their bucket's smallest
then meet only those that differ from it in the same places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankmart.llm.batches import small
from rankmart.llm.graph import connected_components, stored, temporary_tables, without_rows

WORDS = 5           # words of a shingle
PERCENT = 80        # least similarity of linked documents
BANDS, ROWS = 32, 5  # a pair at 80 % is missed with a probability of 3 in a million
ROUNDS = (4, BANDS, BANDS)  # bands that each round of comparisons with hubs looks at
BITS = 2            # low bits kept of each minimum
REMEMBERED_WORDS = 250_000

_HASHES = BANDS * ROWS
_PER_LONG = 64 // BITS


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)


def shingle_set(text: str | None, words: int = WORDS, known: _WordHashes | None = None) -> np.ndarray:
    """Sorted 64-bit fingerprints of the distinct shingles of a whole text.

    Words are runs of anything but ASCII white space; A-Z count as lower case.
    A text with fewer words than a shingle has its whole sequence as one.
    ``known`` remembers the words of earlier texts.
    """
    known = _WordHashes() if known is None else known
    found = (text or "").encode().lower().split()
    hashes = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
    size = min(words, len(hashes))
    if not size:
        return hashes
    joined = np.full(len(hashes) - size + 1, size, np.uint64)
    for at in range(size):
        joined = _mix(joined + hashes[at:len(hashes) - size + 1 + at])
    return np.unique(joined)


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    random = np.random.default_rng(7)
    factors = random.integers(0, 1 << 31, (_HASHES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
    return factors, random.integers(0, 1 << 32, (_HASHES, 1), np.uint32), \
        random.integers(0, 1 << 63, (BANDS, ROWS), np.uint64) | np.uint64(1)


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and the packed low bits of the minima of a shingle set."""
    factors, offsets, weights = _functions()
    short, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(_HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (factors * short[at:at + 2048] + offsets).min(axis=1), out=least)
    bands = _mix((least.reshape(BANDS, ROWS) * weights).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
    low = ((least ^ least >> np.uint32(15)) & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(-1, _PER_LONG)
    return bands.view(np.int64), (low << np.arange(0, 64, BITS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64).view(np.int64)


def _fingerprint(docs: DataFrame, words: int) -> DataFrame:
    """Per document the size and digest of its shingle set, band keys and packed signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()   # given back with the task, as later stages need the memory
        for batch in small(batches):
            sizes, keys, bands, packed = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = shingle_set(text.as_py(), words, known)
                sizes.append(len(shingles))
                alone = doc_id is None or not len(shingles)
                keys.append(f"{doc_id}".encode() if alone else xxhash.xxh128_digest(shingles.tobytes()))
                own = ((), ()) if alone else signature(shingles)
                bands.append(own[0])
                packed.append(own[1])
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, longs), pa.array(packed, longs)],
                ["doc_id", "n_shingles", "set_key", "bands", "packed"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(
        run, "doc_id BIGINT, n_shingles BIGINT, set_key BINARY, bands ARRAY<BIGINT>, packed ARRAY<BIGINT>")


def _whole_sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in small(batches):
            sets = [shingle_set(text.as_py(), words, known).view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return docs.select("id", "text").mapInArrow(run, "id BIGINT, shingles ARRAY<BIGINT>")


def estimated_near(a: str, b: str, percent: int) -> Column:
    """Whether two packed signatures may belong to sets of that similarity.

    Positions agree by chance once in ``2**BITS``. The bound lies five standard
    deviations under the count expected at ``percent``.
    """
    mask = sum(1 << bit for bit in range(0, 64, BITS)) - (1 << 64 if BITS == 1 else 0)
    chance = 2.0 ** -BITS
    share = chance + (1 - chance) * percent / 100
    least = _HASHES * share - 5 * (_HASHES * share * (1 - share)) ** 0.5
    equal = []
    for i in range(_HASHES // _PER_LONG):
        differ = f"({a}[{i}] ^ {b}[{i}])"
        any_bit = " | ".join(f"shiftrightunsigned({differ}, {k})" for k in range(BITS))
        equal.append(f"bit_count(~({any_bit}) & {mask}L)")
    return F.expr(" + ".join(equal)) >= least


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs`` its set size, component and whether it is the one to keep.

    Documents are linked when their shingle sets have a Jaccard similarity of
    at least ``percent``. ``component_id`` is the smallest doc_id reachable by
    links. Documents without words, and rows without a doc_id, link with
    nothing and are kept.
    """
    with temporary_tables():
        prints = stored(_fingerprint(docs, words).withColumn("row", F.monotonically_increasing_id()), "minhash")
        classes = stored(prints.groupBy("set_key").agg(F.min(F.struct("doc_id", "row")).alias("first"), F.max("n_shingles").alias("size"))
                         .selectExpr("set_key", "first.doc_id AS id", "first.row AS row", "size"), "minhash")
        firsts = stored(_first_rows(prints, classes).selectExpr("doc_id AS id", "bands", "packed"), "minhash")

        shared = _shared_bands(firsts)

        # A few bands connect most copies; after that, all bands only see what is still apart.
        components = None
        for turn, bands in enumerate(ROUNDS):
            placed = _in_buckets(shared, components, bands, f"xxhash64(id, {turn})")
            pairs = placed.filter("apart").select("id", "hub").distinct().toDF("a", "b")
            new = _confirm(stored(_estimate(pairs, firsts, percent), "minhash"), docs, words, percent)
            components = connected_components(_with_known(new, components))

        # Members that still are apart from their bucket's hub meet those they may be linked with.
        placed = stored(_in_buckets(shared, components, BANDS)
                        .selectExpr("id", "component", "hub_component AS pivot", "apart").distinct(), "minhash")
        sets = _sets_of(placed.select("id").unionByName(placed.selectExpr("pivot AS id")), docs, words)
        pairs = stored(_by_differences(placed, sets, firsts, percent), "minhash")
        more = stored(_similar(pairs, sets, percent), "minhash")
        if not more.isEmpty():
            components = connected_components(_with_known(more, components))

        named = stored(classes.join(components, "id", "left")
                       .select("set_key", F.coalesce("component", "id").alias("component_id")), "minhash")
        result = (prints.select("doc_id", "n_shingles", "set_key").join(named, "set_key")
                  .select("doc_id", "n_shingles", "component_id",
                          F.coalesce(F.expr("doc_id = component_id"), F.lit(True)).alias("kept")))
        return stored(result, "near-duplicates", outlives=True)


def _first_rows(prints: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``prints`` that stand for a class in comparisons, one for each id."""
    firsts = classes.filter("id IS NOT NULL AND size > 0").groupBy("id").agg(F.min("row").alias("row"))
    others = prints.select("row").join(firsts, "row", "left_anti")
    return without_rows(prints, others, "row")


def _with_known(links: DataFrame, components: DataFrame | None) -> DataFrame:
    """New links beside those from every id to its component so far."""
    return links if components is None else links.unionByName(components.toDF("a", "b"))


def _shared_bands(firsts: DataFrame) -> DataFrame:
    """``(id, bands)`` with the place and key of each band that several classes hold.

    Most keys are held by one class alone. They are left out once, so that no
    later round moves them. A window counts the classes of a key, as that moves
    the keys once where a join with their counts would do so twice.
    """
    each = firsts.select("id", F.posexplode("bands").alias("place", "band"))
    held = each.withColumn("classes", F.count("*").over(Window.partitionBy("band"))).filter("classes > 1")
    return stored(held.groupBy("id").agg(F.collect_list(F.struct("place", "band")).alias("bands")), "minhash")


def _in_buckets(shared: DataFrame, components: DataFrame | None, bands: int, order: str = "component") -> DataFrame:
    """Members of the buckets that hold several components.

    The hub is the bucket's first member in ``order``, by default one of its
    smallest component; ``apart`` marks members of other components than the hub's.
    """
    named = shared.withColumn("component", F.col("id")) if components is None else (
        shared.join(components, "id", "left").withColumn("component", F.coalesce("component", "id")))
    members = named.select("id", "component", F.explode("bands").alias("one")).filter(f"one.place < {bands}").select(
        "id", "component", "one.band")
    buckets = (members.groupBy("band").agg(F.min(F.struct(F.expr(order).alias("place"), "component", "id")).alias("hub"),
                                           F.min("component").alias("first"), F.max("component").alias("last"))
               .filter("first < last").selectExpr("band", "hub.id AS hub", "hub.component AS hub_component"))
    return (members.join(stored(buckets, "minhash"), "band")
            .withColumn("apart", F.expr("component <> hub_component")))


def _estimate(pairs: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose packed signatures agree often enough."""
    packed = firsts.select("id", "packed")
    with_a = stored(pairs, "minhash").join(packed.toDF("a", "packed_a"), "a")
    return (with_a.join(packed.toDF("b", "packed_b"), "b")
            .filter(estimated_near("packed_a", "packed_b", percent)).select("a", "b"))


def _by_differences(placed: DataFrame, sets: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of different components that may be similar enough.

    Copies of one text share most shingles, also where they are not similar
    enough, so members are compared by what they add to, or lack of, their
    pivot's set. A set of n shingles with d differences and one of m with e are
    linked when at least ``(d + e - k * (n + m)) / 2`` differences are common, k being
    ``(100 - percent) / (100 + percent)``. That is above 0 when one of them is not
    linked with the pivot. Then one common difference must lie among the first
    ones of both, in any order that holds for all; the rarest come first, so
    that few members meet, and a pair only at the first one that it shares.
    Differences that one component alone holds bring no such pair and are only
    counted; the others are numbered in that order within their pivot.
    """
    k = (100 - percent) / (100 + percent)
    differences = (placed.filter("id <> pivot").join(sets.toDF("id", "own"), "id")
                   .join(_only(sets, placed.select("pivot")).toDF("pivot", "base"), "pivot")
                   .selectExpr("id", "component", "pivot", "apart", "size(own) AS n", "size(base) AS base_n",
                               "concat(array_except(own, base), array_except(base, own)) AS differences")
                   .withColumn("d", F.size("differences")))
    least = f"greatest(1, CAST(ceil((d - {k}D * n + IF(apart, -{k}D, {k}D) * base_n) / 2 - 1e-6D) AS INT))"
    members = stored(differences.withColumn("least", F.expr(least)).filter("least <= d")
                     .join(firsts.select("id", "packed"), "id"), "minhash")
    each = stored(members.select("id", "component", "pivot", F.explode("differences").alias("difference")), "minhash")
    held = stored(each.groupBy("pivot", "difference")
                  .agg(F.count("*").alias("count"), F.min("component").alias("first"), F.max("component").alias("last"))
                  .filter("first < last")
                  .select("pivot", "difference", F.row_number().over(Window.partitionBy("pivot").orderBy("count", "difference")).alias("number")),
                  "minhash")
    shared = (each.join(held, ["pivot", "difference"]).groupBy("id", "pivot")
              .agg(F.sort_array(F.collect_list("number")).alias("shared")))
    keyed = stored(members.drop("differences").join(shared, ["id", "pivot"])
                   .select("*", F.posexplode("shared").alias("place", "number"))
                   .withColumn("at", F.expr("d - size(shared) + place")).filter("at <= d - least")
                   .select("id", "component", "pivot", "apart", "n", "d", "packed", "at", "number",
                           F.slice("shared", 1, F.col("place")).alias("before")), "minhash")
    common = f"(l.d + r.d - {k}D * (l.n + r.n)) / 2 - 1e-6D"
    # Members apart come first on both sides. No condition is on one side alone, so that both share one exchange.
    pairs = keyed.alias("l").join(
        keyed.alias("r"), F.expr("l.pivot = r.pivot AND l.number = r.number AND l.component <> r.component "
                                 "AND struct(NOT l.apart, l.id) < struct(NOT r.apart, r.id) "
                                 f"AND l.at + {common} <= l.d AND r.at + {common} <= r.d")
        & estimated_near("l.packed", "r.packed", percent) & ~F.arrays_overlap("l.before", "r.before")).selectExpr("l.id AS a", "r.id AS b")
    with_pivot = members.filter(f"apart AND d <= {k}D * (n + base_n) + 1e-6D").selectExpr("id AS a", "pivot AS b")
    return pairs.unionByName(with_pivot).distinct()


def _sets_of(ids: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """``(id, shingles)`` of the documents with these ids."""
    texts = docs.selectExpr("CAST(doc_id AS BIGINT) AS id", "text").join(stored(ids.distinct(), "minhash"), "id", "left_semi")
    return stored(_whole_sets(texts, words), "minhash")


def _only(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``sets`` with these ids, so that a join moves no others."""
    return sets.join(ids.toDF("id").distinct(), "id", "left_semi")


def _confirm(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    ids = pairs.selectExpr("a AS id").unionByName(pairs.selectExpr("b AS id"))
    return _similar(pairs, _sets_of(ids, docs, words), percent)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    both = (pairs.join(_only(sets, pairs.select("a")).toDF("a", "set_a"), "a")
            .join(_only(sets, pairs.select("b")).toDF("b", "set_b"), "b")
            .withColumn("common", F.size(F.array_intersect("set_a", "set_b"))))
    return (both.filter(f"100 * common >= {percent} * (size(set_a) + size(set_b) - common)").select("a", "b"))
