"""Language identification in two steps: family first, then close relatives.

A text is described by the shares of its letter trigrams, hashed to
``FEATURES`` numbers. From the languages' mean vectors the closest are joined to
families. Linear support vector machines then tell a family from all others,
and within a family each language from each other one. Scoring adds up weights
of a text's trigrams, so texts of any length are read whole in small slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankmart.llm.batches import small

FEATURES = 4096
PER_LANGUAGE = 500      # training documents of a language; all that reaches Spark's driver
SLICE = 1_000_000       # characters looked at together
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Hashed trigrams with a letter in the middle; anything else counts as a space."""
    for at in range(0, len(text), SLICE):
        codes = np.frombuffer(f" {text[max(at - 1, 0):at + SLICE + 1]} ".lower().encode("utf-32-le", "replace"), np.uint32)
        is_letter = _letters()[codes]
        codes = np.where(is_letter, codes, np.uint32(32))
        mixed = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77)
                 ^ codes[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
        yield (mixed >> np.uint32(20))[is_letter[1:-1]]


@dataclass(frozen=True)
class LanguageModel:
    """Families of languages and one column of weights per decision."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray     # (FEATURES, families + pairs)
    offsets: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a confidence from 0 to 1; ``und`` without any letter."""
        total, n = np.zeros(len(self.offsets)), 0
        for grams in trigrams(text or ""):
            total += self.weights[grams].sum(axis=0, dtype=float)
            n += len(grams)
        if not n or not self.families:
            return UNKNOWN, 0.0
        sure = 1 / (1 + np.exp(-3 * np.clip(total / n + self.offsets, -20, 20)))
        number = int(np.argmax(sure[:len(self.families)]))
        family = self.families[number]
        score = float(sure[number]) if len(self.families) > 1 else 1.0
        votes = dict.fromkeys(family, 1.0)
        for (a, b), p in zip(self.pairs, sure[len(self.families):]):
            if a in votes:
                votes[a], votes[b] = min(votes[a], p), min(votes[b], 1 - p)
        best = max(family, key=votes.get)
        return best, min(score, float(votes[best]))


def _families(means: dict[str, np.ndarray]) -> list[list[str]]:
    """Join the most similar languages until about the square root of their number is left."""
    groups = [[name] for name in sorted(means)]
    unit = {name: m / max(np.linalg.norm(m), 1e-12) for name, m in means.items()}
    while len(groups) > np.ceil(len(means) ** 0.5):
        a, b = max(combinations(groups, 2), key=lambda g: np.mean([unit[x] @ unit[y] for x in g[0] for y in g[1]]))
        groups = [g for g in groups if g not in (a, b)] + [a + b]
    return groups


def fit(features: np.ndarray, languages: list[str], steps: int = 400, penalty: float = 1e-4) -> LanguageModel:
    """Train all decisions at once: squared hinge loss, accelerated gradient descent."""
    if not len(languages):
        return LanguageModel([], [], np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    known = np.array(languages)
    families = _families({name: features[known == name].mean(axis=0) for name in set(languages)})
    pairs = [pair for family in families for pair in combinations(family, 2)]
    targets = np.stack([np.where(np.isin(known, family), 1.0, -1.0) for family in families]
                       + [(known == a) * 1.0 - (known == b) for a, b in pairs], axis=1)
    center = features.mean(axis=0)
    scale = 1 / max(np.linalg.norm(features - center, axis=1).mean(), 1e-12)
    x = np.hstack([(features - center) * scale, np.ones((len(features), 1))]).astype(np.float32)
    share = np.abs(targets) / np.maximum(np.abs(targets).sum(axis=0), 1)
    rate = 0.5 / max(float((x ** 2).sum(axis=1).max()), 1.0)
    w = ahead = np.zeros((x.shape[1], targets.shape[1]), np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - targets * (x @ ahead)) * share
        new = ahead - rate * (2 * penalty * ahead - 2 * x.T @ (targets * slack).astype(np.float32))
        ahead = new + step / (step + 3) * (new - w)
        w = new
    weights = w[:-1] * scale
    return LanguageModel(families, pairs, weights.astype(np.float32), w[-1] - center @ weights)


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from ``(text, lang)``, at most ``per_language`` different texts of each language.

    A hash of the text chooses them. As languages are counted first, little more
    than the chosen texts is sorted. Rows without text or language are left out.
    """
    usable = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("place"))
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct("place").alias("size"))
    # As a share of all hashes; twice as many as needed and some more, so that there are always enough.
    drawn = F.expr(f"place / {2.0 ** 64} + 0.5 < ({2 * per_language} + 100) / size")
    few = usable.join(F.broadcast(sizes), "lang").filter(drawn).groupBy("lang", "place").agg(F.first("text").alias("text"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    chosen = few.select("lang", "text", number.alias("number")).filter(F.col("number") <= per_language)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            rows = []
            for text in batch.column(1):
                counts = sum((np.bincount(g, minlength=FEATURES) for g in trigrams(text.as_py())), np.zeros(FEATURES))
                rows.append((counts / max(counts.sum(), 1)).astype("<f4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["lang", "shares"])

    rows = chosen.select("lang", "text").mapInArrow(describe, "lang STRING, shares BINARY").collect()
    rows.sort()
    features = np.array([np.frombuffer(row.shares, "<f4") for row in rows]).reshape(-1, FEATURES)
    return fit(features, [row.lang for row in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; only the text is looked at.

    A text that is null or has no letter is ``und`` with score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = [model.predict(text.as_py()) for text in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    source = docs.select(*[f"`{c}`" for c in docs.columns if c not in ("text", "lang_pred", "score")], "text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
    return source.mapInArrow(run, f"{fields}, lang_pred STRING, score DOUBLE")
