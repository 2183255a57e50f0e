"""Language identification by nearest centroid.

A text becomes a vector of hashed byte trigrams (A-Z lower-cased, digits and
punctuation blanked), weighted by TF-IDF and scaled to length one. Every language has several centroids, found by
clustering its training texts, so that a language may have distinct registers.
A text gets the language of the centroid with the greatest cosine, and is
marked as rejected when it lies farther from it than nearly all training texts.

Texts that are NULL or hold no letter get the language ``und`` and score 0; so do all texts if there was none to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.llm.hashing import text_chunks

BUCKETS = 4096
# Training texts per language, about: the clustering runs on a sample of this size.
SAMPLE_PER_LANGUAGE = 600
CENTROIDS = 4
# Share of a centroid's own training texts that lie beyond its rejection distance.
REJECTED_SHARE = 0.005
UNKNOWN = "und"

# Letters and all bytes of non-ASCII characters count; the rest of ASCII acts as a blank.
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER[[i for i in range(128) if not chr(i).isalpha()]] = 32


@dataclass(frozen=True)
class Model:
    """Centroids (rows of unit length), their languages, least accepted cosines, and term weights."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    weights: np.ndarray


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Trigram counts of runs of texts, one row per text."""
    for first, last, data, offsets in text_chunks(texts, 1 << 18):
        rows = last - first
        code = _LOWER[data]
        if len(code) < 3:
            yield np.zeros((rows, BUCKETS), dtype=np.float32)
            continue
        gram = code[:-2] | code[1:-1] << np.uint32(8) | code[2:] << np.uint32(16)
        bucket = (gram * np.uint32(0x9E3779B1)) >> np.uint32(20)
        owner = np.repeat(np.arange(rows), np.diff(offsets))
        blank = code == 32
        own = owner[:-2] == owner[2:]  # a trigram lies in one text
        own &= ~(blank[1:-1] & (blank[:-2] | blank[2:]))
        at = owner[:-2][own] * BUCKETS + bucket[own]
        yield np.bincount(at, minlength=rows * BUCKETS).reshape(rows, BUCKETS).astype(np.float32)


def unit_vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    v = np.sqrt(counts) * weights
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means: up to ``k`` centroids of unit length. Starts from mutually distant rows."""
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(rounds):
        owner = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[owner == i].sum(axis=0) for i in range(len(centroids))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centroids)
    return centroids


def fit(training: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Learn from ``training`` (text, lang): about ``per_language`` texts of each language, or all if fewer."""
    usable = training.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return Model([UNKNOWN], np.zeros((1, BUCKETS), np.float32), np.array([1.0]), np.ones(BUCKETS, np.float32))
    picked = usable.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in sizes.items()}, seed=17)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for counts in term_counts(batch.column(0)):
                rows = [c.astype("<u4").tobytes() for c in counts.astype(np.uint32)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(at, len(rows)), pa.array(rows, pa.binary())], names=["lang", "counts"]
                )
                at += len(rows)

    rows = sorted((r["lang"], bytes(r["counts"])) for r in picked.mapInArrow(count, "lang string, counts binary").collect())
    if not rows:  # every language is so rare that none of its texts was drawn
        return fit(training, per_language=2 * per_language)
    counts = np.stack([np.frombuffer(c, dtype="<u4") for _, c in rows]).astype(np.float32)
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    vectors, langs = unit_vectors(counts, weights), np.array([lang for lang, _ in rows])
    languages, centroids, least = [], [], []
    for lang in sorted(set(langs.tolist())):
        own = vectors[langs == lang]
        found = cluster(own, CENTROIDS)
        cosines = own @ found.T
        owner = np.argmax(cosines, axis=1)
        for i, centroid in enumerate(found):
            near = cosines[owner == i, i]
            languages.append(lang)
            centroids.append(centroid)
            least.append(np.quantile(near, REJECTED_SHARE) if len(near) else 0.0)
    return Model(languages, np.stack(centroids).astype(np.float32), np.array(least), weights)


def identify(docs: DataFrame, model: Model, key: Column | str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, the nearest language, the cosine (0 to 1) and whether it is rejected."""
    rows = docs.select(key, F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("text"))
    name = rows.columns[0]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array(model.languages, dtype=object)
        for batch in batches:
            best, score = [], []
            for counts in term_counts(batch.column(1)):
                cosines = unit_vectors(counts, model.weights) @ model.centroids.T
                best.append(np.argmax(cosines, axis=1))
                score.append(np.clip(cosines.max(axis=1), 0, 1))
            if not best:
                continue
            best, score = np.concatenate(best), np.concatenate(score).astype(float)
            empty = ~np.asarray(batch.column(1).is_valid())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.where(empty, UNKNOWN, languages[best]), pa.string()),
                    pa.array(np.where(empty, 0.0, score)),
                    pa.array(empty | (score < model.least[best])),
                ],
                names=[name, "language", "score", "rejected"],
            )

    kind = rows.schema[name].dataType.simpleString()
    return rows.mapInArrow(predict, f"`{name}` {kind}, language string, score double, rejected boolean")
