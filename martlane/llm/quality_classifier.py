"""Quality scores of documents, learned from labels.

A text is described by statistics of its words, lines and characters. Random
Fourier features of these approximate a Gaussian kernel, so a linear ridge fit
on them follows curved boundaries. Its normal equations are sums over rows: each
partition adds up its own, Spark adds the partitions, and only matrices whose
size is that of the features reach the driver. The sums are kept apart for a few
folds, which gives every labelled text a score from a fit without it; isotonic
regression on those turns raw scores into shares of good texts.

All labelled rows are learned from. NULL, empty and blank texts have statistics
of zero and are scored like any other. Rows are scored one by one, so repeated
rows get equal scores, and other columns play no part. Without labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.llm.hashing import mix, prefix_sums, shingle_hashes, span_hashes, text_chunks, word_spans
from martlane.llm.storage import stored

FEATURES = 256
FOLDS = 5
RIDGE = 1e-3
# Width of the kernel, in standard deviations of a statistic.
KERNEL_WIDTH = 4.0
# Statistics further out than this many standard deviations count as this far.
FARTHEST = 6.0
# Raw scores are calibrated in steps of 1 / STEPS between LOW and HIGH.
STEPS, LOW, HIGH = 1000, -1.0, 2.0

_CLASSES = {"symbols": b"#*$%&|<>{}[]\\/=_~^@+", "digits": b"0123456789", "stops": b".,;:!?", "quotes": b"\"'()-"}
_CLASS = {name: np.isin(np.arange(256), list(chars)) for name, chars in _CLASSES.items()}
_CLASS["capitals"] = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_CLASS["beyond_ascii"] = np.arange(256) >= 128
STATISTICS = (
    "log_bytes", "log_words", "log_lines", *_CLASS, "word_length", "word_length_spread", "long_words", "different_words",
    "commonest_word", "repeated_windows", "repeated_lines", "words_per_line",
)


def _different(owner: np.ndarray, values: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: different values, values that occur more than once (all of them), and the commonest one's number."""
    _, first, which, n = np.unique(
        mix(values ^ mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True, return_inverse=True, return_counts=True
    )
    commonest = np.zeros(texts, np.int64)
    np.maximum.at(commonest, owner[first], n)
    return np.bincount(owner[first], minlength=texts), np.bincount(owner[n[which] > 1], minlength=texts), commonest


def text_statistics(texts: pa.Array) -> Iterator[np.ndarray]:
    """Statistics of whole texts (rows, STATISTICS), for runs of texts in order."""
    for _, _, data, offsets in text_chunks(texts):
        n = len(offsets) - 1
        size = np.diff(offsets)
        starts, ends, first = word_spans(data, offsets)
        sums = prefix_sums(data, lowered=True)
        words = np.diff(first)
        owner = np.repeat(np.arange(n), words)
        length = (ends - starts).astype(np.float64)
        hashes = mix(span_hashes(sums, starts, ends))
        different, _, commonest = _different(owner, hashes, n)
        windows = np.flatnonzero(owner[4:] == owner[: len(owner) - 4]) if len(owner) > 4 else np.zeros(0, np.int64)
        _, repeated, _ = _different(owner[windows], shingle_hashes(hashes, 5)[windows], n)
        breaks = np.flatnonzero(data == 10)
        opens = np.union1d(breaks + 1, offsets[:-1])
        opens = opens[opens < len(data)]
        closes = np.append(opens[1:], len(data))
        # A line with a word starts at or before that word; the break at its end isn't part of it.
        lined = np.unique(np.searchsorted(opens, starts, side="right") - 1)
        a, b = opens[lined], closes[lined]
        b = b - (data[b - 1] == 10)
        line_owner = np.searchsorted(offsets, a, side="right") - 1
        lines = np.bincount(line_owner, minlength=n)
        new_lines, _, _ = _different(line_owner, mix(span_hashes(sums, a, b)), n)

        def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
            return part / np.maximum(whole, 1)

        held = np.zeros((len(_CLASS), len(data) + 1), np.int64)
        for k, members in enumerate(_CLASS.values()):
            np.cumsum(members[data], out=held[k, 1:])
        mean = share(np.bincount(owner, length, n), words)
        spread = np.sqrt(np.maximum(share(np.bincount(owner, length**2, n), words) - mean**2, 0))
        yield np.stack(
            [
                np.log1p(size), np.log1p(words), np.log1p(lines), *[share(np.diff(h[offsets]), size) for h in held],
                mean, spread, share(np.bincount(owner, length > 12, n), words), share(different, words),
                share(commonest, words), share(repeated, words), share(lines - new_lines, lines), np.log1p(share(words, lines)),
            ],
            axis=1,
        )


def document_statistics(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id and ``statistics`` of its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, values in _placed(text_statistics(batch.column(1))):
                ids = batch.column(0).slice(at, len(values))
                yield pa.RecordBatch.from_arrays([ids, _lists(values)], names=["doc_id", "statistics"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, statistics array<double>")


def _placed(parts: Iterator[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    at = 0
    for part in parts:
        yield at, part
        at += len(part)


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass
class Classifier:
    """Scaling of the statistics, random waves, fitted weights and the calibrated share of good texts by raw score."""

    mean: np.ndarray
    deviation: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    share: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.deviation, -FARTHEST, FARTHEST)
        waves = np.cos(scaled @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate([waves, np.ones((len(waves), 1))], axis=1)

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.share)


def _untrained(mean: np.ndarray, deviation: np.ndarray, seed: int) -> Classifier:
    rng = np.random.default_rng(seed)
    waves = rng.normal(0, 1 / KERNEL_WIDTH, (len(mean), FEATURES))
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    return Classifier(mean, np.where(deviation > 0, deviation, 1), waves, phases, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))


def isotonic(counts: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Rising shares closest to good / counts: neighbouring groups that fall are pooled."""
    pools: list[list[float]] = []
    for n, g in zip(counts, good, strict=True):
        pools.append([n, g, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.repeat([g / n for n, g, _ in pools], [int(k) for _, _, k in pools])


def _equations(labelled: DataFrame, model: Classifier) -> np.ndarray:
    """Sums of feature products, with the label as last column, per fold."""

    def partition_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            features = model.features(_matrix(batch.column(0)))
            joined = np.concatenate([features, batch.column(1).to_numpy()[:, None]], axis=1)
            folds = batch.column(2).to_numpy()
            for k in range(FOLDS):
                total[k] += features[folds == k].T @ joined[folds == k]
        rows = np.arange(FOLDS * (FEATURES + 1), dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(rows), _lists(total.reshape(len(rows), -1))], names=["row", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        total = _matrix(rows.column("sums").combine_chunks()).sum(axis=0, keepdims=True)
        return pa.table({"row": rows.column("row").slice(0, 1), "sums": _lists(total)})

    kind = "row int, sums array<double>"
    sums = labelled.select("statistics", "label", "fold").mapInArrow(partition_sums, kind).groupBy("row").applyInArrow(add, kind)
    table = sums.toArrow().sort_by("row")
    return _matrix(table.column("sums").combine_chunks()).reshape(FOLDS, FEATURES + 1, FEATURES + 2)


def _solve(sums: np.ndarray) -> np.ndarray:
    n = sums[-1, FEATURES]
    penalty = np.diag(np.append(np.full(FEATURES, RIDGE * max(n, 1) / FEATURES), 1e-9))
    return np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])


def fit(statistics: DataFrame, labels: DataFrame, seed: int = 7) -> Classifier:
    """Learn from all rows of ``labels`` (doc_id, quality 0 or 1) that have ``statistics`` (see ``document_statistics``)."""
    usable = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("label"))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")
    labelled = stored(statistics.join(usable, "doc_id").select("statistics", "label", fold.alias("fold")), "labelled-statistics")
    each = range(len(STATISTICS))
    row = labelled.agg(
        F.array(*[F.avg(F.col("statistics")[i]) for i in each]).alias("mean"),
        F.array(*[F.stddev_pop(F.col("statistics")[i]) for i in each]).alias("deviation"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    if not row["n"]:
        return _untrained(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)), seed)
    model = _untrained(np.array(row["mean"]), np.array(row["deviation"]), seed)
    sums = _equations(labelled, model)
    whole = sums.sum(axis=0)
    apart = np.stack([_solve(whole - part) for part in sums])

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (model.features(_matrix(batch.column(0))) * apart[batch.column(2).to_numpy()]).sum(axis=1)
            step = np.rint(np.clip(raw, LOW, HIGH) * STEPS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch.column(1)], names=["step", "label"])

    steps = labelled.select("statistics", "label", "fold").mapInArrow(raw_scores, "step int, label double")
    # At most STEPS * (HIGH - LOW) + 1 rows.
    held = steps.groupBy("step").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("good")).orderBy("step").toPandas()
    model.weights = _solve(whole)
    model.raw, model.share = held["step"].to_numpy() / STEPS, isotonic(held["n"].to_numpy(), held["good"].to_numpy())
    return model


def score(statistics: DataFrame, model: Classifier) -> DataFrame:
    """Per row of ``statistics``: doc_id and the chance, from 0 to 1, that the text is good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.scores(_matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    kind = statistics.schema["doc_id"].dataType.simpleString()
    return statistics.select("doc_id", "statistics").mapInArrow(run, f"doc_id {kind}, score double")
