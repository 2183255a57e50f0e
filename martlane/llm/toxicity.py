"""Toxicity scores from a small recurrent network.

A text is cut into overlapping windows of words. Each word enters as the sum of
a word vector and vectors of its first and last characters (both hashed), so
inflected and unseen forms of a word resemble it. A gated recurrent network
reads a window in both directions, attention pools its states, and a logistic
output scores the pooled state. A text's score is that of its worst window.

Labels hold for whole texts while few of a toxic text's windows are toxic.
Training therefore alternates: the current network picks each text's worst
window, and learns from the picked ones.

NULL, empty and blank texts are scored as one empty window. Rows are scored one
by one, so repeated rows get equal scores and other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.llm.hashing import mix, prefix_sums, span_hashes, text_chunks, word_spans

WINDOW = 32
STRIDE = 24
HASHED = 1 << 14
INPUTS = 16
STATES = 12
# Bytes of a word's start and end that are hashed beside the whole word.
STARTS = (3, 4, 5, 6, 7, 8)
ENDS = (3, 5)
# The network learns from about this many texts of each label at most.
SAMPLE_PER_LABEL = 1500
# Passes over the training texts: at least so many, and more of a small sample until it has had enough updates.
PASSES = 14
UPDATES = 500
TEXTS_PER_UPDATE = 32
# How much more a toxic text weighs in training; most labelled texts are clean.
TOXIC_WEIGHT = 3.0
BATCH = 4096

Weights = dict[str, np.ndarray]


def text_windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: features of the distinct words, windows of word numbers, and each text's first window.

    Word number 0 stands for no word.
    """
    for _, _, data, offsets in text_chunks(texts):
        starts, ends, first = word_spans(data, offsets)
        sums = prefix_sums(data, lowered=True)
        whole = mix(span_hashes(sums, starts, ends))
        _, one, number = np.unique(whole, return_index=True, return_inverse=True)
        a, b = starts[one], ends[one]
        parts = [whole[one]]
        parts += [mix(span_hashes(sums, a, np.minimum(a + n, b)) + np.uint64(n)) for n in STARTS]
        parts += [mix(span_hashes(sums, np.maximum(b - n, a), b) + np.uint64(100 + n)) for n in ENDS]
        features = np.stack([p % np.uint64(HASHED) for p in parts], axis=1).astype(np.int32)
        words = np.diff(first)
        windows = np.maximum(1, -(-(words - WINDOW) // STRIDE) + 1)
        opening = np.concatenate([[0], np.cumsum(windows)])
        owner = np.repeat(np.arange(len(words)), windows)
        at = (np.arange(opening[-1]) - opening[owner]) * STRIDE
        place = at[:, None] + np.arange(WINDOW)
        inside = place < words[owner, None]
        numbers = np.zeros(place.shape, dtype=np.int32)
        numbers[inside] = number[(place + first[owner, None])[inside]] + 1
        yield features, numbers, opening


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def initial_weights(seed: int = 5) -> Weights:
    rng = np.random.default_rng(seed)

    def near_zero(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    weights = {"vectors": near_zero(HASHED, INPUTS, scale=0.1), "attend": near_zero(2 * STATES, scale=0.1)}
    weights |= {"out": near_zero(2 * STATES, scale=0.3), "bias": np.zeros(1, np.float32)}
    for side in ("ahead", "back"):
        weights[f"{side}_in"] = near_zero(INPUTS, 3 * STATES, scale=INPUTS**-0.5)
        weights[f"{side}_state"] = near_zero(STATES, 3 * STATES, scale=STATES**-0.5)
        weights[f"{side}_bias"] = np.zeros(3 * STATES, np.float32)
    return weights


def _read(projected: np.ndarray, numbers: np.ndarray, state_weights: np.ndarray, steps: range, trace: list | None) -> np.ndarray:
    """States of one direction, (window, place, state). ``projected``: gate inputs of each word number."""
    h = np.zeros((len(numbers), STATES), np.float32)
    states = np.empty((len(numbers), WINDOW, STATES), np.float32)
    for t in steps:
        x = projected[numbers[:, t]]
        u = h @ state_weights
        gates = _sigmoid(x[:, : 2 * STATES] + u[:, : 2 * STATES])
        keep, reset = gates[:, :STATES], gates[:, STATES:]
        new = np.tanh(x[:, 2 * STATES :] + reset * u[:, 2 * STATES :])
        if trace is not None:
            trace.append((t, h, keep, reset, new, u[:, 2 * STATES :]))
        h = new + keep * (h - new)
        states[:, t] = h
    return states


def _word_vectors(weights: Weights, features: np.ndarray) -> np.ndarray:
    vectors = np.zeros((len(features) + 1, INPUTS), np.float32)
    for column in features.T:
        vectors[1:] += weights["vectors"][column]
    return vectors


def score_windows(weights: Weights, features: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Log-odds of each window."""
    vectors = _word_vectors(weights, features)
    projected = {s: vectors @ weights[f"{s}_in"] + weights[f"{s}_bias"] for s in ("ahead", "back")}
    out = np.empty(len(numbers), np.float32)
    for a in range(0, len(numbers), BATCH):
        part = numbers[a : a + BATCH]
        out[a : a + BATCH] = _pool(weights, _both_ways(weights, projected, part, {}), part)[0]
    return out


def _both_ways(weights: Weights, projected: dict[str, np.ndarray], numbers: np.ndarray, traces: dict[str, list | None]) -> np.ndarray:
    orders = {"ahead": range(WINDOW), "back": range(WINDOW - 1, -1, -1)}
    sides = [_read(projected[s], numbers, weights[f"{s}_state"], o, traces.get(s)) for s, o in orders.items()]
    return np.concatenate(sides, axis=2)


def _pool(weights: Weights, states: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds, attention and pooled states of windows."""
    attention = states @ weights["attend"]
    attention = np.where(numbers > 0, attention, np.float32(-30))
    attention = np.exp(attention - attention.max(axis=1, keepdims=True))
    attention /= attention.sum(axis=1, keepdims=True)
    pooled = np.einsum("wt,wts->ws", attention, states)
    return pooled @ weights["out"] + weights["bias"][0], attention, pooled


def gradients(weights: Weights, features: np.ndarray, numbers: np.ndarray, labels: np.ndarray) -> Weights:
    """Gradients of the mean weighted logistic loss of windows, by back-propagation through both directions."""
    vectors = _word_vectors(weights, features)
    projected = {s: vectors @ weights[f"{s}_in"] + weights[f"{s}_bias"] for s in ("ahead", "back")}
    traces: dict[str, list | None] = {"ahead": [], "back": []}
    states = _both_ways(weights, projected, numbers, traces)
    odds, attention, pooled = _pool(weights, states, numbers)
    d_odds = ((_sigmoid(odds) - labels) * np.where(labels > 0, TOXIC_WEIGHT, 1) / len(labels)).astype(np.float32)
    grads = {"out": d_odds @ pooled, "bias": d_odds.sum(keepdims=True)}
    d_pooled = d_odds[:, None] * weights["out"]
    d_attention = np.einsum("ws,wts->wt", d_pooled, states)
    d_score = attention * (d_attention - (attention * d_attention).sum(axis=1, keepdims=True))
    grads["attend"] = np.einsum("wt,wts->s", d_score, states)
    d_states = attention[:, :, None] * d_pooled[:, None, :] + d_score[:, :, None] * weights["attend"]
    d_vectors = np.zeros_like(vectors)
    for k, side in enumerate(("ahead", "back")):
        state_weights = weights[f"{side}_state"]
        d_projected = np.zeros_like(projected[side])
        d_state_weights = np.zeros_like(state_weights)
        d_h = np.zeros((len(numbers), STATES), np.float32)
        for t, h, keep, reset, new, u_new in reversed(traces[side]):
            d_h = d_h + d_states[:, t, k * STATES : (k + 1) * STATES]
            d_new = d_h * (1 - keep) * (1 - new * new)
            d_keep = d_h * (h - new) * keep * (1 - keep)
            d_reset = d_new * u_new * reset * (1 - reset)
            d_u = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            np.add.at(d_projected, numbers[:, t], np.concatenate([d_keep, d_reset, d_new], axis=1))
            d_state_weights += h.T @ d_u
            d_h = d_h * keep + d_u @ state_weights.T
        grads[f"{side}_state"] = d_state_weights
        grads[f"{side}_in"] = vectors.T @ d_projected
        grads[f"{side}_bias"] = d_projected.sum(axis=0)
        d_vectors += d_projected @ weights[f"{side}_in"].T
    grads["vectors"] = np.zeros_like(weights["vectors"])
    for column in features.T:
        np.add.at(grads["vectors"], column, d_vectors[1:])
    return grads


def train(texts: list[str], labels: np.ndarray, seed: int = 5) -> Weights:
    """Fit the network to whole texts and their labels (0 or 1), by Adam on each text's worst window."""
    rng = np.random.default_rng(seed)
    weights = initial_weights(seed)
    runs, at = [], 0
    for features, numbers, opening in text_windows(pa.array(texts, pa.large_string())):
        runs.append((features, numbers, opening, labels[at : at + len(opening) - 1]))
        at += len(opening) - 1
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    step = 0
    passes = max(PASSES, UPDATES * TEXTS_PER_UPDATE // max(1, len(texts)))
    for turn in range(passes):
        for r in rng.permutation(len(runs)):
            features, numbers, opening, own = runs[r]
            odds = score_windows(weights, features, numbers)
            if turn < passes // 7:  # the untrained network knows no worst window: take any
                odds = rng.random(len(odds))
            ranked = np.lexsort((odds, np.repeat(np.arange(len(own)), np.diff(opening))))
            worst = ranked[opening[1:] - 1]
            order = rng.permutation(len(own))
            for a in range(0, len(order), TEXTS_PER_UPDATE):
                chosen = order[a : a + TEXTS_PER_UPDATE]
                windows = numbers[worst[chosen]]
                used, local = np.unique(np.append(0, windows), return_inverse=True)
                grads = gradients(
                    weights, features[used[1:] - 1], local[1:].reshape(windows.shape), own[chosen].astype(np.float32)
                )
                step += 1
                rate = 0.01 * min(1.0, 3 * (1 - turn / passes))
                for k, g in grads.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    scale = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8
                    weights[k] -= (rate * mean[k] / (1 - 0.9**step) / scale).astype(np.float32)
    return weights


def fit(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Weights:
    """Learn from texts (doc_id, text) and ``labels`` (doc_id, toxic): about ``per_label`` of each label, or all if fewer."""
    usable = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("_labelled"), F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    picked = usable.sampleBy("toxic", {k: min(1.0, per_label / n) for k, n in sizes.items()}, seed=11)
    # The sample is bounded, so the texts need no shuffle.
    joined = docs.join(F.broadcast(picked), docs["doc_id"] == picked["_labelled"])
    rows = sorted((r["doc_id"], r["text"] or "", r["toxic"]) for r in joined.select("doc_id", "text", "toxic").collect())
    if not rows:
        return initial_weights()
    order = np.random.default_rng(3).permutation(len(rows))
    return train([rows[i][1] for i in order], np.array([rows[i][2] for i in order]))


def score(docs: DataFrame, weights: Weights) -> DataFrame:
    """Per row of ``docs``: doc_id and the toxicity of its whole text, from 0 to 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [
                np.maximum.reduceat(score_windows(weights, features, numbers), opening[:-1])
                for features, numbers, opening in text_windows(batch.column(1))
            ]
            if scores:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(_sigmoid(np.concatenate(scores)).astype(np.float64))], names=["doc_id", "score"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
