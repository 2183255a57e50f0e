"""Word bigram model with interpolated modified Kneser-Ney smoothing.

Spark counts; the model is a folder of sorted arrays that workers map into
memory, so it may be larger than any worker's memory and is never copied to
one. Words are numbered by their place in the sorted word hashes. Pairs of
numbers are cut into shards by their first word. Counts are summed in each task
before they are shuffled.

Tokens are words with A-Z lower-cased; every text ends with an end token, which
also stands before the first word. Unknown words share one place in the
vocabulary. NULL and empty texts consist of the end token. Repeated rows count
as often as they occur.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.llm.hashing import mix, text_chunks, word_hashes
from martlane.runtime import scratch_dir

END = np.uint64(0)
# Added to every count of the unigram model that scores are compared with.
BASE_ADDED = 0.1
WORD_SHARDS = 16
# Tokens per shard of pairs, about: one shard is merged in one task.
TOKENS_PER_SHARD = 1_000_000
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token hashes of runs of texts, each text closed by END, and where the texts begin."""
    for first, last, data, offsets in text_chunks(texts, 1 << 19):
        words, at = word_hashes(data, offsets)
        words[words == END] = 1
        yield np.insert(words, at[1:], END), at + np.arange(last - first + 1)


def totals(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``values`` by key, in key order. Needs at least one key."""
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(values, first).astype(values.dtype)


def narrow(n: np.ndarray) -> np.ndarray:
    """The same counts in as few bytes as the largest one needs."""
    return n.astype(np.min_scalar_type(n.max()))


def discounts(seen: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts of counts 0, 1, 2 and 3 or more, from how many entries have counts 1 to 4."""
    ones, twos, threes, fours = seen.tolist()
    if not (ones and twos and threes):
        return np.array([0, 0.5, 0.75, 0.9])  # too little text to estimate them
    y = ones / (ones + 2 * twos)
    found = [0, 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes]
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.8])


@dataclass
class Model:
    """Corpus totals, and the folder of arrays; each worker maps an array when it first needs it."""

    folder: str
    tokens: int
    starts: np.ndarray  # number of the first word of each word shard, then the vocabulary's size
    pair_shards: int = 0
    pair_discounts: np.ndarray | None = None
    word_discounts: np.ndarray | None = None
    continuations: int = 0
    backoff: float = 0.0
    opened: dict[str, np.ndarray] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"opened": {}}

    @property
    def vocabulary(self) -> int:
        return int(self.starts[-1])

    def save(self, name: str, array: np.ndarray) -> None:
        """Write an array whole or not at all, so a repeated task may replace it safely."""
        part = f"{self.folder}/.{name}-{os.urandom(8).hex()}.npy"
        np.save(part, array)
        os.replace(part, f"{self.folder}/{name}.npy")

    def array(self, name: str) -> np.ndarray:
        if name not in self.opened:
            self.opened[name] = np.load(f"{self.folder}/{name}.npy", mmap_mode="r")
        return self.opened[name]

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Numbers of sorted word hashes; unknown words have the number after the last."""
        out = np.full(len(words), self.vocabulary, dtype=np.uint64)
        cuts = np.searchsorted(words >> np.uint64(60), np.arange(WORD_SHARDS + 1, dtype=np.uint64))
        for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b and self.starts[shard] < self.starts[shard + 1]:
                stored = self.array(f"words-{shard}")
                place = np.minimum(np.searchsorted(stored, words[a:b]), len(stored) - 1)
                known = stored[place] == words[a:b]
                out[a:b][known] = self.starts[shard] + place[known]
        return out

    def by_number(self, name: str, numbers: np.ndarray) -> np.ndarray:
        """Values of word numbers in ascending order; 0 for unknown words."""
        out = np.zeros(len(numbers), dtype=np.int64)
        cuts = np.searchsorted(numbers, self.starts.astype(np.uint64))
        for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                out[a:b] = self.array(f"{name}-{shard}")[numbers[a:b].astype(np.int64) - self.starts[shard]]
        return out

    def shard_of(self, first: np.ndarray) -> np.ndarray:
        return mix(first) % np.uint64(self.pair_shards)


def shared_folder(df: DataFrame) -> str:
    """A new folder in the cluster's shared scratch space, as a path that workers can map files from."""
    url = urlparse(scratch_dir(df.sparkSession, "language-model"))
    if url.scheme not in ("", "file"):
        raise ValueError("the model's arrays are mapped into memory: spark.checkpoint.dir must be a mounted shared folder")
    os.makedirs(url.path)
    return url.path


def _arrays(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray] | None:
    table = [b for b in batches if b.num_rows]
    return [c.to_numpy() for c in pa.Table.from_batches(table).columns] if table else None


def train(docs: DataFrame, folder: str | None = None) -> Model:
    """Count the texts of ``docs`` and write the model's arrays to ``folder``, by default a new shared one."""
    texts = docs.select("text")
    model = Model(folder or shared_folder(docs), 0, np.zeros(WORD_SHARDS + 1, np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(words, return_counts=True) for words, _ in tokens(batch.column(0))]
            if found:
                words, n = totals(*map(np.concatenate, zip(*found, strict=True)))
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if columns := _arrays(batches):
            words, n = totals(columns[1].view(np.uint64), columns[2])
            shards = (words >> np.uint64(60)).astype(int)
            for shard in np.unique(shards).tolist():
                own = shards == shard
                model.save(f"words-{shard}", words[own])
                model.save(f"counts-{shard}", n[own])
                yield pa.RecordBatch.from_pydict({"shard": [shard], "words": [int(own.sum())], "tokens": [int(n[own].sum())]})

    counted = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    shard = F.shiftrightunsigned("word", 60).alias("shard")
    written = counted.select(shard, "word", "n").repartition(WORD_SHARDS, "shard").mapInArrow(write, "shard long, words long, tokens long")
    for r in written.collect():
        model.starts[r["shard"] + 1] = r["words"]
        model.tokens += r["tokens"]
    model.starts = np.cumsum(model.starts)
    model.pair_shards = max(16, model.tokens // TOKENS_PER_SHARD)
    _train_pairs(texts, model)
    return model


def _train_pairs(texts: DataFrame, model: Model) -> None:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packed pairs and their counts by shard, about two million tokens at a time."""

        def packed() -> pa.RecordBatch:
            pairs, n = totals(np.concatenate(held), np.ones(sum(map(len, held)), np.uint32))
            shard = model.shard_of(pairs >> _HALF)
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(model.pair_shards + 1, dtype=np.uint64))
            pairs, n = pairs[order], n[order]
            used = np.flatnonzero(np.diff(cuts))
            parts = [(cuts[s], cuts[s + 1]) for s in used]
            columns = [pa.array(used), *(pa.array([x[a:b].tobytes() for a, b in parts], pa.binary()) for x in (pairs, narrow(n)))]
            return pa.RecordBatch.from_arrays(columns, names=["shard", "pairs", "n"])

        held: list[np.ndarray] = []
        for batch in batches:
            for words, _ in tokens(batch.column(0)):
                distinct, place = np.unique(words, return_inverse=True)
                numbers = model.numbers(distinct)[place]
                before = np.append(model.numbers(np.array([END])), numbers[:-1])
                held.append(before << _HALF | numbers)
                if sum(map(len, held)) > 2_000_000:
                    yield packed()
                    held = []
        if held:
            yield packed()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write each shard's pairs; return how many different words stand before each word, and counts of counts."""
        parts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for shard, pairs, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                pairs = np.frombuffer(pairs, np.uint64)
                parts.setdefault(shard, []).append((pairs, np.frombuffer(n, f"u{len(n) // len(pairs)}").astype(np.uint64)))
        for shard in sorted(parts):
            pairs, n = totals(*map(np.concatenate, zip(*parts.pop(shard), strict=True)))
            model.save(f"pairs-{shard}", pairs)
            model.save(f"pair-counts-{shard}", narrow(n))
            # How many successors each first word has once, twice and more often.
            first, at = np.unique(pairs >> _HALF, return_index=True)
            model.save(f"firsts-{shard}", first)
            often = np.stack([np.add.reduceat(x.astype(np.int32), at) for x in (n == 1, n == 2, n > 2)], axis=1)
            model.save(f"successors-{shard}", often)
            second, before = np.unique(pairs & _LOW, return_counts=True)
            # Counts of counts travel as the negative numbers -1 to -4.
            number = np.append(second.astype(np.int64), [-1, -2, -3, -4])
            yield pa.RecordBatch.from_arrays(
                [pa.array(number), pa.array(np.append(before, [(n == k).sum() for k in (1, 2, 3, 4)]))], names=["number", "n"]
            )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write how many different words stand before each word, and return counts of these counts."""
        if columns := _arrays(batches):
            shards, number, n = columns
            for shard in np.unique(shards).tolist():
                own = shards == shard
                seen = n[own]
                if shard >= 0:
                    before = np.zeros(model.starts[shard + 1] - model.starts[shard], np.int64)
                    before[number[own] - model.starts[shard]] = n[own]
                    model.save(f"before-{shard}", before)
                    seen = np.array([(before == k).sum() for k in (1, 2, 3, 4)] + [(before > 2).sum(), before.sum()])
                else:
                    seen = seen[np.argsort(-number[own])]
                yield pa.RecordBatch.from_pydict({"shard": [shard], "seen": [seen.tolist()]})

    counted = texts.mapInArrow(count, "shard long, pairs binary, n binary").repartition(model.pair_shards, "shard")
    before = counted.mapInArrow(merge, "number long, n long").groupBy("number").agg(F.sum("n").alias("n"))
    shard = sum(((F.col("number") >= int(start)).cast("long") for start in model.starts[:-1]), F.lit(-1).cast("long"))
    written = before.select(shard.alias("shard"), "number", "n").repartition(WORD_SHARDS, "shard")
    seen = {r["shard"]: np.array(r["seen"]) for r in written.mapInArrow(write, "shard long, seen array<long>").collect()}
    model.pair_discounts = discounts(seen.pop(-1, np.zeros(4, np.int64)))
    ones, twos, threes, fours, more, model.continuations = sum(seen.values(), np.zeros(6, np.int64)).tolist()
    model.word_discounts = discounts(np.array([ones, twos, threes, fours]))
    model.backoff = float(model.word_discounts[1:] @ [ones, twos, more]) / max(model.continuations, 1)


def token_scores(model: Model, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token of a run of texts: its count, and its log10 probability by the baseline and by the model."""
    distinct, place = np.unique(words, return_inverse=True)
    second = model.numbers(distinct)[place]
    numbers, place = np.unique(second, return_inverse=True)
    count = model.by_number("counts", numbers)
    before = model.by_number("before", numbers)
    base = np.log10((count + BASE_ADDED) / (model.tokens + BASE_ADDED * (model.vocabulary + 1)))
    spread = model.backoff / (model.vocabulary + 1) if model.continuations else 1 / (model.vocabulary + 1)
    lower = (before - model.word_discounts[np.minimum(before, 3)]) / max(model.continuations, 1) + spread

    end = model.numbers(np.array([END]))
    pairs, pair_place = np.unique(np.append(end, second[:-1]) << _HALF | second, return_inverse=True)
    first = pairs >> _HALF
    seen = np.zeros(len(pairs), np.int64)
    often = np.zeros((len(pairs), 3), np.int64)
    shard = model.shard_of(first) if model.tokens else first
    shard[first == model.vocabulary] = model.pair_shards  # nothing is known to follow an unknown word
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(model.pair_shards + 1, dtype=np.uint64))
    for s in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[s] : cuts[s + 1]]
        stored = model.array(f"pairs-{s}")
        at = np.minimum(np.searchsorted(stored, pairs[own]), len(stored) - 1)
        seen[own] = np.where(stored[at] == pairs[own], model.array(f"pair-counts-{s}")[at], 0)
        often[own] = model.array(f"successors-{s}")[np.searchsorted(model.array(f"firsts-{s}"), first[own])]
    # A word has as many successors as occurrences.
    firsts, first_place = np.unique(first, return_inverse=True)
    uses = np.maximum(model.by_number("counts", firsts)[first_place], 1)
    weight = np.where(first < model.vocabulary, often @ model.pair_discounts[1:] / uses, 1.0)
    own_share = (seen - model.pair_discounts[np.minimum(seen, 3)]) / uses
    share = own_share + weight * lower[np.searchsorted(numbers, pairs & _LOW)]
    return count[place], base[place], np.log10(share)[pair_place]


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs``: doc_id, tokens, known tokens, and log10 probabilities of the text by baseline and model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for words, at in tokens(batch.column(1)):
                count, base, share = token_scores(model, words)
                sums = [np.add.reduceat(x, at[:-1]) for x in ((count > 0).astype(np.int64), base, share)]
                parts.append([np.diff(at), *sums])
            if parts:
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    )
