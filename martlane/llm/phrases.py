"""Phrases of a language: runs of words that occur together more often than their parts suggest.

Set-oriented mining: an occurrence relation holds, for every place where a
frequent phrase starts, the place and the phrase. It is kept in runs of texts,
sorted by place, so merging it with itself at neighbouring places gives all
candidates that are one word longer. Spark counts these over all runs, and only
occurrences of frequent groups are carried to the next length.

A phrase lies within one piece of a text (see ``PIECE_ENDS``); A-Z are lower-cased.
NULL and empty texts hold no words, a NULL language is counted as ``und``.
Repeated rows count each time. Other columns play no part. Scores are exact integers.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.llm.storage import Steps, rows_per_batch, stored

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
LONGEST = 5
# Bytes of text in one run of the occurrence relation.
RUN_BYTES = 1 << 22
RUNS_PER_BATCH = 2
# Up to so many frequent groups (of some 30 bytes each) are sent to all workers.
FREQUENT_SENT = 1 << 20

_WORD, _BLANK, _END = range(3)
_KIND = np.zeros(256, np.uint8)
_KIND[list(BLANKS)] = _BLANK
_KIND[list(PIECE_ENDS)] = _END
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_CUT = re.compile(b"[" + re.escape(PIECE_ENDS) + b"]")

# A run of the relation: steps between the places where its phrases start, which of its groups each is, and the groups with their counts.
_RUN = "run long, lang string, steps binary, members binary, groups array<struct<{}, occurrences: long>>"
_WORDS = _RUN.format("word: string")
_PAIRS = _RUN.format("head: long, tail: long")


def word_occurrences(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """Places and words of a text; neighbours within a piece have neighbouring places, other words don't."""
    data = np.frombuffer(text, np.uint8)
    kind = _KIND[data]
    inside = kind == _WORD
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    places = np.arange(len(starts)) + np.cumsum(kind == _END)[starts]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = _LOWER[data[inside]]
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return places.astype(np.int32), words


def _parts(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of about RUN_BYTES that end where a piece ends."""
    at = 0
    while len(text) - at > RUN_BYTES and (end := _CUT.search(text, at + RUN_BYTES)):
        yield text[at : end.start()]
        at = end.end()
    yield text[at:]


def packed(numbers: np.ndarray) -> bytes:
    """Numbers of up to 32 bits, compressed after putting their first bytes together, then their second ones, and so on."""
    planes = np.ascontiguousarray(numbers.astype(np.int32).view(np.uint8).reshape(-1, 4).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The numbers given to ``packed``."""
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=4 * n, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view(np.int32).ravel()


def _run(number: int, lang: str, places: np.ndarray, members: np.ndarray, groups: list[pa.Array], names: list[str]) -> pa.RecordBatch:
    """One run of the relation as a row."""
    counts = np.bincount(members, minlength=len(groups[0])).astype(np.int64)
    fields = pa.StructArray.from_arrays([*groups, pa.array(counts)], names=[*names, "occurrences"])
    return pa.RecordBatch.from_arrays(
        [
            pa.array([number], pa.int64()),
            pa.array([lang], pa.string()),
            pa.array([packed(np.diff(places, prepend=0))], pa.binary()),
            pa.array([packed(members)], pa.binary()),
            pa.ListArray.from_arrays(pa.array([0, len(fields)], pa.int32()), fields),
        ],
        names=["run", "lang", "steps", "members", "groups"],
    )


def _words_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The relation of single words from rows (lang, text)."""
    number = TaskContext.get().partitionId() << 32
    held: dict[str, list[bytes]] = defaultdict(list)
    size = 0

    def runs() -> Iterator[pa.RecordBatch]:
        nonlocal number
        for lang, texts in held.items():
            places, words = word_occurrences(b"\n".join(texts))
            if len(words):
                coded = words.dictionary_encode()
                yield _run(number, lang, places, coded.indices.to_numpy(), [coded.dictionary.cast(pa.string())], ["word"])
                number += 1

    for batch in batches:
        langs = batch.column(0).to_pylist()
        for lang, text in zip(langs, batch.column(1).cast(pa.binary()), strict=True):
            for part in _parts(text.as_py() or b""):
                held[lang].append(part)
                size += len(part)
                if size > RUN_BYTES:
                    yield from runs()
                    held.clear()
                    size = 0
    yield from runs()


def _longer_run(batch: pa.RecordBatch, row: int, member: np.ndarray, phrase: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Merge the run in ``row`` (run, lang, steps, members) with itself at neighbouring places.

    ``member`` names its frequent members and ``phrase`` their numbers; the others are left out first.
    """
    run, lang = (batch.column(c)[row].as_py() for c in (0, 1))
    steps, members = (unpacked(batch.column(c)[row].as_py()) for c in (2, 3))
    which = np.full(members.max() + 1, -1, np.int32)
    which[member] = np.arange(len(member))
    found = which[members]
    places, found = np.cumsum(steps)[found >= 0], found[found >= 0].astype(np.int64)
    next_to = np.flatnonzero(np.diff(places) == 1)
    if len(next_to):
        pairs, members = np.unique(found[next_to] * len(member) + found[next_to + 1], return_inverse=True)
        groups = [pa.array(phrase[pairs // len(member)]), pa.array(phrase[pairs % len(member)])]
        yield _run(run, lang, places[next_to], members, groups, ["head", "tail"])


def _keys(columns: list[pa.Array]) -> pa.Array:
    """One value for each group: its word, or its head and tail side by side."""
    if len(columns) == 1:
        return columns[0]
    pairs = np.stack([c.to_numpy() for c in columns], axis=1)
    return pa.Array.from_buffers(pa.binary(16), len(pairs), [None, pa.py_buffer(np.ascontiguousarray(pairs))])


def _groups(relation: DataFrame) -> DataFrame:
    """The groups of all runs as rows: run, lang, member, the group's own columns and its occurrences."""
    return relation.select("run", "lang", F.posexplode("groups").alias("member", "_group")).select("run", "lang", "member", "_group.*")


def _frequent(relation: DataFrame, key: list[str], least: int) -> DataFrame:
    """Groups (``key``) with at least ``least`` occurrences over all runs, numbered by ``phrase``; stored, so that the numbers stay."""
    counted = _groups(relation).groupBy(*key).agg(F.sum("occurrences").alias("a")).where(F.col("a") >= least)
    # Row of the partition before number of the partition (below 2**20): numbers stay small, so pairs of them pack well.
    place = F.monotonically_increasing_id()
    number = F.shiftleft(place.bitwiseAND((1 << 33) - 1), 20).bitwiseOR(F.shiftright(place, 33))
    return stored(counted.withColumn("phrase", number), "phrases")


def _longer(relation: DataFrame, key: list[str], frequent: DataFrame) -> DataFrame:
    """Candidates one word longer than the frequent groups of ``relation``.

    Up to FREQUENT_SENT frequent groups are sent to all workers; more are joined with the groups of the runs.
    """
    run = relation.select("run", "lang", "steps", "members", "groups")
    if frequent.count() <= FREQUENT_SENT:
        return run.mapInArrow(_semi_join_with(_sets_by_language(frequent, key)), _PAIRS)
    known = _groups(relation).join(frequent.select(*key, "phrase"), key)
    known = known.groupBy("run").agg(F.collect_list(F.struct("member", "phrase")).alias("frequent"))

    def longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = batch.column(4)[row].values
                yield from _longer_run(batch, row, *(found.field(c).to_numpy() for c in (0, 1)))

    return run.drop("groups").join(known, "run").select("run", "lang", "steps", "members", "frequent").mapInArrow(longer, _PAIRS)


def _sets_by_language(frequent: DataFrame, key: list[str]) -> Broadcast:
    """Keys and numbers of the frequent groups of each language."""
    key = [k for k in key if k != "lang"]
    table = frequent.select("lang", "phrase", *key).toArrow()
    sets = {}
    for lang in table.column("lang").unique().to_pylist():
        own = table.filter(pc.equal(table.column("lang"), lang)).combine_chunks()
        sets[lang] = _keys([own.column(k).combine_chunks() for k in key]), own.column("phrase").to_numpy()
    return frequent.sparkSession.sparkContext.broadcast(sets)


def _semi_join_with(sets: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                groups = batch.column(4)[row].values
                keys, phrases = sets.value.get(batch.column(1)[row].as_py(), (None, None))
                if keys is not None:
                    found = pc.index_in(_keys(groups.flatten()[:-1]), value_set=keys)
                    member = np.flatnonzero(found.is_valid())
                    yield from _longer_run(batch, row, member, phrases[found.drop_null().to_numpy()])

    return longer


def _described(frequent: DataFrame, shorter: DataFrame) -> DataFrame:
    """Add words, and the counts of all shorter beginnings and endings, to pairs of phrases of the length before."""
    head = shorter.select("lang", F.col("phrase").alias("head"), F.col("words").alias("_h"), F.col("a").alias("_ha"), F.col("heads").alias("_hh"))
    tail = shorter.select(F.col("phrase").alias("tail"), F.col("words").alias("_t"), F.col("a").alias("_ta"), F.col("tails").alias("_tt"))
    return frequent.join(head, "head").join(tail, "tail").select(
        "lang", "phrase", "head", "tail", "a",
        F.concat("_h", F.slice("_t", -1, 1)).alias("words"),
        F.concat("_hh", F.array("_ha")).alias("heads"),
        F.concat("_tt", F.array("_ta")).alias("tails"),
    )


def _weakest_cut(length: int) -> Column:
    """The cut (score, words before it, l, r) of a phrase where its parts explain it best."""

    def whole(c: Column) -> Column:
        return c.cast("decimal(38,0)")

    def cut(k: int) -> Column:
        left, right = F.col("heads")[k - 1], F.col("tails")[length - k - 1]
        over, under = whole(F.col("a")) * whole(F.col("n")) * 1000, whole(left) * whole(right)
        # The remainder is exact, so the division is too.
        score = ((over - over % under) / under).cast("long")
        return F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))

    return F.least(*[cut(k) for k in range(1, length)]) if length > 2 else cut(1)


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (lang, text): lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``n`` all words of the language. Cutting the phrase
    in two parts with counts l and r gives floor(1000 * a * n / (l * r)); the
    lowest score counts. Phrases of 2 to LONGEST words that occur at least
    ``least`` times compete, except those that only ever occur inside one longer such phrase.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    runs = Steps(docs.sparkSession, "occurrences", rows_together=RUNS_PER_BATCH)
    relation, key = runs.next(texts.mapInArrow(_words_of_runs, _WORDS)), ["lang", "word"]
    totals = _groups(relation).groupBy("lang").agg(F.sum("occurrences").alias("n"))
    totals = stored(totals, "words-per-language")
    known = _frequent(relation, key, least).select(
        "lang", "word", "phrase", "a", F.array("word").alias("words"),
        F.array().cast("array<long>").alias("heads"), F.array().cast("array<long>").alias("tails"),
    )
    found = []
    for length in range(2, LONGEST + 1):
        with rows_per_batch(docs.sparkSession, RUNS_PER_BATCH):
            relation, key = runs.next(_longer(relation, key, known)), ["head", "tail"]
        known = stored(_described(_frequent(relation, key, least), known), "phrases")
        found.append(known.join(totals, "lang").withColumn("cut", _weakest_cut(length)))
    runs.done()
    return _ranked(_lasting(found), top)


def _lasting(found: list[DataFrame]) -> DataFrame:
    """Phrases of all lengths without those that a longer one with equally many occurrences contains."""
    kept = []
    for phrases, longer in zip(found, [*found[1:], None], strict=True):
        if longer is not None:
            # One more word is enough: whatever is between two phrases with equal counts has that count too.
            around = longer.select(F.explode(F.array("head", "tail")).alias("phrase"), F.col("a").alias("_a"))
            phrases = phrases.join(around.groupBy("phrase").agg(F.max("_a").alias("_a")), "phrase", "left")
            phrases = phrases.where(F.col("_a").isNull() | (F.col("_a") < F.col("a"))).drop("_a")
        kept.append(phrases.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
    return reduce(DataFrame.unionByName, kept)


def _ranked(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` of each language; parts of a language are cut down first, so that no task gets all of it."""
    parts = int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    first = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
