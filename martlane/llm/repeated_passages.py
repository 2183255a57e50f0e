"""Remove long passages that occur more than once, within a document or across documents.

Every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere
is removed. Finding these strings is a suffix sort that stops at depth
``LENGTH``, by most-significant-digit passes, where a digit is a block of
``DIGIT`` bytes (compared by 64-bit hash):

1. The first pass sorts by one digit per suffix that is chosen by content: of
   the blocks in its first ``LENGTH`` bytes, the one with the smallest hash.
   Equal strings choose equal blocks, and neighbouring suffixes share theirs,
   so about one block in fifty is shuffled. Suffixes whose block occurs once
   are done.
2. The rest are dealt out by that block, as slices of text, and sorted digit by
   digit; a suffix leaves when it is alone in its group. Suffixes that are
   still grouped at depth ``LENGTH`` are exactly the repeated strings.

Blocks that occur twice are remembered in a bitmap of fixed size. Where it
errs, it lets a suffix through to the second step, never the reverse.

A block can stand in very many places: in a notice that a third of the
documents carry, or in one text that says the same word all along. Equal slices
are therefore settled where they are read, and one of them is sent. Where a
block still has too many slices for one task, its suffixes are compared by the
hash of their first ``LENGTH`` bytes: they are counted before they are
shuffled, and the counts are joined back.

Documents are judged on the input, so all copies of a passage go. NULL texts
are empty; rows without a doc_id keep their text. Repeated rows are copies of each other and lose what they share;
rows that share a doc_id but not a text should get ids of their own first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlane.llm.hashing import mix, prefix_sums, rolling_hashes, span_hashes, text_chunks
from martlane.llm.storage import stored

LENGTH = 200
DIGIT = 100
# Bits of the map of blocks that occur twice: 8 MB on every executor, whatever the input.
MAP_BITS = 26
# Blocks with more slices than this are compared by hash instead of in one task. Sorting as many takes a task about
# 300 MB: 12 MB of slices, 8 bytes of hash for each of their bytes, and the suffixes in them.
COMMON_BLOCK = 50_000
# Removed runs up to this many (about 32 MB) are sent to every executor; more are joined by shuffling.
BROADCAST_RUNS = 1_000_000
# Bytes that are hashed or sorted at a time.
PART_BYTES = 1 << 19

_PLACE_BITS = np.uint64(22)
_PLACES = np.uint64((1 << 22) - 1)


def _digit_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all blocks of DIGIT bytes, by start; a part at a time, so that little memory is held."""
    hashes = np.empty(max(len(data) - DIGIT + 1, 0), dtype=np.uint64)
    for at in range(0, len(hashes), PART_BYTES):
        part = data[at : at + PART_BYTES + DIGIT - 1]
        hashes[at : at + PART_BYTES] = mix(rolling_hashes(prefix_sums(part), DIGIT))
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks read in both directions."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def chosen_blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The chosen block of every suffix of at least LENGTH bytes in a run of texts.

    Yields arrays of runs of neighbouring suffixes that share a block at one
    place: first start, number of starts, hash of the block, hash of all bytes
    that the suffixes are compared by.
    """
    step = min(PART_BYTES, int(_PLACES) - LENGTH)
    for base in range(0, max(len(data) - LENGTH + 1, 0), step):
        part = data[base : base + step + LENGTH - 1]
        sums = prefix_sums(part)
        hashes = mix(rolling_hashes(sums, DIGIT))
        places = np.arange(len(hashes), dtype=np.uint64)
        least = _sliding_minimum(hashes & ~_PLACES | places, LENGTH - DIGIT + 1) & _PLACES
        starts = np.arange(base, base + len(least))
        owner = np.searchsorted(offsets, starts, side="right") - 1
        whole = starts + LENGTH <= offsets[owner + 1]
        starts, least = starts[whole], least[whole].astype(np.int64)
        if not len(starts):
            continue
        first = np.flatnonzero((np.diff(least, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
        counts, starts = np.diff(first, append=len(starts)), starts[first]
        slices = mix(span_hashes(sums, starts - base, starts - base + counts - 1 + LENGTH))
        yield starts, counts, hashes[least[first]], slices


def _block_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column(0), PART_BYTES):
            for _, _, blocks, slices in chosen_blocks(data, offsets):
                found, places = np.unique(blocks, return_counts=True)
                _, one_of_each = np.unique(slices, return_index=True)
                _, different = np.unique(blocks[one_of_each], return_counts=True)
                columns = [found.view(np.int64), places.astype(np.int32), different.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["block", "places", "slices"])


def _maps_of(counts: DataFrame, common: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the low bits of blocks: those in two places or more, and those with more than ``common`` slices.

    They are gathered as at most 2**(MAP_BITS - 6) rows.
    """
    low = F.col("block").bitwiseAND((1 << MAP_BITS) - 1)
    bit = F.expr("shiftleft(1L, cast(low & 63 as int))")
    words = counts.where("places > 1").select(low.alias("low"), "slices")
    words = words.select(F.expr("low div 64").alias("word"), bit.alias("bit"), "slices")
    rows = words.groupBy("word").agg(
        F.bit_or("bit").alias("repeated"), F.bit_or(F.when(F.col("slices") > common, F.col("bit")).otherwise(0)).alias("common")
    ).toArrow()
    maps = np.zeros((2, 1 << (MAP_BITS - 6)), dtype=np.int64)
    for bits, name in zip(maps, ("repeated", "common"), strict=True):
        bits[rows.column("word").to_numpy()] = rows.column(name).to_numpy()
    return maps[0], maps[1]


def _in_map(bitmap: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    low = blocks & np.uint64((1 << MAP_BITS) - 1)
    return (bitmap.view(np.uint64)[(low >> np.uint64(6)).astype(np.int64)] >> (low & np.uint64(63))) & np.uint64(1) == 1


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Slices of ``data`` as a binary column."""
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])])


def repeated_groups(digits: list[np.ndarray]) -> np.ndarray:
    """Which rows equal another row in all digits: passes from the first digit on, over the rows still grouped."""
    rest = np.arange(len(digits[0]))
    group = np.zeros(len(rest), dtype=np.uint64)
    for digit in digits:
        group = mix(group + np.uint64(1)) ^ digit[rest]
        order = np.argsort(group)
        same = np.diff(group[order]) == 0
        grouped = np.zeros(len(order), dtype=bool)
        grouped[order[1:][same]] = True
        grouped[order[:-1][same]] = True
        rest, group = rest[grouped], group[grouped]
    out = np.zeros(len(digits[0]), dtype=bool)
    out[rest] = True
    return out


def _sort_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the repeated strings among slices (block, doc_id, start, stop, slice) that are sorted by block.

    Rows with a stop are ranges that are known to be repeated, and pass through.
    """

    def sort(table: pa.Table) -> pa.RecordBatch:
        slices = table.column("slice").combine_chunks()
        _, offsets, data = slices.buffers()
        offsets = np.frombuffer(offsets, np.int32)[slices.offset : slices.offset + len(slices) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        offsets -= offsets[0]
        count = np.diff(offsets) - LENGTH + 1
        owner = np.repeat(np.arange(len(count)), count)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        at = offsets[owner] + within
        hashes = _digit_hashes(data)
        hits = np.flatnonzero(repeated_groups([hashes[at + d] for d in range(0, LENGTH, DIGIT)]))
        first = np.flatnonzero((np.diff(owner[hits], prepend=-1) != 0) | (np.diff(within[hits], prepend=-2) != 1))
        size = np.diff(first, append=len(hits))
        rows, place = owner[hits[first]], within[hits[first]]
        start = table.column("start").to_numpy()[rows] + place
        return pa.RecordBatch.from_arrays(
            [table.column("doc_id").combine_chunks().take(pa.array(rows)), pa.array(start), pa.array(start + size - 1 + LENGTH)],
            names=["doc_id", "start", "stop"],
        )

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        known = batch.column("stop").is_valid()
        yield batch.filter(known).select(["doc_id", "start", "stop"])
        batch = batch.filter(pc.invert(known))
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        if size > PART_BYTES:  # sort what is complete; the last block may go on
            table = pa.Table.from_batches(held)
            blocks = table.column("block").to_numpy()
            cut = int(np.searchsorted(blocks, blocks[-1]))
            if cut:
                yield sort(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
                size = sum(b.nbytes for b in held)
    if held:
        yield sort(pa.Table.from_batches(held))


def repeated_passages(docs: DataFrame, common: int = COMMON_BLOCK) -> DataFrame:
    """Byte ranges (doc_id, start, stop) of ``docs`` that repeated strings cover; ranges may overlap.

    Blocks with more than ``common`` slices are compared by hash; the result doesn't depend on it.
    """
    places = docs.select("text").mapInArrow(_block_counts, "block long, places int, slices int")
    repeated, frequent = _maps_of(places.groupBy("block").agg(F.sum("places").alias("places"), F.sum("slices").alias("slices")), common)
    maps = docs.sparkSession.sparkContext.broadcast((repeated, frequent))

    def runs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Runs of suffixes whose block is repeated: bytes, first start, number of starts, block, hash of the slice, row, start of the text."""
        for row, _, data, offsets in text_chunks(batch.column(1), PART_BYTES):
            for found in chosen_blocks(data, offsets):
                kept = _in_map(maps.value[0], found[2])
                starts, counts, blocks, hashes = (x[kept] for x in found)
                owner = np.searchsorted(offsets, starts, side="right") - 1
                yield data, starts, counts, blocks, hashes, row + owner, offsets[owner]

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["block", "doc_id", "start", "stop", "slice"]
        for batch in batches:
            for data, starts, counts, blocks, hashes, rows, begins in runs(batch):
                _, one, which, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                one = one[~_in_map(maps.value[1], blocks[one])]
                columns = [
                    pa.array(blocks[one].view(np.int64)),
                    batch.column(0).take(pa.array(rows[one])),
                    pa.array((starts - begins)[one]),
                    pa.nulls(len(one), pa.int64()),
                    _gather(data, starts[one], counts[one] + LENGTH - 1),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)
                # Slices that are equal within this run of texts: join their ranges and deal them out evenly.
                equal = np.flatnonzero(n[which] > 1)
                if not len(equal):
                    continue
                start, stop, row = starts[equal], (starts + counts - 1 + LENGTH)[equal], rows[equal]
                first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (start[1:] > stop[:-1])]))
                last = np.append(first[1:], len(equal)) - 1
                begin = begins[equal][first]
                spread = mix(np.bitwise_xor.reduce(hashes) + start[first].astype(np.uint64))
                columns = [
                    pa.array(spread.view(np.int64)),
                    batch.column(0).take(pa.array(row[first])),
                    pa.array(start[first] - begin),
                    pa.array(stop[last] - begin),
                    pa.nulls(len(first), pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, starts, counts, blocks, hashes, rows, begins in runs(batch):
                _, one = np.unique(hashes, return_index=True)
                one = one[_in_map(maps.value[1], blocks[one])]
                if not len(one):
                    continue
                digits = _digit_hashes(data)
                counts = counts[one]
                run = np.repeat(one, counts)
                at = starts[run] + np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
                string = np.zeros(len(at), dtype=np.uint64)
                for digit in range(0, LENGTH, DIGIT):
                    string = mix(string + np.uint64(1)) ^ digits[at + digit]
                ids = batch.column(0).take(pa.array(rows[run]))
                columns = [pa.array(blocks[run].view(np.int64)), pa.array(string.view(np.int64)), ids, pa.array(at - begins[run])]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "string", "doc_id", "start"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    dealt = texts.mapInArrow(slices, f"block long, doc_id {kind}, start long, stop long, slice binary").repartition("block")
    found = dealt.sortWithinPartitions("block").mapInArrow(_sort_slices, f"doc_id {kind}, start long, stop long")
    if not frequent.any():
        return found
    strings = texts.mapInArrow(suffixes, f"block long, string long, doc_id {kind}, start long")
    twice = strings.groupBy("block", "string").count().where("count > 1")
    covered = strings.join(twice, ["block", "string"], "left_semi")
    return found.unionByName(covered.select("doc_id", "start", (F.col("start") + LENGTH).alias("stop")))


def _join_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ranges of each row (doc_id, starts, stops) that overlap or touch."""
    for batch in batches:
        joined = ([], [])
        for starts, stops in zip(batch.column(1), batch.column(2), strict=True):
            starts, stops = starts.values.to_numpy(), stops.values.to_numpy()
            order = np.argsort(starts)
            starts, reach = starts[order], np.maximum.accumulate(stops[order])
            apart = starts[1:] > reach[:-1]
            joined[0].append(starts[np.concatenate([[True], apart])])
            joined[1].append(reach[np.concatenate([apart, [True]])])
        lists = [pa.array(x, pa.list_(pa.int64())) for x in joined]
        yield pa.RecordBatch.from_arrays([batch.column(0), *lists], names=["_doc_id", "_starts", "_stops"])


def remove_repeated(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).

    With ``whole_characters``, a character that is partly covered goes entirely, so the rest is valid UTF-8.
    """
    ranges = repeated_passages(docs).groupBy("doc_id").agg(F.collect_list("start"), F.collect_list("stop"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    by_doc = stored(ranges.mapInArrow(_join_ranges, f"_doc_id {kind}, _starts array<long>, _stops array<long>"), "passages")
    if (by_doc.agg(F.sum(F.size("_starts"))).first()[0] or 0) <= BROADCAST_RUNS:
        by_doc = F.broadcast(by_doc)
    names = [c for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")]
    joined = docs.select(*names).join(by_doc, docs["doc_id"] == by_doc["_doc_id"], "left").select(*names, "_starts", "_stops")
    schema = T.StructType(
        [
            *joined.schema.fields[:-2],
            T.StructField("kept", T.BinaryType()),
            *[T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")],
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                kept, sizes, removed, spans = [], [], [], []
                columns = (batch.column(names.index("text")), batch.column(len(names)), batch.column(len(names) + 1))
                for text, starts, stops in zip(*columns, strict=True):
                    raw = (text.as_py() or "").encode()
                    sizes.append(len(raw))
                    if not starts.is_valid:
                        kept.append(raw)
                        removed.append(0)
                        spans.append(0)
                        continue
                    depth = np.zeros(len(raw) + 1, dtype=np.int64)
                    np.add.at(depth, np.minimum(starts.values.to_numpy(), len(raw)), 1)
                    np.add.at(depth, np.minimum(stops.values.to_numpy(), len(raw)), -1)
                    covered = np.cumsum(depth)[:-1] > 0
                    if whole_characters:
                        leads = np.flatnonzero(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)
                        covered = np.repeat(np.maximum.reduceat(covered, leads), np.diff(leads, append=len(raw)))
                    kept.append(np.frombuffer(raw, np.uint8)[~covered].tobytes())
                    removed.append(int(covered.sum()))
                    spans.append(int((np.diff(covered.astype(np.int8), prepend=0) == 1).sum()))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-2], pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                    names=schema.names,
                )

    return joined.mapInArrow(cut, schema)


def clean_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts and ``n_chars`` brought up to date, other columns unchanged."""
    # Columns of the caller that are named like the measures are put aside.
    aside = {c: f"_own_{c}" for c in docs.columns if c in ("kept", "n_bytes", "n_removed", "n_spans")}
    cut = remove_repeated(docs.withColumnsRenamed(aside), whole_characters=True)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.decode("kept", "UTF-8"))
    cut = cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])
