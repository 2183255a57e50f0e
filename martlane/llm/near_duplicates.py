"""Near-duplicate documents by bottom-k sketches.

A document's set holds the hashes of its distinct word shingles; its sketch
keeps the smallest ``SKETCH`` of them (one hash function). Documents with equal
sets are one class from the start, so large groups of copies cost one row.
Inverted lists of retained values bring together classes that may be similar,
the sketch of the union estimates their similarity, and candidates are
confirmed by exact Jaccard similarity on their full sets.

Common shingles make long lists of documents that have little else in common.
Two sketches that overlap in ``t`` values share one of their ``size - t + 1``
rarest values, so only those are listed; a common value is listed only for
documents that consist of common values. No list is capped.

Links within a list or a candidate group are followed by expanding one member
at a time against those not reached yet, so a group of n similar documents
takes about n comparisons per expanded member and never lists all its pairs.
Lists and groups too large for one task are dealt out in parts. Some members go
to every part, which joins up what is similar; the members that are still apart
from the rest of their group then visit all of its parts.

NULL, empty and blank texts have no shingles: they form no links and are kept.
Repeated rows are copies of one another. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.llm.hashing import shingle_hashes, text_chunks, word_hashes
from martlane.llm.storage import sent_if_small, stored
from martlane.operators.graph import connected_components

WIDTH = 5
PERCENT = 80
SKETCH = 32
# A similar pair's sketches share 80 % of their union's on average. Of long texts
# with exactly that similarity, two pairs in ten million fall below 40 %.
LEAST_OVERLAP = 0.4
LEAST_ESTIMATE = 0.4
# Ids of candidate documents up to this many rows (about 16 MB) are sent to every executor.
BROADCAST_ROWS = 1_000_000
# A list or group with more members or more hashes than this is dealt out in parts.
PART_MEMBERS = 2_000
PART_HASHES = 1_000_000
# About so many members of a divided group go to every part from the start.
SHARED_MEMBERS = 16


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for first, last, data, offsets in text_chunks(texts):
        words, at = word_hashes(data, offsets)
        for i in range(last - first):
            found = np.sort(shingle_hashes(words[at[i] : at[i + 1]], width))
            yield found[np.flatnonzero(np.diff(found, prepend=~found[:1]))] if len(found) else found


def sketches(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document: doc_id, n_shingles, set_key (digest of the set) and sketch (smallest hashes, ascending)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                sizes, keys, smallest = [], [], []
                for s in shingle_sets(batch.column(1), width):
                    sizes.append(len(s))
                    keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                    smallest.append(s[:SKETCH].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(smallest, pa.binary())],
                    names=["doc_id", "n_shingles", "set_key", "sketch"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    return rows.mapInArrow(sketch, "doc_id long, n_shingles long, set_key binary, sketch binary")


def follow_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Label 0..n-1 by component. ``linked(i, others)`` tells which of ``others`` link with i."""
    labels = np.arange(n)
    rest = np.arange(n)
    while len(rest):
        root, rest, front = rest[0], rest[1:], [rest[0]]
        while front and len(rest):
            hits = linked(int(front.pop()), rest)
            labels[rest[hits]] = root
            front += rest[hits].tolist()
            rest = rest[~hits]
    return labels


def linked_rows(ids: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Each document that has a link, with the first document of its component."""
    grouped = np.bincount(labels, minlength=len(ids))[labels] > 1
    return pa.RecordBatch.from_arrays([pa.array(ids[grouped]), pa.array(ids[labels[grouped]])], names=["doc_id", "near"])


def _by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Runs of rows with equal first column, from batches sorted by it."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                if pending and pending[0].column(0)[0].as_py() != keys[a]:
                    yield pending[0].column(0)[0].as_py(), pa.Table.from_batches(pending)
                    pending = []
                pending.append(batch.slice(a, b - a))
    if pending:
        yield pending[0].column(0)[0].as_py(), pa.Table.from_batches(pending)


def _estimated_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part of an inverted list (part, doc_id, sketch): every linked document with its group's first document."""
    for _, rows in _by_group(batches):
        ids = rows.column("doc_id").to_numpy()
        if len(ids) < 2:
            continue
        kept = [np.frombuffer(s, dtype=np.uint64) for s in rows.column("sketch").to_pylist()]
        size = np.array([len(s) for s in kept])
        table = np.full((len(kept), SKETCH), np.uint64(2**64 - 1))
        for i, s in enumerate(kept):
            table[i, : len(s)] = s
        place = np.arange(SKETCH)

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            own, rows_ = kept[i], table[others]
            at = np.searchsorted(own, rows_)
            common = (own[np.minimum(at, len(own) - 1)] == rows_) & (place < size[others, None])
            seen = np.cumsum(common, axis=1)
            # A common value's place in the union of the two sketches.
            retained = common & (at + place + 2 - seen <= SKETCH)
            union = np.minimum(SKETCH, len(own) + size[others] - seen[:, -1])
            return retained.sum(axis=1) >= LEAST_ESTIMATE * union

        yield linked_rows(ids, follow_links(len(ids), similar))


def _confirm(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each part of a candidate group (part, doc_id, text): documents with the first document of their exact component."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_group(batches):
            rows = rows.combine_chunks()
            ids = rows.column("doc_id").to_numpy()
            sets = list(shingle_sets(rows.column("text").combine_chunks(), width))
            size = np.array([len(s) for s in sets])
            values, codes = np.unique(np.concatenate(sets), return_inverse=True)
            first = np.concatenate([[0], np.cumsum(size)])
            marked = np.zeros(len(values), dtype=bool)
            part = {"docs": np.arange(len(ids)), "codes": codes, "size": size}

            def similar(i: int, others: np.ndarray) -> np.ndarray:
                if len(others) != len(part["docs"]):  # drop the sets of documents reached since
                    held = np.isin(part["docs"], others, assume_unique=True)
                    part["codes"] = part["codes"][np.repeat(held, part["size"])]
                    part["docs"], part["size"] = others, size[others]
                own = codes[first[i] : first[i + 1]]
                marked[own] = True
                common = np.add.reduceat(marked[part["codes"]].astype(np.int64), np.cumsum(part["size"]) - part["size"])
                marked[own] = False
                return 100 * common >= percent * (len(own) + part["size"] - common)

            yield linked_rows(ids, follow_links(len(ids), similar))

    return confirm


def _links(
    members: DataFrame, contents: DataFrame, compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
) -> DataFrame:
    """Components of the documents that ``compare`` links within groups, as (doc_id, label).

    ``members`` (group, doc_id, size) is a stored table, with the number of
    hashes of each document as its size; ``contents`` (doc_id and one more
    column) is what ``compare`` reads. Two members of a group are compared in
    some task unless other members have linked them already. No task gets much
    more than two parts of a group.
    """

    # Members come in one order everywhere and the first ones are shared, so that parts and
    # overlapping groups name the same first document and few distinct links remain.
    order = F.xxhash64("doc_id", F.lit(1))

    def compared(placed: DataFrame) -> DataFrame:
        rows = contents.join(sent_if_small(placed, BROADCAST_ROWS), "doc_id").select("part", "doc_id", *[c for c in contents.columns if c != "doc_id"])
        return rows.repartition("part").sortWithinPartitions("part", order).mapInArrow(compare, "doc_id long, near long")

    def parts(n: str, size: str) -> Column:
        return F.greatest(F.ceil(F.col(n) / PART_MEMBERS), F.ceil(F.col(size) / PART_HASHES)).cast("int")

    def bucket(seed: int, n: Column) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), n).cast("int")

    totals = members.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("hashes"))
    large = stored(totals.withColumn("parts", parts("n", "hashes")).where("parts > 1"), "divided-groups")
    if large.isEmpty():
        return connected_components(compared(members.select(F.col("group").alias("part"), "doc_id")), "doc_id", "near")

    every = F.sequence(F.lit(0), F.col("parts") - 1)
    divided = sent_if_small(large, BROADCAST_ROWS)
    shared = order.cast("double") < (2 * SHARED_MEMBERS / F.col("n") - 1) * 2.0**63
    at = F.when(F.col("parts").isNull(), F.array(F.lit(0))).when(shared, every).otherwise(F.array(bucket(0, F.col("parts"))))
    placed = members.join(divided, "group", "left").select("group", "doc_id", F.explode(at).alias("at"))
    edges = stored(compared(placed.select(F.xxhash64("group", "at").alias("part"), "doc_id")), "links")
    labels = connected_components(edges, "doc_id", "near")

    # The largest component of each divided group stays where it is; it can only grow. All others visit it.
    inside = stored(members.join(divided, "group").select("group", "doc_id", "size", "parts"), "divided-members")

    def labelled(labels: DataFrame) -> DataFrame:
        return inside.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))

    by_label = labelled(labels).groupBy("group", "label").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("hashes"), F.min("doc_id").alias("member")
    )
    main = by_label.groupBy("group").agg(
        F.max(F.struct("n", "hashes", "member")).alias("main"), F.sum("n").alias("n"), F.sum("hashes").alias("hashes")
    )
    main = main.select(
        "group", F.col("main.member").alias("member"), (F.col("n") - F.col("main.n")).alias("n"), (F.col("hashes") - F.col("main.hashes")).alias("hashes")
    )
    main = sent_if_small(stored(main.where("n > 0").withColumn("visits", parts("n", "hashes")), "main-components"), BROADCAST_ROWS)
    last = main.agg(F.max("visits")).first()[0] or 0
    start, stop = 0, 1
    while start < last:
        now = labelled(labels).join(main.select("group", "member", "visits"), "group")
        of_main = now.where("doc_id = member").select("group", F.col("label").alias("main_label"))
        visit = bucket(2, F.col("visits"))
        apart = now.join(of_main, "group").where(F.col("label") != F.col("main_label")).withColumn("visit", visit)
        apart = stored(apart.where(F.col("visit").between(start, stop - 1)).select("group", "doc_id", "parts", "visit"), "visitors")
        visits = apart.select("group", "visit").distinct()
        hosts = inside.join(visits, "group").select("group", "doc_id", bucket(0, F.col("parts")).alias("at"), "visit")
        guests = apart.select("group", "doc_id", F.explode(every).alias("at"), "visit")
        placed = hosts.union(guests).distinct().select(F.xxhash64("group", "at", "visit").alias("part"), "doc_id")
        edges = edges.union(stored(compared(placed), "links"))
        labels = connected_components(edges, "doc_id", "near")
        start, stop = stop, 2 * stop + 1
    return labels


def components(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id.

    Documents are linked when 100 times the common shingles reach ``percent``
    times the united ones; component_id is the smallest doc_id reachable.
    """
    sketched = stored(sketches(docs, width), "sketches")
    classes = stored(
        sketched.where("n_shingles > 0").groupBy("set_key").agg(
            F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n_shingles")
        ),
        "sketch-classes",
    )

    # Retained values that more than one class has, by class, rarest first.
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [np.frombuffer(s, dtype=np.int64) for s in batch.column(1).to_pylist()]
            if kept:
                sizes = [len(s) for s in kept]
                owner = pa.array(np.repeat(batch.column(0).to_numpy(), sizes))
                yield pa.RecordBatch.from_arrays(
                    [owner, pa.array(np.concatenate(kept)), pa.array(np.repeat(sizes, sizes), pa.int32())],
                    names=["doc_id", "value", "size"],
                )

    values = classes.select("doc_id", "sketch").mapInArrow(spread, "doc_id long, value long, size int")
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("frequency")).where("frequency > 1")
    by_class = values.join(shared, "value").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("frequency", "value"))).alias("common"), F.first("size").alias("size")
    )
    # The values that no other class has are rarer still and take up places first.
    places = F.size("common") - F.ceil(F.col("size") * F.lit(LEAST_OVERLAP)).cast("int") + 1
    listed = by_class.where(places > 0).where("doc_id is not null").select("doc_id", "size", F.explode(F.slice("common", F.lit(1), places)).alias("entry"))
    listed = listed.select(F.col("entry.value").alias("group"), "doc_id", "size")
    lists = stored(listed, "sketch-lists")
    near = _links(lists, classes.select("doc_id", "sketch"), _estimated_groups)
    sizes = classes.groupBy("doc_id").agg(F.sum("n_shingles").alias("size"))
    groups = stored(near.withColumnRenamed("label", "group").join(sizes, "doc_id"), "candidate-groups")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    confirmed = _links(groups, texts, _confirm(width, percent))
    of_class = (
        classes.select("set_key", "doc_id")
        .join(confirmed, "doc_id", "left")
        .select("set_key", F.coalesce("label", "doc_id").alias("component_id"))
    )
    found = sketched.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    return found.join(of_class, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, columns unchanged.

    Rows that share a doc_id stay or go together.
    """
    dropped = components(docs).where("doc_id != component_id").select(F.col("doc_id").alias("_dropped"))
    dropped = sent_if_small(stored(dropped, "near-duplicates"), BROADCAST_ROWS)
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
