"""Byte-level byte-pair encoding and decoding.

A text is cut by the split pattern; each piece (pre-token) is encoded on its
own. Most pieces are vocabulary entries themselves: a minimal perfect hash
finds them in one probe. The others are merged from single bytes, kept as a
linked list, with a heap that yields the lowest-ranked pair, leftmost first.

NULL texts encode like empty ones, to no ids. Rows are encoded one by one, so
repeated rows and extra columns pass through unchanged.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
# A worker remembers the ids of this many pieces (about 40 MB) before it starts afresh.
REMEMBERED_PIECES = 200_000

_MASK = (1 << 64) - 1
_SPREAD = 0x9E3779B97F4A7C15


def read_ranks(path: str) -> list[bytes]:
    """Vocabulary entries by rank, from lines of a base64 entry and its rank."""
    with open(path, "rb") as f:
        pairs = [line.split() for line in f if line.strip()]
    entries = [b""] * len(pairs)
    for entry, rank in pairs:
        entries[int(rank)] = base64.b64decode(entry)
    return entries


class PerfectHash:
    """Minimal perfect hash of a fixed set of byte strings: n keys, n slots, one probe.

    Keys fall into buckets; each bucket stores the displacement that sends all
    its keys to free slots. Buckets are placed largest first, and those of one
    key name their slot directly (as ``-slot - 1``).
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size // 4)
        hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], dtype=np.uint64)
        self.shifts = [0] * self.buckets
        self.slots = [-1] * self.size
        free = np.ones(self.size, dtype=bool)
        bucket_of = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket_of, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket_of[order])) + 1) if self.size else []
        spare: Iterator[int] = iter(())
        for members in sorted(groups, key=len, reverse=True):
            bucket = int(bucket_of[members[0]])
            if len(members) == 1:
                slot = next(spare, None)
                if slot is None:
                    spare = iter(np.flatnonzero(free).tolist())
                    slot = next(spare)
                self.shifts[bucket], places = -slot - 1, [slot]
            else:
                shift, places = self._displace(hashes[members], free)
                self.shifts[bucket] = shift
            free[places] = False
            for key, slot in zip(members.tolist(), places, strict=True):
                self.slots[slot] = key

    def _displace(self, hashes: np.ndarray, free: np.ndarray) -> tuple[int, list[int]]:
        first = 1
        while True:
            shifts = np.arange(first, first + 256, dtype=np.uint64)
            mixed = (hashes[None, :] ^ (shifts[:, None] * np.uint64(_SPREAD))) * np.uint64(0xBF58476D1CE4E5B9)
            places = ((mixed >> np.uint64(20)) % np.uint64(self.size)).astype(np.int64)
            ordered = np.sort(places, axis=1)
            good = free[places].all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
            if good.any():
                i = int(np.argmax(good))
                return first + i, places[i].tolist()
            first += 256

    def find(self, key: bytes) -> int:
        """The only index that ``key`` can have; the caller compares the entry there."""
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[h % self.buckets]
        if shift < 0:
            return self.slots[-shift - 1]
        mixed = ((h ^ (shift * _SPREAD & _MASK)) * 0xBF58476D1CE4E5B9) & _MASK
        return self.slots[(mixed >> 20) % self.size]


class Encoder(dict):
    """Maps pieces to their ids, packed as little-endian 32-bit integers; remembers recent ones."""

    def __init__(self, entries: list[bytes], pattern: str = SPLIT_PATTERN, table: PerfectHash | None = None):
        super().__init__()
        self.entries = entries
        self.table = table or PerfectHash(entries)
        self.ranks = {entry: rank for rank, entry in enumerate(entries)}
        self.split = regex.compile(pattern).findall

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        rank = self.table.find(raw)
        ids = [rank] if self.entries[rank] == raw else self.merge(raw)
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        packed = self[piece] = np.array(ids, dtype="<u4").tobytes()
        return packed

    def merge(self, raw: bytes) -> list[int]:
        """Ids of a piece that is no vocabulary entry."""
        n, ranks = len(raw), self.ranks
        end = list(range(1, n + 1))  # end[i]: where the part that starts at i ends; 0 once it is absorbed
        before = list(range(-1, n - 1))
        heap = [(ranks[raw[i : i + 2]], i, i + 2) for i in range(n - 1) if raw[i : i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, left, stop = heapq.heappop(heap)
            right = end[left]
            if not right or right >= n or end[right] != stop:
                continue  # one of the two parts has changed since
            end[left], end[right] = stop, 0
            if stop < n:
                before[stop] = left
                if (joined := raw[left : end[stop]]) in ranks:
                    heapq.heappush(heap, (ranks[joined], left, end[stop]))
            if (prev := before[left]) >= 0 and (joined := raw[prev:stop]) in ranks:
                heapq.heappush(heap, (ranks[joined], prev, stop))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[raw[at : end[at]]])
            at = end[at]
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, packed."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.entries.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode_documents(docs: DataFrame, path: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (packed little-endian 32-bit ids) and ``decoded`` (the bytes they stand for).

    The vocabulary (fixed, under a few MB) travels with the tasks, so executors
    need no copy of the file.
    """
    entries = read_ranks(path or ranks_path())
    table = PerfectHash(entries)
    kept = [f for f in docs.schema.fields if f.name not in ("token_ids", "decoded")]
    schema = T.StructType([*kept, T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())])
    names = [f.name for f in kept]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(entries, table=table)
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                ids = [encoder.encode(t or "") for t in batch.column(names.index(text)).to_pylist()]
                columns = [*batch.columns, pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*names).mapInArrow(encode, schema)
