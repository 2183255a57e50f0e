"""Whitening of embeddings with an exact covariance.

Entries are taken as whole numbers (256ths, rounded down). Each distinct vector
counts once in the fit. The sums of products of any two dimensions come from bit
planes: a dimension's numbers, shifted to start at zero, are cut into bits, the
same bit of 64 rows is packed into one word, and the bits that two planes have in
common are counted. Weighted by their powers of two, the counts give the sums
exactly, whatever the number of rows or their order. Only the matrix of sums,
whose size depends on the dimensions alone, reaches the driver.

Rows whose vector is NULL, empty or of another length than most, or that hold a
NULL or non-finite entry, are left out. Repeated rows all get a result. Other
columns of the input play no part. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.llm.storage import stored

STEPS = 256
# Rows whose planes are compared at once.
BLOCK_ROWS = 1 << 15
# Products of planes with a joint weight of 2**HIGH or more are added up apart, so that both sums fit 38 digits.
HIGH = 60
# Components whose variance is below this share of the largest are noise of the arithmetic.
LEAST_SHARE = 1e-12


@dataclass
class Whitening:
    """Exact sums of the fit (``rows`` distinct vectors) and the components of their covariance."""

    rows: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray


def whole_vectors(table: DataFrame, vector: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """The usable rows of ``table``: columns ``keep`` and the vector as whole numbers, ``x``."""
    entries = F.col(vector).cast("array<double>")
    usable = F.coalesce(F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))
    x = F.transform(entries, lambda c: F.floor(c * STEPS) + 0)
    rows = table.where(usable & (F.size(vector) > 0)).select(*keep, x.alias("x"))
    lengths = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).head()
    return rows.where(F.size("x") == lengths["n"]) if lengths else rows


def bit_planes(x: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Planes of a block of non-negative numbers (row, dimension): for each dimension its ``widths`` lowest bits, packed over rows."""
    padded = np.zeros((-(-len(x) // 64) * 64, x.shape[1]), np.uint64)
    padded[: len(x)] = x
    planes = [(padded[:, i] >> np.uint64(b)) & np.uint64(1) for i, w in enumerate(widths) for b in range(w)]
    bits = np.array(planes, dtype=np.uint8).reshape(len(planes), -1)
    return np.packbits(bits, axis=1).view(np.uint64)


def plane_products(planes: np.ndarray) -> np.ndarray:
    """How many rows each two planes have in common."""
    out = np.empty((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        out[i, i:] = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
        out[i:, i] = out[i, i:]
    return out


def _scatter(fit: DataFrame, lows: list[int], widths: np.ndarray) -> list[list[int]]:
    """Exact sums of products of every two dimensions of ``fit``, each shifted by its entry of ``lows``."""
    owner = np.repeat(np.arange(len(widths)), widths)
    bit = np.concatenate([np.arange(w) for w in widths]).astype(np.int64) if len(owner) else owner
    least = np.array(lows, dtype=np.int64)
    if not len(owner):  # all rows are equal
        return [[0] * len(widths) for _ in widths]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(owner), len(owner)), np.int64)
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            # The difference may pass 63 bits but not 64.
            shifted = x.view(np.uint64) - least.view(np.uint64)
            for at in range(0, len(x), BLOCK_ROWS):
                total += plane_products(bit_planes(shifted[at : at + BLOCK_ROWS], widths))
        first, second = np.nonzero(np.triu(total))
        keys = np.stack([owner[first], owner[second], bit[first] + bit[second], np.where(first == second, 1, 2)])
        counts = total[first, second]
        # Two planes of one dimension meet in both orders.
        counts = np.where(keys[0] == keys[1], counts * keys[3], counts)
        names, which = np.unique(keys[:3], axis=1, return_inverse=True)
        sums = np.zeros(names.shape[1], np.int64)
        np.add.at(sums, which.ravel(), counts)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*names.astype(np.int32), sums)], names=["i", "j", "weight", "rows"])

    counts = fit.select("x").mapInArrow(count, "i int, j int, weight int, rows long")
    counts = counts.groupBy("i", "j", "weight").agg(F.sum("rows").alias("rows"))

    powers = F.array(*[F.lit(str(1 << w)).cast("decimal(38,0)") for w in range(2 * 64 - HIGH)])

    def part(condition: Column, less: int) -> Column:
        return F.sum(F.when(condition, F.col("rows").cast("decimal(38,0)") * F.get(powers, F.col("weight") - less)).otherwise(0))

    high = F.col("weight") >= HIGH
    sums = counts.groupBy("i", "j").agg(part(~high, 0).alias("low"), part(high, HIGH).alias("high")).collect()
    out = [[0] * len(widths) for _ in widths]
    for r in sums:
        out[r["i"]][r["j"]] = out[r["j"]][r["i"]] = int(r["low"]) + (int(r["high"]) << HIGH)
    return out


def fit(vectors: DataFrame) -> tuple[Whitening | None, DataFrame]:
    """Whitening of the distinct vectors among ``vectors`` (x), and the stored table of those; None if there are none."""
    distinct = stored(vectors.groupBy("x").agg(F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    entries = distinct.select(F.posexplode("x").alias("i", "c"))
    total = F.sum(F.col("c").cast("decimal(38,0)"))
    stats = entries.groupBy("i").agg(F.min("c").alias("low"), F.max("c").alias("high"), total.alias("total"), F.count("c").alias("n"))
    stats = sorted(stats.collect(), key=lambda r: r["i"])
    if not stats:
        return None, distinct
    n, lows, totals = stats[0]["n"], [r["low"] for r in stats], [int(r["total"]) for r in stats]
    widths = np.array([(r["high"] - r["low"]).bit_length() for r in stats])
    shifted = _scatter(distinct, lows, widths)
    rest = [t - n * low for t, low in zip(totals, lows, strict=True)]
    # Shifts cancel in n * sum(xy) - sum(x) * sum(y); the division of two whole numbers is the only rounding.
    covariance = np.array([[(n * xy - rest[i] * rest[j]) / (n * n) for j, xy in enumerate(row)] for i, row in enumerate(shifted)])
    variances, components = np.linalg.eigh(covariance)
    variances, components = variances[::-1], components[:, ::-1]
    real = variances > LEAST_SHARE * max(variances[0], 0)
    trace = np.trace(covariance)
    return Whitening(n, totals, variances[real], components[:, real], variances[real] / trace if trace else variances[real]), distinct


def whiten(vectors: DataFrame, model: Whitening, components: int) -> DataFrame:
    """Add ``whitened`` to ``vectors``: each ``x``, centred, along the first components, in units of their deviation."""
    used = slice(0, components)
    mean = np.array([s / model.rows for s in model.sums])
    scale = model.components[:, used] / np.sqrt(model.variances[used])
    names = [c for c in vectors.columns if c != "x"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(batch.num_columns - 1).flatten().to_numpy().reshape(batch.num_rows, -1)
            values = (x - mean) @ scale
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), max(values.shape[1], 1)) if values.size else None
            lists = lists.cast(pa.list_(pa.float64())) if lists is not None else pa.array([[]] * len(x), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*names, "x", "whitened"])

    ordered = vectors.select(*names, "x")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema)
    return ordered.mapInArrow(project, f"{fields}, whitened array<double>")


def identity_error(distinct: DataFrame, model: Whitening, components: int) -> float:
    """Largest absolute difference between the covariance of the whitened vectors of the fit and the identity."""
    k = min(components, len(model.variances))
    white = whiten(distinct.select("x"), model, components)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    if not pairs:
        return 0.0
    row = white.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(row, pairs, strict=True))


def deviation(x: str, model: Whitening) -> Column:
    """Exact sum over the dimensions of (rows * x - total) squared, a whole number of up to 38 digits."""
    whole = "decimal(38,0)"
    totals = F.array(*[F.lit(str(s)).cast(whole) for s in model.sums])
    parts = F.zip_with(x, totals, lambda c, s: (c.cast(whole) * F.lit(model.rows).cast(whole) - s).cast(whole))
    return F.aggregate(parts, F.lit(0).cast(whole), lambda total, d: (total + (d * d).cast(whole)).cast(whole))
