"""Iterative graph operators on DataFrames.

Both run a fixed-point iteration as a chain of joins and aggregations and cut
the lineage with ``checkpoint()`` (into the cluster's ``spark.checkpoint.dir``)
every few rounds, so plans stay short and a lost executor recomputes at most
a few rounds from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class NotConvergedError(RuntimeError):
    """An iteration reached its limit of rounds before its result settled."""


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-6,
    max_iter: int = 400,
    check_every: int = 5,
) -> DataFrame:
    """Stationary scores of a random surfer over weighted directed ``edges(src, dst, weight)``.

    With probability ``damping`` the surfer follows an out-edge in proportion to
    its weight; otherwise, and always from a node without out-edges, it jumps
    to a node chosen uniformly. Nodes are the edge endpoints; scores sum to 1.

    With uniform jumps from nodes without out-edges, the scores are
    proportional to the solution of ``x = damping * P^T x + (1 - damping) / n``
    where ``P`` has empty rows for such nodes. Iterating that system needs no
    per-round total of the dangling mass, so each round is one join and one
    aggregation; scores are normalised once at the end. Iterates until no
    score changes by more than ``tol`` (relative) over ``check_every`` rounds;
    the error left is then of the same order, since scores converge
    geometrically. Raises ``NotConvergedError`` if that takes over ``max_iter`` rounds.
    """
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.checkpoint()
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    trans = (
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("weight").cast("double") / F.col("_out")).alias("p"))
        .checkpoint()
    )
    base = (1.0 - damping) / n
    # After the first round a node without in-edges always holds ``base``, so
    # each round keeps only nodes with in-edges: one join and one aggregation.
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    last_checked = ranks
    for i in range(1, max_iter + 1):
        ranks = (
            trans.join(ranks, trans["src"] == ranks["node"], "left")
            .groupBy(F.col("dst").alias("node"))
            .agg((F.lit(damping) * F.sum(F.coalesce(F.col("rank"), F.lit(base)) * F.col("p")) + F.lit(base)).alias("rank"))
        )
        if i % check_every == 0 or i == max_iter:
            ranks = ranks.checkpoint()
            delta = (
                ranks.join(last_checked.withColumnRenamed("rank", "_old"), "node")
                .agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")))
                .first()[0]
            )
            last_checked = ranks
            if delta is None or delta < tol:
                break
    else:
        raise NotConvergedError(f"scores still change by {delta:.2g} after {max_iter} rounds")
    full = nodes.join(ranks, "node", "left").select("node", F.coalesce("rank", F.lit(base)).alias("rank"))
    total = full.select(F.sum("rank")).scalar()
    return full.select("node", (F.col("rank") / total).alias("rank"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Components of a bipartite graph ``edges(left, right)``, labelled by their smallest ``left`` id.

    Each round, every ``right`` node takes the smallest label of its ``left``
    neighbours and every ``left`` node the smallest label of its ``right``
    neighbours; then each ``left`` node jumps to its label's own label
    (labels are ``left`` ids). The jump shortcuts long chains, so rounds grow
    with the logarithm of the component's diameter rather than the diameter.
    Labels only ever fall, so the rounds end; they stop when no label changes.
    Returns ``(left, label)``.
    """
    pairs = edges.select(left, right).distinct().checkpoint()
    labels = pairs.select(left).distinct().select(left, F.col(left).alias("label")).checkpoint()
    while True:
        right_labels = pairs.join(labels, left).groupBy(right).agg(F.min("label").alias("label"))
        proposed = pairs.join(right_labels, right).groupBy(left).agg(F.min("label").alias("_new"))
        stepped = labels.join(proposed, left, "left").select(
            left, F.least("label", F.coalesce("_new", F.col("label"))).alias("label")
        )
        hop = stepped.select(F.col(left).alias("_via"), F.col("label").alias("_hop"))
        new = (
            stepped.join(hop, stepped["label"] == hop["_via"], "left")
            .select(left, F.least("label", F.coalesce("_hop", F.col("label"))).alias("label"))
            .checkpoint()
        )
        changed = new.join(labels.withColumnRenamed("label", "_old"), left).where(F.col("label") != F.col("_old")).count()
        labels = new
        if changed == 0:
            return labels
