"""Unordered pairs of items that share a group, with large groups split into blocks.

Counting how often two products land in one basket needs every pair inside
every basket. A plain self-join on the basket key puts a whole basket in one
task, so one huge basket (a bulk buyer, a bot) costs that task k * k work
while the others idle. Here a group of ``k`` items is cut into
``ceil(k / block_size)`` blocks by a hash of the item; each item is copied
once per block of its group, and the join key is (group, block of the left
item, block of the right item). Every pair of the group still meets exactly
once, but no task compares more than about ``block_size`` by ``block_size``
items of one group, however large the group is. Groups of at most
``block_size`` items form a single block and join as a plain self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within_groups(items: DataFrame, group_cols: list[str], item: str, left: str, right: str, block_size: int = 1024) -> DataFrame:
    """All (group, left, right) with ``left < right`` for distinct items of one group.

    ``items`` must hold each (group, item) once and no NULL item. Group sizes
    are counted with a partial aggregation, so the count itself is safe for
    hot groups.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    sizes = items.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_items"))
    blocked = (
        items.select(*group_cols, item)
        .join(sizes, group_cols)
        .withColumn("_blocks", F.ceil(F.col("_items") / F.lit(block_size)).cast("int"))
        .withColumn("_block", F.pmod(F.xxhash64(F.col(item)), F.col("_blocks").cast("long")).cast("int"))
    )
    every_block = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    lhs = blocked.select(*group_cols, F.col(item).alias(left), F.col("_block").alias("_bl"), every_block.alias("_br"))
    rhs = blocked.select(*group_cols, F.col(item).alias(right), every_block.alias("_bl"), F.col("_block").alias("_br"))
    return lhs.join(rhs, [*group_cols, "_bl", "_br"]).where(F.col(left) < F.col(right)).select(*group_cols, left, right)
