"""Distributed ranking helpers.

An unpartitioned window moves all rows into one task. ``running_total`` gives the
same result in parallel: rows are sorted into ranges, each range adds up its own,
and the totals of the ranges ahead, one row per range, are added. Counting rows by
value first (``count_strictly_ahead``) keeps rows with equal values, however many,
out of any one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, order: list[Column], amount: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over this row and all rows that sort before it.

    ``order`` must tell any two rows apart. With ``F.lit(1)`` as amount the result is
    the row number. The sorted rows are checkpointed, as their ranges must not change afterwards.
    """
    ranged = df.orderBy(*order).withColumn("_range", F.spark_partition_id()).withColumn("_amount", amount).checkpoint()
    totals = ranged.groupBy("_range").agg(F.sum("_amount").alias("_total"))
    # One row per range: a bounded frame, ordered without partitioning.
    ahead = totals.select("_range", (F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")).alias("_ahead"))
    within = F.sum("_amount").over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return (
        ranged.withColumn("_within", within)
        .join(F.broadcast(ahead), "_range")
        .withColumn(out, F.col("_ahead") + F.col("_within"))
        .drop("_range", "_amount", "_within", "_ahead")
    )


def count_strictly_ahead(df: DataFrame, measure: str, descending: bool, out: str) -> DataFrame:
    """Add ``out``: the number of rows whose ``measure`` sorts strictly before this row's.

    With ``descending`` the rows ahead are those with a larger value, else
    those with a smaller one; NULL measures are not expected.
    """
    values = df.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    order = F.desc(measure) if descending else F.asc(measure)
    ranked = running_total(values, [order], F.col("_n"), "_upto")
    return df.join(ranked.select(measure, (F.col("_upto") - F.col("_n")).cast("long").alias(out)), measure).select(*df.columns, out)
