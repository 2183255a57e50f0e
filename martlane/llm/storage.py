"""Intermediate tables in the cluster's shared scratch folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.runtime import remove_own_dir, scratch_dir


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and return a reader of the copy.

    Later steps then neither recompute it nor depend on any one executor.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most ``rows`` rows at once to Python workers, for writes within this block whose rows are large."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Steps:
    """Intermediate tables of one run that are removed as soon as the next step has been stored.

    Parquet holds a group of rows in memory while writing and while reading, and looks at its
    size only after 100 rows. ``rows_together`` limits the rows of a group, for rows of megabytes.
    """

    def __init__(self, spark: SparkSession, name: str, rows_together: int | None = None):
        self.spark, self.folder, self.steps = spark, scratch_dir(spark, name), 0
        self.options = {"parquet.block.row.count.limit": rows_together} if rows_together else {}

    def next(self, df: DataFrame) -> DataFrame:
        """Store ``df``, remove the table before it, and return a reader of the new one."""
        self.steps += 1
        path = f"{self.folder}/{self.steps}"
        df.write.options(**self.options).parquet(path)
        remove_own_dir(self.spark, f"{self.folder}/{self.steps - 1}")
        return self.spark.read.schema(df.schema).parquet(path)

    def done(self) -> None:
        remove_own_dir(self.spark, self.folder)


def sent_if_small(table: DataFrame, rows: int) -> DataFrame:
    """``table`` marked for sending to every executor if it has at most ``rows`` rows, else as it is.

    Counting reads the table, so it should be a stored or otherwise cheap one.
    """
    return F.broadcast(table) if table.count() <= rows else table
