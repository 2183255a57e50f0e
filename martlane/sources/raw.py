"""Readers for the raw warehouse inputs.

Each raw table is one Parquet dataset named after the table under a source
folder. Schemas are declared, never inferred, so a column binds by name and a
type drift fails loudly instead of silently changing a metric.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martlane import schemas
from martlane.runtime import path_exists, sized_session


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw table as delivered."""
    return spark.read.schema(schemas.RAW[table]).parquet(table_path(source_dir, table))


# A task that compares, joins or groups rows holds them in memory.
ROWS_PER_TASK = 250_000


class Tables:
    """Lazy access to the raw and accepted versions of the six tables.

    DataFrames are built once per table and shared, so every job over a
    ``Tables`` refers to one plan per table and Spark can reuse its exchanges.
    Their session has shuffle partitions for all event rows together, if that is
    more than ``spark`` has; adaptive execution merges those that turn out small.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._raw: dict[str, DataFrame] = {}
        self._accepted: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = read_raw(self.session, self.source_dir, table)
        return self._raw[table]

    @cached_property
    def _event_rows(self) -> dict[str, int]:
        """Rows of the event tables that are there. Parquet keeps row counts beside the data, so no rows are read."""
        found = [t for t in schemas.FACTS if path_exists(self.spark, table_path(self.source_dir, t))]
        return {t: read_raw(self.spark, self.source_dir, t).count() for t in found}

    @cached_property
    def session(self) -> SparkSession:
        return sized_session(self.spark, -(-sum(self._event_rows.values()) // ROWS_PER_TASK))

    def accepted(self, table: str) -> DataFrame:
        """Rows that pass validation (see ``martlane.sources.quarantine``)."""
        from martlane.sources.quarantine import accepted_rows

        if table not in self._accepted:
            users = self.raw("shop_users") if table in schemas.FACTS else None
            products = self.raw("shop_products") if table in schemas.FACTS else None
            self._accepted[table] = accepted_rows(table, self.raw(table), users, products, self._tasks(table))
        return self._accepted[table]

    def _tasks(self, table: str) -> int | None:
        """How many tasks an event table needs if the session's shuffle partitions are too few for it."""
        if table not in schemas.FACTS:
            return None
        needed = -(-self._event_rows[table] // ROWS_PER_TASK)
        return needed if needed > int(self.spark.conf.get("spark.sql.shuffle.partitions")) else None
