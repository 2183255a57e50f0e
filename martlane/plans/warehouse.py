"""The stored warehouse: folder layout and readers.

Layout under one root folder (shared storage on a cluster)::

    dimensions/{calendar_days,shop_products,shop_users}     replaced whole
    raw_data/{activity_logs,shop_transactions,clickstream}  partitioned by event_date and the batch that wrote them
    quarantine/rejected_rows/table_name=<table>            rejected rows with reason
    processed_data/daily_user_metrics                       partitioned by date_id
    aggregated_data/{daily_product_performance,daily_overall_metrics}

Fact tables carry ``event_date`` (the date of their event time) as a
partition column, so a day-range job reads only that range's folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlane import schemas
from martlane.operators.upsert import read_table
from martlane.runtime import folder_bytes, path_exists, sized_session

LAYERS = {
    "calendar_days": "dimensions",
    "shop_products": "dimensions",
    "shop_users": "dimensions",
    "activity_logs": "raw_data",
    "shop_transactions": "raw_data",
    "clickstream": "raw_data",
}


# Compressed Parquet of about as many event rows as one task should hold.
STORED_BYTES_PER_TASK = 12_000_000


class Warehouse:
    """Paths and readers of a stored warehouse rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def stored(cls, spark: SparkSession, root: str) -> Warehouse:
        """The warehouse at ``root`` in a session sized for what it holds."""
        return cls(sized_session(spark, -(-folder_bytes(spark, root) // STORED_BYTES_PER_TASK)), root)

    def path(self, table: str) -> str:
        if table in schemas.MARTS:
            return f"{self.root}/{schemas.MARTS[table]['layer']}/{table}"
        return f"{self.root}/{LAYERS[table]}/{table}"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine/rejected_rows"

    def accepted(self, table: str) -> DataFrame:
        """A loaded table (facts keep their ``event_date`` partition column)."""
        schema = schemas.warehouse_schema(table)
        if table in schemas.FACTS:
            schema = T.StructType([*schema.fields, T.StructField("event_date", T.DateType(), True)])
        return self.spark.read.schema(schema).parquet(self.path(table)).select(*schema.fieldNames())

    def raw(self, table: str) -> DataFrame:
        raise ValueError(
            f"a stored warehouse keeps accepted rows only; run raw-row reports on the source tables, not on {self.root}"
        )

    @staticmethod
    def is_warehouse(spark: SparkSession, folder: str) -> bool:
        """Whether ``folder`` holds a stored warehouse (it has the calendar dimension)."""
        return path_exists(spark, f"{folder.rstrip('/')}/dimensions/calendar_days")

    def mart(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), schemas.MARTS[name]["schema"])


def with_event_date(table: str, df: DataFrame) -> DataFrame:
    """Add the ``event_date`` partition column of a fact table."""
    return df.withColumn("event_date", F.to_date(schemas.EVENT_TIME[table]))


def register_views(spark: SparkSession, frames: dict[str, DataFrame]) -> None:
    """Expose frames to ``spark.sql`` under their table names (session scope)."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
