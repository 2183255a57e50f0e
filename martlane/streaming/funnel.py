"""The daily purchase funnel, kept current from the landing streams.

What is stored is who reached which stage on which day, each fact once. A batch
adds the users that are new to a day's stage and reads only the days it holds, so
neither stored events nor untouched days are read again, and a late row, however
old, changes its own day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlane import schemas
from martlane.functions.urls import is_product_page
from martlane.operators.stored_set import StoredSet, id_set
from martlane.streaming.landing import flag_batch, read_landing, run_available

STAGES: dict[str, dict[str, Callable[[], Column]]] = {
    "activity_logs": {
        "viewers": lambda: is_product_page("page_url"),
        "carters": lambda: F.col("action_type") == "add_to_cart",
        "checkouts": lambda: F.col("page_url") == "/checkout",
    },
    "shop_transactions": {"buyers": lambda: F.col("transaction_status") == "Completed"},
}
REACHED = T.StructType([T.StructField("day", T.DateType()), T.StructField("stage", T.StringType()), T.StructField("user_id", T.LongType())])


def stages_reached(table: str, rows: DataFrame) -> DataFrame:
    """Distinct (day, stage, user_id) of accepted rows of ``table``."""
    stages = F.array(*[F.when(reached(), F.lit(name)) for name, reached in STAGES[table].items()])
    day = F.to_date(schemas.EVENT_TIME[table]).alias("day")
    return rows.where("user_id IS NOT NULL").select(day, F.explode(F.array_compact(stages)).alias("stage"), "user_id").distinct()


class FunnelSink:
    """``foreachBatch`` handler that adds the stages reached in a batch, each id counting once (see module doc)."""

    def __init__(self, spark: SparkSession, table: str, work_dir: str, users: DataFrame, products: DataFrame):
        self.table, self.users, self.products = table, users, products
        self.ids = id_set(spark, f"{work_dir}/{table}", schemas.KEYS[table])
        self.reached = StoredSet(spark, f"{work_dir}/{table}_stages", REACHED, F.col("day").cast("string"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        flagged = flag_batch(self.table, batch, batch_id, self.ids, self.users, self.products)
        accepted = flagged.where("reject_reason IS NULL").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            found = stages_reached(self.table, accepted)
            self.reached.add(found.join(self.reached.known(found, batch_id), REACHED.fieldNames(), "left_anti"), batch_id)
            self.ids.add(accepted, batch_id)
        finally:
            accepted.unpersist()


def stream_funnel_daily(
    spark: SparkSession, landing_dir: str, calendar: DataFrame, users: DataFrame, products: DataFrame, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Take in what has landed in ``landing_dir/<table>/``; return viewers, carters, checkouts and buyers per calendar day with any.

    Stopping, resuming, replaying or cutting the stream into other batches changes nothing.
    """
    stages = [name for reached in STAGES.values() for name in reached]
    days = calendar.select(F.col("full_date").alias("day"))
    for table in STAGES:
        sink = FunnelSink(spark, table, work_dir, users, products)
        run_available(read_landing(spark, f"{landing_dir.rstrip('/')}/{table}", table, files_per_batch), sink, f"{work_dir}/_checkpoints/{table}")
        reached = sink.reached.read()
        counts = reached.groupBy("day").agg(*[F.count_if(F.col("stage") == s).alias(s) for s in STAGES[table]])
        days = days.join(counts, "day", "left")
    some = F.coalesce(*stages).isNotNull()
    return days.where(some).select("day", *[F.coalesce(s, F.lit(0)).cast("long").alias(s) for s in stages]).where(F.greatest(*stages) > 0)
