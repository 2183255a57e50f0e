"""Live metrics from the landing streams.

Each job keeps a result table current as rows land: a ``LandingSink`` stores
each id's earliest-landed row exactly once, then the keys the batch touched
(days, hours, or user buckets) are recomputed from the stored rows and
written back, replacing only those keys (grouped by them, so unique by
construction). Late rows therefore update the
windows or sessions they reach, and replays or restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlane.functions.dates import hour_start, ts_literal
from martlane.functions.money import to_money_sum
from martlane.schemas import MONEY_SUM
from martlane.operators.sequence import sessionize
from martlane.operators.upsert import read_table, upsert
from martlane.plans.marts import completed
from martlane.runtime import path_exists, remove_own_dir
from martlane.streaming.landing import LandingSink, read_landing, run_available

DAILY_REVENUE = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("orders", T.LongType()), T.StructField("revenue", MONEY_SUM)]
)

HOURLY_REQUESTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("requests", T.LongType()),
        T.StructField("server_errors", T.LongType()),
        T.StructField("sum_response_ms", T.LongType()),
        T.StructField("avg_response_ms", T.DoubleType()),
        T.StructField("day", T.DateType()),
    ]
)

SESSIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("session_start", T.TimestampNTZType()),
        T.StructField("session_end", T.TimestampNTZType()),
        T.StructField("requests", T.LongType()),
        T.StructField("user_bucket", T.LongType()),
    ]
)


def _touched(df: DataFrame, expr: F.Column) -> list:
    """Distinct values of a coarse key (day, hour, bucket) in one batch: a bounded list."""
    return sorted(r[0] for r in df.select(expr).distinct().collect() if r[0] is not None)


def stream_daily_revenue(
    spark: SparkSession, landing_dir: str, users: DataFrame, products: DataFrame, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Completed orders and revenue per event day, each purchase counted once."""
    result = f"{work_dir}/daily_revenue"
    sink = LandingSink("shop_transactions", f"{work_dir}/shop_transactions", f"{work_dir}/quarantine", users, products)

    def on_stored(accepted: DataFrame, batch_id: int) -> None:
        days = _touched(completed(accepted), F.to_date("transaction_date"))
        if not days:
            return
        stored = sink.stored(spark).where(F.col("event_date").isin(days))
        daily = (
            completed(stored)
            .groupBy(F.to_date("transaction_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"), to_money_sum(F.sum("total_amount")).alias("revenue"))
        )
        upsert(daily, result, ["day"], DAILY_REVENUE, partition_col="day", check_keys=False)

    sink.on_stored = on_stored
    run_available(read_landing(spark, landing_dir, "shop_transactions", files_per_batch), sink, f"{work_dir}/_checkpoint")
    return read_table(spark, result, DAILY_REVENUE)


def stream_hourly_requests(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Requests, server errors and response times per hour of event time, late rows included.

    Each log id counts once (its earliest-landed row); no reference checks.
    """
    result = f"{work_dir}/hourly_requests"
    sink = LandingSink("activity_logs", f"{work_dir}/activity_logs", f"{work_dir}/quarantine", check_references=False)

    def on_stored(accepted: DataFrame, batch_id: int) -> None:
        hours = _touched(accepted, hour_start("timestamp"))
        if not hours:
            return
        days = sorted({h.date() for h in hours})
        stored = sink.stored(spark).where(F.col("event_date").isin(days))
        hourly = (
            stored.withColumn("window_start", hour_start("timestamp"))
            .where(F.col("window_start").isin(*[ts_literal(h) for h in hours]))
            .groupBy("window_start")
            .agg(
                F.count(F.lit(1)).alias("requests"),
                F.count_if(F.col("status_code") >= 500).alias("server_errors"),
                F.coalesce(F.sum("response_time_ms"), F.lit(0)).cast("long").alias("sum_response_ms"),
                F.avg(F.col("response_time_ms").cast("double")).alias("avg_response_ms"),
            )
            .withColumn("day", F.to_date("window_start"))
        )
        upsert(hourly, result, ["window_start"], HOURLY_REQUESTS, partition_col="day", check_keys=False)

    sink.on_stored = on_stored
    run_available(read_landing(spark, landing_dir, "activity_logs", files_per_batch), sink, f"{work_dir}/_checkpoint")
    return read_table(spark, result, HOURLY_REQUESTS).drop("day")


def user_bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(buckets))


def stream_session_windows(
    spark: SparkSession,
    landing_dir: str,
    users: DataFrame,
    work_dir: str,
    gap_minutes: int = 30,
    buckets: int = 64,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessions inferred live from each user's requests with an inactivity gap.

    Rows are stored by user bucket. After each batch the users it touched are
    re-sessionized from all their stored rows, and the touched bucket
    partitions are rewritten with those sessions plus the unchanged sessions
    of the other users, so a late row that bridges two sessions merges them
    exactly as a batch run would.
    """
    result = f"{work_dir}/sessions"
    sink = LandingSink(
        "activity_logs",
        f"{work_dir}/activity_logs",
        f"{work_dir}/quarantine",
        users,
        None,
        partitions={"user_bucket": lambda: user_bucket(buckets)},
    )

    def on_stored(accepted: DataFrame, batch_id: int) -> None:
        users_touched = accepted.where(F.col("user_id").isNotNull()).select("user_id").distinct()
        touched = _touched(accepted.where(F.col("user_id").isNotNull()), user_bucket(buckets))
        if not touched:
            return
        # Only the users this batch touched are re-sessionized, from all of
        # their stored rows; other users' sessions in the same buckets are
        # carried over unchanged.
        rows = (
            sink.stored(spark)
            .where(F.col("user_bucket").isin(touched) & F.col("user_id").isNotNull())
            .join(users_touched, "user_id", "left_semi")
            .select("user_id", "timestamp", "log_id", "user_bucket")
        )
        fresh = (
            sessionize(rows, "user_id", "timestamp", "log_id", gap_minutes * 60)
            .groupBy("user_bucket", "user_id", "session_no")
            .agg(
                F.min("timestamp").alias("session_start"),
                F.max("timestamp").alias("session_end"),
                F.count(F.lit(1)).alias("requests"),
            )
            .select(*SESSIONS.fieldNames())
        )
        merged = fresh
        if path_exists(spark, result):
            kept = (
                spark.read.schema(SESSIONS)
                .parquet(result)
                .select(*SESSIONS.fieldNames())
                .where(F.col("user_bucket").isin(touched))
                .join(users_touched, "user_id", "left_anti")
                .select(*SESSIONS.fieldNames())
            )
            merged = kept.unionByName(fresh)
        staging = f"{result}_batch_{batch_id}"
        try:
            merged.write.mode("overwrite").partitionBy("user_bucket").parquet(staging)
            (
                spark.read.schema(SESSIONS)
                .parquet(staging)
                .select(*SESSIONS.fieldNames())
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("user_bucket")
                .parquet(result)
            )
        finally:
            remove_own_dir(spark, staging)

    sink.on_stored = on_stored
    run_available(read_landing(spark, landing_dir, "activity_logs", files_per_batch), sink, f"{work_dir}/_checkpoint")
    if not path_exists(spark, result):
        return spark.createDataFrame([], SESSIONS).drop("user_bucket")
    return spark.read.schema(SESSIONS).parquet(result).select(*SESSIONS.fieldNames()).drop("user_bucket")


__all__ = ["stream_daily_revenue", "stream_hourly_requests", "stream_session_windows"]
