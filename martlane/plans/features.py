"""Customer features as they were known at the start of every week.

A model trained on them never sees the future: a row counts from the first
Monday after both its event and its landing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane import schemas
from martlane.functions.dates import as_date, date_literal, week_start
from martlane.functions.money import to_money_sum
from martlane.plans.marts import completed
from martlane.sources.quarantine import ACCEPTED_TABLES_SQL

WEEK = 7
WINDOW = 28


def _mondays(first: Column, last: Column) -> Column:
    """Every seventh day from ``first`` to ``last``; none when reversed."""
    return F.when(first <= last, F.sequence(first, last, F.expr(f"INTERVAL {WEEK} DAYS"))).otherwise(F.array().cast("array<date>"))


def customer_feature_history(activity: DataFrame, transactions: DataFrame, clicks: DataFrame, start, end) -> DataFrame:
    """Per Monday in ``[start, end]`` and user known by then: requests, sessions, cart adds, clicks and sales of the last days, and all sales so far.

    Rows are counted per user, week of the event and first Monday that knows them before they are
    repeated for the at most four snapshots whose 28 days cover them, so a very
    active account is collapsed on the map side.
    """
    lo, hi = as_date(start), as_date(end)
    first, last = week_start(F.date_add(date_literal(lo), WEEK - 1)), week_start(date_literal(hi))

    def known(table: str, df: DataFrame) -> DataFrame:
        """Rows with a user, with the Monday after the event and the first snapshot that knows the row."""
        event, landed = (F.date_add(week_start(c), WEEK) for c in (schemas.EVENT_TIME[table], "landed_at"))
        df = df.where("user_id is not null").withColumn("_week", event).withColumn("_known", F.greatest(event, landed, first))
        return df.where(F.col("_known") <= last)

    recent_to = F.least(F.date_add("_week", WINDOW - WEEK), last)
    snapshots = F.explode(_mondays(F.col("_known"), recent_to)).alias("snapshot_date")
    this_week = F.col("snapshot_date") == F.col("_week")
    keys = ["user_id", "_week", "_known"]

    requests = known("activity_logs", activity).groupBy(*keys, "session_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("action_type") == "add_to_cart").alias("carts")
    )
    by_session = requests.select("*", snapshots).groupBy("snapshot_date", "user_id", "session_id").agg(
        F.sum(F.when(this_week, F.col("n"))).alias("requests_7d"), F.sum("n").alias("requests_28d"), F.sum("carts").alias("cart_adds_28d")
    )
    seen = by_session.groupBy("snapshot_date", "user_id").agg(
        *[F.sum(c).alias(c) for c in ("requests_7d", "requests_28d", "cart_adds_28d")], F.count("session_id").alias("sessions_28d")
    )
    clicked = known("clickstream", clicks).groupBy(*keys).agg(F.count(F.lit(1)).alias("clicks_28d"))
    bought = known("shop_transactions", transactions)
    sales = completed(bought).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders_28d"), F.sum("total_amount").alias("revenue_28d"), F.max("transaction_date").alias("_sale")
    )
    # A user appears from the first snapshot that knows any of their rows.
    users = reduce(DataFrame.unionByName, [df.select("user_id", "_known") for df in (requests, clicked, bought)])
    users = users.groupBy("user_id").agg(F.min("_known").alias("_known"))
    parts = [
        seen,
        clicked.select("user_id", "clicks_28d", snapshots),
        sales.select("user_id", "orders_28d", "revenue_28d", snapshots),
        sales.select(F.col("_known").alias("snapshot_date"), "user_id", F.col("orders_28d").alias("_orders"), "_sale"),
    ]
    rows = users.select("user_id", F.explode(_mondays(F.col("_known"), last)).alias("snapshot_date"))
    for part in parts:
        rows = rows.unionByName(part, allowMissingColumns=True)
    counts = ["requests_7d", "requests_28d", "sessions_28d", "cart_adds_28d", "clicks_28d", "orders_28d"]
    rows = rows.groupBy("snapshot_date", "user_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
        to_money_sum(F.sum("revenue_28d")).alias("revenue_28d"),
        F.sum("_orders").alias("_orders"),
        F.max("_sale").alias("_sale"),
    )
    so_far = Window.partitionBy("user_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "snapshot_date",
        "user_id",
        *counts,
        "revenue_28d",
        F.coalesce(F.sum("_orders").over(so_far), F.lit(0)).alias("orders_total"),
        F.date_diff("snapshot_date", F.max("_sale").over(so_far)).alias("days_since_order"),
    )


CUSTOMER_FEATURE_HISTORY_SQL = ACCEPTED_TABLES_SQL + """,
s AS (
  SELECT CAST(d AS DATE) AS snapshot_date
  FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) t(d) WHERE isodow(d) = 1
),
a AS (
  SELECT snapshot_date, user_id, count(*) FILTER (WHERE "timestamp" >= snapshot_date - 7) AS requests_7d,
         count(*) FILTER (WHERE "timestamp" >= snapshot_date - 28) AS requests_28d,
         count(DISTINCT session_id) FILTER (WHERE "timestamp" >= snapshot_date - 28) AS sessions_28d,
         count(*) FILTER (WHERE "timestamp" >= snapshot_date - 28 AND action_type = 'add_to_cart') AS cart_adds_28d
  FROM s JOIN acc_activity ON "timestamp" < snapshot_date AND landed_at < snapshot_date WHERE user_id IS NOT NULL GROUP BY ALL
),
c AS (
  SELECT snapshot_date, user_id, count(*) FILTER (WHERE click_timestamp >= snapshot_date - 28) AS clicks_28d
  FROM s JOIN acc_clicks ON click_timestamp < snapshot_date AND landed_at < snapshot_date WHERE user_id IS NOT NULL GROUP BY ALL
),
x AS (
  SELECT snapshot_date, user_id, transaction_status = 'Completed' AS sold, transaction_date, total_amount
  FROM s JOIN acc_transactions ON transaction_date < snapshot_date AND landed_at < snapshot_date WHERE user_id IS NOT NULL
),
o AS (
  SELECT snapshot_date, user_id, count(*) FILTER (WHERE sold AND transaction_date >= snapshot_date - 28) AS orders_28d,
         sum(total_amount) FILTER (WHERE sold AND transaction_date >= snapshot_date - 28) AS revenue_28d,
         count(*) FILTER (WHERE sold) AS orders_total,
         CAST(snapshot_date - CAST(max(transaction_date) FILTER (WHERE sold) AS DATE) AS INTEGER) AS days_since_order
  FROM x GROUP BY snapshot_date, user_id
)
SELECT snapshot_date, user_id, coalesce(requests_7d, 0) AS requests_7d, coalesce(requests_28d, 0) AS requests_28d,
       coalesce(sessions_28d, 0) AS sessions_28d, coalesce(cart_adds_28d, 0) AS cart_adds_28d, coalesce(clicks_28d, 0) AS clicks_28d,
       coalesce(orders_28d, 0) AS orders_28d, CAST(coalesce(revenue_28d, 0) AS DECIMAL(22,2)) AS revenue_28d,
       coalesce(orders_total, 0) AS orders_total, days_since_order
FROM a FULL JOIN c USING (snapshot_date, user_id) FULL JOIN o USING (snapshot_date, user_id)
"""
