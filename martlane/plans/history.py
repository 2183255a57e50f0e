"""How stored facts and figures changed over time.

The load keeps one row per purchase id. Re-sent rows, which it drops as repeats,
tell when a purchase changed its status. Landing times tell what each nightly
run knew of a day, so its figures can be followed as late rows land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.money import safe_ratio, to_money_sum
from martlane.plans.marts import calendar_in_range, completed, in_range
from martlane.sources.quarantine import ACCEPTED_TABLES_SQL, early_reason


def transaction_status_history(transactions: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Every status a purchase has had, from raw rows: version, valid_from, valid_to and is_current per transaction_id.

    Rows that the load rejects for their own content are left out; re-sent ids
    count. Rows are taken as they landed, a version starts where the status
    changes, and one that returns later is a new version.
    """
    valid = early_reason("shop_transactions", transactions, users, products).where(F.col("_early").isNull())
    landed = valid.select("transaction_id", "transaction_status", "landed_at").dropDuplicates(["transaction_id", "landed_at"])
    by_time = Window.partitionBy("transaction_id").orderBy("landed_at")
    place, before = F.row_number().over(by_time), F.lag("transaction_status").over(by_time)
    changes = landed.withColumn("_place", place).withColumn("_before", before)
    changes = changes.where((F.col("_place") == 1) | ~F.col("transaction_status").eqNullSafe(F.col("_before")))
    valid_to = F.lead("landed_at").over(by_time)
    return changes.select(
        "transaction_id",
        F.row_number().over(by_time).alias("version"),
        "transaction_status",
        F.col("landed_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


TRANSACTION_STATUS_HISTORY_SQL = ACCEPTED_TABLES_SQL + """,
landed AS (
  SELECT DISTINCT transaction_id, transaction_status, landed_at FROM tx_parsed
  WHERE transaction_id IS NOT NULL
    AND NOT (coalesce(trim(total_amount), '') <> '' AND _amount IS NULL)
    AND (user_id IS NULL OR user_id IN (SELECT user_id FROM shop_users))
    AND (product_id IS NULL OR product_id IN (SELECT product_id FROM shop_products))
),
changes AS (
  SELECT * FROM (
    SELECT *, lag(transaction_status) OVER w AS earlier, row_number() OVER w AS place
    FROM landed WINDOW w AS (PARTITION BY transaction_id ORDER BY landed_at)
  ) WHERE place = 1 OR transaction_status <> earlier
)
SELECT transaction_id, CAST(row_number() OVER w AS INTEGER) AS version, transaction_status, landed_at AS valid_from,
       lead(landed_at) OVER w AS valid_to, lead(landed_at) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY transaction_id ORDER BY landed_at)
"""


def mart_revisions(activity: DataFrame, transactions: DataFrame, calendar: DataFrame, start, end) -> DataFrame:
    """Site-wide figures of every day in ``[start, end]`` as first computed on the next day, and after each later day on which rows of it landed.

    Every row is reduced to what its landing day adds: a user or session counts on the
    day it first lands, and a session stops being a bounce when its second request
    lands. Running totals of these few additions per day then give every revision,
    without aggregating the requests again for each.
    """
    first_run = F.date_add("day", 1)
    known = F.greatest(F.to_date("landed_at"), first_run).alias("run_date")
    act = in_range(activity, "timestamp", start, end).withColumn("day", F.to_date("timestamp")).withColumn("run_date", known)
    sales = completed(in_range(transactions, "transaction_date", start, end)).withColumn("day", F.to_date("transaction_date"))
    hits = act.groupBy("day", "run_date").agg(
        F.count(F.lit(1)).alias("views"), F.sum(F.coalesce("response_time_ms", F.lit(0)).cast("long")).alias("ms")
    )
    users = act.where("user_id is not null").groupBy("day", "user_id").agg(F.min("run_date").alias("run_date"))
    users = users.groupBy("day", "run_date").agg(F.count(F.lit(1)).alias("users"))
    landings = act.where("session_id is not null").groupBy("day", "session_id", "run_date").agg(F.count(F.lit(1)).alias("_n"))
    by_landing = Window.partitionBy("day", "session_id").orderBy("run_date")
    landings = landings.withColumn("_place", F.row_number().over(by_landing))
    opened = landings.where("_place = 1").groupBy("day", "run_date").agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("_n") == 1).alias("bounces"))
    # A session that landed as a single request stops being a bounce at its next landing.
    before = F.lag("_n").over(by_landing)
    continued = landings.withColumn("_before", before).where("_place = 2 and _before = 1")
    continued = continued.groupBy("day", "run_date").agg((-F.count(F.lit(1))).alias("bounces"))
    sold = sales.withColumn("run_date", known).groupBy("day", "run_date").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))

    days = calendar_in_range(calendar, start, end).select("day")
    added = days.select("day", first_run.alias("run_date"))
    for part in (hits, users, opened, continued, sold):
        added = added.unionByName(part.join(days, "day", "left_semi"), allowMissingColumns=True)
    measures = ["users", "sessions", "bounces", "views", "ms", "orders", "revenue"]
    added = added.groupBy("day", "run_date").agg(*[F.sum(m).alias(m) for m in measures])
    by_run = Window.partitionBy("day").orderBy("run_date")
    so_far = by_run.rowsBetween(Window.unboundedPreceding, 0)
    total = {m: F.coalesce(F.sum(m).over(so_far), F.lit(0)).alias(m) for m in measures}
    runs = added.select("day", "run_date", F.row_number().over(by_run).alias("revision"), *total.values())
    views, sessions = F.col("views"), F.col("sessions")
    return runs.select(
        "day",
        "revision",
        "run_date",
        F.col("users").alias("total_users"),
        sessions.alias("total_sessions"),
        views.alias("total_page_views"),
        F.col("orders").alias("total_transactions"),
        to_money_sum(F.col("revenue")).alias("total_revenue"),
        safe_ratio(F.col("ms").cast("double") / 1000.0, views).alias("avg_session_duration_seconds"),
        safe_ratio(F.col("bounces"), sessions).alias("bounce_rate"),
        safe_ratio(F.col("orders"), views).alias("conversion_rate"),
    )


MART_REVISIONS_SQL = ACCEPTED_TABLES_SQL + """,
days AS (SELECT full_date AS day FROM acc_calendar WHERE full_date BETWEEN DATE '{start}' AND DATE '{end}'),
a AS (SELECT *, CAST("timestamp" AS DATE) AS day, CAST(landed_at AS DATE) AS landed FROM acc_activity),
x AS (SELECT *, CAST(transaction_date AS DATE) AS day, CAST(landed_at AS DATE) AS landed FROM sales),
runs AS (
  SELECT day, day + 1 AS run_date FROM days
  UNION SELECT day, landed FROM a JOIN days USING (day) WHERE landed > day + 1
  UNION SELECT day, landed FROM x JOIN days USING (day) WHERE landed > day + 1
),
s AS (
  SELECT day, run_date, count(*) AS sessions, count(*) FILTER (WHERE hits = 1) AS bounces FROM (
    SELECT r.day, r.run_date, session_id, count(*) AS hits
    FROM runs r JOIN a ON a.day = r.day AND landed <= r.run_date WHERE session_id IS NOT NULL GROUP BY ALL
  ) GROUP BY ALL
),
v AS (
  SELECT r.day, r.run_date, count(DISTINCT user_id) AS users, count(*) AS views, sum(coalesce(response_time_ms, 0)) AS ms
  FROM runs r JOIN a ON a.day = r.day AND landed <= r.run_date GROUP BY ALL
),
o AS (
  SELECT r.day, r.run_date, count(*) AS orders, sum(total_amount) AS revenue
  FROM runs r JOIN x ON x.day = r.day AND landed <= r.run_date GROUP BY ALL
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY run_date) AS INTEGER) AS revision, CAST(run_date AS DATE) AS run_date,
       CAST(coalesce(users, 0) AS BIGINT) AS total_users, CAST(coalesce(sessions, 0) AS BIGINT) AS total_sessions,
       CAST(coalesce(views, 0) AS BIGINT) AS total_page_views, CAST(coalesce(orders, 0) AS BIGINT) AS total_transactions,
       CAST(coalesce(revenue, 0) AS DECIMAL(22,2)) AS total_revenue,
       coalesce(CAST(ms AS DOUBLE) / 1000.0 / views, 0.0) AS avg_session_duration_seconds,
       coalesce(CAST(bounces AS DOUBLE) / sessions, 0.0) AS bounce_rate,
       coalesce(CAST(coalesce(orders, 0) AS DOUBLE) / views, 0.0) AS conversion_rate
FROM runs LEFT JOIN v USING (day, run_date) LEFT JOIN s USING (day, run_date) LEFT JOIN o USING (day, run_date)
"""
