"""The three daily marts.

Inputs are accepted warehouse rows. ``D`` is a day in ``[start, end]``; a row's
day is the date of its event time; days missing from the calendar produce no
rows. "Sales" are purchases whose status is exactly ``'Completed'``.

- ``daily_user_metrics``: one row per user with requests on ``D``.
- ``daily_product_performance``: one row per catalogue product and day,
  idle products included.
- ``daily_overall_metrics``: one row per day, zeros on idle days.

Plan shape: every fact is filtered to the range at the scan (a timestamp
range, plus ``event_date`` partition pruning on stored warehouse tables), then
aggregated to the mart grain *before* any join, so joins see at most one row
per key and no join fans out. The calendar is at most 1,096 rows (three years
of days) and is broadcast; everything else is left to adaptive execution.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.functions.dates import as_date, date_id, date_literal, day_range_filter, days_of_span, ts_literal
from martlane.functions.money import safe_ratio, to_money_sum
from martlane.functions.urls import product_id_from_url
from martlane.sources.quarantine import ACCEPTED_TABLES_SQL


# Rows of the product-by-day grid that one task produces.
GRID_ROWS_PER_TASK = 1_000_000


def in_range(df: DataFrame, ts: str, start, end, only_days=None) -> DataFrame:
    """Rows of ``df`` whose event time falls on a day in ``[start, end]``
    (and, when given, in the list ``only_days``)."""
    out = df.where(day_range_filter(ts, start, end))
    if "event_date" in df.columns:
        out = out.where(F.col("event_date").between(date_literal(start), date_literal(end)))
    if only_days:
        days = [date_literal(d) for d in only_days]
        out = out.where(F.to_date(ts).isin(*days))
        if "event_date" in df.columns:
            out = out.where(F.col("event_date").isin(*days))
    return out


def completed(transactions: DataFrame) -> DataFrame:
    """Sales: purchases whose status is exactly 'Completed' (case and spaces matter)."""
    return transactions.where(F.col("transaction_status") == F.lit("Completed"))


def calendar_in_range(calendar: DataFrame, start, end, only_days=None) -> DataFrame:
    """Calendar days in ``[start, end]`` (and in ``only_days``) as ``(day, date_id)``.

    The calendar holds one row per day of a few years (1,096 rows), so it is
    broadcast.
    """
    days = calendar.where(F.col("full_date").between(date_literal(start), date_literal(end)))
    if only_days:
        days = days.where(F.col("full_date").isin(*[date_literal(d) for d in only_days]))
    return F.broadcast(days.select(F.col("full_date").alias("day"), date_id("full_date").alias("date_id")))


def _grid_days(calendar: DataFrame, start, end, only_days=None) -> F.Column:
    """Days to expand each product over: the listed days, or the range clamped to
    the calendar's span (so a far-off range never multiplies products by
    days the calendar cannot hold)."""
    if only_days:
        return F.array(*[date_literal(d) for d in only_days])
    first = calendar.select(F.min("full_date")).scalar()
    last = calendar.select(F.max("full_date")).scalar()
    return days_of_span(F.greatest(date_literal(start), first), F.least(date_literal(end), last))


def daily_user_metrics(
    activity: DataFrame, transactions: DataFrame, calendar: DataFrame, start, end, now, only_days=None
) -> DataFrame:
    days = calendar_in_range(calendar, start, end, only_days)
    act = (
        in_range(activity, "timestamp", start, end, only_days)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.to_date("timestamp").alias("day"))
        .agg(
            F.count_distinct("session_id").alias("total_sessions"),
            F.count(F.lit(1)).alias("total_page_views"),
            F.coalesce(F.sum("response_time_ms"), F.lit(0)).cast("long").alias("_ms"),
        )
    )
    sales = (
        completed(in_range(transactions, "transaction_date", start, end, only_days))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.to_date("transaction_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("_tx"), F.sum("total_amount").alias("_rev"))
    )
    return (
        act.join(sales, ["user_id", "day"], "left")
        .join(days, "day")
        .select(
            "user_id",
            "date_id",
            "total_sessions",
            "total_page_views",
            F.expr("_ms div 1000").alias("total_time_spent_seconds"),
            F.coalesce("_tx", F.lit(0)).cast("long").alias("total_transactions"),
            to_money_sum(F.col("_rev")).alias("total_revenue"),
            safe_ratio(F.col("_ms").cast("double") / 1000.0, F.col("total_sessions")).alias(
                "avg_session_duration_seconds"
            ),
            ts_literal(now).alias("updated_at"),
        )
    )


def daily_product_performance(
    products: DataFrame,
    activity: DataFrame,
    clicks: DataFrame,
    transactions: DataFrame,
    calendar: DataFrame,
    start,
    end,
    now,
    only_days=None,
) -> DataFrame:
    days = calendar_in_range(calendar, start, end, only_days)
    zero = F.lit(0).cast("long")
    no_money = F.lit(None).cast("decimal(12,2)")
    # One pass over the three facts: tag each row, union, and aggregate once to
    # (product, day) instead of three separate shuffles.
    views = (
        in_range(activity, "timestamp", start, end, only_days)
        .select(product_id_from_url("page_url").alias("product_id"), F.to_date("timestamp").alias("day"))
        .where(F.col("product_id").isNotNull())
        .select("product_id", "day", F.lit(1).cast("long").alias("v"), zero.alias("c"), zero.alias("s"),
                no_money.alias("amount"), no_money.alias("unit_price"))
    )
    clicked = (
        in_range(clicks, "click_timestamp", start, end, only_days)
        .where(F.col("product_id").isNotNull())
        .select("product_id", F.to_date("click_timestamp").alias("day"), zero.alias("v"),
                F.lit(1).cast("long").alias("c"), zero.alias("s"), no_money.alias("amount"), no_money.alias("unit_price"))
    )
    sold = (
        completed(in_range(transactions, "transaction_date", start, end, only_days))
        .where(F.col("product_id").isNotNull())
        .select("product_id", F.to_date("transaction_date").alias("day"), zero.alias("v"), zero.alias("c"),
                F.lit(1).cast("long").alias("s"), F.col("total_amount").alias("amount"), "unit_price")
    )
    facts = (
        views.unionByName(clicked)
        .unionByName(sold)
        .groupBy("product_id", "day")
        .agg(
            F.sum("v").alias("_views"),
            F.sum("c").alias("_clicks"),
            F.sum("s").alias("_sales"),
            F.sum("amount").alias("_rev"),
            F.sum("unit_price").alias("_price_sum"),
            F.count("unit_price").alias("_price_n"),
        )
    )
    # Dense product-by-day grid: what happened to a product is joined to it as a list,
    # and only then does its row expand to the days of the range. So the grid itself
    # is neither shuffled nor sorted.
    measures = [f for f in facts.schema.fields if f.name not in ("product_id", "day")]
    busy = facts.groupBy("product_id").agg(F.collect_list(F.struct("day", *[f.name for f in measures])).alias("_busy"))
    busy_days = F.coalesce(F.col("_busy.day"), F.array().cast("array<date>"))
    idle = F.transform(
        F.array_except("_days", busy_days),
        lambda day: F.struct(day.alias("day"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in measures]),
    )
    listed = products.select("product_id", "price", _grid_days(calendar, start, end, only_days).alias("_days"))
    tasks = -(-products.count() * days.count() // GRID_ROWS_PER_TASK)
    if tasks > 1:
        listed = listed.repartition(tasks, "product_id")
    grid = listed.join(busy, "product_id", "left").select(
        "product_id", "price", F.inline(F.when(F.col("_busy").isNull(), idle).otherwise(F.concat("_busy", idle)))
    )
    return grid.join(days, "day").select(
        "product_id",
        "date_id",
        F.coalesce("_views", F.lit(0)).cast("long").alias("total_views"),
        F.coalesce("_clicks", F.lit(0)).cast("long").alias("total_clicks"),
        F.coalesce("_sales", F.lit(0)).cast("long").alias("total_sales"),
        to_money_sum(F.col("_rev")).alias("total_revenue"),
        safe_ratio(F.col("_sales"), F.col("_views")).alias("conversion_rate"),
        F.when(F.col("_price_n") > 0, F.col("_price_sum").cast("double") / F.col("_price_n"))
        .otherwise(F.col("price").cast("double"))
        .alias("avg_price"),
        ts_literal(now).alias("updated_at"),
    )


def daily_sessions(activity_with_day: DataFrame) -> DataFrame:
    """Per day: distinct non-NULL sessions and bounce sessions (exactly one request that day).

    One pass: requests per (day, session), then per day. A session that crosses
    midnight counts on both days and can bounce on either.
    """
    return (
        activity_with_day.where(F.col("session_id").isNotNull())
        .groupBy("day", "session_id")
        .agg(F.count(F.lit(1)).alias("_hits"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("total_sessions"), F.count_if(F.col("_hits") == 1).alias("_bounces"))
    )


def daily_bounce_sessions(activity: DataFrame, calendar: DataFrame, start, end) -> DataFrame:
    """Per calendar day in range: sessions and single-request (bounce) sessions."""
    days = calendar_in_range(calendar, start, end)
    act = in_range(activity, "timestamp", start, end).withColumn("day", F.to_date("timestamp"))
    return days.join(daily_sessions(act), "day", "left").select(
        "day",
        F.coalesce("total_sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("_bounces", F.lit(0)).cast("long").alias("bounce_sessions"),
    )


DAILY_BOUNCE_SESSIONS_SQL = ACCEPTED_TABLES_SQL + """,
h AS (
  SELECT CAST("timestamp" AS DATE) AS day, session_id, count(*) AS hits
  FROM acc_activity WHERE session_id IS NOT NULL GROUP BY 1, 2
),
g AS (SELECT day, count(*) AS sessions, count(*) FILTER (WHERE hits = 1) AS bounces FROM h GROUP BY 1)
SELECT c.full_date AS day, CAST(coalesce(sessions, 0) AS BIGINT) AS sessions, CAST(coalesce(bounces, 0) AS BIGINT) AS bounce_sessions
FROM acc_calendar c LEFT JOIN g ON g.day = c.full_date
WHERE c.full_date BETWEEN DATE '{start}' AND DATE '{end}'
"""


def daily_overall_metrics(
    activity: DataFrame, transactions: DataFrame, calendar: DataFrame, start, end, now, only_days=None
) -> DataFrame:
    days = calendar_in_range(calendar, start, end, only_days)
    act = in_range(activity, "timestamp", start, end, only_days).withColumn("day", F.to_date("timestamp"))
    traffic = act.groupBy("day").agg(
        F.count_distinct("user_id").alias("total_users"),
        F.count(F.lit(1)).alias("total_page_views"),
        F.sum(F.coalesce(F.col("response_time_ms"), F.lit(0)).cast("long")).alias("_ms"),
    )
    sessions = daily_sessions(act)
    sales = (
        completed(in_range(transactions, "transaction_date", start, end, only_days))
        .groupBy(F.to_date("transaction_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("_tx"), F.sum("total_amount").alias("_rev"))
    )
    views = F.coalesce("total_page_views", F.lit(0)).cast("long")
    n_sessions = F.coalesce("total_sessions", F.lit(0)).cast("long")
    n_tx = F.coalesce("_tx", F.lit(0)).cast("long")
    return (
        days.join(traffic, "day", "left")
        .join(sessions, "day", "left")
        .join(sales, "day", "left")
        .select(
            "date_id",
            F.coalesce("total_users", F.lit(0)).cast("long").alias("total_users"),
            n_sessions.alias("total_sessions"),
            views.alias("total_page_views"),
            n_tx.alias("total_transactions"),
            to_money_sum(F.col("_rev")).alias("total_revenue"),
            safe_ratio(F.col("_ms").cast("double") / 1000.0, views).alias("avg_session_duration_seconds"),
            safe_ratio(F.col("_bounces"), n_sessions).alias("bounce_rate"),
            safe_ratio(n_tx, views).alias("conversion_rate"),
            ts_literal(now).alias("updated_at"),
        )
    )


def _sql_range(start, end) -> tuple[str, str, str]:
    lo = as_date(start)
    hi = as_date(end)
    return lo.isoformat(), hi.isoformat(), (hi + dt.timedelta(days=1)).isoformat()


# DuckDB statements of the three marts over the accepted rows, parameterised by
# {start}, {end} (inclusive days) and {now}. Used as independent checks.
DAILY_USER_METRICS_SQL = ACCEPTED_TABLES_SQL + """,
act AS (
  SELECT user_id, CAST("timestamp" AS DATE) AS day,
         count(DISTINCT session_id) AS total_sessions, count(*) AS total_page_views,
         CAST(coalesce(sum(response_time_ms), 0) AS BIGINT) AS ms
  FROM acc_activity
  WHERE user_id IS NOT NULL AND CAST("timestamp" AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
  GROUP BY 1, 2
),
sl AS (
  SELECT user_id, CAST(transaction_date AS DATE) AS day, count(*) AS tx, sum(total_amount) AS rev
  FROM sales WHERE user_id IS NOT NULL GROUP BY 1, 2
)
SELECT act.user_id,
       CAST(strftime(act.day, '%Y%m%d') AS INTEGER) AS date_id,
       CAST(total_sessions AS BIGINT) AS total_sessions,
       CAST(total_page_views AS BIGINT) AS total_page_views,
       CAST(ms // 1000 AS BIGINT) AS total_time_spent_seconds,
       CAST(coalesce(tx, 0) AS BIGINT) AS total_transactions,
       CAST(coalesce(rev, 0) AS DECIMAL(22,2)) AS total_revenue,
       CASE WHEN total_sessions > 0 THEN CAST(ms AS DOUBLE) / 1000.0 / total_sessions ELSE 0.0 END
         AS avg_session_duration_seconds,
       TIMESTAMP '{now}' AS updated_at
FROM act
JOIN acc_calendar c ON c.full_date = act.day
LEFT JOIN sl ON sl.user_id = act.user_id AND sl.day = act.day
"""

DAILY_PRODUCT_PERFORMANCE_SQL = ACCEPTED_TABLES_SQL + """,
days AS (
  SELECT full_date AS day FROM acc_calendar WHERE full_date BETWEEN DATE '{start}' AND DATE '{end}'
),
v AS (
  SELECT CAST(regexp_extract(page_url, '^/product/([0-9]+)$', 1) AS BIGINT) AS product_id,
         CAST("timestamp" AS DATE) AS day, count(*) AS n
  FROM acc_activity WHERE regexp_full_match(page_url, '/product/[0-9]+') GROUP BY 1, 2
),
c AS (
  SELECT product_id, CAST(click_timestamp AS DATE) AS day, count(*) AS n
  FROM acc_clicks WHERE product_id IS NOT NULL GROUP BY 1, 2
),
s AS (
  SELECT product_id, CAST(transaction_date AS DATE) AS day, count(*) AS n, sum(total_amount) AS rev,
         sum(unit_price) AS price_sum, count(unit_price) AS price_n
  FROM sales WHERE product_id IS NOT NULL GROUP BY 1, 2
)
SELECT p.product_id,
       CAST(strftime(d.day, '%Y%m%d') AS INTEGER) AS date_id,
       CAST(coalesce(v.n, 0) AS BIGINT) AS total_views,
       CAST(coalesce(c.n, 0) AS BIGINT) AS total_clicks,
       CAST(coalesce(s.n, 0) AS BIGINT) AS total_sales,
       CAST(coalesce(s.rev, 0) AS DECIMAL(22,2)) AS total_revenue,
       CASE WHEN coalesce(v.n, 0) > 0 THEN CAST(coalesce(s.n, 0) AS DOUBLE) / v.n ELSE 0.0 END AS conversion_rate,
       CASE WHEN coalesce(s.price_n, 0) > 0 THEN CAST(s.price_sum AS DOUBLE) / s.price_n
            ELSE CAST(p.price AS DOUBLE) END AS avg_price,
       TIMESTAMP '{now}' AS updated_at
FROM acc_products p CROSS JOIN days d
LEFT JOIN v ON v.product_id = p.product_id AND v.day = d.day
LEFT JOIN c ON c.product_id = p.product_id AND c.day = d.day
LEFT JOIN s ON s.product_id = p.product_id AND s.day = d.day
"""

DAILY_OVERALL_METRICS_SQL = ACCEPTED_TABLES_SQL + """,
days AS (
  SELECT full_date AS day FROM acc_calendar WHERE full_date BETWEEN DATE '{start}' AND DATE '{end}'
),
t AS (
  SELECT CAST("timestamp" AS DATE) AS day, count(DISTINCT user_id) AS users, count(*) AS views,
         sum(CAST(coalesce(response_time_ms, 0) AS BIGINT)) AS ms
  FROM acc_activity GROUP BY 1
),
sess AS (
  SELECT day, count(*) AS sessions, count(*) FILTER (WHERE hits = 1) AS bounces FROM (
    SELECT CAST("timestamp" AS DATE) AS day, session_id, count(*) AS hits
    FROM acc_activity WHERE session_id IS NOT NULL GROUP BY 1, 2
  ) GROUP BY 1
),
s AS (
  SELECT CAST(transaction_date AS DATE) AS day, count(*) AS n, sum(total_amount) AS rev FROM sales GROUP BY 1
)
SELECT CAST(strftime(d.day, '%Y%m%d') AS INTEGER) AS date_id,
       CAST(coalesce(t.users, 0) AS BIGINT) AS total_users,
       CAST(coalesce(sess.sessions, 0) AS BIGINT) AS total_sessions,
       CAST(coalesce(t.views, 0) AS BIGINT) AS total_page_views,
       CAST(coalesce(s.n, 0) AS BIGINT) AS total_transactions,
       CAST(coalesce(s.rev, 0) AS DECIMAL(22,2)) AS total_revenue,
       CASE WHEN coalesce(t.views, 0) > 0 THEN CAST(t.ms AS DOUBLE) / 1000.0 / t.views ELSE 0.0 END
         AS avg_session_duration_seconds,
       CASE WHEN coalesce(sess.sessions, 0) > 0 THEN CAST(sess.bounces AS DOUBLE) / sess.sessions ELSE 0.0 END
         AS bounce_rate,
       CASE WHEN coalesce(t.views, 0) > 0 THEN CAST(coalesce(s.n, 0) AS DOUBLE) / t.views ELSE 0.0 END
         AS conversion_rate,
       TIMESTAMP '{now}' AS updated_at
FROM days d
LEFT JOIN t ON t.day = d.day
LEFT JOIN sess ON sess.day = d.day
LEFT JOIN s ON s.day = d.day
"""
