"""Web-traffic analytics over accepted request rows.

A request's day is the date of its event time. Most questions aggregate by a
small key (day, hour, page, country); Spark aggregates partially on the map
side, so one very active account (a crawler) never lands in a single task.
Questions that need a user's requests in time order use the bucketed
operators of ``martlane.operators.sequence`` for the same reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.dates import as_date, epoch_micros, ts_literal
from martlane.functions.money import to_money_sum
from martlane.functions.urls import is_product_page, page_path, product_id_from_url
from martlane.operators.sequence import sessionize, with_latest_event, with_next_event
from martlane.plans.marts import calendar_in_range, completed, in_range
from martlane.sources.quarantine import ACCEPTED_TABLES_SQL

SECONDS = 1_000_000.0


def _users(activity: DataFrame) -> DataFrame:
    return activity.where(F.col("user_id").isNotNull())


def user_engagement(activity: DataFrame) -> DataFrame:
    """Per user with requests: active days, sessions, requests, first and last request."""
    return _users(activity).groupBy("user_id").agg(
        F.count_distinct(F.to_date("timestamp")).alias("active_days"),
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("page_views"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


USER_ENGAGEMENT_SQL = ACCEPTED_TABLES_SQL + """
SELECT user_id, CAST(count(DISTINCT CAST("timestamp" AS DATE)) AS BIGINT) AS active_days,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions, CAST(count(*) AS BIGINT) AS page_views,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM acc_activity WHERE user_id IS NOT NULL GROUP BY 1
"""


def country_engagement(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Per country with requests: active users, sessions, requests, requests per active user.

    Requests are first reduced to (user, session) counts, so the join to users
    moves one row per user session rather than one per request.
    """
    per_session = _users(activity).groupBy("user_id", "session_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_session.join(users.select("user_id", "country"), "user_id", "left")
        .groupBy("country")
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.count_distinct("session_id").alias("sessions"),
            F.sum("_n").cast("long").alias("page_views"),
        )
        .withColumn("views_per_user", F.col("page_views").cast("double") / F.col("active_users"))
    )


COUNTRY_ENGAGEMENT_SQL = ACCEPTED_TABLES_SQL + """
SELECT u.country, CAST(count(DISTINCT a.user_id) AS BIGINT) AS active_users,
       CAST(count(DISTINCT a.session_id) AS BIGINT) AS sessions, CAST(count(*) AS BIGINT) AS page_views,
       CAST(count(*) AS DOUBLE) / count(DISTINCT a.user_id) AS views_per_user
FROM acc_activity a LEFT JOIN acc_users u USING (user_id)
WHERE a.user_id IS NOT NULL GROUP BY 1
"""


def _active_pairs(activity: DataFrame) -> DataFrame:
    return _users(activity).select("user_id", F.to_date("timestamp").alias("day")).distinct()


def new_vs_returning_daily(calendar: DataFrame, activity: DataFrame, start, end) -> DataFrame:
    """Per calendar day in range: active users, first-time users and returning users."""
    days = calendar_in_range(calendar, start, end)
    firsts = _users(activity).groupBy("user_id").agg(F.to_date(F.min("timestamp")).alias("_first"))
    pairs = _active_pairs(in_range(activity, "timestamp", start, end))
    per_day = (
        pairs.join(firsts, "user_id")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("_active"), F.count_if(F.col("day") == F.col("_first")).alias("_new"))
    )
    active = F.coalesce("_active", F.lit(0)).cast("long")
    new = F.coalesce("_new", F.lit(0)).cast("long")
    return days.join(per_day, "day", "left").select(
        "day", active.alias("active_users"), new.alias("new_users"), (active - new).alias("returning_users")
    )


NEW_VS_RETURNING_DAILY_SQL = ACCEPTED_TABLES_SQL + """,
f AS (SELECT user_id, CAST(min("timestamp") AS DATE) AS first_day FROM acc_activity WHERE user_id IS NOT NULL GROUP BY 1),
p AS (SELECT DISTINCT user_id, CAST("timestamp" AS DATE) AS day FROM acc_activity WHERE user_id IS NOT NULL),
g AS (
  SELECT p.day, count(*) AS active, count(*) FILTER (WHERE p.day = f.first_day) AS new
  FROM p JOIN f USING (user_id) GROUP BY 1
)
SELECT c.full_date AS day, CAST(coalesce(active, 0) AS BIGINT) AS active_users,
       CAST(coalesce(new, 0) AS BIGINT) AS new_users, CAST(coalesce(active, 0) - coalesce(new, 0) AS BIGINT) AS returning_users
FROM acc_calendar c LEFT JOIN g ON g.day = c.full_date
WHERE c.full_date BETWEEN DATE '{start}' AND DATE '{end}'
"""


def rolling_active_users(calendar: DataFrame, activity: DataFrame, start, end) -> DataFrame:
    """Daily, 7-day and 30-day distinct active users for each calendar day in range.

    A user active on day ``a`` counts on days ``a .. a+W-1``. Each user's
    active days are merged into islands whose coverage touches or overlaps;
    every island adds +1 at its first covered day and -1 after its last. A
    running sum of these changes over dates gives exact distinct counts with
    no per-day fan-out of users. The running sum orders one row per distinct
    date, a frame bounded by the days the data spans.
    """
    # Coverage of a day depends only on activity up to that day.
    pairs = _active_pairs(activity.where(F.col("timestamp") < ts_literal(as_date(end) + dt.timedelta(days=1))))
    by_user = Window.partitionBy("user_id").orderBy("day")
    pairs = pairs.withColumn("_prev", F.lag("day").over(by_user))
    events = []
    for width, name in ((1, "dau"), (7, "wau"), (30, "mau")):
        island = F.sum(
            F.when(F.col("_prev").isNull() | (F.datediff("day", "_prev") > width), 1).otherwise(0)
        ).over(by_user.rowsBetween(Window.unboundedPreceding, 0))
        islands = (
            pairs.withColumn("_island", island)
            .groupBy("user_id", "_island")
            .agg(F.min("day").alias("_s"), F.max("day").alias("_e"))
        )
        for col, sign in (("_s", 1), ("_e", -1)):
            at = F.col(col) if sign == 1 else F.date_add(F.col(col), width)
            events.append(
                islands.select(
                    at.alias("day"),
                    *[F.lit(sign if n == name else 0).alias(n) for n in ("dau", "wau", "mau")],
                )
            )
    changes = events[0]
    for e in events[1:]:
        changes = changes.unionByName(e)
    days = calendar_in_range(calendar, start, end).select("day")
    zeros = days.select("day", *[F.lit(0).alias(n) for n in ("dau", "wau", "mau")])
    per_date = changes.unionByName(zeros).groupBy("day").agg(*[F.sum(n).alias(n) for n in ("dau", "wau", "mau")])
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_date.select("day", *[F.sum(n).over(running).cast("long").alias(n) for n in ("dau", "wau", "mau")])
    return totals.join(days, "day")


ROLLING_ACTIVE_USERS_SQL = ACCEPTED_TABLES_SQL + """,
p AS (SELECT DISTINCT user_id, CAST("timestamp" AS DATE) AS day FROM acc_activity WHERE user_id IS NOT NULL),
d AS (SELECT full_date AS day FROM acc_calendar WHERE full_date BETWEEN DATE '{start}' AND DATE '{end}')
SELECT d.day,
  CAST((SELECT count(DISTINCT user_id) FROM p WHERE p.day = d.day) AS BIGINT) AS dau,
  CAST((SELECT count(DISTINCT user_id) FROM p WHERE p.day BETWEEN d.day - INTERVAL 6 DAY AND d.day) AS BIGINT) AS wau,
  CAST((SELECT count(DISTINCT user_id) FROM p WHERE p.day BETWEEN d.day - INTERVAL 29 DAY AND d.day) AS BIGINT) AS mau
FROM d
"""


def peak_usage_hours(activity: DataFrame) -> DataFrame:
    """Requests and distinct users per hour of day, ranked by requests (24 rows at most)."""
    agg = activity.groupBy(F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("distinct_users")
    )
    return agg.withColumn("usage_rank", F.rank().over(Window.orderBy(F.col("requests").desc())).cast("int"))


PEAK_USAGE_HOURS_SQL = ACCEPTED_TABLES_SQL + """
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_users,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS usage_rank
FROM acc_activity GROUP BY 1
"""


def day_of_week_performance(calendar: DataFrame, activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Requests, mean response time, completed orders and revenue per ISO weekday (all 7 rows)."""
    cal = F.broadcast(calendar.select(F.col("full_date").alias("day"), "day_of_week"))
    act = (
        activity.groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("_v"), F.sum("response_time_ms").alias("_ms"), F.count("response_time_ms").alias("_ms_n"))
        .join(cal, "day")
        .groupBy("day_of_week")
        .agg(F.sum("_v").alias("_v"), F.sum("_ms").alias("_ms"), F.sum("_ms_n").alias("_ms_n"))
    )
    sales = (
        completed(transactions)
        .groupBy(F.to_date("transaction_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("_o"), F.sum("total_amount").alias("_rev"))
        .join(cal, "day")
        .groupBy("day_of_week")
        .agg(F.sum("_o").alias("_o"), F.sum("_rev").alias("_rev"))
    )
    weekdays = calendar.select("day_of_week", "day_name").distinct()
    return weekdays.join(act, "day_of_week", "left").join(sales, "day_of_week", "left").select(
        F.col("day_of_week").cast("int"),
        "day_name",
        F.coalesce("_v", F.lit(0)).cast("long").alias("page_views"),
        F.when(F.col("_ms_n") > 0, F.col("_ms").cast("double") / F.col("_ms_n")).alias("avg_response_ms"),
        F.coalesce("_o", F.lit(0)).cast("long").alias("orders"),
        to_money_sum(F.col("_rev")).alias("revenue"),
    )


DAY_OF_WEEK_PERFORMANCE_SQL = ACCEPTED_TABLES_SQL + """,
a AS (
  SELECT c.day_of_week, count(*) AS v, sum(response_time_ms) AS ms, count(response_time_ms) AS ms_n
  FROM acc_activity x JOIN acc_calendar c ON c.full_date = CAST(x."timestamp" AS DATE) GROUP BY 1
),
s AS (
  SELECT c.day_of_week, count(*) AS o, sum(total_amount) AS rev
  FROM sales x JOIN acc_calendar c ON c.full_date = CAST(x.transaction_date AS DATE) GROUP BY 1
),
w AS (SELECT DISTINCT day_of_week, day_name FROM acc_calendar)
SELECT CAST(w.day_of_week AS INTEGER) AS day_of_week, w.day_name, CAST(coalesce(a.v, 0) AS BIGINT) AS page_views,
       CASE WHEN a.ms_n > 0 THEN CAST(a.ms AS DOUBLE) / a.ms_n END AS avg_response_ms,
       CAST(coalesce(s.o, 0) AS BIGINT) AS orders, CAST(coalesce(s.rev, 0) AS DECIMAL(22,2)) AS revenue
FROM w LEFT JOIN a USING (day_of_week) LEFT JOIN s USING (day_of_week)
"""


def _session_bounds(activity: DataFrame, keys: list[str]) -> DataFrame:
    return activity.groupBy(*keys).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_product_page("page_url")).alias("product_views"),
        F.count_if(F.col("action_type") == "add_to_cart").alias("cart_adds"),
    )


def _seconds_between(a: str, b: str) -> F.Column:
    return (epoch_micros(b) - epoch_micros(a)).cast("double") / SECONDS


def average_session_duration(activity: DataFrame) -> DataFrame:
    """Sessions, mean first-to-last elapsed seconds (single hits count 0), single-hit sessions."""
    sessions = _session_bounds(activity.where(F.col("session_id").isNotNull()), ["session_id"])
    # Sum exact microseconds, then divide once: the mean does not depend on summation order.
    span = epoch_micros("session_end") - epoch_micros("session_start")
    return sessions.agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.sum(span).cast("double") / F.count(F.lit(1)) / SECONDS).alias("avg_duration_seconds"),
        F.count_if(F.col("requests") == 1).alias("single_hit_sessions"),
    )


AVERAGE_SESSION_DURATION_SQL = ACCEPTED_TABLES_SQL + """,
s AS (
  SELECT session_id, min("timestamp") AS a, max("timestamp") AS b, count(*) AS n
  FROM acc_activity WHERE session_id IS NOT NULL GROUP BY 1
)
SELECT CAST(count(*) AS BIGINT) AS sessions,
       CAST(sum(epoch_us(b) - epoch_us(a)) AS DOUBLE) / count(*) / 1000000.0 AS avg_duration_seconds,
       CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS single_hit_sessions
FROM s
"""


def session_summary(activity: DataFrame) -> DataFrame:
    """One row per (session_id, user_id): bounds, requests, product views, cart adds, duration, bounce."""
    sessions = _session_bounds(activity.where(F.col("session_id").isNotNull()), ["session_id", "user_id"])
    return sessions.select(
        "session_id",
        "user_id",
        "session_start",
        "session_end",
        "requests",
        "product_views",
        "cart_adds",
        _seconds_between("session_start", "session_end").alias("duration_seconds"),
        (F.col("requests") == 1).alias("bounced"),
    )


SESSION_SUMMARY_SQL = ACCEPTED_TABLES_SQL + """
SELECT session_id, user_id, min("timestamp") AS session_start, max("timestamp") AS session_end,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE regexp_full_match(page_url, '/product/[0-9]+')) AS BIGINT) AS product_views,
       CAST(count(*) FILTER (WHERE action_type = 'add_to_cart') AS BIGINT) AS cart_adds,
       CAST(epoch_us(max("timestamp")) - epoch_us(min("timestamp")) AS DOUBLE) / 1000000.0 AS duration_seconds,
       count(*) = 1 AS bounced
FROM acc_activity WHERE session_id IS NOT NULL GROUP BY 1, 2
"""


def sessionize_by_gap(activity: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions inferred from each user's request times with an inactivity gap."""
    rows = _users(activity).select("user_id", "timestamp", "log_id")
    numbered = sessionize(rows, "user_id", "timestamp", "log_id", gap_minutes * 60)
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
    )


SESSIONIZE_BY_GAP_SQL = ACCEPTED_TABLES_SQL + """,
r AS (
  SELECT user_id, "timestamp", log_id,
         lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp", log_id) AS prev
  FROM acc_activity WHERE user_id IS NOT NULL
),
f AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us("timestamp") - epoch_us(prev) > {gap_us} THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY "timestamp", log_id ROWS UNBOUNDED PRECEDING) AS session_no
  FROM r
)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min("timestamp") AS session_start,
       max("timestamp") AS session_end, CAST(count(*) AS BIGINT) AS requests
FROM f GROUP BY 1, 2
"""


def error_rate_by_page(activity: DataFrame) -> DataFrame:
    """Requests, client and server errors and error rate per page path."""
    return (
        activity.groupBy(page_path("page_url").alias("page_path"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status_code") >= 400).alias("errors"),
            F.count_if(F.col("status_code") >= 500).alias("server_errors"),
        )
        .withColumn("error_rate", F.col("errors").cast("double") / F.col("requests"))
    )


ERROR_RATE_BY_PAGE_SQL = ACCEPTED_TABLES_SQL + """
SELECT split_part(page_url, '?', 1) AS page_path, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE status_code >= 500) AS BIGINT) AS server_errors,
       CAST(count(*) FILTER (WHERE status_code >= 400) AS DOUBLE) / count(*) AS error_rate
FROM acc_activity GROUP BY 1
"""


def hourly_traffic_heatmap(calendar: DataFrame, activity: DataFrame, start, end) -> DataFrame:
    """Requests, users and mean response time for every hour of every calendar day in range."""
    grid = calendar_in_range(calendar, start, end).select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    agg = (
        in_range(activity, "timestamp", start, end)
        .groupBy(F.to_date("timestamp").alias("day"), F.hour("timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_distinct("user_id").alias("_u"),
            F.avg(F.col("response_time_ms").cast("double")).alias("avg_response_ms"),
        )
    )
    return grid.join(agg, ["day", "hour"], "left").select(
        "day",
        F.col("hour").cast("int"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("_u", F.lit(0)).cast("long").alias("distinct_users"),
        "avg_response_ms",
    )


HOURLY_TRAFFIC_HEATMAP_SQL = ACCEPTED_TABLES_SQL + """,
g AS (
  SELECT c.full_date AS day, CAST(h.hour AS INTEGER) AS hour
  FROM acc_calendar c CROSS JOIN range(24) h(hour)
  WHERE c.full_date BETWEEN DATE '{start}' AND DATE '{end}'
),
a AS (
  SELECT CAST("timestamp" AS DATE) AS day, CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS n,
         count(DISTINCT user_id) AS u, avg(CAST(response_time_ms AS DOUBLE)) AS avg_response_ms
  FROM acc_activity GROUP BY 1, 2
)
SELECT g.day, g.hour, CAST(coalesce(a.n, 0) AS BIGINT) AS requests, CAST(coalesce(a.u, 0) AS BIGINT) AS distinct_users,
       a.avg_response_ms
FROM g LEFT JOIN a USING (day, hour)
"""


def heavy_users(calendar: DataFrame, activity: DataFrame, start, end, k: int = 5) -> DataFrame:
    """Per calendar day in range, the ``k`` users with the most requests and their share of traffic.

    The rank filter lets Spark keep only the top ``k`` per day in each task
    before the shuffle, so a day's full user list is never gathered.
    """
    days = calendar_in_range(calendar, start, end).select("day")
    act = in_range(activity, "timestamp", start, end).withColumn("day", F.to_date("timestamp"))
    totals = act.groupBy("day").agg(F.count(F.lit(1)).alias("_all"))
    per_user = act.where(F.col("user_id").isNotNull()).groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("user_id").asc())
    top = per_user.withColumn("request_rank", F.row_number().over(w)).where(F.col("request_rank") <= k)
    return top.join(days, "day").join(totals, "day").select(
        "day",
        F.col("request_rank").cast("int"),
        "user_id",
        "requests",
        (F.col("requests").cast("double") / F.col("_all")).alias("share"),
    )


HEAVY_USERS_SQL = ACCEPTED_TABLES_SQL + """,
a AS (SELECT *, CAST("timestamp" AS DATE) AS day FROM acc_activity),
t AS (SELECT day, count(*) AS total FROM a GROUP BY 1),
u AS (
  SELECT day, user_id, count(*) AS requests,
         row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, user_id) AS rk
  FROM a WHERE user_id IS NOT NULL GROUP BY 1, 2
)
SELECT u.day, CAST(rk AS INTEGER) AS request_rank, user_id, CAST(requests AS BIGINT) AS requests,
       CAST(requests AS DOUBLE) / t.total AS share
FROM u JOIN t USING (day) JOIN acc_calendar c ON c.full_date = u.day
WHERE rk <= {k} AND u.day BETWEEN DATE '{start}' AND DATE '{end}'
"""


def purchase_funnel(calendar: DataFrame, activity: DataFrame, transactions: DataFrame, start, end) -> DataFrame:
    """Per calendar day in range, distinct users at each stage: view, cart, checkout, purchase."""
    days = calendar_in_range(calendar, start, end).select("day")
    uid = F.col("user_id")
    stages = (
        _users(in_range(activity, "timestamp", start, end))
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(
            F.count_distinct(F.when(is_product_page("page_url"), uid)).alias("_viewers"),
            F.count_distinct(F.when(F.col("action_type") == "add_to_cart", uid)).alias("_carters"),
            F.count_distinct(F.when(F.col("page_url") == "/checkout", uid)).alias("_checkouts"),
        )
    )
    buyers = (
        completed(in_range(transactions, "transaction_date", start, end))
        .where(uid.isNotNull())
        .groupBy(F.to_date("transaction_date").alias("day"))
        .agg(F.count_distinct("user_id").alias("_buyers"))
    )
    return days.join(stages, "day", "left").join(buyers, "day", "left").select(
        "day",
        *[F.coalesce(f"_{c}", F.lit(0)).cast("long").alias(c) for c in ("viewers", "carters", "checkouts", "buyers")],
    )


PURCHASE_FUNNEL_SQL = ACCEPTED_TABLES_SQL + """,
a AS (
  SELECT CAST("timestamp" AS DATE) AS day,
         count(DISTINCT user_id) FILTER (WHERE regexp_full_match(page_url, '/product/[0-9]+')) AS viewers,
         count(DISTINCT user_id) FILTER (WHERE action_type = 'add_to_cart') AS carters,
         count(DISTINCT user_id) FILTER (WHERE page_url = '/checkout') AS checkouts
  FROM acc_activity WHERE user_id IS NOT NULL GROUP BY 1
),
b AS (SELECT CAST(transaction_date AS DATE) AS day, count(DISTINCT user_id) AS buyers FROM sales WHERE user_id IS NOT NULL GROUP BY 1)
SELECT c.full_date AS day, CAST(coalesce(viewers, 0) AS BIGINT) AS viewers, CAST(coalesce(carters, 0) AS BIGINT) AS carters,
       CAST(coalesce(checkouts, 0) AS BIGINT) AS checkouts, CAST(coalesce(buyers, 0) AS BIGINT) AS buyers
FROM acc_calendar c LEFT JOIN a ON a.day = c.full_date LEFT JOIN b ON b.day = c.full_date
WHERE c.full_date BETWEEN DATE '{start}' AND DATE '{end}'
"""


def abandoned_carts(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Sessions with a cart add and no completed purchase by the user from the session's
    first request through 24 hours after its last.

    Each session looks up the user's first purchase at or after its start and is
    abandoned unless that purchase falls before its end plus 24 hours.
    """
    sessions = (
        _users(activity)
        .where(F.col("session_id").isNotNull())
        .groupBy("user_id", "session_id")
        .agg(
            F.count_if(F.col("action_type") == "add_to_cart").alias("cart_adds"),
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
        )
        .where(F.col("cart_adds") > 0)
    )
    purchases = _users(completed(transactions)).select("user_id", F.col("transaction_date").alias("session_start"))
    limit = F.col("session_end") + F.expr("INTERVAL 24 HOURS")
    followed = with_next_event(sessions, purchases, ["user_id"], "session_start", "_next")
    return followed.where(F.col("_next").isNull() | (F.col("_next") > limit)).drop("_next")


ABANDONED_CARTS_SQL = ACCEPTED_TABLES_SQL + """,
s AS (
  SELECT user_id, session_id, count(*) FILTER (WHERE action_type = 'add_to_cart') AS cart_adds,
         min("timestamp") AS session_start, max("timestamp") AS session_end
  FROM acc_activity WHERE user_id IS NOT NULL AND session_id IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, session_id, CAST(cart_adds AS BIGINT) AS cart_adds, session_start, session_end
FROM s WHERE cart_adds > 0 AND NOT EXISTS (
  SELECT 1 FROM sales x WHERE x.user_id = s.user_id
    AND x.transaction_date >= s.session_start AND x.transaction_date <= s.session_end + INTERVAL 24 HOUR
)
"""


SEARCH_PAGE = "/search?q="


def search_terms(url: Column) -> Column:
    """The distinct words of a search page's address, lower-cased: split at '+', up to the first '&'."""
    query = F.substring_index(F.substr(url, F.lit(len(SEARCH_PAGE) + 1)), "&", 1)
    return F.array_distinct(F.array_remove(F.split(F.lower(query), r"\+"), ""))


def search_term_conversion(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per search word: searches, users, and searches followed by a cart add in the session or a purchase within a day.

    Each search looks ahead for the first event of either kind, so it counts once
    however many follow.
    """
    searches = activity.where(F.col("page_url").startswith(SEARCH_PAGE)).select("user_id", "session_id", "timestamp", search_terms(F.col("page_url")).alias("terms"))
    # Searches without a user or session can't be followed; they skip the look-ahead, so that NULL keys form no group.
    by_user, by_session = F.col("user_id").isNotNull(), F.col("user_id").isNotNull() & F.col("session_id").isNotNull()
    carts = activity.where(by_session & (F.col("action_type") == "add_to_cart"))
    carted = with_next_event(searches.where(by_session), carts, ["user_id", "session_id"], "timestamp", "_cart", same_time=False)
    known = carted.unionByName(searches.where(~by_session).withColumn("_cart", F.lit(None).cast("timestamp_ntz")))
    purchases = _users(completed(transactions)).select("user_id", F.col("transaction_date").alias("timestamp"))
    bought = with_next_event(known.where(by_user), purchases, ["user_id"], "timestamp", "_purchase")
    followed = bought.unionByName(known.where(~by_user).withColumn("_purchase", F.lit(None).cast("timestamp_ntz")))
    in_time = F.col("_purchase") <= F.col("timestamp") + F.expr("INTERVAL 24 HOURS")
    return (
        followed.select("user_id", F.explode("terms").alias("term"), F.col("_cart").isNotNull().alias("_carted"), in_time.alias("_bought"))
        .groupBy("term", "user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("_carted").alias("c"), F.count_if("_bought").alias("b"))
        .groupBy("term")
        .agg(
            F.sum("n").alias("searches"),
            F.count("user_id").alias("users"),
            F.sum("c").alias("cart_searches"),
            F.sum("b").alias("buying_searches"),
        )
    )


SEARCH_TERM_CONVERSION_SQL = ACCEPTED_TABLES_SQL + """,
s AS (
  SELECT log_id, user_id, session_id, "timestamp" AS t,
         list_distinct(list_filter(string_split(lower(split_part(substr(page_url, 11), '&', 1)), '+'), lambda x: x <> '')) AS terms
  FROM acc_activity WHERE starts_with(page_url, '/search?q=')
),
f AS (
  SELECT s.*,
    EXISTS (SELECT 1 FROM acc_activity a WHERE a.action_type = 'add_to_cart' AND a.user_id = s.user_id
            AND a.session_id = s.session_id AND a."timestamp" > s.t) AS carted,
    EXISTS (SELECT 1 FROM sales x WHERE x.user_id = s.user_id AND x.transaction_date >= s.t
            AND x.transaction_date <= s.t + INTERVAL 24 HOUR) AS bought
  FROM s
)
SELECT term, CAST(count(*) AS BIGINT) AS searches, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE carted) AS BIGINT) AS cart_searches,
       CAST(count(*) FILTER (WHERE bought) AS BIGINT) AS buying_searches
FROM (SELECT *, unnest(terms) AS term FROM f) GROUP BY term
"""


def click_session_link(clicks: DataFrame, activity: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Per click: session and page of the user's latest request not after the click, if it is at most ``gap_seconds`` old."""
    requests = _users(activity).where(F.col("session_id").isNotNull())
    requests = requests.select("user_id", "timestamp", "log_id", "session_id", "page_url")
    rows = clicks.select("click_id", "user_id", F.col("click_timestamp").alias("timestamp"))
    linked = with_latest_event(_users(rows), requests, ["user_id"], "timestamp", "log_id", ["session_id", "page_url"], "_request")
    waited = epoch_micros("timestamp") - epoch_micros("_request.timestamp")
    recent = waited <= gap_seconds * 1_000_000
    linked = linked.select(
        "click_id",
        F.when(recent, F.col("_request.session_id")).alias("session_id"),
        F.when(recent, F.col("_request.page_url")).alias("page_url"),
        F.when(recent, waited / SECONDS).alias("seconds_since_request"),
    )
    # Clicks without a user can't be linked; they skip the search, so that they form no group.
    return linked.unionByName(rows.where(F.col("user_id").isNull()).select("click_id"), allowMissingColumns=True)


CLICK_SESSION_LINK_SQL = ACCEPTED_TABLES_SQL + """,
linked AS (
  SELECT c.click_id, a.session_id, a.page_url, date_diff('microsecond', a."timestamp", c.click_timestamp) / 1000000.0 AS waited,
         row_number() OVER (PARTITION BY c.click_id ORDER BY a."timestamp" DESC, a.log_id DESC) AS place
  FROM acc_clicks c JOIN acc_activity a
    ON a.user_id = c.user_id AND a.session_id IS NOT NULL
   AND a."timestamp" <= c.click_timestamp AND a."timestamp" >= c.click_timestamp - INTERVAL 30 MINUTE
)
SELECT c.click_id, session_id, page_url, CAST(waited AS DOUBLE) AS seconds_since_request
FROM acc_clicks c LEFT JOIN (SELECT * FROM linked WHERE place = 1) l ON l.click_id = c.click_id
"""


# --- approximate dashboards ------------------------------------------------------


def approx_daily_distinct_users(calendar: DataFrame, activity: DataFrame, start, end, rsd: float = 0.01) -> DataFrame:
    """Per calendar day in range: exact requests and HyperLogLog++ distinct users."""
    days = calendar_in_range(calendar, start, end).select("day")
    agg = (
        _users(in_range(activity, "timestamp", start, end))
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("_n"), F.approx_count_distinct("user_id", rsd).alias("_u"))
    )
    return days.join(agg, "day", "left").select(
        "day", F.coalesce("_n", F.lit(0)).cast("long").alias("requests"), F.coalesce("_u", F.lit(0)).cast("long").alias("approx_users")
    )


def approx_response_time_quantiles(calendar: DataFrame, activity: DataFrame, start, end, accuracy: int = 10_000) -> DataFrame:
    """Per calendar day in range with response times: count and approximate p50, p95, p99."""
    days = calendar_in_range(calendar, start, end).select("day")
    q = F.percentile_approx("response_time_ms", [0.5, 0.95, 0.99], accuracy)
    agg = (
        in_range(activity, "timestamp", start, end)
        .where(F.col("response_time_ms").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
        .join(days, "day")
    )
    return agg.select(
        "day", "requests", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p95", "p99"))]
    )


def approx_top_viewed_products(activity: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most viewed product pages with their view counts.

    Partial aggregation already bounds the shuffle to one row per product and
    task, so the counts here are exact, which meets any approximate bound.
    """
    views = (
        activity.select(product_id_from_url("page_url").alias("product_id"))
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("approx_views"))
    )
    return views.orderBy(F.col("approx_views").desc(), F.col("product_id").asc()).limit(k)
