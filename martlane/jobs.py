"""Named jobs over raw tables or a stored warehouse.

Each job takes ``(spark, source_dir, **parameters)`` and returns a DataFrame.
``source_dir`` is either a folder of raw tables (one Parquet dataset per
table), validated on the fly with the load's acceptance rules, or a stored
warehouse written by ``ingest_warehouse``, read as loaded with day filters
pruning its ``event_date`` partitions.
Jobs that store results (marts, exports) write under ``work_dir``, which
defaults to a new folder under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane import schemas
from martlane.functions.dates import as_date
from martlane.operators.upsert import read_table, upsert
from martlane.plans import analytics, behaviour, deliveries, demand, features, history, marts, pipelines, profile, quality, recommendations, traffic, upkeep
from martlane.runtime import scratch_dir
from martlane.plans.warehouse import Warehouse
from martlane.sources.raw import Tables

START = "2024-11-01"
END = "2024-12-31"
NOW = "2025-01-01 06:00:00"


def mart_path(work_dir: str, mart: str) -> str:
    return f"{work_dir.rstrip('/')}/{schemas.MARTS[mart]['layer']}/{mart}"


def compute_mart(t, mart: str, start, end, now) -> DataFrame:
    """One mart over accepted rows for the days ``[start, end]``."""
    return pipelines.compute_marts(t, start, end, now)[mart]


def _stored_mart(spark: SparkSession, source_dir: str, mart: str, start, end, now, work_dir) -> DataFrame:
    work_dir = work_dir or scratch_dir(spark, "marts")
    spec = schemas.MARTS[mart]
    t = _t(spark, source_dir)
    target = mart_path(work_dir, mart)
    # Mart keys are unique by construction (grouped by them).
    upsert(compute_mart(t, mart, start, end, now), target, spec["keys"], spec["schema"], check_keys=False)
    lo, hi = as_date(start), as_date(end)
    ids = (lo.year * 10000 + lo.month * 100 + lo.day, hi.year * 10000 + hi.month * 100 + hi.day)
    return read_table(spark, target, spec["schema"]).where(F.col("date_id").between(*ids))


def daily_user_metrics(spark: SparkSession, source_dir: str, start=START, end=END, now=NOW, work_dir=None) -> DataFrame:
    """Per user and day: sessions, requests, response time, sales and revenue; upserted."""
    return _stored_mart(spark, source_dir, "daily_user_metrics", start, end, now, work_dir)


def daily_product_performance(spark: SparkSession, source_dir: str, start=START, end=END, now=NOW, work_dir=None) -> DataFrame:
    """Per catalogue product and day: views, clicks, sales, revenue, conversion, mean price; upserted."""
    return _stored_mart(spark, source_dir, "daily_product_performance", start, end, now, work_dir)


def daily_overall_metrics(spark: SparkSession, source_dir: str, start=START, end=END, now=NOW, work_dir=None) -> DataFrame:
    """Site-wide daily users, sessions, requests, sales, revenue, bounce and conversion; upserted."""
    return _stored_mart(spark, source_dir, "daily_overall_metrics", start, end, now, work_dir)


# --- analytics over accepted rows ---------------------------------------------

def _t(spark: SparkSession, source_dir: str):
    """Accepted rows of ``source_dir``: a stored warehouse is read as loaded
    (partition-pruned, no re-validation); raw tables are validated on the fly."""
    if Warehouse.is_warehouse(spark, source_dir):
        return Warehouse.stored(spark, source_dir)
    return Tables(spark, source_dir)


def product_performance(spark, source_dir):
    """Completed orders, units, revenue and distinct buyers per catalogue product."""
    t = _t(spark, source_dir)
    return analytics.product_performance(t.accepted("shop_products"), t.accepted("shop_transactions"))


def user_engagement(spark, source_dir):
    """Per user with requests: active days, sessions, requests, first and last request."""
    return traffic.user_engagement(_t(spark, source_dir).accepted("activity_logs"))


def customer_lifetime_value_by_cohort(spark, source_dir):
    """Revenue and running value per buyer of each first-purchase week, by weeks since."""
    return analytics.customer_lifetime_value_by_cohort(_t(spark, source_dir).accepted("shop_transactions"))


def cohort_retention(spark, source_dir):
    """Buyers by first-purchase week and weeks since, with the share of the cohort."""
    return analytics.cohort_retention(_t(spark, source_dir).accepted("shop_transactions"))


def customer_lifetime_value(spark, source_dir):
    """Per buyer: orders, revenue, mean order value, first and last order, lifespan."""
    return analytics.customer_lifetime_value(_t(spark, source_dir).accepted("shop_transactions"))


def top_customers_by_revenue(spark, source_dir, k=10):
    """The k users with the most completed revenue, with name, email and country."""
    t = _t(spark, source_dir)
    return analytics.top_customers_by_revenue(t.accepted("shop_users"), t.accepted("shop_transactions"), k)


def customer_retention_rate(spark, source_dir):
    """Share of each week's buyers who buy again the following week."""
    return analytics.customer_retention_rate(_t(spark, source_dir).accepted("shop_transactions"))


def country_engagement(spark, source_dir):
    """Per country: active users, sessions, requests and requests per active user."""
    t = _t(spark, source_dir)
    return traffic.country_engagement(t.accepted("shop_users"), t.accepted("activity_logs"))


def order_value_by_country(spark, source_dir):
    """Completed orders, buyers, revenue and mean order value per buyer country."""
    t = _t(spark, source_dir)
    return analytics.order_value_by_country(t.accepted("shop_users"), t.accepted("shop_transactions"))


def new_vs_returning_daily(spark, source_dir, start=START, end=END):
    """Per day: active users split into first-time and returning."""
    t = _t(spark, source_dir)
    return traffic.new_vs_returning_daily(t.accepted("calendar_days"), t.accepted("activity_logs"), start, end)


def rolling_active_users(spark, source_dir, start=START, end=END):
    """Daily, weekly and monthly active users per day."""
    t = _t(spark, source_dir)
    return traffic.rolling_active_users(t.accepted("calendar_days"), t.accepted("activity_logs"), start, end)


def rfm_segments(spark, source_dir, as_of="2025-01-01"):
    """Recency, frequency and monetary scores (1-5) per buyer."""
    return analytics.rfm_segments(_t(spark, source_dir).accepted("shop_transactions"), as_of)


def peak_usage_hours(spark, source_dir):
    """Requests and distinct users per hour of day, ranked by requests."""
    return traffic.peak_usage_hours(_t(spark, source_dir).accepted("activity_logs"))


def day_of_week_performance(spark, source_dir):
    """Requests, mean response time, completed orders and revenue per ISO weekday."""
    t = _t(spark, source_dir)
    return traffic.day_of_week_performance(
        t.accepted("calendar_days"), t.accepted("activity_logs"), t.accepted("shop_transactions")
    )


def average_session_duration(spark, source_dir):
    """Mean first-to-last elapsed time of sessions; single hits count zero."""
    return traffic.average_session_duration(_t(spark, source_dir).accepted("activity_logs"))


def error_rate_by_page(spark, source_dir):
    """Requests, client and server errors and error rate per page path."""
    return traffic.error_rate_by_page(_t(spark, source_dir).accepted("activity_logs"))


def hourly_traffic_heatmap(spark, source_dir, start=START, end=END):
    """Requests, users and mean response time for every hour of every day in a range."""
    t = _t(spark, source_dir)
    return traffic.hourly_traffic_heatmap(t.accepted("calendar_days"), t.accepted("activity_logs"), start, end)


def heavy_users(spark, source_dir, start=START, end=END, k=5):
    """Per day, the k users with the most requests and their share of traffic."""
    t = _t(spark, source_dir)
    return traffic.heavy_users(t.accepted("calendar_days"), t.accepted("activity_logs"), start, end, k)


def payment_method_daily(spark, source_dir, start=START, end=END):
    """Completed orders and revenue per day and payment method."""
    t = _t(spark, source_dir)
    return analytics.payment_method_daily(t.accepted("calendar_days"), t.accepted("shop_transactions"), start, end)


def category_profitability(spark, source_dir):
    """Completed revenue, cost of goods, profit and margin per product category."""
    t = _t(spark, source_dir)
    return analytics.category_profitability(t.accepted("shop_products"), t.accepted("shop_transactions"))


def viewed_never_purchased(spark, source_dir):
    """Catalogue products viewed but never sold."""
    t = _t(spark, source_dir)
    return analytics.viewed_never_purchased(
        t.accepted("shop_products"), t.accepted("activity_logs"), t.accepted("shop_transactions")
    )


def refund_rate_by_category(spark, source_dir):
    """Completed and refunded purchases and the refund rate per category."""
    t = _t(spark, source_dir)
    return analytics.refund_rate_by_category(t.accepted("shop_products"), t.accepted("shop_transactions"))


def price_mismatch_report(spark, source_dir):
    """Purchases charged off list price or with a total other than quantity times price."""
    t = _t(spark, source_dir)
    return quality.price_mismatch_report(t.accepted("shop_products"), t.accepted("shop_transactions"))


def product_copurchase_pairs(spark, source_dir, min_baskets=2):
    """Product pairs bought by one user on one day, with their basket counts."""
    return analytics.product_copurchase_pairs(_t(spark, source_dir).accepted("shop_transactions"), min_baskets)


def purchase_funnel(spark, source_dir, start=START, end=END):
    """Per day, users at each funnel stage."""
    t = _t(spark, source_dir)
    return traffic.purchase_funnel(
        t.accepted("calendar_days"), t.accepted("activity_logs"), t.accepted("shop_transactions"), start, end
    )


def abandoned_carts(spark, source_dir):
    """Sessions with a cart add and no completed purchase within a day of their end."""
    t = _t(spark, source_dir)
    return traffic.abandoned_carts(t.accepted("activity_logs"), t.accepted("shop_transactions"))


def session_summary(spark, source_dir):
    """One fact row per web session."""
    return traffic.session_summary(_t(spark, source_dir).accepted("activity_logs"))


def sessionize_by_gap(spark, source_dir, gap_minutes=30):
    """Sessions inferred from request times with an inactivity gap."""
    return traffic.sessionize_by_gap(_t(spark, source_dir).accepted("activity_logs"), gap_minutes)


def referrer_attribution(spark, source_dir):
    """Completed sales credited to the referrer of the last same-day click on the product."""
    t = _t(spark, source_dir)
    return analytics.referrer_attribution(t.accepted("clickstream"), t.accepted("shop_transactions"))


def first_touch_channels(spark, source_dir):
    """Users and completed revenue by the referrer of each user's first click."""
    t = _t(spark, source_dir)
    return analytics.first_touch_channels(t.accepted("clickstream"), t.accepted("shop_transactions"))


def device_browser_mix(spark, source_dir):
    """Clicks, users and mean dwell time per device type and browser."""
    return analytics.device_browser_mix(_t(spark, source_dir).accepted("clickstream"))


def revenue_rollup(spark, source_dir):
    """Completed revenue by country and category with subtotals and a grand total."""
    t = _t(spark, source_dir)
    return analytics.revenue_rollup(t.accepted("shop_users"), t.accepted("shop_products"), t.accepted("shop_transactions"))


def repeat_purchase_interval(spark, source_dir):
    """Per repeat buyer, the mean, smallest and largest gap between completed purchases."""
    return analytics.repeat_purchase_interval(_t(spark, source_dir).accepted("shop_transactions"))


def brand_supplier_sales(spark, source_dir):
    """Completed orders, units, revenue, cost and profit per brand and supplier."""
    t = _t(spark, source_dir)
    return analytics.brand_supplier_sales(t.accepted("shop_products"), t.accepted("shop_transactions"))


def approx_daily_distinct_users(spark, source_dir, start=START, end=END):
    """Approximate distinct active users per day."""
    t = _t(spark, source_dir)
    return traffic.approx_daily_distinct_users(t.accepted("calendar_days"), t.accepted("activity_logs"), start, end)


def approx_response_time_quantiles(spark, source_dir, start=START, end=END):
    """Approximate median, 95th and 99th percentile response time per day."""
    t = _t(spark, source_dir)
    return traffic.approx_response_time_quantiles(t.accepted("calendar_days"), t.accepted("activity_logs"), start, end)


def approx_top_viewed_products(spark, source_dir, k=20):
    """The most viewed product pages with their view counts."""
    return traffic.approx_top_viewed_products(_t(spark, source_dir).accepted("activity_logs"), k)


def top_users_by_transactions(spark, source_dir, k=10):
    """The k users with the most purchases of any status, with name, email and spend."""
    t = _t(spark, source_dir)
    return analytics.top_users_by_transactions(t.accepted("shop_users"), t.accepted("shop_transactions"), k)


def entity_totals(spark, source_dir):
    """Distinct users and distinct products in one row."""
    t = _t(spark, source_dir)
    return analytics.entity_totals(t.accepted("shop_users"), t.accepted("shop_products"))


def users_by_country(spark, source_dir):
    """Users and active users per country value."""
    return analytics.users_by_country(_t(spark, source_dir).accepted("shop_users"))


def daily_revenue_trend(spark, source_dir, start=START, end=END):
    """Completed orders and revenue per calendar day, idle days zero."""
    t = _t(spark, source_dir)
    return analytics.daily_revenue(t.accepted("calendar_days"), t.accepted("shop_transactions"), start, end)


def window_revenue_change(spark, source_dir, start=START, end=END):
    """Day-over-day change in completed revenue."""
    t = _t(spark, source_dir)
    return analytics.window_revenue_change(t.accepted("calendar_days"), t.accepted("shop_transactions"), start, end)


def window_revenue_frames(spark, source_dir, start=START, end=END, days=7):
    """Running total and trailing mean of completed revenue per day."""
    t = _t(spark, source_dir)
    return analytics.window_revenue_frames(t.accepted("calendar_days"), t.accepted("shop_transactions"), start, end, days)


def window_rank_products(spark, source_dir, k=3):
    """Top k products per category by completed revenue, ties kept."""
    t = _t(spark, source_dir)
    return analytics.window_rank_products(t.accepted("shop_products"), t.accepted("shop_transactions"), k)


def product_conversion_ranking(spark, source_dir, start=START, end=END, k=10, now=NOW):
    """Top products by summed sales over summed views from the product mart."""
    t = _t(spark, source_dir)
    mart = compute_mart(t, "daily_product_performance", start, end, now)
    return analytics.product_conversion_ranking(mart, t.accepted("shop_products"), k)


def data_quality_report(spark, source_dir):
    """Violations per table and rule over the raw rows."""
    t = _t(spark, source_dir)
    return quality.data_quality_report({n: t.raw(n) for n in schemas.TABLES})


def late_arrival_report(spark, source_dir):
    """Per fact table and event day, rows that landed too late for the next day's refresh."""
    t = _t(spark, source_dir)
    return quality.late_arrival_report({n: t.accepted(n) for n in schemas.FACTS})


def mart_reconciliation(spark, source_dir, start=START, end=END, now=NOW):
    """Per day, the user mart's totals against the overall mart's and their gaps."""
    t = _t(spark, source_dir)
    return quality.mart_reconciliation(
        compute_mart(t, "daily_user_metrics", start, end, now), compute_mart(t, "daily_overall_metrics", start, end, now)
    )


def quarantine_rows(spark, source_dir, work_dir=None):
    """Store accepted and rejected rows apart; return the verdict on every raw row, with its reason if rejected."""
    t = _t(spark, source_dir)
    wh = Warehouse(t.raw("shop_users").sparkSession, work_dir or scratch_dir(spark, "warehouse"))
    for table in schemas.DIMENSIONS + schemas.FACTS:
        pipelines.store_table(wh, table, t.raw(table))
    return pipelines.stored_verdicts(wh)


# --- pipelines -----------------------------------------------------------------


def refresh_marts(spark, source_dir, start=START, end=END, now=NOW, work_dir=None):
    """Recompute the three marts for a range, upsert them, and report stored row counts."""
    work_dir = work_dir or scratch_dir(spark, "warehouse")
    return pipelines.refresh_marts(_t(spark, source_dir), work_dir, start, end, now)


def _run_time(now=None) -> dt.datetime:
    """``now``, a time without zone, or the current time in UTC."""
    return dt.datetime.fromisoformat(str(now)) if now else dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0)


def refresh_yesterday(spark, source_dir, now=None, work_dir=None):
    """The scheduled daily refresh: recompute the marts for the day before ``now`` (by default, the current time)."""
    now = _run_time(now)
    day = (now - dt.timedelta(days=1)).date().isoformat()
    return refresh_marts(spark, source_dir, start=day, end=day, now=str(now), work_dir=work_dir)


def export_marts_csv(spark, source_dir, start=START, end=END, now=NOW, out_dir=None):
    """Publish the three marts for a range as header CSV folders; report rows written."""
    out_dir = out_dir or scratch_dir(spark, "export")
    return pipelines.export_marts_csv(_t(spark, source_dir), out_dir, start, end, now)


def warehouse_sql(spark, source_dir, sql=None, start=START, end=END, now=NOW):
    """Ad-hoc Spark SQL over the accepted tables and the marts of a range."""
    return pipelines.warehouse_sql(_t(spark, source_dir), sql or pipelines.DEFAULT_WAREHOUSE_SQL, start, end, now)


def ingest_warehouse(spark, csv_dir, warehouse_dir=None):
    """Daily full load of six CSV folders into the warehouse; returns the per-table audit."""
    warehouse_dir = warehouse_dir or scratch_dir(spark, "warehouse")
    return pipelines.ingest_warehouse(spark, csv_dir, warehouse_dir)


def nightly_warehouse_run(spark, csv_dir, warehouse_dir=None, now=None):
    """The scheduled nightly run: full load, marts of the day before ``now`` (by default the current time), rows of all nine tables."""
    return pipelines.nightly_run(spark, csv_dir, warehouse_dir or scratch_dir(spark, "warehouse"), _run_time(now))


def write_if_absent(spark, source_dir, target_dir):
    """Provide the six raw tables in a target folder, writing only those it lacks."""
    t = _t(spark, source_dir)
    return pipelines.write_if_absent({n: t.raw(n) for n in schemas.TABLES}, target_dir)


# --- behavioural models -----------------------------------------------------------


def page_transition_rank(spark, source_dir):
    """Random-surfer score of pages over in-session page transitions."""
    return behaviour.page_transition_rank(_t(spark, source_dir).accepted("activity_logs"))


def shared_ip_user_groups(spark, source_dir):
    """Groups of accounts linked through shared IP addresses."""
    return behaviour.shared_ip_user_groups(_t(spark, source_dir).accepted("activity_logs"))


def customer_kmeans_segments(spark, source_dir, k=4):
    """Behavioural segments of buyers by k-means."""
    t = _t(spark, source_dir)
    return behaviour.customer_kmeans_segments(t.accepted("activity_logs"), t.accepted("shop_transactions"), k)


def purchase_propensity(spark, source_dir, cutoff="2024-12-17 00:00:00"):
    """Held-out users' scored chance of a completed purchase in the two weeks after a cutoff."""
    t = _t(spark, source_dir)
    return behaviour.purchase_propensity(
        t.accepted("activity_logs"), t.accepted("shop_transactions"), t.accepted("clickstream"), cutoff
    )


def product_recommendations(spark, source_dir, cutoff="2024-12-17 00:00:00", k=10):
    """Per buyer, k products they have not bought yet, learned from all buyers' purchases before a cutoff."""
    t = _t(spark, source_dir)
    return recommendations.product_recommendations(t.accepted("shop_products"), t.accepted("shop_transactions"), cutoff, k)


def product_demand_forecast(spark, source_dir, cutoff="2024-12-17 00:00:00", days=14):
    """Per catalogue product, units expected and units really sold in the days after a cutoff."""
    t = _t(spark, source_dir)
    return demand.product_demand_forecast(t.accepted("shop_products"), t.accepted("shop_transactions"), cutoff, days)


def search_term_conversion(spark, source_dir):
    """Per search word: searches, users, and searches that a cart add or a purchase followed."""
    t = _t(spark, source_dir)
    return traffic.search_term_conversion(t.accepted("activity_logs"), t.accepted("shop_transactions"))


def transaction_status_history(spark, source_dir):
    """Every status a purchase has had and when it held, from raw rows."""
    t = _t(spark, source_dir)
    return history.transaction_status_history(t.raw("shop_transactions"), t.raw("shop_users"), t.raw("shop_products"))


def column_profile(spark, source_dir):
    """NULLs, distinct values, commonest value's weight and range of every column of the raw tables."""
    t = _t(spark, source_dir)
    return profile.column_profile({n: t.raw(n) for n in schemas.TABLES})


def source_row_counts(spark, source_dir):
    """Raw rows per source table, repeats included."""
    t = _t(spark, source_dir)
    return quality.source_row_counts({n: t.raw(n) for n in schemas.TABLES})


def foreign_key_check(spark, source_dir):
    """Raw event rows referring to an unknown user or product."""
    t = _t(spark, source_dir)
    return quality.foreign_key_check({n: t.raw(n) for n in schemas.TABLES})


def daily_bounce_sessions(spark, source_dir, start=START, end=END):
    """Per day: sessions and single-request sessions."""
    t = _t(spark, source_dir)
    return marts.daily_bounce_sessions(t.accepted("activity_logs"), t.accepted("calendar_days"), start, end)


def calendar_conformity(spark, source_dir):
    """Calendar rows whose attributes disagree with their date, and missing days."""
    return quality.calendar_conformity(_t(spark, source_dir).raw("calendar_days"))


def click_session_link(spark, source_dir):
    """Every click with the session and page of the request it followed within 30 minutes."""
    t = _t(spark, source_dir)
    return traffic.click_session_link(t.accepted("clickstream"), t.accepted("activity_logs"))


def session_path_patterns(spark, source_dir, min_share=0.02):
    """Sequences of page kinds that many sessions share."""
    return behaviour.session_path_patterns(_t(spark, source_dir).accepted("activity_logs"), float(min_share))


def customer_feature_history(spark, source_dir, start=START, end=END):
    """What was known about each user at the start of every week."""
    t = _t(spark, source_dir)
    return features.customer_feature_history(*[t.accepted(n) for n in schemas.FACTS], start, end)


def mart_revisions(spark, source_dir, start=START, end=END):
    """Each day's site-wide figures after its first nightly run and after every later landing of its rows."""
    t = _t(spark, source_dir)
    return history.mart_revisions(t.accepted("activity_logs"), t.accepted("shop_transactions"), t.accepted("calendar_days"), start, end)


def delivery_changes(spark, source_dir, old="2024-12-10 00:00:00", new="2024-12-17 00:00:00", out_dir=None):
    """Store and list what changed between two full deliveries of the fact tables."""
    t = _t(spark, source_dir)
    return deliveries.delivery_changes({n: t.raw(n) for n in schemas.FACTS}, old, new, out_dir or scratch_dir(spark, "changes"))


# --- upkeep of a stored warehouse ------------------------------------------------


def retry_quarantine(spark, warehouse_dir):
    """Load quarantined fact rows whose user or product has arrived since."""
    return upkeep.retry_quarantine(Warehouse.stored(spark, warehouse_dir))


def erase_users(spark, warehouse_dir, users: str | None = None):
    """Erase the personal data of users (ids separated by commas; by default, all inactive ones)."""
    ids = None if users is None else spark.createDataFrame([(int(u),) for u in str(users).split(",")], "user_id long")
    return upkeep.erase_users(Warehouse.stored(spark, warehouse_dir), ids)


def compact_fact_tables(spark, warehouse_dir, rows_per_file=1_000_000):
    """Merge small files of the fact tables, event date by event date."""
    return upkeep.compact_fact_tables(Warehouse.stored(spark, warehouse_dir), int(rows_per_file))
