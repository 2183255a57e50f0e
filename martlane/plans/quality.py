"""Data-quality and reconciliation reports.

``data_quality_report`` counts rule violations over the raw rows (repeats
included) with one aggregation per table; its reference checks are left
joins against distinct dimension keys, like the load's. The other reports
read accepted rows or the marts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane import schemas
from martlane.functions.dates import calendar_attributes, days_of_span, epoch_micros
from martlane.functions.money import amount_is_bad, parse_amount, to_money_sum
from martlane.sources.quarantine import ACCEPTED_TABLES_SQL

# Rules per table, in report order.
RULES = {
    "calendar_days": ("null_key", "duplicate_key"),
    "shop_products": ("null_key", "duplicate_key"),
    "shop_users": ("null_key", "duplicate_key", "age_range"),
    "activity_logs": ("null_key", "duplicate_key", "null_user", "orphan_user", "outside_calendar", "response_range"),
    "shop_transactions": (
        "null_key", "duplicate_key", "null_user", "orphan_user", "outside_calendar", "orphan_product",
        "bad_number", "total_mismatch", "quantity_range",
    ),
    "clickstream": (
        "null_key", "duplicate_key", "null_user", "orphan_user", "outside_calendar", "orphan_product", "dwell_range",
    ),
}


def _outside(c: str, lo: int, hi: int) -> F.Column:
    return F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi))


def _table_violations(table: str, df: DataFrame, users: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    key = schemas.KEYS[table]
    rules: dict[str, F.Column] = {}
    if table in schemas.FACTS:
        known_users = users.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn("_ku", F.lit(True))
        df = df.join(known_users, "user_id", "left")
        days = F.broadcast(calendar.select(F.col("full_date").alias("_day")).distinct().withColumn("_kd", F.lit(True)))
        df = df.join(days, F.to_date(F.col(schemas.EVENT_TIME[table])) == F.col("_day"), "left")
        rules["null_user"] = F.col("user_id").isNull()
        rules["orphan_user"] = F.col("user_id").isNotNull() & F.col("_ku").isNull()
        rules["outside_calendar"] = F.col("_kd").isNull()
        if "product_id" in df.columns:
            known_products = products.select("product_id").where(F.col("product_id").isNotNull()).distinct().withColumn(
                "_kp", F.lit(True)
            )
            df = df.join(known_products, "product_id", "left")
            rules["orphan_product"] = F.col("product_id").isNotNull() & F.col("_kp").isNull()
    if table == "shop_transactions":
        amount = parse_amount("total_amount")
        rules["bad_number"] = amount_is_bad("total_amount")
        rules["total_mismatch"] = (
            F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & amount.isNotNull()
            & (amount != F.col("quantity") * F.col("unit_price"))
        )
        rules["quantity_range"] = _outside("quantity", 1, 5)
    if table == "activity_logs":
        rules["response_range"] = _outside("response_time_ms", 50, 2000)
    if table == "clickstream":
        rules["dwell_range"] = _outside("time_on_page_seconds", 5, 1800)
    if table == "shop_users":
        rules["age_range"] = _outside("age", 18, 80)
    aggs = [
        F.count_if(F.col(key).isNull()).alias("null_key"),
        (F.count(F.lit(1)) - F.count_distinct(key)).alias("duplicate_key"),
        *[F.count_if(cond).alias(name) for name, cond in rules.items()],
    ]
    counts = df.agg(*aggs)
    names = RULES[table]
    stack = "stack({n}, {pairs}) as (rule, violations)".format(
        n=len(names), pairs=", ".join(f"'{r}', cast({r} as bigint)" for r in names)
    )
    return counts.selectExpr(f"'{table}' as table_name", stack)


def data_quality_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table, rule) over the raw rows, zeros included."""
    parts = [
        _table_violations(t, raw[t], raw["shop_users"], raw["shop_products"], raw["calendar_days"])
        for t in schemas.TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


_AMOUNT_OK = "regexp_full_match(trim(total_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')"
_AMOUNT = f"CASE WHEN {_AMOUNT_OK} THEN TRY_CAST(round(TRY_CAST(trim(total_amount) AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END"


def _quality_sql_for(table: str) -> str:
    key = schemas.KEYS[table]
    cols = {
        "null_key": f"count(*) FILTER (WHERE {key} IS NULL)",
        "duplicate_key": f"count(*) - count(DISTINCT {key})",
        "null_user": "count(*) FILTER (WHERE user_id IS NULL)",
        "orphan_user": "count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL))",
        "orphan_product": "count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL))",
        "outside_calendar": f"count(*) FILTER (WHERE CAST({schemas.EVENT_TIME.get(table, 'NULL')} AS DATE) NOT IN (SELECT full_date FROM calendar_days WHERE full_date IS NOT NULL) OR {schemas.EVENT_TIME.get(table, 'NULL')} IS NULL)",
        "bad_number": f"count(*) FILTER (WHERE coalesce(trim(total_amount), '') <> '' AND ({_AMOUNT}) IS NULL)",
        "total_mismatch": f"count(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND ({_AMOUNT}) IS NOT NULL AND ({_AMOUNT}) <> quantity * unit_price)",
        "quantity_range": "count(*) FILTER (WHERE quantity NOT BETWEEN 1 AND 5)",
        "response_range": "count(*) FILTER (WHERE response_time_ms NOT BETWEEN 50 AND 2000)",
        "dwell_range": "count(*) FILTER (WHERE time_on_page_seconds NOT BETWEEN 5 AND 1800)",
        "age_range": "count(*) FILTER (WHERE age NOT BETWEEN 18 AND 80)",
    }
    rows = [f"SELECT '{table}' AS table_name, '{r}' AS rule, CAST(({cols[r]}) AS BIGINT) AS violations FROM {table}" for r in RULES[table]]
    return "\nUNION ALL\n".join(rows)


# DuckDB statement of the report over the raw tables.
DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_quality_sql_for(t) for t in schemas.TABLES)


def late_arrival_report(facts: dict[str, DataFrame]) -> DataFrame:
    """Per fact table and event day: rows, rows that missed the next day's refresh, worst delay in hours."""
    parts = []
    for table, ts in schemas.EVENT_TIME.items():
        df = facts[table]
        parts.append(
            df.select(
                F.lit(table).alias("table_name"),
                F.to_date(ts).alias("day"),
                (F.to_date("landed_at") > F.date_add(F.to_date(ts), 1)).alias("_late"),
                ((epoch_micros("landed_at") - epoch_micros(ts)).cast("double") / 3_600_000_000.0).alias("_delay"),
            )
        )
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("table_name", "day")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_late").alias("late_rows"), F.max("_delay").alias("max_delay_hours"))
    )


LATE_ARRIVAL_REPORT_SQL = ACCEPTED_TABLES_SQL + """,
u AS (
  SELECT 'activity_logs' AS table_name, "timestamp" AS ts, landed_at FROM acc_activity
  UNION ALL SELECT 'shop_transactions', transaction_date, landed_at FROM acc_transactions
  UNION ALL SELECT 'clickstream', click_timestamp, landed_at FROM acc_clicks
)
SELECT table_name, CAST(ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE CAST(landed_at AS DATE) > CAST(ts AS DATE) + INTERVAL 1 DAY) AS BIGINT) AS late_rows,
       max(CAST(epoch_us(landed_at) - epoch_us(ts) AS DOUBLE) / 3600000000.0) AS max_delay_hours
FROM u GROUP BY 1, 2
"""


def price_mismatch_report(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Purchases charged off list price, or whose total is not quantity times unit price."""
    joined = transactions.join(products.select("product_id", F.col("price").alias("list_price")), "product_id")
    price_mismatch = F.coalesce(F.col("unit_price").isNotNull() & (F.col("unit_price") != F.col("list_price")), F.lit(False))
    total_mismatch = F.coalesce(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("total_amount").isNotNull()
        & (F.col("total_amount") != F.col("quantity") * F.col("unit_price")),
        F.lit(False),
    )
    return (
        joined.select(
            "transaction_id", "product_id", "list_price", "unit_price", "quantity", "total_amount",
            price_mismatch.alias("price_mismatch"), total_mismatch.alias("total_mismatch"),
        )
        .where(F.col("price_mismatch") | F.col("total_mismatch"))
    )


PRICE_MISMATCH_REPORT_SQL = ACCEPTED_TABLES_SQL + """,
j AS (
  SELECT t.transaction_id, t.product_id, p.price AS list_price, t.unit_price, t.quantity, t.total_amount,
         coalesce(t.unit_price IS NOT NULL AND t.unit_price <> p.price, false) AS price_mismatch,
         coalesce(t.quantity IS NOT NULL AND t.unit_price IS NOT NULL AND t.total_amount IS NOT NULL
                  AND t.total_amount <> t.quantity * t.unit_price, false) AS total_mismatch
  FROM acc_transactions t JOIN acc_products p USING (product_id)
)
SELECT * FROM j WHERE price_mismatch OR total_mismatch
"""


def mart_reconciliation(user_mart: DataFrame, overall_mart: DataFrame) -> DataFrame:
    """Per overall-mart day: user-mart vs overall-mart views and revenue, and their gaps."""
    per_day = user_mart.groupBy("date_id").agg(
        F.sum("total_page_views").alias("_uv"), F.sum("total_revenue").alias("_ur")
    )
    uv = F.coalesce("_uv", F.lit(0)).cast("long")
    ur = to_money_sum(F.col("_ur"))
    return overall_mart.join(per_day, "date_id", "left").select(
        "date_id",
        uv.alias("user_views"),
        F.col("total_page_views").alias("overall_views"),
        ur.alias("user_revenue"),
        F.col("total_revenue").alias("overall_revenue"),
        (F.col("total_page_views") - uv).alias("views_gap"),
        (F.col("total_revenue") - ur).cast("decimal(23,2)").alias("revenue_gap"),
    )


def mart_reconciliation_sql(user_mart_sql: str, overall_mart_sql: str) -> str:
    """DuckDB statement of ``mart_reconciliation`` over two mart statements."""
    return f"""
WITH um AS ({user_mart_sql}),
om AS ({overall_mart_sql}),
u AS (SELECT date_id, sum(total_page_views) AS v, sum(total_revenue) AS r FROM um GROUP BY 1)
SELECT om.date_id, CAST(coalesce(u.v, 0) AS BIGINT) AS user_views, om.total_page_views AS overall_views,
       CAST(coalesce(u.r, 0) AS DECIMAL(22,2)) AS user_revenue, om.total_revenue AS overall_revenue,
       CAST(om.total_page_views - coalesce(u.v, 0) AS BIGINT) AS views_gap,
       CAST(om.total_revenue - coalesce(u.r, 0) AS DECIMAL(23,2)) AS revenue_gap
FROM om LEFT JOIN u USING (date_id)
"""


def source_row_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw rows per source table (repeats included), one labelled count per table."""
    parts = [raw[t].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t in schemas.TABLES]
    return reduce(DataFrame.unionByName, parts)


SOURCE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in schemas.TABLES
)


def foreign_key_check(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw event rows whose non-NULL user or product id is not in its dimension."""
    users = raw["shop_users"].select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn("_ku", F.lit(True))
    products = raw["shop_products"].select("product_id").where(F.col("product_id").isNotNull()).distinct().withColumn("_kp", F.lit(True))
    parts = []
    for table in schemas.FACTS:
        df = raw[table].join(users, "user_id", "left")
        if "product_id" in df.columns:
            df = df.join(products, "product_id", "left")
            pid, kp = F.col("product_id"), F.col("_kp")
        else:
            pid, kp = F.lit(None).cast("long"), F.lit(True)
        missing_user = F.col("user_id").isNotNull() & F.col("_ku").isNull()
        missing_product = pid.isNotNull() & kp.isNull()
        parts.append(
            df.select(
                F.lit(table).alias("table_name"),
                F.col(schemas.KEYS[table]).alias("id"),
                "landed_at",
                "user_id",
                pid.alias("product_id"),
                missing_user.alias("missing_user"),
                missing_product.alias("missing_product"),
            ).where(F.col("missing_user") | F.col("missing_product"))
        )
    return reduce(DataFrame.unionByName, parts)


def _fk_sql(table: str) -> str:
    has_product = "product_id" in schemas.RAW[table].fieldNames()
    pid = "product_id" if has_product else "CAST(NULL AS BIGINT)"
    mu = "(user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL))"
    mp = (
        "(product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL))"
        if has_product
        else "false"
    )
    return (
        f"SELECT '{table}' AS table_name, {schemas.KEYS[table]} AS id, landed_at, user_id, {pid} AS product_id, "
        f"{mu} AS missing_user, {mp} AS missing_product FROM {table} WHERE {mu} OR {mp}"
    )


FOREIGN_KEY_CHECK_SQL = "\nUNION ALL\n".join(_fk_sql(t) for t in schemas.FACTS)


def quality_rule_names() -> list[tuple[str, str]]:
    return [(t, r) for t in schemas.TABLES for r in RULES[t]]


def calendar_conformity(calendar: DataFrame) -> DataFrame:
    """Calendar problems: rows whose stored attributes disagree with their date
    (one row per attribute), and days missing inside the calendar's span."""
    derived = calendar_attributes("full_date")
    checks = [
        F.when(~F.col(name).eqNullSafe(expr), F.lit(name)) for name, expr in derived.items()
    ]
    mismatches = (
        calendar.where(F.col("full_date").isNotNull())
        .select("full_date", F.explode(F.array_compact(F.array(*checks))).alias("attribute"))
        .select("full_date", F.concat(F.lit("wrong_"), F.col("attribute")).alias("issue"))
    )
    span = calendar.agg(F.min("full_date").alias("_first"), F.max("full_date").alias("_last"))
    every_day = span.select(F.explode(days_of_span(F.col("_first"), F.col("_last"))).alias("full_date"))
    missing = every_day.join(calendar.select("full_date"), "full_date", "left_anti").select(
        "full_date", F.lit("missing_day").alias("issue")
    )
    return mismatches.unionByName(missing)


CALENDAR_CONFORMITY_SQL = """
WITH c AS (SELECT * FROM calendar_days WHERE full_date IS NOT NULL),
m AS (
  SELECT full_date, 'wrong_year' AS issue FROM c WHERE year IS DISTINCT FROM year(full_date)
  UNION ALL SELECT full_date, 'wrong_quarter' FROM c WHERE quarter IS DISTINCT FROM quarter(full_date)
  UNION ALL SELECT full_date, 'wrong_month' FROM c WHERE month IS DISTINCT FROM month(full_date)
  UNION ALL SELECT full_date, 'wrong_month_name' FROM c WHERE month_name IS DISTINCT FROM strftime(full_date, '%B')
  UNION ALL SELECT full_date, 'wrong_day_of_week' FROM c WHERE day_of_week IS DISTINCT FROM isodow(full_date)
  UNION ALL SELECT full_date, 'wrong_day_name' FROM c WHERE day_name IS DISTINCT FROM strftime(full_date, '%A')
  UNION ALL SELECT full_date, 'wrong_is_weekend' FROM c WHERE is_weekend IS DISTINCT FROM (isodow(full_date) >= 6)
  UNION ALL SELECT full_date, 'wrong_is_holiday' FROM c WHERE is_holiday IS DISTINCT FROM false
),
g AS (
  SELECT CAST(d AS DATE) AS full_date, 'missing_day' AS issue
  FROM (SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY)) AS d FROM c)
  WHERE CAST(d AS DATE) NOT IN (SELECT full_date FROM c)
)
SELECT * FROM m UNION ALL SELECT * FROM g
"""
