"""Business analytics over accepted warehouse rows: customers, products, revenue.

Conventions: "sales" are purchases with status exactly ``'Completed'``;
revenue sums non-NULL totals; every top-k breaks ties by the smaller id.
Each query aggregates facts to its grain before joining dimensions, so a
popular product or a busy account never multiplies rows in a join, and
global orderings are range-partitioned or top-k, never a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.dates import date_literal, epoch_micros, week_start
from martlane.functions.money import MONEY_SUM, to_money_sum
from martlane.functions.urls import product_id_from_url
from martlane.operators.pairs import pairs_within_groups
from martlane.operators.ranking import count_strictly_ahead
from martlane.operators.sequence import with_previous
from martlane.plans.marts import calendar_in_range, completed, in_range
from martlane.sources.quarantine import ACCEPTED_TABLES_SQL


def _sales_per_product(transactions: DataFrame) -> DataFrame:
    """Completed orders, units and revenue per product id, before any join.

    Aggregating first keeps a best-selling product from skewing the join to
    the catalogue; cost is then ``units * cost`` per product, which equals
    the sum of ``quantity * cost`` over its sales (NULL quantities add nothing).
    """
    return (
        completed(transactions)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.sum("quantity").alias("_units"),
            F.sum("total_amount").alias("_rev"),
        )
    )


# --- products ---------------------------------------------------------------


def product_performance(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Orders, units, revenue and distinct buyers per catalogue product, all time."""
    sales = completed(transactions).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("quantity").alias("_units"),
        F.sum("total_amount").alias("_rev"),
        F.count_distinct("user_id").alias("_buyers"),
    )
    return products.join(sales, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        F.coalesce("_orders", F.lit(0)).cast("long").alias("order_count"),
        F.coalesce("_units", F.lit(0)).cast("long").alias("units"),
        to_money_sum(F.col("_rev")).alias("revenue"),
        F.coalesce("_buyers", F.lit(0)).cast("long").alias("distinct_buyers"),
    )


PRODUCT_PERFORMANCE_SQL = ACCEPTED_TABLES_SQL + """,
s AS (
  SELECT product_id, count(*) AS n, sum(quantity) AS units, sum(total_amount) AS rev,
         count(DISTINCT user_id) AS buyers
  FROM sales GROUP BY 1
)
SELECT p.product_id, p.product_name, p.category,
       CAST(coalesce(s.n, 0) AS BIGINT) AS order_count,
       CAST(coalesce(s.units, 0) AS BIGINT) AS units,
       CAST(coalesce(s.rev, 0) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(s.buyers, 0) AS BIGINT) AS distinct_buyers
FROM acc_products p LEFT JOIN s USING (product_id)
"""


def _product_revenue(transactions: DataFrame) -> DataFrame:
    return (
        completed(transactions)
        .where(F.col("total_amount").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("total_amount").alias("revenue"))
    )


def window_rank_products(products: DataFrame, transactions: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` products per category by completed revenue (dense rank, ties kept)."""
    ranked = products.select("product_id", "product_name", "category").join(_product_revenue(transactions), "product_id")
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc())
    return (
        ranked.withColumn("revenue_rank", F.dense_rank().over(w))
        .where(F.col("revenue_rank") <= k)
        .select("category", "product_id", "product_name", F.col("revenue").cast(MONEY_SUM), F.col("revenue_rank").cast("int"))
    )


WINDOW_RANK_PRODUCTS_SQL = ACCEPTED_TABLES_SQL + """,
r AS (
  SELECT product_id, sum(total_amount) AS revenue FROM sales
  WHERE total_amount IS NOT NULL GROUP BY 1
),
ranked AS (
  SELECT p.category, p.product_id, p.product_name, r.revenue,
         dense_rank() OVER (PARTITION BY p.category ORDER BY r.revenue DESC) AS revenue_rank
  FROM acc_products p JOIN r USING (product_id)
)
SELECT category, product_id, product_name, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(revenue_rank AS INTEGER) AS revenue_rank
FROM ranked WHERE revenue_rank <= {k}
"""


def category_profitability(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Completed revenue, cost of goods, profit and margin per category."""
    sales = _sales_per_product(transactions).join(products.select("product_id", "category", "cost"), "product_id")
    agg = sales.groupBy("category").agg(
        F.sum("_orders").cast("long").alias("orders"),
        to_money_sum(F.sum("_rev")).alias("revenue"),
        to_money_sum(F.sum(F.col("_units") * F.col("cost"))).alias("cost"),
    )
    profit = (F.col("revenue") - F.col("cost")).cast("decimal(23,2)")
    return agg.select(
        "category",
        "orders",
        "revenue",
        "cost",
        profit.alias("profit"),
        F.when(F.col("revenue") != 0, profit.cast("double") / F.col("revenue").cast("double")).alias("margin"),
    )


CATEGORY_PROFITABILITY_SQL = ACCEPTED_TABLES_SQL + """,
a AS (
  SELECT p.category, count(*) AS orders,
         CAST(coalesce(sum(s.total_amount), 0) AS DECIMAL(22,2)) AS revenue,
         CAST(coalesce(sum(s.quantity * p.cost), 0) AS DECIMAL(22,2)) AS cost
  FROM sales s JOIN acc_products p USING (product_id) GROUP BY 1
)
SELECT category, CAST(orders AS BIGINT) AS orders, revenue, cost,
       CAST(revenue - cost AS DECIMAL(23,2)) AS profit,
       CASE WHEN revenue <> 0 THEN CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin
FROM a
"""


def brand_supplier_sales(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Completed orders, units, revenue, cost and profit per (brand, supplier)."""
    sales = _sales_per_product(transactions).join(
        products.select("product_id", "brand", "supplier", "cost"), "product_id"
    )
    agg = sales.groupBy("brand", "supplier").agg(
        F.sum("_orders").cast("long").alias("orders"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("units"),
        to_money_sum(F.sum("_rev")).alias("revenue"),
        to_money_sum(F.sum(F.col("_units") * F.col("cost"))).alias("cost"),
    )
    return agg.withColumn("profit", (F.col("revenue") - F.col("cost")).cast("decimal(23,2)"))


BRAND_SUPPLIER_SALES_SQL = ACCEPTED_TABLES_SQL + """
SELECT p.brand, p.supplier, CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(s.total_amount), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(sum(s.quantity * p.cost), 0) AS DECIMAL(22,2)) AS cost,
       CAST(coalesce(sum(s.total_amount), 0) - coalesce(sum(s.quantity * p.cost), 0) AS DECIMAL(23,2)) AS profit
FROM sales s JOIN acc_products p USING (product_id)
GROUP BY 1, 2
"""


def refund_rate_by_category(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Completed and refunded purchases and the refund rate per category."""
    status = F.col("transaction_status")
    agg = (
        transactions.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            F.count_if(status == "Completed").alias("completed"),
            F.count_if(status == "Refunded").alias("refunded"),
            to_money_sum(F.sum(F.when(status == "Refunded", F.col("total_amount")))).alias("refunded_amount"),
        )
    )
    both = F.col("completed") + F.col("refunded")
    return agg.withColumn(
        "refund_rate", F.when(both > 0, F.col("refunded").cast("double") / both.cast("double"))
    )


REFUND_RATE_BY_CATEGORY_SQL = ACCEPTED_TABLES_SQL + """,
a AS (
  SELECT p.category,
         count(*) FILTER (WHERE transaction_status = 'Completed') AS completed,
         count(*) FILTER (WHERE transaction_status = 'Refunded') AS refunded,
         CAST(coalesce(sum(total_amount) FILTER (WHERE transaction_status = 'Refunded'), 0) AS DECIMAL(22,2)) AS refunded_amount
  FROM acc_transactions t JOIN acc_products p USING (product_id) GROUP BY 1
)
SELECT category, CAST(completed AS BIGINT) AS completed, CAST(refunded AS BIGINT) AS refunded, refunded_amount,
       CASE WHEN completed + refunded > 0 THEN CAST(refunded AS DOUBLE) / (completed + refunded) END AS refund_rate
FROM a
"""


def viewed_never_purchased(products: DataFrame, activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Catalogue products with product-page views and no completed sale."""
    views = (
        activity.select(product_id_from_url("page_url").alias("product_id"))
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    sold = completed(transactions).where(F.col("product_id").isNotNull()).select("product_id")
    return (
        products.select("product_id", "product_name", "category")
        .join(views, "product_id")
        .join(sold, "product_id", "left_anti")
    )


VIEWED_NEVER_PURCHASED_SQL = ACCEPTED_TABLES_SQL + """,
v AS (
  SELECT CAST(regexp_extract(page_url, '^/product/([0-9]+)$', 1) AS BIGINT) AS product_id, count(*) AS views
  FROM acc_activity WHERE regexp_full_match(page_url, '/product/[0-9]+') GROUP BY 1
)
SELECT p.product_id, p.product_name, p.category, CAST(v.views AS BIGINT) AS views
FROM acc_products p JOIN v USING (product_id)
WHERE p.product_id NOT IN (SELECT product_id FROM sales WHERE product_id IS NOT NULL)
"""


def product_copurchase_pairs(transactions: DataFrame, min_baskets: int = 2, block_size: int = 1024) -> DataFrame:
    """Unordered product pairs bought by one user on one day in ``min_baskets`` baskets or more.

    A pair can only reach ``min_baskets`` if each of its products does, so
    products in fewer baskets are dropped before pairs are formed (exact
    pruning). Pairs are formed inside a basket with ``product_a < product_b``;
    baskets over ``block_size`` products are split into blocks so one huge
    basket spreads its pairs over many tasks.
    """
    baskets = (
        completed(transactions)
        .where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .select("user_id", F.to_date("transaction_date").alias("day"), "product_id")
        .distinct()
    )
    frequent = baskets.groupBy("product_id").count().where(F.col("count") >= min_baskets).select("product_id")
    items = baskets.join(frequent, "product_id", "left_semi")
    return (
        pairs_within_groups(items, ["user_id", "day"], "product_id", "product_a", "product_b", block_size)
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )


PRODUCT_COPURCHASE_PAIRS_SQL = ACCEPTED_TABLES_SQL + """,
b AS (
  SELECT DISTINCT user_id, CAST(transaction_date AS DATE) AS day, product_id
  FROM sales WHERE user_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT x.product_id AS product_a, y.product_id AS product_b, CAST(count(*) AS BIGINT) AS baskets
FROM b x JOIN b y ON x.user_id = y.user_id AND x.day = y.day AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= {min_baskets}
"""


def product_conversion_ranking(product_mart: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by summed sales over summed views from the product mart."""
    sums = (
        product_mart.groupBy("product_id")
        .agg(F.sum("total_views").alias("views"), F.sum("total_sales").alias("sales"))
        .where(F.col("views") > 0)
        .withColumn("conversion", F.col("sales").cast("double") / F.col("views").cast("double"))
    )
    top = sums.orderBy(F.col("conversion").desc(), F.col("views").desc(), F.col("product_id").asc()).limit(k)
    return F.broadcast(top).join(products.select("product_id", "product_name", "category"), "product_id").select(
        "product_id", "product_name", "category", F.col("views").cast("long"), F.col("sales").cast("long"), "conversion"
    )


# --- customers ----------------------------------------------------------------


def customer_lifetime_value(transactions: DataFrame) -> DataFrame:
    """Per buyer: orders, revenue, mean order value, first and last order, lifespan in days."""
    agg = (
        completed(transactions)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            to_money_sum(F.sum("total_amount")).alias("revenue"),
            F.min("transaction_date").alias("first_order"),
            F.max("transaction_date").alias("last_order"),
        )
    )
    return agg.select(
        "user_id",
        "orders",
        "revenue",
        (F.col("revenue").cast("double") / F.col("orders")).alias("avg_order_value"),
        "first_order",
        "last_order",
        F.datediff(F.to_date("last_order"), F.to_date("first_order")).cast("int").alias("lifespan_days"),
    )


CUSTOMER_LIFETIME_VALUE_SQL = ACCEPTED_TABLES_SQL + """,
a AS (
  SELECT user_id, count(*) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS revenue,
         min(transaction_date) AS first_order, max(transaction_date) AS last_order
  FROM sales WHERE user_id IS NOT NULL GROUP BY 1
)
SELECT user_id, CAST(orders AS BIGINT) AS orders, revenue, CAST(revenue AS DOUBLE) / orders AS avg_order_value,
       first_order, last_order,
       CAST(date_diff('day', CAST(first_order AS DATE), CAST(last_order AS DATE)) AS INTEGER) AS lifespan_days
FROM a
"""


def top_customers_by_revenue(users: DataFrame, transactions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most completed revenue, with name, email and country."""
    per_user = (
        completed(transactions)
        .where(F.col("user_id").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("revenue"))
    )
    orders = (
        completed(transactions).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"))
    )
    top = per_user.orderBy(F.col("revenue").desc(), F.col("user_id").asc()).limit(k)
    return (
        F.broadcast(top)
        .join(users.select("user_id", "first_name", "last_name", "email", "country"), "user_id", "left")
        .join(orders, "user_id", "left")
        .select("user_id", "first_name", "last_name", "email", "country", "orders", F.col("revenue").cast(MONEY_SUM))
    )


TOP_CUSTOMERS_BY_REVENUE_SQL = ACCEPTED_TABLES_SQL + """,
r AS (
  SELECT user_id, sum(total_amount) AS revenue FROM sales
  WHERE user_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1
  ORDER BY revenue DESC, user_id LIMIT {k}
),
o AS (SELECT user_id, count(*) AS orders FROM sales WHERE user_id IS NOT NULL GROUP BY 1)
SELECT r.user_id, u.first_name, u.last_name, u.email, u.country, CAST(o.orders AS BIGINT) AS orders,
       CAST(r.revenue AS DECIMAL(22,2)) AS revenue
FROM r LEFT JOIN acc_users u USING (user_id) LEFT JOIN o USING (user_id)
"""


def top_users_by_transactions(users: DataFrame, transactions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most purchases of any status, with name, email and spend."""
    per_user = (
        transactions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("total_spent"))
    )
    return (
        users.select("user_id", "first_name", "last_name", "email")
        .join(per_user, "user_id", "left")
        .select(
            "user_id",
            "first_name",
            "last_name",
            "email",
            F.coalesce("_n", F.lit(0)).cast("long").alias("transaction_count"),
            F.col("total_spent").cast(MONEY_SUM),
        )
        .orderBy(F.col("transaction_count").desc(), F.col("user_id").asc())
        .limit(k)
    )


TOP_USERS_BY_TRANSACTIONS_SQL = ACCEPTED_TABLES_SQL + """,
t AS (
  SELECT user_id, count(*) AS n, sum(total_amount) AS spent FROM acc_transactions
  WHERE user_id IS NOT NULL GROUP BY 1
)
SELECT u.user_id, u.first_name, u.last_name, u.email, CAST(coalesce(t.n, 0) AS BIGINT) AS transaction_count,
       CAST(t.spent AS DECIMAL(22,2)) AS total_spent
FROM acc_users u LEFT JOIN t USING (user_id)
ORDER BY transaction_count DESC, u.user_id LIMIT {k}
"""


def _weekly_buyers(transactions: DataFrame) -> DataFrame:
    return (
        completed(transactions)
        .where(F.col("user_id").isNotNull())
        .select("user_id", week_start("transaction_date").alias("week"))
        .distinct()
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Buyers per (first-purchase week, weeks since) and their share of the cohort."""
    active = _weekly_buyers(transactions)
    cohorts = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohorts, "user_id")
        .withColumn("weeks_since", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "weeks_since")
        .agg(F.count(F.lit(1)).alias("buyers"))
        .join(sizes, "cohort_week")
        .select(
            "cohort_week",
            "weeks_since",
            "buyers",
            "cohort_size",
            (F.col("buyers").cast("double") / F.col("cohort_size")).alias("retention_share"),
        )
    )


COHORT_RETENTION_SQL = ACCEPTED_TABLES_SQL + """,
w AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', transaction_date) AS DATE) AS week
  FROM sales WHERE user_id IS NOT NULL
),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
g AS (
  SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, w.week) / 7 AS INTEGER) AS weeks_since, count(*) AS buyers
  FROM w JOIN c USING (user_id) GROUP BY 1, 2
)
SELECT g.cohort_week, g.weeks_since, CAST(g.buyers AS BIGINT) AS buyers, CAST(sz.cohort_size AS BIGINT) AS cohort_size,
       CAST(g.buyers AS DOUBLE) / sz.cohort_size AS retention_share
FROM g JOIN sz USING (cohort_week)
"""


def customer_lifetime_value_by_cohort(transactions: DataFrame) -> DataFrame:
    """Revenue of each first-purchase week's buyers by weeks since, and its running value per buyer.

    Sales are first summed per (buyer, week), so a heavy buyer is one row per
    week before the cohort join. The running total is a window per cohort,
    whose rows are bounded by the number of weeks, not by the data.
    """
    weekly = (
        completed(transactions)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", week_start("transaction_date").alias("week"))
        .agg(F.sum("total_amount").alias("_revenue"))
    )
    cohorts = weekly.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("customers"))
    cells = (
        weekly.join(cohorts, "user_id")
        .withColumn("weeks_since", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "weeks_since")
        .agg(F.count(F.lit(1)).alias("active_buyers"), to_money_sum(F.sum("_revenue")).alias("revenue"))
    )
    running = Window.partitionBy("cohort_week").orderBy("weeks_since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        cells.join(sizes, "cohort_week")
        .withColumn("cumulative_revenue", F.sum("revenue").over(running).cast(MONEY_SUM))
        .select(
            "cohort_week",
            "weeks_since",
            "customers",
            "active_buyers",
            "revenue",
            "cumulative_revenue",
            (F.col("cumulative_revenue").cast("double") / F.col("customers")).alias("value_per_customer"),
        )
    )


CUSTOMER_LIFETIME_VALUE_BY_COHORT_SQL = ACCEPTED_TABLES_SQL + """,
w AS (
  SELECT user_id, CAST(date_trunc('week', transaction_date) AS DATE) AS week, total_amount
  FROM sales WHERE user_id IS NOT NULL
),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
sz AS (SELECT cohort_week, count(*) AS customers FROM c GROUP BY 1),
g AS (
  SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, w.week) / 7 AS INTEGER) AS weeks_since,
         count(DISTINCT w.user_id) AS active_buyers, CAST(coalesce(sum(w.total_amount), 0) AS DECIMAL(22,2)) AS revenue
  FROM w JOIN c USING (user_id) GROUP BY 1, 2
),
r AS (
  SELECT g.*, CAST(sum(g.revenue) OVER (PARTITION BY g.cohort_week ORDER BY g.weeks_since) AS DECIMAL(22,2)) AS cumulative_revenue
  FROM g
)
SELECT r.cohort_week, r.weeks_since, CAST(sz.customers AS BIGINT) AS customers, CAST(r.active_buyers AS BIGINT) AS active_buyers,
       r.revenue, r.cumulative_revenue, CAST(r.cumulative_revenue AS DOUBLE) / sz.customers AS value_per_customer
FROM r JOIN sz USING (cohort_week)
"""


def customer_retention_rate(transactions: DataFrame) -> DataFrame:
    """Share of each week's buyers who buy again the next week; the latest week is left out."""
    active = _weekly_buyers(transactions)
    nxt = active.select("user_id", F.date_sub("week", 7).alias("week"), F.lit(1).alias("_again"))
    per_week = (
        active.join(nxt, ["user_id", "week"], "left")
        .groupBy("week")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count("_again").alias("retained"))
    )
    latest = active.select(F.max("week")).scalar()
    return (
        per_week.where(F.col("week") < latest)
        .select("week", "buyers", "retained", (F.col("retained").cast("double") / F.col("buyers")).alias("retention_rate"))
    )


CUSTOMER_RETENTION_RATE_SQL = ACCEPTED_TABLES_SQL + """,
w AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', transaction_date) AS DATE) AS week
  FROM sales WHERE user_id IS NOT NULL
),
g AS (
  SELECT a.week, count(*) AS buyers, count(b.user_id) AS retained
  FROM w a LEFT JOIN w b ON a.user_id = b.user_id AND b.week = a.week + INTERVAL 7 DAY
  GROUP BY 1
)
SELECT week, CAST(buyers AS BIGINT) AS buyers, CAST(retained AS BIGINT) AS retained,
       CAST(retained AS DOUBLE) / buyers AS retention_rate
FROM g WHERE week < (SELECT max(week) FROM w)
"""


def order_value_by_country(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Completed orders, buyers, revenue and mean order value per buyer country."""
    per_user = (
        completed(transactions)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_rev"))
    )
    return (
        per_user.join(users.select("user_id", "country"), "user_id", "left")
        .groupBy("country")
        .agg(
            F.sum("_n").cast("long").alias("orders"),
            F.count(F.lit(1)).alias("buyers"),
            to_money_sum(F.sum("_rev")).alias("revenue"),
        )
        .withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("orders"))
    )


ORDER_VALUE_BY_COUNTRY_SQL = ACCEPTED_TABLES_SQL + """,
a AS (
  SELECT u.country, count(*) AS orders, count(DISTINCT s.user_id) AS buyers,
         CAST(coalesce(sum(s.total_amount), 0) AS DECIMAL(22,2)) AS revenue
  FROM sales s LEFT JOIN acc_users u USING (user_id) WHERE s.user_id IS NOT NULL GROUP BY 1
)
SELECT country, CAST(orders AS BIGINT) AS orders, CAST(buyers AS BIGINT) AS buyers, revenue,
       CAST(revenue AS DOUBLE) / orders AS avg_order_value
FROM a
"""


def rfm_segments(transactions: DataFrame, as_of="2025-01-01") -> DataFrame:
    """Recency, frequency and monetary scores (1-5) per buyer.

    A score is ``1 + floor(5 * c / n)`` with ``c`` the buyers strictly worse on
    the measure and ``n`` all buyers; ``c`` comes from a range-partitioned
    rank, so no step gathers all buyers in one task.
    """
    cutoff = date_literal(as_of)
    buyers = (
        completed(transactions)
        .where(F.col("user_id").isNotNull() & (F.to_date("transaction_date") < cutoff))
        .groupBy("user_id")
        .agg(
            F.datediff(cutoff, F.to_date(F.max("transaction_date"))).cast("int").alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            to_money_sum(F.sum("total_amount")).alias("monetary"),
        )
    )
    # c counts buyers strictly worse: larger recency, smaller frequency or monetary.
    scored = count_strictly_ahead(buyers, "recency_days", descending=True, out="_r")
    scored = count_strictly_ahead(scored, "frequency", descending=False, out="_f")
    scored = count_strictly_ahead(scored, "monetary", descending=False, out="_m")
    n = buyers.select(F.count(F.lit(1))).scalar()

    def score(c: str) -> F.Column:
        return (F.floor(F.col(c) * 5 / n) + 1).cast("int")

    return scored.select(
        "user_id", "recency_days", "frequency", "monetary",
        score("_r").alias("r_score"), score("_f").alias("f_score"), score("_m").alias("m_score"),
    )


RFM_SEGMENTS_SQL = ACCEPTED_TABLES_SQL + """,
b AS (
  SELECT user_id, CAST(date_diff('day', CAST(max(transaction_date) AS DATE), DATE '{as_of}') AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS monetary
  FROM sales WHERE user_id IS NOT NULL AND CAST(transaction_date AS DATE) < DATE '{as_of}' GROUP BY 1
),
n AS (SELECT count(*) AS n FROM b)
SELECT user_id, recency_days, CAST(frequency AS BIGINT) AS frequency, monetary,
       CAST(1 + floor(5.0 * (SELECT count(*) FROM b x WHERE x.recency_days > b.recency_days) / n.n) AS INTEGER) AS r_score,
       CAST(1 + floor(5.0 * (SELECT count(*) FROM b x WHERE x.frequency < b.frequency) / n.n) AS INTEGER) AS f_score,
       CAST(1 + floor(5.0 * (SELECT count(*) FROM b x WHERE x.monetary < b.monetary) / n.n) AS INTEGER) AS m_score
FROM b, n
"""


def repeat_purchase_interval(transactions: DataFrame) -> DataFrame:
    """Per repeat buyer: orders and the mean, smallest and largest gap in days between sales.

    Each sale looks up the previous sale of its buyer with the day-bucketed
    previous-row operator, so a buyer with a huge share of purchases is still
    spread over many tasks.
    """
    sales = completed(transactions).where(F.col("user_id").isNotNull()).select("user_id", "transaction_date", "transaction_id")
    linked = with_previous(sales, ["user_id"], "transaction_date", "transaction_id", ["transaction_date"], bucket_seconds=86_400)
    gap = (epoch_micros("transaction_date") - epoch_micros("prev_transaction_date")).cast("double") / 86_400_000_000.0
    return (
        linked.withColumn("_gap", gap)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("_gap").alias("avg_gap_days"),
            F.min("_gap").alias("min_gap_days"),
            F.max("_gap").alias("max_gap_days"),
        )
        .where(F.col("orders") >= 2)
    )


REPEAT_PURCHASE_INTERVAL_SQL = ACCEPTED_TABLES_SQL + """,
g AS (
  SELECT user_id,
         CAST(epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER (PARTITION BY user_id ORDER BY transaction_date, transaction_id)) AS DOUBLE)
           / 86400000000.0 AS gap
  FROM sales WHERE user_id IS NOT NULL
)
SELECT user_id, CAST(count(*) AS BIGINT) AS orders, avg(gap) AS avg_gap_days, min(gap) AS min_gap_days, max(gap) AS max_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2
"""


# --- revenue over time ---------------------------------------------------------


def daily_revenue(calendar: DataFrame, transactions: DataFrame, start, end) -> DataFrame:
    """Completed orders and revenue per calendar day in ``[start, end]``, idle days 0."""
    days = calendar_in_range(calendar, start, end)
    sales = (
        completed(in_range(transactions, "transaction_date", start, end))
        .groupBy(F.to_date("transaction_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_rev"))
    )
    return days.join(sales, "day", "left").select(
        "day",
        F.coalesce("_n", F.lit(0)).cast("long").alias("order_count"),
        to_money_sum(F.col("_rev")).alias("revenue"),
    )


DAILY_REVENUE_TREND_SQL = ACCEPTED_TABLES_SQL + """,
s AS (
  SELECT CAST(transaction_date AS DATE) AS day, count(*) AS n, sum(total_amount) AS rev FROM sales GROUP BY 1
)
SELECT c.full_date AS day, CAST(coalesce(s.n, 0) AS BIGINT) AS order_count,
       CAST(coalesce(s.rev, 0) AS DECIMAL(22,2)) AS revenue
FROM acc_calendar c LEFT JOIN s ON s.day = c.full_date
WHERE c.full_date BETWEEN DATE '{start}' AND DATE '{end}'
"""


def window_revenue_change(calendar: DataFrame, transactions: DataFrame, start, end) -> DataFrame:
    """Day-over-day change in completed revenue.

    The frame holds one row per calendar day of the range (at most 1,096), so
    ordering it without a partition key is bounded.
    """
    daily = daily_revenue(calendar, transactions, start, end)
    w = Window.orderBy("day")
    prev = F.lag("revenue").over(w)
    return daily.select(
        "day",
        "revenue",
        prev.alias("prev_revenue"),
        (F.col("revenue") - prev).cast("decimal(23,2)").alias("revenue_change"),
        F.when(prev != 0, (F.col("revenue") - prev).cast("double") / prev.cast("double")).alias("pct_change"),
    )


WINDOW_REVENUE_CHANGE_SQL = ACCEPTED_TABLES_SQL + """,
s AS (
  SELECT CAST(transaction_date AS DATE) AS day, count(*) AS n, sum(total_amount) AS rev FROM sales GROUP BY 1
),
d AS (
  SELECT c.full_date AS day, CAST(coalesce(s.rev, 0) AS DECIMAL(22,2)) AS revenue
  FROM acc_calendar c LEFT JOIN s ON s.day = c.full_date
  WHERE c.full_date BETWEEN DATE '{start}' AND DATE '{end}'
),
l AS (SELECT day, revenue, lag(revenue) OVER (ORDER BY day) AS prev_revenue FROM d)
SELECT day, revenue, prev_revenue, CAST(revenue - prev_revenue AS DECIMAL(23,2)) AS revenue_change,
       CASE WHEN prev_revenue <> 0 THEN CAST(revenue - prev_revenue AS DOUBLE) / CAST(prev_revenue AS DOUBLE) END AS pct_change
FROM l
"""


def window_revenue_frames(calendar: DataFrame, transactions: DataFrame, start, end, days: int = 7) -> DataFrame:
    """Running total and trailing ``days``-day mean of completed revenue per day."""
    daily = daily_revenue(calendar, transactions, start, end)
    w = Window.orderBy("day")
    return daily.select(
        "day",
        "revenue",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY_SUM).alias("running_revenue"),
        (
            F.sum("revenue").over(w.rowsBetween(-(days - 1), 0)).cast("double")
            / F.count(F.lit(1)).over(w.rowsBetween(-(days - 1), 0))
        ).alias("trailing_avg_revenue"),
    )


WINDOW_REVENUE_FRAMES_SQL = ACCEPTED_TABLES_SQL + """,
s AS (
  SELECT CAST(transaction_date AS DATE) AS day, count(*) AS n, sum(total_amount) AS rev FROM sales GROUP BY 1
),
d AS (
  SELECT c.full_date AS day, CAST(coalesce(s.rev, 0) AS DECIMAL(22,2)) AS revenue
  FROM acc_calendar c LEFT JOIN s ON s.day = c.full_date
  WHERE c.full_date BETWEEN DATE '{start}' AND DATE '{end}'
)
SELECT day, revenue,
       CAST(sum(revenue) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_revenue,
       CAST(sum(revenue) OVER (ORDER BY day ROWS BETWEEN {days_back} PRECEDING AND CURRENT ROW) AS DOUBLE)
         / count(*) OVER (ORDER BY day ROWS BETWEEN {days_back} PRECEDING AND CURRENT ROW) AS trailing_avg_revenue
FROM d
"""


def payment_method_daily(calendar: DataFrame, transactions: DataFrame, start, end) -> DataFrame:
    """Completed orders, revenue and share of the day's orders per day and payment method."""
    days = calendar_in_range(calendar, start, end)
    agg = (
        completed(in_range(transactions, "transaction_date", start, end))
        .groupBy(F.to_date("transaction_date").alias("day"), "payment_method")
        .agg(F.count(F.lit(1)).alias("orders"), to_money_sum(F.sum("total_amount")).alias("revenue"))
        .join(days, "day")
    )
    day_total = F.sum("orders").over(Window.partitionBy("day"))
    return agg.select(
        "day", "payment_method", "orders", "revenue", (F.col("orders").cast("double") / day_total).alias("share_of_day")
    )


PAYMENT_METHOD_DAILY_SQL = ACCEPTED_TABLES_SQL + """,
a AS (
  SELECT CAST(transaction_date AS DATE) AS day, payment_method, count(*) AS orders,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS revenue
  FROM sales GROUP BY 1, 2
)
SELECT a.day, payment_method, CAST(orders AS BIGINT) AS orders, revenue,
       CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY a.day) AS share_of_day
FROM a JOIN acc_calendar c ON c.full_date = a.day
WHERE a.day BETWEEN DATE '{start}' AND DATE '{end}'
"""


def revenue_rollup(users: DataFrame, products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Completed revenue by (country, category), with country subtotals and a grand total."""
    sales = (
        completed(transactions)
        .join(users.select("user_id", "country"), "user_id", "left")
        .join(products.select("product_id", "category"), "product_id", "left")
    )
    level = F.grouping_id("country", "category")
    return (
        sales.rollup("country", "category")
        .agg(level.alias("_g"), F.count(F.lit(1)).alias("orders"), to_money_sum(F.sum("total_amount")).alias("revenue"))
        .select(
            F.when(F.col("_g") == 0, "country_category").when(F.col("_g") == 1, "country").otherwise("total").alias("level"),
            "country",
            "category",
            "orders",
            "revenue",
        )
    )


REVENUE_ROLLUP_SQL = ACCEPTED_TABLES_SQL + """,
j AS (
  SELECT u.country, p.category, s.total_amount
  FROM sales s LEFT JOIN acc_users u ON u.user_id = s.user_id LEFT JOIN acc_products p ON p.product_id = s.product_id
)
SELECT CASE grouping(country, category) WHEN 0 THEN 'country_category' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       country, category, CAST(count(*) AS BIGINT) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS revenue
FROM j GROUP BY ROLLUP (country, category)
"""


# --- clicks and referrers --------------------------------------------------------


def device_browser_mix(clicks: DataFrame) -> DataFrame:
    """Clicks, users, mean dwell time and click share per (device type, browser)."""
    agg = clicks.groupBy("device_type", "browser").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("user_id").alias("users"),
        F.avg(F.col("time_on_page_seconds").cast("double")).alias("avg_time_on_page"),
    )
    total = clicks.select(F.count(F.lit(1))).scalar()
    return agg.select(
        "device_type", "browser", "clicks", "users", "avg_time_on_page",
        (F.col("clicks").cast("double") / total).alias("click_share"),
    )


DEVICE_BROWSER_MIX_SQL = ACCEPTED_TABLES_SQL + """
SELECT device_type, browser, CAST(count(*) AS BIGINT) AS clicks, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       avg(CAST(time_on_page_seconds AS DOUBLE)) AS avg_time_on_page,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM acc_clicks) AS click_share
FROM acc_clicks GROUP BY 1, 2
"""


def first_touch_channels(clicks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Users, buyers and completed revenue grouped by the referrer of each user's first click."""
    first = (
        clicks.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min_by("referrer_url", F.struct("click_timestamp", "click_id")).alias("first_referrer"))
    )
    spend = (
        completed(transactions)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("total_amount").alias("_rev"), F.lit(1).alias("_buyer"))
    )
    return (
        first.join(spend, "user_id", "left")
        .groupBy("first_referrer")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count("_buyer").alias("buyers"),
            to_money_sum(F.sum("_rev")).alias("revenue"),
        )
    )


FIRST_TOUCH_CHANNELS_SQL = ACCEPTED_TABLES_SQL + """,
f AS (
  SELECT user_id, arg_min_null(referrer_url, (click_timestamp, click_id)) AS first_referrer
  FROM acc_clicks WHERE user_id IS NOT NULL GROUP BY 1
),
s AS (SELECT user_id, sum(total_amount) AS rev FROM sales WHERE user_id IS NOT NULL GROUP BY 1)
SELECT first_referrer, CAST(count(*) AS BIGINT) AS users, CAST(count(s.user_id) AS BIGINT) AS buyers,
       CAST(coalesce(sum(s.rev), 0) AS DECIMAL(22,2)) AS revenue
FROM f LEFT JOIN s USING (user_id) GROUP BY 1
"""


def referrer_attribution(clicks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Completed sales credited to the referrer of the buyer's last same-day click on the product.

    An as-of join without pairing every click with every sale: clicks and
    sales of one (user, product, day) are merged in time order (a click at
    the sale's instant comes first), and each sale takes the last click seen
    so far.
    """
    c = clicks.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "user_id", "product_id", F.to_date("click_timestamp").alias("day"), F.col("click_timestamp").alias("_t"),
        F.lit(0).alias("_kind"), F.col("click_id").alias("_click_id"), "referrer_url",
        F.lit(None).cast("decimal(12,2)").alias("total_amount"),
    )
    s = completed(transactions).where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "user_id", "product_id", F.to_date("transaction_date").alias("day"), F.col("transaction_date").alias("_t"),
        F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_click_id"), F.lit(None).cast("string").alias("referrer_url"),
        "total_amount",
    )
    w = (
        Window.partitionBy("user_id", "product_id", "day")
        .orderBy("_t", "_kind", "_click_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_click = F.last(F.when(F.col("_kind") == 0, F.struct(F.col("referrer_url").alias("ref"))), ignorenulls=True).over(w)
    credited = (
        c.unionByName(s)
        .withColumn("_last", last_click)
        .where((F.col("_kind") == 1) & F.col("_last").isNotNull())
        .groupBy(F.col("_last.ref").alias("referrer_url"))
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_rev"))
    )
    per_ref = clicks.groupBy("referrer_url").agg(F.count(F.lit(1)).alias("clicks"))
    return per_ref.join(credited, per_ref["referrer_url"].eqNullSafe(credited["referrer_url"]), "left").select(
        per_ref["referrer_url"],
        "clicks",
        F.coalesce("_orders", F.lit(0)).cast("long").alias("attributed_orders"),
        to_money_sum(F.col("_rev")).alias("attributed_revenue"),
    )


REFERRER_ATTRIBUTION_SQL = ACCEPTED_TABLES_SQL + """,
s AS (
  SELECT transaction_id, user_id, product_id, transaction_date, total_amount FROM sales
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL
),
m AS (
  SELECT s.transaction_id, s.total_amount,
         arg_max_null(c.referrer_url, (c.click_timestamp, c.click_id)) AS ref, count(c.click_id) AS n
  FROM s JOIN acc_clicks c
    ON c.user_id = s.user_id AND c.product_id = s.product_id
   AND CAST(c.click_timestamp AS DATE) = CAST(s.transaction_date AS DATE)
   AND c.click_timestamp <= s.transaction_date
  GROUP BY 1, 2
),
cr AS (SELECT ref, count(*) AS orders, sum(total_amount) AS rev FROM m GROUP BY 1),
k AS (SELECT referrer_url, count(*) AS clicks FROM acc_clicks GROUP BY 1)
SELECT k.referrer_url, CAST(k.clicks AS BIGINT) AS clicks, CAST(coalesce(cr.orders, 0) AS BIGINT) AS attributed_orders,
       CAST(coalesce(cr.rev, 0) AS DECIMAL(22,2)) AS attributed_revenue
FROM k LEFT JOIN cr ON cr.ref IS NOT DISTINCT FROM k.referrer_url
"""


# --- dimensions ------------------------------------------------------------------


def entity_totals(users: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct users and distinct products in one row."""
    ids = users.select(F.col("user_id").alias("_u"), F.lit(None).cast("long").alias("_p")).unionByName(
        products.select(F.lit(None).cast("long").alias("_u"), F.col("product_id").alias("_p"))
    )
    return ids.agg(F.count_distinct("_u").alias("total_users"), F.count_distinct("_p").alias("total_products"))


ENTITY_TOTALS_SQL = """
SELECT CAST((SELECT count(DISTINCT user_id) FROM shop_users) AS BIGINT) AS total_users,
       CAST((SELECT count(DISTINCT product_id) FROM shop_products) AS BIGINT) AS total_products
"""


def users_by_country(users: DataFrame) -> DataFrame:
    """Users and active users per country value as stored."""
    return users.groupBy("country").agg(
        F.count(F.lit(1)).alias("user_count"), F.count_if(F.col("is_active")).alias("active_users")
    )


USERS_BY_COUNTRY_SQL = ACCEPTED_TABLES_SQL + """
SELECT country, CAST(count(*) AS BIGINT) AS user_count, CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_users
FROM acc_users GROUP BY 1
"""
