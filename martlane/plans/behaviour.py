"""Behavioural models over accepted rows: page ranking, linked accounts,
customer segments and purchase propensity.

The heavy lifting (building edges and features from the request log) is a
set of grouped aggregations and bucketed window passes; the iterative parts
run on the much smaller derived graphs and feature tables, with Spark MLlib
for clustering and classification.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.functions.dates import as_datetime, epoch_micros, ts_literal
from martlane.functions.urls import is_product_page, page_path
from martlane.operators.graph import connected_components, pagerank
from martlane.operators.sequence import with_previous
from martlane.plans.marts import completed


def page_transitions(activity: DataFrame) -> DataFrame:
    """Weighted page-to-page transitions inside sessions: ``(src, dst, weight)``.

    Rows of a session are ordered by time then log id; consecutive rows on
    different pages (URLs without their query string) make one transition.
    """
    rows = activity.where(F.col("session_id").isNotNull()).select(
        "session_id", "timestamp", "log_id", page_path("page_url").alias("page")
    )
    linked = with_previous(rows, ["session_id"], "timestamp", "log_id", ["page"])
    return (
        linked.where(F.col("prev_page").isNotNull() & (F.col("prev_page") != F.col("page")))
        .groupBy(F.col("prev_page").alias("src"), F.col("page").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def page_transition_rank(activity: DataFrame, damping: float = 0.85) -> DataFrame:
    """Random-surfer score of every page that takes part in a transition."""
    # Stored once: the ranking reads the transitions several times.
    ranks = pagerank(page_transitions(activity).checkpoint(), damping=damping)
    return ranks.select(F.col("node").alias("page_path"), F.col("rank").alias("score"))


def shared_ip_user_groups(activity: DataFrame) -> DataFrame:
    """Accounts linked, directly or through others, by requests from one IP address.

    Users and IP addresses form a bipartite graph of distinct pairs (a busy
    address holds one edge per user, not per request); its connected
    components of two or more users are returned, labelled by their smallest
    user id.
    """
    pairs = (
        activity.where(F.col("user_id").isNotNull() & F.col("ip_address").isNotNull())
        .select("user_id", "ip_address")
        .distinct()
    )
    labels = connected_components(pairs, "user_id", "ip_address")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("group_size") >= 2)
        .select("user_id", F.col("label").alias("group_id"), "group_size")
    )


def _activity_features(activity: DataFrame, prefix: str = "") -> DataFrame:
    return (
        activity.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias(prefix + "requests"),
            F.count_distinct("session_id").alias(prefix + "sessions"),
            F.count_distinct(F.to_date("timestamp")).alias(prefix + "active_days"),
            F.count_if(is_product_page("page_url")).alias(prefix + "product_views"),
            F.count_if(F.col("action_type") == "add_to_cart").alias(prefix + "cart_adds"),
            F.count_if(F.col("page_url") == "/checkout").alias(prefix + "checkouts"),
            F.max("timestamp").alias(prefix + "last_seen"),
        )
    )


def _purchase_features(transactions: DataFrame) -> DataFrame:
    return (
        completed(transactions)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("revenue"),
            F.count_distinct("product_id").alias("distinct_products"),
        )
    )


def signed_log(c: str) -> F.Column:
    """``sign(x) * log(1 + |x|)``: compresses heavy tails, defined for odd negative totals."""
    return F.signum(F.col(c)) * F.log1p(F.abs(F.col(c)))


SEGMENT_FEATURES = ("requests", "sessions", "active_days", "product_views", "cart_adds", "orders", "revenue", "avg_order_value")


def customer_kmeans_segments(activity: DataFrame, transactions: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Cluster buyers into ``k`` behavioural segments with k-means (Spark MLlib).

    Features per buyer: requests, sessions, active days, product views, cart
    adds, completed orders, revenue and mean order value, each signed-log scaled
    and standardised so no single measure dominates the distance.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    buyers = _purchase_features(transactions).join(_activity_features(activity), "user_id", "left")
    buyers = buyers.select(
        "user_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in SEGMENT_FEATURES[:-1]],
    ).withColumn("avg_order_value", F.col("revenue") / F.col("orders"))
    # Stored once: scaling, clustering and the result each read the features again.
    buyers = buyers.checkpoint()
    logged = buyers.select("user_id", *SEGMENT_FEATURES, *[signed_log(c).alias(f"_l_{c}") for c in SEGMENT_FEATURES])
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"_l_{c}" for c in SEGMENT_FEATURES], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=max_iter),
        ]
    )
    model = pipeline.fit(logged)
    return model.transform(logged).select("user_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)


PROPENSITY_FEATURES = (
    "requests", "sessions", "active_days", "product_views", "cart_adds", "checkouts",
    "recent_requests", "recent_cart_adds", "orders", "revenue", "distinct_products",
    "clicks", "days_since_seen",
)


def propensity_features(activity: DataFrame, transactions: DataFrame, clicks: DataFrame, cutoff) -> DataFrame:
    """One row per user with a request before ``cutoff``: behaviour before it, and the label.

    ``label`` is 1 when the user completes a purchase in the two weeks from
    ``cutoff``. Features use only rows with event time before ``cutoff``.
    """
    cut = ts_literal(cutoff)
    week_before = ts_literal(as_datetime(cutoff) - dt.timedelta(days=7))
    horizon = ts_literal(as_datetime(cutoff) + dt.timedelta(days=14))
    past = activity.where(F.col("timestamp") < cut)
    base = _activity_features(past)
    recent = _activity_features(past.where(F.col("timestamp") >= week_before), prefix="recent_").select(
        "user_id", "recent_requests", "recent_cart_adds"
    )
    bought = _purchase_features(transactions.where(F.col("transaction_date") < cut))
    clicked = (
        clicks.where((F.col("click_timestamp") < cut) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    future = (
        completed(transactions)
        .where((F.col("transaction_date") >= cut) & (F.col("transaction_date") < horizon) & F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
        .withColumn("label", F.lit(1))
    )
    days_since = (epoch_micros(cut) - epoch_micros("last_seen")).cast("double") / 86_400_000_000.0
    feats = (
        base.join(recent, "user_id", "left")
        .join(bought, "user_id", "left")
        .join(clicked, "user_id", "left")
        .join(future, "user_id", "left")
        .withColumn("days_since_seen", days_since)
    )
    return feats.select(
        "user_id",
        F.coalesce("label", F.lit(0)).cast("int").alias("label"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in PROPENSITY_FEATURES],
    )


def is_held_out(user_id: F.Column) -> F.Column:
    """Users set aside for evaluation: ids divisible by 5."""
    return F.pmod(user_id, F.lit(5)) == 0


def purchase_propensity(
    activity: DataFrame, transactions: DataFrame, clicks: DataFrame, cutoff="2024-12-17 00:00:00", reg: float = 0.01
) -> DataFrame:
    """Score held-out users' chance of a completed purchase in the two weeks after ``cutoff``.

    A logistic regression (Spark MLlib) on signed-log scaled, standardised
    behaviour features is trained on users not held out; every held-out user
    gets ``score`` = predicted probability of a purchase.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # Stored once: scaling, training and scoring each read the features again.
    feats = propensity_features(activity, transactions, clicks, cutoff).checkpoint()
    logged = feats.select(
        "user_id", "label", *[signed_log(c).alias(c) for c in PROPENSITY_FEATURES]
    )
    train = logged.where(~is_held_out(F.col("user_id")))
    test = logged.where(is_held_out(F.col("user_id")))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(PROPENSITY_FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol="label", regParam=reg, maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    return model.transform(test).select(
        "user_id", "label", vector_to_array("probability")[1].alias("score")
    )


def page_kind(url: str) -> Column:
    """The first part of a page's path, lower-cased: 'product' for '/Product/7?ref=email'."""
    path = F.regexp_replace(F.substring_index(url, "?", 1), "^/", "")
    return F.lower(F.substring_index(path, "/", 1))


def session_path_patterns(activity: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Sequences of two or more page kinds that at least ``min_share`` of all sessions hold in order, with or without others between.

    Requests that repeat the kind before them are dropped first, so a crawler's long
    run over one kind of page becomes a single entry of its session's path.
    """
    from pyspark.ml.fpm import PrefixSpan

    rows = activity.where(F.col("session_id").isNotNull()).select("session_id", "timestamp", "log_id", page_kind("page_url").alias("kind"))
    steps = with_previous(rows, ["session_id"], "timestamp", "log_id", ["kind"])
    steps = steps.where(~F.col("kind").eqNullSafe(F.col("prev_kind")))
    visit = F.sort_array(F.collect_list(F.struct("timestamp", "log_id", "kind")))
    # PrefixSpan reads its input several times.
    paths = steps.groupBy("session_id").agg(F.transform(visit, lambda v: F.array(v["kind"])).alias("sequence")).select("sequence").checkpoint()
    total = paths.count()
    # The miner rounds the least count up; the exact share is compared below.
    miner = PrefixSpan(minSupport=max(min_share - 1e-9, 0.0), maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(paths)
    share = F.col("freq") / F.lit(total)
    return found.where((F.size("sequence") > 1) & (share >= min_share)).select(
        F.array_join(F.flatten("sequence"), " > ").alias("pattern"),
        F.size("sequence").alias("length"),
        F.col("freq").alias("sessions"),
        share.alias("share"),
    )
