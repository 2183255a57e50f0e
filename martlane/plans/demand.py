"""Demand forecasts for restocking.

A product's daily rate is an exponentially weighted mean of its units sold, so
recent days count more. Few sales say little about a product, so its rate is
pulled towards the mean rate of its subcategory: the more, the larger the chance
part of its own rate is against the real differences within the subcategory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.functions.dates import ts_literal
from martlane.plans.marts import completed

# A sale this many days ago counts half as much as one today.
HALF_LIFE_DAYS = 21.0


def product_demand_forecast(products: DataFrame, transactions: DataFrame, cutoff, days: int = 14, half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """Per catalogue product: units expected in the ``days`` from ``cutoff`` on, and units really sold then.

    Only completed purchases before ``cutoff`` enter the forecast.
    """
    start = ts_literal(cutoff)
    end = start + F.make_dt_interval(F.lit(days))
    sales = completed(transactions).where(F.col("product_id").isNotNull()).select(
        "product_id", F.coalesce("quantity", F.lit(0)).alias("units"), "transaction_date", F.to_date("transaction_date").alias("day")
    )
    past = sales.where(F.col("transaction_date") < start)
    age = F.datediff(F.to_date(start), F.col("day")) - 1
    weight = F.pow(F.lit(0.5), age / half_life)
    # Days on which the shop sold anything; a day that it sold nothing at all tells nothing about products.
    shop = past.groupBy("day").agg(F.sum("units").alias("units"), F.sum(F.col("units") * F.col("units")).alias("squares"))
    totals = shop.agg(
        F.sum(weight).alias("_days"),
        F.sum(weight * weight).alias("_square_days"),
        # Units per purchase, as seen by the spread they cause.
        (F.sum("squares") / F.sum("units")).alias("_batch"),
    )
    own = past.groupBy("product_id").agg(F.sum(F.col("units") * weight).alias("_sold"))
    sold = sales.where((F.col("transaction_date") >= start) & (F.col("transaction_date") < end)).groupBy("product_id")
    rate = F.coalesce(F.col("_sold") / F.col("_days"), F.lit(0.0))
    # One row of totals, so this join only adds columns.
    rates = (
        products.select("product_id", "category", "subcategory")
        .join(own, "product_id", "left")
        .join(F.broadcast(totals), how="left")
        .withColumn("_rate", rate)
    )
    groups = rates.groupBy("category", "subcategory").agg(F.avg("_rate").alias("_mean"), F.var_pop("_rate").alias("_spread")).alias("g")
    same = F.col("r.category").eqNullSafe(F.col("g.category")) & F.col("r.subcategory").eqNullSafe(F.col("g.subcategory"))
    chance = F.col("_mean") * F.col("_batch") * F.col("_square_days") / (F.col("_days") * F.col("_days"))
    real = F.greatest(F.col("_spread") - chance, F.lit(0.0))
    own_share = F.coalesce(real / F.nullif(real + chance, F.lit(0.0)), F.lit(0.0))
    forecast = F.greatest(F.col("_mean") + own_share * (F.col("_rate") - F.col("_mean")), F.lit(0.0)) * days
    return (
        rates.alias("r")
        .join(groups, same)
        .select("product_id", forecast.alias("forecast_units"))
        .join(sold.agg(F.sum("units").alias("_actual")), "product_id", "left")
        .select("product_id", "forecast_units", F.coalesce("_actual", F.lit(0)).cast("long").alias("actual_units"))
    )
