"""Product recommendations learned from what other buyers bought together.

Products are neighbours when the same buyers bought them shortly after one
another: each buyer's distinct products are put in the order of first purchase and
paired with the next few, so the work grows with the purchases and not with the
square of a keen buyer's list. Candidates for a buyer are the neighbours of their
products and, so that everybody gets a full list, the best sellers down to the
place where enough of them are new to that buyer. Users are never crossed with
the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.dates import ts_literal
from martlane.operators.ranking import running_total
from martlane.plans.marts import completed

# Each product is paired with so many of the buyer's next ones.
NEXT_PRODUCTS = 5
# Neighbours kept for each product.
NEIGHBOURS = 50
# Closeness is damped as if this many more buyers had not had both products.
DAMPING = 20.0


def purchases_before(transactions: DataFrame, cutoff) -> DataFrame:
    """First completed purchase of every product by every user before ``cutoff``: user_id, product_id, first."""
    known = F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("transaction_date") < ts_literal(cutoff))
    return completed(transactions).where(known).groupBy("user_id", "product_id").agg(F.min("transaction_date").alias("first"))


def product_neighbours(bought: DataFrame, popularity: DataFrame, users: int) -> DataFrame:
    """Closest products of every product: product_id, neighbour, closeness (0 to 1).

    What chance alone would bring together doesn't count: neither the pairs expected
    of two popular products, nor twice the usual spread of a count.
    """
    in_order = Window.partitionBy("user_id").orderBy("first", "product_id")
    following = F.array(*[F.lead("product_id", k).over(in_order) for k in range(1, NEXT_PRODUCTS + 1)])
    pairs = bought.withColumn("_next", following).select("product_id", F.explode("_next").alias("neighbour")).where("neighbour IS NOT NULL")
    low, high = F.least("product_id", "neighbour").alias("low"), F.greatest("product_id", "neighbour").alias("high")
    together = pairs.groupBy(low, high).agg(F.count(F.lit(1)).alias("both"))
    buyers = popularity.select("product_id", "buyers")
    product = F.col("_low") * F.col("_high")
    closeness = (F.col("both") - product / F.lit(users) - 2 * F.sqrt("both")) / (F.sqrt(product) + DAMPING)
    rated = (
        together.join(buyers.select(F.col("product_id").alias("low"), F.col("buyers").alias("_low")), "low")
        .join(buyers.select(F.col("product_id").alias("high"), F.col("buyers").alias("_high")), "high")
        .select("low", "high", closeness.alias("closeness"))
        .where(F.col("closeness") > 0)
    )
    both_ways = rated.select(F.col("low").alias("product_id"), F.col("high").alias("neighbour"), "closeness").union(
        rated.select("high", "low", "closeness")
    )
    closest = Window.partitionBy("product_id").orderBy(F.desc("closeness"), "neighbour")
    return both_ways.withColumn("_place", F.row_number().over(closest)).where(F.col("_place") <= NEIGHBOURS).drop("_place")


def product_recommendations(products: DataFrame, transactions: DataFrame, cutoff, k: int = 10) -> DataFrame:
    """The ``k`` catalogue products each buyer is likeliest to buy next: user_id, rank, product_id, score.

    Learned from completed purchases before ``cutoff``. Nobody is offered what
    they have bought; a buyer with fewer than ``k`` products left gets all of those.
    A score is the share of buyers who own the product plus its mean closeness to the buyer's own products.
    """
    bought = purchases_before(transactions, cutoff).checkpoint()
    counts = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    catalogue = products.select("product_id").join(counts, "product_id", "left").select("product_id", F.coalesce("buyers", F.lit(0)).alias("buyers"))
    popularity = running_total(catalogue, [F.desc("buyers"), F.asc("product_id")], F.lit(1), "place").checkpoint()
    users = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("owned"))
    everybody = max(users.count(), 1)

    near = (
        bought.join(product_neighbours(bought, popularity, everybody), "product_id")
        .groupBy("user_id", F.col("neighbour").alias("product_id"))
        .agg(F.sum("closeness").alias("closeness"))
    )
    # Among the first owned + k best sellers, at least k are new to the user.
    places = users.select("user_id", F.explode(F.sequence(F.lit(1), F.col("owned") + k)).alias("place"))
    best = places.join(popularity.select("place", "product_id"), "place").select("user_id", "product_id", F.lit(0.0).alias("closeness"))
    candidates = near.unionByName(best).groupBy("user_id", "product_id").agg(F.max("closeness").alias("closeness"))
    new = candidates.join(bought, ["user_id", "product_id"], "left_anti")
    score = F.col("buyers") / everybody + F.col("closeness") / F.col("owned")
    scored = new.join(popularity, "product_id").join(users, "user_id").select("user_id", "product_id", score.alias("score"))
    first = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return scored.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("user_id", "rank", "product_id", "score")
