"""Find benchmark items inside training documents.

Items are short and documents long, so similarity of whole sets says nothing;
what counts is the share of an item's word shingles that a document contains.
Items are partitioned by size (powers of two of their shingle count), and each
partition has its own MinHash sketch length: the retained hash values of an
item are so many that a document with the required share of its shingles must
contain at least one of them. Documents are searched for retained values only;
the shares of the few pairs found that way are then counted on all shingles.

A text of fewer than ``WIDTH`` words is one shingle as a whole, so a short item
is found in documents that consist of it, not wherever its few words occur.
NULL and empty texts have no shingles and match nothing. Repeated documents are
reported once per id; rows that repeat an item id are treated as one item with
the shingles of all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.llm.storage import sent_if_small, stored
from martlane.llm.words import with_windows, words

WIDTH = 5
MIN_CONTAINMENT = 0.8
# Shingles of this many rows (about 32 MB) are sent to every executor; more are joined by shuffling.
BROADCAST_ROWS = 1_000_000


def _with_shingles(df: DataFrame, text: str, width: int) -> DataFrame:
    """Add ``shingles``: hashes of the word shingles of a text column, repeated ones included."""
    tokens = df.withColumn("_tokens", words(F.lower(F.col(text))))
    whole = F.when(F.size("_tokens").between(1, width - 1), F.array(F.xxhash64(F.array_join("_tokens", " "))))
    tokens = tokens.withColumn("_whole", F.coalesce(whole, F.array().cast("array<long>")))
    return with_windows(tokens, "_tokens", width, "_windows").withColumn("shingles", F.concat("_windows", "_whole")).drop("_tokens", "_whole", "_windows")


def _each_shingle() -> Column:
    # Exploding an expression rather than a column keeps Spark from computing the shingles once more to filter out empty arrays.
    return F.explode(F.array_distinct("shingles")).alias("shingle")


def item_sketches(items: DataFrame, width: int = WIDTH, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Per item: its shingles, the retained ones, and how many of those a containing document holds at least.

    An item of ``size`` shingles may miss ``spare`` of them. Its partition's
    sketch holds the smallest ``spare + 1`` hash values or more, so a document
    that contains the item contains a retained value.
    """
    rows = _with_shingles(items.where("item_id is not null").select("item_id", "text"), "text", width)
    sets = rows.select("item_id", _each_shingle()).distinct()
    sets = sets.groupBy("item_id").agg(F.sort_array(F.collect_list("shingle")).alias("item_set"))
    size = F.size("item_set")
    upper = F.pow(F.lit(2.0), F.floor(F.log2(size.cast("double"))) + 1) - 1
    spare = F.floor(size * F.lit(1 - min_containment) + F.lit(1e-9)).cast("int")
    length = F.floor(upper * F.lit(1 - min_containment) + F.lit(1e-9)).cast("int") + 1
    return sets.select(
        "item_id", "item_set", F.slice("item_set", F.lit(1), length).alias("retained"), (F.least(length, size) - spare).alias("least_hits")
    )


def contained_items(
    docs: DataFrame, items: DataFrame, width: int = WIDTH, min_containment: float = MIN_CONTAINMENT
) -> DataFrame:
    """Pairs (doc_id, item_id) where the document holds at least ``min_containment`` of the item's shingles.

    Also returns the item's shingle count, how many of them the document
    holds, and their ratio. Rows that share a doc_id, or have none, are
    searched by their texts, so that their shares don't add up.
    """
    sketches = stored(item_sketches(items, width, min_containment), "items")
    retained = sent_if_small(sketches.select("item_id", "least_hits", F.explode("retained").alias("shingle")), BROADCAST_ROWS)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    hits = _with_shingles(texts, "text", width).select("doc_id", "text_key", _each_shingle()).join(retained, "shingle")
    pairs = hits.groupBy("doc_id", "text_key", "item_id").agg(F.first("least_hits").alias("least_hits"), F.count(F.lit(1)).alias("n"))
    pairs = stored(pairs.where("n >= least_hits").select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "item_id"), "candidates")

    # The texts of candidates are read again, so that shingles of all other documents are never stored.
    found = sent_if_small(pairs.groupBy("_doc", "_key").agg(F.collect_set("item_id").alias("_items")), BROADCAST_ROWS)
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key"))
    held = _with_shingles(texts.join(found, same).select("doc_id", "text", "_items"), "text", width).drop("text")
    held = held.select("doc_id", "shingles", F.explode("_items").alias("item_id")).join(sketches, "item_id")
    shared = held.select(
        "doc_id",
        "item_id",
        F.size("item_set").cast("long").alias("item_shingles"),
        F.size(F.array_intersect("item_set", "shingles")).cast("long").alias("shared_shingles"),
    )
    best = shared.groupBy("doc_id", "item_id").agg(F.first("item_shingles").alias("item_shingles"), F.max("shared_shingles").alias("shared_shingles"))
    return best.withColumn("containment", F.col("shared_shingles") / F.col("item_shingles")).where(F.col("containment") >= min_containment)


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, columns unchanged."""
    found = contained_items(docs, items).select(F.col("doc_id").alias("_leaking")).distinct()
    found = sent_if_small(stored(found, "leaks"), BROADCAST_ROWS)
    return docs.join(found, docs["doc_id"] == found["_leaking"], "left_anti")
