"""Words and word shingles as Spark expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; none for NULL."""
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\x0b\x0c\r", F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(spaced, " "), "")


def with_windows(df: DataFrame, tokens: str, width: int, name: str) -> DataFrame:
    """Add 64-bit hashes of every run of ``width`` words, by start (none if there are fewer words).

    Each word is hashed once; shifted copies of the hashes are then folded
    together, so the work per word doesn't depend on the length of the text.
    """
    df = df.withColumn("_hashes", F.transform(tokens, lambda w: F.xxhash64(w)))
    folded = reduce(
        lambda h, k: F.zip_with(h, F.slice("_hashes", F.lit(k), F.size("_hashes")), lambda a, b: F.xxhash64(a, b)),
        range(2, width + 1),
        F.col("_hashes"),
    )
    return df.withColumn(name, F.slice(folded, F.lit(1), F.greatest(F.size("_hashes") - (width - 1), F.lit(0)))).drop("_hashes")
