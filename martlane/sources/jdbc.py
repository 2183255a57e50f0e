"""Relational-database sink and source for warehouse tables.

``write_table`` replaces a database table's rows (truncating it when it
exists, so its definition and grants survive) in batched inserts from every
partition. ``read_table`` reads it back in parallel: the key range is split
into ``slices`` ranges and each range is one task's query. Timestamps are read
back without a zone. The JDBC driver for the database must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _column_types(schema: T.StructType, text_length: int) -> str:
    """DDL hints so text becomes VARCHAR rather than a large-object type."""
    return ", ".join(f"{f.name} VARCHAR({text_length})" for f in schema.fields if isinstance(f.dataType, T.StringType))


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000, text_length: int = 4000) -> None:
    opts = {"url": url, "dbtable": table, "truncate": "true", "batchsize": str(batch_size), **(properties or {})}
    hints = _column_types(df.schema, text_length)
    if hints:
        opts["createTableColumnTypes"] = hints
    df.write.format("jdbc").options(**opts).mode("overwrite").save()


def read_table(
    spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int, slices: int = 4, properties: dict | None = None
) -> DataFrame:
    """A database table read in ``slices`` parallel ranges of the integer column ``key``."""
    opts = {
        "url": url,
        "dbtable": table,
        "partitionColumn": key,
        "lowerBound": str(lower),
        "upperBound": str(upper + 1),
        "numPartitions": str(slices),
        "preferTimestampNTZ": "true",
        **(properties or {}),
    }
    return spark.read.format("jdbc").options(**opts).load()


def key_bounds(df: DataFrame, key: str) -> tuple[int, int]:
    """Smallest and largest key: one aggregated row."""
    row = df.agg(F.min(key), F.max(key)).first()
    return int(row[0] or 0), int(row[1] or 0)


def roundtrip(df: DataFrame, url: str, table: str, key: str, slices: int = 4, properties: dict | None = None) -> DataFrame:
    """Write ``df`` to ``table`` and return it read back in parallel key ranges, in ``df``'s schema."""
    write_table(df, url, table, properties)
    lo, hi = key_bounds(df, key)
    back = read_table(df.sparkSession, url, table, key, lo, hi, slices, properties)
    upper = {c.upper(): c for c in back.columns}
    return back.select(*[F.col(upper.get(f.name.upper(), f.name)).cast(f.dataType).alias(f.name) for f in df.schema.fields])
