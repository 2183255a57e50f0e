"""Column profiles of raw tables, taken before a load.

All columns of a table are profiled together. One aggregation finds ranges and
NULLs by the columns' own types; another counts values, with each row turned into
one (column, value) pair per column. That is one shuffle for all columns of all
tables, and values are pre-counted where they are read, so a value that most rows
hold costs no more than a rare one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ranges(name: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs, smallest and largest value of every column of one table."""
    measures = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        measures += [F.count(df[c]).alias(f"_n{i}"), F.min(df[c]).alias(f"_min{i}"), F.max(df[c]).alias(f"_max{i}")]
    columns = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col("_rows") - F.col(f"_n{i}")).alias("null_count"),
            F.col(f"_min{i}").cast("string").alias("min_value"),
            F.col(f"_max{i}").cast("string").alias("max_value"),
        )
        for i, c in enumerate(df.columns)
    ]
    row = df.agg(*measures).select(F.col("_rows").alias("row_count"), F.explode(F.array(*columns)).alias("_c"))
    return row.select(F.lit(name).alias("table_name"), "_c.column_name", "row_count", "_c.null_count", "_c.min_value", "_c.max_value")


def _values(name: str, df: DataFrame) -> DataFrame:
    """One row per value: table_name, column_name, value as text (which tells the values of any one column apart)."""
    pairs = [F.struct(F.lit(c).alias("column_name"), df[c].cast("string").alias("value")) for c in df.columns]
    return df.select(F.explode(F.array(*pairs)).alias("_p")).where("_p.value IS NOT NULL").select(F.lit(name).alias("table_name"), "_p.*")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, exact number of different values, rows with the commonest one, and range as text."""
    ranges = reduce(DataFrame.unionByName, [_ranges(n, df) for n, df in tables.items()])
    values = reduce(DataFrame.unionByName, [_values(n, df) for n, df in tables.items()])
    counted = (
        values.groupBy("table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("table_name", "column_name")
        .agg(F.count(F.lit(1)).alias("_distinct"), F.max("_n").alias("_top"))
    )
    return ranges.join(counted, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        F.coalesce("_distinct", F.lit(0)).cast("long").alias("distinct_count"),
        F.coalesce("_top", F.lit(0)).cast("long").alias("top_count"),
        "min_value",
        "max_value",
    )


def _text_sql(value: str, kind: str) -> str:
    text = f"CAST({value} AS VARCHAR)"
    return f"regexp_replace({text}, '([.][0-9]*[1-9])0+$', '\\1')" if kind == "timestamp_ntz" else text


def column_profile_sql(schemas: dict) -> str:
    """DuckDB statement of the profile of tables with the given schemas, column by column."""
    parts = []
    for table, schema in schemas.items():
        for f in schema:
            low, high = (_text_sql(f'{fn}("{f.name}")', f.dataType.simpleString()) for fn in ("min", "max"))
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
                f"count(*) - count(\"{f.name}\") AS null_count, count(DISTINCT \"{f.name}\") AS distinct_count, "
                f"coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {table} WHERE \"{f.name}\" IS NOT NULL GROUP BY \"{f.name}\")), 0) "
                f"AS top_count, {low} AS min_value, {high} AS max_value FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)
