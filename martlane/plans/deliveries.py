"""Differences between full deliveries of the fact tables.

A system that follows the warehouse applies the stored changes to the delivery
it holds, instead of reading the new one in full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane import schemas
from martlane.functions.dates import ts_literal
from martlane.sources.raw import table_path

SPAN_DAYS = 30


def delivered(table: str, at) -> tuple[Column, Column]:
    """For an aggregation by id: the row that landed last before ``at``, and whether its event time lies in the 30 days before ``at``."""
    time = schemas.EVENT_TIME[table]
    row = F.max_by(F.struct(*schemas.RAW[table].fieldNames()), F.when(F.col("landed_at") < ts_literal(at), F.col("landed_at")))
    event = row[time]
    return row, (event >= ts_literal(at) - F.expr(f"INTERVAL {SPAN_DAYS} DAYS")) & (event < ts_literal(at))


def table_changes(table: str, raw: DataFrame, old, new) -> DataFrame:
    """What leads from the delivery of time ``old`` to that of ``new``: id, change, changed_columns, and the new values of the row.

    Deletions have no new values. Both deliveries come from one aggregation by
    id over the raw rows, so they are never joined.
    """
    key = schemas.KEYS[table]
    (before, had), (after, has) = delivered(table, old), delivered(table, new)
    both = raw.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(
        F.when(had, before).alias("_old"), F.when(has, after).alias("_new")
    )
    compared = [c for c in schemas.RAW[table].fieldNames() if c not in (key, "landed_at")]
    differs = F.array_compact(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in compared]))
    change = (
        F.when(F.col("_old").isNull() & F.col("_new").isNotNull(), "insert")
        .when(F.col("_old").isNotNull() & F.col("_new").isNull(), "delete")
        .when(F.col("_old").isNotNull() & (F.size(differs) > 0), "update")
    )
    changed = F.when(F.col("change") == "update", F.array_join(differs, ",")).alias("changed_columns")
    return both.withColumn("change", change).where("change is not null").select("id", "change", changed, F.col("_new").alias("row"))


def delivery_changes(facts: dict[str, DataFrame], old, new, out_dir: str) -> DataFrame:
    """Store each table's changes under ``out_dir``; return them without their values, named by table."""
    found = []
    for table, raw in facts.items():
        path = table_path(out_dir, table)
        changes = table_changes(table, raw, old, new)
        changes.write.mode("overwrite").parquet(path)
        stored = raw.sparkSession.read.schema(changes.schema).parquet(path)
        found.append(stored.select(F.lit(table).alias("table_name"), "id", "change", "changed_columns"))
    return reduce(DataFrame.unionByName, found)


def apply_changes(table: str, delivery: DataFrame, changes: DataFrame) -> DataFrame:
    """``delivery`` with the stored ``changes`` of its table applied; landing times of unchanged rows stay."""
    kept = delivery.join(changes.select(F.col("id").alias(schemas.KEYS[table])), schemas.KEYS[table], "left_anti")
    return kept.select(*delivery.columns).unionByName(changes.where("change <> 'delete'").select("row.*"))


def _changes_sql(table: str, old: str, new: str) -> str:
    key, time = schemas.KEYS[table], schemas.EVENT_TIME[table]
    compared = [c for c in schemas.RAW[table].fieldNames() if c not in (key, "landed_at")]

    def delivery(at: str) -> str:
        return (
            f"SELECT * FROM (SELECT DISTINCT ON ({key}) * FROM {table} WHERE landed_at < TIMESTAMP '{at}' ORDER BY {key}, landed_at DESC) "
            f"WHERE \"{time}\" >= TIMESTAMP '{at}' - INTERVAL {SPAN_DAYS} DAY AND \"{time}\" < TIMESTAMP '{at}'"
        )

    differs = ", ".join(f"CASE WHEN o.\"{c}\" IS DISTINCT FROM n.\"{c}\" THEN '{c}' END" for c in compared)
    return f"""SELECT '{table}' AS table_name, id, change, CASE WHEN change = 'update' THEN columns END AS changed_columns FROM (
  SELECT coalesce(o.{key}, n.{key}) AS id, concat_ws(',', {differs}) AS columns,
         CASE WHEN o.{key} IS NULL THEN 'insert' WHEN n.{key} IS NULL THEN 'delete' ELSE 'update' END AS change
  FROM ({delivery(old)}) o FULL JOIN ({delivery(new)}) n ON o.{key} = n.{key}
) WHERE columns <> ''"""


def delivery_changes_sql(old: str, new: str) -> str:
    """DuckDB statement of the changes between two deliveries, from the raw fact tables."""
    return "\nUNION ALL\n".join(_changes_sql(t, old, new) for t in schemas.FACTS)
