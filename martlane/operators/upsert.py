"""Upsert into a Parquet table partitioned by a day key.

Semantics (those of ``INSERT ... ON CONFLICT (keys) DO UPDATE``): new keys are
inserted, existing keys get the new measures and ``updated_at``, keys absent
from the update are kept as they are, nothing is deleted. Repeated keys in the
update are an error.

Plain Parquet has no ``MERGE``, so the operator:

1. lists the partitions the update touches (day keys: at most one per
   calendar day, so a bounded list),
2. reads only those partitions of the target (partition pruning),
3. full-outer-joins them with the update on the keys; a presence flag, not
   ``coalesce``, chooses the side, so an update to NULL takes effect,
4. writes the merge to a staging folder (Spark cannot overwrite a path it
   is reading), then
5. dynamically overwrites exactly the touched partitions of the target.

The first update becomes the table as it is.

Other partitions are never rewritten. Single writer; a failed run leaves the
target as it was before step 5 or with the partitions of step 5 rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlane.functions.dates import ts_literal
from martlane.runtime import fs_and_path, move_if_absent, path_exists, remove_own_dir


class DuplicateKeyError(ValueError):
    """The update holds two rows with the same key."""


def check_unique(df: DataFrame, keys: list[str]) -> None:
    """Raise when two rows of ``df`` share a key (one aggregation job)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"update holds repeated key {dup[0].asDict()}")


def read_table(spark, path: str, schema: T.StructType) -> DataFrame:
    """A stored table, or an empty frame of its schema when it does not exist."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return spark.createDataFrame([], schema)


def _partition_values(spark, path: str, partition_col: str) -> list[str]:
    """Values (as folder text) of the ``col=value`` sub-folders of a partitioned dataset."""
    fs, hpath = fs_and_path(spark, path)
    out = []
    if fs.exists(hpath):
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(partition_col + "="):
                out.append(name.split("=", 1)[1])
    return sorted(out)


def upsert(
    updates: DataFrame,
    target: str,
    keys: list[str] | tuple[str, ...],
    schema: T.StructType,
    partition_col: str = "date_id",
    now: dt.datetime | str | None = None,
    check_keys: bool = True,
) -> int:
    """Upsert ``updates`` into the table at ``target``; return touched partitions.

    ``schema`` is the stored schema, ending with ``updated_at``; ``now`` stamps
    every inserted or updated row (when None, ``updates`` must carry it). The
    update is computed once: it is staged first, then checked and merged from
    the staged copy.
    """
    spark = updates.sparkSession
    keys = list(keys)
    cols = schema.fieldNames()
    measures = [c for c in cols if c not in keys]
    if now is not None:
        updates = updates.withColumn("updated_at", ts_literal(now))
    updates = updates.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    tag = uuid.uuid4().hex[:12]
    staged_path = f"{target.rstrip('/')}_update_{tag}"
    merged_path = f"{target.rstrip('/')}_merge_{tag}"
    writer_opts = {"partitionOverwriteMode": "dynamic"}
    try:
        # Rebalancing splits a large day over several tasks and keeps small days in one file each.
        updates.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(staged_path)
        touched = _partition_values(spark, staged_path, partition_col)
        if not touched:
            return 0
        staged = spark.read.schema(schema).parquet(staged_path).select(*cols)
        if check_keys:
            check_unique(staged, keys)
        if move_if_absent(spark, staged_path, target):
            return len(touched)
        ptype = schema[partition_col].dataType
        values = [F.lit(v).cast(ptype) for v in touched]
        old = read_table(spark, target, schema).where(F.col(partition_col).isin(*values))
        o = old.alias("o")
        n = staged.withColumn("_new", F.lit(True)).alias("n")
        cond = [F.col(f"o.{k}") == F.col(f"n.{k}") for k in keys]
        merged = o.join(n, cond, "full_outer").select(
            *[F.when(F.col("n._new"), F.col(f"n.{k}")).otherwise(F.col(f"o.{k}")).alias(k) for k in keys],
            *[F.when(F.col("n._new"), F.col(f"n.{m}")).otherwise(F.col(f"o.{m}")).alias(m) for m in measures],
        )
        merged.select(*cols).hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(merged_path)
        (
            spark.read.schema(schema)
            .parquet(merged_path)
            .select(*cols)
            .write.mode("overwrite")
            .options(**writer_opts)
            .partitionBy(partition_col)
            .parquet(target)
        )
        return len(touched)
    finally:
        remove_own_dir(spark, staged_path)
        remove_own_dir(spark, merged_path)
