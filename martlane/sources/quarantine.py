"""Row validation and quarantine: the warehouse load's acceptance rules.

Each raw row gets the first reject reason that applies:

1. ``null_key``: its id (first column) is NULL.
2. ``bad_number`` (purchases only): a non-blank total that is not a plain
   decimal fitting ``decimal(12,2)``.
3. ``orphan`` (event tables only): a non-NULL user or product id that the
   user or product dimension does not hold. NULL references are accepted.
4. ``duplicate_key``: among the rows still valid that share an id, every row
   but the earliest landed one. Dimension repeats are identical copies and
   one is kept.

A rejected row never claims its id, so a re-sent valid row behind an invalid
one is still loaded. Accepted rows carry purchase totals as ``decimal(12,2)``.

Scale notes: the orphan checks are left joins against the distinct dimension
keys; adaptive execution broadcasts those keys while they are small and
otherwise runs a sort-merge join whose skewed partitions (a crawler account
holding a large share of requests) it splits. The id check is one shuffle by
id, which spreads evenly because ids are nearly unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane import schemas
from martlane.functions.dates import date_id
from martlane.functions.money import amount_is_bad, parse_amount

# How a rejected row is kept as JSON text: with all digits of its times.
ROW_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

REASONS = ("null_key", "bad_number", "orphan", "duplicate_key")


def _with_reference_flags(table: str, df: DataFrame, users: DataFrame | None, products: DataFrame | None) -> tuple[DataFrame, Column]:
    """Attach known-reference markers; return the frame and an 'is orphan' predicate."""
    refs = schemas.REFERENCES.get(table, ())
    orphan = F.lit(False)
    for ref in refs:
        dim = users if ref == "user_id" else products
        if dim is None:
            continue
        marker = f"_known_{ref}"
        known = dim.select(ref).where(F.col(ref).isNotNull()).distinct().withColumn(marker, F.lit(True))
        df = df.join(known, on=ref, how="left")
        orphan = orphan | (F.col(ref).isNotNull() & F.col(marker).isNull())
    return df, orphan


def early_reason(table: str, df: DataFrame, users, products) -> DataFrame:
    """Add ``_early``: the first of null_key, bad_number and orphan that applies."""
    cols = df.columns
    key = schemas.KEYS[table]
    df, orphan = _with_reference_flags(table, df, users, products)
    reason = F.when(F.col(key).isNull(), F.lit("null_key"))
    if table == "shop_transactions":
        reason = reason.when(amount_is_bad("total_amount"), F.lit("bad_number"))
    if table in schemas.FACTS:
        reason = reason.when(orphan, F.lit("orphan"))
    return df.select(*cols, reason.alias("_early"))


def finish(table: str, df: DataFrame) -> DataFrame:
    """Parse purchase totals on accepted rows."""
    if table == "shop_transactions":
        df = df.withColumn("total_amount", parse_amount("total_amount"))
    return df


def id_order(table: str) -> list[Column]:
    if "landed_at" in schemas.RAW[table].fieldNames():
        return [F.col("landed_at").asc_nulls_last()]
    return [F.col(schemas.KEYS[table])]


def accepted_rows(
    table: str, df: DataFrame, users: DataFrame | None = None, products: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """The rows of ``table`` that the load accepts, in the warehouse schema.

    ``users`` and ``products`` are the raw (or loaded) dimensions used for the
    reference checks of event tables. ``tasks`` sets how many tasks compare the
    ids of an event table, instead of the session's number of shuffle partitions.
    """
    key = schemas.KEYS[table]
    cols = df.columns
    if table in schemas.DIMENSIONS:
        # Repeated dimension rows are identical copies: keep one per id.
        out = df.where(F.col(key).isNotNull()).dropDuplicates([key])
        return finish(table, out.select(*cols))
    valid = early_reason(table, df, users, products).where(F.col("_early").isNull()).drop("_early")
    if tasks:
        valid = valid.repartition(tasks, key)
    # Earliest landed row per id: rows sharing an id and a landing time are
    # copies, so keeping one of them is exact. A partition-only window needs
    # no map-side sort (a row_number filter would add one), and the final
    # de-duplication reuses the window's partitioning and order: one shuffle.
    by_id = Window.partitionBy(key)
    out = (
        valid.withColumn("_first", F.min("landed_at").over(by_id))
        .where(F.col("landed_at").eqNullSafe(F.col("_first")))
        .dropDuplicates([key])
        .drop("_first")
    )
    return finish(table, out.select(*cols))


def id_partition(key: str, cols: list[str]) -> list[Column]:
    """Window partition for competing ids. Rows without an id cannot compete;
    they are spread by a hash of the whole row so NULL ids never collect in a
    single partition."""
    return [F.col(key), F.when(F.col(key).isNull(), F.xxhash64(*[F.col(c) for c in cols])).alias("_spread")]


def flag_rows(table: str, df: DataFrame, users: DataFrame | None = None, products: DataFrame | None = None) -> DataFrame:
    """Every raw row with its ``reject_reason`` (NULL when accepted), in one pass."""
    key = schemas.KEYS[table]
    cols = df.columns
    early = early_reason(table, df, users, products)
    first = Window.partitionBy(*id_partition(key, cols)).orderBy(F.col("_early").isNotNull(), *id_order(table))
    flagged = early.withColumn("_rank", F.row_number().over(first)).withColumn(
        "reject_reason",
        F.coalesce(F.col("_early"), F.when(F.col("_rank") > 1, F.lit("duplicate_key"))),
    )
    return flagged.select(*cols, "reject_reason")


def report_rows(table: str, flagged: DataFrame, keep_row: bool = False, besides: tuple[str, ...] = ()) -> DataFrame:
    """One quarantine report row per raw row: table, id, landed_at, verdict.

    With ``keep_row`` the raw row itself is kept as JSON text in ``row``. Columns
    named in ``besides`` aren't part of the raw row and are passed on.
    """
    key = schemas.KEYS[table]
    rid = date_id(key).cast("long") if table == "calendar_days" else F.col(key).cast("long")
    landed = F.col("landed_at") if "landed_at" in flagged.columns else F.lit(None).cast("timestamp_ntz")
    extra = []
    if keep_row:
        raw_cols = [c for c in flagged.columns if c not in ("reject_reason", *besides)]
        extra = [F.to_json(F.struct(*[F.col(c) for c in raw_cols]), ROW_FORMAT).alias("row")]
    return flagged.select(
        F.lit(table).alias("table_name"),
        rid.alias("id"),
        landed.alias("landed_at"),
        F.col("reject_reason").isNull().alias("accepted"),
        F.col("reject_reason"),
        *extra,
        *besides,
    )


def split_rows(table: str, flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows in the warehouse schema, rejected rows with their reason)."""
    accepted = finish(table, flagged.where(F.col("reject_reason").isNull()).drop("reject_reason"))
    rejected = flagged.where(F.col("reject_reason").isNotNull())
    return accepted, rejected


# DuckDB SQL giving the accepted rows of the six raw tables, registered as views
# under their table names. It states the same rules as the Spark code above and
# is used as an independent check; query SQL appends to it.
ACCEPTED_TABLES_SQL = """
WITH
acc_calendar AS (
  SELECT DISTINCT ON (full_date) * FROM calendar_days WHERE full_date IS NOT NULL
),
acc_products AS (
  SELECT DISTINCT ON (product_id) * FROM shop_products WHERE product_id IS NOT NULL
),
acc_users AS (
  SELECT DISTINCT ON (user_id) * FROM shop_users WHERE user_id IS NOT NULL
),
acc_activity AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT a.*, row_number() OVER (PARTITION BY log_id ORDER BY landed_at) AS _rn
    FROM activity_logs a
    WHERE log_id IS NOT NULL
      AND (user_id IS NULL OR user_id IN (SELECT user_id FROM shop_users))
  ) WHERE _rn = 1
),
tx_parsed AS (
  SELECT t.*,
    CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(round(TRY_CAST(trim(total_amount) AS DECIMAL(38,18)), 2) AS DECIMAL(12,2))
    END AS _amount
  FROM shop_transactions t
),
acc_transactions AS (
  SELECT * EXCLUDE (_rn, _amount) REPLACE (_amount AS total_amount) FROM (
    SELECT p.*, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at) AS _rn
    FROM tx_parsed p
    WHERE transaction_id IS NOT NULL
      AND NOT (coalesce(trim(total_amount), '') <> '' AND _amount IS NULL)
      AND (user_id IS NULL OR user_id IN (SELECT user_id FROM shop_users))
      AND (product_id IS NULL OR product_id IN (SELECT product_id FROM shop_products))
  ) WHERE _rn = 1
),
acc_clicks AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT c.*, row_number() OVER (PARTITION BY click_id ORDER BY landed_at) AS _rn
    FROM clickstream c
    WHERE click_id IS NOT NULL
      AND (user_id IS NULL OR user_id IN (SELECT user_id FROM shop_users))
      AND (product_id IS NULL OR product_id IN (SELECT product_id FROM shop_products))
  ) WHERE _rn = 1
),
sales AS (
  SELECT * FROM acc_transactions WHERE transaction_status = 'Completed'
)"""


def _verdict_sql(table: str) -> str:
    key = schemas.KEYS[table]
    early = [f"WHEN {key} IS NULL THEN 'null_key'"]
    if table == "shop_transactions":
        early.append(
            "WHEN coalesce(trim(total_amount), '') <> '' AND NOT coalesce(regexp_full_match(trim(total_amount), "
            "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(round(TRY_CAST(trim(total_amount) AS DECIMAL(38,18)), 2) "
            "AS DECIMAL(12,2)) IS NOT NULL, false) THEN 'bad_number'"
        )
    if table in schemas.FACTS:
        orphan = ["(user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL))"]
        if "product_id" in schemas.RAW[table].fieldNames():
            orphan.append(
                "(product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL))"
            )
        early.append(f"WHEN {' OR '.join(orphan)} THEN 'orphan'")
    has_landed = "landed_at" in schemas.RAW[table].fieldNames()
    order = "early IS NOT NULL, landed_at" if has_landed else "early IS NOT NULL"
    rid = f"CAST(strftime({key}, '%Y%m%d') AS BIGINT)" if table == "calendar_days" else f"CAST({key} AS BIGINT)"
    landed = "landed_at" if has_landed else "CAST(NULL AS TIMESTAMP)"
    return f"""SELECT '{table}' AS table_name, {rid} AS id, {landed} AS landed_at, reason IS NULL AS accepted, reason AS reject_reason
FROM (
  SELECT *, coalesce(early, CASE WHEN row_number() OVER (PARTITION BY {key} ORDER BY {order}) > 1 THEN 'duplicate_key' END) AS reason
  FROM (SELECT *, CASE {' '.join(early)} END AS early FROM {table})
)"""


# DuckDB statement of the verdict on every raw row of the six tables.
QUARANTINE_ROWS_SQL = "\nUNION ALL\n".join(_verdict_sql(t) for t in schemas.TABLES)
