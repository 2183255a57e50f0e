"""Ordered-sequence operators that stay balanced when one group is huge.

A window ``partitionBy(user).orderBy(ts)`` sends all rows of a user to one
task; an automated account holding a third of all requests would then run in
a single task. These operators split each group into time buckets (an hour by
default): each bucket is ordered on its own, and a small per-bucket summary,
one row per (group, bucket), carries the last row of the previous bucket
across the boundary. The result equals the plain window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.dates import epoch_micros

DEFAULT_BUCKET_SECONDS = 3600


def _bucket(ts: str, bucket_seconds: int) -> F.Column:
    return F.floor(epoch_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def with_previous(
    df: DataFrame,
    group: list[str],
    ts: str,
    tiebreak: str,
    values: list[str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``prev_<v>`` for each ``v`` in ``values``: the value on the previous row
    of the same group in ``(ts, tiebreak)`` order (NULL on a group's first row).

    Buckets come from the event time's wall-clock microseconds; any bucket
    width gives the same answer.
    """
    b = "_bucket"
    rows = df.withColumn(b, _bucket(ts, bucket_seconds))
    order = [F.col(ts), F.col(tiebreak)]
    w_in = Window.partitionBy(*group, b).orderBy(*order)
    rows = rows.withColumn("_pos", F.row_number().over(w_in))
    for v in values:
        rows = rows.withColumn(f"_in_{v}", F.lag(v).over(w_in))
    last = F.max_by(F.struct(*[F.col(v).alias(v) for v in values]), F.struct(*order))
    summary = rows.groupBy(*group, b).agg(last.alias("_last"))
    w_b = Window.partitionBy(*group).orderBy(b)
    summary = summary.withColumn("_carry", F.lag("_last").over(w_b)).drop("_last")
    joined = rows.join(summary, [*group, b], "left")
    for v in values:
        joined = joined.withColumn(
            f"prev_{v}", F.when(F.col("_pos") == 1, F.col(f"_carry.{v}")).otherwise(F.col(f"_in_{v}"))
        )
    return joined.drop(b, "_pos", "_carry", *[f"_in_{v}" for v in values])


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    group: list[str],
    ts: str,
    out: str,
    same_time: bool = True,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: the time of the next row of ``events`` in the same group (NULL if none follows).

    Both frames hold ``group`` and ``ts``. An event at the very time of a row
    counts if ``same_time``. A row looks for its event within its time bucket;
    beyond it, the first event of each bucket is carried back, so the rows of
    one very active group spread over many tasks.
    """
    b = "_bucket"
    found = events.select(*group, ts, F.col(ts).alias("_event"))
    both = df.withColumn("_event", F.lit(None).cast(df.schema[ts].dataType)).withColumn("_row", F.lit(True))
    both = both.unionByName(found.withColumn("_row", F.lit(False)), allowMissingColumns=True).withColumn(b, _bucket(ts, bucket_seconds))
    # Latest first: the last event seen is then the next one in time.
    events_first = F.col("_row") if same_time else ~F.col("_row")
    seen = Window.partitionBy(*group, b).orderBy(F.desc(ts), events_first).rowsBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("_inside", F.last("_event", ignorenulls=True).over(seen)).where("_row")
    later = Window.partitionBy(*group).orderBy(F.desc(b)).rowsBetween(Window.unboundedPreceding, -1)
    firsts = both.groupBy(*group, b).agg(F.min("_event").alias("_first"))
    firsts = firsts.withColumn("_beyond", F.last("_first", ignorenulls=True).over(later)).drop("_first")
    return inside.join(firsts, [*group, b]).withColumn(out, F.coalesce("_inside", "_beyond")).select(*df.columns, out)


def with_latest_event(
    df: DataFrame,
    events: DataFrame,
    group: list[str],
    ts: str,
    tiebreak: str,
    values: list[str],
    out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: a struct of ``ts`` and ``values`` of the latest row of ``events`` in the same group that is not after this row.

    NULL if there is none. Among events of one time the largest ``tiebreak`` wins;
    it must not be NULL. Each time bucket is ordered on its own and the last event of the
    earlier buckets is carried forward, as in ``with_next_event``.
    """
    b = "_bucket"
    event = F.struct(F.col(ts), *[F.col(v) for v in values])
    found = events.select(*group, ts, F.col(tiebreak).alias("_tie"), event.alias("_event")).withColumn("_row", F.lit(False))
    both = df.withColumn("_row", F.lit(True)).unionByName(found, allowMissingColumns=True).withColumn(b, _bucket(ts, bucket_seconds))
    seen = Window.partitionBy(*group, b).orderBy(ts, "_row", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("_inside", F.last("_event", ignorenulls=True).over(seen)).where("_row")
    earlier = Window.partitionBy(*group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    # Rows of df hold no event; as NULL order they are ignored.
    lasts = both.groupBy(*group, b).agg(F.max_by("_event", F.when(~F.col("_row"), F.struct(ts, "_tie"))).alias("_last"))
    lasts = lasts.withColumn("_before", F.last("_last", ignorenulls=True).over(earlier)).drop("_last")
    return inside.join(lasts, [*group, b]).withColumn(out, F.coalesce("_inside", "_before")).select(*df.columns, out)


def sessionize(
    df: DataFrame,
    user: str,
    ts: str,
    tiebreak: str,
    gap_seconds: int,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Assign ``session_no`` (1, 2, ... per user in time order) with an inactivity gap.

    A session starts at a user's first row and at every row more than
    ``gap_seconds`` after the previous one; equal times never split. Numbers
    come from per-bucket start counts, prefix-summed over a user's buckets,
    plus a running count inside the bucket.
    """
    with_prev = with_previous(df, [user], ts, tiebreak, [ts], bucket_seconds)
    gap = F.lit(gap_seconds * 1_000_000)
    t = epoch_micros(ts)
    tp = epoch_micros(f"prev_{ts}")
    flagged = with_prev.withColumn("_start", F.when(F.col(f"prev_{ts}").isNull() | (t - tp > gap), 1).otherwise(0))
    flagged = flagged.withColumn("_b", _bucket(ts, bucket_seconds))
    w_in = Window.partitionBy(user, "_b").orderBy(F.col(ts), F.col(tiebreak)).rowsBetween(Window.unboundedPreceding, 0)
    flagged = flagged.withColumn("_run", F.sum("_start").over(w_in))
    per_bucket = flagged.groupBy(user, "_b").agg(F.sum("_start").alias("_starts"))
    w_b = Window.partitionBy(user).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_before", F.coalesce(F.sum("_starts").over(w_b), F.lit(0))).drop("_starts")
    return (
        flagged.join(per_bucket, [user, "_b"])
        .withColumn("session_no", (F.col("_before") + F.col("_run")).cast("int"))
        .drop("_b", "_run", "_before", "_start", f"prev_{ts}")
    )
