"""Money and ratio expressions.

Raw purchase totals arrive as text (``'379.20000000000005'``, ``'N/A'``,
``'12,50'``). A total is valid when it is a plain, optionally signed decimal
with ``.`` as separator that fits ``decimal(12,2)`` after rounding half up to
cents; an empty or blank total is simply missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
MONEY_SUM = "decimal(22,2)"

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _trimmed(c: str | Column) -> Column:
    return F.trim(F.col(c) if isinstance(c, str) else c)


def parse_amount(c: str | Column) -> Column:
    """Text total to ``decimal(12,2)``, rounded half up; NULL when blank or invalid."""
    t = _trimmed(c)
    wide = t.try_cast("decimal(38,18)")
    cents = F.round(wide, 2).try_cast(MONEY)
    return F.when(t.rlike(PLAIN_DECIMAL), cents)


def amount_is_bad(c: str | Column) -> Column:
    """True when a non-blank total is not a plain decimal fitting ``decimal(12,2)``."""
    t = _trimmed(c)
    return F.coalesce((t != F.lit("")) & parse_amount(c).isNull(), F.lit(False))


def safe_ratio(num: Column, den: Column, default=0.0) -> Column:
    """``num / den`` as double; ``default`` unless the denominator is positive."""
    return F.when(den > 0, F.coalesce(num, F.lit(0)).cast("double") / den.cast("double")).otherwise(
        F.lit(default).cast("double")
    )


def to_money_sum(c: Column) -> Column:
    """A money sum as ``decimal(22,2)``, 0 when NULL."""
    return F.coalesce(c, F.lit(0)).cast(MONEY_SUM)
