"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _zero() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross_amount(price: Column | str = "total_price", fees: Column | str = "fees",
                 donation: Column | str = "donation_amount") -> Column:
    """Price plus fees plus donation; a missing fee or donation counts as zero,
    while a missing price leaves the amount missing."""
    return col(price) + F.coalesce(col(fees), _zero()) + F.coalesce(col(donation), _zero())


def month_bucket(ts: Column | str = "created_at") -> Column:
    """First day of the timestamp's calendar month, from the wall-clock value."""
    return F.trunc(col(ts), "month")


def prev_month(month: Column | str) -> Column:
    return F.add_months(col(month), -1)




def ts_lit(d: date) -> Column:
    """Midnight of ``d`` as a wall-clock timestamp, comparable to timestamp_ntz columns."""
    return F.lit(d.isoformat() + " 00:00:00").cast("timestamp_ntz")


def rnd(x: Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals, the way pandas rounds.

    Scale, round to the nearest even integer, unscale; adding 0.0 turns a
    negative zero into zero.
    """
    if digits == 0:
        return F.rint(x) + 0.0
    scale = float(10 ** digits)
    return F.rint(x * scale) / scale + 0.0


def ratio(a: Column | str, b: Column | str) -> Column:
    """a / b as a double, null when b is zero or null."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def share(a: Column | str, b: Column | str, digits: int = 2) -> Column:
    """a as a percentage of b, rounded half to even; null for a zero base."""
    return rnd(ratio(a, b) * 100.0, digits)


def growth(x: Column | str, prior: Column | str, digits: int = 2) -> Column:
    """(x - prior) / |prior| * 100, rounded half to even; null when prior is 0 or null."""
    x, prior = col(x).cast("double"), col(prior).cast("double")
    return rnd(F.try_divide(x - prior, F.abs(prior)) * 100.0, digits)


def sum_or_zero(x: Column) -> Column:
    """A sum that is 0 rather than null when no row contributes."""
    return F.coalesce(F.sum(x), F.lit(0))


def sum_if(cond: Column, x: Column) -> Column:
    """Conditional sum, 0 when nothing matches."""
    return sum_or_zero(F.when(cond, x))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a bigint (0 when none)."""
    return F.count_if(cond)
