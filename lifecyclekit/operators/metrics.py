"""Monthly lifecycle metrics: segment aggregates, prior-month bases, signups,
cumulative bases and the derived growth, share, rate and unit metrics.

Everything here reads the (customer, month) lifecycle table, never raw
payments. Each customer has one row and one segment per month, so distinct
buyer counts become plain conditional counts: one aggregation pass with no
``Expand`` and no ``count(DISTINCT)``. The monthly results have one row per
month, a size bounded by the calendar, so the month-over-month windows over
them are unpartitioned on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions.expressions import count_if, growth, prev_month, ratio, rnd, share, sum_if
from . import timeseries
from .lifecycle import EXISTING_SEGMENTS, NEW_SEGMENTS

REVENUE_COLUMNS = [
    "gross_sales", "rev_new_same_month", "rev_new_prev_month", "rev_new_all",
    "rev_existing_retained", "rev_existing_reactivated", "rev_existing_all",
]
TRANSACTION_COLUMNS = [
    "txn_total", "txn_new_same_month", "txn_new_prev_month", "txn_harvested_new", "txn_new_all",
    "txn_existing_retained", "txn_existing_reactivated", "txn_existing_all",
]
CUSTOMER_COLUMNS = [
    "cust_new_same_month", "cust_new_prev_month", "cust_harvested_new", "cust_new_all",
    "cust_existing_retained", "cust_existing_reactivated", "cust_existing_all", "cust_total",
]
BASE_COLUMNS = ["prev_month_total_buyers", "prev_month_non_buyers_from_signups"]
CORE_COLUMNS = ["report_month", *REVENUE_COLUMNS, *TRANSACTION_COLUMNS, *CUSTOMER_COLUMNS, *BASE_COLUMNS]

# Segment groups of the count metrics.
GROUPS: dict[str, tuple[str, ...]] = {
    "new_same_month": ("new_same_month",),
    "new_prev_month": ("new_prev_month",),
    "harvested_new": ("harvested_new",),
    "new_all": NEW_SEGMENTS,
    "existing_retained": ("existing_retained",),
    "existing_reactivated": ("existing_reactivated",),
    "existing_all": EXISTING_SEGMENTS,
}

# Growth columns, in the order the monthly table lists them.
GROWTH_SOURCES = [
    "gross_sales", "rev_new_all", "rev_new_same_month", "rev_new_prev_month", "rev_existing_all",
    "rev_existing_retained", "rev_existing_reactivated",
    "total_new_signups", "cust_new_same_month", "cust_new_prev_month", "cust_existing_all",
    "cust_existing_retained", "cust_existing_reactivated",
    "txn_total", "txn_new_all", "txn_new_same_month", "txn_new_prev_month", "txn_harvested_new",
    "txn_existing_all", "txn_existing_retained", "txn_existing_reactivated",
]
# Share columns: (numerator, denominator).
SHARE_SOURCES = [
    *[(f"rev_{g}", "gross_sales") for g in
      ("new_all", "existing_all", "new_same_month", "new_prev_month", "existing_retained", "existing_reactivated")],
    *[(f"cust_{g}", "cust_total") for g in
      ("new_same_month", "new_prev_month", "existing_all", "existing_retained", "existing_reactivated")],
    *[(f"txn_{g}", "txn_total") for g in
      ("new_all", "new_same_month", "new_prev_month", "harvested_new", "existing_all", "existing_retained",
       "existing_reactivated")],
]
UNIT_GROUPS = ["new_all", "new_same_month", "new_prev_month", "existing_all", "existing_retained", "existing_reactivated"]


def _in(segments: tuple[str, ...]) -> Column:
    return F.col("segment").isin(*segments)


def _segment_aggs(active: Column) -> list[Column]:
    """The 23 segment aggregates over lifecycle rows where ``active`` holds."""
    identified = F.col("customer_id").isNotNull() & active
    rev, n = F.col("revenue"), F.col("n_txn")
    in_group = {g: _in(segments) for g, segments in GROUPS.items()}

    def seg(segments: tuple[str, ...]) -> Column:
        group = next((g for g, s in GROUPS.items() if s == segments), None)
        return active & (in_group[group] if group else _in(segments))

    aggs = [
        sum_if(active, rev).alias("gross_sales"),
        sum_if(seg(("new_same_month",)), rev).alias("rev_new_same_month"),
        sum_if(seg(("new_prev_month", "harvested_new")), rev).alias("rev_new_prev_month"),
        sum_if(active & (F.col("first_purchase_month") >= prev_month("report_month")), rev).alias("rev_new_all"),
        sum_if(seg(("existing_retained",)), rev).alias("rev_existing_retained"),
        sum_if(seg(("existing_reactivated",)), rev).alias("rev_existing_reactivated"),
        sum_if(seg(EXISTING_SEGMENTS), rev).alias("rev_existing_all"),
        sum_if(active, n).cast("bigint").alias("txn_total"),
    ]
    names = ("new_same_month", "new_prev_month", "harvested_new", "new_all", "existing_retained",
             "existing_reactivated", "existing_all")
    aggs += [sum_if(active & in_group[g], n).cast("bigint").alias(f"txn_{g}") for g in names]
    aggs += [count_if(identified & in_group[g]).alias(f"cust_{g}") for g in names]
    aggs.append(count_if(identified).alias("cust_total"))
    return aggs



def monthly_ledger(lifecycle: DataFrame, signups: DataFrame) -> DataFrame:
    """One row per calendar month of the whole history with everything the
    monthly metrics need, from a single pass over the lifecycle table.

    Besides the segment aggregates it holds ``first_buyers`` (customers whose
    first purchase is this month), ``signups`` (customers who first registered
    this month) and ``converted_signups`` (customers who first registered this
    month and had bought by its end). A customer's first active row is emitted
    a second time under its signup month to count the last one, so the table
    is read once. ``has_sales`` marks months with a successful payment.
    """
    first_row = F.col("customer_id").isNotNull() & (F.col("report_month") == F.col("first_purchase_month"))
    converted = first_row & (F.col("first_purchase_month") <= F.col("signup_month"))
    keyed = lifecycle.select(
        "*",
        F.explode(F.array(
            F.struct(F.col("report_month").alias("month"), F.lit(False).alias("conversion")),
            F.when(converted, F.struct(F.col("signup_month").alias("month"), F.lit(True).alias("conversion"))),
        )).alias("k"),
    ).where(F.col("k").isNotNull())
    activity = ~F.col("k.conversion")
    sales = keyed.groupBy(F.col("k.month").alias("report_month")).agg(
        *_segment_aggs(activity),
        count_if(activity).alias("_rows"),
        count_if(activity & first_row).alias("first_buyers"),
        count_if(F.col("k.conversion")).alias("converted_signups"),
    )
    signup_counts = signups.groupBy(F.col("signup_month").alias("report_month")).agg(
        F.count(F.lit(1)).alias("signups"))
    ledger = sales.join(signup_counts, "report_month", "full_outer")
    counts = (*TRANSACTION_COLUMNS, *CUSTOMER_COLUMNS, "first_buyers", "converted_signups", "signups")
    return ledger.select(
        "report_month",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in REVENUE_COLUMNS],
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce(F.col("_rows") > 0, F.lit(False)).alias("has_sales"),
    )


def _prev(c: str, adjacent: Column, by_month: Window) -> Column:
    return F.when(adjacent, F.lag(c).over(by_month)).otherwise(F.lit(0)).cast("bigint")


def ledger_bases(ledger: DataFrame) -> DataFrame:
    """Adds the prior-month bases and cumulative totals to every ledger month.

    All of them describe month M-1 or earlier: buyers and unconverted signups
    of M-1 (0 when M-1 has no row), and the running totals of signups and
    first buyers up to M-1, which carry forward over months without either.
    """
    by_month = Window.orderBy("report_month")
    before = by_month.rowsBetween(Window.unboundedPreceding, -1)
    adjacent = F.lag("report_month").over(by_month) == prev_month("report_month")
    return ledger.select(
        "*",
        _prev("cust_total", adjacent, by_month).alias("prev_month_total_buyers"),
        F.when(adjacent, F.lag(F.col("signups") - F.col("converted_signups")).over(by_month))
        .otherwise(F.lit(0)).cast("bigint").alias("prev_month_non_buyers_from_signups"),
        F.coalesce(F.sum("signups").over(before), F.lit(0)).cast("bigint").alias("cum_signups_prev_month"),
        F.coalesce(F.sum("first_buyers").over(before), F.lit(0)).cast("bigint").alias("cum_buyers_prev_month"),
    )


def report_ledger(lifecycle: DataFrame, signups: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ledger with its bases, restricted to report months with sales; money as double."""
    table = ledger_bases(monthly_ledger(lifecycle, signups))
    in_window = (F.col("report_month") >= F.lit(config.start)) & (F.col("report_month") < F.lit(config.end))
    money = set(REVENUE_COLUMNS)
    return table.where(in_window & F.col("has_sales")).select(
        *[F.col(c).cast("double").alias(c) if c in money else F.col(c) for c in table.columns])


def prev_month_non_buyers(signups: DataFrame, first_purchases: DataFrame) -> DataFrame:
    """Signups of each month who had not bought by its end, keyed to the next month."""
    pairs = signups.join(first_purchases, "customer_id", "left")
    not_bought = F.col("first_purchase_month").isNull() | (F.col("first_purchase_month") > F.col("signup_month"))
    return pairs.groupBy(F.add_months("signup_month", 1).alias("report_month")).agg(
        count_if(not_bought).alias("prev_month_non_buyers_from_signups")
    )


def prev_month_buyers(activity: DataFrame) -> DataFrame:
    """Distinct identified buyers of each month, keyed to the following month."""
    return activity.where(F.col("customer_id").isNotNull()).groupBy(
        F.add_months("report_month", 1).alias("report_month")
    ).agg(F.count(F.lit(1)).alias("prev_month_total_buyers"))


def first_purchases_from(lifecycle: DataFrame) -> DataFrame:
    """(customer_id, first_purchase_month) taken from the lifecycle table."""
    return lifecycle.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("report_month").alias("first_purchase_month")
    )


def core_metrics(ledger: DataFrame) -> DataFrame:
    """Per report month, the 23 segment aggregates plus the two prior-month bases.

    ``ledger`` comes from ``report_ledger``.
    """
    return ledger.select(*CORE_COLUMNS)


def attach_prev_month_bases(core: DataFrame) -> DataFrame:
    return core.select("report_month", *BASE_COLUMNS)


def monthly_new_signups(users: DataFrame, signups: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """(report_month, total_new_signups) by the configured counting rule."""
    if config.signup_count == "rows":
        return timeseries.monthly_signup_rows(users, config).select(
            F.col("signup_month").alias("report_month"), "total_new_signups"
        )
    return timeseries.monthly_signups(signups).select(
        F.col("month").alias("report_month"), F.col("signups").alias("total_new_signups")
    )


def attach_signups(core: DataFrame, new_signups: DataFrame) -> DataFrame:
    """Adds each report month's new signups; 0 when there are none."""
    return core.join(new_signups, "report_month", "left").withColumn(
        "total_new_signups", F.coalesce("total_new_signups", F.lit(0)).cast("bigint")
    )


def growth_columns(columns: list[str], suffix: str = "_mom") -> list[Column]:
    """Month-over-month growth against the previous calendar month, as columns.

    Growth is null when the month before has no row (no sales), lies before the
    window, or has a zero value. The rows must be one per month.
    """
    by_month = Window.orderBy("report_month")
    adjacent = F.lag("report_month").over(by_month) == prev_month("report_month")
    return [F.when(adjacent, growth(F.col(c), F.lag(c).over(by_month))).alias(f"{c}{suffix}") for c in columns]


def with_growth(df: DataFrame, columns: list[str], suffix: str = "_mom") -> DataFrame:
    """Adds ``growth_columns`` to a one-row-per-month table."""
    return df.select("*", *growth_columns(columns, suffix))


def monthly_metrics(ledger: DataFrame, new_signups: DataFrame | None = None) -> DataFrame:
    """Core metrics widened with signups, 21 growths, 18 shares, 5 rates,
    2 cumulative bases and 12 unit metrics.

    ``ledger`` comes from ``report_ledger``. Signups count customers at their
    first registration unless ``new_signups`` (report_month,
    total_new_signups) supplies another count, such as registration rows.
    """
    cumulative = ["cum_signups_prev_month", "cum_buyers_prev_month"]
    if new_signups is None:
        base = ledger.select(*CORE_COLUMNS, F.col("signups").alias("total_new_signups"), *cumulative)
    else:
        base = attach_signups(ledger.select(*CORE_COLUMNS, *cumulative), new_signups)
    non_buyers = (F.col("cum_signups_prev_month") - F.col("cum_buyers_prev_month")).cast("bigint")
    return base.select(
        "*",
        *growth_columns(GROWTH_SOURCES),
        *[share(a, b).alias(f"{a}_pct") for a, b in SHARE_SOURCES],
        non_buyers.alias("cumulative_non_buyers"),
        share("cust_new_same_month", "total_new_signups").alias("activation_rate"),
        share(F.col("cust_new_prev_month") + F.col("cust_harvested_new"), non_buyers).alias("harvesting_activation_rate"),
        share("cust_new_all", "cust_total").alias("new_user_share"),
        share("cust_existing_retained", "prev_month_total_buyers").alias("retention_rate"),
        share("cust_existing_reactivated",
              F.col("cum_buyers_prev_month") - F.col("prev_month_total_buyers")).alias("reactivation_rate"),
        *[rnd(ratio(f"txn_{g}", f"cust_{g}"), 1).alias(f"tpc_{g}") for g in UNIT_GROUPS],
        *[rnd(ratio(f"rev_{g}", f"cust_{g}"), 0).alias(f"rpu_{g}") for g in UNIT_GROUPS],
    )
