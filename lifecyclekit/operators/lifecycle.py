"""Customer lifecycle: milestones, monthly activity and segments.

Every segment rule depends only on the customer and the month, so the heavy
work is done once at the grain of one row per (customer, month):

1. successful payments are aggregated to (customer, month) -- a partial
   aggregation that collapses even a customer holding a third of all rows to
   one row per month per task before the shuffle;
2. one window over each customer's months, ordered by month, yields the first
   purchase month (the first row) and the previous active month (``lag``) in a
   single sort, with no self-join;
3. the earliest registration per customer is joined on ``customer_id``; both
   sides are already hash-partitioned by it, so the join adds no exchange.

Milestones are computed over all history; the report window is applied only
after classification, since filtering first would turn old customers into new
ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions.expressions import gross_amount, month_bucket, prev_month, sum_or_zero
from .filters import lookback_window, successful_transactions

SEGMENTS = (
    "new_same_month",
    "new_prev_month",
    "harvested_new",
    "existing_retained",
    "existing_reactivated",
    "unknown",
)
NEW_SEGMENTS = ("new_same_month", "new_prev_month", "harvested_new")
EXISTING_SEGMENTS = ("existing_retained", "existing_reactivated")

_LONG_AGO = "1970-01-01"


def sales(transactions: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Successful payments with their month and gross amount (exact decimal)."""
    return successful_transactions(transactions, config.success_status).select(
        "customer_id",
        "created_at",
        month_bucket("created_at").alias("report_month"),
        gross_amount().alias("amount"),
    )


def first_purchase_month(transactions: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each customer's earliest month with a successful purchase, over all time."""
    return (
        successful_transactions(transactions, config.success_status)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("created_at").alias("first_at"))
        .select("customer_id", month_bucket("first_at").alias("first_purchase_month"))
    )


def signup_month(users: DataFrame) -> DataFrame:
    """Each registered customer's earliest registration month (ids compared exactly)."""
    return (
        users.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("system_created_at").alias("signed_up_at"))
        .select("customer_id", month_bucket("signed_up_at").alias("signup_month"))
    )


def customer_month_activity(transactions: DataFrame, config: ReportConfig = DEFAULT_CONFIG,
                            include_unidentified: bool = False) -> DataFrame:
    """One row per (customer, month) with a successful payment: gross amount and count.

    With ``include_unidentified`` the payments without a customer id form one
    extra row per month (customer_id null), so monthly totals can be taken from
    this table alone.
    """
    rows = sales(transactions, config)
    if not include_unidentified:
        rows = rows.where(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id", "report_month").agg(
        sum_or_zero(F.col("amount")).alias("revenue"),
        F.count(F.lit(1)).alias("n_txn"),
    )


def active_customer_months(transactions: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct customer-months with a successful purchase, with amount and count."""
    return customer_month_activity(transactions, config).select(
        "customer_id", "report_month", F.col("revenue").cast("double").alias("revenue"), "n_txn"
    )


def _with_history(activity: DataFrame) -> DataFrame:
    """Adds first_purchase_month and bought_prev_month from one ordered window."""
    by_customer = Window.partitionBy("customer_id").orderBy("report_month")
    identified = F.col("customer_id").isNotNull()
    return activity.select(
        "*",
        F.when(identified, F.first("report_month").over(by_customer)).alias("first_purchase_month"),
        F.when(
            identified,
            F.coalesce(F.lag("report_month").over(by_customer) == prev_month("report_month"), F.lit(False)),
        ).alias("bought_prev_month"),
    )


def bought_prev_month(transactions: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each active customer-month, whether the customer also bought in the month before."""
    return _with_history(customer_month_activity(transactions, config)).select(
        "customer_id", "report_month", "bought_prev_month"
    )


def segment_expr(config: ReportConfig = DEFAULT_CONFIG, month: str = "report_month",
                 first: str = "first_purchase_month", signup: str = "signup_month",
                 bought_prev: str = "bought_prev_month") -> Column:
    """Lifecycle segment; the first matching rule wins.

    A first-time buyer with no registration is ``unknown`` by default, or
    ``harvested_new`` when ``config.missing_signup == "harvested"``.
    """
    m, fp, prev = F.col(month), F.col(first), prev_month(month)
    su = F.col(signup)
    if config.missing_signup == "harvested":
        su = F.coalesce(su, F.lit(_LONG_AGO).cast("date"))
    is_new = fp == m
    return (
        F.when(is_new & (su == m), "new_same_month")
        .when(is_new & (su == prev), "new_prev_month")
        .when(is_new & (su < prev), "harvested_new")
        .when((fp < m) & F.col(bought_prev), "existing_retained")
        .when((fp < m) & ~F.col(bought_prev), "existing_reactivated")
        .otherwise("unknown")
    )


def lifecycle_months(transactions: DataFrame, users: DataFrame, config: ReportConfig = DEFAULT_CONFIG,
                     include_unidentified: bool = True) -> DataFrame:
    """All-time (customer, month) activity with milestones, prior-month flag and segment.

    Revenue stays an exact decimal here. Payments without a customer id form
    one ``unknown`` row per month when ``include_unidentified`` is set; they
    count in revenue and transactions but never as a buyer.
    """
    return classify_activity(customer_month_activity(transactions, config, include_unidentified), users, config)


def classify_activity(activity: DataFrame, users: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Milestones, prior-month flag and segment for a (customer, month) activity table."""
    history = _with_history(activity)
    classified = history.join(signup_month(users), "customer_id", "left")
    return classified.select(
        "customer_id", "report_month", "revenue", "n_txn", "first_purchase_month", "signup_month",
        "bought_prev_month", segment_expr(config).alias("segment"),
    )


def customer_months(transactions: DataFrame, users: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The reusable lifecycle table: one row per buyer and active month, all time."""
    return lifecycle_months(transactions, users, config, include_unidentified=False).select(
        "customer_id", "report_month", F.col("revenue").cast("double").alias("revenue"), "n_txn",
        "first_purchase_month", "signup_month", "bought_prev_month", "segment",
    )


def in_report_months(df: DataFrame, config: ReportConfig = DEFAULT_CONFIG, month: str = "report_month") -> DataFrame:
    """Rows whose month lies in the report window."""
    return df.where((F.col(month) >= F.lit(config.start)) & (F.col(month) < F.lit(config.end)))


def classify_segments(transactions: DataFrame, users: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Segment of every identified buyer in every report month they bought in."""
    table = lifecycle_months(transactions, users, config, include_unidentified=False)
    return in_report_months(table, config).select("customer_id", "report_month", "segment")


def enrich_transactions(transactions: DataFrame, users: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each successful payment of the widened window with its customer's milestones.

    ``transactions`` must keep ``transaction_id``. The milestones come from the
    all-time lifecycle table joined on (customer, month); payments without a
    customer id get nulls.
    """
    # Milestones come from all history; only the widened window's months can
    # match a payment, so the join side is cut to them after the window ran.
    widened = (F.col("report_month") >= F.lit(config.lookback_start)) & (F.col("report_month") < F.lit(config.lookback_end))
    milestones = lifecycle_months(transactions, users, config, include_unidentified=False).where(widened).select(
        "customer_id", "report_month", "first_purchase_month", "signup_month", "bought_prev_month"
    )
    rows = successful_transactions(lookback_window(transactions, config), config.success_status).select(
        "transaction_id", "customer_id", month_bucket("created_at").alias("report_month"),
        gross_amount().cast("double").alias("amount"),
    )
    return rows.join(milestones, ["customer_id", "report_month"], "left").select(
        "transaction_id", "customer_id", "report_month", "amount",
        "first_purchase_month", "signup_month", "bought_prev_month",
    )


def signup_first_purchase(users: DataFrame, transactions: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each registered customer's signup month with their first purchase month (null if never)."""
    return signup_month(users).join(first_purchase_month(transactions, config), "customer_id", "left").select(
        "customer_id", "signup_month", "first_purchase_month"
    )
