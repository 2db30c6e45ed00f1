"""Breakdowns of revenue, transactions and buyers by platform and category.

Raw values are relabelled *before* aggregating, so merchants that share a
label are totalled together and a buyer of two of them counts once. Buyer
counts use two aggregation levels -- (month, label, customer), then
(month, label) -- instead of ``count(DISTINCT)``: the first level is
partially aggregated map-side, so a customer holding a large share of the
rows shrinks to one row per task before any shuffle.

Label tables and the product catalogue are joined as Spark sees fit: it
broadcasts them only if it knows or measures that they are small. Payments are
added up to (month, variant, customer) before they meet the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions.expressions import gross_amount, growth, month_bucket, prev_month, ratio, rnd, sum_or_zero
from .filters import report_window, successful_transactions

MEASURES = ("revenue", "transactions", "customers")


def window_sales(transactions: DataFrame, config: ReportConfig = DEFAULT_CONFIG, *extra: str) -> DataFrame:
    """Successful payments of the report window with month, amount and ``extra`` columns."""
    rows = successful_transactions(report_window(transactions, config), config.success_status)
    return rows.select(
        "customer_id", month_bucket("created_at").alias("report_month"), gross_amount().alias("amount"), *extra
    )


def _measure_by(rows: DataFrame, keys: list[str], amount: str = "amount", count: str | None = None) -> DataFrame:
    """Revenue, transactions and distinct identified buyers per ``keys``."""
    n = F.count(F.lit(1)) if count is None else F.sum(count)
    per_customer = rows.groupBy(*keys, "customer_id").agg(
        sum_or_zero(F.col(amount)).alias("revenue"), n.alias("transactions")
    )
    return per_customer.groupBy(*keys).agg(
        sum_or_zero(F.col("revenue")).cast("double").alias("revenue"),
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.count("customer_id").cast("bigint").alias("customers"),
    )


def month_totals(sales: DataFrame) -> DataFrame:
    """The month's overall revenue, transactions and distinct buyers."""
    return _measure_by(sales, ["report_month"]).select(
        "report_month",
        F.col("revenue").alias("month_revenue"),
        F.col("transactions").alias("month_transactions"),
        F.col("customers").alias("month_customers"),
    )


# --- platform ---------------------------------------------------------------------------------

def map_platform(values: DataFrame, platform_labels: DataFrame, other: str = DEFAULT_CONFIG.other_label,
                 column: str = "marketplace_name") -> DataFrame:
    """Adds ``platform_label``: exact match in the label table, else ``other``."""
    labels = platform_labels.select(
        F.col("marketplace_name").alias("_raw_platform"), F.col("platform_label").alias("_platform_label"))
    joined = values.join(labels, F.col(column) == F.col("_raw_platform"), "left")
    return joined.withColumn("platform_label", F.coalesce("_platform_label", F.lit(other))).drop(
        "_raw_platform", "_platform_label"
    )


def platform_raw_breakdown(transactions: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Measures per month and exact raw marketplace name (null is its own group)."""
    sales = window_sales(transactions, config, "marketplace_name")
    return _measure_by(sales.withColumnRenamed("marketplace_name", "platform_raw"), ["report_month", "platform_raw"]).select(
        "report_month", "platform_raw",
        F.col("revenue").alias("rev_platform"),
        F.col("transactions").alias("txn_platform"),
        F.col("customers").alias("cust_platform"),
    )


def platform_breakdown(transactions: DataFrame, platform_labels: DataFrame,
                       config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Measures per month and display platform label, relabelled before aggregating."""
    sales = map_platform(window_sales(transactions, config, "marketplace_name"), platform_labels, config.other_label)
    return _measure_by(sales, ["report_month", "platform_label"])


# --- category ---------------------------------------------------------------------------------

def attach_category(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs each row with every catalogue row of its variant (``category_raw``).

    A variant listed twice yields two rows; a null or unmatched variant keeps
    one row with a null category.
    """
    return rows.join(_catalogue(products), "variant_id", "left")


def _catalogue(products: DataFrame) -> DataFrame:
    return products.select("variant_id", F.col("transformed_category").alias("category_raw"))


def map_category(values: DataFrame, category_labels: DataFrame, other: str = DEFAULT_CONFIG.other_label,
                 column: str = "category_raw") -> DataFrame:
    """Adds ``category_label``: exact match in the label table, else ``other``."""
    labels = category_labels.select(
        F.col("transformed_category").alias("_raw_category"), F.col("category_label").alias("_category_label"))
    joined = values.join(labels, F.col(column) == F.col("_raw_category"), "left")
    return joined.withColumn("category_label", F.coalesce("_category_label", F.lit(other))).drop(
        "_raw_category", "_category_label"
    )


def category_rows(transactions: DataFrame, products: DataFrame, config: ReportConfig) -> DataFrame:
    """Window sales paired with the catalogue, with ``amount`` and ``n_txn`` per row.

    Payments are first added up by (month, variant, customer). That makes the
    join small and free of hot variants, whether Spark broadcasts the catalogue
    or not. A variant listed twice counts its payments twice.
    """
    sales = window_sales(transactions, config, "variant_id").groupBy("report_month", "variant_id", "customer_id").agg(
        sum_or_zero(F.col("amount")).alias("amount"), F.count(F.lit(1)).alias("n_txn"))
    return sales.join(_catalogue(products), "variant_id", "left")


def category_sales(transactions: DataFrame, products: DataFrame, category_labels: DataFrame,
                   config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The window's sales with their category label, added up by month, variant and customer."""
    return map_category(category_rows(transactions, products, config), category_labels, config.other_label)


def category_raw_breakdown(transactions: DataFrame, products: DataFrame,
                           config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Measures per month and exact raw category, joined through the catalogue."""
    rows = category_rows(transactions, products, config)
    return _measure_by(rows, ["report_month", "category_raw"], count="n_txn").select(
        "report_month", "category_raw",
        F.col("revenue").alias("rev_category"),
        F.col("transactions").alias("txn_category"),
        F.col("customers").alias("cust_category"),
    )


def category_breakdown(transactions: DataFrame, products: DataFrame, category_labels: DataFrame,
                       config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Measures per month and display category label."""
    rows = category_sales(transactions, products, category_labels, config)
    return _measure_by(rows, ["report_month", "category_label"], count="n_txn")


# --- growth, totals and shares ----------------------------------------------------------------

def breakdown_growth(breakdown: DataFrame, label: str) -> DataFrame:
    """Month-over-month growth of each measure against the same label in M-1.

    Null when the label has no row in M-1, when M-1 lies before the window,
    or when the prior value is 0.
    """
    by_label = Window.partitionBy(label).orderBy("report_month")
    adjacent = F.lag("report_month").over(by_label) == prev_month("report_month")
    return breakdown.withColumns({
        f"{m}_mom": F.when(adjacent, growth(F.col(m), F.lag(m).over(by_label))) for m in MEASURES
    })


def attach_month_totals(breakdown: DataFrame, totals: DataFrame) -> DataFrame:
    """Gives each breakdown row its month's overall totals (one row per month, broadcast)."""
    return breakdown.join(F.broadcast(totals), "report_month", "left")


def breakdown_share(with_totals: DataFrame, digits: int = DEFAULT_CONFIG.share_digits) -> DataFrame:
    """Each measure as a percentage of the month's total; null for a zero total."""
    return with_totals.withColumns({
        "revenue_share": rnd(ratio("revenue", "month_revenue") * 100.0, digits),
        "transactions_share": rnd(ratio("transactions", "month_transactions") * 100.0, digits),
        "customers_share": rnd(ratio("customers", "month_customers") * 100.0, digits),
    })


REPORT_COLUMNS = [
    "revenue", "transactions", "customers", "revenue_mom", "transactions_mom", "customers_mom",
    "revenue_share", "transactions_share", "customers_share",
]


def breakdown_report(breakdown: DataFrame, totals: DataFrame, label: str,
                     digits: int = DEFAULT_CONFIG.share_digits) -> DataFrame:
    """Measures with their growth and their share of the month's totals."""
    df = breakdown_share(attach_month_totals(breakdown_growth(breakdown, label), totals), digits)
    return df.select("report_month", label, *REPORT_COLUMNS)


def platform_breakdown_report(transactions: DataFrame, platform_labels: DataFrame,
                              config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    sales = window_sales(transactions, config, "marketplace_name")
    breakdown = _measure_by(map_platform(sales, platform_labels, config.other_label), ["report_month", "platform_label"])
    return breakdown_report(breakdown, month_totals(sales), "platform_label", config.share_digits)


def category_breakdown_report(transactions: DataFrame, products: DataFrame, category_labels: DataFrame,
                              config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    sales = window_sales(transactions, config)
    breakdown = category_breakdown(transactions, products, category_labels, config)
    return breakdown_report(breakdown, month_totals(sales), "category_label", config.share_digits)


def tracked_labels(platform_labels: DataFrame, category_labels: DataFrame,
                   other: str = DEFAULT_CONFIG.other_label) -> DataFrame:
    """The labels the report prints per dimension, de-duplicated, with their display order."""
    platform = platform_labels.groupBy(F.col("platform_label").alias("label")).agg(
        F.min("display_rank").alias("label_order")).select(F.lit("platform").alias("dimension"), "label", "label_order")
    category = category_labels.groupBy(F.col("category_label").alias("label")).agg(
        F.min("display_rank").alias("label_order")).select(F.lit("category").alias("dimension"), "label", "label_order")
    return platform.unionByName(category).where(F.col("label") != F.lit(other)).select(
        "dimension", "label", F.col("label_order").cast("int").alias("label_order")
    )


def _by_segment(rows: DataFrame, label: str, segments: DataFrame) -> DataFrame:
    """Measures per month, label and segment from rows with ``amount`` and ``n_txn``.

    Rows are first aggregated to (month, label, customer), so the join with
    the segments meets two aggregated tables on (customer, month); payments
    without a customer id are ``unknown``.
    """
    per_customer = rows.groupBy("report_month", label, "customer_id").agg(
        sum_or_zero(F.col("amount")).alias("revenue"), F.sum("n_txn").alias("transactions"))
    joined = per_customer.join(segments.select("customer_id", "report_month", "segment"),
                               ["customer_id", "report_month"], "left")
    return joined.groupBy("report_month", label, F.coalesce("segment", F.lit("unknown")).alias("segment")).agg(
        sum_or_zero(F.col("revenue")).cast("double").alias("revenue"),
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.count("customer_id").cast("bigint").alias("customers"),
    )


def platform_segment_breakdown(transactions: DataFrame, platform_labels: DataFrame, segments: DataFrame,
                               config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Revenue, transactions and buyers per month, platform label and lifecycle segment.

    ``segments`` has one row per (customer_id, report_month) with its ``segment``.
    """
    sales = map_platform(window_sales(transactions, config, "marketplace_name"), platform_labels, config.other_label)
    return _by_segment(sales.withColumn("n_txn", F.lit(1).cast("bigint")), "platform_label", segments)


def category_segment_breakdown(transactions: DataFrame, products: DataFrame, category_labels: DataFrame,
                               segments: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Revenue, transactions and buyers per month, category label and lifecycle segment.

    Payments are paired with the catalogue as in the category breakdown, so a
    variant listed twice counts twice.
    """
    rows = category_sales(transactions, products, category_labels, config)
    return _by_segment(rows, "category_label", segments)
