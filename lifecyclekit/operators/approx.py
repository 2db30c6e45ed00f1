"""Approximate distinct buyers with HyperLogLog sketches.

The exact counts elsewhere need a (key, customer) aggregation level; these
variants aggregate once per key with a fixed-size sketch per group, trading a
bounded relative error for memory and one fewer shuffle on very large inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions.expressions import sum_or_zero
from .breakdowns import category_rows, map_category, map_platform, window_sales
from .lifecycle import EXISTING_SEGMENTS, NEW_SEGMENTS, in_report_months

# Base-2 logarithm of a sketch's size. Small groups are counted exactly, large
# ones with a standard error of about 0.8%.
SKETCH_BITS = 14


def _approx(col: str, bits: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, bits)).cast("bigint")


def approx_monthly_buyers(transactions: DataFrame, config: ReportConfig = DEFAULT_CONFIG,
                          bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct identified buyers per report month."""
    sales = window_sales(transactions, config).where(F.col("customer_id").isNotNull())
    return sales.groupBy("report_month").agg(_approx("customer_id", bits).alias("approx_customers"))


def approx_platform_buyers(transactions: DataFrame, platform_labels: DataFrame,
                           config: ReportConfig = DEFAULT_CONFIG, bits: int = SKETCH_BITS) -> DataFrame:
    """Exact revenue and transactions with estimated buyers per month and platform label."""
    sales = map_platform(window_sales(transactions, config, "marketplace_name"), platform_labels, config.other_label)
    return sales.groupBy("report_month", "platform_label").agg(
        sum_or_zero(F.col("amount")).cast("double").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        _approx("customer_id", bits).alias("approx_customers"),
    )


def approx_category_buyers(transactions: DataFrame, products: DataFrame, category_labels: DataFrame,
                           config: ReportConfig = DEFAULT_CONFIG, bits: int = SKETCH_BITS) -> DataFrame:
    """Exact revenue and transactions with estimated buyers per month and category label."""
    rows = map_category(category_rows(transactions, products, config), category_labels, config.other_label)
    return rows.groupBy("report_month", "category_label").agg(
        sum_or_zero(F.col("amount")).cast("double").alias("revenue"),
        F.sum("n_txn").cast("bigint").alias("transactions"),
        _approx("customer_id", bits).alias("approx_customers"),
    )


_SEGMENT_GROUPS = {
    "new_same_month": ("new_same_month",),
    "new_prev_month": ("new_prev_month",),
    "harvested_new": ("harvested_new",),
    "new_all": NEW_SEGMENTS,
    "existing_retained": ("existing_retained",),
    "existing_reactivated": ("existing_reactivated",),
    "existing_all": EXISTING_SEGMENTS,
}


def approx_segment_buyers(lifecycle: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct buyers per report month, in total and by segment.

    The segments need one row per customer and month anyway, so the buyers are
    counted there, exactly and without sketches.
    """
    # Null ids are not counted; their rows still mark the month as one with sales.
    rows = in_report_months(lifecycle, config)
    per_segment = rows.groupBy("report_month", "segment").agg(F.count("customer_id").alias("n"))

    def total(segments: tuple[str, ...] | None) -> F.Column:
        picked = F.col("n") if segments is None else F.when(F.col("segment").isin(*segments), F.col("n"))
        return F.coalesce(F.sum(picked), F.lit(0)).cast("bigint")

    return per_segment.groupBy("report_month").agg(
        total(None).alias("approx_cust_total"),
        *[total(segs).alias(f"approx_cust_{g}") for g, segs in _SEGMENT_GROUPS.items()],
    )
