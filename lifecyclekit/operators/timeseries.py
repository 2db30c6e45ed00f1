"""Acquisition history: signups and first buyers by month, dense series and
running totals.

These tables have one row per calendar month, so their size is bounded by the
length of the history (a few hundred rows for decades of data), not by the
data volume. Windows over them without ``partitionBy`` therefore run in one
small task by design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions.expressions import month_bucket
from .filters import time_range

SIGNUP = "signup"
FIRST_BUYER = "first_buyer"


def monthly_signup_rows(users: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Registration rows per month inside the report window, every row counted."""
    return (
        time_range(users, "system_created_at", config.start, config.end)
        .groupBy(month_bucket("system_created_at").alias("signup_month"))
        .agg(F.count(F.lit(1)).alias("total_new_signups"))
    )


def monthly_signups(signups: DataFrame) -> DataFrame:
    """Customers per month of first registration; ``signups`` comes from ``signup_month``."""
    return signups.groupBy(F.col("signup_month").alias("month")).agg(F.count(F.lit(1)).alias("signups"))


def monthly_first_buyers(first_purchases: DataFrame) -> DataFrame:
    """Customers per month of first purchase; input from ``first_purchase_month``."""
    return first_purchases.groupBy(F.col("first_purchase_month").alias("month")).agg(
        F.count(F.lit(1)).alias("first_buyers")
    )


def acquisition_history(signups: DataFrame, first_purchases: DataFrame) -> DataFrame:
    """Both acquisition series in one long table tagged by ``type``."""
    return monthly_signups(signups).select(F.lit(SIGNUP).alias("type"), "month", F.col("signups").alias("n")).unionByName(
        monthly_first_buyers(first_purchases).select(
            F.lit(FIRST_BUYER).alias("type"), "month", F.col("first_buyers").alias("n")
        )
    )


def _split_history(history: DataFrame) -> DataFrame:
    """(type, month, n) back to one row per month with both series."""
    return history.groupBy("month").agg(
        F.sum(F.when(F.col("type") == SIGNUP, F.col("n")).otherwise(0)).cast("bigint").alias("signups"),
        F.sum(F.when(F.col("type") == FIRST_BUYER, F.col("n")).otherwise(0)).cast("bigint").alias("first_buyers"),
    )


def month_spine(history: DataFrame) -> DataFrame:
    """Every month from the earliest to the latest of either series, gaps filled with 0."""
    series = _split_history(history)
    bounds = series.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return months.join(series, "month", "left").select(
        "month",
        F.coalesce("signups", F.lit(0)).cast("bigint").alias("signups"),
        F.coalesce("first_buyers", F.lit(0)).cast("bigint").alias("first_buyers"),
    )


def cumulative_totals(spine: DataFrame) -> DataFrame:
    """Running totals of signed-up customers and customers who have ever bought."""
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spine.select(
        "month",
        F.sum("signups").over(running).cast("bigint").alias("cum_signups"),
        F.sum("first_buyers").over(running).cast("bigint").alias("cum_first_buyers"),
    )


def chronological_order(history: DataFrame) -> DataFrame:
    """Acquisition history sorted by type then month, with an explicit position."""
    position = Window.orderBy("type", "month")
    return history.select("type", "month", "n", F.row_number().over(position).cast("bigint").alias("position"))
