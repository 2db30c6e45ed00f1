"""Run checks returned as DataFrames: raw dimension values, values the label
maps miss, uncategorised sales and the coverage of each result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions.expressions import count_if, sum_if, sum_or_zero
from .breakdowns import category_rows, window_sales


def dimension_values(platform_raw: DataFrame, category_raw: DataFrame) -> DataFrame:
    """Distinct non-null raw platform and category values of the raw breakdowns."""
    platform = platform_raw.where(F.col("platform_raw").isNotNull()).select(
        F.lit("platform").alias("dimension"), F.col("platform_raw").alias("raw"))
    category = category_raw.where(F.col("category_raw").isNotNull()).select(
        F.lit("category").alias("dimension"), F.col("category_raw").alias("raw"))
    return platform.unionByName(category).distinct()


def unmapped_values(raw_values: DataFrame, raw_column: str, labels: DataFrame, label_key: str) -> DataFrame:
    """Distinct non-null raw values that equal no key of the label table exactly."""
    keys = labels.select(F.col(label_key).alias(raw_column)).distinct()
    return raw_values.where(F.col(raw_column).isNotNull()).select(raw_column).distinct().join(
        keys, raw_column, "left_anti")


def unmapped_platforms(platform_raw: DataFrame, platform_labels: DataFrame) -> DataFrame:
    return unmapped_values(platform_raw, "platform_raw", platform_labels, "marketplace_name")


def unmapped_categories(category_raw: DataFrame, category_labels: DataFrame) -> DataFrame:
    return unmapped_values(category_raw, "category_raw", category_labels, "transformed_category")


def null_category_rows(category_raw: DataFrame) -> DataFrame:
    """Aggregated rows without a category, and the transactions behind them."""
    no_category = F.col("category_raw").isNull()
    return category_raw.agg(
        count_if(no_category).alias("null_rows"),
        sum_if(no_category, F.col("txn_category")).cast("bigint").alias("null_transactions"),
    )


def coverage(name: str, df: DataFrame, month: str) -> DataFrame:
    """Row count and month range of one result."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
    ).select(F.lit(name).alias("result"), "rows", "first_month", "last_month",
             F.lit(None).cast("bigint").alias("final_total"))


def cumulative_coverage(name: str, cumulative: DataFrame, column: str) -> DataFrame:
    """Coverage of the cumulative series with its last total."""
    return cumulative.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.max_by(column, "month").cast("bigint").alias("final_total"),
    ).select(F.lit(name).alias("result"), "rows", "first_month", "last_month", "final_total")


def result_coverage(core: DataFrame, signup_rows: DataFrame, platform_raw: DataFrame, category_raw: DataFrame,
                    history: DataFrame, cumulative: DataFrame) -> DataFrame:
    """One row per result with its size and month range, plus the latest cumulative totals."""
    parts = [
        coverage("core_metrics", core, "report_month"),
        coverage("monthly_signup_rows", signup_rows, "signup_month"),
        coverage("platform_raw_breakdown", platform_raw, "report_month"),
        coverage("category_raw_breakdown", category_raw, "report_month"),
        coverage("acquisition_history", history, "month"),
        cumulative_coverage("cumulative_signups", cumulative, "cum_signups"),
        cumulative_coverage("cumulative_first_buyers", cumulative, "cum_first_buyers"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _without_label(rows: DataFrame, dimension: str, raw: str, keys: DataFrame) -> DataFrame:
    """Sales per exact ``raw`` value that is not among ``keys``; a missing value is one of them."""
    missed = rows.join(keys.toDF("_key").distinct(), F.col(raw) == F.col("_key"), "left_anti")
    per_customer = missed.groupBy(raw, "customer_id").agg(
        sum_or_zero(F.col("amount")).alias("amount"), F.sum("n_txn").alias("n_txn"),
        F.min("report_month").alias("first_month"), F.max("report_month").alias("last_month"))
    return per_customer.groupBy(F.lit(dimension).alias("dimension"), F.col(raw).alias("raw")).agg(
        sum_or_zero(F.col("amount")).cast("double").alias("revenue"), F.sum("n_txn").cast("bigint").alias("transactions"),
        F.count("customer_id").alias("customers"), F.min("first_month").alias("first_month"), F.max("last_month").alias("last_month"))


def unlabelled_sales(transactions: DataFrame, products: DataFrame, platform_labels: DataFrame, category_labels: DataFrame,
                     config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The window's sales that the report counts as ``Other``, per dimension and raw value.

    Shows new merchants and categories that the label tables do not know yet.
    """
    platforms = window_sales(transactions, config, "marketplace_name").withColumn("n_txn", F.lit(1).cast("bigint"))
    return _without_label(platforms, "platform", "marketplace_name", platform_labels.select("marketplace_name")).unionByName(
        _without_label(category_rows(transactions, products, config), "category", "category_raw",
                       category_labels.select("transformed_category")))
