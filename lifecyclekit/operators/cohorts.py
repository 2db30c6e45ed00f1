"""Cohorts and transitions: how customers of each first-purchase month keep
buying, what they spend, and how buyers move between segments month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import ratio, rnd


def cohort_retention_matrix(customer_months: DataFrame) -> DataFrame:
    """One row per (cohort month, months since) with at least one active customer.

    ``customer_months`` has one row per identified customer and active month
    with its ``first_purchase_month``, so active customers are counted without
    a distinct aggregate. Every customer is active in their cohort month, so
    the cohort size is the count at ``months_since = 0``.
    """
    months_since = F.months_between("report_month", "first_purchase_month").cast("int")
    matrix = (
        customer_months.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("first_purchase_month").alias("cohort_month"), months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("active_customers"))
    )
    by_cohort = Window.partitionBy("cohort_month")
    return matrix.select(
        "cohort_month",
        "months_since",
        F.add_months("cohort_month", F.col("months_since")).alias("activity_month"),
        "active_customers",
        F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(by_cohort)
        .cast("bigint").alias("cohort_size"),
    )


def cohort_revenue_matrix(customer_months: DataFrame) -> DataFrame:
    """Revenue of each first-purchase cohort by months since the first purchase.

    One row per (cohort month, months since) with activity: the cohort's
    revenue and active customers in that month, the cohort size, and revenue
    per cohort customer in the month and accumulated since the first purchase
    (2 decimals). The window runs over one cohort's months, a handful of rows.
    """
    months_since = F.months_between("report_month", "first_purchase_month").cast("int")
    matrix = (
        customer_months.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("first_purchase_month").alias("cohort_month"), months_since.alias("months_since"))
        .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("active_customers"))
    )
    by_cohort = Window.partitionBy("cohort_month")
    running = Window.partitionBy("cohort_month").orderBy("months_since").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(by_cohort).cast("bigint")
    return matrix.select(
        "cohort_month", "months_since",
        F.add_months("cohort_month", F.col("months_since")).alias("activity_month"),
        F.col("revenue").cast("double").alias("revenue"), "active_customers", size.alias("cohort_size"),
        rnd(ratio("revenue", size), 2).alias("revenue_per_customer"),
        rnd(ratio(F.sum("revenue").over(running), size), 2).alias("cumulative_revenue_per_customer"),
    )


INACTIVE = "inactive"


def segment_transitions(customer_months: DataFrame) -> DataFrame:
    """Customers moving between segments from one calendar month to the next.

    One row per (month M, segment in M-1, segment in M) with at least one
    customer; ``inactive`` stands for no purchase in that month, so a customer
    active in M-1 but not in M appears as (segment, inactive) in M, and one
    active in M but not in M-1 as (inactive, segment). Each customer's months
    are read with one window ordered by month; no pairs of rows are joined.
    """
    by_customer = Window.partitionBy("customer_id").orderBy("report_month")
    rows = customer_months.where(F.col("customer_id").isNotNull()).select(
        "report_month", "segment",
        F.lag("report_month").over(by_customer).alias("prev_active"),
        F.lag("segment").over(by_customer).alias("prev_segment"),
        F.lead("report_month").over(by_customer).alias("next_active"),
    )
    came_from = F.when(F.col("prev_active") == F.add_months("report_month", -1), F.col("prev_segment")).otherwise(
        F.lit(INACTIVE))
    stays = F.col("next_active") == F.add_months("report_month", 1)
    moves = F.explode(F.array(
        F.struct(F.col("report_month").alias("month"), came_from.alias("from_segment"), F.col("segment").alias("to_segment")),
        F.when(~F.coalesce(stays, F.lit(False)), F.struct(
            F.add_months("report_month", 1).alias("month"), F.col("segment").alias("from_segment"),
            F.lit(INACTIVE).alias("to_segment"))),
    )).alias("m")
    return (
        rows.select(moves).where(F.col("m").isNotNull())
        .groupBy(F.col("m.month").alias("report_month"), F.col("m.from_segment").alias("from_segment"),
                 F.col("m.to_segment").alias("to_segment"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    )
