"""How registrations turn into purchases, and why some buyers have none."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig, add_months
from ..functions.expressions import gross_amount, month_bucket, rnd, share, sum_or_zero, ts_lit
from .breakdowns import map_platform
from .filters import successful_transactions
from .lifecycle import customer_month_activity, first_purchase_month, signup_month


def months_between(later: Column | str, earlier: Column | str) -> Column:
    """Calendar months from one month start to another."""
    later, earlier = (F.col(c) if isinstance(c, str) else c for c in (later, earlier))
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def plain_id(customer: Column) -> Column:
    """A customer id without spaces at its ends and with A-Z in lower case."""
    return F.translate(F.trim(customer), string.ascii_uppercase, string.ascii_lowercase)


def registration_gap(transactions: DataFrame, users: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-time buyers and their revenue per month and ``match``, which says how they are registered.

    ``registered`` by the month of the first purchase, ``registered_later``, under an id that differs in
    outer spaces or case alone (``id_differs``), or ``not_registered``; the first that fits counts.
    """
    first = customer_month_activity(transactions, config).groupBy("customer_id").agg(
        F.min("report_month").alias("first_purchase_month"), F.min_by("revenue", "report_month").alias("revenue"))
    exact = first.join(signup_month(users), "customer_id", "left")
    similar = users.where("customer_id is not null").select(plain_id(F.col("customer_id")).alias("plain_id")).distinct()
    # Only ids without a registration of their own are looked up once more.
    missing = exact.where("signup_month is null").withColumn("plain_id", plain_id(F.col("customer_id"))).join(
        similar.withColumn("similar", F.lit(True)), "plain_id", "left")
    match = F.when(F.col("signup_month") <= F.col("first_purchase_month"), "registered").otherwise("registered_later")
    matched = exact.where("signup_month is not null").withColumn("match", match).unionByName(
        missing.withColumn("match", F.when(F.col("similar"), "id_differs").otherwise("not_registered")).drop("plain_id", "similar"))
    return matched.groupBy("first_purchase_month", "match").agg(
        F.count(F.lit(1)).alias("customers"), sum_or_zero(F.col("revenue")).cast("double").alias("revenue"))


def signup_conversion_curve(transactions: DataFrame, users: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each signup month, the customers who have first bought 0, 1, 2 and more months later.

    Only rows before the window's end count, and every cohort has a row for each month up to it. Customers who
    bought before they signed up stay in ``cohort_size`` and are never ``converted``.
    """
    signups = signup_month(users.where(F.col("system_created_at") < ts_lit(config.end)))
    buyers = first_purchase_month(transactions.where(F.col("created_at") < ts_lit(config.end)), config)
    since = months_between("first_purchase_month", "signup_month")
    # One row per cohort and distance from here on.
    counts = signups.join(buyers, "customer_id", "left").groupBy(
        F.col("signup_month").alias("cohort_month"), F.when(since >= 0, since).alias("since")).count()
    last = F.lit(add_months(config.end, -1))
    cohorts = counts.groupBy("cohort_month").agg(F.sum("count").alias("cohort_size")).withColumn(
        "months_since", F.explode(F.sequence(F.lit(0), months_between(last, "cohort_month"))))
    curve = cohorts.join(counts.where("since is not null").withColumnRenamed("since", "months_since"),
                         ["cohort_month", "months_since"], "left")
    so_far = Window.partitionBy("cohort_month").orderBy("months_since")
    return curve.withColumn("converted", F.sum(F.coalesce("count", F.lit(0))).over(so_far)).select(
        "cohort_month", "months_since", "cohort_size", "converted", share("converted", "cohort_size").alias("conversion_pct"))


def dormant_customers(transactions: DataFrame, users: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers to win at the end of the window: registered ones who never bought, and buyers idle in its last month."""
    signups = signup_month(users.where(F.col("system_created_at") < ts_lit(config.end)))
    history = customer_month_activity(transactions.where(F.col("created_at") < ts_lit(config.end)), config).groupBy(
        "customer_id").agg(
        F.min("report_month").alias("first_purchase_month"), F.max("report_month").alias("last_purchase_month"),
        F.sum("revenue").alias("revenue"), F.sum("n_txn").alias("transactions"))
    never = F.col("last_purchase_month").isNull()
    idle_since = F.coalesce("last_purchase_month", "signup_month")
    return signups.join(history, "customer_id", "full").where(
        never | (F.col("last_purchase_month") < F.lit(add_months(config.end, -1)))).select(
        "customer_id", F.when(never, "never_bought").otherwise("lapsed").alias("pool"), "signup_month",
        "first_purchase_month", "last_purchase_month", months_between(F.lit(config.end), idle_since).alias("months_idle"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"))


def acquisition_value(transactions: DataFrame, platform_labels: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per platform of the first purchase: customers, how many bought again in another month, and first-year revenue.

    The first year is the month of the first purchase and the eleven after it.
    Customers count whose first year lies in the window. Where the earliest
    payments of a customer have several platforms, the first by name counts.
    """
    payments = successful_transactions(transactions, config.success_status).where(
        F.col("customer_id").isNotNull() & (F.col("created_at") < ts_lit(config.end)))
    months = map_platform(payments, platform_labels, config.other_label).groupBy(
        "customer_id", month_bucket("created_at").alias("month")).agg(
        F.min(F.struct("created_at", "platform_label")).alias("first"), F.sum(gross_amount()).alias("revenue"))
    start = F.min("first").over(Window.partitionBy("customer_id"))
    since = months.withColumn("start", start).withColumn("since", months_between("month", month_bucket("start.created_at")))
    customers = since.where(
        (F.col("start.created_at") >= ts_lit(config.start)) & (F.col("start.created_at") < ts_lit(add_months(config.end, -11)))
        & (F.col("since") < 12)).groupBy("customer_id").agg(
        F.first("start.platform_label").alias("platform_label"), F.max("since").alias("last"), F.sum("revenue").alias("revenue"))
    sums = customers.groupBy("platform_label").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("last") > 0).alias("repeat_customers"),
        sum_or_zero(F.col("revenue")).cast("double").alias("revenue"))
    return sums.select("platform_label", "customers", "repeat_customers", share("repeat_customers", "customers").alias("repeat_pct"),
                       "revenue", rnd(F.col("revenue") / F.col("customers"), 0).alias("revenue_per_customer"))
