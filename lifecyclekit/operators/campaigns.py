"""Whom to address and what to offer: chances of buying again, revenue to expect, and categories bought by the same customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig, add_months
from ..functions.expressions import rnd, ts_lit
from .breakdowns import category_sales
from .filters import successful_transactions
from .lifecycle import customer_month_activity

PRIOR_CUSTOMERS = 5
PRIOR_MONTHS = 10


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def buying_habits(customers: DataFrame) -> DataFrame:
    """Customers at month ``at`` by what is known before it, in at most 19 x 13 x 5 groups.

    How many months ago the last purchase was, in how many of twelve months they bought, and for how long they have
    been customers. ``months`` lists the numbers of all months with a purchase; those without an earlier one are left out.
    """
    past = customers.withColumn("past", F.filter("months", lambda m: m < F.col("at"))).where("size(past) > 0")
    age = F.col("at") - F.array_min("past")
    return past.select(
        "*", F.least(F.col("at") - F.array_max("past"), F.lit(18)).alias("idle"),
        F.least(F.round(F.size("past") * 12 / age), F.lit(12)).cast("int").alias("rate"),
        F.least(F.floor(age / 3), F.lit(4)).cast("int").alias("age"))


def next_month_buyer_scores(transactions: DataFrame, config: ReportConfig = DEFAULT_CONFIG, learned_months: int = 12) -> DataFrame:
    """``customer_id, buy_probability``: the chance that an earlier buyer buys in the month after the window.

    The chance is the share of buyers among customers with the same habits,
    taken over the window's last ``learned_months`` months and drawn towards
    the share of all where there are few. Payments from the window's end on
    are not read. Each customer's months are gathered once, at most one number
    for each calendar month.
    """
    end = config.end.year * 12 + config.end.month
    buyers = successful_transactions(transactions, config.success_status).where(
        F.col("customer_id").isNotNull() & (F.col("created_at") < ts_lit(config.end)))
    customers = buyers.groupBy("customer_id").agg(F.collect_set(month_number(F.col("created_at"))).alias("months"))
    earlier = customers.withColumn("at", F.explode(F.sequence(F.lit(end - learned_months), F.lit(end - 1))))
    bought = F.array_contains("months", F.col("at")).cast("int")
    seen = buying_habits(earlier).groupBy("idle", "rate", "age").agg(F.count(F.lit(1)).alias("n"), F.sum(bought).alias("bought"))
    total = seen.agg((F.sum("bought") / F.sum("n")).alias("share"))
    chances = seen.crossJoin(total).select(
        "idle", "rate", "age", ((F.col("bought") + PRIOR_CUSTOMERS * F.col("share")) / (F.col("n") + PRIOR_CUSTOMERS)).alias("chance"))
    # Both tables are bounded by the number of groups.
    return buying_habits(customers.withColumn("at", F.lit(end))).join(F.broadcast(chances), ["idle", "rate", "age"], "left").join(
        F.broadcast(total), how="cross").select(
        "customer_id", F.coalesce("chance", "share", F.lit(0.0)).alias("buy_probability"))


def customer_value_forecast(transactions: DataFrame, config: ReportConfig = DEFAULT_CONFIG, learned_quarters: int = 4) -> DataFrame:
    """``customer_id, expected_revenue``: what an earlier buyer is expected to spend in the three months after the window.

    That is the customer's mean revenue in a month with purchases, drawn towards
    that of all customers where there are few such months, times the number of
    months to expect. The number is learned from customers with
    the same habits at the start of each of the window's last
    ``learned_quarters`` quarters. Payments from the window's end on are not
    read.
    """
    end = config.end.year * 12 + config.end.month
    activity = customer_month_activity(transactions.where(F.col("created_at") < ts_lit(config.end)), config)
    customers = activity.groupBy("customer_id").agg(F.collect_list(F.struct(
        month_number(F.col("report_month")).alias("month"), F.col("revenue").cast("double").alias("revenue"))).alias("sales"))
    customers = customers.withColumn("months", F.col("sales.month"))
    typical = activity.groupBy("customer_id").agg(F.avg("revenue").alias("mean")).agg(F.avg("mean").cast("double").alias("typical"))
    customers = customers.join(F.broadcast(typical), how="cross")  # one row

    def revenue(wanted) -> Column:
        return F.aggregate(F.filter("sales", lambda s: wanted(s["month"])), F.lit(0.0), lambda total, s: total + s["revenue"])

    def at(*months: int) -> DataFrame:
        habits = buying_habits(customers.withColumn("at", F.explode(F.lit(list(months)))))
        return habits.withColumn("usual", (revenue(lambda m: m < F.col("at")) + PRIOR_MONTHS * F.col("typical")) / (
            F.size("past") + PRIOR_MONTHS))

    coming = revenue(lambda m: (m >= F.col("at")) & (m < F.col("at") + 3))
    seen = at(*(end - 3 * i for i in range(1, learned_quarters + 1))).groupBy("idle", "rate", "age").agg(
        F.sum(coming).alias("coming"), F.sum("usual").alias("usual"))
    rates = seen.select("idle", "rate", "age", F.try_divide("coming", "usual").alias("months_expected"))
    total = seen.agg(F.try_divide(F.sum("coming"), F.sum("usual")).alias("overall"))
    # Both tables are bounded by the number of groups.
    return at(end).join(F.broadcast(rates), ["idle", "rate", "age"], "left").join(F.broadcast(total), how="cross").select(
        "customer_id", (F.col("usual") * F.coalesce("months_expected", "overall", F.lit(0.0))).alias("expected_revenue"))


def category_cross_sell(transactions: DataFrame, products: DataFrame, category_labels: DataFrame,
                        config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per ordered pair of category labels that the same customers buy: how many do, and how much more than by chance.

    ``lift`` compares the buyers of both with what independent choices of all the window's buyers would give.
    """
    sales = category_sales(transactions, products, category_labels, config).where("customer_id is not null")
    labels = sales.groupBy("customer_id").agg(F.collect_set("category_label").alias("all_labels"))
    shown = F.filter("all_labels", lambda label: label != config.other_label)
    # A customer has at most one entry per label of the label table. The pair of a label with itself counts its buyers.
    pairs = labels.select(shown.alias("labels")).select("labels", F.explode("labels").alias("category_label")).select(
        "category_label", F.explode("labels").alias("other_label")).groupBy("category_label", "other_label").count()
    buyers = pairs.where("category_label = other_label")
    return (
        pairs.where("category_label != other_label").withColumnRenamed("count", "both_customers")
        .join(buyers.select("category_label", F.col("count").alias("customers")), "category_label")
        .join(buyers.select("other_label", F.col("count").alias("others")), "other_label")
        .join(F.broadcast(labels.agg(F.count(F.lit(1)).alias("n"))), how="cross")
        .select("category_label", "other_label", "customers", "both_customers",
                rnd(F.col("both_customers") / F.col("customers") * 100, 2).alias("both_pct"),
                (F.col("both_customers") * F.col("n") / (F.col("customers") * F.col("others"))).alias("lift"))
    )
