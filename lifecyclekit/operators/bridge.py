"""What changed gross sales from one month to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions.expressions import prev_month, sum_if, sum_or_zero, ts_lit
from .lifecycle import customer_month_activity

CHANGES = ("new", "reactivated", "expansion", "contraction", "lost", "unattributed")


def revenue_bridge(transactions: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per report month, the revenue of the month before, the changes by group of customers, and the month's revenue.

    The groups are new and reactivated buyers, those who bought for more or less than in the month before, and those
    who stopped; payments without a customer id are ``unattributed``. All sums are of exact decimals, so they add up.
    """
    activity = customer_month_activity(transactions.where(F.col("created_at") < ts_lit(config.end)), config, include_unidentified=True)
    by_customer = Window.partitionBy("customer_id").orderBy("report_month")
    buyers = activity.where("customer_id is not null").select(
        "report_month", "revenue", F.first("report_month").over(by_customer).alias("first_month"),
        F.when(F.lag("report_month").over(by_customer) == prev_month("report_month"), F.lag("revenue").over(by_customer)).alias("before"),
        F.coalesce(F.lead("report_month").over(by_customer) == F.add_months("report_month", 1), F.lit(False)).alias("stays"))
    change = F.col("revenue") - F.coalesce("before", F.lit(0))
    kind = (F.when(F.col("first_month") == F.col("report_month"), "new").when(F.col("before").isNull(), "reactivated")
            .when(change > 0, "expansion").otherwise("contraction"))
    no_revenue = F.lit(0).cast("decimal(38,2)")
    # What a customer does in a month shows in it, and in the next one if nothing follows.
    parts = [
        buyers.select("report_month", kind.alias("kind"), change.alias("change"), "revenue", no_revenue.alias("opening")),
        buyers.select(F.add_months("report_month", 1).alias("report_month"), F.when(~F.col("stays"), "lost").alias("kind"),
                      (-F.col("revenue")).alias("change"), no_revenue.alias("revenue"), F.col("revenue").alias("opening")),
    ]
    unknown = activity.where("customer_id is null")
    parts += [
        unknown.select("report_month", F.lit("unattributed").alias("kind"), F.col("revenue").alias("change"), "revenue",
                       no_revenue.alias("opening")),
        unknown.select(F.add_months("report_month", 1).alias("report_month"), F.lit("unattributed").alias("kind"),
                       (-F.col("revenue")).alias("change"), no_revenue.alias("revenue"), F.col("revenue").alias("opening")),
    ]
    sums = reduce(DataFrame.unionByName, parts).groupBy("report_month").agg(
        sum_or_zero(F.col("opening")).alias("opening_revenue"), sum_or_zero(F.col("revenue")).alias("closing_revenue"),
        *(sum_if(F.col("kind") == k, F.col("change")).alias(k) for k in CHANGES))
    months = transactions.sparkSession.range(1).select(F.explode(F.lit(config.months())).alias("report_month"))
    names = ["opening_revenue", *CHANGES, "closing_revenue"]
    titles = {"unattributed": "unattributed_change"} | {k: f"{k}_revenue" for k in CHANGES[:-1]}
    return months.join(sums, "report_month", "left").select(
        "report_month", *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(titles.get(c, c)) for c in names))
