"""How many customers are active, day by day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions.expressions import share
from .filters import successful_transactions, time_range

SPANS = (1, 7, 30)


def rolling_active_buyers(transactions: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each day of the window, the distinct buyers of the last 1, 7 and 30 days, that day included.

    A buyer counts from a purchase until the span is over or the next purchase
    starts another. So each day with a purchase is one arrival and one
    departure for each span, however long it is, and running sums give the
    counts. A customer's days are gathered once, at most one for each day.
    """
    first = config.start - timedelta(days=max(SPANS) - 1)
    buyers = successful_transactions(time_range(transactions, "created_at", first, config.end), config.success_status).where(
        "customer_id is not null")
    days = buyers.groupBy("customer_id").agg(F.array_sort(F.collect_set(F.to_date("created_at"))).alias("days"))
    visits = days.select(F.explode(F.transform(
        "days", lambda day, i: F.struct(day.alias("day"), F.get("days", i + 1).alias("next")))).alias("visit")).select("visit.*")

    def change(day, amounts):
        return F.struct(day.alias("day"), *(F.lit(n).alias(f"change_{span}d") for span, n in zip(SPANS, amounts)))

    arrival = change(F.col("day"), [1] * len(SPANS))
    departures = [change(F.least(F.date_add("day", span), "next"), [-int(s == span) for s in SPANS]) for span in SPANS]
    changes = visits.select(F.explode(F.array(arrival, *departures)).alias("c")).groupBy("c.day").agg(
        *(F.sum(f"c.change_{span}d").alias(f"change_{span}d") for span in SPANS))
    calendar = transactions.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(config.end - timedelta(days=1)))).alias("day"))
    so_far = Window.orderBy("day")  # one row a day from here on
    counts = calendar.join(changes, "day", "left").select(
        "day", *(F.coalesce(F.sum(f"change_{span}d").over(so_far), F.lit(0)).alias(f"active_{span}d") for span in SPANS))
    return counts.where(F.col("day") >= F.lit(config.start)).withColumn("stickiness_pct", share("active_1d", "active_30d"))
