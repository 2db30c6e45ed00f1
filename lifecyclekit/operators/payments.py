"""The payment log brought to one row per payment, and what follows a failed one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions.expressions import gross_amount, month_bucket, sum_or_zero
from .breakdowns import map_platform
from .filters import time_range

PENDING = "PENDING"
FAILED = "FAILED"


def settled_and_contradictory(log: DataFrame, key: str = "transaction_id", pending: str = PENDING) -> tuple[DataFrame, DataFrame]:
    """The payments with one row left, and all rows left of the payments with several.

    Equal rows are copies, of which one stays. A payment's ``pending`` rows
    are dropped once it has any other row. Both results have the log's columns.

    Copies go first, in an aggregation over all columns. What is left of a
    payment is then counted, not gathered, so a number that very many rows
    share does no harm.
    """
    rows = log.distinct()
    final = ~F.col("status").eqNullSafe(F.lit(pending))
    counts = rows.groupBy(key).agg(
        F.count_if(final).alias("finals"), F.count(F.lit(1)).alias("all"),
        F.max_by(F.struct(*log.columns), final).alias("row"))
    left = F.when(F.col("finals") > 0, F.col("finals")).otherwise(F.col("all"))
    settled = counts.where(left == 1).select("row.*")
    several = counts.where(left > 1).select(F.col(key).alias("_key"), "finals")
    contradictory = rows.join(several, F.col(key).eqNullSafe(F.col("_key"))).where(final | (F.col("finals") == 0))
    return settled, contradictory.select(*log.columns)


def failed_payment_outcomes(transactions: DataFrame, platform_labels: DataFrame, config: ReportConfig = DEFAULT_CONFIG,
                            failed: str = FAILED) -> DataFrame:
    """Failed payments per month, platform and what the customer did within 24 hours.

    The customer's next attempts decide, those of the earliest later instant:
    ``recovered`` if one of them succeeded, ``failed_again`` if none did, and
    ``given_up`` if there are none.

    The next attempt is on the same day or is the first of the next day. Each
    day of a customer is therefore searched by itself, with one row added for
    the day after, and a customer with very many payments is spread over days.
    """
    attempts = transactions.where(F.col("customer_id").isNotNull() & F.col("status").isin(config.success_status, failed)).select(
        "customer_id", "created_at", F.to_date("created_at").alias("day"), (F.col("status") == failed).alias("failed"),
        "marketplace_name", gross_amount().alias("amount"))
    day_after = attempts.groupBy("customer_id", F.date_sub("day", 1).alias("day")).agg(
        F.min(F.struct("created_at", "failed")).alias("first")).select("customer_id", "day", "first.*")
    following = F.expr("""min(struct(created_at, failed)) OVER (PARTITION BY customer_id, day ORDER BY created_at DESC
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)""")
    searched = attempts.unionByName(day_after, allowMissingColumns=True).withColumn("following", following)
    in_time = F.col("following.created_at") <= F.col("created_at") + F.expr("INTERVAL 24 HOURS")
    outcome = F.when(in_time & ~F.col("following.failed"), "recovered").when(in_time, "failed_again").otherwise("given_up")
    # The added rows lie on another day than the one they were added to.
    own = time_range(searched, "created_at", config.start, config.end).where(F.col("failed") & (F.to_date("created_at") == F.col("day")))
    return map_platform(own, platform_labels, config.other_label).groupBy(
        month_bucket("created_at").alias("report_month"), "platform_label", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("failed_attempts"), F.countDistinct("customer_id").alias("customers"),
        sum_or_zero(F.col("amount")).cast("double").alias("amount"))
