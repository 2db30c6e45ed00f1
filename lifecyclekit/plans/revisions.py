"""Which published monthly figures a later run changes.

Payments that arrive late change months that were reported before. Every run
stores its figures as a version of its own, so that a run can be compared with
the one before it and earlier figures stay as they were published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..sources.storage import latest_version, place_for, store_version
from ..sources.tables import TableSource
from .jobs import LifecycleRun


def monthly_figures(core: DataFrame) -> DataFrame:
    """``report_month, metric, value``: the monthly metrics with a row for each, exact to the cent."""
    metrics = [c for c in core.columns if c != "report_month"]
    return core.select("report_month", *(F.col(c).cast("decimal(38,2)").alias(c) for c in metrics)).unpivot(
        "report_month", metrics, "metric", "value")


def differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Figures that differ; where one side lacks the month, its value is null and counts as 0 in ``change``."""
    keys = ["report_month", "metric"]
    both = old.withColumnRenamed("value", "old").join(new.withColumnRenamed("value", "new"), keys, "full")
    change = F.coalesce("new", F.lit(0)) - F.coalesce("old", F.lit(0))
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *keys, F.col("old").cast("double").alias("old_value"), F.col("new").cast("double").alias("new_value"),
        change.cast("double").alias("change"))


def report_revisions(spark: SparkSession, tables: str | TableSource, config: ReportConfig = DEFAULT_CONFIG,
                     figures_path: str | None = None) -> DataFrame:
    """Stores the monthly figures of ``tables``, and returns those that differ from the run before.

    The first run at a place has nothing to revise and returns no rows.
    """
    run = LifecycleRun(spark, tables, config)
    path = figures_path or place_for(spark, "monthly_figures", run.source.folder)
    before = latest_version(spark, path)
    new = store_version(monthly_figures(run.core).coalesce(1), path)
    return differences(spark.read.parquet(before) if before else new, new)
