"""Distinct buyers of any span of months, estimated from one stored sketch per month.

Counts of buyers can't be added up over months, but sketches can be merged. A
refresh reads the payments of new and changed months alone, and an estimate
reads no payments.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions.expressions import month_bucket
from ..operators.approx import SKETCH_BITS
from ..operators.filters import successful_transactions
from ..sources import history
from ..sources.storage import place_for, publish_text

PERIODS = {"quarter": 3, "year": 12}


def refresh_sketches(spark: SparkSession, history_path: str, path: str, status: str = DEFAULT_CONFIG.success_status) -> list[str]:
    """Brings the sketches at ``path`` up to date with the payment history; returns the months that were read."""
    _, log = history.latest_load(spark, history_path)
    number, known = history.latest_load(spark, path)
    current = {m: {"rows": own["rows"], "checksum": own["checksum"], "status": status} for m, own in log["months"].items()}
    kept = {m: own for m, own in known["months"].items() if own["of"] == current.get(m)}
    stale = sorted(current.keys() - kept.keys())
    if number and not stale and kept.keys() == known["months"].keys():
        return []
    folder = f"{path}/data/{uuid.uuid4().hex}"
    if stale:
        buyers = successful_transactions(history.read_history(spark, history_path, months=stale), status)
        buyers.groupBy(month_bucket("created_at").alias("month")).agg(
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers")).coalesce(1).write.parquet(folder)
    months = kept | {m: {"of": current[m], "folder": folder} for m in stale}
    publish_text(spark, f"{path}/loads/{number + 1:08d}.json", json.dumps({"months": months}))
    return stale


def read_sketches(spark: SparkSession, path: str) -> DataFrame:
    """``month, buyers``: the newest sketch of every month that has one."""
    _, known = history.latest_load(spark, path)
    found = spark.createDataFrame([], "month date, buyers binary")
    by_folder: dict[str, list[str]] = {}
    for month, own in known["months"].items():
        by_folder.setdefault(own["folder"], []).append(month)
    for folder, months in by_folder.items():
        found = found.unionByName(spark.read.schema(found.schema).parquet(folder).where(F.col("month").cast("string").isin(months)))
    return found


def estimate_periods(sketches: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Estimated distinct buyers of each calendar quarter and year that lies in the window as a whole."""
    months = sketches.sparkSession.range(1).select(F.explode(F.lit(config.months())).alias("month"))
    spans = months.select("month", F.explode(F.array(*(
        F.struct(F.lit(p).alias("period_type"), F.trunc("month", p).alias("period_start"), F.lit(n).alias("length"))
        for p, n in PERIODS.items()))).alias("span")).select("month", "span.*")
    return spans.join(sketches, "month", "left").groupBy("period_type", "period_start", "length").agg(
        F.count(F.lit(1)).alias("months"), F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("estimate")).where(
        "months = length").select("period_type", "period_start", F.coalesce("estimate", F.lit(0)).cast("bigint").alias("approx_customers"))


def period_buyer_estimates(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Brings the stored payments and sketches up to date, and estimates the buyers of each quarter and year."""
    log = f"{tables_dir.rstrip('/')}/transactions.parquet"
    payments, sketches = history.default_path(spark, log), place_for(spark, "buyer_sketches", log)
    history.load_history(spark, log, payments)
    refresh_sketches(spark, payments, sketches, config.success_status)
    return estimate_periods(read_sketches(spark, sketches), config)
