"""Re-running the monthly metrics into a stored table.

The stored table keeps one row per report month. A run recomputes the
monthly metrics from the current input tables, compares them with the stored
values and records only the months that changed (new late rows, for
instance), together with months that no longer have sales.

The table is append-only, with one folder of rows per run and a commit marker
written after the rows: the current value of a month is its row from the
latest committed run. Nothing is ever overwritten or deleted, so

* a run that changes nothing writes nothing and leaves the table as it was;
* a run that stops before its marker leaves no visible trace, and running
  again recomputes and commits the changes;
* readers always see a complete, committed state.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..sources.storage import list_names, shared_dir, write_marker
from .jobs import LifecycleRun

STORED_COLUMNS = ["report_month", "gross_sales", "txn_total", "cust_total", "prev_month_total_buyers"]
_SCHEMA = ("report_month DATE, gross_sales DOUBLE, txn_total BIGINT, cust_total BIGINT, "
           "prev_month_total_buyers BIGINT, removed BOOLEAN, seq BIGINT")


def _committed(spark: SparkSession, table_path: str) -> list[tuple[int, str]]:
    """(sequence, run id) of every committed run, in commit order."""
    out = []
    for name in list_names(spark, f"{table_path}/_commits"):
        seq, _, run_id = name.partition("-")
        if seq.isdigit() and run_id:
            out.append((int(seq), run_id))
    return sorted(out)


def read_monthly_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored monthly table as of its latest committed run."""
    runs = _committed(spark, table_path)
    if not runs:
        return spark.createDataFrame([], _SCHEMA).select(*STORED_COLUMNS)
    rows = spark.read.schema(_SCHEMA).parquet(*[f"{table_path}/runs/{run_id}" for _, run_id in runs])
    newest = F.max_by(F.struct(*STORED_COLUMNS[1:], "removed"), "seq").alias("v")
    current = rows.groupBy("report_month").agg(newest)
    return current.where(~F.col("v.removed")).select("report_month", *[F.col(f"v.{c}").alias(c) for c in STORED_COLUMNS[1:]])


def changed_months(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Months whose fresh values differ from the stored ones, or that disappeared."""
    f = fresh.select(*[F.col(c).alias(f"f_{c}") for c in STORED_COLUMNS])
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in STORED_COLUMNS])
    joined = f.join(s, F.col("f_report_month") == F.col("s_report_month"), "full_outer")
    same = None
    for c in STORED_COLUMNS[1:]:
        eq = F.col(f"f_{c}").eqNullSafe(F.col(f"s_{c}"))
        same = eq if same is None else same & eq
    removed = F.col("f_report_month").isNull()
    return joined.where(removed | ~same).select(
        F.coalesce("f_report_month", "s_report_month").alias("report_month"),
        *[F.col(f"f_{c}").alias(c) for c in STORED_COLUMNS[1:]],
        removed.alias("removed"),
    )


def refresh_monthly_table(fresh: DataFrame, table_path: str) -> int:
    """Records the months of ``fresh`` that differ from the stored table; returns how many."""
    spark = fresh.sparkSession
    runs = _committed(spark, table_path)
    seq = runs[-1][0] + 1 if runs else 1
    changes = changed_months(fresh.select(*STORED_COLUMNS), read_monthly_table(spark, table_path))
    # One row per changed month: small, so it is cached to count and write it once.
    changes = changes.withColumn("seq", F.lit(seq).cast("bigint")).cache()
    try:
        n = changes.count()
        if n:
            run_id = uuid.uuid4().hex
            changes.coalesce(1).write.mode("errorifexists").parquet(f"{table_path}/runs/{run_id}")
            write_marker(spark, f"{table_path}/_commits/{seq:012d}-{run_id}")
    finally:
        changes.unpersist()
    return n


def monthly_table_path(spark: SparkSession, tables_dir: str) -> str:
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/monthly_metrics_table/{key}"


def monthly_metrics_rerun(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG,
                          table_path: str | None = None) -> DataFrame:
    """Brings the stored monthly table up to date with the input tables and returns it."""
    table_path = table_path or monthly_table_path(spark, tables_dir)
    fresh = LifecycleRun(spark, tables_dir, config).core.select(*STORED_COLUMNS)
    refresh_monthly_table(fresh, table_path)
    return read_monthly_table(spark, table_path)
