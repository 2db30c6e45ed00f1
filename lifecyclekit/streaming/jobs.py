"""Streaming jobs over the payments table.

Each job runs its stream over everything available (``availableNow``) and
returns the current result read from its change log. The checkpoint and log
live under the session's shared folder, keyed by the source and the job, so calling a job
again resumes its stream: files already processed are not read twice, and new
files are picked up.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions.expressions import gross_amount, month_bucket, sum_or_zero
from ..operators import breakdowns, lifecycle, metrics
from ..operators.filters import successful_transactions
from ..sources.storage import is_folder, list_files, list_names, place_for, publish_text, read_text, shared_dir
from ..sources.tables import TableSource
from .ledger import latest, payment_stream, read_log, run_to_log

TRANSACTIONS_FILE = "transactions.parquet"


class PaymentFiles(NamedTuple):
    """Where a stream finds its files, and the folder that keeps its state."""

    folder: str
    file_glob: str
    state: str


def payment_files(spark: SparkSession, tables_dir: str, job: str, incoming: str | None, file_glob: str | None,
                  state: str | None) -> PaymentFiles:
    """The files of ``incoming``, or else of the transactions table, one file or a folder of them.

    A table's files can be rewritten, merged or deleted. Its state therefore
    comes with a list of the files it was made from: while they are all as they
    were, new files are added to it; otherwise the stream starts afresh. Files
    of ``incoming`` are read once and may be cleared away afterwards.
    """
    if incoming:
        key = hashlib.sha1(incoming.rstrip("/").encode()).hexdigest()[:16]
        return PaymentFiles(incoming, file_glob or "*", state or f"{shared_dir(spark)}/streams/{job}/{key}")
    table = f"{tables_dir.rstrip('/')}/{TRANSACTIONS_FILE}"
    base = state or place_for(spark, f"streams/{job}", table)
    known = latest_files(spark, base)
    files = list_files(spark, table)
    if known is None or any(files.get(name) != was for name, was in known["files"].items()):
        known = {"files": {}, "state": f"{base}/{uuid.uuid4().hex}"}
    # Noted before the files are read, so that a run that stops is continued.
    if files != known["files"]:
        note_files(spark, base, files, known["state"])
    whole = is_folder(spark, table)
    return PaymentFiles(table if whole else tables_dir, file_glob or ("*" if whole else TRANSACTIONS_FILE), known["state"])


def latest_files(spark: SparkSession, base: str) -> dict | None:
    """The files that the state was made from, and its folder; None before the first run."""
    notes = [n for n in list_names(spark, f"{base}/files") if n.endswith(".json")]
    return json.loads(read_text(spark, f"{base}/files/{notes[-1]}")) if notes else None


def note_files(spark: SparkSession, base: str, files: dict, state: str) -> None:
    notes = [n for n in list_names(spark, f"{base}/files") if n.endswith(".json")]
    number = int(notes[-1].removesuffix(".json")) + 1 if notes else 1
    publish_text(spark, f"{base}/files/{number:08d}.json", json.dumps({"files": files, "state": state}))


def _sales(stream: DataFrame, config: ReportConfig) -> DataFrame:
    return successful_transactions(stream, config.success_status).select(
        "customer_id", "created_at", "marketplace_name",
        month_bucket("created_at").alias("report_month"), gross_amount().alias("amount"),
    )


# --- customer-month change log ----------------------------------------------------------------

_CUSTOMER_MONTH_LOG = "report_month DATE, customer_id STRING, revenue DECIMAL(38,2), n_txn BIGINT"


def customer_month_log(spark: SparkSession, files: PaymentFiles,
                       config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streams payments into running (month, customer) totals; returns their current values.

    Payments without a customer id keep one running row per month.
    """
    state = files.state
    stream = payment_stream(spark, files.folder, files.file_glob)
    aggregate = _sales(stream, config).groupBy("report_month", "customer_id").agg(
        sum_or_zero(F.col("amount")).cast("decimal(38,2)").alias("revenue"), F.count(F.lit(1)).alias("n_txn"))
    run_to_log(aggregate, f"{state}/log", f"{state}/checkpoint")
    log = read_log(spark, f"{state}/log", _CUSTOMER_MONTH_LOG)
    return latest(log, ["report_month", "customer_id"], ["revenue", "n_txn"])


def monthly_totals_from(activity: DataFrame) -> DataFrame:
    """Gross sales, transactions and distinct identified buyers per month."""
    return activity.groupBy("report_month").agg(
        sum_or_zero(F.col("revenue")).cast("double").alias("gross_sales"),
        F.sum("n_txn").cast("bigint").alias("txn_total"),
        F.count("customer_id").cast("bigint").alias("cust_total"),
    )


def streaming_monthly_totals(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG,
                             incoming: str | None = None, file_glob: str | None = None,
                             state: str | None = None) -> DataFrame:
    """Gross sales, transactions and buyers per calendar month, kept current over the stream.

    Payment files are read from ``incoming`` (default: the transactions table
    of ``tables_dir``), all of them unless ``file_glob`` names some; ``state`` holds checkpoint and log.
    """
    files = payment_files(spark, tables_dir, "customer_months", incoming, file_glob, state)
    return monthly_totals_from(customer_month_log(spark, files, config))


def streaming_segment_revenue(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG,
                              incoming: str | None = None, file_glob: str | None = None,
                              state: str | None = None) -> DataFrame:
    """Monthly revenue by lifecycle segment over the stream, registrations as a growing lookup.

    The stream keeps (month, customer) totals current; segments are derived
    from that table and the registrations as they are now, so a late payment
    that changes a customer's first purchase or prior-month activity also
    changes the segments of later months.
    """
    files = payment_files(spark, tables_dir, "customer_months", incoming, file_glob, state)
    activity = customer_month_log(spark, files, config)
    users = TableSource(spark, tables_dir).users()
    table = lifecycle.classify_activity(activity, users, config)
    ledger = metrics.report_ledger(table, lifecycle.signup_month(users), config)
    return ledger.select("report_month", *metrics.REVENUE_COLUMNS)


# --- first purchases --------------------------------------------------------------------------

def streaming_first_purchases(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG,
                              incoming: str | None = None, file_glob: str | None = None,
                              state: str | None = None) -> DataFrame:
    """Each customer's first successful purchase month, lowered by late rows as they arrive."""
    files = payment_files(spark, tables_dir, "first_purchases", incoming, file_glob, state)
    state = files.state
    stream = payment_stream(spark, files.folder, files.file_glob)
    firsts = (
        successful_transactions(stream, config.success_status)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.min("created_at").alias("first_at"))
    )
    run_to_log(firsts, f"{state}/log", f"{state}/checkpoint")
    log = read_log(spark, f"{state}/log", "customer_id STRING, first_at TIMESTAMP_NTZ")
    # A running minimum only decreases, so the smallest logged value is the current one.
    return log.groupBy("customer_id").agg(F.min("first_at").alias("first_at")).select(
        "customer_id", month_bucket("first_at").alias("first_purchase_month"))


# --- platform breakdown -----------------------------------------------------------------------

_PLATFORM_LOG = "report_month DATE, platform_label STRING, customer_id STRING, revenue DECIMAL(38,2), n_txn BIGINT"


def streaming_platform_breakdown(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG,
                                 incoming: str | None = None, file_glob: str | None = None,
                                 state: str | None = None) -> DataFrame:
    """Revenue, transactions and buyers per month and platform label over the stream (all months)."""
    files = payment_files(spark, tables_dir, "platform_breakdown", incoming, file_glob, state)
    state = files.state
    source = TableSource(spark, tables_dir)
    stream = payment_stream(spark, files.folder, files.file_glob)
    labelled = breakdowns.map_platform(_sales(stream, config), source.platform_labels(), config.other_label)
    aggregate = labelled.groupBy("report_month", "platform_label", "customer_id").agg(
        sum_or_zero(F.col("amount")).cast("decimal(38,2)").alias("revenue"), F.count(F.lit(1)).alias("n_txn"))
    run_to_log(aggregate, f"{state}/log", f"{state}/checkpoint")
    log = read_log(spark, f"{state}/log", _PLATFORM_LOG)
    current = latest(log, ["report_month", "platform_label", "customer_id"], ["revenue", "n_txn"])
    return current.groupBy("report_month", "platform_label").agg(
        sum_or_zero(F.col("revenue")).cast("double").alias("revenue"),
        F.sum("n_txn").cast("bigint").alias("transactions"),
        F.count("customer_id").cast("bigint").alias("customers"),
    )
