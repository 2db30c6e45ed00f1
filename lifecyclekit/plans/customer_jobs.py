"""Runnable jobs on payments and customers beyond the monthly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_CONFIG, ReportConfig
from ..operators import acquisition, activity, bridge, campaigns, payments, quality
from ..sources import history
from ..sources.export import report_csv_export as write_csv
from ..sources.storage import place_for, store_version
from ..sources.tables import CatalogueSource
from .jobs import RAW_TRANSACTION_COLUMNS, LifecycleRun, report_path


def monthly_history_load(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG,
                         table_path: str | None = None) -> DataFrame:
    """Brings the payment log stored by month up to date, and returns what each month holds.

    Once stored, jobs on these tables read only the months of their window.
    """
    log = f"{tables_dir.rstrip('/')}/transactions.parquet"
    path = table_path or place_for(spark, history.FOLDER, log)
    history.load_history(spark, log, path)
    return history.inventory(history.read_history(spark, path), config.success_status)


def payment_ledger(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per payment, without replayed and superseded rows.

    Rows of payments that contradict themselves are left out. They are stored as
    the newest version of the table at ``quarantine_path``.
    """
    log = LifecycleRun(spark, tables_dir, config).raw_transactions.select(*RAW_TRANSACTION_COLUMNS)
    settled, contradictory = payments.settled_and_contradictory(log)
    store_version(contradictory, quarantine_path(spark, tables_dir))
    return settled


def quarantine_path(spark: SparkSession, tables_dir: str) -> str:
    return place_for(spark, "contradictory_payments", tables_dir)


def audited_monthly_report(spark: SparkSession, database: str, config: ReportConfig = DEFAULT_CONFIG,
                           output_path: str | None = None) -> DataFrame:
    """The monthly report on tables of a catalogue database, and the sales that its label tables miss.

    The CSV report replaces the one of the run before, at ``output_path`` or
    else ``report_path``. The returned rows are stored beside it, as the newest
    version of the table at ``<report>.unlabelled``.
    """
    run = LifecycleRun(spark, CatalogueSource(spark, database), config, store=True)
    path = write_csv(run.report_wide, output_path or report_path(spark, database))
    missed = quality.unlabelled_sales(run.window_transactions, run.products, run.platform_labels, run.category_labels, config)
    return store_version(missed, f"{path}.unlabelled")


def registration_gap(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-time buyers per month by how their registration matches."""
    run = LifecycleRun(spark, tables_dir, config)
    return acquisition.registration_gap(run.transactions, run.users, config)


def signup_conversion_curve(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The share of each month's signups who have bought after 0, 1, 2 and more months."""
    run = LifecycleRun(spark, tables_dir, config)
    return acquisition.signup_conversion_curve(run.transactions, run.users, config)


def dormant_customers(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Registered customers who never bought and buyers who stopped, with their history."""
    run = LifecycleRun(spark, tables_dir, config)
    return acquisition.dormant_customers(run.transactions, run.users, config)


def revenue_bridge(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """What new, returning, growing, shrinking and lost customers changed in each month's revenue."""
    return bridge.revenue_bridge(LifecycleRun(spark, tables_dir, config).transactions, config)


def next_month_buyer_scores(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every earlier buyer's chance of buying in the month after the window."""
    return campaigns.next_month_buyer_scores(LifecycleRun(spark, tables_dir, config).transactions, config)


def category_cross_sell(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which product categories the same customers buy."""
    run = LifecycleRun(spark, tables_dir, config)
    return campaigns.category_cross_sell(run.window_transactions, run.products, run.category_labels, config)


def customer_value_forecast(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every earlier buyer's expected revenue in the quarter after the window."""
    return campaigns.customer_value_forecast(LifecycleRun(spark, tables_dir, config).transactions, config)


def rolling_active_buyers(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active buyers of the last day, week and 30 days, for every day."""
    return activity.rolling_active_buyers(LifecycleRun(spark, tables_dir, config).transactions, config)


def acquisition_value(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which platforms bring in customers that buy again, and their revenue in the first year."""
    run = LifecycleRun(spark, tables_dir, config)
    return acquisition.acquisition_value(run.transactions, run.platform_labels, config)


def failed_payment_outcomes(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """What buyers do after a failed payment, per month and platform."""
    run = LifecycleRun(spark, tables_dir, config)
    return payments.failed_payment_outcomes(run.transactions, run.platform_labels, config)
