"""Runnable jobs: each function reads the input tables from a folder and
returns one result DataFrame.

``LifecycleRun`` wires the operators together once per run, so a job that
needs several results (the whole report, for instance) builds each
intermediate only once. With ``store=True`` the all-time lifecycle table is
written to the session's shared folder and read back, which cuts the lineage
and lets every consumer read it instead of recomputing it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions.expressions import gross_amount as gross_amount_expr
from ..functions.expressions import month_bucket as month_bucket_expr
from ..operators import approx, breakdowns, cohorts, filters, lifecycle, metrics, quality, timeseries
from ..sources.export import report_csv_export as write_csv
from ..sources.storage import latest_version, place_for, store_in_shared_dir, store_table, store_version
from ..sources.tables import TableSource
from . import report

RAW_TRANSACTION_COLUMNS = [
    "transaction_id", "customer_id", "created_at", "status", "total_price", "fees", "donation_amount",
    "marketplace_name", "variant_id",
]


class LifecycleRun:
    """The intermediate results of one report run over one set of tables."""

    def __init__(self, spark: SparkSession, tables: str | TableSource, config: ReportConfig = DEFAULT_CONFIG,
                 store: bool = False, lifecycle_path: str | None = None):
        """``tables`` is a folder of Parquet files or any other source, such as ``CatalogueSource``."""
        self.spark = spark
        self.source = TableSource(spark, tables) if isinstance(tables, str) else tables
        self.config = config
        self.store = store or lifecycle_path is not None
        self.lifecycle_path = lifecycle_path

    # inputs
    @cached_property
    def transactions(self) -> DataFrame:
        return self.source.transactions()

    @cached_property
    def window_transactions(self) -> DataFrame:
        """At least the payments of the report window; only its months are read where payments are stored by month."""
        return self.source.transactions(window=(self.config.start, self.config.end))

    @cached_property
    def transactions_with_id(self) -> DataFrame:
        return self.source.transactions(keep_id=True)

    @cached_property
    def raw_transactions(self) -> DataFrame:
        return self.source.raw("transactions").select(*RAW_TRANSACTION_COLUMNS)

    @cached_property
    def users(self) -> DataFrame:
        return self.source.users()

    @cached_property
    def products(self) -> DataFrame:
        return self.source.products()

    @cached_property
    def platform_labels(self) -> DataFrame:
        return self.source.platform_labels()

    @cached_property
    def category_labels(self) -> DataFrame:
        return self.source.category_labels()

    # lifecycle
    @cached_property
    def signups(self) -> DataFrame:
        return lifecycle.signup_month(self.users)

    @cached_property
    def lifecycle(self) -> DataFrame:
        """The all-time lifecycle table: read from ``lifecycle_path`` when given
        (as stored by ``customer_months``), else computed and, with ``store``,
        stored in the shared folder."""
        if self.lifecycle_path:
            return self.spark.read.parquet(self.lifecycle_path)
        table = lifecycle.lifecycle_months(self.transactions, self.users, self.config)
        return store_in_shared_dir(table, "lifecycle_months") if self.store else table

    @cached_property
    def customer_months(self) -> DataFrame:
        return self.lifecycle.where(F.col("customer_id").isNotNull()).withColumn(
            "revenue", F.col("revenue").cast("double"))

    @cached_property
    def first_purchases(self) -> DataFrame:
        return metrics.first_purchases_from(self.lifecycle)

    # monthly metrics
    @cached_property
    def ledger(self) -> DataFrame:
        ledger = metrics.report_ledger(self.lifecycle, self.signups, self.config)
        # One row per report month: when several results of a stored run read
        # it, keeping it in memory saves recomputing it from the stored table.
        return ledger.cache() if self.store else ledger

    @cached_property
    def core(self) -> DataFrame:
        return metrics.core_metrics(self.ledger)

    @cached_property
    def history(self) -> DataFrame:
        return timeseries.acquisition_history(self.signups, self.first_purchases)

    @cached_property
    def spine(self) -> DataFrame:
        return timeseries.month_spine(self.history)

    @cached_property
    def cumulative(self) -> DataFrame:
        return timeseries.cumulative_totals(self.spine)

    @cached_property
    def new_signups(self) -> DataFrame | None:
        """Registration rows per month when configured; None counts customers (from the ledger)."""
        if self.config.signup_count == "rows":
            return metrics.monthly_new_signups(self.users, self.signups, self.config)
        return None

    @cached_property
    def prev_cumulatives(self) -> DataFrame:
        return self.ledger.select("report_month", "cum_signups_prev_month", "cum_buyers_prev_month")

    @cached_property
    def monthly(self) -> DataFrame:
        return metrics.monthly_metrics(self.ledger, self.new_signups)

    # breakdowns
    @cached_property
    def platform_raw(self) -> DataFrame:
        return breakdowns.platform_raw_breakdown(self.window_transactions, self.config)

    @cached_property
    def category_raw(self) -> DataFrame:
        return breakdowns.category_raw_breakdown(self.window_transactions, self.products, self.config)

    @cached_property
    def platform_breakdown(self) -> DataFrame:
        return breakdowns.platform_breakdown(self.window_transactions, self.platform_labels, self.config)

    @cached_property
    def category_breakdown(self) -> DataFrame:
        return breakdowns.category_breakdown(self.window_transactions, self.products, self.category_labels, self.config)

    @cached_property
    def month_totals(self) -> DataFrame:
        """The month's overall revenue, transactions and buyers.

        When the lifecycle table is stored they come from the monthly metrics,
        which read it; otherwise from the window's payments directly.
        """
        if self.store:
            return self.core.select(
                "report_month", F.col("gross_sales").alias("month_revenue"),
                F.col("txn_total").alias("month_transactions"), F.col("cust_total").alias("month_customers"))
        return breakdowns.month_totals(breakdowns.window_sales(self.window_transactions, self.config))

    @cached_property
    def platform_report(self) -> DataFrame:
        return breakdowns.breakdown_report(self.platform_breakdown, self.month_totals, "platform_label",
                                           self.config.share_digits)

    @cached_property
    def category_report(self) -> DataFrame:
        return breakdowns.breakdown_report(self.category_breakdown, self.month_totals, "category_label",
                                           self.config.share_digits)

    @cached_property
    def labels(self) -> DataFrame:
        return breakdowns.tracked_labels(self.platform_labels, self.category_labels, self.config.other_label)

    # report
    @cached_property
    def metric_rows(self) -> DataFrame:
        return report.metric_rows(self.monthly, self.config)

    @cached_property
    def breakdown_rows(self) -> DataFrame:
        return report.breakdown_rows(self.platform_report, self.category_report, self.labels, self.config)

    @cached_property
    def report_long(self) -> DataFrame:
        return report.report_long(self.metric_rows, self.breakdown_rows)

    @cached_property
    def report_months(self) -> list:
        """Report months with sales, in order (one row per month reaches the driver)."""
        return [r[0] for r in self.core.select("report_month").orderBy("report_month").collect()]

    @cached_property
    def report_wide(self) -> DataFrame:
        return report.report_wide(self.report_long, self.report_months)


def _run(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG, store: bool = False) -> LifecycleRun:
    return LifecycleRun(spark, tables_dir, config, store)


# --- sources and filters ----------------------------------------------------------------------

def scan_transactions(spark, tables_dir, config=DEFAULT_CONFIG):
    """The eight report columns of the payments table, money as decimals."""
    return _run(spark, tables_dir, config).transactions


def scan_users(spark, tables_dir, config=DEFAULT_CONFIG):
    """Every registration row with the declared schema."""
    return _run(spark, tables_dir, config).users


def scan_products(spark, tables_dir, config=DEFAULT_CONFIG):
    """The variant-to-category catalogue with the declared schema, repeated variants kept."""
    return _run(spark, tables_dir, config).products


def successful_transactions(spark, tables_dir, config=DEFAULT_CONFIG):
    """Payments whose status is exactly the success status, columns unchanged."""
    return filters.successful_transactions(_run(spark, tables_dir, config).raw_transactions, config.success_status)


def report_window(spark, tables_dir, config=DEFAULT_CONFIG):
    """Payments made inside the report window, columns unchanged."""
    return filters.report_window(
        _run(spark, tables_dir, config).source.payments(config.start, config.end).select(*RAW_TRANSACTION_COLUMNS), config)


def lookback_window(spark, tables_dir, config=DEFAULT_CONFIG):
    """Payments inside the window widened by a month on each side, columns unchanged."""
    return filters.lookback_window(
        _run(spark, tables_dir, config).source.payments(config.lookback_start, config.lookback_end).select(
            *RAW_TRANSACTION_COLUMNS), config)


def gross_amount(spark, tables_dir, config=DEFAULT_CONFIG):
    """Every payment with its gross amount (price + fees + donation)."""
    txn = _run(spark, tables_dir, config).transactions_with_id
    return txn.select("transaction_id", "customer_id", "created_at", gross_amount_expr().cast("double").alias("amount"))


def month_bucket(spark, tables_dir, config=DEFAULT_CONFIG):
    """Every payment with the first day of its calendar month."""
    txn = _run(spark, tables_dir, config).transactions_with_id
    return txn.select("transaction_id", "created_at", month_bucket_expr("created_at").alias("report_month"))


def map_platform(spark, tables_dir, config=DEFAULT_CONFIG):
    """Display label of every raw marketplace name seen in payments."""
    run = _run(spark, tables_dir, config)
    names = run.transactions.select("marketplace_name").distinct()
    return breakdowns.map_platform(names, run.platform_labels, config.other_label).select(
        "marketplace_name", "platform_label")


def map_category(spark, tables_dir, config=DEFAULT_CONFIG):
    """Display label of every raw category of the catalogue."""
    run = _run(spark, tables_dir, config)
    values = run.products.select("transformed_category").distinct()
    return breakdowns.map_category(values, run.category_labels, config.other_label, "transformed_category").select(
        "transformed_category", "category_label")


def attach_category(spark, tables_dir, config=DEFAULT_CONFIG):
    """Raw category of each successful window payment, one row per catalogue match."""
    run = _run(spark, tables_dir, config)
    payments = run.source.transactions(keep_id=True, window=(config.start, config.end))
    rows = filters.successful_transactions(filters.report_window(payments, config),
                                           config.success_status).select("transaction_id", "variant_id")
    return breakdowns.attach_category(rows, run.products).select("transaction_id", "variant_id", "category_raw")


def tracked_labels(spark, tables_dir, config=DEFAULT_CONFIG):
    """The labels the report prints per dimension, with their display order."""
    return _run(spark, tables_dir, config).labels


# --- lifecycle --------------------------------------------------------------------------------

def first_purchase_month(spark, tables_dir, config=DEFAULT_CONFIG):
    """Each customer's earliest month with a successful purchase."""
    return lifecycle.first_purchase_month(_run(spark, tables_dir, config).transactions, config)


def signup_month(spark, tables_dir, config=DEFAULT_CONFIG):
    """Each registered customer's earliest registration month."""
    return _run(spark, tables_dir, config).signups


def active_customer_months(spark, tables_dir, config=DEFAULT_CONFIG):
    """Distinct customer-months with a sale, with gross amount and transaction count."""
    return lifecycle.active_customer_months(_run(spark, tables_dir, config).transactions, config)


def bought_prev_month(spark, tables_dir, config=DEFAULT_CONFIG):
    """For each active customer-month, whether the customer bought in the month before."""
    return lifecycle.bought_prev_month(_run(spark, tables_dir, config).transactions, config)


def classify_segments(spark, tables_dir, config=DEFAULT_CONFIG):
    """Lifecycle segment of every identified buyer in every report month."""
    run = _run(spark, tables_dir, config)
    return lifecycle.classify_segments(run.transactions, run.users, config)


def enrich_transactions(spark, tables_dir, config=DEFAULT_CONFIG):
    """Each successful payment of the widened window with its customer's milestones."""
    run = _run(spark, tables_dir, config)
    return lifecycle.enrich_transactions(run.transactions_with_id, run.users, config)


def signup_first_purchase(spark, tables_dir, config=DEFAULT_CONFIG):
    """Each registered customer's signup month with the first purchase month, if any."""
    run = _run(spark, tables_dir, config)
    return lifecycle.signup_first_purchase(run.users, run.transactions, config)


def customer_months(spark, tables_dir, config=DEFAULT_CONFIG, table_path: str | None = None):
    """The all-time lifecycle table, stored for reuse, one row per buyer and active month.

    Without ``table_path``, a new folder, it becomes the newest version that
    ``stored_customer_months`` finds for these tables. It also keeps one row
    per month for payments without a customer id, so the monthly metrics and
    the report can read it instead of computing it again: pass its path as
    ``lifecycle_path``. The returned rows are the identified buyers only.
    """
    run = _run(spark, tables_dir, config)
    table = lifecycle.lifecycle_months(run.transactions, run.users, config)
    stored = store_table(table, table_path) if table_path else store_version(table, place_for(spark, "customer_months", tables_dir))
    return stored.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "report_month", F.col("revenue").cast("double").alias("revenue"), "n_txn",
        "first_purchase_month", "signup_month", "bought_prev_month", "segment")


def stored_customer_months(spark, tables_dir) -> str | None:
    """The path of the lifecycle table that ``customer_months`` stored last for these tables, or None."""
    return latest_version(spark, place_for(spark, "customer_months", tables_dir))


def cohort_retention_matrix(spark, tables_dir, config=DEFAULT_CONFIG):
    """Active customers per first-purchase cohort and months since the first purchase."""
    run = _run(spark, tables_dir, config)
    return cohorts.cohort_retention_matrix(lifecycle.customer_months(run.transactions, run.users, config))


def cohort_revenue_matrix(spark, tables_dir, config=DEFAULT_CONFIG):
    """Revenue per first-purchase cohort and months since the first purchase."""
    run = _run(spark, tables_dir, config)
    months = lifecycle.lifecycle_months(run.transactions, run.users, config, include_unidentified=False)
    return cohorts.cohort_revenue_matrix(months)  # revenue is still decimal here, so sums are exact


def segment_transitions(spark, tables_dir, config=DEFAULT_CONFIG):
    """Customers moving between segments from month M-1 to each report month M."""
    run = _run(spark, tables_dir, config)
    moves = cohorts.segment_transitions(lifecycle.customer_months(run.transactions, run.users, config))
    return lifecycle.in_report_months(moves, config)


# --- monthly metrics --------------------------------------------------------------------------

def core_metrics(spark, tables_dir, config=DEFAULT_CONFIG, lifecycle_path: str | None = None):
    """Per report month, the 23 segment aggregates and the two prior-month bases.

    ``lifecycle_path`` reads a lifecycle table stored by ``customer_months``.
    """
    return LifecycleRun(spark, tables_dir, config, lifecycle_path=lifecycle_path).core


def revenue_by_segment(spark, tables_dir, config=DEFAULT_CONFIG):
    """Per report month, gross sales and revenue by segment."""
    return core_metrics(spark, tables_dir, config).select("report_month", *metrics.REVENUE_COLUMNS)


def transactions_by_segment(spark, tables_dir, config=DEFAULT_CONFIG):
    """Per report month, successful transactions in total and by segment."""
    return core_metrics(spark, tables_dir, config).select("report_month", *metrics.TRANSACTION_COLUMNS)


def customers_by_segment(spark, tables_dir, config=DEFAULT_CONFIG):
    """Per report month, exact distinct buyers in total and by segment."""
    return core_metrics(spark, tables_dir, config).select(
        "report_month", "cust_total", *[c for c in metrics.CUSTOMER_COLUMNS if c != "cust_total"])


def attach_prev_month_bases(spark, tables_dir, config=DEFAULT_CONFIG):
    """Per report month, the buyers and unconverted signups of the month before."""
    return metrics.attach_prev_month_bases(core_metrics(spark, tables_dir, config))


def prev_month_buyers(spark, tables_dir, config=DEFAULT_CONFIG):
    """Distinct buyers of every month, keyed to the following month."""
    run = _run(spark, tables_dir, config)
    return metrics.prev_month_buyers(lifecycle.customer_month_activity(run.transactions, config))


def prev_month_non_buyers(spark, tables_dir, config=DEFAULT_CONFIG):
    """Signups of every month who had not bought by its end, keyed to the following month."""
    run = _run(spark, tables_dir, config)
    return metrics.prev_month_non_buyers(run.signups, lifecycle.first_purchase_month(run.transactions, config))


def monthly_signup_rows(spark, tables_dir, config=DEFAULT_CONFIG):
    """Registration rows per month inside the window."""
    return timeseries.monthly_signup_rows(_run(spark, tables_dir, config).users, config)


def monthly_signups(spark, tables_dir, config=DEFAULT_CONFIG):
    """Customers per month of first registration, all time."""
    return timeseries.monthly_signups(_run(spark, tables_dir, config).signups)


def monthly_first_buyers(spark, tables_dir, config=DEFAULT_CONFIG):
    """Customers per month of first purchase, all time."""
    run = _run(spark, tables_dir, config)
    return timeseries.monthly_first_buyers(lifecycle.first_purchase_month(run.transactions, config))


def acquisition_history(spark, tables_dir, config=DEFAULT_CONFIG):
    """Both acquisition series (signups, first buyers) tagged by type."""
    run = _run(spark, tables_dir, config)
    return timeseries.acquisition_history(run.signups, lifecycle.first_purchase_month(run.transactions, config))


def chronological_order(spark, tables_dir, config=DEFAULT_CONFIG):
    """Acquisition history in reporting order with a position column."""
    return timeseries.chronological_order(acquisition_history(spark, tables_dir, config))


def month_spine(spark, tables_dir, config=DEFAULT_CONFIG):
    """Every month of the history with signups and first buyers, gaps filled with zero."""
    return timeseries.month_spine(acquisition_history(spark, tables_dir, config))


def cumulative_totals(spark, tables_dir, config=DEFAULT_CONFIG):
    """Running totals of signed-up customers and of customers who have bought."""
    return timeseries.cumulative_totals(month_spine(spark, tables_dir, config))


def attach_signups(spark, tables_dir, config=DEFAULT_CONFIG):
    """Per report month, the customers who first registered in it."""
    return _monthly_columns(spark, tables_dir, config, ["total_new_signups"])


def prev_month_cumulatives(spark, tables_dir, config=DEFAULT_CONFIG):
    """Per report month, cumulative signups and first buyers at the end of the month before."""
    return _run(spark, tables_dir, config).prev_cumulatives


def monthly_metrics(spark, tables_dir, config=DEFAULT_CONFIG, lifecycle_path: str | None = None):
    """Core metrics widened with signups, growth, shares, rates, cumulative bases and unit metrics.

    ``lifecycle_path`` reads a lifecycle table stored by ``customer_months``.
    """
    return LifecycleRun(spark, tables_dir, config, lifecycle_path=lifecycle_path).monthly


def _monthly_columns(spark, tables_dir, config, columns):
    return _run(spark, tables_dir, config).monthly.select("report_month", *columns)


def mom_growth(spark, tables_dir, config=DEFAULT_CONFIG):
    """Month-over-month growth of gross sales and transactions."""
    core = _run(spark, tables_dir, config).core.select("report_month", "gross_sales", "txn_total")
    return metrics.with_growth(core, ["gross_sales", "txn_total"]).select(
        "report_month", "gross_sales", "gross_sales_mom", "txn_total", "txn_total_mom")


def segment_shares(spark, tables_dir, config=DEFAULT_CONFIG):
    """The eighteen segment shares of revenue, buyers and transactions."""
    core = _run(spark, tables_dir, config).core
    from ..functions.expressions import share
    return core.select("report_month", *[share(a, b).alias(f"{a}_pct") for a, b in metrics.SHARE_SOURCES])


def activation_rate(spark, tables_dir, config=DEFAULT_CONFIG):
    """Share of the month's new registrants who bought in the same month."""
    return _monthly_columns(spark, tables_dir, config, ["cust_new_same_month", "total_new_signups", "activation_rate"])


def cumulative_non_buyers(spark, tables_dir, config=DEFAULT_CONFIG):
    """Registered customers minus customers who had bought, at the end of the month before."""
    return _monthly_columns(spark, tables_dir, config, ["cumulative_non_buyers"])


def harvesting_activation_rate(spark, tables_dir, config=DEFAULT_CONFIG):
    """Share of earlier registrants without a purchase who first bought this month."""
    return _monthly_columns(spark, tables_dir, config, ["harvesting_activation_rate"])


def new_user_share(spark, tables_dir, config=DEFAULT_CONFIG):
    """Share of the month's buyers who are new."""
    return _monthly_columns(spark, tables_dir, config, ["new_user_share"])


def retention_rate(spark, tables_dir, config=DEFAULT_CONFIG):
    """Share of last month's buyers who bought again."""
    return _monthly_columns(spark, tables_dir, config, ["retention_rate"])


def reactivation_rate(spark, tables_dir, config=DEFAULT_CONFIG):
    """Share of earlier buyers idle last month who came back."""
    return _monthly_columns(spark, tables_dir, config, ["reactivation_rate"])


def transactions_per_customer(spark, tables_dir, config=DEFAULT_CONFIG):
    """Transactions per buyer for six customer groups."""
    return _monthly_columns(spark, tables_dir, config, [f"tpc_{g}" for g in metrics.UNIT_GROUPS])


def revenue_per_user(spark, tables_dir, config=DEFAULT_CONFIG):
    """Revenue per buyer for six customer groups, in whole currency units."""
    return _monthly_columns(spark, tables_dir, config, [f"rpu_{g}" for g in metrics.UNIT_GROUPS])


def first_last_months(spark, tables_dir, config=DEFAULT_CONFIG, n: int = 3):
    """The first and last ``n`` report months of gross sales."""
    core = _run(spark, tables_dir, config).core.select("report_month", "gross_sales")
    first = core.select(F.lit("first").alias("end"), F.row_number().over(Window.orderBy("report_month")).alias("rank"),
                        "report_month", "gross_sales")
    last = core.select(F.lit("last").alias("end"),
                       F.row_number().over(Window.orderBy(F.col("report_month").desc())).alias("rank"),
                       "report_month", "gross_sales")
    return first.unionByName(last).where(F.col("rank") <= n).select(
        "end", F.col("rank").cast("int").alias("rank"), "report_month", "gross_sales")


# --- breakdowns -------------------------------------------------------------------------------

def platform_raw_breakdown(spark, tables_dir, config=DEFAULT_CONFIG):
    """Measures per month and raw marketplace name."""
    return _run(spark, tables_dir, config).platform_raw


def category_raw_breakdown(spark, tables_dir, config=DEFAULT_CONFIG):
    """Measures per month and raw category, through the catalogue."""
    return _run(spark, tables_dir, config).category_raw


def platform_breakdown(spark, tables_dir, config=DEFAULT_CONFIG):
    """Measures per month and platform label."""
    return _run(spark, tables_dir, config).platform_breakdown


def category_breakdown(spark, tables_dir, config=DEFAULT_CONFIG):
    """Measures per month and category label."""
    return _run(spark, tables_dir, config).category_breakdown


def platform_breakdown_report(spark, tables_dir, config=DEFAULT_CONFIG):
    """Platform label measures with their growth and share of the month."""
    return _run(spark, tables_dir, config).platform_report


def category_breakdown_report(spark, tables_dir, config=DEFAULT_CONFIG):
    """Category label measures with their growth and share of the month."""
    return _run(spark, tables_dir, config).category_report


def platform_segment_breakdown(spark, tables_dir, config=DEFAULT_CONFIG):
    """Revenue, transactions and buyers per month, platform label and lifecycle segment."""
    run = _run(spark, tables_dir, config)
    segments = lifecycle.in_report_months(
        lifecycle.lifecycle_months(run.transactions, run.users, config, include_unidentified=False), config)
    return breakdowns.platform_segment_breakdown(run.window_transactions, run.platform_labels, segments, config)


def category_segment_breakdown(spark, tables_dir, config=DEFAULT_CONFIG):
    """Revenue, transactions and buyers per month, category label and lifecycle segment."""
    run = _run(spark, tables_dir, config)
    segments = lifecycle.in_report_months(
        lifecycle.lifecycle_months(run.transactions, run.users, config, include_unidentified=False), config)
    return breakdowns.category_segment_breakdown(run.window_transactions, run.products, run.category_labels, segments, config)


def breakdown_growth(spark, tables_dir, config=DEFAULT_CONFIG):
    """Growth of each platform label's measures against the month before."""
    growth = breakdowns.breakdown_growth(_run(spark, tables_dir, config).platform_breakdown, "platform_label")
    return growth.select("report_month", "platform_label", "revenue_mom", "transactions_mom", "customers_mom")


def attach_month_totals(spark, tables_dir, config=DEFAULT_CONFIG):
    """Platform breakdown rows with the month's overall totals."""
    run = _run(spark, tables_dir, config)
    return breakdowns.attach_month_totals(run.platform_breakdown, run.month_totals).select(
        "report_month", "platform_label", "revenue", "month_revenue", "month_transactions", "month_customers")


def breakdown_share(spark, tables_dir, config=DEFAULT_CONFIG):
    """Each category label's share of the month's totals."""
    return _run(spark, tables_dir, config).category_report.select(
        "report_month", "category_label", "revenue_share", "transactions_share", "customers_share")


# --- report -----------------------------------------------------------------------------------

def month_labels(spark, tables_dir, config=DEFAULT_CONFIG):
    """Each report month with sales and its column heading in the report (``Jan-24``)."""
    months = _run(spark, tables_dir, config).core.select("report_month")
    return months.select("report_month", report.month_label("report_month").alias("month_label"))


def metric_rows(spark, tables_dir, config=DEFAULT_CONFIG):
    """The printed monthly metrics as labelled report rows."""
    return _run(spark, tables_dir, config, store=True).metric_rows


def breakdown_rows(spark, tables_dir, config=DEFAULT_CONFIG):
    """Value, growth and share rows of every printed platform and category label."""
    return _run(spark, tables_dir, config).breakdown_rows


def report_long(spark, tables_dir, config=DEFAULT_CONFIG):
    """Every report line and month in print order."""
    return _run(spark, tables_dir, config, store=True).report_long


def report_wide(spark, tables_dir, config=DEFAULT_CONFIG):
    """The report with one column per month."""
    return _run(spark, tables_dir, config, store=True).report_wide


# --- checks and estimates ---------------------------------------------------------------------

def dimension_values(spark, tables_dir, config=DEFAULT_CONFIG):
    """Distinct raw platform and category values of the window, for checking the label maps."""
    run = _run(spark, tables_dir, config)
    return quality.dimension_values(run.platform_raw, run.category_raw)


def unmapped_platforms(spark, tables_dir, config=DEFAULT_CONFIG):
    """Raw marketplace names of the window that no platform label covers."""
    run = _run(spark, tables_dir, config)
    return quality.unmapped_platforms(run.platform_raw, run.platform_labels)


def unmapped_categories(spark, tables_dir, config=DEFAULT_CONFIG):
    """Raw categories of the window that no category label covers."""
    run = _run(spark, tables_dir, config)
    return quality.unmapped_categories(run.category_raw, run.category_labels)


def null_category_rows(spark, tables_dir, config=DEFAULT_CONFIG):
    """Aggregated category rows without a category, and their transactions."""
    return quality.null_category_rows(_run(spark, tables_dir, config).category_raw)


def result_coverage(spark, tables_dir, config=DEFAULT_CONFIG):
    """Size and month range of each intermediate result, and the latest cumulative totals."""
    run = _run(spark, tables_dir, config, store=True)
    return quality.result_coverage(
        run.core, timeseries.monthly_signup_rows(run.users, config), run.platform_raw, run.category_raw,
        run.history, run.cumulative)


def approx_monthly_buyers(spark, tables_dir, config=DEFAULT_CONFIG):
    """Estimated distinct buyers per report month."""
    return approx.approx_monthly_buyers(_run(spark, tables_dir, config).window_transactions, config)


def approx_platform_buyers(spark, tables_dir, config=DEFAULT_CONFIG):
    """Exact revenue and transactions with estimated buyers per month and platform label."""
    run = _run(spark, tables_dir, config)
    return approx.approx_platform_buyers(run.window_transactions, run.platform_labels, config)


def approx_category_buyers(spark, tables_dir, config=DEFAULT_CONFIG):
    """Exact revenue and transactions with estimated buyers per month and category label."""
    run = _run(spark, tables_dir, config)
    return approx.approx_category_buyers(run.window_transactions, run.products, run.category_labels, config)


def approx_segment_buyers(spark, tables_dir, config=DEFAULT_CONFIG):
    """Estimated distinct buyers per report month, in total and by segment."""
    return approx.approx_segment_buyers(_run(spark, tables_dir, config).lifecycle, config)


# --- whole report -----------------------------------------------------------------------------

REPORT_FILE = "lifecycle_report.csv"


def report_path(spark: SparkSession, tables: str) -> str:
    """Where the report on these tables is written unless another path is given; each run replaces the file."""
    return f"{place_for(spark, 'reports', tables)}/{REPORT_FILE}"


def monthly_lifecycle_report(spark, tables_dir, config=DEFAULT_CONFIG, output_path: str | None = None,
                             lifecycle_path: str | None = None):
    """The whole monthly job: lifecycle metrics and breakdowns written as the wide CSV report.

    Returns the wide report as written. Without ``output_path`` the file goes
    to ``report_path`` in the session's shared folder. ``lifecycle_path``
    reuses a lifecycle table stored by ``customer_months``.
    """
    run = LifecycleRun(spark, tables_dir, config, store=True, lifecycle_path=lifecycle_path)
    wide = store_in_shared_dir(run.report_wide, "report_wide")
    write_csv(wide, output_path or report_path(spark, tables_dir))
    return wide


def report_csv_export(spark, tables_dir, config=DEFAULT_CONFIG, output_path: str | None = None):
    """Writes the wide report as one CSV and returns the file read back as text columns."""
    run = _run(spark, tables_dir, config, store=True)
    path = write_csv(run.report_wide, output_path or report_path(spark, tables_dir))
    return spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).csv(path)
