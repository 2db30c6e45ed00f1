"""Row filters: successful payments and the report window.

Filters compare the raw ``created_at`` column with literal bounds, which
Catalyst pushes into the Parquet scan; a filter on the derived month would not
reach the scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig, add_months
from ..functions.expressions import ts_lit


def successful_transactions(df: DataFrame, status: str = DEFAULT_CONFIG.success_status) -> DataFrame:
    """Rows whose status equals ``status`` exactly; case and white space matter."""
    return df.where(F.col("status") == F.lit(status))


def _check_bounds(start: date, end: date) -> None:
    # ReportConfig validates month starts and order.
    ReportConfig(start=start, end=end)


def time_range(df: DataFrame, column: str, start: date, end: date) -> DataFrame:
    """Rows with ``start <= column < end`` on the wall-clock value."""
    return df.where((F.col(column) >= ts_lit(start)) & (F.col(column) < ts_lit(end)))


def report_window(df: DataFrame, config: ReportConfig = DEFAULT_CONFIG, column: str = "created_at") -> DataFrame:
    """Rows made inside the report window, start included and end excluded."""
    _check_bounds(config.start, config.end)
    return time_range(df, column, config.start, config.end)


def lookback_window(df: DataFrame, config: ReportConfig = DEFAULT_CONFIG, column: str = "created_at") -> DataFrame:
    """Rows in the report window widened by one calendar month on each side."""
    _check_bounds(config.start, config.end)
    return time_range(df, column, add_months(config.start, -1), add_months(config.end, 1))
