"""Customer lifecycle analytics on Spark.

From payments, registrations and a product catalogue, the library classifies
each month's buyers as new, retained or reactivated, and computes revenue,
transaction and buyer counts by segment, growth, shares, activation,
retention and reactivation rates, unit metrics, and breakdowns by platform and
product category, ending in a metrics-by-month report.
"""

from .config import DEFAULT_CONFIG, ReportConfig

__all__ = ["DEFAULT_CONFIG", "ReportConfig"]
