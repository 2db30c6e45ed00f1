"""Cohort revenue on a few rows whose result was worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from lifecyclekit.operators import cohorts


def test_revenue_per_cohort_and_month(spark):
    jan, feb, mar = date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)
    rows = [(1, jan, Decimal("10.10"), jan), (2, jan, Decimal("20.20"), jan), (1, mar, Decimal("5.00"), jan),
            (3, feb, Decimal("7.00"), feb)]
    months = spark.createDataFrame(
        rows, "customer_id long, report_month date, revenue decimal(38,2), first_purchase_month date")
    found = cohorts.cohort_revenue_matrix(months)
    assert dict(found.dtypes)["revenue"] == "double"
    assert sorted(map(tuple, found.collect())) == [
        (jan, 0, jan, 30.3, 2, 2, 15.15, 15.15),
        (jan, 2, mar, 5.0, 1, 2, 2.5, 17.65),
        (feb, 0, feb, 7.0, 1, 1, 7.0, 7.0),
    ]
