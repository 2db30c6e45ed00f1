"""A small hand-built history with expected values worked out by hand.

Window January to March 2024. Customers (made-up ids for the test):
A signs up and buys in January (new, same month), B signs up in December and
buys on 1 January (new, previous month), C signed up long ago and first buys
in January (harvested), D and H bought before (retained / reactivated), E buys
without registering and F registers after buying (both unknown), G only fails.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from helpers import by_month, txn, write_tables
from lifecyclekit.config import ReportConfig
from lifecyclekit.plans import jobs

CONFIG = ReportConfig(start=date(2024, 1, 1), end=date(2024, 4, 1))
JAN, FEB, MAR = date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)

USERS = [
    ("A", "2024-01-05"), ("B", "2023-12-20"), ("C", "2023-06-01"), ("D", "2023-10-10"), ("F", "2024-03-15"),
    ("G", "2024-01-09"), ("G", "2024-02-02"), ("H", "2023-11-11"), ("I", "2023-09-01"),
]
PRODUCTS = [(1, "cat-00", "one"), (2, "cat-01", "two"), (3, "cat-14", "three"), (4, None, "four")]
TRANSACTIONS = [
    txn("D", "2023-10-12", 50, platform="mp-07", variant=1),
    txn("H", "2023-11-15", 60, platform="mp-07", variant=1),
    txn("D", "2023-12-31 23:59:59", 70, platform="mp-07", variant=1),
    txn("B", "2024-01-01 00:00:00", 300, platform="mp-00", variant=1),
    txn("A", "2024-01-05", 100, fees=10, platform="mp-00", variant=1),
    txn("C", "2024-01-10", 400, platform="mp-07", variant=3),
    txn("D", "2024-01-11", 500, platform="mp-11", variant=4),
    txn("H", "2024-01-12", 600, platform=None, variant=99),
    txn("G", "2024-01-13", 999, status="FAILED", platform="mp-07", variant=1),
    txn("A", "2024-01-20", 200, donation=5, platform="mp-06", variant=2),
    txn("E", "2024-02-03", 250, platform="mp-07", variant=2),
    txn("F", "2024-02-04", 350, platform="mp-07", variant=2),
    txn("A", "2024-02-29", 150, platform="mp-00", variant=1),
    txn("B", "2024-03-08", 450, platform="mp-06", variant=1),
    txn("F", "2024-03-20", 550, platform="mp-07", variant=2),
    txn("A", "2024-04-01 00:00:00", 777, platform="mp-00", variant=1),
]

EXPECTED = {
    "gross_sales": (2115, 750, 1000),
    "gross_sales_mom": (None, -64.54, 33.33),
    "rev_new_same_month": (315, 0, 0),
    "rev_new_same_month_mom": (None, -100, None),
    "rev_new_prev_month": (700, 0, 0),
    "rev_new_all": (1015, 750, 550),
    "rev_existing_all": (1100, 150, 1000),
    "txn_total": (6, 3, 2),
    "cust_total": (5, 3, 2),
    "cust_new_all": (3, 0, 0),
    "total_new_signups": (2, 0, 1),
    "prev_month_total_buyers": (1, 5, 3),
    "prev_month_non_buyers_from_signups": (1, 1, 0),
    "cum_buyers_prev_month": (2, 5, 7),
    "cumulative_non_buyers": (3, 2, 0),
    "activation_rate": (50, None, 0),
    "harvesting_activation_rate": (66.67, 0, None),
    "new_user_share": (60, 0, 0),
    "retention_rate": (100, 20, 33.33),
    "reactivation_rate": (100, None, 25),
    "tpc_new_all": (1.3, None, None),
    "rpu_new_all": (338, None, None),
    "rpu_new_prev_month": (700, None, None),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("example")), TRANSACTIONS, USERS, PRODUCTS)


@pytest.fixture(scope="module")
def monthly(spark, tables):
    return by_month(jobs.LifecycleRun(spark, tables, CONFIG).monthly)


@pytest.mark.parametrize("metric", sorted(EXPECTED))
def test_monthly_metric(monthly, metric):
    got = tuple(monthly[m][metric] for m in (JAN, FEB, MAR))
    assert got == pytest.approx(EXPECTED[metric]) if None not in EXPECTED[metric] else got == EXPECTED[metric]


def test_segments(spark, tables):
    seg = {(r.customer_id, r.report_month): r.segment for r in jobs.classify_segments(spark, tables, CONFIG).collect()}
    assert seg == {
        ("B", JAN): "new_prev_month", ("A", JAN): "new_same_month", ("C", JAN): "harvested_new",
        ("D", JAN): "existing_retained", ("H", JAN): "existing_reactivated",
        ("E", FEB): "unknown", ("F", FEB): "unknown", ("A", FEB): "existing_retained",
        ("B", MAR): "existing_reactivated", ("F", MAR): "existing_retained",
    }


def test_missing_signup_as_harvested(spark, tables):
    config = replace(CONFIG, missing_signup="harvested")
    seg = {(r.customer_id, r.report_month): r.segment for r in jobs.classify_segments(spark, tables, config).collect()}
    assert seg[("E", FEB)] == "harvested_new"
    assert seg[("F", FEB)] == "unknown"


def test_signups_counted_as_rows(spark, tables):
    config = replace(CONFIG, signup_count="rows")
    rows = by_month(jobs.LifecycleRun(spark, tables, config).monthly)
    assert rows[FEB]["total_new_signups"] == 1


def test_merchants_totalled_under_one_label(spark, tables):
    rows = {(r.report_month, r.platform_label): r for r in jobs.platform_breakdown(spark, tables, CONFIG).collect()}
    partners = rows[(JAN, "partners")]
    assert (partners.revenue, partners.transactions, partners.customers) == (615, 3, 2)
    assert rows[(JAN, "Other")].revenue == 1100


def test_other_category_revenue(spark, tables):
    rows = {(r.report_month, r.category_label): r for r in jobs.category_breakdown(spark, tables, CONFIG).collect()}
    assert rows[(JAN, "Other")].revenue == 1500


def test_new_and_existing_revenue_overlap(monthly):
    assert monthly[FEB]["rev_new_all"] + monthly[FEB]["rev_existing_all"] == 900
    assert monthly[FEB]["gross_sales"] == 750
