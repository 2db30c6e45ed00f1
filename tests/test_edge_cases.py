"""Edge cases of the metric definitions, each on a few hand-built rows."""

from __future__ import annotations

from datetime import date

import pytest

from helpers import by_month, txn, write_tables
from lifecyclekit.config import ReportConfig
from lifecyclekit.plans import jobs

CONFIG = ReportConfig(start=date(2024, 1, 1), end=date(2024, 4, 1))
JAN, FEB, MAR = date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)


def tables(spark, tmp_path, transactions, users=(), products=None):
    return write_tables(spark, str(tmp_path), transactions, list(users), products)


@pytest.mark.parametrize("start,end", [
    (date(2024, 1, 2), date(2024, 4, 1)),
    (date(2024, 1, 1), date(2024, 4, 15)),
    (date(2024, 4, 1), date(2024, 4, 1)),
    (date(2024, 5, 1), date(2024, 4, 1)),
])
def test_window_must_be_increasing_month_starts(start, end):
    with pytest.raises(ValueError):
        ReportConfig(start=start, end=end)


def test_month_without_sales_has_no_row_and_breaks_growth(spark, tmp_path):
    folder = tables(spark, tmp_path, [txn("A", "2024-01-10", 100), txn("A", "2024-03-10", 50)], [("A", "2023-01-01")])
    rows = by_month(jobs.LifecycleRun(spark, folder, CONFIG).monthly)
    assert set(rows) == {JAN, MAR}
    assert rows[MAR]["gross_sales_mom"] is None
    assert rows[MAR]["prev_month_total_buyers"] == 0
    assert rows[MAR]["cust_existing_retained"] == 0 and rows[MAR]["cust_existing_reactivated"] == 1


def test_label_selling_in_january_and_march_only(spark, tmp_path):
    folder = tables(spark, tmp_path, [
        txn("A", "2024-01-10", 100, platform="mp-08"), txn("B", "2024-02-10", 100, platform="mp-07"),
        txn("A", "2024-03-10", 50, platform="mp-08"),
    ])
    rows = {(r.report_month, r.platform_label): r for r in jobs.platform_breakdown_report(spark, folder, CONFIG).collect()}
    assert (FEB, "mp-08") not in rows
    assert rows[(MAR, "mp-08")].revenue_mom is None


def test_growth_from_negative_to_positive(spark, tmp_path):
    folder = tables(spark, tmp_path, [txn("A", "2024-01-10", -100), txn("A", "2024-02-10", 50)])
    rows = by_month(jobs.mom_growth(spark, folder, CONFIG))
    assert rows[FEB]["gross_sales_mom"] == 150.0


def test_zero_gross_sales_gives_null_shares(spark, tmp_path):
    folder = tables(spark, tmp_path, [txn("A", "2024-01-10", 0)], [("A", "2024-01-01")])
    rows = by_month(jobs.segment_shares(spark, folder, CONFIG))
    assert rows[JAN]["rev_new_all_pct"] is None
    assert rows[JAN]["cust_new_same_month_pct"] == 100.0


def test_shares_round_half_to_even(spark, tmp_path):
    # 1 of 32 and 3 of 32 transactions: 3.125 -> 3.12 and 9.375 -> 9.38.
    rows = [txn("A", "2024-01-10", 1)] + [txn("B", "2024-01-10", 1)] * 3 + [txn("C", "2024-01-10", 1)] * 28
    users = [("A", "2024-01-01"), ("B", "2023-12-01"), ("C", "2023-01-01")]
    folder = tables(spark, tmp_path, rows, users)
    shares = by_month(jobs.segment_shares(spark, folder, CONFIG))[JAN]
    assert shares["txn_new_same_month_pct"] == 3.12
    assert shares["txn_new_prev_month_pct"] == 9.38


def test_cumulative_bases_carry_forward(spark, tmp_path):
    folder = tables(spark, tmp_path, [txn("A", "2023-06-10", 10), txn("A", "2024-01-10", 10), txn("A", "2024-03-10", 10)],
                    [("A", "2023-05-01"), ("B", "2023-07-01")])
    rows = by_month(jobs.prev_month_cumulatives(spark, folder, CONFIG))
    assert rows[JAN]["cum_signups_prev_month"] == 2 and rows[JAN]["cum_buyers_prev_month"] == 1
    assert rows[MAR]["cum_signups_prev_month"] == 2 and rows[MAR]["cum_buyers_prev_month"] == 1


def test_more_buyers_than_registrations_is_negative(spark, tmp_path):
    folder = tables(spark, tmp_path, [txn("A", "2023-12-10", 10), txn("B", "2023-12-11", 10), txn("A", "2024-01-10", 5)])
    rows = by_month(jobs.cumulative_non_buyers(spark, folder, CONFIG))
    assert rows[JAN]["cumulative_non_buyers"] == -2


def test_variant_listed_twice_counts_twice_in_categories_only(spark, tmp_path):
    products = [(1, "cat-00", "one"), (1, "cat-00", "one again")]
    folder = tables(spark, tmp_path, [txn("A", "2024-01-10", 100, variant=1)], [("A", "2024-01-01")], products)
    category = jobs.category_breakdown(spark, folder, CONFIG).collect()
    assert [(r.revenue, r.transactions, r.customers) for r in category] == [(200.0, 2, 1)]
    core = by_month(jobs.core_metrics(spark, folder, CONFIG))
    assert core[JAN]["gross_sales"] == 100.0 and core[JAN]["txn_total"] == 1


def test_ten_cent_amounts_sum_exactly(spark, tmp_path):
    rows = [txn(f"c{i % 7}", "2024-01-10", 0.10) for i in range(1000)]
    folder = tables(spark, tmp_path, rows)
    assert by_month(jobs.core_metrics(spark, folder, CONFIG))[JAN]["gross_sales"] == 100.0


def test_null_price_counts_but_adds_no_revenue(spark, tmp_path):
    folder = tables(spark, tmp_path, [txn("A", "2024-01-10", None, fees=5), txn("A", "2024-01-11", 10)])
    row = by_month(jobs.core_metrics(spark, folder, CONFIG))[JAN]
    assert row["txn_total"] == 2 and row["gross_sales"] == 10.0


def test_null_customer_counts_in_money_not_buyers(spark, tmp_path):
    folder = tables(spark, tmp_path, [txn(None, "2024-01-10", 10), txn(None, "2024-01-11", 10), txn("A", "2024-01-12", 5)],
                    [("A", "2024-01-01")])
    row = by_month(jobs.core_metrics(spark, folder, CONFIG))[JAN]
    assert (row["gross_sales"], row["txn_total"], row["cust_total"]) == (25.0, 3, 1)
    assert row["cust_new_same_month"] == 1
    firsts = jobs.first_purchase_month(spark, folder, CONFIG).collect()
    assert [r.customer_id for r in firsts] == ["A"]


def test_status_must_match_exactly(spark, tmp_path):
    folder = tables(spark, tmp_path, [txn("A", "2024-01-10", 10, status=s) for s in ("success", "Success", "SUCCESS ", "SUCCESS")])
    assert jobs.successful_transactions(spark, folder, CONFIG).count() == 1


def test_month_edges(spark, tmp_path):
    folder = tables(spark, tmp_path, [
        txn("A", "2024-01-31 23:59:59.999999", 1), txn("A", "2024-02-01 00:00:00", 1),
        txn("A", "2024-03-31 23:59:59.999999", 1), txn("A", "2024-04-01 00:00:00", 1),
        txn("A", "2023-12-31 23:59:59.999999", 1),
    ])
    months = sorted(r.report_month for r in jobs.month_bucket(spark, folder, CONFIG).collect())
    assert months == [date(2023, 12, 1), JAN, FEB, MAR, date(2024, 4, 1)]
    assert jobs.report_window(spark, folder, CONFIG).count() == 3
    assert jobs.lookback_window(spark, folder, CONFIG).count() == 5


def test_long_window_keeps_date_order(spark, tmp_path):
    config = ReportConfig(start=date(2023, 1, 1), end=date(2024, 4, 1))
    rows = [txn("A", f"{y}-{m:02d}-10", 10) for y, m in [(2023, 1), (2023, 2), (2023, 10), (2023, 12), (2024, 1)]]
    folder = tables(spark, tmp_path, rows, [("A", "2022-01-01")])
    wide = jobs.report_wide(spark, folder, config)
    assert wide.columns[2:] == ["Jan-23", "Feb-23", "Oct-23", "Dec-23", "Jan-24"]


def test_no_successful_transactions(spark, tmp_path):
    folder = tables(spark, tmp_path, [txn("A", "2024-01-10", 10, status="FAILED")], [("A", "2024-01-01")])
    assert jobs.core_metrics(spark, folder, CONFIG).count() == 0
    wide = jobs.report_wide(spark, folder, CONFIG)
    assert wide.columns == ["row_order", "Metric"]
    assert wide.count() == 81 + 3 * (1 + 3 * 5) + 3 * (1 + 3 * 14)
