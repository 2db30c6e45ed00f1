"""Figures kept between runs: sketches of each month's buyers, and the monthly metrics of earlier runs."""

from __future__ import annotations

from datetime import date

import duckdb
import pytest

from helpers import txn, write_tables
from lifecyclekit.plans import period_estimates, revisions
from lifecyclekit.sources import history
from lifecyclekit.sources.storage import latest_version
from test_customer_jobs import write_log


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_estimates_are_close_to_exact_counts(spark, data_dir, size):
    found = {(r.period_type, r.period_start): r.approx_customers
             for r in period_estimates.period_buyer_estimates(spark, f"{data_dir}/{size}").collect()}
    assert len(found) == 11
    for (kind, start), estimate in found.items():
        exact = duckdb.sql(
            f"SELECT count(DISTINCT customer_id) FROM '{data_dir}/{size}/transactions.parquet' WHERE status = 'SUCCESS' "
            f"AND date_trunc('{kind}', created_at) = DATE '{start}'").fetchall()[0][0]
        assert abs(estimate - exact) <= 0.05 * exact


def test_large_months_are_stored_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_FILE", 20)
    folder, path = str(tmp_path / "tables"), str(tmp_path / "history")
    rows = [txn(f"c{i}", day, i) for day, n in (("2024-01-05", 70), ("2024-02-05", 50), ("2024-03-05", 3)) for i in range(n)]
    write_log(spark, folder, "a", rows)
    history.load_history(spark, f"{folder}/transactions.parquet", path)
    stored = {m: history.read_history(spark, path, months=[m]) for m in ("2024-01-01", "2024-02-01", "2024-03-01")}
    assert [(d.count(), len(d.inputFiles())) for d in stored.values()] == [(70, 4), (50, 3), (3, 1)]


def test_only_changed_months_are_sketched_again(spark, tmp_path):
    folder, log, path = (str(tmp_path / n) for n in ("tables", "history", "sketches"))

    def refresh():
        history.load_history(spark, f"{folder}/transactions.parquet", log)
        return period_estimates.refresh_sketches(spark, log, path)

    def first_quarter():
        rows = period_estimates.estimate_periods(period_estimates.read_sketches(spark, path)).collect()
        return next(r.approx_customers for r in rows if (r.period_type, r.period_start) == ("quarter", date(2024, 1, 1)))

    write_log(spark, folder, "a", [txn("A", "2024-01-31", 1), txn("A", "2024-02-01", 2), txn(None, "2024-02-01", 2),
                                   txn("B", "2024-02-01", 2, status="FAILED")])
    assert refresh() == ["2024-01-01", "2024-02-01"] and first_quarter() == 1
    assert refresh() == []
    write_log(spark, folder, "b", [txn("a", "2024-01-02", None), txn("B", "2024-03-05", 1)])
    assert refresh() == ["2024-01-01", "2024-03-01"] and first_quarter() == 3
    write_log(spark, folder, "b", [txn("a", "2024-01-02", None)])
    assert refresh() == [] and first_quarter() == 2  # March is gone


def test_revisions_compare_with_the_run_before(spark, tmp_path):
    path = str(tmp_path / "figures")
    rows = [txn("A", "2024-01-05", 10), txn("B", "2024-02-05", 5)]
    first = write_tables(spark, str(tmp_path / "first"), rows, [("A", "2024-01-01")])
    second = write_tables(spark, str(tmp_path / "second"), [*rows, txn("A", "2024-02-07", 2), txn("C", "2024-04-01", 1)], [("A", "2024-01-01")])
    assert revisions.report_revisions(spark, first, figures_path=path).count() == 0
    published = latest_version(spark, path)
    before = sorted(spark.read.parquet(published).collect())
    found = {(r.report_month, r.metric): tuple(r)[2:] for r in revisions.report_revisions(spark, second, figures_path=path).collect()}
    assert {month for month, _ in found} == {date(2024, 2, 1), date(2024, 4, 1)}
    assert found[date(2024, 2, 1), "gross_sales"] == (5, 7, 2)
    assert found[date(2024, 2, 1), "txn_total"] == (1, 2, 1)
    assert (date(2024, 2, 1), "prev_month_total_buyers") not in found
    april = {metric: values for (month, metric), values in found.items() if month == date(2024, 4, 1)}
    assert len(april) == 25 and all(old is None and new == change for old, new, change in april.values())
    assert revisions.report_revisions(spark, second, figures_path=path).count() == 0
    assert sorted(spark.read.parquet(published).collect()) == before
