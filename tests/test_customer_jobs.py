"""Jobs on payments and customers against SQL that states the same result in another way, and their storage."""

from __future__ import annotations

import csv
import os
import uuid
from datetime import date

import duckdb
import numpy as np
import pytest

from helpers import TRANSACTIONS, same_rows, txn, write_tables
from lifecyclekit.operators import quality
from lifecyclekit.plans import customer_jobs, jobs
from lifecyclekit.sources.storage import latest_version
from lifecyclekit.sources.tables import TableSource

TABLES = ("transactions", "users", "products", "platform_labels", "category_labels")
SQL = os.path.join(os.path.dirname(customer_jobs.__file__), "..", "operators")


def run_sql(folder: str, name: str) -> list[tuple]:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    with open(os.path.join(SQL, f"{name}.sql"), encoding="utf-8") as f:
        return con.sql(f.read()).fetchall()


def unlabelled_sales(spark, folder):
    s = TableSource(spark, folder)
    return quality.unlabelled_sales(s.transactions(), s.products(), s.platform_labels(), s.category_labels())


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["payment_ledger", "registration_gap", "signup_conversion_curve", "dormant_customers",
                                  "revenue_bridge", "category_cross_sell", "unlabelled_sales", "rolling_active_buyers",
                                  "acquisition_value", "failed_payment_outcomes"])
def test_result_equals_sql(spark, data_dir, name, size):
    folder = f"{data_dir}/{size}"
    job = unlabelled_sales if name == "unlabelled_sales" else getattr(customer_jobs, name)
    ok, why = same_rows([tuple(r) for r in job(spark, folder).collect()], run_sql(folder, name))
    assert ok, why


def test_contradictory_payments_go_to_quarantine(spark, tmp_path):
    rows = [
        txn("A", "2024-01-01", 5, tid=1), txn("A", "2024-01-01", 5, tid=1),  # replayed
        txn("A", "2024-01-01", 5, status="PENDING", tid=2), txn("A", "2024-01-01", 5, tid=2),  # superseded
        txn("B", "2024-01-02", 7, status="PENDING", tid=3),
        txn(None, "2024-01-03", 1, tid=4), txn("C", "2024-01-03", 1, tid=4), txn(None, "2024-01-03", 1, status="PENDING", tid=4),
        txn("D", "2024-01-04", 1, status="PENDING", tid=5), txn("D", "2024-01-04", 2, status="PENDING", tid=5),
    ]
    folder = write_tables(spark, str(tmp_path / "first"), rows, [])
    ledger = customer_jobs.payment_ledger(spark, folder)
    assert sorted((r.transaction_id, r.status) for r in ledger.collect()) == [(1, "SUCCESS"), (2, "SUCCESS"), (3, "PENDING")]
    stored = spark.read.parquet(latest_version(spark, customer_jobs.quarantine_path(spark, folder)))
    assert sorted((r.transaction_id, r.customer_id or "", r.total_price) for r in stored.collect()) == [
        (4, "", 1), (4, "C", 1), (5, "D", 1), (5, "D", 2)]
    again = write_tables(spark, str(tmp_path / "again"), [tuple(r) for r in ledger.collect()], [])
    assert sorted(customer_jobs.payment_ledger(spark, again).collect()) == sorted(ledger.collect())


def april(spark, folder):
    """Each earlier buyer's chance, and whether they did buy in April 2026."""
    chances = {r.customer_id: r.buy_probability for r in customer_jobs.next_month_buyer_scores(spark, folder).collect()}
    bought = {r[0] for r in duckdb.sql(
        f"SELECT DISTINCT customer_id FROM read_parquet('{folder}/transactions.parquet') WHERE status = 'SUCCESS' "
        "AND created_at >= TIMESTAMP '2026-04-01' AND created_at < TIMESTAMP '2026-05-01'").fetchall()}
    return np.array(list(chances.values())), np.array([c in bought for c in chances])


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_scores_tell_next_months_buyers(spark, data_dir, size):
    chance, bought = april(spark, f"{data_dir}/{size}")
    assert ((chance >= 0) & (chance <= 1)).all() and len(chance) > 1000
    buyers, others = np.sort(chance[bought]), np.sort(chance[~bought])
    below = (np.searchsorted(others, buyers, "left") + np.searchsorted(others, buyers, "right")) / 2
    assert below.mean() / len(others) >= 0.84
    share = bought.mean()
    assert ((chance - bought) ** 2).mean() <= 0.8 * share * (1 - share)


def test_scores_without_history(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "late"), [txn("A", "2026-03-31", 1), txn("B", "2026-04-01", 1), txn(None, "2024-01-01", 1)], [])
    assert [r.customer_id for r in customer_jobs.next_month_buyer_scores(spark, folder).collect()] == ["A"]


def second_quarter(folder):
    """What each customer spent in April to June 2026."""
    return dict(duckdb.sql(
        f"SELECT customer_id, sum(total_price + coalesce(fees, 0) + coalesce(donation_amount, 0)) FROM '{folder}/transactions.parquet' "
        "WHERE status = 'SUCCESS' AND created_at >= TIMESTAMP '2026-04-01' AND created_at < TIMESTAMP '2026-07-01' GROUP BY ALL").fetchall())


def test_forecast_finds_the_customers_who_spend_most(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    expected = {r.customer_id: r.expected_revenue for r in customer_jobs.customer_value_forecast(spark, folder).collect()}
    spent = second_quarter(folder)
    actual = np.array([spent.get(c) or 0 for c in expected])
    forecast = np.array(list(expected.values()))
    best = np.argsort(-forecast)[:len(forecast) // 10]
    assert len(forecast) >= 10_000
    assert actual[best].sum() >= 0.6 * actual.sum()
    assert abs(forecast.sum() / actual.sum() - 1) <= 0.25


def test_forecast_without_history(spark, tmp_path):
    rows = [txn("A", "2026-03-31", 1), txn("B", "2026-04-01", 1), txn(None, "2024-01-01", 1), txn("C", "2024-01-01", None)]
    folder = write_tables(spark, str(tmp_path / "late"), rows, [])
    assert {r.customer_id: r.expected_revenue for r in customer_jobs.customer_value_forecast(spark, folder).collect()} == {"A": 0, "C": 0}


def write_log(spark, folder, name, rows, first_id=1):
    """One file of the payment log, replacing the one of the same name."""
    data, draft = [(first_id + i, *r[1:]) for i, r in enumerate(rows)], f"{folder}/{uuid.uuid4().hex}"
    spark.createDataFrame(data, TRANSACTIONS).coalesce(1).write.parquet(draft)
    part = next(f for f in os.listdir(draft) if f.startswith("part-"))
    os.makedirs(f"{folder}/transactions.parquet", exist_ok=True)
    os.replace(f"{draft}/{part}", f"{folder}/transactions.parquet/{name}.parquet")


def stored_files(path):
    return sorted(f for _, _, files in os.walk(f"{path}/data") for f in files if f.endswith(".parquet"))


def test_history_follows_the_log(spark, tmp_path):
    folder, path = str(tmp_path / "tables"), str(tmp_path / "history")

    def load():
        months = customer_jobs.monthly_history_load(spark, folder, table_path=path)
        return [tuple(r)[:3] for r in months.orderBy("month").collect()]

    start = [txn("A", "2024-01-31 23:59:59.999999", 1), txn("A", "2024-02-01", 2), txn("A", "2024-02-01", 2, status="FAILED")]
    write_log(spark, folder, "a", start)
    assert load() == [(date(2024, 1, 1), 1, 1), (date(2024, 2, 1), 2, 1)]
    first = stored_files(path)
    assert load() == [(date(2024, 1, 1), 1, 1), (date(2024, 2, 1), 2, 1)] and stored_files(path) == first

    write_log(spark, folder, "b", [txn("B", "2024-03-05", 1), txn(None, "2024-01-02", None)])  # new and late rows
    assert load() == [(date(2024, 1, 1), 2, 2), (date(2024, 2, 1), 2, 1), (date(2024, 3, 1), 1, 1)]
    assert len(stored_files(path)) == len(first) + 2  # February is not written again

    write_log(spark, folder, "b", [txn("B", "2024-03-05", 1)] * 2)  # the file was rewritten
    assert load() == [(date(2024, 1, 1), 1, 1), (date(2024, 2, 1), 2, 1), (date(2024, 3, 1), 2, 2)]
    source = TableSource(spark, folder, history_path=path)
    assert sorted(map(str, source.payments(date(2000, 1, 1), date(2100, 1, 1)).collect())) == sorted(
        map(str, source.raw("transactions").collect()))


def test_reports_read_the_months_of_their_window(spark, data_dir, tmp_path):
    folder, path = f"{data_dir}/sf0.001", str(tmp_path / "history")
    before = jobs.LifecycleRun(spark, folder).platform_breakdown.collect()
    customer_jobs.monthly_history_load(spark, folder, table_path=path)
    source = TableSource(spark, folder, history_path=path)
    assert source.stored_by_month == path
    months = source.payments(date(2024, 1, 1), date(2024, 3, 1))
    assert {(r[0], r[1]) for r in months.selectExpr("year(created_at)", "month(created_at)").distinct().collect()} == {(2024, 1), (2024, 2)}
    after = jobs.LifecycleRun(spark, source).platform_breakdown
    assert sorted(after.collect()) == sorted(before)
    assert all("stored_month=2024" in f or "stored_month=2025" in f or "stored_month=2026-0" in f for f in after.inputFiles()
               if "stored_month" in f)


def test_report_on_catalogue_tables_replaces_its_file(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS audited LOCATION '{tmp_path}/db'")
    rows = [txn("A", "2024-01-05", 10, platform="new shop"), txn("A", "2024-01-06", 5, variant=9), txn(None, "2024-02-01", None, platform=None)]
    folder = write_tables(spark, str(tmp_path / "tables"), rows, [("A", "2024-01-01")])
    for table in TABLES:
        spark.sql(f"CREATE TABLE audited.{table} USING parquet LOCATION '{folder}/{table}.parquet'")
    path = str(tmp_path / "report.csv")
    found = {}
    for _ in range(2):
        found = {(r.dimension, r.raw): tuple(r)[2:5] for r in customer_jobs.audited_monthly_report(spark, "audited", output_path=path).collect()}
    assert found == {("platform", "new shop"): (10, 1, 1), ("platform", None): (0, 1, 0), ("category", None): (5, 1, 1)}
    assert spark.read.parquet(latest_version(spark, f"{path}.unlabelled")).count() == 3
    with open(path, encoding="utf-8", newline="") as f:
        assert next(csv.reader(f)) == ["Metric", "Jan-24", "Feb-24"]


def test_stored_customer_months_are_found_again(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "tables"), [txn("A", "2024-01-05", 10)], [("A", "2024-01-01")])
    assert jobs.stored_customer_months(spark, folder) is None
    for _ in range(2):
        jobs.customer_months(spark, folder)
    stored = jobs.stored_customer_months(spark, folder)
    assert spark.read.parquet(stored).count() == 1
    assert jobs.core_metrics(spark, folder, lifecycle_path=stored).collect() == jobs.core_metrics(spark, folder).collect()


def test_report_export_replaces_the_file_of_the_run_before(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "tables"), [txn("A", "2024-01-05", 10)], [("A", "2024-01-01")])
    for _ in range(2):
        jobs.report_csv_export(spark, folder)
    path = jobs.report_path(spark, folder).removeprefix("file:")
    assert [f for f in os.listdir(os.path.dirname(path)) if not f.startswith(".")] == ["lifecycle_report.csv"]
