"""Laws that hold on any input, checked on the sf0.01 tables and the odd tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from lifecyclekit.config import DEFAULT_CONFIG
from lifecyclekit.plans import jobs
from lifecyclekit.plans.jobs import LifecycleRun


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def run(request, spark, data_dir):
    return LifecycleRun(spark, f"{data_dir}/{request.param}")


@pytest.fixture(scope="module")
def monthly(run):
    return [r.asDict() for r in run.monthly.collect()]


def test_segments_partition_the_month(run, monthly):
    unknown_txn = {r.report_month: r.n for r in run.lifecycle.where("segment = 'unknown'")
                   .groupBy("report_month").agg({"n_txn": "sum"}).withColumnRenamed("sum(n_txn)", "n").collect()}
    for r in monthly:
        assert r["txn_new_all"] == r["txn_new_same_month"] + r["txn_new_prev_month"] + r["txn_harvested_new"]
        assert r["txn_existing_all"] == r["txn_existing_retained"] + r["txn_existing_reactivated"]
        assert r["cust_existing_all"] == r["cust_existing_retained"] + r["cust_existing_reactivated"]
        assert r["cust_new_all"] == r["cust_new_same_month"] + r["cust_new_prev_month"] + r["cust_harvested_new"]
        assert r["txn_total"] == r["txn_new_all"] + r["txn_existing_all"] + unknown_txn.get(r["report_month"], 0)
        assert r["cust_total"] >= r["cust_new_all"] + r["cust_existing_all"]
        assert r["rev_existing_all"] == pytest.approx(r["rev_existing_retained"] + r["rev_existing_reactivated"])


def test_rates_are_percentages(monthly):
    for r in monthly:
        for c in ("retention_rate", "reactivation_rate", "new_user_share"):
            assert r[c] is None or 0 <= r[c] <= 100


def test_labels_add_up_to_month_totals(run):
    totals = {r.report_month: r for r in run.core.collect()}
    sums = run.platform_breakdown.groupBy("report_month").sum("revenue", "transactions").collect()
    for r in sums:
        assert r["sum(revenue)"] == pytest.approx(totals[r.report_month].gross_sales)
        assert r["sum(transactions)"] == totals[r.report_month].txn_total


def test_customer_months_laws(run):
    cm = run.customer_months
    assert cm.where("first_purchase_month > report_month").count() == 0
    assert cm.groupBy("customer_id", "report_month").count().where("count > 1").count() == 0


def test_narrowing_the_window_only_changes_first_growth(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    wide = {r.report_month: r.asDict() for r in LifecycleRun(spark, folder).monthly.collect()}
    narrow_config = replace(DEFAULT_CONFIG, start=date(2025, 1, 1))
    narrow = {r.report_month: r.asDict() for r in LifecycleRun(spark, folder, narrow_config).monthly.collect()}
    first = min(narrow)
    for month, row in narrow.items():
        for column, value in row.items():
            if month == first and column.endswith("_mom"):
                assert value is None
            else:
                assert value == wide[month][column], (month, column)


def test_partitioning_does_not_change_results(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    for name in ("transactions", "users", "products", "platform_labels", "category_labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(7).write.parquet(f"{tmp_path}/{name}.parquet")
    a = sorted(tuple(r) for r in jobs.core_metrics(spark, folder).collect())
    b = sorted(tuple(r) for r in jobs.core_metrics(spark, str(tmp_path)).collect())
    assert a == b
