"""Approximate buyer counts stay within 5% of the exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lifecyclekit.operators import approx
from lifecyclekit.plans import jobs


def within(estimate: int, exact: int) -> bool:
    return (estimate == 0) == (exact == 0) and abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segment_estimates(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    exact = {r.report_month: r for r in jobs.customers_by_segment(spark, tables).collect()}
    for r in jobs.approx_segment_buyers(spark, tables).collect():
        for g in ("total", "new_same_month", "new_prev_month", "harvested_new", "new_all", "existing_retained",
                  "existing_reactivated", "existing_all"):
            assert within(r[f"approx_cust_{g}"], exact[r.report_month][f"cust_{g}"]), (r.report_month, g)


def test_monthly_and_label_estimates(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    exact = {r.report_month: r.cust_total for r in jobs.customers_by_segment(spark, tables).collect()}
    for r in jobs.approx_monthly_buyers(spark, tables).collect():
        assert within(r.approx_customers, exact[r.report_month])
    platform = {(r.report_month, r.platform_label): r for r in jobs.platform_breakdown(spark, tables).collect()}
    for r in jobs.approx_platform_buyers(spark, tables).collect():
        e = platform[(r.report_month, r.platform_label)]
        assert (r.revenue, r.transactions) == (e.revenue, e.transactions)
        assert within(r.approx_customers, e.customers)
    category = {(r.report_month, r.category_label): r for r in jobs.category_breakdown(spark, tables).collect()}
    for r in jobs.approx_category_buyers(spark, tables).collect():
        e = category[(r.report_month, r.category_label)]
        assert (r.revenue, r.transactions) == (e.revenue, e.transactions)
        assert within(r.approx_customers, e.customers)


def test_small_groups_stay_within_bounds(spark):
    ids = spark.range(400_000)
    size = F.lit(5) + F.pmod(F.col("id"), F.lit(2000)) % 36  # 5 to 40 buyers in each of 2,000 groups
    rows = ids.select(F.pmod("id", F.lit(2000)).alias("g"), size.alias("size"), F.floor(F.col("id") / 2000).alias("i"), "id")
    found = rows.where("i < size").groupBy("g").agg(
        F.count("id").alias("exact"), approx._approx("id", approx.SKETCH_BITS).alias("estimate"))
    assert found.count() == 2000
    assert found.where("abs(estimate - exact) > 0.05 * exact").count() == 0
    none = spark.sql("select cast(null as bigint) as id").agg(approx._approx("id", approx.SKETCH_BITS)).first()
    assert none[0] == 0
