"""The physical plans stay in the JVM, push filters to the scan and avoid
distinct-aggregate expansion."""

from __future__ import annotations

import pytest

from lifecyclekit.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "core_metrics", "platform_breakdown", "category_breakdown", "customer_months", "enrich_transactions",
    "cohort_retention_matrix", "approx_segment_buyers", "metric_rows",
])
def test_no_python_udf(spark, data_dir, name):
    text = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_core_metrics_has_no_expand(spark, data_dir):
    assert "Expand" not in plan(jobs.core_metrics(spark, f"{data_dir}/sf0.001"))


def test_core_metrics_reads_transactions_once(spark, data_dir):
    df = jobs.core_metrics(spark, f"{data_dir}/sf0.001")
    assert plan(df).count("transactions.parquet]") == 1


def test_breakdown_pushes_filters_and_prunes_columns(spark, data_dir):
    df = jobs.platform_breakdown(spark, f"{data_dir}/sf0.001")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(created_at), IsNotNull(status), GreaterThanOrEqual(created_at" in text
    assert "variant_id" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_payments_are_added_up_before_they_meet_the_catalogue(spark, data_dir):
    text = plan(jobs.category_breakdown(spark, f"{data_dir}/sf0.01"))
    joined = text.index("variant_id", text.index("Join"))
    assert text.index("HashAggregate", joined) > joined
