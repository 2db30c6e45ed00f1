"""The wide report and its CSV file."""

from __future__ import annotations

import csv

import pytest

from lifecyclekit.plans import jobs
from lifecyclekit.plans.layout import METRIC_LAYOUT


@pytest.fixture(scope="module")
def written(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("report") / "report.csv")
    wide = jobs.monthly_lifecycle_report(spark, f"{data_dir}/sf0.01", output_path=path)
    with open(path, encoding="utf-8", newline="") as f:
        rows = list(csv.reader(f))
    return path, wide, rows


def test_csv_has_header_and_every_line_in_order(written):
    _, wide, rows = written
    header, body = rows[0], rows[1:]
    assert header[0] == "Metric" and header[1:] == wide.columns[2:]
    assert len(body) == 258
    assert [r[0] for r in body[:len(METRIC_LAYOUT)]] == [
        t.format(currency="IQD") for t, _ in METRIC_LAYOUT]
    assert body[2][0] == "  Growth" and body[5][0] == "  %share"
    assert body[81][0] == "Platform Breakdown - Revenue"


def test_csv_values_match_the_wide_report(written):
    _, wide, rows = written
    ordered = wide.orderBy("row_order").collect()
    for line, row in zip(rows[1:], ordered):
        for text, value in zip(line[1:], list(row)[2:]):
            if value is None:
                assert text == ""
            else:
                assert "E" not in text and float(text) == pytest.approx(value)


def test_export_replaces_the_previous_file(spark, data_dir, written):
    path, _, rows = written
    jobs.report_csv_export(spark, f"{data_dir}/sf0.01", output_path=path)
    with open(path, encoding="utf-8", newline="") as f:
        assert list(csv.reader(f)) == rows


def test_long_report_sections(spark, data_dir):
    long = jobs.report_long(spark, f"{data_dir}/sf0.01")
    headers = [r.Metric for r in long.where("report_month IS NULL AND section = Metric").orderBy("row_order").collect()]
    assert headers == [
        "Global Calculations", "Users", "Transactions", "Unit Metrics",
        "Platform Breakdown - Revenue", "Platform Breakdown - Transactions", "Platform Breakdown - Users",
        "Category Breakdown - Revenue", "Category Breakdown - Transactions", "Category Breakdown - Users",
    ]


def test_report_reuses_a_stored_lifecycle_table(spark, data_dir, tmp_path, written):
    folder = f"{data_dir}/sf0.01"
    stored = str(tmp_path / "lifecycle")
    buyers = jobs.customer_months(spark, folder, table_path=stored)
    assert buyers.where("customer_id IS NULL").count() == 0
    assert spark.read.parquet(stored).where("customer_id IS NULL").count() > 0
    _, wide, _ = written
    again = jobs.monthly_lifecycle_report(spark, folder, output_path=str(tmp_path / "again.csv"), lifecycle_path=stored)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, wide.collect()))


def test_other_rows_printed_on_request(spark, data_dir):
    from dataclasses import replace

    from lifecyclekit.config import DEFAULT_CONFIG
    wide = jobs.report_wide(spark, f"{data_dir}/sf0.01", replace(DEFAULT_CONFIG, include_other=True))
    rows = wide.orderBy("row_order").collect()
    assert len(rows) == 258 + 6 * 3
    others = [r for r in rows if r.Metric == "Other"]
    assert len(others) == 6 and all(any(v is not None for v in list(r)[2:]) for r in others)
