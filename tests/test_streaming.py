"""Streaming jobs: payments arrive as files, late rows included; after every
run the result equals the batch result over the rows seen so far, and a
resumed stream neither loses nor double-counts rows."""

from __future__ import annotations

import os
import uuid
from datetime import date

import pytest

from helpers import PLATFORM_LABELS, PLATFORM_ROWS, TRANSACTIONS, USERS as USERS_SCHEMA, same_rows, ts, txn, write_tables
from lifecyclekit.config import ReportConfig
from lifecyclekit.plans import jobs
from lifecyclekit.streaming import jobs as stream_jobs
from lifecyclekit.streaming.ledger import latest

USERS = [("A", "2024-01-03"), ("B", "2023-11-20"), ("C", "2024-02-01")]
EARLY = [
    txn("A", "2024-01-05", 100, platform="mp-00"), txn("A", "2024-01-06", 50, status="FAILED"),
    txn("B", "2024-01-07", 30, platform="mp-07"), txn(None, "2024-01-08", 7, platform=None),
    txn("C", "2024-02-10", 20, platform="mp-11"), txn("A", "2024-02-11", 10, platform="mp-06"),
]
LATER = [
    txn("B", "2024-03-01", 40, platform="mp-07"), txn("C", "2024-03-02", 15, platform="mp-00"),
    # late rows: an earlier first purchase for C, and a December purchase that
    # makes B retained in January
    txn("C", "2024-01-20", 5, platform="mp-08"), txn("B", "2023-12-15", 60, platform="mp-07"),
]


def write_batch(spark, folder, name, rows, first_id):
    data = [(first_id + i, *r[1:]) for i, r in enumerate(rows)]
    spark.createDataFrame(data, TRANSACTIONS).coalesce(1).write.parquet(f"{folder}/incoming-{name}")
    os.rename(next(p for p in _parts(f"{folder}/incoming-{name}")), f"{folder}/incoming/{name}.parquet")


def _parts(path):
    return [os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-")]


def batch_tables(spark, folder, rows):
    return write_tables(spark, folder, rows, USERS)


JOBS = {
    "streaming_monthly_totals": "core_metrics",
    "streaming_first_purchases": "first_purchase_month",
    "streaming_platform_breakdown": "platform_breakdown",
    "streaming_segment_revenue": "revenue_by_segment",
}
# The monthly totals and platform stream cover all months; the batch jobs
# compare over a window wide enough to hold every month.
ALL_TIME = ReportConfig(start=date(2000, 1, 1), end=date(2100, 1, 1))


def expected(spark, name, folder):
    if name == "streaming_monthly_totals":
        core = jobs.core_metrics(spark, folder, ALL_TIME)
        return [tuple(r) for r in core.select("report_month", "gross_sales", "txn_total", "cust_total").collect()]
    if name == "streaming_platform_breakdown":
        return [tuple(r) for r in jobs.platform_breakdown(spark, folder, ALL_TIME).collect()]
    return [tuple(r) for r in getattr(jobs, JOBS[name])(spark, folder).collect()]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_stream_matches_batch_after_each_run(spark, tmp_path, name):
    base = str(tmp_path)
    os.makedirs(f"{base}/incoming")
    tables = batch_tables(spark, f"{base}/tables", EARLY + LATER)
    early = batch_tables(spark, f"{base}/early", EARLY)
    state = f"{base}/state"
    run = getattr(stream_jobs, name)

    write_batch(spark, base, "001", EARLY, 1)
    first = [tuple(r) for r in run(spark, tables, incoming=f"{base}/incoming", file_glob="*.parquet", state=state).collect()]
    if name != "streaming_segment_revenue":
        # Segments need the final registrations; the other results only depend on the rows seen.
        ok, why = same_rows(first, expected(spark, name, early))
        assert ok, why

    write_batch(spark, base, "002", LATER, 100)
    rows = [tuple(r) for r in run(spark, tables, incoming=f"{base}/incoming", file_glob="*.parquet", state=state).collect()]
    ok, why = same_rows(rows, expected(spark, name, tables))
    assert ok, why

    again = [tuple(r) for r in run(spark, tables, incoming=f"{base}/incoming", file_glob="*.parquet", state=state).collect()]
    ok, why = same_rows(again, rows)
    assert ok, why


@pytest.mark.parametrize("name", sorted(JOBS))
def test_all_incoming_files_are_read_by_default(spark, tmp_path, name):
    base = str(tmp_path)
    os.makedirs(f"{base}/incoming")
    tables = batch_tables(spark, f"{base}/tables", EARLY + LATER)
    write_batch(spark, base, "part-00000", EARLY, 1)
    write_batch(spark, base, "part-00001", LATER, 100)
    found = getattr(stream_jobs, name)(spark, tables, incoming=f"{base}/incoming", state=f"{base}/state").collect()
    ok, why = same_rows([tuple(r) for r in found], expected(spark, name, tables))
    assert ok, why


def write_table_file(spark, folder, name, rows, first_id):
    """One file of the transactions table, replacing the one of the same name."""
    draft = f"{folder}/{uuid.uuid4().hex}"
    data = [(first_id + i, *r[1:]) for i, r in enumerate(rows)]
    spark.createDataFrame(data, TRANSACTIONS).coalesce(1).write.parquet(draft)
    os.makedirs(f"{folder}/transactions.parquet", exist_ok=True)
    os.replace(_parts(draft)[0], f"{folder}/transactions.parquet/{name}.parquet")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_changed_table_files_give_the_result_of_the_whole_table(spark, tmp_path, name):
    tables = str(tmp_path / "tables")
    users = [(i, c, ts(t)) for i, (c, t) in enumerate(USERS)]
    for table, rows, schema in (("users", users, USERS_SCHEMA), ("platform_labels", PLATFORM_ROWS, PLATFORM_LABELS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tables}/{table}.parquet")

    def check():
        found = [tuple(r) for r in getattr(stream_jobs, name)(spark, tables).collect()]
        ok, why = same_rows(found, expected(spark, name, tables))
        assert ok, why

    write_table_file(spark, tables, "a", EARLY, 1)
    check()
    write_table_file(spark, tables, "b", LATER, 100)  # new
    check()
    write_table_file(spark, tables, "b", LATER[:2], 100)  # rewritten
    check()
    write_table_file(spark, tables, "merged", EARLY + LATER, 1)  # compacted
    for old in ("a", "b"):
        os.remove(f"{tables}/transactions.parquet/{old}.parquet")
    check()


def test_replayed_batch_changes_nothing(spark):
    schema = "k STRING, v BIGINT, batch_id INT"
    log = spark.createDataFrame([("a", 1, 0), ("a", 3, 1), ("a", 3, 1), ("b", 2, 0)], schema)
    assert sorted(tuple(r) for r in latest(log, ["k"], ["v"]).collect()) == [("a", 3), ("b", 2)]
