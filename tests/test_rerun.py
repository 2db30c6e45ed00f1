"""The stored monthly table: equal to a fresh computation after each run,
unchanged by a repeated run, and repaired by re-running after a stop."""

from __future__ import annotations

from datetime import date

from helpers import txn, write_tables
from lifecyclekit.config import ReportConfig
from lifecyclekit.plans import jobs, rerun
from lifecyclekit.sources.storage import list_names

CONFIG = ReportConfig(start=date(2024, 1, 1), end=date(2024, 4, 1))
USERS = [("A", "2023-12-01"), ("B", "2024-01-02")]
ROWS = [txn("A", "2024-01-10", 10), txn("B", "2024-02-10", 20), txn("A", "2024-03-10", 30)]
LATE = [txn("B", "2024-01-20", 5)]


def fresh(spark, folder):
    return sorted(tuple(r) for r in jobs.core_metrics(spark, folder, CONFIG).select(*rerun.STORED_COLUMNS).collect())


def stored(spark, table):
    return sorted(tuple(r) for r in rerun.read_monthly_table(spark, table).collect())


def test_rerun_replaces_only_changed_months(spark, tmp_path):
    table = f"{tmp_path}/monthly"
    v1 = write_tables(spark, f"{tmp_path}/v1", ROWS, USERS)
    v2 = write_tables(spark, f"{tmp_path}/v2", ROWS + LATE, USERS)

    assert sorted(tuple(r) for r in rerun.monthly_metrics_rerun(spark, v1, CONFIG, table).collect()) == fresh(spark, v1)
    commits = list_names(spark, f"{table}/_commits")
    assert len(commits) == 1

    rerun.monthly_metrics_rerun(spark, v1, CONFIG, table)
    assert list_names(spark, f"{table}/_commits") == commits
    assert stored(spark, table) == fresh(spark, v1)

    changed = rerun.refresh_monthly_table(jobs.core_metrics(spark, v2, CONFIG), table)
    # January gains a row and a buyer; February's prior-month buyers change.
    assert changed == 2
    assert stored(spark, table) == fresh(spark, v2)


def test_stopped_run_leaves_no_trace_and_rerun_repairs(spark, tmp_path):
    table = f"{tmp_path}/monthly"
    v1 = write_tables(spark, f"{tmp_path}/v1", ROWS, USERS)
    v2 = write_tables(spark, f"{tmp_path}/v2", ROWS + LATE, USERS)
    rerun.monthly_metrics_rerun(spark, v1, CONFIG, table)
    before = stored(spark, table)

    # A run that stops after writing its rows but before its commit marker.
    changes = rerun.changed_months(jobs.core_metrics(spark, v2, CONFIG).select(*rerun.STORED_COLUMNS),
                                   rerun.read_monthly_table(spark, table))
    changes.withColumn("seq", changes["txn_total"] * 0 + 2).write.parquet(f"{table}/runs/stopped")
    assert stored(spark, table) == before

    rerun.monthly_metrics_rerun(spark, v2, CONFIG, table)
    assert stored(spark, table) == fresh(spark, v2)
