"""Results on a few payments and registrations made up for the test.

The rows in EXPECTED were recorded from a run and then traced by reading; they
guard against changes and are no independent calculation.
"""

from __future__ import annotations

import pytest

from helpers import txn, write_tables
from lifecyclekit.plans import jobs
from lifecyclekit.streaming import jobs as streams

TRANSACTIONS = [
    txn("a", "2024-01-05", 10, fees=1),
    txn("a", "2024-02-05", 20, variant=2),
    txn("b", "2024-02-29 23:59:59.999999", 5, donation=2, platform="mp-00"),
    txn("a", "2024-02-10", 7, status="FAILED"),
    txn("b", "2024-04-01", 8, platform="mp-11", variant=9),
    txn(None, "2024-02-11", 3, platform=None),
    txn("c", "2023-12-31", 4),
]
USERS = [("a", "2024-01-01"), ("a", "2024-03-01"), ("b", "2024-03-03"), ("d", "2024-01-20")]
# Variant 2 is listed twice, so each of its payments counts in two categories.
PRODUCTS = [(1, "cat-00", "one"), (2, "cat-01", "two"), (2, "cat-14", "two again"), (3, None, "none")]

EXPECTED = {
    "map_platform": {("mp-11", "Other"), ("mp-07", "mp-07"), ("mp-00", "partners"), (None, "Other")},
    "map_category": {("cat-00", "cat-00"), ("cat-14", "Other"), ("cat-01", "cat-01"), (None, "Other")},
    "signup_month": {("a", "2024-01-01"), ("b", "2024-03-01"), ("d", "2024-01-01")},
    "active_customer_months": {
        ("c", "2023-12-01", 4, 1), ("a", "2024-01-01", 11, 1), ("a", "2024-02-01", 20, 1),
        ("b", "2024-02-01", 7, 1), ("b", "2024-04-01", 8, 1)},
    "bought_prev_month": {
        ("c", "2023-12-01", False), ("a", "2024-01-01", False), ("a", "2024-02-01", True),
        ("b", "2024-02-01", False), ("b", "2024-04-01", False)},
    "signup_first_purchase": {
        ("a", "2024-01-01", "2024-01-01"), ("b", "2024-03-01", "2024-02-01"), ("d", "2024-01-01", None)},
    "monthly_signups": {("2024-01-01", 2), ("2024-03-01", 1)},
    "monthly_first_buyers": {("2023-12-01", 1), ("2024-01-01", 1), ("2024-02-01", 1)},
    "month_spine": {("2023-12-01", 0, 1), ("2024-01-01", 2, 1), ("2024-02-01", 0, 1), ("2024-03-01", 1, 0)},
    "cumulative_totals": {("2023-12-01", 0, 1), ("2024-01-01", 2, 2), ("2024-02-01", 2, 3), ("2024-03-01", 3, 3)},
    "cohort_retention_matrix": {
        ("2023-12-01", 0, "2023-12-01", 1, 1), ("2024-01-01", 0, "2024-01-01", 1, 1), ("2024-01-01", 1, "2024-02-01", 1, 1),
        ("2024-02-01", 0, "2024-02-01", 1, 1), ("2024-02-01", 2, "2024-04-01", 1, 1)},
    "platform_raw_breakdown": {
        ("2024-01-01", "mp-07", 11, 1, 1), ("2024-02-01", "mp-07", 20, 1, 1), ("2024-02-01", "mp-00", 7, 1, 1),
        ("2024-02-01", None, 3, 1, 0), ("2024-04-01", "mp-11", 8, 1, 1)},
    "category_raw_breakdown": {
        ("2024-01-01", "cat-00", 11, 1, 1), ("2024-02-01", "cat-00", 10, 2, 1), ("2024-02-01", "cat-01", 20, 1, 1),
        ("2024-02-01", "cat-14", 20, 1, 1), ("2024-04-01", None, 8, 1, 1)},
    "dimension_values": {
        ("platform", "mp-00"), ("platform", "mp-07"), ("platform", "mp-11"),
        ("category", "cat-00"), ("category", "cat-01"), ("category", "cat-14")},
    "unmapped_platforms": {("mp-11",)},
    "unmapped_categories": {("cat-14",)},
    "null_category_rows": {(1, 1)},
}


def plain(df) -> set:
    return {tuple(v if v is None or isinstance(v, (str, bool, int)) else str(v) if hasattr(v, "year") else float(v)
                  for v in row) for row in df.collect()}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("hand")), TRANSACTIONS, USERS, PRODUCTS)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_rows(spark, tables, name):
    found = getattr(jobs, name)(spark, tables)
    assert plain(found) == EXPECTED[name] and found.count() == len(EXPECTED[name])


def test_gross_amounts(spark, tables):
    assert [r.amount for r in jobs.gross_amount(spark, tables).orderBy("transaction_id").collect()] == [11, 20, 7, 7, 8, 3, 4]


def test_streams_read_a_table_of_one_file_or_many(spark, tmp_path):
    """The same totals however the table is stored, also after it was written anew."""
    folder = write_tables(spark, str(tmp_path / "many"), TRANSACTIONS, USERS, PRODUCTS)
    expected = {("2023-12-01", 4, 1, 1), ("2024-01-01", 11, 1, 1), ("2024-02-01", 30, 3, 2), ("2024-04-01", 8, 1, 1)}
    assert plain(streams.streaming_monthly_totals(spark, folder)) == expected

    part = next((tmp_path / "many" / "transactions.parquet").glob("part-*"))
    single = tmp_path / "one"
    single.mkdir()
    (single / "transactions.parquet").write_bytes(part.read_bytes())
    assert plain(streams.streaming_monthly_totals(spark, str(single))) == expected

    more = write_tables(spark, str(tmp_path / "more"), [*TRANSACTIONS, txn("e", "2024-05-01", 1)], USERS, PRODUCTS)
    part = next((tmp_path / "more" / "transactions.parquet").glob("part-*"))
    (single / "transactions.parquet").write_bytes(part.read_bytes())
    assert plain(streams.streaming_monthly_totals(spark, str(single))) == expected | {("2024-05-01", 1, 1, 1)}
    assert plain(streams.streaming_first_purchases(spark, more)) == {
        ("a", "2024-01-01"), ("b", "2024-02-01"), ("c", "2023-12-01"), ("e", "2024-05-01")}
