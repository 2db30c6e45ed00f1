"""Table sources check the columns they need and cast them to the declared types."""

from __future__ import annotations

from decimal import Decimal

import pytest

from helpers import TRANSACTIONS, txn
from lifecyclekit.sources.tables import scan_products, scan_transactions, scan_users


def test_transactions_are_cast_to_declared_types(spark):
    df = spark.createDataFrame([txn("A", "2024-01-10", 1.005, fees=2.675)], TRANSACTIONS)
    out = scan_transactions(df)
    assert out.columns == ["customer_id", "created_at", "status", "total_price", "fees", "donation_amount",
                           "marketplace_name", "variant_id"]
    assert dict(out.dtypes)["total_price"] == "decimal(18,2)"
    row = out.collect()[0]
    # The stored floats are just below the half cent, so they round down.
    assert (row.total_price, row.fees, row.donation_amount) == (Decimal("1.00"), Decimal("2.67"), None)


def test_missing_column_fails(spark):
    df = spark.createDataFrame([txn("A", "2024-01-10", 1)], TRANSACTIONS).drop("fees")
    with pytest.raises(ValueError, match="fees"):
        scan_transactions(df)


def test_unusable_type_fails(spark):
    users = spark.createDataFrame([("A", True)], "customer_id STRING, system_created_at BOOLEAN")
    with pytest.raises(TypeError, match="system_created_at"):
        scan_users(users)
    products = spark.createDataFrame([("x", "games")], "variant_id STRING, transformed_category STRING")
    with pytest.raises(TypeError, match="variant_id"):
        scan_products(products)


def test_rows_are_kept_as_they_are(spark):
    users = spark.createDataFrame([("A", "2024-01-01 00:00:00"), ("A", "2024-01-01 00:00:00"), ("a ", "2024-02-01 00:00:00")],
                                  "customer_id STRING, system_created_at STRING").selectExpr(
        "customer_id", "CAST(system_created_at AS TIMESTAMP_NTZ) AS system_created_at")
    assert sorted(r.customer_id for r in scan_users(users).collect()) == ["A", "A", "a "]
