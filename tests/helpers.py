"""Builders for small input tables written as Parquet, and result comparison."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

TRANSACTIONS = (
    "transaction_id BIGINT, customer_id STRING, created_at TIMESTAMP_NTZ, status STRING, total_price FLOAT, "
    "fees FLOAT, donation_amount FLOAT, marketplace_name STRING, variant_id BIGINT"
)
USERS = "registration_id BIGINT, customer_id STRING, system_created_at TIMESTAMP_NTZ"
PRODUCTS = "variant_id BIGINT, transformed_category STRING, variant_name STRING"
PLATFORM_LABELS = "marketplace_name STRING, platform_label STRING, display_rank INT"
CATEGORY_LABELS = "transformed_category STRING, category_label STRING, display_rank INT"

# Label maps of the small tables: seven merchants share one label, four map
# to themselves and mp-11 is left unmapped; categories cat-00..cat-13 are
# tracked and cat-14 is not.
PLATFORM_ROWS = [(f"mp-{i:02d}", "partners", 1) for i in range(7)] + [
    (f"mp-{i:02d}", f"mp-{i:02d}", i - 5) for i in range(7, 11)]
CATEGORY_ROWS = [(f"cat-{i:02d}", f"cat-{i:02d}", i + 1) for i in range(14)]


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text if " " in text or "T" in text else text + " 00:00:00")


def txn(customer, created, price, status="SUCCESS", fees=None, donation=None, platform="mp-07", variant=1, tid=None):
    return (tid, customer, ts(created), status, None if price is None else float(price),
            None if fees is None else float(fees), None if donation is None else float(donation), platform, variant)


def write_tables(spark: SparkSession, folder: str, transactions, users, products=None,
                 platform_labels=None, category_labels=None) -> str:
    """Writes the five input tables as ``<folder>/<name>.parquet`` and returns ``folder``."""
    rows = [(i + 1 if r[0] is None else r[0], *r[1:]) for i, r in enumerate(transactions)]
    users = [(i + 1, c, ts(t)) for i, (c, t) in enumerate(users)]
    products = products if products is not None else [(1, "cat-00", "variant one")]
    tables = {
        "transactions": (rows, TRANSACTIONS),
        "users": (users, USERS),
        "products": (products, PRODUCTS),
        "platform_labels": (platform_labels if platform_labels is not None else PLATFORM_ROWS, PLATFORM_LABELS),
        "category_labels": (category_labels if category_labels is not None else CATEGORY_ROWS, CATEGORY_LABELS),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x) for x in row)


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """Order-insensitive comparison with a tolerance on floats."""
    a = sorted([tuple(_norm(v) for v in r) for r in left], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in right], key=_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if u == v:
                continue
            if isinstance(u, float) and isinstance(v, float) and math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6):
                continue
            return False, f"{x} != {y}"
    return True, ""


def by_month(df, key: str = "report_month") -> dict:
    """Rows of a small result keyed by month, as dicts."""
    return {r[key]: r.asDict() for r in df.collect()}


D = date
