"""Table sources: read the input tables with a declared schema.

Every reader checks that the columns the report needs exist with a usable type
and casts them to the declared type, so the operators downstream can rely on
the schema whatever the storage format (Parquet files, a catalog table, JDBC).
Only the columns the report uses are selected, so Parquet scans read just
those columns.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import history

MONEY = T.DecimalType(18, 2)

_STRING = (T.StringType, T.VarcharType, T.CharType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = (*_INTEGRAL, T.FloatType, T.DoubleType, T.DecimalType)
_TIME = (T.TimestampType, T.TimestampNTZType, T.DateType)

# column -> (accepted source types, declared type)
TRANSACTION_COLUMNS: dict[str, tuple[tuple[type, ...], T.DataType]] = {
    "customer_id": (_STRING, T.StringType()),
    "created_at": (_TIME, T.TimestampNTZType()),
    "status": (_STRING, T.StringType()),
    "total_price": (_NUMERIC, MONEY),
    "fees": (_NUMERIC, MONEY),
    "donation_amount": (_NUMERIC, MONEY),
    "marketplace_name": (_STRING, T.StringType()),
    "variant_id": (_INTEGRAL, T.LongType()),
}
USER_COLUMNS = {
    "customer_id": (_STRING, T.StringType()),
    "system_created_at": (_TIME, T.TimestampNTZType()),
}
PRODUCT_COLUMNS = {
    "variant_id": (_INTEGRAL, T.LongType()),
    "transformed_category": (_STRING, T.StringType()),
}
PLATFORM_LABEL_COLUMNS = {
    "marketplace_name": (_STRING, T.StringType()),
    "platform_label": (_STRING, T.StringType()),
    "display_rank": (_INTEGRAL, T.IntegerType()),
}
CATEGORY_LABEL_COLUMNS = {
    "transformed_category": (_STRING, T.StringType()),
    "category_label": (_STRING, T.StringType()),
    "display_rank": (_INTEGRAL, T.IntegerType()),
}


def check_columns(df: DataFrame, columns: dict, table: str) -> None:
    """Fail with a clear message when a needed column is missing or unusable."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name, (accepted, _) in columns.items():
        if name not in fields:
            raise ValueError(f"{table}: required column {name!r} is missing")
        if not isinstance(fields[name], accepted):
            raise TypeError(
                f"{table}: column {name!r} has type {fields[name].simpleString()}, "
                f"which cannot be read as {columns[name][1].simpleString()}"
            )


def _cast(df: DataFrame, name: str, target: T.DataType) -> Column:
    col = F.col(name)
    if df.schema[name].dataType != target:
        col = col.cast(target)
    return col.alias(name)


def _typed(df: DataFrame, columns: dict, table: str, extra: tuple[str, ...] = ()) -> DataFrame:
    check_columns(df, columns, table)
    kept = [c for c in extra if c in df.columns]
    return df.select(*kept, *[_cast(df, n, t) for n, (_, t) in columns.items()])


def scan_transactions(df: DataFrame, keep_id: bool = False) -> DataFrame:
    """The eight transaction columns the report uses, money as exact decimals.

    Float money is rounded to the cent (half away from zero) by the cast, so
    later sums are exact and independent of partitioning. With ``keep_id`` the
    ``transaction_id`` column is kept in front when the source has one.
    """
    return _typed(df, TRANSACTION_COLUMNS, "transactions", ("transaction_id",) if keep_id else ())


def scan_users(df: DataFrame) -> DataFrame:
    """Registration rows, every row kept (a customer may register many times)."""
    return _typed(df, USER_COLUMNS, "users")


def scan_products(df: DataFrame) -> DataFrame:
    """The variant-to-category catalogue; repeated variants are kept."""
    return _typed(df, PRODUCT_COLUMNS, "products")


def scan_platform_labels(df: DataFrame) -> DataFrame:
    """Raw marketplace name to display label, with the label's display rank."""
    return _typed(df, PLATFORM_LABEL_COLUMNS, "platform_labels")


def scan_category_labels(df: DataFrame) -> DataFrame:
    """Raw category to display label, with the label's display rank."""
    return _typed(df, CATEGORY_LABEL_COLUMNS, "category_labels")


class TableSource:
    """Reads the input tables from a folder of ``<name>.parquet`` files.

    Where the payment log is also stored by month (``sources.history``) and
    has not changed since, a window of payments is read from its months alone.
    ``history_path`` names that storage if it is not at its default place.
    """

    def __init__(self, spark: SparkSession, folder: str, history_path: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.history_path = history_path

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def stored_by_month(self) -> str | None:
        """The path of an up-to-date payment history, or None."""
        log = f"{self.folder}/transactions.parquet"
        path = self.history_path or history.default_path(self.spark, log)
        return path if history.is_current(self.spark, log, path) else None

    def payments(self, start: date, end: date) -> DataFrame:
        """The log's rows from ``start`` on and before ``end``, both month starts, and maybe others."""
        path = self.stored_by_month
        return history.read_history(self.spark, path, start, end) if path else self.raw("transactions")

    def transactions(self, keep_id: bool = False, window: tuple[date, date] | None = None) -> DataFrame:
        """All payments, or at least those of ``window``."""
        return scan_transactions(self.payments(*window) if window else self.raw("transactions"), keep_id=keep_id)

    def users(self) -> DataFrame:
        return scan_users(self.raw("users"))

    def products(self) -> DataFrame:
        return scan_products(self.raw("products"))

    def platform_labels(self) -> DataFrame:
        return scan_platform_labels(self.raw("platform_labels"))

    def category_labels(self) -> DataFrame:
        return scan_category_labels(self.raw("category_labels"))


class CatalogueSource(TableSource):
    """Reads the input tables by name from a database of the session's catalogue."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, database)

    def raw(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.folder}.{name}")

    @property
    def stored_by_month(self) -> None:
        """The catalogue knows how its tables are stored."""
        return None
