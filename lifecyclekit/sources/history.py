"""The payment log stored by calendar month.

Payment logs grow in time order, but reports read a window of months. The
history keeps every row of the log under its month, so that a reader opens
only the folders of the months it needs.

A load compares the log's files with those of the load before:

* the same files: nothing is read or written;
* the same files and some new ones: only the new ones are read, and their rows
  are added to their months, late rows included;
* otherwise: months whose rows differ, by a checksum of all rows, are stored anew.

Every load writes to folders of its own. Then it publishes a list of the
folders that make up each month, under the next number, which only one load can
take. A load that stops before leaves the history as it was, and a reader
always sees the whole of one load.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import month_bucket
from .storage import list_files, list_names, place_for, publish_text, read_text, shared_folder

ROWS_PER_FILE = 1_000_000
MONTH = "stored_month"
FOLDER = "payment_history"


def default_path(spark: SparkSession, source: str) -> str | None:
    """Where the history of the log at ``source`` is kept; None if the session names no shared folder."""
    return place_for(spark, FOLDER, source) if shared_folder(spark) else None


def latest_load(spark: SparkSession, path: str) -> tuple[int, dict]:
    """The number and content of the newest list of folders; 0 and an empty one before the first load."""
    names = [n for n in list_names(spark, f"{path}/loads") if n.endswith(".json")]
    if not names:
        return 0, {"files": {}, "months": {}, "schema": None}
    return int(names[-1].removesuffix(".json")), json.loads(read_text(spark, f"{path}/loads/{names[-1]}"))


def count_by_month(rows: DataFrame) -> dict[str, dict]:
    """Row count and checksum of every month; the order of rows does not matter, repeats do."""
    found = rows.groupBy(month_bucket("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("checksum"))
    return {r.month.isoformat(): {"rows": r.rows, "checksum": int(r.checksum)} for r in found.collect()}


def write_months(rows: DataFrame, months: dict[str, dict], folder: str) -> None:
    """Stores the rows of ``months`` under ``folder``, in as many files as their number of rows asks for.

    Each file is written by a task of its own: a task sorts its rows in memory, so it must not get several large months.
    """
    month = month_bucket("created_at").cast("string")
    places, files = [], 0
    for name, own in months.items():
        count = own["rows"] // ROWS_PER_FILE + 1
        places += [F.lit(name), F.struct(F.lit(files).alias("first"), F.lit(count).alias("count"))]
        files += count
    place = F.create_map(*places)[F.col(MONTH)]
    rows.where(month.isin(list(months))).withColumn(MONTH, month).repartitionById(
        files, (place["first"] + F.pmod(F.xxhash64(*rows.columns), place["count"])).cast("int")
    ).write.partitionBy(MONTH).parquet(folder)


def load_history(spark: SparkSession, source: str, path: str) -> None:
    """Brings the history at ``path`` up to date with the Parquet log at ``source``.

    ``created_at`` must be filled. All other columns may have any type or be null.
    """
    number, known = latest_load(spark, path)
    files = list_files(spark, source)
    if number and files == known["files"]:
        return
    folder = f"{path}/data/{uuid.uuid4().hex}"
    added = sorted(files.keys() - known["files"].keys())
    if number and all(files.get(name) == state for name, state in known["files"].items()):
        rows = spark.read.schema(T.StructType.fromJson(known["schema"])).parquet(*added)
        changed = count_by_month(rows)
        months = dict(known["months"])
        for month, own in changed.items():
            old = months.get(month, {"rows": 0, "checksum": 0, "folders": []})
            months[month] = {"rows": old["rows"] + own["rows"], "checksum": old["checksum"] + own["checksum"],
                             "folders": [*old["folders"], f"{folder}/{MONTH}={month}"]}
    else:
        rows = spark.read.parquet(source)
        months = count_by_month(rows)
        same_columns = known["schema"] == json.loads(rows.schema.json())
        changed = {}
        for month, own in months.items():
            old = known["months"].get(month)
            if same_columns and old and (old["rows"], old["checksum"]) == (own["rows"], own["checksum"]):
                own["folders"] = old["folders"]
            else:
                changed[month] = dict(own)
                own["folders"] = [f"{folder}/{MONTH}={month}"]
    if changed:
        write_months(rows, changed, folder)
    publish_text(spark, f"{path}/loads/{number + 1:08d}.json", json.dumps(
        {"files": files, "months": months, "schema": json.loads(rows.schema.json())}))


def read_history(spark: SparkSession, path: str, start: date | None = None, end: date | None = None,
                 months: Collection[str] | None = None) -> DataFrame:
    """The stored rows from the month of ``start`` on and before ``end``, both month starts; without them, all rows.

    ``months`` picks single months by their first day, such as ``2024-01-01``.
    """
    _, known = latest_load(spark, path)
    if known["schema"] is None:
        raise ValueError(f"{path} holds no payment history")
    schema = T.StructType.fromJson(known["schema"])
    folders = [f for month, own in sorted(known["months"].items()) for f in own["folders"]
               if (start is None or month >= start.isoformat()) and (end is None or month < end.isoformat())
               and (months is None or month in months)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def is_current(spark: SparkSession, source: str, path: str | None) -> bool:
    """Whether the history at ``path`` was loaded from the files that ``source`` has now."""
    if not path:
        return False
    number, known = latest_load(spark, path)
    return number > 0 and known["files"] == list_files(spark, source)


def inventory(stored: DataFrame, status: str) -> DataFrame:
    """Per month, the number of stored rows and of successful ones, and the earliest and latest payment."""
    return stored.groupBy(month_bucket("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("stored_rows"), F.count_if(F.col("status") == F.lit(status)).alias("successful_rows"),
        F.min("created_at").alias("first_created_at"), F.max("created_at").alias("last_created_at"))
