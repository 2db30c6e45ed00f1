"""Streaming aggregates kept as an idempotent change log.

Payments are read with Structured Streaming's file source and aggregated with
a stateful ``groupBy`` in *update* mode: each micro-batch emits, for every key
it touched, the key's new running totals (not a delta). Late rows simply
update their own month's key, with no watermark that could drop them.

``foreachBatch`` appends the emitted rows to a change log partitioned by
``batch_id``. Because every row carries a running total, the current value of
a key is the row with the highest ``batch_id``; a micro-batch replayed after a
failure writes the same values again and changes nothing. The checkpoint
holds the source offsets and the aggregation state, so a stopped stream
resumes where it left off, neither losing nor double-counting rows.

Distinct buyers cannot be counted by a streaming aggregation directly, so the
state is kept at the (key, customer) grain and buyers are counted when the
log is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import TRANSACTION_COLUMNS, scan_transactions

RAW_TRANSACTION_SCHEMA = (
    "transaction_id BIGINT, customer_id STRING, created_at TIMESTAMP_NTZ, status STRING, total_price FLOAT, "
    "fees FLOAT, donation_amount FLOAT, marketplace_name STRING, variant_id BIGINT"
)


def payment_stream(spark: SparkSession, folder: str, file_glob: str = "*", schema: str = RAW_TRANSACTION_SCHEMA,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Payments arriving as files in ``folder``, as a stream; a micro-batch takes all new files unless limited."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(folder)
    missing = [c for c in TRANSACTION_COLUMNS if c not in stream.columns]
    if missing:
        raise ValueError(f"payment stream lacks columns {missing}")
    return scan_transactions(stream)


def run_to_log(aggregate: DataFrame, log_path: str, checkpoint_path: str, available_now: bool = True):
    """Runs a streaming aggregation in update mode into a ``batch_id``-partitioned log.

    With ``available_now`` the query processes everything available and stops;
    otherwise it keeps running and the handle is returned.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{log_path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_log(spark: SparkSession, log_path: str, schema: str) -> DataFrame:
    """All rows of a change log; empty (with ``schema``) before the first batch."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(log_path)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], f"{schema}, batch_id INT")
    return spark.read.schema(f"{schema}, batch_id INT").parquet(log_path)


def latest(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Current value of every key: the logged row with the highest ``batch_id``."""
    newest = F.max_by(F.struct(*values), "batch_id").alias("v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
