"""Report sink: the wide report as one UTF-8 CSV file.

Spark writes a folder of part files; the report is a single small table (one
row per report line), so it is written as one partition into a staging folder
made by this run, and the part file is then renamed onto the target, replacing
the previous run's file in one filesystem rename. Works on any Hadoop
filesystem (local, HDFS, object stores).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numbers are printed as plain decimals with at least one fractional digit
# (12345.0, -64.54), never in scientific notation.
_DECIMALS = 6


def format_number(c: F.Column) -> F.Column:
    text = c.cast(f"decimal(38,{_DECIMALS})").cast("string")
    text = F.regexp_replace(text, r"0+$", "")
    return F.regexp_replace(text, r"\.$", ".0")


def csv_frame(wide: DataFrame) -> DataFrame:
    """The wide report with numbers as text, ordered by ``row_order``."""
    months = [c for c in wide.columns if c not in ("row_order", "Metric")]
    return wide.select("row_order", "Metric", *[format_number(F.col(f"`{m}`")).alias(m) for m in months])


def report_csv_export(wide: DataFrame, path: str) -> str:
    """Writes ``wide`` to ``path`` as one CSV with a header and no index column.

    The previous file at ``path`` is replaced; ``path`` must not be a folder.
    Returns the path written.
    """
    spark = wide.sparkSession
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    if fs.exists(target) and fs.getFileStatus(target).isDirectory():
        raise ValueError(f"{path} is a folder; the report is written as a single file")
    parent = target.getParent()
    staging = jvm.org.apache.hadoop.fs.Path(parent, f".{target.getName()}.staging-{uuid.uuid4().hex}")
    (
        csv_frame(wide).coalesce(1).sortWithinPartitions("row_order").drop("row_order")
        .write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(staging.toString())
    )
    parts = [s.getPath() for s in fs.listStatus(staging) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    fc.rename(parts[0], target, options)
    fs.delete(staging, True)
    return path

