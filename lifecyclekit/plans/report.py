"""Report assembly: metric rows, breakdown rows, the long report and its wide
metrics-by-month pivot.

The layout is data (``layout.py``) joined onto the values, with one
``unpivot`` per block rather than a union per row. ``row_order`` is the row
key: the ``  Growth`` and ``  %share`` labels repeat throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CONFIG, ReportConfig
from .layout import BREAKDOWN_LINES, BREAKDOWN_SECTIONS, METRIC_LAYOUT

LONG_COLUMNS = ["row_order", "section", "Metric", "report_month", "value"]
_LAYOUT_SCHEMA = T.StructType([
    T.StructField("row_order", T.IntegerType(), False),
    T.StructField("section", T.StringType(), False),
    T.StructField("Metric", T.StringType(), False),
    T.StructField("column", T.StringType(), True),
])


def month_label(month: str | F.Column = "report_month") -> F.Column:
    """Month heading of the report, like ``Jan-24``."""
    return F.date_format(month, "MMM-yy")


def metric_layout(spark: SparkSession, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """(row_order, section, Metric, column) of the monthly metric block."""
    rows, section = [], None
    for i, (text, column) in enumerate(METRIC_LAYOUT, start=1):
        if column is None:
            section = text
        rows.append((i, section, text.format(currency=config.currency), column))
    return spark.createDataFrame(rows, _LAYOUT_SCHEMA)


def metric_rows(monthly: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The printed monthly metric columns as labelled report rows, one per line and month.

    Section headers and lines without any value keep one row with a null month.
    """
    layout = metric_layout(monthly.sparkSession, config)
    columns = [c for _, c in METRIC_LAYOUT if c is not None]
    values = monthly.selectExpr("report_month", *[f"CAST({c} AS DOUBLE) AS {c}" for c in columns]).unpivot(
        "report_month", columns, "column", "value"
    )
    return layout.join(values, "column", "left").select(*LONG_COLUMNS)


def _breakdown_layout(labels: DataFrame, config: ReportConfig) -> DataFrame:
    """(row_order, section, Metric, dimension, label, column) of the breakdown blocks.

    ``labels`` is (dimension, label, label_order); the row numbers follow from
    each dimension's label count, computed over that small table.
    """
    if config.include_other:
        other = labels.groupBy("dimension").agg((F.max("label_order") + 1).alias("label_order")).select(
            "dimension", F.lit(config.other_label).alias("label"), "label_order")
        labels = labels.unionByName(other)
    everything = Window.partitionBy()
    per_dim = Window.partitionBy("dimension").orderBy("label_order", "label")
    first_row = len(METRIC_LAYOUT)
    n_platform = F.sum(F.when(F.col("dimension") == "platform", 1).otherwise(0)).over(everything)
    n_category = F.sum(F.when(F.col("dimension") == "category", 1).otherwise(0)).over(everything)
    indexed = labels.select(
        "dimension", "label",
        F.row_number().over(per_dim).alias("idx"),
        n_platform.alias("n_platform"), n_category.alias("n_category"),
    )
    sections = F.expr("array({})".format(", ".join(
        f"named_struct('k', {k}, 'dim', '{dim}', 'header', '{header}', 'measure', '{measure}')"
        for k, (dim, header, measure) in enumerate(BREAKDOWN_SECTIONS))))
    lines = F.expr("array({})".format(", ".join(
        "named_struct('j', {}, 'text', {}, 'suffix', '{}')".format(
            j, "CAST(NULL AS STRING)" if text is None else f"'{text}'", suffix)
        for j, (text, suffix) in enumerate(BREAKDOWN_LINES, start=1))))
    per_section = indexed.select("*", F.explode(sections).alias("s")).where(F.col("s.dim") == F.col("dimension"))
    block_p = F.lit(1) + F.col("n_platform") * len(BREAKDOWN_LINES)
    block_c = F.lit(1) + F.col("n_category") * len(BREAKDOWN_LINES)
    k = F.col("s.k")
    base = F.when(k < 3, F.lit(first_row) + k * block_p).otherwise(
        F.lit(first_row) + 3 * block_p + (k - 3) * block_c)
    per_section = per_section.withColumn("header_row", (base + 1).cast("int"))
    headers = per_section.where(F.col("idx") == 1).select(
        F.col("header_row").alias("row_order"), F.col("s.header").alias("section"), F.col("s.header").alias("Metric"),
        F.lit(None).cast("string").alias("dimension"), F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("string").alias("column"),
    )
    body = per_section.select("*", F.explode(lines).alias("l")).select(
        (F.col("header_row") + (F.col("idx") - 1) * len(BREAKDOWN_LINES) + F.col("l.j")).cast("int").alias("row_order"),
        F.col("s.header").alias("section"),
        F.coalesce(F.col("l.text"), F.col("label")).alias("Metric"),
        "dimension", "label",
        F.concat(F.col("s.measure"), F.col("l.suffix")).alias("column"),
    )
    return headers.unionByName(body)


_VALUE_COLUMNS = [f"{m}{s}" for m in ("revenue", "transactions", "customers") for _, s in BREAKDOWN_LINES]


def breakdown_rows(platform_report: DataFrame, category_report: DataFrame, labels: DataFrame,
                   config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Value, growth and share rows per measure and printed label of both breakdowns.

    A printed label without sales still gets its rows, with no month.
    """
    def values(report: DataFrame, dimension: str, label_col: str) -> DataFrame:
        return report.selectExpr(
            f"'{dimension}' AS dimension", f"{label_col} AS label", "report_month",
            *[f"CAST({c} AS DOUBLE) AS {c}" for c in _VALUE_COLUMNS],
        ).unpivot(["dimension", "label", "report_month"], _VALUE_COLUMNS, "column", "value")

    all_values = values(platform_report, "platform", "platform_label").unionByName(
        values(category_report, "category", "category_label"))
    layout = _breakdown_layout(labels, config)
    return layout.join(all_values, ["dimension", "label", "column"], "left").select(*LONG_COLUMNS)


def report_long(metric_block: DataFrame, breakdown_block: DataFrame) -> DataFrame:
    """All report lines in print order, one row per line and month."""
    return metric_block.unionByName(breakdown_block).select(*LONG_COLUMNS)


def report_months(long: DataFrame) -> list:
    """The months with data, in date order (one small row per month)."""
    rows = long.where(F.col("report_month").isNotNull()).select("report_month").distinct().orderBy("report_month")
    return [r[0] for r in rows.collect()]


def report_wide(long: DataFrame, months: list | None = None) -> DataFrame:
    """One column per report month (``MMM-yy``, in date order); missing cells stay empty.

    ``months`` are the report months with sales; without it they are read
    from ``long``, which runs the plan once more.
    """
    months = sorted(months) if months is not None else report_months(long)
    labels = [m.strftime("%b-%y") for m in months]
    keyed = long.withColumn("month_label", month_label("report_month"))
    if not labels:
        return keyed.select("row_order", "Metric").distinct()
    return keyed.groupBy("row_order", "Metric").pivot("month_label", labels).agg(F.first("value", ignorenulls=True))
