"""A small filter that tells most rows of a large table from those that a list of numbers names.

Removing a few rows by a join would send the whole table across the network.
The filter has a fixed largest size, so every task can have it. Rows that it
lets pass are surely not on the list and stay where they are; only the others,
which are on the list but for a few, need a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifecyclekit.llm.text_arrays import mixed

MOST_BITS = 28
BITS_PER_ROW = 8


def slot(numbers: np.ndarray, width: int) -> np.ndarray:
    return mixed(numbers.view("u8")) >> np.uint64(64 - width)


def may_have(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether each number may be among those that ``bits`` were set for; False is certain."""
    at = slot(numbers, len(bits).bit_length() + 5)
    return bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) == 1


class Members:
    """Bits for the numbers in one column, sent to all tasks: at most 2 ** ``MOST_BITS`` of them.

    Beyond that size the filter lets fewer rows pass; results do not depend on it.
    """

    def __init__(self, rows: DataFrame, column: str, bits_per_row: int = BITS_PER_ROW):
        width = min(max((bits_per_row * max(rows.count(), 1)).bit_length(), 16), MOST_BITS)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = slot(batch.column(0).drop_null().to_numpy(), width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((at >> np.uint64(6)).view("i8")), pa.array((np.uint64(1) << (at & np.uint64(63))).view("i8"))],
                    ["word", "bit"])

        found = rows.select(F.col(column).cast("long")).mapInArrow(place, "word long, bit long").groupBy("word").agg(
            F.bit_or("bit").alias("bits")).toArrow()
        bits = np.zeros(1 << width - 6, "u8")
        bits[found.column("word").to_numpy()] = found.column("bits").to_numpy().view("u8")
        self.bits = rows.sparkSession.sparkContext.broadcast(bits)

    def named(self, column: str) -> Column:
        """Whether the column's number may be on the list; a missing number may."""
        known = self.bits

        @F.arrow_udf("boolean")
        def check(numbers: pa.Array) -> pa.Array:
            hits = may_have(known.value, numbers.fill_null(0).to_numpy(zero_copy_only=False))
            return pa.array(hits | numbers.is_null().to_numpy(zero_copy_only=False))

        return check(F.col(column).cast("long"))

    def without(self, rows: DataFrame, column: str) -> DataFrame:
        """The rows that are surely not on the list."""
        return rows.where(~self.named(column))

    def among(self, rows: DataFrame, column: str) -> DataFrame:
        """All others."""
        return rows.where(self.named(column))
