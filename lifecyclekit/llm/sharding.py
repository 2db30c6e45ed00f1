"""Placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is prime. The shards take turns, each claiming its most preferred slot
that is still free, until the table is full. All shards then own nearly the
same number of slots, and adding or removing a shard moves few slots of the
others. A row's key is hashed to a slot; the table, whose size is fixed, is
broadcast, so placing a row is one look-up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the owning shard for each of ``size`` slots (``size`` must be prime)."""
    if not shards:
        raise ValueError("at least one shard is needed")
    if len(set(shards)) != len(shards):
        raise ValueError("shard names must differ")
    if size < len(shards) or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime of at least the number of shards")
    slots, steps = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        slots.append(int.from_bytes(digest[:8], "big") % size)
        steps.append(int.from_bytes(digest[8:], "big") % (size - 1) + 1 if size > 2 else 1)
    owner = [-1] * size
    free = size
    while free:
        for shard, step in enumerate(steps):
            while owner[slots[shard]] >= 0:
                slots[shard] = (slots[shard] + step) % size
            owner[slots[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def place_rows(df: DataFrame, key: str | Column, shards: Sequence[str], size: int = TABLE_SIZE,
               output: str = "shard") -> DataFrame:
    """``df`` with the name of each row's shard in column ``output``.

    Rows with equal keys share a shard, rows without a key share one too. An
    input column named ``output`` is replaced. An empty input gives no rows.
    """
    spark = df.sparkSession
    owners = ",".join(map(str, lookup_table(shards, size)))
    names = F.array(*[F.lit(name) for name in shards])
    slot, found = "_shard_slot", "_shard_owner"
    table = spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias(slot, found)).select(
        slot, F.element_at(names, F.col(found).cast("int") + 1).alias(found))
    key = F.col(key) if isinstance(key, str) else key
    placed = df.withColumn(slot, F.pmod(F.xxhash64(key), F.lit(size)).cast("int"))
    # The table has `size` rows, whatever the size of the data.
    placed = placed.join(F.broadcast(table), slot)
    return placed.withColumn(output, F.col(found)).drop(slot, found)
