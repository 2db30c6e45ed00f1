"""Exact deduplication that takes the most frequent texts out of the shuffle.

Texts are compared by the SHA-256 of their normalised form. A few texts can
make up a large share of a crawl, and a shuffle by digest would send all
copies of one to a single task. Misra-Gries counters, kept for each partition
and added up, find every frequent digest. For these the surviving row and the
number of copies are computed exactly, in an aggregation that shrinks before
it shuffles, and broadcast; their copies are settled without a shuffle. All
other groups are small and take the ordinary way.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lifecyclekit.llm.members import Members
from lifecyclekit.sources.storage import new_folder, passing_tables, shared_dir, store_in_shared_dir, store_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, as bytes; a missing text counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256))


def misra_gries(counts: pd.Series, batch: pd.Series, counters: int) -> pd.Series:
    """Adds a batch of counts per key and cuts back to ``counters`` keys.

    Each cut takes the same amount from every key that is left, so no count
    is ever too high, and none too low by more than rows / (counters + 1).
    """
    counts = counts.add(batch, fill_value=0)
    if len(counts) > counters:
        cut = counts.nlargest(counters + 1).iloc[-1]
        counts = counts[counts > cut] - cut
    return counts


def frequent_digests(digests: DataFrame, counters: int = 20_000, least: int = 100) -> DataFrame:
    """Digests that may belong to large groups, at most ``counters`` rows.

    With n rows, every digest with more than 2 n / (counters + 1) + ``least``
    copies is among them.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="float64")
        for batch in batches:
            counts = misra_gries(counts, batch["digest"].value_counts(), counters)
        if len(counts):
            yield pd.DataFrame({"digest": counts.index, "copies": counts.to_numpy("int64")})

    floor = max(digests.count() / (counters + 1), least)
    return (
        digests.select("digest").mapInPandas(count, "digest binary, copies long")
        .groupBy("digest").agg(F.sum("copies").alias("copies"))
        .where(F.col("copies") > floor).select("digest")
    )


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", counters: int = 20_000,
                least: int = 100) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they differ in white space alone; a missing text is
    an empty one. Of equal texts the row with the most code points stays, then
    the one with the smallest id; rows without an id come last. Exactly one row
    of each group is ``kept``, also where ids are missing or repeated. Other
    columns are ignored; an empty table gives no rows.
    """
    digests = store_in_shared_dir(
        docs.select(F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias("digest"),
                    F.coalesce(F.length(text), F.lit(0)).alias("points"),
                    F.monotonically_increasing_id().alias("row")), "text-digests")
    rank = F.struct((-F.col("points")).alias("points"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    best, size = F.min(rank).alias("best"), F.count(F.lit(1)).alias("group_size")

    frequent = frequent_digests(digests, counters, least)
    # Both broadcasts hold at most `counters` rows.
    winners = digests.join(F.broadcast(frequent), "digest", "left_semi").groupBy("digest").agg(best, size)
    winners = store_in_shared_dir(winners, "frequent-texts")
    settled = digests.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = (
        digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
        .select("digest", "doc_id", "row", best_of(rank, group), F.count(F.lit(1)).over(group).alias("group_size"))
    )
    return settled.select(others.columns).unionByName(others).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def best_of(rank: Column, group) -> Column:
    return F.min(rank).over(group).alias("best")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the copies of texts that stay in another row, all columns kept.

    A row with another text stays even if its id is that of a dropped one.
    """
    spark = docs.sparkSession
    with passing_tables(spark):
        copies = find_copies(docs, doc_id, text).where(~F.col("kept")).select(
            F.col("doc_id").alias("_copy_id"), F.unhex("text_sha256").alias("_copy_text"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("_same_id"))
        copies = store_table(copies, new_folder(shared_dir(spark), "copies"))
    named = Members(copies, "_copy_id")
    same_row = F.col(doc_id).eqNullSafe(F.col("_copy_id")) & (text_digest(F.col(text)) == F.col("_copy_text"))
    left = named.without(docs, doc_id).unionByName(named.among(docs, doc_id).join(copies.hint("merge"), same_row, "left_anti"))
    # The id does not tell these from the row that stays.
    repeated = copies.where("_same_id").distinct()
    if repeated.isEmpty():
        return left
    longest = F.max_by(F.struct(*(F.col(c) for c in docs.columns)), F.struct(F.length(text), F.col(text)))
    return left.unionByName(
        docs.join(repeated, same_row).groupBy("_copy_id", "_copy_text").agg(longest.alias("_row")).select("_row.*"))
