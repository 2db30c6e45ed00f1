"""Search for benchmark items inside documents.

An item is leaked into a document that contains most of its word shingles.
Items are short and documents can be very long, so their similarity is tiny
and says nothing; what counts is how much of the item the document holds.

Items are divided into partitions by their number of shingles. Each item is
sketched by its smallest hash values, as many as its partition needs: so many
that a document with the required share of the item can't miss all of them.
A document's hashes are looked up among the sketches, and every candidate is
then verified on all shingles of the item. No leak is lost, however long the
document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecyclekit.llm.text_arrays import caseless, letter_words, shingle_hashes, slices, text_bytes, word_hashes
from lifecyclekit.sources.storage import store_in_shared_dir

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def sketch_length(shingles: int, containment: float) -> int:
    """Hash values kept for an item with so many shingles, the same throughout its size partition.

    Partitions are bounded by powers of two. A document that holds the
    required share of an item lacks fewer shingles than this.
    """
    largest = (1 << shingles.bit_length()) - 1
    return largest - math.ceil(containment * largest - 1e-9) + 1


class ItemIndex(NamedTuple):
    """Sorted sketch values with their items, and all shingles of each item."""

    values: np.ndarray
    items: np.ndarray
    shingles: list[np.ndarray]

    @classmethod
    def build(cls, shingles: list[np.ndarray], containment: float) -> ItemIndex:
        sketches = [np.sort(s)[:sketch_length(len(s), containment)] for s in shingles]
        values = np.concatenate([np.empty(0, "u8"), *sketches])
        items = np.repeat(np.arange(len(shingles)), [len(s) for s in sketches])
        order = np.argsort(values, kind="stable")
        return cls(values[order], items[order], shingles)

    def candidates(self, hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Pairs of a text and an item of whose sketch the text has a value."""
        seen = np.zeros(1 << 20, "?")
        low = np.uint64(len(seen) - 1)
        seen[self.values & low] = True
        maybe = np.flatnonzero(seen[hashes & low])
        first = np.searchsorted(self.values, hashes[maybe])
        count = np.searchsorted(self.values, hashes[maybe], side="right") - first
        texts = np.repeat(owners[maybe], count)
        place = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.unique(np.stack([texts, self.items[place]], 1), axis=0)


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the number of its text."""
    return word_hashes(*caseless(*text_bytes(texts)), letter_words())


def find_in_batch(index: ItemIndex, texts: pa.Array, sizes: list[int], containment: float) -> list[tuple[int, int, int]]:
    """(text, item, shared shingles) of every leak; ``sizes`` are the numbers of words in the items' shingles."""
    found = text_words(texts)
    hashes, owners = map(np.concatenate, zip(*(shingle_hashes(*found, size) for size in sizes)))
    if len(sizes) > 1:
        order = np.argsort(owners, kind="stable")
        hashes, owners = hashes[order], owners[order]
    found, text, own = [], -1, hashes
    for at, item in index.candidates(hashes, owners).tolist():
        if at != text:
            text, own = at, hashes[np.searchsorted(owners, at):np.searchsorted(owners, at, side="right")]
        wanted = index.shingles[item]
        shared = int(np.isin(wanted, own).sum())
        if shared >= containment * len(wanted) - 1e-9:
            found.append((at, item, shared))
    return found


def item_blocks(items: DataFrame, item_id: str, text: str, words: int, containment: float, block_shingles: int,
                shortest: int) -> Iterator[tuple[pa.Array, ItemIndex, list[int]]]:
    """The items' ids, index and sizes of shingles, in blocks of about ``block_shingles`` shingles.

    Items of fewer than ``words`` words, but at least ``shortest``, are one shingle.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, owners = text_words(part.column("text"))
                own = np.split(found, np.searchsorted(owners, np.arange(1, part.num_rows)))
                sizes = [min(len(w), words) if len(w) >= shortest else 0 for w in own]
                sets = [np.unique(shingle_hashes(w, np.zeros(len(w), "i8"), n)[0]) if n else w[:0] for w, n in zip(own, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id"), pa.array(sizes, pa.int32()), pa.array([x.view("i8") for x in sets], pa.list_(pa.int64()))],
                    ["item_id", "size", "shingles"])

    plain = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).distinct()
    kind = plain.schema["item_id"].dataType.simpleString()
    sets = store_in_shared_dir(
        plain.mapInArrow(read, f"item_id {kind}, size int, shingles array<long>").where(F.size("shingles") > 0), "item-shingles")
    total = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = -(-total // block_shingles)
    for block in range(blocks):
        own = sets.where(F.pmod(F.xxhash64("item_id", "shingles"), F.lit(blocks)) == block).toArrow()
        lists = own.column("shingles").to_pylist()
        yield own.column("item_id").combine_chunks(), ItemIndex.build(
            [np.array(x, "i8").view("u8") for x in lists], containment), sorted(set(own.column("size").to_pylist())) or [words]


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text", words: int = SHINGLE_WORDS, containment: float = CONTAINMENT,
               block_shingles: int = 2_000_000, shortest: int = 1) -> DataFrame:
    """``doc_id, item_id, shared, shingles, containment`` for each item found in a document.

    Words are runs of letters and digits of any script, capitals and small
    letters alike. An item with fewer than ``words`` words must stand whole in
    the document; one with fewer than ``shortest``, or without text, is in no
    document, and a document without text has no item. Repeated items
    count once, repeated documents are reported each. The items go to the
    executors in blocks of bounded size, and each block takes one pass over
    the documents.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    doc_kind = plain.schema["doc_id"].dataType.simpleString()
    item_kind = items.schema[item_id].dataType.simpleString()
    schema = f"doc_id {doc_kind}, item_id {item_kind}, shared int, shingles int, containment double"
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, index, sizes in item_blocks(items, item_id, item_text, words, containment, block_shingles, shortest):
        def search(batches: Iterator[pa.RecordBatch], ids=ids, index=index, lengths=sizes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    rows = find_in_batch(index, part.column("text"), lengths, containment)
                    if rows:
                        at, item, shared = map(list, zip(*rows))
                        sizes = [len(index.shingles[i]) for i in item]
                        yield pa.RecordBatch.from_arrays(
                            [part.column("doc_id").take(pa.array(at)), ids.take(pa.array(item)),
                             pa.array(shared, pa.int32()), pa.array(sizes, pa.int32()),
                             pa.array(np.array(shared) / np.array(sizes))],
                            ["doc_id", "item_id", "shared", "shingles", "containment"])
        found = found.unionByName(plain.mapInArrow(search, schema))
    return found


def drop_leaked(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                item_text: str = "text", words: int = SHINGLE_WORDS, containment: float = CONTAINMENT,
                block_shingles: int = 2_000_000, shortest: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without those that hold a benchmark item, all columns kept and nothing shuffled.

    Items of fewer than ``shortest`` words are left out: a document that has such a phrase need not have it from there.
    """
    for _, index, sizes in item_blocks(items, item_id, item_text, words, containment, block_shingles, shortest):
        def clean(batches: Iterator[pa.RecordBatch], index=index, sizes=sizes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text):
                    keep = np.ones(part.num_rows, "?")
                    keep[[at for at, _, _ in find_in_batch(index, part.column(text), sizes, containment)]] = False
                    yield part.filter(pa.array(keep))
        docs = docs.mapInArrow(clean, docs.schema)
    return docs
