"""Removal of passages that stand in the corpus before.

Every byte covered by a string of a given length that also starts earlier is
removed. Strings are compared through suffix arrays, built in two stages: the
suffixes smaller than their successors are sorted directly, all others are
induced by scanning the finished buckets. Repeats are neighbours in the array
whose common prefix is long enough.

A suffix array of the whole corpus would be many times its size. Each string
is therefore filed under the smallest hash of the short strings inside it,
which depends on nothing but the string. Where a hash occurs only once, so
does the string. The other stretches of text are first brought together by
that hash without their text: a second hash, of the whole stretch, tells the
copies. Text is sent, and sorted, only where different stretches share a hash,
and only the first copy of each. A hash that very many stretches share, as
those do at the edge of a common passage, is replaced by hashes of nearly the
whole string. Texts that turn out to have no repeats are never moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecyclekit.llm.members import Members, may_have
from lifecyclekit.llm.text_arrays import BASE, mixed, slices, span_hashes, text_bytes
from lifecyclekit.sources.storage import store_in_shared_dir

GRAM = 32
PLACE = np.uint64((1 << 21) - 1)
FILTER_BITS = 27
BLOCK_BYTES = 512 << 10
SLICE_BYTES = 1 << 17
PIECE_BYTES = 1 << 20
NAMED_ROWS = 1 << 20
PLACE_BITS = 32
BAND = 8
NO_ID = 2**63 - 1
PLACE_COLUMNS = ["doc_id", "version", "start"]
HEAVY_SHARE = 0.00001


class Stretches(NamedTuple):
    """Runs of string starts that are filed under the same hash at the same place."""

    keys: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    places: np.ndarray


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes, a power of two, from every position on."""
    found, size = data.astype("u8") + np.uint64(1), 1
    while size < GRAM:
        found = found[:-size] * np.uint64(pow(BASE, size, 2**64)) + found[size:]
        size *= 2
    return mixed(found)


def find_stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> Stretches:
    """All starts of strings of ``length`` bytes within one text; ``starts`` count from the first text's begin."""
    none = np.empty(0, "i8")
    if len(data) < length:
        return Stretches(none.view("u8"), none, none, none, none)
    if len(data) > int(PLACE) + 1:  # more places than PLACE can tell apart: one very long text
        found = []
        for a in range(0, len(data) - length + 1, PIECE_BYTES):
            piece = data[a:a + PIECE_BYTES + length - 1]
            own = find_stretches(piece, np.array([0, len(piece)]), length)
            found.append(own._replace(starts=own.starts + a, places=own.places + a))
        return Stretches(*map(np.concatenate, zip(*found)))
    # The low bits hold the place, so that a hash that occurs twice in a stretch makes two of it.
    least = gram_hashes(data) & ~PLACE | np.arange(len(data) - GRAM + 1, dtype="u8") & PLACE
    width, wanted = 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    valid = np.zeros(len(data) + 1, "i4")  # whether a string that starts here ends within its text
    whole = np.diff(bounds) >= length
    valid[bounds[:-1][whole]] += 1
    valid[bounds[1:][whole] - length + 1] -= 1
    valid = np.cumsum(valid)[:len(least)] > 0
    new = np.append(True, (least[1:] != least[:-1]) | ~valid[:-1])
    new[bounds[:-1][whole]] = True
    starts = np.flatnonzero(new & valid)
    ends = np.flatnonzero(np.append(new[1:] | ~valid[1:], True) & valid) + 1
    return Stretches(least[starts] & ~PLACE, np.searchsorted(bounds, starts, side="right") - 1, starts, ends - starts,
                     (least[starts] & PLACE).astype("i8"))


def split_heavy(data: np.ndarray, found: Stretches, heavy: np.ndarray, length: int) -> Stretches:
    """``found`` with the stretches under ``heavy`` hashes cut up and filed by more of their text.

    Equal strings have their smallest hash at the same offset. Strings whose
    offsets differ by less than ``BAND`` have all but ``BAND`` - 1 bytes in
    common, and the hash of these is the new key.
    """
    chosen = np.isin(found.keys, heavy)
    if not chosen.any():
        return found
    _, owners, starts, counts, places = (x[chosen] for x in found)
    of = np.repeat(np.arange(len(starts)), counts)
    each = starts[of] + np.arange(len(of)) - (np.cumsum(counts) - counts)[of]
    band = (places[of] - each) // BAND
    first = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (band[1:] != band[:-1])))
    of, band = of[first], band[first]
    begin = places[of] - band * BAND
    keys = mixed(span_hashes(data.astype("u8") + np.uint64(1), begin, begin + length - BAND + 1) + band.astype("u8"))
    cut = Stretches(keys, owners[of], each[first], np.diff(first, append=len(each)), places[of])
    return Stretches(*(np.concatenate([x[~chosen], y]) for x, y in zip(found, cut)))


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as a number that sorts like them; zeros follow the end."""
    wide = np.append(data, np.zeros(8, "u1")).astype("u8")
    found = np.zeros(len(data), "u8")
    for i in range(8):
        found = found << np.uint64(8) | wide[i:i + len(data)]
    return found


def sort_directly(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """``at`` sorted by the first ``depth`` bytes or more from there, eight at a time where there are ties."""
    words = np.append(words, np.uint64(0))
    at = at[np.argsort(words[at], kind="stable")]
    group = np.cumsum(np.append(True, words[at[1:]] != words[at[:-1]])) if len(at) else at
    for skip in range(8, depth, 8):
        tied = np.flatnonzero(np.append(False, group[1:] == group[:-1]) | np.append(group[1:] == group[:-1], False))
        if not len(tied):
            break
        own, of = at[tied], group[tied]
        more = words[np.minimum(own + skip, len(words) - 1)]
        order = np.lexsort((more, of))
        at[tied], more = own[order], more[order]
        split = np.zeros(len(at), "?")
        split[tied[1:]] = (more[1:] != more[:-1]) & (of[1:] == of[:-1])
        group = np.cumsum(np.append(True, group[1:] != group[:-1]) | split)
    return at


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by at least their first ``depth`` bytes."""
    n = len(data)
    if not n:
        return np.empty(0, "i8")
    # A suffix is smaller than its successor if the next byte that differs from its first is larger.
    change = np.flatnonzero(data[1:] != data[:-1])
    next_change = np.searchsorted(change, np.arange(n))
    smaller = np.zeros(n, "?")
    inside = next_change < len(change)
    turn = change[next_change[inside]]
    smaller[inside] = data[turn + 1] > data[turn]
    direct = sort_directly(words_at(data), np.flatnonzero(smaller), depth + 8)
    limits = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([n - 1]))
    buckets = []

    def hand_on(sorted_part: np.ndarray) -> None:
        """Files the larger predecessors of sorted suffixes, in order, under their first byte."""
        before = sorted_part[sorted_part > 0] - 1
        before = before[~smaller[before]]
        order = np.argsort(data[before], kind="stable")
        first, begin = np.unique(data[before][order], return_index=True)
        for byte, same in zip(first.tolist(), np.split(before[order], begin[1:])):
            induced[byte].append(same)

    for byte in range(256):
        while induced[byte]:
            part = np.concatenate(induced[byte])
            induced[byte] = []
            buckets.append(part)
            hand_on(part)
        part = direct[limits[byte]:limits[byte + 1]]
        if len(part):
            buckets.append(part)
            hand_on(part)
    return np.concatenate(buckets)


def first_starts(data: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """Of the string starts ``wanted``, those whose string stands nowhere before in ``data``."""
    suffixes = suffix_array(data, length)
    suffixes = suffixes[wanted[suffixes]]
    if not len(suffixes):
        return suffixes
    words = words_at(data)
    same = np.arange(len(suffixes) - 1)  # neighbours with a common prefix so far
    for skip in [*range(0, length - 8, 8), length - 8]:
        same = same[words[suffixes[same] + skip] == words[suffixes[same + 1] + skip]]
    new = np.ones(len(suffixes), "?")
    new[same + 1] = False
    return np.minimum.reduceat(suffixes, np.flatnonzero(new))


def repeated_keys(rows: DataFrame, length: int, heavy: int) -> tuple[np.ndarray, np.ndarray]:
    """A bit for every hash prefix under which more than one stretch is filed, and the hashes that very many share.

    The bits have a fixed size. Two hashes may share a bit; then more text is
    compared than need be. Of the others there are at most mean stretches per
    text / ``HEAVY_SHARE``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(find_stretches(*text_bytes(part.column("text")), length).keys.view("i8"))], ["key"])

    least = max(heavy, rows.count() * HEAVY_SHARE)
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    found = (
        rows.select("text").mapInArrow(read, "key long").groupBy("key").count().where("count > 1")
        .groupBy(F.shiftright(slot, 6).alias("word"), F.when(F.col("count") > least, F.col("key")).alias("heavy"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))).alias("bits")).toArrow()
    )
    bits = np.zeros(1 << FILTER_BITS - 6, "u8")
    np.bitwise_or.at(bits, found.column("word").to_numpy(), found.column("bits").to_numpy().view("u8"))
    return bits, found.column("heavy").drop_null().to_numpy().view("u8")


def is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys >> np.uint64(64 - FILTER_BITS)
    return bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1) == 1


def shared_stretches(data: np.ndarray, bounds: np.ndarray, known: tuple[np.ndarray, np.ndarray], length: int) -> Stretches:
    """The stretches whose hash may be that of others too."""
    bits, heavy = known
    found = find_stretches(data, bounds, length)
    again = is_set(bits, found.keys)
    return split_heavy(data, Stretches(*(x[again] for x in found)), heavy, length)


def place_numbers(docs: np.ndarray, versions: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each place in the corpus; few places share one."""
    return (mixed(mixed(docs.view("u8")) ^ versions.view("u8")) + starts.view("u8")).view("i8")


def first_stretches(rows: DataFrame, known, length: int) -> DataFrame:
    """``key, place, doc_id, version, start, count``: of all stretches with the same text, the first in the corpus.

    ``key`` and ``place`` are missing unless stretches with another text are
    filed under the same hash. A ``count`` of 0 names a document with copies.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                data, bounds = text_bytes(part.column("text"))
                keys, owners, starts, counts, _ = shared_stretches(data, bounds, known.value, length)
                contents = span_hashes(data.astype("u8") + np.uint64(1), starts, starts + counts + length - 1)
                # Of copies within one text only the first is sent.
                order = np.lexsort((contents, keys, owners))
                same = [x[order][1:] == x[order][:-1] for x in (contents, keys, owners)]
                copy = np.append(False, same[0] & same[1] & same[2])[:len(order)]
                copied = np.append(copy[1:], False)[:len(order)][~copy]
                first = order[~copy]
                at = pa.array(owners[first])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first].view("i8")), pa.array(contents[first].view("i8")), part.column("doc_id").take(at),
                     part.column("version").take(at), pa.array((starts - bounds[owners])[first]), pa.array(counts[first]),
                     pa.array(copied.astype("i8"))],
                    ["key", "content", *PLACE_COLUMNS, "count", "copied"])

    def settle(found: np.ndarray) -> pa.RecordBatch:
        keys, *place, counts = found
        same = keys[1:] == keys[:-1]
        alone = ~(np.append(same, False) | np.append(False, same))[:len(keys)]
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, mask=alone), pa.array(place_numbers(*place), mask=alone), *map(pa.array, place), pa.array(counts)],
            ["key", "place", *PLACE_COLUMNS, "count"])

    def name(docs: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.unique(np.concatenate(docs))
        none, zero = pa.nulls(len(ids), pa.int64()), pa.array(np.zeros(len(ids), "i8"))
        return pa.RecordBatch.from_arrays([none, none, pa.array(ids), zero, zero, zero], ["key", "place", *PLACE_COLUMNS, "count"])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held, docs, named = None, np.empty((5, 0), "i8"), [np.empty(0, "i8")], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, contents, *places, counts, copied = (c.to_numpy() for c in batch.columns)
            new = np.append((keys[0], contents[0]) != last, (keys[1:] != keys[:-1]) | (contents[1:] != contents[:-1]))
            last = keys[-1], contents[-1]
            docs.append(places[0][~new | (copied > 0)])
            named += len(docs[-1])
            if named > NAMED_ROWS:
                yield name(docs)
                docs, named = [np.empty(0, "i8")], 0
            held = np.concatenate([held, np.array([keys, *places, counts])[:, new]], axis=1)
            done = np.searchsorted(held[0], keys[-1])  # more stretches may follow under the last hash
            yield settle(held[:, :done])
            held = held[:, done:]
        yield settle(held)
        yield name(docs)

    stretches = rows.mapInArrow(
        mark, "key long, content long, doc_id long, version long, start long, count long, copied long")
    return stretches.repartition("key").sortWithinPartitions("key", "content", *PLACE_COLUMNS).mapInArrow(
        pick, "key long, place long, doc_id long, version long, start long, count long")


def compared_stretches(rows: DataFrame, firsts: DataFrame, known, length: int) -> DataFrame:
    """``doc_id, version, start, count``: of ``firsts`` that share a hash, the starts whose string stands nowhere before.

    A ``count`` of 0 names a document with other starts.
    """
    shared = firsts.where("key is not null")
    wanted = Members(shared, "place", PLACE_BITS).bits

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                data, bounds = text_bytes(part.column("text"))
                found = shared_stretches(data, bounds, known.value, length)
                docs, versions = (part.column(c).to_numpy()[found.owners] for c in ("doc_id", "version"))
                begins = found.starts - bounds[found.owners]
                sent = may_have(wanted.value, place_numbers(docs, versions, begins))
                sizes = found.counts[sent] + length - 1
                ends = np.append(0, np.cumsum(sizes))
                text = data[np.repeat(found.starts[sent] - ends[:-1], sizes) + np.arange(ends[-1])]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x[sent]) for x in (found.keys.view("i8"), docs, versions, begins)),
                     pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype("i4")), pa.py_buffer(text)])],
                    ["key", *PLACE_COLUMNS, "text"])

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        _, *numbers, texts = zip(*rows)
        docs, versions, starts = map(np.array, numbers)
        # In the order of the corpus, so that of equal strings the first in the text is the one to keep.
        order = np.lexsort((starts, versions, docs))
        docs, versions, starts = docs[order], versions[order], starts[order]
        sizes = np.array([len(texts[i]) for i in order])
        data = np.frombuffer(b"".join(texts[i] for i in order), "u1")
        ends = np.cumsum(sizes)
        begins = ends - sizes
        wanted = np.zeros(len(data) + 1, "i4")
        wanted[begins] += 1
        wanted[ends - length + 1] -= 1
        new = np.sort(first_starts(data, np.cumsum(wanted[:-1]) > 0, length))
        of = np.searchsorted(begins, new, side="right") - 1
        run = np.flatnonzero(np.append(True, (np.diff(new) != 1) | (np.diff(of) != 0)))
        at = of[run]
        others = np.unique(docs[np.bincount(of, minlength=len(sizes)) < sizes - length + 1])
        none = np.zeros(len(others), "i8")
        found = [(docs[at], versions[at], starts[at] + new[run] - begins[at], np.diff(run, append=len(new))),
                 (others, none, none, none)]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], [*PLACE_COLUMNS, "count"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, named = [], 0, None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", *PLACE_COLUMNS, "text"))):
                if row[-1] is None:
                    named = row[:-1]
                    continue
                if row[:-1] != named:
                    continue  # a copy that was sent for nothing
                named = None
                if size > BLOCK_BYTES and row[0] != rows[-1][0]:
                    yield compare(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[-1])
        if rows:
            yield compare(rows)

    names = shared.select("key", *PLACE_COLUMNS, F.lit(None).cast("binary").alias("text"))
    texts = rows.mapInArrow(cut, "key long, doc_id long, version long, start long, text binary")
    return names.unionByName(texts).repartition("key").sortWithinPartitions("key", *PLACE_COLUMNS, "text").mapInArrow(
        sort, "doc_id long, version long, start long, count long")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100,
                   heavy: int = 1000) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row.

    A byte is removed if a string of ``length`` bytes that covers it also
    starts earlier: in a row with a smaller id, or before in the same text.
    ``kept`` has the other bytes, ``n_spans`` counts the maximal removed runs.
    Strings are judged on the input, not on what is left of it, and never
    reach across rows. A missing text is empty. Ids are whole numbers; rows
    without one come last. Of rows with the same id, those with different
    texts are judged in a fixed order, and those with the same text as one.
    Other columns are ignored. Hashes that at most ``heavy`` stretches share are
    never split; this does not change the result.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.xxhash64(text).alias("version"), text.alias("text"))
    known = docs.sparkSession.sparkContext.broadcast(repeated_keys(rows, length, heavy))
    firsts = store_in_shared_dir(first_stretches(rows, known, length), "first-stretches")
    compared = store_in_shared_dir(compared_stretches(rows, firsts, known, length), "compared-stretches")
    found = firsts.where("key is null").select(*PLACE_COLUMNS, "count").unionByName(compared)
    changed = Members(found.where("count = 0").select("doc_id").distinct(), "doc_id")
    new = changed.among(found.where("count > 0"), "doc_id").groupBy("doc_id", "version").agg(
        F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                data, bounds = text_bytes(part.column("text"))
                keys, _, starts, counts, _ = find_stretches(data, bounds, length)
                again = is_set(known.value[0], keys)
                repeated = np.zeros(len(data) + 1, "i4")
                np.add.at(repeated, starts[again], 1)
                np.add.at(repeated, (starts + counts)[again], -1)
                own, sizes = part.column("starts").combine_chunks() if isinstance(
                    part.column("starts"), pa.ChunkedArray) else part.column("starts"), part.column("counts")
                first = np.repeat(bounds[:-1], [0 if v is None else v for v in own.value_lengths().to_pylist()])
                begin = first + own.flatten().to_numpy()
                np.add.at(repeated, begin, -1)
                np.add.at(repeated, begin + sizes.flatten().to_numpy(), 1)
                hits = np.flatnonzero(np.cumsum(repeated) > 0)
                covered = np.zeros(len(data) + 1, "i4")
                np.add.at(covered, hits, 1)
                np.add.at(covered, hits + length, -1)
                gone = np.cumsum(covered)[:-1] > 0
                left, removed, spans, hashes = [], [], [], []
                for a, b in zip(bounds, bounds[1:]):
                    cut = gone[a:b]
                    left.append(data[a:b][~cut].tobytes())
                    removed.append(int(cut.sum()))
                    spans.append(int((cut[1:] & ~cut[:-1]).sum() + cut[:1].sum()))
                    hashes.append(hashlib.sha256(left[-1]).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(removed, pa.int64()),
                     pa.array(spans, pa.int64()), pa.array(hashes), pa.array(left, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    none = F.lit(0).cast("long")
    unchanged = changed.without(rows, "doc_id").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"), F.col("text").cast("binary").alias("kept"))
    return changed.among(rows, "doc_id").join(new.hint("merge"), ["doc_id", "version"], "left").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    ).unionByName(unchanged).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
