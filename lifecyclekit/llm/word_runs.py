"""Stretches of text that repeat themselves: maximal runs of words with a period.

A run with period p consists of copies of a Lyndon word of length p, under the
order of words or under its reverse. For each order, the first phase of Baier's
suffix sorter gives the longest Lyndon word that starts at every position: it
groups suffixes by that word, from the highest group to the lowest, and hangs
each group on the lower suffixes right before it. Comparing the text with
itself, one such word apart, then extends the word to its whole run.

A run longer than a few words has a string of words that stands twice in it.
Text outside such strings holds no run and is not sorted, which leaves a small
part of ordinary text. All of this happens within one document, so nothing is
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifecyclekit.llm.text_arrays import slices, span_hashes, text_bytes, word_hashes

#: Byte to byte, 0 for white space; case matters.
EXACT_WORDS = np.array([0 if b == 0x20 or 0x09 <= b <= 0x0D else b + 256 * (b == 0) for b in range(256)], "u2")
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest Lyndon word that starts there.

    Suffixes are kept in groups, each a range of ``order``, that share such a
    word as far as it is known. A group's members give their word to the
    nearest lower suffix before them, which moves to a group right above its old one.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if n else order
    group = np.empty(n, "i8")
    group[order] = np.repeat(begins, np.diff(begins, append=n))
    at = np.empty(n, "i8")
    at[order] = np.arange(n)
    order, group, at = order.tolist(), group.tolist(), at.tolist()
    end = dict(zip(begins.tolist(), [*begins[1:].tolist(), n]))
    length = dict.fromkeys(begins.tolist(), 1)
    before = [-1] * n
    found = np.empty(n, "i8")

    high = n
    while high:
        low = group[order[high - 1]]
        members = order[low:high]
        members.sort()
        own = length[low]
        copies: dict[int, int] = {}
        for i in members:
            found[i] = own
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = before[j]
            before[i] = j
            if j >= 0:
                copies[j] = copies.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, count in copies.items():
            moves.setdefault((count, group[j]), []).append(j)
        for (count, old), moved in sorted(moves.items(), reverse=True):  # more copies, higher group
            new = end[old] - len(moved)
            for k, j in enumerate(moved, new):  # to the end of the old range
                other, place = order[k], at[j]
                order[k], order[place], at[j], at[other] = j, other, k, place
            for j in moved:
                group[j] = new
            if new != old:
                end[new], end[old] = end[old], new
            length[new] = length[old] + count * own
        high = low
    return found


def common_length(symbols: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How far the text from each ``a`` on equals that from ``b`` > ``a`` on, by binary search over hashes."""
    n = len(symbols)
    least, step = np.zeros(len(a), "i8"), 1 << max(n - 1, 1).bit_length()
    while step:
        more = np.flatnonzero(b + least + step <= n)
        begin, other, size = a[more], b[more], least[more] + step
        same = span_hashes(symbols, begin, begin + size) == span_hashes(symbols, other, other + size)
        least[more[same]] += step
        step >>= 1
    return least


def extend_roots(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, length, period`` of the stretches that the Lyndon words of all positions extend to."""
    at = np.flatnonzero(np.arange(len(symbols)) + lengths < len(symbols))
    period = lengths[at]
    after = common_length(symbols, at, at + period)
    n = len(symbols)
    # The other way round, the text before two positions is text after them.
    before = common_length(symbols[::-1].copy(), n - at - period, n - at)
    return np.stack([at - before, before + period + after, period], axis=1)


def find_runs(words: np.ndarray, owners: np.ndarray, least: int, repeats: int) -> np.ndarray:
    """``text, start, length, period`` of all runs, by text and start; ``start`` counts from the first text's begin."""
    size = least - least // repeats  # a run has a string of this many words twice
    none = np.empty((0, 4), "i8")
    starts = np.arange(len(words) - size + 1)
    starts = starts[owners[starts] == owners[starts + size - 1]] if len(starts) else starts
    if not len(starts):
        return none
    keys = span_hashes(words, starts, starts + size) + owners[starts].astype("u8") * np.uint64(0x9E3779B97F4A7C15)
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    twice = starts[counts[which] > 1]
    covered = np.zeros(len(words) + 1, "i4")
    covered[twice] += 1
    np.add.at(covered, twice + size, -1)
    kept = np.flatnonzero(np.cumsum(covered)[:-1] > 0)
    if not len(kept):
        return none
    # Each stretch ends with a symbol of its own that is lower than all words in either order.
    last = np.append((np.diff(kept) != 1) | (owners[kept[1:]] != owners[kept[:-1]]), True)
    places = np.repeat(kept, 1 + last)
    ends = np.cumsum(1 + last)[last] - 1
    _, ranks = np.unique(words[places], return_inverse=True)
    ranks = ranks.astype("i8") + len(ends) + 1
    below = np.arange(1, len(ends) + 1)
    found = []
    for symbols in (ranks, ranks.max() + len(ends) + 1 - ranks):
        symbols[ends] = below
        found.append(extend_roots(symbols.astype("u8"), lyndon_lengths(symbols)))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[runs[:, 1] >= np.maximum(least, repeats * runs[:, 2])]
    first = places[runs[:, 0]]
    return np.column_stack([owners[first], first, runs[:, 1:]])


def mark_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 24, repeats: int = 3) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row.

    A run is a stretch of at least ``least`` consecutive words, and of at least
    ``repeats`` times its smallest period, that no neighbouring word extends.
    ``runs`` lists start (words before it), length and period by start, then
    period. ``collapsed`` is the text without the words that a run has after
    its first period, joined by single spaces. Words end at white space and
    are compared exactly. A missing or empty text has no runs and collapses
    to an empty one. Other columns are ignored, repeated rows are kept, and an
    empty table gives no rows.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = text_bytes(part.column("text"))
                hashes, owners = word_hashes(data, bounds, EXACT_WORDS)
                first_word = np.searchsorted(owners, np.arange(part.num_rows))
                found: dict[int, list[dict]] = {}
                for of, start, length, period in find_runs(hashes, owners, least, repeats).tolist():
                    found.setdefault(of, []).append(
                        {"start": start - int(first_word[of]), "length": length, "period": period})
                whole, collapsed = data.tobytes(), []
                for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                    words = whole[a:b].split()
                    if i in found:
                        kept = np.ones(len(words), "?")
                        for run in found[i]:
                            kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
                        words = [words[k] for k in np.flatnonzero(kept)]
                    collapsed.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.array([found.get(i, []) for i in range(part.num_rows)],
                              pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                     pa.array(collapsed, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(mark, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")


def report_runs(docs: DataFrame, **options) -> DataFrame:
    """The runs of every row in figures: how many, the one with the most periods, and digests.

    ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256``; the middle four are null without a run. Of runs with
    equally many periods the first counts, then the shorter period.
    ``options`` are those of ``mark_runs``.
    """
    def longer(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    best = F.reduce("runs", F.get("runs", F.lit(0)), longer)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return mark_runs(docs, **options).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
