"""Phrases whose words stand together more often than the words alone would explain.

Nearly all strings of words in a corpus occur once or twice, so their text is
never moved. Rabin-Karp fingerprints, taken from one prefix polynomial over the
words of many texts, stand for the strings. Shuffles add up their counts, first
for single words, then for ever longer strings whose parts are all frequent,
and keep for each a document where it occurs. Only the frequent ones are then
read from there.

A second fingerprint, over another alphabet, tells whether different strings
share a first one. Those few are counted again by their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifecyclekit.llm.members import Members, may_have, slot
from lifecyclekit.llm.text_arrays import mixed, slices, span_hashes, text_bytes, word_spans
from lifecyclekit.sources.storage import store_in_shared_dir

BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Byte to byte, 0 between words; A-Z are folded to a-z.
PHRASE_WORDS = np.array([0 if b in b" \t" + BREAKS else b + 32 * (65 <= b <= 90) + 256 * (b == 0) for b in range(256)], "u2")
IS_BREAK = np.isin(np.arange(256), list(BREAKS))
ADDED_STRINGS = 2 << 20
TOP_PARTS = 64


class Words(NamedTuple):
    """The words of several texts: hashes over two alphabets, text, piece, begin and end, and a hash per text's language."""

    hashes: np.ndarray
    others: np.ndarray
    owners: np.ndarray
    pieces: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    langs: np.ndarray


def read_words(part: pa.RecordBatch) -> Words:
    data, bounds = text_bytes(part.column("text"))
    names, ends = text_bytes(part.column("lang"))
    langs = span_hashes(names.astype("u8") + np.uint64(1), ends[:-1], ends[1:])
    folded = PHRASE_WORDS[data]
    starts, stops, owners = word_spans(folded, bounds)
    wide = folded.astype("u8")
    return Words(span_hashes(wide, starts, stops), span_hashes(mixed(wide), starts, stops), owners,
                 np.cumsum(IS_BREAK[data])[starts], starts, stops, langs)


def fingerprint(words: Words, first: np.ndarray, size: int, bits: int, other: bool = False) -> np.ndarray:
    """A number of ``bits`` for each string of ``size`` words; the same string in another language has another one."""
    own = span_hashes(words.others if other else words.hashes, first, first + size)
    return (mixed(own + words.langs[words.owners[first]] * np.uint64(2 * size + 1)) >> np.uint64(64 - bits)).view("i8")


def strings(words: Words, size: int) -> np.ndarray:
    """The first word of every string of ``size`` words within one piece of a text."""
    first = np.arange(max(len(words.starts) - size + 1, 0))
    last = first + size - 1
    return first[(words.owners[first] == words.owners[last]) & (words.pieces[first] == words.pieces[last])]


def spell(text: bytes) -> str:
    return b" ".join(text.lower().split()).decode("utf-8", "replace")


def count_strings(rows: DataFrame, size: int, bits: int, shorter: DataFrame | None) -> DataFrame:
    """``print, low, high, n, doc_id``: how often each string of ``size`` words occurs, and a document with it.

    Only strings whose parts of one word less are among ``shorter`` are sure to be there. ``low`` and ``high``
    differ where several strings have the same fingerprint.
    """
    known = None if shorter is None else Members(shorter, "print").bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, length = [], 0

        def added_up() -> pa.RecordBatch:
            prints, seconds, docs = map(np.concatenate, zip(*waiting))
            order = np.argsort(prints, kind="stable")
            prints, seconds = prints[order], seconds[order]
            first = np.flatnonzero(np.append(True, (prints[1:] != prints[:-1]) | (seconds[1:] != seconds[:-1])))
            columns = [prints[first], seconds[first], np.diff(first, append=len(prints)), docs[order[first]]]
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["print", "second", "n", "doc_id"])

        for batch in batches:
            for part in slices(batch, "text"):
                words = read_words(part)
                first = strings(words, size)
                if known and len(first):
                    frequent = may_have(known.value, fingerprint(words, np.arange(len(words.starts) - size + 2), size - 1, bits))
                    first = first[frequent[first] & frequent[first + 1]]
                if len(first):
                    waiting.append((fingerprint(words, first, size, bits), fingerprint(words, first, size, 16, other=True),
                                    part.column("doc_id").to_numpy()[words.owners[first]]))
                    length += len(first)
                if length > ADDED_STRINGS:
                    yield added_up()
                    waiting, length = [], 0
        if waiting:
            yield added_up()

    # Each task has added up its own strings, so they are dealt before Spark adds up the rest.
    found = rows.mapInArrow(count, "print long, second long, n long, doc_id long").repartition("print").groupBy("print")
    return found.agg(F.min("second").alias("low"), F.max("second").alias("high"), F.sum("n").alias("n"),
                     F.first("doc_id").alias("doc_id"))


def read_strings(rows: DataFrame, found: DataFrame, longest: int, bits: int) -> DataFrame:
    """``lang, phrase, a`` of the strings ``found``, read from the documents that have them."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, whole = read_words(part), text_bytes(part.column("text"))[0].tobytes()
                wanted = part.column("wanted")
                owners = np.repeat(np.arange(part.num_rows), wanted.value_lengths().to_numpy())
                size, prints, counts = (wanted.flatten().field(i).to_numpy() for i in range(3))
                for length in range(1, longest + 1):
                    first, chosen = strings(words, length), size == length
                    # Strings are looked up together with the document that is to be read.
                    have = slot(fingerprint(words, first, length, bits), 64) + words.owners[first].astype("u8")
                    want = slot(prints[chosen], 64) + owners[chosen].astype("u8")
                    have, at = np.unique(have, return_index=True)
                    place = np.minimum(np.searchsorted(have, want), max(len(have) - 1, 0))
                    hit = np.flatnonzero(have[place] == want) if len(have) else place[:0]
                    begin = first[at[place[hit]]]
                    phrases = [spell(whole[a:b]) for a, b in zip(words.starts[begin].tolist(), words.stops[begin + length - 1].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(prints[chosen][hit]), part.column("lang").take(pa.array(words.owners[begin])),
                         pa.array(phrases, pa.string()), pa.array(counts[chosen][hit])], ["print", "lang", "phrase", "a"])

    wanted = found.groupBy("doc_id").agg(F.collect_list(F.struct("size", "print", "n")).alias("wanted"))
    # Rows with the same id may each have the string.
    return rows.join(wanted, "doc_id").mapInArrow(read, "print long, lang string, phrase string, a long").dropDuplicates(
        ["print", "phrase"]).drop("print")


def count_by_text(rows: DataFrame, doubtful: DataFrame, longest: int, bits: int) -> DataFrame:
    """``lang, phrase, a`` of all strings with one of the ``doubtful`` fingerprints.

    With n different strings about n * n / 2 ** (``bits`` + 1) fingerprints are shared, so these few are sent to all tasks.
    """
    shared = np.sort(doubtful.select("print").toArrow().column("print").to_numpy())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, whole = read_words(part), text_bytes(part.column("text"))[0].tobytes()
                for size in range(1, longest + 1):
                    first = strings(words, size)
                    first = first[np.isin(fingerprint(words, first, size, bits), shared)]
                    phrases = [spell(whole[a:b]) for a, b in zip(words.starts[first].tolist(), words.stops[first + size - 1].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("lang").take(pa.array(words.owners[first])), pa.array(phrases, pa.string())], ["lang", "phrase"])

    return rows.mapInArrow(count, "lang string, phrase string").groupBy("lang", "phrase").agg(F.count(F.lit(1)).alias("a"))


def frequent_strings(rows: DataFrame, longest: int, least: int, bits: int = 64) -> DataFrame:
    """``lang, phrase, a``: every string of up to ``longest`` words that occurs ``least`` times or more."""
    levels: list[DataFrame] = []
    for size in range(1, longest + 1):
        found = count_strings(rows, size, bits, levels[-1] if levels else None).where(F.col("n") >= least)
        levels.append(store_in_shared_dir(found.withColumn("size", F.lit(size)), "frequent-strings"))
    found = reduce(DataFrame.unionByName, levels)
    phrases = read_strings(rows, found.where("low = high"), longest, bits)
    doubtful = found.where("low != high")
    if not doubtful.isEmpty():
        phrases = phrases.unionByName(count_by_text(rows, doubtful, longest, bits).where(F.col("a") >= least)).distinct()
    return store_in_shared_dir(phrases, "phrases")


def part_of(words: str, start: str, size: str) -> str:
    return f"array_join(slice({words}, {start}, {size}), ' ')"


def weakest_cuts(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, words, a, l, r, score`` of every phrase, for the cut in two parts with the lowest score.

    The score, a million times a * a / (l * r), compares how often the phrase
    occurs with how often its parts do. Products are decimals of 38 digits.
    """
    counts = phrases.select("lang", "phrase", "a")
    cuts = phrases.where("size(words) > 1").selectExpr("*", "explode(sequence(1, size(words) - 1)) as k").selectExpr(
        "*", f"{part_of('words', '1', 'k')} as first", f"{part_of('words', 'k + 1', 'size(words) - k')} as rest")
    scored = (
        cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
        .withColumn("score", F.expr(
            "1000000 * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)) "
            "div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"))
    )
    return scored.groupBy("lang", "phrase").agg(
        F.first("words").alias("words"), F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut")
    ).select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def without_fragments(scored: DataFrame, percent: int) -> DataFrame:
    """Phrases of which no longer one, that they are part of, has ``percent`` of their occurrences."""
    inside = scored.where("size(words) > 2").selectExpr(
        "lang", "a", "words", "explode(sequence(2, size(words) - 1)) as size").selectExpr(
        "lang", "a", "words", "size", "explode(sequence(1, size(words) - size + 1)) as start").selectExpr(
        "lang", "a", f"{part_of('words', 'start', 'size')} as phrase")
    longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return scored.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {percent} * a")


def mine_phrases(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", longest: int = 3,
                 least: int = 10, percent: int = 50, top: int = 2000, bits: int = 64) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of every language.

    A phrase has 2 to ``longest`` words of one piece of text and occurs ``a``
    >= ``least`` times, overlaps included. Punctuation and line ends part
    pieces, spaces and tabs part words, A-Z and a-z are alike. ``l`` and ``r``
    count the two parts it is weakest between, ``n`` all words of the language.
    A phrase is left out if a longer one around it has ``percent`` of its
    occurrences. Ties go to the more frequent phrase, then by bytes.

    A missing text is empty, a missing language is ``und``. Repeated rows count
    each time, repeated or missing ids do no harm, other columns are ignored.
    Without phrases there are no rows. Of each fingerprint ``bits`` are used.
    """
    rows = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.xxhash64(text)).alias("doc_id"),
        F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    phrases = frequent_strings(rows, longest, least, bits).withColumn("words", F.split("phrase", " "))
    left = without_fragments(store_in_shared_dir(weakest_cuts(phrases), "scored-phrases"), percent)
    words = rows.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(r"[^ \t.,;:!?\x0A-\x0D]+"))).alias("n"))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # The best of each part first, so that no task gets all phrases of a language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(TOP_PARTS))
    for keys in (["lang", part], ["lang"]):
        left = left.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return left.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("n").cast("long").alias("n"), "score")
