"""Runs of repeated words against plain definitions, on small texts made up for the tests."""

import random
import re

import numpy as np

from lifecyclekit.llm.word_runs import lyndon_lengths, mark_runs, report_runs


def plain_runs(words: list, least: int, repeats: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by comparing the text with itself at every distance."""
    found = []
    for p in range(1, len(words) // repeats + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            run = words[i:j + p]
            smaller = any(run[q:] == run[:-q] for q in range(1, p))
            if len(run) >= max(least, repeats * p) and not smaller:
                found.append((i, len(run), p))
            i = max(j, i + 1)
    return sorted(found)


def test_lyndon_lengths_end_at_the_next_smaller_suffix():
    rng = random.Random(1)
    for _ in range(500):
        s = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(30))]
        next_smaller = [next((j for j in range(i + 1, len(s)) if s[j:] < s[i:]), len(s)) for i in range(len(s))]
        assert lyndon_lengths(np.array(s, "i8")).tolist() == [j - i for i, j in enumerate(next_smaller)]


def test_runs_match_plain_search(spark):
    rng = random.Random(2)
    texts = [None, "", " \t\n", "a", "a " * 23, "a " * 24, "A a " * 12, "x" * 100_000, "né è e " * 9]
    for _ in range(150):
        words: list[str] = []
        while len(words) < rng.randrange(1, 150):
            unit = ["w%d" % rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.randrange(1, 12))]
            words += unit * rng.choice([1, 1, 2, 3, 4, 9])
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    docs = spark.createDataFrame([(i // 2, t, "clash", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs string, start int")
    for least, repeats in ((24, 3), (8, 2)):
        expected = []
        for i, text in enumerate(texts):
            words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            runs = plain_runs(words, least, repeats)
            gone = {k for start, length, p in runs for k in range(start + p, start + length)}
            expected.append((i // 2, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
        found = mark_runs(docs, least=least, repeats=repeats).collect()
        assert sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted(expected)


def test_a_very_long_text_of_one_word(spark):
    docs = spark.createDataFrame([(1, "la " * 100_000)], "doc_id long, text string")
    row = mark_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 100_000, 1)] and row.collapsed == "la"


def test_report_names_the_run_with_most_periods(spark):
    four = " ".join("abcdefg") + " "
    docs = spark.createDataFrame(
        [(1, four * 4 + "x " + four * 5), (2, "no run"), (None, None), (3, "y " * 24 + "z " * 24)], "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:6] for r in report_runs(docs).collect()}
    assert found == {1: (2, 29, 35, 7, 5000), 2: (0, None, None, None, None), None: (0, None, None, None, None),
                     3: (2, 0, 24, 1, 24000)}
    assert report_runs(docs.limit(0)).count() == 0
