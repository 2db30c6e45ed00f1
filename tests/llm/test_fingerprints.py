"""Fingerprints against the exact similarity of texts, on small texts made up for the tests."""

import random
from collections import Counter

import numpy as np

from lifecyclekit.llm.fingerprints import fingerprints, likeness


def exact_likeness(a: str, b: str) -> float:
    a, b = (Counter(t.lower().split()) for t in (a, b))
    return (a & b).total() / (a | b).total()


def compare(spark, pairs):
    rows = spark.createDataFrame([(i, a, b, "clash") for i, (a, b) in enumerate(pairs)], "id long, a string, b string, fingerprint string")
    return rows.withColumn("prints", fingerprints("a", "b")).selectExpr("id", "prints[0] a", "prints[1] b").withColumn(
        "near", likeness("a", "b")).orderBy("id").collect()


def test_equal_samples_estimate_weighted_similarity(spark):
    rng = random.Random(4)
    pairs = []
    for n in range(300):  # words of their own, so that the errors of different pairs have nothing in common
        a = rng.choices(["w%d-%d" % (n, i) for i in range(30)], k=rng.randrange(1, 200))
        b = rng.sample(a, rng.randrange(len(a) + 1)) + rng.choices(["v%d-%d" % (n, i) for i in range(30)], k=rng.randrange(1, 200))
        pairs.append((" ".join(a), " ".join(b)))
    errors = np.array([row.near - exact_likeness(*pair) for row, pair in zip(compare(spark, pairs), pairs)])
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.05 and abs(errors).max() < 0.2


def test_equal_texts_have_equal_fingerprints_wherever_they_stand(spark):
    rng = random.Random(5)
    text = " ".join("w%d" % rng.randrange(500) for _ in range(1000))
    others = [" ".join("w%d" % rng.randrange(9000) for _ in range(rng.randrange(3000))) for _ in range(40)]
    rows = compare(spark, [(text, o) for o in others] + [(text.upper(), text)])
    assert len({r.a for r in rows}) == 1 and rows[-1].near == 1


def test_missing_and_empty_texts(spark):
    rows = compare(spark, [(None, ""), (" \n", None), ("", "word"), ("word " * 200_000, "word"), ("x" * 3_000_000, "y")])
    assert [r.near for r in rows[:3]] == [1, 1, 0]
    assert rows[3].near < 0.05 and rows[4].near < 0.05
    assert compare(spark, [("a", "a")])[0].near == 1
    empty = spark.createDataFrame([], "a string").withColumn("prints", fingerprints("a"))
    assert empty.count() == 0
