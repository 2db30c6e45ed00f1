"""Phrases against counting every string of words in memory, on small texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from lifecyclekit.llm.phrases import mine_phrases

DOCS = "doc_id long, text string, lang string, score string, n int"


def plain_phrases(rows, longest: int, least: int, percent: int, top: int) -> list[tuple]:
    counts: dict = defaultdict(Counter)
    words: Counter = Counter()
    for text, lang in rows:
        folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(own[i:i + size]) for i in range(len(own) - size + 1))
    found = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        fragments = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                     if j - i < len(p) and 100 * a >= percent * count[p[i:j]]}
        scored = []
        for p in phrases.keys() - fragments:
            a = phrases[p]
            score, _, left, right = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                        for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_up_rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["New", "york", "é", "Ébène", "of", "the", "x y", "a", "b-c", "\x00"]
    rows = [(None, None), ("", "en"), (" \t.,;", "en"), ("a" * 50_000, "en"), ("new York\nnew york! the new york", None)]
    for i in range(120):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\r\n"]) for _ in range(rng.randrange(60)))
        rows.append((text, ["en", "fr", None][i % 3]))
    return rows + rows[-20:]


def test_phrases_match_counting_in_memory(spark):
    rows = made_up_rows()
    # Ids repeat or are missing, also where the texts differ.
    docs = spark.createDataFrame([(i % 50 or None, text, lang, "clash", 0) for i, (text, lang) in enumerate(rows)], DOCS)
    for longest, least, percent, top in ((3, 10, 50, 2000), (4, 3, 80, 7)):
        expected = plain_phrases(rows, longest, least, percent, top)
        assert expected
        for bits in (64, 9):  # with nine bits most fingerprints are shared
            found = mine_phrases(docs, longest=longest, least=least, percent=percent, top=top, bits=bits)
            assert sorted(tuple(r) for r in found.collect()) == expected


def test_tables_without_phrases(spark):
    docs = spark.createDataFrame([(1, "one two three", "en", "", 0)], DOCS)
    assert mine_phrases(docs).count() == 0
    assert mine_phrases(docs.limit(0)).count() == 0
