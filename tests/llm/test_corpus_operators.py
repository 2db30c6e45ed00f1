"""Text operators against plain brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lifecyclekit.llm import exact_dedup, language_id, piece_sampling, repeated_text, shingle_join, warc
from lifecyclekit.llm.decontamination import drop_leaked, find_leaks
from lifecyclekit.sources.storage import new_folder, shared_dir

DOCS = "doc_id long, text string, source string"
WORDS = [a + b for a in "bdfgklmnprst" for b in "aeiou"]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(WORDS, k=3)) for _ in range(n)]


def test_exact_copies_match_brute_force(spark):
    texts = ["a b", "ab", "a  b ", None, "", " \t", "é", "x" * 5000, "x" * 5000, "A b"] + ["hot text"] * 40 + ["hot  text"]
    docs = spark.createDataFrame([(i, t, "keep_id") for i, t in enumerate(texts)], DOCS)
    groups: dict = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append(i)
    for least in (1, 1000):  # with and without a broadcast of the frequent texts
        found = {r.doc_id: r for r in exact_dedup.find_copies(docs, counters=3, least=least).collect()}
        assert len(found) == len(texts)
        for text, ids in groups.items():
            best = min(ids, key=lambda i: (-len(texts[i] or ""), i))
            for i in ids:
                assert (found[i].keep_id, found[i].group_size, found[i].kept) == (best, len(ids), i == best)
                assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs).collect()) == sorted(
        min(ids, key=lambda i: (-len(texts[i] or ""), i)) for ids in groups.values())
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0
    shared_id = spark.createDataFrame([(1, "copy", ""), (2, "copy", ""), (2, "only here", "")], DOCS)
    assert sorted(r.text for r in exact_dedup.drop_copies(shared_id).collect()) == ["copy", "only here"]


def test_one_copy_stays_where_ids_are_missing_or_repeated(spark):
    rows = [(None, "no id", "")] * 3 + [(1, "twice", ""), (1, "twi ce", ""), (2, "twice", ""), (1, "other", ""), (3, None, ""), (3, "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    for least in (1, 1000):
        found = exact_dedup.find_copies(docs, counters=3, least=least).where("kept")
        assert sorted((r.keep_id or 0, r.group_size) for r in found.collect()) == [(0, 3), (1, 1), (1, 3), (3, 2)]
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, "no id"), (1, "other"), (1, "twi ce"), (3, "")]


@given(st.lists(st.lists(st.sampled_from("abcdefgh"), max_size=20), max_size=6))
def test_frequent_keys_are_never_lost_from_the_counters(batches):
    counts, true = pd.Series(dtype="float64"), Counter(x for b in batches for x in b)
    for batch in batches:
        counts = exact_dedup.misra_gries(counts, pd.Series(batch, dtype="object").value_counts(), 3)
    assert len(counts) <= 3
    for key, n in true.items():
        assert n - sum(true.values()) / 4 <= counts.get(key, 0) <= n


def test_archives_hold_every_page_and_are_the_same_each_time(spark):
    rows = [(1, "http://a/1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a/3\r\nX: y", ""), (4, "u", None),
            (5, "u", "long " * 5000), (None, "u", "<p>é</p>"), (2, None, "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    sums = []
    for _ in range(2):
        folder = new_folder(shared_dir(spark), "test-archives")
        manifest = warc.write_archives(pages, folder, shard_bytes=8000, roll_bytes=300)
        sums.append(sorted((r.file, r.sha1) for r in manifest.collect()))
        found = warc.read_archives(spark, folder).collect()
        assert len(found) == len(rows)
    assert sums[0] == sums[1] and len(sums[0]) > 2
    by_id = {r.page_id: r for r in found}
    assert (by_id[1].record_type, by_id[1].refers_to) == ("revisit", 2) and by_id[1].payload_bytes == 9
    assert (by_id[3].record_type, by_id[3].refers_to) == ("revisit", 4)
    assert by_id[2].record_type == by_id[4].record_type == by_id[None].record_type == "response"
    assert by_id[5].payload == "long " * 5000 and by_id[2].payload == "<p>é</p>"
    assert warc.sha1_base32(b"") == by_id[4].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(1)
    one, two = ["the", "and", "thing", "with"], ["der", "und", "nicht", "über"]
    rows = [(i, " ".join(rng.choices(two if i % 2 else one, k=8)), "b" if i % 2 else "a") for i in range(200)]
    rows += [(200, None, "a"), (201, "the thing", None), (202, "12 !?", "b"), (203, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id >= 100"))
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert sum(found[i].lang_pred == rows[i][2] for i in range(100)) >= 97
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (200, 202, 203)] == ["und"] * 3
    kept = language_id.drop_unidentified(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(200)) | {201}
    assert language_id.fit(docs.limit(0)).predict("text") == ("und", 0.0)


def test_every_labelled_text_is_learned_from(spark):
    usual, second = {"a": "the and thing", "b": "der und nicht"}, {"a": "και όχι στην", "b": "это был просто"}
    ids = [r.id for r in spark.range(1400).orderBy(F.xxhash64("id")).collect()]
    # Two languages with two scripts each, the second one only in the last texts by the hash of their id.
    rows = [(i, (second if at >= 1100 else usual)["ab"[at % 2]], "ab"[at % 2]) for at, i in enumerate(ids)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    for texts in (usual, second):
        assert all(model.predict(t)[0] == name and model.knows(t) for name, t in texts.items())


@pytest.mark.parametrize("learned", [1, 2, 4])
def test_texts_in_a_language_without_labels_are_dropped(spark, data_dir, learned):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("length(text) > 100 and lang is not null")
    names = ["de", "fr", "en", "es"][:learned]
    labelled = docs.where(F.col("lang").isin(names)).selectExpr("doc_id", "text", "lang", "true as known")
    spanish = docs.where("lang = 'es'").selectExpr("doc_id", "text", "cast(null as string) as lang", "false as known").where(F.lit(learned < 4))
    both = labelled.unionByName(spanish)
    before = {r.known: r["count"] for r in both.groupBy("known").count().collect()}
    after = {r.known: r["count"] for r in language_id.drop_unidentified(both).groupBy("known").count().collect()}
    assert after[True] >= 0.99 * before[True]
    assert after.get(False, 0) <= 0.1 * before.get(False, 0)


def test_leaks_match_brute_force_in_short_and_long_texts(spark):
    rng = random.Random(2)
    items = [words(rng, n) for n in (4, 5, 9, 30, 60)]
    texts = [None, "", " ".join(items[0])]
    for item in items[1:]:
        for lost in (0, 1, len(item) // 5, len(item) // 2):
            part = item[:len(item) - lost]
            texts.append(" ".join(words(rng, rng.choice([0, 20, 4000])) + part + words(rng, 7)).upper().replace(" ", ",\n"))
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] * 2 + [(9, None)], "item_id long, text string")

    def shingles(text, size):
        w = re.findall(r"[a-z0-9]+", (text or "").lower())
        return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)}

    expected = {(d, i) for d, t in enumerate(texts) for i, w in enumerate(items)
                if len((s := shingles(" ".join(w), min(5, len(w)))) & shingles(t, min(5, len(w)))) >= 0.8 * len(s)}
    assert (2, 0) in expected  # an item of four words
    for block in (2_000_000, 20):
        found = find_leaks(docs, bench, block_shingles=block).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == sorted(expected)
    clean = drop_leaked(docs, bench)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, i in expected if i}


def test_leaks_are_found_in_any_case_and_punctuation(spark):
    item = "Où l’élève señala la größte Straße, même «après» l'été à Évora"  # made up for the test
    decomposed = unicodedata.normalize("NFD", item)
    texts = [item.upper(), item.lower(), decomposed, item.replace(" ", "\u00a0—\u2009"), item.replace("é", "e").replace("ß", "s")]
    docs = spark.createDataFrame([(i, f"„{t}“ …", "s") for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = find_leaks(docs, bench).collect()
    assert sorted((r.doc_id, r.containment) for r in found) == [(i, 1.0) for i in range(4)]
    assert [r.doc_id for r in drop_leaked(docs, bench).collect()] == [4]


@pytest.fixture(scope="module")
def pieces():
    return piece_sampling.PieceTable.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_sampled_pieces_always_decode_to_the_text(pieces):
    lookup = piece_sampling.Lookup(pieces)

    @settings(max_examples=100, deadline=None)
    @given(st.lists(st.none() | st.text(alphabet=st.sampled_from("the ing▁é\n\x00😀<0x41>") | st.characters(exclude_categories=["Cs"]))))
    def check(texts):
        column = pa.array(texts, pa.string())
        keys = np.arange(len(texts)).astype("u8")
        ids, bounds = piece_sampling.sample_pieces(lookup, column, keys)
        assert piece_sampling.decodes_to(pieces, ids, bounds, column).all()
        for i in range(len(texts)):  # the other rows of a batch don't matter
            alone, _ = piece_sampling.sample_pieces(lookup, column[i:i + 1], keys[i:i + 1])
            assert alone.tolist() == ids[bounds[i]:bounds[i + 1]].tolist()

    check()


def test_segmentations_are_drawn_by_their_weight(pieces):
    """All ways to cut a short word, weighed by hand, against many draws."""
    weight = {pieces.data[pieces.starts[i]:pieces.stops[i]].tobytes(): (int(i), w) for i, w in zip(pieces.ids, pieces.weights)}

    def ways(text):
        return [((), 1.0)] if not text else [
            ((weight[text[:n]][0], *rest), weight[text[:n]][1] * w)
            for n in range(1, len(text) + 1) if text[:n] in weight for rest, w in ways(text[n:])]

    chances = dict(ways(b" then"))
    n = 20_000
    ids, bounds = piece_sampling.sample_pieces(piece_sampling.Lookup(pieces), pa.array(["then"] * n), np.arange(n).astype("u8"))
    drawn = Counter(tuple(ids[a:b].tolist()) for a, b in zip(bounds, bounds[1:]))
    assert set(drawn) <= set(chances)
    for way, w in chances.items():
        assert abs(drawn[way] / n - w / sum(chances.values())) < 0.015


def test_pieces_round_trip_through_tables(spark):
    rows = [(1, "the thing", "s"), (1, "the thing", "s"), (2, None, "s"), (None, "", "s"), (3, "ü\n" * 3000, "s")]
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = piece_sampling.encode(spark.createDataFrame(rows, DOCS), model)
    found = piece_sampling.decode(coded, model).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted((i or 0, t or "") for i, t, _ in rows)
    assert all(r.lossless for r in found) and len({tuple(r.pieces) for r in found if r.doc_id == 1}) == 1


def components(texts: list, size: int, percent: int) -> list:
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    of = list(range(len(texts)))
    for x in range(len(texts)):
        for y in range(x):
            if 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y]) and sets[x]:
                a, b = sorted((of[x], of[y]))
                of = [a if c == b else c for c in of]
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, of))]


def test_sets_that_link_are_never_ruled_out():
    rng = np.random.default_rng(5)
    for n in (1, 30, 400, 60_000):  # the last has more shingles than the counts have room for
        own = np.sort(rng.integers(0, 2**64, n, "u8"))
        other = np.sort(np.append(own[:n - n // 20], rng.integers(0, 2**64, n // 20, "u8")))
        far = np.sort(rng.integers(0, 2**64, n, "u8"))
        counts = np.array([np.minimum(np.bincount((s >> np.uint64(57)).astype("i8"), minlength=128), 255)
                           for s in (own, other, far)], "u1")
        found = shingle_join.may_link(np.array([n] * 3), counts, np.arange(3), 85)
        assert found[:2].all()
        assert n not in (30, 400) or not found[2]
        assert not shingle_join.may_link(np.array([n] * 2), counts[:2], np.array([7, 7]), 85).any()


def test_long_texts_with_nothing_in_common_are_no_candidates():
    rng = np.random.default_rng(6)
    for n, m in ((600, 600), (5_000, 5_000), (33_000, 32_000)):  # the last two have different numbers of counts
        own, far = (np.sort(rng.integers(0, 2**64, k, "u8")) for k in (n, m))
        near = np.sort(rng.choice(own, n - n // 20, replace=False))
        counts = [shingle_join.begin_counts(s) for s in (own, far, near)]
        assert shingle_join.may_link(np.array([n, m, len(near)]), counts, np.arange(3), 80).tolist() == [True, False, True]


def test_similar_documents_match_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    texts = [None, "", "one two", "One  two", "one two three"]
    shared = words(rng, 30)  # a passage that unrelated texts have in common
    for _ in range(6):
        base = words(rng, rng.choice([12, 60, 150])) + shared
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    expected = components(texts, 4, 85)
    for rows in (4000, 6):  # the second cuts large blocks into pairs of parts
        monkeypatch.setattr(shingle_join, "BLOCK_ROWS", rows)
        found = shingle_join.find_components(docs, size=4, percent=85).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    kept = shingle_join.keep_one_of_each(docs, size=4, percent=85)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in expected})


def test_every_similar_pair_is_found(spark, monkeypatch):
    rng = random.Random(7)
    texts = []
    for base in (words(rng, 60), words(rng, 90)):
        for i in range(10):
            texts.append(" ".join(base[i:] + words(rng, i % 3)))
    texts += [texts[0].upper(), None, ""]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    sets = [{tuple(w[i:i + 4]) for i in range(len(w) - 3)} for w in ((t or "").lower().split() for t in texts)]
    expected = [(x, y) for x in range(20) for y in range(x) if 100 * len(sets[x] & sets[y]) >= 85 * len(sets[x] | sets[y])]
    assert len(expected) > 40
    for rows in (4000, 6):  # the second cuts large blocks into pairs of parts
        monkeypatch.setattr(shingle_join, "BLOCK_ROWS", rows)
        found = shingle_join.find_similar_pairs(docs, size=4, percent=85).collect()
        assert sorted((r.a, r.b) for r in found) == expected


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab\x00", min_size=1, max_size=60))
def test_suffixes_are_sorted(text):
    data = np.frombuffer(text.encode(), "u1")
    assert repeated_text.suffix_array(data, 64).tolist() == sorted(range(len(data)), key=lambda i: text.encode()[i:])


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(4)
    passages = [" ".join(words(rng, 20)) for _ in range(6)]
    texts = [None, "", "é" * 400, "ab" * 150, passages[0], passages[0]]
    texts += [" ".join(rng.choices(passages, k=3) + words(rng, rng.randrange(9))) for _ in range(25)]
    seen, expected = set(), []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), "?")
        for p in range(len(data) - 99):
            gone[p:p + 100] |= data[p:p + 100] in seen
            seen.add(data[p:p + 100])
        left = bytes(np.frombuffer(data, "u1")[~gone])
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
        expected.append((i, len(data), int(gone.sum()), runs, hashlib.sha256(left).hexdigest(), left))
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS).repartition(5)
    for heavy in (1, 1000):  # with and without a split of the hashes that many strings share
        found = repeated_text.remove_repeats(docs, heavy=heavy).collect()
        assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in found) == expected


def test_text_is_compared_only_where_its_surroundings_differ(spark):
    rng = random.Random(7)
    copied = " ".join(words(rng, 300))
    sentence = " ".join(words(rng, 13))  # shorter than what counts as a repeat, but long enough to share a hash
    texts = [copied] * 20 + [" ".join(words(rng, 60)) for _ in range(5)]
    texts += [" ".join([*words(rng, 30), sentence, *words(rng, 30)]) for _ in range(2)]
    rows = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "doc_id long, version long, text string").repartition(4)
    known = spark.sparkContext.broadcast(repeated_text.repeated_keys(rows, 100, 1000))
    found = repeated_text.first_stretches(rows, known, 100).collect()
    assert {r.doc_id for r in found if r.key is not None} == {25, 26}
    assert {r.doc_id for r in found if r["count"] == 0} == set(range(1, 20))
    assert {r.doc_id for r in found if r.key is None and r["count"]} == {0}


def test_repeated_and_missing_ids_do_not_break_repeat_removal(spark):
    passage = " ".join(words(random.Random(5), 40))
    docs = spark.createDataFrame([(1, passage, ""), (1, passage, ""), (1, None, ""), (None, "x" + passage, "")], DOCS)
    found = [(r.doc_id, r.n_bytes, r.n_removed) for r in repeated_text.remove_repeats(docs).collect()]
    size = len(passage)
    assert sorted(found, key=str) == sorted(
        [(1, size, 0), (1, size, 0), (1, 0, 0), (None, size + 1, size)], key=str)


def test_texts_that_together_fill_a_slice_keep_their_bounds(spark):
    rng = random.Random(6)
    passage = rng.randbytes(100).hex()  # its halves also stand in neighbouring texts
    texts = [rng.randbytes((1 << 20) - 300).hex(), passage[:100], passage[100:], passage, passage]
    assert sum(map(len, texts)) == 2 << 20
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS).coalesce(1)
    found = repeated_text.remove_repeats(docs, length=120).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(0, 0), (1, 0), (2, 0), (3, 0), (4, len(passage))]
