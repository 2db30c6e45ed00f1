"""Hashed words and shingles stand for exactly the words and shingles of each text."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lifecyclekit.llm.text_arrays import PLAIN_WORDS, shingle_hashes, slices, text_bytes, word_hashes

TEXTS = st.lists(st.none() | st.text(alphabet="aAbB é\t\n\x0b\x00 ", max_size=12), max_size=6)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_words_and_shingles_match_plain_splitting(texts):
    hashes, owners = word_hashes(*text_bytes(pa.array(texts, pa.string())), PLAIN_WORDS)
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [(i, w) for i, t in enumerate(texts) for w in re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(fold))]
    assert owners.tolist() == [i for i, _ in words]
    assert len(set(hashes.tolist())) == len({w for _, w in words})
    assert len(set(zip(hashes.tolist(), (w for _, w in words)))) == len({w for _, w in words})
    found, of = shingle_hashes(hashes, owners, 2)
    pairs = [(i, a, b) for (i, a), (j, b) in zip(words, words[1:]) if i == j]
    assert of.tolist() == [i for i, _, _ in pairs]
    assert len(set(zip(found.tolist(), ((a, b) for _, a, b in pairs)))) == len({(a, b) for _, a, b in pairs})


def test_slices_cover_the_batch_once():
    texts = ["a" * 5, None, "b" * 50, "", "c" * 3, "d" * 3]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    parts = list(slices(batch, "text", 8))
    assert [t for p in parts for t in p.column("text").to_pylist()] == texts
    assert all(p.num_rows for p in parts) and len(parts) > 2
