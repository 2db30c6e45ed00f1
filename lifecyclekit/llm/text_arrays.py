"""Words and word shingles of many texts at once, as arrays of 64-bit hashes.

Texts come as Arrow columns and are read in place, without a Python object for
each text or word.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 3
MIX = np.uint64(0xD6E8FEB86659FD93)

#: Byte to byte, 0 for separators. Words end at white space; A-Z are folded to a-z.
PLAIN_WORDS = np.array([0 if b == 0x20 or 0x09 <= b <= 0x0D else b + 32 * (65 <= b <= 90) + 256 * (b == 0)
                        for b in range(256)], "u2")


def slices(batch: pa.RecordBatch, column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``limit`` bytes of text; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 bounds between them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(column.buffers()[1], "i8")[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, "u1") if data is not None else np.empty(0, "u1")
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


@cache
def letter_words() -> np.ndarray:
    """Code point to itself, 0 for separators. Words are made of letters, their marks and digits in any script."""
    return np.array([c if unicodedata.category(chr(c))[0] in "LMN" else 0 for c in range(sys.maxunicode + 1)], "u4")


def caseless(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8 texts end to end, and their bounds; equal for texts that differ in case alone.

    Accents may be part of their letter or follow it. Bytes that are no UTF-8 become U+FFFD.
    """
    whole = data.tobytes()
    texts = [unicodedata.normalize("NFC", whole[a:b].decode("utf-8", "replace").casefold())
             for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), np.cumsum([0, *map(len, texts)])


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of ``data[start:stop]`` for each pair; equal content gives equal hashes anywhere."""
    powers = np.full(len(data) + 1, BASE, "u8")
    powers[:1] = 1
    sums = np.zeros(len(data) + 1, "u8")
    np.cumsum(np.cumprod(powers)[:-1] * data, out=sums[1:])
    powers[1:] = pow(BASE, -1, 2**64)
    return mixed((sums[stops] - sums[starts]) * np.cumprod(powers)[starts])


def word_spans(folded: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the text it stands in; ``folded`` is 0 between words."""
    inside = np.zeros(len(folded) + 1, "?")
    inside[:-1] = folded != 0
    begins, ends = inside.copy(), np.zeros(len(folded) + 1, "?")
    begins[1:] &= ~inside[:-1]
    ends[1:] = inside[:-1] & ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(folded))]  # a word also ends where its text does
    edges = edges[inside[edges] & inside[edges - 1]]
    begins[edges] = ends[edges] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(bounds, starts, side="right") - 1


def word_hashes(data: np.ndarray, bounds: np.ndarray, words: np.ndarray = PLAIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the number of the text it stands in.

    ``words`` maps the values in ``data``, bytes or code points, to what is hashed.
    """
    folded = words[data]
    starts, stops, owners = word_spans(folded, bounds)
    return span_hashes(folded.astype("u8"), starts, stops), owners


def shingle_hashes(hashes: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words within one text, and the text's number."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0], owners[:0]
    found = np.zeros(n, "u8")
    for i in range(size):
        found = mixed(found + hashes[i:i + n])
    whole = owners[:n] == owners[size - 1:]
    return found[whole], owners[:n][whole]
