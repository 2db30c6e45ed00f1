"""Fingerprints of texts that are as alike as the texts are.

A text is a set of words, each weighted by how often it occurs. Consistent
weighted sampling draws one word from it, the same word from another text as
often as the two agree: the chance is the generalised Jaccard similarity, the
sum of the smaller weights over the sum of the larger. Each sample takes two
gamma variates and a uniform one for every word, which depend on nothing but
the word and the sample's number. A fingerprint is a fixed number of samples.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lifecyclekit.llm.text_arrays import BASE, mixed, slices, text_bytes, word_hashes

SAMPLES = 128
#: Hexadecimal digits of a sample.
DIGITS = 4
SLICE_BYTES = 1 << 20
#: Low bits of a draw that hold the number of its word.
PLACE = np.int64((1 << 24) - 1)


def uniform(bits: np.ndarray, shift: int, width: int) -> np.ndarray:
    """Numbers between 0 and 1, both excluded, from ``width`` bits of each hash."""
    return ((bits >> np.uint64(shift) & np.uint64(2**width - 1)).astype("f8") + 0.5) / 2**width


def draw(words: np.ndarray, logs: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """How early each weighted word comes in a sample, and the step that its weight is on.

    ``logs`` are the logarithms of the weights. The smallest value wins.
    """
    first = mixed(words + np.uint64((2 * number + 1) * BASE % 2**64))
    second = mixed(first + np.uint64(0xD1B54A32D192ED03))
    rate = -np.log(uniform(first, 0, 32) * uniform(first, 32, 32))
    offset = uniform(second, 0, 20)
    level = -np.log(uniform(second, 20, 22) * uniform(second, 42, 22))
    step = np.floor(logs / rate + offset)
    return np.log(level) - rate * (step - offset + 1), step


def sample_texts(texts: pa.Array, samples: int = SAMPLES) -> np.ndarray:
    """``samples`` numbers below 2 ** 16 for every text; a text without words has zeros alone."""
    words, owners = word_hashes(*text_bytes(texts))
    found = np.zeros((samples, len(texts)), "u2")
    if not len(words):
        return found.T
    order = np.lexsort((words, owners))
    words, owners = words[order], owners[order]
    first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (owners[1:] != owners[:-1])))
    weights = np.diff(first, append=len(words))
    words, owners = words[first], owners[first]
    # Texts share most of their weighted words, so each is drawn once for all of them.
    order = np.lexsort((weights, words))
    new = np.append(True, (np.diff(words[order]) != 0) | (np.diff(weights[order]) != 0))
    which = np.empty(len(order), "i8")
    which[order] = np.cumsum(new) - 1
    words, logs = words[order[new]], np.log(weights[order[new]])
    begins = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
    places = np.arange(len(words))
    for number in range(samples):
        value, step = draw(words, logs, number)
        # Positive floats sort like their bits; the lowest bits give way to the word's number.
        ordered = np.exp(value).view("i8") & ~PLACE | places
        won = np.minimum.reduceat(ordered[which], begins) & PLACE
        found[number, owners[begins]] = mixed(words[won] + step[won].astype("i8").view("u8")) >> np.uint64(48)
    return found.T


def fingerprints(*texts: Column | str, samples: int = SAMPLES) -> Column:
    """An array with the fingerprint of each of the text columns, as hexadecimal digits.

    Words end at white space, A-Z and a-z are alike. Equal texts have equal
    fingerprints. A missing text is an empty one; texts without words have the
    same fingerprint, which is like no other.
    """
    @F.arrow_udf("array<string>")
    def read(*columns: pa.Array) -> pa.Array:
        found = []
        batch = pa.RecordBatch.from_arrays(list(columns), [str(i) for i in range(len(columns))])
        for part in slices(batch, "0", SLICE_BYTES):
            own = sample_texts(pa.concat_arrays(part.columns), samples).astype(">u2").reshape(len(columns), -1, samples)
            found += [[row.tobytes().hex() for row in rows] for rows in own.transpose(1, 0, 2)]
        return pa.array(found, pa.list_(pa.string()))

    return read(*texts)


def likeness(a: Column | str, b: Column | str, samples: int = SAMPLES) -> Column:
    """The share of equal samples, which estimates the generalised Jaccard similarity of two texts; null if either is."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    same = F.filter(F.sequence(F.lit(0), F.lit(samples - 1)), lambda i: F.substring(a, i * DIGITS + 1, F.lit(DIGITS)) == F.substring(
        b, i * DIGITS + 1, F.lit(DIGITS)))
    return F.when(a.isNotNull() & b.isNotNull(), F.size(same) / samples)
