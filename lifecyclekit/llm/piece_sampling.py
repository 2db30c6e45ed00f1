"""Sampled SentencePiece segmentations that always decode to the original text.

All ways to cut a text into pieces of a given vocabulary form a lattice. Going
forwards, the weights of all paths up to each position are summed; going
backwards, a path is drawn by these sums. The draws depend on the row's key
and the position alone, so a row gets the same pieces wherever it is computed.

The lattice falls apart wherever two neighbouring bytes stand together in no
piece, mostly between words. Each distinct part of a batch is summed once, and
all parts are worked on together, one position after another.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lifecyclekit.llm.text_arrays import MIX, mixed, slices, span_hashes, text_bytes

BASE = np.uint64(0x9E3779B97F4A7C15)
BUCKET_SHIFT = np.uint64(44)
BYTE_WEIGHT = 1e-12


class PieceTable(NamedTuple):
    """A vocabulary as arrays, sorted by the pieces' hashes."""

    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    longest: int
    #: By id: where its bytes start and stop in ``data``.
    starts: np.ndarray
    stops: np.ndarray
    data: np.ndarray
    #: By two neighbouring bytes: whether a piece holds them together.
    joined: np.ndarray

    @classmethod
    def load(cls, model_file: str, sharpness: float = 1.0) -> PieceTable:
        """Reads a SentencePiece model with byte pieces.

        A piece weighs 1 / rank ** ``sharpness``, by the order of the model's
        scores: the more frequent a piece, the likelier it is drawn. Bytes
        stand in only where no other piece fits.
        """
        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        scores = np.array([model.get_score(i) for i in range(size)])
        rank = np.empty(size)
        rank[np.argsort(-scores, kind="stable")] = np.arange(1, size + 1)
        texts, chosen = [b""] * size, {}
        for i in range(size):
            if model.is_byte(i):
                texts[i] = bytes([int(model.id_to_piece(i)[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                texts[i] = model.id_to_piece(i).replace("▁", " ").encode()
                chosen[texts[i]] = i, rank[i] ** -sharpness
        for i in range(size):
            if model.is_byte(i):
                chosen.setdefault(texts[i], (i, BYTE_WEIGHT))
        if any(bytes([b]) not in chosen for b in range(256)):
            raise ValueError("the model needs a piece for every byte")
        joined = np.zeros(1 << 16, "?")
        for text in chosen:
            joined[[a << 8 | b for a, b in zip(text, text[1:])]] = True
        hashes = np.array([piece_hash(text) for text in chosen], "u8") * MIX
        order = np.argsort(hashes)
        ids, weights = (np.array(x)[order] for x in zip(*chosen.values()))
        stops = np.cumsum([len(t) for t in texts])
        return cls(hashes[order], ids.astype("i4"), weights, max(map(len, chosen)), stops - [len(t) for t in texts],
                   stops, np.frombuffer(b"".join(texts), "u1"), joined)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the pieces end to end, and the length of each."""
        lengths = (self.stops - self.starts)[ids]
        shift = self.starts[ids] - np.cumsum(lengths) + lengths
        return self.data[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths


def piece_hash(text: bytes) -> int:
    value = 0
    for byte in text:
        value = (value * int(BASE) + byte + 1) % 2**64
    return value


class Lookup:
    """Finds pieces by their hash: a table of buckets over the sorted hashes."""

    def __init__(self, table: PieceTable):
        self.table = table
        top = table.hashes >> BUCKET_SHIFT
        self.first = np.full(1 << 20, -1, "i4")
        self.first[top[::-1]] = np.arange(len(top) - 1, -1, -1)
        self.deepest = int(np.unique(top, return_counts=True)[1].max())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes belong to a piece, and the pieces' places in the table."""
        hashes = hashes * MIX
        slots = self.first[hashes >> BUCKET_SHIFT]
        at = np.flatnonzero(slots >= 0)
        slots, wanted = slots[at], hashes[at]
        found = np.full(len(at), -1)
        for depth in range(self.deepest):
            place = np.minimum(slots + depth, len(self.table.hashes) - 1)
            found = np.where(self.table.hashes[place] == wanted, place, found)
        hit = found >= 0
        return at[hit], found[hit]


def sum_forwards(lookup: Lookup, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> list:
    """For each end position, the cumulated chance of every length of the last piece, and the pieces' ids.

    The parts must be sorted by length, longest first: those that reach a
    position are then the first ones.
    """
    table, levels = lookup.table, [None]
    sums = deque([np.ones(len(starts))], maxlen=table.longest)
    rolling: deque = deque(maxlen=table.longest)
    for end in range(1, int(lengths[0]) + 1 if len(lengths) else 0):
        n = int(np.searchsorted(-lengths, -end, side="right"))
        byte = data[starts[:n] + end - 1] + np.uint64(1)
        rolling.appendleft(np.zeros(n, "u8"))
        chances = np.zeros((len(rolling), n))
        ids = np.zeros((len(rolling), n), "i4")
        total = np.zeros(n)
        for k in range(len(rolling)):
            rolling[k] = rolling[k][:n] * BASE + byte
            at, piece = lookup.find(rolling[k])
            total[at] += sums[-1 - k][at] * table.weights[piece]
            chances[k] = total
            ids[k, at] = table.ids[piece]
        levels.append(((chances / total).astype("f4"), ids))
        sums.append(total)
        if end % 8 == 0:  # only ratios matter; keeps the sums within range
            for past in sums:
                if past is not total:
                    past[:n] /= total
            total /= total.copy()
    return levels


def sample_pieces(lookup: Lookup, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts end to end, and the n + 1 bounds between the texts.

    As usual for these models, a text that isn't empty gets a leading space.
    """
    data, bounds = text_bytes(texts)
    filled = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][filled], 32)
    bounds = bounds + np.append(0, np.cumsum(filled))
    if not len(data):
        return np.empty(0, "i4"), bounds
    begins = np.ones(len(data), "?")
    begins[1:] = ~lookup.table.joined[data[:-1].astype("u2") << 8 | data[1:]]
    begins[bounds[:-1][filled]] = True
    starts = np.flatnonzero(begins)
    lengths = np.diff(starts, append=len(data))
    wide = data.astype("u8")
    _, first, part = np.unique(span_hashes(wide + np.uint64(1), starts, starts + lengths),
                               return_index=True, return_inverse=True)
    order = np.argsort(-lengths[first], kind="stable")
    levels = sum_forwards(lookup, wide, starts[first[order]], lengths[first[order]])
    part = np.argsort(order)[part]

    owner = np.searchsorted(bounds, starts, side="right") - 1
    seed, offset = keys[owner], (starts - bounds[owner]).astype("u8")
    pieces = np.full(len(data), -1, "i4")
    by_length = np.argsort(lengths, kind="stable")
    cuts = np.searchsorted(lengths[by_length], np.arange(len(levels) + 1))
    waiting = defaultdict(list)
    for end in range(len(levels) - 1, 0, -1):
        at = np.concatenate([by_length[cuts[end]:cuts[end + 1]], *waiting.pop(end, [])])
        chances, ids = levels.pop()
        draw = (mixed(mixed(seed[at]) + offset[at] + np.uint64(end)) >> np.uint64(11)) * 2.0**-53
        own = part[at]
        length = (chances[:, own] <= draw.astype("f4").clip(max=np.float32(1 - 2**-24))).sum(0)
        pieces[starts[at] + end - 1] = ids[length, own]
        length = length.astype("u1")
        sort = np.argsort(length, kind="stable")
        found, begin = np.unique(length[sort], return_index=True)
        for k, same in zip(found.tolist(), np.split(at[sort], begin[1:])):
            waiting[end - 1 - k].append(same)
    return pieces[pieces >= 0], np.append(0, np.cumsum(pieces >= 0))[bounds]


def encode(df: DataFrame, model_file: str, key: str = "doc_id", text: str = "text", seed: int = 0,
           sharpness: float = 1.0) -> DataFrame:
    """``key, pieces, n_pieces, lossless`` for every row.

    ``pieces`` is a segmentation drawn for the row's key and ``seed``; equal
    rows get equal ones. ``lossless`` tells that the pieces were decoded and
    gave the text back. A missing or empty text has no pieces. Other columns
    are ignored.
    """
    table = PieceTable.load(model_file, sharpness)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(table)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = sample_pieces(lookup, part.column("text"), part.column("seed").to_numpy().view("u8"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                     pa.array(np.diff(bounds), pa.int32()), pa.array(decodes_to(table, ids, bounds, part.column("text")))],
                    ["key", "pieces", "n_pieces", "lossless"])

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(F.lit(seed), F.col(key)).alias("seed"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, pieces array<int>, n_pieces int, lossless boolean").withColumnRenamed("key", key)


def decode_arrays(table: PieceTable, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, without their leading spaces, and the bounds between them."""
    data, lengths = table.decode(ids)
    ends = np.append(0, np.cumsum(lengths))[bounds]
    filled = np.diff(ends) > 0
    return np.delete(data, ends[:-1][filled]), ends - np.append(0, np.cumsum(filled))


def decodes_to(table: PieceTable, ids: np.ndarray, bounds: np.ndarray, texts: pa.Array) -> np.ndarray:
    data, ends = decode_arrays(table, ids, bounds)
    wanted, wanted_ends = text_bytes(texts)
    if np.array_equal(ends, wanted_ends) and np.array_equal(data, wanted):
        return np.ones(len(texts), "?")
    return np.array([np.array_equal(data[a:b], wanted[c:d]) for a, b, c, d in
                     zip(ends, ends[1:], wanted_ends, wanted_ends[1:])], "?")


def decode(df: DataFrame, model_file: str, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """``df`` with the text of its pieces in column ``text``; null pieces give a null text."""
    table = PieceTable.load(model_file)

    @F.pandas_udf("string")
    def join(rows):
        def one(ids):
            return None if ids is None else table.decode(np.asarray(ids, "i4"))[0].tobytes().decode()[1:]
        return rows.map(one, na_action=None)

    return df.withColumn(text, join(pieces))
