"""Language identification learned from labelled documents.

A text becomes a TF-IDF vector of its hashed character n-grams (one to three
characters). A sparse multinomial logistic regression is trained on the labelled
documents with follow-the-regularised-leader updates and elastic-net penalties:
each task learns from the documents dealt to it, and the mean of all weights is
the model. Its probabilities are calibrated by a temperature fitted on every
fifth document, which the training leaves out.

Probabilities only compare the learned languages. Whether a text is in any of
them shows in how rare its n-grams are in the labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecyclekit.llm.text_arrays import slices

FEATURE_BITS = 15
UNKNOWN = "und"
SHORT_TEXT_MARGIN = 4
ROWS_PER_TASK = 5_000
USUAL_SHARE = 0.999
TEMPERATURES = np.geomspace(0.02, 50, 200)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a text and how often each occurs; everything in ASCII but letters is a space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where((codes < 128) & ((codes < 97) | (codes > 122)), np.uint32(32), codes)
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE35) + codes[2:]
    grams = np.concatenate([one, two, three]) * np.uint32(0x27D4EB2F)
    counts = np.bincount(grams >> np.uint32(32 - FEATURE_BITS), minlength=1 << FEATURE_BITS)
    found = np.flatnonzero(counts)
    return found, counts[found]


class LanguageModel(NamedTuple):
    """Weights per n-gram and language; pickled with the function that uses it."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float
    usual: np.ndarray  # for each language, the median rarity of its texts
    highest: np.ndarray  # and what ``USUAL_SHARE`` of them stay below

    def rarity(self, grams: np.ndarray, counts: np.ndarray) -> float:
        """The mean inverse document frequency of all n-grams of a text."""
        return float((counts * self.idf[grams]).sum() / max(counts.sum(), 1))

    def vector(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf[grams]
        return values / max(np.sqrt((values**2).sum()), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        grams, counts = ngram_counts(text)
        chances = softmax(self.vector(grams, counts) @ self.weights[grams] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])

    def knows(self, text: str | None) -> bool:
        """Whether a text is like those of its likeliest language; short texts may differ more."""
        name, _ = self.predict(text)
        if name == UNKNOWN:
            return False
        at = self.languages.index(name)
        margin = (self.highest[at] - self.usual[at]) * (1 + SHORT_TEXT_MARGIN / np.sqrt(len(text)))
        return self.rarity(*ngram_counts(text)) <= self.usual[at] + margin


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train_ftrl(parts: Iterable[tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]], classes: int, rounds: int = 4,
               rate: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Follow-the-regularised-leader: weights are the closed-form minimum given all gradients so far.

    ``parts`` are vectors and their labels; each part is gone through ``rounds`` times before the next.
    """
    gradients = np.zeros((1 << FEATURE_BITS, classes))
    squares = np.zeros_like(gradients)

    def weights(at) -> np.ndarray:
        g = gradients[at]
        return -np.sign(g) * np.maximum(np.abs(g) - l1, 0) / ((1 + np.sqrt(squares[at])) / rate + l2)

    order = np.random.default_rng(0)
    for vectors, labels in parts:
        for _ in range(rounds):
            for i in order.permutation(len(vectors)):
                at, values = vectors[i]
                now = weights(at)
                error = softmax(values @ now)
                error[labels[i]] -= 1
                step = values[:, None] * error
                more = squares[at] + step**2
                gradients[at] += step - (np.sqrt(more) - np.sqrt(squares[at])) / rate * now
                squares[at] = more
    return weights(slice(None)).astype("f4")


def learn_weights(rows: DataFrame, model: LanguageModel, tasks: int) -> np.ndarray:
    """The mean of the weights that ``tasks`` tasks learn, each from its share of ``rows`` (``place, text, lang``)."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0

        def parts() -> Iterator[tuple[list, np.ndarray]]:
            nonlocal seen
            for batch in batches:
                for part in slices(batch, "text"):
                    seen += part.num_rows
                    yield ([(g, model.vector(g, c)) for g, c in map(ngram_counts, part.column("text").to_pylist())],
                           np.searchsorted(model.languages, part.column("lang").to_pylist()))

        weights = train_ftrl(parts(), len(model.languages))
        found = np.flatnonzero(weights.any(axis=1))
        # An own row for the number of documents, by which the weights count.
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.append(found, -1), [len(model.languages)] * len(found) + [1])),
             pa.array(np.append(np.tile(np.arange(len(model.languages)), len(found)), 0)),
             pa.array(np.append(weights[found].ravel().astype("f8") * seen, seen))], ["gram", "language", "weight"])

    # In the order of a hash, so that a task meets all languages however the documents are stored.
    learned = rows.repartition(tasks, "place").sortWithinPartitions("place", "text", "lang").mapInArrow(
        learn, "gram long, language long, weight double").groupBy("gram", "language").agg(F.sum("weight").alias("weight")).toPandas()
    documents = learned["gram"] < 0
    weights = np.zeros((1 << FEATURE_BITS, len(model.languages)), "f4")
    own = learned[~documents]
    weights[own["gram"], own["language"]] = own["weight"] / max(learned["weight"][documents].sum(), 1)
    return weights


def fit_temperature(rows: DataFrame, model: LanguageModel) -> float:
    """Of ``TEMPERATURES``, the one that makes the labels of ``rows`` (``text, lang``) likeliest; 1 without rows."""
    def losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(TEMPERATURES))
        for batch in batches:
            for text, name in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                grams, counts = ngram_counts(text)
                chances = softmax(model.vector(grams, counts) @ model.weights[grams] / TEMPERATURES[:, None])
                total -= np.log(np.maximum(chances[:, model.languages.index(name)], 1e-12))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "loss"])

    found = rows.select("text", "lang").mapInArrow(losses, "at long, loss double").groupBy("at").agg(
        F.sum("loss").alias("loss")).toPandas().sort_values(["loss", "at"])
    return float(TEMPERATURES[found["at"].iloc[0]]) if found["loss"].any() else 1.0


def fit(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Learns from all rows of ``labelled`` that have a text and a language.

    A fifth of them, chosen by the hash of their id, serves the calibration
    alone. Without any row the model calls every text ``und``.
    """
    rows = labelled.select(F.xxhash64(doc_id).alias("place"), F.col(text).alias("text"), F.col(language).alias("lang"))
    rows = rows.where("text is not null and lang is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, total = np.zeros(1 << FEATURE_BITS, "i8"), 0
        for batch in batches:
            for value in batch.column("text"):
                documents[ngram_counts(value.as_py())[0]] += 1
            total += batch.num_rows
        found = np.flatnonzero(documents)
        yield pa.RecordBatch.from_arrays([np.append(found, -1), np.append(documents[found], total)], ["gram", "documents"])

    # At most 2 ** FEATURE_BITS + 1 rows reach the driver.
    counted = rows.select("text").mapInArrow(frequencies, "gram long, documents long").groupBy("gram").agg(
        F.sum("documents").alias("documents")).toPandas().set_index("gram")["documents"]
    total = int(counted.get(-1, 0))
    documents = np.zeros(1 << FEATURE_BITS)
    counted = counted.drop(-1, errors="ignore")
    documents[counted.index.to_numpy()] = counted.to_numpy()
    idf = np.log((1 + total) / (1 + documents)) + 1
    model = LanguageModel([], idf, np.zeros((1 << FEATURE_BITS, 0), "f4"), 1.0, np.empty(0), np.empty(0))

    @F.pandas_udf("double")
    def rarity(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: model.rarity(*ngram_counts(t))).astype("f8")

    usual = rows.select("lang", rarity("text").alias("rarity")).groupBy("lang").agg(
        F.percentile_approx("rarity", [0.5, USUAL_SHARE], 10_000).alias("rarity")).toPandas()
    usual = usual.iloc[sorted(range(len(usual)), key=usual["lang"].tolist().__getitem__)]
    languages = usual["lang"].tolist()
    model = model._replace(languages=languages, weights=np.zeros((1 << FEATURE_BITS, len(languages)), "f4"),
                           usual=np.array([r[0] for r in usual["rarity"]]), highest=np.array([r[1] for r in usual["rarity"]]))
    if len(languages) < 2:
        return model
    aside = F.pmod("place", F.lit(5)) == 4
    model = model._replace(weights=learn_weights(rows.where(~aside), model, total // ROWS_PER_TASK + 1))
    return model._replace(temperature=fit_temperature(rows.where(aside), model))


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, from the whole text alone; columns of these names are replaced."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return df.withColumn("_language", predict(text)).withColumn("lang_pred", F.col("_language.lang_pred")).withColumn(
        "score", F.col("_language.score")).drop("_language")


def drop_unidentified(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``docs`` without the texts that have no letters or fit no language the labels know, all columns kept."""
    model = fit(docs, text=text, language=language)

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        return texts.map(model.knows).astype(bool)

    return docs.where(known(text))
