"""Toxicity scores from multiple-instance learning over sentences.

Only whole documents are labelled.  Each sentence gets a probability from a
logistic model of how its words start, which also covers inflected forms; a
document is toxic if any sentence is, so the sentences combine by noisy-or,
and the model is trained through that combination.  The sentence with the highest probability shows where a
document offends.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from stationcast.llm.tables import drawn_rows
from stationcast.tables import read_table

#: About so many labelled documents are drawn for training, by a hash of their key.
TRAINING_DOCUMENTS = 8_000
#: Features are the first letters of words, so many of them.
STARTS = (4, 5)
#: A word start is a feature if it goes with toxic labels at least this clearly (root of the likelihood ratio statistic).
LEAST_EVIDENCE = 4.0
STEPS = 300
LEARNING_RATE = 0.3
RIDGE = 1e-3
TOXIC_FROM = 0.3

WORD = re.compile(r"[^\W\d_]+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")


class ToxicityModel(NamedTuple):
    """Weights of word starts and the constant of the sentence model."""

    weights: dict[str, float]
    constant: float


def word_starts(text: str) -> set[str]:
    """The starts of a lower-case text's words; a shorter word is its own start."""
    words = set(WORD.findall(text))
    return {w[:n] for n in STARTS for w in words}


def telling_starts(texts: list[str], toxic: np.ndarray) -> dict[str, int]:
    """Word starts whose presence in a document goes with a toxic label, numbered."""
    present, toxic_with = Counter(), Counter()
    for text, label in zip(texts, toxic, strict=True):
        words = word_starts(text.lower())
        present.update(words)
        if label:
            toxic_with.update(words)
    rate = toxic.mean()
    telling = []
    for word, n in present.items():
        k = toxic_with[word]
        if n < 3 or k <= rate * n:
            continue
        gain = sum(x * np.log(x / n / p) for x, p in ((k, rate), (n - k, 1 - rate)) if x)
        if np.sqrt(2 * max(gain, 0)) >= LEAST_EVIDENCE:
            telling.append(word)
    return {word: i for i, word in enumerate(sorted(telling))}


def train(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit the sentence model to document labels by gradient steps on the noisy-or likelihood.

    Without both labels the score is the same for every document.
    """
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    known = telling_starts(texts, toxic) if 0 < toxic.sum() < len(toxic) else {}
    # A document is one sentence without known words and each of its sentences with some.
    documents, rows, columns = [np.arange(len(texts))], [], []
    n = len(texts)
    for i, text in enumerate(texts):
        for sentence in SENTENCE_END.split(text.lower()):
            if not (found := word_starts(sentence) & known.keys()):
                continue
            rows += [n] * len(found)
            columns += [known[w] for w in sorted(found)]
            documents.append([i])
            n += 1
    document, rows, columns = np.concatenate(documents), np.array(rows, int), np.array(columns, int)
    weights, constant = np.zeros(len(known)), np.log(rate / (1 - rate))
    moment, scale = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for step in range(1, STEPS + 1):
        z = constant + np.bincount(rows, weights[columns], n)
        p = 1 / (1 + np.exp(-z))
        clean = np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-9)), len(texts))
        # Slope of the log-likelihood by each document's log chance of being clean.
        slope = np.where(toxic == 1, np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9), -1.0)
        by_sentence = slope[document] * p
        gradient = np.append(np.bincount(columns, by_sentence[rows], len(known)), by_sentence.sum()) / max(1, len(texts))
        gradient[:-1] -= RIDGE * weights
        moment = 0.9 * moment + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        change = moment / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        weights += LEARNING_RATE * change[:-1]
        constant += LEARNING_RATE * change[-1]
    return ToxicityModel(dict(zip(known, weights.tolist(), strict=True)), float(constant))


def fit_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Train on a bounded table of labelled rows; rows without a text or label are left out."""
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).alias("toxic")).dropna().collect()
    rows = sorted((row.text, int(row.toxic == 1)) for row in rows)
    return train([t for t, _ in rows], np.array([label for _, label in rows], int))


def score_text(text: str | None, model: ToxicityModel) -> tuple[float, int, int]:
    """Score of a text, and where its most toxic sentence starts and ends (0 and 0 if none has a known word)."""
    clean = -np.logaddexp(0, model.constant)
    worst, begin, end, at = model.constant, 0, 0, 0
    lower = (text or "").replace("\u0130", "i").lower()  # the only letter that grows in lower case
    known = model.weights.keys()
    if known.isdisjoint(word_starts(lower)):
        return float(-np.expm1(clean)), 0, 0
    for stop in [*(m.span() for m in SENTENCE_END.finditer(lower)), (len(lower), len(lower))]:
        if found := word_starts(lower[at : stop[0]]) & known:
            z = model.constant + sum(model.weights[w] for w in sorted(found))
            clean -= np.logaddexp(0, z)
            if z > worst:
                worst, begin, end = z, at, stop[0]
        at = stop[1]
    return float(-np.expm1(clean)), begin, end


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of a text's ``score`` (0 to 1) and the span of its most toxic sentence (``begin``, ``end``).

    Null and empty texts get the score of a text without any known word.
    """
    schema = StructType().add("score", DoubleType()).add("begin", IntegerType()).add("end", IntegerType())

    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([score_text(t, model) for t in texts], columns=["score", "begin", "end"])

    return F.pandas_udf(score, schema)(text)


def held_out(key: Column) -> Column:
    """Documents whose labels are kept for testing: a quarter, by the checksum of the key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def model_for(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model of a corpus, trained on about ``TRAINING_DOCUMENTS`` of the labels that are not held out."""
    labels = labels.select(F.col("doc_id").alias("labelled_id"), "toxic").filter(~held_out(F.col("labelled_id")))
    drawn = F.broadcast(drawn_rows(labels, "labelled_id", TRAINING_DOCUMENTS))
    texts = documents.select("doc_id", "text")
    return fit_toxicity(texts.join(drawn, texts.doc_id == drawn.labelled_id))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document, with the span of its most toxic sentence."""
    documents = read_table(spark, base_dir, "documents")
    model = model_for(documents, read_table(spark, base_dir, "labels"))
    scored = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("found")
    )
    predicted = (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "found.score", predicted, "found.begin", "found.end")
