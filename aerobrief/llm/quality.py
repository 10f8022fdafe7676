"""Score documents for quality with a naive Bayes support vector machine.

A text's features say which n-grams it holds: single words, and runs of one to
three word shapes (letter case, digits, symbols, and whether a word repeats the
one before). Each is scaled by the logarithm of how much more common it is among
good texts than among bad ones, and a linear hinge-loss model, fitted by dual
coordinate descent, weighs the scaled features.

The model is fitted on at most ``PER_CLASS`` labelled documents of each label;
every whole text is scored. Null and empty texts have no features and get the
score of the model's constant term. Rows with a null label teach nothing. With
no labels, or a single one, every text gets that label's share, or 0.5.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerobrief.llm import linear
from aerobrief.llm.words import Memo, scrambled, utf8

PER_CLASS = 3000
WIDTH = 1 << 18
THRESHOLD = 0.3
SMOOTHING = 1.0
_SHAPES = [(re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[0-9]+"), b"0"),
           (re.compile(rb"([^Aa0])\1+"), rb"\1")]


def _shape(word: bytes) -> int:
    for pattern, short in _SHAPES:
        word = pattern.sub(short, word)
    return xxhash.xxh64_intdigest(word[:16], 1)


_SHAPE_HASHES = Memo(_shape)
_WORD_HASHES = Memo(lambda word: xxhash.xxh64_intdigest(word.lower()))


def features(text: bytes | None) -> np.ndarray:
    """The distinct features of a text, as places in the weight vector."""
    words = (text or b"").split()
    n = len(words)
    if not n:
        return np.zeros(0, np.int32)
    hashes = np.fromiter(map(_WORD_HASHES.__getitem__, words), np.uint64, n)
    shapes = np.fromiter(map(_SHAPE_HASHES.__getitem__, words), np.uint64, n)
    shapes[1:][hashes[1:] == hashes[:-1]] = 1
    pairs = scrambled(shapes[:-1] * np.uint64(3) + shapes[1:])
    triples = scrambled(pairs[:-1] * np.uint64(5) + shapes[2:])
    places = np.concatenate([hashes, shapes, pairs, triples]) % np.uint64(WIDTH)
    return np.unique(places.astype(np.int32))


@dataclass
class QualityModel:
    """Weights per feature, the logarithmic ratios that scale them, and the curve from margin to score."""

    weights: np.ndarray
    ratios: np.ndarray
    constant: float
    slope: float
    shift: float

    def score(self, text: bytes | None) -> float:
        at = features(text)
        scaled = self.ratios[at]
        length = float(np.sqrt(scaled @ scaled)) or 1.0
        margin = float(self.weights[at] @ scaled) / length + self.constant
        return float(linear.logistic(np.array(self.slope * margin + self.shift)))


def fit(texts: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit the model to texts' features and their labels."""
    if good.all() or not good.any():
        share = float(good.mean()) if len(good) else 0.5
        shift = float(np.log(np.clip(share, 0.001, 0.999) / (1 - np.clip(share, 0.001, 0.999))))
        return QualityModel(np.zeros(WIDTH, np.float32), np.zeros(WIDTH, np.float32), 0.0, 0.0, shift)
    counts = np.full((2, WIDTH), SMOOTHING)
    for at, label in zip(texts, good):
        counts[int(label), at] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    ratios[counts.sum(0) < 3 + 2 * SMOOTHING] = 0.0  # too rare to tell
    rows = []
    for at in texts:
        scaled = ratios[at]
        rows.append((at, scaled / (float(np.sqrt(scaled @ scaled)) or 1.0)))
    share = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    # Margins for the score's curve come from models that haven't seen the text.
    signs, fold, held = np.where(good, 1.0, -1.0), np.arange(len(good)) % 2, np.zeros(len(good))
    for k in (0, 1):
        own, other = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
        held[other] = linear.margins([rows[i] for i in other], linear.fit_hinge([rows[i] for i in own], signs[own], WIDTH, weights=share[own], passes=10))
    slope, shift = linear.fit_sigmoid(held, good)
    w = linear.fit_hinge(rows, signs, WIDTH, weights=share)
    return QualityModel(w[:-1].astype(np.float32), ratios.astype(np.float32), float(w[-1]), slope, shift)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([features(text) for text in utf8(texts)], pa.list_(pa.int32()))


def train_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, id_column: str = "doc_id",
                        text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """Fit on a bounded sample of ``labels``, whose 1 marks good texts."""
    wanted = linear.sample_by_class(
        labels.select(F.col(id_column).alias("_id"), F.col(label_column).alias("_good")).where("_good is not null and _id is not null"),
        "_good", "_id", per_class)
    # At most ``per_class`` ids of each label, so the sample fits on every executor.
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    rows = texts.join(F.broadcast(wanted), "_id").select("_id", "_good", _features(F.col("_text")).alias("at")).toArrow()
    texts = [x.values.to_numpy() for x in rows["at"]]
    order = np.argsort(rows["_id"].to_numpy(), kind="stable")
    good = np.array([x == 1 for x in rows["_good"].to_pylist()], bool)
    return fit([texts[i] for i in order], good[order])


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """Per document: ``score``, the chance that it is good, and ``predicted``, 1 from ``threshold`` on."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text) for text in utf8(texts)], pa.float64())

    return docs.select(F.col(id_column), score(F.col(text_column)).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
