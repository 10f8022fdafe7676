"""Identify the language of texts: the family first, then the language within it.

Words, taken as runs of letters, are described by their parts of one to four
characters, which tell short texts apart better than shorter parts alone. One
linear support vector machine for every pair of families votes for a family; then
one for every pair of its languages votes for the language. Languages of one family share most
of their letters, and these models attend only to what tells them apart.

A text's margin is the mean over its words' parts, so each word's share of it is
computed once and looked up after that. Models are fitted on at most
``PER_LANGUAGE`` documents of each language; every whole text is judged. Null
texts and texts without a letter are ``und`` with score 0, as is every text when
nothing was learned.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerobrief.llm import linear
from aerobrief.llm.words import Memo

PER_LANGUAGE = 400
WIDTH = 1 << 16
UNKNOWN = "und"
SCALE = 30.0
# Languages by family; any other is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
_FAMILY = {language: family for family, languages in FAMILIES.items() for language in languages}
_WORDS = re.compile(r"[^\W\d_]+")


# There are few different parts, so their places are looked up.
_PLACES = Memo(lambda part: xxhash.xxh32_intdigest(part) % WIDTH)


def words_of(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


def word_parts(word: str) -> np.ndarray:
    """Places of a word's parts of one to four characters, edges marked."""
    word = f" {word} "
    parts = [*word, *(word[i:i + n] for n in (2, 3, 4) for i in range(len(word) - n + 1))]
    return np.fromiter(map(_PLACES.__getitem__, parts), np.int64, len(parts))


@dataclass
class LanguageModel:
    """Pairwise models: columns of ``weights``, each with a constant term, over families and within them."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((WIDTH, 0), np.float32))
    constants: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def __post_init__(self):
        # A word's sum of weights for every pair, then its number of parts.
        self.counted = np.hstack([self.weights, np.ones((WIDTH, 1), np.float32)])
        self.words = Memo(self._word, limit=800_000)

    def __reduce__(self):
        return LanguageModel, (self.families, self.pairs, self.weights, self.constants)

    def _word(self, word: str) -> bytes:
        return np.add.reduce(self.counted.take(word_parts(word), axis=0), axis=0).tobytes()

    def _vote(self, names: list[str], margin: dict[tuple[str, str], float]) -> tuple[str, float]:
        """The name that wins most pairs, then by its margins, and its score."""
        if len(names) == 1:
            return names[0], 1.0
        wins = {name: [0, 0.0, 1.0] for name in names}
        for a, b in combinations(names, 2):
            m = margin[a, b]
            for name, own in ((a, m), (b, -m)):
                wins[name][0] += own > 0
                wins[name][1] += own
                wins[name][2] = min(wins[name][2], float(linear.logistic(np.array(3.0 * own))))
        best = max(names, key=lambda name: (wins[name][0], wins[name][1], name))
        return best, wins[best][2]

    def predict(self, text: str | None) -> tuple[str, float]:
        words = words_of(text)
        # Numbers such as ½ look like words, but have no letter.
        if not self.families or not words or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        sums = np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.float32).reshape(len(words), -1).sum(0, dtype=float)
        margin = dict(zip(self.pairs, SCALE * sums[:-1] / sums[-1] + self.constants))
        family, sure = self._vote(list(self.families), margin)
        language, within = self._vote(self.families[family], margin)
        return language, min(sure, within)


def fit(texts: list[linear.Row], languages: list[str]) -> LanguageModel:
    """Fit every pair of families, and every pair of languages within a family."""
    families: dict[str, list[str]] = {}
    for language in sorted(set(languages)):
        families.setdefault(_FAMILY.get(language, f"family of {language}"), []).append(language)
    family_of = {x: f for f, own in families.items() for x in own}
    tasks = [(pair, [family_of[x] for x in languages]) for pair in combinations(families, 2)]
    tasks += [(pair, languages) for own in families.values() for pair in combinations(own, 2)]
    columns = []
    for (a, b), names in tasks:
        chosen = [i for i, name in enumerate(names) if name in (a, b)]
        signs = np.array([1.0 if names[i] == a else -1.0 for i in chosen])
        share = np.where(signs > 0, 0.5 / (signs > 0).mean(), 0.5 / (signs < 0).mean())
        columns.append(linear.fit_hinge([texts[i] for i in chosen], signs, WIDTH, cost=10.0, weights=share))
    if not columns:
        return LanguageModel(families)
    w = np.stack(columns, 1)
    return LanguageModel(families, [pair for pair, _ in tasks], w[:-1].astype(np.float32), w[-1])


@F.arrow_udf(T.StructType().add("at", T.ArrayType(T.IntegerType())).add("value", T.ArrayType(T.FloatType())))
def _parts(texts: pa.Array) -> pa.Array:
    """Every text's parts and their shares of the whole."""
    parts = Memo(lambda word: word_parts(word).tobytes(), limit=100_000)
    at, values = [], []
    for text in texts.to_pylist():
        found, counts = np.unique(np.frombuffer(b"".join(map(parts.__getitem__, words_of(text))), np.int64), return_counts=True)
        at.append(found.astype(np.int32))
        values.append((SCALE * counts / max(1, counts.sum())).astype(np.float32))
    return pa.StructArray.from_arrays([pa.array(at, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))], names=["at", "value"])


def train_language_model(docs: DataFrame, per_language: int = PER_LANGUAGE, id_column: str = "doc_id", text_column: str = "text",
                         language_column: str = "lang") -> LanguageModel:
    """Fit on a bounded sample of each language's documents."""
    known = docs.select(F.col(id_column).alias("_id"), F.col(language_column).alias("_language")).where("_language is not null and _id is not null")
    wanted = linear.sample_by_class(known, "_language", "_id", per_language)
    # At most ``per_language`` ids of each language, so the sample fits on every executor.
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).where("_text is not null")
    rows = texts.join(F.broadcast(wanted), "_id").select("_id", "_language", _parts(F.col("_text")).alias("x")).orderBy("_id").toArrow().to_pydict()
    texts = [(np.array(x["at"], np.int64), np.array(x["value"], float)) for x in rows["x"]]
    return fit(texts, rows["_language"])


def identify_language(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``lang_pred`` and ``score``, how sure the closest vote was."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], names=["lang_pred", "score"])

    return docs.select(F.col(id_column), predict(F.col(text_column)).alias("_p")).select(id_column, "_p.*")
