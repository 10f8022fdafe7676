"""Find license statements in texts with ordered signature rules.

Rules whose keyword a text doesn't hold are passed over, so most texts are
searched for keywords only. A detection that lies within another one of a surer
or equally sure kind is dropped: in ``licensed under the GNU Lesser General
Public License`` only the whole grant counts. A few phrases always count.

A word is a run of ASCII letters and digits and of characters beyond ASCII.
Capitals count as small letters. Null texts count as empty and have no words.
Repeated rows are reported one by one. An empty table gives no rows.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobrief.llm.license_rules import ORDER, RULES, SCORES
from aerobrief.llm.words import utf8

_KEPT = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
# Small letters for capitals, and a space for every byte that belongs to no word.
_PLAIN = bytes(ord(chr(b).lower()) if b < 128 else b for b in range(256))
_PLAIN = bytes(_PLAIN[b] if b in _KEPT else 32 for b in range(256))

_BY_KEYWORD: dict[bytes, list] = {}
for _rule in RULES:
    _BY_KEYWORD.setdefault(_rule.keyword, []).append(_rule)


class Detection(NamedTuple):
    """Words ``first`` up to ``end``, not included, that match a rule."""

    first: int
    end: int
    kind: int
    label: str
    always: bool


def detect(text: bytes | None) -> tuple[int, list[Detection]]:
    """The number of words in a UTF-8 text, and its license statements in order."""
    words = (text or b"").translate(_PLAIN).split()
    plain = b" %b " % b" ".join(words)
    found = [(m.start(), m.end(), rule) for keyword, rules in _BY_KEYWORD.items() if keyword in plain
             for rule in rules for m in rule.signature.finditer(plain)]
    if not found:
        return len(words), []
    spaces = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    firsts, ends = (np.searchsorted(spaces, [f[i] for f in found]).tolist() for i in (0, 1))
    rows = [Detection(a, b, rule.kind, rule.label, rule.always) for a, b, (_, _, rule) in zip(firsts, ends, found)]
    return len(words), _uncovered(rows)


def _uncovered(rows: list[Detection]) -> list[Detection]:
    """Drop what lies within a detection of the same or a surer kind."""
    # Whatever may cover a detection comes before it, so the furthest end of each kind is enough to tell.
    reach, kept = [0] * len(ORDER), []
    for row in sorted(rows, key=lambda r: (r.first, -r.end, r.kind, r.label)):
        if row.always or max(reach[:row.kind + 1]) < row.end:
            kept.append(row)
        reach[row.kind] = max(reach[row.kind], row.end)
    return kept


_REPORT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
           "statements array<struct<label:string,first_word:long,n_words:long>>")


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scores = list(SCORES.values())
    statement = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])
    types = [*[pa.int64()] * 5, pa.string(), pa.string(), pa.float64(), pa.list_(statement)]
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "statements"]
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            n_words, found = detect(text)
            base = [d for d in found if d.always]
            rows.append((
                doc_id, n_words, len(base), base[0].first if base else None, base[-1].first if base else None,
                ",".join(sorted({d.label for d in base})), ",".join(sorted({d.label for d in found})),
                max((scores[d.kind] for d in found), default=0.0),
                [{"label": d.label, "first_word": d.first, "n_words": d.end - d.first} for d in found]))
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], t) for i, t in enumerate(types)], names)


def license_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its words, its license statements and how sure the surest one is (0 without any).

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    phrases that always count. ``statements`` lists everything found, by the
    place of its first word, counted from 0.
    """
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(_reported, _REPORT)
