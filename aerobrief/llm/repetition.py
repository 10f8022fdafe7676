"""Quality rules: how much of a text is repetition.

Every text is measured whole. Hashes of all windows of 5 to 10 words find the
windows that occurred earlier in the same text, and the share of characters
inside them is compared with a limit per length; repeated lines have limits of
their own. A text is kept when it passes every limit, has at least 50 words,
and at most half of its words lie in three-word windows that occur twice.

Null and empty texts have no words and are rejected. Texts are judged alone, so
repeated rows get equal results and skewed sources cost nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerobrief.llm.words import rolling_hashes, utf8, word_hashes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
# Largest share of characters inside windows seen earlier, by window length in words.
# A short text that ends with its opening line again stays below these.
MAX_DUPLICATE_SHARE = {5: 0.30, 6: 0.29, 7: 0.28, 8: 0.27, 9: 0.26, 10: 0.25}
MAX_DUPLICATE_LINE_SHARE = 0.30
MAX_DUPLICATE_LINE_CHARS = 0.25

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SHARES = ("duplicate_share", "duplicate_line_chars")
_VERDICTS = ("base_failed", "kept")
_KINDS = [*[(c, T.LongType(), pa.int64()) for c in _COUNTS], *[(c, T.DoubleType(), pa.float64()) for c in _SHARES],
          *[(c, T.BooleanType(), pa.bool_()) for c in _VERDICTS]]
MEASURES = T.StructType([T.StructField(name, kind) for name, kind, _ in _KINDS])


def _covered(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which words lie in one of the windows of ``length`` words at ``starts``."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every key: whether it occurs twice or more, and whether it occurred earlier."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    later = np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice = later.copy()
    twice[order[:-1]] |= same
    return twice, later


def measure(text: bytes | None) -> tuple:
    """All measures of one text, in the order of ``MEASURES``."""
    text = text or b""
    words = text.split()
    n = len(words)
    sizes = np.fromiter(map(len, words), np.int64, n)
    spaces = len(text) - int(sizes.sum())
    chars = len(text.decode("utf-8", "replace")) - spaces
    symbols = len(text) - len(text.translate(None, SYMBOLS))

    lines = [line for line in text.split(b"\n") if line.strip()]
    seen: set[bytes] = set()
    repeated_bytes = 0
    if len(set(lines)) < len(lines):
        for line in lines:
            if line in seen:
                repeated_bytes += len(line)
            seen.add(line)
    else:
        seen = set(lines)
    repeated_lines = len(lines) - len(seen)
    line_chars = repeated_bytes / max(1, sum(map(len, lines)))

    repeat_words, worst, passes = 0, 0.0, True
    if n >= 3:
        hashes = word_hashes(words)
        twice, _ = _repeated(rolling_hashes(hashes, 3))
        if twice.any():
            repeat_words = int(_covered(np.flatnonzero(twice), 3, n).sum())
            for length, most in MAX_DUPLICATE_SHARE.items():
                _, later = _repeated(rolling_hashes(hashes, length))
                if not later.any():
                    break  # longer windows can't repeat either
                share = sizes[_covered(np.flatnonzero(later), length, n)].sum() / max(1, sizes.sum())
                worst = max(worst, float(share))
                passes &= share <= most
    passes &= repeated_lines <= MAX_DUPLICATE_LINE_SHARE * max(1, len(lines)) and line_chars <= MAX_DUPLICATE_LINE_CHARS
    failed = n < MIN_WORDS or 100 * repeat_words > MAX_REPEAT_PERCENT * n
    return n, chars, symbols, repeated_lines, repeat_words, worst, line_chars, failed, bool(passes and not failed)


@F.arrow_udf(MEASURES)
def _measures(texts: pa.Array) -> pa.Array:
    columns = list(zip(*map(measure, utf8(texts)))) or [()] * len(_KINDS)
    return pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, _, kind) in zip(columns, _KINDS)], names=MEASURES.names)


def repetition_measures(text: Column) -> Column:
    """A struct of ``MEASURES`` for every text."""
    return _measures(text)


def repetition_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``MEASURES``."""
    return docs.select(F.col(id_column), repetition_measures(F.col(text_column)).alias("_m")).select(id_column, "_m.*")


def keep_varied(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that pass every rule, with all their columns."""
    return docs.where(repetition_measures(F.col(text_column))["kept"])
