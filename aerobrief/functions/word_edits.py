"""The shortest way to turn one text into another by deleting and inserting words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Table cells that are kept at once, 4 bytes each. Longer texts are halved first.
CELLS = 1 << 22


def _next_row(row: np.ndarray, word: int, new: np.ndarray) -> np.ndarray:
    """How many words the old text so far and each start of the new one have in common, after one more old word."""
    return np.concatenate([row[:1], np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (new == word)))])


def _in_common(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    row = np.zeros(len(new) + 1, np.int32)
    for word in old:
        row = _next_row(row, word, new)
    return row


def kept_words(old: np.ndarray, new: np.ndarray) -> list[tuple[int, int]]:
    """Places (in the old, in the new text) of a longest common series of words.

    Memory stays bounded: above ``CELLS``, the old text is cut in half and the new
    one where both sides together keep the most words.
    """
    if not len(old) or not len(new):
        return []
    if len(old) > 1 and (len(old) + 1) * (len(new) + 1) > CELLS:
        half = len(old) // 2
        cut = int(np.argmax(_in_common(old[:half], new) + _in_common(old[half:][::-1], new[::-1])[::-1]))
        return kept_words(old[:half], new[:cut]) + [(i + half, j + cut) for i, j in kept_words(old[half:], new[cut:])]
    table = [np.zeros(len(new) + 1, np.int32)]
    for word in old:
        table.append(_next_row(table[-1], word, new))
    pairs, i, j = [], len(old), len(new)
    while i and j:
        if table[i][j] == table[i - 1][j]:
            i -= 1
        elif table[i][j] == table[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def word_edits(old: str, new: str) -> list[tuple[str, list[str]]]:
    """The steps in order: each keeps, deletes or inserts some words. Words are separated by single spaces."""
    before, after = old.split(" "), new.split(" ")
    numbers: dict[str, int] = {}
    a, b = (np.array([numbers.setdefault(w, len(numbers)) for w in words]) for words in (before, after))
    steps: list[tuple[str, list[str]]] = []
    i = j = 0
    for x, y in [*kept_words(a, b), (len(a), len(b))]:
        changes = [("delete", before[i:x]), ("insert", after[j:y]), ("keep", before[x:x + 1])]
        for op, words in changes:
            if words and steps and steps[-1][0] == op:
                steps[-1][1].extend(words)
            elif words:
                steps.append((op, words))
        i, j = x + 1, y + 1
    return steps


def edit_columns(old: pa.Array, new: pa.Array) -> pa.Array:
    """For each pair of texts: the number of deleted and of inserted words, and the steps."""
    step = pa.struct([("op", pa.string()), ("words", pa.string())])
    kind = pa.struct([("words_deleted", pa.int64()), ("words_inserted", pa.int64()), ("edits", pa.list_(step))])
    rows = []
    for steps in map(word_edits, old.to_pylist(), new.to_pylist()):
        counts = {op: sum(len(words) for done, words in steps if done == op) for op in ("delete", "insert")}
        rows.append({"words_deleted": counts["delete"], "words_inserted": counts["insert"],
                     "edits": [{"op": op, "words": " ".join(words)} for op, words in steps]})
    return pa.array(rows, kind)
