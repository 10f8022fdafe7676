"""Spell out the glossary's abbreviations in notice texts."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobrief.functions.text import strip_ws
from aerobrief.operators.notices import merge_notices


def expand_abbreviations(store: DataFrame, glossary: DataFrame) -> DataFrame:
    """Each stored notice's text with the glossary's terms replaced by their expansions.

    A term counts where no ASCII letter or digit touches it, in the same case.
    At each place the longest term is taken, and expansions aren't searched
    again. Every term starts with a whole run of letters and digits or with
    another character, so terms are looked up by that: the work depends on the
    length of the text and not on the number of terms. The glossary is a list
    that people keep by hand, so every task can hold it.
    """
    terms = glossary.where("term != ''").select("term", F.coalesce(strip_ws(F.col("expansion")), F.lit("")).alias("expansion"))
    by_start: dict[str, list[tuple[str, str]]] = {}
    run = re.compile("[A-Za-z0-9]+|[^A-Za-z0-9]")
    for term, expansion in sorted(terms.collect(), key=lambda r: -len(r["term"])):
        by_start.setdefault(run.match(term)[0], []).append((term, expansion))
    letter = re.compile("[A-Za-z0-9]")

    @F.arrow_udf("struct<plain_text:string,replaced:bigint>")
    def expanded(texts: pa.Array) -> pa.Array:
        plain, replaced = [], []
        for text in texts.to_pylist():
            parts, done, count = [], 0, 0
            for found in run.finditer(text or ""):
                at = found.start()
                if at < done or found[0] not in by_start or at and letter.match(text[at - 1]):
                    continue
                for term, expansion in by_start[found[0]]:
                    end = at + len(term)
                    if text.startswith(term, at) and not letter.match(text, end):
                        parts += [text[done:at], expansion]
                        done, count = end, count + 1
                        break
            plain.append(None if text is None else "".join([*parts, text[done:]]))
            replaced.append(count)
        return pa.StructArray.from_arrays([pa.array(plain, pa.string()), pa.array(replaced, pa.int64())], names=["plain_text", "replaced"])

    return merge_notices(store).select("icao", "notam_no", expanded("text").alias("_e")).select("icao", "notam_no", "_e.*")
