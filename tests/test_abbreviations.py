"""Spelled-out texts against a scan that tries every term at every place."""

import pytest

from aerobrief import schemas
from aerobrief.operators.abbreviations import expand_abbreviations
from aerobrief.plans import jobs


def _plain(text, terms):
    out, at, count = "", 0, 0
    letter = lambda c: c.isascii() and c.isalnum()
    while text is not None and at < len(text):
        fits = [t for t in terms if text.startswith(t, at) and not (at and letter(text[at - 1])) and not letter(text[at + len(t):at + len(t) + 1])]
        best = max(fits, key=len, default=None)
        out += text[at] if best is None else terms[best]
        at += 1 if best is None else len(best)
        count += best is not None
    return None if text is None else out, count


def test_stored_notices(spark, tables_dir):
    terms = {r["term"]: (r["expansion"] or "").strip() for r in jobs.read_glossary(spark, tables_dir).collect() if r["term"]}
    texts = {(r["icao"], r["notam_no"]): r["text"] for r in jobs.notices.merge_notices(jobs._store(spark, tables_dir)).collect()}
    got = {(r["icao"], r["notam_no"]): (r["plain_text"], r["replaced"]) for r in jobs.expand_abbreviations(spark, tables_dir).collect()}
    assert got == {key: _plain(text, terms) for key, text in texts.items()}
    assert sum(count for _, count in got.values())


@pytest.mark.parametrize("count", [0, 6000])
def test_made_up_terms(spark, count):
    terms = {"RWY": "runway", "RWY CLSD": "runway closed", "CLSD": "closed", "/": "or", "A/C": "aircraft", "U/S": "RWY", "(": ""} | {f"T{i}": f"t {i}" for i in range(count)}
    texts = ["RWY CLSD, RWYCLSD RWY  CLSD", "A/C / U/S (RWY)", "éRWY 1RWY T5 T5999 T6000", "", None, "rwy", "A/CX A/C-RWY CLSDX", "x " * 5000 + "RWY"]
    rows = [("OIII", f"A{i}/24", None, None, None, None, t, None, None, None, None) for i, t in enumerate(texts)]
    glossary = spark.createDataFrame([*terms.items(), ("", "nothing")], "term string, expansion string")
    got = {r["notam_no"]: (r["plain_text"], r["replaced"]) for r in expand_abbreviations(spark.createDataFrame(rows, schemas.NOTICE), glossary).collect()}
    want = {f"A{i}/24": _plain(t or None, terms) for i, t in enumerate(texts)}
    assert got == want
