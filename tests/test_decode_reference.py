"""Decoders on the real tables against independent implementations."""

import datetime
import re

import duckdb
from pyspark.sql import functions as F

from aerobrief.operators import notices, payloads
from aerobrief.sources import tables

# The field patterns as Python's re reads them; item text is whitespace-collapsed first.
PY_PATTERNS = {
    "notam_no": r"([A-Z][0-9]{4}/[0-9]{2})",
    "q_code": r"Q\) (.+?)(?=[A-Z]\)|\Z)",
    "valid_from": r"B\) ([0-9]{10})",
    "valid_to": r"C\) ([0-9]{10}(?:\sEST)?|PERM)",
    "schedule": r"D\) (.+?)(?=[A-Z]\)|\Z)",
    "text": r"E\) (.+?)(?=[A-Z]\)|\Z)",
    "lower_limit": r"F\) (\S+)",
    "upper_limit": r"G\) (\S+)",
    "created_time": r"CREATED:\s*([0-9]{2}\s\w{3}\s[0-9]{4}\s[0-9]{2}:[0-9]{2}:[0-9]{2})",
}


def _python_decode(raw):
    text = re.sub(r"[\s\x1c-\x1f]+", " ", raw)
    out = {}
    for name, pattern in PY_PATTERNS.items():
        m = re.search(pattern, text)
        value = m.group(1).strip() if m and m.group(1) is not None else ""
        out[name] = value or None
    return out


def test_notice_decoding_matches_python(spark, tables_dir):
    p = tables.read_table(spark, tables_dir, "payloads")
    records = payloads.extract_table_records(p).unionByName(payloads.extract_section_records(p))
    raw = {(r["payload_id"], r["pos"]): r["raw"] for r in records.collect()}
    decoded = notices.decode_notices(records).collect()
    assert len(decoded) == len(raw) > 0
    for row in decoded:
        want = _python_decode(raw[(row["payload_id"], row["pos"])])
        for name, value in want.items():
            assert row[name] == value, (name, row[name], value)


def test_persian_dates_match_icu_calendar(spark, tables_dir):
    store = tables.read_table(spark, tables_dir, "notice_store")
    ends = notices.localize_validity(store).where(F.col("from_status") == "ok").select(
        "from_local_ts", "from_year", "from_month", "from_day"
    ).distinct().collect()
    assert ends
    con = duckdb.connect()
    con.execute("SET Calendar = 'persian'")
    con.execute("SET TimeZone = 'UTC'")
    for r in ends:
        ts = r["from_local_ts"].replace(tzinfo=datetime.timezone.utc)
        y, m, d = con.execute("SELECT year(?::TIMESTAMPTZ), month(?::TIMESTAMPTZ), day(?::TIMESTAMPTZ)",
                              [ts, ts, ts]).fetchone()
        assert (r["from_year"], r["from_month"], r["from_day"]) == (y, m, d), r
