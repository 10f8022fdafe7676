import re

from pyspark.sql import functions as F

from aerobrief.functions.text import collapse_ws
from aerobrief.operators.notices import decode_notices

FIELDS = ["notam_no", "q_code", "valid_from", "valid_to", "schedule", "text",
          "lower_limit", "upper_limit", "created_time"]

CASES = [
    ("every item",
     "A1234/24 NOTAMN\nQ) OIIX/QMRLC/IV/NBO/A/000/999/3541N05119E005\nA) OIII B) 2412120830 C) 2501151200 EST\n"
     "D) DAILY 0830-1200\nE) RWY 11L/29R\n  CLSD\nF) GND G) 5000FT AMSL\nCREATED: 11 Dec 2024 07:15:00",
     {"notam_no": "A1234/24", "q_code": "OIIX/QMRLC/IV/NBO/A/000/999/3541N05119E005",
      "valid_from": "2412120830", "valid_to": "2501151200 EST", "schedule": "DAILY 0830-1200",
      "text": "RWY 11L/29R CLSD", "lower_limit": "GND", "upper_limit": "5000FT",
      "created_time": "11 Dec 2024 07:15:00"}),
    ("replacement; the text swallows the trailer",
     "B0007/25 NOTAMR B0001/25 A) OIIE B) 2501010000 C) PERM E) TWY K CLSD CREATED: 01 Jan 2025 00:05:00 SOURCE: XXXXYNYX",
     {"notam_no": "B0007/25", "valid_from": "2501010000", "valid_to": "PERM",
      "text": "TWY K CLSD CREATED: 01 Jan 2025 00:05:00 SOURCE: XXXXYNYX",
      "created_time": "01 Jan 2025 00:05:00"}),
    ("a bracket cuts the text and starts a schedule; attached EST is lost",
     "A0042/24 B) 2403192030 C) 2403250000EST E) CRANE (LGTD) NEAR THR 29",
     {"notam_no": "A0042/24", "valid_from": "2403192030", "valid_to": "2403250000",
      "schedule": "NEAR THR 29", "text": "CRANE (LGT"}),
    ("junk still gives a row", "No data available", {}),
    ("no-break space and separators count as whitespace",
     "A0001/24 E)\u001cRWY CLSD", {"notam_no": "A0001/24", "text": "RWY CLSD"}),
]


def test_golden_notices(spark):
    rows = [(i, 0, " oiii ", raw) for i, (_, raw, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "payload_id long, pos int, icao string, raw string")
    out = {r["payload_id"]: r for r in decode_notices(df).collect()}
    assert len(out) == len(CASES)
    for i, (name, _, expect) in enumerate(CASES):
        row = out[i]
        assert row["icao"] == "OIII", name
        assert row["summary"] is None, name
        for f in FIELDS:
            assert row[f] == expect.get(f), (name, f, row[f])


def test_decode_has_no_python_or_shuffle(spark):
    df = spark.createDataFrame([(1, 0, "X", "A0001/24 E) X")], "payload_id long, pos int, icao string, raw string")
    plan = decode_notices(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert decode_notices(df).where(F.col("text") == "X").count() == 1


def test_whitespace_of_any_kind_is_collapsed(spark):
    spaces = [chr(c) for c in range(0x10000) if chr(c).isspace()]
    texts = [f"{a}x{b}{c}é{a}" for a in spaces for b in spaces for c in ("", " ", "\n")]
    texts += ["".join(map(chr, range(1, 0xD800))), "", " ", "no_space"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", collapse_ws(F.col("t")).alias("c")).collect()
    assert [r.c for r in rows] == [re.sub(r"\s+", " ", r.t) for r in rows]


def test_whitespace_is_collapsed_once_for_all_fields(spark):
    records = spark.createDataFrame([], "payload_id long, icao string, pos int, raw string")
    plan = decode_notices(records)._jdf.queryExecution().analyzed().toString()
    assert plan.count("regexp_replace(raw") == 1 and "regexp_replace(_text" not in plan
