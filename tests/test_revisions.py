"""Notice text revisions against a plain-Python grouping of the same snapshot rows."""

import datetime as dt

from aerobrief.operators.reports import notice_text_revisions

SCHEMA = "feed string, fetched_at timestamp, icao string, notam_no string, text string"


def _ts(h):
    return dt.datetime(2024, 5, 1, h)


# Made-up snapshot rows: a revised text, an exact repeat, a padded lower-case
# code, a tie on first fetch, an unknown fetch time, a null text, a junk row
# and rows without a number.
ROWS = [
    ("table", _ts(1), "OIII", "A0001/24", "TWY B CLSD"),
    ("sections", _ts(2), "OIII", "A0001/24", "TWY B CLSD"),
    ("table", _ts(2), "OIII", "A0001/24", "TWY B CLSD"),
    ("table", _ts(3), " oiii ", "A0001/24", "TWY B AND C CLSD"),
    ("sections", _ts(3), "OIII", "A0001/24", "TWY B AND C CLSD"),
    ("table", _ts(4), "OIIE", "B0002/24", "RWY 11L CLSD"),
    ("sections", _ts(4), "OIIE", "B0002/24", "RWY 11R CLSD"),
    ("table", None, "OIIE", "B0002/24", "RWY 29 CLSD"),
    ("table", _ts(5), "OIIE", "B0003/24", None),
    ("table", _ts(6), "OIIE", "B0003/24", "ILS U/S"),
    (None, None, "OIIE", None, None),
    ("table", _ts(7), "OIIE", "", "NO NUMBER"),
]


def _expected(rows):
    groups = {}
    for feed, ts, icao, no, text in rows:
        if no is None or no == "":
            continue
        g = groups.setdefault((icao.strip().upper(), no, text), {"ts": [], "feeds": set(), "copies": 0})
        g["copies"] += 1
        g["feeds"].add(feed)
        if ts is not None:
            g["ts"].append(ts)
    by_notice = {}
    for (icao, no, text), g in groups.items():
        first = min(g["ts"]) if g["ts"] else None
        last = max(g["ts"]) if g["ts"] else None
        by_notice.setdefault((icao, no), []).append((text, first, last, g["copies"], sorted(g["feeds"])))
    out = {}
    for key, versions in by_notice.items():
        versions.sort(key=lambda v: (v[1] is None, v[1] or dt.datetime.min, v[0] is None, v[0] or ""))
        for i, v in enumerate(versions, 1):
            out[(*key, i)] = (len(versions), *v)
    return out


def test_revisions_match_plain_grouping(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {
        (r["icao"], r["notam_no"], r["revision"]):
            (r["revisions"], r["text"], r["first_seen"], r["last_seen"], r["copies"], list(r["feeds"]))
        for r in notice_text_revisions(df).collect()
    }
    want = _expected(ROWS)
    assert got == want
    assert got[("OIII", "A0001/24", 2)][1:5] == ("TWY B AND C CLSD", _ts(3), _ts(3), 2)
    assert got[("OIIE", "B0002/24", 3)][1:3] == ("RWY 29 CLSD", None)
