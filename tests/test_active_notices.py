"""Active notices per observation against a plain-Python interval count."""

import datetime as dt

from aerobrief.operators.reports import active_notices_at_observations

STORE_SCHEMA = (
    "icao string, notam_no string, q_code string, valid_from string, valid_to string, schedule string, "
    "text string, lower_limit string, upper_limit string, created_time string, summary string"
)
REPORT_SCHEMA = "report_id bigint, icao string, fetched_at timestamp, source string, raw string"


def _notice(icao, no, start, end):
    return (icao, no, None, start, end, None, "TEXT", None, None, None, None)


# Made-up notices: an inclusive start and end, a permanent end, an estimated
# end, an end before its start, an unreadable date, and a padded lower-case code.
NOTICES = [
    _notice("OIII", "A0001/24", "2405011000", "2405011200"),
    _notice("OIII", "A0002/24", "2405011200", "PERM"),
    _notice("OIII", "A0003/24", "2405010600", "2405011100 EST"),
    _notice("OIII", "A0004/24", "2405011300", "2405010900"),
    _notice("OIII", "A0005/24", "2402300000", "2405020000"),
    _notice(" oiii ", "A0006/24", "2404300000", "2405011159"),
    _notice("OIIE", "B0001/24", "2405010000", "2405012359"),
]

# Parsed validity of the readable notices above, as (station, start, end or None).
INTERVALS = [
    ("OIII", dt.datetime(2024, 5, 1, 10), dt.datetime(2024, 5, 1, 12)),
    ("OIII", dt.datetime(2024, 5, 1, 12), None),
    ("OIII", dt.datetime(2024, 5, 1, 6), dt.datetime(2024, 5, 1, 11)),
    ("OIII", dt.datetime(2024, 5, 1, 13), dt.datetime(2024, 5, 1, 9)),
    ("OIII", dt.datetime(2024, 4, 30), dt.datetime(2024, 5, 1, 11, 59)),
    ("OIIE", dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 1, 23, 59)),
]


def _report(rid, station, ts):
    return (rid, station, ts, "text", f"METAR {station} 011200Z 27010KT 9999 FEW030 25/10 Q1012")


REPORTS = [
    _report(1, "OIII", dt.datetime(2024, 5, 1, 10)),
    _report(2, "OIII", dt.datetime(2024, 5, 1, 11)),
    _report(3, "OIII", dt.datetime(2024, 5, 1, 12)),
    _report(4, "OIII", dt.datetime(2024, 5, 1, 12)),
    _report(4, "OIII", dt.datetime(2024, 5, 1, 12)),
    _report(5, "OIII", dt.datetime(2024, 5, 1, 5)),
    _report(6, "OIIE", dt.datetime(2024, 5, 2)),
    _report(7, "OIII", None),
    _report(8, "LFPG", dt.datetime(2024, 5, 1, 12)),
]


def _expected():
    out = {}
    for rid, station, ts, _, _ in REPORTS:
        if ts is None:
            out[rid] = (station, None, None)
            continue
        n = sum(1 for s, a, b in INTERVALS if s == station and a <= ts and (b is None or ts <= b))
        out[rid] = (station, ts, n)
    return out


def test_counts_match_interval_check(spark):
    store = spark.createDataFrame(NOTICES, STORE_SCHEMA)
    reports = spark.createDataFrame(REPORTS, REPORT_SCHEMA)
    got = {r["report_id"]: (r["icao"], r["fetched_at"], r["active_notices"])
           for r in active_notices_at_observations(store, reports).collect()}
    assert got == _expected()
    assert got[3][2] == 2 and got[2][2] == 3 and got[5][2] == 1 and got[8][2] == 0
