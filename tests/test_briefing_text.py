"""Notice briefings on the sf0.01 and odd tables against a plain-Python rendering.

Validity labels are checked against fixed ones; the briefings' layout is
assembled independently of the job's code.
"""

import pytest

from aerobrief.functions.validity import with_validity_end
from aerobrief.plans import jobs
from aerobrief.sources import tables

RULE = "-" * 27


# Validity values and their labels, from a published Solar Hijri calendar.
LABELS = {
    "2401010000": "دوشنبه 11 دی (10) 1402 ساعت 03:30:00 محلی",
    "2403200000 EST": "چهارشنبه 1 فروردین (1) 1403 ساعت 03:30:00 محلی - تخمینی",
    "2403192029": "سه‌شنبه 29 اسفند (12) 1402 ساعت 23:59:00 محلی",
    "PERM": "دائمی",
    "N/A": "N/A",
    "2402300000": "Invalid date",
    "24010100": "Invalid date",
    None: "Invalid date",
}


def _labels(spark, values):
    rows = with_validity_end(spark.createDataFrame([(v,) for v in values], "value string"), "value", "end", 3.5).collect()
    return {r["value"]: r["end"]["label"] for r in rows}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_validity_labels(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert _labels(spark, LABELS) == LABELS
        # 02:30 on this day doesn't exist in New York.
        assert "02:30:00" in _labels(spark, ["2403092300"])["2403092300"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _entry(r, labels):
    def v(x):
        return "" if x is None else x

    out = (f"{RULE}\n**NOTAM No:** {v(r['notam_no'])}\n**Q Code:** {v(r['q_code'])}\n"
           f"**From:** {v(r['valid_from'])}\n**To:** {v(r['valid_to'])}\n**Schedule:** {v(r['schedule'])}\n"
           f"**Text:** {v(r['text'])}\n**Lower Limit:** {v(r['lower_limit'])}\n"
           f"**Upper Limit:** {v(r['upper_limit'])}\n\n"
           f"**از :** ({labels[r['valid_from']]})\n**تا :** ({labels[r['valid_to']]})\n\n")
    summary = (r["summary"] or "").strip()
    if summary:
        out += f"\n**شرح مختصر :**\n\n{summary}\n"
    return out + RULE + "\n\n"


def _order_key(r):
    def asc(x):
        return (x is None, x or "")

    summary = r["summary"] or ""
    return ([-ord(c) for c in summary] + [1], asc(r["notam_no"]),
            *[asc(r[c]) for c in ["q_code", "valid_from", "valid_to", "schedule", "text", "lower_limit",
                                  "upper_limit", "created_time", "summary"]])


def test_notice_briefings_match_plain_rendering(spark, tables_dir):
    names = {r["icao"]: r["name"] for r in tables.read_airports(spark, tables_dir).collect()}
    by_station = {}
    stored = tables.read_table(spark, tables_dir, "notice_store").collect()
    labels = _labels(spark, {r[c] for r in stored for c in ("valid_from", "valid_to")})
    for r in stored:
        by_station.setdefault(r["icao"].strip().upper(), []).append(r)
    want = {}
    for icao in set(names) | set(by_station):
        rows = sorted(by_station.get(icao, []), key=_order_key)
        if not rows:
            want[icao] = f"No NOTAMs found for {icao}."
            continue
        name = names.get(icao, f"Unknown Airport ({icao})")
        want[icao] = f"**NOTAM(s) for {name} ({icao})**\n\n" + "\n".join(_entry(r, labels) for r in rows)
    got = {r["icao"]: r["briefing"] for r in jobs.notice_briefings(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for icao in want:
        assert got[icao] == want[icao], icao
