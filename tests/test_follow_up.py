"""Withdrawn, replaced and combined notices, on small rows with the expected answers worked out by hand or by search."""

import datetime as dt
import random

from aerobrief import schemas
from aerobrief.operators import briefings, enrich
from aerobrief.session import saved


def _time(day, hour=0, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


def _store(spark, rows):
    """Notices from dicts; columns not given are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.NOTICE_COLUMNS) for r in rows], schemas.NOTICE)


def _search(links):
    """(start, last) to the least number of links, by walking every number's successors."""
    after = {}
    for icao, number, _, replaces in links:
        if number != replaces:
            after.setdefault((icao, replaces), set()).add(number)
    found = {}
    for icao, start in after:
        seen, layer, depth = {start}, {start}, 0
        while layer:
            depth += 1
            layer = {n for x in layer for n in after.get((icao, x), ())} - seen
            seen |= layer
            for x in layer:
                if (icao, x) not in after:
                    found[icao, start, x] = depth
        if not any(k[:2] == (icao, start) for k in found):
            found[icao, start, None] = None
    return found


def test_combined_briefing_shows_only_active_notices(spark):
    store = _store(spark, [
        {"icao": "aaaa ", "notam_no": "A", "valid_from": "2403010000", "valid_to": "PERM", "text": "on"},
        {"icao": "AAAA", "notam_no": "B", "valid_from": "2403010000", "valid_to": "2403020000", "text": "over"},
        {"icao": "AAAA", "notam_no": "C", "valid_from": "2403090000", "valid_to": "PERM", "text": "later"},
        {"icao": "BBBB", "notam_no": "D", "valid_from": "bad", "valid_to": "PERM", "text": "unreadable"}])
    observed = spark.createDataFrame([("AAAA", 1, _time(5), "METAR AAAA"), ("BBBB", 2, _time(5), "METAR BBBB")],
                                     "icao string, report_id long, fetched_at timestamp_ntz, raw_metar string")
    airports = spark.createDataFrame([("AAAA", "First")], "icao string, name string")
    rows = {r.icao: r for r in briefings.combined_briefings(observed, store, airports).collect()}
    alone = briefings.notice_briefings(store.where("notam_no = 'A'"), airports).where("icao = 'AAAA'").first().briefing
    assert rows["AAAA"].briefing == "**METAR for AAAA**\n\nMETAR AAAA\n\n" + alone
    assert rows["AAAA"].active_notices == 1
    assert rows["BBBB"].briefing == "**METAR for BBBB**\n\nMETAR BBBB\n\nNo NOTAMs found for BBBB."


def test_thousands_of_glossary_terms(spark):
    terms = [f"T{i}" for i in range(6000)] + ["A/C", "/", "RWY 1", r"a\Eb", "ت", "", "S/"]
    glossary = saved(spark.createDataFrame([(t, "x", i) for i, t in enumerate(terms)], "term string, expansion string, ordinal long"), "terms")
    texts = ["T5 T55", "xT5 T5x", "A/C ON RWY 12", "RWY 1", r"a\Eb", "تت T5999", "T5 T55", "US/ S/X"]
    store = _store(spark, [{"icao": "AAAA", "notam_no": str(i), "text": t} for i, t in enumerate(texts)]
                   + [{"icao": "AAAA", "notam_no": "done", "text": "T5", "summary": "known"}])
    got = {r.term: r.pending_notices for r in enrich.glossary_term_hits(store, glossary).collect()}
    assert len(got) == len(terms)
    hits = {t: n for t, n in got.items() if n and t != ""}
    assert hits == {"T5": 2, "T55": 2, "T5999": 1, "A/C": 1, "RWY 1": 1, r"a\Eb": 1, "ت": 1}
