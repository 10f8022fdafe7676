"""Forecast timelines against hand-worked ones, and a search index that grows, on rows made up for the tests."""

from datetime import datetime

import duckdb
import pytest

from aerobrief import schemas
from aerobrief.operators import search
from aerobrief.plans import jobs
from aerobrief.session import fresh_dir

FETCHED = datetime(2024, 3, 1, 5, 30)


def test_collected_forecasts(spark, sf001):
    """The collected forecasts have no groups of changes, so a query over their fields gives the same timeline."""
    want = duckdb.sql(f"""
        WITH t AS (
          SELECT raw, fetched_at FROM '{sf001}/weather_reports.parquet'
          UNION ALL SELECT body::JSON->>'raw', fetched_at FROM '{sf001}/payloads.parquet' WHERE provider = 'weather_json' AND status < 400 AND json_valid(body)
          UNION ALL SELECT unnest(regexp_split_to_array(body, '\\r?\\n')), fetched_at FROM '{sf001}/payloads.parquet' WHERE provider = 'weather_text' AND status < 400)
        SELECT DISTINCT substr(raw, 5, 4) AS icao, substr(raw, 10, 6) AS issued, CAST(substr(raw, 18, 4) AS INT), CAST(substr(raw, 23, 4) AS INT)
        FROM t WHERE raw LIKE 'TAF ____ ______Z ____/____ %'""").fetchall()
    got = jobs.decode_forecasts(spark, sf001)
    ends = got.groupBy("icao", "issued_at").agg({"hour_at": "min", "*": "count"}).collect()
    # Days are told apart by month in the timeline only.
    assert {(r["icao"], r["issued_at"].strftime("%d%H%M")) for r in ends} == {w[:2] for w in want}
    assert {r["count(1)"] for r in ends} == {24}
    assert got.where("wind IS NULL OR visibility != '9999' OR clouds != 'SCT030' OR weather IS NOT NULL OR temporary IS NOT NULL").isEmpty()


NOTICES = [("OIII", "A1/24", "RWY 11L closed, WIP"), ("OIII", "A2/24", "crane near RWY"), ("OIIE", None, "Rwy rwy RWY"), ("OIIE", "A3/24", None), ("OIIF", "A4/24", "")]


def _notices(spark, rows):
    return spark.createDataFrame([(i, n, None, None, None, None, t, None, None, None, None) for i, n, t in rows], schemas.NOTICE)


def test_index_takes_new_and_revised_notices(spark):
    grown, built = fresh_dir(spark, "test-index"), fresh_dir(spark, "test-index")
    search.add_to_index(_notices(spark, NOTICES[:2]), grown)
    search.add_to_index(_notices(spark, NOTICES), grown)
    revised = [("OIII", "A2/24", "crane removed"), *NOTICES[:1], *NOTICES[2:]]
    search.add_to_index(_notices(spark, revised), grown)
    search.add_to_index(_notices(spark, revised), built)
    asked = ["rwy", "RWY, closed!", "crane", "nothing", "closed rwy"]
    got, want = (sorted(map(tuple, search.search_index(spark, index, asked).collect())) for index in (grown, built))
    assert got == want
    assert [r[2:4] for r in got if r[0] == "rwy"] == [("OIIE", None), ("OIII", "A1/24")]
    assert [r[1:] for r in got if r[0] == "closed rwy"] == [r[1:] for r in got if r[0] == "RWY, closed!"]
    assert not [r for r in got if r[0] == "nothing"]
    # Only the notices that were new or revised are written again.
    assert spark.read.parquet(f"{grown}/notices").groupBy("batch").count().orderBy("batch").collect() == [(1, 2), (2, 2), (3, 1)]


@pytest.mark.parametrize("text, hours", [("MON-FRI 2300-0100", 2), ("FRI-MON 0000-0000", 24), ("DAILY 0700-1700", 10), ("H24 0700-1700", 10)])
def test_schedules_with_ranges_and_midnights(spark, text, hours):
    rows = [("OIII", "A1/24", None, "2403010000", "2403150000", text, "x", None, None, None, None)]
    got = jobs.schedules.notice_active_hours(spark.createDataFrame(rows, schemas.NOTICE), "2024-01-01", "2025-01-01").orderBy("starts_at").collect()
    assert all(r["schedule_status"] == "read" for r in got)
    assert max((r["ends_at"] - r["starts_at"]).total_seconds() / 3600 for r in got) == hours
    assert all(a["ends_at"] <= b["starts_at"] for a, b in zip(got, got[1:]))
