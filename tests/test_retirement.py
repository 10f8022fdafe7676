"""Notices that leave the store, on small rows made up for the tests and over whole tables."""

import datetime as dt
import re

from aerobrief import schemas
from aerobrief.plans import jobs

WIND = re.compile(r"[0-9]{3}([0-9]{2})(?:G[0-9]{2})?KT")


def _store(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.NOTICE_COLUMNS) for r in rows], schemas.NOTICE)


def test_forecast_errors_over_whole_tables(spark, tables_dir):
    known = {}
    for f in jobs.decode_forecasts(spark, tables_dir).collect():
        known.setdefault((f.icao, f.hour_at), []).append(f)
    errors = {}
    for o in jobs.build_weather_archive(spark, tables_dir).collect():
        hour = o.observed_at.replace(minute=0, second=0)
        issued = [f for f in known.get((o.icao, hour), []) if f.issued_at <= o.observed_at]
        wind = max(issued, key=lambda f: f.issued_at).wind if issued and o.wind_speed is not None else None
        if wind and (found := WIND.search(wind)):
            errors.setdefault(o.icao, []).append(int(found[1]) - o.wind_speed)
    rows = {r.icao: r for r in jobs.verify_forecasts(spark, tables_dir).collect()}
    assert rows.keys() == errors.keys()
    for icao, found in errors.items():
        r = rows[icao]
        assert (r.compared, round(r.mean_error, 9)) == (len(found), round(sum(found) / len(found), 9))
        assert round(r.mean_abs_error, 9) == round(sum(map(abs, found)) / len(found), 9)
