"""Failure streaks per provider and station against a plain-Python scan."""

import datetime as dt

from aerobrief.operators.reports import provider_failure_streaks

SCHEMA = "payload_id bigint, provider string, icao string, fetched_at timestamp, status int, body string"


def _ts(h):
    return dt.datetime(2024, 3, 1, h)


# Made-up fetches: a transport error (null status), an HTTP error, empty and
# whitespace-only bodies, a padded lower-case code, a null code, two runs of
# equal length, a fetch without a time and a station that never fails.
ROWS = [
    (1, "weather_text", "OIII", _ts(1), 200, "ok"),
    (2, "weather_text", "OIII", _ts(2), None, None),
    (3, "weather_text", " oiii", _ts(3), 500, "err"),
    (4, "weather_text", "OIII", _ts(4), 200, " "),
    (5, "weather_text", "OIII", _ts(5), 200, ""),
    (6, "weather_text", "OIII", _ts(6), 404, "x"),
    (7, "weather_text", "OIII", None, None, None),
    (8, "weather_text", "OIIE", _ts(1), 500, "a"),
    (9, "weather_text", "OIIE", _ts(2), 200, "b"),
    (10, "weather_text", "OIIE", _ts(3), 500, "c"),
    (11, "weather_json", "OIII", _ts(1), 200, "{}"),
    (12, "weather_json", None, _ts(1), 503, "d"),
    (13, "weather_json", None, _ts(2), 503, "e"),
]


def _usable(status, body):
    return status is not None and status < 400 and body is not None and body != ""


def _expected():
    groups = {}
    for pid, provider, icao, ts, status, body in ROWS:
        key = (provider, icao.strip().upper() if icao is not None else None)
        groups.setdefault(key, []).append((ts is None, ts or dt.datetime.min, pid, ts, _usable(status, body)))
    out = {}
    for key, fetches in groups.items():
        fetches.sort()
        runs, current = [], None
        for _, _, _, ts, ok in fetches:
            if ok:
                current = None
                continue
            if current is None:
                current = []
                runs.append(current)
            current.append(ts)
        best = max(runs, key=len) if runs else None
        known = [t for t in best if t is not None] if best else []
        out[key] = (
            len(fetches), sum(1 for f in fetches if not f[4]), len(runs), len(best) if best else 0,
            min(known) if known else None, max(known) if known else None,
        )
    return out


def test_streaks_match_plain_scan(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {
        (r["provider"], r["icao"]): (r["fetches"], r["failures"], r["streaks"], r["longest_streak"],
                                     r["longest_started_at"], r["longest_last_at"])
        for r in provider_failure_streaks(df).collect()
    }
    assert got == _expected()
    assert got[("weather_text", "OIII")][2:] == (2, 3, _ts(5), _ts(6))
    assert got[("weather_text", "OIIE")][3:] == (1, _ts(1), _ts(1))
    assert got[("weather_json", "OIII")][2:] == (0, 0, None, None)
    assert got[("weather_json", None)][:4] == (2, 2, 1, 2)
