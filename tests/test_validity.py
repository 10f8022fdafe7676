import datetime

import duckdb

from aerobrief.operators.notices import localize_validity

# Input, local time, Persian year-month-day, weekday (Saturday is 0).
CASES = [
    ("241212123526", datetime.datetime(2024, 12, 12, 16, 5, 26), (1403, 9, 22), 5),
    ("2403192029", datetime.datetime(2024, 3, 19, 23, 59), (1402, 12, 29), 3),
    ("2403192030", datetime.datetime(2024, 3, 20, 0, 0), (1403, 1, 1), 4),
    ("2503201200", datetime.datetime(2025, 3, 20, 15, 30), (1403, 12, 30), 5),
    ("2501151200 est", datetime.datetime(2025, 1, 15, 15, 30), (1403, 10, 26), 4),
    ("5001010000", datetime.datetime(1950, 1, 1, 3, 30), (1328, 10, 11), 1),
    ("4912312359", datetime.datetime(2050, 1, 1, 3, 29), (1428, 10, 12), 0),
]
INVALID = ["", "2302291200", "2412122400", "241212123560", "2412120830.0", "2501151200EST",
           "2412120830 ", "n/a", None]


def _localize(spark, values):
    rows = [("OIII", str(i), v, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "icao string, notam_no string, valid_from string, valid_to string")
    return {r["notam_no"]: r for r in localize_validity(df).collect()}


def test_golden_dates(spark):
    out = _localize(spark, [c[0] for c in CASES])
    for i, (value, local, ymd, weekday) in enumerate(CASES):
        r = out[str(i)]
        assert r["from_status"] == "ok", value
        assert r["from_local_ts"] == local, value
        assert (r["from_year"], r["from_month"], r["from_day"]) == ymd, value
        assert r["from_weekday"] == weekday, value
        assert r["from_estimated"] == value.endswith("est"), value
    assert out["0"]["from_label"] == "پنج‌شنبه 22 آذر (9) 1403 ساعت 16:05:26 محلی"
    assert out["4"]["from_label"].endswith(" - تخمینی")


def test_special_and_invalid(spark):
    out = _localize(spark, ["perm", "N/A", *INVALID])
    assert out["0"]["from_status"] == "permanent" and out["0"]["from_label"] == "دائمی"
    assert out["1"]["from_status"] == "na" and out["1"]["from_label"] == "N/A"
    for i in range(2, 2 + len(INVALID)):
        r = out[str(i)]
        assert r["from_status"] == "invalid" and r["from_label"] == "Invalid date", INVALID[i - 2]
        assert r["from_local_ts"] is None and r["from_estimated"] is False


def test_calendar_sweep_against_duckdb(spark):
    """Every day that a two-digit year can reach, against DuckDB's ICU Persian calendar."""
    from pyspark.sql import functions as F

    from aerobrief.functions.validity import with_persian_date

    days = spark.range(0, 36529).select(
        F.col("id").alias("i"), F.date_add(F.lit(datetime.date(1949, 12, 30)), F.col("id").cast("int")).alias("d")
    )
    ours = with_persian_date(days, F.col("d"), "p").select(
        "i", F.col("_p_py").alias("y"), F.col("_p_pm").alias("m"), F.col("_p_pd").alias("dd")
    ).toPandas()
    con = duckdb.connect()
    con.execute("SET Calendar = 'persian'")
    con.execute("SET TimeZone = 'UTC'")
    ref = con.execute(
        "SELECT i, year(ts) AS y, month(ts) AS m, day(ts) AS dd FROM ("
        "SELECT i, TIMESTAMPTZ '1949-12-30 00:00:00+00' + to_days(CAST(i AS INTEGER)) AS ts FROM range(36529) t(i))"
    ).df()
    merged = ours.merge(ref, on="i", suffixes=("", "_ref"))
    assert len(merged) == 36529
    bad = merged[(merged.y != merged.y_ref) | (merged.m != merged.m_ref) | (merged.dd != merged.dd_ref)]
    assert bad.empty, bad.head()
