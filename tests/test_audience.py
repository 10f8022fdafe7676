"""Users per period from merged daily summaries, against exact counts."""

from pyspark.sql import functions as F

from aerobrief.operators import audience, requests
from aerobrief.sources import tables

PERIODS = [("2024-01-01", "2025-01-01"), ("2024-02-10", "2024-03-05"), ("2024-05-01", "2024-05-02"), ("2030-01-01", "2030-02-01")]


def _counts(df):
    return {(r.icao, str(r.from_day), str(r.to_day)): r.users for r in df.collect()}


def test_any_period_is_close_to_the_exact_count(spark, tables_dir):
    asked = tables.read_table(spark, tables_dir, "requests")
    got = _counts(audience.users_in_periods(audience.daily_users(asked), PERIODS))
    valid, want = requests.valid_requests(asked), {}
    for start, end in PERIODS:
        inside = valid.where(F.to_date("ts").between(F.lit(start), F.date_sub(F.lit(end).cast("date"), 1)))
        want |= {(r.icao, start, end): r.users for r in inside.groupBy("icao").agg(F.count_distinct("user_id").alias("users")).collect()}
    assert got.keys() == want.keys() and want
    # Five standard errors.
    assert all(abs(got[key] - n) <= max(1, 0.065 * n) for key, n in want.items())


def test_many_users_in_parts_and_repeated(spark):
    """200,000 made-up users, summarised in two overlapping parts."""
    asked = spark.range(200_000).select(
        F.col("id").alias("request_id"), F.expr("timestamp_ntz '2024-01-01' + make_dt_interval(id % 50)").alias("ts"),
        F.col("id").alias("user_id"), F.lit("button").alias("channel"), F.lit("NOTAM").alias("category"), F.lit("AAAA").alias("code"))
    whole, parts = audience.daily_users(asked), [audience.daily_users(asked.where(x)) for x in ("id < 150000", "id > 90000")]
    once = _counts(audience.users_in_periods(whole, PERIODS[:2]))
    for (_, start, _), n in {("AAAA", "2024-01-01", ""): 200_000, ("AAAA", "2024-02-10", ""): 40_000}.items():
        found = next(v for k, v in once.items() if k[1] == start)
        assert abs(found - n) <= 0.065 * n
    merged = _counts(audience.users_in_periods(parts[0].unionByName(parts[1]), PERIODS[:2]))
    assert merged == once
