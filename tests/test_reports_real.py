"""Jobs without a result statement, checked on the sf0.01 tables and the odd tables."""

import re

from pyspark.sql import functions as F

from aerobrief.plans import jobs


def test_replacements_match_python(spark, tables_dir):
    records = jobs._notice_records(spark, tables_dir).collect()
    want = set()
    for r in records:
        text = re.sub(r"[\s\x1c-\x1f]+", " ", r["raw"])
        m = re.search(r"([A-Z][0-9]{4}/[0-9]{2})\s?NOTAM([RC])\s([A-Z][0-9]{4}/[0-9]{2})", text)
        if m:
            want.add((r["icao"].strip().upper(), m.group(1), m.group(2), m.group(3)))
    got = {tuple(r) for r in jobs.notice_replacements(spark, tables_dir).collect()}
    assert got == want and want


def test_briefing_sizes_match_briefings(spark, tables_dir):
    whole = {r["icao"]: r["briefing"] for r in jobs.notice_briefings(spark, tables_dir).collect()}
    sizes = {r["icao"]: r for r in jobs.briefing_sizes(spark, tables_dir).collect()}
    assert set(whole) == set(sizes)
    for icao, text in whole.items():
        assert sizes[icao]["chars"] == len(text)
        assert sizes[icao]["parts"] == -(-len(text) // 4000)
        assert sizes[icao]["entries"] == text.count("-" * 27 + "\n\n")


def test_answers_carry_whole_briefings(spark, tables_dir):
    notice = {r["icao"]: r["briefing"] for r in jobs.notice_briefings(spark, tables_dir).collect()}
    weather = {r["icao"]: r["briefing"] for r in jobs.weather_briefings(spark, tables_dir).collect()}
    answers = {}
    statuses = {}
    for r in jobs.answer_requests(spark, tables_dir).collect():
        statuses[r["request_id"]] = (r["status"], r["category"], r["icao"])
        if r["part_no"] is not None:
            answers.setdefault(r["request_id"], []).append((r["part_no"], r["part"]))
    validated = {r["request_id"]: r for r in jobs.validate_requests(spark, tables_dir).collect()}
    assert set(statuses) == set(validated)
    for rid, (status, category, icao) in statuses.items():
        if status != "ok":
            assert rid not in answers
            continue
        text = "".join(p for _, p in sorted(answers[rid]))
        if category == "NOTAM":
            assert text == notice.get(icao, f"No NOTAMs found for {icao}.")
        else:
            fallback = f"**METAR for {icao}**\n\nWas unable to fetch METAR for {icao}.\n"
            assert text == weather.get(icao, fallback)


def test_approximate_distinct_users_within_five_percent(spark, tables_dir):
    from aerobrief.operators import requests
    from aerobrief.sources import tables

    reqs = tables.read_table(spark, tables_dir, "requests")
    exact = {r["icao"]: r["n"] for r in requests.valid_requests(reqs).groupBy("icao").agg(
        F.count_distinct("user_id").alias("n")).collect()}
    approx = {r["icao"]: r["users"] for r in jobs.approx_distinct_users_per_station(spark, tables_dir).collect()}
    assert set(exact) == set(approx)
    for icao, n in exact.items():
        assert abs(approx[icao] - n) <= 0.05 * n, (icao, n, approx[icao])


def test_approximate_quantiles_within_one_percent_of_rank(spark, tables_dir):
    from aerobrief.operators import weather
    from aerobrief.sources import tables

    obs = weather.station_observations(tables.read_table(spark, tables_dir, "weather_reports")).where(
        F.col("temp").isNotNull())
    temps = {}
    for r in obs.select("icao", "temp").collect():
        temps.setdefault(r["icao"], []).append(r["temp"])
    out = {r["icao"]: r for r in jobs.approx_temperature_quantiles(spark, tables_dir).collect()}
    assert set(out) == set(temps)
    for icao, values in temps.items():
        values.sort()
        n = len(values)
        assert out[icao]["reports"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = out[icao][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in range(ranks[0] - 1, ranks[-1] + 1)) <= max(0.01 * n, 1), (icao, q)


def test_one_pass_extraction_equals_both_layouts(spark, tables_dir):
    from aerobrief.operators import payloads
    from aerobrief.sources import tables

    p = tables.read_table(spark, tables_dir, "payloads")
    both = payloads.extract_table_records(p).unionByName(payloads.extract_section_records(p))
    once = payloads.extract_notice_records(p)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, both.collect()))


def test_serving_equals_answering(spark, tables_dir):
    def rows(df):
        return sorted(tuple((v is not None, str(v)) for v in r) for r in df.collect())

    assert rows(jobs.serve_briefing_requests(spark, tables_dir)) == rows(jobs.answer_requests(spark, tables_dir))
