from pyspark.sql import functions as F

from aerobrief import schemas
from aerobrief.operators import briefings
from aerobrief.plans import jobs
from aerobrief.session import fresh_dir, saved
from aerobrief.sinks import files


def _store(spark, rows):
    return spark.createDataFrame(
        rows,
        "icao string, notam_no string, q_code string, valid_from string, valid_to string, schedule string, "
        "text string, lower_limit string, upper_limit string, created_time string, summary string",
    )


def _airports(spark):
    return spark.createDataFrame([("OIII", "Mehrabad"), ("OIIE", "Imam Khomeini")], "icao string, name string")


def test_chunks_concatenate_to_the_briefing(spark):
    long_text = "RWY CLSD 😀 " * 500
    rows = [(" oiii", f"A{i:04d}/24", "Q", "2412120830", "PERM", None, long_text, None, None, None,
             None if i % 2 else f"خلاصه {i}") for i in range(12)]
    rows.append(("XXXX", "A0001/24", None, None, None, None, "short", None, None, None, "  "))
    store = _store(spark, rows)
    parts = briefings.chunk_briefings(store, _airports(spark)).collect()
    whole = {r["icao"]: r["briefing"] for r in briefings.notice_briefings(store, _airports(spark)).collect()}
    by_station = {}
    for r in parts:
        by_station.setdefault(r["icao"], []).append((r["part_no"], r["part"]))
    for icao, ps in by_station.items():
        ps.sort()
        assert [p for p, _ in ps] == list(range(len(ps)))
        assert all(len(t) <= 4000 for _, t in ps)
        assert "".join(t for _, t in ps) == whole[icao]
    assert whole["OIIE"] == "No NOTAMs found for OIIE."
    assert whole["XXXX"].startswith("**NOTAM(s) for Unknown Airport (XXXX) (XXXX)**\n\n" + "-" * 27 + "\n")
    assert whole["OIII"].startswith("**NOTAM(s) for Mehrabad (OIII)**\n\n")
    assert whole["OIII"].count("-" * 27 + "\n\n") == 12
    # Summarised entries come first, greatest summary first.
    assert whole["OIII"].index("خلاصه 8") < whole["OIII"].index("خلاصه 0")
    sizes = {r["icao"]: r for r in briefings.briefing_sizes(store, _airports(spark)).collect()}
    for icao, text in whole.items():
        assert sizes[icao]["chars"] == len(text)
        assert sizes[icao]["parts"] == len(by_station[icao])


def test_entry_layout(spark):
    store = _store(spark, [("OIII", "A0001/24", "QQ", "2412121235", "PERM", None, "TXT", "GND", None, None, " خلاصه \n")])
    text = briefings.notice_briefings(store, _airports(spark)).where(F.col("icao") == "OIII").first()["briefing"]
    expected = (
        "**NOTAM(s) for Mehrabad (OIII)**\n\n"
        + "-" * 27 + "\n"
        "**NOTAM No:** A0001/24\n**Q Code:** QQ\n**From:** 2412121235\n**To:** PERM\n"
        "**Schedule:** \n**Text:** TXT\n**Lower Limit:** GND\n**Upper Limit:** \n\n"
        "**از :** (پنج‌شنبه 22 آذر (9) 1403 ساعت 16:05:00 محلی)\n**تا :** (دائمی)\n\n"
        "\n**شرح مختصر :**\n\nخلاصه\n"
        + "-" * 27 + "\n\n"
    )
    assert text == expected


def test_chunk_text_sizes(spark):
    df = spark.createDataFrame([("a" * 4000,), ("a" * 4001,), ("😀" * 8000,)], "t string")
    out = df.select(F.size(briefings.chunk_text(F.col("t"))).alias("n")).collect()
    assert [r["n"] for r in out] == [1, 2, 2]


def _parts(text, size=4000):
    return [text[i:i + size] for i in range(0, max(len(text), 1), size)]


def test_briefing_diff_matches_whole_text_comparison(spark):
    long_text = "TWY B CLSD 😀 " * 400
    base = [("OIII", f"A{i:04d}/24", "Q", "2412120830", "PERM", None, long_text, None, None, None, None)
            for i in range(6)]
    base.append(("OIIE", "B0001/24", "Q", "2412120830", "2412130830", None, "short", None, None, None, None))
    before = _store(spark, base)
    changed = list(base)
    # The fifth OIII notice gets new text; OIIE keeps its single notice; a new station appears.
    changed[4] = changed[4][:6] + ("RWY 11L CLSD",) + changed[4][7:]
    changed.append(("ZZZZ", "C0001/24", None, None, None, None, "new", None, None, None, None))
    after = _store(spark, changed)
    airports = _airports(spark)
    got = {r["icao"]: r for r in briefings.station_briefing_diff(before, after, airports).collect()}
    old = {r["icao"]: r["briefing"] for r in briefings.notice_briefings(before, airports).collect()}
    new = {r["icao"]: r["briefing"] for r in briefings.notice_briefings(after, airports).collect()}
    assert set(got) == set(old) | set(new)
    for icao, r in got.items():
        a = _parts(old[icao]) if icao in old else []
        b = _parts(new[icao]) if icao in new else []
        diffs = [i for i in range(max(len(a), len(b))) if a[i:i + 1] != b[i:i + 1]]
        assert (r["parts_before"], r["parts_after"]) == (len(a), len(b))
        assert r["parts_changed"] == len(diffs)
        assert r["first_changed_part"] == (diffs[0] if diffs else None)
        assert r["changed"] == (old.get(icao) != new.get(icao))
    assert got["OIII"]["changed"] and got["OIII"]["first_changed_part"] > 0
    assert not got["OIIE"]["changed"]
    assert got["ZZZZ"]["parts_before"] == 0


def test_answers_take_little_more_room_than_the_briefings(spark):
    """400 different parts, each sent to 60 people: 96 MB of text if every answer held its own."""
    letters = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(63)), lambda i: F.sha2(F.concat_ws("-", "id", i), 256)), "")
    parts = saved(spark.range(400).select(F.lit("OIII").alias("icao"), F.col("id").cast("int").alias("part_no"), letters.alias("part")), "parts")
    asked = spark.range(62).selectExpr("id AS request_id", "if(id < 61, 'ok', 'bad_code') AS status", "'NOTAM' AS category",
                                       "if(id < 60, 'OIII', 'XXXX') AS icao")
    weather = spark.createDataFrame([], "icao string, briefing string")
    out = fresh_dir(spark, "answers")
    briefings.answer_requests(asked, parts, weather).write.parquet(out)
    got = spark.read.parquet(out)
    assert got.count() == got.select("request_id", "part_no").distinct().count() == 60 * 400 + 2
    assert got.where("icao = 'OIII'").join(parts, ["icao", "part_no", "part"]).count() == 60 * 400
    others = {r.request_id: (r.part_no, r.part) for r in got.where("icao = 'XXXX'").collect()}
    assert others == {60: (0, "No NOTAMs found for XXXX."), 61: (None, None)}
    assert files.size_of(spark, out) < 8_000_000


def test_entries_are_written_after_notices_are_dealt_out(spark, monkeypatch):
    """Dealing notices out reads them up to three times, and a small store in one task."""
    plans = {}

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return saved(df, name)

    monkeypatch.setattr(briefings, "saved", noted)
    store = _store(spark, [("OIII", "A0001/24", "QQ", "2412121235", "PERM", None, "TXT", "GND", None, None, None)])
    assert briefings.notice_pieces(store, _airports(spark)).count() == 3
    after, before = plans["running-slices"].split("RepartitionByExpression")
    assert "Lower Limit" in after and "Lower Limit" not in before


def test_refresh_merges_pages_and_summaries_into_the_briefings(spark, tmp_path):
    """The page and its notices are made up for the test."""
    page = '<section id="notam-1"><h3>A0002/24</h3> <p>NOTAMN<br>B) 2412120830 C) PERM<br>E) TWY  K CLSD</p></section>'
    stored = ("OIII", "A0001/24", None, None, None, None, "RWY CLSD", None, None, None, None)
    for name, schema, rows in [
        ("stations", schemas.STATIONS, [("OIII", "Mehrabad", None, None, None), ("OIIE", "Imam Khomeini", None, None, None)]),
        ("payloads", schemas.PAYLOADS, [(1, "notice_sections", "oiii", None, 200, page), (2, "notice_sections", "OIIE", None, 500, page)]),
        ("notice_store", schemas.NOTICE, [stored]),
        ("summary_results", schemas.SUMMARY_RESULTS, [("RWY CLSD", "closed", None)]),
    ]:
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    parts = {r.icao: r.part for r in jobs.refresh_briefings(spark, str(tmp_path)).collect()}
    assert parts["OIIE"] == "No NOTAMs found for OIIE."
    first, second = parts["OIII"].split("**NOTAM No:** ")[1:]
    assert first.startswith("A0001/24\n") and "closed\n" in first
    assert second.startswith("A0002/24\n") and "**Text:** TWY K CLSD\n" in second
