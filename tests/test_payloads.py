import datetime

from pyspark.sql import Observation
from pyspark.sql import functions as F

from aerobrief.operators import payloads

PAYLOAD_COLS = "payload_id long, provider string, icao string, fetched_at timestamp_ntz, status int, body string"


def _payloads(spark, rows):
    t = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, p, "oiii", t, s, b) for i, (p, s, b) in enumerate(rows)], PAYLOAD_COLS)


def test_usable_filter_and_reject_counts(spark):
    df = _payloads(spark, [
        ("weather_text", 200, "x"), ("weather_text", 404, "x"), ("weather_text", 503, "x"),
        ("weather_text", None, "x"), ("weather_text", 200, ""), ("weather_text", 200, None),
        ("weather_text", 204, "   "),
    ])
    obs = Observation("rejects")
    kept = payloads.usable_payloads(df, obs).collect()
    assert sorted(r["payload_id"] for r in kept) == [0, 6]
    assert obs.get == {"transport_error": 1, "http_error": 2, "empty_body": 2}


def test_last_line(spark):
    df = _payloads(spark, [
        ("weather_text", 200, "first\r\nsecond\n\n"), ("weather_text", 200, " \n\t "),
        ("weather_text", 200, "a\rb\rMETAR X"), ("weather_json", 200, "{}"),
    ])
    out = {r["payload_id"]: r["raw"] for r in payloads.extract_last_line(df).collect()}
    assert out == {0: "second", 2: "METAR X"}


def test_json_reports(spark):
    df = _payloads(spark, [
        ("weather_json", 200, '{"raw": "METAR X"}'), ("weather_json", 200, "{}"),
        ("weather_json", 200, '{"raw": null}'), ("weather_json", 200, '{"raw": "cut'),
        ("weather_json", 200, '{"raw": 12}'), ("weather_json", 200, '["raw"]'),
        ("weather_json", 200, '{"raw": "a", "raw": "b"}'),
    ])
    out = {r["payload_id"]: r["raw"] for r in payloads.extract_json_reports(df).collect()}
    assert out == {0: "METAR X", 1: None, 2: None, 3: None, 4: None, 5: None, 6: "b"}


def test_manifest_keeps_codes_as_listed(spark):
    stations = spark.createDataFrame([(" oiii",), ("OIII",), ("OIII",)], "icao string")
    providers = spark.createDataFrame([("a", "https://x/{icao}/{icao}")], "provider string, url_template string")
    out = sorted(r["url"] for r in payloads.collection_manifest(stations, providers).collect())
    assert out == ["https://x/ oiii/ oiii", "https://x/OIII/OIII", "https://x/OIII/OIII"]
    assert payloads.collection_manifest(stations, providers).where(F.col("icao") == "OIII").count() == 2


def test_prefilter_keeps_pages_written_with_character_references(spark):
    # Made-up pages: the id is spelled with numeric character references.
    df = _payloads(spark, [
        ("notice_sections", 200, '<section id="&#110;otam-1">A0001/24 E) X</section>'),
        ("notice_sections", 200, "<p>No active notices</p>"),
        ("notice_table", 200, '<form id="&#102;orm1"><div><table><tr><td><table></table><table></table>'
                              '<table><tr><td>h</td><td>h</td></tr><tr><td>1</td><td>A0001/24</td></tr>'
                              '</table></td></tr></table></div></form>'),
    ])
    assert [r["raw"] for r in payloads.extract_section_records(df).collect()] == ["A0001/24 E) X"]
    assert [r["raw"] for r in payloads.extract_table_records(df).collect()] == ["A0001/24"]
