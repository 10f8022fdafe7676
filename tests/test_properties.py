"""Laws the jobs rely on, checked on generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerobrief import schemas
from aerobrief.operators import briefings, notices, weather

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

codes = st.sampled_from(["OIII", " oiii", "OIIE", "QZXX"])
numbers = st.sampled_from(["A0001/24", "A0002/24", "B0001/25", None, ""])
texts = st.sampled_from(["RWY CLSD", "TWY A CLSD", "", None, "CRANE (LGTD)"])
summaries = st.sampled_from([None, "", " ", "الف", "ب", "a"])
notice_rows = st.lists(st.tuples(codes, numbers, texts, summaries), min_size=1, max_size=25)


def _notices(spark, rows, feed=None):
    full = [(c, n, None, "2412120830", "PERM", None, t, None, None, None, s) for c, n, t, s in rows]
    df = spark.createDataFrame(full, schemas.NOTICE)
    return df.withColumn("feed", F.lit(feed)) if feed else df


def _rows(df):
    return sorted(tuple((v is not None, str(v)) for v in r) for r in df.collect())


@SETTINGS
@given(store=notice_rows, feed=notice_rows)
def test_merge_laws(spark, store, feed):
    s = _notices(spark, store)
    f = _notices(spark, feed, "sections")
    merged = notices.merge_notices(s, f)
    keys = [(r["icao"], r["notam_no"]) for r in merged.collect()]
    assert len(keys) == len(set(keys))
    assert _rows(notices.merge_notices(merged, f)) == _rows(merged)
    assert _rows(notices.merge_notices(s.repartition(3), f.repartition(5))) == _rows(merged)
    kept = {(r["icao"], r["notam_no"]): r["summary"] for r in merged.collect()}
    for c, n, _, summary in store:
        key = (c.strip().upper(), n or None)
        if summary:
            assert kept[key] is not None and kept[key] >= summary


@SETTINGS
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=["Cs"]), min_size=0, max_size=3000),
                min_size=1, max_size=6))
def test_parts_concatenate(spark, bodies):
    rows = [("OIII", f"A{i:04d}/24", None, None, None, None, b, None, None, None, None) for i, b in enumerate(bodies)]
    store = spark.createDataFrame(rows, schemas.NOTICE)
    airports = spark.createDataFrame([("OIII", "Mehrabad")], "icao string, name string")
    parts = sorted((r["part_no"], r["part"]) for r in briefings.chunk_briefings(store, airports).collect()
                   if r["icao"] == "OIII")
    whole = briefings.notice_briefings(store, airports).where(F.col("icao") == "OIII").first()["briefing"]
    assert [p for p, _ in parts] == list(range(len(parts)))
    assert all(0 < len(t) <= 4000 for _, t in parts)
    assert "".join(t for _, t in parts) == whole


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=120),
                          st.from_regex(r"METAR [A-Z]{4} [0-9]{6}Z [0-9]{5}(G[0-9]{2})?KT [0-9]{1,2}SM M?[0-9]{2}/M?[0-9]{2} A[0-9]{4}", fullmatch=True)),
                min_size=1, max_size=20))
def test_observation_decoder_never_raises(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "report_id long, raw string")
    out = weather.decode_observations(df).collect()
    assert len(out) == len(lines)
    for r in out:
        if r["temp"] is not None and r["dew"] is not None and r["temp"] != 0 and r["dew"] != 0:
            assert r["humidity"] is not None
