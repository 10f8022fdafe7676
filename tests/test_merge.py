from pyspark.sql import functions as F

from aerobrief.operators.notices import merge_notices, order_notices, replay_merges
from aerobrief.schemas import NOTICE_COLUMNS
from aerobrief.session import saved
from aerobrief.sources import tables

STORE_COLS = "icao string, notam_no string, text string, summary string"


def _rows(df):
    """Rows as sortable tuples (null sorts first)."""
    return sorted(tuple((v is not None, v or "") for v in r) for r in df.collect())


def _notices(spark, rows, feed=None):
    df = spark.createDataFrame(rows, STORE_COLS)
    for c in NOTICE_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.select(*NOTICE_COLUMNS)
    if feed:
        df = df.withColumn("feed", F.lit(feed))
    return df


def test_golden_merge(spark):
    store = _notices(spark, [
        ("OIII", "A0001/24", "old", "الف"),
        ("OIII", "A0002/24", "x", "a"),
        ("OIII", "A0004/24", "old", None),
    ])
    sections = _notices(spark, [
        ("OIII", "A0001/24", "new", None),
        ("OIII", "A0003/24", "x", None),
        ("OIII", "A0004/24", "new", ""),
        ("OIII", None, "p", None),
    ], "sections")
    table = _notices(spark, [
        ("oiii ", "A0002/24", "y", "b"),
        ("OIII", "A0003/24", "y", None),
        ("OIIE", "A0001/24", "z", None),
        ("OIII", None, "q", None),
    ], "table")
    merged = merge_notices(store, sections.unionByName(table))
    got = {(r["icao"], r["notam_no"]): (r["text"], r["summary"]) for r in merged.collect()}
    assert got == {
        ("OIII", "A0001/24"): ("old", "الف"),
        ("OIII", "A0002/24"): ("y", "b"),
        ("OIII", "A0003/24"): ("x", None),
        ("OIII", "A0004/24"): ("old", None),
        ("OIIE", "A0001/24"): ("z", None),
        ("OIII", None): ("p", None),
    }
    again = merge_notices(merged, sections.unionByName(table))
    assert _rows(again) == _rows(merged)


def test_merge_ignores_partitioning(spark):
    store = _notices(spark, [(f"S{i % 7}", f"A{i % 13:04d}/24", f"t{i}", None if i % 3 else f"s{i}") for i in range(300)])
    a = merge_notices(store.repartition(1))
    b = merge_notices(store.repartition(17))
    assert _rows(a) == _rows(b)
    keys = [(r["icao"], r["notam_no"]) for r in a.collect()]
    assert len(keys) == len(set(keys))


def test_order_is_a_dense_sequence(spark):
    store = _notices(spark, [(f"S{i % 5}", f"A{i:04d}/24", "t", None if i % 4 else f"s{i % 9}") for i in range(200)])
    out = order_notices(store.repartition(7)).collect()
    assert sorted(r["seq"] for r in out) == list(range(200))
    by_seq = [r for r in sorted(out, key=lambda r: r["seq"])]
    keys = [((r["summary"] or ""), r["icao"], r["notam_no"]) for r in by_seq]
    for a, b in zip(keys, keys[1:]):
        assert a[0] > b[0] or (a[0] == b[0] and (a[1], a[2]) <= (b[1], b[2]))


def test_replay_equals_merging_one_fetch_time_after_another(spark, sf0001):
    store = tables.read_table(spark, sf0001, "notice_store")
    # Two numbers only, so that most rows compete, in five fetch times.
    snapshots = tables.read_table(spark, sf0001, "notice_snapshots").withColumn(
        "notam_no", F.concat(F.lit("N"), F.length("text") % 2)).withColumn("fetched_at", F.date_trunc("quarter", "fetched_at").cast("timestamp_ntz"))
    kept = store
    for (at,) in sorted(snapshots.select("fetched_at").distinct().collect()):
        kept = saved(merge_notices(kept, snapshots.where(F.col("fetched_at") == F.lit(at))), "replayed")
    got = replay_merges(store, snapshots)
    assert sorted(map(str, got.collect())) == sorted(map(str, kept.collect()))
