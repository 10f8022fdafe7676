"""Running totals over sorted slices equal plain sums, with a single shuffle."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from aerobrief.operators.briefings import running_sums, sorted_slices, sums_so_far


def _rows(n):
    rng = random.Random(4)
    return [(rng.choice(["a", "b", None, "hot", "hot", "hot"]), i, rng.randint(0, 9)) for i in range(n)]


def test_sums_carry_over_batches_and_restart_with_a_group():
    rows = sorted(_rows(200), key=lambda r: (r[0] or "", r[1]))
    schema = pa.schema([("g", pa.string()), ("t", pa.int64()), ("v", pa.int32())])
    batches = [pa.RecordBatch.from_pylist([dict(zip("gtv", r)) for r in rows[i:i + 7]], schema) for i in range(0, 200, 7)]
    got = [x for b in sums_so_far(["g"], ["v"])(iter([batches[0].slice(0, 0), *batches])) for x in b["_local_v"].to_pylist()]
    assert got == [sum(v for g, t, v in rows if g == r[0] and t < r[1]) for r in rows]


def test_running_sums_over_several_partitions(spark):
    rows = _rows(300)
    df = spark.createDataFrame(rows, "g string, t long, v int").repartition(5)
    got, totals = running_sums(df, "g", [F.col("t")], ["v"])
    assert {(r.g, r.t, r._before_v) for r in got.collect()} == {
        (g, t, sum(v for g2, t2, v in rows if g2 == g and t2 < t)) for g, t, _ in rows}
    assert {r.g: (r._rows, r._sum_v) for r in totals.collect()} == {
        g: (sum(r[0] == g for r in rows), sum(r[2] for r in rows if r[0] == g)) for g in {r[0] for r in rows}}


def test_rows_are_shuffled_once(spark):
    df = spark.createDataFrame(_rows(9), "g string, t long, v int")
    plan = sorted_slices(df, ["g"], [F.col("t")], ["v"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
