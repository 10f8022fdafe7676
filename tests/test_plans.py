"""Physical plan shapes the jobs are designed for."""

from aerobrief import schemas
from aerobrief.operators import briefings, notices
from aerobrief.session import fresh_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _store(spark):
    rows = [("OIII", "A0001/24", None, "2412120830", "PERM", None, "T", None, None, None, None)]
    return spark.createDataFrame(rows, schemas.NOTICE)


def test_validity_is_one_stage_without_python(spark):
    plan = _plan(notices.localize_validity(_store(spark)))
    assert "Exchange" not in plan and "Python" not in plan


def test_merge_has_one_shuffle_with_a_partial_top1(spark):
    snapshots = _store(spark).selectExpr("'table' AS feed", "*")
    plan = _plan(notices.merge_notices(_store(spark), snapshots))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("WindowGroupLimit") == 2


def test_airport_names_join_by_broadcast(spark):
    """A file-backed list has a size estimate, so it is broadcast after the check."""
    path = fresh_dir(spark, "test-airports")
    spark.createDataFrame([("OIII", "Mehrabad")], "icao string, name string").write.parquet(path)
    airports = spark.read.parquet(path)
    codes = spark.createDataFrame([("OIII",), ("XXXX",)], "icao string")
    plan = _plan(briefings.attach_airport_names(codes, airports))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
