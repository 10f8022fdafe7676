import re
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from aerobrief.operators import enrich
from aerobrief.plans import enrichment
from aerobrief.session import fresh_dir
from aerobrief.sources import tables


def test_glossary_hits_match_brute_force(spark, sf001):
    store = tables.read_table(spark, sf001, "notice_store")
    terms = tables.read_glossary(spark, sf001)
    got = {r["term"]: r["pending_notices"] for r in enrich.glossary_term_hits(store, terms).collect()}
    texts = [r["text"] for r in store.where(
        (F.col("summary").isNull() | (F.col("summary") == "")) & F.col("text").isNotNull()
    ).select("text").collect()]
    want = {}
    for (term,) in terms.select("term").collect():
        pattern = re.compile(r"(?<![A-Za-z0-9])" + re.escape(term) + r"(?![A-Za-z0-9])")
        want[term] = sum(1 for t in texts if pattern.search(t))
    assert got == want


def test_glossary_reader_keeps_first_position_and_last_value(spark):
    rows = [("A", "x"), ("B", "y"), ("A", " z")]
    df = tables.with_file_order(spark.createDataFrame(rows, "term string, expansion string").coalesce(1))
    out = {r["term"]: (r["ordinal"], r["expansion"]) for r in tables.glossary_terms(df).collect()}
    assert out == {"A": (0, " z"), "B": (1, "y")}


class FlakyModel:
    """Made up for the test: fails for texts containing 'FAIL', echoes the rest."""

    def __call__(self, prompt: str) -> str:
        if "FAIL" in prompt.rsplit("Notice:", 1)[-1]:
            raise RuntimeError("made-up failure")
        return "  summary of " + prompt.rsplit("\n", 1)[-1] + " "


# Tasks receive the stand-in model by value; executors do not import the tests.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_enrichment_keeps_failures_pending(spark):
    store = spark.createDataFrame(
        [("OIII", "A0001/24", "RWY CLSD", None), ("OIII", "A0002/24", "FAIL ME", ""),
         ("OIIE", "A0003/24", "RWY CLSD", " "), ("OIIE", "A0004/24", None, None),
         ("OIIE", "A0005/24", "TWY", "done")],
        "icao string, notam_no string, text string, summary string",
    )
    for c in ["q_code", "valid_from", "valid_to", "schedule", "lower_limit", "upper_limit", "created_time"]:
        store = store.withColumn(c, F.lit(None).cast("string"))
    terms = spark.createDataFrame([("RWY", "Runway", 0)], "term string, expansion string, ordinal long")
    out = enrichment.enrich_until_settled(spark, store, terms, FlakyModel, fresh_dir(spark, "test-enrich"))
    got = {r["notam_no"]: r["summary"] for r in out.collect()}
    assert got == {"A0001/24": "summary of RWY CLSD", "A0002/24": "", "A0003/24": " ",
                   "A0004/24": None, "A0005/24": "done"}
    again = enrich.apply_summaries(out, spark.createDataFrame([("RWY CLSD", "other")], "text string, summary string"))
    assert {r["notam_no"]: r["summary"] for r in again.collect()} == got


def test_row_positions_across_partitions(spark):
    rows = [(f"T{i:03d}", str(i)) for i in range(100)]
    df = tables.with_file_order(spark.sparkContext.parallelize(rows, 7).toDF("term string, expansion string"))
    out = {r["term"]: r["ordinal"] for r in tables.row_positions(df).collect()}
    assert out == {f"T{i:03d}": i for i in range(100)}
