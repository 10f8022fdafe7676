"""Mix sources to target weights by tilting document rates.

Sources share the corpus's words by weight, each up to a fixed multiple of what
it has. Of all document rates that meet those targets, the ones chosen stay
closest, in entropy, to taking every document once: they are exponential in the
document's size, with one factor per source. The factors solve a convex dual,
found by Newton steps, each one aggregation over the counts of documents per
source and size. Rates are then rounded to whole copies so that what rounding
adds to one document is taken off the following ones.

Only built-in column functions are used. A null source is a source of its own
and comes last; null and empty texts have no words, and are taken once. Rows
that repeat an id are mixed as separate documents. An empty table gives no rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerobrief.llm.rows import numbered, unused_name
from aerobrief.session import saved

log = logging.getLogger(__name__)

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
MAX_COPIES = 3
CLOSE_ENOUGH = 1e-5
MAX_STEPS = 60
# Documents rounded together, one after another.
ROUNDED_TOGETHER = 500


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """Add each source's ``target``: its weight's share of all words, at most
    ``most`` times its own, with what lies above shared out again by weight.

    ``sources`` has one row per source: ``source`` and ``source_size``. Weights
    are dealt out in the order of the sources' names, over and over.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    # With sources in the order in which they fill up, the share per unit of weight
    # is the largest one found by supposing that all earlier sources are full.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sources.withColumn("weight", weight).withColumn("limit", limit)
        .withColumn("share", (F.sum("source_size").over(everything) - full) / rest)
        .withColumn("target", F.least("limit", F.col("weight") * F.max("share").over(everything)))
        .drop("share", "limit", "weight")
    )


def _rate(most: int) -> Column:
    """Copies wanted of a document, from its size and its source's ``tilt``."""
    return F.least(F.lit(float(most)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean_size"), F.lit(50.0))))


def _solve_tilts(rows: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """The tilt of every source at which its expected words equal its target.

    Newton steps on the logarithm of the expected words, kept between bounds
    that close in, so that sources near their limit converge as well.
    """
    profile = saved(rows.where("size > 0").groupBy("source_key", "size").agg(F.count("*").cast("double").alias("n")), "mixing-profile")
    least = F.min("size") / (F.sum(F.col("n") * F.col("size")) / F.sum("n"))
    state = (
        profile.groupBy("source_key").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean_size"), least.alias("least"))
        .join(targets.select("source_key", "source_size", "target"), "source_key")
        .select(
            "source_key", "mean_size", "target", F.lit(0.0).alias("tilt"), F.lit(1.0).alias("gap"),
            F.least(F.lit(-0.1), F.log(F.col("target") / F.col("source_size")) / F.col("least")).alias("low"),
            (F.log(F.lit(most + 0.1)) / F.col("least")).alias("high"),
        )
    )
    state = saved(state, "mixing-tilts")
    words = F.col("n") * F.col("size")
    free = _rate(most) < most
    for _ in range(MAX_STEPS):
        keep = ["source_key", "mean_size", "target", "tilt", "low", "high"]
        sums = profile.join(state, "source_key").groupBy(*keep).agg(
            F.sum(words * _rate(most)).alias("got"),
            F.sum(F.when(free, words * _rate(most) * F.col("size") / F.col("mean_size")).otherwise(0.0)).alias("slope"))
        gap = F.abs(F.col("got") / F.col("target") - 1)
        short = F.col("got") < F.col("target")
        low = F.when(short, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(short, F.col("high")).otherwise(F.col("tilt"))
        step = F.when(F.col("slope") > 0, F.col("tilt") - F.log(F.col("got") / F.col("target")) * F.col("got") / F.col("slope"))
        moved = F.when((step > low) & (step < high), step).otherwise((low + high) / 2)
        state = saved(sums.select(
            "source_key", "mean_size", "target", F.when(gap < CLOSE_ENOUGH, F.col("tilt")).otherwise(moved).alias("tilt"),
            gap.alias("gap"), low.alias("low"), high.alias("high")), "mixing-tilts")
        worst = state.agg(F.max("gap")).first()[0]
        if worst is None or worst < CLOSE_ENOUGH:
            break
    else:
        log.warning("after %d steps a source's words are still off its target by a factor of %g", MAX_STEPS, worst)
    return state.select("source_key", "mean_size", "tilt")


def _rounded(items: Column, most: int) -> Column:
    """Whole copies of documents in turn, each making up for the words that the
    ones before it were given too many or too few."""
    def copies(owed: Column, x: Column) -> Column:
        best = F.round((owed + x["rate"] * x["size"]) / x["size"])
        return F.when(x["size"] == 0, 1).otherwise(F.least(F.lit(most), F.greatest(F.lit(0), best))).cast("int")

    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<int>").alias("copies"))
    step = lambda a, x: F.struct(
        (a["owed"] + x["rate"] * x["size"] - copies(a["owed"], x) * x["size"]).alias("owed"),
        F.array_append(a["copies"], copies(a["owed"], x)).alias("copies"))
    return F.aggregate(items, start, step, lambda a: a["copies"])


def _planned(docs: DataFrame, row: Column, weights: tuple[float, ...] = WEIGHTS, most: int = MAX_COPIES, id_column: str = "doc_id",
             text_column: str = "text", source_column: str = "source") -> DataFrame:
    """What ``mix_sources`` returns, and ``row``."""
    rows = saved(docs.select(
        row.cast("long").alias("row"),
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.col(source_column).alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source_column)), F.lit("null")).alias("source_key"),
    ), "mixing-sizes")
    sources = rows.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = saved(source_targets(sources, weights, most), "mixing-targets")
    tilts = _solve_tilts(rows, targets, most)
    # Saved, so that Spark knows its size and sends it to all tasks if it is small.
    per_source = saved(targets.join(tilts, "source_key", "left"), "mixing-sources")
    chunk = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("n_docs") / ROUNDED_TOGETHER))
    # One key of both parts: rows that a join has dealt out by source are dealt anew, so no task gets a whole source.
    together = F.struct("source_key", chunk.alias("chunk")).alias("together")
    of_source = [F.any_value(c).alias(c) for c in ("source", "source_size", "target")]
    item = F.struct("size", "doc_id", F.coalesce(_rate(most), F.lit(1.0)).alias("rate"), "row")
    return (
        rows.drop("source").join(per_source, "source_key")
        .groupBy(together)
        .agg(*of_source, F.sort_array(F.collect_list(item), asc=False).alias("items"))
        .select("source", "source_size", "target", F.explode(F.arrays_zip("items", _rounded(F.col("items"), most).alias("copies"))).alias("x"))
        .select("x.items.doc_id", "x.items.size", "source", "source_size", "target", "x.copies", "x.items.row")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the
    ``copies`` that the mix takes of it, 0 to ``most``.

    Options are ``weights``, ``most``, ``id_column``, ``text_column`` and ``source_column``.
    """
    return _planned(docs, F.lit(None), **options).drop("row")


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents as often as ``mix_sources`` takes them, with all their columns.

    Every row gets the copies planned for it, also where ids are null or repeated.
    """
    row = unused_name(docs, "mix_row")
    rows = numbered(docs, row, "mixing-documents")
    plan = _planned(rows, F.col(row), **options).where("copies > 0")
    copies = plan.select(F.col("row").alias(row), F.explode(F.sequence(F.lit(1), "copies")))
    return rows.join(copies, row).select(*[rows[c] for c in docs.columns])
