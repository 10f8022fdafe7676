"""Free-text search over stored notices with a saved index.

The index is an inverted one: for every word, the notices that hold it and how
often. Each addition writes a batch of its own, so new and revised notices join
the index without a rebuild; of a notice in several batches, the latest counts.
Within a batch, words are sorted, so that a search reads only the row groups
that may hold its words.

A word is a run of ASCII letters and digits, in any case. Notices are ranked by
the BM25 formula: rare words count more, further occurrences less and less, and
words in short notices more than in long ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerobrief.operators.notices import COLLAPSED_STORE_SQL
from aerobrief.sinks import files

WORD = "[A-Za-z0-9]+"
SATURATION = 1.2
LENGTH_WEIGHT = 0.75
KEY = ["icao", "notam_no"]


def _words(text):
    return F.regexp_extract_all(F.upper(text), F.lit(WORD), F.lit(0))


def indexed_notices(spark: SparkSession, index: str) -> DataFrame | None:
    """The notices in the index, each with its latest ``batch``, its ``length`` in words and a ``text_hash``."""
    if not files.list_names(spark, f"{index}/notices"):
        return None
    rows = spark.read.parquet(f"{index}/notices")
    latest = F.max(F.struct("batch", "length", "text_hash")).alias("_latest")
    return rows.groupBy(*KEY).agg(latest).select(*KEY, "_latest.*")


def add_to_index(notices: DataFrame, index: str) -> None:
    """Add the notices with a text that the index lacks or holds with another text.

    ``notices`` has one row per station and number. The folder ``index`` is made
    by the first call. A batch counts once its list of notices is written, which
    comes last, so an interrupted call leaves the index as it was.
    """
    spark = notices.sparkSession
    batches = {int(name.split("=")[1]) for part in ("notices", "words") for name in files.list_names(spark, f"{index}/{part}") if "=" in name}
    batch = max(batches, default=0) + 1
    # Missing codes and numbers are empty here, so that they can be joined.
    rows = notices.where(F.col("text").isNotNull()).select(
        *[F.coalesce(c, F.lit("")).alias(c) for c in KEY], "text", F.sha2("text", 256).alias("text_hash"))
    known = indexed_notices(spark, index)
    if known is not None:
        rows = rows.join(known.select(*KEY, "text_hash"), [*KEY, "text_hash"], "left_anti")
    words = rows.select(*KEY, F.explode(_words(F.col("text"))).alias("word")).groupBy("word", *KEY).agg(F.count("*").alias("times"))
    words.repartitionByRange("word", *KEY).sortWithinPartitions("word").write.parquet(f"{index}/words/batch={batch}")
    rows.select(*KEY, "text_hash", F.size(_words(F.col("text"))).alias("length")).write.parquet(f"{index}/notices/batch={batch}")


def search_index(spark: SparkSession, index: str, searches: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most relevant notices for each search, best first.

    Equal scores go by station and number, a missing number last.
    """
    asked = spark.createDataFrame([(s,) for s in searches], "search string").distinct()
    wanted = asked.select("search", F.explode(F.array_distinct(_words(F.col("search")))).alias("word"))
    notices = indexed_notices(spark, index)
    totals = notices.agg(F.count("*").alias("all"), F.avg("length").alias("mean"))
    listed = sorted({row["word"] for row in wanted.select("word").collect()})  # the words of the searches themselves
    held = spark.read.parquet(f"{index}/words").where(F.col("word").isin(listed)).join(notices.select(*KEY, "batch", "length"), [*KEY, "batch"])
    holders = held.groupBy("word").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (F.col("all") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weight = F.col("times") * (SATURATION + 1) / (
        F.col("times") + SATURATION * (1 - LENGTH_WEIGHT) + SATURATION * LENGTH_WEIGHT * F.col("length") / F.col("mean"))
    scored = (
        held.join(holders, "word").join(totals).join(F.broadcast(wanted), "word").groupBy("search", *KEY)
        .agg(F.round(F.sum(rarity * weight), 6).alias("score"))
    )
    order = Window.partitionBy("search").orderBy(F.col("score").desc(), "icao", F.nullif("notam_no", F.lit("")).asc_nulls_last())
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("search", "rank", F.nullif("icao", F.lit("")).alias("icao"), F.nullif("notam_no", F.lit("")).alias("notam_no"), "score")


def search_sql(searches: list[str], k: int = 10) -> str:
    """What the searches return, by scanning all stored notices (DuckDB, over the tables as views)."""
    asked = ", ".join(f"('{s}')" for s in searches)
    return f"""
WITH n AS (SELECT icao, notam_no, regexp_extract_all(upper(text), '[A-Z0-9]+') AS words FROM ({COLLAPSED_STORE_SQL}) WHERE text IS NOT NULL),
q AS (SELECT DISTINCT s AS search, unnest(regexp_extract_all(upper(s), '[A-Z0-9]+')) AS word FROM (VALUES {asked}) v(s)),
f AS (SELECT search, word, icao, notam_no, len(words) AS length, len(list_filter(words, lambda w: w = word)) AS times FROM n, q),
h AS (SELECT *, count(*) OVER (PARTITION BY search, word) AS holders FROM f WHERE times > 0),
s AS (
  SELECT search, icao, notam_no, round(sum(ln(1 + ((SELECT count(*) FROM n) - holders + 0.5) / (holders + 0.5))
         * 2.2 * times / (times + 0.3 + 0.9 * length / (SELECT avg(len(words)) FROM n))), 6) AS score
  FROM h GROUP BY ALL)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY score DESC, icao, notam_no NULLS LAST) AS rank, icao, notam_no, score
FROM s QUALIFY rank <= {k}
"""
