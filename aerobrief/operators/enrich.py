"""Summaries: find pending notices, prompt a caller-supplied model, apply results.

The model is the only expensive, side-effecting step. Only distinct pending
texts are sent, each task builds one model, a failure affects only its own
row (which stays pending for the next run), and results are written before
they are applied so a retried task never changes what was applied.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerobrief import schemas
from aerobrief.functions.text import SQL_NOT_WS, has_text, is_pending, normalise_code, sql_code, sql_strip
from aerobrief.operators.lookups import lookup

# The instruction given with every notice text. It asks for a short Persian
# description that keeps English aviation abbreviations as they are and
# leaves out dates and the source line.
PROMPT_INSTRUCTIONS = (
    "Describe the following aviation notice (NOTAM) briefly in Persian for a pilot. "
    "Keep English aviation terms and abbreviations unchanged. Do not mention dates, "
    "times or the source of the notice. Use the glossary below to understand the "
    "abbreviations.\n\nGlossary:\n"
)

PROMPTS = T.StructType([T.StructField("text", T.StringType()), T.StructField("prompt", T.StringType())])
RESULTS = T.StructType([T.StructField("text", T.StringType()), T.StructField("summary", T.StringType())])


def pending_summaries(store: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Stored notices whose summary is null or exactly ''.

    With ``observation``, the number of pending rows is recorded on it as
    ``pending`` once the result has been computed.
    """
    pending = store.where(is_pending(F.col("summary")))
    if observation is not None:
        pending = pending.observe(observation, F.count(F.lit(1)).alias("pending"))
    return pending


def pending_texts(store: DataFrame) -> DataFrame:
    """Distinct pending texts with how many notices and stations share each."""
    return (
        store.where(is_pending(F.col("summary")) & F.col("text").isNotNull())
        .groupBy("text")
        .agg(
            F.count(F.lit(1)).alias("notices"),
            F.count_distinct(normalise_code(F.col("icao"))).alias("stations"),
        )
    )


def glossary_context(terms: DataFrame) -> DataFrame:
    """The whole glossary as one text row (``glossary``), in first-seen order."""
    lines = F.array_sort(F.collect_list(F.struct("ordinal", F.concat_ws(": ", "term", "expansion").alias("l"))))
    return terms.agg(F.coalesce(F.array_join(F.transform(lines, lambda x: x["l"]), "\n"), F.lit("")).alias("glossary"))


def build_prompts(store: DataFrame, terms: DataFrame) -> DataFrame:
    """One prompt per distinct pending notice text (``text``, ``prompt``).

    A notice with no text is never sent. The glossary context is one value,
    computed once as a scalar subquery and used in every prompt.
    """
    texts = store.where(is_pending(F.col("summary")) & F.col("text").isNotNull()).select("text").distinct()
    context = glossary_context(terms).scalar()
    return texts.select(
        "text",
        F.concat(F.lit(PROMPT_INSTRUCTIONS), context, F.lit("\n\nNotice:\n"), F.col("text")).alias("prompt"),
    )


def _summarizer(model_factory: Callable[[], Callable[[str], str]]):
    def run(batches):
        model = model_factory()
        for pdf in batches:
            out = []
            for prompt in pdf["prompt"]:
                try:
                    answer = model(prompt)
                    out.append("" if answer is None else str(answer).strip())
                except Exception:
                    out.append("")
            yield pd.DataFrame({"text": pdf["text"], "summary": out})

    return run


def summarize_prompts(prompts: DataFrame, model_factory: Callable[[], Callable[[str], str]],
                      partitions: int | None = None) -> DataFrame:
    """Run every prompt through the model: (``text``, stripped ``summary``).

    ``model_factory`` is called once per task and returns a callable from
    prompt to answer. A failing call gives '' for that row only. Prompts are
    spread over ``partitions`` tasks (default: one per core).
    """
    n = partitions or prompts.sparkSession.sparkContext.defaultParallelism
    return prompts.repartition(n).mapInPandas(_summarizer(model_factory), schema=RESULTS)


def best_results(results: DataFrame) -> DataFrame:
    """One usable summary per text: latest ``finished_at``, then greatest summary.

    Empty results (failed calls) are ignored. Without ``finished_at`` the
    greatest summary wins.
    """
    usable = results.where(F.col("summary").isNotNull() & (F.col("summary") != ""))
    if "finished_at" in results.columns:
        key = F.struct("finished_at", "summary")
    else:
        key = F.struct("summary")
    return usable.groupBy("text").agg(F.max_by("summary", key).alias("_new"))


def apply_summaries(store: DataFrame, results: DataFrame) -> DataFrame:
    """Fill pending summaries from results whose text matches exactly.

    Existing summaries never change; rows without a usable result stay
    pending. Applying the same results twice changes nothing.
    """
    best = best_results(results)
    joined = store.join(best, "text", "left")
    filled = F.when(is_pending(F.col("summary")) & F.col("_new").isNotNull(), F.col("_new")).otherwise(
        F.col("summary")
    )
    return joined.select(*[filled.alias(c) if c == "summary" else F.col(c) for c in schemas.NOTICE_COLUMNS])


def reuse_known_summaries(store: DataFrame, filled: Observation | None = None) -> DataFrame:
    """Fill pending summaries from stored notices, of any station, with the same text.

    Of several known summaries the greatest is taken. Notices without a text stay
    pending, and existing summaries never change. ``filled`` records the number
    of filled rows as ``filled``.
    """
    known = store.where(has_text(F.col("summary")) & (F.col("text") != "")).groupBy("text").agg(
        F.max("summary").alias("_known"))
    fills = is_pending(F.col("summary")) & F.col("_known").isNotNull()
    joined = store.join(known, "text", "left")
    if filled is not None:
        joined = joined.observe(filled, F.count_if(fills).alias("filled"))
    summary = F.when(fills, F.col("_known")).otherwise(F.col("summary")).alias("summary")
    return joined.select(*[summary if c == "summary" else F.col(c) for c in schemas.NOTICE_COLUMNS])


def glossary_term_hits(store: DataFrame, terms: DataFrame) -> DataFrame:
    """Per glossary term, the pending notices whose text uses it.

    A term is used where it touches no other ASCII letter or digit, so its first
    run of letters and digits is a whole run of the text as well. Texts are
    joined to terms on such runs (on single characters for terms that have
    none), and only those pairs are searched for the whole term.
    """
    words = r"[A-Za-z0-9]+"
    keyed = terms.select("term", F.when(F.col("term").rlike(words), F.regexp_extract("term", words, 0))
                         .otherwise(F.substring("term", 1, 1)).alias("_run"))
    texts = store.where(is_pending(F.col("summary")) & F.col("text").isNotNull()).groupBy("text").agg(
        F.count(F.lit(1)).alias("_notices"))
    runs = F.array_distinct(F.regexp_extract_all("text", F.lit(rf"{words}|[^A-Za-z0-9]"), F.lit(0)))
    quoted = F.concat(F.lit(r"\Q"), F.replace(F.col("term"), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    whole = F.concat(F.lit("(?<![A-Za-z0-9])"), quoted, F.lit("(?![A-Za-z0-9])"))
    counted = (
        texts.select("text", "_notices", F.explode(F.array_append(runs, F.lit(""))).alias("_run"))
        .join(lookup(keyed), "_run")
        .where(F.regexp_like("text", whole))
        .groupBy("term")
        .agg(F.sum("_notices").alias("pending_notices"))
    )
    return terms.select("term").join(counted, "term", "left").select(
        "term", F.coalesce(F.col("pending_notices"), F.lit(0)).cast("long").alias("pending_notices")
    )


def summary_reuse_savings(snapshots: DataFrame, store: DataFrame) -> DataFrame:
    """Per day: how many model calls its new notices need, and how many once known summaries are reused.

    A notice is new if the store lacks it, and belongs to the day it was first
    fetched on. With reuse, a text is asked for on the first day it appears, unless a stored notice
    with the same text has a summary.
    """
    key = [normalise_code(F.col("icao")).alias("icao"), F.col("notam_no")]
    text = F.nullif("text", F.lit(""))
    first = F.min(F.struct("fetched_at", text.isNull().alias("none"), text.alias("text"))).alias("_first")
    fetched = snapshots.where("notam_no != ''").groupBy(*key).agg(first)
    new = fetched.join(store.where("notam_no != ''").select(*key).distinct(), ["icao", "notam_no"], "left_anti").select(
        F.to_date("_first.fetched_at").alias("day"), "_first.text")
    known = store.where(has_text(F.col("summary"))).select("text").distinct()
    asked = new.where("text IS NOT NULL").groupBy("text").agg(F.min("day").alias("day")).join(known, "text", "left_anti")
    calls = asked.groupBy("day").agg(F.count("*").alias("_calls"))
    days = new.groupBy("day").agg(F.count("*").alias("new_notices"), F.count("text").alias("calls_without_reuse"))
    reused = F.coalesce("_calls", F.lit(0))
    return days.join(calls, "day", "left").select(
        "day", "new_notices", "calls_without_reuse", reused.alias("calls_with_reuse"), (F.col("calls_without_reuse") - reused).alias("saved_calls"))


# Result statements (DuckDB, over the tables as views) stating what the
# jobs above return; the tests compare each job with its statement.
PENDING_SUMMARIES_SQL = "SELECT * FROM notice_store WHERE summary IS NULL OR summary = ''"

PENDING_TEXTS_SQL = f"""
SELECT text, count(*) AS notices, count(DISTINCT {sql_code('icao')}) AS stations
FROM notice_store WHERE (summary IS NULL OR summary = '') AND text IS NOT NULL GROUP BY text
"""

APPLIED_SUMMARIES_SQL = """
WITH best AS (
  SELECT text, summary FROM (
    SELECT text, summary, row_number() OVER (PARTITION BY text ORDER BY finished_at DESC, summary DESC) AS rn
    FROM summary_results WHERE summary IS NOT NULL AND summary <> '') WHERE rn = 1)
SELECT s.icao, s.notam_no, s.q_code, s.valid_from, s.valid_to, s.schedule, s.text, s.lower_limit,
       s.upper_limit, s.created_time,
       CASE WHEN (s.summary IS NULL OR s.summary = '') AND b.summary IS NOT NULL THEN b.summary
            ELSE s.summary END AS summary
FROM notice_store s LEFT JOIN best b ON s.text = b.text
"""

GLOSSARY_TERM_HITS_SQL = r"""
SELECT t.term, count(n.text) AS pending_notices
FROM (SELECT DISTINCT term FROM glossary WHERE term IS NOT NULL) t
LEFT JOIN notice_store n ON (n.summary IS NULL OR n.summary = '')
  AND regexp_matches(n.text, '(^|[^A-Za-z0-9])' || regexp_escape(t.term) || '($|[^A-Za-z0-9])')
GROUP BY t.term
"""

REUSED_SUMMARIES_SQL = f"""
SELECT s.* REPLACE (CASE WHEN s.summary IS NULL OR s.summary = '' THEN coalesce(k.summary, s.summary)
                         ELSE s.summary END AS summary)
FROM notice_store s
LEFT JOIN (SELECT text, max(summary) AS summary FROM notice_store
           WHERE text <> '' AND {sql_strip('summary')} <> '' GROUP BY text) k ON k.text = s.text
"""

REUSE_SAVINGS_SQL = f"""
WITH s AS (SELECT {sql_code('icao')} AS icao, notam_no, fetched_at, nullif(text, '') AS text FROM notice_snapshots WHERE notam_no <> ''),
n AS (
  SELECT icao, notam_no, CAST(min(fetched_at) AS DATE) AS day, min(text) FILTER (WHERE fetched_at = first) AS text
  FROM (SELECT *, min(fetched_at) OVER (PARTITION BY icao, notam_no) AS first FROM s) x
  WHERE NOT EXISTS (SELECT 1 FROM notice_store o WHERE {sql_code('o.icao')} = x.icao AND o.notam_no = x.notam_no) GROUP BY 1, 2),
c AS (
  SELECT day, count(*) AS new_notices, count(text) AS calls_without_reuse,
         count(DISTINCT text) FILTER (
           WHERE text NOT IN (SELECT text FROM notice_store WHERE text IS NOT NULL AND regexp_matches(summary, '{SQL_NOT_WS}'))
           AND NOT EXISTS (SELECT 1 FROM n e WHERE e.text = n.text AND e.day < n.day)) AS calls_with_reuse
  FROM n GROUP BY day)
SELECT *, calls_without_reuse - calls_with_reuse AS saved_calls FROM c
"""
