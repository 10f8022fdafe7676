"""Reports over notices, collected responses and the airport list.

All are grouped aggregates that combine map-side before their shuffle, or
joins against the fixed airport list, which is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from aerobrief.functions.notice_fields import REPLACEMENT_PATTERN, DECODED_FIELDS
from aerobrief.functions.text import (
    NOT_WS, SQL_NOT_WS, blank_as_null, collapse_ws, is_pending, normalise_code, sql_code, sql_strip, strip_ws,
)
from aerobrief.functions.validity import sql_validity_end
from aerobrief.operators.lookups import lookup
from aerobrief.sources.tables import AIRPORTS_SQL
from aerobrief.operators.notices import merge_notices, notice_status_at, validity_bounds
from aerobrief.operators.requests import VALIDATED_REQUESTS_SQL
from aerobrief.operators.weather import OBSERVATION_SQL_COLUMNS, station_observations
from aerobrief.operators.briefings import running_sums
from aerobrief.operators.payloads import is_usable, reject_reason

QUALIFIER = r"\AQ[A-Z]{4}\z"


def station_notice_counts(store: DataFrame) -> DataFrame:
    """Per normalised station: notices, permanent, estimated end, pending, summarised."""
    valid_to = F.upper(F.col("valid_to"))
    return store.groupBy(normalise_code(F.col("icao")).alias("icao")).agg(
        F.count(F.lit(1)).alias("notices"),
        F.count_if(valid_to == "PERM").alias("permanent"),
        F.count_if(valid_to.endswith(F.lit(" EST"))).alias("estimated"),
        F.count_if(is_pending(F.col("summary"))).alias("pending"),
        F.count_if(F.col("summary").rlike(NOT_WS)).alias("summarised"),
    )


def feed_overlap(snapshots: DataFrame) -> DataFrame:
    """Per station: distinct notice numbers seen only in sections, only in table, in both."""
    numbered = snapshots.where(F.col("notam_no").isNotNull() & (F.col("notam_no") != ""))
    per_notice = numbered.groupBy(normalise_code(F.col("icao")).alias("icao"), "notam_no").agg(
        F.max(F.col("feed") == "sections").alias("s"),
        F.max(F.col("feed") == "table").alias("t"),
    )
    return per_notice.groupBy("icao").agg(
        F.count_if(F.col("s") & ~F.col("t")).alias("sections_only"),
        F.count_if(F.col("t") & ~F.col("s")).alias("table_only"),
        F.count_if(F.col("s") & F.col("t")).alias("both"),
    )


def notice_text_revisions(snapshots: DataFrame) -> DataFrame:
    """Every distinct text each numbered notice had across the feeds' snapshots.

    One row per normalised (icao, notam_no, text): when it was first and last
    fetched, how many snapshot copies carried it, from which feeds, its
    ``revision`` number (1 for the earliest first fetch; ties by text; unknown
    fetch times last) and the notice's number of ``revisions``. The copies
    combine map-side in one grouped aggregate; only the distinct versions are
    shuffled again for numbering, and one notice's versions are few, so no
    station, however hot, lands in one task.
    """
    numbered = snapshots.where(F.col("notam_no").isNotNull() & (F.col("notam_no") != ""))
    versions = numbered.groupBy(normalise_code(F.col("icao")).alias("icao"), "notam_no", "text").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("feed")).alias("feeds"),
    )
    notice = Window.partitionBy("icao", "notam_no")
    order = notice.orderBy(F.col("first_seen").asc_nulls_last(), F.col("text").asc_nulls_last())
    return versions.select(
        "icao", "notam_no", F.row_number().over(order).alias("revision"),
        F.count(F.lit(1)).over(notice).alias("revisions"),
        "text", "first_seen", "last_seen", "copies", "feeds",
    )


def notice_validity_durations(store: DataFrame) -> DataFrame:
    """Per station: count and min/avg/max hours between readable validity ends."""
    bounds = validity_bounds(store).where((F.col("_from.kind") == "ok") & (F.col("_to.kind") == "ok"))
    hours = F.timestamp_diff("MICROSECOND", F.col("_from.ts"), F.col("_to.ts")) / F.lit(3_600_000_000)
    return bounds.select(normalise_code(F.col("icao")).alias("icao"), hours.alias("h")).groupBy("icao").agg(
        F.count(F.lit(1)).alias("notices"),
        F.min("h").alias("min_hours"),
        F.avg("h").alias("avg_hours"),
        F.max("h").alias("max_hours"),
    )


def subject_and_condition(q_code: Column) -> list[Column]:
    """The subject and condition letters of the qualifier code; null if it has none."""
    qualifier = F.try_element_at(F.split(q_code, "/"), F.lit(2))
    ok = F.coalesce(qualifier.rlike(QUALIFIER), F.lit(False))
    return [F.when(ok, F.substring(qualifier, 2, 2)).alias("subject"), F.when(ok, F.substring(qualifier, 4, 2)).alias("condition")]


def qcode_subject_counts(store: DataFrame) -> DataFrame:
    """Notices per (subject, condition) letters of the qualifier code."""
    return store.select(*subject_and_condition(F.col("q_code"))).groupBy("subject", "condition").agg(F.count(F.lit(1)).alias("notices"))


def notice_replacements(records: DataFrame) -> DataFrame:
    """Replacing (R) and cancelling (C) notices with the number they replace."""
    text = records.select("icao", collapse_ws(F.col("raw")).alias("_t"))
    found = text.select(
        normalise_code(F.col("icao")).alias("icao"),
        F.regexp_extract("_t", REPLACEMENT_PATTERN, 1).alias("notam_no"),
        F.regexp_extract("_t", REPLACEMENT_PATTERN, 2).alias("kind"),
        F.regexp_extract("_t", REPLACEMENT_PATTERN, 3).alias("replaces"),
    )
    return found.where(F.col("notam_no") != "").distinct()


def stations_without_notices(airports: DataFrame, store: DataFrame) -> DataFrame:
    """Listed airports with no stored notice under their normalised code."""
    stored = store.select(normalise_code(F.col("icao")).alias("icao")).distinct()
    return airports.join(stored, "icao", "left_anti").select("icao", "name")


def quarantine_reason(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows with ``reason`` (null when clean) and a normalised code."""
    bounds = validity_bounds(snapshots)
    reason = (
        F.when(F.col("notam_no").isNull() | (F.col("notam_no") == ""), F.lit("no_number"))
        .when(F.col("text").isNull() | (F.col("text") == ""), F.lit("no_text"))
        .when(F.col("_from.kind") != "ok", F.lit("bad_start"))
        .when(~F.col("_to.kind").isin("ok", "permanent"), F.lit("bad_end"))
    )
    return bounds.withColumn("reason", reason).drop("_from", "_to")


def quarantine_labels(checked: DataFrame) -> DataFrame:
    """One row per checked snapshot row: feed, fetched_at, icao, notam_no, reason."""
    return checked.select(
        "feed", "fetched_at", normalise_code(F.col("icao")).alias("icao"), "notam_no", "reason",
    )


def notice_changes(store: DataFrame, merged: DataFrame) -> DataFrame:
    """What a merge changed, per key: added, summary, text or other."""
    old = merge_notices(store)
    keys = ["icao", "notam_no"]
    o = old.select(*keys, *[F.col(c).alias(f"o_{c}") for c in old.columns if c not in keys], F.lit(True).alias("_old"))
    n = merged.select(*keys, *[F.col(c).alias(f"n_{c}") for c in merged.columns if c not in keys])
    both = n.join(o, [n[k].eqNullSafe(o[k]) for k in keys], "left").select(
        *[n[k] for k in keys], *[c for c in n.columns if c not in keys],
        *[c for c in o.columns if c not in keys],
    )
    fields = [c for c in merged.columns if c not in keys]
    differs = {c: ~F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}")) for c in fields}
    any_diff = differs[fields[0]]
    for c in fields[1:]:
        any_diff = any_diff | differs[c]
    others_same = ~differs["text"]
    for c in fields:
        if c not in ("summary", "text"):
            others_same = others_same & ~differs[c]
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(differs["summary"] & others_same, F.lit("summary"))
        .when(differs["text"], F.lit("text"))
        .otherwise(F.lit("other"))
    )
    return both.where(F.col("_old").isNull() | any_diff).select(
        *keys, change.alias("change"),
        F.col("o_text").alias("old_text"), F.col("n_text").alias("new_text"),
        F.col("o_summary").alias("old_summary"), F.col("n_summary").alias("new_summary"),
    )


def notice_expiry_report(store: DataFrame, instant: str, horizon_hours: int = 24) -> DataFrame:
    """Per normalised station at ``instant``: its notices by status, how many
    active ones end within ``horizon_hours``, and the earliest active end.

    Statuses are those of ``notice_status_at``; a permanent notice never
    ends, so it is active but never ending soon. One grouped aggregate,
    combined map-side before its shuffle.
    """
    t = F.lit(instant).cast("timestamp_ntz")
    active = F.col("status") == "active"
    ends_soon = active & (F.col("to_ts") <= F.timestamp_add("HOUR", F.lit(horizon_hours), t))
    return notice_status_at(store, instant).groupBy("icao").agg(
        F.count(F.lit(1)).alias("notices"),
        *[F.count_if(F.col("status") == s).alias(s) for s in ("active", "future", "expired", "unknown")],
        F.count_if(ends_soon).alias("ending_soon"),
        F.min(F.when(active, F.col("to_ts"))).alias("next_end"),
    )


def active_notices_at_observations(store: DataFrame, reports: DataFrame) -> DataFrame:
    """For every distinct decoded observation: how many of its station's stored
    notices were active when it was fetched.

    "Active" is as in ``notice_status_at`` (both ends inclusive, a permanent
    or missing end open, unreadable notices never active; a notice that ends
    before it starts is never active). An observation without a fetch time
    gets a null count.

    No observation is paired with notices: active(t) = starts at or before t
    minus ends before t (every counted notice starts before it ends). One
    sweep over each station's events in time order, with starts before and
    ends after the observations of the same instant, counts both with
    ``running_sums``, which range-partitions the events so a station holding
    a large share of all reports is spread over many tasks.
    """
    obs = station_observations(reports).select(
        "report_id", normalise_code(F.col("icao")).alias("icao"), "fetched_at"
    )
    readable = ("ok", "permanent")
    b = validity_bounds(store).where(
        F.col("_from.kind").isin(*readable) & F.col("_to.kind").isin(*readable)
        & F.coalesce(F.col("_from.ts") <= F.col("_to.ts"), F.lit(True))
    )
    notices = b.select(normalise_code(F.col("icao")).alias("icao"), F.col("_from.ts").alias("from_ts"),
                       F.col("_to.ts").alias("to_ts"))
    earliest = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    no_id = F.lit(None).cast(obs.schema["report_id"].dataType)

    def events(df: DataFrame, report_id: Column, t: Column, kind: int) -> DataFrame:
        return df.select(report_id.alias("report_id"), "icao", t.alias("_t"), F.lit(kind).alias("_k"),
                         F.lit(int(kind == 0)).alias("_start"), F.lit(int(kind == 2)).alias("_end"))

    swept, _ = running_sums(
        events(notices, no_id, F.coalesce("from_ts", earliest), 0)
        .unionByName(events(obs.where(F.col("fetched_at").isNotNull()), F.col("report_id"), F.col("fetched_at"), 1))
        .unionByName(events(notices.where(F.col("to_ts").isNotNull()), no_id, F.col("to_ts"), 2)),
        "icao", [F.col("_t"), F.col("_k")], ["_start", "_end"],
    )
    counted = swept.where(F.col("_k") == 1).select(
        "report_id", "icao", F.col("_t").alias("fetched_at"),
        (F.col("_before__start") - F.col("_before__end")).cast("long").alias("active_notices"),
    )
    untimed = obs.where(F.col("fetched_at").isNull()).withColumn("active_notices", F.lit(None).cast("long"))
    return counted.unionByName(untimed)


def provider_failure_streaks(payloads: DataFrame) -> DataFrame:
    """Per provider and normalised station: fetches, failures, the number of
    runs of consecutive unusable fetches, and the longest run with its first
    and last fetch time (ties: the earlier run).

    Fetches are ordered by fetch time (unknown last), then payload id. A
    failure belongs to the run numbered by how many usable fetches came
    before it, a running count from ``running_sums``, so a station with a
    large share of all fetches is spread over many tasks. Failures then
    combine map-side per run, and runs per station; the per-station fetch
    totals come from the same pass.
    """
    rows = payloads.select(
        "provider", normalise_code(F.col("icao")).alias("icao"), "fetched_at", "payload_id",
        is_usable(F.col("status"), F.col("body")).cast("int").alias("_ok"),
    )
    order = [F.col("fetched_at").asc_nulls_last(), F.col("payload_id").asc_nulls_last()]
    swept, totals = running_sums(rows, ["provider", "icao"], order, ["_ok"])
    runs = swept.where(F.col("_ok") == 0).groupBy("provider", "icao", F.col("_before__ok").alias("_run")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last"),
    )
    longest = F.max_by(F.struct("_n", "_first", "_last"), F.struct(F.col("_n"), -F.col("_run")))
    per_station = runs.groupBy("provider", "icao").agg(F.count(F.lit(1)).alias("streaks"), longest.alias("_l"))
    on = [totals["provider"].eqNullSafe(per_station["provider"]), totals["icao"].eqNullSafe(per_station["icao"])]
    return totals.join(per_station, on, "left").select(
        totals["provider"], totals["icao"],
        totals["_rows"].cast("long").alias("fetches"),
        (totals["_rows"] - totals["_sum__ok"]).cast("long").alias("failures"),
        F.coalesce(per_station["streaks"], F.lit(0)).cast("long").alias("streaks"),
        F.coalesce(F.col("_l._n"), F.lit(0)).cast("long").alias("longest_streak"),
        F.col("_l._first").alias("longest_started_at"),
        F.col("_l._last").alias("longest_last_at"),
    )


def airport_list_conflicts(stations: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes listed more than once after normalisation, their names and the kept one."""
    names = blank_as_null(strip_ws(F.col("airport_name")))
    grouped = stations.groupBy(normalise_code(F.col("icao")).alias("icao")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set(names)).alias("names"),
    ).where(F.col("rows") > 1)
    return grouped.join(lookup(airports.select("icao", F.col("name").alias("kept_name"))), "icao", "left")


def provider_fetch_health(payloads: DataFrame) -> DataFrame:
    """Per provider and station: attempts, failures by kind, usable, last usable time."""
    reason = reject_reason(F.col("status"), F.col("body"))
    return payloads.select(
        "provider", normalise_code(F.col("icao")).alias("icao"), "fetched_at", reason.alias("r"),
    ).groupBy("provider", "icao").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("r") == "transport_error").alias("transport_errors"),
        F.count_if(F.col("r") == "http_error").alias("http_errors"),
        F.count_if(F.col("r") == "empty_body").alias("empty_bodies"),
        F.count_if(F.col("r").isNull()).alias("usable"),
        F.max(F.when(F.col("r").isNull(), F.col("fetched_at"))).alias("last_usable_at"),
    )


def payload_decode_yield(usable: DataFrame, decoded: DataFrame, providers: list[str]) -> DataFrame:
    """Per notice provider: usable pages, records, numbered and empty records.

    ``usable`` are usable payloads; ``decoded`` are decoded records with
    their ``provider``.
    """
    spark = usable.sparkSession
    names = spark.createDataFrame([(p,) for p in providers], "provider string")
    pages = usable.where(F.col("provider").isin(*providers)).groupBy("provider").agg(
        F.count(F.lit(1)).alias("usable_payloads")
    )
    empty = F.lit(True)
    for c in DECODED_FIELDS:
        empty = empty & F.col(c).isNull()
    recs = decoded.groupBy("provider").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("notam_no").isNotNull()).alias("numbered"),
        F.count_if(empty).alias("empty"),
    )
    out = names.join(pages, "provider", "left").join(recs, "provider", "left")
    return out.select(
        "provider",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("usable_payloads", "records", "numbered", "empty")],
    )


def station_activity_overview(airports: DataFrame, counts: DataFrame, last_reports: DataFrame,
                              requests: DataFrame) -> DataFrame:
    """One row per listed airport: notices, pending, newest report time, valid requests.

    ``counts`` is station_notice_counts; ``last_reports`` has (icao,
    last_report_at); ``requests`` has (icao, requests). All are aggregated
    per station before they meet, so the joins are one row per station.
    """
    return (
        airports.join(counts.select("icao", "notices", "pending"), "icao", "left")
        .join(last_reports, "icao", "left")
        .join(requests, "icao", "left")
        .select(
            "icao", "name",
            F.coalesce(F.col("notices"), F.lit(0)).cast("long").alias("notices"),
            F.coalesce(F.col("pending"), F.lit(0)).cast("long").alias("pending"),
            "last_report_at",
            F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests"),
        )
    )


# Result statements (DuckDB, over the tables as views) stating what the
# jobs above return; the tests compare each job with its statement.
_PENDING = "(summary IS NULL OR summary = '')"

STATION_NOTICE_COUNTS_SQL = f"""
SELECT {sql_code('icao')} AS icao, count(*) AS notices,
       count(*) FILTER (WHERE upper(valid_to) = 'PERM') AS permanent,
       count(*) FILTER (WHERE ends_with(upper(valid_to), ' EST')) AS estimated,
       count(*) FILTER (WHERE {_PENDING}) AS pending,
       count(*) FILTER (WHERE regexp_matches(summary, '{SQL_NOT_WS}')) AS summarised
FROM notice_store GROUP BY 1
"""

FEED_OVERLAP_SQL = f"""
SELECT icao, count(*) FILTER (WHERE s AND NOT t) AS sections_only,
       count(*) FILTER (WHERE t AND NOT s) AS table_only, count(*) FILTER (WHERE s AND t) AS both
FROM (SELECT {sql_code('icao')} AS icao, notam_no, bool_or(feed = 'sections') AS s, bool_or(feed = 'table') AS t
      FROM notice_snapshots WHERE notam_no IS NOT NULL AND notam_no <> '' GROUP BY 1, 2)
GROUP BY icao
"""

QCODE_SUBJECT_COUNTS_SQL = """
SELECT CASE WHEN regexp_full_match(ql, 'Q[A-Z]{4}') THEN substr(ql, 2, 2) END AS subject,
       CASE WHEN regexp_full_match(ql, 'Q[A-Z]{4}') THEN substr(ql, 4, 2) END AS condition,
       count(*) AS notices
FROM (SELECT split_part(q_code, '/', 2) AS ql FROM notice_store) GROUP BY 1, 2
"""

_FROM_KIND, _FROM_TS = sql_validity_end("valid_from")
_TO_KIND, _TO_TS = sql_validity_end("valid_to")

NOTICE_STATUS_SQL = f"""
SELECT icao, notam_no, from_ts, to_ts,
       CASE WHEN fk NOT IN ('ok', 'permanent') OR tk NOT IN ('ok', 'permanent') THEN 'unknown'
            WHEN from_ts > TIMESTAMP '2024-07-01 00:00:00' THEN 'future'
            WHEN to_ts < TIMESTAMP '2024-07-01 00:00:00' THEN 'expired'
            ELSE 'active' END AS status
FROM (SELECT {sql_code('icao')} AS icao, notam_no, {_FROM_KIND} AS fk, {_FROM_TS} AS from_ts,
             {_TO_KIND} AS tk, {_TO_TS} AS to_ts FROM notice_store)
"""

NOTICE_EXPIRY_REPORT_SQL = f"""
SELECT icao, count(*) AS notices,
       count(*) FILTER (WHERE status = 'active') AS active,
       count(*) FILTER (WHERE status = 'future') AS future,
       count(*) FILTER (WHERE status = 'expired') AS expired,
       count(*) FILTER (WHERE status = 'unknown') AS unknown,
       count(*) FILTER (WHERE status = 'active' AND to_ts <= TIMESTAMP '2024-07-02 00:00:00') AS ending_soon,
       min(to_ts) FILTER (WHERE status = 'active') AS next_end
FROM ({NOTICE_STATUS_SQL})
GROUP BY icao
"""

NOTICE_TEXT_REVISIONS_SQL = f"""
SELECT icao, notam_no,
       row_number() OVER (PARTITION BY icao, notam_no ORDER BY first_seen ASC NULLS LAST, text ASC NULLS LAST) AS revision,
       count(*) OVER (PARTITION BY icao, notam_no) AS revisions,
       text, first_seen, last_seen, copies, feeds
FROM (SELECT {sql_code('icao')} AS icao, notam_no, text, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
             count(*) AS copies, list_sort(list_distinct(list(feed))) AS feeds
      FROM notice_snapshots WHERE notam_no IS NOT NULL AND notam_no <> '' GROUP BY 1, 2, 3)
"""

ACTIVE_NOTICES_AT_OBSERVATIONS_SQL = f"""
SELECT o.report_id, o.icao, o.fetched_at,
       CASE WHEN o.fetched_at IS NOT NULL THEN count(n.icao) END AS active_notices
FROM (SELECT report_id, {sql_code('icao')} AS icao, fetched_at
      FROM (SELECT report_id, fetched_at, {OBSERVATION_SQL_COLUMNS}
            FROM (SELECT DISTINCT ON (report_id) * FROM weather_reports)) WHERE icao IS NOT NULL) o
LEFT JOIN (SELECT {sql_code('icao')} AS icao, {_FROM_TS} AS from_ts, {_TO_TS} AS to_ts FROM notice_store
           WHERE {_FROM_KIND} IN ('ok', 'permanent') AND {_TO_KIND} IN ('ok', 'permanent')) n
  ON n.icao = o.icao AND (n.from_ts IS NULL OR n.from_ts <= o.fetched_at)
     AND (n.to_ts IS NULL OR o.fetched_at <= n.to_ts)
GROUP BY o.report_id, o.icao, o.fetched_at
"""

PROVIDER_FAILURE_STREAKS_SQL = f"""
WITH p AS (SELECT provider, {sql_code('icao')} AS icao, fetched_at, payload_id,
                  (status IS NOT NULL AND status < 400 AND body IS NOT NULL AND body <> '') AS ok
           FROM payloads),
s AS (SELECT *, count(*) FILTER (WHERE ok) OVER (
        PARTITION BY provider, icao ORDER BY fetched_at ASC NULLS LAST, payload_id ASC NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
      FROM p),
f AS (SELECT provider, icao, run, count(*) AS n, min(fetched_at) AS a, max(fetched_at) AS b
      FROM s WHERE NOT ok GROUP BY provider, icao, run),
c AS (SELECT provider, icao, count(*) AS streaks FROM f GROUP BY provider, icao),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY provider, icao ORDER BY n DESC, run ASC) AS rn FROM f)
      WHERE rn = 1),
t AS (SELECT provider, icao, count(*) AS fetches, count(*) FILTER (WHERE NOT ok) AS failures
      FROM p GROUP BY provider, icao)
SELECT t.provider, t.icao, t.fetches, t.failures, coalesce(c.streaks, 0) AS streaks,
       coalesce(l.n, 0) AS longest_streak, l.a AS longest_started_at, l.b AS longest_last_at
FROM t
LEFT JOIN c ON c.provider IS NOT DISTINCT FROM t.provider AND c.icao IS NOT DISTINCT FROM t.icao
LEFT JOIN l ON l.provider IS NOT DISTINCT FROM t.provider AND l.icao IS NOT DISTINCT FROM t.icao
"""

VALIDITY_DURATIONS_SQL = f"""
SELECT icao, count(*) AS notices, min(h) AS min_hours, avg(h) AS avg_hours, max(h) AS max_hours
FROM (SELECT {sql_code('icao')} AS icao, (epoch_us({_TO_TS}) - epoch_us({_FROM_TS})) / 3600000000.0 AS h
      FROM notice_store WHERE {_FROM_KIND} = 'ok' AND {_TO_KIND} = 'ok')
GROUP BY icao
"""

QUARANTINE_SQL = f"""
SELECT feed, fetched_at, {sql_code('icao')} AS icao, notam_no,
       CASE WHEN notam_no IS NULL OR notam_no = '' THEN 'no_number'
            WHEN text IS NULL OR text = '' THEN 'no_text'
            WHEN {_FROM_KIND} <> 'ok' THEN 'bad_start'
            WHEN {_TO_KIND} NOT IN ('ok', 'permanent') THEN 'bad_end' END AS reason
FROM notice_snapshots
"""


STATIONS_WITHOUT_NOTICES_SQL = f"""
SELECT icao, name FROM ({AIRPORTS_SQL})
WHERE icao NOT IN (SELECT {sql_code('icao')} FROM notice_store)
"""

AIRPORT_LIST_CONFLICTS_SQL = f"""
SELECT g.icao, g.rows, g.names, a.name AS kept_name FROM (
  SELECT {sql_code('icao')} AS icao, count(*) AS rows,
         list_sort(list_distinct(list(nullif({sql_strip('airport_name')}, '')))) AS names
  FROM stations GROUP BY 1 HAVING count(*) > 1) g
LEFT JOIN ({AIRPORTS_SQL}) a ON a.icao = g.icao
"""

STATION_ACTIVITY_OVERVIEW_SQL = f"""
SELECT a.icao, a.name, coalesce(c.notices, 0) AS notices, coalesce(c.pending, 0) AS pending,
       w.last_report_at, coalesce(r.requests, 0) AS requests
FROM ({AIRPORTS_SQL}) a
LEFT JOIN ({STATION_NOTICE_COUNTS_SQL}) c ON c.icao = a.icao
LEFT JOIN (SELECT icao, max(fetched_at) AS last_report_at
           FROM (SELECT fetched_at, {OBSERVATION_SQL_COLUMNS} FROM weather_reports)
           WHERE icao IS NOT NULL GROUP BY icao) w ON w.icao = a.icao
LEFT JOIN (SELECT icao, count(*) AS requests FROM ({VALIDATED_REQUESTS_SQL}) WHERE status = 'ok' GROUP BY icao) r
  ON r.icao = a.icao
"""
