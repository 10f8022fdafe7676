"""Briefing requests: validation and demand reports.

Requests can be delivered twice (identical rows) and late; every job first
reduces them to one row per ``request_id``. User activity is heavily
skewed, so requests are combined per time slot before anything is ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerobrief.functions.instants import time_slot, wall_micros
from aerobrief.functions.text import normalise_code, sql_code, sql_strip
from aerobrief.operators.lookups import lookup

SESSION_GAP_MINUTES = 30
SUPPORTED_CATEGORIES = ("METAR", "NOTAM")
TYPED_CODE = r"\A[A-Z]{4}\z"
BUTTON_CODE = r"\A[A-Z0-9]+\z"


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id.

    Repeated deliveries of a request are identical rows, so whole-row
    ``distinct`` is exact; it plans as a hash aggregate that combines
    map-side, where de-duplicating on the id alone would sort every row.
    """
    return requests.distinct()


def request_code(channel: Column, code: Column) -> Column:
    """Typed codes are stripped and upper-cased; button codes are taken as is."""
    return F.when(channel == "typed", normalise_code(code)).otherwise(code)


def request_status(channel: Column, code: Column, category: Column) -> Column:
    """The first failed check, or 'ok'."""
    icao = request_code(channel, code)
    good_code = F.coalesce(
        F.when(channel == "typed", icao.rlike(TYPED_CODE)).otherwise(icao.rlike(BUTTON_CODE)),
        F.lit(False),
    )
    return (
        F.when(~good_code, F.lit("bad_code"))
        .when(category.isNull(), F.lit("no_category"))
        .when(~category.isin(*SUPPORTED_CATEGORIES), F.lit("unsupported_category"))
        .otherwise(F.lit("ok"))
    )


def with_validation(requests: DataFrame) -> DataFrame:
    """Adds ``icao`` (normalised request code) and ``status`` to request rows."""
    return requests.select(
        *requests.columns,
        request_code(F.col("channel"), F.col("code")).alias("icao"),
        request_status(F.col("channel"), F.col("code"), F.col("category")).alias("status"),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """One labelled row per request: request_id, channel, category, icao, status."""
    return with_validation(dedupe_requests(requests)).select(
        "request_id", "channel", "category", "icao", "status"
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Deduplicated requests whose status is 'ok', with their ``icao``."""
    return with_validation(dedupe_requests(requests)).where(F.col("status") == "ok")


def request_volume_daily(requests: DataFrame) -> DataFrame:
    """Requests and distinct users per UTC day, category and normalised code."""
    return (
        dedupe_requests(requests)
        .select(
            F.to_date("ts").alias("day"), "category",
            normalise_code(F.col("code")).alias("icao"), "request_id", "user_id",
        )
        .groupBy("day", "category", "icao")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("users"))
    )


def user_sessions(requests: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of each user's requests, split by more than ``gap_minutes`` of silence.

    Requests in one slot of ``gap_minutes`` are never that far apart, so a slot
    lies in one session. Requests are first combined per user, slot and station;
    only one row per user and slot is then put in order, however busy the user.
    """
    per_station = (
        dedupe_requests(requests)
        .groupBy("user_id", time_slot(F.col("ts"), gap_minutes).alias("_slot"), normalise_code(F.col("code")).alias("icao"))
        .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_n"))
    )
    slots = per_station.groupBy("user_id", "_slot").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    in_order = Window.partitionBy("user_id").orderBy("_slot")
    silence = wall_micros(F.col("_first")) - wall_micros(F.lag("_last").over(in_order))
    opens = F.coalesce(silence > gap_minutes * 60_000_000, F.lit(True))
    starts = slots.withColumn("_opened", F.when(opens, F.col("_first"))).select(
        "user_id", "_slot", F.last("_opened", ignorenulls=True).over(in_order).alias("session_start"))
    return (
        per_station.join(starts, ["user_id", "_slot"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("_last").alias("session_end"),
            F.sum("_n").alias("requests"),
            F.count_distinct("icao").alias("stations"),
        )
    )


def user_activity(requests: DataFrame) -> DataFrame:
    """Per user: requests, first and last time, stations, categories and rejects."""
    rows = with_validation(dedupe_requests(requests))
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(normalise_code(F.col("code"))).alias("stations"),
        F.count_if(F.col("category") == "NOTAM").alias("notam"),
        F.count_if(F.col("category") == "METAR").alias("metar"),
        F.count_if(F.col("status") != "ok").alias("rejected"),
    )


def approx_distinct_users_per_station(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per station among valid requests (HyperLogLog++)."""
    return (
        valid_requests(requests)
        .groupBy("icao")
        .agg(F.approx_count_distinct("user_id", rsd).alias("users"))
    )


def top_requested_stations(requests: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stations with the most valid requests, ranked 1..n.

    Counts combine map-side; the top ``n`` is taken per partition and then
    merged, so only ``n`` rows per partition move.
    """
    counts = valid_requests(requests).groupBy("icao").agg(F.count(F.lit(1)).alias("requests"))
    top = counts.orderBy(F.col("requests").desc(), F.col("icao").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("icao").asc()))
    return top.select(rank.cast("int").alias("rank"), "icao", "requests")


def unknown_station_requests(requests: DataFrame, airports: DataFrame) -> DataFrame:
    """Valid requests for codes missing from the airport list, per code."""
    return (
        valid_requests(requests)
        .join(lookup(airports.select("icao")), "icao", "left_anti")
        .groupBy("icao")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("users"))
    )


def request_log_rows(served: DataFrame) -> DataFrame:
    """The eight audit-log columns for served requests (with ``icao``)."""
    def blank(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(""))

    return served.select(
        blank("first_name").alias("Name"),
        blank("last_name").alias("Family"),
        F.col("user_id").alias("UserID"),
        blank("username").alias("Username"),
        blank("phone").alias("Phone"),
        F.substring(F.col("ts").cast("string"), 1, 19).alias("DateTime"),
        F.col("category").alias("MessageType"),
        F.col("icao").alias("Airport"),
    )


# Result statements (DuckDB, over the tables as views) stating what the
# jobs above return; the tests compare each job with its statement.
_SQL_ONCE = "(SELECT DISTINCT ON (request_id) * FROM requests)"
_SQL_ICAO = f"CASE WHEN channel = 'typed' THEN {sql_code('code')} ELSE code END"
VALIDATED_TIMES_SQL = f"""(SELECT *,
  CASE WHEN NOT coalesce(CASE WHEN channel = 'typed' THEN regexp_full_match(icao, '[A-Z]{{4}}')
                              ELSE regexp_full_match(icao, '[A-Z0-9]+') END, false) THEN 'bad_code'
       WHEN category IS NULL THEN 'no_category'
       WHEN category NOT IN ('METAR', 'NOTAM') THEN 'unsupported_category'
       ELSE 'ok' END AS status
  FROM (SELECT *, {_SQL_ICAO} AS icao FROM {_SQL_ONCE}))"""

VALIDATED_REQUESTS_SQL = f"SELECT request_id, channel, category, icao, status FROM {VALIDATED_TIMES_SQL}"

DEDUPED_REQUESTS_SQL = f"SELECT * FROM {_SQL_ONCE}"

REQUEST_VOLUME_DAILY_SQL = f"""
SELECT CAST(ts AS DATE) AS day, category, {sql_code('code')} AS icao,
       count(*) AS requests, count(DISTINCT user_id) AS users
FROM {_SQL_ONCE} GROUP BY ALL
"""

USER_SESSIONS_SQL = f"""
WITH r AS (SELECT user_id, ts, {sql_code('code')} AS icao FROM {_SQL_ONCE}),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts, new DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       count(DISTINCT icao) AS stations
FROM s GROUP BY user_id, sid
"""

USER_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS requests, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT {sql_code('code')}) AS stations,
       count(*) FILTER (WHERE category = 'NOTAM') AS notam, count(*) FILTER (WHERE category = 'METAR') AS metar,
       count(*) FILTER (WHERE status <> 'ok') AS rejected
FROM {VALIDATED_TIMES_SQL} GROUP BY user_id
"""

TOP_REQUESTED_STATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, icao) AS INTEGER) AS rank, icao, count(*) AS requests
FROM {VALIDATED_TIMES_SQL} WHERE status = 'ok' GROUP BY icao ORDER BY rank LIMIT 10
"""

_SQL_LISTED = f"""(SELECT DISTINCT {sql_code('icao')} AS icao FROM stations
  WHERE {sql_code('icao')} <> '' AND {sql_strip('airport_name')} <> '')"""

UNKNOWN_STATION_REQUESTS_SQL = f"""
SELECT icao, count(*) AS requests, count(DISTINCT user_id) AS users
FROM {VALIDATED_TIMES_SQL} WHERE status = 'ok' AND icao NOT IN (SELECT icao FROM {_SQL_LISTED})
GROUP BY icao
"""

REQUEST_LOG_SQL = f"""
SELECT coalesce(first_name, '') AS "Name", coalesce(last_name, '') AS "Family", user_id AS "UserID",
       coalesce(username, '') AS "Username", coalesce(phone, '') AS "Phone",
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS "DateTime", category AS "MessageType", icao AS "Airport"
FROM {VALIDATED_TIMES_SQL} WHERE status = 'ok'
"""

STATION_NOTICES_SQL = f"""
SELECT * REPLACE ({sql_code('icao')} AS icao) FROM notice_store
WHERE {sql_code('icao')} IN (SELECT {sql_code('code')} FROM requests)
"""
