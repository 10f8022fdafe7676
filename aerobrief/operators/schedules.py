"""When notices are really in force: their daily and weekly schedules, and closures that follow from them.

A schedule such as ``MON-FRI 0700-1700`` limits a notice to some hours within
its validity. It names days and a time from and to, in UTC; a second time that
isn't later than the first one belongs to the next day. ``DAILY`` and ``H24``
name every day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerobrief.functions.instants import wall_micros
from aerobrief.functions.text import SQL_WS, WS, has_text, sql_strip, strip_ws
from aerobrief.functions.validity import sql_validity_end
from aerobrief.operators.notices import COLLAPSED_STORE_SQL, dated_notices
from aerobrief.operators.reports import subject_and_condition

WEEKDAYS = "MONTUEWEDTHUFRISATSUN"
_DAY = "(?:MON|TUE|WED|THU|FRI|SAT|SUN)"
_DAYS = f"(?:DAILY|H24|{_DAY}(?:-{_DAY})?(?:{WS}+{_DAY}(?:-{_DAY})?)*)"
_TIME = "(?:[01][0-9]|2[0-3])[0-5][0-9]"
SCHEDULE = rf"\A({_DAYS}){WS}+({_TIME})-({_TIME})\z"
CLOSED = "LC"


def _weekdays(days: Column) -> Column:
    """The numbers, Monday 0 to Sunday 6, that a list of days and ranges of days names."""
    def number(day: Column) -> Column:
        return F.floor(F.position(day, F.lit(WEEKDAYS)) / 3).cast("int")

    def named(part: Column) -> Column:
        first, last = number(F.substring(part, 1, 3)), number(F.substring(part, -3, 3))
        return F.transform(F.sequence(first, first + F.pmod(last - first, F.lit(7))), lambda i: i % 7)

    every = F.sequence(F.lit(0), F.lit(6))
    return F.when(days.isin("DAILY", "H24"), every).otherwise(F.flatten(F.transform(F.split(days, f"{WS}+"), named)))


def active_hours(store: DataFrame, start: str, end: str) -> DataFrame:
    """The intervals within ``start`` to ``end`` in which each stored notice is in force.

    ``schedule_status`` is ``read`` where a schedule was followed, ``none`` where
    there is none, and ``unreadable`` where it is written in another way. The
    last two count as in force throughout their validity. Intervals of one notice
    never overlap. Only the days on which a notice can be in force are spelled out.
    """
    first, last = (F.lit(t).cast("timestamp_ntz") for t in (start, end))
    notices = dated_notices(store)
    notices = notices.select(
        "icao", "notam_no", "q_code", F.upper(strip_ws(F.col("schedule"))).alias("_s"),
        F.greatest("from_ts", first).alias("_from"), F.least("to_ts", last).alias("_to")).where("_from < _to")
    part = lambda i: F.regexp_extract("_s", SCHEDULE, i)
    status = F.when(~has_text(F.col("_s")) | (F.col("_s") == "H24"), "none").when(F.col("_s").rlike(SCHEDULE), "read").otherwise("unreadable")
    notices = notices.withColumns({"schedule_status": status, "_days": _weekdays(part(1)), "_begin": part(2), "_end": part(3)})

    # The day before the first one counts too, as its hours may pass midnight.
    day = F.explode(F.sequence(F.date_sub(F.to_date("_from"), 1), F.to_date("_to"))).alias("_day")
    days = notices.where("schedule_status = 'read'").select("*", day).where(F.array_contains("_days", F.weekday("_day")))
    minutes = lambda t: F.substring(t, 1, 2).cast("int") * 60 + F.substring(t, 3, 2).cast("int")
    begin, stop = minutes(F.col("_begin")), minutes(F.col("_end"))
    at = lambda m: F.timestamp_add("MINUTE", m, F.col("_day").cast("timestamp_ntz"))
    read = days.withColumns({
        "starts_at": F.greatest(at(begin), "_from"), "ends_at": F.least(at(stop + F.when(stop <= begin, 1440).otherwise(0)), "_to")})
    whole = notices.where("schedule_status != 'read'").withColumns({"starts_at": F.col("_from"), "ends_at": F.col("_to")})
    columns = ["icao", "notam_no", "starts_at", "ends_at", "schedule_status", "q_code"]
    return read.where("starts_at < ends_at").select(*columns).unionByName(whole.select(*columns))


def notice_active_hours(store: DataFrame, start: str, end: str) -> DataFrame:
    """``active_hours`` without the qualifier code."""
    return active_hours(store, start, end).drop("q_code")


def _stretches(intervals: DataFrame, key: list[str]) -> DataFrame:
    """Join intervals (``s`` to ``e``) of equal ``key`` that overlap or touch."""
    before = Window.partitionBy(*key).orderBy("s", "e")
    reached = F.max("e").over(before.rowsBetween(Window.unboundedPreceding, -1))
    marked = intervals.withColumn("_new", F.when(F.col("s") <= reached, 0).otherwise(1))
    numbered = marked.withColumn("_stretch", F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*key, "_stretch").agg(F.min("s").alias("s"), F.max("e").alias("e")).drop("_stretch")


def facility_closures(store: DataFrame, start: str, end: str) -> DataFrame:
    """How long each station's facilities were closed, counting time that several notices cover once.

    ``subject`` holds the facility's two letters in the qualifier code. Intervals
    are cut at midnight and joined within each day first, where those with the
    same start fall together before the shuffle. So a station with any number
    of notices brings few rows for each day to the task that joins its days.
    """
    subject, condition = subject_and_condition(F.col("q_code"))
    closed = active_hours(store, start, end).where(condition == CLOSED).select("icao", subject, "notam_no", "starts_at", "ends_at")
    notices = closed.groupBy("icao", "subject").agg(F.count_distinct(F.struct("notam_no")).alias("notices"))
    day_length = 86_400_000_000
    s, e = wall_micros(F.col("starts_at")), wall_micros(F.col("ends_at"))
    days = closed.select("icao", "subject", s.alias("s"), e.alias("e")).select(
        "*", F.explode(F.sequence(F.floor(F.col("s") / day_length), F.floor((F.col("e") - 1) / day_length))).alias("day"))
    pieces = days.select("icao", "subject", "day", F.greatest("s", F.col("day") * day_length).alias("s"),
                         F.least("e", (F.col("day") + 1) * day_length).alias("e"))
    pieces = pieces.groupBy("icao", "subject", "day", "s").agg(F.max("e").alias("e"))
    stretches = _stretches(_stretches(pieces, ["icao", "subject", "day"]).drop("day"), ["icao", "subject"])
    minutes = lambda micros: F.floor(micros / 60_000_000).cast("long")
    length = F.col("e") - F.col("s")
    times = stretches.groupBy("icao", "subject").agg(
        minutes(F.sum(length)).alias("closed_minutes"), F.count("*").alias("stretches"), minutes(F.max(length)).alias("longest_minutes"))
    same = notices["icao"].eqNullSafe(times["icao"]) & (notices["subject"] == times["subject"])
    return notices.join(times, same).select(notices["icao"], notices["subject"], "notices", "closed_minutes", "stretches", "longest_minutes")


# Result statements (DuckDB, over the tables as views) stating what the jobs above return for 2024.
_FROM_KIND, _FROM_TS = sql_validity_end("valid_from")
_TO_KIND, _TO_TS = sql_validity_end("valid_to")
DATED_NOTICES_SQL = f"""
SELECT *, {_FROM_TS} AS from_ts, {_TO_TS} AS to_ts FROM ({COLLAPSED_STORE_SQL})
WHERE {_FROM_KIND} IN ('ok', 'permanent') AND {_TO_KIND} IN ('ok', 'permanent')
"""
_SQL_SCHEDULE = SCHEDULE.replace(WS, SQL_WS).replace(r"\A", "^").replace(r"\z", "$")

_ACTIVE_HOURS_SQL = f"""
WITH n AS (
  SELECT icao, notam_no, q_code, s, greatest(from_ts, TIMESTAMP '2024-01-01') AS f, least(to_ts, TIMESTAMP '2025-01-01') AS t,
         CASE WHEN coalesce(s, '') IN ('', 'H24') THEN 'none' WHEN regexp_matches(s, '{_SQL_SCHEDULE}') THEN 'read' ELSE 'unreadable' END AS status
  FROM (SELECT *, upper({sql_strip('schedule')}) AS s FROM ({DATED_NOTICES_SQL}))),
d AS (
  SELECT *, regexp_extract(s, '{_SQL_SCHEDULE}', 1) AS days, regexp_extract(s, '{_SQL_SCHEDULE}', 2) AS b, regexp_extract(s, '{_SQL_SCHEDULE}', 3) AS e
  FROM n WHERE status = 'read' AND f < t),
w AS (
  SELECT d.*, day, day + to_minutes(CAST(b[1:2] AS INT) * 60 + CAST(b[3:4] AS INT)) AS begins,
         day + to_minutes(CAST(e[1:2] AS INT) * 60 + CAST(e[3:4] AS INT)) AS stops
  FROM d, (SELECT unnest(range(TIMESTAMP '2023-12-31', TIMESTAMP '2025-01-02', INTERVAL 1 DAY)) AS day)
  WHERE days IN ('DAILY', 'H24') OR len(list_filter(regexp_split_to_array(days, '{SQL_WS}+'), lambda p:
    (isodow(day) - 1 - (strpos('{WEEKDAYS}', p[1:3]) - 1) // 3 + 7) % 7 <= ((strpos('{WEEKDAYS}', p[-3:]) - strpos('{WEEKDAYS}', p[1:3])) // 3 + 7) % 7)) > 0)
SELECT icao, notam_no, greatest(begins, f) AS starts_at, least(CASE WHEN stops > begins THEN stops ELSE stops + INTERVAL 1 DAY END, t) AS ends_at,
       status AS schedule_status, q_code
FROM w WHERE greatest(begins, f) < least(CASE WHEN stops > begins THEN stops ELSE stops + INTERVAL 1 DAY END, t)
UNION ALL SELECT icao, notam_no, f, t, status, q_code FROM n WHERE status <> 'read' AND f < t
"""
ACTIVE_HOURS_SQL = f"SELECT * EXCLUDE (q_code) FROM ({_ACTIVE_HOURS_SQL})"

# A stretch starts where no closure of the facility that began earlier still lasts.
FACILITY_CLOSURES_SQL = f"""
WITH c AS (
  SELECT icao, notam_no, split_part(q_code, '/', 2)[2:3] AS subject, epoch_us(starts_at) AS s, epoch_us(ends_at) AS e
  FROM ({_ACTIVE_HOURS_SQL}) WHERE regexp_full_match(split_part(q_code, '/', 2), 'Q[A-Z]{{2}}LC')),
m AS (SELECT *, max(e) OVER (PARTITION BY icao, subject ORDER BY s, e, notam_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM c),
k AS (SELECT *, count(*) FILTER (WHERE reached IS NULL OR s > reached) OVER (PARTITION BY icao, subject ORDER BY s, e, notam_no ROWS UNBOUNDED PRECEDING) AS k FROM m),
g AS (SELECT icao, subject, max(e) - min(s) AS length FROM k GROUP BY icao, subject, k)
SELECT icao, subject, (SELECT count(DISTINCT coalesce(notam_no, '')) FROM c WHERE c.icao IS NOT DISTINCT FROM g.icao AND c.subject = g.subject) AS notices,
       CAST(sum(length) // 60000000 AS BIGINT) AS closed_minutes, count(*) AS stretches, max(length) // 60000000 AS longest_minutes
FROM g GROUP BY icao, subject
"""
