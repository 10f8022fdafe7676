"""Weather jobs: decoding report lines and per-station weather summaries.

Per-station results use aggregates that combine partially before the
shuffle (``max_by``, ``min``/``max``/``avg``, ``percentile_approx``), so a
station holding a large share of all reports costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerobrief.functions.instants import time_slot, wall_micros
from aerobrief.functions.metar import observation_columns
from aerobrief.functions.text import SQL_WS

GUST_ALERT_KNOTS = 35
GAP_MINUTES = 180


def decode_observations(reports: DataFrame, keep: tuple[str, ...] = ("report_id",)) -> DataFrame:
    """Decode each report line (column ``raw``) into the 20 observation fields.

    Columns named in ``keep`` are carried in front. One row per input row;
    a null line gives nulls. No shuffle and no Python worker.
    """
    return reports.select(*keep, *observation_columns(F.col("raw")))


def distinct_observations(reports: DataFrame) -> DataFrame:
    """Decoded observations, one per report_id, with ``fetched_at``.

    Repeated deliveries of a report are identical rows, so whole-row
    ``distinct`` is exact; it is a hash aggregate that combines map-side
    before its shuffle.
    """
    once = reports.distinct()
    return decode_observations(once, keep=("report_id", "fetched_at"))


def station_observations(reports: DataFrame) -> DataFrame:
    """Distinct observations that decoded a station code."""
    return distinct_observations(reports).where(F.col("icao").isNotNull())


def latest_observation_per_station(reports: DataFrame) -> DataFrame:
    """Each decoded station's newest observation (ties: greatest report_id)."""
    fields = ["report_id", "fetched_at", "temp", "dew", "wind_dir", "wind_speed",
              "wind_gust", "vis", "pressure_hpa", "raw_metar"]
    newest = F.max_by(F.struct(*fields), F.struct("fetched_at", "report_id"))
    return (
        station_observations(reports)
        .groupBy("icao")
        .agg(newest.alias("o"))
        .select("icao", *[F.col(f"o.{f}").alias(f) for f in fields])
    )


def weather_anomalies(reports: DataFrame, least_peers: int = 10, spreads: float = 5.0) -> DataFrame:
    """Every temperature, wind speed and pressure beside what its station usually reports at that hour of the day.

    ``baseline`` is the median of the station's values in the same hour of the
    day, and ``spread`` the median of their distances from it. Both hold up
    against the odd wrong value. Values are counted before medians are taken, so
    a station with any number of reports gives at most a few thousand rows each hour.
    """
    values = {"temp": F.col("temp"), "wind_speed": F.col("wind_speed"), "pressure": F.round(F.col("pressure_inch") * 100)}
    element = F.explode(F.array(*[F.struct(F.lit(name).alias("element"), v.cast("double").alias("value")) for name, v in values.items()]))
    measured = station_observations(reports).select("report_id", "icao", "fetched_at", F.hour("fetched_at").alias("_hour"), element.alias("_e")).select(
        "report_id", "_e.element", "icao", "fetched_at", "_e.value", "_hour").where("value IS NOT NULL")
    peers = ["icao", "_hour", "element"]
    counts = measured.groupBy(*peers, "value").agg(F.count("*").alias("_n"))
    usual = counts.groupBy(*peers).agg(F.percentile("value", 0.5, F.col("_n")).alias("baseline"), F.sum("_n").alias("_peers"))
    distance = F.abs(F.col("value") - F.col("baseline"))
    spread = counts.join(usual, peers).groupBy(*peers, "baseline", "_peers").agg(F.percentile(distance, 0.5, F.col("_n")).alias("spread"))
    odd = (F.col("_peers") >= least_peers) & (distance > spreads * F.col("spread"))
    return measured.join(spread, peers).select("report_id", "element", "icao", "fetched_at", "value", "baseline", "spread", odd.alias("anomaly"))


def observation_station_stats(reports: DataFrame) -> DataFrame:
    """Per decoded station: report count and temperature, wind and humidity statistics."""
    return station_observations(reports).groupBy("icao").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.avg("temp").alias("avg_temp"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.max("wind_gust").alias("max_gust"),
        F.avg("humidity").alias("avg_humidity"),
    )


def weather_phenomena_frequency(reports: DataFrame) -> DataFrame:
    """Per station and phenomenon code: entries and reports carrying it."""
    hits = station_observations(reports).select(
        "icao", "report_id", F.explode(F.split(F.col("wx_phenomena"), ", ")).alias("phenomenon"),
    )
    per_report = hits.groupBy("icao", "phenomenon", "report_id").agg(F.count(F.lit(1)).alias("n"))
    return per_report.groupBy("icao", "phenomenon").agg(
        F.sum("n").alias("hits"),
        F.count(F.lit(1)).alias("reports"),
    )


def wind_gust_alerts(reports: DataFrame, threshold: int = GUST_ALERT_KNOTS) -> DataFrame:
    """Observations with a gust at or above ``threshold`` knots."""
    return (
        distinct_observations(reports)
        .where(F.col("wind_gust") >= threshold)
        .select("report_id", "icao", "fetched_at", "wind_dir", "wind_speed", "wind_gust")
    )


def observation_gaps(reports: DataFrame, minutes: int = GAP_MINUTES) -> DataFrame:
    """Periods longer than ``minutes`` in which a station sent no decodable report.

    Reports in one slot of ``minutes`` are never that far apart, so only the first
    and last time of every station and slot are put in order, however many
    reports a station sends.
    """
    slots = station_observations(reports).where(F.col("fetched_at").isNotNull()).groupBy(
        "icao", time_slot(F.col("fetched_at"), minutes).alias("_slot"),
    ).agg(F.min("fetched_at").alias("gap_end"), F.max("fetched_at").alias("_last"))
    before = F.lag("_last").over(Window.partitionBy("icao").orderBy("_slot"))
    micros = wall_micros(F.col("gap_end")) - wall_micros(F.col("gap_start"))
    return (
        slots.select("icao", before.alias("gap_start"), "gap_end")
        .where(micros > minutes * 60_000_000)
        .select("icao", "gap_start", "gap_end", F.floor(micros / 60_000_000).cast("long").alias("gap_minutes"))
    )


def approx_temperature_quantiles(reports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per station: non-null temperature count and approximate p50 and p90.

    ``percentile_approx`` keeps a mergeable sketch per station, so the
    estimate is built partially on every executor; the rank error is at most
    1/``accuracy`` of the station's count.
    """
    q = F.percentile_approx("temp", [0.5, 0.9], accuracy)
    return (
        station_observations(reports)
        .where(F.col("temp").isNotNull())
        .groupBy("icao")
        .agg(F.count("temp").alias("reports"), q.alias("_q"))
        .select("icao", "reports", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


# Result statements (DuckDB, over the tables as views) stating what the
# jobs above return; the tests compare each job with its statement.
def _sql_int(pattern: str, group: int = 1) -> str:
    return f"TRY_CAST(nullif(regexp_extract(raw, '{pattern}', {group}), '') AS INTEGER)"


_TEMP = "TRY_CAST(replace(nullif(regexp_extract(raw, '(M?[0-9]{2})/(M?[0-9]{2})', %d), ''), 'M', '-') AS INTEGER)"
_VAPOUR = "(6.112 * pow(2.71828, (17.67 * {t}) / ({t} + 243.5)))"
_WX = "([+-])?(RA|SN|FG|BR|TS|HZ|DZ)"
_CLOUDS = "regexp_extract_all(raw, '((?:FEW|SCT|BKN|OVC)[0-9]{3})', 1)"

OBSERVATION_SQL_COLUMNS = f"""
  nullif(regexp_extract(raw, '^METAR{SQL_WS}([A-Z]{{4}})', 1), '') AS icao,
  nullif(regexp_extract(raw, '{SQL_WS}([0-9]{{6}})Z', 1), '') AS day_time,
  {_sql_int('([0-9]{3})([0-9]{2})(?:G([0-9]{2}))?KT', 1)} AS wind_dir,
  {_sql_int('([0-9]{3})([0-9]{2})(?:G([0-9]{2}))?KT', 2)} AS wind_speed,
  {_sql_int('([0-9]{3})([0-9]{2})(?:G([0-9]{2}))?KT', 3)} AS wind_gust,
  nullif(regexp_extract(raw, '([0-9]{{3}}V[0-9]{{3}})', 1), '') AS wind_var,
  {_sql_int('([0-9]{1,4})SM')} * 1609 AS vis,
  {_CLOUDS}[1] AS cloud1, {_CLOUDS}[2] AS cloud2, {_CLOUDS}[3] AS cloud3, {_CLOUDS}[4] AS cloud4,
  {_TEMP % 1} AS temp,
  {_TEMP % 2} AS dew,
  CASE WHEN {_TEMP % 1} <> 0 AND {_TEMP % 2} <> 0
       THEN round(100 * {_VAPOUR.format(t=_TEMP % 2)} / {_VAPOUR.format(t=_TEMP % 1)}, 1) END AS humidity,
  round({_sql_int('A([0-9]{4})')} / 100 * 33.8639, 1) AS pressure_hpa,
  {_sql_int('A([0-9]{4})')} / 100 AS pressure_inch,
  CASE WHEN len(regexp_extract_all(raw, '{_WX}', 2)) > 0
       THEN array_to_string(regexp_extract_all(raw, '{_WX}', 2), ', ') END AS wx_phenomena,
  nullif(regexp_extract(raw, '{_WX}', 1), '') AS intensity,
  nullif(regexp_extract(raw, 'RMK{SQL_WS}(.+)$', 1), '') AS remarks,
  raw AS raw_metar
"""

DECODED_OBSERVATIONS_SQL = f"SELECT report_id, {OBSERVATION_SQL_COLUMNS} FROM weather_reports"

STATION_OBSERVATIONS_SQL = f"""(SELECT * FROM (SELECT report_id, fetched_at, {OBSERVATION_SQL_COLUMNS}
  FROM (SELECT DISTINCT ON (report_id) * FROM weather_reports)) WHERE icao IS NOT NULL)"""

LATEST_OBSERVATION_SQL = f"""
SELECT icao, report_id, fetched_at, temp, dew, wind_dir, wind_speed, wind_gust, vis, pressure_hpa, raw_metar
FROM (SELECT *, row_number() OVER (PARTITION BY icao ORDER BY fetched_at DESC, report_id DESC) AS rn
      FROM {STATION_OBSERVATIONS_SQL}) WHERE rn = 1
"""

WEATHER_ANOMALIES_SQL = f"""
WITH o AS (SELECT * FROM {STATION_OBSERVATIONS_SQL}),
v AS (
  SELECT report_id, 'temp' AS element, icao, fetched_at, CAST(temp AS DOUBLE) AS value FROM o
  UNION ALL SELECT report_id, 'wind_speed', icao, fetched_at, wind_speed FROM o
  UNION ALL SELECT report_id, 'pressure', icao, fetched_at, round(pressure_inch * 100) FROM o),
b AS (
  SELECT *, median(value) OVER w AS baseline, count(*) OVER w AS peers FROM v WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY icao, element, hour(fetched_at))),
s AS (SELECT *, median(abs(value - baseline)) OVER (PARTITION BY icao, element, hour(fetched_at)) AS spread FROM b)
SELECT report_id, element, icao, fetched_at, value, baseline, spread, peers >= 10 AND abs(value - baseline) > 5 * spread AS anomaly FROM s
"""

OBSERVATION_STATION_STATS_SQL = f"""
SELECT icao, count(*) AS reports, min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS avg_temp,
       max(wind_speed) AS max_wind_speed, max(wind_gust) AS max_gust, avg(humidity) AS avg_humidity
FROM {STATION_OBSERVATIONS_SQL} GROUP BY icao
"""

PHENOMENA_FREQUENCY_SQL = f"""
SELECT icao, phenomenon, count(*) AS hits, count(DISTINCT report_id) AS reports
FROM (SELECT icao, report_id, unnest(string_split(wx_phenomena, ', ')) AS phenomenon
      FROM {STATION_OBSERVATIONS_SQL} WHERE wx_phenomena IS NOT NULL)
GROUP BY ALL
"""

GUST_ALERTS_SQL = f"""
SELECT report_id, icao, fetched_at, wind_dir, wind_speed, wind_gust
FROM (SELECT report_id, fetched_at, {OBSERVATION_SQL_COLUMNS}
      FROM (SELECT DISTINCT ON (report_id) * FROM weather_reports))
WHERE wind_gust >= 35
"""

OBSERVATION_GAPS_SQL = f"""
SELECT icao, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS gap_minutes
FROM (SELECT icao, lag(fetched_at) OVER (PARTITION BY icao ORDER BY fetched_at) AS gap_start,
             fetched_at AS gap_end
      FROM (SELECT DISTINCT icao, fetched_at FROM {STATION_OBSERVATIONS_SQL}))
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 10800000000
"""
