"""Ready-to-run jobs over a folder of collected tables.

Each job takes a SparkSession and ``root``, the folder holding one
``<table>.parquet`` per table (stations, glossary, providers, payloads,
weather_reports, notice_snapshots, notice_store, summary_results,
requests), and returns a DataFrame. Jobs that must write first (exports,
store versions, the request log) write to a new folder under the shared
``spark.checkpoint.dir`` and return what they read back. Jobs that also count
or set aside rows log the counts, and take ``out``, the folder for those rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerobrief import schemas
from aerobrief.functions.text import normalise_code
from aerobrief.operators import (
    abbreviations, airspace, audience, briefings, enrich, follow_up, forecasts, notices, payloads, reports, requests, schedules, search, text_edits,
    weather, weather_archive,
)
from aerobrief.session import fresh_dir, saved
from aerobrief.sinks import csv as csv_sink
from aerobrief.sinks import files
from aerobrief.sinks import store as store_sink
from aerobrief.sources import landed, tables
from aerobrief.streaming import jobs as streams

log = logging.getLogger(__name__)

# The instant at which notice status is reported by the status job.
STATUS_INSTANT = "2024-07-01 00:00:00"
# The year that reports on schedules and closures cover.
REPORT_YEAR = ("2024-01-01", "2025-01-01")
# Searches that people ask most.
SEARCHES = ("RWY CLSD WIP", "crane obst lgtd", "ILS not avbl", "bird activity", "parachute FL100")
# Local time offset of the briefings, in hours (Iran Standard Time, no DST).
LOCAL_OFFSET_HOURS = 3.5


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.read_table(spark, root, name)


def _store(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "notice_store", missing_ok=True)


def _merged(spark: SparkSession, root: str) -> DataFrame:
    return notices.merge_notices(_store(spark, root), _read(spark, root, "notice_snapshots"))


def _notice_records(spark: SparkSession, root: str) -> DataFrame:
    return payloads.extract_notice_records(_read(spark, root, "payloads"))


# Sources ---------------------------------------------------------------

def read_airports(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_airports(spark, root)


def read_glossary(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_glossary(spark, root)


def read_notices(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_notices(spark, root)


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "payloads")


def collection_manifest(spark: SparkSession, root: str) -> DataFrame:
    return payloads.collection_manifest(_read(spark, root, "stations"), _read(spark, root, "providers"))


# Filters ---------------------------------------------------------------

def usable_payloads(spark: SparkSession, root: str, rejects: Observation | None = None) -> DataFrame:
    """Usable responses. ``rejects`` holds the number of others by reason once the result was computed."""
    return payloads.usable_payloads(_read(spark, root, "payloads"), rejects or Observation())


def pending_summaries(spark: SparkSession, root: str, pending: Observation | None = None) -> DataFrame:
    """Notices without a summary. ``pending`` holds their number once the result was computed."""
    return enrich.pending_summaries(_store(spark, root), pending or Observation())


def station_notices(spark: SparkSession, root: str) -> DataFrame:
    asked = _read(spark, root, "requests").select(normalise_code(F.col("code")).alias("icao")).distinct()
    store = _store(spark, root).withColumn("icao", normalise_code(F.col("icao")))
    return store.join(asked, "icao", "left_semi").select(*schemas.NOTICE_COLUMNS)


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.validate_requests(_read(spark, root, "requests"))


# Extraction and decoding -------------------------------------------------

def extract_table_records(spark: SparkSession, root: str) -> DataFrame:
    return payloads.extract_table_records(_read(spark, root, "payloads"))


def extract_section_records(spark: SparkSession, root: str) -> DataFrame:
    return payloads.extract_section_records(_read(spark, root, "payloads"))


def extract_last_line(spark: SparkSession, root: str) -> DataFrame:
    return payloads.extract_last_line(_read(spark, root, "payloads"))


def extract_json_reports(spark: SparkSession, root: str) -> DataFrame:
    return payloads.extract_json_reports(_read(spark, root, "payloads"))


def decode_notices(spark: SparkSession, root: str) -> DataFrame:
    return notices.decode_notices(_notice_records(spark, root))


def decode_observations(spark: SparkSession, root: str) -> DataFrame:
    return weather.decode_observations(tables.spread(_read(spark, root, "weather_reports")))


def localize_validity(spark: SparkSession, root: str) -> DataFrame:
    return notices.localize_validity(_store(spark, root), LOCAL_OFFSET_HOURS)


# Feeds, merge and order ----------------------------------------------------

def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    return notices.union_feeds(
        notices.store_rows(_store(spark, root)), notices.feed_rows(_read(spark, root, "notice_snapshots"))
    )


def deduplicate_notices(spark: SparkSession, root: str) -> DataFrame:
    return notices.deduplicate_notices(_read(spark, root, "notice_snapshots"))


def order_notices(spark: SparkSession, root: str) -> DataFrame:
    return notices.order_notices(_merged(spark, root))


def merge_notice_store(spark: SparkSession, root: str) -> DataFrame:
    """Merge both feeds into yesterday's store and publish it as a new version."""
    target = fresh_dir(spark, "notice-store")
    store_sink.publish_store(_merged(spark, root), target)
    return store_sink.read_store(spark, target)


def replay_merge_history(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the store by merging every snapshot into it in fetch order."""
    return notices.replay_merges(_store(spark, root), _read(spark, root, "notice_snapshots"))


def notice_changes(spark: SparkSession, root: str) -> DataFrame:
    return reports.notice_changes(_store(spark, root), _merged(spark, root))


def publish_store(spark: SparkSession, root: str) -> DataFrame:
    target = fresh_dir(spark, "notice-store")
    store_sink.publish_store(_merged(spark, root), target)
    return store_sink.read_store(spark, target)


def export_notices(spark: SparkSession, root: str) -> DataFrame:
    path = fresh_dir(spark, "notices-csv")
    csv_sink.export_notices(_merged(spark, root), path)
    return csv_sink.read_notice_csv(spark, path)


# Enrichment ----------------------------------------------------------------

def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    return enrich.build_prompts(_store(spark, root), tables.read_glossary(spark, root))


def apply_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Fill pending summaries from the finished run and publish the new store."""
    updated = enrich.apply_summaries(_store(spark, root), _read(spark, root, "summary_results"))
    target = fresh_dir(spark, "notice-store")
    store_sink.publish_store(updated, target)
    return store_sink.read_store(spark, target)


def reuse_known_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Fill pending summaries from notices with the same text and publish the new store."""
    filled, target = Observation(), fresh_dir(spark, "notice-store")
    store_sink.publish_store(enrich.reuse_known_summaries(_store(spark, root), filled), target)
    log.info("filled %d pending summaries from known ones", filled.get["filled"])
    return store_sink.read_store(spark, target)


def summary_reuse_savings(spark: SparkSession, root: str) -> DataFrame:
    """Model calls that each day's new notices need, without and with the reuse of known summaries."""
    return enrich.summary_reuse_savings(_read(spark, root, "notice_snapshots"), _store(spark, root))


def expand_abbreviations(spark: SparkSession, root: str) -> DataFrame:
    """Stored notices with the glossary's abbreviations spelled out."""
    return abbreviations.expand_abbreviations(_store(spark, root), tables.read_glossary(spark, root))


def pending_texts(spark: SparkSession, root: str) -> DataFrame:
    return enrich.pending_texts(_store(spark, root))


def glossary_term_hits(spark: SparkSession, root: str) -> DataFrame:
    return enrich.glossary_term_hits(_store(spark, root), tables.read_glossary(spark, root))


# Notice reports --------------------------------------------------------------

def notice_status_at(spark: SparkSession, root: str) -> DataFrame:
    return notices.notice_status_at(_store(spark, root), STATUS_INSTANT)


def notice_active_hours(spark: SparkSession, root: str) -> DataFrame:
    """The intervals of the report year in which each stored notice is in force, by its schedule."""
    return schedules.notice_active_hours(_store(spark, root), *REPORT_YEAR)


def facility_closures(spark: SparkSession, root: str) -> DataFrame:
    """How long each station's facilities were closed in the report year."""
    return schedules.facility_closures(_store(spark, root), *REPORT_YEAR)


def overlapping_notice_areas(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of notices of different stations that concern the same airspace at the same time."""
    return airspace.overlapping_notice_areas(_store(spark, root))


def search_notices(spark: SparkSession, root: str, searches: tuple[str, ...] = SEARCHES) -> DataFrame:
    """Index the stored notices and answer the searches from the saved index."""
    index = fresh_dir(spark, "notice-index")
    search.add_to_index(notices.merge_notices(_store(spark, root)), index)
    return search.search_index(spark, index, list(searches))


def notice_expiry_report(spark: SparkSession, root: str) -> DataFrame:
    """Per station: notices by status at the report instant and those ending within a day."""
    return reports.notice_expiry_report(_store(spark, root), STATUS_INSTANT)


def notice_text_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Each notice's distinct texts across the snapshots, numbered by first fetch."""
    return reports.notice_text_revisions(_read(spark, root, "notice_snapshots"))


def notice_text_edits(spark: SparkSession, root: str) -> DataFrame:
    """Word by word, what each revision of a notice's text changed."""
    return text_edits.notice_text_edits(_read(spark, root, "notice_snapshots"))


def active_notices_at_observations(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct weather observation: its station's stored notices active when it was fetched."""
    return reports.active_notices_at_observations(_store(spark, root), _read(spark, root, "weather_reports"))


def provider_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per provider and station: runs of consecutive unusable fetches and the longest one."""
    return reports.provider_failure_streaks(_read(spark, root, "payloads"))


def station_notice_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.station_notice_counts(_store(spark, root))


def feed_overlap(spark: SparkSession, root: str) -> DataFrame:
    return reports.feed_overlap(_read(spark, root, "notice_snapshots"))


def notice_validity_durations(spark: SparkSession, root: str) -> DataFrame:
    return reports.notice_validity_durations(_store(spark, root))


def qcode_subject_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.qcode_subject_counts(_store(spark, root))


def notice_replacements(spark: SparkSession, root: str) -> DataFrame:
    return reports.notice_replacements(_notice_records(spark, root))


def stations_without_notices(spark: SparkSession, root: str) -> DataFrame:
    return reports.stations_without_notices(tables.read_airports(spark, root), _store(spark, root))


def quarantine_bad_notices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Label snapshot rows, and write them whole to ``<out>/quarantined=false`` and ``=true``."""
    out = out or fresh_dir(spark, "checked-notices")
    checked = reports.quarantine_reason(_read(spark, root, "notice_snapshots"))
    checked.withColumn("quarantined", F.col("reason").isNotNull()).write.partitionBy("quarantined").parquet(out)
    return reports.quarantine_labels(spark.read.parquet(out))


def withdrawn_notices(spark: SparkSession, root: str) -> DataFrame:
    """Stored notices that the providers' current pages no longer list."""
    decoded = notices.decode_notices(_notice_records(spark, root), carry=("provider", "fetched_at"))
    return follow_up.withdrawn_notices(_read(spark, root, "payloads"), decoded, _store(spark, root))


def replacement_chains(spark: SparkSession, root: str) -> DataFrame:
    """The last notice of every chain of replacements, and which replaced ones are still stored."""
    return follow_up.replacement_chains(notice_replacements(spark, root), _store(spark, root))


def retire_notices(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish the store under ``store`` without the notices that no longer apply, and archive those.

    Returns all notices, each with the reason for which it was retired, or null.
    """
    store = store or fresh_dir(spark, "notice-store")
    pages = _read(spark, root, "payloads")
    merged = saved(notices.merge_notices(_store(spark, root)), "merged-notices")
    records = saved(_notice_records(spark, root), "notice-records")
    chains = follow_up.replacement_chains(reports.notice_replacements(records), merged)
    withdrawn = follow_up.withdrawn_notices(pages, notices.decode_notices(records, carry=("provider", "fetched_at")), merged)
    labelled = saved(follow_up.retirement_reasons(merged, pages, chains, withdrawn), "retirement-reasons")
    gone = labelled.where("reason IS NOT NULL")
    store_sink.publish_store(labelled.where("reason IS NULL"), store, retired=gone)
    log.info("retired notices: %s", {r["reason"]: r["count"] for r in gone.groupBy("reason").count().collect()})
    return labelled


def outdated_user_briefings(spark: SparkSession, root: str) -> DataFrame:
    """Users whose last notice briefing for a station misses notices added or revised since."""
    return follow_up.outdated_user_briefings(_read(spark, root, "requests"), _read(spark, root, "notice_snapshots"))


def airport_list_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return reports.airport_list_conflicts(
        tables.read_table(spark, root, "stations", missing_ok=True), tables.read_airports(spark, root)
    )


# Collection health -------------------------------------------------------------

def provider_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    return reports.provider_fetch_health(_read(spark, root, "payloads"))


def payload_decode_yield(spark: SparkSession, root: str) -> DataFrame:
    p = _read(spark, root, "payloads")
    records = _notice_records(spark, root)
    decoded = notices.decode_notices(records, carry=("provider",))
    return reports.payload_decode_yield(payloads.usable_payloads(p), decoded, list(payloads.NOTICE_PROVIDERS))


def ingest_feed(spark: SparkSession, root: str, provider: str, out: str | None = None) -> DataFrame:
    """Extract and decode one notice provider's pages into its snapshot CSV at ``out``.

    The rows returned are the CSV's, next to the page and place they came from.
    """
    out = out or fresh_dir(spark, f"{provider}-snapshot")
    rejects = Observation()
    usable = payloads.usable_payloads(_read(spark, root, "payloads").where(F.col("provider") == provider), rejects)
    extract = payloads.extract_table_records if provider == payloads.NOTICE_TABLE else payloads.extract_section_records
    decoded = saved(notices.decode_notices(extract(usable), carry=("fetched_at",)), f"{provider}-decoded")
    log.info("%s: rejected responses %s", provider, rejects.get)
    csv_sink.export_notices(decoded, out)
    # Rows with equal cells are interchangeable, so each one is found by its cells. Their digest is long
    # enough for no two different rows to share it, and leaves out empty cells, which are read back as null.
    cells = F.sha2(F.to_json(F.struct(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in schemas.NOTICE_COLUMNS])), 256)
    places = decoded.select("payload_id", "pos", "fetched_at", cells.alias("_cells"))
    written = csv_sink.read_notice_csv(spark, out).withColumn("_cells", cells).dropDuplicates(["_cells"])
    return places.join(written, "_cells", "left").drop("_cells")


def ingest_table_feed(spark: SparkSession, root: str) -> DataFrame:
    return ingest_feed(spark, root, payloads.NOTICE_TABLE)


def ingest_section_feed(spark: SparkSession, root: str) -> DataFrame:
    return ingest_feed(spark, root, payloads.NOTICE_SECTIONS)


# Weather -------------------------------------------------------------------------

def latest_observation_per_station(spark: SparkSession, root: str) -> DataFrame:
    return weather.latest_observation_per_station(_read(spark, root, "weather_reports"))


def observation_station_stats(spark: SparkSession, root: str) -> DataFrame:
    return weather.observation_station_stats(_read(spark, root, "weather_reports"))


def weather_phenomena_frequency(spark: SparkSession, root: str) -> DataFrame:
    return weather.weather_phenomena_frequency(_read(spark, root, "weather_reports"))


def wind_gust_alerts(spark: SparkSession, root: str) -> DataFrame:
    return weather.wind_gust_alerts(_read(spark, root, "weather_reports"))


def observation_gaps(spark: SparkSession, root: str) -> DataFrame:
    return weather.observation_gaps(_read(spark, root, "weather_reports"))


def approx_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return weather.approx_temperature_quantiles(_read(spark, root, "weather_reports"))


def export_observations(spark: SparkSession, root: str) -> DataFrame:
    path = fresh_dir(spark, "observations-csv")
    decoded = weather.decode_observations(tables.spread(_read(spark, root, "weather_reports")), keep=())
    csv_sink.export_observations(decoded, path)
    return csv_sink.read_observation_csv(spark, path)


def decode_weather_reports(spark: SparkSession, root: str) -> DataFrame:
    """Decode the last line of every plain-text response; write the CSV."""
    lines = payloads.extract_last_line(_read(spark, root, "payloads"))
    decoded = weather.decode_observations(lines, keep=("payload_id",))
    staged = fresh_dir(spark, "weather-decoded")
    decoded.write.parquet(staged)
    result = spark.read.parquet(staged)
    csv_sink.export_observations(result, fresh_dir(spark, "observations-csv"))
    return result


def build_weather_archive(spark: SparkSession, root: str) -> DataFrame:
    """One observation per station and time from the report archive and all collected responses."""
    p = _read(spark, root, "payloads")
    lines = [_read(spark, root, "weather_reports"), payloads.extract_last_line(p), payloads.extract_json_reports(p)]
    first, *others = [x.select("raw", "fetched_at") for x in lines]
    return weather_archive.weather_archive(first.unionByName(others[0]).unionByName(others[1]))


def decode_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Write every collected forecast's hourly timeline as a table."""
    texts = forecasts.report_texts(_read(spark, root, "payloads"), _read(spark, root, "weather_reports"))
    return saved(forecasts.decode_forecasts(texts), "forecast-timeline")


def verify_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Per station: the error of its wind forecasts against the weather observed later."""
    return forecasts.verify_forecasts(decode_forecasts(spark, root), build_weather_archive(spark, root))


def weather_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Flag measured values far from what their station usually reports at that hour of the day."""
    return weather.weather_anomalies(_read(spark, root, "weather_reports"))


def replay_weather_answers(spark: SparkSession, root: str) -> DataFrame:
    """Every weather request with the newest report known when it came in."""
    return weather_archive.weather_answers(_read(spark, root, "requests"), _read(spark, root, "weather_reports"))


# Requests ------------------------------------------------------------------------

def dedupe_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.dedupe_requests(_read(spark, root, "requests"))


def request_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    return requests.request_volume_daily(_read(spark, root, "requests"))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return requests.user_sessions(_read(spark, root, "requests"))


def approx_distinct_users_per_station(spark: SparkSession, root: str) -> DataFrame:
    return requests.approx_distinct_users_per_station(_read(spark, root, "requests"))


def users_over_any_period(spark: SparkSession, root: str, periods: list[tuple[str, str]] | None = None) -> DataFrame:
    """Save daily summaries of each station's users, and count the users of whole periods from them.

    Without ``periods``: every month of the report year, and the year.
    """
    year = REPORT_YEAR[0][:4]
    starts = [f"{year}-{month:02d}-01" for month in range(1, 13)] + [REPORT_YEAR[1]]
    days = saved(audience.daily_users(_read(spark, root, "requests")), "daily-users")
    return audience.users_in_periods(days, periods or [*zip(starts, starts[1:]), REPORT_YEAR])


def top_requested_stations(spark: SparkSession, root: str) -> DataFrame:
    return requests.top_requested_stations(_read(spark, root, "requests"))


def unknown_station_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.unknown_station_requests(_read(spark, root, "requests"), tables.read_airports(spark, root))


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    return requests.user_activity(_read(spark, root, "requests"))


def station_activity_overview(spark: SparkSession, root: str) -> DataFrame:
    airports = tables.read_airports(spark, root)
    counts = reports.station_notice_counts(_store(spark, root))
    last = weather.decode_observations(_read(spark, root, "weather_reports"), keep=("fetched_at",)).where(
        F.col("icao").isNotNull()
    ).groupBy("icao").agg(F.max("fetched_at").alias("last_report_at"))
    asked = requests.valid_requests(_read(spark, root, "requests")).groupBy("icao").agg(
        F.count(F.lit(1)).alias("requests")
    )
    return reports.station_activity_overview(airports, counts, last, asked)


def append_request_log(spark: SparkSession, root: str) -> DataFrame:
    path = fresh_dir(spark, "request-log")
    rows = requests.request_log_rows(requests.valid_requests(_read(spark, root, "requests")))
    names = csv_sink.append_request_log(rows, path)
    return csv_sink.read_request_log(spark, path, names)


# Briefings -----------------------------------------------------------------------

def attach_airport_names(spark: SparkSession, root: str) -> DataFrame:
    codes = _store(spark, root).select(normalise_code(F.col("icao")).alias("icao")).distinct()
    return briefings.attach_airport_names(codes, tables.read_airports(spark, root))


def notice_briefings(spark: SparkSession, root: str) -> DataFrame:
    return briefings.notice_briefings(_store(spark, root), tables.read_airports(spark, root), LOCAL_OFFSET_HOURS)


def chunk_briefings(spark: SparkSession, root: str) -> DataFrame:
    return briefings.chunk_briefings(_store(spark, root), tables.read_airports(spark, root), LOCAL_OFFSET_HOURS)


def build_station_briefings(spark: SparkSession, root: str) -> DataFrame:
    return chunk_briefings(spark, root)


def station_briefing_diff(spark: SparkSession, root: str) -> DataFrame:
    """Which stations' briefings change when both feeds are merged into the stored notices?"""
    airports = saved(tables.read_airports(spark, root), "airports")
    return briefings.station_briefing_diff(_store(spark, root), _merged(spark, root), airports, LOCAL_OFFSET_HOURS)


def briefing_sizes(spark: SparkSession, root: str) -> DataFrame:
    return briefings.briefing_sizes(_store(spark, root), tables.read_airports(spark, root))


def _weather_briefings(spark: SparkSession, root: str, airports: DataFrame) -> DataFrame:
    p = _read(spark, root, "payloads")
    codes = p.where(F.col("provider") == payloads.WEATHER_JSON).select("icao")
    return briefings.weather_briefings(payloads.extract_json_reports(p), codes, airports)


def weather_briefings(spark: SparkSession, root: str) -> DataFrame:
    return _weather_briefings(spark, root, tables.read_airports(spark, root))


def station_combined_briefing(spark: SparkSession, root: str) -> DataFrame:
    """Per station: its newest observation and the notices active at that time, as one text."""
    newest = saved(latest_observation_per_station(spark, root), "latest-observations")
    return briefings.combined_briefings(newest, _store(spark, root), tables.read_airports(spark, root), LOCAL_OFFSET_HOURS)


def refresh_briefings(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The daily cycle: decode pages, merge them into the store, fill in finished
    summaries, publish the result under ``store`` and build all briefing parts.

    The new version becomes current only once it is complete, so a failed run
    leaves the one before it in place.
    """
    store = store or fresh_dir(spark, "notice-store")
    rejects = Observation()
    usable = payloads.usable_payloads(_read(spark, root, "payloads"), rejects)
    decoded = notices.decode_notices(payloads.extract_notice_records(usable), carry=("provider",))
    merged = notices.merge_notices(_store(spark, root), records=decoded)
    store_sink.publish_store(enrich.apply_summaries(merged, _read(spark, root, "summary_results")), store)
    log.info("rejected responses %s", rejects.get)
    return briefings.chunk_briefings(store_sink.read_store(spark, store), tables.read_airports(spark, root), LOCAL_OFFSET_HOURS)


def answer_requests(spark: SparkSession, root: str) -> DataFrame:
    airports = tables.read_airports(spark, root)
    validated = saved(requests.validate_requests(_read(spark, root, "requests")), "requests")
    parts = saved(briefings.chunk_briefings(_store(spark, root), airports, LOCAL_OFFSET_HOURS), "notice-parts")
    reports = saved(_weather_briefings(spark, root, airports), "weather-briefings")
    return briefings.answer_requests(validated, parts, reports)


def serve_briefing_requests(spark: SparkSession, root: str) -> DataFrame:
    """Validate, answer and log a table of requests.

    The airport list is read once and the requests are de-duplicated and
    validated once; answers and log rows both read those saved tables.
    """
    airports = saved(tables.read_airports(spark, root), "airports")
    checked = saved(requests.with_validation(requests.dedupe_requests(_read(spark, root, "requests"))), "requests")
    validated = checked.select("request_id", "channel", "category", "icao", "status")
    parts = saved(briefings.chunk_briefings(_store(spark, root), airports, LOCAL_OFFSET_HOURS), "notice-parts")
    reports = saved(_weather_briefings(spark, root, airports), "weather-briefings")
    answers = briefings.answer_requests(validated, parts, reports)
    csv_sink.append_request_log(
        requests.request_log_rows(checked.where(F.col("status") == "ok")), fresh_dir(spark, "request-log")
    )
    return answers


# Files made elsewhere ------------------------------------------------------------

def import_reference_lists(spark: SparkSession, airport_csv: str, glossary_csv: str) -> DataFrame:
    """The airport list and the glossary, read from CSV files, as one table of entries."""
    airports = tables.read_airport_csv(spark, airport_csv).select(F.lit("airports").alias("list"), F.col("icao").alias("entry"),
                                                                  F.col("name").alias("value"))
    return airports.union(tables.read_glossary_csv(spark, glossary_csv).select(F.lit("glossary"), "term", "expansion"))


def merge_notice_files(spark: SparkSession, store_csv: str, sections_csv: str, table_csv: str, out: str) -> DataFrame:
    """Merge both feeds' CSV snapshots into the CSV store, and write the new store to ``out``.

    A missing store counts as empty; a missing snapshot fails.
    """
    store = csv_sink.read_notice_files(spark, store_csv) if files.exists(spark, store_csv) else None
    feeds = [csv_sink.read_notice_files(spark, path).withColumn("feed", F.lit(feed))
             for feed, path in (("sections", sections_csv), ("table", table_csv))]
    csv_sink.export_notices(notices.merge_notices(store, feeds[0].unionByName(feeds[1])), out)
    return csv_sink.read_notice_csv(spark, out)


def ingest_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all response files below ``folder`` into one saved table."""
    return saved(landed.read_landed_responses(spark, folder), "landed-responses")


# Flagship ------------------------------------------------------------------------

def merged_notices_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Which notices does each airport have after folding both feeds into the store?"""
    named = briefings.attach_airport_names(_merged(spark, root), tables.read_airports(spark, root))
    return named.select("icao", "airport_name", "notam_no", "valid_from", "valid_to", "text", "summary")


# Streams ---------------------------------------------------------------------------

def stream_notice_store(spark: SparkSession, root: str) -> DataFrame:
    """Run the store-keeping stream over every landed page, then read the store."""
    base = fresh_dir(spark, "stream-notice-store")
    query = streams.stream_notice_store(
        spark, tables.table_path(root, "payloads"), _store(spark, root), f"{base}/store", f"{base}/checkpoint",
    )
    query.awaitTermination()
    current = store_sink.read_store(spark, f"{base}/store")
    return current if current is not None else notices.merge_notices(_store(spark, root))


def stream_briefing_requests(spark: SparkSession, root: str) -> DataFrame:
    """Run the request-answering stream over every landed request, then read the answers."""
    base = fresh_dir(spark, "stream-requests")
    airports = tables.read_airports(spark, root)
    query = streams.stream_briefing_requests(
        spark, tables.table_path(root, "requests"), _store(spark, root), _read(spark, root, "payloads"),
        airports, base, f"{base}/checkpoint",
    )
    query.awaitTermination()
    answers = streams.read_batches(spark, f"{base}/answers")
    if answers is None:
        return spark.createDataFrame([], "request_id bigint, status string, category string, icao string, "
                                         "part_no int, part string")
    return answers.drop("batch")


def stream_weather_observations(spark: SparkSession, root: str) -> DataFrame:
    """Run the observation stream over every landed report, then read the table."""
    base = fresh_dir(spark, "stream-observations")
    query = streams.stream_weather_observations(
        spark, tables.table_path(root, "weather_reports"), f"{base}/observations", f"{base}/checkpoint",
    )
    query.awaitTermination()
    out = streams.read_batches(spark, f"{base}/observations")
    if out is None:
        return weather.decode_observations(_read(spark, root, "weather_reports").limit(0),
                                           keep=("report_id", "fetched_at"))
    return out.drop("batch")


def request_volume_stream_windows(spark: SparkSession, root: str) -> DataFrame:
    """Run the ten-minute request count stream, then read the final counts."""
    base = fresh_dir(spark, "stream-request-windows")
    query = streams.request_volume_windows(
        spark, tables.table_path(root, "requests"), f"{base}/updates", f"{base}/checkpoint",
    )
    query.awaitTermination()
    updates = streams.read_batches(spark, f"{base}/updates")
    if updates is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, category string, requests bigint")
    return streams.latest_values(updates, ["window_start", "category"])


def hourly_weather_windows(spark: SparkSession, root: str) -> DataFrame:
    """Run the hourly weather stream, then read the final per-hour values."""
    base = fresh_dir(spark, "stream-weather-windows")
    query = streams.hourly_weather_windows(
        spark, tables.table_path(root, "weather_reports"), f"{base}/updates", f"{base}/checkpoint",
    )
    query.awaitTermination()
    updates = streams.read_batches(spark, f"{base}/updates")
    if updates is None:
        return spark.createDataFrame([], "icao string, window_start timestamp_ntz, reports bigint, "
                                         "avg_temp double, max_gust int")
    return streams.latest_values(updates, ["icao", "window_start"])


def stream_requests_with_weather(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream that follows up weather requests over all that has landed, then read the matches."""
    base = fresh_dir(spark, "stream-follow-up")
    query = streams.stream_requests_with_weather(
        spark, tables.table_path(root, "requests"), tables.table_path(root, "weather_reports"), f"{base}/matches", f"{base}/checkpoint",
    )
    query.awaitTermination()
    matches = streams.read_batches(spark, f"{base}/matches")
    if matches is None:
        return spark.createDataFrame([], "request_id bigint, report_id bigint, user_id bigint, icao string, requested_at timestamp_ntz, "
                                         "reported_at timestamp_ntz, raw_metar string")
    return matches.drop("batch")
