"""Index of the DuckDB statements that state what a query returns.

Each statement lives beside the operator it describes and reads the input
tables registered as views under their own names.
"""

from aerobrief.operators import (
    briefings, enrich, notices, payloads, reports, requests, schedules, search, weather,
)
from aerobrief.sources import tables

ORACLE_SQL: dict[str, str] = {
    "read_airports": tables.AIRPORTS_SQL,
    "read_glossary": tables.GLOSSARY_SQL,
    "attach_airport_names": briefings.ATTACH_AIRPORT_NAMES_SQL,
    "weather_briefings": briefings.WEATHER_BRIEFINGS_SQL,
    "merged_notices_by_airport": briefings.MERGED_NOTICES_BY_AIRPORT_SQL,
    "stations_without_notices": reports.STATIONS_WITHOUT_NOTICES_SQL,
    "airport_list_conflicts": reports.AIRPORT_LIST_CONFLICTS_SQL,
    "collection_manifest": payloads.COLLECTION_MANIFEST_SQL,
    "usable_payloads": payloads.USABLE_PAYLOADS_SQL,
    "extract_last_line": payloads.LAST_LINES_SQL,
    "extract_json_reports": payloads.JSON_REPORTS_SQL,
    "provider_fetch_health": payloads.PROVIDER_FETCH_HEALTH_SQL,
    "read_notices": notices.READ_NOTICES_SQL,
    "union_feeds": notices.UNION_FEEDS_SQL,
    "deduplicate_notices": notices.DEDUPLICATED_SNAPSHOTS_SQL,
    "merge_notice_store": notices.MERGED_STORE_SQL,
    "replay_merge_history": notices.REPLAYED_STORE_SQL,
    "publish_store": notices.MERGED_STORE_SQL,
    "export_notices": notices.MERGED_STORE_SQL,
    "order_notices": notices.ORDERED_STORE_SQL,
    "notice_changes": notices.NOTICE_CHANGES_SQL,
    "station_activity_overview": reports.STATION_ACTIVITY_OVERVIEW_SQL,
    "decode_observations": weather.DECODED_OBSERVATIONS_SQL,
    "latest_observation_per_station": weather.LATEST_OBSERVATION_SQL,
    "observation_station_stats": weather.OBSERVATION_STATION_STATS_SQL,
    "weather_phenomena_frequency": weather.PHENOMENA_FREQUENCY_SQL,
    "wind_gust_alerts": weather.GUST_ALERTS_SQL,
    "observation_gaps": weather.OBSERVATION_GAPS_SQL,
    "validate_requests": requests.VALIDATED_REQUESTS_SQL,
    "dedupe_requests": requests.DEDUPED_REQUESTS_SQL,
    "request_volume_daily": requests.REQUEST_VOLUME_DAILY_SQL,
    "user_sessions": requests.USER_SESSIONS_SQL,
    "user_activity": requests.USER_ACTIVITY_SQL,
    "top_requested_stations": requests.TOP_REQUESTED_STATIONS_SQL,
    "unknown_station_requests": requests.UNKNOWN_STATION_REQUESTS_SQL,
    "append_request_log": requests.REQUEST_LOG_SQL,
    "station_notice_counts": reports.STATION_NOTICE_COUNTS_SQL,
    "feed_overlap": reports.FEED_OVERLAP_SQL,
    "qcode_subject_counts": reports.QCODE_SUBJECT_COUNTS_SQL,
    "notice_status_at": reports.NOTICE_STATUS_SQL,
    "search_notices": search.search_sql(["RWY CLSD WIP", "crane obst lgtd", "ILS not avbl", "bird activity", "parachute FL100"]),
    "weather_anomalies": weather.WEATHER_ANOMALIES_SQL,
    "notice_active_hours": schedules.ACTIVE_HOURS_SQL,
    "facility_closures": schedules.FACILITY_CLOSURES_SQL,
    "notice_expiry_report": reports.NOTICE_EXPIRY_REPORT_SQL,
    "notice_text_revisions": reports.NOTICE_TEXT_REVISIONS_SQL,
    "active_notices_at_observations": reports.ACTIVE_NOTICES_AT_OBSERVATIONS_SQL,
    "provider_failure_streaks": reports.PROVIDER_FAILURE_STREAKS_SQL,
    "notice_validity_durations": reports.VALIDITY_DURATIONS_SQL,
    "quarantine_bad_notices": reports.QUARANTINE_SQL,
    "pending_summaries": enrich.PENDING_SUMMARIES_SQL,
    "summary_reuse_savings": enrich.REUSE_SAVINGS_SQL,
    "pending_texts": enrich.PENDING_TEXTS_SQL,
    "apply_summaries": enrich.APPLIED_SUMMARIES_SQL,
    "reuse_known_summaries": enrich.REUSED_SUMMARIES_SQL,
    "glossary_term_hits": enrich.GLOSSARY_TERM_HITS_SQL,
    "decode_weather_reports": f"SELECT payload_id, {weather.OBSERVATION_SQL_COLUMNS} FROM ({payloads.LAST_LINES_SQL})",
    "station_notices": requests.STATION_NOTICES_SQL,
    "read_payloads": "SELECT * FROM payloads",
}
