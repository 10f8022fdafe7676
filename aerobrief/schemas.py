"""Explicit schemas for every table the jobs read or write.

Nothing is ever inferred: every reader passes one of these, so a file whose
columns drift fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
NTZ = T.TimestampNTZType()


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S, True) for n in names]


# The eleven notice columns, in saved order.
NOTICE_COLUMNS = [
    "icao", "notam_no", "q_code", "valid_from", "valid_to", "schedule", "text",
    "lower_limit", "upper_limit", "created_time", "summary",
]

# CSV headers of the notice snapshot and store files, aligned with NOTICE_COLUMNS.
NOTICE_HEADERS = [
    "ICAO", "NOTAM No", "Q Code", "From", "To", "Schedule", "Text",
    "Lower Limit", "Upper Limit", "Created Time", "Farsi",
]

NOTICE = T.StructType(_strings(*NOTICE_COLUMNS))

STATIONS = T.StructType(_strings("icao", "airport_name", "airport_name_local", "city", "city_local"))

GLOSSARY = T.StructType(_strings("term", "expansion"))

PROVIDERS = T.StructType(_strings("provider", "url_template"))

PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType(), True),
    T.StructField("provider", S, True),
    T.StructField("icao", S, True),
    T.StructField("fetched_at", NTZ, True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("body", S, True),
])

WEATHER_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType(), True),
    T.StructField("icao", S, True),
    T.StructField("fetched_at", NTZ, True),
    T.StructField("source", S, True),
    T.StructField("raw", S, True),
])

NOTICE_SNAPSHOTS = T.StructType(
    [T.StructField("feed", S, True), T.StructField("fetched_at", NTZ, True)] + list(NOTICE.fields)
)

SUMMARY_RESULTS = T.StructType([
    T.StructField("text", S, True),
    T.StructField("summary", S, True),
    T.StructField("finished_at", NTZ, True),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("ts", NTZ, True),
    T.StructField("user_id", T.LongType(), True),
    *_strings("first_name", "last_name", "username", "phone", "channel", "category", "code"),
])

# Extracted raw records: one per notice or report found in a payload.
RECORDS = T.StructType([
    T.StructField("payload_id", T.LongType(), True),
    T.StructField("provider", S, True),
    T.StructField("icao", S, True),
    T.StructField("fetched_at", NTZ, True),
    T.StructField("pos", T.IntegerType(), True),
    T.StructField("raw", S, True),
])

# Decoded weather observation columns, in saved order, with their types.
OBSERVATION = T.StructType([
    T.StructField("icao", S, True),
    T.StructField("day_time", S, True),
    T.StructField("wind_dir", T.IntegerType(), True),
    T.StructField("wind_speed", T.IntegerType(), True),
    T.StructField("wind_gust", T.IntegerType(), True),
    T.StructField("wind_var", S, True),
    T.StructField("vis", T.IntegerType(), True),
    T.StructField("cloud1", S, True),
    T.StructField("cloud2", S, True),
    T.StructField("cloud3", S, True),
    T.StructField("cloud4", S, True),
    T.StructField("temp", T.IntegerType(), True),
    T.StructField("dew", T.IntegerType(), True),
    T.StructField("humidity", T.DoubleType(), True),
    T.StructField("pressure_hpa", T.DoubleType(), True),
    T.StructField("pressure_inch", T.DoubleType(), True),
    T.StructField("wx_phenomena", S, True),
    T.StructField("intensity", S, True),
    T.StructField("remarks", S, True),
    T.StructField("raw_metar", S, True),
])
OBSERVATION_COLUMNS = [f.name for f in OBSERVATION.fields]

# CSV headers of the observation export: the column names in capitals,
# except the observation time, which is headed DateTime.
OBSERVATION_HEADERS = [
    "ICAO", "DateTime", "WIND_DIR", "WIND_SPEED", "WIND_GUST", "WIND_VAR", "VIS",
    "CLOUD1", "CLOUD2", "CLOUD3", "CLOUD4", "TEMP", "DEW", "HUMIDITY",
    "PRESSURE_HPA", "PRESSURE_INCH", "WX_PHENOMENA", "INTENSITY", "REMARKS", "RAW_METAR",
]

# The request audit log, one row per served request.
REQUEST_LOG = T.StructType([
    T.StructField("Name", S, True),
    T.StructField("Family", S, True),
    T.StructField("UserID", T.LongType(), True),
    T.StructField("Username", S, True),
    T.StructField("Phone", S, True),
    T.StructField("DateTime", S, True),
    T.StructField("MessageType", S, True),
    T.StructField("Airport", S, True),
])
