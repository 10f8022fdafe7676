"""Collected responses: what to collect, which arrived, and the raw records in them.

Every extractor returns the record schema ``(payload_id, provider, icao,
fetched_at, pos, raw)``. The plain-text and JSON extractors are single
built-in expressions; the two HTML layouts need a real tree walk and run as
an Arrow-batched ``mapInArrow`` flat-map with no shuffle.
"""

from __future__ import annotations

from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from aerobrief import schemas
from aerobrief.functions import html_records
from aerobrief.functions.text import sql_code, sql_strip, strip_ws
from aerobrief.operators.lookups import lookup
from aerobrief.sources.tables import spread

NOTICE_TABLE = "notice_table"
NOTICE_SECTIONS = "notice_sections"
WEATHER_TEXT = "weather_text"
WEATHER_JSON = "weather_json"
NOTICE_PROVIDERS = (NOTICE_TABLE, NOTICE_SECTIONS)

# Text that a worker gathers before it hands records on.
OUTPUT_CHARS = 1_000_000

RECORD_COLUMNS = [f.name for f in schemas.RECORDS.fields]

# Ship the HTML helper inside the task closures, so executors need only
# PySpark and pandas, not this package.
cloudpickle.register_pickle_by_value(html_records)


def collection_manifest(stations: DataFrame, providers: DataFrame) -> DataFrame:
    """One (provider, icao, url) row per station and provider.

    Codes are used exactly as listed: no trimming, case change or
    deduplication. The output is by definition every (station, provider)
    pair; the provider list is a handful of rows, broadcast after a size
    check, so the station list is never shuffled.
    """
    return stations.select("icao").crossJoin(lookup(providers)).select(
        "provider",
        "icao",
        F.replace(F.col("url_template"), F.lit("{icao}"), F.col("icao")).alias("url"),
    )


def reject_reason(status: Column, body: Column) -> Column:
    """Why a response is unusable, or null when it is usable."""
    return (
        F.when(status.isNull(), F.lit("transport_error"))
        .when(status >= 400, F.lit("http_error"))
        .when(body.isNull() | (body == ""), F.lit("empty_body"))
    )


def is_usable(status: Column, body: Column) -> Column:
    """Arrived (status below 400) with a non-empty body; plain comparisons, so
    the scan can skip row groups."""
    return status.isNotNull() & (status < 400) & body.isNotNull() & (body != "")


def usable_payloads(payloads: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Responses that arrived (status below 400) and carry a non-empty body.

    A whitespace-only body is kept. When ``observation`` is given, the
    numbers of rejected rows per reason are recorded on it as
    ``transport_error``, ``http_error`` and ``empty_body``, available after
    the first action on the result.
    """
    reason = reject_reason(F.col("status"), F.col("body"))
    if observation is not None:
        payloads = payloads.observe(
            observation,
            *[F.count_if(reason == r).alias(r) for r in ("transport_error", "http_error", "empty_body")],
        )
    return payloads.where(is_usable(F.col("status"), F.col("body")))


def reject_counts(payloads: DataFrame) -> DataFrame:
    """Rejected responses per provider and reason, as a table."""
    reason = reject_reason(F.col("status"), F.col("body"))
    return (
        payloads.select("provider", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("provider", "reason")
        .agg(F.count(F.lit(1)).alias("payloads"))
    )


def _html_extractor(finders):
    """A flat-map from payload batches to record batches; ``finders`` maps a
    provider to its record finder.

    Pages are read inside the Arrow batch, piece by piece, and records are handed
    on as soon as ``OUTPUT_CHARS`` of text have gathered, so a worker holds little
    besides the batch that it reads, however large pages are.
    """
    schema = pa.schema([("pos", pa.int32()), ("raw", pa.string())])

    def records(batch):
        asked = batch.select(RECORD_COLUMNS[:4])
        providers, bodies = batch.column("provider"), batch.column("body")
        index, positions, texts, chars = [], [], [], 0

        def gathered():
            found = pa.RecordBatch.from_arrays([pa.array(positions, pa.int32()), pa.array(texts, pa.string())], schema=schema)
            rows = asked.take(pa.array(index, pa.int64()))
            return pa.RecordBatch.from_arrays([*rows.columns, *found.columns], names=RECORD_COLUMNS)

        for i in range(batch.num_rows):
            for pos, raw in enumerate(finders[providers[i].as_py()]().find(bodies[i].as_buffer())):
                index.append(i)
                positions.append(pos)
                texts.append(raw)
                chars += len(raw)
                if chars >= OUTPUT_CHARS:
                    yield gathered()
                    index, positions, texts, chars = [], [], [], 0
        if texts:
            yield gathered()

    # No name is left for a batch that has been read, so it is freed before the next one arrives.
    return lambda batches: chain.from_iterable(map(records, batches))


def may_hold(body: Column, tag: str, marker: str) -> Column:
    """False only for bodies that cannot contain the layout, so they skip Python.

    Tag names cannot be written with character references, so the layout's
    tag must appear literally; the id marker must appear literally unless the
    body uses numeric character references, which could spell it.
    """
    lowered = F.lower(body)
    return (F.instr(lowered, f"<{tag}") > 0) & (
        (F.instr(body, marker) > 0) | (F.instr(body, "&#") > 0)
    )


# Each notice layout: its record finder, the tag its records sit in, and
# the marker of the element that holds them.
LAYOUTS = {
    NOTICE_TABLE: (html_records.TableFinder, "table", "form1"),
    NOTICE_SECTIONS: (html_records.SectionFinder, "section", "notam-"),
}


def _extract_html(payloads: DataFrame, providers: tuple[str, ...]) -> DataFrame:
    candidate = F.lit(False)
    for provider in providers:
        _, tag, marker = LAYOUTS[provider]
        candidate = candidate | ((F.col("provider") == provider) & may_hold(F.col("body"), tag, marker))
    source = (
        usable_payloads(payloads)
        .where(F.col("provider").isin(*providers))
        .where(candidate)
        .select("payload_id", "provider", "icao", "fetched_at", "body")
    )
    finders = {provider: LAYOUTS[provider][0] for provider in providers}
    return spread(source).mapInArrow(_html_extractor(finders), schema=schemas.RECORDS)


def extract_notice_records(payloads: DataFrame) -> DataFrame:
    """Raw notice texts from both page layouts in one pass over the payloads.

    Equal to the union of ``extract_table_records`` and
    ``extract_section_records``, with one scan and one Python stage.
    """
    return _extract_html(payloads, NOTICE_PROVIDERS)


def extract_table_records(payloads: DataFrame) -> DataFrame:
    """Raw notice texts from table-layout pages (provider ``notice_table``).

    The notice list is the first element matching
    ``#form1 div table tr td table:nth-of-type(3)``; its first row is a
    heading. Each later row with at least two cells gives the text of its
    second cell; empty texts are dropped. ``pos`` is the rank among kept
    rows of the page.
    """
    return _extract_html(payloads, (NOTICE_TABLE,))


def extract_section_records(payloads: DataFrame) -> DataFrame:
    """Raw notice texts from section-layout pages (provider ``notice_sections``).

    Every ``section`` whose id starts with ``notam-`` gives one record, in
    document order, including empty sections.
    """
    return _extract_html(payloads, (NOTICE_SECTIONS,))


def extract_last_line(payloads: DataFrame) -> DataFrame:
    """The last line of every usable plain-text weather response.

    The body is stripped first; a blank body gives no row. Lines end at
    ``\\r\\n``, ``\\n`` or ``\\r``. The line is the last by position, and need
    not be a METAR (the service appends forecasts).
    """
    stripped = strip_ws(F.col("body"))
    return (
        usable_payloads(payloads)
        .where(F.col("provider") == WEATHER_TEXT)
        .select("payload_id", "provider", "icao", "fetched_at", stripped.alias("_text"))
        .where(F.col("_text") != "")
        .select(
            "payload_id", "provider", "icao", "fetched_at",
            F.lit(0).alias("pos"),
            F.element_at(F.split(F.col("_text"), r"\r\n|\r|\n"), -1).alias("raw"),
        )
    )


def json_string_field(body: Column, field: str) -> Column:
    """The top-level ``field`` of a JSON object when it is a JSON string, else null.

    The body is read as the only item of an array, since the parser stops at
    the end of a first value and would accept anything after it. It is parsed
    as a variant, which gives the field's JSON type, so a number or object in
    the field gives null rather than its text. Objects with repeated keys are
    valid JSON but not valid variants; for those the last value is read with
    ``from_json``.
    """
    alone = F.when(body.rlike(r"(?s)\}\s*\z"), F.concat(F.lit("["), body, F.lit("]")))
    v = F.try_parse_json(alone)
    single = F.try_variant_get(v, "$[1]", "variant").isNull()
    items = F.from_json(alone, f"array<struct<`{field}`:variant>>", {"allowSingleQuotes": "false"})
    last = F.when(v.isNull() & (F.size(items) == 1), F.get(items, F.lit(0))[field])
    value = F.coalesce(F.when(single, F.try_variant_get(v, f"$[0].{field}", "variant")), last)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def extract_json_reports(payloads: DataFrame) -> DataFrame:
    """The top-level ``raw`` field of every usable JSON weather response.

    Null when the field is missing, JSON null or not a string, or when the
    body is not a valid JSON object.
    """
    return (
        usable_payloads(payloads)
        .where(F.col("provider") == WEATHER_JSON)
        .select(
            "payload_id", "provider", "icao", "fetched_at",
            F.lit(0).alias("pos"),
            json_string_field(F.col("body"), "raw").alias("raw"),
        )
    )


# Result statements (DuckDB, over the tables as views) stating what the
# jobs above return; the tests compare each job with its statement.
_USABLE = "status IS NOT NULL AND status < 400 AND body IS NOT NULL AND body <> ''"

COLLECTION_MANIFEST_SQL = """
SELECT p.provider, s.icao, replace(p.url_template, '{icao}', s.icao) AS url
FROM stations s CROSS JOIN providers p
"""

USABLE_PAYLOADS_SQL = f"SELECT * FROM payloads WHERE {_USABLE}"

LAST_LINES_SQL = f"""
SELECT payload_id, provider, icao, fetched_at, 0 AS pos,
       regexp_split_to_array(t, '\\r\\n|\\r|\\n')[-1] AS raw
FROM (SELECT *, {sql_strip('body')} AS t FROM payloads WHERE provider = 'weather_text' AND {_USABLE})
WHERE t <> ''
"""

JSON_REPORTS_SQL = f"""
SELECT payload_id, provider, icao, fetched_at, 0 AS pos,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.raw') = 'VARCHAR'
            THEN json_extract_string(body, '$.raw') END AS raw
FROM payloads WHERE provider = 'weather_json' AND {_USABLE}
"""

REPORT_LINES_SQL = f"""
SELECT raw, fetched_at FROM weather_reports
UNION ALL SELECT raw, fetched_at FROM ({LAST_LINES_SQL})
UNION ALL SELECT raw, fetched_at FROM ({JSON_REPORTS_SQL})
"""

PROVIDER_FETCH_HEALTH_SQL = f"""
SELECT provider, {sql_code('icao')} AS icao, count(*) AS attempts,
       count(*) FILTER (WHERE status IS NULL) AS transport_errors,
       count(*) FILTER (WHERE status >= 400) AS http_errors,
       count(*) FILTER (WHERE status < 400 AND (body IS NULL OR body = '')) AS empty_bodies,
       count(*) FILTER (WHERE {_USABLE}) AS usable,
       max(fetched_at) FILTER (WHERE {_USABLE}) AS last_usable_at
FROM payloads GROUP BY ALL
"""
