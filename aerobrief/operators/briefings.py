"""Briefings: per-station notice and weather texts, cut into message parts.

A station's notice briefing is a heading followed by one rendered entry per
stored notice. The airspace-wide code can hold a large share of all
notices, so parts are never cut from a whole briefing string: every entry
gets its character offset inside its station's briefing from a distributed
running total, each entry is split into the 4,000-character parts it
overlaps, and each part is assembled from at most 4,000 characters of
pieces. Lengths and substrings are in Unicode code points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerobrief.functions.text import has_text, normalise_code, sql_code, strip_ws
from aerobrief.operators.notices import MERGED_STORE_SQL, NOTICE_COLUMNS, validity_bounds, validity_status
from aerobrief.sources.tables import AIRPORTS_SQL
from aerobrief.functions.validity import with_validity_end
from aerobrief.operators.lookups import lookup
from aerobrief.session import saved

PART_SIZE = 4000
# Most answers that one task gives, and the different parts among them where many ask for each. Parquet
# stores a column's repeated texts once while they fit in 1 MB, some 200 parts; readers put up to 32 files in one task.
ANSWERS_PER_TASK = 1_000_000
PARTS_PER_TASK = 5
# Fewer answers than this don't get a task of their own.
LEAST_ANSWERS = 2_000
RULE = "-" * 27
# Entry field labels with the notice columns they show, in display order.
ENTRY_FIELDS = [
    ("NOTAM No", "notam_no"), ("Q Code", "q_code"), ("From", "valid_from"), ("To", "valid_to"),
    ("Schedule", "schedule"), ("Text", "text"), ("Lower Limit", "lower_limit"),
    ("Upper Limit", "upper_limit"),
]
# Persian labels: validity start ("from"), end ("to"), and the summary heading.
FROM_WORD = "از"
TO_WORD = "تا"
SUMMARY_WORDS = "شرح مختصر"


def unknown_name(icao: Column) -> Column:
    return F.concat(F.lit("Unknown Airport ("), icao, F.lit(")"))


def attach_airport_names(codes: DataFrame, airports: DataFrame) -> DataFrame:
    """Adds ``airport_name``: the listed name or ``Unknown Airport (<icao>)``.

    The airport list is a fixed lookup of about a thousand rows; it is
    broadcast after a size check, so ``codes`` is not shuffled.
    """
    named = codes.join(lookup(airports.select("icao", F.col("name").alias("_name"))), "icao", "left")
    return named.withColumn("airport_name", F.coalesce(F.col("_name"), unknown_name(F.col("icao")))).drop("_name")


def no_notices_text(icao: Column) -> Column:
    return F.concat(F.lit("No NOTAMs found for "), icao, F.lit("."))


def notice_heading(name: Column, icao: Column) -> Column:
    return F.concat(F.lit("**NOTAM(s) for "), name, F.lit(" ("), icao, F.lit(")**\n\n"))


def with_entry(store: DataFrame, offset_hours: float = 3.5) -> DataFrame:
    """Adds ``entry``: each stored notice rendered for a briefing; null fields print empty."""
    labelled = with_validity_end(with_validity_end(store, "valid_from", "_vf", offset_hours), "valid_to", "_vt", offset_hours)
    return labelled.withColumn("entry", render_entry(F.col("_vf.label"), F.col("_vt.label"))).drop("_vf", "_vt")


def render_entry(from_label: Column, to_label: Column) -> Column:
    """The entry text, given both validity labels."""
    def value(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    fields = [F.concat(F.lit(f"**{label}:** "), value(c), F.lit("\n")) for label, c in ENTRY_FIELDS]
    summary = F.when(
        has_text(F.col("summary")),
        F.concat(F.lit(f"\n**{SUMMARY_WORDS} :**\n\n"), strip_ws(F.col("summary")), F.lit("\n")),
    ).otherwise(F.lit(""))
    return F.concat(
        F.lit(RULE + "\n"),
        *fields,
        F.lit("\n"),
        F.lit(f"**{FROM_WORD} :** ("), from_label, F.lit(")\n"),
        F.lit(f"**{TO_WORD} :** ("), to_label, F.lit(")\n\n"),
        summary,
        F.lit(RULE + "\n\n"),
    )


def entry_order() -> list[Column]:
    """Entry order inside a briefing: summary descending (null as ''), then
    notice number and the other columns ascending, nulls last."""
    rest = ["q_code", "valid_from", "valid_to", "schedule", "text", "lower_limit",
            "upper_limit", "created_time", "summary"]
    return [
        F.coalesce(F.col("summary"), F.lit("")).desc(),
        F.col("notam_no").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in rest],
    ]


def briefing_stations(airports: DataFrame, store: DataFrame) -> DataFrame:
    """Codes that get a notice briefing: listed airports and stored codes."""
    stored = store.select(normalise_code(F.col("icao")).alias("icao")).distinct()
    return airports.select("icao").unionByName(stored).distinct()


def running_before(df: DataFrame, group: str, order: list[Column], value: str, keep: list[str] | None = None,
                   derive: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Adds ``_before``: the sum of ``value`` over earlier rows of the same group.

    Returns the rows and a per-group table ``(group, _rows, _sum)``.
    See ``running_sums``.
    """
    rows, totals = running_sums(df, group, order, [value], keep, derive)
    return (
        rows.withColumnRenamed(f"_before_{value}", "_before"),
        totals.withColumnRenamed(f"_sum_{value}", "_sum"),
    )


def running_sums(df: DataFrame, group: str | list[str], order: list[Column], values: list[str], keep: list[str] | None = None,
                 derive: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Adds ``_before_<v>`` for each column ``v`` of ``values``: its sum over
    earlier rows of the same group.

    ``group`` is one column name or several. Of the other columns, only those in
    ``keep`` are saved and returned (default: all). ``derive`` adds columns that
    ``values`` and ``keep`` name, row by row (see ``sorted_slices``). Returns the rows and a
    per-group table ``(group..., _rows, _sum_<v>...)``. Values must not be
    negative. Computed without putting a group in one task: rows are
    range-partitioned by (group, order), their only shuffle, so each partition
    holds a contiguous slice of the order, and its sorted rows are summed as they
    pass. A small saved table with one row per (partition, group) then carries
    the totals of earlier slices. Rows tied on the order get exact sums
    where the tied rows' values are zero; otherwise the order must be total.
    """
    groups = [group] if isinstance(group, str) else list(group)
    local = saved(sorted_slices(df, groups, order, values, keep, derive), "running-slices")
    # Values are not negative, so the largest inclusive running total is
    # the slice total.
    slices = saved(local.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_slice_rows"),
        *[F.max(F.col(f"_local_{v}") + F.col(v)).alias(f"_slice_{v}") for v in values],
    ), "running-totals")
    carry_w = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carries = lookup(slices.select(
        F.col("_part").alias("_carry_part"), *[F.col(g).alias(f"_carry_key_{i}") for i, g in enumerate(groups)],
        *[F.coalesce(F.sum(f"_slice_{v}").over(carry_w), F.lit(0)).alias(f"_carry_{v}") for v in values],
    ))
    # Null-safe on the group, so rows with a null key keep their sums.
    on = [local["_part"] == carries["_carry_part"]] + [
        local[g].eqNullSafe(carries[f"_carry_key_{i}"]) for i, g in enumerate(groups)
    ]
    rows = local.join(carries, on).select(
        *[local[c] for c in local.columns if c != "_part" and not c.startswith("_local_")],
        *[(F.col(f"_carry_{v}") + local[f"_local_{v}"]).alias(f"_before_{v}") for v in values],
    )
    totals = slices.groupBy(*groups).agg(
        F.sum("_slice_rows").alias("_rows"), *[F.sum(f"_slice_{v}").alias(f"_sum_{v}") for v in values]
    )
    return rows, totals


def sorted_slices(df: DataFrame, groups: list[str], order: list[Column], values: list[str], keep: list[str] | None = None,
                  derive: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The rows range-partitioned and sorted by group and order, with ``_part``, the
    partition, and ``_local_<v>``, the sum of ``v`` over the group's earlier rows there.

    Range partitioning reads its input up to three times, twice to sample it, and in as few tasks as
    the input has. Columns that are costly to compute belong in ``derive``, which gets the sorted rows.
    """
    by = [*[F.col(g) for g in groups], *order]
    ordered = df.repartitionByRange(*by).sortWithinPartitions(*by)
    if derive is not None:
        ordered = derive(ordered)
    if keep is not None:
        ordered = ordered.select(*groups, *values, *keep)
    schema = T.StructType([*ordered.schema, *[T.StructField(f"_local_{v}", T.LongType()) for v in values]])
    return ordered.mapInArrow(sums_so_far(groups, values), schema).withColumn("_part", F.spark_partition_id())


def sums_so_far(groups: list[str], values: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Appends to sorted rows, for each of ``values``, its sum over the rows before
    in the same run of equal ``groups``. Nulls count as 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, carried = None, [0] * len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = [batch.column(g) for g in groups]
            opens = np.zeros(batch.num_rows, bool)
            for key in keys:
                codes = key.dictionary_encode(null_encoding="encode").indices.to_numpy()
                opens[1:] |= codes[1:] != codes[:-1]
            first, end = [[key[i].as_py() for key in keys] for i in (0, -1)]
            if first != last:
                carried = [0] * len(values)
            starts = np.flatnonzero(opens)
            run_of = np.cumsum(opens)
            sums = []
            for i, name in enumerate(values):
                value = batch.column(name).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                before = np.cumsum(value) - value
                sums.append(before - np.concatenate([[-carried[i]], before[starts]])[run_of])
                carried[i] = int(sums[-1][-1] + value[-1])
            last = end
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *[pa.array(x, pa.int64()) for x in sums]],
                names=[*batch.schema.names, *[f"_local_{v}" for v in values]])

    return run


def with_normal_codes(store: DataFrame) -> DataFrame:
    return store.select(normalise_code(F.col("icao")).alias("icao"), *[c for c in store.columns if c != "icao"])


def notice_entries(store: DataFrame, offset_hours: float = 3.5) -> DataFrame:
    """(icao, entry, order columns) for every stored notice, icao normalised."""
    return with_entry(with_normal_codes(store), offset_hours)


def notice_pieces(store: DataFrame, airports: DataFrame, offset_hours: float = 3.5) -> DataFrame:
    """Every notice briefing as positioned pieces ``(icao, offset, piece)``.

    A briefing is the concatenation of its pieces in offset order. Entries
    are separated by one newline, carried at the front of every entry but
    the first.
    """
    positioned, totals = running_before(
        with_normal_codes(store), "icao", entry_order(), "_len", keep=["entry"],
        derive=lambda rows: with_entry(rows, offset_hours).withColumn("_len", F.length("entry") + 1))
    named = attach_airport_names(airports.select("icao").unionByName(totals.select("icao")).distinct(), airports)
    heads = saved(named.join(totals, "icao", "left").select(
        "icao",
        F.when(F.col("_rows").isNotNull(), notice_heading(F.col("airport_name"), F.col("icao")))
        .otherwise(no_notices_text(F.col("icao"))).alias("piece"),
    ), "briefing-headings")
    # Saved, so its size is known: one short row per station.
    head_len = lookup(heads.select("icao", F.length("piece").alias("_head")))
    first = F.col("_before") == 0
    body = positioned.join(head_len, "icao").select(
        "icao",
        (F.col("_head") + F.col("_before") - F.when(first, 0).otherwise(1)).cast("long").alias("offset"),
        F.when(first, F.col("entry")).otherwise(F.concat(F.lit("\n"), F.col("entry"))).alias("piece"),
    )
    return heads.select("icao", F.lit(0).cast("long").alias("offset"), "piece").unionByName(body)


def split_pieces(pieces: DataFrame, size: int = PART_SIZE) -> DataFrame:
    """Cut positioned pieces at every multiple of ``size``: adds ``part_no``."""
    start = F.col("offset")
    end = F.col("offset") + F.length("piece")
    first_part = F.floor(start / size).cast("long")
    last_part = F.floor((end - 1) / size).cast("long")
    cut = pieces.where(F.length("piece") > 0).select(
        "icao", "offset", "piece", F.explode(F.sequence(first_part, last_part)).alias("part_no"),
    )
    lo = F.greatest(start, F.col("part_no") * size)
    hi = F.least(end, (F.col("part_no") + 1) * size)
    return cut.select(
        "icao",
        F.col("part_no").cast("int").alias("part_no"),
        lo.alias("offset"),
        F.substring(F.col("piece"), (lo - start + 1).cast("int"), (hi - lo).cast("int")).alias("piece"),
    )


def assemble_parts(cut: DataFrame) -> DataFrame:
    """Join the pieces of each (icao, part_no) in offset order: ``part``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "piece")))
    return cut.groupBy("icao", "part_no").agg(
        F.array_join(F.transform(ordered, lambda x: x["piece"]), "").alias("part")
    )


def chunk_briefings(store: DataFrame, airports: DataFrame, offset_hours: float = 3.5) -> DataFrame:
    """Every notice briefing cut into parts of at most 4,000 code points."""
    return assemble_parts(split_pieces(notice_pieces(store, airports, offset_hours)))


def notice_briefings(store: DataFrame, airports: DataFrame, offset_hours: float = 3.5) -> DataFrame:
    """One whole briefing text per station: its parts joined in order."""
    parts = chunk_briefings(store, airports, offset_hours)
    ordered = F.array_sort(F.collect_list(F.struct("part_no", "part")))
    return parts.groupBy("icao").agg(
        F.array_join(F.transform(ordered, lambda x: x["part"]), "").alias("briefing")
    )


def briefing_sizes(store: DataFrame, airports: DataFrame) -> DataFrame:
    """Entries, length in code points and part count of every notice briefing.

    Computed from entry lengths alone; no briefing text is assembled.
    """
    entries = notice_entries(store).groupBy("icao").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.length("entry")).alias("_chars"),
    )
    stations = attach_airport_names(briefing_stations(airports, store), airports)
    sized = stations.join(entries, "icao", "left").select(
        "icao",
        F.coalesce(F.col("entries"), F.lit(0)).cast("long").alias("entries"),
        F.when(
            F.col("entries").isNotNull(),
            F.length(notice_heading(F.col("airport_name"), F.col("icao"))) + F.col("_chars") + F.col("entries") - 1,
        ).otherwise(F.length(no_notices_text(F.col("icao")))).cast("long").alias("chars"),
    )
    return sized.withColumn("parts", F.ceil(F.col("chars") / PART_SIZE).cast("int"))


def station_briefing_diff(before: DataFrame, after: DataFrame, airports: DataFrame,
                          offset_hours: float = 3.5) -> DataFrame:
    """Per station: does its notice briefing built from the ``after`` store
    differ from the one built from the ``before`` store?

    Parts are cut at fixed multiples of 4,000 code points, so two briefings
    are equal exactly when they have the same parts. The parts of both are
    joined on (icao, part_no), which spreads a very long briefing over many
    tasks; no whole briefing text is assembled. ``first_changed_part`` is
    the lowest differing part number, null when nothing changed.
    """
    old = chunk_briefings(before, airports, offset_hours).select("icao", "part_no", F.col("part").alias("_old"))
    new = chunk_briefings(after, airports, offset_hours).select("icao", "part_no", F.col("part").alias("_new"))
    differs = ~F.col("_old").eqNullSafe(F.col("_new"))
    diff = old.join(new, ["icao", "part_no"], "full").groupBy("icao").agg(
        F.count("_old").alias("parts_before"),
        F.count("_new").alias("parts_after"),
        F.count_if(differs).alias("parts_changed"),
        F.min(F.when(differs, F.col("part_no"))).alias("first_changed_part"),
    )
    return diff.withColumn("changed", F.col("parts_changed") > 0)


def chunk_text(text: Column, size: int = PART_SIZE) -> Column:
    """An array of ``struct<part_no, part>`` cutting a short text into parts."""
    n = F.greatest(F.ceil(F.length(text) / size), F.lit(1)).cast("int")
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda k: F.struct(k.alias("part_no"), F.substring(text, k * size + 1, size).alias("part")),
    )


def weather_heading(icao: Column) -> Column:
    return F.concat(F.lit("**METAR for "), icao, F.lit("**\n\n"))


def weather_fallback(icao: Column) -> Column:
    return F.concat(weather_heading(icao), F.lit("Was unable to fetch METAR for "), icao, F.lit(".\n"))


def weather_briefings(json_reports: DataFrame, json_codes: DataFrame, airports: DataFrame) -> DataFrame:
    """One weather briefing per station from its newest JSON report.

    ``json_reports`` are extracted JSON report records; ``json_codes`` the
    station codes of all JSON responses (usable or not). The newest usable
    response (greatest fetched_at, then payload_id) is chosen with a
    partially combined ``max_by``; the report is shown undecoded.
    """
    newest = json_reports.select(
        normalise_code(F.col("icao")).alias("icao"), "raw", "fetched_at", "payload_id",
    ).groupBy("icao").agg(F.max_by("raw", F.struct("fetched_at", "payload_id")).alias("raw"))
    codes = airports.select("icao").unionByName(
        json_codes.select(normalise_code(F.col("icao")).alias("icao"))
    ).distinct()
    return codes.join(newest, "icao", "left").select(
        "icao",
        F.when(F.col("raw").isNotNull(), F.concat(weather_heading(F.col("icao")), F.col("raw"), F.lit("\n")))
        .otherwise(weather_fallback(F.col("icao"))).alias("briefing"),
    )


def combined_briefings(observations: DataFrame, store: DataFrame, airports: DataFrame,
                       offset_hours: float = 3.5) -> DataFrame:
    """Per station: its observation followed by the notices active when it was fetched.

    ``observations`` has at most one row per station: ``icao``, ``report_id``,
    ``fetched_at`` and ``raw_metar``.
    """
    at = observations.select("icao", F.col("fetched_at").alias("_at"))
    stored = validity_bounds(store.withColumn("icao", normalise_code(F.col("icao"))))
    active = saved(
        stored.join(lookup(at), "icao").where(validity_status(F.col("_at")) == "active").select(*NOTICE_COLUMNS),
        "active-notices")
    counts = active.groupBy("icao").agg(F.count(F.lit(1)).alias("active_notices"))
    notices = notice_briefings(active, airports, offset_hours).withColumnRenamed("briefing", "_notices")
    return observations.join(counts, "icao", "left").join(notices, "icao", "left").select(
        "icao", "report_id", F.col("fetched_at").alias("observed_at"),
        F.coalesce("active_notices", F.lit(0)).cast("long").alias("active_notices"),
        F.concat(weather_heading(F.col("icao")), F.col("raw_metar"), F.lit("\n\n"),
                 F.coalesce("_notices", no_notices_text(F.col("icao")))).alias("briefing"),
    )


def answer_requests(validated: DataFrame, notice_parts: DataFrame, weather: DataFrame) -> DataFrame:
    """Route each validated request to its briefing parts.

    ``validated`` has request_id, status, category and icao. Rejected
    requests give one row with null part. Valid NOTAM requests get the
    notice parts of their code and METAR requests the weather briefing; a
    code with no briefing gets the no-notices text or the weather fallback.

    The answers hold every part once for each request, far more text than all
    briefings. So the join is split by part (see ``ANSWERS_PER_TASK``), and each
    part meets its requests one after another: a task's rows are few texts
    that repeat in a row, which Parquet stores once. No text is shuffled after
    the join. All inputs are read more than once, so pass saved tables.
    """
    key = ["category", "icao"]
    weather_parts = weather.select(
        F.lit("METAR").alias("category"), "icao", F.inline(chunk_text(F.col("briefing"))),
    )
    parts = notice_parts.select(F.lit("NOTAM").alias("category"), "icao", "part_no", "part").unionByName(
        weather_parts
    )
    ok = validated.where(F.col("status") == "ok").select("request_id", "status", *key)
    asked = ok.groupBy(*key).agg(F.count(F.lit(1)).alias("_requests"))
    held = parts.groupBy(*key).agg(F.count(F.lit(1)).alias("_parts"))
    answers = F.col("_requests") * F.col("_parts")
    share = F.greatest(answers / ANSWERS_PER_TASK, F.least(F.col("_parts") / PARTS_PER_TASK, answers / LEAST_ANSWERS))
    stations = saved(asked.join(held, key, "left").withColumn("_share", share), "asked-stations")
    fallback = F.when(F.col("category") == "NOTAM", no_notices_text(F.col("icao"))).otherwise(
        weather_fallback(F.col("icao"))
    )
    missing = stations.where("_parts IS NULL").select(*key, F.lit(0).alias("part_no"), fallback.alias("part"))

    tasks = max(validated.sparkSession.sparkContext.defaultParallelism, ceil(stations.agg(F.sum("_share")).first()[0] or 0))
    splits = lookup(stations.select(*key, F.coalesce(F.ceil("_share"), F.lit(1)).cast("int").alias("_splits")))
    split_parts = parts.unionByName(missing).join(splits, key).withColumn("_split", F.col("part_no") % F.col("_splits"))
    split_requests = ok.join(splits, key).withColumn("_split", F.explode(F.sequence(F.lit(0), F.col("_splits") - 1)))
    by = [*key, "_split"]
    answered = split_parts.drop("_splits").repartition(tasks, *by).join(split_requests.drop("_splits").repartition(tasks, *by), by).select(
        "request_id", "status", *key, F.col("part_no").cast("int").alias("part_no"), "part")
    rejected = validated.where(F.col("status") != "ok").select(
        "request_id", "status", "category", "icao",
        F.lit(None).cast("int").alias("part_no"), F.lit(None).cast("string").alias("part"),
    )
    return answered.unionByName(rejected)


# Result statements (DuckDB, over the tables as views) stating what the
# jobs above return; the tests compare each job with its statement.
ATTACH_AIRPORT_NAMES_SQL = f"""
SELECT c.icao, coalesce(a.name, 'Unknown Airport (' || c.icao || ')') AS airport_name
FROM (SELECT DISTINCT {sql_code('icao')} AS icao FROM notice_store) c
LEFT JOIN ({AIRPORTS_SQL}) a ON a.icao = c.icao
"""

WEATHER_BRIEFINGS_SQL = f"""
WITH usable AS (
  SELECT {sql_code('icao')} AS icao, fetched_at, payload_id,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.raw') = 'VARCHAR'
              THEN json_extract_string(body, '$.raw') END AS raw
  FROM payloads
  WHERE provider = 'weather_json' AND status IS NOT NULL AND status < 400 AND body IS NOT NULL AND body <> ''),
newest AS (SELECT icao, raw FROM (
  SELECT *, row_number() OVER (PARTITION BY icao ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM usable)
  WHERE rn = 1),
codes AS (SELECT icao FROM ({AIRPORTS_SQL})
          UNION SELECT {sql_code('icao')} FROM payloads WHERE provider = 'weather_json')
SELECT c.icao,
       '**METAR for ' || c.icao || '**' || chr(10) || chr(10) ||
       coalesce(n.raw, 'Was unable to fetch METAR for ' || c.icao || '.') || chr(10) AS briefing
FROM codes c LEFT JOIN newest n ON n.icao = c.icao
"""

MERGED_NOTICES_BY_AIRPORT_SQL = f"""
SELECT m.icao, coalesce(a.name, 'Unknown Airport (' || m.icao || ')') AS airport_name,
       m.notam_no, m.valid_from, m.valid_to, m.text, m.summary
FROM ({MERGED_STORE_SQL}) m LEFT JOIN ({AIRPORTS_SQL}) a ON a.icao = m.icao
"""
