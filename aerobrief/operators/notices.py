"""Notice jobs: decoding, stacking feeds, the merge rule, ordering, validity.

The merge keeps, per (icao, notam_no), the row that is greatest under one
total order: greatest summary first (code-point order, null lowest), then
the origin (store, then sections feed, then table feed), then the smallest
row by its columns with nulls last. Because it is a maximum under a total
order, merging is idempotent, independent of partitioning and row order,
and folding snapshots in any number of steps gives the same store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerobrief import schemas
from aerobrief.functions.notice_fields import decode_notice_columns
from aerobrief.functions.text import collapse_ws, normalise_code, sql_code
from aerobrief.functions.validity import with_validity_end
from aerobrief.session import ensure_checkpoint_dir
from aerobrief.sources.tables import normalise_notices

NOTICE_COLUMNS = schemas.NOTICE_COLUMNS
KEY = ["icao", "notam_no"]

# Origin ranks: lower wins a tie between equal summaries.
ORIGIN_STORE = 0
ORIGIN_SECTIONS = 1
ORIGIN_TABLE = 2
FEED_ORIGIN = {"sections": ORIGIN_SECTIONS, "table": ORIGIN_TABLE}
PROVIDER_ORIGIN = {"notice_sections": ORIGIN_SECTIONS, "notice_table": ORIGIN_TABLE}


def decode_notices(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Decode raw notice records into the eleven notice fields.

    One row per record, even when nothing matches. ``icao`` is the
    requested station, stripped and upper-cased (item A is never read), and
    ``summary`` starts null. Record columns named in ``carry`` (such as
    ``provider`` or ``fetched_at``) are kept after ``pos``, so callers never
    join back to the records and pages are parsed once. Built-in
    expressions only, so this runs inside whole-stage codegen with no
    shuffle.
    """
    collapsed = records.select(
        "payload_id", "pos", *carry, "icao", collapse_ws(F.col("raw")).alias("_text"),
    )
    return collapsed.select(
        "payload_id",
        "pos",
        *carry,
        normalise_code(F.col("icao")).alias("icao"),
        *decode_notice_columns(F.col("_text")),
        F.lit(None).cast("string").alias("summary"),
    )


def _origin(source: Column, ranks: dict[str, int]) -> Column:
    """``origin_rank`` for a feed or provider name; null for anything else."""
    rank = F.lit(None).cast("int")
    for name, value in ranks.items():
        rank = F.when(source == name, F.lit(value)).otherwise(rank)
    return rank.alias("origin_rank")


def feed_rows(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows as notice columns plus ``origin_rank`` by feed."""
    return snapshots.select(*NOTICE_COLUMNS, _origin(F.col("feed"), FEED_ORIGIN))


def store_rows(store: DataFrame) -> DataFrame:
    """Store rows as notice columns plus ``origin_rank`` 0."""
    return store.select(*NOTICE_COLUMNS, F.lit(ORIGIN_STORE).alias("origin_rank"))


def union_feeds(*ranked: DataFrame) -> DataFrame:
    """Stack notice tables by column name; missing columns are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), ranked)


def merge_order() -> list[Column]:
    """The total order of the merge rule, best first."""
    rest = [c for c in NOTICE_COLUMNS if c not in KEY and c != "summary"]
    return [
        F.col("summary").desc_nulls_last(),
        F.col("origin_rank").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ["icao", "notam_no"] + rest],
    ]


def best_per_key(ranked: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Keep the best row per (icao, notam_no) under the merge order, or ``order``.

    Input must already be normalised and carry ``origin_rank``. A null
    notice number is one key per station. Planned as a top-1 window, which
    Spark limits per partition before the shuffle, so repeated copies of a
    notice collapse map-side.
    """
    window = Window.partitionBy(*KEY).orderBy(*(order or merge_order()))
    return (
        ranked.withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .select(*NOTICE_COLUMNS)
    )


def merge_notices(store: DataFrame | None, snapshots: DataFrame | None = None,
                  records: DataFrame | None = None) -> DataFrame:
    """Upsert feed notices into a store: one row per (icao, notam_no).

    ``store`` (may be None for a first run) and ``snapshots`` (with a
    ``feed`` column) are normalised here; ``records`` are decoded records
    with a ``provider`` column, ranked by provider. Nothing is expired or
    deleted.
    """
    parts = []
    if store is not None:
        parts.append(store_rows(normalise_notices(store.select(*NOTICE_COLUMNS))))
    if snapshots is not None:
        parts.append(feed_rows(normalise_notices(snapshots.select("feed", *NOTICE_COLUMNS))))
    if records is not None:
        ranked = normalise_notices(records.select(*NOTICE_COLUMNS, "provider"))
        parts.append(ranked.select(*NOTICE_COLUMNS, _origin(F.col("provider"), PROVIDER_ORIGIN)))
    if not parts:
        raise ValueError("nothing to merge")
    return best_per_key(union_feeds(*parts))


def replay_merges(store: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The store after merging the snapshots into it one fetch time after another.

    What an earlier merge kept wins later ties, so equal summaries are decided by
    the store, then by the earliest fetch, then by the merge order. One pass under
    that order gives the final store, whatever the number of fetch times.
    """
    stored = store_rows(normalise_notices(store.select(*NOTICE_COLUMNS)))
    fetched = normalise_notices(snapshots.select("feed", "fetched_at", *NOTICE_COLUMNS)).select(
        *NOTICE_COLUMNS, _origin(F.col("feed"), FEED_ORIGIN), "fetched_at")
    best_summary, *ties = merge_order()
    from_store = F.coalesce(F.col("origin_rank") == ORIGIN_STORE, F.lit(False))
    return best_per_key(union_feeds(stored, fetched), [best_summary, from_store.desc(), F.col("fetched_at").asc_nulls_last(), *ties])


def deduplicate_notices(snapshots: DataFrame) -> DataFrame:
    """Best copy per (icao, notam_no) among feed snapshots alone."""
    return merge_notices(None, snapshots)


def global_sequence(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """Add a 0-based position under ``order`` without a single-task window.

    The rows are range-partitioned and sorted, saved once with a reliable
    checkpoint (so the position is stable even if a task is retried), then
    each row's position is its rank inside its partition plus the row count
    of all earlier partitions. Only one row per partition reaches the
    prefix sum over that small table.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local).cast("long"))
        .drop("_part", "_mono", "_offset")
    )


def saved_order() -> list[Column]:
    """The store's saved and served order: summary descending (null as ''),
    then icao, notam_no and the other columns ascending, nulls last."""
    rest = [c for c in NOTICE_COLUMNS if c not in ("icao", "notam_no", "summary")]
    return [
        F.coalesce(F.col("summary"), F.lit("")).desc(),
        F.col("icao").asc_nulls_last(),
        F.col("notam_no").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in rest],
        F.col("summary").asc_nulls_last(),
    ]


def order_notices(notices: DataFrame) -> DataFrame:
    """The store in saved order with its 0-based position ``seq``."""
    return global_sequence(notices.select(*NOTICE_COLUMNS), saved_order()).select("seq", *NOTICE_COLUMNS)


def localize_validity(notices: DataFrame, offset_hours: float = 3.5) -> DataFrame:
    """Both validity ends as local time, Persian date and Persian label."""
    ends = notices.select("icao", "notam_no", "valid_from", "valid_to")
    ends = with_validity_end(ends, "valid_from", "f", offset_hours)
    ends = with_validity_end(ends, "valid_to", "t", offset_hours)
    fields = ["status", "local_ts", "year", "month", "day", "weekday", "estimated", "label"]
    return ends.select(
        "icao", "notam_no",
        *[F.col(f"f.{x}").alias(f"from_{x}") for x in fields],
        *[F.col(f"t.{x}").alias(f"to_{x}") for x in fields],
    )


def validity_bounds(notices: DataFrame) -> DataFrame:
    """Adds ``_from`` and ``_to`` structs ``<kind, ts, estimated>`` read in UTC."""
    return with_validity_end(with_validity_end(notices, "valid_from", "_from"), "valid_to", "_to")


def validity_status(t: Column) -> Column:
    """Status at ``t`` of a notice with the bounds of ``validity_bounds``.

    Both ends are inclusive. A permanent end is open; an unreadable start,
    or an unreadable end that is not permanent, makes the status unknown.
    """
    readable = ("ok", "permanent")
    return (
        F.when(
            ~F.col("_from.kind").isin(*readable) | ~F.col("_to.kind").isin(*readable),
            F.lit("unknown"),
        )
        .when(F.col("_from.ts") > t, F.lit("future"))
        .when(F.col("_to.ts") < t, F.lit("expired"))
        .otherwise(F.lit("active"))
    )


def dated_notices(store: DataFrame) -> DataFrame:
    """One row per notice whose validity can be read, with ``from_ts`` and ``to_ts``; permanent ends are null."""
    bounds = validity_bounds(merge_notices(store))
    readable = F.col("_from.kind").isin("ok", "permanent") & F.col("_to.kind").isin("ok", "permanent")
    return bounds.where(readable).select(*NOTICE_COLUMNS, F.col("_from.ts").alias("from_ts"), F.col("_to.ts").alias("to_ts"))


def notice_status_at(store: DataFrame, instant: str) -> DataFrame:
    """Classify each notice as active, future, expired or unknown at ``instant``."""
    return validity_bounds(store).select(
        normalise_code(F.col("icao")).alias("icao"),
        "notam_no",
        F.col("_from.ts").alias("from_ts"),
        F.col("_to.ts").alias("to_ts"),
        validity_status(F.lit(instant).cast("timestamp_ntz")).alias("status"),
    )


# Result statements (DuckDB, over the tables as views) stating what the
# jobs above return; the tests compare each job with its statement.
_REST = ["q_code", "valid_from", "valid_to", "schedule", "text", "lower_limit", "upper_limit", "created_time"]


def _sql_normalised(table: str, rank: str, more: str = "") -> str:
    cols = ", ".join(f"nullif({c}, '') AS {c}" for c in NOTICE_COLUMNS if c != "icao")
    return f"SELECT nullif({sql_code('icao')}, '') AS icao, {cols}, {rank} AS origin_rank{more} FROM {table}"


_SQL_MERGE_ORDER = ", ".join(
    ["summary DESC NULLS LAST", "origin_rank"] + [f"{c} ASC NULLS LAST" for c in ["icao", "notam_no"] + _REST]
)
_SQL_FEED_RANK = "CASE feed WHEN 'sections' THEN 1 WHEN 'table' THEN 2 END"
_COLS = ", ".join(NOTICE_COLUMNS)

MERGED_STORE_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY icao, notam_no ORDER BY {_SQL_MERGE_ORDER}) AS rn
  FROM ({_sql_normalised("notice_store", "0")} UNION ALL {_sql_normalised("notice_snapshots", _SQL_FEED_RANK)})
) WHERE rn = 1
"""

REPLAYED_STORE_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY icao, notam_no ORDER BY summary DESC NULLS LAST,
                               fetched_at NULLS FIRST, {_SQL_MERGE_ORDER}) AS rn
  FROM ({_sql_normalised("notice_store", "0", ", NULL AS fetched_at")}
        UNION ALL {_sql_normalised("notice_snapshots", _SQL_FEED_RANK, ", fetched_at")})
) WHERE rn = 1
"""

DEDUPLICATED_SNAPSHOTS_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY icao, notam_no ORDER BY {_SQL_MERGE_ORDER}) AS rn
  FROM ({_sql_normalised("notice_snapshots", _SQL_FEED_RANK)})
) WHERE rn = 1
"""

UNION_FEEDS_SQL = f"""
SELECT {_COLS}, 0 AS origin_rank FROM notice_store
UNION ALL
SELECT {_COLS}, {_SQL_FEED_RANK} AS origin_rank FROM notice_snapshots
"""

ORDERED_STORE_SQL = f"""
SELECT row_number() OVER (ORDER BY coalesce(summary, '') DESC, icao NULLS LAST, notam_no NULLS LAST,
       {", ".join(f"{c} NULLS LAST" for c in _REST)}, summary NULLS LAST) - 1 AS seq, {_COLS}
FROM ({MERGED_STORE_SQL})
"""

READ_NOTICES_SQL = f"""
SELECT feed, fetched_at, nullif({sql_code('icao')}, '') AS icao,
       {", ".join(f"nullif({c}, '') AS {c}" for c in NOTICE_COLUMNS if c != "icao")}
FROM notice_snapshots
"""

COLLAPSED_STORE_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY icao, notam_no ORDER BY {_SQL_MERGE_ORDER}) AS rn
  FROM ({_sql_normalised("notice_store", "0")})
) WHERE rn = 1
"""

NOTICE_CHANGES_SQL = f"""
SELECT n.icao, n.notam_no,
       CASE WHEN o.icao IS NULL AND o.notam_no IS NULL AND o.found IS NULL THEN 'added'
            WHEN n.summary IS DISTINCT FROM o.summary
                 AND {" AND ".join(f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in _REST)} THEN 'summary'
            WHEN n.text IS DISTINCT FROM o.text THEN 'text'
            ELSE 'other' END AS change,
       o.text AS old_text, n.text AS new_text, o.summary AS old_summary, n.summary AS new_summary
FROM ({MERGED_STORE_SQL}) n
LEFT JOIN (SELECT *, true AS found FROM ({COLLAPSED_STORE_SQL})) o
  ON n.icao IS NOT DISTINCT FROM o.icao AND n.notam_no IS NOT DISTINCT FROM o.notam_no
WHERE o.found IS NULL OR {" OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in _REST + ["summary"])}
"""
