"""Readers for the collected tables.

Every reader passes an explicit schema. Tables live as Parquet under one
root folder, one ``<name>.parquet`` per table; the readers take that root
(or a full path) as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from aerobrief import schemas
from aerobrief.functions.text import blank_as_null, normalise_code, sql_code, sql_strip, strip_ws
from aerobrief.sinks import files

TABLE_SCHEMAS = {
    "stations": schemas.STATIONS,
    "glossary": schemas.GLOSSARY,
    "providers": schemas.PROVIDERS,
    "payloads": schemas.PAYLOADS,
    "weather_reports": schemas.WEATHER_REPORTS,
    "notice_snapshots": schemas.NOTICE_SNAPSHOTS,
    "notice_store": schemas.NOTICE,
    "summary_results": schemas.SUMMARY_RESULTS,
    "requests": schemas.REQUESTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *, missing_ok: bool = False) -> DataFrame:
    """Read one table with its explicit schema.

    With ``missing_ok`` an absent table reads as empty instead of failing.
    """
    schema = TABLE_SCHEMAS[name]
    path = table_path(root, name)
    if missing_ok and not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy work at least one partition per core.

    A large scan already has many splits and is left alone; a small table
    stored as one row group gets a round-robin repartition so decoding is
    not serial.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``ordinal``, a key that increases with row position in file order.

    Used only for the small fixed lookup lists (airports, glossary), whose
    meaning depends on line order. It is assigned at the scan, before any
    shuffle: the partition index and the row's place inside its partition,
    which for a single-file list is file order.
    """
    return df.withColumn("ordinal", F.monotonically_increasing_id())


def airports(stations: DataFrame) -> DataFrame:
    """One display name per normalised station code.

    Codes are stripped and upper-cased and names stripped; rows whose code or
    name ends up empty are dropped, and when a code repeats the last row in
    file order wins. ``stations`` must already carry ``ordinal``.
    """
    cleaned = stations.select(
        normalise_code(F.col("icao")).alias("icao"),
        strip_ws(F.col("airport_name")).alias("name"),
        "ordinal",
    ).where((F.col("icao") != "") & (F.col("name") != ""))
    return cleaned.groupBy("icao").agg(F.max_by("name", "ordinal").alias("name"))


def read_airports(spark: SparkSession, root: str) -> DataFrame:
    """The airport list as (icao, name); a missing list gives an empty table."""
    return airports(with_file_order(read_table(spark, root, "stations", missing_ok=True)))


def row_positions(df: DataFrame) -> DataFrame:
    """Replace ``ordinal`` (from ``with_file_order``) by the 0-based row position.

    The order key holds the partition index in its upper bits and the row's
    place inside the partition in the lower 33; the position is that place
    plus the row counts of all earlier partitions, taken from a table with
    one row per partition.
    """
    part = F.shiftright(F.col("ordinal"), 33)
    counts = df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = F.col("ordinal") - F.shiftleft(F.col("_part"), 33)
    return (
        df.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn("ordinal", (F.col("_offset") + local).cast("long"))
        .drop("_part", "_offset")
    )


def glossary_terms(glossary: DataFrame) -> DataFrame:
    """One row per exact term: first position and last expansion, untrimmed.

    ``glossary`` must already carry ``ordinal``; the result's ``ordinal`` is
    the 0-based row position of the term's first row.
    """
    numbered = row_positions(glossary)
    return numbered.where(F.col("term").isNotNull()).groupBy("term").agg(
        F.max_by("expansion", "ordinal").alias("expansion"),
        F.min("ordinal").alias("ordinal"),
    )


def read_glossary(spark: SparkSession, root: str) -> DataFrame:
    """The abbreviation glossary as (term, expansion, ordinal); missing gives empty."""
    return glossary_terms(with_file_order(read_table(spark, root, "glossary", missing_ok=True)))


def _listed_csv(spark: SparkSession) -> DataFrameReader:
    """A reader for lists that people keep by hand: rows may lack cells."""
    return spark.read.options(header="true", encoding="UTF-8", quote='"', escape='"', multiLine="true", mode="PERMISSIVE",
                              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")


def read_airport_csv(spark: SparkSession, path: str) -> DataFrame:
    """``read_airports`` from a CSV file, read by position: code, then name.

    The first line is skipped whatever it says. A missing file gives an empty list.
    """
    if not files.exists(spark, path):
        return airports(with_file_order(spark.createDataFrame([], schemas.STATIONS)))
    return airports(with_file_order(_listed_csv(spark).schema(schemas.STATIONS).csv(path)))


def read_glossary_csv(spark: SparkSession, path: str) -> DataFrame:
    """``read_glossary`` from a CSV file with the columns ``English`` and ``Farsi``, in any order.

    Cells aren't trimmed, and an empty one is ''. A missing file, or one without
    both columns, gives an empty list.
    """
    rows = _listed_csv(spark).csv(path) if files.exists(spark, path) else None
    if rows is None or not {"English", "Farsi"} <= set(rows.columns):
        return glossary_terms(with_file_order(spark.createDataFrame([], schemas.GLOSSARY)))
    cell = lambda name: F.coalesce(F.col(name), F.lit(""))
    return glossary_terms(with_file_order(rows.select(cell("English").alias("term"), cell("Farsi").alias("expansion"))))


def normalise_notices(df: DataFrame) -> DataFrame:
    """Normalise codes and read '' as null in every notice field.

    Other columns (such as ``feed`` or ``fetched_at``) pass through.
    """
    cols = []
    for name in df.columns:
        if name == "icao":
            cols.append(blank_as_null(normalise_code(F.col("icao"))).alias("icao"))
        elif name in schemas.NOTICE_COLUMNS:
            cols.append(blank_as_null(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def read_notices(spark: SparkSession, root: str) -> DataFrame:
    """The feeds' notice snapshots with normalised codes and '' as null."""
    return normalise_notices(read_table(spark, root, "notice_snapshots"))


# Result statements (DuckDB, over the tables as views) stating what the
# readers above return; the tests compare each reader with its statement.
AIRPORTS_SQL = f"""
SELECT icao, arg_max(name, ord) AS name FROM (
  SELECT {sql_code('icao')} AS icao, {sql_strip('airport_name')} AS name, ord
  FROM (SELECT *, row_number() OVER () AS ord FROM stations))
WHERE icao <> '' AND name <> '' GROUP BY icao
"""

GLOSSARY_SQL = """
SELECT term, arg_max(expansion, ord) AS expansion, min(ord) AS ordinal
FROM (SELECT *, row_number() OVER () - 1 AS ord FROM glossary)
WHERE term IS NOT NULL GROUP BY term
"""
