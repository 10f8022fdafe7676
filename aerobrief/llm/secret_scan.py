r"""Find credentials in texts and tell live ones from widely copied examples.

Assignments such as ``token = "..."``, access key ids and long hex strings are
found in every whole text, as well as long mixed strings that may be keys. The
found values' hashes are counted over the corpus by distinct owners and
repositories: a value that several owners publish is a copied example, one that
few have looks live. Mixed strings are reported only if they look live.

Only built-in column functions are used, and only hashes of values are stored.
Null texts count as empty. Rows that repeat an id are reported separately. An
empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerobrief.llm.rows import unused_name
from aerobrief.session import saved

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds in the order of their reports: pattern, group of the value, its least length.
KINDS = {
    "assign": (ASSIGN, 2, 6),
    "access": (r"(AKIA[A-Z0-9]{16,})", 1, 20),
    "hex": (r"([0-9a-f]{24,})", 1, 24),
    "key": (r"([A-Za-z0-9_-]{32,})", 1, 32),
}
BASE_KINDS = ("assign", "access", "hex")
EXAMPLE_OWNERS = 5
FOUND = "array<struct<start:int,rank:int,end:int,value_start:int,value:bigint>>"
MASK = "[secret]"


def _spans(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """Where ``pattern`` matches, in code points, from the matches and the text between them."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    empty = F.array().cast(FOUND)

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["between"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        (end - F.length(x["value"])).alias("value_start"), F.xxhash64(x["value"]).alias("value"))
        wanted = F.length(x["value"]) >= least
        if rank >= len(BASE_KINDS):  # words and numbers alone are no keys
            wanted &= x["value"].rlike("[a-z]") & x["value"].rlike("[A-Z]") & x["value"].rlike("[0-9]")
        return F.struct(end.alias("at"), F.when(wanted, F.array_append(a["out"], span)).otherwise(a["out"]).alias("out"))

    zipped = F.arrays_zip(between.alias("between"), matches.alias("match"), values.alias("value"))
    spans = F.aggregate(zipped, F.struct(F.lit(0).alias("at"), empty.alias("out")), step, lambda a: a["out"])
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def _found(text: Column) -> Column:
    return F.array_sort(F.concat(*[_spans(text, i, *kind) for i, kind in enumerate(KINDS.values())]))


def _written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kind = lambda x: F.element_at(F.array(*map(F.lit, KINDS)), x["rank"] + 1)
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", kind(x), x["start"], x["end"])), ",")


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", owner_column: str = "source",
                 repository_column: str = "doc_id") -> DataFrame:
    """Per document: ``found``, its spans by start with ``live`` for each, and ``text_key``, its text's hash."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = saved(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_key"),
        F.col(owner_column).alias("owner"), F.col(repository_column).alias("repository"), _found(text).alias("found"),
    ), "secrets")
    spans = rows.where(F.size("found") > 0).select("row", "owner", "repository", F.explode("found").alias("span"))
    spread = spans.groupBy(F.col("span.value").alias("value")).agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    live = (F.col("owners") < EXAMPLE_OWNERS) | (F.col("repositories") < EXAMPLE_OWNERS)
    judged = (
        spans.join(spread, F.col("span.value") == F.col("value"))
        .where((F.col("span.rank") < len(BASE_KINDS)) | live)
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("span.start", "span.rank", "span.end", "span.value_start", live.alias("live")))).alias("judged"))
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,value_start:int,live:boolean>>")
    return rows.join(judged, "row", "left").select("doc_id", "text_key", F.coalesce("judged", none).alias("found"))


def secret_report(docs: DataFrame, **columns) -> DataFrame:
    """Per document: the number of spans of each base kind, a digest of those, and all spans."""
    base = F.filter("found", lambda x: x["rank"] < len(BASE_KINDS))
    count = lambda i: F.size(F.filter("found", lambda x: x["rank"] == i)).cast("long")
    return scan_secrets(docs, **columns).select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)],
        F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda x: x["live"])).cast("long").alias("n_live"))


def mask_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **columns) -> DataFrame:
    """All documents, with live-looking values replaced in their texts; copied examples stay."""
    spans = unused_name(docs, "secrets")
    live = (
        scan_secrets(docs, id_column=id_column, text_column=text_column, **columns)
        .select(F.col("doc_id").alias("_secret_id"), F.col("text_key").alias("_secret_text"), F.filter("found", lambda x: x["live"]).alias(spans))
        .where(F.size(spans) > 0).dropDuplicates(["_secret_id", "_secret_text"])
    )
    text = F.col(text_column)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(a: Column, x: Column) -> Column:
        # Spans may overlap: what an earlier one has covered isn't covered again.
        new = x["value_start"] >= a["at"]
        kept = F.concat(a["out"], F.substring(text, a["at"] + 1, x["value_start"] - a["at"]), F.lit(MASK))
        return F.struct(F.greatest(a["at"], x["end"]).alias("at"), F.when(new, kept).otherwise(a["out"]).alias("out"))

    by_value = F.array_sort(spans, lambda a, b: a["value_start"] - b["value_start"])
    masked = F.aggregate(by_value, start, step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    same = docs[id_column].eqNullSafe(live["_secret_id"]) & (F.xxhash64(docs[text_column]) == live["_secret_text"])
    new_text = F.when(F.col(spans).isNull(), text).otherwise(masked).alias(text_column)
    return docs.join(live, same, "left").select(*[new_text if c == text_column else docs[c] for c in docs.columns])
