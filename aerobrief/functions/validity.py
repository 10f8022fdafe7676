"""Validity times: parse NOTAM item B/C values, localise, and render them in
the Solar Hijri (Persian) calendar.

Everything is integer and timestamp arithmetic on built-in functions. The
calendar uses the public 33-year arithmetic cycle, which agrees with the
astronomical calendar for every day from 1950 to 2049, the whole range a
two-digit year can express here.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerobrief.functions.text import NOT_WS, SQL_NOT_WS, SQL_WS, WS

# Persian month names, Farvardin to Esfand, in calendar order.
PERSIAN_MONTHS = [
    "فروردین", "اردیبهشت", "خرداد", "تیر", "مرداد", "شهریور",
    "مهر", "آبان", "آذر", "دی", "بهمن", "اسفند",
]
# Persian weekday names, Saturday (0) to Friday (6). Three of them contain a
# zero-width non-joiner (U+200C), which is part of the spelling.
PERSIAN_WEEKDAYS = [
    "شنبه", "یک\u200cشنبه", "دوشنبه", "سه\u200cشنبه",
    "چهارشنبه", "پنج\u200cشنبه", "جمعه",
]
# Label words: permanent, hour, local time, estimated.
PERMANENT_LABEL = "دائمی"
HOUR_WORD = "ساعت"
LOCAL_WORD = "محلی"
ESTIMATED_WORD = "تخمینی"
INVALID_LABEL = "Invalid date"
NOT_AVAILABLE = "N/A"

# Days from 1970-01-01 back to the cycle origin used below (1 Farvardin of
# year 1 counted as day 1).
_EPOCH_SHIFT = 492268
_SPLIT_ONCE = rf"(?s)\A{WS}*({NOT_WS}+){WS}+({NOT_WS}.*)\z"
_DIGITS = r"\A[0-9]{10}(?:[0-9]{2})?\z"


def _tmp(prefix: str, name: str) -> str:
    return f"_{prefix}_{name}"


def with_validity_end(df: DataFrame, source: str, out: str, offset_hours: float | None = None) -> DataFrame:
    """Add ``out``: one validity end of ``source`` parsed, and optionally localised.

    Without ``offset_hours`` the struct is ``<kind, ts, estimated>`` where
    kind is ``ok``, ``permanent``, ``invalid`` or ``na`` and ``ts`` is the
    UTC instant. With it, the struct is ``<status, local_ts, year, month,
    day, weekday, estimated, label>``: the local time after adding the
    offset (no daylight saving), its Solar Hijri date (weekday 0 is
    Saturday) and the Persian label; fields that do not apply are null and
    ``estimated`` is false unless an ``EST`` suffix was read.

    Parsing: exactly ``N/A`` is kept as such. Anything else is upper-cased,
    and ``PERM`` is permanent. A value containing a space is split once at whitespace; the
    suffix ``EST`` marks an estimated time, other suffixes are ignored, and
    a space with nothing after it makes the value invalid. The rest must be
    ``YYMMDDhhmm`` or ``YYMMDDhhmmss`` in ASCII digits forming a real date
    and time (second 60 is rejected); years 00-49 are 20xx, 50-99 are 19xx.

    Each step is its own projection, so every intermediate value is computed
    once per row however often later steps use it.
    """
    t = partial(_tmp, out)
    up = F.col(t("u"))
    df = df.withColumn(t("u"), F.upper(F.col(source)))
    df = df.withColumn(t("sp"), F.instr(up, " ") > 0)
    df = df.withColumn(t("d"), F.when(F.col(t("sp")), F.regexp_extract(up, _SPLIT_ONCE, 1)).otherwise(up))
    df = df.withColumn(t("s"), F.when(F.col(t("sp")), F.regexp_extract(up, _SPLIT_ONCE, 2)).otherwise(F.lit("")))
    digits = F.col(t("d"))

    def part(start: int, n: int) -> Column:
        return F.substring(digits, start, n).cast("int")

    df = df.withColumn(t("ok"), F.coalesce(digits.rlike(_DIGITS), F.lit(False)))
    df = df.withColumn(t("yy"), F.when(F.col(t("ok")), part(1, 2)))
    df = df.withColumn(
        t("sec"), F.when(F.col(t("ok")) & (F.length(digits) == 12), part(11, 2)).otherwise(F.lit(0))
    )
    yy = F.col(t("yy"))
    year = yy + F.when(yy < 50, 2000).otherwise(1900)
    ts = F.try_make_timestamp_ntz(year, part(3, 2), part(5, 2), part(7, 2), part(9, 2), F.col(t("sec")))
    df = df.withColumn(t("ts"), F.when(F.col(t("ok")) & (F.col(t("sec")) < 60), ts))
    df = df.withColumn(
        t("kind"),
        F.when(up.isNull(), F.lit("invalid"))
        .when(F.col(source) == NOT_AVAILABLE, F.lit("na"))
        .when(up == "PERM", F.lit("permanent"))
        .when(F.col(t("ts")).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid")),
    )
    ok = F.col(t("kind")) == "ok"
    df = df.withColumn(t("est"), F.when(ok, F.col(t("s")) == "EST"))
    temps = [t(x) for x in ("u", "sp", "d", "s", "ok", "yy", "sec", "ts", "kind", "est")]
    if offset_hours is None:
        df = df.withColumn(
            out,
            F.struct(
                F.col(t("kind")).alias("kind"),
                F.when(ok, F.col(t("ts"))).alias("ts"),
                F.col(t("est")).alias("estimated"),
            ),
        )
        return df.drop(*temps)

    micros = int(round(offset_hours * 3_600_000_000))
    df = df.withColumn(t("lts"), F.when(ok, F.timestamp_add("MICROSECOND", F.lit(micros), F.col(t("ts")))))
    df = with_persian_date(df, F.to_date(F.col(t("lts"))), out)
    months = F.array(*[F.lit(m) for m in PERSIAN_MONTHS])
    weekdays = F.array(*[F.lit(w) for w in PERSIAN_WEEKDAYS])
    py, pm, pd_, wd = (F.col(t(x)) for x in ("py", "pm", "pd", "wd"))
    label_ok = F.concat(
        F.concat_ws(
            " ",
            F.element_at(weekdays, wd + 1),
            pd_.cast("string"),
            F.element_at(months, pm),
            F.concat(F.lit("("), pm.cast("string"), F.lit(")")),
            py.cast("string"),
            F.lit(HOUR_WORD),
            F.substring(F.col(t("lts")).cast("string"), 12, 8),
            F.lit(LOCAL_WORD),
        ),
        F.when(F.col(t("est")), F.lit(f" - {ESTIMATED_WORD}")).otherwise(F.lit("")),
    )
    kind = F.col(t("kind"))
    label = (
        F.when(ok, label_ok)
        .when(kind == "permanent", F.lit(PERMANENT_LABEL))
        .when(kind == "na", F.lit(NOT_AVAILABLE))
        .otherwise(F.lit(INVALID_LABEL))
    )
    df = df.withColumn(
        out,
        F.struct(
            kind.alias("status"),
            F.col(t("lts")).alias("local_ts"),
            F.when(ok, py).alias("year"),
            F.when(ok, pm).alias("month"),
            F.when(ok, pd_).alias("day"),
            F.when(ok, wd).alias("weekday"),
            F.coalesce(F.col(t("est")), F.lit(False)).alias("estimated"),
            label.alias("label"),
        ),
    )
    return df.drop(*temps, t("lts"), t("n"), t("py"), t("k"), t("pm"), t("pd"), t("wd"))


def with_persian_date(df: DataFrame, day: Column, prefix: str) -> DataFrame:
    """Add ``_<prefix>_py``, ``_pm``, ``_pd`` and ``_wd``: the Solar Hijri
    year, month, day and weekday (0 is Saturday) of the Gregorian ``day``."""
    t = partial(_tmp, prefix)
    df = df.withColumn(t("n"), F.unix_date(day) + F.lit(_EPOCH_SHIFT))
    n = F.col(t("n"))
    df = df.withColumn(t("py"), (F.lit(1) + F.floor((n * 33 + 3) / 12053)).cast("int"))
    year = F.col(t("py"))
    df = df.withColumn(t("k"), n - (F.lit(365) * (year - 1) + F.floor((year * 8 + 21) / 33)).cast("int"))
    k = F.col(t("k"))
    first_half = k < 186
    df = df.withColumn(
        t("pm"), F.when(first_half, F.floor(k / 31) + 1).otherwise(F.floor((k - 186) / 30) + 7).cast("int")
    )
    df = df.withColumn(
        t("pd"), F.when(first_half, F.pmod(k, F.lit(31)) + 1).otherwise(F.pmod(k - 186, F.lit(30)) + 1).cast("int")
    )
    return df.withColumn(t("wd"), F.pmod(F.dayofweek(day), F.lit(7)).cast("int"))


def sql_validity_end(expr: str) -> tuple[str, str]:
    """DuckDB: (kind, UTC timestamp) of one validity end, as SQL expressions."""
    up = f"upper({expr})"
    date_part = (
        f"CASE WHEN contains({up}, ' ') "
        f"THEN regexp_extract({up}, '(?s)^{SQL_WS}*({SQL_NOT_WS}+){SQL_WS}+{SQL_NOT_WS}.*$', 1) ELSE {up} END"
    )
    yy = f"CAST(substr({date_part}, 1, 2) AS INTEGER)"
    ts = (
        f"CASE WHEN regexp_full_match({date_part}, '[0-9]{{10}}([0-9]{{2}})?') THEN try_strptime("
        f"CAST({yy} + CASE WHEN {yy} < 50 THEN 2000 ELSE 1900 END AS VARCHAR) || substr({date_part}, 3, 8) || "
        f"CASE WHEN length({date_part}) = 12 THEN substr({date_part}, 11, 2) ELSE '00' END, '%Y%m%d%H%M%S') END"
    )
    kind = (
        f"CASE WHEN {up} IS NULL THEN 'invalid' WHEN {expr} = 'N/A' THEN 'na' WHEN {up} = 'PERM' THEN 'permanent' "
        f"WHEN ({ts}) IS NOT NULL THEN 'ok' ELSE 'invalid' END"
    )
    return kind, f"CAST(({ts}) AS TIMESTAMP)"
