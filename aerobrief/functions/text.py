"""String column helpers shared by every job.

Java's ``\\s`` misses the no-break space and other Unicode spaces, and
``(?U)\\s`` misses U+001C to U+001F, while the collected texts are produced
by tools that treat all of them as whitespace. ``WS`` is the full class,
spelled out so it means the same on every JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: ASCII whitespace, the
# separators U+001C to U+001F, NEL, no-break space and the Unicode spaces.
WS = r"[\t\n\x0b\f\r \x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
NOT_WS = WS.replace("[", "[^", 1)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return F.regexp_replace(col, rf"\A{WS}+|{WS}+\z", "")


def collapse_ws(col: Column) -> Column:
    """Turn every run of whitespace into one space.

    Most characters are printable ASCII, so each is first tested for that, and single
    spaces are left as they are.
    """
    return F.regexp_replace(col, rf"[[^!-~]&&{WS}]{{2,}}|[[^ -~]&&{WS}]", " ")


def normalise_code(col: Column) -> Column:
    """Station code as matched everywhere: stripped and upper-cased."""
    return F.upper(strip_ws(col))


def blank_as_null(col: Column) -> Column:
    """'' becomes null; other values, including whitespace-only, are kept."""
    return F.nullif(col, F.lit(""))


def is_pending(summary: Column) -> Column:
    """A summary still to be written: null or exactly ''."""
    return summary.isNull() | (summary == F.lit(""))


def has_text(col: Column) -> Column:
    """True when the value holds at least one non-whitespace character."""
    return F.coalesce(strip_ws(col) != F.lit(""), F.lit(False))


# The same whitespace class in RE2 spelling, for the DuckDB result
# statements that state what the jobs return.
SQL_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
SQL_NOT_WS = SQL_WS.replace("[", "[^", 1)


def sql_strip(expr: str) -> str:
    """DuckDB: ``expr`` stripped of surrounding whitespace of any kind."""
    return f"regexp_replace({expr}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')"


def sql_code(expr: str) -> str:
    """DuckDB: a station code normalised (stripped, upper-cased)."""
    return f"upper({sql_strip(expr)})"
