"""Telling rows apart, whatever columns their table has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobrief.session import saved


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, followed by as many underscores as it takes to differ from all columns, also in another case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, column: str, name: str) -> DataFrame:
    """Save ``df`` with a number of its own for every row, which every later
    read finds unchanged, so that rows can be told apart when their ids can't."""
    return saved(df.withColumn(column, F.monotonically_increasing_id()), name)
