"""How many different people asked about a station in any period, from small daily summaries.

A summary stands for the set of a day's users in a few kilobytes. Summaries merge
without counting anyone twice, so the requests themselves are read once only, and
requests that are delivered again or late are simply added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobrief.operators.requests import with_validation

# 2 to this power registers: counts are off by about 0.83 / sqrt(4096) = 1.3 percent, as a standard error.
SKETCH_BITS = 12


def daily_users(requests: DataFrame) -> DataFrame:
    """One summary (``users``) per day and station of the users with a valid request."""
    return (
        with_validation(requests).where("status = 'ok'")
        .groupBy(F.to_date("ts").alias("day"), "icao").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    )


def users_in_periods(days: DataFrame, periods: list[tuple[str, str]]) -> DataFrame:
    """Estimated users per station in each period, from its first day to before its last one.

    ``days`` are daily summaries, of which a day and station may have several.
    """
    listed = F.array(*[F.struct(F.lit(a).cast("date").alias("from_day"), F.lit(b).cast("date").alias("to_day")) for a, b in periods])
    inside = F.filter(listed, lambda p: (p["from_day"] <= F.col("day")) & (F.col("day") < p["to_day"]))
    return (
        days.select("icao", "users", F.inline(inside))
        .groupBy("icao", "from_day", "to_day").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))
    )
