"""Session settings and the shared working folder.

Jobs that must write before they can read back (publishing a store version,
exporting a CSV, streaming checkpoints) write under the shared folder the
cluster names in ``spark.checkpoint.dir``. Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from aerobrief.sinks import files

# Settings the jobs are tuned for. Bodies of collected pages reach 1 MB, so
# Arrow batches for the HTML extractors are bounded by bytes as well as rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "aerobrief",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``extra`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Raises when neither ``spark.checkpoint.dir`` nor a SparkContext
    checkpoint folder is set: a machine-local fallback would break on a
    cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/aerobrief/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point reliable ``DataFrame.checkpoint`` at the shared folder if unset."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


# Folders that ``saved`` made since the innermost ``clearing_saved`` block began.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared folder and
    read it back: the lineage is cut, every later use reads the files, and a
    lost executor costs a re-read rather than a recomputation. The folder
    stays, unless the call is made inside ``clearing_saved``."""
    path = fresh_dir(df.sparkSession, name)
    if (made := _made.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def clearing_saved(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables that jobs saved inside the block when it ends.

    Results are read from those tables when they are computed, so write them
    out inside the block. Tables saved by other blocks, threads or runs stay.
    Don't start a stream in the block that goes on after it.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for path in made:
            files.delete(spark, path)
