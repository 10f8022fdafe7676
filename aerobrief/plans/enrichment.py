"""Summary enrichment runs with a caller-supplied language model.

A run sends every distinct pending notice text to the model once, saves the
answers before using them (so a retried task or a repeated action never
calls the model again for applied rows), fills pending summaries, and
publishes the store as a new version. Failed calls leave their notices
pending for the next run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerobrief.functions.text import is_pending
from aerobrief.operators import enrich
from aerobrief.sinks import store as store_sink

Model = Callable[[str], str]


def enrichment_round(store: DataFrame, terms: DataFrame, model_factory: Callable[[], Model],
                     work_root: str, round_no: int) -> tuple[DataFrame, int]:
    """One round: summarise pending texts, apply, publish. Returns (store, filled)."""
    spark = store.sparkSession
    prompts = enrich.build_prompts(store, terms)
    results_path = f"{work_root}/results/round={round_no}"
    enrich.summarize_prompts(prompts, model_factory).write.mode("overwrite").parquet(results_path)
    results = spark.read.parquet(results_path)
    before = store.where(is_pending(F.col("summary"))).count()
    store_sink.publish_store(enrich.apply_summaries(store, results), f"{work_root}/store")
    updated = store_sink.read_store(spark, f"{work_root}/store")
    after = updated.where(is_pending(F.col("summary"))).count()
    return updated, before - after


def enrich_notice_summaries(spark: SparkSession, store: DataFrame, terms: DataFrame,
                            model_factory: Callable[[], Model], work_root: str) -> DataFrame:
    """One enrichment run over ``store``; returns the published store."""
    updated, _ = enrichment_round(store, terms, model_factory, work_root, 1)
    return updated


def enrich_until_settled(spark: SparkSession, store: DataFrame, terms: DataFrame,
                         model_factory: Callable[[], Model], work_root: str) -> DataFrame:
    """Repeat enrichment rounds until a round fills nothing new."""
    round_no = 1
    current, filled = enrichment_round(store, terms, model_factory, work_root, round_no)
    while filled > 0:
        round_no += 1
        current, filled = enrichment_round(current, terms, model_factory, work_root, round_no)
    return current
