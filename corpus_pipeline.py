"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns a table that is written as
Parquet and read again as the next stage's ``docs``. All but the last keep the
columns of ``documents``. ``root`` is the folder of tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerobrief.llm.mixing import apply_mix
from aerobrief.llm.near_duplicates import drop_near_duplicates
from aerobrief.llm.packing import pack_documents
from aerobrief.llm.repetition import keep_varied
from aerobrief.llm.secret_scan import mask_secrets
from aerobrief.session import saved


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop short and repetitive documents."""
    return keep_varied(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word runs overlap by 80 percent or more."""
    return drop_near_duplicates(docs, percent=80)


def secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask credentials that look live, and measure the texts again."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return apply_mix(docs)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4,096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
