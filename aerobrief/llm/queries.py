"""Ready-to-run jobs over a folder of tables: ``<job>(spark, root)``.

Each applies one operator to a whole table, ``documents`` unless said otherwise.
Vocabulary files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerobrief.llm.language import identify_language, train_language_model
from aerobrief.llm.license_scan import license_report
from aerobrief.llm.manifest import FIELDS, build_manifest, folded_root, leaf_hash, proof_hash
from aerobrief.llm.mixing import mix_sources
from aerobrief.llm.near_duplicates import near_duplicate_groups
from aerobrief.llm.packing import pack_documents
from aerobrief.llm.quality import score_quality, train_quality_model
from aerobrief.llm.repetition import repetition_report
from aerobrief.llm.secret_scan import secret_report
from aerobrief.llm.sharding import assign_shards
from aerobrief.llm.token_alignment import align_tokens
from aerobrief.llm.token_files import read_documents, write_tokens
from aerobrief.llm.top_scores import top_scores
from aerobrief.session import fresh_dir

SHARDS = 24


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality, with a model that saw four fifths of the labels."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = _fold(F.col("doc_id"), 5) == 0
    model = train_quality_model(docs, labels.where(~held_out))
    scores = score_quality(docs, model)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids as binary files and list what the files hold."""
    path = fresh_dir(spark, "token-files")
    write_tokens(_table(spark, root, "documents"), path, _vocabulary("byte_bpe_50k.json"), end_id=0)
    return read_documents(spark, path)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth vector of ``embeddings``, the five others with the highest inner product."""
    return top_scores(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix the sources by weights 1, 2, 3 and report what is taken of each document."""
    mix = mix_sources(_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document's tokens into sequences of 4,096."""
    return pack_documents(_table(spark, root, "documents"), _vocabulary("word_bpe_49k.json"), end_id=2, length=4096)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose sets of five-word runs overlap by 85 percent or more."""
    return near_duplicate_groups(_table(spark, root, "documents"), percent=85)


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Find credentials in every document."""
    return secret_report(_table(spark, root, "documents"))


def repetition(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document's repetition and tell which ones pass the quality rules."""
    return repetition_report(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "duplicate_share", "duplicate_line_chars")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Identify every document's language, with a model that saw two thirds of them."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(_fold(F.col("doc_id"), 3) == 1, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal every document out to 24 shards of nearly equal bytes."""
    return assign_shards(_table(spark, root, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Align every document's tokens in a byte-level and in a sentence-piece vocabulary."""
    return align_tokens(_table(spark, root, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """Build a manifest of all documents and check against it a copy in which a third of the texts lost their capitals."""
    lower_cased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    text = F.when(_fold(F.col("doc_id"), 3) == 0, lower_cased).otherwise(F.col("text"))
    received = leaf_hash([text if c == "text" else F.col(c) for c in FIELDS])
    proven = build_manifest(_table(spark, root, "documents"), keep={"received": received})
    return proven.select(
        "doc_id", "leaf", "subroot", "root", proof_hash(F.col("path")).alias("proof_sha256"), folded_root(F.col("received"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """Find license statements in every document."""
    return license_report(_table(spark, root, "documents"))
