"""Token ids of a corpus as binary files that can be read by document.

``write_tokens`` encodes every whole text, appends an end id and writes the ids
in ascending id order as Parquet rows, one row per block of about a million
ids. A block holds its documents' ids end to end in one binary value, in 16 bits
each where the vocabulary allows, and the documents' ends as an Elias-Fano bit
string, so any document is found without a table of 64-bit offsets. Spark's own
writer commits the files, so a lost executor or a repeated task leaves no
partial or double block, and any file system that Spark writes to will do.

Null texts count as empty and hold only the end id. Rows with a null id come
first; rows that repeat an id are kept, side by side. An empty table gives no
blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerobrief.llm.elias_fano import EliasFano, encode
from aerobrief.llm.token_text import encoder

BLOCK_IDS = 1 << 20
BLOCKS = "part int, block int, doc_ids array<long>, n_ids long, width int, ids binary, ends binary"


def _blocks(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(path)
        width = 2 if max(end_id, enc.tokenizer.get_vocab_size()) <= 1 << 16 else 4
        end = np.array([end_id], "<u4").tobytes()
        part, block = TaskContext.get().partitionId(), 0
        doc_ids, parts, ends, total = [], [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4").astype(f"<u{width}")
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([total], pa.int64()), pa.array([width], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
                pa.array([encode(np.array(ends))], pa.binary())], names=[c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = enc.encode(text) + end
                doc_ids.append(doc_id)
                parts.append(ids)
                total += len(ids) // 4
                ends.append(total)
                if total >= BLOCK_IDS:
                    yield row()
                    block += 1
                    doc_ids, parts, ends, total = [], [], [], 0
        if doc_ids:
            yield row()

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text and write the blocks to the new folder ``path``.

    The texts are dealt out by ranges of their ids, so files follow each other
    in id order and each task sorts only its own range.
    """
    (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(_blocks(tokenizer, end_id), BLOCKS)
        .write.parquet(path)
    )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for b in batch.to_pylist():
            ids = np.frombuffer(b["ids"], f"<u{b['width']}")
            ends = EliasFano(b["ends"]).values()
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            wide = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(wide[4 * s:4 * e]) for s, e in zip(starts.tolist(), ends.tolist())]
            n = len(ends)
            yield pa.RecordBatch.from_arrays([
                pa.array([b["part"]] * n, pa.int32()), pa.array([b["block"]] * n, pa.int32()),
                pa.array(b["doc_ids"], pa.int64()), pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                names=["part", "block", "doc_id", "block_start", "n_tokens", "ids_crc32"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: its place in the whole id sequence, its
    number of ids and their checksum, all taken from the files."""
    blocks = spark.read.parquet(path)
    sizes = blocks.select("part", "block", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # One row per file, so this one ordered window is short however long the corpus is.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = (
        sizes.withColumn("within", F.coalesce(within, F.lit(0)))
        .join(parts, "part")
        .select("part", "block", (F.col("part_start") + F.col("within")).alias("first"))
    )
    rows = blocks.mapInArrow(_documents, "part int, block int, doc_id long, block_start long, n_tokens long, ids_crc32 long")
    return rows.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("first") + F.col("block_start")).alias("start"), "n_tokens", "ids_crc32")


def document_ids(block: dict, i: int) -> np.ndarray:
    """The ids of the i-th document of one block row, found by two selects."""
    ends = EliasFano(block["ends"])
    start = ends.select(i - 1) if i else 0
    return np.frombuffer(block["ids"], f"<u{block['width']}")[start:ends.select(i)]
