"""The exact highest inner products between vectors, from an impact-ordered index.

Components are scaled to integers. The vectors are indexed in blocks. A block's
postings (vector, dimension, value) are cut into segments by the size of their
quantised value, its impact, and a block of queries is scored one segment after
another, largest impacts first. After each segment, what the later ones can still
add to any score is bounded, so every vector has a lower and an upper bound. Once
few vectors can still be among the best, which the bounds prove, those few
are scored exactly; no vector is left out on any other ground.

Queries meet every block of vectors, so they are sent to the blocks in blocks of
their own; both kinds have a bounded size. Vectors that are null or hold null or
non-finite components take no part. Missing trailing components count as zero.
Rows that repeat an id are separate candidates, but none answers a query of its
own id. Queries that repeat both id and vector are asked once; those that repeat
an id with another vector are ranked apart. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerobrief.session import saved

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 512
STEP = 4  # impacts are quantised to multiples of this
# Lowest impact of each segment, as parts of the largest one in the block.
SEGMENTS = (0.5, 0.25, 0.1, 0.04, 0.0)
FEW = 64  # vectors per query, on average, that are rather scored exactly than bounded further
_BLOCK = "ids binary, width int, vectors binary"


def _to_blocks(size: int):
    """Rows of (id, vector) as rows that each hold up to ``size`` of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                lists = part.column(1)
                lengths = np.asarray(lists.value_lengths())
                width = max(1, int(lengths.max()))
                dense = np.zeros((part.num_rows, width), np.int64)
                dense[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
                ids = part.column(0).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()]), pa.array([width], pa.int32()), pa.array([dense.tobytes()])],
                                                 names=["ids", "width", "vectors"])
    return run


def _segments(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Postings by falling impact as sparse matrices of quantised values, each
    with what a component's known value may still lack after it, by dimension."""
    impact = np.abs(vectors)
    rounded = np.rint(vectors / STEP) * STEP
    upper = np.inf
    for part in SEGMENTS:
        lower = part * impact.max(initial=0)
        inside = (impact >= lower) & (impact < upper)
        upper = lower
        waiting = np.where(impact < lower, impact, 0).max(0, initial=0)
        yield np.where(inside, rounded, 0.0), np.maximum(waiting, STEP / 2)


def best_of_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's ``k`` best vectors of the block: places of queries, vector ids and scores."""
    own = query_ids[:, None] == ids[None, :]
    known = np.zeros((len(queries), len(ids)))
    weight = np.abs(queries).astype(float)
    k_in = min(k, len(ids))
    for values, missing in _segments(vectors):
        known += queries.astype(float) @ values.T
        slack = (weight @ missing)[:, None]
        lower = np.where(own, -np.inf, known)
        # The k-th highest lower bound: whatever can't reach it is proven out.
        floor = np.partition(lower, len(ids) - k_in, axis=1)[:, len(ids) - k_in][:, None] - slack
        possible = (known + slack >= floor) & ~own
        if possible.sum() <= FEW * len(queries):
            break
    at_query, at_vector = np.nonzero(possible)
    scores = np.concatenate([np.einsum("ij,ij->i", queries[at_query[i:i + 65536]], vectors[at_vector[i:i + 65536]])
                             for i in range(0, len(at_query), 65536)] or [np.zeros(0, np.int64)])
    order = np.lexsort((ids[at_vector], -scores, at_query))
    at_query, at_vector, scores = at_query[order], at_vector[order], scores[order]
    rank = np.arange(len(order)) - np.searchsorted(at_query, at_query)
    best = rank < k
    return at_query[best], ids[at_vector[best]], scores[best]


def _score(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                ids, query_ids = np.frombuffer(x["ids"], np.int64), np.frombuffer(x["query_ids"], np.int64)
                width = max(x["width"], x["query_width"])
                wide = lambda data, n, w: np.pad(np.frombuffer(data, np.int64).reshape(n, w), ((0, 0), (0, width - w)))
                at, *found = best_of_block(ids, wide(x["vectors"], len(ids), x["width"]), query_ids, wide(x["queries"], len(query_ids), x["query_width"]), k)
                columns = [np.full(len(at), x["query_block"]), at, query_ids[at], *found]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_block", "at", "query_id", "vec_id", "score"])
    return run


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id",
               vector_column: str = "embedding") -> DataFrame:
    """Each query's ``k`` highest scores among all other vectors, ties to the smaller id."""
    vector = F.col(vector_column).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(vector.isNotNull() & sound & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("v"), is_query.alias("is_query"))
    index = saved(rows.select("id", "v").mapInArrow(_to_blocks(BLOCK_VECTORS), _BLOCK), "vector-index")
    queries = saved(
        rows.where("is_query").select("id", "v").distinct().repartition(F.expr("id div 1000000")).mapInArrow(_to_blocks(BLOCK_QUERIES), _BLOCK)
        .select(F.col("ids").alias("query_ids"), F.col("width").alias("query_width"), F.col("vectors").alias("queries"),
                F.monotonically_increasing_id().alias("query_block")), "vector-queries")
    # Every query block goes to every group of index blocks, and meets its blocks there one by one.
    groups = max(1, vectors.sparkSession.sparkContext.defaultParallelism)
    asked = queries.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    pairs = index.withColumn("group", (F.abs(F.xxhash64("ids")) % groups).cast("int")).join(asked, "group").drop("group")
    found = pairs.mapInArrow(_score(k), "query_block long, at long, query_id long, vec_id long, score long")
    best = F.row_number().over(Window.partitionBy("query_block", "at").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
