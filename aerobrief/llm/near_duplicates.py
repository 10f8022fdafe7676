"""Group documents whose sets of five-word runs overlap almost wholly.

1. Each text's set gets a SuperMinHash signature. Every element draws one random
   number per step, and a random order of the registers without repetition, so
   registers vary less than independent ones; the steps end once every register
   holds a value that later steps can't beat.
2. Documents with equal sets are represented by the smallest id among them.
3. Representatives whose signatures agree in a whole band are candidates. There
   are as many bands as it takes for a pair that is just similar enough to miss
   all of them less than once in a million.
   Each is tied to the smallest id of its band's bucket, and what hangs together
   is a neighbourhood: linked documents are always in the same one.
4. Within a neighbourhood all pairs of full sets are compared, as one product of
   matrices, and joined by union-find. Large neighbourhoods are cut into blocks of
   bounded size, and every two blocks whose set sizes allow a link are compared in
   a task of their own. Tasks return one tie per document, never pairs.
5. The ties' connected components are the groups.

Texts without words have empty sets and are linked with nothing; null texts
count as such. Where groups are reported, rows that repeat an id share its links,
and rows with a null id are kept and get a null component; where copies are
dropped, every row counts by its text. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerobrief.llm.components import connected_components
from aerobrief.llm.rows import numbered, unused_name
from aerobrief.llm.words import rolling_hashes, scrambled, utf8, word_hashes
from aerobrief.session import saved

RUN = 5
PERCENT = 85
ROWS = 5  # registers of a band
MISSED = 5e-7  # of the pairs that are just similar enough
BLOCK_DOCS = 512
BLOCK_ELEMENTS = 500_000
CELLS = 1 << 24  # of the matrix that is multiplied at once
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def word_runs(text: bytes | None) -> np.ndarray:
    """Hashes of the distinct runs of five words, ASCII letters in lower case;
    of the whole text where it has fewer words."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    length = min(RUN, len(words))
    return np.unique(rolling_hashes(word_hashes(words), length) + np.uint64(RUN - length))


def bands_for(percent: int) -> int:
    """How many bands it takes to find pairs of this similarity."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS))


def signature(elements: np.ndarray, registers: int) -> np.ndarray:
    """The SuperMinHash signature of a set of 64-bit hashes.

    A value holds the step in its upper half and the random number in its lower one.
    """
    out = np.full(registers, _NEVER)
    rows, order = np.arange(len(elements)), None
    for step in range(registers if len(elements) else 0):
        drawn = scrambled(elements + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = step + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(registers - step) >> np.uint64(32)).astype(np.int64)
        if step == 0:
            register, first = pick, pick
        else:
            if order is None:
                order = np.tile(np.arange(registers, dtype=np.uint16), (len(elements), 1))
                order[rows, first] = 0
            register = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[rows, step]
        np.minimum.at(out, register, (drawn >> np.uint64(32)) | np.uint64(step << 32))
        if out.max() < np.uint64((step + 1) << 32):
            break
    return out


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One hash for every band of a signature."""
    rows = registers.reshape(-1, ROWS)
    out = np.arange(len(rows), dtype=np.uint64)
    for i in range(ROWS):
        out = scrambled(out * np.uint64(31) + rows[:, i])
    return out.view(np.int64)


def _marks(bands: int):
    """Each text's number of elements, the key of its set and its band keys."""
    @F.arrow_udf(T.StructType().add("n", T.LongType()).add("key", T.BinaryType()).add("bands", T.ArrayType(T.LongType())))
    def run(texts: pa.Array) -> pa.Array:
        sets = [word_runs(text) for text in utf8(texts)]
        return pa.StructArray.from_arrays([
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            pa.array([band_keys(signature(s, bands * ROWS)) if len(s) else [] for s in sets], pa.list_(pa.int64()))], names=["n", "key", "bands"])
    return run


@F.arrow_udf(T.BinaryType())
def _runs(texts: pa.Array) -> pa.Array:
    return pa.array([word_runs(text).tobytes() for text in utf8(texts)], pa.binary())


def linked_groups(sets: list[np.ndarray], side: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Join linked sets by union-find; returns the first set of each one's group.

    Where both sides are present, only sets of different sides are compared.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, element, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1  # an element of one set alone is in no intersection
    column = np.cumsum(shared) - 1
    owner, element = owner[shared[element]], column[element[shared[element]]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    common = np.zeros((n, n), np.float32)
    width = max(1, CELLS // n)
    for at in range(0, int(shared.sum()), width):
        lo, hi = np.searchsorted(element, [at, at + width])
        cells = np.zeros((n, min(width, int(shared.sum()) - at)), np.float32)
        cells[owner[lo:hi], element[lo:hi] - at] = 1
        common += cells @ cells.T
    common = common.astype(np.int64)
    links = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    if side.any() and not side.all():
        links &= side[:, None] != side[None, :]
    np.fill_diagonal(links, True)
    root = np.arange(n)
    for row in links:
        near = root[row]
        low = near.min()
        if (near != low).any():
            root[np.isin(root, near)] = low
    return root


def _ties(percent: int) -> Callable[[pa.Table], pa.Table]:
    """One tie per linked document of a block pair, to another of its group."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("rep")
        ids = table["rep"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table["runs"].to_pylist()]
        root = linked_groups(sets, table["side"].to_numpy() == 1, percent)
        tied = root != np.arange(len(root))
        return pa.table({"a": pa.array(ids[tied], pa.int64()), "b": pa.array(ids[root[tied]], pa.int64())})
    return run


def _block_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Add ``pairs``: the block pairs in which a representative is compared.

    Sets can only be linked if one has at least ``percent`` of the other's size, so
    blocks are made within size classes, and only equal or adjacent classes meet.
    """
    level = F.floor(F.log("n") / F.log(F.lit(100 / percent))).cast("int")
    members = members.withColumn("level", level)
    blocks = F.ceil(F.greatest(F.sum("n") / BLOCK_ELEMENTS, F.count("*") / BLOCK_DOCS)).cast("int")
    levels = members.groupBy("neighbourhood", "level").agg(blocks.alias("blocks"), F.sum("n").alias("n"), F.count("*").alias("docs"))
    # One entry per size class, of which there are a few dozen.
    plans = levels.groupBy("neighbourhood").agg(
        F.map_from_entries(F.collect_list(F.struct("level", "blocks"))).alias("blocks"),
        ((F.sum("n") <= BLOCK_ELEMENTS) & (F.sum("docs") <= BLOCK_DOCS)).alias("small"))
    own = F.pmod(F.xxhash64("rep"), F.element_at("blocks", F.col("level"))).cast("int")
    others = lambda step: F.sequence(F.lit(0), F.coalesce(F.element_at("blocks", F.col("level") + step), F.lit(0)) - 1)
    some = lambda step: F.element_at("blocks", F.col("level") + step).isNotNull()
    key = lambda low, i, high, j, side: F.struct(low.alias("low"), i.alias("i"), high.alias("high"), j.alias("j"), side.cast("int").alias("side"))
    none = F.array().cast("array<struct<low:int,i:int,high:int,j:int,side:int>>")
    here, up, down = F.col("level"), F.col("level") + 1, F.col("level") - 1
    pairs = F.concat(
        F.transform(others(0), lambda j: key(here, F.least(own, j), here, F.greatest(own, j), own > j)),
        F.when(some(1), F.transform(others(1), lambda j: key(here, own, up, j, F.lit(0)))).otherwise(none),
        F.when(some(-1), F.transform(others(-1), lambda j: key(down, j, here, own, F.lit(1)))).otherwise(none))
    whole = F.array(key(*[F.lit(0)] * 5))
    return members.join(plans, "neighbourhood").select("rep", "neighbourhood", F.when(F.col("small"), whole).otherwise(pairs).alias("pairs"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT) -> DataFrame:
    """Per document: ``n_shingles``, the size of its set, ``component_id``, the
    smallest id of its group, and ``kept``, whether it is that document.

    Documents are linked if their sets share ``percent`` of their union or more.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    marks = saved(docs.select("doc_id", _marks(bands_for(percent))("text").alias("m")).select("doc_id", "m.*"), "signatures")
    reps = saved(
        marks.where("n > 0 and doc_id is not null").groupBy("key")
        .agg(F.min("doc_id").alias("rep"), F.any_value("n").alias("n"), F.any_value("bands").alias("bands")), "representatives")
    bands = reps.select("rep", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.min("rep").alias("first"), F.max("rep").alias("last")).where("first != last")
    near = connected_components(bands.join(buckets, "band").select("rep", "first"))
    members = reps.select("rep", "n").join(near.select(F.col("node").alias("rep"), F.col("component").alias("neighbourhood")), "rep")
    pairs = _block_pairs(members, percent)
    compared = (
        docs.join(pairs, docs["doc_id"] == pairs["rep"])
        .select("rep", "neighbourhood", "pairs", _runs("text").alias("runs"))
        .select("rep", "neighbourhood", "runs", F.explode("pairs").alias("pair"))
        .select("rep", "neighbourhood", "runs", "pair.*")
    )
    ties = compared.groupBy("neighbourhood", "low", "i", "high", "j").applyInArrow(_ties(percent), "a long, b long")
    groups = connected_components(ties)
    found = reps.join(groups, reps["rep"] == groups["node"], "left").select("key", F.coalesce("component", "rep").alias("component"))
    return marks.join(found, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest
    id, null ids last. Texts without words are only dropped where id and text repeat."""
    row = unused_name(docs, "near_row")
    rows = numbered(docs, row, "near-documents")
    groups = near_duplicate_groups(rows, row, text_column, percent).select(
        F.col("doc_id").alias("_near_row"), F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("group"))
    text = F.col(text_column)
    ids = rows.select(F.col(row).alias("_near_row"), F.col(id_column).alias("id"), F.when(~text.rlike(r"\S"), text).alias("blank"))
    alone = F.col("group").isNull()
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "_near_row"))
    kept = (
        groups.join(ids, "_near_row")
        .groupBy("group", F.when(alone, F.col("id")).alias("own_id"), F.when(alone, F.col("blank")).alias("own_text"))
        .agg(first.alias("first")).select("first._near_row")
    )
    return rows.join(kept, rows[row] == kept["_near_row"], "left_semi").select(*docs.columns)
