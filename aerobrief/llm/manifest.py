"""A tamper-evident manifest of a document table: a Merkle tree per language and one over all.

Every document is a leaf, the hash of its columns. Within a language, leaves in
id order are hashed in runs of eight, the results again in runs of eight, and so
on until one node is left. The languages' last nodes form one more such tree,
whose last node stands for the whole table. To prove that a document belongs to
it, one needs only the document and, on each level, the other nodes of its run.

Each level spreads the children of a run into eight columns with conditional
aggregates: joined together they are hashed into the parent, and without a
node's own column they are what its proof needs. Levels shrink by a factor of
eight and are saved, so a lost executor repeats one level at most.

Only built-in column functions are used. Null values count as such, apart from
empty ones. Rows with a null or repeated id are leaves like any other, in the
order of their hashes. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerobrief.session import saved

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SLOTS = [f"slot{i}" for i in range(FANOUT)]


def _hash(*parts: Column) -> Column:
    """The SHA-256 of the parts that aren't null, joined end to end."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf_hash(values: list[Column]) -> Column:
    """The hash of a document: each value with its length in bytes, or a dash where it is null."""
    text = [v.cast("string") for v in values]
    return _hash(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in text])


def _positions(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``position``, counted from 0 in each ``tree`` by ``order``.

    Rows are sorted by ranges, so one tree may fill any number of tasks. A row's
    place in its task, together with how many rows of its tree the tasks before
    hold, gives its position.
    """
    placed = saved(
        nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumns({"place": F.monotonically_increasing_id(), "part": F.spark_partition_id()}), "manifest-nodes")
    parts = placed.groupBy("part", "tree").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", "tree", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(parts, ["part", "tree"]).select(*nodes.columns, (F.col("place") + F.col("shift")).alias("position"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The levels of runs above ``nodes`` (``tree``, ``position``, ``digest``), the lowest first.

    A run has its children's digests in slot columns and its own. On the last
    level, each tree has one run. A tree that is down to one node earlier hands
    it on unchanged.
    """
    finished = (F.col("position") == 0) & F.col(SLOTS[1]).isNull()
    levels, most = [], nodes.agg(F.max("position")).first()[0]
    while not levels or most:
        slots = [F.max(F.when(F.col("position") % FANOUT == i, F.col("digest"))).alias(s) for i, s in enumerate(SLOTS)]
        runs = nodes.groupBy("tree", F.floor(F.col("position") / FANOUT).alias("run")).agg(*slots).withColumnRenamed("run", "position")
        nodes = saved(runs.withColumn("digest", F.when(finished, F.col(SLOTS[0])).otherwise(_hash(*map(F.col, SLOTS)))), "manifest-level")
        levels.append(nodes)
        most = (most or 0) // FANOUT
    return levels


def _with_path(nodes: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``path`` to ``nodes``: the siblings on each level, from a node's own run upwards.

    ``runs`` has the next level with ``path``, and columns that all of a tree's nodes get.
    """
    slot = F.col("position") % FANOUT

    def others(on_this_side) -> Column:
        return F.concat_ws("", *[F.when(on_this_side(i), F.col(f"around.{s}")) for i, s in enumerate(SLOTS)])

    siblings = F.struct(others(lambda i: slot > i).alias("left"), others(lambda i: slot < i).alias("right"))
    handed_on = (F.col("run") == 0) & F.col(f"around.{SLOTS[1]}").isNull()
    path = F.when(handed_on, F.col("above")).otherwise(F.concat(F.array(siblings), F.col("above")))
    same = [c for c in runs.columns if c not in ("tree", "position", "digest", "path", *SLOTS)]
    runs = runs.select("tree", F.col("position").alias("run"), F.struct(*SLOTS).alias("around"), F.col("path").alias("above"), *same)
    joined = nodes.withColumn("run", F.floor(F.col("position") / FANOUT)).join(runs, ["tree", "run"])
    return joined.select(*nodes.columns, *same, path.alias("path"))


def _with_paths(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``_with_path`` from the last level, whose runs get the columns of ``tops`` by tree, down to ``nodes``."""
    runs = levels[-1].join(tops, "tree")
    for level in reversed(levels[:-1]):
        runs = _with_path(level, runs)
    return _with_path(nodes, runs)


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, tree_column: str = "lang", keep: dict[str, Column] | None = None) -> DataFrame:
    """Every document's ``leaf``, its language's ``subroot``, the table's ``root`` and the
    ``path`` that proves that the leaf belongs to it.

    The first of ``fields`` is the id, which gives the order. ``keep`` names
    further columns to compute from the documents and to return. ``path`` has an
    element per level: the digests to the ``left`` and to the ``right`` of the node.
    """
    kept = F.struct(F.col(fields[0]).alias("id"), *[c.alias(name) for name, c in (keep or {}).items()])
    # No language comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_column)), F.lit(""))
    leaves = saved(docs.select(tree.alias("tree"), kept.alias("kept"), leaf_hash([F.col(c) for c in fields]).alias("digest")), "manifest-leaves")
    leaves = _positions(leaves, ["kept.id", "digest"])
    levels = _levels(leaves.select("tree", "position", "digest"))

    tops = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    tops = saved(_positions(tops, ["of"]), "manifest-tops")
    upper = _levels(tops.select("tree", "position", "digest"))
    root = upper[-1].select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    tops = _with_paths(tops, upper, root).select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    named = [F.col(f"kept.{name}").alias(name) for name in (keep or {})]
    return _with_paths(leaves, levels, tops).select(
        F.col("kept.id").alias(fields[0]), *named, F.col("digest").alias("leaf"), "subroot", "root", "path")


def proof_hash(path: Column) -> Column:
    """One hash for all siblings on a path, from the lowest level up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["left"], x["right"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path; the table's own if the document is unchanged."""
    return F.aggregate(path, leaf, lambda digest, x: _hash(x["left"], digest, x["right"]))
