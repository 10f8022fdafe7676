"""Where the tokens of two vocabularies meet and overlap, over a whole corpus.

Each text is encoded twice, with a leading space: by a byte-level vocabulary (A)
and by a sentence-piece vocabulary (B). Both give a rising list of byte offsets
at which tokens end. The shorter list drives a galloping search into the longer
one: steps double until they pass the ends sought, and a binary search finishes
inside the stretch found. Ends in both lists cut the text into groups, and the
difference between the places of successive ends tells which tokens of the longer
list a token of the shorter one overlaps.

Every overlap is a link between an A id and a B id. How often each pair of ids is
linked in the corpus shows which tokens stand for each other, for carrying
embeddings or losses from one vocabulary to the other.

Null and empty texts have no tokens, nor have texts that either vocabulary
doesn't give back byte for byte. Rows that repeat an id are aligned one by one.
An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobrief.llm.token_text import _BYTES as WRITTEN_BYTES
from aerobrief.llm.token_text import TextEncoder
from aerobrief.llm.words import Memo
from aerobrief.session import saved

# Ends that gallop together.
STRIDE = 512
# Pairs of ids whose counts every task holds: the most frequent ones. Others are joined.
FREQUENT_PAIRS = 1 << 20
# Links that a task adds up at a time.
SUMMED_TOGETHER = 1 << 23
SPACE_MARK = "▁"
# Stands for text that its ids don't give back; no vocabulary has this id.
CHANGED = (1 << 32) - 1


class ByteTokens:
    """A byte-level vocabulary that reads special tokens in a text as plain text."""

    def __init__(self, path: str):
        self.encoder = TextEncoder(path)
        self.encoder.tokenizer.encode_special_tokens = True
        self.encoder.special = []
        byte_of = {chr(WRITTEN_BYTES.get(b, b)): b for b in range(256)}
        vocabulary = self.encoder.tokenizer.get_vocab()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for entry, i in vocabulary.items():
            self.bytes[i] = bytes(byte_of[c] for c in entry)
        if len({x for x in self.bytes if len(x) == 1}) < 256:
            raise ValueError(f"{path} lacks some bytes, so it can't give every text back")

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.encoder.encode(text), "<u4")


class PieceTokens:
    """A sentence-piece vocabulary, which puts a space before every text.

    Its merges never join letters with other characters, nor anything with a
    space after it, so the runs between such places are encoded once and looked
    up afterwards. Texts with a character for which that doesn't hold are encoded whole.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes, joined = [], {SPACE_MARK}
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                self.bytes.append(bytes([int(piece[3:5], 16)]))
                continue
            self.bytes.append(piece.replace(SPACE_MARK, " ").encode())
            body = piece.lstrip(SPACE_MARK)
            letters = set(re.findall(r"[^\W\d_]", body))
            if not (self.model.is_control(i) or self.model.is_unknown(i)) and (
                    "\n" in body or SPACE_MARK in body or letters and not re.fullmatch(r"[^\W\d_]+", body)):
                joined |= letters or set(body)
        self.unsure = re.compile("[" + re.escape("".join(sorted(joined))) + "]")
        self.runs = re.compile(r" *[^\W\d_]+| *(?:[^\w ]|[\d_])+| +")
        self.known = Memo(self._run, limit=800_000)

    def _checked(self, ids: list[int], text: str) -> np.ndarray:
        given_back = b"".join(self.bytes[i] for i in ids) == text.encode()
        return np.array(ids if given_back else [CHANGED], "<u4")

    def _run(self, run: str) -> bytes:
        # A line break merges with nothing, and keeps the run apart from the space put before every text.
        return self._checked(self.model.encode("\n" + run)[2:], run).tobytes()

    def encode(self, text: str) -> np.ndarray | None:
        """The ids of a text, or None if they don't give the text back."""
        if self.unsure.search(text):
            ids = self._checked(self.model.encode(text), " " + text)
        else:
            ids = np.frombuffer(b"".join(map(self.known.__getitem__, self.runs.findall(" " + text))), "<u4")
        return None if CHANGED in ids else ids


def places(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For every value of ``ends``, how many of ``others`` are smaller. Both rise,
    and the last of ``others`` is no smaller than any of ``ends``."""
    out = np.empty(len(ends), np.int64)
    low = 0
    for i in range(0, len(ends), STRIDE):
        block = ends[i:i + STRIDE]
        step = len(block)
        while low + step < len(others) and others[low + step] < block[-1]:
            step *= 2
        out[i:i + STRIDE] = low + np.searchsorted(others[low:low + step + 1], block)
        low = int(out[min(i + STRIDE, len(ends)) - 1])
    return out


def overlaps(ends: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of the common ends in both lists, and of both tokens of every overlap."""
    at = places(ends, others)
    common = others[at] == ends
    first = np.concatenate([[0], (at + common)[:-1]])
    count = at - first + 1
    token = np.repeat(np.arange(len(ends)), count)
    other = np.arange(len(token)) - np.repeat(np.cumsum(count) - count - first, count)
    return np.flatnonzero(common), at[common], token, other


class Aligner:
    """Aligns texts in two vocabularies."""

    def __init__(self, path_a: str, path_b: str):
        self.a, self.b = ByteTokens(path_a), PieceTokens(path_b)
        self.lengths_a, self.lengths_b = (np.array([len(x) for x in v.bytes]) for v in (self.a, self.b))
        # How ids are written, followed by a comma or, at the end of a group's side, by its mark; filled up with zero bytes.
        written = [f"{i}{mark}" for n, last in ((len(self.a.bytes), "|"), (len(self.b.bytes), ";")) for i in range(n) for mark in (",", last)]
        self.written = np.array(written, "S8").view(np.uint64)

    def align(self, text: str | None) -> tuple[np.ndarray, ...] | None:
        """Ids in A and in B, the last place of every group in both, and the places of both tokens of every link."""
        if not text:
            return None
        b = self.b.encode(text)
        if b is None:
            return None
        a = self.a.encode(" " + text)
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        if len(a) <= len(b):
            last_a, last_b, link_a, link_b = overlaps(ends_a, ends_b)
        else:
            last_b, last_a, link_b, link_a = overlaps(ends_b, ends_a)
        return a, b, last_a, last_b, link_a, link_b

    def groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> bytes:
        """All groups as ``a1,a2|b1;a3|b2,b3``."""
        before_a = np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
        before_b = np.repeat(np.concatenate([[0], last_b[:-1] + 1]), np.diff(last_a, prepend=-1))
        codes_a, codes_b = 2 * a.astype(np.int64), 2 * (b.astype(np.int64) + len(self.a.bytes))
        codes_a[last_a] += 1
        codes_b[last_b] += 1
        out = np.empty(len(a) + len(b), np.int64)
        out[np.arange(len(a)) + before_b] = codes_a
        out[np.arange(len(b)) + before_a] = codes_b
        letters = self.written[out].view(np.uint8)
        return letters[letters != 0][:-1].tobytes()


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """The aligner of two vocabulary files, made once per Python worker."""
    return Aligner(path_a, path_b)


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, pairs binary, times binary"


def _aligned(path_a: str, path_b: str, keep_groups: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(path_a, path_b)
        names = [c.split()[0] for c in _ALIGNED.split(", ")]
        types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.binary()] * 2
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = both.align(text)
                if found is None:
                    rows.append((doc_id, 0, 0, 0, 0, "", "" if keep_groups else None, b"", b""))
                    continue
                a, b, last_a, last_b, link_a, link_b = found
                groups = both.groups(a, b, last_a, last_b)
                pairs, times = np.unique(a[link_a].astype(np.int64) << 32 | b[link_b], return_counts=True)
                halves = np.concatenate([pairs >> 32, pairs & 0xFFFFFFFF])
                rows.append((doc_id, len(a), len(b), len(last_a), len(link_a), hashlib.sha256(groups).hexdigest(),
                             groups.decode() if keep_groups else None, halves.astype("<u4").tobytes(), times.astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types], names)

    return run


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of ids as one number each, how often each is linked, and the row of the batch; from its last two columns."""
    pairs, times = batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
    halves = [np.frombuffer(x, "<u4").reshape(2, -1) for x in pairs]
    both = np.concatenate([np.zeros((2, 0), "<u4"), *halves], axis=1).astype(np.int64)
    sizes = [x.shape[1] for x in halves]
    return both[0] << 32 | both[1], np.frombuffer(b"".join(times), "<u4").astype(np.int64), np.repeat(np.arange(len(sizes)), sizes)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of pairs, added up within the task as far as memory allows."""
    def total(parts):
        pairs, place = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
        return pairs, np.bincount(place, np.concatenate([n for _, n in parts]), len(pairs)).astype(np.int64)

    held, size = [], 0
    for batch in batches:
        pairs, times, _ = _links(batch)
        held.append((pairs, times))
        size += len(pairs)
        if size >= SUMMED_TOGETHER:
            held = [total(held)]
            size = len(held[0][0])
            if size >= SUMMED_TOGETHER // 2:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], names=["pair", "n"])
                held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in total(held)], names=["pair", "n"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each ``pair`` of ids is linked in the corpus (``n``), and whether
    no other A id is linked more often with its B id (``best``).

    A pair is one number: the A id times 2 to the 32nd, and the B id.
    """
    totals = aligned.select("pairs", "times").mapInArrow(_summed, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    totals = saved(totals.withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)), "token-pairs")
    most = totals.groupBy("b").agg(F.max("n").alias("most"))
    return totals.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _least_count(counts: DataFrame, frequent: int) -> int:
    """The smallest count such that at most ``frequent`` pairs have it or a greater one."""
    steps = F.floor(F.log2("n") * 8)
    least, held = None, 0
    # At most 8 rows for each power of two.
    for row in sorted(counts.groupBy(steps.alias("step")).agg(F.count("*").alias("pairs"), F.min("n").alias("n")).collect(), reverse=True):
        held += row["pairs"]
        if held > frequent:
            break
        least = row["n"]
    return (1 << 62) if least is None else least


def _looked_up(table: Broadcast):
    """Sums over the links whose pairs are in ``table``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = table.value
        for batch in batches:
            pairs, times, row = _links(batch)
            place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
            place, times, row = place[found], times[found], row[found]
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], row, times * counts[place])
            np.add.at(sums[1], row, times * best[place])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(sums[1]), pa.array(sums[0])],
                                             names=[*batch.schema.names[:-2], "n_best", "count_sum"])

    return run


def _left_over(table: Broadcast):
    """The links whose pairs aren't in ``table``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table.value[0]
        for batch in batches:
            pairs, times, row = _links(batch)
            left = ~np.isin(pairs, known)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row[left])), pa.array(pairs[left]), pa.array(times[left])],
                                             names=["row", "pair", "times"])

    return run


def align_tokens(docs: DataFrame, path_a: str, path_b: str, id_column: str = "doc_id", text_column: str = "text",
                 keep_groups: bool = False, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Per document: its tokens in both vocabularies, its groups and its links.

    ``n_best`` counts the links whose pair is its B id's most frequent one, and
    ``count_sum`` adds up the pairs' counts over all links. ``groups`` holds the
    groups themselves, as ``a1,a2|b1;a3|b2,b3``, if they are to be kept.

    The counts of the ``frequent`` most frequent pairs go to every task (17 bytes
    each), which covers nearly all links; the rest are looked up by a join.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    aligned = rows.mapInArrow(_aligned(path_a, path_b, keep_groups), _ALIGNED)
    aligned = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = saved(pair_counts(aligned), "token-pair-counts")

    least = _least_count(counts, frequent)
    table = counts.where(F.col("n") >= least).orderBy("pair").toArrow()
    table = spark.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("pair", "n", "best")))
    told = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups"]
    kinds = "row long, " + _ALIGNED.split(", pairs")[0]
    sums = aligned.select(*told, "pairs", "times").mapInArrow(_looked_up(table), f"{kinds}, n_best long, count_sum long")
    rare = counts.where(F.col("n") < least)
    if not rare.isEmpty():
        rest = (
            aligned.select("row", "pairs", "times").mapInArrow(_left_over(table), "row long, pair long, times long")
            .join(rare, "pair").groupBy("row")
            .agg(F.sum(F.col("times") * F.col("n")).alias("more"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"))
        )
        sums = sums.join(rest, "row", "left").select(
            *told, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
            (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"))
    return sums.drop("row") if keep_groups else sums.drop("row", "groups")
