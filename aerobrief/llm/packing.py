"""Pack documents into fixed-length token sequences as they come.

Each task packs the documents of its own partition, so nothing is shuffled. A
text's ids and an end id are cut into full sequences and a rest. The rest goes
where it keeps the counts of partly filled sequences most even: over all fill
levels it may be added to (an empty sequence included), the one that makes the
sum of squared counts smallest. That keeps a sequence open for almost any later
rest, so little padding is needed and only one table of counts is searched.

When too many sequences stand open, and at the end of a partition, the open ones
are run together and cut at the sequence length, so a partition leaves at most
one padded sequence and memory stays bounded.

Null texts count as empty and hold only the end id. Repeated rows are packed as
often as they come. An empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobrief.llm.token_text import encoder

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long")
MAX_OPEN = 1024
_SCHEMA = pa.schema([(c.split()[0], pa.int64()) for c in PIECES.split(", ")])


class SquarePacker:
    """Places pieces of at most ``length`` ids; finished rows collect in ``rows``.

    ``fills[level]`` lists the open sequences filled to that level, and
    ``counts`` holds their numbers.
    """

    def __init__(self, length: int, first_sequence: int = 0, max_open: int = MAX_OPEN):
        self.length, self.next, self.max_open = length, first_sequence, max_open
        self.counts = np.zeros(length + 1, np.int64)
        self.fills: list[list[tuple[int, list]]] = [[] for _ in range(length)]
        self.open = 0
        self.rows: list[tuple] = []

    def _sequence(self) -> int:
        self.next += 1
        return self.next - 1

    def _emit(self, pieces: list, sequence: int) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            n = len(ids) // 4
            self.rows.append((doc_id, start, n, zlib.crc32(ids), doc_tokens, sequence, offset))
            offset += n

    def level(self, size: int) -> int:
        """The fill level that a piece of ``size`` ids joins; 0 opens a sequence."""
        counts, last = self.counts, self.length - size
        # Half the change in the sum of squares, less one, from moving a sequence up by ``size``.
        change = (counts[size:] - counts[:last + 1]).astype(float)
        change[counts[:last + 1] == 0] = np.inf
        change[last] -= 0.5  # a full sequence no longer counts
        change[0] = counts[size] - 0.5 if last else -np.inf
        return last - int(np.argmin(change[::-1]))

    def add(self, doc_id, ids: bytes) -> None:
        """Place one document, given its ids in 4 bytes each."""
        total, width = len(ids) // 4, 4 * self.length
        rest = len(ids) // width * width
        for at in range(0, rest, width):
            self._emit([(doc_id, at // 4, ids[at:at + width], total)], self._sequence())
        if rest == len(ids):
            return
        size = (len(ids) - rest) // 4
        level = self.level(size)
        if level:
            sequence, pieces = self.fills[level].pop()
            self.counts[level] -= 1
            self.open -= 1
        else:
            sequence, pieces = self._sequence(), []
        pieces.append((doc_id, rest // 4, ids[rest:], total))
        if level + size == self.length:
            self._emit(pieces, sequence)
        else:
            self.fills[level + size].append((sequence, pieces))
            self.counts[level + size] += 1
            self.open += 1
            if self.open > self.max_open:
                self.close(last=False)

    def close(self, last: bool = True) -> None:
        """Run the open sequences together, fullest first, and cut them anew.

        What doesn't fill a sequence stays open unless this is the ``last`` call.
        """
        waiting = [x for fill in reversed(self.fills) for x in fill]
        names = iter([sequence for sequence, _ in waiting])
        cut, room = [], self.length
        for _, pieces in waiting:
            for doc_id, start, ids, total in pieces:
                while ids:
                    head, ids = ids[:4 * room], ids[4 * room:]
                    cut.append((doc_id, start, head, total))
                    start += len(head) // 4
                    room -= len(head) // 4
                    if not room:
                        self._emit(cut, next(names))
                        cut, room = [], self.length
        self.fills = [[] for _ in range(self.length)]
        self.counts[:] = 0
        self.open = 0
        if cut and last:
            self._emit(cut, next(names))
        elif cut:
            self.fills[self.length - room].append((next(names), cut))
            self.counts[self.length - room] = self.open = 1


def _pack(path: str, end_id: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(path)
        end = np.array([end_id], "<u4").tobytes()
        packer = SquarePacker(length, TaskContext.get().partitionId() << 40)

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * len(_SCHEMA)
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                packer.add(doc_id, enc.encode(text) + end)
            yield rows()
        packer.close()
        yield rows()

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, length: int = 4096,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: which ids it holds, their checksum, and
    its sequence and offset there."""
    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(_pack(tokenizer, end_id, length), PIECES)
