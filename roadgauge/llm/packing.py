"""Packing documents into fixed windows by the sum-of-squares rule.

Each task packs the documents of its own input split, so nothing is shuffled
and a lost task packs the same rows again. A document's whole windows stand
alone; the rest goes to the fill level that keeps the sum of squared counts of
partly filled windows smallest, which keeps few of them open. At the end of a
task those are filled up from the emptiest ones, so it leaves at most one
padded window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge._shipping import ship_by_value
from roadgauge.llm.common import table, tokenizer_file
from roadgauge.llm.encoding import TokenEncoder

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Packer:
    """Windows of `capacity` ids; a piece is [doc_id, start, ids, doc_tokens]."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.levels = np.zeros(capacity + 1, dtype=np.int64)  # open windows by fill
        self.open: dict[int, list[list[list]]] = {}
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for at in range(0, whole, self.capacity):
            self._close([[doc_id, at, ids[at : at + self.capacity], len(ids)]])
        if whole < len(ids):
            self._place([doc_id, whole, ids[whole:], len(ids)])

    def _place(self, piece: list) -> None:
        size, n = len(piece[2]), self.levels
        # Moving a window from level h to h + size changes the sum of squares by this much, but for constants.
        change = 2 * (n[size:] - n[: self.capacity - size + 1]) + 2
        change[0] -= 1
        change[-1] = -2 * n[self.capacity - size] + 1  # a full window is no longer counted
        change[1:][n[1 : self.capacity - size + 1] == 0] = np.iinfo(np.int64).max
        level = int(change.argmin())
        window = []
        if level:
            window = self.open[level].pop()
            n[level] -= 1
        window.append(piece)
        if level + size == self.capacity:
            self._close(window)
        else:
            self.open.setdefault(level + size, []).append(window)
            n[level + size] += 1

    def _close(self, window: list[list]) -> None:
        offset = 0
        for doc_id, start, ids, total in window:
            self.done.append((doc_id, start, len(ids), total, self.next_id, offset, ids.tobytes()))
            offset += len(ids)
        self.next_id += 1

    def fill_up(self) -> None:
        """Fill the fullest open windows with pieces of the emptiest, cutting where needed."""
        left = [w for level in sorted(self.open) for w in self.open[level]]
        self.open, self.levels[:] = {}, 0
        low = 0
        for high in range(len(left) - 1, -1, -1):
            if high < low:
                break
            room = self.capacity - sum(len(p[2]) for p in left[high])
            while room and low < high:
                doc_id, start, ids, total = piece = left[low][-1]
                cut = max(0, len(ids) - room)
                left[high].append([doc_id, start + cut, ids[cut:], total])
                room -= len(ids) - cut
                if cut:
                    piece[2] = ids[:cut]
                else:
                    left[low].pop()
                    low += not left[low]
            self._close(left[high])

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.done, strict=True)) or [()] * 7
        self.done = []
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 6 + [pa.binary()], strict=True)],
                               names=[c.split(" ")[0] for c in SCHEMA.split(", ")])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document in its window, with the piece's ids as little-endian unsigned 32-bit integers.

    A null text is empty and has only the end id. Null, repeated and equal
    doc_ids are packed row by row like any other; an empty table gives no rows;
    further columns of `docs` are ignored.
    """
    ship_by_value()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer)
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(doc_id, encoder.ids(text.as_py(), end_id))
                if len(packer.done) >= 4096:
                    yield packer.take()
        packer.fill_up()
        yield packer.take()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)


def packed_pieces(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack every document of the folder and describe each piece by place, length and checksum."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
