"""Concatenated token ids with Elias-Fano coded document boundaries.

A token file set is a Parquet folder that Spark writes and commits, so a lost
executor leaves no half file. Each row is a block: the ids of consecutive
documents in ascending doc_id order, back to back at two bytes each (four for
vocabularies over 65,536 ids), and where each document ends, as an Elias-Fano
sequence. Its select structure gives any document's bounds without a table of
64-bit offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge._shipping import ship_by_value
from roadgauge.llm.common import scratch_path, table, tokenizer_file
from roadgauge.llm.encoding import TokenEncoder

BLOCK_SCHEMA = (
    "shard int, first_token long, n_tokens long, doc_ids array<bigint>, id_bytes int, ids binary, "
    "low_bits int, low binary, high binary, samples binary"
)
READ_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
#: Every so many-th set bit of the high part has its place noted.
SAMPLE = 64


class EliasFano:
    """A non-decreasing sequence of counts, in about 2 + log2(largest / length) bits each."""

    def __init__(self, low_bits: int, low: bytes, high: bytes, samples: bytes, length: int):
        self.low_bits, self.low, self.high, self.samples, self.length = low_bits, low, high, samples, length

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        low_bits = max(0, int(values[-1]) // n).bit_length() - 1 if n else 0
        low_bits = max(0, low_bits)
        shifts = np.arange(low_bits, dtype=np.int64)
        low = np.packbits((values[:, None] >> shifts & 1).astype(np.uint8), bitorder="little")
        ones = (values >> low_bits) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        bits[ones] = 1
        return cls(low_bits, low.tobytes(), np.packbits(bits, bitorder="little").tobytes(),
                   ones[::SAMPLE].astype("<u4").tobytes(), n)

    def select(self, i: int) -> int:
        """The i-th value, from 0: a noted place, a short scan and the low bits."""
        at = int.from_bytes(self.samples[i // SAMPLE * 4 : i // SAMPLE * 4 + 4], "little")
        left, byte = i % SAMPLE, at // 8
        word = self.high[byte] >> at % 8 << at % 8
        while word.bit_count() <= left:
            left -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        one = byte * 8 + (word & -word).bit_length() - 1
        first = i * self.low_bits
        window = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8], "little")
        return (one - i << self.low_bits) | (window >> first % 8 & (1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little", count=self.length * self.low_bits)
        low = bits.reshape(self.length, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (ones - np.arange(self.length) << self.low_bits) | low


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, block_tokens: int = 1 << 21) -> None:
    """Encode `docs` (doc_id, text) and write them to `path` in ascending doc_id order.

    Each document ends with `end_id`; a null text has only that. Rows without a
    doc_id come first; rows that share one stand side by side in no set order.
    A block closes once it has `block_tokens` ids, so a task holds one block
    and one document. An empty table gives a folder without blocks.
    """
    ship_by_value()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer)
        id_type = "<u2" if max(encoder.size, end_id + 1) <= 1 << 16 else "<u4"
        shard, first, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        parts: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            ends = EliasFano.of(np.cumsum([len(p) for p in parts]))
            row = {
                "shard": shard, "first_token": first, "n_tokens": size, "doc_ids": doc_ids, "id_bytes": int(id_type[2]),
                "ids": np.concatenate(parts).tobytes(), "low_bits": ends.low_bits, "low": ends.low, "high": ends.high,
                "samples": ends.samples,
            }
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("shard", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("id_bytes", pa.int32()), ("ids", pa.binary()), ("low_bits", pa.int32()), ("low", pa.binary()),
                ("high", pa.binary()), ("samples", pa.binary())]))

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.ids(text.as_py(), end_id)
                doc_ids.append(doc_id)
                parts.append(ids.astype(id_type))
                size += len(ids)
                if size >= block_tokens:
                    yield block()
                    first, size, doc_ids, parts = first + size, 0, [], []
        if parts:
            yield block()

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, the number of ids before it in all files, its ids' count, and the ids.

    The ids are little-endian unsigned 32-bit integers.
    """
    ship_by_value()
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One total for each task that wrote: small whatever the number of documents.
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()
    before = dict(zip([t["shard"] for t in totals], np.cumsum([0] + [t["n"] for t in totals]).tolist(), strict=False))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ids = np.frombuffer(b["ids"], f"<u{b['id_bytes']}").astype("<u4")
                ends = EliasFano(b["low_bits"], b["low"], b["high"], b["samples"], len(b["doc_ids"])).values()
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.record_batch(
                    [pa.array(b["doc_ids"], pa.int64()), pa.array(starts + (before[b["shard"]] + b["first_token"])),
                     pa.array(ends - starts), pa.array([ids[i:j].tobytes() for i, j in zip(starts, ends, strict=True)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(decode, READ_SCHEMA)


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The ids of a few documents: doc_id, n_tokens and ids, as `read_token_files` gives them.

    Only blocks that hold one of them are looked into, and there only the
    documents' own bounds are decoded. An unknown doc_id gives no row, one
    that several documents share a row for each.
    """
    ship_by_value()
    asked = set(doc_ids)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ends = EliasFano(b["low_bits"], b["low"], b["high"], b["samples"], len(b["doc_ids"]))
                found = []
                for i, doc_id in enumerate(b["doc_ids"]):
                    if doc_id in asked:
                        start, end = ends.select(i - 1) if i else 0, ends.select(i)
                        ids = np.frombuffer(b["ids"], f"<u{b['id_bytes']}", end - start, start * b["id_bytes"])
                        found.append((doc_id, end - start, ids.astype("<u4").tobytes()))
                yield pa.record_batch([pa.array([f[k] for f in found], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.binary()))],
                                      names=["doc_id", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    held = F.arrays_overlap("doc_ids", F.array(*[F.lit(i) for i in sorted(asked)]).cast("array<bigint>"))
    return blocks.where(held).mapInArrow(look_up, "doc_id long, n_tokens long, ids binary")


def stored_token_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the folder's documents as token files, read them back and give each document's place and checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path, tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
