"""How a set of quality filters interacts: what every order of applying them keeps and removes.

Five filters can be combined in 32 ways. Each document becomes one 32-bit
word whose bit S says whether it survives the filters of combination S. The
documents that survive each combination are then counted for all 32 at once,
by adding the words with carry-save steps. Every figure of every order
follows from these counts, so the documents are read once, not once an order.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge._shipping import ship_by_value
from roadgauge.llm.common import table

#: A: under 200 words. B: fewer than half of the words distinct. C: over 2 % capital letters A-Z. D: a symbol
#: of #$%&*|. E: the same text as a document with a smaller id.
FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)
_SYMBOLS = b"#$%&*|"
_CAPITALS = bytes(range(65, 91))
_ALL, _GOOD, _TOXIC = range(3)
#: Parts that a task counts before it hands them on.
_PARTS = 1024

AUDIT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: str) -> int:
    """The filters A to D that a text fails, as bits."""
    raw = text.encode()
    words = raw.split()  # bytes split at the six ASCII white-space characters only
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * capitals > 2 * len(text)) << 2
        | (len(raw.translate(None, _SYMBOLS)) < len(raw)) << 3
    )


#: By the filters that a document fails: its word, with bit S set if none of them is in combination S.
SURVIVAL_WORDS = np.array([sum(1 << s for s in range(SETS) if not s & failed) for failed in range(SETS)], np.uint32)


def count_bits(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Three words of equal weight become a sum word and a carry word of twice
    the weight, for all 32 bits at once, until at most two of a weight are left.
    """
    counts, weight = np.zeros(SETS, np.int64), 1
    places = np.arange(SETS, dtype=np.uint32)
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.concatenate([half ^ c, words[3 * third:]])
        counts += weight * (words[:, None] >> places & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def _failures(docs: DataFrame) -> DataFrame:
    """doc_id, part, a digest of the whole text and the filters A to D that it fails."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, failed = [], []
            for value in batch.column(2):
                text = value.as_py() or ""
                digests.append(blake2b(text.encode(), digest_size=16).digest())
                failed.append(text_failures(text))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(digests, pa.binary()), pa.array(failed, pa.int32())],
                                  names=["doc_id", "part", "same", "failed"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), "text").mapInArrow(
        read, "doc_id long, part string, same binary, failed int")


def surviving_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, the documents that survive each combination of filters: three arrays of 32 counts.

    ``survivors`` counts all documents, ``good`` those that ``labels`` call
    good (quality 1) and ``toxic`` those called toxic (toxic 1); a document
    with several labels has each of them. A combination's place in the arrays
    is the sum of 1, 2, 4, 8 and 16 for the filters A to E. A null text is
    empty, a null source the part ''. A document without an id is never a
    repeat and makes none. Rows that repeat an id together with its text all
    count, and none of them is a repeat of another.
    """
    ship_by_value()
    read = _failures(docs)
    # The smallest id of a text is found first, so that copies only meet as one row a task, however many they are.
    firsts = read.where("doc_id IS NOT NULL").groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    repeat = F.col("first").isNull() & F.col("doc_id").isNotNull()
    judged = read.join(firsts, ["doc_id", "same"], "left").join(marks, "doc_id", "left").select(
        "part", (F.col("failed") + F.when(repeat, 16).otherwise(0)).alias("failed"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}

        def handed_on() -> pa.RecordBatch:
            counts = [pa.array([list(c[k]) for c in found.values()], pa.list_(pa.int64())) for k in range(3)]
            return pa.record_batch([pa.array(list(found), pa.string()), *counts], names=["part", "survivors", "good", "toxic"])

        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            words = SURVIVAL_WORDS[batch.column(1).to_numpy()]
            good, toxic = (batch.column(k).to_numpy() == 1 for k in (2, 3))
            code = parts.indices.to_numpy()
            order = np.argsort(code, kind="stable")
            ends = np.searchsorted(code[order], np.arange(len(parts.dictionary) + 1))
            for k, part in enumerate(parts.dictionary.to_pylist()):
                own = order[ends[k]:ends[k + 1]]
                counts = found.setdefault(part, np.zeros((3, SETS), np.int64))
                counts[_ALL] += count_bits(words[own])
                counts[_GOOD] += count_bits(words[own[good[own]]])
                counts[_TOXIC] += count_bits(words[own[toxic[own]]])
            if len(found) > _PARTS:
                yield handed_on()
                found.clear()
        if found:
            yield handed_on()

    counted = judged.mapInArrow(count, "part string, survivors array<long>, good array<long>, toxic array<long>")

    def total(name: str) -> Column:
        return F.array(*[F.sum(F.col(name)[s]) for s in range(SETS)]).alias(name)

    return counted.groupBy("part").agg(total("survivors"), total("good"), total("toxic"))


def audit_orders(survivors: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, from the counts of ``surviving_documents``.

    One row per part, order (``BADCE``: B first) and step from 1: documents
    kept after the step, removed in it, redundant (they fail the filter but
    were gone already), failing this filter alone, good and toxic ones removed
    in it, and the filter's removals summed over all orders.
    """
    ship_by_value()
    orders = list(permutations(range(len(FILTERS))))
    own = np.array([1 << f for order in orders for f in order])
    after = np.array([sum(1 << f for f in order[:k + 1]) for order in orders for k in range(len(order))])
    before = after - own
    names = [["".join(FILTERS[f] for f in order) for order in orders for _ in order], [*range(1, len(FILTERS) + 1)] * len(orders)]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n, good, toxic = (np.array(row[c]) for c in ("survivors", "good", "toxic"))
                removed = n[before] - n[after]
                over_all = np.bincount(own, removed).astype(np.int64)
                columns = [n[after], removed, n[0] - n[own] - removed, n[SETS - 1 - own] - n[SETS - 1],
                           good[before] - good[after], toxic[before] - toxic[after], over_all[own]]
                yield pa.record_batch([pa.array([row["part"]] * len(own), pa.string()), pa.array(names[0]), pa.array(names[1], pa.int32()),
                                       *map(pa.array, columns)],
                                      names=[c.split()[0] for c in AUDIT_SCHEMA.split(", ")])

    return survivors.select("part", "survivors", "good", "toxic").mapInArrow(audit, AUDIT_SCHEMA)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the five filters over all documents of the folder, by source."""
    return audit_orders(surviving_documents(table(spark, folder, "documents"), table(spark, folder, "labels")))
