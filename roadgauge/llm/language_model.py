"""A Katz backoff language model over the corpus.

The probability of a word after its history is the discounted share of its
count where the n-gram is in the model, and else the history's backoff weight
times the probability after the shorter history. Good-Turing estimates give the
discounts; the backoff weights make the probabilities after each history sum to
one. The model is a table with a partition for each n-gram length.

Words are 64-bit hashes; an n-gram is named by the hashes of its first and last
n - 1 words. Tasks count and look up n-grams in chunks of documents, so what is
shuffled are sorted arrays of distinct n-grams and not single words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge._shipping import ship_by_value
from roadgauge.llm.common import fold, scratch_path, stored, table

#: Words a task counts or looks up at once.
CHUNK = 3_000_000
#: Characters of text whose n-grams a task merges at once.
PART = 12_000_000
#: Counts up to this are discounted.
DISCOUNTED = 5
_END = b" \xff "  # a byte that UTF-8 never has: no word is like it
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BYTES = np.random.default_rng(5).integers(0, 1 << 64, (64, 256), np.uint64)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of all texts, with an end after each text, and the number of its text.

    A-Z count as a-z. Each byte's random number depends on its place in the word.
    """
    b = np.frombuffer(_END.join([t.encode().lower() for t in texts]) + _END, np.uint8)
    blank = _SPACE[b]
    starts = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    first = np.zeros(len(b), np.int32)
    first[starts] = np.diff(starts, prepend=0)
    place = np.arange(len(b), dtype=np.int32) - np.cumsum(first, dtype=np.int32)
    values = _BYTES[place & 63, b]
    if place.max() > 63:
        values = values * ((place >> 6).astype(np.uint64) * np.uint64(2) + np.uint64(1))
    values[blank] = 0
    words = np.add.reduceat(values, starts)
    ends = b[starts] == 0xFF
    return words, np.cumsum(ends) - ends


def join_hashes(history: np.ndarray, last: np.ndarray, n: int) -> np.ndarray:
    """The name of an n-gram; `ngram_name` is the same in Spark."""
    turn = np.uint64(11 * n % 64)
    return (history << turn | history >> np.uint64(64) - turn) ^ last


def ngram_name(n: int) -> Column:
    turn = 11 * n % 64
    turned = F.shiftleft("history", turn).bitwiseOR(F.shiftrightunsigned("history", 64 - turn))
    return F.col("last") if n == 1 else turned.bitwiseXOR(F.col("last"))


def packed(x: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second bytes and so on, compressed: sorted or small numbers take little room."""
    return pa.compress(np.ascontiguousarray(x).view(np.uint8).reshape(len(x), x.itemsize).T.tobytes(), "zstd", asbytes=True)


def numbers(b: bytes, length: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    raw = pa.decompress(b, length * size, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Rows before the text, and texts, of as many documents as have about CHUNK words."""
    about, texts, size = [], [], 0
    for batch in batches:
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            about.append(row)
            texts.append(text.as_py() or "")
            size += len(texts[-1]) // 6 + 1
            if size > CHUNK:
                yield about, texts
                about, texts, size = [], [], 0
    if texts:
        yield about, texts


def _grams(words: np.ndarray, docs: np.ndarray, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: the n-grams, their histories, their last n - 1 words, and their documents."""
    yield 1, words, np.zeros_like(words), words, docs
    shorter = words
    for n in range(2, order + 1):
        history, last = shorter[:-1], shorter[1:]
        shorter = join_hashes(history, last, n)
        inside = docs[n - 1 :] == docs[: 1 - n]
        yield n, shorter[inside], history[inside], last[inside], docs[n - 1 :][inside]


def parts_for(docs: DataFrame) -> int:
    """N-grams are dealt over a part for every PART characters of text, so a part keeps its size as the corpus grows."""
    characters = docs.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    return min(1 << 16, max(64, characters // PART))


def count_ngrams(docs: DataFrame, order: int, parts: int) -> DataFrame:
    """All n-grams of `docs`: n, history, last, count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _chunks(batches):
            for n, grams, history, last, _ in _grams(*word_hashes(texts), order):
                _, at, counts = np.unique(grams, return_index=True, return_counts=True)
                history, last = history[at], last[at]
                # A history with very many followers is dealt over eight parts.
                part = ((history >> np.uint64(40) ^ last & np.uint64(7 if n > 1 else (1 << 40) - 1)) % np.uint64(parts)).astype(np.uint16)
                by = np.argsort(history, kind="stable")
                by = by[np.argsort(part[by], kind="stable")]
                history, last, counts, part = history[by], last[by], counts[by].astype(np.uint32), part[by]
                edges = np.searchsorted(part, np.arange(parts + 1))
                for k in np.flatnonzero(np.diff(edges)):
                    own = slice(edges[k], edges[k + 1])
                    heads = np.flatnonzero(np.append(True, np.diff(history[own]) != 0))
                    runs = np.diff(np.append(heads, edges[k + 1] - edges[k])).astype(np.uint32)
                    yield pa.record_batch(
                        [pa.array([x]) for x in (n, int(k), len(heads), len(counts[own]), packed(np.diff(history[own][heads], prepend=np.uint64(0))),
                                                 packed(runs), packed(last[own]), packed(counts[own]))],
                        names=["n", "part", "n_histories", "n_grams", "histories", "runs", "last", "counts"])

    def merge(rows: pa.Table) -> pa.Table:
        n, history, last, counts = rows["n"][0].as_py(), [], [], []
        for r in rows.to_pylist():
            heads = np.cumsum(numbers(r["histories"], r["n_histories"], np.uint64), dtype=np.uint64)
            history.append(np.repeat(heads, numbers(r["runs"], r["n_histories"], np.uint32)))
            last.append(numbers(r["last"], r["n_grams"], np.uint64))
            counts.append(numbers(r["counts"], r["n_grams"], np.uint32))
        history, last, counts = map(np.concatenate, (history, last, counts))
        _, at, inverse = np.unique(last if n == 1 else join_hashes(history, last, n), return_index=True, return_inverse=True)
        named = [pa.array(x[at].view(np.int64)) for x in (history, last)]
        return pa.table([pa.array(np.full(len(at), n)), *named, pa.array(np.bincount(inverse, counts).astype(np.int64))], names=["n", "history", "last", "count"])

    merge.__annotations__ = {"rows": pa.Table, "return": pa.Table}
    return (
        docs.select(F.lit(0), "text").mapInArrow(count, "n long, part long, n_histories long, n_grams long, histories binary, runs binary, last binary, counts binary")
        .groupBy("n", "part").applyInArrow(merge, "n long, history long, last long, count long")
    )


def discounts(times: dict[int, int]) -> list[float]:
    """Katz's factor for each count from 1 to DISCOUNTED, given how many n-grams have each count.

    Where the counts of counts are too uneven for the estimate to lie between 0
    and 1, count / (count + 1) stands in.
    """
    n = [times.get(r, 0) for r in range(DISCOUNTED + 2)]
    beyond = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    out = []
    for r in range(1, DISCOUNTED + 1):
        d = ((r + 1) * n[r + 1] / n[r] / r - beyond) / (1 - beyond) if n[r] and beyond != 1 else 0.0
        out.append(d if 0 < d < 1 else r / (r + 1))
    return out


class Model:
    """`values` has what each n-gram adds to a text's log probability, as `score_texts` uses it."""

    def __init__(self, values: DataFrame, tokens: int, words: int, unknown: float):
        self.values, self.tokens, self.words, self.unknown = values, tokens, words, unknown


def train(docs: DataFrame, order: int = 3) -> Model:
    """Fit the model on all texts of `docs`; a null text has only its end.

    A text's log probability is a sum over its n-grams of all lengths. A word
    adds the logarithm of its own probability; every n-gram adds that of its
    backoff weight, as the next word's history; and an n-gram in the model adds
    what its probability differs from the shorter one's times the backoff weight.
    """
    ship_by_value()
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "ngrams")
    count_ngrams(docs, order, parts_for(docs)).write.partitionBy("n").parquet(path)
    counts = spark.read.schema("history long, last long, count long, n int").parquet(path)
    often = {}
    for r in counts.where(F.col("count") <= DISCOUNTED + 1).groupBy("n", "count").agg(F.count(F.lit(1)).alias("t")).collect():
        often.setdefault(r["n"], {})[r["count"]] = r["t"]
    one = counts.where("n = 1")
    total, words = one.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()

    def discounted(n: int):
        factors = discounts(often.get(n, {}))
        return F.col("count") * F.coalesce(F.get(F.array(*map(F.lit, factors)), (F.least("count", F.lit(99)) - 1).cast("int")), F.lit(1.0))

    below = one.select(ngram_name(1).alias("gram"), "count", (discounted(1) / max(total, 1)).alias("p"))
    unknown = max(1 - (below.agg(F.sum("p")).first()[0] or 0.0), 0.5 / (total + 1))
    values = below.select(F.lit(1).alias("n"), "gram", F.log10("p").alias("value"), "count")
    for n in range(2, order + 1):
        seen = (
            counts.where(F.col("n") == n).select("history", "last", discounted(n).cast("float").alias("mass"))
            .join(below.select(F.col("gram").alias("last"), F.col("p").cast("float").alias("shorter")), "last")
        )
        seen = stored(seen, "seen-ngrams")
        after = below.select(F.col("gram").alias("history"), F.col("count").alias("of")).join(
            seen.groupBy("history").agg(F.sum("mass").alias("mass"), F.sum("shorter").alias("shorter")), "history")
        # A history whose followers are all frequent still leaves half a count for others.
        kept = F.least(F.lit(1.0), (F.col("of") - 0.5) / F.col("mass"))
        after = stored(after.select(
            "history", (kept / F.col("of")).alias("scale"),
            F.log10((1 - kept * F.col("mass") / F.col("of")) / F.greatest(1 - F.col("shorter"), F.lit(unknown))).alias("weight")), "backoff-weights")
        now = seen.join(after, "history").select(ngram_name(n).alias("gram"), (F.col("mass") * F.col("scale")).alias("p"), "shorter", "weight")
        if n < order:
            now = stored(now, "probabilities")
        values = values.unionByName(after.select(F.lit(n - 1).alias("n"), F.col("history").alias("gram"), F.col("weight").alias("value"), F.lit(None).cast("long").alias("count")))
        values = values.unionByName(now.select(
            F.lit(n).alias("n"), "gram", (F.log10("p") - F.log10("shorter") - F.col("weight")).alias("value"), F.lit(None).cast("long").alias("count")))
        below = now.join(counts.where(F.col("n") == n).select(ngram_name(n).alias("gram"), "count"), "gram").select("gram", "count", "p") if n < order else now
    return Model(values, total, words, math.log10(unknown))


def score_texts(docs: DataFrame, model: Model, order: int = 3) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of each row of `docs` (doc_id, text).

    `score` is the text's log10 probability, its end included; `base_score`
    that of single words with half a count added. A null text is empty. Rows
    are scored one by one, so null and repeated doc_ids are no special case.
    """
    ship_by_value()
    parts = parts_for(docs)
    blank, unknown = model.tokens + 0.5 * (model.words + 1), model.unknown

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["n", "part", "chunk", "n_grams", "n_docs", "grams", "runs", "docs", "doc_ids", "sizes"]
        kinds = [*[pa.int64()] * 5, *[pa.binary()] * 3, pa.list_(pa.int64()), pa.list_(pa.int64())]
        for i, (doc_ids, texts) in enumerate(_chunks(batches)):
            chunk = (TaskContext.get().partitionId() << 33) + i
            words, of = word_hashes(texts)
            sizes = np.bincount(of, minlength=len(texts))
            yield pa.record_batch([pa.array([x], k) for x, k in zip((0, 0, chunk, 0, 0, b"", b"", b"", doc_ids, sizes), kinds, strict=True)], names=names)
            for n, grams, _, _, docs_of in _grams(words, of, order):
                by = np.argsort(grams, kind="stable")
                grams, docs_of = grams[by], docs_of[by].astype(np.uint32)
                edges = np.searchsorted(grams >> np.uint64(48), np.arange(parts + 1) * (1 << 16) / parts)
                # Steps from one document to the next are small, and compress.
                steps = np.where(np.append(True, grams[1:] != grams[:-1]), docs_of, np.diff(docs_of, prepend=docs_of[:1]))
                for k in np.flatnonzero(np.diff(edges)):
                    own = grams[edges[k] : edges[k + 1]]
                    heads = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                    runs = np.diff(np.append(heads, len(own))).astype(np.uint32)
                    row = (n, int(k), chunk, len(heads), len(own), packed(np.diff(own[heads], prepend=np.uint64(0))), packed(runs),
                           packed(steps[edges[k] : edges[k + 1]]), None, None)
                    yield pa.record_batch([pa.array([x], t) for x, t in zip(row, kinds, strict=True)], names=names)

    def add(asked: pa.Table, known: pa.Table) -> pa.Table:
        out = {"chunk": [], "doc_ids": [], "sizes": [], "score": [], "base": [], "known": []}
        # A word's own value and its backoff weight are two rows; the last entry stands for all n-grams not known.
        grams, entry = np.unique(known["gram"].to_numpy().view(np.uint64), return_inverse=True)
        value = np.bincount(entry, known["value"].to_numpy(), len(grams) + 1)
        count = np.bincount(entry, known["count"].fill_null(0).to_numpy(), len(grams) + 1)
        grams = np.append(grams, np.uint64(0))
        for row in asked.to_pylist():
            out["chunk"].append(row["chunk"])
            out["doc_ids"].append(row["doc_ids"])
            out["sizes"].append(row["sizes"])
            if row["n"] == 0:
                for k in ("score", "base", "known"):
                    out[k].append(None)
                continue
            own = np.cumsum(numbers(row["grams"], row["n_grams"], np.uint64), dtype=np.uint64)
            runs = numbers(row["runs"], row["n_grams"], np.uint32)
            docs_of = np.cumsum(numbers(row["docs"], row["n_docs"], np.uint32), dtype=np.int64)
            docs_of -= np.repeat(np.append(0, docs_of[np.cumsum(runs)[:-1] - 1]), runs)
            at = np.searchsorted(grams[:-1], own)
            at = np.where(grams[at] == own, at, len(grams) - 1)
            if row["n"] == 1:
                n = count[at]
                gain = np.where(n > 0, value[at], unknown)
                out["base"].append(np.bincount(docs_of, np.repeat(np.log10((n + 0.5) / blank), runs)).tobytes())
                out["known"].append(np.bincount(docs_of, np.repeat(n > 0, runs)).astype(np.uint32).tobytes())
            else:
                gain = value[at]
                out["base"].append(None)
                out["known"].append(None)
            hit = np.repeat(gain != 0, runs)
            out["score"].append(np.bincount(docs_of[hit], np.repeat(gain, runs)[hit]).tobytes())
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array(v, k) for v, k in zip(out.values(), kinds, strict=True)], names=list(out))

    def sum_up(rows: pa.Table) -> pa.Table:
        about = next(r for r in rows.select(["doc_ids", "sizes"]).to_pylist() if r["doc_ids"] is not None)
        size = len(about["doc_ids"])
        sums = {}
        for name, kind in (("known", np.uint32), ("base", np.float64), ("score", np.float64)):
            sums[name] = np.zeros(size, np.int64 if kind is np.uint32 else np.float64)
            for part in rows[name]:
                if part.is_valid:
                    x = np.frombuffer(part.as_py(), kind)
                    sums[name][: len(x)] += x
        return pa.table([pa.array(about["doc_ids"], pa.int64()), pa.array(about["sizes"], pa.int64()), *map(pa.array, sums.values())],
                        names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    add.__annotations__ = {"asked": pa.Table, "known": pa.Table, "return": pa.Table}
    sum_up.__annotations__ = {"rows": pa.Table, "return": pa.Table}
    asked = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        look_up, "n long, part long, chunk long, n_grams long, n_docs long, grams binary, runs binary, docs binary, doc_ids array<long>, sizes array<long>")
    part = F.floor(F.shiftrightunsigned("gram", 48) * parts / (1 << 16)).cast("long")
    known = model.values.select(F.col("n").cast("long"), part.alias("part"), "gram", "value", "count")
    return (
        asked.groupBy("n", "part").cogroup(known.groupBy("n", "part"))
        .applyInArrow(add, "chunk long, doc_ids array<long>, sizes array<long>, score binary, base binary, known binary")
        .groupBy("chunk").applyInArrow(sum_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    )


def held_out_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from four fifths of the documents of the folder and score them all."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id")) == 1, F.lit(False))
    model = train(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
