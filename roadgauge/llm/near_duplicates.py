"""Near duplicates by consistent weighted sampling.

A document is its set of five-word shingles, each weighted by how often it
stands there and how rare it is in the corpus (TF-IDF). Improved consistent
weighted sampling draws shingles so that two documents draw the same one with
a probability equal to their weighted Jaccard similarity. Documents that agree
in a band of draws are candidates, and connected documents form a class. First
each candidate is compared in full with a central one of its band; then all
that share a band but no class yet are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge._shipping import ship_by_value
from roadgauge.llm.common import stored, table
from roadgauge.llm.language_model import word_hashes

SHINGLE = 5
BANDS, ROWS = 9, 4
#: Document frequencies are counted in so many slots. A shingle's share of the documents is then
#: at most (mean shingles a document) / SLOTS too high, whatever the size of the corpus.
SLOTS = 1 << 18
#: Shingles in a smaller share of the documents all count as equally rare.
RARE = 0.01
#: Texts of one band are compared in blocks of about so many.
BLOCK = 500


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct five-word shingles and how often each occurs; a shorter text is one shingle."""
    h = word_hashes([text])[0][:-1]
    if not len(h):
        return np.empty(0, np.uint64), np.empty(0)
    size = min(SHINGLE, len(h))
    mixed = np.zeros(len(h) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ h[i : len(h) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    found, counts = np.unique(mixed, return_counts=True)
    return found, counts.astype(float)


def common_shingles(docs: DataFrame) -> dict[int, float]:
    """Slots of the shingles that stand in over `RARE` of the documents, with that share.

    At most (mean shingles a document) / RARE slots are that common, so the
    result doesn't grow with the corpus.
    """
    ship_by_value()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                found, _ = shingles(text.as_py())
                n += len(found) > 0
                total[np.unique(found % np.uint64(SLOTS)).astype(np.int64)] += 1
        slots = np.flatnonzero(total)
        yield pa.record_batch([pa.array(np.append(slots, -1)), pa.array(np.append(total[slots], n))], names=["slot", "n"])

    counts = stored(docs.where("text IS NOT NULL").select("text").mapInArrow(count, "slot long, n long")
                    .groupBy("slot").agg(F.sum("n").alias("n")), "shingle-counts")
    n = counts.where("slot = -1").agg(F.sum("n")).first()[0] or 0
    return {r["slot"]: r["n"] / n for r in counts.where((F.col("slot") >= 0) & (F.col("n") > RARE * n)).collect()}


class Weigher:
    """Weighs shingles by TF-IDF, given the share of documents that each common slot has."""

    def __init__(self, common: dict[int, float]):
        share = np.full(SLOTS, RARE)
        share[list(common)] = list(common.values())
        self.idf = np.log1p(1 / share) / np.log1p(1 / RARE)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found, counts = shingles(text)
        return found, counts * self.idf[(found % np.uint64(SLOTS)).astype(np.int64)]

    def similarity(self, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
        """Weighted Jaccard similarity: the smaller weights' sum over the larger weights' sum."""
        _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
        both = np.minimum(a[1][i], b[1][j]).sum()
        return float(both / (a[1].sum() + b[1].sum() - both))


class Sampler:
    """Draws BANDS * ROWS shingles of a weighted set, each consistently over all sets.

    For each draw a shingle's hash picks one of 65,536 random triples (r, c,
    beta); the shingle with the smallest value wins, ties going to the smaller
    hash. At weight 1, which most shingles have, that value is in a table.
    """

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(1, 1 << 63, (BANDS * ROWS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
        self.r, self.beta = rng.gamma(2.0, size=1 << 16), rng.random(1 << 16)
        self.log_c = np.log(rng.gamma(2.0, size=1 << 16))
        self.plain = self.value(np.arange(1 << 16), 0.0)[0].astype(np.float32)

    def value(self, triple: np.ndarray, log_weight: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
        """What the draw compares, and the level of the weight that is drawn with the shingle."""
        r, beta = self.r[triple], self.beta[triple]
        level = np.floor(log_weight / r + beta)
        return self.log_c[triple] - r * (level - beta + 1), level

    def draws(self, found: np.ndarray, weights: np.ndarray) -> np.ndarray:
        best = np.full(len(self.factors), np.inf, np.float32)
        out = np.zeros(len(self.factors), np.uint64)
        rows = np.arange(len(self.factors))
        even = weights == 1
        for own, logs in ((found[even], None), (found[~even], np.log(weights[~even]))):
            for at in range(0, len(own), 1024):
                h = own[at : at + 1024]
                triple = (h * self.factors >> np.uint64(48)).view(np.int64)
                if logs is None:
                    value, level = self.plain.take(triple), None
                else:
                    value, level = self.value(triple, logs[at : at + 1024])
                    value = value.astype(np.float32)
                i = value.argmin(axis=1)
                least = value[rows, i]
                drawn = h[i] if level is None else h[i] ^ level[rows, i].astype(np.int64).view(np.uint64)
                better = (least < best) | (least == best) & (drawn < out)
                best, out = np.where(better, least, best), np.where(better, drawn, out)
        return out * np.uint64(0xC2B2AE3D27D4EB4F)

    def keys(self, found: np.ndarray, weights: np.ndarray) -> list[int]:
        """A key for each band, then one for each two bands in a row."""
        drawn = self.draws(found, weights).reshape(BANDS, ROWS)
        key = np.arange(1, BANDS + 1, dtype=np.uint64)
        for column in drawn.T:
            key = (key ^ column ^ column >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        two = (key ^ np.roll(key, 1) >> np.uint64(7)) * np.uint64(0xC2B2AE3D27D4EB4F)
        return np.concatenate([key, two]).view(np.int64).tolist()


def shared_keys(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The keys that two or more of `texts` (node, keys) have: (node, band, key, n), and the `head` of each key.

    The head of a band is its most central text, which shares most bands with
    others; near copies of one original lie nearer to it than to each other.
    Where two bands in a row agree, it is another member.
    """
    members = texts.select("node", F.posexplode("keys").alias("band", "key"))
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(members.join(sizes, "key"), "shared-bands")
    central = shared.where(F.col("band") < BANDS).groupBy("node").agg(F.sum("n").alias("links"))
    rank = F.when(F.col("band") < BANDS, -F.col("links")).otherwise(F.xxhash64("node", "key"))
    heads = shared.join(central, "node").groupBy("key").agg(F.min_by("node", F.struct(rank, "node")).alias("head"))
    return shared, stored(heads, "heads")


def candidate_pairs(shared: DataFrame, heads: DataFrame) -> DataFrame:
    """Each text with the heads of its keys, as pairs (a, b)."""
    return (
        shared.join(heads, "key").where("node != head")
        .select(F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b")).distinct()
    )


def cells_to_compare(shared: DataFrame, heads: DataFrame, classes: DataFrame) -> DataFrame:
    """What is left to compare in each band after its head: rows (key, i, j, block, node, of).

    `classes` (node, head) are those found so far, and `of` is a text's class.
    In each cell, the texts of block i are to be compared with those of block j.
    Texts of a band's largest class need no comparison with each other, so they
    have blocks of their own, which only meet the blocks of all others.
    """
    others = (
        shared.where((F.col("band") < BANDS) & (F.col("n") > 2)).join(heads, "key").where("node != head").select("key", "node")
        .join(classes.select("node", F.col("head").alias("of")), "node", "left").withColumn("of", F.coalesce("of", "node"))
    )
    sizes = others.groupBy("key", "of").agg(F.count(F.lit(1)).alias("n"))
    keys = sizes.groupBy("key").agg(F.max(F.struct("n", "of")).alias("most"), F.sum("n").alias("n")).where("n > most.n").select(
        "key", F.col("most.of").alias("largest"), F.ceil(F.col("most.n") / BLOCK).cast("int").alias("own"),
        F.ceil((F.col("n") - F.col("most.n")) / BLOCK).cast("int").alias("rest"))
    spread, large = F.xxhash64("node"), F.col("of") == F.col("largest")
    block = F.when(large, F.col("rest") + F.pmod(spread, "own")).otherwise(F.pmod(spread, "rest")).cast("int")
    meets = F.sequence(F.lit(0), F.when(large, F.col("rest")).otherwise(F.col("rest") + F.col("own")) - 1)
    return others.join(keys, "key").select("key", "node", "of", block.alias("block"), F.explode(meets).alias("x")).select(
        "key", F.least("block", "x").alias("i"), F.greatest("block", "x").alias("j"), "block", "node", "of")


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of `edges` (a, b) is connected with: (node, head).

    Edges are bent towards smaller nodes, first among larger neighbours, then
    among smaller ones, until every node points at its component's smallest.
    """
    now = stored(edges.where("a != b").select("a", "b"), "edges")
    before = None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if seen == before:
            return now.select(F.col("b").alias("node"), F.col("a").alias("head"))
        before = seen
        both = now.select("a", "b").union(now.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").distinct()
        large = stored(large, "edges")
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(least, "b").select(
            F.explode(F.array(F.struct(F.col("m").alias("a"), F.col("a").alias("b")), F.struct(F.col("m").alias("a"), "b"))).alias("e"))
        now = stored(small.select("e.*").where("a != b").distinct(), "edges")


def find_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """`docs` with `class_id`, the smallest doc_id among its near duplicates, and `is_first`, true for one document of each class.

    Equal texts are alike; texts without a word are each a class of their own.
    A null doc_id counts as the smallest. Rows equal in doc_id and text are one
    document, so both are first or neither. Further columns are kept; those
    named like the two results are replaced.
    """
    ship_by_value()
    common = common_shingles(docs)

    def sample(texts: pd.Series) -> pd.Series:
        weigh, sampler = Weigher(common), Sampler()
        return texts.map(lambda t: sampler.keys(*s) if len((s := weigh(t or ""))[0]) else None)

    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        weigh, out, last = Weigher(common), [], {}
        for pair in zip(left, right, strict=True):
            last = {t: last.get(t) or weigh(t) for t in pair}
            out.append(weigh.similarity(*last.values()) if len(last) == 2 else 1.0)
        return pd.Series(out, dtype=float)

    weighers = []

    def compare_cell(cell: pd.DataFrame) -> pd.DataFrame:
        """Pairs of similar texts of different classes; for each text, one of each class."""
        if not weighers:
            weighers.append(Weigher(common))
        block, node = cell["block"].to_numpy(), cell["node"].to_numpy()
        of = np.unique(cell["of"].to_numpy(), return_inverse=True)[1]
        left, right = np.flatnonzero(block == cell["i"].iloc[0]), np.flatnonzero(block == cell["j"].iloc[0])
        pairs = []
        if len(left) and len(right):
            sets = [weighers[0](t) for t in cell["text"]]
            total = np.array([w.sum() for _, w in sets])
            found, weight = (np.concatenate([sets[r][k] for r in right]) for k in (0, 1))
            by = np.argsort(found, kind="stable")
            found, weight, owner = found[by], weight[by], np.repeat(right, [len(sets[r][0]) for r in right])[by]
            for a in left:
                start = np.searchsorted(found, sets[a][0])
                n = np.searchsorted(found, sets[a][0], "right") - start
                at = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
                both = np.bincount(owner[at], np.minimum(weight[at], np.repeat(sets[a][1], n)), len(sets))
                near = np.flatnonzero((both >= threshold * (total + total[a] - both)) & (both > 0) & (of != of[a]))
                pairs += [(node[a], node[b]) for b in near[np.unique(of[near], return_index=True)[1]]]
        return pd.DataFrame(pairs, columns=["a", "b"])

    sample.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    compare.__annotations__ = {"left": pd.Series, "right": pd.Series, "return": pd.Series}
    node = F.md5(F.col("text").cast("binary"))
    # One row for each distinct text: large groups of copies are gone before anything is sampled or compared.
    first = F.struct("doc_id", F.xxhash64("doc_id", "text").alias("row"))
    # Called non-deterministic, so that the filter on its result doesn't make Spark run it twice.
    keys = F.pandas_udf(sample, "array<long>").asNondeterministic()("text")
    keyed = docs.select("doc_id", node.alias("node"), first.alias("first"), keys.alias("keys"))
    texts = stored(keyed.where("keys IS NOT NULL").groupBy("node").agg(F.min("first").alias("first"), F.any_value("keys").alias("keys")), "texts")
    shared, heads = shared_keys(texts)
    pairs = stored(candidate_pairs(shared, heads), "pairs")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    whole = stored(
        docs.select(node.alias("node"), first.alias("first"), "text")
        .join(texts.select("node", "first").join(wanted, "node", "left_semi"), ["node", "first"], "left_semi")
        .dropDuplicates(["node"]).select("node", "text"), "compared-texts")
    alike = (
        pairs.join(whole.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
        .join(whole.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
        .where(F.pandas_udf(compare, "double")("left", "right") >= threshold).select("a", "b")
    )
    linked = components(alike)
    more = stored(
        cells_to_compare(shared, heads, linked).join(whole, "node").groupBy("key", "i", "j")
        .applyInPandas(compare_cell, "a string, b string").distinct(), "more-pairs")
    if not more.isEmpty():
        linked = components(linked.select(F.col("head").alias("a"), F.col("node").alias("b")).union(more))
    classes = texts.select("node", "first").join(linked, "node", "left").withColumn("head", F.coalesce("head", "node"))
    firsts = classes.groupBy("head").agg(F.min("first").alias("of_class"))
    known = classes.join(firsts, "head").select(F.col("node").alias("_node"), F.col("of_class").alias("_first"))
    found = docs.withColumn("_own", node).join(known, F.col("_own") == F.col("_node"), "left")
    own = F.struct("doc_id", F.xxhash64("doc_id", "text").alias("row"))
    return found.withColumns({
        "class_id": F.when(F.col("_first").isNull(), F.col("doc_id")).otherwise(F.col("_first.doc_id")),
        "is_first": F.col("_first").isNull() | F.col("_first").eqNullSafe(own),
    }).drop("_own", "_node", "_first")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document of the folder."""
    return find_near_duplicates(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "class_id", "is_first")
