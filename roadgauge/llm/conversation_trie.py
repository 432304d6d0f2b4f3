"""A prefix trie over conversations: which openings they share, and what sharing them saves.

Identical conversations are first collapsed into one sequence with a weight.
Sequences that open a longer one are told from leaves by an anti-join. Each
sequence then adds its weight to all of its prefixes. Sums over whole
subtrees need no walk through the trie: each node belongs to the sequence
with the smallest conversation that passes it, and a sequence's own nodes are
always the last ones of its path.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgauge._shipping import ship_by_value
from roadgauge.llm.common import stored

#: The conversations that end at one node are listed in blocks of ids that agree but for so many bits.
BLOCK_BITS = 16


def gather_turns(rows: DataFrame) -> DataFrame:
    """conv_id and its turns (role, text) in order of turn, a null turn first, equal ones by role and text.

    A null role or text becomes empty. Rows without a conv_id belong to no conversation and are left out.
    """
    turn = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """conv_id, the node after each number of turns from 0 on, and the words from each depth to the end."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, rests = [], []
            for turns in batch.column(1):
                seen = blake2b(digest_size=16)
                path, words = [seen.digest()], [0]
                for turn in turns:
                    for part in (turn["role"].as_py().encode(), turn["text"].as_py().encode()):
                        seen.update(len(part).to_bytes(8, "little") + part)
                    path.append(seen.digest())
                    words.append(len(part.split()))  # bytes split at ASCII white space only
                rest = [0]
                for n in reversed(words):
                    rest.append(rest[-1] + n)
                paths.append(path)
                rests.append(rest[::-1])
            yield pa.record_batch([batch.column(0), pa.array(paths, pa.list_(pa.binary())), pa.array(rests, pa.list_(pa.int64()))],
                                  names=["conv_id", "path", "rest"])

    return conversations.select(F.col("conv_id").cast("long"), "turns").mapInArrow(read, "conv_id long, path array<binary>, rest array<long>")


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes and, apart from them, the conversations that end at each node.

    ``conversations`` has one row per conv_id with its ``turns`` (role, text),
    which may be empty; none of these is null. Each distinct opening is one
    node, from the root, which has no turn. Nodes have: node (an id of the
    opening's content), conv_id (the smallest conversation that opens so),
    depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves,
    saved_tokens (words that need no second reading in the subtree), and the
    role and text of the last turn. Without conversations there are no nodes.

    The second table lists conversations by the node at which they end, in
    ``blocks`` of ascending ids, so that no list grows with the number of copies.
    """
    ship_by_value()
    paths = stored(_paths(conversations), "paths")
    end = F.element_at("path", -1).alias("end")
    first = F.min(F.struct("conv_id", "path", "rest")).alias("first")
    sequences = stored(paths.groupBy(end).agg(F.count(F.lit(1)).alias("n"), first).select("end", "n", "first.*"), "sequences")
    inner = sequences.select(F.explode(F.slice("path", F.lit(1), F.size("path") - 1)).alias("end")).distinct()
    marked = (
        sequences.join(inner, "end", "left_anti").withColumn("leaf", F.lit(1))
        .unionByName(sequences.join(inner, "end", "left_semi").withColumn("leaf", F.lit(0)))
    )

    # A sequence owns the nodes whose smallest conversation it holds: those from some depth on, or none.
    firsts = stored(
        sequences.select("conv_id", F.posexplode("path").alias("depth", "node"))
        .groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth")), "firsts")
    owned = sequences.select("conv_id", "path").join(firsts.groupBy("conv_id").agg(F.min("depth").alias("own")), "conv_id")
    # Many sequences can branch off at one node. That side of the join is split where it is too large for a task.
    above = (
        owned.select("conv_id", "own", F.when(F.col("own") > 0, F.get("path", F.col("own") - 1)).alias("node"))
        .join(firsts.select("node", F.col("conv_id").alias("above")), "node", "left").select("conv_id", "own", "above")
    )

    depth, last = F.col("depth"), F.size("path") - 1
    own = F.coalesce("own", last + 1)
    steps = marked.join(above, "conv_id", "left").select(
        "conv_id", own.alias("own"), "above", "n", "leaf", "rest", last.alias("last"), F.posexplode("path").alias("depth", "node"))
    rest = F.col("rest")
    nodes = steps.groupBy("node").agg(
        F.min(F.struct("conv_id", "depth", "own", "above")).alias("top"), F.sum("n").alias("n_convs"),
        F.sum(((depth + 1 >= F.col("own")) & (depth < F.col("last"))).cast("long")).alias("n_children"),
        F.sum(F.col("leaf").cast("long")).alias("n_leaves"),
        F.sum(F.col("n") * F.get(rest, depth) - F.get(rest, F.greatest(depth, "own"))).alias("saved_tokens"),
    ).select(
        "node", "top.conv_id", "top.depth",
        F.when(F.col("top.depth") > F.col("top.own"), F.col("top.conv_id")).otherwise(F.col("top.above")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens")
    turns = conversations.select(F.col("conv_id").cast("long"), F.posexplode("turns").alias("depth", "turn")).select(
        "conv_id", (depth + 1).alias("depth"), "turn.role", "turn.text")
    block = F.shiftright("conv_id", BLOCK_BITS).alias("block")
    ends = paths.groupBy(end.alias("node"), block).agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
    return nodes.join(turns, ["conv_id", "depth"], "left"), ends


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    A digest is made in one go, so a node's blocks pass one task, one after the other; it never holds more than a batch.
    """
    ship_by_value()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, seen = None, None
        for batch in batches:
            done = []
            for now, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if now == node:
                    seen.update(b",")
                else:
                    if seen:
                        done.append((node, seen.hexdigest()))
                    node, seen = now, sha256()
                seen.update(ids.as_py().encode())
            yield pa.record_batch([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                  names=["node", "ends_sha256"])
        if seen:
            yield pa.record_batch([pa.array([node], pa.binary()), pa.array([seen.hexdigest()])], names=["node", "ends_sha256"])

    listed = ends.select("node", "block", F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids"))
    return listed.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(
        digest, "node binary, ends_sha256 string")


def trie_report(conversations: DataFrame) -> DataFrame:
    """The trie's nodes, each with a digest of the conversations that end at it."""
    nodes, ends = prefix_trie(conversations)
    return nodes.join(end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"), "role", "text")
