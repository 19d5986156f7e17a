"""Prefix trie of conversations: which first turns they share, and what sharing them saves.

Every distinct sequence of first turns is a node. Conversations are cut into
shards, runs of ascending conv_id with a bounded number of turns. A shard keeps
one bitmap of conversations for each (position, turn). From the root down, the
bitmap of a node's conversations is intersected with those of the turns that
follow: each intersection is a child, its number of bits the child's size, and
the conversations without another turn end at the node.

Nodes of different shards are the same if the turns before them are, and are
added up by a hash of these turns. Sums over subtrees are then made in the shard
of each node's smallest conversation, which holds all nodes above it, and added
up in the same way. So a first turn that most conversations share is one row
in each shard, never a group of conversations.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import md5, sha256
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.tables import stored

#: Turns of a shard; a longer conversation has one to itself.
SHARD_TURNS = 8192
ROOT = bytes(16)
_LOCAL = "shard long, node binary, parent binary, depth int, n_convs long, conv_id long, n_bytes long, ends array<long>"


class Trie(NamedTuple):
    """The trie's nodes, and for each node and shard the conversations that end there, in ascending order."""

    nodes: DataFrame
    ends: DataFrame


def local_nodes(conv_ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """Nodes of one shard: (node, parent, depth, n_convs, smallest conv_id, bytes of the last text, conv_ids that end there).

    ``turns`` holds each conversation's turns as (hash, bytes of the text).
    """
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    for i, conversation in enumerate(turns):
        for position, (turn, _) in enumerate(conversation):
            postings[position, turn] |= 1 << i
        ended[len(conversation)] |= 1 << i
    waiting = [(ROOT, None, 0, (1 << len(turns)) - 1, 0)]
    while waiting:
        node, parent, depth, members, n_bytes = waiting.pop()
        ends = members & ended.get(depth, 0)
        yield node, parent, depth, members.bit_count(), conv_ids[_lowest(members)], n_bytes, [conv_ids[i] for i in _bits(ends)]
        members ^= ends
        rest = members
        while rest:
            turn, size = turns[_lowest(rest)][depth]
            child = members & postings[depth, turn]
            rest ^= child
            waiting.append((md5(node + turn).digest(), node, depth + 1, child, size))


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def subtree_sums(nodes: pd.DataFrame) -> pd.DataFrame:
    """Add ``n_leaves`` and ``saved_tokens`` of every node to all nodes above it, and name each parent's smallest conversation."""
    nodes = nodes.sort_values("depth", kind="stable")
    at = {node: i for i, node in enumerate(nodes["node"])}
    parents = [at[parent] for parent in nodes["parent"].iloc[1:]]
    leaves, saved, convs = nodes["n_leaves"].tolist(), nodes["saved_tokens"].tolist(), nodes["conv_id"].tolist()
    for i in range(len(parents), 0, -1):
        leaves[parents[i - 1]] += leaves[i]
        saved[parents[i - 1]] += saved[i]
    above = pd.array([None, *(convs[i] for i in parents)], dtype="Int64")
    return nodes.drop(columns=["shard", "parent"]).assign(n_leaves=leaves, saved_tokens=saved, parent_conv_id=above)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> Trie:
    """The trie over ``turns`` (conv_id, turn, role, text), taken in the order of ``turn``, null first.

    ``nodes`` has a row for each distinct sequence of first turns, the empty one
    included: (node, conv_id, depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens). ``conv_id`` is the smallest conversation that starts
    so; with ``depth`` it names the node. ``saved_tokens`` is what sharing saves
    in the subtree: for each node its conversations but one, times the UTF-8
    bytes of its last text. ``ends`` lists whole conversations by node: (node,
    shard, conv_ids); the lists of a node's shards follow each other.

    A null role or text counts as empty; turns of the same place are taken by
    role and text, and repeated rows are turns of their own. Rows without a conv_id take no part.
    ``conversations`` names more of them that may have no turns (conv_id). Without any conversation
    there are no nodes. Other columns aren't looked at.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("hash"),
                        F.octet_length(text).cast("long").alias("n_bytes"), role.alias("role"), F.xxhash64(text).alias("text_order"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    rows = stored(rows.where("conv_id is not null"), "turn-hashes")

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, conv_ids, found, waiting = TaskContext.get().partitionId() << 33, [], [], 0

        def nodes() -> pd.DataFrame:
            return pd.DataFrame([(shard, *node) for node in local_nodes(conv_ids, found)],
                                columns=["shard", "node", "parent", "depth", "n_convs", "conv_id", "n_bytes", "ends"])

        for batch in batches:
            for conv_id, turn, n_bytes in zip(batch["conv_id"].tolist(), batch["hash"], batch["n_bytes"], strict=True):
                if not conv_ids or conv_ids[-1] != conv_id:
                    if waiting + len(conv_ids) >= shard_turns:
                        yield nodes()
                        shard, conv_ids, found, waiting = shard + 1, [], [], 0
                    conv_ids.append(conv_id)
                    found.append([])
                if turn is not None:
                    found[-1].append((turn, int(n_bytes)))
                    waiting += 1
        if conv_ids:
            yield nodes()

    ordered = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text_order", "hash")
    local = stored(ordered.select("conv_id", "hash", "n_bytes").mapInPandas(indexed, _LOCAL), "shard-nodes")

    merged = local.groupBy("node").agg(F.sum("n_convs").alias("n_convs"), F.min(F.struct("conv_id", "shard")).alias("first"),
                                       F.max("parent").alias("parent"), F.max("n_bytes").alias("n_bytes"))
    children = merged.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    known = stored(merged.join(children, "node", "left").select(
        "node", F.col("first.shard").alias("owner"), F.col("first.conv_id").alias("conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved")), "known-nodes")
    mine = F.col("shard") == F.col("owner")
    weighed = local.select("shard", "node", "parent", "depth").join(known, "node").select(
        "shard", "parent", "node", "depth", "conv_id", "n_convs", "n_children",
        (mine & (F.col("n_children") == 0)).cast("long").alias("n_leaves"), F.when(mine, F.col("saved")).otherwise(0).alias("saved_tokens"))
    parts = weighed.groupBy("shard").applyInPandas(subtree_sums, "node binary, depth int, conv_id long, n_convs long, n_children long,"
                                                                 " n_leaves long, saved_tokens long, parent_conv_id long")
    same = [F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children")]
    nodes = parts.groupBy("node").agg(*same, F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    return Trie(nodes, local.where(F.size("ends") > 0).select("node", "shard", F.col("ends").alias("conv_ids")))


def end_checksums(ends: DataFrame) -> DataFrame:
    """(node, sha256) of all conv_ids that end at each node, in ascending order and joined by commas.

    A node's lists are read one after another, so its number of conversations isn't bounded by memory.
    """
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, sha256()
        for batch in batches:
            done = []
            for key, conv_ids in zip(batch["node"], batch["conv_ids"], strict=True):
                if key != node:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = key, sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(map(str, conv_ids)).encode())
            yield pd.DataFrame(done, columns=["node", "sha256"])
        if node is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "shard").mapInPandas(summed, "node binary, sha256 string")
