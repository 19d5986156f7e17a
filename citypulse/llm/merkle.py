"""Merkle manifest of a table: one root hash that fixes every row, and for each row the proof that leads to it.

The rows of each group (say, a language) are the leaves of one tree, in
ascending order of their key. While a tree has more than one node, every
``FANOUT`` neighbours become the hash of their hashes; what remains is the
group's subroot. The subroots, in the order of their groups, lead to the root
in the same way. A row's proof holds, level by level, the hashes to the left
and to the right of its own node. Whoever keeps the root can check a single
row with its proof alone.

Leaves are grouped into superblocks, whole subtrees of a fixed height, so no
task holds more than one of them however large a group is. The top nodes of the
superblocks form a much smaller tree of the same kind. Once it is known, each
superblock meets the outer part of its proofs in one cogrouped step, which
rebuilds the subtree, completes the proofs and folds the presented rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.tables import row_numbers, stored

#: Neighbours that become one node, and levels of nodes in a superblock.
FANOUT, LEVELS = 8, 4
#: Groups up to which their table is broadcast.
BROADCAST_GROUPS = 100_000
_NODES = "tree long, size long, position long, hash string"


def row_hash(*values: Column | str) -> Column:
    """SHA-256 of a row, in hexadecimal: of each value its number of UTF-8 bytes, a colon and the value, or ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(hashes: str) -> str:
    return sha256(hashes.encode()).hexdigest()


def subtree(hashes: list[str], levels: int | None = None) -> list[list[str]]:
    """The nodes level by level from ``hashes`` up, for so many levels, or until one node remains."""
    rows = [hashes]
    while len(rows[-1]) > 1 if levels is None else len(rows) <= levels:
        rows.append([_hash("".join(rows[-1][i:i + FANOUT])) for i in range(0, len(rows[-1]), FANOUT)])
    return rows


def siblings(rows: list[list[str]], i: int) -> list[str]:
    """For leaf ``i`` of a subtree, two texts per level: the hashes before its node in the run of neighbours, and those behind."""
    path = []
    for row in rows[:-1]:
        first = i - i % FANOUT
        path += ["".join(row[first:i]), "".join(row[i + 1:first + FANOUT])]
        i //= FANOUT
    return path


def folded(leaf: str, path: list[str]) -> str:
    """The root that a leaf leads to with this proof."""
    return reduce(lambda node, sides: _hash(sides[0] + node + sides[1]), zip(path[::2], path[1::2], strict=True), leaf)


def _height(size: int, levels: int) -> int | None:
    """Levels of a superblock in a tree of ``size`` leaves: all of them, unless it is the whole tree."""
    return levels if size > FANOUT**levels else None


def _block(levels: int) -> Column:
    return F.expr(f"position div {FANOUT**levels}").alias("block")


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The top node of every superblock, as the nodes of the tree above."""
    def top(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        tree, size, at = key
        rows = subtree(block.sort_values("position")["hash"].tolist(), _height(size, levels))
        return pd.DataFrame([(tree, -(-size // FANOUT**levels), at, rows[-1][0])], columns=["tree", "size", "position", "hash"])

    return stored(nodes.groupBy("tree", "size", _block(levels)).applyInPandas(top, _NODES), "subtree-tops")


def _completed(nodes: DataFrame, outer: DataFrame, levels: int, finish: Callable, schema: str) -> DataFrame:
    """Cogroup the nodes of each superblock with the outer part of their proofs; ``finish(block, outer, paths)`` makes the rows."""
    def complete(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("position"), above.iloc[0]
        rows, rest = subtree(block["hash"].tolist(), _height(int(block["size"].iloc[0]), levels)), list(above["path"])
        return finish(block, above, [siblings(rows, i) + rest for i in range(len(block))])

    return nodes.groupBy("tree", _block(levels)).cogroup(outer.groupBy("tree", "position")).applyInPandas(complete, schema)


def _outer(nodes: DataFrame, largest: int, levels: int) -> DataFrame:
    """(tree, position, path, top): for each superblock, what leads from its top node to the top of its tree of ``largest`` nodes at most."""
    tops = _tops(nodes, levels)
    if largest <= FANOUT**levels:
        return tops.select("tree", "position", F.array().cast("array<string>").alias("path"), F.col("hash").alias("top"))
    return _completed(tops, _outer(tops, -(-largest // FANOUT**levels), levels), levels,
                      lambda block, above, paths: block[["tree", "position"]].assign(path=paths, top=above["top"]),
                      "tree long, position long, path array<string>, top string")


def merkle_manifest(rows: DataFrame, key: str, group: str, leaf: Column, presented: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """The root over all ``rows`` and each row's proof: (key, leaf, subroot, root, proof, folded_root).

    ``leaf`` is the hash of a row (see ``row_hash``). ``proof`` holds two texts
    per level, the neighbours' hashes before and behind. ``folded_root`` is what
    ``presented`` leads to with this proof, for instance the hash of a copy
    received from elsewhere: it equals the root only if the copy does. Groups
    are ordered by their value and rows by ``key``, null first; rows with equal
    keys by their hash, so repeated rows have leaves of their own. An empty
    table has no rows and no root. Other columns aren't looked at.
    """
    kind = dict(rows.dtypes)[key]
    hashed = stored(rows.select(F.col(key).alias("key"), F.col(group).alias("group"), leaf.alias("hash"),
                                (leaf if presented is None else presented).alias("presented")), "leaves")
    numbered, total = row_numbers(hashed, ["group", "key", "hash"], "ordered-leaves", "number")
    schema = f"{key} {kind}, leaf string, subroot string, root string, proof array<string>, folded_root string"
    if not total:
        return rows.sparkSession.createDataFrame([], schema)
    groups = stored(numbered.groupBy("group").agg(F.min("number").alias("tree"), F.count("*").alias("size")), "leaf-groups")
    n_groups, largest = groups.agg(F.count("*"), F.max("size")).first()
    known = groups.withColumnRenamed("group", "its_group")
    placed = numbered.join(F.broadcast(known) if n_groups <= BROADCAST_GROUPS else known, F.col("group").eqNullSafe(F.col("its_group"))) \
        .select("key", "hash", "presented", "tree", "size", (F.col("number") - F.col("tree")).alias("position"))

    outer = stored(_outer(placed, largest, levels), "outer-nodes")
    subroots, _ = row_numbers(outer.where("position = 0").select(F.col("tree").alias("of"), F.col("top").alias("hash")), ["of"], "subroots", "position")
    subroots = subroots.select("of", F.lit(0).cast("long").alias("tree"), F.lit(n_groups).cast("long").alias("size"), "position", "hash")
    above = _completed(subroots, _outer(subroots, n_groups, levels), levels,
                       lambda block, above, paths: block[["of"]].assign(rest=paths, root=above["top"]), "of long, rest array<string>, root string")
    whole = outer.join(above, outer["tree"] == above["of"]).select("tree", "position", F.concat("path", "rest").alias("path"), "top", "root")

    def finished(block: pd.DataFrame, above: pd.Series, paths: list[list[str]]) -> pd.DataFrame:
        return pd.DataFrame({key: block["key"], "leaf": block["hash"], "subroot": above["top"], "root": above["root"], "proof": paths,
                             "folded_root": [folded(leaf, path) for leaf, path in zip(block["presented"], paths, strict=True)]})

    return _completed(placed, whole, levels, finished, schema)
