"""Mix sources to target weights: how many words each source gives, and which output shard takes what.

Each source's documents fall into blocks by a hash of their id. A source gives
all its blocks as often as its target allows in full, and for the rest blocks
in a random order, as long as they fit. What a source gives is thereby fixed
exactly before anything is dealt.

The blocks are dealt to the output shards along a splitting tree: half of the
shards get half of all blocks, and how many of each source is drawn from the
multivariate hypergeometric distribution, as if the blocks were shuffled. Both
halves are split in the same way until each shard has its quota of every source.
Shards take their quotas from the source's permuted blocks one after another,
so no block is given twice, and each shard's documents are shuffled by a hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.tables import stored

#: Blocks of each source, and rows up to which the table of dealt blocks is broadcast.
BLOCKS, BROADCAST_ROWS = 1024, 1_000_000


class Mixture(NamedTuple):
    """The mixed documents, and for each source its words and the words it should give."""

    documents: DataFrame
    sources: DataFrame


def n_words(text) -> F.Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], amount: float, most: float) -> list[float]:
    """Share ``amount`` by ``weights``; no source gives more than ``most`` times its size, and the others share the excess."""
    targets, open_ = [0.0] * len(sizes), list(range(len(sizes)))
    while open_:
        left = amount - sum(targets)
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else left * weights[i] / total
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def chosen_blocks(words: np.ndarray, target: float) -> np.ndarray:
    """How often each block is given so that the words come near ``target``: all equally often, some once more.

    The additional blocks are taken in order as long as they fit; then one more is put in or
    exchanged if that comes nearer.
    """
    whole = int(target // max(1, words.sum()))
    left, more = target - whole * words.sum(), np.zeros(len(words), dtype=bool)
    for i, n in enumerate(words):
        if 0 < n <= left:
            more[i] = True
            left -= n
    out, into = np.flatnonzero(more), np.flatnonzero(~more & (words > 0))
    if left and len(into):
        gains = words[into, None] - np.append(words[out], 0)
        new, old = np.unravel_index(np.abs(gains - left).argmin(), gains.shape)
        if abs(gains[new, old] - left) < left:
            more[into[new]] = True
            more[out[old:old + 1]] = False
    return whole + more


def shard_quotas(blocks: Sequence[int], shards: int, seed: int = 0) -> np.ndarray:
    """A row for each shard with its number of blocks of every source; the columns add up to ``blocks``."""
    quotas = np.zeros((shards, len(blocks)), dtype=np.int64)

    def split(left: np.ndarray, first: int, end: int) -> None:
        if end - first == 1:
            quotas[first] = left
            return
        middle = (first + end) // 2
        random = np.random.default_rng([seed, first, end])
        part = random.multivariate_hypergeometric(left, int(left.sum()) * (middle - first) // (end - first), method="marginals")
        split(part, first, middle)
        split(left - part, middle, end)

    split(np.asarray(blocks, dtype=np.int64), 0, shards)
    return quotas


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, shards: int = 16, seed: int = 0) -> Mixture:
    """Mix ``documents`` by the words of each ``source``, in the order of the sources' names, null last.

    The sources weigh ``weights``, repeated as needed. Together they give
    ``share`` times their words, and none gives more than ``most`` times its own.
    The mixed rows keep all columns and have a ``shard`` and a ``copy``, numbered
    from 0; they are spread by ranges of shards and lie in a random order within
    each. A document is given whole, ``most`` times at most, so a source of
    few documents can miss its target by some words. Documents without words are given as often as their block. The result depends on ``doc_id``, texts and ``seed`` alone. Rows
    with the same ``doc_id``, also null, stay together. Columns named ``shard`` or ``copy`` are
    replaced. An empty table gives an empty mixture.
    """
    if share > most:
        raise ValueError(f"sources that give {most} times their words at most can't give {share} times all words")
    spark, kept = documents.sparkSession, [c for c in documents.columns if c not in ("shard", "copy")]
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS)).cast("int")
    blocks = stored(documents.groupBy("source", block.alias("block")).agg(F.sum(n_words("text")).alias("words")), "source-blocks")
    sizes = {r["source"]: r["words"] for r in blocks.groupBy("source").agg(F.sum("words").alias("words")).collect()}  # as many as weights
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = source_targets([sizes[s] for s in names], [weights[i % len(weights)] for i in range(len(names))], share * sum(sizes.values()), most)
    sources = spark.createDataFrame([(s, sizes[s], t) for s, t in zip(names, targets, strict=True)], "source string, source_size long, target double")
    numbers = {s: i for i, s in enumerate(names)}

    def given(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        number = numbers[key[0]]
        group = group.sort_values("block").sample(frac=1, random_state=np.random.default_rng([seed, number]))
        times = chosen_blocks(group["words"].to_numpy(), targets[number])
        rows = group.loc[group.index.repeat(times), ["source", "block"]]
        return rows.assign(number=number, copy=rows.groupby("block").cumcount(), place=np.random.default_rng([seed, number, 1]).permutation(len(rows)))

    draws = stored(blocks.groupBy("source").applyInPandas(given, "source string, block int, number int, copy int, place int"), "given-blocks")
    counts = {r["number"]: r["count"] for r in draws.groupBy("number").count().collect()}
    ends = shard_quotas([counts.get(i, 0) for i in range(len(names))], shards, seed).cumsum(axis=0)

    @F.pandas_udf("int")
    def shard_of(number: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series([np.searchsorted(ends[:, n], at, side="right") for n, at in zip(number, place, strict=True)], dtype="int32")

    dealt = stored(draws.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "copy", shard_of("number", "place").alias("shard")), "dealt-blocks")
    dealt = F.broadcast(dealt) if sum(counts.values()) <= BROADCAST_ROWS else dealt
    mixed = documents.select(*kept).join(dealt, F.col("source").eqNullSafe(F.col("_source")) & (block == F.col("_block"))) \
        .withColumn("_order", F.xxhash64(F.lit(seed + 1), "doc_id", "copy"))
    return Mixture(mixed.repartitionByRange("shard", "_order").sortWithinPartitions("shard", "_order").select(*kept, "shard", "copy"), sources)
