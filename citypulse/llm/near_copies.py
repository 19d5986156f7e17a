"""Near copies among documents: MinHash candidates, confirmed on the full shingle sets.

One hash function per shingle fills all positions of a document's signature:
the hash range is cut into as many bins as the signature is long, and each bin
keeps its least hash. Empty bins borrow from a bin chosen by a fixed probe
order, so that signatures agree as often as the sets do. Bands of positions
make buckets. In each bucket only its first member is compared with the others,
a star, so candidates grow with the members and not with their pairs. Buckets
whose members then lie in different groups are taken up twice more. First their
most central members are compared with the others: those that share the most
buckets join most of a group. What is still outside a bucket's largest group is
then compared with all its members, so no pair of different groups is left
untried. Pairs whose sizes or parities prove them too different are not compared.

Equal sets are compared once. Sets travel to the centres they are compared
with in portions of bounded size, so a centre with many partners is no hot spot.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from citypulse.llm.shingles import mixed, shingle_sets
from citypulse.llm.tables import stored

#: Bands of positions: sets with a similarity of 0.75 miss all 40 buckets once in 50,000 pairs.
BANDS, BAND_ROWS = 40, 5
_BINS = BANDS * BAND_ROWS
#: Partners that are compared with one copy of a centre's set.
PORTION = 256
#: Central members of a bucket that are compared with the others before all are.
CENTRAL = 64
#: Bits of a set's parity: each tells whether an odd number of its shingles fall there.
PARITY_BITS = 1024
_PROBES = np.random.default_rng(5).integers(0, _BINS, (64 * 32, _BINS))


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row for each set (see ``shingle_sets``): its least hash in each bin of the hash range, empty bins filled from others.

    An empty set has a row of zeros.
    """
    sizes = np.diff(bounds)
    bins = ((shingles >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)).astype(np.int64) + np.repeat(np.arange(len(sizes)) * _BINS, sizes)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    out, filled = np.zeros(len(sizes) * _BINS, dtype=np.uint64), np.zeros(len(sizes) * _BINS, dtype=bool)
    out[bins[first]], filled[bins[first]] = shingles[first], True
    empty = np.flatnonzero(~filled & np.repeat(sizes > 0, _BINS))
    for probe in _PROBES:
        if not len(empty):
            break
        source = empty - empty % _BINS + probe[empty % _BINS]
        hit = filled[source]
        out[empty[hit]] = out[source[hit]]
        empty = empty[~hit]
    out[empty] = shingles[bounds[empty // _BINS]]
    return out.reshape(-1, _BINS)


def band_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set, a 64-bit bucket key for each band of its signature."""
    rows = mixed(signatures(shingles, bounds) + np.arange(_BINS, dtype=np.uint64))
    return mixed(rows.reshape(-1, BANDS, BAND_ROWS).sum(axis=2, dtype=np.uint64)).view(np.int64)


def parities(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set, which of ``PARITY_BITS`` hold an odd number of its shingles, as 64-bit integers.

    What two sets share cancels out, so their parities differ in as many bits as the sets differ in shingles, or fewer.
    """
    sizes = np.diff(bounds)
    bits = (shingles % np.uint64(PARITY_BITS)).astype(np.int64) + np.repeat(np.arange(len(sizes)) * PARITY_BITS, sizes)
    counts = np.bincount(bits, minlength=len(sizes) * PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64).reshape(len(sizes), -1)


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, few enough at a time that the words of their texts fit in memory."""
    return (batch.iloc[at:at + 250] for batch in batches for at in range(0, len(batch), 250))


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _slices(batches):
        shingles, bounds = shingle_sets(batch["text"])
        there = np.diff(bounds) > 0
        sketch = {"set_hash": [xxh3_128_digest(shingles[a:b]) for a, b in pairwise(bounds)],
                  "keys": band_keys(shingles, bounds), "parity": parities(shingles, bounds)}
        yield pd.DataFrame({"n_shingles": np.diff(bounds), "doc_id": batch["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None)} | {
            name: [value if some else None for value, some in zip(values, there, strict=True)] for name, values in sketch.items()})


def _compared(percent: int):
    """Compare sorted rows, a centre's set before its partners' sets, without holding more than two sets."""
    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, centre = None, np.zeros(0, dtype=np.uint64)
        for batch in batches:
            links = []
            for node, to, portion, raw in batch[["node", "centre", "portion", "shingles"]].itertuples(index=False):
                shingles = np.frombuffer(raw, dtype=np.uint64)
                if node == to:
                    at, centre = (to, portion), shingles
                elif at == (to, portion):
                    place = np.searchsorted(centre, shingles)
                    place[place == len(centre)] = 0
                    both = int((centre[place] == shingles).sum())
                    if 100 * both >= percent * (len(shingles) + len(centre) - both):
                        links.append((node, to))
            yield pd.DataFrame(links, columns=["node", "other"], dtype="int64")
    return compared


def _with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _slices(batches):
        shingles, bounds = shingle_sets(batch["text"])
        yield pd.DataFrame({"node": batch["doc_id"].to_numpy(), "routes": batch["routes"].to_numpy(),
                            "shingles": [shingles[a:b].tobytes() for a, b in pairwise(bounds)]})


def confirmed_links(documents: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (node, centre), ids of documents, whose full sets are similar: (node, other)."""
    counts = pairs.groupBy("centre").agg(F.ceil(F.count("*") / PORTION).alias("portions"))
    portions = pairs.join(counts, "centre").select("node", "centre", F.pmod(F.xxhash64("node"), "portions").alias("portion"))
    own = counts.select(F.col("centre").alias("node"), "centre", F.explode(F.sequence(F.lit(0).cast("long"), F.col("portions") - 1)).alias("portion"))
    routes = portions.union(own).groupBy("node").agg(F.collect_list(F.struct("centre", "portion")).alias("routes"))
    texts = documents.select("doc_id", "text").join(routes, F.col("doc_id") == F.col("node")).select("doc_id", "text", "routes")
    sets = texts.mapInPandas(_with_sets, "node long, routes array<struct<centre: long, portion: long>>, shingles binary")
    sent = sets.select("node", F.explode("routes").alias("to"), "shingles").select("node", "to.centre", "to.portion", "shingles")
    return sent.repartition("centre", "portion").sortWithinPartitions("centre", "portion", F.col("node") != F.col("centre")) \
        .mapInPandas(_compared(percent), "node long, other long")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the ``links`` (node, other): the least node that can be reached from it.

    Each round takes the least label around a node and then that label's own label, so paths shrink by half or more.
    """
    links = stored(links.union(links.select("other", "node")).distinct(), "links")
    labels = stored(links.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        around = links.join(labels.select(F.col("node").alias("other"), "component"), "other").groupBy("node").agg(F.min("component").alias("near"))
        nearer = labels.join(around, "node").select("node", F.least("component", "near").alias("component"), F.col("component").alias("before"))
        jump = nearer.select(F.col("node").alias("component"), F.col("component").alias("next"))
        after = stored(nearer.join(jump, "component").select("node", F.col("next").alias("component"), "before"), "labels")
        labels = after.select("node", "component")
        if after.where("component <> before").isEmpty():
            return labels


def near_copy_groups(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Per document: (doc_id, n_shingles, component_id, kept).

    Documents whose sets of five-word shingles have ``percent`` or more of
    their union in common are linked. ``component_id`` is the least doc_id that
    links reach; it is kept. Texts without words have no links. Rows without a
    doc_id are kept, with no component. Rows with the same doc_id count as one
    document. An empty table gives an empty result.
    """
    documents = documents.select("doc_id", "text")
    sketches = stored(documents.mapInPandas(_sketched, "n_shingles long, set_hash binary, keys array<long>, parity array<long>, doc_id long"), "sketches")
    named = sketches.where("doc_id is not null and set_hash is not null")
    classes = stored(named.groupBy("set_hash").agg(  # equal sets have equal sizes and keys
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")), "equal-sets")
    members = classes.select("node", "n_shingles", F.posexplode("keys").alias("band", "key"))
    shared = stored(members.groupBy("band", "key").agg(F.count("*").alias("n"), F.min("node").alias("centre")).where("n > 1"), "shared-keys")
    buckets = stored(members.join(shared, ["band", "key"]), "buckets")
    links = stored(confirmed_links(documents, buckets.where("node <> centre").select("node", "centre").distinct(), percent), "confirmed")
    groups = components(links)
    crowded = buckets.where("n > 2")  # two members have been compared
    sets = stored(named.select(F.col("doc_id").alias("node"), "parity").join(
        crowded.groupBy("node").agg(F.sum("n").alias("neighbours")), "node"), "crowded-sets")
    for centres in (_central, _outside):
        members = _unsettled(crowded, sets, groups)
        more = stored(confirmed_links(documents, _possible_pairs(members, centres(members), percent), percent), "confirmed")
        if not more.isEmpty():
            links = links.union(more)
            groups = components(links)
    of_sets = classes.select("node", "set_hash").join(groups, "node", "left").select("set_hash", F.coalesce("component", "node").alias("component"))
    found = sketches.select("doc_id", "n_shingles", "set_hash").join(of_sets, "set_hash", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _unsettled(buckets: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of all buckets that hold different groups, with their ``sets``."""
    grouped = buckets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = grouped.groupBy("band", "key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("band", "key")
    return stored(grouped.join(several, ["band", "key"]).join(sets, "node"), "mixed-buckets")


def _central(members: DataFrame) -> DataFrame:
    """The ``CENTRAL`` members of each bucket with the most neighbours in all buckets."""
    order = Window.partitionBy("band", "key").orderBy(F.desc("neighbours"), "node")
    return members.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= CENTRAL)


def _outside(members: DataFrame) -> DataFrame:
    """The members of each bucket that are not in its largest group."""
    sizes = members.groupBy("band", "key", "component").count()
    largest = sizes.groupBy("band", "key").agg(F.max(F.struct("count", "component")).alias("largest"))
    return members.join(largest, ["band", "key"]).where("component <> largest.component")


def _possible_pairs(members: DataFrame, centres: DataFrame, percent: int) -> DataFrame:
    """Pairs (node, centre) of a member and one of the ``centres`` of its bucket that lie in different groups.

    Pairs that can't be similar by ``percent`` are left out: their sizes differ too much, or their parities do.
    """
    others = centres.select("band", "key", F.col("node").alias("other"), F.col("n_shingles").alias("size"),
                            F.col("component").alias("group"), F.col("parity").alias("bits"))
    differing = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("bits")[i])) for i in range(PARITY_BITS // 64))
    pairs = members.join(others, ["band", "key"]).where("component <> group and node <> centre and other <> centre") \
        .where(100 * F.least("n_shingles", "size") >= percent * F.greatest("n_shingles", "size")) \
        .where((100 + percent) * differing <= (100 - percent) * (F.col("n_shingles") + F.col("size")))
    return stored(pairs.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("centre")).distinct(), "open-pairs")
