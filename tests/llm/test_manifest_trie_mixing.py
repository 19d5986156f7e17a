"""Merkle manifests, prefix tries and source mixtures against plain versions, over small made-up rows."""

import collections
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from citypulse.llm import merkle, mixing, prefix_trie


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The top of a tree and each leaf's neighbours, level by level."""
    below, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    paths[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        below, nodes = [[leaf for i in run for leaf in below[i]] for run in runs], [hashed(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest(spark, levels):
    rows = [(i, None if i % 7 == 0 else ["de", "en", "fr", "é"][i % 3 % 4], f"text {i}\n") for i in range(150)] + [(900, "é", None)]
    rows += [(None, "en", ""), (None, "en", ""), (3, "en", "again"), (3, "en", "again")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, lang string, text string, tree string, position int").repartition(5)
    leaf = merkle.row_hash("doc_id", "lang", "text")
    found = merkle.merkle_manifest(docs, "doc_id", "lang", leaf, merkle.row_hash("doc_id", "lang", F.upper("text")), levels=levels).collect()

    def value(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = collections.defaultdict(list)
    for i, lang, text in rows:
        groups[lang].append(((i is not None, i or 0, hashed(value(i), value(lang), value(text))), hashed(value(i), value(lang), value(text and text.upper()))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {name: plain_tree([leaf for (_, _, leaf), _ in sorted(groups[name])]) for name in names}
    root, above = plain_tree([trees[name][0] for name in names])
    expected = []
    for name, rest in zip(names, above, strict=True):
        for ((known, i, leaf), presented), path in zip(sorted(groups[name]), trees[name][1], strict=True):
            proof = [side for sides in path + rest for side in sides]
            for before, behind in path + rest:
                presented = hashed(before, presented, behind)
            expected.append((i if known else None, leaf, trees[name][0], root, tuple(proof), presented))
            assert merkle.folded(leaf, proof) == root
    assert collections.Counter((*r[:4], tuple(r.proof), r.folded_root) for r in found) == collections.Counter(expected)


def test_nothing_to_list(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, source string, text string, conv_id long, turn int, role string")
    assert merkle.merkle_manifest(empty, "doc_id", "lang", merkle.row_hash("doc_id")).collect() == []
    assert prefix_trie.prefix_trie(empty).nodes.collect() == [] == prefix_trie.end_checksums(prefix_trie.prefix_trie(empty).ends).collect()
    mixture = mixing.mix_sources(empty)
    assert mixture.documents.collect() == [] == mixture.sources.collect()


@pytest.mark.parametrize("shard_turns", [5, 8192])
def test_prefix_trie(spark, shard_turns):
    random.seed(1)
    turns = {c: [(random.choice("ua"), random.choice(["", "hi", "é", "yes"])) for _ in range(random.randint(0, 6))] for c in range(60)}
    turns |= {c: [("u", "the same"), ("a", "first turns")] * 3 for c in range(60, 90)} | {200: [("u", "x")] * 40, 201: []}
    rows = [(c, None if t == 0 else t, role or None, text or None, "clash") for c, found in turns.items() for t, (role, text) in enumerate(found)]
    table = spark.createDataFrame([*rows, (None, 1, "u", "no conversation", "")], "conv_id long, turn int, role string, text string, node string").repartition(7)
    ids = spark.createDataFrame([(c,) for c in turns], "conv_id long")
    trie = prefix_trie.prefix_trie(table, ids, shard_turns)

    members = collections.defaultdict(list)
    for c, found in sorted(turns.items()):
        for n in range(len(found) + 1):
            members[tuple(found[:n])].append(c)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved, expected = collections.Counter(), collections.Counter(), {}
    for node, convs in members.items():
        for n in range(len(node) + 1):
            leaves[node[:n]] += not children[node]
            saved[node[:n]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(turns[c]) == len(node))
        expected[convs[0], len(node)] = (members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node], hashed(ends))
    sums = {bytes(r.node): r.sha256 for r in prefix_trie.end_checksums(trie.ends).collect()}
    found = [((r.conv_id, r.depth), (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, sums.get(bytes(r.node), hashed()))) for r in trie.nodes.collect()]
    assert dict(found) == expected and len(found) == len(expected)


def test_targets_share_what_others_cannot_give():
    assert mixing.source_targets([10, 100, 100], [5, 2, 1], 150, 2) == pytest.approx([20, 130 * 2 / 3, 130 / 3])
    assert mixing.source_targets([10, 10], [5, 1], 40, 2) == [20, 20]
    assert mixing.source_targets([0, 10], [5, 1], 15, 2) == [0, 15]


def test_quotas_give_every_block_once():
    quotas = mixing.shard_quotas([1000, 10, 0, 333], 7)
    assert quotas.sum(axis=0).tolist() == [1000, 10, 0, 333] and np.ptp(quotas.sum(axis=1)) <= 3
    assert (quotas == mixing.shard_quotas([1000, 10, 0, 333], 7)).all()


def test_mixture(spark):
    random.seed(2)
    rows = [(i, random.choice(["a", "b", "c", "é", None]), " ".join("w" * random.randint(1, 60)), "clash", 5) for i in range(600)]
    rows += [(1000, "tiny", "one  two\n three", "", 5), (1001, "empty", "", "", 5), (1002, "empty", None, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, shard string, number int")
    mixture = mixing.mix_sources(docs, shards=4)
    mixed = mixture.documents.collect()
    assert mixture.documents.columns == ["doc_id", "source", "text", "number", "shard", "copy"]
    times, words = collections.Counter(r.doc_id for r in mixed), {i: len((text or "").split()) for i, _, text, _, _ in rows}
    assert max(times.values()) == 2 and max(collections.Counter((r.doc_id, r.copy) for r in mixed).values()) == 1
    given = collections.Counter()
    for r in mixed:
        given[r.source] += words[r.doc_id]
    for r in mixture.sources.collect():
        assert r.source_size == sum(words[i] for i, source, *_ in rows if source == r.source) and abs(given[r.source] - r.target) <= 3
    assert {r.shard for r in mixed} == {0, 1, 2, 3}
    again = mixing.mix_sources(docs.repartition(5), shards=4).documents.collect()
    assert sorted((r.doc_id, r.copy, r.shard) for r in again) == sorted((r.doc_id, r.copy, r.shard) for r in mixed)
    assert [r.doc_id for r in mixed] != sorted(r.doc_id for r in mixed)
