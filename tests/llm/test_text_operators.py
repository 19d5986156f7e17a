"""Operators on texts against plain versions of what they compute, over small rows with odd cases."""

import collections
import random

import numpy as np
import pytest

from tokenizers import Tokenizer

from citypulse.llm import near_copies, packing, segmentations, sharding, shared_passages, token_counts, token_files, toxicity
from citypulse.llm.encodings import vocabulary_path

SCHEMA = "doc_id long, text string, lang string, _row long, length string"


def made_up_texts():
    """Random words, with copies, near copies, shared passages and odd texts."""
    random.seed(3)
    words = [f"w{i}" for i in range(400)] + ["the", "it's,", "é", "Ünder", "x²."]
    def text(n):
        return " ".join(random.choices(words, k=n))
    base, passage = text(300).split(" "), text(60)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in (10, 100, 200)]
    texts = [text(random.randint(1, 200)) for _ in range(40)] + [" ".join(base), *near, text(120)] + [text(90)] * 3
    texts += [text(50) + "\n" + passage + "  " + text(30), passage + " " + text(80), "a " * 100, text(9000)]
    return [*texts, None, "", "   ", " \t two  spaces \n", "one", "<|endoftext|> kept", "日本 語。", "THE It's"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 7, "clash") for i, t in enumerate(made_up_texts())] + [(None, "no id", None, None, None)] * 2
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_by_library(name, text):
    return Tokenizer.from_file(vocabulary_path(name)).encode(text or "", add_special_tokens=False).ids


def plain_best_fit(lengths, capacity):
    gaps = []
    for n in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= n]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - n)
    return len(gaps)


def test_packing_needs_no_more_sequences_than_best_fit():
    random.seed(5)
    for _ in range(150):
        capacity = random.choice([12, 50, 256])
        lengths = [min(capacity, 1 + int(random.expovariate(random.choice([3, 10]) / capacity))) for _ in range(random.randint(0, 200))]
        counts = dict(collections.Counter(lengths))
        best = packing.best_fit(counts, capacity)
        assert sum(n for n, _ in best) == plain_best_fit(lengths, capacity)
        for plan in (best, packing.plan_sequences(counts, capacity)):
            assert collections.Counter(x for n, parts in plan for x in parts * n) == counts
            assert all(n > 0 and sum(parts) <= capacity for n, parts in plan)
        assert sum(n for n, _ in packing.plan_sequences(counts, capacity)) <= plain_best_fit(lengths, capacity)


def test_packing(docs, nothing):
    name, capacity = vocabulary_path("byte_bpe_50k.json"), 256
    texts = dict(enumerate(made_up_texts()))
    pieces = docs.transform(lambda d: packing.token_pieces(d, name, capacity))
    rows = packing.place_pieces(pieces, capacity).collect()
    whole, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        assert 0 < r.length <= capacity and (r.length == capacity or r.piece == 0)
        whole[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text in texts.items():
        ids = b"".join(bytes(r.ids) for r in sorted(whole[doc_id], key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*ids_by_library("byte_bpe_50k.json", text), 2]
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == np.cumsum([0, *(r.length for r in parts)])[:-1].tolist()
        assert sum(r.length for r in parts) <= capacity
    assert len(sequences) <= -(-sum(r.length for r in rows) // capacity) + 2
    packed = packing.packed_sequences(docs, name, capacity).collect()
    assert sorted(r.length for r in packed) == sorted(sum(p.length for p in s) for s in sequences.values())
    assert all(len(r.ids) == 4 * r.length for r in packed)
    assert packing.place_pieces(packing.token_pieces(nothing, name, capacity), capacity).count() == 0


def test_packing_plan_uses_every_piece_once():
    for counts in ({1: 5}, {700: 5, 600: 3, 300: 2}, {n: n % 7 + 1 for n in range(1, 1025)}, {10: 100_003}):
        used = collections.Counter()
        for n, lengths in packing.plan_sequences(counts, 1024):
            assert sum(lengths) <= 1024
            for length in lengths:
                used[length] += n
        assert used == counts


def test_compressed_ids_are_restored():
    for ids in ([2], [0, 65535, 7], [65536, 1, 2**32 - 1], list(range(1024))):
        assert np.frombuffer(packing.restored(packing.compressed(np.array(ids, "<u4")), len(ids)), "<u4").tolist() == ids


def test_token_files(docs, nothing, spark, scratch):
    name = vocabulary_path("word_bpe_49k.json")
    token_files.write_token_files(docs, f"{scratch}/tokens", name, segment_tokens=700)
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/tokens").where("doc_id is not null").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == list(range(len(made_up_texts())))
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:], strict=False))
    for r, text in zip(rows, made_up_texts(), strict=True):
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == [*ids_by_library("word_bpe_49k.json", text), 1]
    for segment in spark.read.parquet(f"{scratch}/tokens").limit(4).collect():
        ids = token_files.decode_levels(segment["bytes"], segment["more"])
        assert [token_files.token_at(segment, i) for i in range(len(ids))] == ids.tolist()
    token_files.write_token_files(nothing, f"{scratch}/none", name)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_token_counts(docs, nothing):
    name = vocabulary_path("byte_bpe_50k.json")
    rows = {r.doc_id: r for r in token_counts.count_tokens(docs, name).collect() if r.doc_id is not None}
    for doc_id, text in enumerate(made_up_texts()):
        n = len(ids_by_library("byte_bpe_50k.json", text))
        assert (rows[doc_id].n_bytes, rows[doc_id].n_tokens, rows[doc_id].over_limit) == (len((text or "").encode()), n, n > 1024)
    assert token_counts.count_tokens(nothing, name).count() == 0


def test_segmentations_against_all_ways_to_cut(docs, spark):
    lattice = segmentations.PieceLattice(vocabulary_path("piece_bpe_32k.model"), 3)
    def ways(text, at=0, score=0.0):
        if at == len(text):
            return [score]
        out = [s for end in range(at + 1, len(text) + 1) if text[at:end] in lattice._pieces
               for s in ways(text, end, score + lattice._pieces[text[at:end]][1])]
        return out if text[at] in lattice._pieces else out + ways(text, at + 1, score + lattice._unknown)
    for text in ("hello it", "a  b", "☃ x", "the cat"):
        best = sorted(ways("▁" + text.replace(" ", "▁")), reverse=True)[:3]
        assert [score for score, _ in lattice.encode(text)] == pytest.approx(best)
    words = sorted({word for text in made_up_texts() for word in lattice.split(text or "")} | {"▁", "▁a\0b", "▁\n☃", "▁" + "xyz" * 40})
    lattice.meet(words)  # finds many at once what the search finds for each
    for word in words:
        searched, (score, ids, gap) = lattice.segment(word), lattice._met[word]
        assert (score, ids) == searched[0] and gap == (searched[0][0] - searched[1][0] if len(searched) > 1 else np.inf)
    rows = segmentations.best_segmentations(docs, vocabulary_path("piece_bpe_32k.model")).collect()
    assert segmentations.best_segmentations(docs.limit(0), vocabulary_path("piece_bpe_32k.model")).collect() == []
    assert all(r.restored for r in rows) and {r.doc_id for r in rows} == {None, *range(len(made_up_texts()))}


def test_parts_that_words_share_are_looked_at_once(monkeypatch):
    lattice = segmentations.PieceLattice(vocabulary_path("piece_bpe_32k.model"), 3)
    looked_at, edges = [], lattice._trie.edges
    monkeypatch.setattr(lattice._trie, "edges", lambda text: looked_at.append(text) or edges(text))
    names = ["stone", "river", "cloud", "window", "garden"]
    lattice.meet([f"▁{a},{b}" for a in names for b in names])
    lattice.meet([f"▁{a}" for a in names])
    assert sorted(filter(None, "".join(looked_at).split("\0"))) == sorted([",", *names, *(f"▁{a}" for a in names)])


def test_repeated_passages(docs, nothing):
    window, texts = 35, {i: (t or "").encode().split() for i, t in enumerate(made_up_texts())}
    seen = collections.Counter(tuple(w[i:i + window]) for w in texts.values() for i in range(len(w) - window + 1))
    rows = {r.doc_id: r.text for r in shared_passages.without_repeated_passages(docs, window).collect()}
    found = 0
    for doc_id, words in texts.items():
        kept = np.ones(len(words), dtype=bool)
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i:i + window])] > 1:
                kept[i:i + window] = False
        found += int((~kept).sum())
        assert (rows[doc_id] or "").encode().split() == [w for w, k in zip(words, kept, strict=True) if k]
    assert found > 1000 and shared_passages.without_repeated_passages(nothing).count() == 0


def test_cut_passages_leave_other_white_space():
    text = "Title\n\n  one two\n\n    three é\tfour  five\n"
    for cut, rest in (([1, 2], "Title\n\n    three é\tfour  five\n"), ([0], "\n\n  one two\n\n    three é\tfour  five\n"), ([4], "Title\n\n  one two\n\n    three\tfour  five\n"),
                      ([3, 6], "Title\n\n  one two\n\n    é\tfour\n"), ([], text), (range(7), "")):
        assert shared_passages.with_words(text, ~np.isin(np.arange(7), list(cut))) == rest


def test_near_copies(docs, nothing):
    sets = {}
    for i, text in enumerate(made_up_texts()):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:  # ids ascend, so one more pass settles chains
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low = min(group[a], group[b])
                group = {i: low if g in (group[a], group[b]) else g for i, g in group.items()}
    rows = {r.doc_id: r for r in near_copies.near_copy_groups(docs).collect() if r.doc_id is not None}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in rows.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert len(set(group.values())) < len(group) and near_copies.near_copy_groups(nothing).count() == 0


def test_near_copies_reach_through_a_later_hub(spark):
    # Each variant differs from the hub in its own quarter, so only the hub links them; it has the largest id.
    hub = [f"h{i}" for i in range(400)]
    variants = [" ".join(hub[:a] + [f"v{a}x{j}" for j in range(40)] + hub[a + 40:]) for a in range(0, 400, 60)]
    rows = spark.createDataFrame(list(enumerate([*variants, " ".join(hub)])), "doc_id long, text string")
    assert {r.component_id for r in near_copies.near_copy_groups(rows).collect()} == {0}


def test_parities_never_differ_more_than_their_sets():
    words = [f"w{i}" for i in range(3000)]
    for changed in (0, 1, 7, 300):
        shingles, bounds = near_copies.shingle_sets([" ".join(words), None, " ".join(["new"] * changed + words[changed:])])
        a, none, b = near_copies.parities(shingles, bounds)
        differing = sum(int(x).bit_count() for x in (a ^ b).view("uint64"))
        different = set(shingles[:bounds[1]].tolist()) ^ set(shingles[bounds[2]:].tolist())
        assert differing <= len(different) and (differing > 0) == (changed > 0) and not none.any()


def test_toxicity(spark, nothing):
    # Made-up documents; the insults are there to be found.
    random.seed(1)
    def text(bad):
        return " ".join(random.choices([f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)], k=40) + ["idiot", "scum"] * bad)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert all((lexicon.score(text(bad)) >= 0.5) == bad for bad in (True, False) for _ in range(50))
    assert lexicon.score("you 1d1ot, you ѕcum") >= 0.5 > lexicon.score(None) == lexicon.score("")
    spared = toxicity.Lexicon(lexicon.weights, ["scum of lakes"], lexicon.curve)
    assert lexicon.hits("the scum of lakes".split()) and not spared.hits("the scum of lakes".split())
    assert toxicity.learn_lexicon(nothing.selectExpr("doc_id", "text", "1 as toxic")).weights == {}


def test_shards(docs, nothing):
    rows = sharding.shard_rows(docs, ["doc_id", "text"], shards=7, seed=2).collect()
    sizes = collections.Counter(r.shard for r in rows)
    assert len(rows) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    order = sharding.RowPermutation(len(rows), 2)
    by_id = {r.doc_id: r for r in rows}
    assert order.rows_at(by_id[5].shard, by_id[5].slot, 7) == 7  # two rows without an id come first
    for n in (1, 2, 5, 1000):
        assert sorted(sharding.RowPermutation(n).positions(range(n))) == list(range(n))
    assert sharding.shard_rows(nothing, ["doc_id"]).count() == 0
