"""The best segmentations of a text into the pieces of a SentencePiece model, and back.

All ways to cut a text into pieces form a lattice, and each way scores the sum
of its pieces' scores. A forward Viterbi pass gives the best score up to every
character. A search from the end then takes these as an exact estimate of what
is still to come (A*), so complete segmentations come out in order of their
score and no partial one is extended in vain.

No piece goes on after a word, so the lattice falls apart between words. In the
next best segmentations of a text only the few words with the closest
alternatives can differ, so just these are searched. For all other words it is
enough to know the best way and how far behind the next one is.

Words fall apart further, wherever two characters meet that no piece holds side
by side, such as a letter and a comma. These parts come back far more often than
whole words. Their best ways come from the Viterbi scores, worked out for many
parts at once and kept by each worker.
"""

from __future__ import annotations

import heapq
import re
from array import array
from bisect import insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
#: Words that a worker keeps, and as many parts of words; about 300 bytes each. A full cache drops its older half.
CACHE_WORDS = 300_000
#: Searched words that a worker keeps with all their ways, about 600 bytes each.
CACHE_SEARCHED = 60_000
#: Parts of words up to this length are looked at together, so many at once.
LONGEST_TOGETHER, PARTS_TOGETHER = 48, 1_500
#: Ways with scores this close are put in order by the search.
TIE = 1e-6
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)


def _newer_half(cache: dict) -> dict:
    return dict(islice(cache.items(), len(cache) // 2, None))


class PieceTrie:
    """The pieces as a tree of characters, walked from many places of a text at once."""

    def __init__(self, pieces: dict[str, tuple[tuple[int, ...], float]]):
        children: dict[tuple[int, str], int] = {}
        self.longest, names, self._score = max(map(len, pieces)), [-1], [-np.inf]
        for name, ((piece,), score) in pieces.items():
            node = 0
            for char in name:
                child = children.setdefault((node, char), len(names))
                if child == len(names):
                    names.append(-1)
                    self._score.append(-np.inf)
                node = child
            names[node], self._score[node] = piece, score
        self._piece, self._score = np.array(names, dtype=np.int32), np.array(self._score)
        keys = np.array([node << 21 | ord(char) for node, char in children])
        order = np.argsort(keys)
        self._keys, self._child = keys[order], np.array(list(children.values()))[order]

    def edges(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the pieces that start at each character, one row for each length from 1; -inf where there is none."""
        chars = _code_points(text)
        scores, pieces = np.full((self.longest, len(chars)), -np.inf), np.zeros((self.longest, len(chars)), dtype=np.int32)
        start, node = np.arange(len(chars)), np.zeros(len(chars), dtype=np.int64)
        for length in range(self.longest):
            inside = start + length < len(chars)
            start, node = start[inside], node[inside]
            keys = node << 21 | chars[start + length]
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            there = self._keys[at] == keys
            start, node = start[there], self._child[at[there]]
            scores[length, start], pieces[length, start] = self._score[node], self._piece[node]
        return scores, pieces


class PieceLattice:
    """Encodes and decodes with the pieces and scores of a SentencePiece model file."""

    def __init__(self, path: str, n_best: int = 3):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.n_best = n_best
        self._met: dict[str, tuple[float, bytes, float]] = {}  # score and ids of the best way, and how far behind the next one is
        self._parts: dict[str, tuple[float, bytes, float]] = {}  # the same for parts of words, with any of the best ways
        self._ways: dict[str, list[tuple[float, bytes]]] = {}
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self._bytes = {int(p[3:5], 16): i for i, p in enumerate(names) if model.is_byte(i)}
        plain = [i for i in range(len(names)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self._pieces = {names[i]: ((i,), model.get_score(i)) for i in plain}
        self._longest, self._trie = max(map(len, self._pieces)), PieceTrie(self._pieces)
        self._neighbours = {a + b for name in self._pieces for a, b in pairwise(name)}
        self._neighbour_keys = np.array([0, *sorted(ord(a) << 21 | ord(b) for a, b in self._neighbours)])
        #: A character without a piece is written as its bytes, and is worse than any piece.
        self._unknown = min(score for _, score in self._pieces.values()) - 10
        self._splits = not any(SPACE in p.lstrip(SPACE) for p in self._pieces)
        texts = [b""] * len(names)
        for i in plain:
            texts[i] = names[i].replace(SPACE, " ").encode()
        for byte, i in self._bytes.items():
            texts[i] = bytes([byte])
        self._texts = pa.array(texts, pa.binary())

    def segment(self, word: str) -> list[tuple[float, bytes]]:
        """The ``n_best`` segmentations of a string: (score, ids as 32-bit integers), the best first, ties in order of their ids."""
        size, get, longest = len(word), self._pieces.get, self._longest
        best, into, part = [0.0], [[]], 0
        for end in range(1, size + 1):
            if word[end - 2:end] not in self._neighbours:
                part = end - 1
            edges = [(start, piece) for start in range(max(part, end - longest), end) if (piece := get(word[start:end]))]
            if not edges or edges[-1][0] != end - 1:
                edges.append((end - 1, (tuple(self._bytes[b] for b in word[end - 1].encode()), self._unknown)))
            into.append(edges)
            best.append(max([best[start] + piece[1] for start, piece in edges]))
        found: list[tuple[float, bytes]] = []
        open_: list[tuple[float, tuple, int, float]] = [(-best[size], (), size, 0.0)]
        while open_:  # every open path leads to a whole one of just its estimate, so the n best of them are enough
            _, ids, at, behind = open_.pop(0)
            if not at:
                found.append((behind, array("I", ids).tobytes()))
                continue
            room = self.n_best - len(found)
            for start, (piece, score) in into[at]:
                estimate = -(best[start] + score + behind)
                if len(open_) < room or estimate <= open_[-1][0]:
                    insort(open_, (estimate, piece + ids, start, score + behind))
                    del open_[room:]
        return found

    def _searched(self, word: str) -> list[tuple[float, bytes]]:
        found = self._ways.get(word)
        if found is None:
            if len(self._ways) >= CACHE_SEARCHED:
                self._ways = _newer_half(self._ways)
            found = self._ways[word] = self.segment(word)
        return found

    def _cut(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """The parts of all words, between which no piece goes on, and the place of each word's first part."""
        text = "".join(words)
        chars = _code_points(text)
        keys = chars[:-1] << 21 | chars[1:]
        starts = np.ones(len(chars), dtype=bool)
        starts[1:] = self._neighbour_keys[np.searchsorted(self._neighbour_keys, keys, side="right") - 1] != keys
        first = np.cumsum([0, *map(len, words[:-1])])
        starts[first] = True
        bounds = np.flatnonzero(starts)
        return [text[start:end] for start, end in pairwise([*bounds.tolist(), len(text)])], np.searchsorted(bounds, first)

    def meet(self, words: Iterable[str]) -> None:
        """Find the best segmentation of new words, many at once, and how far behind the next one is."""
        if len(self._met) >= CACHE_WORDS:
            self._met = _newer_half(self._met)
        new = list(set(words).difference(self._met))
        if not new:
            return
        parts, first = self._cut(new)
        self._meet_parts(parts)
        scores, ids, gaps = zip(*map(self._parts.__getitem__, parts), strict=True)
        scores, gaps = np.add.reduceat(scores, first), np.minimum.reduceat(gaps, first)
        for word, score, gap, (start, stop) in zip(new, scores.tolist(), gaps.tolist(), pairwise([*first.tolist(), len(parts)]), strict=True):
            if gap <= TIE:
                ways = self._searched(word)
                self._met[word] = (*ways[0], self._gap(ways))
            else:
                self._met[word] = (score, b"".join(ids[start:stop]), gap)

    def _meet_parts(self, parts: list[str]) -> None:
        if len(self._parts) >= CACHE_WORDS:
            self._parts = _newer_half(self._parts)
        new = sorted(set(parts).difference(self._parts), key=len, reverse=True)
        n_long = sum(len(part) > LONGEST_TOGETHER for part in new)
        for part in new[:n_long]:
            ways = self.segment(part)
            self._parts[part] = (*ways[0], self._gap(ways))
        for at in range(n_long, len(new), PARTS_TOGETHER):
            self._meet_together(new[at:at + PARTS_TOGETHER])

    @staticmethod
    def _gap(ways: list[tuple[float, bytes]]) -> float:
        return ways[0][0] - ways[1][0] if len(ways) > 1 else np.inf

    def _meet_together(self, words: list[str]) -> None:
        """Find the best way through each string, in order of length, the longest first, without a search for each.

        Every way that isn't the best one has an edge off the best path, so the
        scores up to and from each edge tell how good the next way is.
        """
        sizes = np.array([len(w) for w in words])
        first = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
        text = "\0".join(words) + "\0"
        scores, pieces = self._trie.edges(text)
        alone = scores[0] == -np.inf  # characters without a piece are written as their bytes
        alone[first + sizes] = False
        scores[0, alone], pieces[0, alone] = self._unknown, -1
        longest, nodes = scores.shape
        ahead, behind = np.full(nodes, -np.inf), np.full(nodes + longest, -np.inf)
        lengths = np.arange(1, longest + 1)[:, None]
        ahead[first], behind[first + sizes] = 0, 0
        for at in range(1, sizes[0] + 1):
            some = np.searchsorted(-sizes, -at, side="right")  # words with so many characters
            into, out = first[:some] + at, first[:some] + sizes[:some] - at
            back = lengths[:at]
            start = into - back
            ahead[into] = (ahead[start] + scores[back - 1, start]).max(axis=0)
            behind[out] = (scores[:at, out] + behind[out + back]).max(axis=0)
        total = ahead[first + sizes]
        path, at, start = [], first + sizes, first
        while len(at):
            before = np.maximum(at - lengths, start)
            at = at - 1 - np.where(at - lengths >= start, ahead[before] + scores[lengths - 1, before], -np.inf).argmax(axis=0)
            path.append(at)
            at, start = at[at > start], start[at > start]
        path = np.sort(np.concatenate(path))
        bounds = np.searchsorted(path, np.append(first, nodes))
        end = np.append(path[1:], 0)
        end[bounds[1:] - 1] = first + sizes
        chosen = pieces[end - path - 1, path]
        ids, spelt = chosen.astype("<u4").tobytes(), np.minimum.reduceat(chosen, bounds[:-1]) < 0
        scores[end - path - 1, path] = -np.inf
        other = np.max([score + behind[length:length + nodes] for length, score in enumerate(scores, 1)], axis=0) + ahead
        gaps = total - np.maximum.reduceat(other, first)
        for word, score, gap, start, stop, bytewise in zip(words, total.tolist(), gaps.tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), spelt.tolist(), strict=True):
            if bytewise:
                found = zip(path[start:stop].tolist(), chosen[start:stop].tolist(), strict=True)
                self._parts[word] = (score, b"".join([self._spelt(text[at]) if piece < 0 else piece.to_bytes(4, "little") for at, piece in found]), gap)
            else:
                self._parts[word] = (score, ids[4 * start:4 * stop], gap)

    def _spelt(self, char: str) -> bytes:
        return array("I", map(self._bytes.__getitem__, char.encode())).tobytes()

    def split(self, text: str) -> list[str]:
        """The words of a text, between which every segmentation can be cut."""
        if not text:
            return []
        marked = SPACE + text.replace(" ", SPACE)
        return _WORD.findall(marked) if self._splits else [marked]

    def encode(self, text: str) -> list[tuple[float, bytes]]:
        """The ``n_best`` segmentations of a whole text, the best first; an empty text has one without pieces."""
        return next(self.combine([self.split(text)]))

    def _closest(self, gaps: np.ndarray) -> list[int]:
        """Places of the ``n_best - 1`` least finite gaps, the first ones among equals."""
        n = self.n_best - 1
        some = np.flatnonzero(gaps <= np.partition(gaps, n)[n]) if len(gaps) > n else np.arange(len(gaps))
        return [i for i in some[np.argsort(gaps[some], kind="stable")][:n].tolist() if gaps[i] < np.inf]

    def combine(self, texts: list[list[str]]) -> Iterator[list[tuple[float, bytes]]]:
        """The ``n_best`` segmentations of each text, given by its words. Every distinct word is looked up once."""
        words = pa.array(list(chain.from_iterable(texts)), pa.string()).dictionary_encode()
        distinct, places = words.dictionary.to_pylist(), words.indices.to_numpy()
        self.meet(distinct)
        met = [self._met[word] for word in distinct]
        scores, gaps = (np.array([way[column] for way in met], dtype=float)[places] for column in (0, 2))
        ids = [way[1] for way in met]
        ends = np.cumsum([0, *map(len, ids)])
        ends = np.concatenate(([0], np.cumsum(np.diff(ends)[places])))
        ids, start = b"".join(map(ids.__getitem__, places.tolist())), 0
        for text in texts:
            stop = start + len(text)
            yield self._best_of(text, scores[start:stop], gaps[start:stop], ids, ends[start:stop + 1])
            start = stop

    def _best_of(self, words: list[str], scores: np.ndarray, gaps: np.ndarray, ids: bytes, ends: np.ndarray) -> list[tuple[float, bytes]]:
        """The ``n_best`` segmentations of a text, whose words' best ways are in ``ids`` between ``ends``."""
        ways: list[tuple[float, tuple]] = [(0.0, ())]
        for i in self._closest(gaps):
            found = self._searched(words[i])
            ways = heapq.nsmallest(self.n_best, ((loss + found[0][0] - other[0], changes + ((i, other[1]),) * (n > 0))
                                                 for loss, changes in ways for n, other in enumerate(found)))
        score, out = float(scores.sum()), []
        for loss, changes in ways:
            runs, start = [], ends[0]
            for i, other in sorted(changes):
                runs += ids[start:ends[i]], other
                start = ends[i + 1]
            out.append((score - loss, b"".join([*runs, ids[start:ends[-1]]])))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of a segmentation."""
        texts = self._texts.take(pa.array(np.frombuffer(ids, dtype="<u4")))
        _, ends, joined = texts.buffers()  # Arrow keeps the texts of all pieces one behind the other
        return joined.to_pybytes()[1:np.frombuffer(ends, dtype="<i4")[len(texts)]].decode() if ids else ""


@lru_cache(maxsize=2)
def piece_lattice(path: str, n_best: int) -> PieceLattice:
    return PieceLattice(path, n_best)


def best_segmentations(documents: DataFrame, model: str, n_best: int = 3) -> DataFrame:
    """(doc_id, rank, score, ids, restored): the ``n_best`` segmentations of every ``text``, from rank 1.

    ``ids`` are little-endian unsigned 32-bit integers; ``restored`` tells
    whether they decode to the text. A null text counts as empty and has one
    segmentation without pieces. Short texts may have fewer than ``n_best``.
    A text that itself holds the space mark U+2581 is not restored exactly.
    """
    def segmented(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = piece_lattice(model, n_best)
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at:at + 500]
                found = lattice.combine([lattice.split(text or "") for text in some["text"]])
                rows = [(doc_id, rank, score, ids, lattice.decode(ids) == (text or ""))
                        for (doc_id, text), ways in zip(some.itertuples(index=False), found, strict=True)
                        for rank, (score, ids) in enumerate(ways, 1)]
                yield pd.DataFrame(rows, columns=["doc_id", "rank", "score", "ids", "restored"]).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(
        segmented, "doc_id long, rank int, score double, ids binary, restored boolean")
