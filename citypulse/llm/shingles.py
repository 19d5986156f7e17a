"""Words of a text and hashes of the word sequences in it."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, as UTF-8."""
    return (text or "").encode().split()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def sequence_hashes(hashes: np.ndarray, size: int, factor: np.uint64 = _FACTOR) -> np.ndarray:
    """One hash for every ``size`` words in a row, from the words' hashes; built by doubling, in about log(size) steps."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    whole, done, power, length, step = None, 0, hashes, 1, factor
    while True:
        if size & length:
            if whole is None:
                whole = power
            else:  # the words hashed so far, followed by the next `length` words
                whole = whole[:len(power) - done] * step + power[done:]
            done += length
        if 2 * length > size:
            break
        power = power[:len(power) - length] * step + power[length:]
        length, step = 2 * length, np.uint64(int(step) ** 2 % 2**64)
    return mixed(whole[:len(hashes) - size + 1])


def shingle_sets(texts: Sequence[str | None], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the distinct hashes of every ``size`` words in a row, A-Z in lower case.

    Returns the sets one after another, each in ascending order, and their
    bounds: set ``i`` lies from ``bounds[i]`` to ``bounds[i + 1]``. A text of
    fewer words has the whole sequence as its one shingle; a text without words has none.
    """
    words = [(text or "").encode().lower().split() for text in texts]
    hashes = word_hashes(list(chain.from_iterable(words)))
    windows = sequence_hashes(hashes, size)  # those across two texts are left out below
    parts, at = [], 0
    for n in map(len, words):
        parts.append(np.sort(windows[at:at + n - size + 1]) if n >= size else sequence_hashes(hashes[at:at + n], n) if n else hashes[:0])
        at += n
    values, ends = np.concatenate([hashes[:0], *parts]), np.cumsum([0, *map(len, parts)])
    distinct = np.diff(values, prepend=np.uint64(0)) != 0
    distinct[ends[:-1][np.diff(ends) > 0]] = True
    return values[distinct], np.concatenate([[0], np.cumsum(distinct)])[ends]
