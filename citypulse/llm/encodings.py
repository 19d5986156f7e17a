"""Token ids of whole texts, as the tokenizers library gives them for a vocabulary file.

``ByteEncoding`` reads a byte-level BPE file (``byte_bpe_50k.json``) and runs
its merges through tiktoken, which gives the same ids several times faster.
``WordEncoding`` reads a BPE file that drops white space and ends words
(``word_bpe_49k.json``); it looks every distinct word of a batch up once and
asks the tokenizers library only for words that the worker has not seen.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The split pattern of byte-level BPE vocabularies.
BYTE_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Words of Latin letters that no normalisation but lower case changes, with or without ASCII punctuation behind.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
#: Entries of a worker's word cache, about 200 bytes each; a full cache starts anew.
CACHE_WORDS = 700_000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character: itself, or the next one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteEncoding:
    """Ids by a byte-level BPE file; special strings in a text become their ids, as is the library's default."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = _byte_characters()
        ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_PATTERN, mergeable_ranks=ranks,
                                           special_tokens=special)
        self._special = tuple(special)

    def ids(self, text: str) -> np.ndarray:
        """The ids of one text as unsigned 32-bit integers."""
        if any(s in text for s in self._special):
            return np.array(self._encoding.encode(text, allowed_special="all"), dtype="<u4")
        return self._encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)


    def count(self, text: str) -> int:
        """The number of ids of one text."""
        return len(self._encoding.encode(text, allowed_special="all"))


class WordEncoding:
    """Ids by a BPE file that splits at white space and drops it, through a cache of words.

    Plain Latin words, most of a corpus, are merged by tiktoken many at a time,
    with a zero byte in place of the vocabulary's word end; all other words go
    to the tokenizers library itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        end, special = spec["model"]["end_of_word_suffix"], {t["content"] for t in spec["added_tokens"]}
        to_byte = _byte_characters()
        ranks, self._ends = {}, np.zeros(len(spec["model"]["vocab"]), dtype=bool)
        for token, i in spec["model"]["vocab"].items():
            if token not in special:
                self._ends[i] = token.endswith(end)
                ranks[bytes(to_byte[c] for c in token.removesuffix(end)) + b"\0" * bool(self._ends[i])] = i
        self._plain = tiktoken.Encoding(os.path.basename(path), pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self._known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Put the ids of all ``words`` into the cache."""
        known = self._known
        if len(known) + len(words) > CACHE_WORDS:
            known.clear()
        new = [w for w in words if w not in known]
        parts = [m.groups() if (m := _PLAIN.fullmatch(w)) else None for w in new]
        plain = list({p[0] for p in parts if p and p[0] not in known})
        if plain:
            ids = self._plain.encode_to_numpy("\0".join(plain).lower() + "\0").astype("<u4", copy=False)
            raw, end = ids.tobytes(), 0
            for word, stop in zip(plain, (4 * np.flatnonzero(self._ends[ids]) + 4).tolist(), strict=True):
                known[word], end = raw[end:stop], stop
        others = list({w for w, p in zip(new, parts, strict=True) if not p} | {p[1] for p in parts if p and p[1] not in known})
        for word, found in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            known[word] = np.array(found.ids, dtype="<u4").tobytes()
        for word, p in zip(new, parts, strict=True):
            if p and p[1]:
                known[word] = known[p[0]] + known[p[1]]

    def batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the number of ids of each text. A null text has none."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " ")
        words = pc.split_pattern(texts, " ")
        ends = np.asarray(words.offsets)
        coded = words.flatten().dictionary_encode()
        if isinstance(coded, pa.ChunkedArray):
            coded = coded.combine_chunks()
        distinct, at = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), np.asarray(coded.indices)
        self._learn(distinct)
        found = [self._known[w] for w in distinct]
        pool = np.frombuffer(b"".join(found), dtype="<u4")
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        n = sizes[at]
        before = np.concatenate([[0], np.cumsum(n)])
        ids = pool[np.repeat(starts[at] - before[:-1], n) + np.arange(before[-1])]
        return ids, np.diff(before[ends - ends[0]])


@lru_cache(maxsize=2)
def byte_encoding(path: str) -> ByteEncoding:
    return ByteEncoding(path)


@lru_cache(maxsize=2)
def word_encoding(path: str) -> WordEncoding:
    return WordEncoding(path)


def pieces_of(batch: pa.RecordBatch, column: str, most_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most_bytes`` of text each, so that a worker's memory stays bounded."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64) + 1)
    at = 0
    while at < len(batch):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most_bytes, side="right")))
        yield batch.slice(at, stop - at)
        at = stop
