"""Count the tokens of texts without encoding every word of them.

A byte-level BPE vocabulary splits at every single space between two other
characters, so the count of a text is the sum over its space-led words. Most
words of a corpus come from a short list: its most frequent words are counted
by Spark over all texts, encoded once and broadcast with their lengths. Words
outside the list are encoded by the worker that meets them and kept in its own
cache. No text and no list of a text's words moves between machines.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.encodings import ByteEncoding, byte_encoding

#: Words in the broadcast list; about 100 bytes each in a worker.
FREQUENT_WORDS = 30_000
#: Words that one worker keeps beside the list; a full cache starts anew.
CACHE_WORDS = 300_000
_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Stands for a part that is empty or has white space at an end, and makes any sum negative.
_RAGGED = -(1 << 60)


class WordLengths(dict):
    """Tokens of each word after a space: the broadcast list, and behind it the words this worker has met."""

    def __init__(self, frequent: dict[str, int], encoding: ByteEncoding):
        super().__init__(frequent)
        self._encoding, self._met = encoding, {}

    def __missing__(self, word: str) -> int:
        n = self._met.get(word)
        if n is None:
            if len(self._met) >= CACHE_WORDS:
                self._met.clear()
            ragged = not word or word[0].isspace() or word[-1].isspace()
            n = self._met[word] = _RAGGED if ragged else self._encoding.count(" " + word)
        return n

    def tokens(self, text: str) -> int:
        first, *words = text.split(" ")
        n = sum(map(self.__getitem__, words)) if first and not first[-1].isspace() else _RAGGED
        if n < 0:  # runs of white space: cut only where a single space stands between other characters
            first, *words = _INNER_SPACE.split(text)
            return self._encoding.count(first) + sum(self._encoding.count(" " + w) if w[-1].isspace() else self[w] for w in words)
        return self._encoding.count(first) + n


def frequent_words(documents: DataFrame, most: int = FREQUENT_WORDS) -> list[str]:
    """The ``most`` frequent words of all texts, as far as each task's own ``most`` frequent ones tell."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update((text or "").split(" "))
                if len(seen) > 10 * most:
                    seen = Counter(dict(seen.most_common(2 * most)))
        yield pd.DataFrame(seen.most_common(most), columns=["word", "n"])

    words = documents.select("text").mapInPandas(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in words.orderBy(F.desc("n"), "word").limit(most).collect()]


def count_tokens(documents: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Per document: (doc_id, n_bytes, n_tokens, over_limit), as the tokenizers library counts the whole text.

    ``vocabulary`` is a byte-level BPE file. A null text counts as empty, with
    no bytes and no tokens. Repeated rows give repeated results.
    """
    encoding = byte_encoding(vocabulary)
    frequent = {w: encoding.count(" " + w) for w in frequent_words(documents) if w and not (w[0].isspace() or w[-1].isspace())}
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths = WordLengths(shared.value, byte_encoding(vocabulary))
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_bytes": batch["n_bytes"],
                                "n_tokens": [lengths.tokens(text or "") for text in batch["text"]]})

    rows = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInPandas(counted, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
