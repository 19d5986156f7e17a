"""Remove passages that also stand elsewhere in the corpus.

Windows of ``window`` words are matched exactly, by a 95-bit hash: every window
that starts in more than one place is repeated, and its words are removed. The
hashes are spread over the cluster, so no text has to be compared with another
one. Neighbouring repeated windows that name the same reference text are then
merged into factors, which only describe what is removed. A factor need not be
the longest match with its reference.

Only a small part of the windows has to be indexed. In every window the word
group with the least hash is its anchor; equal windows have equal anchors. A
first pass counts the anchors, about one for sixteen words. Windows whose
anchor stands nowhere else can't be repeated, and most of a corpus ends there.
Texts that occur more than once are removed as a whole without any look-up,
and take part once as a reference for the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.shingles import sequence_hashes, word_hashes, words_of
from citypulse.llm.tables import free_name, leaving_only_the_result, stored

#: Words of an anchor.
ANCHOR_WORDS = 6
#: Factor of the second hash, whose upper 31 bits make a window's key 95 bits long.
_SECOND = np.uint64(0xD6E8FEB86659FD93)
_WORD = re.compile(rb"\S+")


def window_anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """From the hashes of the words: each word group's hash, and for each window the place of its anchor among them."""
    groups = sequence_hashes(hashes, min(ANCHOR_WORDS, window))
    span = window - min(ANCHOR_WORDS, window) + 1
    if len(groups) < span:
        return groups, np.zeros(0, dtype=np.int64)
    return groups, np.lib.stride_tricks.sliding_window_view(groups, span).argmin(axis=1) + np.arange(len(groups) - span + 1)


def _with_key(documents: DataFrame) -> DataFrame:
    """Each text with its checksum; a null text has none."""
    return documents.withColumn("text_key", F.unhex(F.md5("text")))


def _factors(starts: list[int], references: list[int], window: int) -> list[tuple[int, int, int]]:
    """Repeated windows in order, merged into factors (start, words, reference) while they follow each other and name the same text."""
    factors: list[tuple[int, int, int]] = []
    for start, reference in zip(starts, references, strict=True):
        if factors and factors[-1][2] == reference and factors[-1][0] + factors[-1][1] - window + 1 == start:
            factors[-1] = (factors[-1][0], factors[-1][1] + 1, reference)
        else:
            factors.append((start, window, reference))
    return factors


def with_words(text: str, kept: np.ndarray) -> str:
    """``text`` with only the words that are ``kept``, and with their white space as it was.

    Where words are cut out, the white space before or behind them stays: the one with more line breaks, else the
    one behind. A text that keeps no word becomes empty.
    """
    if not kept.any():
        return ""
    raw = text.encode()
    spans = [(0, 0), *(word.span() for word in _WORD.finditer(raw)), (len(raw), len(raw))]
    parts, at = [], 0
    for first, end in np.flatnonzero(np.diff(kept, prepend=True, append=True)).reshape(-1, 2):
        before, behind = spans[first][1], spans[end + 1][0]
        spaces = raw[spans[end][1]:behind], raw[before:spans[first + 1][0]]
        parts += [raw[at:before], max(spaces, key=lambda space: space.count(b"\n"))]
        at = behind
    return b"".join([*parts, raw[at:]]).decode()


@leaving_only_the_result
def repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Texts with repeated passages: (text_key, n_removed, kept_text, factors), one row for each different text.

    ``text_key`` is the MD5 checksum of the text. A word is removed if a window
    of ``window`` words around it also starts anywhere else, in the same text or
    another. ``kept_text`` is the text without them (see ``with_words``). ``factors``
    names the removed passages by first word, number of words and the first text,
    in the order of this run, that holds them (for that text, itself); it is
    null for texts that occur more than once. Texts that keep all words are not in the result.
    """
    texts = _with_key(documents.select("text")).where("text is not null")

    def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = words_of(text)
                groups, places = window_anchors(word_hashes(words), window)
                anchors, n = np.unique(groups[np.unique(places)].view(np.int64), return_counts=True)
                rows.append((len(words), np.concatenate([anchors, anchors[n > 1]])))  # two of a kind tell that it is repeated
            yield pd.DataFrame(rows, columns=["n_words", "anchors"]).assign(text_key=batch["text_key"])

    sketches = texts.mapInPandas(anchored, "text_key binary, n_words long, anchors array<long>").where(F.col("n_words") >= window)
    classes = stored(sketches.groupBy("text_key").agg(
        F.count("*").alias("copies"), F.first("n_words").alias("n_words"), F.first("anchors").alias("anchors"))
        .withColumn("text_number", F.monotonically_increasing_id()), "equal-texts")
    shared = stored(classes.select(F.explode("anchors").alias("anchor")).groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    suspects = classes.select("text_number", F.explode(F.array_distinct("anchors")).alias("anchor")).join(shared, "anchor") \
        .groupBy("text_number").agg(F.collect_list("anchor").alias("anchors"))
    named = classes.select("text_number", "text_key", "copies").join(suspects, "text_number")
    suspect_texts = stored(texts.dropDuplicates(["text_key"]).join(named, "text_key"), "suspect-texts")

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole.iloc[at:at + 200] for whole in batches for at in range(0, len(whole), 200)):
            found = []
            for text, anchors in zip(batch["text"], batch["anchors"], strict=True):
                hashes = word_hashes(words_of(text))
                groups, places = window_anchors(hashes, window)
                starts = np.flatnonzero(np.isin(groups.view(np.int64)[places], anchors))
                found.append((starts, sequence_hashes(hashes, window)[starts], sequence_hashes(hashes, window, _SECOND)[starts]))
            if found:
                starts, a, b = map(np.concatenate, zip(*found, strict=True))
                rows = np.repeat(np.arange(len(batch)), [len(f[0]) for f in found])
                yield pd.DataFrame({"text_number": batch["text_number"].to_numpy()[rows], "copies": batch["copies"].to_numpy()[rows],
                                    "start": starts, "a": a.view(np.int64), "b": (b >> np.uint64(33)).astype(np.int32)})

    windows = stored(suspect_texts.mapInPandas(indexed, "text_number long, copies long, start int, a long, b int"), "windows")
    repeated = stored(windows.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("text_number").alias("reference"))
                      .where("n > 1").drop("n"), "repeated-windows")
    marks = windows.where("copies = 1").join(repeated, ["a", "b"]).groupBy("text_number") \
        .agg(F.array_sort(F.collect_list(F.struct("start", "reference"))).alias("marks"))

    def removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, found in batch[["text_key", "text", "marks"]].itertuples(index=False):
                words = words_of(text)
                factors = _factors([m["start"] for m in found], [m["reference"] for m in found], window)
                kept = np.ones(len(words), dtype=bool)
                for start, n, _ in factors:
                    kept[start:start + n] = False
                rows.append((key, int((~kept).sum()), with_words(text, kept), factors))
            yield pd.DataFrame(rows, columns=["text_key", "n_removed", "kept_text", "factors"])

    factors = "array<struct<start: int, n_words: int, reference: long>>"
    parts = suspect_texts.select("text_number", "text_key", "text").join(marks, "text_number").mapInPandas(
        removed, f"text_key binary, n_removed long, kept_text string, factors {factors}")
    copies = classes.where("copies > 1").select("text_key", F.col("n_words").alias("n_removed"), F.lit("").alias("kept_text"),
                                                F.lit(None).cast(factors).alias("factors"))
    return parts.union(copies)


def without_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """All rows of ``documents`` with the repeated passages cut out of ``text``.

    Texts without any stay as they are, null texts too. A text that consists of
    repeated passages becomes empty. Other columns are kept.
    """
    key, kept = free_name(documents, "_text_key"), free_name(documents, "_kept_text")
    found = repeated_passages(documents, window).select(F.col("text_key").alias(key), F.col("kept_text").alias(kept))
    joined = documents.join(found, F.unhex(F.md5("text")) == F.col(key), "left")
    return joined.withColumn("text", F.coalesce(kept, "text")).select(*documents.columns)
