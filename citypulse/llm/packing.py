"""Pack documents into training sequences of a fixed number of tokens.

Only the counts of the piece lengths, at most one row per length, decide the
plan, so planning costs the same for a thousand or a trillion documents. The
plan takes the longest piece left, looks for one, two or three pieces that fill
the rest of the sequence exactly (by their sums), and repeats that combination
as often as the counts allow. Where no exact complement exists, the longest
piece that fits goes in and the search is repeated for what is left (best fit).
Exact pairs and triples can use up pieces that are missed later, so the plan is also made
without them and by best fit alone, and the one with the fewest sequences is taken.
Pieces are then numbered by length with Spark and find their sequence and
offset from their number alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.encodings import byte_encoding
from citypulse.llm.tables import row_numbers, stored


def exact_complement(counts: np.ndarray, gap: int, most: int = 3) -> list[int]:
    """One, two or three available lengths, ``most`` at most, that add up to ``gap``, the longest first; empty if there are none.

    ``counts[n]`` says how many pieces of length n are left.
    """
    if gap < len(counts) and counts[gap]:
        return [gap]
    if most == 1:
        return []
    there = np.flatnonzero(counts[:gap])[::-1]
    single = counts > 0
    for first in there:
        if 3 * first < gap:
            break
        rest = gap - first
        if rest <= first and counts[rest] > (rest == first):
            return [int(first), int(rest)]
        if most == 2:
            continue
        second = np.arange(min(first, rest - 1), (rest - 1) // 2, -1)
        third = rest - second
        for i in np.flatnonzero(single[second] & single[third]):
            lengths = [int(first), int(second[i]), int(third[i])]
            if all(counts[n] >= lengths.count(n) for n in lengths):
                return lengths
    return []


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Best-fit decreasing: the pieces from the longest down, each into the fullest sequence that still has room for it."""
    by_gap: dict[int, list[tuple[int, list[int]]]] = {}
    for length, n in sorted(counts.items(), reverse=True):
        while n:
            gap = min((g for g in by_gap if g >= length), default=capacity)
            alike, lengths = by_gap[gap].pop() if gap in by_gap else (n, [])
            if gap in by_gap and not by_gap[gap]:
                del by_gap[gap]
            each = min(gap // length, n)  # a sequence that took one is now the fullest
            used = min(alike, n // each)
            if alike > used and lengths:
                by_gap.setdefault(gap, []).append((alike - used, lengths))
            by_gap.setdefault(gap - each * length, []).append((used, lengths + [length] * each))
            n -= used * each
    return [sequences for found in by_gap.values() for sequences in found]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Sequences as (how many, piece lengths in order) that use every piece of ``counts`` once: the shortest of all plans."""
    plans = [exact_plan(counts, capacity, most) for most in (3, 2, 1)] + [best_fit(counts, capacity)]
    return min(plans, key=lambda plan: sum(n for n, _ in plan))


def exact_plan(counts: dict[int, int], capacity: int, most: int = 3) -> list[tuple[int, list[int]]]:
    """The plan that fills each gap exactly by up to ``most`` pieces where it can, and else by the longest one that fits."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while (there := np.flatnonzero(left)).size:
        lengths, gap = [int(there[-1])], capacity - int(there[-1])
        left[lengths[0]] -= 1
        while gap:
            exact = exact_complement(left, gap, most)
            fitting = exact or np.flatnonzero(left[: gap + 1])[-1:].tolist()
            if not fitting:
                break
            for n in fitting:
                left[n] -= 1
                gap -= n
            lengths += fitting
        used, times = np.unique(lengths, return_counts=True)
        more = int((left[used] // times).min())
        left[used] -= more * times
        plan.append((1 + more, lengths))
    return plan


def _slots(plan: list[tuple[int, list[int]]], capacity: int) -> dict[str, np.ndarray]:
    """For runs of pieces numbered by length: the first number, its sequence, and the offset of them all."""
    runs, sequence = [], 0
    for n, lengths in plan:
        offset = 0
        for length in lengths:
            runs.append((length, sequence, offset, n))
            sequence_end, offset = sequence + n, offset + length
        sequence = sequence_end
    runs = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    return {"first": np.cumsum(runs[:, 3]) - runs[:, 3], "sequence": runs[:, 1], "offset": runs[:, 2]}


def compressed(ids: np.ndarray) -> bytes:
    """Ids in the form in which they are shuffled: a byte for their width, two or four bytes, then all of them compressed."""
    width = 2 if ids.max() < 1 << 16 else 4
    return bytes([width]) + pa.compress(ids.astype(f"<u{width}").tobytes(), "zstd", asbytes=True)


def restored(raw: bytes, length: int) -> bytes:
    """The ``length`` ids that ``compressed`` was given, as little-endian unsigned 32-bit integers."""
    ids = pa.decompress(raw[1:], int(length) * raw[0], "zstd", asbytes=True)
    return np.frombuffer(ids, f"<u{raw[0]}").astype("<u4").tobytes()


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, compress: bool = False) -> DataFrame:
    """Encode each ``text`` and cut it: (doc_id, piece, start, length, ids).

    ``vocabulary`` is a byte-level BPE file. A null text counts as empty and
    holds only ``end_id``. Texts of more than ``capacity`` ids are cut into full
    pieces, of which the first may be shorter. ``ids`` are little-endian
    unsigned 32-bit integers, or with ``compress`` what ``restored`` reads. Other columns are not looked at; repeated rows
    give repeated pieces.
    """
    form = compressed if compress else np.ndarray.tobytes

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = byte_encoding(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for doc_id, text in batch.iloc[at:at + 500].itertuples(index=False):
                    ids = np.append(encoding.ids(text or ""), np.uint32(end_id)).astype("<u4")
                    head = len(ids) % capacity or capacity
                    starts = [0, *range(head, len(ids), capacity)]
                    rows += [(doc_id, k, a, b - a, form(ids[a:b]))
                             for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True))]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def place_pieces(pieces: DataFrame, capacity: int = 1024, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    Sequences hold at most ``capacity`` and their offsets are gapless from 0.
    All other columns are kept; ``order`` makes the result reproducible. No
    pieces give no sequences.
    """
    numbered, _ = row_numbers(stored(pieces, "pieces"), ["length", *order], "numbered-pieces", "_number")
    counts = {r["length"]: r["count"] for r in numbered.groupBy("length").count().collect()}  # one row per length
    slots = _slots(plan_sequences(counts, capacity), capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(number: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(slots["first"], number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": slots["sequence"][run] + number.to_numpy() - slots["first"][run],
                             "offset": slots["offset"][run]})

    return numbered.withColumn("_slot", place("_number")).select(*pieces.columns, "_slot.sequence_id", "_slot.offset")


def packed_sequences(documents: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """The training sequences themselves: (sequence_id, length, ids, pieces), one row for each.

    ``ids`` holds the sequence's token ids as little-endian unsigned 32-bit
    integers. ``pieces`` tells in order what they come from: (offset, length,
    doc_id, piece, start), as in ``place_pieces``. The ids are written once and
    joined to their places, compressed until their sequence is put together.
    """
    @F.pandas_udf("binary")
    def joined(ids: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([b"".join(map(restored, *parts)) for parts in zip(ids, lengths, strict=True)])

    key = F.monotonically_increasing_id()
    pieces = stored(token_pieces(documents, vocabulary, capacity, end_id, compress=True).withColumn("_key", key), "token-pieces")
    placed = place_pieces(pieces.drop("ids"), capacity, ("doc_id", "piece", "_key"))
    part = F.struct("offset", "length", "doc_id", "piece", "start", "ids")
    parts = placed.join(pieces.select("_key", "ids"), "_key").groupBy("sequence_id").agg(
        F.sum("length").alias("length"), F.array_sort(F.collect_list(part)).alias("parts"))
    return parts.select("sequence_id", "length", joined("parts.ids", "parts.length").alias("ids"),
                        F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces"))
