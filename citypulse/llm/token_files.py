"""Token files with random access: directly addressable codes in Parquet.

An id is split into bytes, the lowest first. Level 0 holds the lowest byte of
every token, level 1 the next byte of those that need one, and so on. A bitmap
per level marks the tokens that go on, and a rank directory holds the number of
marks before every 512th token. The next byte of token ``i`` therefore lies at
``rank(i)`` one level up, and any token is read with a few look-ups and without
decoding its neighbours.

A file's rows are segments of whole documents in ascending doc_id order. The
pages are not compressed, so the codes lie in the file as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.encodings import pieces_of, word_encoding
from citypulse.llm.tables import running_totals

#: Tokens between two entries of a rank directory.
RANK_STEP = 512
_SCHEMA = ("range int, start long, n_tokens long, doc_ids array<long>, lengths array<long>,"
           " bytes array<binary>, more array<binary>, ranks array<binary>")


def encode_levels(ids: np.ndarray) -> dict[str, list[bytes]]:
    """The levels of one segment: per level its bytes, its bitmap of continued tokens and that bitmap's rank directory."""
    levels: dict[str, list[bytes]] = {"bytes": [], "more": [], "ranks": []}
    while True:
        rest = ids >> 8
        more = rest > 0
        marks = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.uint32) if len(more) else np.zeros(0, np.uint32)
        levels["bytes"].append((ids & 255).astype(np.uint8).tobytes())
        levels["more"].append(np.packbits(more, bitorder="little").tobytes())
        levels["ranks"].append((np.cumsum(marks) - marks).astype("<u4").tobytes())
        if not more.any():
            return levels
        ids = rest[more]


def decode_levels(bytes_: list[bytes], more: list[bytes]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, dtype="<u4")
    for level, marks in zip(reversed(bytes_), reversed(more), strict=True):
        low = np.frombuffer(level, dtype=np.uint8).astype("<u4")
        low[np.unpackbits(np.frombuffer(marks, np.uint8), count=len(low), bitorder="little").astype(bool)] |= ids << 8
        ids = low
    return ids


def token_at(segment, i: int) -> int:
    """Token ``i`` of a segment row, read from its codes alone."""
    token = 0
    for level, (codes, more, ranks) in enumerate(zip(segment["bytes"], segment["more"], segment["ranks"], strict=True)):
        token |= codes[i] << (8 * level)
        if not more[i >> 3] >> (i & 7) & 1:
            break
        block = i // RANK_STEP
        bits = int.from_bytes(more[block * RANK_STEP // 8:(i >> 3) + 1], "little") & ((1 << (i - block * RANK_STEP)) - 1)
        i = int.from_bytes(ranks[4 * block:4 * block + 4], "little") + bits.bit_count()
    return token


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int = 1, segment_tokens: int = 1 << 20) -> None:
    """Encode every ``text``, append ``end_id`` and write the ids to ``path`` in ascending doc_id order.

    ``vocabulary`` is a BPE file with word ends. A null text counts as empty; a
    null doc_id comes first; rows with the same doc_id are ordered by text. A
    segment is full at ``segment_tokens``; a longer document has one to itself.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, start = word_encoding(vocabulary), TaskContext.get().partitionId(), 0
        doc_ids: list = []
        lengths: list[int] = []
        parts: list[np.ndarray] = []
        waiting = 0

        def full() -> pa.RecordBatch:
            row = {"range": part, "start": start, "n_tokens": waiting, "doc_ids": doc_ids, "lengths": lengths,
                   **encode_levels(np.concatenate(parts))}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in (piece for b in batches for piece in pieces_of(b, "text")):
            ids, counts = encoding.batch(batch.column("text"))
            ends = np.cumsum(counts)
            ids, counts = np.insert(ids, ends, end_id), counts + 1
            for doc_id, n, end in zip(batch.column("doc_id").to_pylist(), counts.tolist(), np.cumsum(counts).tolist(), strict=True):
                if waiting and waiting + n > segment_tokens:
                    yield full()
                    doc_ids, lengths, parts, start, waiting = [], [], [], start + waiting, 0
                doc_ids.append(doc_id)
                lengths.append(n)
                parts.append(ids[end - n:end])
                waiting += n
            parts = [np.concatenate(parts)]
        if waiting:
            yield full()

    codes = pa.list_(pa.binary())
    schema = pa.schema([("range", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("bytes", codes), ("more", codes), ("ranks", codes)])
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encoded, _SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: (doc_id, start, n_tokens, ids).

    ``start`` is the number of tokens of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(_SCHEMA).parquet(path)
    before, total = running_totals(segments, "range", F.sum("n_tokens"))
    if not total:
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids binary")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            ids = decode_levels(segment["bytes"], segment["more"]).tobytes()
            ends = np.cumsum(segment["lengths"])
            starts = ends - segment["lengths"]
            yield pa.RecordBatch.from_arrays([
                pa.array(segment["doc_ids"], pa.int64()), pa.array(segment["start"] + starts),
                pa.array(segment["lengths"], pa.int64()),
                pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])

    placed = segments.join(F.broadcast(before), "range").withColumn("start", F.col("_before") + F.col("start"))
    return placed.drop("range", "_before", "n_tokens").mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids binary")
