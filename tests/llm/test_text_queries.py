"""Named queries on documents, over small made-up tables."""

from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from citypulse.llm import packing, queries, sharding
from citypulse.llm.encodings import vocabulary_path


def test_piece_checksums_come_from_the_packed_sequences(spark, scratch, monkeypatch):
    texts = {1: "One short text.", 2: "another one", 3: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    encoding, packed = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json")), []
    whole = packing.packed_sequences
    monkeypatch.setattr(packing, "packed_sequences", lambda *a: packed.append(whole(*a)) or packed[-1])
    rows = queries.packed_pieces(spark, scratch).collect()
    assert len(packed) == 1 and packed[0].count() == len({r.sequence_id for r in rows})
    assert {r.doc_id: r.ids_crc32 for r in rows} == {
        i: crc32(np.array([*encoding.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for i, t in texts.items()}


def test_shards_hold_the_whole_documents(spark, scratch, monkeypatch):
    texts = {i: f"text {i}" for i in range(40)} | {40: None}
    spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    paths, write = [], sharding.write_shards
    monkeypatch.setattr(sharding, "write_shards", lambda rows, path: paths.append(path) or write(rows, path))
    rows = {r.doc_id: r for r in queries.document_shards(spark, scratch).collect()}
    written = spark.read.parquet(*paths).collect()
    assert {r.doc_id: r.text for r in written} == texts and len(written) == len(rows) == 41 and {r.lang for r in written} == {"en"}
    for r in written:
        found = rows[r.doc_id]
        assert (found.shard, found.slot, found.size, found.text_crc32) == (r.shard, r.slot, len(r.text or "") + 1, crc32((r.text or "").encode()))
