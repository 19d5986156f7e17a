"""Named queries: each applies one operator with production parameters to its whole table.

Each takes ``(spark, data_dir)``, where ``data_dir`` holds ``<table>.parquet``.
Vocabulary files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm import (
    inner_products,
    mixing,
    near_copies,
    packing,
    segmentations,
    sharding,
    shared_passages,
    token_counts,
    token_files,
    toxicity,
    vector_neighbours,
)
from citypulse.llm.encodings import vocabulary_path
from citypulse.llm.shingles import words_of
from citypulse.llm.tables import read_table
from citypulse.session import new_run_dir

BYTE_VOCABULARY, WORD_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _words_and_checksum(texts: pd.Series) -> pd.DataFrame:
    """The number of words of each text, and the SHA-256 checksum of them joined by single spaces."""
    words = [words_of(text) for text in texts]
    return pd.DataFrame({"n_words": [len(w) for w in words], "sha256": [sha256(b" ".join(w)).hexdigest() for w in words]})


def _pieces_in_sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each piece of the packed sequences, with the CRC-32 checksum of the ids at its place."""
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    for batch in batches:
        rows = [(p["doc_id"], p["piece"], p["start"], p["length"], crc32(ids[4 * p["offset"]:4 * (p["offset"] + p["length"])]), sequence, p["offset"])
                for sequence, ids, pieces in batch[["sequence_id", "ids", "pieces"]].itertuples(index=False) for p in pieces]
        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens: one row per piece, with a checksum of its ids in the sequence."""
    packed = packing.packed_sequences(read_table(spark, data_dir, "documents"), vocabulary_path(BYTE_VOCABULARY))
    return packed.mapInPandas(_pieces_in_sequences, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back: where each one's tokens start, how many, and their checksum."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary_path(WORD_VOCABULARY))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary_path(BYTE_VOCABULARY))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled reproducibly into 16 shards whose row counts differ by one at most, written and read back."""
    text = F.coalesce("text", F.lit(""))
    size, checksum = (F.octet_length(text) + 1).cast("long"), F.crc32(text)
    documents = read_table(spark, data_dir, "documents").withColumns({"_crc32": checksum, "_size": size})
    sharded = sharding.shard_rows(documents, ["doc_id", "_crc32", "_size"], shards=16).drop("_crc32", "_size")
    path = new_run_dir(spark, "shards")
    sharding.write_shards(sharded, path)
    return spark.read.schema(sharded.schema).parquet(path).select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from the labelled ones that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    lexicon = toxicity.learn_from_labels(documents, read_table(spark, data_dir, "labels"))
    scored = toxicity.score_documents(documents.select("doc_id", "text"), lexicon, "score")
    return scored.select("doc_id", F.coalesce(toxicity.held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by five-word shingles and a similarity of 0.75 or more."""
    return near_copies.near_copy_groups(read_table(spark, data_dir, "documents"))


def repeated_passages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document also stand elsewhere in windows of 35 words, and a checksum of the other words."""
    checked = F.pandas_udf(_words_and_checksum, "n_words long, sha256 string")
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    passages = shared_passages.repeated_passages(documents).select("text_key", "n_removed", checked("kept_text")["sha256"].alias("changed_sha256"))
    whole = documents.select("doc_id", F.unhex(F.md5("text")).alias("text_key"), checked("text").alias("whole")) \
        .select("doc_id", "text_key", "whole.n_words", F.col("whole.sha256").alias("whole_sha256"))
    return whole.join(passages, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("changed_sha256", "whole_sha256").alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth vec_id, by inner product."""
    return vector_neighbours.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def largest_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 largest integer inner products of every fiftieth vec_id with all other embeddings, exactly."""
    return inner_products.largest_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best segmentations of every document into SentencePiece pieces, with a checksum of the ids."""
    found = segmentations.best_segmentations(read_table(spark, data_dir, "documents"), vocabulary_path(PIECE_MODEL))
    return found.select("doc_id", "rank", "score", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"), "restored")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document gives to a mixture of all sources by weights 5, 2 and 1, of one and a half times their words."""
    documents = read_table(spark, data_dir, "documents")
    mixture = mixing.mix_sources(documents)
    taken = mixture.documents.groupBy("doc_id").agg(F.sum(mixing.n_words("text")).alias("taken"))
    sized = documents.select("doc_id", "source", mixing.n_words("text").alias("size"))
    return sized.join(taken, "doc_id", "left").join(F.broadcast(mixture.sources), sized["source"].eqNullSafe(mixture.sources["source"])) \
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
