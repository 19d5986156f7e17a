"""Prepare a corpus for training: drop toxic documents and near copies, cut repeated passages, pack the rest.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)``,
works on all rows that the one before it kept and returns a DataFrame; ``run``
writes each result as Parquet in the shared folder and gives it to the next.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm import near_copies, packing, shared_passages, toxicity
from citypulse.llm.encodings import vocabulary_path
from citypulse.llm.queries import BYTE_VOCABULARY
from citypulse.llm.tables import free_name, leaving_only_the_result, read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a lexicon learned from the labelled ones finds more likely toxic than not."""
    lexicon, score = toxicity.learn_from_labels(docs, read_table(spark, data_dir, "labels")), free_name(docs, "_toxicity")
    return toxicity.score_documents(docs, lexicon, score).where(F.col(score) < 0.5).select(*docs.columns)


@leaving_only_the_result
def _near_copies(texts: DataFrame) -> DataFrame:
    """Numbers of the rows (row_number, doc_id, text) to drop: all but one of each group of near copies."""
    groups = near_copies.near_copy_groups(texts.select(F.col("row_number").alias("doc_id"), "text"))
    members = stored(groups.select(F.col("doc_id").alias("row_number"), "component_id").join(texts.select("row_number", "doc_id"), "row_number"), "group-members")
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_number"))
    kept = members.groupBy("component_id").agg(F.count("*").alias("n"), least["row_number"].alias("kept")).where("n > 1")
    return members.join(kept, "component_id").where("row_number <> kept").select("row_number")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the least doc_id; rows may lack one or share it."""
    number = free_name(docs, "row_number")
    numbered = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    copies = _near_copies(numbered.select(F.col(number).alias("row_number"), "doc_id", "text"))
    return numbered.join(copies.withColumnRenamed("row_number", number), number, "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that also stand elsewhere; ``n_chars`` follows the text."""
    cut = shared_passages.without_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of at most 1024 token ids that hold every document, each with the pieces it is made of."""
    return packing.packed_sequences(docs, vocabulary_path(BYTE_VOCABULARY))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_copies", drop_near_copies),
    ("cut_repeated_passages", cut_repeated_passages),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
