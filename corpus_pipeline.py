"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of Parquet tables) and works on all that its predecessor kept;
:func:`run` writes and rereads the table between them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.llm import decontamination, packing, queries, simhash, suffix_dedup, toxicity
from cauce.operators.layout import materialize


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a hash of id and text, and the name of its column."""
    key = max(docs.columns, key=len) + "_row"  # longer than any column's name, so none has it
    return docs.withColumn(key, F.xxhash64("doc_id", "text", F.col("text").isNull())), key


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_model(spark, folder))
    return scored.where("score < 0.3").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with near fingerprints: the one with the smallest id.

    Groups are formed over rows, named by a hash of id and text, so different texts that share an id
    or have none are judged apart. A document without an id stays only where no other of its group has one.
    """
    rows, key = with_row_key(docs)
    grouped = simhash.simhash_components(rows.select(key, "doc_id", "text"), id_col=key, size=4, radius=4)
    first = grouped.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key)).alias("first"))
    times = grouped.groupBy(key).agg((F.count("*") > 1).alias("repeated"))
    chosen = materialize(first.select(f"first.{key}").join(times, key))
    once = rows.join(chosen.where("NOT repeated"), key, "left_semi")
    # Only equal rows share a key, so few texts need to be sorted to keep one of each.
    again = rows.join(chosen.where("repeated"), key, "left_semi").dropDuplicates([key])
    return once.unionByName(again).select(docs.columns)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 200 or more bytes that documents repeat: passages of about 35 words, or 50 short ones."""
    kept = suffix_dedup.drop_repeated_strings(docs, width=200)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up 5% or more.

    Rows are judged under a hash of id and text, so different texts that share an id or have none are judged apart.
    """
    rows, key = with_row_key(docs)
    found = decontamination.benchmark_matches(rows.select(key, "text"), queries.read(spark, folder, "benchmark"), id_col=key, width=13)
    return rows.join(found.where("contaminated").select(key), key, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs.select("doc_id", "text"), path, capacity=2048, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", drop_repeated_strings),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = queries.read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
