"""The operators applied to whole tables: each function takes (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import alignment, conversation_trie, decontamination, embeddings, html_text, licenses, packing, quality, recompression, simhash, suffix_dedup, toxicity, web_archive


def read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    frame = spark.read.parquet(f"{folder}/{table}.parquet")
    return frame.select(*columns) if columns else frame


def documents_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after removal of all word sequences of 35 or more that the corpus repeats."""
    kept = recompression.drop_repeated_words(read(spark, folder, "documents", "doc_id", "text"), width=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after removal of all strings of 400 or more bytes that the corpus repeats."""
    kept = suffix_dedup.drop_repeated_strings(read(spark, folder, "documents", "doc_id", "text"), width=400)
    return kept.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def linked_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints of four-word shingles that differ in four bits at most."""
    grouped = simhash.simhash_components(read(spark, folder, "documents", "doc_id", "text"), size=4, radius=4)
    return grouped.select("doc_id", "fingerprint", "component_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the words and items that they share with the benchmark in passages of 13 words."""
    found = decontamination.benchmark_matches(read(spark, folder, "documents", "doc_id", "text"), read(spark, folder, "benchmark", "item_id", "text"), width=13)
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(read(spark, folder, "documents", "doc_id", "text"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    found = html_text.extract_main_text(read(spark, folder, "pages", "page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors grouped by links of cosine 0.93 or more within a label."""
    return embeddings.link_embeddings(read(spark, folder, "embeddings"), threshold=0.93).select("vec_id", "n_links", "component_id", "kept")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 2,048 tokens.

    ``tokenizer`` is a tokenizer's JSON file; by default the byte-level one in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(read(spark, folder, "documents", "doc_id", "text"), path, capacity=2048, end_id=0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page written to archives, as their index tells."""
    found = web_archive.archive_pages(read(spark, folder, "pages", "page_id", "url", "html"), least=1000)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens by two vocabularies, aligned where both end."""
    found = alignment.align_tokens(read(spark, folder, "documents", "doc_id", "text"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, token figures and verdict of every document."""
    return quality.judge_quality(read(spark, folder, "documents", "doc_id", "text", "lang")).drop("lang")


def conversation_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The prefix trie of conversations, each node with a digest of the conversations that end there.

    ``turns`` has conv_id, turn, role and text; ``conversations`` has the conv_id of all, also of those without turns.
    """
    trie = conversation_trie.build_trie(turns, conversations)
    digests = conversation_trie.ids_digest(trie.ends, "node", "conv_id")
    return trie.nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.SubwordModel:
    """Trained on labelled documents but for the quarter held out."""
    labels = read(spark, folder, "labels", "doc_id", "toxic").where(~held_out("doc_id"))
    return toxicity.fit_toxicity(read(spark, folder, "documents", "doc_id", "text"), labels)


def held_out(id_col: str) -> Column:
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    scored = toxicity.score_toxicity(read(spark, folder, "documents", "doc_id", "text"), toxicity_model(spark, folder))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
