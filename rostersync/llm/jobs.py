"""Ready-to-run jobs over a folder of tables: each takes ``(spark, folder)`` and returns its full result.

The folder holds ``documents``, ``labels``, ``pages``, ``conversations`` and ``embeddings`` as ``<table>.parquet``. The
vocabulary is ``byte_bpe_50k.json`` in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.llm import (bpe, chat_format, collocations, host_trust, packing, rotated_centroids, secret_scan, shards,
                            simhash_groups, suffix_tree, top_k, toxic_spans)
from rostersync.session import new_folder
from rostersync.sources.tables import table_path


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source, name))


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def id_fold(folds: int) -> Column:
    """Fold of a document by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Each document's shingle fingerprint and the smallest id of its near-duplicate group."""
    return simhash_groups.simhash_groups(_table(spark, source, "documents")).select("doc_id", "fingerprint", "component_id")


def secrets(spark: SparkSession, source: str) -> DataFrame:
    """Every candidate credential in the documents and how likely it is one."""
    return secret_scan.scan_secrets(_table(spark, source, "documents"), path="source").drop("text_key")


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Log probability of each document by a suffix tree that doesn't see every seventh one."""
    return suffix_tree.score_texts(_table(spark, source, "documents"), id_fold(7) == 2)


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048."""
    return packing.pack_documents(_table(spark, source, "documents"), vocabulary_file(),
                                  keep={"ids_crc32": F.crc32("ids")})


def sharded_documents(spark: SparkSession, source: str) -> DataFrame:
    """Each document's shard and place there, the shards near equal in bytes."""
    placed = shards.shard_records(_table(spark, source, "documents"), new_folder(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def encoded_documents(spark: SparkSession, source: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    encoded = bpe.encode_documents(_table(spark, source, "documents"), vocabulary_file())
    return bpe.decode_documents(encoded, vocabulary_file()).select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its host's trust."""
    return host_trust.judge_urls(_table(spark, source, "pages"))


def toxicity_model(spark: SparkSession, source: str) -> toxic_spans.Tagger:
    """The tagger fitted on four fifths of the labelled documents."""
    return toxic_spans.fit(_table(spark, source, "documents"), _table(spark, source, "labels"), id_fold(5) != 0)


def toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Each document's toxicity and offending spans."""
    scored = toxic_spans.score_documents(_table(spark, source, "documents"), toxicity_model(spark, source))
    return scored.select("doc_id", F.coalesce(id_fold(5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return top_k.top_k(_table(spark, source, "embeddings"), F.col("vec_id") % 20 == 0)


def vector_clusters(spark: SparkSession, source: str) -> DataFrame:
    """The cluster of every vector after ten rounds of k-means with eight centroids."""
    return rotated_centroids.cluster_vectors(_table(spark, source, "embeddings"))


def phrase_collocations(spark: SparkSession, source: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, source, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of what can be read back from formatted conversations: all turns, and the text to learn from."""
    formatted = chat_format.format_conversations(turns).select(
        "conv_id", "breach", chat_format.joined(F.col("segments")).alias("formatted"),
        chat_format.learned_text(F.col("segments")).alias("learned"))
    said = formatted.withColumn("said", chat_format.read_turns(F.col("formatted")))
    line = F.array_join(F.transform("said", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return said.select(
        "conv_id", F.size("said").cast("bigint").alias("n_turns"), F.sha2(line.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "breach")
