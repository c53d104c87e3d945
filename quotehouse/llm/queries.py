"""The text operators applied to a folder of tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.llm import (fill_in_middle, filter_audit, importance, instruction_packing, language_id,
                            mixing, neighbours, packing, quality_rules, sharding, simhash_dedup,
                            suffix_dedup, token_files)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether the quality rules keep it."""
    return quality_rules.judge_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_dedup.near_duplicates(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight and tone of every document, and whether the resampling keeps it."""
    found = importance.fit_resampler(table(spark, folder, "documents"), table(spark, folder, "labels"))
    kept = F.coalesce(F.col("drawn") >= found.limit, F.lit(False))
    return found.scores.select("doc_id", "log_weight", "tone", "drawn", kept.alias("kept"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that stand in an earlier document too, with both places."""
    return suffix_dedup.repeated_passages(table(spark, folder, "documents")).drop("tag")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from those not held out."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return language_id.identify_languages(table(spark, folder, "documents"), vocabulary)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources to target weights takes."""
    return mixing.words_taken(mixing.mix_sources(table(spark, folder, "documents")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    return packing.pack_documents(table(spark, folder, "documents"))


def token_index(spark: SparkSession, folder: str, end_id: int = 2) -> DataFrame:
    """Write all documents as token files; where each one's tokens lie, read from the files."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.read_documents(
        token_files.write_tokens(table(spark, folder, "documents"), tokenizer, end_id))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of nearly equal bytes, equal texts together."""
    return (sharding.shard_documents(table(spark, folder, "documents"), 40)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def packed_examples(spark: SparkSession, folder: str, end_id: int = 1) -> DataFrame:
    """The sequence and place of every piece of every document, in tokens."""
    pieces = instruction_packing.pack_examples(table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"], end_id)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from each language, in every order of the filters."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle moved to the end, and moved back."""
    outputs = fill_in_middle.fill_in_middle(table(spark, folder, "documents"))
    return fill_in_middle.restored_texts(outputs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))
