"""Entry points that run each operator with its production settings, as a function of (spark, data_dir).

The data directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, quality), `benchmark` (item_id, text) and `conversations` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxledger.llm import (
    chat,
    decontamination,
    mixing,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
)
from boxledger.llm.jaccard_join import similarity_groups
from boxledger.llm.merkle import build_manifest
from boxledger.llm.near_duplicates import near_duplicate_groups
from boxledger.llm.prefix_trie import build_trie
from boxledger.llm.repeats import remove_repeats
from boxledger.llm.texts import text_bytes
from boxledger.llm.token_counts import count_tokens
from boxledger.workspace import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and draw for a 50% token sample with flatter marginal distributions."""
    profiles = mixing.with_tokens_and_topic(read(spark, data_dir, "documents"))
    return mixing.sample_mixture(
        materialize(profiles.select("doc_id", "source", "lang", "topic", "n_tokens"))
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 100 bytes or more; return removal counts and a digest of each remaining text."""
    return remove_repeats(read(spark, data_dir, "documents"), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(read(spark, data_dir, "documents"), tokenizer_file).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality, and whether its label was held out from training."""
    docs = read(spark, data_dir, "documents")
    scored = quality_classifier.classify(
        docs, quality_classifier.fit(docs, read(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id",
        quality_classifier.is_held_out().alias("held_out"),
        "score",
        "predicted",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, and whether it passes the thresholds for its language and source."""
    results = quality_rules.apply_rules(read(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *count_columns, "base_failed", "kept", failed_rules)


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a lookup table slot and one of 64 shards."""
    return sharding.assign_shards(read(spark, data_dir, "documents")).select(
        "doc_id", "slot", "shard"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its connected component.

    Two documents are linked if the Hamming distance between their fingerprints is at most 4.
    """
    groups = near_duplicate_groups(
        read(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations as training texts, with the spans of the assistant's turns."""
    return chat.format_conversations(read(spark, data_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and highest similarity."""
    matches = decontamination.find_benchmark_items(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle and link counts, and the first document in its connected component.

    Two documents are linked if the Jaccard similarity of their five-word shingles is at least 0.8.
    """
    return similarity_groups(
        read(spark, data_dir, "documents"), shingle_words=5, min_percent=80
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct conversation prefix, with the tokens that prefix sharing would save in its subtree."""
    return build_trie(read(spark, data_dir, "conversations")).nodes


def corpus_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaf in the corpus's Merkle tree, with its inclusion proof."""
    return build_manifest(read(spark, data_dir, "documents"))
