"""A five-stage pipeline that turns raw documents into a sharded training mix.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the folder containing the `documents`, `labels` and
`benchmark` tables. All stages but the last filter `docs` and leave its columns unchanged, regardless of their names.
Null texts are treated as empty, long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxledger.llm import (
    decontamination,
    mixing,
    near_duplicates,
    quality_classifier,
    sharding,
)
from boxledger.llm.plans import read
from boxledger.workspace import materialize, resolve_output_location, release


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring strictly below the quality threshold. Duplicate rows are kept or dropped together.

    The classifier is trained on the `documents` table in `sf_dir`, which the label ids refer to. If there are no
    labelled documents, all rows are kept.
    """
    weights = quality_classifier.fit(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return quality_classifier.drop_low_quality(docs, weights)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Ids are ignored, and duplicates are kept or dropped together."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def sample_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the target mix. A null source or language is its own group, and rows with one id share a random draw."""
    packed = docs.select(
        "doc_id", "text", "source", "lang", F.struct("*").alias("document")
    )
    profiled = materialize(mixing.with_tokens_and_topic(packed).drop("text"))
    sampled = materialize(
        mixing.sample_mixture(profiled).where("sampled").select("document.*")
    )
    release(profiled)
    return sampled


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the `slot` and `shard` columns. Rows with the same id, including null, get the same values."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", sample_to_targets),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, write one subfolder per shard to the new folder `output`, and read them back.

    Each intermediate result is materialized in the shared folder and released once the next one is written. `output`
    defaults to a new path in that folder.
    """
    docs, (*filter_stages, (_, shard_stage)) = read(spark, sf_dir, "documents"), STAGES
    for _, stage in filter_stages:
        filtered_docs = stage(spark, docs, sf_dir)
        previous_docs = docs
        docs = materialize(filtered_docs)
        release(previous_docs, filtered_docs)
    sharded_docs = shard_stage(spark, docs, sf_dir)
    output = resolve_output_location(spark, output, "shards")
    sharding.write_shards(sharded_docs, output)
    release(docs)
    return spark.read.schema(sharded_docs.schema).parquet(output)
