"""Build a training mix from raw documents: quality filtering, two deduplication stages, decontamination, mixing.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages but the last preserve the input columns. Empty input yields empty output. The first stage filters
out null and empty texts; later stages pass them through unchanged, except for mixing, which excludes them.
IDs may be null or non-unique, and identical rows are treated like any other duplicate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wardlens.llm.decontamination import remove_contaminated
from wardlens.llm.mixing import plan_mix, apply_mix_plan
from wardlens.llm.near_duplicates import remove_near_duplicates
from wardlens.llm.quality import learn_quality_rules, remove_low_quality
from wardlens.llm.queries import MIX_SCALE, MIX_WEIGHTS, read_table
from wardlens.llm.repeats import remove_repeats
from wardlens.llm.staging import stage_to_storage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the fixed rules or the rules learned from the labelled documents in `sf_dir`."""
    rules = learn_quality_rules(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return remove_low_quality(docs, rules)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated substrings of at least 200 bytes, and drop documents left with no words."""
    deduped_df = remove_repeats(docs.withColumn("_length", length("text")))
    n_chars = when(length("text") < col("_length"), length("text")).otherwise(
        col("n_chars")
    )
    return deduped_df.withColumn("n_chars", n_chars).drop("_length")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item in `sf_dir`, or contain a shorter item in full."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix, with one row per sampled copy of a document, numbered in the `copy` column."""
    return apply_mix_plan(plan_mix(docs, MIX_WEIGHTS, MIX_SCALE)).drop(
        "source_size", "target", "copies", "taken"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_to_storage(stage(spark, docs, sf_dir))
    return docs
