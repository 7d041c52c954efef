"""Queries that run the corpus operators on a directory with the documents, labels, benchmark and pages tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    lit,
    regexp_substr,
    sha2,
    size,
    when,
)

from wardlens.llm.archives import (
    PAGE_ID_FIELD,
    assemble_captures,
    read_records,
    resolve_revisits,
    write_archives,
)
from wardlens.llm.class_model import score_documents, train_class_model
from wardlens.llm.decontamination import mark_contamination
from wardlens.llm.extraction import extract_main_text
from wardlens.llm.languages import identify_languages, train_language_model
from wardlens.llm.mixing import plan_mix
from wardlens.llm.near_duplicates import mark_near_duplicates
from wardlens.llm.quality import evaluate_quality, learn_quality_rules
from wardlens.llm.repeats import mark_repeats
from wardlens.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from wardlens.sources.literals import create_literal_df
from wardlens.sources.scratch import scratch_folder
from wardlens.sources.tables import table_path

# Weights are cycled over the sorted sources. The mix targets 1.5 times the corpus word count.
MIX_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5

SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

# URLs with no useful training text. They are blocked unless a site rule matches, which takes precedence.
BLOCKED_URL_PATTERNS = (
    "*/wp-admin/",
    "*/wp-login.php",
    "*/cgi-bin/",
    "*/login$",
    "*/login?",
    "*/cart/",
    "*/checkout/",
    "*/search?",
    "*/*?sessionid=",
    "*/*&sessionid=",
    "*/*.css$",
    "*/*.js$",
    "*/*.exe$",
    "*/*.zip$",
    "ads.*",
    "casino.*",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), MIX_WEIGHTS, MIX_SCALE)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words matching benchmark text, and a digest of the matched item IDs."""
    marked_docs = mark_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return marked_docs.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a class-based language model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, n_folds=7)
    model = train_class_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and its proportion, using a model trained on two of three folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, n_folds=3)
    return identify_languages(docs, train_language_model(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("languages").alias("n_languages"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked.

    `pattern` is the pattern that determined the result. `rule` equals it for site rules and is null otherwise.
    """
    rules = [(pattern, action, 1) for pattern, action in SITE_RULES.items()]
    rules += [(pattern, BLOCK, 0) for pattern in BLOCKED_URL_PATTERNS]
    evaluated_pages = apply_url_rules(
        read_table(spark, data_dir, "pages"),
        create_literal_df(spark, rules, "pattern string, verdict string, priority int"),
    )
    rule = col("rule")
    site_rule = when(rule.isin(*SITE_RULES), rule)
    return evaluated_pages.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        rule.alias("pattern"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept after deduplication."""
    marked_docs = mark_near_duplicates(read_table(spark, data_dir, "documents"))
    return marked_docs.select("doc_id", "n_shingles", "component_id", "kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and those learned from `labels`."""
    docs = read_table(spark, data_dir, "documents")
    evaluated_docs = evaluate_quality(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_docs.select(
        "doc_id", *stat_cols, "base_failed", "kept", "rejected_by"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated passages of at least 200 bytes, and hash the remaining bytes."""
    return mark_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write fetched `pages` to temporary archives, read them back, and return one summary row per capture."""
    spark = pages.sparkSession
    folder = scratch_folder(spark, "archives")
    write_archives(pages, folder)
    captures = resolve_revisits(
        assemble_captures(read_records(spark, folder, with_payloads=False))
    )

    def extract_page_id(metadata_col: str) -> Column:
        fields = get(metadata_col, 0)["payload"].cast("string")
        raw_id = regexp_substr(fields, lit(f"(?<=^{PAGE_ID_FIELD}: ).*"))
        return raw_id.cast(pages.schema["page_id"].dataType)

    resolved_response = coalesce("original.response", "response")
    return captures.select(
        extract_page_id("metadata").alias("page_id"),
        resolved_response["payload_bytes"].alias("payload_bytes"),
        resolved_response["payload_digest"].alias("payload_digest"),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
        (1 + size("requests") + size("metadata")).alias("n_records"),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given holdout fold. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
