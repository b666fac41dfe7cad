"""Run the corpus operators with production settings on full tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from stationlake.llm.columns import in_fold, text_or_empty
from stationlake.llm.language_model import score_documents
from stationlake.llm.mixing import plan_mix
from stationlake.llm.packing import SEQUENCE_LENGTH, pack_pieces
from stationlake.llm.quality_rules import apply_rules, fit_rules
from stationlake.llm.repeats import mark_repeats
from stationlake.llm.simhash import group_near_duplicates
from stationlake.llm.site_quality import score_quality
from stationlake.llm.statistics import compute_document_statistics
from stationlake.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from stationlake.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from stationlake.llm.urls import RULE_SCHEMA, apply_url_rules

VOCABULARY = "byte_bpe_50k.json"
END_ID = 1
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte passages and summarize removed and retained text per document."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return mark_repeats(read_table(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with round-robin weights 1, 2, 3 and count the words selected per document."""
    return plan_mix(read_table(spark, data_dir)).summary()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    rules_df = spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    verdicts_df = apply_url_rules(read_table(spark, data_dir, "pages"), rules_df)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    docs_df = read_table(spark, data_dir)
    chunks_df = tokenize_and_chunk(
        docs_df, resolve_tokenizer_path(VOCABULARY), SEQUENCE_LENGTH, END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on six of seven folds."""
    held_out = in_fold(7, 2)
    scored_df = score_documents(read_table(spark, data_dir), learn_from=~held_out)
    score_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    ]
    return scored_df.select("doc_id", held_out.alias("held_out"), *score_cols)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality using four fifths of the labels.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    held_out = in_fold(5, 0)
    labels_df = read_table(spark, data_dir, "labels").filter(~held_out)
    scored_df = score_quality(
        read_table(spark, data_dir), labels_df, col("source"), col("lang")
    )
    return scored_df.withColumn("held_out", held_out)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group (Hamming distance at most 2)."""
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    groups_df = group_near_duplicates(read_table(spark, data_dir))
    return groups_df.select("doc_id", hex_fingerprint, "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on two thirds of the labels."""
    docs_df = read_table(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_toxicity(
        docs_df, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    scored_df = score_toxicity(docs_df, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and mark it kept or rejected by fixed and learned rules."""
    stats_df = compute_document_statistics(read_table(spark, data_dir))
    rules = fit_rules(stats_df, read_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_rules(stats_df, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )
