"""Predefined reports over a directory containing the ``documents``, ``benchmark`` and ``embeddings`` Parquet tables.

Each report applies one operator to a full table and summarizes spans and texts as counts and digests, which are
easy to store and to compare between runs.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tickloom.functions.planning import with_pushdown_barrier
from tickloom.llm.arrays import total
from tickloom.llm.contamination import find_contamination
from tickloom.llm.documents import extract_raw_words
from tickloom.llm.language import (
    LanguageIdentifier,
    identify_languages,
    train_language_identifier,
)
from tickloom.llm.license_rules import FAMILY_RULES
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.mixing import plan_mixture, assign_cyclic_weights
from tickloom.llm.personal_data import PII_KINDS, find_personal_data
from tickloom.llm.repeated_passages import remove_repeated_passages
from tickloom.llm.secret_scan import GENERIC_RULES, scan_secrets
from tickloom.llm.simhash import find_near_duplicates
from tickloom.llm.token_counts import count_tokens
from tickloom.llm.vector_duplicates import find_vector_duplicates
from tickloom.sources.inputs import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training to evaluate language identification."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_on_corpus(docs: DataFrame) -> LanguageIdentifier:
    return train_language_identifier(docs.filter(~is_held_out()))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a 2,048-token context window.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(read_corpus_table(spark, data_dir), tokenizer_path)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's well-formed PII, plus all spans, including discovered ones."""
    scanned = find_personal_data(read_corpus_table(spark, data_dir))
    by_kind = scanned.withColumn(
        "spans", concat(*(_filter_by_kind(col("spans"), kind) for kind in PII_KINDS))
    )
    return _span_report(
        by_kind.withColumn("base", F.filter("spans", lambda span: span.seed)), PII_KINDS
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a common license family, all its labels, and the highest rule strength."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.rule < len(FAMILY_RULES))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        _join_distinct_sorted(col("base.label")).alias("base_labels"),
        _join_distinct_sorted(concat("base.label", "detections.label")).alias("labels"),
        coalesce(array_max("detections.strength"), lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap a benchmark passage, and a digest of the matched item ids."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(
        _join_distinct_sorted(col("item_ids").cast("array<string>")), 256
    ).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mixture whose source weights cycle through 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir)
    mixture = plan_mixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixture.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words passage deduplication removes from each document, and a digest of the remaining words."""
    return (
        remove_repeated_passages(read_corpus_table(spark, data_dir))
        .withColumn(
            "n_removed", total(transform("removed", lambda span: span.end - span.start))
        )
        .select(
            "doc_id",
            "n_removed",
            with_pushdown_barrier(extract_raw_words(col("text"))).alias("kept"),
        )
        .selectExpr(
            "doc_id",
            "size(kept) + n_removed AS n_words",
            "n_removed",
            "sha2(concat_ws(' ', kept), 256) AS kept_sha256",
        )
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained on the documents that are not ``held_out``."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(docs, train_on_corpus(docs))
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "entropy",
        "rejected",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's generic-rule findings, plus the spans from all rules."""
    kinds = [rule.kind for rule in GENERIC_RULES]
    scanned = scan_secrets(read_corpus_table(spark, data_dir))
    return _span_report(
        scanned.withColumn(
            "base", F.filter("spans", lambda secret: secret.kind.isin(kinds))
        ),
        kinds,
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's near-duplicate count within its label and the smallest id in its group."""
    return find_vector_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


REPORTS = (
    token_counts,
    personal_data,
    license_scan,
    benchmark_contamination,
    source_mixture,
    simhash_groups,
    substring_dedup,
    language_id,
    secret_scan,
    embedding_groups,
)


def _span_report(scanned: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def serialize_spans(col_name: str) -> Column:
        return array_join(
            transform(
                col_name, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = (
        size(_filter_by_kind(col("base"), kind)).cast("long").alias(f"n_{kind}")
        for kind in kinds
    )
    digest = sha2(serialize_spans("base"), 256).alias("base_sha256")
    return scanned.select(
        "doc_id", *counts, digest, serialize_spans("spans").alias("spans")
    )


def _filter_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span.kind == kind)


def _join_distinct_sorted(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
