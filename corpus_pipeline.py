"""Five-stage pipeline from raw documents to a training mixture. Each stage is written to Parquet before the next runs.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``benchmark`` tables.
Columns outside the ``documents`` schema are passed through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.contamination import drop_contaminated
from tickloom.llm.language import drop_unidentified, train_language_identifier
from tickloom.llm.mixing import mix_documents, assign_cyclic_weights
from tickloom.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from tickloom.llm.secret_scan import redact_secrets
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.session import new_working_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in ``lang``.

    The identifier is trained on all labelled rows; a row's own ``lang`` may be null. If there is no usable training
    data, every document containing a letter is kept.
    """
    return drop_unidentified(docs, train_language_identifier(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with benchmark passages. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and update ``n_chars``. No rows are dropped."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Adds ``epoch``, ``shard`` and ``taken``.

    Null is treated as a separate source, and documents with no words are dropped.
    """
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Their outputs lie in a new folder under ``spark.checkpoint.dir``."""
    output_dir = new_working_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{output_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
