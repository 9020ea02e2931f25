"""Language identification using one interpolated Kneser-Ney character model per language.

Spark counts the n-grams of all labelled text and derives continuation counts, discounts and back-off weights.
A text is assigned the language with the lowest per-character cross-entropy. If that exceeds the language's
threshold, the text is *rejected* as gibberish or as a language absent from the training data.

N-grams are never pruned. Those of the most frequent contexts are broadcast, and the rest are scored with a join.

Thresholds are calibrated by 10-fold cross-validation on all labelled texts. Each is the midpoint between the median
entropy of the original texts and that of their reversals, which serve as negative samples with the same character
distribution. It is raised if needed to meet the target false rejection rate and to be at least four standard
deviations above the mean entropy of the originals.

An undertrained model is the closest to uniform and tends to score best on gibberish, so every language gets a finite
threshold. With fewer than 30 distinct texts, it is capped at the median entropy of the reversed texts. If fewer than
three texts can be held out, it is the midpoint between the originals and their reversals as scored by the final
models, raised if needed to accept all the originals.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    create_map,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    md5,
    median,
    percentile,
    pmod,
    posexplode,
    reverse,
    size,
    stddev,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tickloom.functions.planning import with_pushdown_barrier
from tickloom.llm.character_models import (
    CharacterModels,
    SortedTable,
    iter_ngram_chunks,
    ngrams_to_strings,
    has_letter,
)
from tickloom.llm.documents import document_key, pack_rows
from tickloom.llm.frequencies import frequency_cutoff
from tickloom.session import lookup_table, checkpoint_and_release_shuffles

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, entropy DOUBLE, rejected BOOLEAN"
NUM_FOLDS = 10
# A model's id is its held-out fold. The final model is trained on all folds.
FINAL_MODEL_ID = -1
MODEL_IDS = (FINAL_MODEL_ID, *range(NUM_FOLDS))
MIN_HELD_OUT = 3
SMALL_SAMPLE_THRESHOLD = 30


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the language identifier.

    ``max_grams`` caps the n-grams broadcast per model across all languages. It affects only the join strategy,
    not the results. ``false_rejections`` is the maximum false rejection rate on genuine texts.
    """

    order: int = 4
    max_grams: int = 1_000_000
    false_rejections: float = 0.001


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trained models and per-language entropy thresholds (``limits``). Training sets one for every language.

    If the models are too large to broadcast, ``models`` holds only the most frequent contexts and ``contexts``
    holds the full table.
    """

    models: CharacterModels
    limits: Mapping[str, float] = field(default_factory=dict)
    contexts: DataFrame | None = None

    def judge(self, texts: pa.Array, rare_bits: pa.Array | None = None) -> pa.Array:
        """Return a prediction matching ``PREDICTION_SCHEMA`` for each text."""
        labels = np.array([UNDETERMINED, *self.models.languages])
        limits = np.array([self.limits.get(label, np.inf) for label in labels])
        entropies = np.nan_to_num(
            self.models.cross_entropies(texts, rare_bits=rare_bits), nan=np.inf
        )
        entropies = np.column_stack((np.full(len(texts), np.inf), entropies))
        best_index = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        scores = np.exp2(-min_entropy) / np.maximum(
            np.exp2(-entropies).sum(axis=1), np.finfo(float).tiny
        )
        rejected = (min_entropy > limits[best_index]) | ~has_letter(texts)
        columns = [
            pa.array(labels[best_index], pa.string()),
            scores,
            pa.array(min_entropy, mask=best_index == 0),
            rejected,
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "entropy", "rejected"]
        )


def train_language_identifier(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train an identifier on ``text`` and ``lang``, ignoring rows where either is null or the text has no letters.

    Rows are not deduplicated. Identical texts are always assigned to the same calibration fold.
    """
    if config.order < 2:
        raise ValueError("Kneser-Ney smoothing needs an order of 2 or more")
    fold = pmod(xxhash64("text"), lit(NUM_FOLDS)).cast("int")
    examples = labelled.dropna(subset=["text", "lang"]).select(
        "text", "lang", fold.alias("fold")
    )
    fold_identifiers = _estimate_models(_count_ngrams(examples, config.order), config)
    final_identifier = fold_identifiers.pop(FINAL_MODEL_ID)
    limits = _calibrate_entropy_limits(
        examples, fold_identifiers, config.false_rejections
    )
    if uncalibrated := [
        language
        for language in final_identifier.models.languages
        if language not in limits
    ]:
        limits |= _fallback_entropy_limits(
            examples.where(col("lang").isin(uncalibrated)), final_identifier
        )
    return replace(final_identifier, limits=limits)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang_pred``, ``score``, ``entropy`` and ``rejected`` for every row.

    Predictions depend only on the text. ``lang_pred`` is the most likely language even for rejected texts, with
    ties broken alphabetically, and ``score`` is its per-character likelihood normalised across languages. Texts
    that are null or have no letters are labelled ``und`` with score 0 and rejected. If the identifier has no
    trained languages, all other texts are also labelled ``und`` but are not rejected.
    """
    df = docs.select(document_key(), "text", lit(FINAL_MODEL_ID).alias("model"))
    return _with_predictions(df, col("text"), {FINAL_MODEL_ID: identifier}).select(
        "doc.*", "verdict.*"
    )


def drop_unidentified(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Drop the rows of ``docs`` that ``identify_languages`` rejects."""
    df = pack_rows(docs).withColumn("model", lit(FINAL_MODEL_ID))
    return (
        _with_predictions(df, col("row.text"), {FINAL_MODEL_ID: identifier})
        .where("NOT verdict.rejected")
        .select("row.*")
    )


def _with_predictions(
    df: DataFrame, text: Column, identifiers: Mapping[int, LanguageIdentifier]
) -> DataFrame:
    """Add the prediction for ``text`` as ``verdict``, using the identifier selected by each row's ``model``.

    All identifiers must come from the same training run.
    """
    contexts = next(
        (
            identifier.contexts
            for identifier in identifiers.values()
            if identifier.contexts is not None
        ),
        None,
    )
    pickled_identifiers = {
        model_id: cloudpickle.dumps(replace(identifier, contexts=None))
        for model_id, identifier in identifiers.items()
    }
    broadcast_identifiers = df.sparkSession.sparkContext.broadcast(pickled_identifiers)

    def group_by_model(model_col: pa.Array, *columns: pa.Array) -> Iterator[tuple]:
        model_ids = model_col.to_numpy()
        for model_id in np.unique(model_ids):
            row_indices = np.flatnonzero(model_ids == model_id)
            group_cols = (
                columns
                if len(row_indices) == len(model_ids)
                else [column.take(row_indices) for column in columns]
            )
            yield cloudpickle.loads(
                broadcast_identifiers.value[model_id]
            ), row_indices, *group_cols

    def extract_rare_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for identifier, row_indices, texts in group_by_model(
                batch["model"], batch["text"]
            ):
                for text_indices, ngrams, counts in identifier.models.uncovered(texts):
                    keys = batch.select(["model", "digest"]).take(
                        row_indices[text_indices]
                    )
                    yield pa.record_batch(
                        [*keys.columns, ngrams, counts],
                        ["model", "digest", "gram", "n"],
                    )

    @arrow_udf(PREDICTION_SCHEMA)
    def predict(model_col: pa.Array, texts: pa.Array, rare_bits: pa.Array) -> pa.Array:
        results = [
            (row_indices, identifier.judge(*group_cols))
            for identifier, row_indices, *group_cols in group_by_model(
                model_col, texts, rare_bits
            )
        ]
        row_indices, predictions = zip(*results)
        return pa.concat_arrays(predictions).take(
            np.argsort(np.concatenate(row_indices))
        )

    if contexts is None:
        return df.withColumn(
            "verdict",
            with_pushdown_barrier(
                predict("model", text, lit(None).cast("array<double>"))
            ),
        )

    keyed = df.withColumn("digest", unhex(md5(coalesce(text, lit("")))))
    distinct_texts = keyed.select("model", "digest", text.alias("text")).distinct()
    rare_ngrams = distinct_texts.mapInArrow(
        extract_rare_ngrams, "model INT, digest BINARY, gram STRING, n BIGINT"
    )
    rare_bits = _score_rare_ngrams(
        rare_ngrams,
        contexts,
        {model_id: identifier.models for model_id, identifier in identifiers.items()},
    )
    joined = keyed.join(
        checkpoint_and_release_shuffles(rare_bits), ["model", "digest"], "left"
    )
    return joined.withColumn(
        "verdict", with_pushdown_barrier(predict("model", text, "rare_bits"))
    )


def _score_rare_ngrams(
    rare_ngrams: DataFrame, contexts: DataFrame, models: Mapping[int, CharacterModels]
) -> DataFrame:
    """Return ``model``, ``digest`` and ``rare_bits``, the per-language negative log2-likelihood of ``rare_ngrams``.

    Each distinct n-gram is interpolated once, one order at a time, so the fan-out per join key is bounded by the
    alphabet size.
    """
    ngram_levels = [
        checkpoint_and_release_shuffles(rare_ngrams.select("model", "gram").distinct())
    ]
    for _ in range(1, max(model.order for model in models.values())):
        ngram_levels.append(
            ngram_levels[-1]
            .selectExpr("model", "substring(gram, 2) AS gram")
            .distinct()
        )
    alphabet_sizes = create_map(
        *(
            lit(value)
            for model_id, model in models.items()
            for value in (model_id, model.alphabet)
        )
    )
    uniform_prob = (1 / alphabet_sizes[col("model")]).alias("p")
    probabilities = contexts.where("order = 1").select(
        "model", "lang", col("context").alias("gram"), uniform_prob
    )
    for order, ngrams in enumerate(reversed(ngram_levels), 1):
        order_contexts = contexts.where(col("order") == order)
        probabilities = (
            ngrams.selectExpr(
                "*",
                "substring(gram, 2) AS shorter",
                f"left(gram, {order - 1}) AS context",
            )
            .join(
                probabilities.withColumnRenamed("gram", "shorter"), ["model", "shorter"]
            )
            .join(
                order_contexts.select("model", "lang", "context", "backoff"),
                ["model", "lang", "context"],
                "left",
            )
            .join(
                order_contexts.select("model", "lang", inline("grams")),
                ["model", "lang", "gram"],
                "left",
            )
            .selectExpr(
                "model",
                "lang",
                "gram",
                "coalesce(double(share), 0) + coalesce(double(backoff), 1) * p AS p",
            )
        )
    return (
        rare_ngrams.join(
            checkpoint_and_release_shuffles(probabilities), ["model", "gram"]
        )
        .groupBy("model", "digest", "lang")
        .agg(expr("sum(-n * log2(p)) AS bits"))
        .groupBy("model", "digest")
        .agg(expr("sort_array(collect_list(struct(lang, bits))).bits AS rare_bits"))
    )


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Return the count ``n`` per ``model``, ``lang`` and ``gram``, excluding each model's held-out fold."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                batch.select(["lang", "fold"])
                .to_pandas()
                .groupby(["lang", "fold"])
                .indices
            )
            for (lang, fold), row_indices in groups.items():
                for chunk in iter_ngram_chunks(batch["text"].take(row_indices), order):
                    labels = [
                        pa.repeat(value, len(chunk.distinct))
                        for value in (lang, int(fold))
                    ]
                    columns = [
                        *labels,
                        ngrams_to_strings(chunk.distinct),
                        np.bincount(chunk.sequence),
                    ]
                    yield pa.record_batch(columns, ["lang", "fold", "gram", "n"])

    model_counts = (
        expr(f"struct({model_id} AS model, sum(if(fold = {model_id}, 0, n)) AS n)")
        for model_id in MODEL_IDS
    )
    return (
        examples.mapInArrow(
            count_partition, "lang STRING, fold BIGINT, gram STRING, n BIGINT"
        )
        .groupBy("lang", "gram")
        .agg(array(*model_counts).alias("seen"))
        .select("lang", "gram", inline("seen"))
        .where("n > 0")
    )


def _estimate_models(
    ngram_counts: DataFrame, config: TrainingConfig
) -> dict[int, LanguageIdentifier]:
    """Fit Kneser-Ney models and return uncalibrated identifiers keyed by model id.

    Lower-order n-grams use continuation counts: the number of distinct preceding characters.
    """
    key_cols = ["model", "lang"]
    ngram_counts = checkpoint_and_release_shuffles(ngram_counts)
    suffixes = array(
        *(substring("gram", start, config.order) for start in range(1, config.order))
    )
    distinct_suffixes = ngram_counts.select(
        *key_cols, explode(suffixes).alias("longer")
    ).distinct()
    continuations = distinct_suffixes.groupBy(
        *key_cols, expr("substring(longer, 2) AS gram")
    ).agg(count("*").alias("n"))
    counts = checkpoint_and_release_shuffles(
        ngram_counts.unionByName(continuations).withColumn("order", length("gram"))
    )

    # Ney's estimate n1 / (n1 + 2 n2), smoothed to stay strictly between 0 and 1 when n1 and n2 are small.
    discount = expr(
        "(count_if(n = 1) + 1) / (count_if(n = 1) + 2 * count_if(n = 2) + 2) AS discount"
    )
    discounts = lookup_table(counts.groupBy(*key_cols, "order").agg(discount))
    contexts = checkpoint_and_release_shuffles(
        counts.groupBy(*key_cols, "order", expr("left(gram, order - 1) AS context"))
        .agg(F.sum("n").alias("total"), collect_list(struct("gram", "n")).alias("seen"))
        .join(discounts, [*key_cols, "order"])
        .selectExpr(
            *key_cols,
            "order",
            "context",
            "float(size(seen) * discount / total) AS backoff",
            "transform(seen, one -> struct(one.gram AS gram, float((one.n - discount) / total) AS share)) AS grams",
        )
    )
    unigrams = contexts.where("order = 1").select(*key_cols, inline("grams"))
    model_metadata = (
        unigrams.groupBy("model")
        .agg(size(collect_set("gram")) + 1, collect_set("lang"))
        .collect()
    )
    fits_in_broadcast = (
        counts.where(col("model") == FINAL_MODEL_ID).count() <= config.max_grams
    )
    top_contexts = (
        contexts
        if fits_in_broadcast
        else checkpoint_and_release_shuffles(
            _select_top_contexts(contexts, ngram_counts, config)
        )
    )

    identifiers = dict.fromkeys(
        MODEL_IDS, LanguageIdentifier(CharacterModels(config.order, 1, [], [], []))
    )
    for model_id, alphabet_size, languages in model_metadata:
        tables = _load_lookup_tables(
            top_contexts.where(col("model") == model_id).toArrow(),
            sorted(languages),
            config.order,
        )
        models = CharacterModels(
            config.order, alphabet_size, sorted(languages), *tables, fits_in_broadcast
        )
        identifiers[model_id] = LanguageIdentifier(
            models, contexts=None if fits_in_broadcast else contexts
        )
    return identifiers


def _select_top_contexts(
    contexts: DataFrame, ngram_counts: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Select the most frequent contexts across all languages, keeping at most ``max_grams`` n-grams per model.

    A context is never more frequent than its suffixes, so its back-off contexts are always selected too.
    """
    is_final = col("model") == FINAL_MODEL_ID
    order = config.order
    context_suffixes = array(
        *(substring("gram", start, order - start) for start in range(1, order + 1))
    )
    context_counts = ngram_counts.where(is_final).select(
        explode(context_suffixes).alias("context"), "n"
    )
    context_counts = checkpoint_and_release_shuffles(
        context_counts.groupBy("context").agg(F.sum("n").alias("n"))
    )
    ngrams = (
        contexts.where(is_final)
        .join(context_counts, "context")
        .select("n", explode("grams"))
    )
    cutoff = frequency_cutoff(ngrams, "n", config.max_grams)
    return contexts.join(context_counts.where(col("n") > cutoff), "context", "semi")


def _load_lookup_tables(
    contexts: pa.Table, languages: list[str], order: int
) -> tuple[list[SortedTable], list[SortedTable]]:
    discounted_probs, backoffs = [], []
    for language in languages:
        lang_contexts = contexts.filter(pc.field("lang") == language)
        ngrams, values = pc.list_flatten(lang_contexts["grams"]).flatten()
        discounted_probs.append(
            SortedTable.of(ngrams.to_pylist(), values.to_numpy(), order)
        )
        backoffs.append(
            SortedTable.of(
                lang_contexts["context"].to_pylist(),
                lang_contexts["backoff"].to_numpy(),
                order,
            )
        )
    return discounted_probs, backoffs


def _score_original_and_reversed(
    examples: DataFrame, identifiers: Mapping[int, LanguageIdentifier]
) -> DataFrame:
    """Return ``lang``, ``text_hash`` and the entropy of each text (``genuine``) or its reversal (``decoy``).

    Entropies are rounded to 0.01 bits so that exact percentiles need only a small histogram.
    """
    variants = posexplode(array("text", reverse("text"))).alias("backwards", "reading")
    samples = examples.select(
        "model", "lang", xxhash64("text").alias("text_hash"), variants
    )
    original_entropy, reversed_entropy = (
        when(col("backwards") == is_reversed, F.round("verdict.entropy", 2))
        for is_reversed in (0, 1)
    )
    scored = _with_predictions(samples, col("reading"), identifiers)
    return scored.select(
        "lang",
        "text_hash",
        original_entropy.alias("genuine"),
        reversed_entropy.alias("decoy"),
    )


def _calibrate_entropy_limits(
    examples: DataFrame,
    fold_identifiers: Mapping[int, LanguageIdentifier],
    false_rejection_rate: float,
) -> dict[str, float]:
    """Calibrate entropy thresholds by cross-validation for languages with enough held-out texts.

    A held-out text counts only if its fold's model was trained on that language.
    """
    languages_by_fold = array(
        *(
            lit(list(fold_identifiers[fold].models.languages)).cast("array<string>")
            for fold in range(NUM_FOLDS)
        )
    )
    held_out = examples.where(
        array_contains(languages_by_fold[col("fold")], col("lang"))
    ).withColumnRenamed("fold", "model")
    scored = checkpoint_and_release_shuffles(
        _score_original_and_reversed(held_out, fold_identifiers)
    )
    sample_sizes = (
        scored.dropna(subset="genuine")
        .groupBy("lang")
        .agg(count_distinct("text_hash").alias("texts"))
    )
    midpoint = (median("genuine") + median("decoy")) / 2
    outlier_bound = F.round(avg("genuine") + 4 * stddev("genuine"), 2)
    limit = greatest(
        midpoint, outlier_bound, percentile("genuine", 1 - false_rejection_rate) + 0.005
    )
    lang_stats = (
        scored.groupBy("lang")
        .agg(limit.alias("limit"), median("decoy").alias("decoy"))
        .join(sample_sizes, "lang")
    )
    return {
        row.lang: (
            min(row.limit, row.decoy)
            if row.texts < SMALL_SAMPLE_THRESHOLD
            else row.limit
        )
        for row in lang_stats.where(col("texts") >= MIN_HELD_OUT).collect()
    }


def _fallback_entropy_limits(
    examples: DataFrame, final_identifier: LanguageIdentifier
) -> dict[str, float]:
    """Compute in-sample entropy thresholds for languages with too few texts to cross-validate."""
    scored = _score_original_and_reversed(
        examples.withColumn("model", lit(FINAL_MODEL_ID)),
        {FINAL_MODEL_ID: final_identifier},
    )
    limit = greatest(
        (median("genuine") + median("decoy")) / 2, F.max("genuine") + 0.005
    )
    return dict(scored.groupBy("lang").agg(limit).collect())
