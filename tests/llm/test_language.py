import math
import random
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    generate_fuzz_texts,
    write_corpus,
)
from tests.rows import collect_sorted, collect_dicts
from tickloom.llm import queries
from tickloom.llm.language import (
    TrainingConfig,
    drop_unidentified,
    identify_languages,
    train_language_identifier,
)

TRAINING_LANGUAGES = ("de", "en", "es")
TRAINING_EXAMPLES = [
    (
        i,
        generate_text(i, 30 + i % 50, TRAINING_LANGUAGES[i % 3]),
        TRAINING_LANGUAGES[i % 3],
    )
    for i in range(1000, 1240)
]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_language_identifier(documents(spark, TRAINING_EXAMPLES))


def grams(text: str) -> list[str]:
    padded = f"^^ {text} "
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def reference_entropy(
    training_texts: list[str], text: str, alphabet_size: int
) -> float:
    """Compute the cross-entropy of ``text`` using textbook interpolated Kneser-Ney smoothing."""
    counts = {
        4: Counter(
            ngram for training_text in training_texts for ngram in grams(training_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / alphabet_size
        table = counts[len(ngram)]
        context_counts = [n for other, n in table.items() if other[:-1] == ngram[:-1]]
        count_of_counts = Counter(table.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        lower_order_prob = probability(ngram[1:])
        mass = (
            max(table[ngram] - discount, 0)
            + discount * len(context_counts) * lower_order_prob
        )
        return mass / sum(context_counts) if context_counts else lower_order_prob

    return -sum(math.log2(probability(ngram)) for ngram in grams(text)) / len(
        grams(text)
    )


def test_cross_entropies_match_reference_kneser_ney_for_any_chunk_size(identifier):
    text = f"{generate_text(1, 8, 'de')} {generate_text(2, 4)} xyzzy ж"
    models = identifier.models
    training_sets = (
        [row[1] for row in TRAINING_EXAMPLES if row[2] == lang]
        for lang in TRAINING_LANGUAGES
    )
    expected = [
        reference_entropy(training_texts, text, models.alphabet)
        for training_texts in training_sets
    ]
    text_variants = pa.array([text, f" 12 {text.upper().replace(' ', ', ')}!"])
    for chunk_chars in (7, 10_000):
        assert models.cross_entropies(text_variants, chunk_chars) == pytest.approx(
            np.array([expected] * 2), rel=1e-5
        )


def test_pruned_model_respects_size_limit_and_probabilities_sum_to_one(spark):
    models = train_language_identifier(
        documents(spark, TRAINING_EXAMPLES), TrainingConfig(order=3, max_grams=900)
    ).models
    assert 100 < sum(len(table.hashes) for table in models.shares) <= 900
    characters = sorted(set("".join(row[1] for row in TRAINING_EXAMPLES))) + ["ж"]
    for context in ("th", "ch", "zq"):
        code_points = np.array(
            [list(map(ord, context + character)) for character in characters], np.uint32
        )
        for probs in models.probabilities(code_points):
            assert probs.sum() + (models.alphabet - len(characters)) * probs[
                -1
            ] == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("max_grams", [10, 900])
def test_models_too_large_to_broadcast_give_same_predictions(
    spark, identifier, max_grams
):
    distributed_identifier = train_language_identifier(
        documents(spark, TRAINING_EXAMPLES), TrainingConfig(max_grams=max_grams)
    )
    assert distributed_identifier.models.alphabet == identifier.models.alphabet
    assert distributed_identifier.limits == pytest.approx(identifier.limits)
    assert (
        sum(len(table.hashes) for table in distributed_identifier.models.shares)
        <= max_grams
    )
    # The gibberish is synthetic test data.
    texts = [generate_text(1, 40, lang) for lang in (*TRAINING_LANGUAGES, "fi")] + [
        "xyzzy жж qqq " * 3,
        "12",
        "",
        None,
    ]
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (9, texts[0])])
    columns = ("doc_id", "lang_pred", "rejected", "entropy", "score")
    actual, expected = (
        collect_sorted(identify_languages(docs, classifier), *columns)
        for classifier in (distributed_identifier, identifier)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], abs=1e-9) for row in expected
    ]
    assert collect_sorted(
        drop_unidentified(docs, distributed_identifier), "doc_id"
    ) == [(0,), (0,), (1,), (2,), (9,)]


def test_accepts_training_languages_and_rejects_others(spark, identifier):
    known_cases = [
        (generate_text(i, 40, lang), lang, False)
        for lang in TRAINING_LANGUAGES
        for i in range(30)
    ]
    unknown_texts = [generate_text(i, 40, "fi") for i in range(10)] + [
        text * 5 + "qxz" for text in generate_fuzz_texts(1, "abcdefghijklm ", 10)
    ]
    non_alphabetic_texts = [None, "", "12 ½ _ ... \u0301"]
    texts = [text for text, _, _ in known_cases] + unknown_texts + non_alphabetic_texts
    result = identify_languages(documents(spark, enumerate(texts)), identifier)
    predictions = [
        row[1:]
        for row in collect_sorted(result, "doc_id", "lang_pred", "rejected", "score")
    ]
    assert [row[:2] for row in predictions[:90]] == [row[1:] for row in known_cases]
    assert all(
        lang in TRAINING_LANGUAGES and rejected and 0 < score <= 1
        for lang, rejected, score in predictions[90:110]
    )
    assert predictions[110:] == [("und", True, 0.0)] * 3


@pytest.mark.parametrize(("distinct", "copies"), [(1, 40), (2, 1), (4, 1)])
def test_rejects_gibberish_when_trained_with_rare_label(spark, distinct, copies):
    rare_rows = [(i, generate_text(i, 6, "fi"), "fi") for i in range(distinct)]
    identifier = train_language_identifier(
        documents(spark, TRAINING_EXAMPLES + rare_rows * copies)
    )
    # Synthetic text made of random letters.
    gibberish = [
        (i, "".join(random.Random(i).choices(string.ascii_lowercase + "    ", k=300)))
        for i in range(50, 150)
    ]
    result = identify_languages(documents(spark, rare_rows + gibberish), identifier)
    assert collect_sorted(result.filter("NOT rejected"), "doc_id", "lang_pred") == [
        (i, "fi") for i in range(distinct)
    ]
    assert all(
        math.isfinite(identifier.limits[lang]) for lang in (*TRAINING_LANGUAGES, "fi")
    )


def test_rejection_thresholds_are_calibrated_on_all_folds(spark):
    docs = documents(spark, TRAINING_EXAMPLES).filter("pmod(xxhash64(text), 10) > 0")
    # A deliberately mislabelled synthetic text. Its language does not appear in the other folds.
    mislabelled = documents(spark, [(1, generate_text(1, 40, "fi"), "en")]).filter(
        "pmod(xxhash64(text), 10) > 0"
    )
    held_out_entropy = (
        train_language_identifier(docs)
        .judge(pa.array([mislabelled.first().text]))[0]["entropy"]
        .as_py()
    )
    thresholds = train_language_identifier(
        docs.union(mislabelled), TrainingConfig(false_rejections=0)
    ).limits
    assert sorted(thresholds) == list(TRAINING_LANGUAGES) and thresholds[
        "en"
    ] == pytest.approx(held_out_entropy, rel=0.05)


def test_held_out_documents_are_excluded_from_training_and_predicted_correctly(
    spark, tmp_path
):
    true_labels = {
        doc_id: lang
        for doc_id, _, lang in TRAINING_EXAMPLES
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    rows = [
        (doc_id, text, "leak" if doc_id in true_labels else lang)
        for doc_id, text, lang in TRAINING_EXAMPLES
    ]
    report = collect_dicts(
        queries.language_id(
            spark,
            write_corpus(tmp_path, rows + make_edge_case_rows([generate_text(1, 9)])),
        )
    )
    assert {
        row["doc_id"]: row["lang_pred"]
        for row in report
        if row["held_out"] and row["doc_id"] >= 1000
    } == true_labels
    assert sorted(
        row["doc_id"] for row in report if row["lang_pred"] not in TRAINING_LANGUAGES
    ) == [1, 2, 3]
    assert len(report) == len(rows) + 12 and all(
        0 <= row["score"] <= 1 for row in report
    )


def test_without_labels_predicts_undetermined_and_rejects_only_non_alphabetic_text(
    spark,
):
    docs = documents(spark, [(1, "some text", None), (2, "123", "en")])
    result = identify_languages(docs, train_language_identifier(docs))
    assert collect_sorted(result, "doc_id", "lang_pred", "rejected") == [
        (1, "und", False),
        (2, "und", True),
    ]
