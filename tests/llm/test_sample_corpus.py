"""Compare the reports on the sample corpus with the reference implementations in the other test modules."""

import pyarrow.parquet as pq
import pytest

from tests.llm import test_contamination, test_personal_data, test_secret_scan
from tests.llm.corpus import sort_rows, sha256
from tests.llm.test_repeated_passages import reference_retained_words
from tests.llm.test_simhash import reference_components, reference_fingerprint
from tests.llm.test_token_counts import make_reference_counter
from tests.rows import collect_sorted
from tickloom.llm import queries
from tickloom.llm.__main__ import main
from tickloom.sources.inputs import table_path


def read(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return sort_rows(
        zip(
            *pq.read_table(table_path(data_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def rows(sample_dir) -> list[tuple]:
    return read(sample_dir, "documents", "doc_id", "text")


def test_cli_token_counts_match_reference(spark, sample_dir, rows, tmp_path):
    main(["token_counts", sample_dir, "--output", f"{tmp_path}/report"], spark)
    reference_count = make_reference_counter(queries.TOKENIZER_FILE)
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert collect_sorted(report_df, "doc_id", "n_tokens") == [
        (doc_id, reference_count(text)) for doc_id, text in rows
    ]


def test_personal_data_matches_reference_without_spurious_context_matches(
    spark, sample_dir, rows
):
    actual = collect_sorted(queries.personal_data(spark, sample_dir))
    assert [row[:-1] for row in actual] == [
        test_personal_data.plain_report(*row) for row in rows
    ]
    assert all(sha256(spans) == digest for *_, digest, spans in actual)


def test_secret_scan_matches_reference(spark, sample_dir, rows):
    assert collect_sorted(queries.secret_scan(spark, sample_dir)) == [
        test_secret_scan.plain_report(*row) for row in rows
    ]


def test_contamination_report_matches_reference(spark, sample_dir, rows):
    expected = test_contamination.reference_report(
        rows, read(sample_dir, "benchmark", "item_id", "text")
    )
    assert (
        collect_sorted(queries.benchmark_contamination(spark, sample_dir)) == expected
    )


def test_simhash_groups_match_reference(spark, sample_dir, rows):
    components = reference_components(
        [reference_fingerprint(text) for _, text in rows], 4
    )
    expected = [
        (doc_id, rows[component][0]) for (doc_id, _), component in zip(rows, components)
    ]
    assert (
        collect_sorted(
            queries.simhash_groups(spark, sample_dir), "doc_id", "component_id"
        )
        == expected
    )


def test_substring_dedup_matches_reference(spark, sample_dir, rows):
    doc_ids, texts = zip(*rows)
    expected = [
        (doc_id, sha256(" ".join(words)))
        for doc_id, words in zip(doc_ids, reference_retained_words(texts, 35))
    ]
    assert (
        collect_sorted(
            queries.substring_dedup(spark, sample_dir), "doc_id", "kept_sha256"
        )
        == expected
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(read(sample_dir, "documents", "doc_id", "lang"))
    held_out = collect_sorted(
        queries.language_id(spark, sample_dir).filter("held_out"),
        "doc_id",
        "lang_pred",
        "rejected",
    )
    assert sum(
        labels[doc_id] == lang and not rejected for doc_id, lang, rejected in held_out
    ) > 0.99 * len(held_out)
