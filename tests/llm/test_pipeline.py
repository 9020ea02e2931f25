import pytest

import corpus_pipeline
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, write_corpus
from tests.rows import collect_sorted
from tickloom.llm import queries


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    item, secret = generate_text(1, 40), "token=abcdef123"  # Synthetic credential
    injected_texts = {
        10: "12 34 ...",
        11: generate_text(2, 3000),
        12: f"{generate_text(2, 3000)} the",
        13: f"{generate_text(3, 60)} {item}",
    }
    injected_texts |= {
        14: f"{generate_text(4, 200)} {secret}",
        15: generate_text(15, 80, "fi"),
    }
    rows = make_edge_case_rows(generate_text(100 + i, 80) for i in range(80)) + [
        (i, text, None, "s0") for i, text in injected_texts.items()
    ]
    data_dir = write_corpus(tmp_path, rows, [(1, item)])

    docs = queries.read_corpus_table(spark, data_dir)
    schema, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        outputs[name] = docs = spark.read.parquet(f"{data_dir}/{name}")
    *filtered, mixed = outputs.values()
    assert all(output.dtypes == schema for output in filtered)

    ids_by_stage = [
        [row[0] for row in rows],
        *([row[0] for row in collect_sorted(output, "doc_id")] for output in filtered),
    ]
    dropped_ids = [
        set(before) - set(after)
        for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [{1, 2, 3, 4, 6, 10, 15}, {12}, {13}, set()]
    assert [ids.count(100) for ids in ids_by_stage] == [2, 2, 1, 1, 1] and ids_by_stage[
        -1
    ].count(7) == 2
    changed_rows = set(collect_sorted(outputs["secret_scan"], "doc_id", "text")) - {
        row[:2] for row in rows
    }
    assert changed_rows == {(14, injected_texts[14].replace(secret, "[REDACTED]"))}
    word_count_expr = "sum(size(split(text, ' ')))"
    assert collect_sorted(mixed, "sum(taken)") == collect_sorted(
        outputs["secret_scan"], word_count_expr
    )
    assert set(collect_sorted(mixed, "doc_id", "text")) <= set(
        collect_sorted(outputs["secret_scan"], "doc_id", "text")
    )
    partial_doc_sources = collect_sorted(
        mixed.filter("taken != size(split(text, ' '))"), "source"
    )
    assert len(partial_doc_sources) == len(set(partial_doc_sources))


def test_language_stage_trains_on_all_labelled_rows(spark, tmp_path):
    common_docs = documents(
        spark, [(i, generate_text(i, 60), "en") for i in range(100)]
    )
    rare_docs = documents(
        spark, [(i, generate_text(i, 60, "fi"), "fi") for i in range(100, 130)]
    ).filter(queries.is_held_out())
    docs = common_docs.union(rare_docs)
    result = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert rare_docs.count() > 0 and collect_sorted(result, "doc_id") == collect_sorted(
        docs, "doc_id"
    )


def test_downstream_stages_handle_unfiltered_input(spark, tmp_path):
    data_dir = write_corpus(tmp_path, make_edge_case_rows([generate_text(1, 80)]))
    docs = queries.read_corpus_table(spark, data_dir)
    outputs = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.PIPELINE_STAGES[1:]
    )
    blank_doc_ids = [
        collect_sorted(output.filter("doc_id IN (1, 2, 3)"), "doc_id")
        for output in outputs
    ]
    assert blank_doc_ids == [[(1,)], [(1,), (2,), (3,)], [(1,), (2,), (3,)], []]


@pytest.mark.parametrize("report", [*queries.REPORTS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, report):
    assert report(spark, write_corpus(tmp_path)).collect() == []
