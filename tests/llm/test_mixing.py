from collections import Counter

import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
    write_corpus,
)
from tests.rows import collect_sorted, frame, collect_dicts
from tickloom.llm import queries
from tickloom.llm.mixing import (
    MixtureConfig,
    mix_documents,
    plan_mixture,
    assign_cyclic_weights,
)

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sources if s not in capped
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in sources
            if s not in capped and words_per_weight * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, words_per_weight * weights[source])
                for source in sources
            }
        capped |= newly_capped


def test_sources_reach_their_capped_targets(spark, tmp_path):
    rows = make_edge_case_rows(generate_text(i, 20 + 7 * i) for i in range(150))
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(split_on_whitespace(text))
    targets = reference_targets(sizes)
    sampled_words = Counter()
    report = collect_dicts(queries.source_mixture(spark, write_corpus(tmp_path, rows)))
    assert Counter((row["doc_id"], row["size"]) for row in report) == Counter(
        (r[0], len(split_on_whitespace(r[1]))) for r in rows
    )
    for row in report:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert sampled_words == pytest.approx(targets, rel=0.01, abs=1)
    assert (
        0
        < sum(targets[source] == 3 * size for source, size in sizes.items())
        < len(sizes)
    )


def test_source_smaller_than_half_a_block_reaches_its_target(spark):
    large_docs = spark.range(800).selectExpr(
        "id AS doc_id", "repeat('a ', 10001) AS text", "string(id % 2) AS source"
    )
    docs = large_docs.union(spark.sql("SELECT 800L, 'word', 'tiny'"))
    mixture = plan_mixture(docs, assign_cyclic_weights(docs, [5, 2, 1]))
    source_totals = collect_sorted(
        mixture.documents.groupBy("source", "target").sum("taken")
    )
    assert mixture.block_words == 8 and source_totals[-1] == ("tiny", 3, 3)
    assert all(abs(taken - target) < 1 for _, target, taken in source_totals)
    assert sum(taken for *_, taken in source_totals) == 800 * 10001 + 1


def test_shard_quotas_match_sequential_sainte_lague_allocation(spark):
    weights = {"a": 7.0, "b": 3.0, "c": 3.0, "d": 1.1}
    docs = documents(
        spark, [(i, generate_text(i, 25), None, "abcde"[i % 5]) for i in range(100)]
    )
    mixture = plan_mixture(
        docs,
        frame(spark, WEIGHTS_SCHEMA, weights.items()),
        MixtureConfig(block_words=10, shard_blocks=16),
    )
    allocated_blocks, quotas = Counter(), Counter()
    for block_index in range(250):
        next_source = max(
            weights,
            key=lambda source: weights[source] / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[next_source] += 1
        quotas[block_index // 16, next_source] += 1
    assert collect_sorted(mixture.quotas) == sorted(
        (*key, blocks) for key, blocks in quotas.items()
    )
    assert collect_sorted(mixture.slices.groupBy("seat").sum("words")) == [
        (block_index, 10) for block_index in range(250)
    ]


def test_mixture_matches_plan_and_depends_on_seed_not_partitioning(spark):
    texts = {i: generate_text(i, 10 + i % 7).replace(" ", " \n", 2) for i in range(60)}
    rows = [
        (i, text, "en", "rare" if i < 10 else "common", len(text))
        for i, text in texts.items()
    ]
    docs = documents(spark, rows + rows[:1])
    weights = frame(spark, WEIGHTS_SCHEMA, [("rare", 2.0), ("common", 3.0)])
    mixed = collect_sorted(
        mix_documents(docs, weights), "doc_id", "epoch", "taken", "text", "n_chars"
    )
    for doc_id, _, taken, text, n_chars in mixed:
        assert (
            text == texts[doc_id]
            and 0 < taken <= len(split_on_whitespace(text))
            and n_chars == len(text)
        )
    assert {epoch for doc_id, epoch, *_ in mixed if doc_id < 10} == {0, 1, 2}

    def sum_words_by_document(pairs) -> Counter:
        return sum((Counter({doc_id: taken}) for doc_id, taken in pairs), Counter())

    def count_planned_words(df, seed: int) -> Counter:
        return sum_words_by_document(
            collect_sorted(
                plan_mixture(df, weights, MixtureConfig(seed=seed)).documents,
                "doc_id",
                "taken",
            )
        )

    sampled_words = sum_words_by_document(
        (doc_id, taken) for doc_id, _, taken, *_ in mixed
    )
    assert (
        sampled_words
        == count_planned_words(docs.repartition(3), MixtureConfig.seed)
        != count_planned_words(docs, 7)
    )


def test_document_at_quota_boundary_is_not_truncated(spark):
    heavy_text = generate_text(1, 100)
    light_text = generate_text(2, 100)
    docs = documents(
        spark,
        [
            (1, heavy_text, "en", "heavy", len(heavy_text)),
            (2, light_text, "en", "light", len(light_text)),
        ],
    )
    mixed = collect_sorted(
        mix_documents(docs, assign_cyclic_weights(docs, [3, 1])),
        "doc_id",
        "epoch",
        "taken",
        "text",
        "n_chars",
    )
    assert mixed == [
        (1, 0, 100, heavy_text, len(heavy_text)),
        (1, 1, 50, heavy_text, len(heavy_text)),
        (2, 0, 50, light_text, len(light_text)),
    ]


def test_mixing_shuffles_texts_only_once(spark, capsys):
    docs = documents(spark, [(i, "a b c", "en", f"s{i % 2}") for i in range(6)])
    mix_documents(docs, assign_cyclic_weights(docs, [1])).explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange hashpartitioning(" in line
    ]
    assert shuffles and not any("cast(doc" in line for line in shuffles)
