import random

import pytest

from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    split_normalized_words,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    sha256,
    generate_fuzz_texts,
    write_corpus,
)
from tests.rows import collect_sorted, frame
from tickloom.llm import contamination, queries
from tickloom.llm.contamination import (
    drop_contaminated,
    find_contamination,
    bloom_filter_fingerprints,
    winnow,
)
from tickloom.session import lookup_table


def reference_report(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    report = []
    for doc_id, text, *_ in rows:
        words = split_normalized_words(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        digest = sha256(",".join(sorted(map(str, item_ids))))
        report.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return sort_rows(report)


def test_finds_all_shared_ngrams_for_any_item_length(spark, tmp_path):
    rng = random.Random(5)
    items = [
        (length, generate_text(1000 + length, length, "de"))
        for length in [*range(1, 16), 40, 100]
    ]
    items += [
        items[-1],
        (101, items[-1][1]),
        (None, generate_text(3, 20, "es")),
        (102, None),
        (103, "?!"),
        (104, "a " * 20),
    ]
    items += [
        (200 + i, text + "b a " * 6)
        for i, text in enumerate(generate_fuzz_texts(6, ["a ", "b "], 10, 60))
    ]
    texts = generate_fuzz_texts(7, ["a ", "B, "], 60, 200)
    for i in range(400):
        words = split_normalized_words(rng.choice(items)[1])
        start = rng.choice([0, 0, rng.randint(0, len(words))])
        excerpt = rng.choice([" ", ",\n"]).join(
            words[start : start + rng.randint(11, 30)]
        )
        texts.append(
            f"{generate_text(i, rng.randint(0, 20))} {excerpt.capitalize()} {generate_text(-i, rng.choice([0, 300]))}"
        )
    rows = make_edge_case_rows(texts)
    report = queries.benchmark_contamination(spark, write_corpus(tmp_path, rows, items))
    assert collect_sorted(report) == reference_report(rows, items)


def test_five_percent_threshold_applies_when_benchmark_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(
        contamination, "lookup_table", lambda df: lookup_table(df, max_rows=0)
    )
    item = generate_text(1, 13, "de")
    docs = documents(
        spark,
        [
            (1, f"{generate_text(2, 247)} {item}"),
            (2, f"{item} {generate_text(2, 248)}"),
            (3, None),
        ],
    )
    benchmark = frame(spark, BENCHMARK_SCHEMA, [(9, item)])
    assert collect_sorted(
        find_contamination(docs, benchmark),
        "doc_id",
        "spans.start",
        "item_ids",
        "contaminated",
    ) == [
        (1, [247], [9], True),
        (2, [0], [9], False),
        (3, [], [], False),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and collect_sorted(
        clean_docs, "doc_id"
    ) == [(2,), (3,)]


@pytest.mark.parametrize(
    ("slots", "most_strays"), [(1 << 20, 5), (1 << 10, 1_500), (1, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_load(spark, slots, most_strays):
    hash_exprs = ", ".join(f"xxhash64(id, {i})" for i in range(7))
    fingerprints = spark.range(105_000).selectExpr(
        "id", f"least({hash_exprs}) AS fingerprint"
    )
    candidates = bloom_filter_fingerprints(
        fingerprints, fingerprints.filter("id < 5000"), slots
    )
    [(true_positives, false_positives)] = collect_sorted(
        candidates, "count_if(id < 5000)", "count_if(id >= 5000)"
    )
    assert (
        candidates.columns == fingerprints.columns
        and true_positives == 5_000
        and false_positives <= most_strays
    )


def test_winnowing_keeps_about_a_quarter_of_the_hashes(spark):
    fingerprints = winnow(
        frame(spark, "words ARRAY<STRING>", [(generate_text(1, 4000).split(),)]), [13]
    )
    assert 900 < fingerprints.count() < 1100
