import random
from collections import Counter

from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    sha256,
    generate_fuzz_texts,
    split_on_whitespace,
    write_corpus,
)
from tests.rows import collect_sorted
from tickloom.llm import queries, repeated_passages
from tickloom.llm.phrase_kernels import PassageAutomaton
from tickloom.llm.repeated_passages import remove_repeated_passages


def reference_retained_words(
    texts: list[str | None], ngram_size: int
) -> list[list[str]]:
    words_by_doc = [split_on_whitespace(text) for text in texts]
    ngrams_by_doc = [
        [
            " ".join(words[i : i + ngram_size])
            for i in range(len(words) - ngram_size + 1)
        ]
        for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    retained = []
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        removed_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(ngram_size)
        }
        retained.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return retained


def test_substring_dedup_matches_brute_force_reference(spark, tmp_path):
    rng = random.Random(1)
    long_doc_words = generate_text(5, 60_000).split()
    texts = [
        generate_text(1, 100),
        "la " * 35,
        "lo " * 36,
        "tick tock " * 30,
        f"{generate_text(2, 40)} x {generate_text(2, 40)}",
    ]
    texts += [
        generate_text(3, 34),
        generate_text(3, 34),
        generate_text(4, 35),
        generate_text(4, 35).replace(" ", "\n"),
        generate_text(4, 35).upper(),
    ]
    texts += [
        " ".join(long_doc_words[35_000:45_000]),
        f"{'y' * 300_000} {generate_text(6, 40)}",
        f"{'y' * 300_000} {generate_text(6, 36)}",
    ]
    texts += [
        " ".join(f"https://example.com/{page}" for page in pages)
        for pages in (range(90), range(50, 140))
    ]
    for i in range(120):
        start = rng.randint(0, 300)
        excerpt = " ".join(long_doc_words[start : start + rng.randint(30, 90)])
        texts.append(
            f"{generate_text(100 + i, rng.randint(0, 60))} {excerpt} {generate_text(300 + i, rng.randint(0, 60))}"
        )
    rows = make_edge_case_rows(texts)
    expected = [
        (
            row[0],
            len(split_on_whitespace(row[1])),
            len(split_on_whitespace(row[1])) - len(retained),
            sha256(" ".join(retained)),
        )
        for row, retained in zip(
            rows, reference_retained_words([row[1] for row in rows], 35)
        )
    ]
    assert collect_sorted(
        queries.substring_dedup(spark, write_corpus(tmp_path, rows))
    ) == sort_rows(expected)


def test_finds_overlapping_repeats_with_many_shards_and_lanes(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MIN_LANE_WORDS", 50)
    monkeypatch.setattr(repeated_passages, "LANE_FACTOR", 1)
    texts = generate_fuzz_texts(2, ["a ", "b\n", "ab ", "ba  "], 150, 60)
    cleaned = remove_repeated_passages(
        documents(spark, enumerate(texts)), window=7, shard_words=100
    )
    assert [
        split_on_whitespace(text)
        for _, text in collect_sorted(cleaned, "doc_id", "text")
    ] == reference_retained_words(texts, 7)


def test_preserves_line_breaks_in_remaining_text(spark):
    texts = [
        "Title\n\nall rights reserved here\nBody  text",
        "all rights reserved",
        " untouched\n",
    ]
    cleaned = remove_repeated_passages(documents(spark, enumerate(texts)), window=3)
    assert collect_sorted(cleaned, "doc_id", "text") == [
        (0, "Title\n\nhere\nBody  text"),
        (1, ""),
        (2, " untouched\n"),
    ]


def test_automaton_matches_whole_words_and_merges_overlapping_spans():
    automaton = PassageAutomaton([b"b c", b"a b c d", b"d e", b"x"])
    assert automaton.covered(b"a b c d e q ab c xx x") == [(0, 5), (9, 10)]
