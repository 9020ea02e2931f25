import re

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    split_normalized_words,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_fuzz_texts,
    write_corpus,
)
from tests.rows import collect_sorted, collect_dicts
from tickloom.llm import queries
from tickloom.llm.license_rules import (
    FAMILY_RULES,
    MAX_MATCH_LENGTH,
    RULES,
    LicenseRule,
)
from tickloom.llm.licenses import scan_licenses

TEXT_FRAGMENTS = [
    *[
        "GNU ",
        "General Public ",
        "Lesser ",
        "License",
        "license ",
        "Apache ",
        "MIT\n",
        "CC-BY",
        "cc by ",
        "-NC",
        "-SA",
    ],
    *[
        "Licensed under the ",
        ", Version 2.0 ",
        " v3 ",
        "SPDX-License-Identifier: ",
        "é",
        "\u2028",
        "# ",
        " ",
        " ",
    ],
]


def reference_matches(text: str | None, rules) -> list[tuple[int, int, int]]:
    """Return the start, end and rule index of every match, without using the keyword prefilter."""
    normalized = "".join(f" {word}" for word in split_normalized_words(text))
    return [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            i,
        )
        for i, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?![^ ])", normalized)
    ]


def reference_detections(text: str) -> list[tuple[int, int, int]]:
    def has_priority(a, b) -> bool:
        return (-RULES[a[2]].strength, a[2]) < (-RULES[b[2]].strength, b[2])

    def contains(a, b) -> bool:
        return a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or has_priority(a, b))

    matches = reference_matches(text, RULES)
    outermost = [
        match
        for match in matches
        if not any(contains(other, match) for other in matches)
    ]
    return sorted(
        m
        for m in outermost
        if not any(
            o[0] < m[1] and m[0] < o[1] and has_priority(o, m) for o in outermost
        )
    )


def test_license_family_matches_agree_with_reference_search(spark, tmp_path):
    rows = make_edge_case_rows(
        generate_fuzz_texts(3, TEXT_FRAGMENTS, 400) + ["cc by " * 5000]
    )
    expected = []
    for doc_id, text, *_ in rows:
        matches = reference_matches(text, FAMILY_RULES)
        starts = [start for start, _, _ in matches] or [None]
        labels = ",".join(
            sorted({FAMILY_RULES[rule_index].label for _, _, rule_index in matches})
        )
        expected.append(
            (
                doc_id,
                len(split_normalized_words(text)),
                len(matches),
                min(starts),
                max(starts),
                labels,
            )
        )
    actual = collect_sorted(queries.license_scan(spark, write_corpus(tmp_path, rows)))
    assert [row[:6] for row in actual] == sort_rows(expected)
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 < score <= 1 if labels else score == 0


def test_detections_match_brute_force_reference(spark):
    texts = generate_fuzz_texts(4, TEXT_FRAGMENTS, 400)
    for row in collect_dicts(scan_licenses(documents(spark, enumerate(texts)))):
        actual = [
            (match["start"], match["end"], match["rule"]) for match in row["detections"]
        ]
        assert actual == reference_detections(texts[row["doc_id"]])


def test_well_known_notices_get_their_most_specific_label(spark):
    notices = {
        'Licensed under the Apache License, Version 2.0 (the "License");': [
            "apache-2.0"
        ],
        "// SPDX-License-Identifier: GPL-2.0-only": ["gpl-2.0"],
        "Photo: CC BY-NC-SA 4.0. Text: all rights reserved.": [
            "cc-by-nc-sa",
            "proprietary",
        ],
        " * GNU General Public License as published by\n * the Free Software Foundation; either version 3": [
            "gpl-3.0"
        ],
        "the Lesser GNU General Public License": ["lgpl"],
        "Sie kam mit dem Apache nach Hause.": [],
    }
    scanned = scan_licenses(documents(spark, enumerate(notices)))
    assert collect_sorted(scanned, "doc_id", "detections.label") == list(
        enumerate(notices.values())
    )


def test_partial_overlaps_are_resolved_by_strength_then_rule_order(spark):
    rules = [
        LicenseRule("weak", "b", "a b", 0.5),
        LicenseRule("strong", "b", "b c", 0.9),
        LicenseRule("later", "d", "c d", 0.9),
    ]
    scanned = scan_licenses(
        documents(spark, enumerate(["a b c", "b c d", "a b x c d"])), rules
    )
    assert collect_sorted(scanned, "doc_id", "detections.label") == [
        (0, ["strong"]),
        (1, ["strong"]),
        (2, ["weak", "later"]),
    ]


def test_rule_matches_contain_keyword_and_respect_max_length():
    assert len(RULES) == len({rule.pattern for rule in RULES}) > 200
    for rule in RULES:

        @settings(
            max_examples=6,
            database=None,
            deadline=None,
            derandomize=True,
            phases=[Phase.generate],
        )
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def check_match(match):
            assert (
                rule.keyword in match.split() and len(match.split()) <= MAX_MATCH_LENGTH
            ), rule
            assert split_normalized_words(match) == match.split(" "), rule

        check_match()
