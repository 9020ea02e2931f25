"""Tests for PII detection. All addresses and numbers are synthetic."""

import re

from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    sha256,
    generate_fuzz_texts,
    write_corpus,
)
from tests.rows import collect_sorted, collect_dicts
from tickloom.llm import queries
from tickloom.llm.personal_data import BootstrapConfig, find_personal_data

TEXT_FRAGMENTS = [
    *"a@b.co x.y+z@mail-1.example.org @ . . - _ % + ( ) 1 25 256 007 10.0.0.1 1.2.3 é 😀 \ufeff word".split(),
    *[
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "378282246310005",
        "+1 (555) 010-2233",
        "+49",
        " ",
        " ",
        "\n",
    ],
]


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_report(doc_id: int | None, text: str | None) -> tuple:
    text = text if text and re.search("[@0-9]", text) else ""
    spans_by_kind = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
    ]
    return (
        doc_id,
        *map(len, spans_by_kind),
        sha256(",".join(span for spans in spans_by_kind for span in spans)),
    )


def collect_discovered_identifiers(
    spark, texts: list[str], config: BootstrapConfig = BootstrapConfig()
) -> list[tuple[str, str]]:
    rows = collect_dicts(find_personal_data(documents(spark, enumerate(texts)), config))
    spans = (
        (texts[row["doc_id"]], span)
        for row in rows
        for span in row["spans"]
        if not span["seed"]
    )
    return sorted(
        (span["kind"], text[span["start"] : span["end"]]) for text, span in spans
    )


def test_seed_detections_match_reference_search(spark, tmp_path):
    stress_texts = [
        "1 " * 30_000,
        "a@b" + ".c" * 30_000,
        "é a@b.co 10.0.0.1 " * 3000,
        "a@b.co_x@d.ef",
    ]
    rows = make_edge_case_rows(
        generate_fuzz_texts(2, TEXT_FRAGMENTS, 1500) + stress_texts
    )
    report = queries.personal_data(spark, write_corpus(tmp_path, rows))
    actual = collect_sorted(
        report, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )
    assert [row[:-1] for row in actual] == sort_rows(
        plain_report(*row[:2]) for row in rows
    )
    assert all(row[-1].count(":") >= 2 * sum(row[1:5]) for row in actual)


def test_bootstrapping_discovers_new_formats_and_patterns_across_passes(spark):
    local_numbers = [f"555-01{i:02}" for i in range(12)]
    texts = [f"Please call me on +1 202 555 {i:04}" for i in range(80)]
    texts += [
        f"Please call me on {number}\nOur fax: {number}" for number in local_numbers
    ]
    texts += [f"Write to user{i}@example.com today" for i in range(20)] + [
        "Write to jo[at]example.com today"
    ]
    texts += ["Our fax: 555-0999", "Order 555-7777 has shipped", "é😀 555-0100"]
    first_pass = sorted(
        [
            ("email", "jo[at]example.com"),
            *(("phone", n) for n in [*local_numbers, *local_numbers, local_numbers[0]]),
        ]
    )
    assert (
        collect_discovered_identifiers(spark, texts, BootstrapConfig(passes=1))
        == first_pass
    )
    assert collect_discovered_identifiers(spark, texts) == [
        *first_pass,
        ("phone", "555-0999"),
    ]


def test_patterns_are_not_learned_from_duplicates_or_ambiguous_contexts(spark):
    texts = ["ring +1 202 555 0100"] * 50 + ["ring 555-0199", "see 555-0198"]
    texts += [
        f"see {value}"
        for i in range(20)
        for value in (f"10.0.0.{i}", f"user{i}@example.com")
    ]
    assert collect_discovered_identifiers(spark, texts) == []
