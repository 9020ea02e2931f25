"""Tests for secret scanning and redaction. All credentials are fake."""

import re
from dataclasses import replace

from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    sha256,
    generate_fuzz_texts,
    write_corpus,
)
from tests.rows import collect_sorted
from tickloom.llm import queries
from tickloom.llm.secret_scan import (
    FORMAT_RULES,
    SecretRule,
    open_ledger,
    redact_secrets,
    scan_secrets,
)

TEXT_FRAGMENTS = "password|PassWd|secret|Token|api_key|APIKEY|to\u212aen|\"|'|=|:|abc|0123456789ab|AKIA|ABCDEFG8|😀| ".split(
    "|"
)
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def plain_report(doc_id: int | None, text: str | None) -> tuple:
    findings = sorted(
        (match.start(), i, kind, match.end())
        for i, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in findings
    )
    return (
        doc_id,
        *(serialized_spans.count(kind) for kind in REFERENCE_RULES),
        sha256(serialized_spans),
        serialized_spans,
    )


def test_findings_match_reference_regex_search(spark, tmp_path):
    boundary_cases = [f"AKIA{'1' * n}" for n in (15, 16, 24)] + [
        "f" * 23,
        "f" * 24,
        "token=12345",
        "token=123456",
    ]
    rows = make_edge_case_rows(
        [
            f"é token = '{'ab' * 20}' " * 2000,
            *boundary_cases,
            *generate_fuzz_texts(9, TEXT_FRAGMENTS, 2000),
        ]
    )
    report_df = queries.secret_scan(spark, write_corpus(tmp_path, rows))
    assert collect_sorted(report_df) == sort_rows(
        plain_report(*row[:2]) for row in rows
    )


def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, tmp_path):
    pin_rule = SecretRule("pin", "", "pin[0-9]{4}")
    key_rule = SecretRule("key", "key", "key[a-z]+")
    ledger = open_ledger(spark, str(tmp_path))
    initial_rows = [(1, "pin1234"), (2, "pin1234"), (3, "keyab pin123")]

    def scan(rows: list[tuple], *rules: SecretRule) -> list[tuple]:
        return collect_sorted(
            scan_secrets(documents(spark, rows), str(tmp_path), rules),
            "doc_id",
            "spans.kind",
        )

    def get_last_batch_rule_counts() -> list[tuple]:
        return collect_sorted(
            ledger.read_batch(ledger.last_version()), "size(versions)"
        )

    assert scan(initial_rows, pin_rule, key_rule) == [
        (1, ["pin"]),
        (2, ["pin"]),
        (3, ["key"]),
    ]
    assert get_last_batch_rule_counts() == [(2,), (2,)]
    assert (
        scan([(4, "pin1234")], pin_rule, key_rule) == [(4, ["pin"])]
        and ledger.last_version() == 1
    )
    assert scan([*initial_rows, (1, "removed")], pin_rule, key_rule)[:2] == [
        (1, []),
        (1, ["pin"]),
    ]
    assert get_last_batch_rule_counts() == [(2,)]
    assert scan(
        initial_rows, replace(pin_rule, pattern=r"pin[0-9]{3}\b"), key_rule
    ) == [(1, []), (2, []), (3, ["key", "pin"])]
    assert get_last_batch_rule_counts() == [(1,), (1,)]


def test_each_credential_format_is_recognized_and_redacted(spark):
    fake_secrets = {
        "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{'Z' * 64}\n{'Z' * 20}==",
        "github": f"ghp_{'x' * 36}",
        "gitlab": f"glpat-{'x' * 20}",
        "slack": f"xoxb-{'x' * 12}",
        "stripe": f"sk_live_{'x' * 24}",
        "google": f"AIza{'x' * 35}",
        "jwt": f"eyJ{'x' * 9}.eyJ{'x' * 9}.{'x' * 9}",
        "url_login": "user:madeup",
    }
    assert list(fake_secrets) == [rule.kind for rule in FORMAT_RULES]
    docs_df = documents(
        spark,
        [
            (i, f"😀 x://{secret}@host")
            for i, secret in enumerate(fake_secrets.values())
        ],
    )
    assert collect_sorted(scan_secrets(docs_df), "doc_id", "spans.kind") == [
        (i, [kind]) for i, kind in enumerate(fake_secrets)
    ]
    assert set(
        collect_sorted(redact_secrets(docs_df, marker="*"), "text", "n_chars")
    ) == {("😀 x://*@host", 12)}


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark):
    secret = f"token={'ab' * 12}"
    docs_df = documents(
        spark,
        [(1, f"{secret}\ufeff é {secret}"), (2, None), (3, "clean", "en", "s", 99)],
    )
    redacted_df = redact_secrets(docs_df, marker="#")
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted(redacted_df, "doc_id", "text", "n_chars") == [
        (1, "#\ufeff é #", 6),
        (2, None, None),
        (3, "clean", 99),
    ]
