"""Incremental secret scanning in the JVM that never scans the same content twice with the same rule.

Each text is identified by its SHA-256 (the *blob*), and each rule by a hash of its definition (the *version*). A
ledger records which versions have scanned which blobs and the offsets of their findings; it never stores secret
values. A run scans only the missing pairs and joins the findings back to every row with that blob, so duplicates,
unchanged files and old revisions cost one hash each, and editing a rule reruns only that rule.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    inline,
    length,
    lit,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from tickloom.llm.documents import select_keyed_texts, pack_rows, result_key, with_text
from tickloom.llm.regexes import regex_literal
from tickloom.llm.spans import find_match_spans, replace_spans
from tickloom.session import checkpoint, lookup_table, new_working_dir
from tickloom.sources.tables import AppendTable

LEDGER_SCHEMA = "blob BINARY, versions ARRAY<BIGINT>, findings ARRAY<STRUCT<start INT, end INT, kind STRING, version BIGINT>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost non-overlapping matches of ``pattern``.

    Matches whose capture ``group`` is shorter than ``min_length`` are dropped. Texts without ``keyword`` are skipped.
    """

    kind: str
    keyword: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )


_ASSIGNMENT_PATTERN = r"""(?i)(?=[psta])(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([a-z0-9+/_.=-]+)"""

GENERIC_RULES = (
    SecretRule("assign", "", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", "AKIA", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "", "[0-9a-f]{24,}"),
)

# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        "-----BEGIN",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s++[A-Za-z0-9+/=]{16,}+)*+",
    ),
    SecretRule("github", "_", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("gitlab", "glpat-", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack", "xox", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", "k_live_", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", "AIza", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", ".eyJ", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_login", "://", r"(?<=://)[^\s:/@]++:[^\s/@]{3,}+(?=@)"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def open_ledger(spark: SparkSession, path: str) -> AppendTable:
    """Open the ledger, which has one row per blob scan with the rule ``versions`` that ran and their ``findings``."""
    return AppendTable(spark, path, LEDGER_SCHEMA)


def scan_secrets(
    docs: DataFrame, ledger_path: str | None = None, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Update the ledger and return ``doc_id``, ``text_hash``, ``blob`` and ``spans`` for every row.

    Spans have a ``kind`` and code point offsets ``start`` and ``end``. They are sorted by start, then by rule order,
    and spans from different rules may overlap. Rows that share an id are revisions, and each gets its own result.
    Null and empty texts map to one blob with no findings. Without ``ledger_path``, the ledger is temporary to this run.
    """
    spark = docs.sparkSession
    ledger = open_ledger(spark, ledger_path or new_working_dir(spark, "secret-ledger"))
    versions = array(*(lit(rule.version).cast("long") for rule in rules))
    texts = select_keyed_texts(docs)
    doc_blobs = checkpoint(texts.select("doc", _blob_hash()))

    pending = checkpoint(_find_pending_blobs(doc_blobs, ledger.read(), versions))
    if n_pending := pending.count():
        # Broadcast only small increments; an initial scan shuffles the texts once.
        build_side = (
            lookup_table(pending)
            if 10 * n_pending <= doc_blobs.count()
            else pending.hint("shuffle_hash")
        )
        ledger.append(
            _scan(texts.join(build_side, "doc"), rules, versions).dropDuplicates(
                ["blob"]
            )
        )

    findings = ledger.read().select("blob", inline("findings"))
    active_findings = findings.withColumn(
        "rule", array_position(versions, col("version"))
    ).filter("rule > 0")
    sorted_spans = sort_array(collect_set(struct("start", "rule", "end", "kind")))
    spans_by_blob = active_findings.groupBy("blob").agg(
        transform(sorted_spans, lambda span: span.dropFields("rule")).alias("spans")
    )
    joined = doc_blobs.join(checkpoint(spans_by_blob), "blob", "left")
    return joined.select("doc.*", "blob", coalesce("spans", array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace every secret in ``docs`` with ``marker``. Texts without secrets, including nulls, are unchanged."""
    secret_spans = (
        scan_secrets(docs, ledger_path, rules)
        .filter("size(spans) > 0")
        .select(result_key(), "spans")
        .distinct()
    )
    joined = pack_rows(docs).join(lookup_table(secret_spans), "doc", "left")
    return with_text(
        joined, replace_spans(col("row.text"), col("spans"), lambda _: lit(marker))
    ).select("row.*")


def _blob_hash() -> Column:
    return unhex(sha2("text", 256)).alias("blob")


def _find_pending_blobs(
    doc_blobs: DataFrame, scans: DataFrame, versions: Column
) -> DataFrame:
    """Return one ``doc`` for each blob not yet scanned by every rule, with a per-rule pending flag in ``unseen``."""
    scanned_versions = scans.groupBy("blob").agg(
        flatten(collect_list("versions")).alias("seen")
    )
    blobs = (
        doc_blobs.groupBy("blob")
        .agg(F.min("doc").alias("doc"))
        .join(scanned_versions, "blob", "left")
    )
    needs_scan = transform(
        versions, lambda version: ~array_contains("seen", version).eqNullSafe(True)
    )
    return blobs.select("doc", needs_scan.alias("unseen")).filter(
        array_contains("unseen", True)
    )


def _scan(
    pending: DataFrame, rules: Sequence[SecretRule], versions: Column
) -> DataFrame:
    text, needs_scan = col("text"), col("unseen")
    findings = (
        when(
            needs_scan[i] & text.contains(rule.keyword), _apply_rule(text, rule)
        ).otherwise(array())
        for i, rule in enumerate(rules)
    )
    applied_versions = F.filter(versions, lambda _, i: needs_scan[i])
    return pending.select(
        _blob_hash(),
        applied_versions.alias("versions"),
        concat(*findings).alias("findings"),
    )


def _apply_rule(text: Column, rule: SecretRule) -> Column:
    def meets_min_length(match: Column) -> Column:
        secret = (
            regexp_extract(match.value, rule.pattern, rule.group)
            if rule.group
            else match.value
        )
        return length(secret) >= rule.min_length

    def to_finding(match: Column) -> Column:
        rule_fields = lit(rule.kind).alias("kind"), lit(rule.version).cast(
            "long"
        ).alias("version")
        return struct(match.start.alias("start"), match.end.alias("end"), *rule_fields)

    return transform(
        F.filter(find_match_spans(text, regex_literal(rule.pattern)), meets_min_length),
        to_finding,
    )
