"""Rule-based licence detection in a single pass over the texts, without a shuffle.

Texts are tokenised into normalised words, so line breaks, comment markers and punctuation are ignored. A rule's
pattern is evaluated only if the text contains the rule's keyword. Nested matches are dropped: "GNU General
Public License" within an LGPL notice is not reported separately. Partial overlaps are resolved in favour of the
stronger rule.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tickloom.functions.planning import with_pushdown_barrier
from tickloom.llm.arrays import let, prefix_scan
from tickloom.llm.documents import extract_normalised_words, select_keyed_texts
from tickloom.llm.license_rules import MAX_MATCH_LENGTH, RULES, LicenseRule
from tickloom.llm.spans import find_match_spans

_RULES_SCHEMA = "ARRAY<STRUCT<rule INT, label STRING, keyword STRING, pattern STRING, strength DOUBLE>>"


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words`` and the licence ``matches`` and ``detections`` for every row.

    ``matches`` holds all rule matches, and ``detections`` those left after overlap resolution. Both are sorted arrays
    of structs with ``start`` and ``end`` (word offsets), ``rule`` (index in ``rules``), ``label`` and ``strength``.
    Ties in strength go to the earlier rule. Rows are processed independently; a null or empty text has no words
    and no matches.
    """
    return (
        select_keyed_texts(docs)
        .select(
            "doc",
            with_pushdown_barrier(extract_normalised_words(col("text"))).alias("words"),
        )
        .select(
            "doc",
            size("words").cast("long").alias("n_words"),
            with_pushdown_barrier(_find_rule_matches(rules)).alias("matches"),
        )
        .select(
            "doc.*",
            "n_words",
            "matches",
            let(_drop_nested_matches(col("matches")), _resolve_overlaps).alias(
                "detections"
            ),
        )
    )


def _find_rule_matches(rules: Sequence[LicenseRule]) -> Column:
    """Return all matches in the ``words`` column, sorted by start, then longest first, then by priority."""
    words = col("words")
    entries = [
        vars(rule) | {"rule": i, "pattern": f" (?:{rule.pattern})(?![^ ])"}
        for i, rule in enumerate(rules)
    ]
    rules_array = from_json(lit(json.dumps(entries)), _RULES_SCHEMA)
    keywords = split(lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")

    def apply_candidate_rules(found_keywords: Column) -> Column:
        candidate_rules = F.filter(
            rules_array, lambda rule: array_contains(found_keywords, rule.keyword)
        )
        line = concat(lit(" "), array_join(words, " "))
        matches = let(
            line,
            lambda text: flatten(
                transform(candidate_rules, lambda rule: _apply_rule(rule, text))
            ),
        )
        return when(size(found_keywords) > 0, _sort_matches(matches)).otherwise(array())

    return let(array_intersect(words, keywords), apply_candidate_rules)


def _apply_rule(rule: Column, line: Column) -> Column:
    """Return the matches of ``rule`` in ``line``, which must have a space before each word."""

    def count_words(segment: Column) -> Column:
        return octet_length(segment) - octet_length(replace(segment, lit(" ")))

    def to_match_struct(span: Column) -> Column:
        rule_fields = (rule[name].alias(name) for name in ("rule", "label", "strength"))
        return struct(span.start.alias("start"), span.end.alias("end"), *rule_fields)

    return transform(find_match_spans(line, rule.pattern, count_words), to_match_struct)


def _priority(match: Column) -> Column:
    """Return the priority sort key of a match. Lower values take precedence."""
    return struct((-match.strength).alias("weakness"), match.rule.alias("rule"))


def _sort_matches(matches: Column) -> Column:
    keyed = transform(
        matches, lambda m: struct(m.start, -m.end, _priority(m), m.alias("match"))
    )
    return sort_array(keyed).match


def _drop_nested_matches(sorted_matches: Column) -> Column:
    """Drop matches contained in another match. For identical spans, keep the highest-priority match."""

    def keep_outermost(running_max_end: Column) -> Column:
        return F.filter(
            sorted_matches,
            lambda match, i: match.end > coalesce(get(running_max_end, i - 1), lit(0)),
        )

    return let(prefix_scan(sorted_matches.end, greatest), keep_outermost)


def _resolve_overlaps(outermost: Column) -> Column:
    """Drop matches that overlap a higher-priority match.

    Start offsets are distinct and sorted, so only nearby array elements need to be compared.
    """

    def should_keep(match: Column, i: Column) -> Column:
        def suppresses_match(j: Column) -> Column:
            other = outermost[j]
            return (
                (other.start < match.end)
                & (match.start < other.end)
                & (_priority(other) < _priority(match))
            )

        nearby_indexes = sequence(
            greatest(i - MAX_MATCH_LENGTH, lit(0)),
            least(i + MAX_MATCH_LENGTH, size(outermost) - 1),
        )
        return ~exists(nearby_indexes, suppresses_match)

    return F.filter(outermost, should_keep)
