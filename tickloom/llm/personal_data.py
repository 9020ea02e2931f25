"""Personal data (PII) detection using format checks and bootstrapped context patterns.

E-mail addresses, IP addresses, card numbers and phone numbers that pass a format check are the *seeds*. Their
context words yield lexical patterns such as ``call me _``. Patterns and identifier-like strings form a bipartite
graph, over which confidence is propagated so that high-confidence patterns can label strings that no format check
accepts, such as a phone number without its country code. Everything runs in the JVM.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    exp,
    explode,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    rlike,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tickloom.functions.planning import with_pushdown_barrier
from tickloom.llm.arrays import let, total
from tickloom.llm.documents import document_key, select_keyed_texts
from tickloom.llm.regexes import regex_literal
from tickloom.llm.spans import (
    substring_utf32,
    find_match_spans,
    encode_utf32,
    replace_spans,
)
from tickloom.session import checkpoint
from tickloom.sources.tables import create_empty_df

CONTEXT_CHARS = 48
_MASK = "\ufffc"

# Seven or more digits with separators, or a handle: six or more characters with a digit, "_", "@" or "[".
IDENTIFIER_PATTERN = (
    r"(?<![\w.:@\[\]-])(?:[+(]?[0-9](?:[\x20()./-]{0,2}+[0-9]){6,}+(?![\w@]|:\w)"
    r"|(?=[A-Za-z.:-]*+[0-9_@\[])\w[\w.:@\[\]-]{4,}\w)"
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (i % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    passes_luhn = (
        total(transform(split(reverse(_extract_digits(value)), ""), luhn_term)) % 10
        == 0
    )
    return when(length(_extract_digits(value)).between(13, 19), passes_luhn).otherwise(
        False
    )


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class PiiFormat:
    """A seed format. Texts that do not match ``hint`` are skipped, and matches that fail ``check`` are dropped."""

    kind: str
    hint: str
    pattern: str
    check: Callable[[Column], Column] = isnotnull


# Look-behinds and possessive quantifiers do not affect the matches. They keep matching time linear and
# stack depth constant on long character runs.
PII_FORMATS = (
    PiiFormat(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    PiiFormat(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
    ),
    PiiFormat("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    PiiFormat("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)
PII_KINDS = tuple(pii_format.kind for pii_format in PII_FORMATS)


@dataclass(frozen=True)
class BootstrapConfig:
    """Scoring parameters for pattern bootstrapping.

    A pattern's confidence for a kind is the evidence for that kind divided by the sum of the evidence for all kinds,
    ``unknown_weight`` per unlabelled string, and ``prior``. Evidence counts distinct strings, so duplicate documents
    add none. By default, a pattern needs six seeds of a kind to label one unknown string in the same context.
    ``decay`` down-weights discovered strings relative to seeds, which limits semantic drift across ``passes``.
    """

    min_confidence: float = 0.7
    unknown_weight: float = 0.5
    prior: float = 2.0
    decay: float = 0.9
    passes: int = 3


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Detect personal data and return ``doc_id``, ``text_hash`` and ``spans`` for every row.

    A span has ``start`` and ``end`` in code points, ``kind``, ``seed`` and ``confidence`` (1 for a seed). Seeds of
    different kinds may overlap; discovered spans never overlap another span. A discovered string is reported at
    every occurrence. Null and empty texts have no spans, and duplicate rows get identical spans.
    """
    mentions = checkpoint(find_mentions(docs))
    seeds = mentions.filter("kind IS NOT NULL").withColumns(
        {"seed": lit(True), "confidence": lit(1.0)}
    )
    candidates = (
        mentions.filter("kind IS NULL").drop("kind").withColumn("seed", lit(False))
    )
    detections = seeds.unionByName(
        candidates.join(discover_identifiers(mentions, config), "value")
    )
    spans = sort_array(
        collect_set(struct("start", "end", "kind", "seed", "confidence"))
    )
    spans_by_doc = detections.groupBy("doc").agg(spans.alias("spans"))
    result = docs.select(document_key()).join(spans_by_doc, "doc", "left")
    return result.select("doc.*", coalesce("spans", array()).alias("spans"))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Find seeds and other identifier-like strings.

    Returns ``doc``, ``start``, ``end``, ``value``, ``kind`` and ``patterns``.
    ``kind`` is null unless the mention is a seed.
    """
    text, masked = col("text"), col("masked")
    seeds = concat(*(_seeds(text, pii_format) for pii_format in PII_FORMATS))
    masked_text = replace_spans(
        text, col("seeds"), lambda seed: repeat(lit(_MASK), seed.end - seed.start)
    )
    may_have_candidates = rlike(masked, regex_literal(r"[0-9_@\[]"))
    candidates = when(
        may_have_candidates, find_match_spans(masked, regex_literal(IDENTIFIER_PATTERN))
    ).otherwise(array())
    mentions = concat(
        "seeds",
        transform(candidates, lambda m: m.withField("kind", lit(None).cast("string"))),
    )

    def add_context_patterns(utf32_text: Column) -> Column:
        return transform(
            "mentions",
            lambda mention: mention.withField(
                "patterns", _extract_context_patterns(utf32_text, mention)
            ),
        )

    return (
        select_keyed_texts(docs)
        .select("doc", "text", with_pushdown_barrier(seeds).alias("seeds"))
        .select("doc", "seeds", with_pushdown_barrier(masked_text).alias("masked"))
        .select("doc", "masked", with_pushdown_barrier(mentions).alias("mentions"))
        .filter("size(mentions) > 0")
        .select("doc", inline(let(encode_utf32(masked), add_context_patterns)))
    )


def _seeds(text: Column, pii_format: PiiFormat) -> Column:
    valid_matches = F.filter(
        find_match_spans(text, regex_literal(pii_format.pattern)),
        lambda match: pii_format.check(match.value),
    )
    labelled = transform(
        valid_matches, lambda match: match.withField("kind", lit(pii_format.kind))
    )
    return when(rlike(text, regex_literal(pii_format.hint)), labelled).otherwise(
        array()
    )


def _extract_context_patterns(utf32_text: Column, mention: Column) -> Column:
    """Return a mention's lexical patterns: up to two context words on the same line, with ``_`` for the mention."""

    def extract_words(start: Column, end: Column, line_index: int) -> Column:
        same_line = substring_index(
            substring_utf32(utf32_text, greatest(start, lit(0)), end), "\n", line_index
        )
        return regexp_extract_all(
            lower(same_line), lit(rf"[\p{{L}}\p{{N}}]+|{_MASK}+"), 0
        )

    def build_patterns(context: Column) -> Column:
        (left1, left2), (right1, right2) = (
            [get(context[side], i) for i in (0, 1)] for side in (0, 1)
        )
        slot = lit("_")
        ngrams = [
            (left1, slot),
            (left2, left1, slot),
            (left1, slot, right1),
            (slot, right1, right2),
        ]
        valid_ngrams = F.filter(
            array(*(array(*ngram) for ngram in ngrams)), is_valid_ngram
        )
        return transform(valid_ngrams, lambda ngram: array_join(ngram, " "))

    def is_valid_ngram(ngram: Column) -> Column:
        return forall(ngram, lambda word: word.isNotNull() & ~word.startswith(_MASK))

    left_context = reverse(
        extract_words(mention.start - CONTEXT_CHARS, mention.start, -1)
    )
    return let(
        array(left_context, extract_words(mention.end, mention.end + CONTEXT_CHARS, 1)),
        build_patterns,
    )


def discover_identifiers(
    mentions: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``value``, ``kind`` and ``confidence`` for the strings labelled by high-confidence patterns.

    Patterns and strings are scored alternately until a pass finds nothing new, up to ``config.passes`` times.
    """
    pairs = mentions.select(explode("patterns").alias("pattern"), "value", "kind")
    edges = checkpoint(
        pairs.groupBy("pattern", "value").agg(F.min("kind").alias("seed_kind"))
    )
    discovered = create_empty_df(
        mentions.sparkSession, "value STRING, kind STRING, confidence DOUBLE"
    )
    count = 0
    for _ in range(config.passes):
        trusted_patterns = checkpoint(score_patterns(edges, discovered, config))
        discovered = checkpoint(_score_candidates(edges, trusted_patterns, config))
        count, previous_count = discovered.count(), count
        if count == previous_count:
            break
    return discovered


def score_patterns(
    edges: DataFrame, discovered: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return ``pattern``, ``kind`` and ``confidence`` for patterns that score at least ``config.min_confidence``."""
    labelled = edges.join(discovered, "value", "left").selectExpr(
        "pattern",
        "coalesce(seed_kind, kind) AS kind",
        "nvl2(seed_kind, 1D, coalesce(confidence, 0D)) AS weight",
    )
    denominator = (
        F.sum(col("weight") + (1 - col("weight")) * config.unknown_weight)
        + config.prior
    )
    scored = labelled.groupBy("pattern").agg(
        _top_kind(col("weight")), denominator.alias("doubt")
    )
    confidence = F.round(col("leading.evidence") / col("doubt"), 6).alias("confidence")
    return scored.select("pattern", "leading.kind", confidence).filter(
        col("confidence") >= config.min_confidence
    )


def _score_candidates(
    edges: DataFrame, trusted_patterns: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Label each candidate string with its most likely kind, combining pattern confidences with noisy-OR."""
    candidate_edges = edges.filter("seed_kind IS NULL").join(
        trusted_patterns, "pattern"
    )
    neg_log_error = -log(greatest(1 - col("confidence"), lit(1e-6)))
    confidence = F.round(config.decay * (1 - exp(-col("leading.evidence"))), 6).alias(
        "confidence"
    )
    return (
        candidate_edges.groupBy("value")
        .agg(_top_kind(neg_log_error))
        .select("value", "leading.kind", confidence)
    )


def _top_kind(weight: Column) -> Column:
    """Build the ``leading`` aggregate: the ``kind`` with the most ``evidence``. Ties go to the last alphabetically."""

    def sum_evidence(kind: str) -> Column:
        evidence = F.sum(when(col("kind") == kind, weight).otherwise(0.0))
        return struct(F.round(evidence, 9).alias("evidence"), lit(kind).alias("kind"))

    return greatest(*map(sum_evidence, PII_KINDS)).alias("leading")
