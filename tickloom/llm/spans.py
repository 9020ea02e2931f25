"""Find, merge and replace text spans using Spark built-in functions.

A span is a struct of zero-based offsets: ``start`` (inclusive) and ``end`` (exclusive).
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tickloom.llm.arrays import indexes, let, prefix_scan, runs

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def find_match_spans(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = F.length
) -> Column:
    """Return the leftmost non-overlapping matches as spans with their ``value``. ``pattern`` must not match "".

    Spark does not expose match offsets, so they are computed as a prefix sum of match and gap lengths.
    ``length_fn`` returns the length of a substring; by default it counts code points.
    """

    def locate_matches(values: Column) -> Column:
        def compute_offset_deltas(gaps: Column) -> Column:
            return transform(
                values, lambda value, i: length_fn(gaps[i]) + length_fn(value)
            )

        def to_match_span(value: Column, end: Column) -> Column:
            return struct(
                (end - length_fn(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            )

        ends = prefix_scan(
            let(split(text, pattern), compute_offset_deltas), operator.add
        )
        return when(size(values) > 0, zip_with(values, ends, to_match_span)).otherwise(
            array()
        )

    return let(regexp_extract_all(text, pattern, 0), locate_matches)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent ``spans`` and return them in sorted order."""

    def merge_sorted(sorted_spans: Column) -> Column:
        def merge_groups(max_ends: Column) -> Column:
            groups = runs(
                size(sorted_spans), lambda i: sorted_spans[i].start > max_ends[i - 1]
            )
            return transform(
                groups,
                lambda run: span(
                    sorted_spans[run.first].start, max_ends[run.first + run.size - 1]
                ),
            )

        return let(prefix_scan(sorted_spans.end, greatest), merge_groups)

    return let(
        sort_array(transform(spans, lambda s: span(s.start, s.end))), merge_sorted
    )


def gaps_between(merged: Column, length: Column) -> Column:
    """Return the gaps in ``[0, length)`` before, between and after merged spans. The first and last may be empty."""

    def get_gap(i: Column) -> Column:
        return span(
            coalesce(get(merged, i - 1).end, lit(0)),
            coalesce(get(merged, i).start, length),
        )

    return transform(indexes(size(merged) + 1), get_gap)


def encode_utf32(text: Column) -> Column:
    """Encode text at four bytes per code point so ``substring_utf32`` can slice it without scanning from the start."""
    return encode(text, "UTF-32")


def substring_utf32(encoded: Column, start: Column, end: Column) -> Column:
    """Return code points ``[start, end)`` of a text encoded with ``encode_utf32``."""
    return decode(
        concat(
            lit(_BYTE_ORDER_MARK), substring(encoded, start * 4 + 1, (end - start) * 4)
        ),
        "UTF-32",
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Merge ``spans`` and replace each resulting span of ``text`` with ``replacement(span)``."""

    def replace_merged(merged: Column) -> Column:
        def build_parts(encoded: Column) -> Column:
            def build_part(gap: Column, next_span: Column) -> Column:
                return concat_ws(
                    "",
                    substring_utf32(encoded, gap.start, gap.end),
                    when(next_span.isNotNull(), replacement(next_span)),
                )

            return zip_with(gaps_between(merged, F.length(text)), merged, build_part)

        return array_join(let(encode_utf32(text), build_parts), "")

    return when(size(spans) > 0, let(merge_spans(spans), replace_merged)).otherwise(
        text
    )
