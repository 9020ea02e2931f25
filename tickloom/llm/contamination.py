"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003), run entirely in the JVM.

The *fingerprint* of a word window is the minimum hash of its k-grams. Identical windows have identical
fingerprints, and adjacent windows usually share one, so a text yields about one fingerprint per four words with
no false negatives. Documents are joined to benchmark items on fingerprint, and each candidate match is expanded
to its surrounding windows, which are compared exactly. Hash collisions affect only performance.

Before the join, a fixed-size Bloom filter drops nearly all fingerprints that are absent from the benchmark. If the
benchmark is too large to broadcast, only candidate passages are shuffled rather than the whole corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tickloom.functions.planning import with_pushdown_barrier
from tickloom.llm.arrays import indexes, let, total
from tickloom.llm.documents import (
    NORMALISED_WORD_PATTERN,
    extract_normalised_words,
    select_keyed_texts,
    pack_rows,
    text_or_empty,
)
from tickloom.llm.regexes import regex_literal
from tickloom.llm.spans import merge_spans, span
from tickloom.session import checkpoint, lookup_table

WINDOW_WORDS = 13
MIN_PERCENT = 5
# Maximum number of 64-bit Bloom filter slots. The false positive rate is about 1% at five million fingerprints.
FILTER_SLOTS = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: float = MIN_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words``, ``spans``, ``n_hit``, ``item_ids`` and ``contaminated`` per row.

    ``benchmark`` must have ``item_id`` and ``text``. Each item is split into sliding windows of ``window``
    normalised words; a shorter item is a single window, and an item with no words has none. ``spans`` are the
    document's word ranges that match any such window, and ``n_hit`` is the number of matched words. A document is
    contaminated if at least ``min_percent`` percent of its words match; a document with no words never is. Items
    with a null id count towards matches but are omitted from ``item_ids``, and duplicate items are listed once.
    """
    word_counts = select_keyed_texts(docs).select(
        "doc",
        regexp_count("text", regex_literal(NORMALISED_WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
    )
    overlaps = _find_overlaps(docs, benchmark, window, min_percent)
    return word_counts.join(overlaps, "doc", "left").select(
        "doc.*",
        "n_words",
        coalesce("spans", array()).alias("spans"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: float = MIN_PERCENT,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags as contaminated."""
    contaminated = (
        _find_overlaps(docs, benchmark, window, min_percent)
        .filter("contaminated")
        .select("doc")
    )
    return (
        pack_rows(docs)
        .join(lookup_table(contaminated), "doc", "left_anti")
        .select("row.*")
    )


def winnow(texts: DataFrame, guarantee_thresholds: Sequence[int]) -> DataFrame:
    """Return one row per fingerprint of the ``words`` column, for each window length in ``guarantee_thresholds``.

    Adds ``guarantee``, ``fingerprint``, and the start (``first``) and ``size`` of a run of consecutive windows.
    Every window belongs to a run with the same fingerprint. A new run starts wherever the minimum hash enters or
    leaves the sliding window.
    """

    def build_ngram_struct(threshold: int) -> Column:
        ngram_size = (threshold + 1) // 2
        size_cols = lit(threshold).alias("guarantee"), lit(
            threshold - ngram_size + 1
        ).alias("size")
        return struct(*size_cols, _hash_ngrams(col("words"), ngram_size).alias("grams"))

    return (
        texts.select("*", inline(array(*map(build_ngram_struct, guarantee_thresholds))))
        .select("*", posexplode_outer("grams").alias("first", "gram"))
        .filter("first + size <= size(grams)")
        .withColumn("fingerprint", expr("array_min(slice(grams, first + 1, size))"))
        .filter(
            "first = 0 OR least(get(grams, first - 1), get(grams, first + size - 1)) <= fingerprint"
        )
        .drop("grams", "gram")
    )


def _hash_ngrams(words: Column, ngram_size: int) -> Column:
    """Hash each n-gram of ``ngram_size`` words by recursively combining the hashes of its two halves."""
    if ngram_size == 1:
        return transform(words, lambda word: xxhash64(word))
    half_size = (ngram_size + 1) // 2

    def combine_halves(halves: Column) -> Column:
        count = greatest(size(halves) - (ngram_size - half_size), lit(0))
        return zip_with(
            F.slice(halves, 1, count),
            F.slice(halves, ngram_size - half_size + 1, count),
            hash_pair,
        )

    def hash_pair(left: Column, right: Column) -> Column:
        return xxhash64(left, right)

    return (
        combine_halves(words)
        if half_size == 1
        else let(_hash_ngrams(words, half_size), combine_halves)
    )


def bloom_filter_fingerprints(
    probe_df: DataFrame, build_df: DataFrame, num_slots: int = FILTER_SLOTS
) -> DataFrame:
    """Keep the rows of ``probe_df`` whose ``fingerprint`` is in ``build_df``, plus a few false positives.

    ``probe_df`` is not shuffled. Each fingerprint sets four bits in one slot. Their positions come from the
    fingerprint's middle bits, because the high bits of a minimum hash are biased.
    """
    slot = pmod("fingerprint", lit(num_slots))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(fingerprint, {bit}) & 63))"
            for bit in (28, 34, 40, 46)
        )
    )
    bloom_filter = build_df.groupBy(slot.alias("slot")).agg(
        bit_or(bitmask).alias("marks")
    )
    might_contain = (slot == col("slot")) & (
        bitmask.bitwiseAND(col("marks")) == bitmask
    )
    return probe_df.join(broadcast(bloom_filter), might_contain).drop("slot", "marks")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, min_percent: float
) -> DataFrame:
    """Return overlap statistics for documents that share at least one window with the benchmark."""
    items = checkpoint(_prepare_benchmark_items(benchmark, window))
    thresholds = sorted(
        row.needed for row in items.select("needed").distinct().collect()
    ) or [window]

    item_fingerprints = checkpoint(
        _with_context(winnow(items, thresholds).filter("guarantee = needed"), window)
    )
    fingerprint_lookup = lookup_table(
        item_fingerprints.select("fingerprint", "length").distinct()
    )
    item_windows = lookup_table(
        _expand_hits_to_windows(item_fingerprints, ["item_id"])
        .select("window", "item_id")
        .distinct()
    )

    texts = select_keyed_texts(docs).select(
        "doc",
        with_pushdown_barrier(extract_normalised_words(col("text"))).alias("words"),
    )
    candidates = _with_context(
        bloom_filter_fingerprints(winnow(texts, thresholds), item_fingerprints), window
    )
    matches = _expand_hits_to_windows(
        candidates.join(fingerprint_lookup, "fingerprint"), ["doc", "n_words"]
    ).join(item_windows, "window")

    matched_spans = collect_set(span(col("start"), col("start") + col("length")))
    return (
        matches.groupBy("doc", "n_words")
        .agg(
            matched_spans.alias("places"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("spans", merge_spans(col("places")))
        .withColumn("n_hit", total(transform("spans", lambda hit: hit.end - hit.start)))
        .withColumn(
            "contaminated",
            col("n_hit") * 100 >= col("n_words").cast("long") * min_percent,
        )
        .drop("places", "n_words")
    )


def _prepare_benchmark_items(benchmark: DataFrame, window: int) -> DataFrame:
    """Tokenise benchmark items and add their window ``length`` and required guarantee threshold (``needed``).

    Short items round their length down to a power of two, so each document is winnowed at most a few times.
    """
    return (
        benchmark.select(
            "item_id",
            with_pushdown_barrier(extract_normalised_words(text_or_empty())).alias(
                "words"
            ),
        )
        .filter("size(words) > 0")
        .withColumn("length", least(size("words"), lit(window)))
        .withColumn(
            "needed",
            expr(
                f"if(length = {window}, length, shiftleft(1, length(bin(length)) - 1))"
            ),
        )
    )


def _with_context(fingerprints: DataFrame, window: int) -> DataFrame:
    """Replace ``words`` with the word count (``n_words``) and the fingerprint's context words (``around``)."""
    context_words = F.slice("words", col("first") + 1, col("size") + window - 1)
    return fingerprints.withColumns(
        {"n_words": size("words"), "around": context_words}
    ).drop("words")


def _expand_hits_to_windows(hits: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode each hit's run into windows of ``length`` words, with their ``start`` offset and text."""
    count = least("size", size("around") - col("length") + 1)
    windows = transform(
        indexes(count),
        lambda i: array_join(F.slice("around", i + 1, col("length")), " "),
    )
    exploded = hits.select(
        *keep_cols, "length", "first", posexplode(windows).alias("offset", "window")
    )
    return exploded.select(
        *keep_cols, "length", "window", (col("first") + col("offset")).alias("start")
    )
