"""Remove passages that occur more than once in a corpus, using sharded Aho-Corasick automata.

1. *Find candidates.* A word window can repeat only if its anchor does, and a text has one anchor per ten words.
   Text covered by repeated anchors is extracted as bounded-length *segments* (column ``stretch``) and deduplicated.
2. *Confirm.* The windows in those segments are counted. Repeated windows that always occur consecutively are
   merged into one *passage*, so every repeated window belongs to exactly one passage.
3. *Locate.* Passages are hash-partitioned into shards, and each shard is compiled into an automaton. A segment is
   routed only to shards that hold a passage whose first window it contains. Sending every text to every shard
   would find no additional matches, and its cost would be quadratic in the corpus size.

To handle skew, counts are pre-aggregated and hot shards are replicated across salt buckets (column ``lane``), so
even a passage shared by a third of the corpus does not overload a task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    first,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tickloom.functions.planning import with_pushdown_barrier
from tickloom.llm.arrays import let, runs
from tickloom.llm.documents import RAW_WORD_PATTERN, select_keyed_texts
from tickloom.llm.phrase_kernels import PassageAutomaton, WindowHasher
from tickloom.llm.regexes import regex_literal
from tickloom.llm.spans import gaps_between, merge_spans, span
from tickloom.session import (
    lookup_table,
    checkpoint_and_release_shuffles,
    get_shuffle_partitions,
    spread,
)

WINDOW_WORDS = 35
SHARD_WORDS = 200_000
# A lane (salt bucket) is sized to scan this many words per word in its automaton, and at least MIN_LANE_WORDS.
LANE_FACTOR = 8
MIN_LANE_WORDS = 20_000

_WINDOW_COLUMNS = (
    "stretch_id",
    "copies",
    "n_windows",
    "high",
    "low",
    "place",
    "before",
)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``removed`` (word spans) and the remaining ``text`` for every row.

    Words are whitespace-delimited. A word is removed if it is part of a sequence of ``window`` words that also
    starts elsewhere in the input, even in the same document. All occurrences are removed, including the first.
    Remaining words keep their trailing whitespace. Texts shorter than ``window`` words are unchanged, null texts
    become empty strings, and duplicate rows count as repetitions.
    """
    texts = select_keyed_texts(docs)
    repeated_spans = find_repeated_spans(texts, window, shard_words).hint(
        "shuffle_hash"
    )
    joined = texts.join(repeated_spans, "doc", "left")
    remaining = when(isnull("removed"), col("text")).otherwise(
        _remove_word_spans(col("text"), col("removed"))
    )
    return joined.select(
        "doc.*", coalesce("removed", array()).alias("removed"), remaining.alias("text")
    )


def find_repeated_spans(texts: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Return ``doc`` and its ``removed`` spans for each keyed text that contains a repeated passage."""
    hasher = WindowHasher(window)
    candidates = checkpoint_and_release_shuffles(
        _find_candidate_segments(texts, hasher)
    )
    deduplicated = candidates.groupBy("digest").agg(
        first("stretch").alias("stretch"), count("*").alias("copies")
    )
    segments = checkpoint_and_release_shuffles(
        deduplicated.withColumn("stretch_id", monotonically_increasing_id())
    )

    passages = checkpoint_and_release_shuffles(_confirm_passages(segments, hasher))
    matches = _locate_passages(passages, segments, hasher, shard_words)

    doc_span = span(col("offset") + col("start"), col("offset") + col("end"))
    doc_matches = candidates.select("doc", "offset", "digest").join(matches, "digest")
    spans_by_doc = doc_matches.groupBy("doc").agg(collect_list(doc_span).alias("found"))
    return checkpoint_and_release_shuffles(
        spans_by_doc.select("doc", merge_spans(col("found")).alias("removed"))
    )


def _find_candidate_segments(texts: DataFrame, hasher: WindowHasher) -> DataFrame:
    """Return ``doc``, ``offset``, ``stretch`` and ``digest`` for every segment that may contain repeated text."""

    @arrow_udf("ARRAY<STRUCT<anchor BIGINT, first BIGINT, size BIGINT>>")
    def compute_anchors(contents: pa.Array) -> pa.Array:
        anchor_rows = [hasher.anchors(text.as_py()) for text in contents]
        structs = pa.StructArray.from_arrays(
            list(np.concatenate(anchor_rows).T), ["anchor", "first", "size"]
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, anchor_rows)], dtype=np.int32), structs
        )

    @arrow_udf("ARRAY<STRUCT<offset INT, stretch BINARY>>")
    def extract_segments(
        contents: pa.Array, run_starts: pa.Array, run_lengths: pa.Array
    ) -> pa.Array:
        rows = zip(contents, run_starts, run_lengths)
        segments = [
            list(hasher.stretches(t.as_py(), s.values.to_numpy(), n.values.to_numpy()))
            for t, s, n in rows
        ]
        return pa.array(
            segments,
            pa.list_(pa.struct({"offset": pa.int32(), "stretch": pa.binary()})),
        )

    text_bytes = col("text").cast("binary")
    anchors = checkpoint_and_release_shuffles(
        texts.select("doc", compute_anchors(text_bytes).alias("anchors"))
    ).select("doc", inline("anchors"))
    repeated_anchors = checkpoint_and_release_shuffles(
        anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    ).hint("shuffle_hash")
    candidates = anchors.join(repeated_anchors, "anchor", "left_semi")
    runs_by_doc = checkpoint_and_release_shuffles(
        candidates.groupBy("doc").agg(
            collect_set(struct("first", "size")).alias("runs")
        )
    )
    return (
        texts.join(runs_by_doc.hint("shuffle_hash"), "doc")
        .select("doc", inline(extract_segments(text_bytes, "runs.first", "runs.size")))
        .withColumn("digest", unhex(sha2("stretch", 256)))
    )


def _confirm_passages(segments: DataFrame, hasher: WindowHasher) -> DataFrame:
    """Return each ``passage`` with its word count (``words``), first-window hash (``opening``) and source segment id.

    A repeated window is read from the lowest-id segment that contains it. It is merged with the previous window
    if it always follows the same word and both have the same count, since neither then occurs without the other.
    """
    windows = _explode_windows(
        segments, hasher, "stretch_id", "copies", "high", "low", "place", "before"
    )
    window_stats = windows.groupBy("high", "low").agg(
        F.sum("copies").alias("uses"),
        F.min("stretch_id").alias("stretch_id"),
        min_by("place", "stretch_id").cast("int").alias("place"),
        ((F.min("place") > 0) & (F.min("before") == F.max("before"))).alias("follows"),
    )
    sorted_windows = sort_array(collect_list(struct("place", "uses", "follows")))
    repeated_windows = (
        window_stats.filter("uses > 1")
        .groupBy("stretch_id")
        .agg(sorted_windows.alias("windows"))
    )

    @arrow_udf("long")
    def hash_first_window(passages: pa.Array) -> pa.Array:
        return pa.array(
            [hasher.opening(passage.as_py()) for passage in passages], pa.int64()
        )

    window_runs = repeated_windows.select(
        "stretch_id",
        _find_consecutive_runs(col("windows"), hasher.window).alias("chains"),
    )
    words = split(col("stretch").cast("string"), " ")
    runs_with_text = transform(
        "chains",
        lambda run: run.withField(
            "passage", _join_words(F.slice("all_words", run.place + 1, run.words))
        ),
    )
    return (
        segments.join(
            checkpoint_and_release_shuffles(window_runs).hint("shuffle_hash"),
            "stretch_id",
        )
        .select("stretch_id", "chains", with_pushdown_barrier(words).alias("all_words"))
        .select("stretch_id", inline(runs_with_text))
        .select(
            "stretch_id",
            "words",
            "passage",
            hash_first_window("passage").alias("opening"),
        )
    )


def _join_words(words: Column) -> Column:
    return array_join(words, " ").cast("binary")


def _find_consecutive_runs(windows: Column, window: int) -> Column:
    """Return the start (``place``) and word count (``words``) of each run of windows that always occur together."""

    def is_run_start(i: Column) -> Column:
        current, previous = windows[i], windows[i - 1]
        return (
            ~current.follows
            | (current.place != previous.place + 1)
            | (current.uses != previous.uses)
        )

    def to_word_range(run: Column) -> Column:
        return struct(
            windows[run.first].place.alias("place"),
            (run.size + window - 1).alias("words"),
        )

    return transform(runs(size(windows), is_run_start), to_word_range)


def _locate_passages(
    passages: DataFrame, segments: DataFrame, hasher: WindowHasher, shard_words: int
) -> DataFrame:
    """Return ``digest``, ``start`` and ``end`` for the word ranges that the automata match in each segment."""
    total_words = passages.agg(F.sum("words")).first()[0] or 0
    n_shards = max(
        get_shuffle_partitions(passages.sparkSession),
        math.ceil(total_words / shard_words),
    )
    passages = passages.withColumn(
        "shard", pmod(xxhash64("stretch_id"), lit(n_shards))
    ).drop("stretch_id")

    probes = _explode_windows(segments, hasher, "stretch_id", "n_windows", "high")
    first_windows = passages.select(col("opening").alias("high"), "shard").hint(
        "shuffle_hash"
    )
    segment_shards = checkpoint_and_release_shuffles(
        probes.join(first_windows, "high").drop("high").distinct()
    )

    shard_loads = segment_shards.groupBy("shard").agg(
        F.sum(col("n_windows") + hasher.window).alias("load")
    )
    bucket_capacity = greatest(F.sum("words") * LANE_FACTOR, lit(MIN_LANE_WORDS))
    shard_stats = (
        passages.groupBy("shard")
        .agg(bucket_capacity.alias("room"))
        .join(shard_loads, "shard")
    )
    salt_counts = lookup_table(
        shard_stats.selectExpr("shard", "ceil(load / room) AS lanes")
    )

    replicated_passages = passages.join(salt_counts, "shard").selectExpr(
        "shard", "explode(sequence(0L, lanes - 1)) AS lane", "passage"
    )
    salted_keys = segment_shards.join(salt_counts, "shard").selectExpr(
        "stretch_id", "shard", "pmod(hash(stretch_id), lanes) AS lane"
    )
    salted_segments = segments.join(
        salted_keys.hint("shuffle_hash"), "stretch_id"
    ).select("shard", "lane", "digest", "stretch")
    combined = spread(
        replicated_passages.unionByName(salted_segments, allowMissingColumns=True),
        "shard",
        "lane",
    )
    return combined.groupBy("shard", "lane").applyInArrow(
        _match_shard_passages, "digest BINARY, start INT, end INT"
    )


def _match_shard_passages(lane: pa.Table) -> pa.Table:
    automaton = PassageAutomaton(
        passage.as_py() for passage in lane["passage"].drop_null()
    )
    segments = zip(lane["digest"].drop_null().to_pylist(), lane["stretch"].drop_null())
    matches = [
        (digest, *bounds)
        for digest, segment in segments
        for bounds in automaton.covered(segment.as_py())
    ]
    match_type = pa.struct(
        {"digest": pa.binary(), "start": pa.int32(), "end": pa.int32()}
    )
    return pa.Table.from_struct_array(pa.array(matches, match_type))


def _explode_windows(
    segments: DataFrame, hasher: WindowHasher, *output_cols: str
) -> DataFrame:
    """Return one row per window with ``output_cols``, a subset of ``_WINDOW_COLUMNS``."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(max_chunksize=256):
                window_rows = [
                    hasher.windows(segment.as_py()) for segment in chunk["stretch"]
                ]
                counts = np.array([len(windows) for windows in window_rows])
                segment_cols = [
                    np.repeat(values, counts)
                    for values in (chunk["stretch_id"], chunk["copies"], counts)
                ]
                columns = dict(
                    zip(
                        _WINDOW_COLUMNS, [*segment_cols, *np.concatenate(window_rows).T]
                    )
                )
                yield pa.record_batch({name: columns[name] for name in output_cols})

    schema = ", ".join(f"{name} BIGINT" for name in output_cols)
    return segments.select("stretch_id", "copies", "stretch").mapInArrow(
        explode_batches, schema
    )


def _remove_word_spans(text: Column, spans: Column) -> Column:
    def get_remaining_words(words: Column) -> Column:
        gaps = gaps_between(spans, size(words))
        return flatten(
            transform(
                gaps, lambda gap: F.slice(words, gap.start + 1, gap.end - gap.start)
            )
        )

    return array_join(
        let(
            regexp_extract_all(text, regex_literal(rf"{RAW_WORD_PATTERN}\s*"), 0),
            get_remaining_words,
        ),
        "",
    )
