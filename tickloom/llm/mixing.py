"""Mix sources to target weights using Sainte-Laguë apportionment, entirely in the JVM.

The mixture consists of blocks with equal word counts. Blocks are allocated one at a time, each to the source with
the highest quotient ``target / (2 * blocks so far + 1)``. Every prefix of that sequence is itself proportional, so
splitting it into shards gives each shard integer quotas close to the targets. Each source's quotas are then filled
from its documents in a seeded random order, starting a new epoch only after all of them have been used.

Unless the config sets the block size, each source ends with a partial block for the remainder of its target.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.arrays import indexes
from tickloom.llm.documents import (
    document_key,
    deduplicate_packed_rows,
    pack_rows,
    result_key,
    extract_raw_words,
    text_or_empty,
)
from tickloom.operators.ordered import number_rows, with_running_aggregates
from tickloom.session import checkpoint, lookup_table, spread

ROWS_PER_TASK = 100_000
MIN_BUCKETS = 256


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling and sharding settings for a mixture.

    No word is sampled more than ``max_epochs`` times. A shard has ``shard_blocks`` blocks of ``block_words`` words.

    If ``block_words`` is None, it defaults to 1% of the smallest target or a millionth of the whole mixture,
    whichever is larger, clamped to between 1 and 2,048. A source's last block may then be partial, so that the
    source meets its target to within one word. An explicit ``block_words`` allocates whole blocks only, so a
    source whose target is under about half a block gets none.
    """

    max_epochs: int = 3
    block_words: int | None = None
    shard_blocks: int = 4096
    seed: int = 42


@dataclass(frozen=True)
class MixturePlan:
    """The result of ``plan_mixture``.

    ``documents``: ``doc_id``, ``text_hash``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` per row.
    ``quotas``: the number of ``blocks`` per ``shard`` and ``source``.
    ``slices``: the document ranges that fill the quotas, each ``words`` words from ``first_word`` in a given ``epoch``.
    """

    block_words: int
    documents: DataFrame
    quotas: DataFrame
    slices: DataFrame


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin to sources in code point order, null last."""
    sources = checkpoint(
        docs.selectExpr("source", "source IS NULL AS unnamed").distinct()
    )
    numbered, _ = number_rows(sources, ["unnamed", "source"], "place")
    weight = lit([float(value) for value in weights])[
        ((col("place") - 1) % len(weights)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mixture(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> MixturePlan:
    """Plan a mixture with as many whitespace-separated words as ``docs``. ``weights`` has ``source`` and ``weight``.

    Words are allocated to sources by weight. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed by weight. Null is treated as a regular source, and sources without a positive weight
    are not sampled. No source exceeds its target rounded up to whole blocks, and quotient ties are broken by source
    name. Null and empty texts have size 0 and are never sampled. Duplicate rows count as separate documents. The
    result is deterministic.
    """
    size = F.size(extract_raw_words(text_or_empty())).cast("long")
    doc_sizes = checkpoint(docs.select(document_key(), _origin(), size.alias("size")))
    targets = _compute_source_targets(doc_sizes, weights, config.max_epochs)
    min_target, total_words, max_source_rows = targets.selectExpr(
        "coalesce(min(nullif(target, 0D)), 0D)",
        "coalesce(bigint(round(sum(target))), 0)",
        "coalesce(max(rows), 0)",
    ).first()
    block_words = config.block_words or min(
        2048, max(1, int(min_target) // 100, total_words // 1_000_000)
    )

    if config.block_words:
        targets = targets.withColumn(
            "allowance", ceil(col("target") / block_words) * block_words
        )
        allocation_targets = targets
        n_blocks = (2 * total_words + block_words) // (2 * block_words)
    else:
        targets = _round_targets(targets, total_words)
        allocation_targets = targets.withColumn("target", col("allowance"))
        n_blocks = (
            allocation_targets.agg(F.sum(ceil(col("target") / block_words))).first()[0]
            or 0
        )
    blocks = checkpoint(apportion_blocks(allocation_targets, block_words, n_blocks))
    blocks = blocks.withColumn("shard", expr(f"seat div {config.shard_blocks}"))
    doc_offsets = checkpoint(
        _with_word_offsets(doc_sizes, config.seed, max_source_rows).join(
            lookup_table(targets.drop("rows")), "origin"
        )
    )
    slices = _split_into_blocks(doc_offsets, block_words, config.max_epochs).join(
        blocks, ["origin", "block"]
    )

    join_keys = ["origin", "offset", "size"]
    doc_usage = doc_offsets.join(
        slices.groupBy(*join_keys).agg(F.sum("words").alias("taken")), join_keys, "left"
    ).fillna({"taken": 0})
    return MixturePlan(
        block_words,
        doc_usage.select(
            "doc.*", "origin.source", "size", "source_size", "target", "taken"
        ),
        blocks.groupBy("shard", "origin.source").agg(count("*").alias("blocks")),
        slices.select(
            "shard",
            "seat",
            "origin.source",
            "doc.*",
            "offset",
            "size",
            "epoch",
            "first_word",
            "words",
        ),
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the mixture, with each row of ``docs`` appearing once for every time it is sampled.

    Adds ``epoch``, ``shard`` (where the sample starts) and ``taken`` (its word count), replacing existing columns
    with those names. Texts are never truncated. If a source's quota ends partway through a document, only the
    first ``taken`` words count towards the mixture.
    """
    samples = (
        plan_mixture(docs, weights, config)
        .slices.groupBy(result_key(), _origin(), "offset", "size", "epoch")
        .agg(F.min("shard").alias("shard"), F.sum("words").alias("taken"))
    )
    # Join key types must match, including nullability, or the join would cast them and shuffle the texts again.
    join_key = col("doc").cast(samples.schema["doc"].dataType)
    packed_rows = pack_rows(docs).withColumns(
        {"doc": join_key, "origin": struct("row.source")}
    )
    sampled_rows = deduplicate_packed_rows(packed_rows, "doc", "origin").join(
        samples, ["doc", "origin"]
    )
    added_cols = ("epoch", "shard", "taken")
    return sampled_rows.select(
        col("row").dropFields(*added_cols).alias("row"), *added_cols
    ).select("row.*", *added_cols)


def apportion_blocks(targets: DataFrame, block_words: int, n_blocks: int) -> DataFrame:
    """Allocate ``n_blocks`` blocks to sources by highest quotient.

    Returns ``seat`` (zero-based allocation order), ``origin`` and ``block`` (index within the source).
    """
    source_blocks = ceil(col("target") / block_words)
    chunks = targets.select(
        "origin",
        "target",
        explode(indexes(ceil(source_blocks / ROWS_PER_TASK))).alias("chunk"),
    )
    chunk_start = col("chunk") * ROWS_PER_TASK
    block_index = explode(
        sequence(chunk_start, least(chunk_start + ROWS_PER_TASK, source_blocks) - 1)
    )
    # Scale the inverse quotient so that each source's candidate blocks are spread evenly between 0 and 1.
    # Round so that equal quotients tie despite floating-point error.
    inverse_quotient = F.round(
        (2 * col("block") + 1) * block_words / (2 * col("target")), 13
    )
    candidates = spread(chunks, "origin", "chunk").withColumn("block", block_index)
    quotients = candidates.select("origin", "block", inverse_quotient.alias("due"))
    bucket = floor(col("due") / (1 + col("due")) * 2 * _num_buckets(n_blocks))
    ranked = with_running_aggregates(
        quotients, [], ["due", "origin", "block"], bucket, {"rank": (F.sum, "1L")}
    )
    return ranked.filter(col("rank") <= n_blocks).select(
        (col("rank") - 1).alias("seat"), "origin", "block"
    )


def _origin() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _num_buckets(n_rows: int) -> int:
    return max(MIN_BUCKETS, math.ceil(n_rows / ROWS_PER_TASK))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, max_epochs: int
) -> DataFrame:
    """Return ``origin``, ``rows``, ``source_size`` and ``target`` for each source.

    Each iteration caps more sources and redistributes the remaining words among the others.
    """
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_origin())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = doc_sizes.groupBy("origin").agg(
        count("*").alias("rows"), F.sum("size").alias("source_size")
    )
    sources = checkpoint(
        sources.join(source_weights, "origin", "left").fillna({"weight": 0.0})
    )
    cap = col("source_size") * max_epochs
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_words = F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "origin",
                "rows",
                "source_size",
                least(cap, weight * scale).alias("target"),
            )
        scale = next_scale


def _round_targets(targets: DataFrame, total_words: int) -> DataFrame:
    """Add ``allowance``: the targets rounded by the largest remainder method so that they sum to ``total_words``."""
    remaining_words = total_words - (
        targets.agg(F.sum(floor("target"))).first()[0] or 0
    )
    remainders = targets.withColumn("shortfall", floor("target") - col("target"))
    ranked, _ = number_rows(remainders, ["shortfall", "origin"], "place")
    rounded_target = floor("target") + (col("place") <= remaining_words).cast("long")
    return ranked.select(*targets.columns, rounded_target.alias("allowance"))


def _with_word_offsets(
    doc_sizes: DataFrame, seed: int, max_source_rows: int
) -> DataFrame:
    """Add ``offset``, the number of words before each document in its source, in seeded hash order."""
    hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), "doc"))
    bucket = shiftright("draw", 64 - (_num_buckets(max_source_rows) - 1).bit_length())
    running_totals = with_running_aggregates(
        hashed, ["origin"], ["draw", "doc"], bucket, {"through": (F.sum, "size")}
    )
    return running_totals.select(
        "doc", "origin", "size", (col("through") - col("size")).alias("offset")
    )


def _split_into_blocks(
    doc_offsets: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Return one row per document, epoch and overlapping block, up to the source's ``allowance``."""
    begin, end = col("begin"), col("end")
    slice_start = greatest(begin, col("block") * block_words)
    slice_end = least(end, (col("block") + 1) * block_words)
    block_indexes = expr(
        f"sequence(begin div {block_words}, (end - 1) div {block_words})"
    )
    return (
        doc_offsets.filter("size > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("begin", expr("epoch * source_size + offset"))
        .withColumn("end", expr("least(begin + size, allowance)"))
        .filter(begin < end)
        .withColumn("block", explode(block_indexes))
        .withColumns(
            {"first_word": slice_start - begin, "words": slice_end - slice_start}
        )
    )
