"""Exact token counting that runs the tokenizer once per distinct pre-token instead of once per occurrence.

A subword tokenizer first splits a text into pre-tokens (roughly words) and never merges across their boundaries.
A document's token count is therefore the sum of each pre-token's frequency times its subword count.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    expr,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickloom.functions.planning import with_pushdown_barrier
from tickloom.llm.arrays import run_starts
from tickloom.llm.documents import select_keyed_texts
from tickloom.llm.frequencies import frequency_cutoff
from tickloom.llm.regexes import regex_literal
from tickloom.session import checkpoint_and_release_shuffles

MAX_COMMON_PRE_TOKENS = 600_000
MAX_COMMON_PRE_TOKEN_BYTES = 32

# The pre-tokenization pattern used by word-level tokenizer files.
WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Splits at the same boundaries, but only where they cannot depend on normalization, special tokens or Unicode version.
# Elsewhere (e.g. after İ, whose lowercase form ends in a combining mark), the last branch defers to the tokenizer.
_WORD_PRE_TOKEN_PATTERN = (
    r"(?=\S)(?:[a-zA-ZÀ-ÖØ-öø-ÿ]++(?![^\x00-\x7F])"
    r"|[\x21-\x26\x28-\x2F:;=>?@\x5B-\x60\x7B-\x7E]++(?![^\x09-\x0D\x20A-Za-z0-9])"
    r"|[a-zA-ZÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ωЀ-ҁぁ-ゖァ-ヺ一-龥가-힣]++(?![^\x00-\x7F])"
    r"|[0-9]"
    r"|'(?:s|t|re|ve|m|ll|d)(?![^\x00-\x7F])"
    r"|\S++)"
)
# Byte-level tokenizers preserve whitespace and always split between a non-whitespace character and a space.
_BYTE_LEVEL_PATTERN = r"(?sU).+?(?:(?<=\S)(?= )|\z)"
# SentencePiece does the same, treats ▁ as a space, and restores the single space omitted before each match.
_SENTENCEPIECE_PATTERN = r"(?:\A|(?<=[^ ▁][ ▁]))(?:[ ▁]*+[^ ▁]++(?:[ ▁]\z)?|[ ▁]++)"


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file, serialized with the tasks."""

    suffix: str
    contents: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        file = Path(path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(file.suffix, file.read_bytes())

    def pre_token_pattern(self) -> str:
        """Return a regex whose matches tokenize independently. Raise if the tokenizer may merge across words."""
        if self.suffix == ".model":
            model = SentencePieceProcessor(model_proto=self.contents)
            pieces = model.id_to_piece(list(range(len(model))))
            if model.normalize("a") == "▁a" and not any(
                "▁" in piece.lstrip("▁") for piece in pieces
            ):
                return _SENTENCEPIECE_PATTERN
        else:
            spec = json.loads(self.contents)
            pre_tokenizer = spec["pre_tokenizer"] or {}
            first_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]
            if (
                first_step.get("pattern") == {"Regex": WORD_SPLIT_PATTERN}
                and first_step["behavior"] == "Removed"
            ):
                return _WORD_PRE_TOKEN_PATTERN
            if (
                first_step.get("type") == "ByteLevel"
                and first_step.get("use_regex", True)
                and not spec["normalizer"]
            ):
                return _BYTE_LEVEL_PATTERN
        raise ValueError("cannot tell where this tokenizer cuts a text into pre-tokens")

    def piece_counter(self) -> Callable[[str], int]:
        if self.suffix == ".model":
            model = SentencePieceProcessor(model_proto=self.contents)
            return lambda pre_token: len(model.encode(pre_token))
        tokenizer = Tokenizer.from_buffer(self.contents)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda pre_token: len(
            tokenizer.encode(pre_token, add_special_tokens=False)
        )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, common_pre_tokens: int = MAX_COMMON_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row.

    Counts match tokenizing the whole text without BOS or EOS tokens; special-token strings inside a text are
    counted as the tokenizer library counts them. Null and empty texts have no tokens, and each duplicate row
    gets the count for a single copy.

    Up to ``common_pre_tokens`` short, frequent pre-tokens are broadcast and aggregated map-side. Only the rare
    ones are shuffled, which avoids hot join keys. The limit does not affect the counts.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)
    texts = select_keyed_texts(docs)
    pre_tokens = regexp_extract_all(
        "text", regex_literal(tokenizer.pre_token_pattern()), 0
    )

    vocabulary = checkpoint_and_release_shuffles(
        _count_subwords(texts.select(explode(pre_tokens).alias("pre_token")), tokenizer)
    )
    cutoff = frequency_cutoff(vocabulary, "uses", common_pre_tokens)
    is_common = (col("uses") > cutoff) & (
        octet_length("pre_token") <= MAX_COMMON_PRE_TOKEN_BYTES
    )
    common_vocab = vocabulary.filter(is_common).select("pre_token", "pieces")
    rare_vocab = vocabulary.filter(~is_common).select("pre_token", "pieces")

    token_totals = _sum_token_counts(
        _count_pre_tokens(texts, pre_tokens), common_vocab, rare_vocab
    )
    byte_counts = texts.select(
        "doc", octet_length("text").cast("long").alias("n_bytes")
    )
    row_counts = byte_counts.groupBy("doc").agg(count("*").alias("copies"))
    token_counts = row_counts.join(token_totals, "doc", "left").selectExpr(
        "doc", "coalesce(tokens, 0) div copies AS n_tokens"
    )
    return byte_counts.join(token_counts, "doc").select("doc.*", "n_bytes", "n_tokens")


def _count_subwords(occurrences: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus frequency (``uses``) and subword count (``pieces``)."""

    @arrow_udf("int")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_fn = None
        for batch in batches:
            count_fn = count_fn or tokenizer.piece_counter()
            yield pa.array(map(count_fn, batch.to_pylist()), pa.int32())

    vocabulary = occurrences.groupBy("pre_token").agg(count("*").alias("uses"))
    return vocabulary.withColumn("pieces", count_pieces("pre_token"))


def _count_pre_tokens(texts: DataFrame, pre_tokens: Column) -> DataFrame:
    """Return ``doc``, ``pre_token`` and ``frequency``, sorting within each row to avoid a shuffle."""
    sorted_tokens = col("ordered")
    start_indices = run_starts(
        size(sorted_tokens), lambda i: sorted_tokens[i] != sorted_tokens[i - 1]
    )
    return (
        texts.select(
            "doc", with_pushdown_barrier(sort_array(pre_tokens)).alias("ordered")
        )
        .withColumn("firsts", start_indices)
        .select("*", posexplode_outer("firsts").alias("run", "first"))
        .withColumn(
            "frequency", expr("coalesce(get(firsts, run + 1), size(ordered)) - first")
        )
        .selectExpr("doc", "ordered[first] AS pre_token", "frequency")
    )


def _sum_token_counts(
    frequencies: DataFrame, common_vocab: DataFrame, rare_vocab: DataFrame
) -> DataFrame:
    """Return each ``doc`` with its total ``tokens``, summed across duplicate rows.

    A document's common pre-tokens are pre-aggregated into one subtotal before any shuffle. The subtotals have no
    match in the second join, so their join key is salted with ``lane`` to keep them from landing in one partition.
    """
    is_rare = col("pieces").isNull()
    subtotals = (
        frequencies.join(broadcast(common_vocab), "pre_token", "left")
        .groupBy("doc", when(is_rare, col("pre_token")).alias("pre_token"))
        .agg(expr("sum(bigint(frequency) * coalesce(pieces, 1)) AS amount"))
        .withColumn("lane", expr("if(pre_token IS NULL, doc.text_hash, 0)"))
    )
    joined = subtotals.select(
        "doc", "amount", struct("pre_token", "lane").alias("key")
    ).join(
        rare_vocab.selectExpr("struct(pre_token, 0L AS lane) AS key", "pieces").hint(
            "shuffle_hash"
        ),
        "key",
        "left",
    )
    return joined.groupBy("doc").agg(
        expr("sum(amount * coalesce(pieces, 1)) AS tokens")
    )
