"""Document key and tokenisation helpers shared by the text operators.

All text operators read ``doc_id`` and ``text`` and handle edge cases consistently:

- Null text is treated as an empty string. Text is never truncated.
- Documents are keyed by both id and text, so a null or duplicate id never merges different texts. Results
  include this composite key as ``doc_id`` and ``text_hash``.
- There is one output row per input row, so duplicates are preserved and empty input gives empty output.
- Other columns are ignored, regardless of name. Functions that filter or rewrite a table pass them through.
"""

import re
import string
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from tickloom.llm.regexes import regex_literal
from tickloom.operators.ordered import top_per_key

# Tokens delimited by ASCII whitespace.
RAW_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Sequences of ASCII letters, digits and non-ASCII characters.
NORMALISED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

CHUNK_BYTES = 1 << 18
_WHITE_SPACE = re.compile(rb"\s")


def document_key() -> Column:
    """Build the composite key ``doc``. It is a struct because struct equality is null-safe for its fields."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc")


def result_key() -> Column:
    """Build the ``doc`` key from an operator's output columns."""
    return struct("doc_id", "text_hash").alias("doc")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and ``text``, replacing null text with an empty string."""
    return docs.select(document_key(), text_or_empty().alias("text"))


def pack_rows(docs: DataFrame) -> DataFrame:
    """Add the ``doc`` key and nest all columns in a ``row`` struct to avoid collisions with intermediate columns."""
    return docs.select(document_key(), struct("*").alias("row"))


def deduplicate_packed_rows(packed: DataFrame, *keys: str) -> DataFrame:
    """Deterministically deduplicate packed rows by ``keys``. Each task shuffles only one row per key."""
    tiebreaker = col("row").dropFields("text").cast("string")
    return top_per_key(packed, keys, [tiebreaker], 1, "copy").drop("copy")


def with_text(packed: DataFrame, text: Column) -> DataFrame:
    """Replace the text of packed rows. If ``n_chars`` is present, recompute it where the text changed."""
    rewritten = packed.withColumn("new_text", text)
    row = col("row").withField("text", col("new_text"))
    if "n_chars" in packed.schema["row"].dataType.names:
        is_changed = col("new_text") != col("row.text")
        row = row.withField(
            "n_chars",
            when(is_changed, length("new_text")).otherwise(col("row.n_chars")),
        )
    return rewritten.withColumn("row", row).drop("new_text")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_raw_words(text: Column) -> Column:
    """Split text on ASCII whitespace, preserving case and punctuation."""
    return regexp_extract_all(text, regex_literal(RAW_WORD_PATTERN), 0)


def extract_normalised_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters and treating ASCII punctuation as a delimiter."""
    return regexp_extract_all(
        ascii_lower(text), regex_literal(NORMALISED_WORD_PATTERN), 0
    )


def iter_word_chunks(
    text: bytes, ngram_size: int, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield bounded-size chunks of whitespace-delimited words, each with the index of its first word.

    Chunks overlap so that each n-gram of ``ngram_size`` words falls in exactly one chunk. A text with fewer
    words yields one short chunk, and a text with no words yields nothing.
    """
    words, start_index, offset = [], 0, 0
    while offset < len(text):
        delimiter = _WHITE_SPACE.search(text, offset + chunk_bytes)
        end = delimiter.start() if delimiter else len(text)
        words = words + text[offset:end].split()
        offset = end
        if len(words) >= ngram_size:
            yield start_index, words
            num_consumed = len(words) - ngram_size + 1
            words = words[num_consumed:]
            start_index = start_index + num_consumed
    if words and start_index == 0:
        yield 0, words
