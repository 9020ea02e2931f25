"""Character n-gram models backed by sorted hash arrays, applied to batches of texts by the tasks in ``language``."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_CHARS = 1 << 19
_NORMALISE_BATCH_SIZE = 100
_PADDING = "^"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash for each row of a code point matrix."""
    hashes = np.full(len(ngrams), _HASH_MULTIPLIER)
    for column in ngrams.T:
        hashes += column
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def ngrams_to_strings(ngrams: np.ndarray) -> pa.Array:
    """Convert each row of a code point matrix to a string."""
    return pa.array(
        np.ascontiguousarray(ngrams).view(f"<U{ngrams.shape[1]}").ravel(), pa.string()
    )


@dataclass(frozen=True)
class GramChunk:
    """Dictionary-encoded n-grams for a chunk of text segments.

    Segment ``i`` comes from text ``owners[i]`` and has ``sizes[i]`` n-grams. ``distinct`` has one row of code points
    per distinct n-gram, and ``sequence`` holds the row index for each n-gram occurrence.
    """

    owners: np.ndarray
    sizes: np.ndarray
    distinct: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, segments: Sequence[tuple[int, str]], order: int) -> "GramChunk":
        text_indexes, texts = zip(*segments)
        lengths = np.array([len(text) for text in texts])
        ngrams = sliding_window_view(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), order
        )
        within_segment = np.ones(len(ngrams), bool)
        within_segment[np.cumsum(lengths)[:-1, None] - np.arange(1, order)] = False
        codes, hashes = pd.factorize(
            hash_ngrams(ngrams)[within_segment], size_hint=1 << 15
        )
        distinct_indexes = np.empty(len(hashes), np.int64)
        distinct_indexes[codes] = np.flatnonzero(within_segment)
        return cls(
            np.array(text_indexes), lengths - order + 1, ngrams[distinct_indexes], codes
        )


def has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _iter_normalised_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield ``(index, normalised text)`` for texts containing a letter. Works in slices to avoid copying the batch."""
    for offset in range(0, len(texts), _NORMALISE_BATCH_SIZE):
        batch_slice = texts.slice(offset, _NORMALISE_BATCH_SIZE)
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(batch_slice), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
        )
        yield from (
            (offset + i, normalised[i].as_py().strip(" "))
            for i in np.flatnonzero(has_letter(batch_slice))
        )


def iter_ngram_chunks(
    texts: pa.Array, order: int, chunk_chars: int = CHUNK_CHARS
) -> Iterator[GramChunk]:
    """Yield all n-grams of the texts in chunks of bounded size, one n-gram per predicted character.

    Texts are lower-cased, every run of characters other than letters and marks is collapsed to one space, and each
    text is padded with a leading and a trailing space. Texts without letters produce no n-grams.
    """
    segments, buffered_chars = [], 0
    for text_index, normalised in _iter_normalised_texts(texts):
        padded = f"{_PADDING * (order - 2)} {normalised} "
        for start in range(0, len(padded) - order + 1, chunk_chars):
            segments.append(
                (text_index, padded[start : start + chunk_chars + order - 1])
            )
            buffered_chars += len(segments[-1][1])
            if buffered_chars >= chunk_chars:
                yield GramChunk.of(segments, order)
                segments, buffered_chars = [], 0
    if segments:
        yield GramChunk.of(segments, order)


@dataclass(frozen=True)
class SortedTable:
    """A lookup table keyed by sorted hashes and queried by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: Sequence[str], values: np.ndarray, order: int) -> "SortedTable":
        strings = np.array(ngrams, f"<U{order}")
        lengths = np.char.str_len(strings)
        code_points = strings.view("<u4").reshape(-1, order)
        hashes = np.empty(len(strings), np.uint64)
        for length in range(order + 1):
            hashes[lengths == length] = hash_ngrams(
                code_points[lengths == length, :length]
            )
        sort_order = np.argsort(hashes)
        return cls(hashes[sort_order], values[sort_order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes), len(self.hashes) - 1
        )
        return np.where(
            self.hashes[positions] == hashes, self.values[positions], default
        )


@dataclass(frozen=True)
class CharacterModels:
    """An interpolated model per language: ``p(c | context) = share(context c) + backoff(context) * p(c | shorter)``.

    An unseen n-gram has a share of 0 and an unseen context has a backoff weight of 1. The empty context backs off
    to a uniform distribution over ``alphabet`` characters.

    If ``complete`` is false, the tables hold a subset of contexts, each with its lower-order contexts and all its
    n-grams in all languages. Probabilities are exact for those contexts; other n-grams must be scored separately.
    """

    order: int
    alphabet: int
    languages: Sequence[str]
    shares: Sequence[SortedTable]
    backoffs: Sequence[SortedTable]
    complete: bool = True

    def covers(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams whose probability can be computed exactly from the tables."""
        covered = np.full(len(ngrams), self.complete)
        if not self.complete:
            context_hashes, context_inverse = np.unique(
                hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            for backoffs in self.backoffs:
                covered |= (backoffs.get(context_hashes, 0.0) > 0)[context_inverse]
        return covered

    def uncovered(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """Yield ``(text indexes, n-grams, counts)`` per chunk for the n-grams that the tables do not cover."""
        for chunk in iter_ngram_chunks(texts, self.order):
            is_uncovered = ~self.covers(chunk.distinct)[chunk.sequence]
            distinct_count = len(chunk.distinct)
            text_indexes = np.repeat(chunk.owners, chunk.sizes)[is_uncovered]
            packed_keys, counts = np.unique(
                text_indexes * distinct_count + chunk.sequence[is_uncovered],
                return_counts=True,
            )
            yield packed_keys // distinct_count, ngrams_to_strings(chunk.distinct).take(
                packed_keys % distinct_count
            ), counts

    def probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each language, the probability of each n-gram's last character given its context."""
        suffixes = [ngrams[:, start:] for start in reversed(range(self.order))]
        keys = [
            [
                np.unique(hash_ngrams(part), return_inverse=True)
                for part in (s, s[:, :-1])
            ]
            for s in suffixes
        ]
        for shares, backoffs in zip(self.shares, self.backoffs):
            probability = np.full(len(ngrams), 1 / self.alphabet)
            for (ngram_hashes, ngram_inverse), (
                context_hashes,
                context_inverse,
            ) in keys:
                probability = (
                    shares.get(ngram_hashes, 0.0)[ngram_inverse]
                    + backoffs.get(context_hashes, 1.0)[context_inverse] * probability
                )
            yield probability

    def cross_entropies(
        self,
        texts: pa.Array,
        chunk_chars: int = CHUNK_CHARS,
        rare_bits: pa.Array | None = None,
    ) -> np.ndarray:
        """Return bits per character for each text (rows) and language (columns); NaN for texts without letters.

        ``rare_bits`` lists the total bits of each text's uncovered n-grams per language, or null if it has none.
        """
        bits = np.zeros((len(texts), len(self.languages)))
        char_counts = np.zeros(len(texts))
        if not self.complete:
            if rare_bits is None:
                raise ValueError(
                    "incomplete tables need the bits of the n-grams that they do not cover"
                )
            has_rare_bits = rare_bits.is_valid().to_numpy(zero_copy_only=False)
            bits[has_rare_bits] = (
                rare_bits.flatten().to_numpy().reshape(-1, len(self.languages))
            )
        for chunk in iter_ngram_chunks(texts, self.order, chunk_chars):
            segment_starts = np.cumsum(chunk.sizes) - chunk.sizes
            covered = self.covers(chunk.distinct)
            np.add.at(char_counts, chunk.owners, chunk.sizes)
            for language_bits, probability in zip(
                bits.T, self.probabilities(chunk.distinct)
            ):
                ngram_bits = np.where(covered, -np.log2(probability), 0.0)
                np.add.at(
                    language_bits,
                    chunk.owners,
                    np.add.reduceat(ngram_bits[chunk.sequence], segment_starts),
                )
        return bits / np.where(char_counts > 0, char_counts, np.nan)[:, None]
