"""Task-level kernels for ``repeated_passages``. Each processes a single text or a single shard of passages."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import ahocorasick
import numpy as np
from xxhash import xxh64_intdigest

from tickloom.llm.documents import iter_word_chunks

SEGMENT_WINDOWS = 1024


class WindowHasher:
    """Hashes sliding word windows as weighted sums of word hashes, with a fixed random factor per position."""

    def __init__(self, window: int):
        self.window = window
        self.factors = np.random.default_rng(window).integers(
            0, 1 << 64, (2, window), np.uint64
        ) | np.uint64(1)

    def anchors(self, text: bytes) -> np.ndarray:
        """Return rows of (anchor, first window index, window count).

        A window's anchor is its minimizer: the smallest hash among its n-grams of half the window length. Each
        selected n-gram position produces a row, so the anchor of a repeated window appears in at least two rows.
        Anchors hash only the first 16 bytes of each word. This can cause false positives but never false
        negatives, and ``windows`` later distinguishes candidates by hashing whole words.
        """
        ngram_size = (self.window + 1) // 2
        anchor_rows = [np.empty((0, 3), np.int64)]
        for offset, words in iter_word_chunks(text, self.window):
            if len(words) >= self.window:
                prefix_halves = np.array(words, "S16").view(np.uint64)
                prefix_hashes = (
                    prefix_halves[::2] + prefix_halves[1::2] * self.factors[1, 0]
                )
                ngram_hashes = np.correlate(
                    prefix_hashes, self.factors[0, :ngram_size]
                ).view(np.int64)
                min_indices = _sliding_argmin(
                    ngram_hashes, self.window - ngram_size + 1
                )
                boundaries = np.flatnonzero(
                    np.concatenate(
                        ([True], min_indices[1:] != min_indices[:-1], [True])
                    )
                )
                starts = boundaries[:-1]
                anchor_rows.append(
                    np.stack(
                        (
                            ngram_hashes[min_indices[starts]],
                            offset + starts,
                            boundaries[1:] - starts,
                        ),
                        axis=1,
                    )
                )
        return np.concatenate(anchor_rows)

    def stretches(
        self, text: bytes, run_starts: np.ndarray, run_lengths: np.ndarray
    ) -> Iterator[tuple[int, bytes]]:
        """Yield (word offset, text segment) pairs covering the given runs of windows, merging adjacent runs."""
        order = np.argsort(run_starts)
        starts = run_starts[order]
        ends = (run_starts + run_lengths)[order]
        has_gap = starts[1:] != ends[:-1]
        starts = starts[np.append(True, has_gap)]
        ends = ends[np.append(has_gap, True)]
        for offset, words in iter_word_chunks(text, self.window):
            n_windows = len(words) - self.window + 1
            in_chunk = slice(
                np.searchsorted(ends, offset, "right"),
                np.searchsorted(starts, offset + n_windows),
            )
            for start, end in zip(
                (starts[in_chunk] - offset).tolist(), (ends[in_chunk] - offset).tolist()
            ):
                for first in range(max(start, 0), min(end, n_windows), SEGMENT_WINDOWS):
                    yield offset + first, b" ".join(
                        words[
                            first : min(end, first + SEGMENT_WINDOWS) + self.window - 1
                        ]
                    )

    def windows(self, segment: bytes) -> np.ndarray:
        """Return one row per window: both halves of its 128-bit hash, its position, and the previous word's hash."""
        word_hashes = _word_hashes(segment.split())
        high, low = (np.correlate(word_hashes, factors) for factors in self.factors)
        previous_hashes = np.concatenate(
            (word_hashes[:1], word_hashes[: len(high) - 1])
        )
        return np.stack(
            (high, low, np.arange(len(high), dtype=np.uint64), previous_hashes), axis=1
        ).view(np.int64)

    def opening(self, passage: bytes) -> int:
        """Return the high 64 bits of the hash of a passage's first window."""
        word_hashes = _word_hashes(passage.split(None, self.window)[: self.window])
        return np.correlate(word_hashes, self.factors[0]).view(np.int64)[0]


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` values, comparing the upper 32 bits. Ties go to the leftmost."""
    minima = values >> 32 << 32 | np.arange(len(values))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima & 0xFFFFFFFF


def _word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


class PassageAutomaton:
    """An Aho-Corasick automaton that matches a set of passages in a single pass over a text.

    Each distinct word is encoded as three symbols from disjoint ranges. This aligns matches to word boundaries,
    makes the trie's depth independent of word length, and keeps its branching factor low.
    """

    SYMBOLS = 3

    def __init__(self, passages: Iterable[bytes]):
        self.spellings: dict[bytes, str] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for passage in passages:
            words = passage.split()
            for word in set(words).difference(self.spellings):
                self.spellings[word] = self._spell(len(self.spellings) + 1)
            self.automaton.add_word(self._encode(words))
        self.automaton.make_automaton()

    def covered(self, text: bytes) -> list[tuple[int, int]]:
        """Return the sorted word ranges of all passage matches in ``text``, merging overlapping and adjacent ones."""
        ranges = []
        for last, length in self.automaton.iter(self._encode(text.split())):
            start = (last + 1 - length) // self.SYMBOLS
            end = (last + 1) // self.SYMBOLS
            while ranges and ranges[-1][1] >= start:
                start = min(start, ranges.pop()[0])
            ranges.append((start, end))
        return ranges

    def _encode(self, words: Sequence[bytes]) -> str:
        return "".join(map(self.spellings.get, words, repeat(self._spell(0))))

    @staticmethod
    def _spell(word_id: int) -> str:
        return (
            chr(1 + word_id % 32)
            + chr(33 + word_id // 32 % 32)
            + chr(65 + word_id // 1024)
        )
