"""Vectorized 64-bit hashing of words, word n-grams and character n-grams over batches of texts."""

from collections.abc import Sequence

import numpy as np

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of each n-gram of ``length`` consecutive values, indexed by start position."""
    n_ngrams = max(0, len(values) - length + 1)
    combined = values[:n_ngrams] + np.uint64(length)
    for offset in range(1, length):
        combined *= _GOLDEN_GAMMA
        combined += values[offset : offset + n_ngrams]
    return mix64(combined)


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def build_translation_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A to Z and replaces separators with spaces."""
    return bytes(32 if byte in separators else byte for byte in range(256)).lower()


# Split words on ASCII whitespace, or on any non-alphanumeric ASCII character, respectively.
WHITESPACE_TRANSLATION = build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class WordBatch:
    """The flattened words of a batch of texts. Text ``i`` covers the word range ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[str], translation_table: bytes):
        encoded = [text.encode() for text in texts]
        buffer = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(buffer, np.uint8) != 32
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = edges[::2]
        self._lengths = edges[1::2] - edges[::2]
        self._eight_bytes_at = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
        self.bounds = np.searchsorted(
            self._starts, np.cumsum([1, *(len(text) + 1 for text in encoded)])
        )

    def _read(
        self, starts: np.ndarray, lengths: np.ndarray, max_bytes: int = 8
    ) -> np.ndarray:
        return (
            self._eight_bytes_at[starts]
            & _LOW_BYTE_MASKS[np.minimum(lengths, max_bytes)]
        )

    def hashes(self) -> np.ndarray:
        """Hash each full word by summing position-dependent hashes of its 8-byte chunks."""
        sums = (
            mix64(self._read(self._starts, self._lengths))
            + self._lengths.astype(np.uint64) * _GOLDEN_GAMMA
        )
        n_extra_chunks = (self._lengths - 1) >> 3
        word_indices = np.repeat(np.arange(len(sums)), n_extra_chunks)
        offsets = 8 * (
            np.cumsum(n_extra_chunks)[word_indices] - np.arange(len(word_indices))
        )
        chunks = self._read(
            self._starts[word_indices] + offsets, self._lengths[word_indices] - offsets
        )
        np.add.at(sums, word_indices, mix64(mix64(chunks) + offsets.astype(np.uint64)))
        return mix64(sums)

    def stem_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` of each word. ``n_bytes`` must be at most 7."""
        return mix64(
            self._read(self._starts, self._lengths, n_bytes) | np.uint64(n_bytes << 56)
        )

    def spaced(self, values: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Pad per-word values with ``gap`` zeros after each text along the last axis, and return them with the new bounds."""
        padded = np.insert(values, np.repeat(self.bounds[1:], gap), 0, axis=-1)
        return padded, self.bounds + gap * np.arange(len(self.bounds))
