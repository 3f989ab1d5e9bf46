"""Task-local helpers for building word shingle sets, computing MinHash sketches and comparing sets exactly.

A shingle is represented by its 64-bit hash.
"""

import hashlib
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from jobtrail.llm.hashing import (
    WHITESPACE_TRANSLATION,
    WordBatch,
    distinct,
    mix64,
    hash_ngrams,
    find_run_starts,
)

N_MINHASHES = 128
TOKEN_BYTES = 2
_MULTIPLIERS = mix64(np.arange(1, N_MINHASHES + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
_MATRIX_COLUMNS = 1024


def build_shingle_sets(texts: Sequence[str], shingle_size: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text in ascending order.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = WordBatch(texts, WHITESPACE_TRANSLATION)
    padded_hashes, offsets = words.spaced(words.hashes(), shingle_size - 1)
    shingles = hash_ngrams(padded_hashes, shingle_size)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [
        distinct(shingles[start : start + count])
        for start, count in zip(offsets, shingle_counts)
    ]


def compute_sketches(
    texts: Sequence[str], shingle_size: int
) -> Iterator[tuple[int, bytes | None, bytes | None]]:
    """Yield each text's shingle set size, 128-bit digest and MinHash signature, or ``(0, None, None)`` if empty."""
    shingle_sets = build_shingle_sets(texts, shingle_size)
    signatures = iter(
        _compute_minhash_tokens(
            [shingles for shingles in shingle_sets if len(shingles)]
        )
    )
    for shingles in shingle_sets:
        if len(shingles):
            yield len(shingles), hashlib.blake2b(
                shingles, digest_size=16
            ).digest(), next(signatures).tobytes()
        else:
            yield 0, None, None


def find_component_edges(
    shingle_sets: Sequence[np.ndarray], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield an edge from the lowest index in each connected component to every other member.

    Two sets are adjacent if their Jaccard similarity is at least ``threshold``. All sets must be non-empty.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets], float)
    overlap = _compute_intersection_sizes(shingle_sets)
    # Test overlap / (a + b - overlap) >= threshold, rearranged to avoid division.
    overlap *= threshold.denominator + threshold.numerator
    overlap -= threshold.numerator * sizes
    adjacency = overlap >= threshold.numerator * sizes[:, None]
    np.fill_diagonal(adjacency, False)
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            yield from ((root, member) for member in frontier)


def _compute_minhash_tokens(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return a 16-bit hash of each set's minimum element under each of the `N_MINHASHES` permutations."""
    min_hashes = np.zeros((N_MINHASHES, len(shingle_sets)), np.uint32)
    if shingle_sets:
        elements = np.concatenate(shingle_sets).astype(np.uint32)
        starts = np.cumsum([0, *map(len, shingle_sets[:-1])])
        permuted = np.empty_like(elements)
        for row, multiplier in zip(min_hashes, _MULTIPLIERS):
            np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted), starts, out=row
            )
    return mix64(min_hashes.T.astype(np.uint64)).astype(f"<u{TOKEN_BYTES}")


def _compute_intersection_sizes(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of incidence matrices.

    Shingles that occur in only one set are skipped, and those that occur in exactly the same sets share one weighted
    column. A repeated passage or duplicate text therefore needs only a few columns, regardless of its length.
    """
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_set) for shingle_set in shingle_sets]
    )[order]
    starts = find_run_starts(shingles[order])
    doc_freqs = np.diff(starts, append=len(set_indices))
    membership_hashes = np.add.reduceat(
        mix64(np.arange(1, len(shingle_sets) + 1, dtype=np.uint64))[set_indices], starts
    )
    shared_indices = np.flatnonzero(doc_freqs > 1)
    _, representatives, weights = np.unique(
        membership_hashes[shared_indices], return_index=True, return_counts=True
    )

    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)))
    for offset in range(0, len(representatives), _MATRIX_COLUMNS):
        batch_indices = shared_indices[
            representatives[offset : offset + _MATRIX_COLUMNS]
        ]
        incidence = np.zeros((len(batch_indices), len(shingle_sets)))
        for column, start, count in zip(
            incidence, starts[batch_indices], doc_freqs[batch_indices]
        ):
            column[set_indices[start : start + count]] = 1
        intersection_sizes += (
            incidence.T * weights[offset : offset + _MATRIX_COLUMNS]
        ) @ incidence
    return intersection_sizes
