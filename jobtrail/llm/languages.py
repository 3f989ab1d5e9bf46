"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. All filters use the same hash functions and are stored slot by
slot, one bit per language, so the bitwise AND of an n-gram's slots gives the set of languages that contain it.
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from jobtrail.llm.hashing import distinct, hash_ngrams, find_run_starts
from jobtrail.llm.texts import (
    with_computed_columns,
    iter_arrow_rows,
    chunk_by_size,
    limit_arrow_batch_size,
    whole_text,
)
from jobtrail.operators.joins import lookup_join
from jobtrail.sources.scratch import materialize

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 3, 4, 5)
N_BLOOM_HASHES = 3
MAX_LANGUAGES = 1024
# Caps the total broadcast size. Beyond it, the false positive rate grows instead, which the scores correct for.
_MAX_FILTER_BYTES = 1 << 27
# A task flushes its n-gram counts once it has buffered this many, and pre-aggregates them in chunks a quarter that size.
_HELD_COUNTS = 1 << 20
# Spark holds each batch entirely off-heap, so limit the number of rows per output batch.
_BATCH_ROWS = 1 << 15
_MAX_NGRAM_ORDER = max(NGRAM_ORDERS)
# Alphabet indices reserved for the end-of-text marker and the space. Letters come after them.
_END, _SPACE = 0, 1
# Sentinel for positions where no valid n-gram starts: the first value after the 256 eight-language bitmasks.
_INVALID_NGRAM_MASK = np.uint16(256)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit ``i % 8`` of ``planes[i // 8, slot]`` stores that slot for ``languages[i]``."""

    languages: tuple[str, ...]
    planes: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's Bloom filter."""
        n_set_bits = [
            np.count_nonzero(self.planes[index // 8] & (1 << index % 8))
            for index in range(len(self.languages))
        ]
        return (np.array(n_set_bits) / (self.planes.shape[1] + 1)) ** N_BLOOM_HASHES


class _NgramCounts(NamedTuple):
    """Distinct n-gram hashes and their occurrence counts for one language."""

    language: str
    grams: np.ndarray
    counts: np.ndarray


def fit_language_filters(
    labelled: DataFrame,
    min_rate: float = 1e-6,
    min_relative_rate: float = 0.25,
    slots_per_gram: float = 8,
) -> LanguageFilters:
    """Fit the filters on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    An n-gram is added to a language's filter if its frequency in that language is at least ``min_rate``, and at least
    ``min_relative_rate`` times its highest frequency in any language. The first threshold bounds filter size regardless
    of corpus size. The second stops quotations and mislabelled rows from adding every n-gram to every language.
    """
    limit_arrow_batch_size(labelled.sparkSession)
    texts = labelled.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), whole_text().alias("text")
    )
    counts = materialize(
        texts.mapInArrow(_count_partition_ngrams, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent_ngrams = materialize(
        lookup_join(counts, totals, "lang", "inner")
        .select("lang", "gram", (col("n") / col("total")).alias("rate"))
        .filter(col("rate") >= min_rate)
        .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
        .filter(col("rate") >= min_relative_rate * col("highest"))
        .select("lang", "gram")
    )
    sizes = dict(frequent_ngrams.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    target_index_bits = math.ceil(
        math.log2(max([64, *sizes.values()]) * slots_per_gram)
    )
    max_index_bits = math.floor(math.log2(_MAX_FILTER_BYTES / (1 + len(sizes) // 8)))
    return _build_bloom_filters(
        frequent_ngrams,
        tuple(sorted(sizes)),
        1 << min(target_index_bits, max_index_bits),
    )


def identify_languages(
    documents: DataFrame, filters: LanguageFilters, column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``margin`` columns based only on each row's full text, without a shuffle.

    The score is the fraction of the text's n-grams found in the language's filter, corrected for false positives;
    the margin is its lead over the runner-up. Ties are broken alphabetically. Text that is null or has no letters
    gets ``und`` with a score of 0, as does every text if no languages were fitted. Duplicate rows get the same
    result, and other columns pass through unless a new column replaces them.
    """
    languages = filters.languages
    fp_rates = filters.false_positive_rates()
    planes = documents.sparkSession.sparkContext.broadcast(filters.planes)

    def predict_batch(texts: list[str]) -> Iterator[tuple]:
        hit_rates = _compute_hit_rates(texts, planes.value)[:, : len(languages)]
        for text, scores in zip(
            texts, np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1)
        ):
            if languages and any(map(str.isalpha, text)):
                runner_up, best = sorted([0.0, *scores])[-2:]
                yield languages[scores.argmax()], best, best - runner_up
            else:
                yield UNDETERMINED, 0.0, 0.0

    return with_computed_columns(
        documents,
        column,
        "lang_pred string, score double, margin double",
        predict_batch,
    )


def _encode_characters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the alphabet of the lowercased texts as code points, and the concatenated texts as indices into it.

    Each word is surrounded by single spaces, and each text is followed by an end marker.
    """
    padded = [f" {text.lower()} \0" for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    distinct_points = distinct(code_points).tolist()
    alphabet = [
        0,
        ord(" "),
        *(
            point
            for point in distinct_points
            if unicodedata.category(chr(point))[0] in "LM"
        ),
    ]
    char_id_lookup = np.full(
        distinct_points[-1] + 1, _SPACE, np.min_scalar_type(len(alphabet))
    )
    char_id_lookup[alphabet[_SPACE:]] = np.arange(_SPACE, len(alphabet))
    char_ids = char_id_lookup.take(code_points)
    char_ids[np.cumsum([len(text) for text in padded]) - 1] = _END
    keep_mask = np.ones(len(char_ids), bool)
    keep_mask[1:] = (char_ids[1:] != _SPACE) | (char_ids[:-1] != _SPACE)
    return np.array(alphabet, np.uint64), char_ids[keep_mask]


def _iter_ngram_hashes(
    alphabet: np.ndarray, char_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and text indices of all valid n-grams, one n-gram order at a time."""
    code_points = alphabet.take(char_ids)
    text_indices = _get_text_indices(char_ids)
    windows = _windows(char_ids)
    for order in NGRAM_ORDERS:
        hashes = hash_ngrams(code_points, order)
        is_valid = _is_valid_ngram(windows[:order, : len(hashes)])
        yield hashes[is_valid], text_indices[: len(hashes)][is_valid]


def _get_text_indices(char_ids: np.ndarray) -> np.ndarray:
    """Return the index of the text that each character belongs to."""
    lengths = np.diff(np.flatnonzero(char_ids == _END), prepend=-1)
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def _windows(char_ids: np.ndarray) -> np.ndarray:
    """Return sliding windows of the maximum n-gram length, one column per start position."""
    return sliding_window_view(
        np.pad(char_ids, (0, _MAX_NGRAM_ORDER - 1), constant_values=_END),
        _MAX_NGRAM_ORDER,
    ).T


def _is_valid_ngram(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the columns that are valid n-grams: within a single text and not a lone space."""
    return (
        windows[0] > _SPACE
        if len(windows) == 1
        else reduce(np.logical_and, (row != _END for row in windows))
    )


def _encode_windows(alphabet: np.ndarray, char_ids: np.ndarray) -> np.ndarray:
    """Encode each window as a base-``len(alphabet)`` integer, like ``np.ravel_multi_index`` but several times faster."""
    codes = np.zeros(
        len(char_ids), np.min_scalar_type(-(len(alphabet) ** _MAX_NGRAM_ORDER))
    )
    for row in _windows(char_ids):
        codes *= len(alphabet)
        codes += row
    return codes


def _decode_windows(alphabet: np.ndarray, codes: np.ndarray, length: int) -> np.ndarray:
    """Decode integer-encoded windows into columns of alphabet indices."""
    windows = np.empty((length, len(codes)), np.min_scalar_type(len(alphabet)))
    for row in windows[::-1]:
        quotients = codes // len(alphabet)
        row[:] = codes - quotients * len(alphabet)
        codes = quotients
    return windows


def _count_window_prefixes(
    alphabet: np.ndarray, windows: np.ndarray, counts: np.ndarray, order: int
) -> tuple[np.ndarray, ...]:
    """Return the hashes, counts and validity mask of the distinct window prefixes of length ``order``.

    Every n-gram is a window prefix. ``windows`` must be integer-encoded and sorted in ascending order, so that
    windows with the same prefix are adjacent and each n-gram is hashed only once.
    """
    prefix_codes = windows // len(alphabet) ** (_MAX_NGRAM_ORDER - order)
    starts = find_run_starts(prefix_codes)
    prefixes = _decode_windows(alphabet, prefix_codes[starts], order)
    return (
        hash_ngrams(alphabet[prefixes], order)[0],
        np.add.reduceat(counts, starts),
        _is_valid_ngram(prefixes),
    )


def _slots(grams: np.ndarray, n_slots: int) -> Iterator[np.ndarray]:
    """Compute the Bloom filter slots of each n-gram by double hashing. ``n_slots`` must be a power of two."""
    base = grams.astype(np.uint32)
    stride = (grams >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    return (
        (base + np.uint32(probe) * stride) & np.uint32(n_slots - 1)
        for probe in range(N_BLOOM_HASHES)
    )


def _probe_filters(grams: np.ndarray, planes: np.ndarray) -> Iterator[np.ndarray]:
    """For each plane, yield one bitmask per n-gram marking which of the plane's eight language filters match it."""
    slots = list(_slots(grams, planes.shape[1]))
    return (reduce(np.bitwise_and, map(plane.take, slots)) for plane in planes)


def _deduplicate_windows(
    alphabet: np.ndarray, char_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, ...] | None:
    """Return the sorted distinct windows, their counts, and the text index of each occurrence in the same order.

    Return None if the encoding would overflow int64, or if most windows are distinct and deduplication saves nothing.
    """
    if len(alphabet) ** _MAX_NGRAM_ORDER * n_texts > np.iinfo(np.int64).max:
        return None
    # Encoding the text index as the last digit allows a plain sort, which is several times faster than an argsort.
    sort_keys = _encode_windows(alphabet, char_ids) * np.int64(n_texts)
    sort_keys += _get_text_indices(char_ids)
    sort_keys.sort()
    windows = sort_keys // n_texts
    starts = find_run_starts(windows)
    if len(starts) > len(windows) / 2:
        return None
    return (
        windows[starts],
        np.diff(starts, append=len(windows)),
        sort_keys - windows * n_texts,
    )


def _iter_language_masks(
    texts: Sequence[str], planes: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the plane index and each n-gram's language bitmask and text index, for every n-gram order and plane.

    When n-grams repeat, as they do in most text, each distinct n-gram is looked up only once.
    """
    alphabet, char_ids = _encode_characters(texts)
    if deduplicated := _deduplicate_windows(alphabet, char_ids, len(texts)):
        windows, window_counts, text_indices = deduplicated
        for order in NGRAM_ORDERS:
            grams, counts, is_valid = _count_window_prefixes(
                alphabet, windows, window_counts, order
            )
            for plane_index, masks in enumerate(_probe_filters(grams, planes)):
                yield plane_index, np.repeat(
                    np.where(is_valid, masks, _INVALID_NGRAM_MASK), counts
                ), text_indices
    else:
        for grams, text_indices in _iter_ngram_hashes(alphabet, char_ids):
            for plane_index, masks in enumerate(_probe_filters(grams, planes)):
                yield plane_index, masks, text_indices


def _compute_hit_rates(texts: Sequence[str], planes: np.ndarray) -> np.ndarray:
    """Compute the fraction of each text's n-grams that match each language's filter.

    A histogram of bitmask values is built first, so that eight languages are counted in one step.
    """
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    hits = np.zeros((len(texts), len(planes), 8))
    ngram_totals = np.zeros((len(texts), len(planes), 1))
    n_bins = int(_INVALID_NGRAM_MASK) + 1
    for plane_index, masks, text_indices in _iter_language_masks(texts, planes):
        histogram = np.bincount(
            text_indices * n_bins + masks, minlength=len(texts) * n_bins
        )
        histogram = histogram.reshape(-1, n_bins)[:, :_INVALID_NGRAM_MASK]
        hits[:, plane_index] += histogram @ bits
        ngram_totals[:, plane_index, 0] += histogram.sum(axis=1)
    return (hits / np.maximum(ngram_totals, 1)).reshape(len(texts), 8 * len(planes))


def _count_ngrams(texts: Sequence[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the distinct n-gram hashes and their counts for each n-gram order."""
    alphabet, char_ids = _encode_characters(texts)
    if len(alphabet) ** _MAX_NGRAM_ORDER > np.iinfo(np.int64).max:
        # With more than about 6,000 distinct letters, the window encoding would overflow int64.
        return [
            np.unique(grams, return_counts=True)
            for grams, _ in _iter_ngram_hashes(alphabet, char_ids)
        ]
    windows, window_counts = np.unique(
        _encode_windows(alphabet, char_ids), return_counts=True
    )

    def count_valid_ngrams(order: int) -> tuple[np.ndarray, np.ndarray]:
        grams, counts, is_valid = _count_window_prefixes(
            alphabet, windows, window_counts, order
        )
        return grams[is_valid], counts[is_valid]

    return [count_valid_ngrams(order) for order in NGRAM_ORDERS]


def _count_ngrams_by_chunk(rows: Iterable[tuple[str, str]]) -> Iterator[_NgramCounts]:
    """Yield partial n-gram counts for one language and one chunk of its texts at a time."""
    for row_chunk in chunk_by_size(rows, lambda row: len(row[1]), 1 << 22):
        texts_by_language = defaultdict(list)
        for language, text in row_chunk:
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            for text_chunk in chunk_by_size(texts, budget=1 << 20):
                for grams, counts in _count_ngrams(text_chunk):
                    yield _NgramCounts(language, grams.view(np.int64), counts)


def _merge_counts(parts: Iterable[_NgramCounts]) -> list[_NgramCounts]:
    """Merge partial counts per language. Sorting is over twice as fast as an Arrow group-by on language and n-gram."""
    parts_by_language, merged = defaultdict(list), []
    for part in parts:
        parts_by_language[part.language].append(part)
    for language, language_parts in parts_by_language.items():
        grams = np.concatenate([part.grams for part in language_parts])
        sort_indices = grams.argsort()
        grams = grams[sort_indices]
        counts = np.concatenate([part.counts for part in language_parts])[sort_indices]
        starts = find_run_starts(grams)
        merged.append(
            _NgramCounts(language, grams[starts], np.add.reduceat(counts, starts))
        )
    return merged


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams per language, pre-aggregating them in bounded memory."""

    def get_size(part: _NgramCounts) -> int:
        return len(part.grams)

    partial_sums = map(
        _merge_counts,
        chunk_by_size(
            _count_ngrams_by_chunk(iter_arrow_rows(batches)),
            get_size,
            _HELD_COUNTS // 4,
        ),
    )
    for buffered_counts in chunk_by_size(
        partial_sums, lambda parts: sum(map(get_size, parts)), _HELD_COUNTS
    ):
        for language, grams, counts in _merge_counts(
            chain.from_iterable(buffered_counts)
        ):
            counts_table = pa.table(
                {"lang": pa.repeat(language, len(grams)), "gram": grams, "n": counts}
            )
            yield from counts_table.to_batches(_BATCH_ROWS)


def _build_bloom_filters(
    frequent_ngrams: DataFrame, languages: tuple[str, ...], n_slots: int
) -> LanguageFilters:
    """Build each language's Bloom filter on an executor, then combine the filters into bit-sliced planes."""

    def build_filter(grams: pa.Table) -> pa.Table:
        is_set = np.zeros(n_slots, bool)
        for slots in _slots(grams["gram"].to_numpy().view(np.uint64), n_slots):
            is_set[slots] = True
        return pa.table(
            {"lang": grams["lang"][:1], "bits": [np.packbits(is_set).tobytes()]}
        )

    bits_by_language = dict(
        frequent_ngrams.groupBy("lang")
        .applyInArrow(build_filter, "lang string, bits binary")
        .collect()
    )
    planes = np.zeros((math.ceil(len(languages) / 8), n_slots), np.uint8)
    for index, language in enumerate(languages):
        planes[index // 8] |= (
            np.unpackbits(np.frombuffer(bits_by_language[language], np.uint8))
            << index % 8
        )
    return LanguageFilters(languages, planes)
