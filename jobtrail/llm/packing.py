"""Pack documents into fixed-length sequences using shortest-pack-first histogram packing.

Following Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021), packs are planned from the
length histogram, whose size is independent of the corpus size. The plan is a short list of patterns with counts,
and the n-th segment of each length is assigned to the n-th slot of that length in the patterns.
"""

import heapq
import json
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    from_json,
    lit,
    pmod,
    posexplode,
    row_number,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from jobtrail.llm.texts import BATCH_BYTES, CHUNK_CHARS, with_computed_columns
from jobtrail.llm.tokenizing import ID_TYPE, encode_texts, load_tokenizer
from jobtrail.sources.scratch import materialize

SEQUENCE_TOKENS = 1024
# Maximum padding, as a fraction of all tokens, before segments are split further.
MAX_PADDING = 0.02
# Tokenize a full batch at a time, so that words repeat often enough to skip most tokenizer calls.
_TOKENIZE_CHUNK_CHARS = BATCH_BYTES + CHUNK_CHARS
_PLACEMENT_COLUMNS = ("length", "first_rank", "end_rank", "first_sequence", "offset")


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    max_padding: float = MAX_PADDING,
    keep_ids: bool = True,
) -> DataFrame:
    """Return segments from `tokenize_and_split_documents` with an ``ids_crc32`` checksum, placed as in `place_pieces`.

    A document that fits in one sequence is not split unless padding would exceed ``max_padding``, for example with
    many copies of a text just over half a sequence long. Segments of the lengths causing the padding are then split
    further, which requires a second pass over the texts. If ``keep_ids`` is false, token ids are not shuffled.
    """

    def materialize_segments(segments: DataFrame) -> tuple[DataFrame, dict[int, int]]:
        with_checksum = segments.select(
            "doc_id",
            "start",
            "length",
            crc32("ids").alias("ids_crc32"),
            "doc_tokens",
            "ids",
        )
        return _materialize_with_histogram(
            with_checksum if keep_ids else with_checksum.drop("ids"), capacity
        )

    initial_segments = tokenize_and_split_documents(
        documents, tokenizer_file, capacity, end_id
    )
    segments, histogram = materialize_segments(initial_segments)
    if splits := plan_splits(histogram, capacity, max_padding):
        segments, histogram = materialize_segments(
            _apply_splits(initial_segments, splits)
        )
    return _assign_placements(segments, histogram, capacity)


def tokenize_and_split_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id`` and split every ``capacity`` tokens. Does not shuffle.

    Each segment has ``doc_id``, its ``start`` offset in the document, ``length``, ``ids`` (little-endian uint32) and
    the document's ``doc_tokens``. A null or empty text yields only ``end_id``. Every row is processed, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_bytes()}
    )
    bytes_per_id = ID_TYPE.itemsize
    end_id_bytes = end_id.to_bytes(bytes_per_id, "little")
    bytes_per_segment = capacity * bytes_per_id

    def tokenize_and_split(texts: list[str]) -> Iterator[tuple[int, list[bytes]]]:
        # Load the tokenizer only on workers. Each caches it in its copy of the broadcast value for later tasks.
        if "loaded" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["loaded"] = load_tokenizer(
                tokenizer_broadcast.value["definition"]
            )
        for ids in encode_texts(*tokenizer_broadcast.value["loaded"], texts):
            ids += end_id_bytes
            yield len(ids) // bytes_per_id, [
                ids[start : start + bytes_per_segment]
                for start in range(0, len(ids), bytes_per_segment)
            ]

    return (
        with_computed_columns(
            documents,
            "text",
            "doc_tokens bigint, cuts array<binary>",
            tokenize_and_split,
            _TOKENIZE_CHUNK_CHARS,
        )
        .select("doc_id", "doc_tokens", posexplode("cuts").alias("number", "ids"))
        .select(
            "doc_id",
            (col("number").cast("bigint") * capacity).alias("start"),
            (F.length("ids") / bytes_per_id).cast("bigint").alias("length"),
            "ids",
            "doc_tokens",
        )
    )


def plan_packs(
    histogram: Mapping[int, int], capacity: int = SEQUENCE_TOKENS
) -> dict[tuple[int, ...], int]:
    """Return the number of packs for each pattern of lengths, given a histogram of segment lengths.

    Lengths are processed in descending order. Each is added to the shortest existing packs while it fits, one
    pattern at a time. Remaining segments go into new packs that hold as many of that length as possible.
    """
    if any(not 0 < (length or 0) <= capacity for length in histogram):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    pack_heap: list[tuple[int, tuple[int, ...], int]] = []

    def push_packs(pattern: tuple[int, ...], n_packs: int) -> None:
        if pattern and n_packs:
            heapq.heappush(pack_heap, (sum(pattern), pattern, n_packs))

    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and pack_heap and pack_heap[0][0] + length <= capacity:
            _, pattern, n_packs = heapq.heappop(pack_heap)
            n_placed = min(n_remaining, n_packs)
            push_packs((*pattern, length), n_placed)
            push_packs(pattern, n_packs - n_placed)
            n_remaining -= n_placed
        segments_per_pack = capacity // length
        push_packs((length,) * segments_per_pack, n_remaining // segments_per_pack)
        push_packs((length,) * (n_remaining % segments_per_pack), 1)

    patterns = Counter()
    for _, pattern, n_packs in sorted(pack_heap, reverse=True):
        patterns[pattern] += n_packs
    return patterns


def plan_splits(
    histogram: Mapping[int, int],
    capacity: int = SEQUENCE_TOKENS,
    max_padding: float = MAX_PADDING,
) -> dict[int, list[int]]:
    """Map the lengths to split to their part lengths, so that padding is at most ``max_padding`` plus one pack.

    Power-of-two fractions of the capacity fill packs exactly. Each pack's padding is attributed to its longest
    segment of any other length. The largest such fraction is split off the lengths that cause the most padding,
    repeating until the plan is within the padding budget.
    """
    aligned_lengths = [capacity >> shift for shift in range(capacity.bit_length())]
    token_budget = (
        sum(length * count for length, count in histogram.items()) * (1 + max_padding)
        + capacity
    )
    parts_by_length = {length: [length] for length in histogram}
    counts = Counter(histogram)
    while True:
        patterns = plan_packs(counts, capacity)
        padding_by_length = Counter()
        for pattern, n_packs in patterns.items():
            if unaligned_lengths := set(pattern).difference(aligned_lengths):
                padding_by_length[max(unaligned_lengths)] += n_packs * (
                    capacity - sum(pattern)
                )
        excess = capacity * sum(patterns.values()) - token_budget
        if excess <= 0 or not padding_by_length:
            return {
                length: parts
                for length, parts in parts_by_length.items()
                if len(parts) > 1
            }

        splits, counts = {}, Counter()
        for length, padding in padding_by_length.most_common():
            if excess > 0:
                prefix_length = next(part for part in aligned_lengths if part < length)
                splits[length], excess = (
                    prefix_length,
                    length - prefix_length,
                ), excess - padding
        for length, count in histogram.items():
            parts_by_length[length] = [
                subpart
                for part in parts_by_length[length]
                for subpart in splits.get(part, (part,))
            ]
            for part in parts_by_length[length]:
                counts[part] += count


def place_pieces(segments: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to segments from `tokenize_and_split_documents`.

    Only ``doc_id``, ``start`` and ``length`` are read. Other columns pass through at the cost of one shuffle, unless
    overwritten by the two output columns. The planner sees only the histogram; empty input yields no rows.
    """
    return _assign_placements(
        *_materialize_with_histogram(segments, capacity), capacity
    )


def assemble_sequences(
    placed_segments: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate placed segments into ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces`` (segment positions).

    Token ids are padded to ``capacity`` unless the token count is a power of two.
    """
    segments = col("pieces")
    n_tokens = col("n_tokens")
    ids = aggregate(segments, lit(b""), lambda acc, segment: concat(acc, segment.ids))
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    return (
        placed_segments.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(
                collect_list(struct("offset", "length", "doc_id", "start", "ids"))
            ).alias("pieces"),
        )
        .select(
            "sequence_id",
            n_tokens,
            rpad(
                ids,
                padded_length * ID_TYPE.itemsize,
                lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
            ).alias("ids"),
            transform(segments, lambda segment: segment.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def _apply_splits(segments: DataFrame, splits: Mapping[int, list[int]]) -> DataFrame:
    """Apply the result of `plan_splits` to segments from `tokenize_and_split_documents`. Does not shuffle."""
    bounds_json = json.dumps(
        {length: list(accumulate(parts, initial=0)) for length, parts in splits.items()}
    )
    planned_bounds = try_element_at(
        from_json(lit(bounds_json), "map<string, array<int>>"),
        col("length").cast("string"),
    )
    bounds = coalesce(planned_bounds, array(lit(0), col("length").cast("int")))
    part_start = col("first")
    part_length = col("bounds")[col("number") + 1] - col("first")
    ids = substring(
        "ids", part_start * ID_TYPE.itemsize + 1, part_length * ID_TYPE.itemsize
    )
    return (
        segments.withColumn("bounds", bounds)
        .select("*", posexplode("bounds").alias("number", "first"))
        .filter(part_start < col("length"))
        .withColumns(
            {
                "start": col("start") + part_start,
                "length": part_length.cast("bigint"),
                "ids": ids,
            }
        )
        .select(segments.columns)
    )


def _materialize_with_histogram(
    segments: DataFrame, capacity: int
) -> tuple[DataFrame, dict[int, int]]:
    payload = segments.drop("sequence_id", "offset")
    materialized = materialize(
        payload.select("doc_id", "start", "length", struct("*").alias("piece"))
    )
    return materialized, dict(materialized.groupBy("length").count().take(capacity + 1))


def _assign_placements(
    segments: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    placements = segments.sparkSession.createDataFrame(
        _build_placement_table(plan_packs(histogram, capacity))
    )
    sequence_id = col("first_sequence") + col("rank") - col("first_rank")
    return (
        _rank_within_length(segments, histogram)
        # Safe to broadcast: each length adds at most three patterns, so the capacity alone bounds the table size.
        .join(broadcast(placements), "length")
        .filter((col("rank") >= col("first_rank")) & (col("rank") < col("end_rank")))
        .select("piece.*", sequence_id.alias("sequence_id"), "offset")
    )


def _build_placement_table(patterns: Mapping[tuple[int, ...], int]) -> pa.Table:
    """Build a table mapping each slot of each pattern to a rank range among the segments of that length."""
    rows, n_sequences, next_rank = [], 0, Counter()
    for pattern, n_packs in patterns.items():
        for length, offset in zip(pattern, accumulate(pattern, initial=0)):
            placement = (
                length,
                next_rank[length],
                next_rank[length] + n_packs,
                n_sequences,
                offset,
            )
            rows.append(dict(zip(_PLACEMENT_COLUMNS, placement)))
            next_rank[length] += n_packs
        n_sequences += n_packs
    return pa.Table.from_pylist(
        rows, pa.schema((name, pa.int64()) for name in _PLACEMENT_COLUMNS)
    )


def _rank_within_length(segments: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the segments of each length from 0 by ranking within hash buckets and adding cumulative bucket offsets.

    With sqrt(n) buckets, where n is the count of the most common length, window partitions grow only as O(sqrt(n)).
    """
    n_buckets = math.isqrt(max(histogram.values(), default=1))
    bucketed = segments.withColumn(
        "bucket", pmod(xxhash64("doc_id", "start"), lit(n_buckets))
    )
    n_before = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", n_before.alias("n_before"))
    )
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("length", "bucket").orderBy("doc_id", "start")
        )
        - 1
    )
    return bucketed.join(bucket_offsets, ["length", "bucket"]).withColumn(
        "rank", col("n_before") + rank_in_bucket
    )
