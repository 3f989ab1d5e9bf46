"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Benchmark items and documents are normalized the same way: A to Z are lowercased, and a word is a sequence of ASCII
letters, digits and non-ASCII characters. Each sliding window of an item is added to the automaton with spaces
around every word, so a single pass over a document finds all windows and matches only whole words.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from jobtrail.llm.arrays import bind, running
from jobtrail.llm.hashing import PUNCTUATION_TRANSLATION
from jobtrail.llm.texts import with_computed_columns, get_temp_column_name, whole_text
from jobtrail.operators.joins import lookup_join, union_by_name
from jobtrail.sources.scratch import materialize

WINDOW_WORDS = 10
# Bytes of item text per automaton. Each byte uses up to 400 bytes of memory in every Python worker.
AUTOMATON_BYTES = 1 << 20

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_MATCH_SCHEMA = """
    n_words bigint,
    item_ids array<string>,
    passages array<struct<first_word: int, end_word: int, start: int, end: int>>
"""


def find_benchmark_passages(
    documents: DataFrame,
    items: DataFrame,
    item_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with the overlap between its full ``text`` and the benchmark items, without a shuffle.

    ``items`` has an ``item_id`` and the text columns in ``item_columns``, such as a question and an answer. A window
    is ``window_words`` consecutive words of an item text, or the entire text if it is shorter. The new columns are:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching window;
    - ``item_ids``: the IDs of the items with a matching window, as sorted strings;
    - ``passages``: contiguous matched spans, as word indices and code point offsets in the original text, ends exclusive.

    Null text has zero words. Items with a null ID are matched but omitted from ``item_ids``, and duplicate items count
    once. Duplicate documents get the same result, and other columns pass through unless a new column replaces them.

    Item size is checked before broadcasting. Above ``automaton_bytes``, the items are sharded across several
    automata, each with its own scan whose matches are joined back; the result is the same.
    """
    item_texts = items.select(
        col("item_id").cast("string"),
        explode(array(*map(whole_text, item_columns))).alias("text"),
    )
    n_bytes = (
        item_texts.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[
            0
        ]
        or 1
    )
    n_shards = math.ceil(n_bytes / automaton_bytes)

    def scan_shard(df: DataFrame, shard_id: int) -> DataFrame:
        shard = item_texts.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id
        ).distinct()
        automaton = df.sparkSession.sparkContext.broadcast(
            _build_automaton(shard.collect(), window_words)
        )
        return with_computed_columns(
            df,
            "text",
            _MATCH_SCHEMA,
            lambda texts: (_scan_text(automaton.value, text) for text in texts),
        )

    annotated = scan_shard(documents, 0)
    if n_shards > 1:
        annotated = _merge_scan_matches(
            annotated,
            (
                scan_shard(documents.select("text"), shard_id)
                for shard_id in range(1, n_shards)
            ),
        )
    n_hit = aggregate(
        "passages",
        lit(0).cast("bigint"),
        lambda acc, passage: acc + passage.end_word - passage.first_word,
    )
    return annotated.withColumn("n_hit", n_hit)


def drop_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop documents that contain a window of any benchmark item, preserving the input schema."""
    packed = documents.select("text", struct("*").alias("document"))
    return (
        find_benchmark_passages(packed, items, **options)
        .filter(col("n_hit") == 0)
        .select("document.*")
    )


def _split_words(text: str) -> list[bytes]:
    return text.encode().translate(PUNCTUATION_TRANSLATION).split()


def _to_automaton_text(words: list[bytes]) -> str:
    """Format words as automaton input: one character per byte, with spaces around each word."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(
    items: Iterable[tuple[str | None, str]], window_words: int
) -> ahocorasick.Automaton | None:
    """Build an automaton mapping each window to its word count and item IDs. Return None if there are no windows."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = _split_words(text)
        for start in range(max(1, len(words) - window_words + 1) if words else 0):
            item_ids_by_window[
                _to_automaton_text(words[start : start + window_words])
            ].add(item_id)
    if not item_ids_by_window:
        return None
    automaton = ahocorasick.Automaton()
    for window, item_ids in item_ids_by_window.items():
        automaton.add_word(
            window, (window.count(" ") - 1, frozenset(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _find_window_matches(
    automaton: ahocorasick.Automaton, automaton_text: str
) -> Iterator[tuple[int, int, frozenset]]:
    """Yield ``(first_word, end_word, item_ids)`` for each window match, ordered by end position."""
    end_word, offset = 0, 1
    for last_index, (length, item_ids) in automaton.iter(automaton_text):
        end_word += automaton_text.count(" ", offset, last_index + 1)
        offset = last_index + 1
        yield end_word - length, end_word, item_ids


def _scan_text(
    automaton: ahocorasick.Automaton | None, text: str
) -> tuple[int, list[str], list[tuple]]:
    words = _split_words(text)
    intervals = []
    item_id_sets = set()
    for start, end, item_ids in (
        _find_window_matches(automaton, _to_automaton_text(words)) if automaton else ()
    ):
        item_id_sets.add(item_ids)
        while intervals and intervals[-1][1] >= start:
            start = min(start, intervals.pop()[0])
        intervals.append((start, end))
    word_spans = (
        [word.span() for word in _WORD_PATTERN.finditer(text)] if intervals else []
    )
    passages = [
        (start, end, word_spans[start][0], word_spans[end - 1][1])
        for start, end in intervals
    ]
    return len(words), sorted(frozenset().union(*item_id_sets)), passages


def _merge_scan_matches(found: DataFrame, scans: Iterable[DataFrame]) -> DataFrame:
    """Merge other scans of the same texts into ``found``. Only matches are materialized, once per scan and distinct text."""
    join_key = get_temp_column_name(found)
    matches_col = f"{join_key}_"
    digest = sha2(whole_text(), 256)
    scan_matches = [
        materialize(
            scan.filter(size("passages") > 0)
            .select(digest.alias(join_key), "item_ids", "passages")
            .distinct()
        )
        for scan in scans
    ]
    matches_agg = struct(
        *[flatten(collect_list(name)).alias(name) for name in ("item_ids", "passages")]
    )
    matches_by_text = materialize(
        union_by_name(*scan_matches)
        .groupBy(join_key)
        .agg(matches_agg.alias(matches_col))
    )

    def concat_matches(name: str) -> Column:
        return coalesce(concat(name, col(matches_col)[name]), name)

    columns = {
        "item_ids": array_sort(array_distinct(concat_matches("item_ids"))),
        "passages": _merge_passages(concat_matches("passages")),
    }
    return (
        lookup_join(found.withColumn(join_key, digest), matches_by_text, join_key)
        .withColumns(columns)
        .drop(join_key, matches_col)
    )


def _merge_passages(passages: Column) -> Column:
    """Merge overlapping or adjacent passages."""

    def merge_intervals(sorted_passages: Column, max_ends: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return coalesce(
                get(sorted_passages, index).first_word
                > get(max_ends, index - 1).end_word,
                lit(True),
            )

        return zip_with(
            F.filter(sorted_passages, lambda _, index: has_gap_before(index)),
            F.filter(max_ends, lambda _, index: has_gap_before(index + 1)),
            lambda first, last: first.withField("end_word", last.end_word).withField(
                "end", last.end
            ),
        )

    def merge_sorted(sorted_passages: Column) -> Column:
        ends = transform(
            sorted_passages, lambda passage: passage.dropFields("first_word", "start")
        )
        return bind(
            running(ends, greatest),
            lambda max_ends: merge_intervals(sorted_passages, max_ends),
        )

    return bind(sort_array(passages), merge_sorted)
