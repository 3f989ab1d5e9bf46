"""Test that packing round-trips texts and that the packing plan matches a piece-by-piece reference implementation."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from jobtrail.llm import jobs
from jobtrail.llm.packing import (
    assemble_sequences,
    tokenize_and_split_documents,
    pack_documents,
    place_pieces,
    plan_splits,
    plan_packs,
)
from jobtrail.llm.tables import read_table, resolve_tokenizer_path
from jobtrail.llm.tokenizing import encode_texts, get_token_byte_lengths
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, words

EDGE_CASE_FRAGMENTS = [
    *" \n\t\0'\x1c\x85  　é\U0001f600",
    " ",
    "  ",
    "s",
    "'re",
    "12",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))


@pytest.fixture(scope="module")
def sizes(tokenizer):
    return get_token_byte_lengths(tokenizer)


def reference_token_ids(
    tokenizer: Tokenizer, text: str | None, *suffix_ids: int
) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids],
        "<u4",
    ).tobytes()


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, sizes, texts):
    assert encode_texts(tokenizer, sizes, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(sizes):
    word_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    assert sizes is not None and get_token_byte_lengths(word_tokenizer) is None
    assert encode_texts(word_tokenizer, None, ["Two  Words"]) == [
        reference_token_ids(word_tokenizer, "Two  Words")
    ]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 30)))
def test_plan_packs_matches_worst_fit_decreasing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_lengths.sort()
        if pack_lengths and pack_lengths[0] + length <= 32:
            pack_lengths[0] += length
        else:
            pack_lengths.append(length)
    packs = list(Counter(plan_packs(histogram, 32)).elements())
    assert sorted(map(sum, packs)) == sorted(pack_lengths)
    assert Counter(length for pack in packs for length in pack) == histogram


def test_plan_size_is_bounded_regardless_of_piece_count():
    rng = random.Random(1)
    assert (
        len(plan_packs({length: rng.randrange(10**12) for length in range(1, 1025)}))
        <= 3 * 1024
    )


def test_manifest_covers_each_token_once_with_low_padding(spark, sample_dir, tokenizer):
    documents = read_table(spark, sample_dir, "documents").collect()
    ids_by_doc = {
        row.doc_id: reference_token_ids(tokenizer, row.text, 0) for row in documents
    }
    pieces = jobs.packing_manifest(spark, sample_dir).collect()
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, 4 * piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[4 * piece.start : 4 * (piece.start + piece.length)]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) // 4 for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 1024
    )
    assert sequence_lengths.total() / (1024 * len(sequence_lengths)) > 0.99


def test_edge_case_and_duplicate_documents_round_trip(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, *[" ".join(words(random.Random(1), 9))] * 100]
    rows = [*enumerate(texts), (3, "x"), (None, "no id")]
    documents = make_df(spark, "documents", rows).withColumns(
        {name: lit("own") for name in ("ids", "start", "cuts")}
    )
    pieces = tokenize_and_split_documents(
        documents, resolve_tokenizer_path(jobs.PACKING_TOKENIZER), capacity=48, end_id=7
    )
    packed_df = place_pieces(
        pieces.withColumns({name: lit("own") for name in ("rank", "bucket", "offset")}),
        48,
    )
    pieces_by_doc = defaultdict(list)
    for sequence in assemble_sequences(packed_df, 48, pad_id=9).collect():
        n_padding = (
            0 if sequence.n_tokens in (1, 2, 4, 8, 16, 32) else 48 - sequence.n_tokens
        )
        assert sequence.ids[4 * sequence.n_tokens :] == b"\x09\0\0\0" * n_padding
        for offset, length, doc_id, start in sequence.pieces:
            pieces_by_doc[doc_id].append(
                (start, sequence.ids[4 * offset : 4 * (offset + length)])
            )
    expected = {
        doc_id: reference_token_ids(tokenizer, text, 7) * rows.count((doc_id, text))
        for doc_id, text in rows
    }
    assert {
        doc_id: b"".join(ids for _, ids in sorted(doc_pieces))
        for doc_id, doc_pieces in pieces_by_doc.items()
    } == expected


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 256), st.integers(1, 10**9)))
def test_plan_splits_bounds_padding_for_any_histogram(histogram):
    splits = plan_splits(histogram, 256, 0.02)
    counts = Counter()
    for length, count in histogram.items():
        for part in splits.get(length, [length]):
            counts[part] += count
    assert all(sum(parts) == length for length, parts in splits.items())
    n_tokens = sum(length * count for length, count in histogram.items())
    assert 256 * (sum(plan_packs(counts, 256).values()) - 1) <= 1.02 * n_tokens


def test_only_lengths_that_pack_inefficiently_are_split():
    assert plan_splits({600: 500, 424: 500, 1024: 9}) == {}
    assert plan_splits({600: 500, 424: 50, 1024: 9}) == {600: [512, 88]}


def test_documents_just_over_half_capacity_pack_with_low_padding(spark, tokenizer):
    texts = [" the" * 520] * 200 + [" the" * (1024 + 520), None, "short"]
    packed_df = pack_documents(
        make_df(spark, "documents", enumerate(texts)),
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
    )
    ids_by_doc = defaultdict(bytes)
    sequence_lengths = Counter()
    for piece in sorted(packed_df.collect()):
        assert (4 * piece.start, 4 * piece.length) == (
            len(ids_by_doc[piece.doc_id]),
            len(piece.ids),
        )
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        ids_by_doc[piece.doc_id] += piece.ids
        sequence_lengths[piece.sequence_id] += piece.length
    assert ids_by_doc == {
        doc_id: reference_token_ids(tokenizer, text, 0)
        for doc_id, text in enumerate(texts)
    }
    assert (
        max(sequence_lengths.values()) <= 1024
        and sequence_lengths.total() / (1024 * len(sequence_lengths)) > 0.98
    )
