"""Test the WordPiece automaton against brute-force greedy matching and an independent tokenizer."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, models

from jobtrail.llm import jobs
from jobtrail.llm.tables import read_table, resolve_tokenizer_path
from jobtrail.llm.token_counts import (
    build_automaton,
    count_pieces,
    count_tokens,
    read_vocabulary,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpus import make_df


def greedy_token_count(pieces: set[str], word: str) -> int:
    remaining, count = " " + word, 0
    while remaining:
        match_length = max(
            (len(piece) for piece in pieces if remaining.startswith(piece)), default=0
        )
        if not match_length:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sets(st.tuples(st.booleans(), st.text("abc", max_size=5)), max_size=30),
    st.text("abc", min_size=1),
)
def test_automaton_count_matches_greedy_reference(entries, word):
    pieces = {" " * starts_word + letters for starts_word, letters in entries}
    assert count_pieces(build_automaton(pieces), word) == greedy_token_count(
        pieces, word
    )


def test_document_token_counts_match_wordpiece_tokenizer(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    pieces = read_vocabulary(resolve_tokenizer_path(jobs.DEFAULT_VOCABULARY_FILE))
    entries = [
        "[UNK]",
        *(piece if piece.startswith(" ") else "##" + piece for piece in pieces),
    ]
    model = models.WordPiece(
        {entry: n for n, entry in enumerate(entries)}, max_input_chars_per_word=10**6
    )
    expected = [
        (
            row.doc_id,
            len(row.text.split()),
            sum(len(model.tokenize(" " + word)) for word in row.text.split()),
        )
        for row in read_table(spark, folder, "documents").collect()
    ]
    assert to_sorted_tuples(
        jobs.document_token_counts(spark, folder).drop("n_unknown")
    ) == sorted(expected)


def test_reads_wordpiece_vocabulary_from_text_and_json(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\n")
    Tokenizer(models.WordPiece({"un": 0, "##able": 1})).save(
        str(tmp_path / "pieces.json")
    )
    assert (
        read_vocabulary(tmp_path / "vocab.txt")
        == read_vocabulary(tmp_path / "pieces.json")
        == [" un", "able"]
    )
    with pytest.raises(ValueError, match="does not mark"):
        read_vocabulary(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (0, None),
        (1, " \n"),
        (2, "aaa b\taab"),
        (2, "aaa b\taab"),
        (None, "a" * 1_000_001),
    ]
    documents = make_df(spark, "documents", rows).withColumn("n_tokens", lit("stale"))
    counts_df = count_tokens(documents, [" a", "a", "aa", "aaaab"]).select(
        "doc_id", "n_words", "n_tokens", "n_unknown"
    )
    assert to_sorted_tuples(counts_df) == [
        (None, 1, 500_001, 0),
        (0, 0, 0, 0),
        (1, 0, 0, 0),
        (2, 3, 4, 2),
        (2, 3, 4, 2),
    ]
