"""Count greedy WordPiece tokens in linear time without materializing them.

WordPiece tokenizers repeatedly take the longest vocabulary entry that matches at the current position in a word.
Following Song et al., "Fast WordPiece Tokenization" (2021), each node of the vocabulary trie stores a failure link,
where matching resumes after a mismatch, and the number of tokens emitted by following it. This avoids backtracking.
"""

import json
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import sentencepiece
from pyspark.sql import DataFrame

from jobtrail.llm.texts import with_computed_columns

# Prefix for word-initial pieces. It never occurs inside a word.
WORD_START = " "
_ROOT, _NOWHERE = 0, -1
# Each task caches piece counts by word and clears the cache once its words exceed this many characters in total.
_MAX_CACHED_CHARS = 1 << 22


class Automaton(NamedTuple):
    """A trie storing each node's children by character, failure link, and number of tokens popped along that link."""

    children: list[dict[str, int]]
    failure: list[int]
    n_popped: list[int]


def read_vocabulary(path: str) -> list[str]:
    """Read the vocabulary from a SentencePiece ``.model``, or from a WordPiece ``.json`` or one-piece-per-line file.

    Word-initial pieces are prefixed with `WORD_START`. SentencePiece control, unknown and byte pieces are excluded.
    """
    file = Path(path)
    if file.suffix == ".model":
        model = sentencepiece.SentencePieceProcessor(model_file=str(file))
        ids = list(range(model.get_piece_size()))
        entries = zip(
            model.id_to_piece(ids),
            model.is_control(ids),
            model.is_unknown(ids),
            model.is_byte(ids),
        )
        return [
            piece.replace("\N{LOWER ONE EIGHTH BLOCK}", WORD_START)
            for piece, *flags in entries
            if not any(flags)
        ]
    if file.suffix == ".json":
        model = json.loads(file.read_text(encoding="utf-8"))["model"]
        pieces, subword_prefix = model["vocab"], model.get("continuing_subword_prefix")
        if not subword_prefix:
            raise ValueError(f"{path} does not mark the pieces that continue a word")
    else:
        pieces, subword_prefix = file.read_text(encoding="utf-8").split(), "##"
    return [
        (
            piece[len(subword_prefix) :]
            if piece.startswith(subword_prefix)
            else WORD_START + piece
        )
        for piece in pieces
    ]


def build_automaton(pieces: Iterable[str]) -> Automaton:
    """Build the vocabulary trie, then compute its failure links and popped-token counts breadth-first."""
    children: list[dict[str, int]] = [{}]
    terminal_nodes = set()
    for piece in pieces:
        node = _ROOT
        for character in piece:
            node = children[node].setdefault(character, len(children))
            if node == len(children):
                children.append({})
        terminal_nodes.add(node)

    failure = [_NOWHERE] * len(children)
    n_popped = [0] * len(children)
    queue = deque([_ROOT])
    while queue:
        parent = queue.popleft()
        for character, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure[node], n_popped[node] = _ROOT, 1
                continue
            fallback = failure[parent]
            pop_count = n_popped[parent]
            while fallback != _NOWHERE and character not in children[fallback]:
                fallback, pop_count = failure[fallback], pop_count + n_popped[fallback]
            if fallback != _NOWHERE:
                failure[node], n_popped[node] = children[fallback][character], pop_count
    return Automaton(children, failure, n_popped)


def count_pieces(automaton: Automaton, word: str) -> int:
    """Return the number of pieces in a word's greedy tokenization, or 0 if tokenization fails."""
    children, failure, n_popped = automaton
    node, count = _ROOT, 0
    for character in WORD_START + word:
        while character not in children[node]:
            node, count = failure[node], count + n_popped[node]
            if node == _NOWHERE:
                return 0
        node = children[node][character]
    while node > _ROOT:
        node, count = failure[node], count + n_popped[node]
    return count if node == _ROOT else 0


class _PieceCountCache(dict):
    """A cache of piece counts by word, computed on first access."""

    def __init__(self, broadcast_automaton):
        super().__init__()
        self.shared_automaton = broadcast_automaton
        self.n_chars = 0

    def __missing__(self, word: str) -> int:
        if self.n_chars > _MAX_CACHED_CHARS:
            self.clear()
            self.n_chars = 0
        self.n_chars += len(word)
        count = self[word] = count_pieces(self.shared_automaton.value, word)
        return count


def count_tokens(
    documents: DataFrame, pieces: Iterable[str], column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, without a shuffle.

    Words are split on whitespace and have no length limit. A word that cannot be tokenized counts as one unknown
    token. All three counts are 0 for null or empty text, and duplicate rows get the same counts. Existing columns
    with these names are overwritten; other columns are preserved.
    """
    cache = _PieceCountCache(
        documents.sparkSession.sparkContext.broadcast(tuple(build_automaton(pieces)))
    )

    def compute_counts(texts: list[str]) -> Iterator[tuple[int, int, int]]:
        for text in texts:
            piece_counts = list(map(cache.__getitem__, text.split()))
            n_unknown = piece_counts.count(0)
            yield len(piece_counts), sum(piece_counts) + n_unknown, n_unknown

    return with_computed_columns(
        documents,
        column,
        "n_words bigint, n_tokens bigint, n_unknown bigint",
        compute_counts,
    )
