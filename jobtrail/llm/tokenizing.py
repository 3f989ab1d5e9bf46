"""Token ids of many texts, running the tokenizer once per different word.

A byte-level BPE tokenizer never joins a space to visible text before it. Texts can therefore be cut at such
spaces, and the parts tokenized in any order, without changing an id.
"""

import json
import os
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from jobtrail.llm.texts import CHUNK_CHARS, chunk_by_size

ID_TYPE = np.dtype("<u4")
_WHITESPACE_BYTES = [
    chr(point).encode() for point in range(0x3001) if chr(point).isspace()
]
_WORDS_PER_CALL = 256


def load_tokenizer(definition: bytes) -> tuple[Tokenizer, np.ndarray | None]:
    """The tokenizer that a JSON file defines, set to neither truncate nor pad, and its `token_sizes`."""
    # A task has one core; the tokenizer's own threads would only add their memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, get_token_byte_lengths(tokenizer)


def get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """The bytes of text that each id stands for, or None if this tokenizer's texts may not be cut at spaces."""
    setup = json.loads(tokenizer.to_str())
    splitter = setup["pre_tokenizer"] or {}
    model = setup["model"]
    is_plain = (
        [splitter.get(key) for key in ("type", "use_regex", "add_prefix_space")]
        == ["ByteLevel", True, False]
        and not (
            setup["normalizer"]
            or model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
        )
        and not any(
            token["rstrip"] or token["lstrip"] or " " in token["content"]
            for token in setup["added_tokens"]
        )
    )
    if not is_plain:
        return None
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token in setup["added_tokens"]:
        sizes[token["id"]] = len(token["content"].encode())
    return sizes


def encode_texts(
    tokenizer: Tokenizer, sizes: np.ndarray | None, texts: Sequence[str]
) -> list[bytes]:
    """The ids of each whole text, as little-endian unsigned 32-bit numbers."""
    if sizes is None:
        return _encode_whole_texts(tokenizer, texts)
    column = pa.array(texts, pa.string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1)
    content = memoryview(data)
    cuts = _find_split_offsets(np.frombuffer(data, np.uint8, bounds[-1]))
    ids_between = _encode_words(tokenizer, sizes, data, cuts)

    # What lies before a text's first cut and after its last is no complete word, and is tokenized on its own.
    edges, middles = [], []
    firsts = np.searchsorted(cuts, bounds[:-1])
    lasts = np.searchsorted(cuts, bounds[1:]) - 1
    for start, end, first, last in zip(bounds, bounds[1:], firsts, lasts):
        has_cut = first <= last
        edges += (
            [content[start : cuts[first]], content[cuts[last] : end]]
            if has_cut
            else [content[start:end], b""]
        )
        middles.append(ids_between(first, last) if first < last else b"")
    outer = _encode_whole_texts(tokenizer, [str(edge, "utf-8") for edge in edges])
    return [b"".join(parts) for parts in zip(outer[::2], middles, outer[1::2])]


def _encode_whole_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> list[bytes]:
    return [
        np.array(encoding.ids, ID_TYPE).tobytes()
        for portion in chunk_by_size(texts, budget=1 << 16)
        for encoding in tokenizer.encode_batch_fast(portion, add_special_tokens=False)
    ]


def _find_split_offsets(data: np.ndarray) -> np.ndarray:
    """The places of the spaces that surely follow something other than white space."""
    may_be_white = np.zeros((256, 256), bool)
    for character in _WHITESPACE_BYTES:
        may_be_white[
            character[-2] if len(character) > 1 else slice(None), character[-1]
        ] = True
    cuts = []
    for start in range(0, len(data) + 1, CHUNK_CHARS):
        before = start + np.flatnonzero(
            data[2:][start : start + CHUNK_CHARS] == 32
        ).astype(np.int32)
        cuts.append(before[~may_be_white[data[before], data[before + 1]]] + 2)
    return np.concatenate(cuts)


def _encode_words(
    tokenizer: Tokenizer, sizes: np.ndarray, data: pa.Buffer, cuts: np.ndarray
) -> Callable[[int, int], bytes] | None:
    """Tokenize the different words, if there are any, and give a function for the ids between any two cuts."""
    if len(cuts) < 2:
        return None
    words = pa.Array.from_buffers(
        pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), data]
    ).dictionary_encode()
    _, offsets, spellings = words.dictionary.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(words.dictionary) + 1)
    stops = [*bounds[::_WORDS_PER_CALL], bounds[-1]]
    lines = [
        str(memoryview(spellings)[start:end], "utf-8")
        for start, end in zip(stops, stops[1:])
    ]
    ids = b"".join(_encode_whole_texts(tokenizer, lines))
    id_bounds = (
        np.searchsorted(np.cumsum(sizes[np.frombuffer(ids, ID_TYPE)]), bounds, "right")
        * ID_TYPE.itemsize
    )
    by_word = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, *map(pa.py_buffer, (id_bounds, ids))]
    )
    return (
        lambda first, last: by_word.take(words.indices[first:last])
        .buffers()[-1]
        .to_pybytes()
    )
