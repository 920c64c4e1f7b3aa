"""Word-level caching, so that each distinct word is tokenised once.

Byte-level BPE first pre-tokenises text with a regex. No match extends from non-whitespace into whitespace,
and the regex has no lookbehind, so text can be split wherever whitespace begins without changing its tokens.
This module calls the resulting spans words. A few thousand distinct words make up most of a corpus.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from wattshed.llm.ragged import RaggedArray

# Maximum total size, in bytes, of the words whose token ids are cached across batches.
MEMO_BYTES = 4 * 2**20

_IS_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_MULTIBYTE_SPACES = [
    chr(code).encode() for code in range(0x80, 0x3001) if chr(code).isspace()
]
_IS_MULTIBYTE_SPACE_SUFFIX = np.isin(
    np.arange(2**16), [int.from_bytes(space[-2:]) for space in _MULTIBYTE_SPACES]
)


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return a vocabulary file's path in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def split_words(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Split texts into words, returning the flattened words and each text's offsets into them."""
    data = texts.values
    is_space = _IS_ASCII_SPACE[data]
    space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    preceding_bytes = (
        data[space_starts - 2].astype(np.uint16) << 8 | data[space_starts - 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_starts[~_IS_MULTIBYTE_SPACE_SUFFIX[preceding_bytes]]] = (
        is_boundary[texts.offsets]
    ) = True
    word_offsets = np.flatnonzero(is_boundary)
    return RaggedArray(data, word_offsets), np.searchsorted(word_offsets, texts.offsets)


class WordEncoder:
    """Encodes texts word by word, calling ``encode_words`` only on cache misses.

    The cache keeps the first words encountered, which in practice include the frequent ones.
    """

    def __init__(self, encode_words: Callable[[list[str]], RaggedArray]):
        self._encode_words = encode_words
        self._known = pa.array([], pa.large_binary())
        self._known_ids = RaggedArray(np.empty(0, np.int32), np.zeros(1, np.int64))

    def _look_up(self, words: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return the token ids of all distinct cached and new words, and each input word's index into them."""
        n_cached = len(self._known)
        dict_array = pa.concat_arrays(
            [self._known, words.to_binary()]
        ).dictionary_encode()
        cache_misses = (
            dict_array.dictionary[n_cached:]
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids = RaggedArray.stack([self._known_ids, self._encode_words(cache_misses)])
        n_to_cache = RaggedArray.of_bytes(dict_array.dictionary).row_at(MEMO_BYTES)
        self._known = dict_array.dictionary[:n_to_cache]
        self._known_ids = RaggedArray(
            ids.values[: ids.offsets[n_to_cache]], ids.offsets[: n_to_cache + 1]
        )
        return ids, dict_array.indices.to_numpy()[n_cached:]

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each text."""
        words, text_offsets = split_words(texts)
        ids, word_indices = self._look_up(words)
        return ids.take(word_indices).joined(text_offsets)

    def count(self, words: RaggedArray) -> np.ndarray:
        """Return the number of tokens in each word."""
        ids, word_indices = self._look_up(words)
        return ids.lengths[word_indices]
