"""Vocabulary file lookup and tokenization that encodes each distinct word only once."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobmart.llm.arrays import split_bytes, flatten_bytes

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that byte-level BPE applies before any merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Words are deduplicated within this many bytes of text. Larger values trade memory for speed.
SHARING_BYTES = 16 * 2**20
# Size limit for the per-task cache that reuses words and their token IDs across batches.
MAX_CACHE_BYTES = 32 * 2**20

_SPACE = 0x20
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_NON_SPACE_BYTE_MASK = np.array(
    [byte > _SPACE and byte not in _MULTIBYTE_SPACE_LEAD_BYTES for byte in range(256)]
)


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of :data:`SPLIT_PATTERN` boundaries whose two sides tokenize independently.

    These fall at a space followed by non-whitespace in the same text, and at any ASCII character
    that terminates a run of ASCII letters.
    """
    is_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == _SPACE)
    is_start[spaces] = _NON_SPACE_BYTE_MASK[data[1:][spaces]]
    is_start[offsets[1:] - 1] = False
    is_letter = (data | 0x20) - ord("a") < 26
    is_start[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_start


class WordCache:
    """Per-word cache of ``encode`` results that resets when it exceeds ``max_bytes``."""

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._words = self._ids = None

    def __call__(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word. ``words`` must not contain duplicates."""
        if (
            self._words is None
            or self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            self._words, self._ids = words, self._encode(words)
            return self._ids
        # Look up the cached words in the input so the hash table is built from the smaller side.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = words.filter(cache_indices < 0)
        if len(misses):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays([self._ids, self._encode(misses)])
            self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)


def encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the token IDs of ``texts``, calling ``encode`` only on their distinct words."""
    data, offsets = flatten_bytes(texts)
    is_start = find_word_starts(data, offsets)
    is_start[offsets] = True
    bounds = np.flatnonzero(is_start)
    words = split_bytes(data, bounds, pa.string()).dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.searchsorted(bounds, offsets)), ids.values
    )
