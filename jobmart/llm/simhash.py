"""Sliding-window SimHash fingerprints and an index for Hamming distance search."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from jobmart.llm.arrays import sizes_to_offsets, ranges, mix64

BLOCKS, BLOCK_BITS = 4, 16

_HASH_BASE = 0x9E3779B97F4A7C15
_BLOCK_STARTS = (np.arange(BLOCKS) << BLOCK_BITS)[:, None]


class Words(NamedTuple):
    """Hashes and offsets of the alphanumeric words in texts concatenated with single spaces."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray
    first_character: np.ndarray


def _fold_code_point(code_point: int) -> int:
    char = chr(code_point)
    return ord(char.casefold()[0]) if char.isalnum() else 0


def split_words(texts: Sequence[str]) -> Words:
    """Split ``texts`` into words and compute a case-insensitive hash of each."""
    code_points = np.frombuffer(
        "".join(f"{text} " for text in texts).encode("utf-32-le"), "<u4"
    )
    fold_table = np.bincount(code_points).astype(np.uint64)
    present = np.flatnonzero(fold_table)
    fold_table[present] = [
        _fold_code_point(code_point) for code_point in present.tolist()
    ]
    sums = fold_table.take(code_points)
    starts, ends = np.flatnonzero(np.diff(sums > 0, prepend=False)).reshape(-1, 2).T

    # A word's polynomial hash is a difference of prefix sums, rescaled to be position-independent.
    powers = np.full(len(code_points), _HASH_BASE, np.uint64).cumprod()
    sums *= powers
    first_terms = sums[starts]
    sums.cumsum(out=sums)
    scale = powers[::-1][starts] * pow(_HASH_BASE, -len(code_points), 2**64)
    hashes = mix64((sums[ends] - sums[starts] + first_terms) * scale)
    text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    return Words(
        hashes, starts, ends, np.searchsorted(starts, text_offsets), text_offsets
    )


def split_word_strings(text: str) -> list[str]:
    """Return the case-folded words that :func:`split_words` hashes, as strings."""
    return text.translate(
        {
            code_point: _fold_code_point(code_point) or " "
            for code_point in map(ord, set(text))
        }
    ).split()


def bigrams(hashes: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent words to produce the SimHash input features."""
    return mix64(hashes[:-1] * _HASH_BASE + hashes[1:])


class CumulativeBitCounts:
    """Per-bit prefix sums over features, for computing any window's SimHash in constant time."""

    def __init__(self, features: np.ndarray, max_window_size: int):
        self._counter = np.min_scalar_type(max_window_size)
        bits = np.unpackbits(features.view(np.uint8)).astype(self._counter, copy=False)
        # Add several counters per machine word (SWAR). Their carries cancel within any window.
        lanes = bits.reshape(-1, 64).view(np.uint64)
        self._sums = np.zeros((len(lanes) + 1, lanes.shape[1]), np.uint64)
        lanes.cumsum(axis=0, out=self._sums[1:])

    def _majority(self, counts: np.ndarray, threshold) -> np.ndarray:
        return np.packbits(counts.view(self._counter) > threshold).view(np.uint64)

    def sliding(self, size: int, count: int) -> np.ndarray:
        """Return the fingerprints of the first ``count`` complete windows of ``size`` features."""
        end_sums = self._sums[size : size + count]
        return self._majority(end_sums - self._sums[: len(end_sums)], size // 2)

    def whole(self) -> np.uint64:
        """Return the fingerprint of the full feature sequence."""
        return self._majority(self._sums[-1], (len(self._sums) - 1) // 2)[0]


def fingerprint(features: np.ndarray) -> np.uint64:
    """Compute the SimHash of ``features`` by majority vote on each bit."""
    return CumulativeBitCounts(features, len(features)).whole()


def sliding_fingerprints(
    features: np.ndarray,
    window_sizes: Sequence[int],
    stride: int = 2**12,
    strides: int = 16,
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(window size, start position, fingerprints)`` batches covering every window.

    Bits are counted in chunks of ``stride`` positions to fit the CPU cache. Each batch combines
    up to ``strides`` chunks.
    """
    max_size = max(window_sizes)
    for batch_start in range(0, len(features), stride * strides):
        chunks_by_size = {size: [] for size in window_sizes}
        for start in range(
            batch_start, min(batch_start + stride * strides, len(features)), stride
        ):
            bit_counts = CumulativeBitCounts(
                features[start : start + stride + max_size], max_size
            )
            for size, chunks in chunks_by_size.items():
                chunks.append(bit_counts.sliding(size, stride))
        for size, chunks in chunks_by_size.items():
            yield size, batch_start, np.concatenate(chunks)


class HammingIndex:
    """Finds all indexed fingerprints within a Hamming radius using multi-index hashing.

    Two fingerprints at most ``radius`` apart differ in at most ``radius // BLOCKS`` bits of some
    block (Norouzi, Punjani and Fleet, 2012). Each is indexed under all such variants of its blocks.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(2**BLOCK_BITS)) <= radius // BLOCKS
        )
        keys = (self._keys(fingerprints).T[:, :, None] ^ flip_masks).ravel()
        self._entries = (np.argsort(keys) // (BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        counts = np.bincount(keys, minlength=BLOCKS << BLOCK_BITS)
        self._is_filled = counts > 0
        self._offsets = sizes_to_offsets(counts).astype(np.int32)

    @staticmethod
    def _keys(fingerprints: np.ndarray) -> np.ndarray:
        blocks = fingerprints.view(np.uint16).reshape(-1, BLOCKS).T
        return np.add(blocks, _BLOCK_STARTS, order="C")

    def search(self, queries: np.ndarray) -> list[list[int]]:
        """Return all ``[query position, index position]`` pairs within the Hamming radius."""
        keys = self._keys(queries).ravel()
        hits = np.flatnonzero(self._is_filled.take(keys))
        keys = keys[hits]
        starts = self._offsets.take(keys)
        counts = self._offsets.take(keys + 1) - starts
        probes = hits.repeat(counts)
        candidates = self._entries.take(ranges(starts, counts))
        diff_bits = queries.take(probes, mode="wrap") ^ self._fingerprints.take(
            candidates
        )
        matches = np.flatnonzero(np.bitwise_count(diff_bits) <= self._radius)
        pairs = zip(
            (probes[matches] % max(len(queries), 1)).tolist(),
            candidates[matches].tolist(),
        )
        return [list(pair) for pair in sorted(set(pairs))]
