"""Canonical, length-limited Huffman coding of token ids, implemented with NumPy."""

import numpy as np

from jobmart.llm.arrays import sizes_to_offsets

# The decoding table has an entry for every bit pattern of the longest code.
MAX_SUPPORTED_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``, with 0 for ids that never occur.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_SUPPORTED_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(f"cannot code {len(used_ids)} ids within {max_bits} bits")
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    levels, packages = [], counts[:0]
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order[:-1:2]] + weights[order[1::2]]
    num_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(levels):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class CanonicalCode:
    """A Huffman code defined by its lengths alone: codewords are assigned by length, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        used_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        pattern_counts = 1 << (self._width - lengths[used_ids].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[used_ids] = sizes_to_offsets(pattern_counts)[:-1].astype(
            np.uint64
        ) << (64 - self._width)
        self._id_of_pattern = used_ids.astype("<u4").repeat(pattern_counts)
        self._length_of_pattern = lengths[used_ids].repeat(pattern_counts)

    def encode(
        self, ids: np.ndarray, ids_per_block: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bitstream as big-endian 32-bit words, and the bit offset of each block of ids."""
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError("an id has no codeword")
        bit_offsets = sizes_to_offsets(lengths)[:-1]
        shifts = bit_offsets.astype(np.uint8) & 31
        # Sum the codewords that start in the same word; overflow bits spill into the next word.
        word_starts = np.flatnonzero(
            shifts < np.concatenate([np.uint8([1]), lengths[:-1]])
        )
        packed = np.add.reduceat(self._left_aligned[ids] >> shifts, word_starts)
        words = np.zeros(len(packed) + 1, np.uint32)
        words[:-1] = packed >> 32
        words[1:] |= packed.astype(np.uint32)
        return words.astype(">u4"), bit_offsets[::ids_per_block].astype("<i8")

    def decode(
        self, words: np.ndarray, block_offsets: np.ndarray, ids_per_block: int
    ) -> np.ndarray:
        """Decode ``ids_per_block`` ids from each bit offset, vectorising table lookups across blocks.

        Values after the last encoded id are padding, which the caller must truncate.
        """
        word_pairs = words.astype(np.int64) << 32
        word_pairs[:-1] |= words[1:]
        bit_offsets = block_offsets.astype(np.int64)
        ids = np.empty((ids_per_block, len(bit_offsets)), "<u4")
        for step_ids in ids:
            patterns = word_pairs.take(bit_offsets >> 5, mode="clip") >> (
                64 - self._width - (bit_offsets & 31)
            )
            patterns &= 2**self._width - 1
            self._id_of_pattern.take(patterns, mode="clip", out=step_ids)
            bit_offsets += self._length_of_pattern.take(patterns, mode="clip")
        return ids.T.ravel()
