"""Exact Jaccard similarity search with index-level and answer-level skipping.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017). Each token's
posting list is split into blocks by set size and sorted by token position, so one binary search
skips all entries in a block that cannot reach the required overlap. A query similar to the last
probed one skips the probe: its overlaps are computed incrementally from added and removed tokens.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from jobmart.llm.arrays import sizes_to_offsets, ranges


class TokenSet(NamedTuple):
    """A set's size and its tokens, sorted in a consistent global order.

    Tokens unique to this set may be omitted. They are treated as sorting first.
    """

    size: int
    tokens: np.ndarray


class _OverlapResult(NamedTuple):
    """A query's overlap counts with every set it could match given ``slack`` additional tokens."""

    size: int
    tokens: np.ndarray
    slack: int
    sets: np.ndarray
    overlaps: np.ndarray


class SkippingIndex:
    """Finds indexed sets with at least ``threshold_pct`` percent Jaccard similarity to a query."""

    def __init__(self, sets: Sequence[TokenSet], threshold_pct: int):
        self._percent = threshold_pct
        self._sizes = np.array([token_set.size for token_set in sets], np.int64)
        self._lengths = np.array(
            [len(token_set.tokens) for token_set in sets], np.int64
        )
        self._offsets = sizes_to_offsets(self._lengths)
        all_tokens = np.concatenate([token_set.tokens for token_set in sets])
        self._vocabulary, self._tokens = np.unique(all_tokens, return_inverse=True)
        self.probed = self.derived = 0

        set_ids = np.arange(len(sets)).repeat(self._lengths)
        suffix_lengths = self._offsets[1:][set_ids] - np.arange(len(set_ids))
        order = np.lexsort((-suffix_lengths, self._sizes[set_ids], self._tokens))
        self._owners = set_ids[order]
        tokens = self._tokens[order]
        sizes = self._sizes[self._owners]
        is_block_start = (np.diff(tokens, prepend=-1) != 0) | (
            np.diff(sizes, prepend=-1) != 0
        )
        token_ids = np.arange(len(self._vocabulary) + 1)
        self._list_starts = np.searchsorted(tokens, token_ids)
        self._first_blocks = np.searchsorted(tokens[is_block_start], token_ids)
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_sizes = sizes[is_block_start]
        # Composite key for binary search, ascending by block and then by token position.
        self._places = (is_block_start.cumsum() << 32) - suffix_lengths[order]

    def _needed(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        return -(-self._percent * (size + other_sizes) // (100 + self._percent))

    def _probe(self, size: int, tokens: np.ndarray, slack: int) -> _OverlapResult:
        """Find candidates with prefix and positional filtering, then count their exact overlaps."""
        self.probed += 1
        min_overlap = max(-(-self._percent * size // 100) - 2 * slack, 1)
        prefix = tokens[: max(len(tokens) - min_overlap + 1, 0)]
        block_counts = self._first_blocks[prefix + 1] - self._first_blocks[prefix]
        blocks = ranges(self._first_blocks[prefix], block_counts)
        required_overlaps = (
            self._needed(size, self._block_sizes[blocks]) - slack
        ).clip(min=1)
        can_match = required_overlaps <= (len(tokens) - np.arange(len(prefix))).repeat(
            block_counts
        )
        blocks = blocks[can_match]
        required_overlaps = required_overlaps[can_match]
        starts = self._block_starts[blocks]
        stops = np.searchsorted(
            self._places, ((blocks + 1) << 32) - required_overlaps, "right"
        )
        candidates = np.flatnonzero(
            np.bincount(self._owners[ranges(starts, stops - starts)])
        )

        lengths = self._lengths[candidates]
        is_shared = self._marks(tokens)[
            self._tokens[ranges(self._offsets[candidates], lengths)]
        ]
        overlaps = np.diff(sizes_to_offsets(is_shared)[sizes_to_offsets(lengths)])
        return _OverlapResult(size, tokens, slack, candidates, overlaps)

    def _marks(self, tokens: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(self._vocabulary), bool)
        mask[tokens] = True
        return mask

    def _holders(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each indexed set contains."""
        starts = self._list_starts[tokens]
        postings = ranges(starts, self._list_starts[tokens + 1] - starts)
        return np.bincount(self._owners[postings], minlength=len(self._sizes))

    def _derive(
        self, cached: _OverlapResult, size: int, tokens: np.ndarray
    ) -> np.ndarray | None:
        """Derive the overlaps with ``cached.sets``, or return None if other sets could match."""
        added = tokens[~self._marks(cached.tokens)[tokens]]
        if len(added) + max(cached.size - size, 0) > cached.slack:
            return None
        self.derived += 1
        removed = cached.tokens[~self._marks(tokens)[cached.tokens]]
        return (
            cached.overlaps
            + (self._holders(added) - self._holders(removed))[cached.sets]
        )

    def matches(self, queries: Iterable[TokenSet]) -> Iterator[np.ndarray]:
        """Yield each query's matching set indices. Keep similar queries adjacent for reuse."""
        cached = None
        for size, raw_tokens in queries:
            indices = np.searchsorted(self._vocabulary, raw_tokens)
            tokens = indices[self._vocabulary.take(indices, mode="clip") == raw_tokens]
            overlaps = None if cached is None else self._derive(cached, size, tokens)
            if overlaps is None:
                # Keep the slack below any required overlap so near matches still share a token.
                slack = self._percent * size // (4 * (100 + self._percent))
                cached = self._probe(size, tokens, slack)
                overlaps = cached.overlaps
            yield cached.sets[overlaps >= self._needed(size, self._sizes[cached.sets])]
