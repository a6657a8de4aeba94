"""Detect benchmark contamination in documents.

A sliding window of each item's size is fingerprinted at every position of every text, using SimHash
over word bigrams. A multi-index finds all items within a Hamming radius of the window, and these
candidates are verified by the weighted Jaccard similarity of their word shingles. A copy that
differs only in case or punctuation is at distance 0 and is always found; an edited copy is found if
it stays within the radius.

The items are broadcast in blocks of bounded size, and the documents are scanned once per block
without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    inline,
    log,
    map_from_entries,
    md5,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from jobmart.llm.arrays import iter_text_slices
from jobmart.llm.corpus import stored
from jobmart.llm.simhash import (
    HammingIndex,
    Words,
    bigrams,
    fingerprint,
    sliding_fingerprints,
    split_word_strings,
    split_words,
)
from jobmart.operators.joins import salted_lookup
from jobmart.sources.scratch import checkpoint

# Maximum size of the item text in one broadcast, unless a single item is larger.
BLOCK_BYTES = 2 * 2**20
SCAN_BYTES = 2**19

_LEAKS_TYPE = pa.list_(
    pa.struct(
        [
            ("item_id", pa.int64()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("similarity", pa.float64()),
        ]
    )
)

# An item's id, its space-joined words, and the weights of the shingles it shares with other items.
BenchmarkItem = tuple[int | None, str, dict[str, float]]


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection settings. A radius of 7 or 3 scans large benchmarks faster but allows fewer edits."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11

    def __post_init__(self):
        if (
            self.shingle_words < 2
            or not 0 < self.min_similarity <= 1
            or self.radius < 0
        ):
            raise ValueError(f"{self} cannot match anything sensibly")


def shingles(words: Sequence[str], size: int) -> set[str]:
    """Return the distinct word n-grams of length ``size``."""
    return {" ".join(words[i : i + size]) for i in range(len(words) - size + 1)}


def window_size(num_features: int) -> int:
    """Return an item's feature count, made odd to avoid ties and rounded down by at most 7%.

    Rounding keeps the number of window sizes logarithmic in the length of the longest item.
    """
    step = max(2, 2 ** (num_features.bit_length() - 5))
    return (num_features + 1) // step * step - 1


class _Scanner:
    """Scans texts for one block of benchmark items, using one Hamming index per window size."""

    def __init__(self, items: Sequence[BenchmarkItem], config: MatchConfig):
        self._items, self._matching = items, config
        words = split_words([text for _, text, _ in items])
        self._members = defaultdict(list)
        fingerprints = defaultdict(list)
        for item_idx, hashes in enumerate(
            np.split(words.hashes, words.first_word[1:])[:-1]
        ):
            size = window_size(len(hashes) - 1)
            self._members[size].append(item_idx)
            fingerprints[size].append(fingerprint(bigrams(hashes)[:size]))
        self._lengths = np.diff(words.first_word).tolist()
        self._indexes = {
            size: HammingIndex(np.array(item_fingerprints), config.radius)
            for size, item_fingerprints in fingerprints.items()
        }

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text, first word, item)`` indices for all windows within the radius of an item."""
        features = bigrams(words.hashes)
        text_offsets = words.first_word
        for size, offset, fingerprints in sliding_fingerprints(
            features, list(self._indexes)
        ):
            for window_idx, match_idx in self._indexes[size].search(fingerprints):
                text_idx = (
                    int(np.searchsorted(text_offsets, offset + window_idx, "right")) - 1
                )
                if offset + window_idx + size < text_offsets[text_idx + 1]:
                    yield text_idx, offset + window_idx, self._members[size][match_idx]

        # Treat a text shorter than the window size as a single window.
        feature_counts = np.diff(text_offsets) - 1
        short_indices = np.flatnonzero(
            (feature_counts > 0) & (feature_counts < max(self._indexes))
        )
        short_hashes = np.uint64(
            [
                fingerprint(features[text_offsets[i] : text_offsets[i + 1] - 1])
                for i in short_indices
            ]
        )
        for size, index in self._indexes.items():
            for pos, match_idx in index.search(short_hashes):
                if feature_counts[short_indices[pos]] < size:
                    yield short_indices[pos], text_offsets[
                        short_indices[pos]
                    ], self._members[size][match_idx]

    def _best_stretch(
        self, around: list[str], window_start: int, item_idx: int
    ) -> tuple[float, int, int]:
        """Return the similarity and first and last word indices of the best-matching span.

        Inserted or deleted words make a copy longer or shorter than the window at ``window_start``,
        so the span from the first to the last shingle that matches the item is scored as well.
        """
        _, text, weights = self._items[item_idx]
        size = self._matching.shingle_words
        item_shingles = shingles(text.split(), size)

        def sum_weights(shingle_set: set[str]) -> float:
            return sum(sorted(weights.get(shingle, 1.0) for shingle in shingle_set))

        def score_span(start: int, end: int) -> tuple[float, int, int]:
            span_shingles = shingles(around[start:end], size)
            return (
                sum_weights(item_shingles & span_shingles)
                / sum_weights(item_shingles | span_shingles),
                start,
                end - 1,
            )

        spans = [
            score_span(
                window_start, min(window_start + self._lengths[item_idx], len(around))
            )
        ]
        hits = [
            i
            for i in range(len(around))
            if " ".join(around[i : i + size]) in item_shingles
        ]
        if hits:
            spans.append(score_span(hits[0], hits[-1] + size))
        return max(spans, key=lambda span: span[0])

    def leaks(self, texts: list[str]) -> list[list[tuple]]:
        """For each text, return the most similar span per matched item, keeping the first on ties."""
        if not self._items:
            return [[] for _ in texts]
        words = split_words(texts)
        best_matches = [{} for _ in texts]
        for text_idx, window_start, item_idx in self._candidates(words):
            best_similarity = (
                best_matches[text_idx][item_idx][-1]
                if item_idx in best_matches[text_idx]
                else 0
            )
            if best_similarity == 1:
                continue
            length = self._lengths[item_idx]
            padding = ceil(length / self._matching.min_similarity) - length
            low = max(window_start - padding, words.first_word[text_idx])
            high = min(window_start + length + padding, words.first_word[text_idx + 1])
            char_offset = words.first_character[text_idx]
            starts = words.starts[low:high] - char_offset
            ends = words.ends[low:high] - char_offset
            context_words = split_word_strings(texts[text_idx][starts[0] : ends[-1]])
            similarity, first_word, last_word = self._best_stretch(
                context_words, window_start - low, item_idx
            )
            if (
                similarity >= self._matching.min_similarity
                and similarity > best_similarity
            ):
                start = int(starts[first_word])
                end = int(ends[last_word])
                best_matches[text_idx][item_idx] = (
                    self._items[item_idx][0],
                    start,
                    end,
                    similarity,
                )
        return [list(matches.values()) for matches in best_matches]


def _weight_items(benchmark: DataFrame, size: int) -> DataFrame:
    """Return the items that have at least one shingle, with their shingle weights.

    A shingle found in ``n`` distinct items has weight ``1 / (1 + ln n)``, which down-weights
    question templates shared by many items.
    """

    @arrow_udf("struct<words: string, shingles: array<string>>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        word_lists = [split_word_strings(text or "") for text in texts.to_pylist()]
        normalised_texts = pa.array(
            [" ".join(words) for words in word_lists], pa.string()
        )
        shingle_lists = pa.array(
            [sorted(shingles(words, size)) for words in word_lists],
            pa.list_(pa.string()),
        )
        return pa.StructArray.from_arrays(
            [normalised_texts, shingle_lists], ["words", "shingles"]
        )

    items = benchmark.select(
        col("item_id").cast("long"), extract_shingles("text").alias("item")
    )
    items = checkpoint(items.select("item_id", "item.*")).where(F.size("shingles") > 0)
    item_shingles = items.select(
        md5("words").alias("key"), explode("shingles").alias("shingle")
    )
    item_shingles = item_shingles.distinct()
    shared_shingles = item_shingles.groupBy("shingle").count().where(col("count") > 1)
    weight_entry = struct("shingle", 1 / (1 + log("count")))
    weights = (
        salted_lookup(item_shingles, shared_shingles, ["shingle"])
        .groupBy("key")
        .agg(map_from_entries(collect_list(weight_entry)).alias("weights"))
    )
    distinct_items = items.select(
        "item_id", "words", md5("words").alias("key")
    ).distinct()
    return stored(distinct_items.join(weights, "key", "left").drop("key"))


def _iter_item_blocks(items: DataFrame) -> Iterator[list[BenchmarkItem]]:
    """Yield blocks of items, buffering one at a time. Always yields at least one block."""
    block, block_size = [], 0
    for item_id, words, weights in items.toLocalIterator():
        if block and block_size + len(words) > BLOCK_BYTES:
            yield block
            block, block_size = [], 0
        block.append((item_id, words, weights or {}))
        block_size += len(words)
    yield block


def _iter_leak_columns(benchmark: DataFrame, config: MatchConfig) -> Iterator[Column]:
    """Yield one column per block of items, listing the items found in ``text``."""

    def build_leak_column(block: list[BenchmarkItem]) -> Column:
        broadcast_items = benchmark.sparkSession.sparkContext.broadcast(block)

        @arrow_udf(from_arrow_type(_LEAKS_TYPE))
        def scan_for_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scanner = _Scanner(broadcast_items.value, config)
            for texts in iter_text_slices(batches, SCAN_BYTES):
                yield pa.array(scanner.leaks(texts.to_pylist()), _LEAKS_TYPE)

        return scan_for_leaks("text")

    return map(
        build_leak_column,
        _iter_item_blocks(_weight_items(benchmark, config.shingle_words)),
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and matched item: ``doc_id, item_id, start, end, similarity``.

    ``benchmark`` has ``item_id`` and ``text``. The matched span is the zero-based character range
    ``[start, end)``. Texts are scanned without truncation, and null or empty texts never match.
    Items that are null or shorter than one shingle give no evidence of a leak and are skipped.
    Duplicate items count once, while duplicate documents are each reported. Null ids pass through.
    The result is empty if either input is empty, and other columns are ignored.
    """
    block_results = (
        checkpoint(docs.select("doc_id", inline(leaks)))
        for leaks in _iter_leak_columns(benchmark, config)
    )
    return reduce(DataFrame.union, block_results)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_leaks` finds no match."""
    for block_idx, leaks in enumerate(_iter_leak_columns(benchmark, config)):
        # Materialise the remaining rows so that a task never loads several blocks at once.
        docs = (stored(docs) if block_idx else docs).where(F.size(leaks) == 0)
    return docs
