"""Byte-level BPE by tree reduction: encode two halves, then re-encode around their boundary.

A token pair is *stable* if re-encoding its bytes from scratch gives the same two tokens. A sequence
is the encoding of its bytes if and only if every adjacent pair is stable, because the first merge
to cross a token boundary in the full sequence would also cross it in that pair alone. Joining two
encodings therefore only requires re-encoding a window around the boundary, expanded until both ends
form stable pairs with the tokens outside it. This join is associative, with the empty sequence as
its identity.
"""

import base64
import heapq
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from jobmart.llm.arrays import sizes_to_offsets, ranges, iter_text_slices
from jobmart.llm.vocabulary import (
    SHARING_BYTES,
    SPLIT_PATTERN,
    WordCache,
    encode_by_word,
)

LEAF_BYTES = 4
# Number of adjacent nodes concatenated at each level of the decoding tree.
DECODING_FAN_IN = 64
# Maximum entries in each per-task cache, and maximum length of a cached key.
MEMO_ENTRIES, MEMO_KEY_LENGTH = 2**18, 64

Ids = tuple[int, ...]


class _BoundedCache(dict):
    """Memoises a function for short keys, evicting all entries when the cache is full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        value = self._function(key)
        if len(key) <= MEMO_KEY_LENGTH:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[key] = value
        return value


class TreeEncoder:
    """BPE encoder for a vocabulary in which a token's index is both its id and its merge rank."""

    def __init__(self, tokens: Sequence[bytes | None]):
        self._tokens = tokens
        self._ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._windows = _BoundedCache(self.merge)
        self._halves = _BoundedCache(self.reduce)

    def encode(self, text: str) -> list[int]:
        """Pre-tokenise ``text`` and return the token ids of its pieces in order."""
        ids = []
        for piece in self._split(text):
            ids += self._encode_piece(piece)
        return ids

    def _encode_piece(self, piece: str) -> Ids:
        # A piece in the vocabulary is encoded as one token, even if no merge sequence produces it.
        data = piece.encode()
        return (self._ranks[data],) if data in self._ranks else self.reduce(data)

    def reduce(self, data: bytes) -> Ids:
        """Encode ``data`` by recursively encoding and joining its halves."""
        if len(data) <= LEAF_BYTES:
            return self._windows[data]
        middle = len(data) // 2
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def join(self, left: Ids, right: Ids) -> Ids:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if not left or not right or self._settled(left[-1], right[0]):
            return left + right
        lookback = lookahead = 1
        while True:
            boundary_ids = left[-lookback:] + right[:lookahead]
            window = self._windows[
                b"".join([self._tokens[token_id] for token_id in boundary_ids])
            ]
            if lookback < len(left) and not self._settled(
                left[-lookback - 1], window[0]
            ):
                lookback *= 2
            elif lookahead < len(right) and not self._settled(
                window[-1], right[lookahead]
            ):
                lookahead *= 2
            else:
                return left[:-lookback] + window + right[lookahead:]

    def _settled(self, left_id: int, right_id: int) -> bool:
        return self._windows[self._tokens[left_id] + self._tokens[right_id]] == (
            left_id,
            right_id,
        )

    def merge(self, data: bytes) -> Ids:
        """Encode from single bytes, merging the leftmost lowest-rank pair until no merge applies."""
        ranks, size = self._ranks, len(data)
        # Linked list by byte offset: each token's end (0 inside a token) and its predecessor's start.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        pairs = (
            (ranks.get(data[pos : pos + 2]), pos, pos + 2) for pos in range(size - 1)
        )
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            for pair_start, pair_end in ((prev_starts[start], end), (start, ends[end])):
                if 0 <= pair_start < pair_end and data[pair_start:pair_end] in ranks:
                    heapq.heappush(
                        heap, (ranks[data[pair_start:pair_end]], pair_start, pair_end)
                    )
        return tuple([ranks[data[start:end]] for start, end in enumerate(ends) if end])


def read_tokens(path: str) -> list[bytes | None]:
    """Read ``base64 rank`` lines into a token list indexed by rank, with None for unused ranks."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    tokens = {int(rank): base64.b64decode(token) for token, _, rank in lines}
    if not {bytes([byte]) for byte in range(256)} <= set(tokens.values()):
        raise ValueError(f"{path} lacks a token for some byte")
    return [tokens.get(rank) for rank in range(max(tokens) + 1)]


def _concat_token_bytes(ids: pa.ListArray, vocab: pa.Array) -> pa.Array:
    """Decode each list of ids by concatenating its token bytes with a tree reduction."""
    nodes = vocab.take(ids.flatten())
    node_counts = ids.value_lengths().fill_null(0).to_numpy()
    while True:
        parent_counts = (-(-node_counts // DECODING_FAN_IN)).clip(min=1)
        parent_indices = ranges(0 * parent_counts, parent_counts)
        starts = (
            sizes_to_offsets(node_counts)[:-1].repeat(parent_counts)
            + DECODING_FAN_IN * parent_indices
        )
        offsets = pa.concat_arrays([pa.array(starts), pa.array([len(nodes)])])
        nodes = pc.binary_join(pa.ListArray.from_arrays(offsets, nodes), b"")
        node_counts = parent_counts
        if len(nodes) == len(ids):
            return nodes


class BytePairCodec:
    """BPE column functions backed by a rank file that is read on the driver and broadcast."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        self._tokens = spark.sparkContext.broadcast(read_tokens(ranks_path))

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        encoder = TreeEncoder(self._tokens.value)

        @WordCache
        def encode_words(words: pa.Array) -> pa.ListArray:
            ids = map(encoder.encode, words.to_numpy(zero_copy_only=False))
            return pa.array(ids, pa.list_(pa.int32()), size=len(words))

        for texts in iter_text_slices(batches, SHARING_BYTES // 4):
            yield encode_by_word(texts, encode_words)

    def round_trip(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[tuple[pa.ListArray, pa.Array]]:
        """Yield the token ids and decoded bytes for each slice of texts. Runs inside a task.

        Decoding separately when the ids are also needed would require a second Python worker and a
        copy of both the ids and the bytes.
        """
        vocab = pa.array(self._tokens.value, pa.binary())
        for ids in self._encoded(batches):
            yield ids, _concat_token_bytes(ids, vocab)

    def encode(self, text: Column | str) -> Column:
        """Encode text to ids without truncation or special tokens. Null gives an empty array."""

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encoded(batches)

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of its output.
        return encode.asNondeterministic()(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to bytes. Null gives empty bytes; an out-of-range id raises an error."""
        tokens = self._tokens

        @arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocab = pa.array(tokens.value, pa.binary())
            for batch in batches:
                for start in range(0, len(batch), 512):
                    yield _concat_token_bytes(batch[start : start + 512], vocab)

        return decode(ids)


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenise ``docs``, returning ``doc_id, n_tokens, ids`` for each input row.

    Null or empty texts produce no ids, and long texts are not truncated. Null document ids and
    duplicate rows pass through. Empty input gives empty output, and other columns are ignored.
    """
    encoded = docs.select("doc_id", codec.encode("text").alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")
