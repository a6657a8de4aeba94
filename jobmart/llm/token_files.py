"""Read and write a corpus as Huffman-coded token ids, in files sorted by ``doc_id``.

All files share one Huffman code, built from corpus-wide token frequencies. Integers are
little-endian, but the encoded bitstream is MSB-first::

    file   magic, ids per block (u32), vocabulary size (u32), a code length per id (u8), frames
    frame  counts of documents, ids, blocks and 32-bit words (i64 each),
           a bit offset per block (i64), the encoded words,
           per-document arrays of doc_id (i64), token count (i64) and doc_id null flag (u8)

Each block can be decoded independently from its bit offset. The manifest records each file's
starting token offset in the corpus.
"""

import os
import struct
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from jobmart.llm.arrays import (
    bounded_slices,
    split_bytes,
    flatten_bytes,
    sizes_to_offsets,
    iter_text_slices,
)
from jobmart.llm.huffman import CanonicalCode, compute_code_lengths
from jobmart.llm.task_files import (
    MANIFEST,
    created,
    resolve_new_folder,
    open_input_file,
    part_file_name,
)
from jobmart.llm.vocabulary import (
    SHARING_BYTES,
    WordCache,
    encode_by_word,
    find_word_starts,
)
from jobmart.operators.ordering import sort_globally, with_window_columns, running_sum
from jobmart.sources.files import Location
from jobmart.sources.scratch import checkpoint, staged

MAGIC = b"HUFIDS01"
MAX_CODE_BITS = 18
BLOCK_IDS = 512
# Target frame size, in bytes of uncompressed token ids. Documents never span frames.
FRAME_BYTES = 4 * 2**20
WORDS_PER_CALL = 256

_FILE_HEADER_FORMAT = "<8sII"
_FRAME_HEADER_FORMAT = "<qqqq"


class _TextEncoder:
    """Encodes text with a serialized tokenizer, treating special token strings as plain text."""

    def __init__(self, definition: str, id_type: np.dtype):
        # Avoid oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._id_type = id_type
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._words_stand_alone = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._word_ids = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._words_stand_alone:
            return encode_by_word(texts, self._word_ids)
        return self._encode_each(texts)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        id_lists = (
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        )
        arrays = [np.array(ids, self._id_type) for ids in id_lists]
        return pa.array(arrays, pa.list_(pa.from_numpy_dtype(self._id_type)))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated batches, then split the ids by word using byte lengths."""
        data, offsets = flatten_bytes(words)
        continues_batch = find_word_starts(data, offsets)[offsets]
        continues_batch[::WORDS_PER_CALL] = False
        ids = self._encode_each(
            split_bytes(data, offsets[~continues_batch], pa.string())
        ).values
        starts = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids.to_numpy()]), offsets
        )
        return pa.ListArray.from_arrays(starts, ids)


def _packed_ids(
    spark: SparkSession, definition: str, end_id: int, id_type: np.dtype
) -> Column:
    """Tokenize ``text``, append ``end_id`` and pack the ids as binary ``id_type`` values."""
    definition_broadcast = spark.sparkContext.broadcast(definition)

    @arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _TextEncoder(definition_broadcast.value, id_type)
        for texts in iter_text_slices(batches, SHARING_BYTES):
            ids = encoder.encode(texts)
            offsets = ids.offsets.to_numpy()
            ids_with_eos = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
            yield split_bytes(ids_with_eos, offsets + np.arange(len(offsets)))

    return tokenize("text")


def _count_token_ids(tokens: DataFrame, size: int, id_type: np.dtype) -> np.ndarray:
    """Return the corpus-wide frequency of each token id in a vocabulary of ``size`` ids."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for packed in (batch["ids"] for batch in batches):
            for rows in bounded_slices(packed, FRAME_BYTES):
                counts += np.bincount(
                    flatten_bytes(packed[rows])[0].view(id_type), minlength=size
                )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokens.select("ids").mapInArrow(count_partition, "id long, n long")
    totals = dict(partial_counts.groupBy("id").sum("n").collect())
    return np.array([totals.get(token_id, 0) for token_id in range(size)], np.int64)


def _encode_frame(
    docs: pa.RecordBatch, code: CanonicalCode, block_ids: int, id_type: np.dtype
) -> bytes:
    data, offsets = flatten_bytes(docs["ids"])
    ids = data.view(id_type)
    words, bit_offsets = code.encode(ids, block_ids)
    arrays = (
        bit_offsets,
        words,
        docs["doc_id"].fill_null(0).to_numpy().astype("<i8"),
        (np.diff(offsets) // id_type.itemsize).astype("<i8"),
        docs["doc_id"].is_null().to_numpy(zero_copy_only=False),
    )
    header = struct.pack(
        _FRAME_HEADER_FORMAT, len(docs), len(ids), len(bit_offsets), len(words)
    )
    return b"".join([header, *(array.tobytes() for array in arrays)])


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    max_code_bits: int = MAX_CODE_BITS,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the ids to a new ``folder``.

    Null or empty text encodes to ``end_id`` alone, and a very long text gets its own frame. Null
    ``doc_id`` values sort first. Rows with duplicate ``doc_id`` values are all written, ordered by
    their tokens. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = resolve_new_folder(spark, folder)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    vocab_size = max(end_id, *tokenizer.get_vocab().values()) + 1
    id_type = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")
    ids = _packed_ids(spark, tokenizer.to_str(), end_id, id_type)
    tokenized = docs.select(col("doc_id").cast("long"), ids.alias("ids"))

    with staged(spark, tokenized, compression="zstd") as tokens:
        code_lengths = compute_code_lengths(
            _count_token_ids(tokens, vocab_size, id_type), max_code_bits
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            frames = (
                b[rows]
                for b in batches
                for rows in bounded_slices(b["ids"], FRAME_BYTES)
            )
            first_frame = next(frames, None)
            if first_frame is None:
                return
            code = CanonicalCode(code_lengths)
            file_name = part_file_name(".ids")
            num_tokens = 0
            with created(folder, file_name) as file:
                file.write(
                    struct.pack(_FILE_HEADER_FORMAT, MAGIC, block_ids, vocab_size)
                    + code_lengths.tobytes()
                )
                for rows in chain([first_frame], frames):
                    file.write(_encode_frame(rows, code, block_ids, id_type))
                    num_tokens += rows["ids"].total_values_length // id_type.itemsize
            yield pa.record_batch({"name": [file_name], "n_tokens": [num_tokens]})

        sorted_docs = tokens.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "ids"
        )
        files = checkpoint(
            sorted_docs.mapInArrow(write_partition, "name string, n_tokens long")
        )

    manifest = with_window_columns(
        sort_globally(files, "name"), [], end=running_sum(col("n_tokens"))
    )
    start = col("end") - col("n_tokens")
    manifest.select("name", start.alias("start"), "n_tokens").write.parquet(
        f"{folder}/{MANIFEST}"
    )


class _Frame(NamedTuple):
    """A frame's token offset in its file, the byte offset of its payload, and its header counts."""

    start: int
    byte: int
    documents: int
    ids: int
    blocks: int
    words: int

    @property
    def words_at(self) -> int:
        return self.byte + 8 * self.blocks

    @property
    def documents_at(self) -> int:
        return self.words_at + 4 * self.words


class TokenFile:
    """Reader for an open token file, supporting full scans and block-level random access."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        offset, magic, self._block_ids, vocab_size = self._head(0, _FILE_HEADER_FORMAT)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self._code = CanonicalCode(self._array(offset, vocab_size, "u1"))
        self._frames = []
        start, offset = 0, offset + vocab_size
        while offset < file.size():
            frame = _Frame(start, *self._head(offset, _FRAME_HEADER_FORMAT))
            self._frames.append(frame)
            start = start + frame.ids
            offset = frame.documents_at + (8 + 8 + 1) * frame.documents
        self.n_tokens = start

    def _head(self, byte: int, header_format: str) -> tuple:
        """Read the header at offset ``byte`` and return its end offset followed by its fields."""
        size = struct.calcsize(header_format)
        return byte + size, *struct.unpack(
            header_format, self._file.read_at(size, byte)
        )

    def _array(self, byte: int, count: int, kind: str) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * np.dtype(kind).itemsize, byte), kind, count
        )

    def _decode(self, frame: _Frame, start: int, stop: int) -> np.ndarray:
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        bit_offsets = np.append(
            self._array(frame.byte, frame.blocks, "<i8"), 32 * frame.words
        )
        start_word = bit_offsets[start_block] // 32
        stop_word = -(-bit_offsets[stop_block] // 32)
        words = self._array(
            frame.words_at + 4 * start_word, stop_word - start_word, ">u4"
        )
        ids = self._code.decode(
            words,
            bit_offsets[start_block:stop_block] - 32 * start_word,
            self._block_ids,
        )
        return ids[start - start_block * self._block_ids :][: stop - start]

    def span(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, relative to this file."""
        parts = [
            self._decode(
                frame, max(start - frame.start, 0), min(stop - frame.start, frame.ids)
            )
            for frame in self._frames
            if max(start, frame.start) < min(stop, frame.start + frame.ids)
        ]
        return np.concatenate([np.empty(0, "<u4"), *parts])

    def documents(self, start: int) -> Iterator[pa.RecordBatch]:
        """Yield a ``doc_id, start, ids`` batch per frame, given the file's offset in the corpus."""
        for frame in self._frames:
            count = frame.documents
            doc_ids, sizes = self._array(frame.documents_at, 2 * count, "<i8").reshape(
                2, count
            )
            is_null = self._array(frame.documents_at + 16 * count, count, "bool")
            offsets = sizes_to_offsets(sizes)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, mask=is_null),
                    "start": start + frame.start + offsets[:-1],
                    "ids": split_bytes(self._decode(frame, 0, frame.ids), offsets),
                }
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset in the corpus) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
    """
    folder = Location(spark, folder).absolute()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with open_input_file(f"{folder}/{entry['name']}") as stream:
                file = TokenFile(stream)
                if file.n_tokens != entry["n_tokens"]:
                    raise ValueError(
                        f"{entry['name']} does not hold what the manifest says"
                    )
                yield from file.documents(entry["start"])

    manifest = spark.read.parquet(f"{folder}/{MANIFEST}/*.parquet")
    partitioned_manifest = manifest.repartitionByRange(max(manifest.count(), 1), "name")
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )
