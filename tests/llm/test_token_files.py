import zlib
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobmart.llm import queries, token_files
from jobmart.llm.huffman import CanonicalCode, compute_code_lengths
from jobmart.llm.vocabulary import TOKENIZER, get_vocabulary_path
from tests.llm.support import (
    documents,
    sort_nulls_first,
    edge_case_rows,
    read_table_rows,
)


def expected(rows, tokenizer_name=TOKENIZER):
    """Yield the expected ``(doc_id, start, ids)`` rows by encoding each text independently."""
    tokenizer = Tokenizer.from_file(get_vocabulary_path(tokenizer_name))
    start = 0
    tokenizer.encode_special_tokens = True
    for doc_id, text in sort_nulls_first(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        yield doc_id, start, np.array(ids, "<u4").tobytes()
        start += len(ids)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10**9), min_size=2, max_size=8), st.integers(3, 6))
def test_length_limited_codes_are_optimal(counts, max_length):
    lengths = compute_code_lengths(np.array([0, *counts]), max_length).tolist()
    assert (
        lengths[0] == 0
        and max(lengths) <= max_length
        and sum(2.0**-n for n in lengths[1:]) == 1
    )
    candidates = combinations_with_replacement(range(1, max_length + 1), len(counts))
    valid_lengths = [
        candidate for candidate in candidates if sum(2.0**-n for n in candidate) <= 1
    ]
    assert np.dot(counts, lengths[1:]) == min(
        np.dot(valid_lengths, sorted(counts, reverse=True))
    )


def test_rejects_too_many_symbols_for_max_code_length():
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(9, int), 3)


def test_codewords_are_canonical():
    words, checkpoints = CanonicalCode(np.uint8([2, 1, 3, 3])).encode(
        np.array([0, 1, 2, 3]), 2
    )
    assert f"{words[0]:032b}".startswith("10" + "0" + "110" + "111")
    assert checkpoints.tolist() == [0, 3]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 39), min_size=1, max_size=300), st.integers(1, 20))
def test_blocks_decode_independently(ids, block_size):
    code = CanonicalCode(compute_code_lengths(2 ** np.arange(40), 17))
    words, checkpoints = code.encode(np.array(ids), block_size)
    assert code.decode(words, checkpoints, block_size)[: len(ids)].tolist() == ids
    for block_index in range(len(checkpoints)):
        expected_ids = ids[block_index * block_size :][:block_size]
        assert (
            code.decode(words, checkpoints[[block_index]], block_size)[
                : len(expected_ids)
            ].tolist()
            == expected_ids
        )


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_order(
    spark, tmp_path, monkeypatch, as_if_large, name
):
    monkeypatch.setattr(token_files, "FRAME_BYTES", 64)
    output_dir = tmp_path / "ids"
    docs = documents(spark, edge_case_rows())
    token_files.write_token_files(
        docs, str(output_dir), get_vocabulary_path(name), 0, block_ids=7
    )
    expected_rows = list(expected(edge_case_rows(), name))
    assert (
        sort_nulls_first(token_files.read_token_files(spark, str(output_dir)).collect())
        == expected_rows
    )

    files = [
        token_files.TokenFile(pa.OSFile(str(path)))
        for path in sorted(output_dir.glob("*.ids"))
    ]
    spans = [
        file.span(start, start + 997)
        for file in files
        for start in range(0, file.n_tokens, 997)
    ]
    assert len(files) > 1
    assert np.concatenate(spans).tobytes() == b"".join(
        ids for _, _, ids in expected_rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_with_zero_or_one_distinct_token_id(spark, tmp_path, rows):
    output_dir = f"{tmp_path}/ids"
    token_files.write_token_files(
        documents(spark, rows), output_dir, get_vocabulary_path(TOKENIZER), 0
    )
    assert sort_nulls_first(
        token_files.read_token_files(spark, output_dir).collect()
    ) == list(expected(rows))


def test_query_matches_reference_tokenizer(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected_rows = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, start, ids in expected(rows)
    ]
    assert (
        sort_nulls_first(queries.token_file_contents(spark, sample_dir).collect())
        == expected_rows
    )
