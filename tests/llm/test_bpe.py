import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmart.llm import queries
from jobmart.llm.bpe import BytePairCodec, TreeEncoder, encode_documents, read_tokens
from jobmart.llm.vocabulary import (
    MULTILINGUAL_RANKS,
    SPLIT_PATTERN,
    WordCache,
    encode_by_word,
    get_vocabulary_path,
)
from tests.llm.support import (
    documents,
    sort_nulls_first,
    edge_case_rows,
    read_table_rows,
)

BYTES = [bytes([byte]) for byte in range(256)]
EDGE_CASE_TEXT_STRATEGY = st.text(" \n\t\x1c\x85  　'stlre1.é日—😀", max_size=30)


@pytest.fixture(scope="module")
def tokens():
    return read_tokens(get_vocabulary_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def encoder(tokens):
    return TreeEncoder(tokens)


@pytest.fixture(scope="module")
def library(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens) if token}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("abc", max_size=20), min_size=3, max_size=3),
)
def test_join_satisfies_monoid_laws_and_matches_merge_for_any_ranks(merges, parts):
    tree = TreeEncoder(BYTES + [merge.encode() for merge in merges])
    a, b, c = (tree.reduce(part.encode()) for part in parts)
    expected = tree.merge("".join(parts).encode())
    assert tree.join(tree.join(a, b), c) == tree.join(a, tree.join(b, c)) == expected
    assert tree.join((), a) == tree.join(a, ()) == a


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_encode_by_word_matches_tiktoken(encoder, library, texts):
    def encode(words):
        return pa.array(
            list(map(encoder.encode, words.to_pylist())), pa.list_(pa.int32())
        )

    assert encode_by_word(pa.array(texts), encode).to_pylist() == list(
        map(library, texts)
    )


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.lists(
            EDGE_CASE_TEXT_STRATEGY | st.text(" @AZ[`az{'s"), min_size=1, max_size=3
        ),
        max_size=5,
    ),
    st.sampled_from([0, 200, 2**20]),
)
def test_word_caching_and_eviction_preserve_token_ids(
    encoder, library, batches, max_bytes
):
    def encode(words):
        return pa.array(
            list(map(encoder.encode, words.to_pylist())), pa.list_(pa.int32())
        )

    cache = WordCache(encode, max_bytes)
    for texts in batches:
        assert encode_by_word(pa.array(texts), cache).to_pylist() == list(
            map(library, texts)
        )


@pytest.mark.parametrize(("max_bytes", "times"), [(2**20, 1), (0, 2)])
def test_word_is_cached_until_evicted_regardless_of_trailing_punctuation(
    max_bytes, times
):
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([[0]] * len(words))

    cache = WordCache(encode, max_bytes)
    for text in ("a cat, a cat.", "the cat!"):
        encode_by_word(pa.array([text]), cache)
    assert cache_misses.count(" cat") == times


@pytest.mark.parametrize(
    ("unit", "times"), [("a", 20001), ("=", 9999), (" ", 5000), ("ab", 333)]
)
def test_long_repeated_sequences_match_tiktoken(encoder, library, unit, times):
    assert encoder.encode(unit * times) == library(unit * times)


def test_edge_case_rows_round_trip(spark, library):
    codec = BytePairCodec(spark, get_vocabulary_path(MULTILINGUAL_RANKS))
    rows = edge_case_rows()
    encoded = encode_documents(documents(spark, rows), codec)
    actual = encoded.withColumn("decoded", codec.decode("ids")).collect()
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, len(library(text)), library(text), text.encode())
        for doc_id, text in texts
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(expected)
    assert encode_documents(documents(spark, []), codec).collect() == []


def digests(encode, doc_id, text):
    token_ids = np.array(encode(text), "<u4")
    return (
        doc_id,
        len(token_ids),
        *(hashlib.sha256(x).hexdigest() for x in (token_ids, text.encode())),
    )


def test_query_matches_tiktoken(spark, sample_dir, library):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [digests(library, *row) for row in rows]
    assert sort_nulls_first(
        queries.byte_pair_round_trip(spark, sample_dir).collect()
    ) == sort_nulls_first(expected)


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_query_handles_edge_cases_in_single_python_eval_node(
    spark, tmp_path, capsys, library, rows
):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.byte_pair_round_trip(spark, str(tmp_path))
    actual.explain()
    assert capsys.readouterr().out.count("EvalPython") == 1
    assert sort_nulls_first(actual.collect()) == sort_nulls_first(
        digests(library, doc_id, text or "") for doc_id, text in rows
    )
