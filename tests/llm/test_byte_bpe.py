"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflens.llm.byte_bpe import (
    ByteBpe,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from shelflens.llm.encoders import BYTE_VOCABULARY, vocabulary_path
from shelflens.llm.pair_merging import SegmentTree, SegmentTrees
from shelflens.llm.queries import byte_bpe_round_trip
from shelflens.llm.splitting import SPLIT_PATTERN
from tests.builders import as_frame
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    count_python_plan_nodes,
    read_sample_rows,
    with_conflicting_columns,
)

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


def load_bpe_and_reference_encoders(name):
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference_encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpe.from_file(
        vocabulary_path(name)
    ), lambda text: reference_encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def encoders():
    return load_bpe_and_reference_encoders(BYTE_VOCABULARY)


def test_segment_tree_tracks_leftmost_minimum_rank():
    rng = np.random.default_rng(0)
    ranks = rng.integers(0, 4, (5, 16))
    tree_indices = np.arange(5)
    trees = SegmentTrees(ranks)
    single_tree = SegmentTree(ranks[0])
    for _ in range(200):
        positions = rng.integers(0, 16, 5)
        ranks[tree_indices, positions] = rng.integers(0, 9, 5)
        trees.update(tree_indices, positions, ranks[tree_indices, positions])
        assert np.array_equal(
            trees.least(tree_indices), (ranks.min(axis=1), ranks.argmin(axis=1))
        )
        single_tree.update(int(positions[0]), int(ranks[0, positions[0]]))
        assert single_tree.least() == (ranks[0].min(), ranks[0].argmin())


def test_ties_merge_leftmost_first_and_in_vocabulary_piece_is_one_token():
    bpe = ByteBpe(SINGLE_BYTE_VOCAB | {b"aa": 256, b"xyz": 257})
    assert bpe.encode(pa.array(["aaaaa", "xyz", "xyzx"])).to_pylist() == [
        [256, 256, 97],
        [257],
        list(b"xyzx"),
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs"])) | st.text("ab '\ns1!"),
        min_size=1,
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(encoders, texts):
    bpe, reference_encode = encoders
    token_ids = bpe.encode(pa.array(texts))
    assert token_ids.to_pylist() == [reference_encode(text) for text in texts]
    assert bpe.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("companions", [1, 7, 8, 30])
def test_long_words_match_tiktoken_across_batch_sizes(encoders, companions):
    bpe, reference_encode = encoders
    rng = np.random.default_rng(companions)
    words = ["".join(rng.choice(list("aaacgté語"), 1000)) for _ in range(companions)]
    assert bpe.encode(pa.array(words)).to_pylist() == [
        reference_encode(word) for word in words
    ]


def test_multilingual_vocabulary_matches_tiktoken():
    bpe, reference_encode = load_bpe_and_reference_encoders(
        "byte_bpe_multi_50k.tiktoken"
    )
    assert bpe.encode(pa.array(EDGE_CASE_TEXTS)).to_pylist() == [
        reference_encode(text) for text in EDGE_CASE_TEXTS
    ]


def test_edge_cases_round_trip(spark, encoders):
    bpe, reference_encode = encoders
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (20, generate_text(0, 100_000)),
        (21, "ab" * 10_000),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, docs))
    expected = [
        (doc_id, reference_encode(text), (text or "").encode()) for doc_id, text in docs
    ]
    for result_df in (
        encode_and_decode(docs_df, bpe),
        decode_documents(encode_documents(docs_df, bpe), bpe),
    ):
        assert_rows(result_df.select("doc_id", "token_ids", "decoded"), expected)
        assert_conflicting_columns_preserved(result_df)
    assert_rows(encode_and_decode(create_documents_df(spark, []), bpe), [])


def test_invalid_token_ids_decode_to_null(spark):
    expected = [
        ([104, 105], b"hi"),
        ([195], b"\xc3"),
        ([], b""),
        (None, None),
        ([1, None], None),
    ]
    expected += [([-1], None), ([256], None), ([999], None)]
    tokens_df = as_frame(
        spark, "token_ids array<int>", [(token_ids,) for token_ids, _ in expected]
    )
    assert_rows(
        decode_documents(tokens_df, ByteBpe(SINGLE_BYTE_VOCAB | {b"hi": 257})), expected
    )


def test_full_corpus_is_encoded_once_and_matches_tiktoken(spark, corpus_dir, encoders):
    def compute_digests(doc_id, text):
        token_ids = encoders[1](text)
        text_bytes = (text or "").encode()
        return (
            doc_id,
            len(token_ids),
            sha256(" ".join(map(str, token_ids)).encode()).hexdigest(),
            sha256(text_bytes).hexdigest(),
        )

    result_df = byte_bpe_round_trip(spark, corpus_dir)
    assert count_python_plan_nodes(result_df) == 1
    assert_rows(
        result_df,
        [
            compute_digests(*row)
            for row in read_sample_rows(corpus_dir, "documents", "doc_id", "text")
        ],
    )
