"""Tests for bit-packed token files, using round trips and comparisons with full-text tokenization."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from shelflens.llm.batches import to_list_array, lengths_to_offsets
from shelflens.llm.encoders import (
    WORD_VOCABULARY,
    LibraryEncoder,
    PieceCache,
    vocabulary_path,
)
from shelflens.llm.packed_file import (
    PackedReader,
    PackedWriter,
    bits_per_token,
    pack,
    unpack,
)
from shelflens.llm.queries import packed_token_stream
from shelflens.llm.token_store import (
    read_manifest,
    read_span,
    read_tokens,
    write_tokens,
)
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def encoder():
    return LibraryEncoder(vocabulary_path(WORD_VOCABULARY), by_word=True)


def encode_with_reference_tokenizer(texts, name=WORD_VOCABULARY):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_ids_are_packed_lsb_first_at_minimum_bit_width():
    assert [bits_per_token(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    assert pack(np.array([1, 2, 7]), 3) == bytes([0b11_010_001, 0b1])
    with pytest.raises(ValueError, match="3 bits"):
        pack(np.array([8]), 3)


@pytest.mark.parametrize("bits", range(1, 33))
def test_packing_round_trips_at_every_bit_width(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 99), [0, 2**bits - 1]
    )
    content = pack(ids, bits)
    assert len(content) == -(-len(ids) * bits // 8)
    assert unpack(content, bits, len(ids)).tolist() == ids.tolist()


def test_reads_any_span_of_a_packed_file():
    ids, sink = np.arange(43), pa.BufferOutputStream()
    writer = PackedWriter(sink, bits=7, block_tokens=8)
    writer.add(pa.array([5, 6]), np.array([3, 17]), ids[:20])
    writer.add(pa.array([None], pa.int64()), np.array([23]), ids[20:])
    assert writer.finish() == (3, 43)
    content = sink.getvalue()
    reader = PackedReader(pa.BufferReader(content))
    assert reader.doc_ids.to_pylist() == [
        5,
        6,
        None,
    ] and reader.doc_offsets.tolist() == [0, 3, 20, 43]
    for start in range(44):
        for stop in range(start, 44):
            assert reader.read(start, stop).tolist() == list(range(start, stop))
    with pytest.raises(ValueError, match="not a complete file"):
        PackedReader(pa.BufferReader(content[:-1]))


def test_per_word_encoding_matches_full_text_encoding(encoder):
    for _ in range(2):
        assert encoder.encode(
            pa.array(["skipped", *EDGE_CASE_TEXTS])[1:]
        ).to_pylist() == encode_with_reference_tokenizer(EDGE_CASE_TEXTS)


def test_encodes_text_containing_the_word_delimiter(encoder):
    texts = ["\x7f alone", "in\x7fside and after\x7f"]
    assert encoder.encode(
        pa.array(texts)
    ).to_pylist() == encode_with_reference_tokenizer(texts)


def test_tokenizer_that_encodes_spaces_only_supports_full_text_encoding():
    name = "byte_bpe_50k.json"
    assert LibraryEncoder(vocabulary_path(name)).encode(
        pa.array(EDGE_CASE_TEXTS)
    ).to_pylist() == encode_with_reference_tokenizer(EDGE_CASE_TEXTS, name)
    with pytest.raises(ValueError, match="word by word"):
        LibraryEncoder(vocabulary_path(name), by_word=True)


@pytest.mark.parametrize(
    "max_bytes, expected", [(1000, ["a", "bb", "ccc"]), (0, ["a", "bb", "bb", "ccc"])]
)
def test_full_cache_evicts_only_newer_pieces(max_bytes, expected):
    cache, cache_misses = PieceCache(max_bytes), []

    def encode_as_length(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(
            [[len(piece)] for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    assert cache.encode(
        pa.array([["a", "bb", "a"], []]), encode_as_length
    ).to_pylist() == [[1, 2, 1], []]
    assert cache.encode(
        pa.array([["a", "bb", "ccc"]]), encode_as_length
    ).to_pylist() == [[1, 2, 3]]
    assert cache_misses == expected


def test_edge_case_rows_round_trip_in_doc_id_order(spark, encoder, tmp_path):
    docs = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        *[(20, "said again")] * 30,
        (21, generate_text(0, 60_000)),
        (None, "no id"),
    ]
    write_tokens(
        with_conflicting_columns(create_documents_df(spark, docs[::-1])),
        str(tmp_path),
        encoder,
        EOS_TOKEN_ID,
        block_tokens=16,
    )
    encoded_docs = [
        [*tokens, EOS_TOKEN_ID]
        for tokens in encode_with_reference_tokenizer(text for _, text in docs)
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc_id, offset, len(tokens), tokens)
        for (doc_id, _), offset, tokens in zip(docs, offsets, encoded_docs)
    ]
    assert_rows(read_tokens(spark, str(tmp_path)), expected)
    assert (
        read_span(spark, str(tmp_path), 5, 300).tolist() == sum(encoded_docs, [])[5:300]
    )
    with pytest.raises(FileExistsError):
        write_tokens(
            create_documents_df(spark, docs), str(tmp_path), encoder, EOS_TOKEN_ID
        )


def test_empty_input_creates_empty_store(spark, encoder, tmp_path):
    write_tokens(create_documents_df(spark, []), str(tmp_path), encoder, EOS_TOKEN_ID)
    assert_rows(read_tokens(spark, str(tmp_path)), [])
    assert len(read_span(spark, str(tmp_path), 0, 10)) == 0


def test_ignores_files_from_failed_task_attempts(spark, tmp_path):
    class FailOnceEncoder:
        vocabulary_size = 10

        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("stopped on purpose")
            return to_list_array(
                lengths_to_offsets([1] * len(texts)), texts.cast(pa.int32())
            )

    store = str(tmp_path / "a store")
    write_tokens(
        create_documents_df(
            spark, [(doc_id, str(doc_id % 10)) for doc_id in range(50)]
        ),
        store,
        FailOnceEncoder(),
        10,
    )
    assert (
        len(list((tmp_path / "a store" / "shards").iterdir()))
        == 2 * read_manifest(spark, store).count()
    )
    assert_rows(
        read_tokens(spark, store),
        [(doc_id, 2 * doc_id, 2, [doc_id % 10, 10]) for doc_id in range(50)],
    )


def test_full_corpus_matches_reference_tokenizer(spark, corpus_dir):
    docs = sorted(read_sample_rows(corpus_dir, "documents", "doc_id", "text"))
    encoded_docs = [
        np.array([*tokens, EOS_TOKEN_ID], "<u4")
        for tokens in encode_with_reference_tokenizer(text for _, text in docs)
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc_id, offset, len(tokens), zlib.crc32(tokens))
        for (doc_id, _), offset, tokens in zip(docs, offsets, encoded_docs)
    ]
    assert_rows(packed_token_stream(spark, corpus_dir), expected)
