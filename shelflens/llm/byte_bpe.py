"""Byte-level BPE encoding and decoding of documents using a token rank file.

Encoding needs no shuffle: each task splits its texts with a regex and merges only the pieces it has not cached.
"""

import base64
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.functions.names import unused_name
from shelflens.llm.batches import (
    to_binary_array,
    to_list_array,
    bounded_slices,
    map_texts,
    lengths_to_offsets,
)
from shelflens.llm.encoders import PieceCache, broadcast_encoder
from shelflens.llm.pair_merging import PairRanks, merge_pieces
from shelflens.llm.splitting import SPLIT_PATTERN, make_splitter

_DECODED_PER_SLICE = 1_000_000


class ByteBpe:
    """A BPE tokenizer in which a token's rank is both its id and its merge priority. Every byte must be a token."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._split = make_splitter(pattern)
        self.vocabulary_size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.vocabulary_size)],
            pa.binary(),
        )
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], dtype=np.int32
        )
        self._pairs = PairRanks(ranks)
        self._cache = PieceCache()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. A null text produces an empty list."""
        return self._cache.encode(
            self._split(texts.cast(pa.string())), self._encode_pieces
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        ids = id_lists.flatten()
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, self.vocabulary_size))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        decoded = to_binary_array(
            lengths_to_offsets(pc.binary_length(tokens).fill_null(0).to_numpy())[
                offsets
            ],
            tokens.buffers()[2],
        )
        unknown_counts = np.diff(
            lengths_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[offsets]
        )
        return pc.if_else(
            pc.and_(id_lists.is_valid(), pa.array(unknown_counts == 0)), decoded, None
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Apply BPE merges. A piece in the vocabulary maps directly to its token, even if no merges produce it."""
        piece_bytes = np.frombuffer(
            "".join(pieces.to_pylist()).encode(), dtype=np.uint8
        )
        merged = to_list_array(
            *merge_pieces(
                pc.binary_length(pieces).to_numpy(),
                self._byte_tokens[piece_bytes],
                self._pairs,
            )
        )
        vocab_ids = pc.index_in(pieces.cast(pa.binary()), self._tokens)
        return pc.if_else(
            vocab_ids.is_valid(),
            to_list_array(np.arange(len(vocab_ids) + 1), vocab_ids.fill_null(0)),
            merged,
        )


def encode_documents(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Add ``token_ids`` for each full text, matching the output of tiktoken without special tokens.

    Null and empty texts produce no ids, and special token strings are encoded as ordinary text. Rank ties merge
    the leftmost pair first. Rows are encoded independently, so document ids and duplicate rows have no effect.
    """
    bpe_bc = broadcast_encoder(docs.sparkSession, bpe)
    return docs.withColumn(
        "token_ids",
        map_texts(lambda texts: bpe_bc.value.encode(texts), "array<int>", "text"),
    )


def decode_documents(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, which is binary because the ids may end mid-character.

    An empty list decodes to empty bytes. A null list, or one containing a null or unknown id, decodes to null.
    """
    bpe_bc = broadcast_encoder(docs.sparkSession, bpe)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for rows in bounded_slices(
                pc.list_value_length(id_lists).fill_null(0).to_numpy(),
                _DECODED_PER_SLICE,
            ):
                yield bpe_bc.value.decode(id_lists[rows])

    return docs.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


def encode_and_decode(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Apply :func:`encode_documents` followed by :func:`decode_documents` in a single Python UDF."""
    bpe_bc = broadcast_encoder(docs.sparkSession, bpe)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = bpe_bc.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, bpe_bc.value.decode(ids)], ["token_ids", "decoded"]
        )

    temp_col = unused_name("_both", docs)
    result = docs.withColumn(
        temp_col,
        map_texts(round_trip, "struct<token_ids: array<int>, decoded: binary>", "text"),
    )
    return result.withColumns(
        {name: F.col(temp_col)[name] for name in ("token_ids", "decoded")}
    ).drop(temp_col)
