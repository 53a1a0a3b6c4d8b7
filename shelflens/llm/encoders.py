"""Tokenize texts within a Spark task, with caching to avoid re-encoding repeated words."""

import os
import pickle
from collections.abc import Callable
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelflens.llm.batches import to_list_array, lengths_to_offsets, text_slices

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"

_TOKEN_LISTS = pa.list_(pa.int32())
_CACHE_BYTES = 32 * 1024 * 1024
_TEXTS_PER_CALL = 2048
_WORDS_PER_LINE = 128
# A character that rarely occurs in real text.
_SEPARATOR = "\x7f"
_SPACING_PROBE = " It's 12 o'clock,\tin  New York.\r\n\nA b\x0bc\x0cd "


class Encoder(Protocol):
    """A tokenizer that is small enough to be broadcast."""

    vocabulary_size: int

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null texts produce an empty list."""


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, falling back to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even where its class cannot be imported."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_encoder(spark: SparkSession, encoder: Encoder) -> Broadcast:
    """Broadcast an encoder so that each Python worker reuses it and its cache across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(encoder))


class PieceCache:
    """Cache of token ids for previously seen text pieces.

    Above ``max_bytes`` the newest half of the entries is evicted, since frequent pieces tend to appear first.
    """

    def __init__(self, max_bytes: int = _CACHE_BYTES):
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_LISTS)

    def encode(
        self, texts: pa.ListArray, encode_pieces: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Encode texts given as lists of pieces, calling ``encode_pieces`` only for cache misses."""
        if self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            self._pieces, self._ids = (
                self._pieces[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        pieces = texts.flatten().dictionary_encode()
        # Look up the cached pieces in the batch, so that the hash table is built on the smaller side.
        batch_indices = (
            pc.index_in(self._pieces, pieces.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            new_pieces = pieces.dictionary.take(misses)
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._ids = pa.concat_arrays([self._ids, encode_pieces(new_pieces)])
        ids = self._ids.take(cache_indices).take(pieces.indices)
        return to_list_array(
            ids.offsets.to_numpy()[
                lengths_to_offsets(texts.value_lengths().to_numpy())
            ],
            ids.values,
        )


class LibraryEncoder:
    """Encoder backed by a ``tokenizers`` library file. Does not add special tokens.

    Use ``by_word`` for tokenizers that discard whitespace: it gives the same ids but encodes each distinct word once.
    """

    def __init__(self, path: str, by_word: bool = False):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._cache = PieceCache() if by_word else None
        if by_word and self._ids([_SPACING_PROBE]) != [
            sum(self._ids(_SPACING_PROBE.split()), [])
        ]:
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null texts produce an empty list."""
        # Spark allocates one core per task, but the library would start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        texts = texts.cast(pa.string()).fill_null("")
        if self._cache is None:
            return self._encode_each(texts)
        return self._cache.encode(pc.ascii_split_whitespace(texts), self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in separator-delimited lines to amortise the library's per-text overhead.

        Falls back to encoding words individually if a line does not yield exactly one separator token per word.
        """
        [separator_ids], ids = self._ids([_SEPARATOR]), []
        if len(separator_ids) != 1:
            return self._encode_each(words)
        for start in range(0, len(words), _WORDS_PER_LINE):
            line = words[start : start + _WORDS_PER_LINE]
            tokens = np.array(
                self._ids([f" {_SEPARATOR} ".join([*line.to_pylist(), ""])])[0],
                dtype=np.int32,
            )
            ends = np.flatnonzero(tokens == separator_ids)
            if len(ends) == len(line):
                ids.append(
                    to_list_array(
                        np.append(0, ends - np.arange(len(ends))),
                        tokens[tokens != separator_ids],
                    )
                )
            else:
                ids.append(self._encode_each(line))
        return pa.concat_arrays(ids)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        id_batches = (
            self._ids(texts[rows].to_pylist())
            for rows in text_slices(texts, 256 * 1024, _TEXTS_PER_CALL)
        )
        return pa.chunked_array(
            [pa.array(ids, _TOKEN_LISTS) for ids in id_batches], _TOKEN_LISTS
        ).combine_chunks()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
