"""File format for bit-packed token ids. Reading does not require Spark, so training jobs can use this module directly.

All numbers are little-endian. The file layout is, in order:

- blocks of ``block_tokens`` ids (the last may be shorter), at ``bits`` bits per id, least significant bit first;
- the byte offset of each block, plus the end offset of the last, as int64;
- the token offset of each document, plus the end offset of the last, as int64;
- the document ids as int64, followed by a null mask of one byte per document (1 if its id is null);
- a trailer with the counts needed to locate those tables, and the magic bytes.
"""

import struct

import numpy as np
import pyarrow as pa

from shelflens.llm.batches import lengths_to_offsets

_MAGIC_BYTES = b"TOKPACK1"
_TRAILER_FORMAT = "<IIQQ8s"
_TRAILER_SIZE = struct.calcsize(_TRAILER_FORMAT)
_INT64, _UINT32 = np.dtype("<i8"), np.dtype("<u4")


def bits_per_token(vocabulary_size: int) -> int:
    """Return the minimum bit width needed to represent every id in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack the ids at ``bits`` bits each, zero-padded to a byte boundary."""
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> bits):
        raise ValueError(f"a token id does not fit into {bits} bits")
    bit_matrix = np.unpackbits(
        ids.astype(_UINT32).view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bits], bitorder="little").tobytes()


def unpack(content: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids, extracting each from the eight-byte window that starts at its first byte."""
    windows = np.ndarray(len(content), "<u8", content + bytes(8), strides=(1,))
    bit_offsets = np.arange(count) * bits
    return (
        windows[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64) & (2**bits - 1)
    ).astype(_UINT32)


class PackedWriter:
    """Streaming writer for a packed file. Buffers only the index and less than one block of ids."""

    def __init__(self, sink: pa.NativeFile, bits: int, block_tokens: int):
        self._sink = sink
        self._bits = bits
        self._block_tokens = block_tokens
        self._pending = np.empty(0, dtype=np.int32)
        self._block_sizes: list[int] = []
        self._doc_ids: list[pa.Array] = []
        self._lengths: list[np.ndarray] = []

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their concatenated ``token_ids``."""
        self._doc_ids.append(doc_ids)
        self._lengths.append(lengths)
        self._pending = np.concatenate((self._pending, token_ids))
        while len(self._pending) >= self._block_tokens:
            self._write_block()

    def finish(self) -> tuple[int, int]:
        """Flush the last block, write the index and trailer, and return the document and token counts."""
        if len(self._pending):
            self._write_block()
        doc_ids = pa.concat_arrays(self._doc_ids)
        doc_offsets = lengths_to_offsets(np.concatenate(self._lengths))
        for table in (
            lengths_to_offsets(self._block_sizes),
            doc_offsets,
            doc_ids.fill_null(0).to_numpy(),
        ):
            self._sink.write(table.astype(_INT64).tobytes())
        self._sink.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        counts = len(doc_ids), int(doc_offsets[-1])
        self._sink.write(
            struct.pack(
                _TRAILER_FORMAT, self._bits, self._block_tokens, *counts, _MAGIC_BYTES
            )
        )
        return counts

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._block_tokens])
        self._block_sizes.append(self._sink.write(pack(block, self._bits)))


class PackedReader:
    """Random-access reader. Document ``doc_ids[n]`` spans the tokens from ``doc_offsets[n]`` to the next offset."""

    def __init__(self, source: pa.NativeFile):
        index_end = source.size() - _TRAILER_SIZE
        trailer = source.read_at(_TRAILER_SIZE, max(0, index_end))
        if index_end < 0 or not trailer.endswith(_MAGIC_BYTES):
            raise ValueError("this is not a complete file of packed tokens")
        self._source = source
        self.bits, self._block_tokens, n_docs, self.n_tokens, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        n_blocks = -(-self.n_tokens // self._block_tokens)
        n_entries = n_blocks + 1 + n_docs + 1 + n_docs
        index_size = n_entries * _INT64.itemsize + n_docs
        index = source.read_at(index_size, index_end - index_size)
        tables = np.split(
            np.frombuffer(index, _INT64, n_entries), [n_blocks + 1, n_entries - n_docs]
        )
        self._block_offsets, self.doc_offsets, doc_ids = tables
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=index_size - n_docs)
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"tokens {start} to {stop} are not all among the file's {self.n_tokens}"
            )
        start_block = start // self._block_tokens
        stop_block = -(-stop // self._block_tokens)
        begin, end = (
            int(self._block_offsets[block]) for block in (start_block, stop_block)
        )
        n_skipped = start_block * self._block_tokens
        return unpack(
            self._source.read_at(end - begin, begin), self.bits, stop - n_skipped
        )[start - n_skipped :]
