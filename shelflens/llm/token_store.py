"""Store a corpus as a single stream of token ids in bit-packed shard files for training.

Documents are range-partitioned by id, and each task encodes its partition and streams it into one
:mod:`shelflens.llm.packed_file` file. Every task attempt writes to a unique file name. Spark then commits a
manifest listing one attempt's file per partition, so writes are safe under executor loss and speculative execution.
"""

import math
import os
import uuid
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.arrays import array_literal
from shelflens.llm.batches import (
    to_binary_array,
    to_list_array,
    bounded_slices,
    flatten_lists,
    text_slices,
)
from shelflens.llm.documents import total_text_bytes
from shelflens.llm.encoders import Encoder, broadcast_encoder
from shelflens.llm.packed_file import PackedReader, PackedWriter, bits_per_token
from shelflens.storage.folders import exists, materialize, qualify_path

BLOCK_TOKENS = 4096
SHARD_TEXT_BYTES = 64 * 1024 * 1024

_SHARD_SCHEMA = "shard int, file string, n_documents long, n_tokens long"
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, start long"
_TOKENS_PER_BATCH = 1_000_000


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), os.path.normpath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _range_partition_by_id(docs: DataFrame, n_shards: int) -> DataFrame:
    """Partition into id ranges of similar row counts. The input partition id lets duplicate rows span ranges."""
    tiebreakers = "xxhash64(text) AS tie", "spark_partition_id() AS origin"
    df = docs.selectExpr("bigint(doc_id) AS doc_id", "text", *tiebreakers)
    sort_keys = [F.asc_nulls_last("doc_id"), "tie", "origin"]
    return (
        df.repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Write the token ids of each full text, followed by ``end_id``, in ascending ``doc_id`` order.

    ``path`` must be a directory accessible to all executors, on a filesystem that PyArrow supports. It must not
    already contain a completed store. Ids use the minimum bit width for the vocabulary, and a block of
    ``block_tokens`` ids is the smallest unit a reader can fetch.

    A null or empty text is stored as just the end id. All rows are written, including duplicates. Rows that share
    an id are ordered by text hash, and null ids sort last. Other columns are not stored. Empty input produces a
    store with no shard files.
    """
    spark = docs.sparkSession
    if block_tokens <= 0 or block_tokens % 8:
        raise ValueError(
            "block_tokens must be a positive multiple of 8, so that every block starts on a byte"
        )
    if exists(spark, f"{path}/manifest/_SUCCESS"):
        raise FileExistsError(f"{path} already holds a token store")
    shards_uri = qualify_path(spark, f"{path}/shards")
    bit_width = bits_per_token(max(encoder.vocabulary_size, end_id + 1))
    encoder_broadcast = broadcast_encoder(spark, encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        )
        first_chunk = next(chunks, None)
        if first_chunk is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name, (filesystem, shards_dir) = (
            f"{shard_id:07d}-{uuid.uuid4().hex}.tokens",
            _resolve_filesystem(shards_uri),
        )
        filesystem.create_dir(shards_dir)
        with filesystem.open_output_stream(
            f"{shards_dir}/{file_name}", buffer_size=1024 * 1024
        ) as sink:
            writer = PackedWriter(sink, bit_width, block_tokens)
            for chunk in chain([first_chunk], chunks):
                lengths, token_ids = flatten_lists(
                    encoder_broadcast.value.encode(chunk["text"])
                )
                # Copy the document ids, since a slice would keep the whole batch's texts in memory.
                doc_ids = pa.concat_arrays([chunk["doc_id"]])
                writer.add(
                    doc_ids,
                    lengths + 1,
                    np.insert(token_ids, np.cumsum(lengths), end_id),
                )
            n_documents, n_tokens = writer.finish()
        manifest_entry = {
            "file": [file_name],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
        yield pa.record_batch(
            {"shard": pa.array([shard_id], pa.int32())} | manifest_entry
        )

    n_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_text_bytes(docs) / shard_text_bytes),
    )
    shards = materialize(
        _range_partition_by_id(docs, n_shards).mapInArrow(write_shard, _SHARD_SCHEMA)
    )
    shard_sizes = dict(shards.select("shard", "n_tokens").collect())
    shard_starts = accumulate(
        (
            shard_sizes.get(shard_id, 0)
            for shard_id in range(max(shard_sizes, default=0))
        ),
        initial=0,
    )
    manifest = shards.withColumn(
        "start", F.get(array_literal(list(shard_starts), "bigint"), "shard")
    )
    manifest.write.parquet(f"{path}/manifest", "overwrite")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard file, with its document count, token count and start offset in the stream."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str, as_bytes: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the token stream, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array, or a binary value of little-endian unsigned 32-bit integers if ``as_bytes`` is set.
    """
    shards_uri = qualify_path(spark, f"{path}/shards")
    manifest = read_manifest(spark, path)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open(f"{shards_uri}/{shard['file']}") as source:
                reader = PackedReader(source)
                for row_slice in bounded_slices(
                    np.diff(reader.doc_offsets), _TOKENS_PER_BATCH
                ):
                    offsets = reader.doc_offsets[row_slice.start : row_slice.stop + 1]
                    ids, batch_offsets = (
                        reader.read(offsets[0], offsets[-1]),
                        offsets - offsets[0],
                    )
                    token_ids = (
                        to_binary_array(4 * batch_offsets, pa.py_buffer(ids))
                        if as_bytes
                        else to_list_array(batch_offsets, ids.view("<i4"))
                    )
                    columns = [
                        reader.doc_ids[row_slice],
                        shard["start"] + offsets[:-1],
                        np.diff(offsets),
                        token_ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "token_ids"]
                    )

    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if as_bytes else 'array<int>'}"
    return manifest.repartitionById(max(1, manifest.count()), "shard").mapInArrow(
        read_shards, schema
    )


def read_span(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """Read the token ids in ``[start, stop)``, clipped to the stream. Useful for inspecting a training sample."""
    shards_uri = qualify_path(spark, f"{path}/shards")
    overlapping_shards = read_manifest(spark, path).filter(
        (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    )
    chunks = [np.empty(0, dtype=np.uint32)]
    for shard in sorted(overlapping_shards.collect()):
        with _open(f"{shards_uri}/{shard.file}") as source:
            local_range = max(0, start - shard.start), min(
                shard.n_tokens, stop - shard.start
            )
            chunks.append(PackedReader(source).read(*local_range))
    return np.concatenate(chunks)
