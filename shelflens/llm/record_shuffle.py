"""Shuffle large numbers of small NumPy records, which would take several times the space as Spark rows.

Each task packs all its records for a bucket into one binary block. This is only efficient for large blocks, so with
more than ``fan_out`` buckets the shuffle runs in stages, each routing records to a narrower range of buckets.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelflens.llm.batches import run_starts

BLOCK_SCHEMA = "bucket int, block binary"
FAN_OUT = 8192


class RecordShuffle:
    """Partitions records of a fixed ``dtype`` into ``buckets`` buckets by their ``bucket`` field."""

    def __init__(
        self, dtype: np.dtype, buckets: int, partitions: int, fan_out: int = FAN_OUT
    ):
        if fan_out < 2:
            raise ValueError("a hop must lead to at least two ranges of buckets")
        self.buckets = buckets
        self._dtype = dtype
        self._partitions = partitions
        self._range_widths = [1]
        while self._range_widths[0] * fan_out < buckets:
            self._range_widths.insert(0, self._range_widths[0] * fan_out)

    def pack(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack records into :data:`BLOCK_SCHEMA` rows for the first shuffle stage."""
        return self._pack(records, self._range_widths[0])

    def by_bucket(self, blocks: DataFrame) -> GroupedData:
        """Run packed blocks through all shuffle stages and group them by final bucket."""
        for width, next_width in pairwise(self._range_widths):
            blocks = self._hop(blocks, width, next_width)
        return self._grouped(blocks)

    def unpack(
        self, batches: Iterable[pa.RecordBatch], portion: float = 2_000_000
    ) -> Iterator[np.ndarray]:
        """Unpack a group's blocks, yielding chunks of about ``portion`` records."""
        buffered, n_records = [], 0
        for block in (block for batch in batches for block in batch["block"]):
            byte_planes = np.frombuffer(block.as_buffer(), dtype=np.uint8).reshape(
                self._dtype.itemsize, -1
            )
            buffered.append(byte_planes.T.copy())
            n_records += byte_planes.shape[1]
            if n_records >= portion:
                yield np.concatenate(buffered).view(self._dtype).ravel()
                buffered, n_records = [], 0
        if buffered:
            yield np.concatenate(buffered).view(self._dtype).ravel()

    def _pack(self, records: np.ndarray, width: int) -> pa.RecordBatch:
        """Build one block per range of ``width`` buckets, keyed by the first bucket in the range.

        Blocks are transposed into byte planes so that Spark compresses near-constant bytes efficiently.
        """
        range_keys = (records["bucket"] // width * width).astype(
            np.min_scalar_type(self.buckets)
        )
        order = np.argsort(range_keys, kind="stable")
        starts = run_starts(range_keys[order])
        parts = np.split(
            records.take(order).view(np.uint8).reshape(-1, self._dtype.itemsize), starts
        )[1:]
        blocks = pa.array([part.T.tobytes() for part in parts], pa.binary())
        return pa.record_batch(
            {"bucket": range_keys[order[starts]].astype(np.int32), "block": blocks}
        )

    def _hop(self, blocks: DataFrame, width: int, next_width: int) -> DataFrame:
        """Salt each bucket range across ``width`` groups, then repack each group into narrower ranges.

        A task's blocks for a range all go to the same group, even if a retry splits them differently.
        """

        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for records in self.unpack(batches):
                yield self._pack(records, next_width)

        salted = blocks.withColumn(
            "bucket",
            F.col("bucket") + F.pmod(F.hash(F.spark_partition_id()), F.lit(width)),
        )
        return self._grouped(salted).applyInArrow(repack, BLOCK_SCHEMA)

    def _grouped(self, blocks: DataFrame) -> GroupedData:
        return blocks.repartitionById(self._partitions, "bucket").groupBy("bucket")
