"""Shuffle small per-word records without creating a Spark row for each.

As rows, these records would be several times the size of the corpus. Instead, each task sorts its records by bucket
and emits one compressed batch per bucket. The bucket count scales with the input size, so a bucket always fits in a
task. When there are too many buckets to batch efficiently, the shuffle runs in multiple rounds, as in a radix sort.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from millrace.llm import arrays

# Spark schema of the ``Exchange.pack`` output; ``parcel`` holds the compressed payload.
PACKED_BATCH_SCHEMA = "bucket int, records bigint, parcel binary"

# Maximum number of packed batches produced from one array of records.
FAN_OUT = 1024


@dataclass(frozen=True)
class Exchange:
    """Partitions records of dtype ``record`` by their ``route`` key modulo ``buckets``.

    ``combine`` pre-aggregates records before each shuffle round to limit skew from hot keys.
    """

    record: np.dtype
    route: Callable[[np.ndarray], np.ndarray]
    buckets: int
    combine: Callable[[np.ndarray], np.ndarray] | None = None

    def pack(self, records: np.ndarray) -> pa.Table:
        """Pack ``records`` into compressed batches for the first shuffle round. Runs on executors."""
        return self._pack(records, self._widths()[0])

    def gather(self, batches: DataFrame) -> GroupedData:
        """Shuffle packed ``batches`` and group them by their records' final bucket."""
        widths = self._widths()
        for width, next_width in zip(widths, widths[1:]):
            batches = self._relay(batches, width, next_width)
        return self.in_buckets(batches)

    @staticmethod
    def in_buckets(rows: DataFrame) -> GroupedData:
        """Group ``rows`` by ``bucket``. Buckets are partitioned round-robin, which balances better than hashing."""
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return rows.repartitionById(num_partitions, "bucket").groupBy("bucket")

    def reduce(
        self, batches: DataFrame, reducer: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``reducer`` to each bucket's records and return the resulting rows."""
        return self.gather(batches).applyInArrow(
            lambda bucket: reducer(self.unpack(bucket)), schema
        )

    def unpack(self, batches: pa.Table) -> np.ndarray:
        """Unpack ``batches`` into records in a deterministic order, regardless of arrival order. Runs on executors.

        A task retried after executor loss must produce identical output, because some downstream tasks may have
        already finished.
        """
        batches = batches.sort_by("parcel")
        codec = pa.Codec("zstd")
        record_size = self.record.itemsize
        offsets = arrays.sizes_to_offsets(batches["records"].to_numpy()).tolist()
        records = np.empty((offsets[-1], record_size), np.uint8)
        for start, end, payload in zip(offsets, offsets[1:], batches["parcel"]):
            byte_planes = codec.decompress(
                payload.as_buffer(), (end - start) * record_size
            )
            records[start:end] = (
                np.frombuffer(byte_planes, np.uint8).reshape(record_size, -1).T
            )
        return records.reshape(-1).view(self.record)

    def _widths(self) -> list[int]:
        """Return the number of adjacent buckets that share a batch in each shuffle round."""
        widths = [1]
        while widths[0] * FAN_OUT < self.buckets:
            widths.insert(0, widths[0] * FAN_OUT)
        return widths

    def _relay(self, batches: DataFrame, width: int, next_width: int) -> DataFrame:
        """Salt batches spanning ``width`` buckets into ``width`` groups and repack them at the finer ``next_width``."""
        groups = batches.withColumn(
            "group", pmod(xxhash64("parcel"), lit(width))
        ).groupBy("bucket", "group")
        return groups.applyInArrow(
            lambda group: self._pack(self.unpack(group), next_width),
            PACKED_BATCH_SCHEMA,
        )

    def _pack(self, records: np.ndarray, width: int) -> pa.Table:
        if self.combine:
            records = self.combine(records)
        bucket_ids = (self.route(records) % self.buckets // width).astype(np.int32)
        order = (bucket_ids % FAN_OUT).astype(np.uint16).argsort(kind="stable")
        bucket_ids = bucket_ids[order]
        rows = records.take(order).view(np.uint8).reshape(-1, self.record.itemsize)
        starts, counts = arrays.find_runs(bucket_ids)
        # Transpose into byte planes (all first bytes, then all second bytes, etc.) so IDs and positions compress well.
        codec = pa.Codec("zstd")
        payloads = [
            codec.compress(rows[start : start + n].T.tobytes(), asbytes=True)
            for start, n in zip(starts, counts)
        ]
        return pa.table(
            {
                "bucket": bucket_ids[starts],
                "records": counts,
                "parcel": pa.array(payloads, pa.binary()),
            }
        )
