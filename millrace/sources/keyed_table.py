"""A Parquet table with one current row per key that supports idempotent upserts."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct
from pyspark.sql.types import StructType

from millrace.sources import files
from millrace.sources.workspace import materialize_with_metrics, release

_VERSION = "_version"
_PRESENT = "_present"


class _VersionRange(NamedTuple):
    """The range of versions stored in one directory. A range that starts at 0 is a full snapshot."""

    first: int
    last: int


class KeyedTable:
    """A merge-on-read table: each write adds a directory of changed rows, and reads return the latest row per key.

    A write is committed by Spark's ``_SUCCESS`` marker, so an interrupted write has no effect, and
    the latest version can be retried. Above ``max_folders`` directories, the newest are compacted.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_folders: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._max_folders = max_folders
        self._written_here: set[_VersionRange] = set()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._spans())

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._newest(self._spans()).filter(_PRESENT).select(self._schema.names)

    def replace(self, df: DataFrame, version: int = 0) -> None:
        """Overwrite the table with ``df``."""
        self._spans_before_writing(version)
        self._write(self._stamped(df, version), _VersionRange(0, version))

    def upsert(self, df: DataFrame, version: int, keep: Column | None = None) -> None:
        """Upsert ``df``, which must have one row per key. Rows where ``keep`` is false delete their key."""
        ranges = self._spans_before_writing(version)
        changes_df = self._stamped(df, version, keep)
        if ranges and version == ranges[-1].last:
            # Already committed before a restart. A stream must still compute the batch to commit its state.
            changes_df.write.format("noop").mode("append").save()
            return
        self._write(changes_df, _VersionRange(version if ranges else 0, version))
        if len(ranges) >= self._max_folders:
            self._merge_newest()

    def merge(
        self,
        df: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Apply ``resolve`` to ``df`` and the existing rows with the same keys, and upsert the changed rows.

        Keys must not be null. ``version`` defaults to the next version; a committed version isn't merged again.

        ``df`` is resolved on its own first. This removes key skew and tells Spark whether it is small enough
        to look up the existing rows without shuffling the table. Files outside its min/max range of the first
        key are skipped, so that key should ideally be a time column.
        """
        ranges = self._spans()
        leading_key = col(self._keys[0])
        if version is None:
            version = ranges[-1].last + 1 if ranges else 0
        df, bounds = materialize_with_metrics(
            resolve(df), low=F.min(leading_key), high=F.max(leading_key)
        )
        candidates_df = self._newest(
            ranges, leading_key.between(bounds["low"], bounds["high"])
        ).filter(_PRESENT)
        existing_df = candidates_df.select(self._schema.names).join(
            df.select(self._keys), self._keys, "left_semi"
        )
        merged_df = resolve(existing_df.unionByName(df)).select(existing_df.columns)
        self.upsert(merged_df.subtract(existing_df) if ranges else df, version)
        release(df)

    def _spans_before_writing(self, version: int) -> list[_VersionRange]:
        ranges = self._spans()
        if ranges and version < ranges[-1].last:
            raise ValueError(
                f"{self._path} is already past version {version}. Was its stream's checkpoint lost?"
            )
        self._forget_superseded(ranges)
        return ranges

    def _stamped(
        self, df: DataFrame, version: int, keep: Column | None = None
    ) -> DataFrame:
        metadata_cols = {
            _VERSION: lit(version).cast("bigint"),
            _PRESENT: lit(True) if keep is None else keep,
        }
        return df.select(self._schema.names).withColumns(metadata_cols)

    def _folder(self, version_range: _VersionRange) -> str:
        return f"{self._path}/{version_range.first:012d}-{version_range.last:012d}"

    def _spans(self) -> list[_VersionRange]:
        """Return the committed version ranges, oldest first, excluding those superseded by a later write."""
        markers = files.glob_paths(self._spark, f"{self._path}/[0-9]*-[0-9]*/_SUCCESS")
        committed_ranges = [
            _VersionRange(*map(int, marker.split("/")[-2].split("-")))
            for marker in markers
        ]
        active_ranges: list[_VersionRange] = []
        for version_range in sorted(committed_ranges, key=lambda r: (-r.last, r.first)):
            if not active_ranges or version_range.last < active_ranges[-1].first:
                active_ranges.append(version_range)
        return active_ranges[::-1]

    def _load(
        self, ranges: Sequence[_VersionRange], key_filter: Column | None
    ) -> DataFrame:
        schema = (
            StructType(list(self._schema))
            .add(_VERSION, "long")
            .add(_PRESENT, "boolean")
        )
        df = self._spark.read.schema(schema).parquet(*map(self._folder, ranges))
        return df if key_filter is None else df.filter(key_filter)

    def _newest(
        self, ranges: Sequence[_VersionRange], key_filter: Column | None = None
    ) -> DataFrame:
        """Return the latest row per key. Small change sets are broadcast to avoid shuffling the base snapshot."""
        if len(ranges) <= 1:
            return self._load(ranges, key_filter)
        changes_df = self._load(ranges[1:], key_filter)
        unchanged_df = (
            self._load(ranges[:1], key_filter)
            .alias("old")
            .join(
                changes_df.alias("new"),
                [col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in self._keys],
                "left_anti",
            )
        )
        if len(ranges) > 2:
            changes_df = changes_df.groupBy(self._keys).agg(
                max_by(struct("*"), _VERSION).alias("row")
            )
            changes_df = changes_df.select("row.*")
        return unchanged_df.unionByName(changes_df)

    def _write(self, df: DataFrame, version_range: _VersionRange) -> None:
        is_new = not files.exists(self._spark, self._folder(version_range))
        observation = Observation()
        df = df.filter(_PRESENT) if version_range.first == 0 else df
        (
            df.observe(observation, count("*").alias("rows"))
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .parquet(self._folder(version_range), mode="overwrite")
        )
        if is_new and version_range.first > 0 and observation.get["rows"] == 0:
            files.remove(self._spark, self._folder(version_range))
        elif is_new:
            self._written_here.add(version_range)

    def _merge_newest(self) -> None:
        """Compact the newest directories, stopping at one above their total size so large ones are rarely rewritten."""
        ranges = self._spans()
        if len(ranges) <= self._max_folders:
            return
        sizes = [
            files.size_in_bytes(self._spark, self._folder(version_range))
            for version_range in ranges
        ]
        start = len(ranges) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        self._write(
            self._newest(ranges[start:]),
            _VersionRange(ranges[start].first, ranges[-1].last),
        )

    def _forget_superseded(self, active_ranges: Sequence[_VersionRange]) -> None:
        """Delete superseded directories this instance wrote. Cleanup lags by one write to protect in-flight reads."""
        for version_range in self._written_here.difference(active_ranges):
            files.remove(self._spark, self._folder(version_range))
        self._written_here.intersection_update(active_ranges)
