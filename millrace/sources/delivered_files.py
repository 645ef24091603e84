"""Read delivered CSV files as numbered lines, so rejected records can be traced to their source."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
)

from millrace.operators.joins import Lookup, lookup_join
from millrace.sources import files
from millrace.sources.tables import CSV_LINES
from millrace.sources.workspace import materialize, release

_FEED_AND_FILE_ID = r"/([^/]+)/(\d+)\.csv(\.\w+)?$"
_CSV_FILE_OPTIONS = {"pathGlobFilter": "*.csv*", "recursiveFileLookup": True}

# Files are keyed by ID and size (bytes or lines), so a file read while still being written is reprocessed.
_MANIFEST_SCHEMA = "file_id bigint, size bigint"


def read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered files as rows of ``file_id``, ``feed``, ``line_no`` and ``line``.

    Reads ``deliveries/<feed>/<file_id>.csv`` (optionally compressed) if ``data_dir`` has a ``deliveries``
    directory, and falls back to the ``csv_lines`` table. A CSV file that doesn't follow this naming fails the job.
    """
    if not files.exists(spark, f"{data_dir}/deliveries"):
        return CSV_LINES.read(spark, data_dir)
    return read_numbered_lines(
        spark, [f"{data_dir}/deliveries"], **_extract_path_metadata()
    )


@contextmanager
def unfinished_lines(
    spark: SparkSession, data_dir: str, feed: str, ledger: str
) -> Iterator[DataFrame]:
    """Yield the lines of a feed's unprocessed files, in the format of ``read_delivered_lines``.

    Files listed in the manifest table ``ledger`` aren't read. New files are added to it once the block succeeds.
    """
    feed_dir = f"{data_dir}/deliveries/{feed}"
    use_table = not files.exists(spark, f"{data_dir}/deliveries")
    if use_table:
        lines_df = CSV_LINES.read(spark, data_dir).filter(col("feed") == feed)
        files_df = lines_df.groupBy("file_id").agg(count("*").alias("size"))
    else:
        listing_df = spark.read.load(
            [feed_dir] if files.exists(spark, feed_dir) else [],
            "binaryFile",
            **_CSV_FILE_OPTIONS,
        )
        files_df = listing_df.select(
            _extract_path_metadata()["file_id"].alias("file_id"),
            col("length").alias("size"),
            "path",
        )
    if files.exists(spark, ledger):
        files_df = files_df.join(
            spark.read.schema(_MANIFEST_SCHEMA).parquet(ledger),
            ["file_id", "size"],
            "left_anti",
        )
    pending = Lookup.of(files_df, oldest=F.min("file_id"))

    if not pending.measured["rows"]:
        yield spark.read.schema(CSV_LINES.schema).parquet()
    elif use_table:
        yield pending.join_to(
            lines_df.filter(col("file_id") >= pending.measured["oldest"]),
            ["file_id"],
            "left_semi",
        )
    else:
        yield read_numbered_lines(
            spark,
            [file.path for file in pending.table.collect()],
            **_extract_path_metadata(),
        )
    if pending.measured["rows"]:
        pending.table.select("file_id", "size").write.parquet(ledger, mode="append")
    release(pending.table)


def _extract_path_metadata() -> dict[str, Column]:
    """Return expressions that extract ``file_id`` and ``feed`` from the ``path`` column."""
    feed, file_id = (
        regexp_extract("path", _FEED_AND_FILE_ID, group) for group in (1, 2)
    )
    invalid_name_error = raise_error(concat("path", lit(" is not named <file_id>.csv")))
    return {
        "file_id": coalesce(file_id.try_cast("bigint"), invalid_name_error),
        "feed": feed,
    }


def read_numbered_lines(
    spark: SparkSession, paths: Sequence[str], **metadata_cols: Column
) -> DataFrame:
    """Read CSV files as rows of ``metadata_cols`` (derived from ``path``), ``line_no`` and ``line``.

    Large files are read in splits by multiple tasks. Each task numbers its own lines, and the numbers are then
    offset by the line counts of the preceding splits.
    """
    split_keys = ["path", "offset"]
    lines_df = materialize(
        spark.read.text(list(paths), **_CSV_FILE_OPTIONS)
        .select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
            "value",
        )
        .toDF(*split_keys, "number", "line")
    )
    last_line_no = F.sum("length").over(Window.partitionBy("path").orderBy("offset"))
    splits_df = (
        lines_df.groupBy(split_keys)
        .agg(count("*").alias("length"), F.max("number").alias("last_number"))
        .withColumns({"shift": last_line_no - col("last_number"), **metadata_cols})
    )
    return lookup_join(lines_df, splits_df, split_keys).select(
        *metadata_cols, expr("number + shift AS line_no"), "line"
    )
