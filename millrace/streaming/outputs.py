"""Streaming sinks. Each output stores its checkpoint next to its table, so it can be resumed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from millrace.sources import files
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.tables import ANY_FILE_AGE


@dataclass(frozen=True)
class StreamOutput:
    """A stream writer that is ready to start, with a ``read`` function that returns its output so far."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame] | None = None
    refresh: str = "0 seconds"

    @property
    def checkpoint(self) -> str:
        """The checkpoint directory, which holds the stream's offsets and state."""
        return f"{self.folder}/checkpoint"


def build_append_output(df: DataFrame, output_dir: str) -> StreamOutput:
    """Build an output that appends each finalized row to a Parquet table exactly once."""
    spark = df.sparkSession
    table_path = f"{output_dir}/table"
    files.make_folder(spark, table_path)
    writer = (
        df.writeStream.outputMode("append").format("parquet").option("path", table_path)
    )
    return StreamOutput(
        spark,
        output_dir,
        writer,
        lambda: spark.read.schema(df.schema).parquet(table_path),
    )


def read_as_stream(output: StreamOutput) -> DataFrame:
    """Read an output from ``build_append_output`` as a new stream. Each of its batches becomes visible atomically."""
    reader = output.spark.readStream.options(**ANY_FILE_AGE)
    return reader.schema(output.read().schema).parquet(f"{output.folder}/table")


def build_upsert_output(
    agg_df: DataFrame, output_dir: str, keys: Sequence[str], keep: Column | None = None
) -> StreamOutput:
    """Build an output that upserts an aggregation's changed rows and deletes those where ``keep`` is false."""
    table = KeyedTable(agg_df.sparkSession, f"{output_dir}/table", agg_df.schema, keys)
    writer = agg_df.writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_df, batch_id, keep)
    )
    return StreamOutput(agg_df.sparkSession, output_dir, writer, table.read)


def build_running_totals_output(
    df: DataFrame,
    output_dir: str,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    finalize: Callable[[DataFrame], DataFrame],
) -> StreamOutput:
    """Build an output that merges each batch's totals into a table exactly once and applies ``finalize`` on read.

    ``aggregate`` computes a batch's totals, and ``combine`` merges totals with the same ``keys``. The query is
    stateless, so it needs no watermark, and the cost of a batch depends only on the keys it contains.
    """
    spark = df.sparkSession
    schema = combine(aggregate(spark.read.schema(df.schema).parquet())).schema
    table = KeyedTable(spark, f"{output_dir}/table", schema, keys)
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.merge(aggregate(batch_df), combine, batch_id)
    )
    return StreamOutput(spark, output_dir, writer, lambda: finalize(table.read()))


def build_overwrite_output(
    agg_df: DataFrame, output_dir: str, refresh: str = "0 seconds"
) -> StreamOutput:
    """Build an output that overwrites a table with the complete aggregation result after each batch."""
    table = KeyedTable(
        agg_df.sparkSession, f"{output_dir}/table", agg_df.schema, keys=()
    )
    writer = agg_df.writeStream.outputMode("complete").foreachBatch(table.replace)
    return StreamOutput(agg_df.sparkSession, output_dir, writer, table.read, refresh)


def build_console_output(
    df: DataFrame,
    output_dir: str,
    mode: str,
    num_rows: int = 20,
    refresh: str = "0 seconds",
) -> StreamOutput:
    """Build an output that prints ``num_rows`` untruncated rows per batch in append, update or complete ``mode``."""
    writer = (
        df.writeStream.outputMode(mode)
        .format("console")
        .options(truncate=False, numRows=num_rows)
    )
    return StreamOutput(df.sparkSession, output_dir, writer, refresh=refresh)
