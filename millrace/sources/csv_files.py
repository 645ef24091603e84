"""Read and write CSV files with a header row."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from millrace.sources.workspace import resolve_output_path

# Standard CSV: a header row, with quotes inside quoted fields escaped by doubling.
DIALECT = {"header": True, "escape": '"'}

# Spark applies one file's header to the whole directory. Disabling enforceSchema fails the job on a header mismatch.
READ_OPTIONS = {**DIALECT, "enforceSchema": False}

_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Read a CSV with a header. Columns are strings unless ``infer_types`` is set, which requires an extra scan."""
    return spark.read.options(**READ_OPTIONS, inferSchema=infer_types).csv(path)


def save_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV in parallel, overwriting the directory ``path``, and read it back."""
    df.write.options(**DIALECT, **_PRESERVE_WHITESPACE_OPTIONS).csv(
        path, mode="overwrite"
    )
    return df.sparkSession.read.schema(df.schema).options(**DIALECT).csv(path)


@dataclass(frozen=True)
class ReportFile:
    """A report written as a single sorted CSV file. Includes all columns unless ``columns`` is set.

    A single task writes the file, so use this for small aggregates meant for viewing or plotting. The report
    is still computed in parallel; only the final rows are shuffled into one partition.
    """

    name: str
    largest_first: str | None = None
    ascending: tuple[str, ...] = ()
    columns: tuple[str, ...] = ("*",)

    def save(self, report: DataFrame, output_dir: str | None) -> DataFrame:
        """Overwrite the report's directory under ``output_dir`` and return the saved rows."""
        desc_order = [desc(self.largest_first)] if self.largest_first else []
        sorted_report = (
            report.repartition(1)
            .sortWithinPartitions(*desc_order, *self.ascending)
            .select(*self.columns)
        )
        return save_csv(
            sorted_report,
            resolve_output_path(report.sparkSession, output_dir, self.name),
        )
