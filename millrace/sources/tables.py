"""Input table definitions, with explicit schemas and batch and streaming readers."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from millrace.functions.parsing import parse_as_type
from millrace.sources import files
from millrace.sources.csv_files import READ_OPTIONS, read_csv

# By default, a file stream silently skips files over a week older than the newest one, such as backfilled files.
ANY_FILE_AGE = {"maxFileAge": "1000000d"}


class Field(NamedTuple):
    """A column definition, with its CSV header if that differs from the column name."""

    name: str
    data_type: DataType
    header: str | None = None


@dataclass(frozen=True)
class Table:
    """A table stored in a data directory as ``<name>.parquet`` or ``<name>.csv``, either a file or a directory."""

    name: str
    fields: tuple[Field, ...]

    @property
    def schema(self) -> StructType:
        """The declared schema, which avoids a schema inference pass over the files."""
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        path = f"{data_dir}/{self.name}"
        if self._is_csv(spark, data_dir):
            return self._typed(read_csv(spark, f"{path}.csv"))
        return spark.read.schema(self.schema).parquet(f"{path}.parquet")

    def stream(
        self,
        spark: SparkSession,
        data_dir: str,
        files_per_batch: int | None = None,
        archive_dir: str | None = None,
    ) -> DataFrame:
        """Read the table as a file stream, regardless of file age. By default, existing files form one batch.

        If ``archive_dir`` is set, processed files are moved there to keep file listing cheap.
        """
        reader = spark.readStream.options(**ANY_FILE_AGE)
        if archive_dir:
            reader = reader.options(cleanSource="archive", sourceArchiveDir=archive_dir)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream accepts a single file only if its path is a glob.
        pattern = f"{data_dir}/{{{self.name}}}"
        if self._is_csv(spark, data_dir):
            csv_schema = read_csv(spark, f"{pattern}.csv").schema
            return self._typed(
                reader.schema(csv_schema).options(**READ_OPTIONS).csv(f"{pattern}.csv")
            )
        return reader.schema(self.schema).parquet(f"{pattern}.parquet")

    def _is_csv(self, spark: SparkSession, data_dir: str) -> bool:
        if files.exists(spark, f"{data_dir}/{self.name}.parquet"):
            return False
        if files.exists(spark, f"{data_dir}/{self.name}.csv"):
            return True
        raise FileNotFoundError(
            f"{data_dir} holds neither {self.name}.parquet nor {self.name}.csv"
        )

    def _typed(self, raw_df: DataFrame) -> DataFrame:
        """Select the table's columns by CSV header and parse them to their types; invalid values become null."""
        columns = []
        for field in self.fields:
            header = field.header if field.header in raw_df.columns else field.name
            if header not in raw_df.columns:
                raise ValueError(
                    f"{self.name}.csv has no column '{field.header or field.name}'"
                )
            columns.append(
                parse_as_type(col(f"`{header}`"), field.data_type).alias(field.name)
            )
        return raw_df.select(columns)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return df.select([col(field.name).cast(field.dataType) for field in schema])


TWEETS = Table(
    "tweets",
    (
        Field("longitude", StringType()),
        Field("latitude", StringType()),
        Field("local_time", StringType(), "timestamp"),
        Field("timezone", StringType()),
    ),
)

RATINGS = Table(
    "ratings",
    (
        Field("user_id", LongType(), "userId"),
        Field("movie_id", LongType(), "movieId"),
        Field("rating", DoubleType()),
        Field("rated_at", LongType(), "timestamp"),
    ),
)

MOVIES = Table(
    "movies",
    (
        Field("movie_id", LongType(), "movieId"),
        Field("title", StringType()),
        Field("genres", StringType()),
    ),
)

TAXI_TRIPS = Table(
    "taxi_trips",
    (
        Field("trip_id", LongType(), "Trip ID"),
        Field("trip_start", StringType(), "Trip Start Timestamp"),
        Field("trip_seconds", IntegerType(), "Trip Seconds"),
        Field("trip_miles", DoubleType(), "Trip Miles"),
        Field("pickup_tract", LongType(), "Pickup Census Tract"),
        Field("dropoff_tract", LongType(), "Dropoff Census Tract"),
        Field("pickup_area", LongType(), "Pickup Community Area"),
        Field("dropoff_area", LongType(), "Dropoff Community Area"),
        Field("fare", DoubleType(), "Fare"),
        Field("pickup_latitude", DoubleType(), "Pickup Centroid Latitude"),
        Field("pickup_longitude", DoubleType(), "Pickup Centroid Longitude"),
        Field("dropoff_latitude", DoubleType(), "Dropoff Centroid Latitude"),
        Field("dropoff_longitude", DoubleType(), "Dropoff Centroid Longitude"),
    ),
)

LOG_LINES = Table(
    "log_lines",
    (
        Field("line_id", LongType()),
        Field("received_at", TimestampNTZType()),
        Field("line", StringType()),
    ),
)

BLOCK_LABELS = Table(
    "block_labels",
    (
        Field("block_id", StringType()),
        Field("faulty", BooleanType()),
        Field("held_out", BooleanType()),
    ),
)

CSV_LINES = Table(
    "csv_lines",
    (
        Field("file_id", LongType()),
        Field("feed", StringType()),
        Field("line_no", LongType()),
        Field("line", StringType()),
    ),
)
