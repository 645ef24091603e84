"""Socket source for log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Return a stream of ``received_at`` and ``line``. The socket connects only when the query starts."""
    socket_df = spark.readStream.load(
        format="socket", host=host, port=port, includeTimestamp=True
    )
    utc_timestamp = convert_timezone(None, lit("UTC"), "timestamp")
    return socket_df.select(
        utc_timestamp.alias("received_at"), col("value").alias("line")
    )
