"""Table schemas for a text corpus."""

from pyspark.sql.types import IntegerType, LongType, StringType

from millrace.sources.tables import Field, Table

DOCUMENTS = Table(
    "documents",
    (
        Field("doc_id", LongType()),
        Field("text", StringType()),
        Field("lang", StringType()),
        Field("source", StringType()),
        Field("n_chars", LongType()),
    ),
)

PAGES = Table(
    "pages",
    (
        Field("page_id", LongType()),
        Field("url", StringType()),
        Field("html", StringType()),
    ),
)

BENCHMARK = Table(
    "benchmark", (Field("item_id", LongType()), Field("text", StringType()))
)

LABELS = Table(
    "labels",
    (
        Field("doc_id", LongType()),
        Field("quality", IntegerType()),
        Field("toxic", IntegerType()),
    ),
)
