"""DataFrame helpers for passing a document's input columns through an operator.

An operator first packs its input into a single struct column, ``row``, so its own columns can't cause name collisions.
At the end it unpacks the input alongside its results. Spark still prunes unused struct fields.
"""

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit, xxhash64

from millrace.llm.words import CHUNK_BYTES, Words, iter_chunk_slices
from millrace.session import configured

# Names of the columns returned by ``doc_key_columns``.
DOC_KEY = ["doc", "variant"]

_MAX_ID = 2**63 - 1

Fields = Mapping[str, pa.Array | np.ndarray]


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into the struct ``row`` and add any derived ``columns``."""
    return docs.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items())
    )


def unpack_rows(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the original input columns plus ``result_cols``, which replace input columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    return packed_df.select(
        *(columns | {name: col(name) for name in result_cols}).values()
    )


def text() -> Column:
    """Return a packed document's text, with null replaced by an empty string."""
    return coalesce(col("row.text"), lit(""))


def doc_key_columns(*content_cols: Column) -> list[Column]:
    """Return a packed document's key columns: ``doc``, its id with nulls ordered last, and ``variant``.

    ``variant`` is a hash of the text and any ``content_cols``, which distinguishes rows that share an id.
    """
    doc_id = coalesce(col("row.doc_id").cast("bigint"), lit(_MAX_ID))
    return [doc_id.alias("doc"), xxhash64(*content_cols, text()).alias("variant")]


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings`` to the documents on the document key.

    The merge hint prevents a broadcast join: findings grow with the corpus and compress so well that file size is a
    poor estimate of their size in memory.
    """
    return docs.join(findings.hint("merge"), DOC_KEY, "left")


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any two rows share a ``doc_id``. Reads only that column."""
    return not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which shuffle files are deleted after each action, so they don't accumulate across steps."""
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, evaluating it once regardless of downstream projections or filters."""
    return df.select("*", inline(array(struct)))


def map_texts(
    func: Callable[..., Fields],
    schema: str,
    *extra_cols: Column,
    piece_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply ``func`` as an Arrow UDF, returning a struct of type ``schema`` for each packed document.

    Each call receives Arrow arrays holding about ``piece_bytes`` of complete texts and the matching ``extra_cols``.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunk_slices = iter_chunk_slices(pc.binary_length(columns[0]), piece_bytes)
        results = (
            func(*(column[chunk_slice] for column in columns))
            for chunk_slice in chunk_slices
        )
        return pa.concat_arrays(
            [pa.record_batch(dict(fields)).to_struct_array() for fields in results]
        )

    return arrow_udf(process_batch, schema)(text(), *extra_cols)


def remove_spans(spans: Column, separators: bytes) -> Column:
    """Remove word ``spans`` from a packed document, returning a struct of ``text``, ``n_words`` and ``n_removed``."""

    def remove_words(texts: pa.Array, spans: pa.ListArray) -> Fields:
        words = Words.of(texts, separators)
        removed = words.read_spans(spans)
        return {
            "text": words.cut(*removed),
            "n_words": words.counts,
            "n_removed": words.count_covered(*removed),
        }

    return map_texts(
        remove_words, "text string, n_words bigint, n_removed bigint", spans
    )
