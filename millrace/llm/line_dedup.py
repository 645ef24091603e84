"""Deduplicate lines that repeat across documents, such as menus, footers and cookie notices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    size,
    transform,
)

from millrace.llm.expressions import (
    ascii_lower,
    line_hash,
    split_lines,
    stripped,
    remove_lines,
)
from millrace.llm.frames import (
    DOC_KEY,
    pack_rows,
    eager_shuffle_cleanup,
    doc_key_columns,
    text,
    unpack_rows,
    join_findings,
)
from millrace.operators.joins import salted_join
from millrace.sources.workspace import materialize, release


def dedup_lines(
    docs: DataFrame,
    max_documents: int = 1,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Drop lines found in more than ``max_documents`` documents from ``text``; add ``n_lines`` and ``n_dropped``.

    Lines are compared after trimming and ASCII lowercasing; trimmed lines shorter than ``min_length`` characters are
    always kept. With ``keep_first``, the smallest ``doc_id`` containing a line keeps all its occurrences of that line.

    Null or empty text counts as one empty line and is returned as an empty string. Rows that share a ``doc_id`` count
    as one document and are never deduplicated against each other; null ids sort last. Empty input yields an empty
    DataFrame, and result columns replace input columns of the same name.

    Only hashes and positions are aggregated, and salting spreads frequent lines across tasks to avoid skew. Texts are
    shuffled at most once, to join them with the positions to drop.
    """
    packed_df = pack_rows(docs).select("row", *doc_key_columns())
    with eager_shuffle_cleanup(docs.sparkSession):
        line_hashes = materialize(_hash_lines(packed_df, min_length))
        frequent_hashes = (
            line_hashes.groupBy("hash")
            .agg(
                count_distinct("doc").alias("documents"),
                F.min("doc").alias("first_doc"),
            )
            .filter(col("documents") > max_documents)
        )
        duplicates = salted_join(line_hashes, frequent_hashes, ["hash"], salt="doc")
        if keep_first:
            duplicates = duplicates.filter("doc != first_doc")
        positions_to_drop = materialize(
            duplicates.groupBy(DOC_KEY).agg(collect_set("position").alias("dropped"))
        )
    release(line_hashes)

    result_cols = {
        "text": remove_lines(text(), col("dropped")),
        "n_lines": size(split_lines(text())).cast("bigint"),
        "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("bigint"),
    }
    return unpack_rows(
        join_findings(packed_df, positions_to_drop).withColumns(result_cols),
        *result_cols
    )


def _hash_lines(packed_df: DataFrame, min_length: int) -> DataFrame:
    lines = posexplode(transform(split_lines(text()), stripped)).alias(
        "position", "line"
    )
    return (
        packed_df.select(*DOC_KEY, lines)
        .filter(length("line") >= min_length)
        .select(*DOC_KEY, "position", line_hash(ascii_lower(col("line"))).alias("hash"))
    )
