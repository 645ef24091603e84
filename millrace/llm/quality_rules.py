"""Remove per-host boilerplate lines and reject documents that are too short, repetitive or mostly boilerplate."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    greatest,
    lit,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.llm.expressions import (
    SYMBOLS,
    ascii_lower,
    let,
    line_hash,
    split_lines,
    stripped,
    remove_lines,
    split_words,
)
from millrace.llm.frames import (
    DOC_KEY,
    Fields,
    pack_rows,
    eager_shuffle_cleanup,
    doc_key_columns,
    map_texts,
    text,
    unpack_rows,
    with_fields,
    join_findings,
)
from millrace.llm.words import Words
from millrace.operators.joins import lookup_join, salted_join
from millrace.sources.workspace import materialize, release

_WORD_COUNTS = ("n_words", "word_chars", "n_symbols", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for ``apply_quality_rules``."""

    # A line is boilerplate on a host if its document frequency there exceeds both this count and this fraction.
    max_line_documents: int = 5
    max_line_share: float = 0.005
    # Minimum word count, both before and after boilerplate removal, and minimum fraction of words that must remain.
    min_words: int = 10
    min_share_left: float = 0.3
    # Maximum percentage of a document's words covered by repeated n-grams, and the n-gram length in words.
    max_repeat_percent: int = 20
    repeat_window: int = 5


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove lines that are frequent on the document's ``host`` from ``text``, and add a ``kept`` flag.

    Lines are compared after trimming whitespace, lower-casing A-Z and normalising numbers. Documents with identical
    text count once, so mirrored pages are left for deduplication to handle.

    These columns describe the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_repeat_words``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``base_failed`` (too short or too repetitive).
    ``n_boilerplate_lines`` and ``n_boilerplate_words`` count what was removed, and ``depleted`` flags documents with
    too little text remaining. A document is kept if neither flag is set. Values exactly at a threshold pass.

    Null text is treated as an empty string and fails. Null hosts form their own group. Ids do not affect the result,
    so duplicate rows get the same outcome. Empty input produces empty output. Output columns overwrite input columns
    of the same name.
    """
    host_column = col("row")[host]
    rows = pack_rows(docs).select("row", *doc_key_columns(host_column))
    rows = join_findings(
        rows,
        _find_boilerplate_lines(rows.withColumn("host", xxhash64(host_column)), limits),
    )

    schema = ", ".join(f"{name} bigint" for name in _WORD_COUNTS)
    rows = with_fields(
        rows,
        map_texts(
            lambda texts: _compute_word_counts(texts, limits.repeat_window), schema
        ),
    )
    line_counts = {
        "n_dup_lines": _count_duplicate_lines(text()),
        "n_boilerplate_lines": coalesce(array_size("boilerplate"), lit(0)),
        "n_boilerplate_words": _count_words_in_lines(text(), col("boilerplate")),
    }
    rows = with_fields(
        rows,
        struct(
            *(count.cast("bigint").alias(name) for name, count in line_counts.items())
        ),
    )

    num_words = col("n_words")
    num_removed = col("n_boilerplate_words")
    base_failed = (num_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * num_words
    )
    is_depleted = (num_removed > 0) & (
        num_words - num_removed
        < greatest(lit(limits.min_words), num_words * limits.min_share_left)
    )
    output_columns = {
        "text": remove_lines(text(), col("boilerplate")),
        "base_failed": base_failed,
        "depleted": is_depleted,
        "kept": ~base_failed & ~is_depleted,
    }
    return unpack_rows(
        rows.withColumns(output_columns), *_WORD_COUNTS, *line_counts, *output_columns
    )


def _find_boilerplate_lines(rows: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the ``boilerplate`` line positions for each document that has any."""
    normalised_line = ascii_lower(regexp_replace("line", "[0-9]+", "0"))
    exploded = posexplode(transform(split_lines(text()), stripped)).alias(
        "position", "line"
    )
    with eager_shuffle_cleanup(rows.sparkSession):
        lines = materialize(
            rows.select(*DOC_KEY, "host", exploded)
            .filter("line != ''")
            .select(
                *DOC_KEY, "host", "position", line_hash(normalised_line).alias("hash")
            )
        )
        host_doc_counts = lines.groupBy("host").agg(
            count_distinct("variant").alias("host_documents")
        )
        candidate_lines = (
            lines.groupBy("host", "hash")
            .agg(count_distinct("variant").alias("documents"))
            .filter(col("documents") > limits.max_line_documents)
        )
        is_frequent = col("documents") > col("host_documents") * limits.max_line_share
        frequent_lines = lookup_join(candidate_lines, host_doc_counts, ["host"]).filter(
            is_frequent
        )
        boilerplate_lines = salted_join(
            lines, frequent_lines, ["host", "hash"], salt="doc"
        )
        positions = materialize(
            boilerplate_lines.groupBy(DOC_KEY).agg(
                collect_set("position").alias("boilerplate")
            )
        )
    release(lines)
    return positions


def _compute_word_counts(texts: pa.Array, repeat_window: int) -> Fields:
    words = Words.of(texts)
    continuation_bytes = pc.subtract(
        pc.binary_length(texts), pc.utf8_length(texts)
    ).to_numpy()
    return {
        "n_words": words.counts,
        "word_chars": words.sum_per_text(words.lengths) - continuation_bytes,
        "n_symbols": words.count_characters(SYMBOLS.encode()),
        "n_repeat_words": words.count_repeated(repeat_window),
    }


def _count_duplicate_lines(content: Column) -> Column:
    non_blank_lines = F.filter(split_lines(content), lambda line: stripped(line) != "")
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_words_in_lines(content: Column, positions: Column) -> Column:
    def count_words(lines: Column) -> Column:
        return aggregate(
            positions,
            lit(0),
            lambda total, position: total + size(split_words(get(lines, position))),
        )

    return when(positions.isNull(), 0).otherwise(let(split_lines(content), count_words))
