"""Detect benchmark passages in training text to prevent evaluation data leakage.

Each task splits its documents into shards, builds a word-level FM-index per shard and searches it for all
benchmark n-grams. Words are compared exactly, not by hash.

A benchmark that fits in one block needs no shuffle. Each additional block requires a corpus scan that materializes
only its hits, and the documents are then shuffled once to join with those hits.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    size,
)

from millrace.llm import arrays
from millrace.llm.fm_index import NOTHING, UNKNOWN, FMIndex
from millrace.llm.frames import (
    DOC_KEY,
    Fields,
    pack_rows,
    doc_key_columns,
    map_texts,
    unpack_rows,
    with_fields,
    join_findings,
    remove_spans,
)
from millrace.llm.words import NOT_ALPHANUMERIC, SPANS_TYPE, Words
from millrace.operators.tasks import in_parts
from millrace.sources.workspace import materialize

# Bytes of text per index, and the maximum bytes of benchmark text per broadcast.
SHARD_BYTES = 2 * 2**20
BLOCK_BYTES = 4 * 2**20

# Sentinel that terminates each text in a shard so matches can't cross documents. Words use higher symbols.
_END_OF_TEXT = 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag the words of every ``ngram_size``-word n-gram shared with a ``benchmark`` item (``item_id``, ``text``).

    Text is split on non-alphanumeric ASCII characters, and A-Z is lower-cased. Items shorter than ``ngram_size`` are
    matched in full. Adds ``n_words``, ``n_hit``, ``hit_spans`` (merged, 0-based, half-open word ranges), ``items``
    (matched item IDs, as sorted strings) and ``contaminated``. A benchmark larger than ``block_bytes`` is searched
    in multiple passes, with the same result.

    Text that is null or has no words never matches, in either table. Item IDs are deduplicated; an item with a null
    ID flags words but isn't listed. Rows are evaluated independently, regardless of ``doc_id``. Empty input produces
    empty output, and result columns overwrite input columns of the same name.
    """
    rows = _search_benchmark(docs, benchmark, ngram_size, shard_bytes, block_bytes)
    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    rows = rows.withColumns(
        {
            "n_hit": n_hit,
            "items": array_sort("items"),
            "contaminated": size("hit_spans") > 0,
        }
    )
    return unpack_rows(rows, "n_words", "n_hit", "hit_spans", "items", "contaminated")


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Remove the words flagged by ``find_contamination`` from ``text`` and add their count as ``n_removed``."""
    rows = _search_benchmark(
        docs, benchmark, ngram_size, SHARD_BYTES, BLOCK_BYTES
    ).select("row", "hit_spans")
    return unpack_rows(
        with_fields(rows, remove_spans(col("hit_spans"), NOT_ALPHANUMERIC)),
        "text",
        "n_removed",
    )


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Return the packed documents with ``n_words``, plus ``hit_spans`` and ``items`` across all benchmark blocks."""
    if ngram_size < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select(
        col("item_id").cast("string"), "text", octet_length("text").alias("size")
    )
    blocks = in_parts(
        items.filter("size > 0").toLocalIterator(),
        block_bytes,
        lambda item: item["size"],
    )

    rows = pack_rows(
        docs, hit_spans=array().cast(SPANS_TYPE), items=array().cast("array<string>")
    )
    first_block = next(blocks, [])
    hits = [
        _materialize_hits(_search_block(rows, block, ngram_size, shard_bytes))
        for block in blocks
    ]
    return _search_block(
        _with_hits(rows, hits) if hits else rows, first_block, ngram_size, shard_bytes
    )


def _materialize_hits(rows: DataFrame) -> DataFrame:
    return materialize(
        rows.filter(size("hit_spans") > 0).select(
            *doc_key_columns(), "hit_spans", "items"
        )
    )


def _with_hits(rows: DataFrame, hits: Sequence[DataFrame]) -> DataFrame:
    """Join the packed documents to the unmerged ``hit_spans`` and ``items`` of ``hits``; null where unmatched."""
    agg_exprs = (
        flatten(collect_set(name)).alias(name) for name in ("hit_spans", "items")
    )
    hits_by_doc = reduce(DataFrame.union, hits).groupBy(DOC_KEY).agg(*agg_exprs)
    return join_findings(rows.select("row", *doc_key_columns()), hits_by_doc)


def _search_block(
    rows: DataFrame, items: Sequence[Row], ngram_size: int, shard_bytes: int
) -> DataFrame:
    broadcast_index = rows.sparkSession.sparkContext.broadcast(
        _build_phrase_index(items, ngram_size)
    )
    matches = map_texts(
        lambda texts, prior_spans: _search_shard(
            texts, prior_spans, **broadcast_index.value
        ),
        f"n_words bigint, spans {SPANS_TYPE}, found array<string>",
        col("hit_spans"),
        piece_bytes=shard_bytes,
    )
    all_items = array_union(coalesce("items", array()), array_compact("found")).alias(
        "items"
    )
    return with_fields(rows, matches).select(
        "row", "n_words", col("spans").alias("hit_spans"), all_items
    )


def _build_phrase_index(items: Sequence[Row], ngram_size: int) -> dict:
    """Build an inverted index from each distinct n-gram, as a row of vocabulary IDs, to the items containing it."""
    words = Words.of(
        pa.array([item["text"] for item in items], pa.string()),
        NOT_ALPHANUMERIC,
        lower=True,
    )
    encoded = words.strings().dictionary_encode()
    lengths = np.minimum(words.counts, ngram_size)
    item_idx, positions = arrays.segment_indices(
        np.where(lengths > 0, words.counts - lengths + 1, 0)
    )
    codes = encoded.indices.to_numpy()
    starts = words.first[item_idx] + positions
    columns = [
        np.where(i < lengths[item_idx], codes.take(starts + i, mode="clip"), NOTHING)
        for i in range(ngram_size)
    ]
    order = np.lexsort(columns)
    run_starts, run_lengths = arrays.find_runs(*(column[order] for column in columns))
    return {
        "vocabulary": encoded.dictionary,
        "phrases": np.column_stack([column[order[run_starts]] for column in columns]),
        "holder_bounds": arrays.sizes_to_offsets(run_lengths),
        "holders": item_idx[order],
        "item_ids": pa.array([item["item_id"] for item in items], pa.string()),
    }


def _search_shard(
    texts: pa.Array,
    prior_spans: pa.ListArray,
    vocabulary: pa.Array,
    phrases: np.ndarray,
    holder_bounds: np.ndarray,
    holders: np.ndarray,
    item_ids: pa.Array,
) -> Fields:
    words = Words.of(texts, NOT_ALPHANUMERIC, lower=True)
    phrase_idx, starts = _find_occurrences(words, vocabulary, phrases)
    ends = starts + (phrases != NOTHING).sum(axis=1)[phrase_idx]
    prior_starts, prior_ends = words.read_spans(prior_spans)

    row_idx, phrase_idx = _distinct_pairs(words.text_of(starts), phrase_idx)
    hit_idx, offsets = arrays.segment_indices(np.diff(holder_bounds)[phrase_idx])
    row_idx, item_idx = _distinct_pairs(
        row_idx[hit_idx], holders[holder_bounds[phrase_idx[hit_idx]] + offsets]
    )
    return {
        "n_words": words.counts,
        "spans": words.write_spans(
            np.append(starts, prior_starts), np.append(ends, prior_ends)
        ),
        "found": arrays.collect_by_group(row_idx, item_ids.take(item_idx), len(texts)),
    }


def _find_occurrences(
    words: Words, vocabulary: pa.Array, phrases: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build an FM-index over the shard and return the phrase index and starting word offset of each match."""
    encoded = words.strings().dictionary_encode()
    index = FMIndex(
        np.insert(
            encoded.indices.to_numpy() + _END_OF_TEXT + 1, words.first[1:], _END_OF_TEXT
        )
    )
    symbols = (
        pc.add(pc.index_in(vocabulary, encoded.dictionary), _END_OF_TEXT + 1)
        .fill_null(UNKNOWN)
        .to_numpy()
    )
    phrase_idx, positions = index.find(
        np.append(symbols, NOTHING).astype(np.int32)[phrases]
    )
    text_ends = words.first[1:] + np.arange(len(words.counts))
    return phrase_idx, positions - text_ends.searchsorted(positions)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((left << 32) | right), 2**32)
