"""Remove substrings that also occur in an earlier document, using prefix doubling (Karp, Miller and Rosenberg, 1972).

Every short window of words gets a 64-bit hash (the ``name`` field), and windows with a unique hash are discarded. A
longer window can be a duplicate only if both its halves are, so each subsequent level hashes only pairs of the
remaining windows, without rescanning the texts, until no duplicates remain or the target length is reached.

Duplicates are marked both map-side and reduce-side. One representative is shuffled by window hash, while the rest
are marked as settled and partitioned by document, so even a passage shared by a third of all documents causes no skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, octet_length

from millrace.llm import arrays
from millrace.llm.exchange import PACKED_BATCH_SCHEMA, Exchange
from millrace.llm.frames import (
    DOC_KEY,
    pack_rows,
    eager_shuffle_cleanup,
    has_duplicate_ids,
    doc_key_columns,
    text,
    unpack_rows,
    with_fields,
    join_findings,
    remove_spans,
)
from millrace.llm.words import (
    CHUNK_BYTES,
    SPANS_TYPE,
    WHITESPACE,
    Words,
    iter_chunk_slices,
    build_span_lists,
)
from millrace.sources.workspace import materialize, materialize_with_metrics, release

_WINDOW_DTYPE = np.dtype(
    [
        ("name", "u8"),
        ("doc", "i8"),
        ("variant", "i8"),
        ("position", "u4"),
        ("state", "u1"),
    ]
)

# Window state flags: has a duplicate; has one in a document with a smaller id; is represented by another window.
_REPEATED, _COPIED, _SETTLED = 1, 2, 4

# Approximate size of a word of prose including its trailing space, used to size buckets.
_BYTES_PER_WORD = 6


def dedup_substrings(
    docs: DataFrame,
    min_words: int = 13,
    seed_words: int = 4,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove from ``text`` every run of at least ``min_words`` words also in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. All matching uses the original input. Adds
    ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (zero-based word positions, end exclusive).
    The search starts from windows of ``seed_words``, and a task processes about ``piece_bytes`` of text at a time;
    neither affects the result.

    Null text is treated as empty, and texts shorter than ``min_words`` are unchanged. Duplicates within a document or
    between rows that share a ``doc_id`` are kept; null ids sort last. Empty input produces empty output, and output
    columns overwrite input columns of the same name.
    """
    if min(min_words, seed_words) < 1:
        raise ValueError("A window needs at least one word.")
    rows, texts = _prepare_rows_and_texts(docs)
    with eager_shuffle_cleanup(docs.sparkSession):
        level = _Level.first(texts, min(seed_words, min_words), piece_bytes)
        while level.count and level.length < min_words:
            level = level.extended(min(2 * level.length, min_words))
        spans = materialize(level.copied_spans())
    release(level.survivors)

    rows = join_findings(rows, spans).withColumn(
        "removed_spans", coalesce("spans", array().cast(SPANS_TYPE))
    )
    rows = with_fields(rows, remove_spans(col("removed_spans"), WHITESPACE))
    return unpack_rows(rows, "text", "n_words", "n_removed", "removed_spans")


def count_repeats_by_length(
    docs: DataFrame, seed_words: int = 4, piece_bytes: int = CHUNK_BYTES
) -> dict[int, int]:
    """Count duplicate windows by length, doubling from ``seed_words`` until none remain. Helps tune ``min_words``."""
    counts = {}
    with eager_shuffle_cleanup(docs.sparkSession):
        level = _Level.first(_prepare_rows_and_texts(docs)[1], seed_words, piece_bytes)
        while level.count:
            counts[level.length] = level.count
            level = level.extended(2 * level.length)
    release(level.survivors)
    return counts


def _prepare_rows_and_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the packed rows with their document keys, and one ``text`` row per distinct key."""
    rows = pack_rows(docs).select("row", *doc_key_columns())
    has_duplicates = has_duplicate_ids(docs)
    if not has_duplicates:
        # Ids are already unique, and a constant variant takes no space in the packed batches.
        rows = rows.withColumn("variant", lit(0).cast("bigint"))
    texts = rows.select(*DOC_KEY, text().alias("text"))
    # Partitioning depends on which windows share a chunk, so row order must be deterministic across task retries.
    return rows, (
        texts.distinct().sortWithinPartitions(DOC_KEY) if has_duplicates else texts
    )


@dataclass(frozen=True)
class _Level:
    """The ``count`` duplicate windows of one ``length``, stored as packed batches for the ``by_document`` exchange."""

    length: int
    survivors: DataFrame
    count: int
    by_document: Exchange
    bucket_windows: int

    @classmethod
    def first(cls, texts: DataFrame, length: int, piece_bytes: int) -> "_Level":
        """Build the first level by hashing every window in the corpus."""
        total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        by_hash = _exchange_by_hash(total_bytes // piece_bytes + 1)

        def emit_seed_windows(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in iter_chunk_slices(
                    pc.binary_length(batch["text"]), piece_bytes
                ):
                    yield from by_hash.pack(
                        _build_windows(batch[chunk], length)
                    ).to_batches()

        return cls._sifted(
            texts.mapInArrow(emit_seed_windows, PACKED_BATCH_SCHEMA),
            by_hash,
            length,
            piece_bytes // _BYTES_PER_WORD + 1,
        )

    def extended(self, length: int) -> "_Level":
        """Build the next level, with windows up to twice as long, and release this one."""
        by_hash = _exchange_by_hash(self.count // self.bucket_windows + 1)
        step = length - self.length
        candidates = self.by_document.reduce(
            self.survivors,
            lambda windows: by_hash.pack(_extend_windows(windows, step)),
            PACKED_BATCH_SCHEMA,
        )
        next_level = self._sifted(candidates, by_hash, length, self.bucket_windows)
        release(self.survivors)
        return next_level

    def copied_spans(self) -> DataFrame:
        """Return, per affected document, the ``spans`` covered by windows that also occur in an earlier document."""
        length = self.length
        schema = f"doc bigint, variant bigint, spans {SPANS_TYPE}"
        return self.by_document.reduce(
            self.survivors,
            lambda windows: _build_duplicate_spans(windows, length),
            schema,
        )

    @classmethod
    def _sifted(
        cls, candidates: DataFrame, by_hash: Exchange, length: int, bucket_windows: int
    ) -> "_Level":
        by_document = Exchange(_WINDOW_DTYPE, _hash_doc_key, by_hash.buckets)

        def keep_duplicates(windows: np.ndarray) -> pa.Table:
            return by_document.pack(
                windows.compress(_mark_duplicate_windows(windows)["state"] & _REPEATED)
            )

        duplicates, metrics = materialize_with_metrics(
            by_hash.reduce(candidates, keep_duplicates, PACKED_BATCH_SCHEMA),
            count=F.sum("records"),
        )
        return cls(
            length, duplicates, metrics["count"] or 0, by_document, bucket_windows
        )


def _exchange_by_hash(num_buckets: int) -> Exchange:
    def get_partition_keys(windows: np.ndarray) -> np.ndarray:
        keys = windows["name"].copy()
        settled = np.flatnonzero(windows["state"] & _SETTLED)
        keys[settled] = _hash_doc_key(windows.take(settled))
        return keys

    return Exchange(
        _WINDOW_DTYPE, get_partition_keys, num_buckets, combine=_mark_duplicate_windows
    )


def _hash_doc_key(windows: np.ndarray) -> np.ndarray:
    return arrays.hash_combine(arrays.hash64(windows["doc"]), windows["variant"])


def _build_windows(batch: pa.RecordBatch, length: int) -> np.ndarray:
    text_indices, positions, hashes = Words.of(batch["text"]).windows(length)
    windows = np.zeros(len(hashes), _WINDOW_DTYPE)
    windows["name"], windows["position"] = hashes, positions
    for column in DOC_KEY:
        windows[column] = batch[column].to_numpy()[text_indices]
    return windows


def _mark_duplicate_windows(windows: np.ndarray) -> np.ndarray:
    """Flag unsettled windows that share a hash, choosing a representative from the document with the smallest id."""
    unsettled = np.flatnonzero(windows["state"] < _SETTLED)
    duplicates = unsettled[arrays.find_duplicate_indices(windows["name"][unsettled])]
    doc_ids = windows["doc"][duplicates]
    variants = windows["variant"][duplicates]
    index = np.arange(len(duplicates))
    starts, sizes = arrays.find_runs(windows["name"][duplicates])
    is_copied = doc_ids > np.minimum.reduceat(doc_ids, starts).repeat(sizes)
    representative = np.maximum.reduceat(np.where(is_copied, -1, index), starts).repeat(
        sizes
    )
    is_settled = is_copied | (
        (variants == variants[representative]) & (index != representative)
    )
    windows["state"][duplicates] = (
        _REPEATED + _COPIED * is_copied + _SETTLED * is_settled
    )
    return windows


def _sort_by_position(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows sorted by document and position, with sort keys that are consecutive for adjacent windows."""
    sort_keys = _hash_doc_key(windows) + windows["position"]
    order = sort_keys.argsort()
    return windows.take(order), sort_keys[order]


def _extend_windows(windows: np.ndarray, step: int) -> np.ndarray:
    """Return the windows that are ``step`` words longer and whose sub-windows are all in ``windows``."""
    windows, sort_keys = _sort_by_position(windows)
    left = np.flatnonzero(sort_keys[step:] - sort_keys[:-step] == step)
    extended = windows.take(left)
    extended["name"], extended["state"] = (
        arrays.hash_combine(extended["name"], windows["name"][left + step]),
        0,
    )
    return extended


def _build_duplicate_spans(windows: np.ndarray, length: int) -> pa.Table:
    # Propagate each representative's _COPIED flag to identical windows in the same document.
    group_keys = arrays.hash_combine(_hash_doc_key(windows), windows["name"])
    is_copied = pc.is_in(
        group_keys, pa.array(group_keys.compress(windows["state"] & _COPIED))
    ).to_numpy(zero_copy_only=False)
    windows, sort_keys = _sort_by_position(windows.compress(is_copied))
    starts, ends = arrays.merge_spans(sort_keys, sort_keys + length)
    first_windows = windows.take(sort_keys.searchsorted(starts))
    doc_starts, sizes = arrays.find_runs(first_windows["doc"], first_windows["variant"])
    spans = build_span_lists(
        arrays.segment_indices(sizes)[0],
        first_windows["position"],
        first_windows["position"] + (ends - starts),
        len(sizes),
    )
    return pa.table(
        {
            "doc": first_windows["doc"][doc_starts],
            "variant": first_windows["variant"][doc_starts],
            "spans": spans,
        }
    )
