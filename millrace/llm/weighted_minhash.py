"""TF-IDF vectors of word shingles, with MinHash signatures from improved consistent weighted sampling (Ioffe, 2010)."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.llm import arrays
from millrace.llm.exchange import PACKED_BATCH_SCHEMA, Exchange
from millrace.llm.words import CHUNK_BYTES, Words, iter_chunk_slices
from millrace.sources.workspace import materialize, release

# One sparse vector entry: a shingle's hash ("name") and its TF-IDF weight.
ENTRY_DTYPE = np.dtype([("name", "u8"), ("weight", "f4")])

# A shingle's document frequency ("texts"): per block before aggregation, corpus-wide afterwards.
_COUNT_DTYPE = np.dtype([("name", "u8"), ("block", "u4"), ("texts", "i8")])

_VECTOR_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "weight": pa.float64(),
        "reach": pa.float64(),
        "entries": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)

# Maximum number of blocks that send a shingle's count to one task. Larger corpora pre-aggregate each group of blocks.
DISTRICT_BLOCKS = 2**16

# Shingles per sampling batch, small enough to keep the arrays in the CPU cache.
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and LSH candidate generation.

    Texts of similarity ``s`` are compared with probability ``1 - (1 - s ** band_rows) ** bands``, which by default
    is 99.96% at the threshold.

    ``smoothing`` is added to a shingle's relative document frequency. Without it, the unique shingles introduced by an
    edit would gain weight as the corpus grows, until near duplicates of a common text no longer matched.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    band_rows: int = 5
    smoothing: float = 0.001

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the counts at least 1."
            )
        if not 0 <= self.smoothing <= 1:
            raise ValueError("The smoothing must be from 0 to 1.")

    def rarity(self, frequencies: np.ndarray, count: int) -> np.ndarray:
        """Compute the smoothed IDF from document ``frequencies`` in a corpus of ``count`` texts."""
        return 1 - np.log((1 + frequencies) / (1 + count) + self.smoothing)

    @property
    def min_overlap(self) -> float:
        """The minimum overlap of two similar texts as a fraction of their summed weights, with a rounding tolerance."""
        return self.threshold / (1 + self.threshold) * (1 - 1e-9)


def stretch(node: Column, text: Column, block_bytes: int) -> Column:
    """Return a chunk id shared by adjacent rows with up to half a block of text. Chunks are never split across blocks."""

    def assign_chunk_ids(nodes: pa.Array, sizes: pa.Array) -> pa.Array:
        chunks = list(iter_chunk_slices(sizes, block_bytes // 2 + 1))
        return nodes.take(
            np.repeat(
                [chunk.start for chunk in chunks],
                [chunk.stop - chunk.start for chunk in chunks],
            )
        )

    return arrow_udf(assign_chunk_ids, "bigint")(node, octet_length(text))


def build_minhash_vectors(
    texts: DataFrame, count: int, num_blocks: int, config: SimilarityConfig
) -> DataFrame:
    """Materialize the vectors and signatures of ``count`` distinct ``texts`` (``node``, ``stretch``, ``text``).

    Each block emits one count per shingle and receives totals only for shingles found in multiple texts. Unique
    shingles add to a text's ``weight`` but can't overlap, so ``entries`` omits them, and ``reach`` is the maximum
    weight that a matching text can have. Texts with too little shared weight to match any other are dropped.
    """
    by_block = Exchange(_COUNT_DTYPE, lambda counts: counts["block"], num_blocks)
    block = pmod(xxhash64("stretch"), lit(num_blocks)).cast("int").alias("block")

    def vectorize_block(texts: pa.Table, packed_counts: pa.Table) -> pa.Table:
        shared_counts = by_block.unpack(packed_counts)
        chunks = iter_chunk_slices(pc.binary_length(texts["text"]), CHUNK_BYTES)
        vectors = [
            vector
            for chunk in chunks
            for vector in _build_vectors(texts[chunk], shared_counts, count, config)
        ]
        return pa.Table.from_pylist(vectors, _VECTOR_SCHEMA)

    # Materialize the small frequency table so the much larger partial counts can be freed before shuffling the texts.
    frequencies = _compute_shared_frequencies(
        texts.select(block, "text"), config.shingle_words, by_block
    )
    grouped_texts = by_block.in_buckets(
        texts.select(block.alias("bucket"), "node", "text")
    )
    vectors = materialize(
        grouped_texts.cogroup(by_block.gather(frequencies)).applyInArrow(
            vectorize_block, from_arrow_schema(_VECTOR_SCHEMA)
        )
    )
    release(frequencies)
    return vectors


def consistent_samples(
    hashes: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Draw ``count`` hashed samples from a vector. Each one's collision probability is the weighted Jaccard similarity."""
    multipliers = (arrays.hash64(np.arange(count)) | 1).astype(np.uint32)[:, None]
    seeds = arrays.hash_combine(hashes, np.arange(5)[:, None]).astype(np.uint32)[
        :, None, :
    ]
    log_weights = np.log(weights, dtype=np.float32)
    sample_indices = np.arange(count)
    min_keys = np.full(count, np.inf)
    samples = np.zeros(count, np.uint64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        # Derive r, c ~ Gamma(2, 1) and beta from five uniform values that depend only on the shingle and sample index.
        uniform = (
            (seeds[..., batch] * multipliers >> 9).astype(np.float32) + 0.5
        ) * 2.0**-23
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        steps = np.floor(log_weights[batch] / r + beta)
        keys = np.log(c) - r * (steps - beta + 1)
        min_indices = keys.argmin(axis=1)
        candidates = arrays.hash_combine(
            hashes[batch][min_indices],
            steps[sample_indices, min_indices].astype(np.int64),
        )
        samples = np.where(
            keys[sample_indices, min_indices] < min_keys, candidates, samples
        )
        min_keys = np.minimum(keys[sample_indices, min_indices], min_keys)
    return samples


def _compute_shared_frequencies(
    texts: DataFrame, shingle_words: int, by_block: Exchange
) -> DataFrame:
    """Materialize, as packed batches per ``block``, the document frequencies of shingles found in multiple ``texts``.

    A shingle's partial counts go to one bucket per group of blocks. With multiple groups, a second stage aggregates
    the bucket subtotals as if each bucket were a block, and the buckets forward the totals to their blocks. This
    avoids skew, since no task receives all partial counts of a common shingle.
    """
    num_blocks = by_block.buckets
    num_groups = -(-num_blocks // DISTRICT_BLOCKS)
    by_hash = Exchange(_COUNT_DTYPE, lambda counts: counts["name"], num_blocks)
    by_salted_hash = Exchange(
        _COUNT_DTYPE,
        lambda counts: counts["name"] % num_blocks + counts["block"] % num_groups,
        num_blocks,
    )

    def emit_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, size in zip(*arrays.find_runs(batch["block"].to_numpy())):
                yield from by_salted_hash.pack(
                    _count_block_shingles(batch.slice(start, size), shingle_words)
                ).to_batches()

    def aggregate_counts(packed_counts: DataFrame) -> DataFrame:
        return materialize(
            by_hash.reduce(
                packed_counts,
                lambda counts: by_block.pack(
                    _filter_shared_shingles(_sum_counts_by_hash(counts))
                ),
                PACKED_BATCH_SCHEMA,
            )
        )

    def emit_subtotals(counts: np.ndarray) -> pa.Table:
        counts = _sum_counts_by_hash(counts)
        subtotals = counts.take(arrays.find_runs(counts["name"])[0])
        subtotals["block"] = by_salted_hash.route(subtotals) % num_blocks
        return by_hash.pack(subtotals)

    def distribute_totals(packed_counts: pa.Table, totals: pa.Table) -> pa.Table:
        counts = by_salted_hash.unpack(packed_counts)
        counts["texts"] = _lookup_doc_frequencies(
            counts["name"].copy(), by_block.unpack(totals)
        )
        return by_block.pack(_filter_shared_shingles(counts))

    partial_counts = texts.mapInArrow(emit_partial_counts, PACKED_BATCH_SCHEMA)
    if num_groups == 1:
        return aggregate_counts(partial_counts)
    totals = aggregate_counts(
        by_salted_hash.reduce(partial_counts, emit_subtotals, PACKED_BATCH_SCHEMA)
    )
    frequencies = materialize(
        by_salted_hash.gather(partial_counts)
        .cogroup(by_block.gather(totals))
        .applyInArrow(distribute_totals, PACKED_BATCH_SCHEMA)
    )
    release(totals)
    return frequencies


def _extract_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and term frequency of each text's distinct shingles. A short text is one shingle."""
    words = Words.of(texts, lower=True)
    text_indices, _, hashes = words.windows(shingle_words)
    short_indices = np.flatnonzero(words.counts < shingle_words)
    if len(short_indices):
        short_text_words = Words.of(texts.take(short_indices), lower=True)
        segment_ids, positions = arrays.segment_indices(short_text_words.counts)
        text_hashes = np.zeros(len(short_indices), np.uint64)
        np.add.at(
            text_hashes,
            segment_ids,
            arrays.hash_combine(short_text_words.hashes(), positions),
        )
        insert_at = text_indices.searchsorted(short_indices)
        text_indices = np.insert(text_indices, insert_at, short_indices)
        hashes = np.insert(hashes, insert_at, text_hashes)
    for segment in np.split(hashes, arrays.find_runs(text_indices)[0][1:]):
        segment.sort()
    starts, term_frequencies = arrays.find_runs(text_indices, hashes)
    return text_indices[starts], hashes[starts], term_frequencies


def _count_block_shingles(texts: pa.RecordBatch, shingle_words: int) -> np.ndarray:
    chunks = iter_chunk_slices(pc.binary_length(texts["text"]), CHUNK_BYTES)
    hashes = np.concatenate(
        [_extract_shingles(texts["text"][chunk], shingle_words)[1] for chunk in chunks]
    )
    hashes, frequencies = np.unique(hashes, return_counts=True)
    counts = np.empty(len(hashes), _COUNT_DTYPE)
    counts["name"], counts["block"], counts["texts"] = (
        hashes,
        texts["block"][0].as_py(),
        frequencies,
    )
    return counts


def _sum_counts_by_hash(counts: np.ndarray) -> np.ndarray:
    """Sort the records by shingle hash and replace each count with the total for its hash."""
    counts = counts.take(counts["name"].argsort())
    starts, sizes = arrays.find_runs(counts["name"])
    counts["texts"] = np.add.reduceat(counts["texts"], starts).repeat(sizes)
    return counts


def _filter_shared_shingles(counts: np.ndarray) -> np.ndarray:
    return counts.compress(counts["texts"] > 1)


def _lookup_doc_frequencies(
    hashes: np.ndarray, shared_counts: np.ndarray
) -> np.ndarray:
    """Look up the document frequency of each hash in ``shared_counts``, defaulting to 1."""
    indices = (
        pc.index_in(hashes, pa.array(shared_counts["name"].copy()))
        .fill_null(-1)
        .to_numpy()
    )
    return np.append(shared_counts["texts"], 1)[indices]


def _build_vectors(
    texts: pa.Table, shared_counts: np.ndarray, count: int, config: SimilarityConfig
) -> Iterator[dict]:
    text_indices, hashes, term_frequencies = _extract_shingles(
        texts["text"].combine_chunks(), config.shingle_words
    )
    doc_frequencies = _lookup_doc_frequencies(hashes, shared_counts)
    weights = (term_frequencies * config.rarity(doc_frequencies, count)).astype(
        np.float32
    )

    total_weight = np.bincount(text_indices, weights)
    shared_weight = np.bincount(text_indices, weights * (doc_frequencies > 1))
    max_match_weight = shared_weight / config.min_overlap - total_weight
    offsets = arrays.sizes_to_offsets(np.bincount(text_indices))
    for row in np.flatnonzero(max_match_weight >= config.threshold * total_weight):
        row_slice = slice(offsets[row], offsets[row + 1])
        entries = np.empty(row_slice.stop - row_slice.start, ENTRY_DTYPE)
        entries["name"], entries["weight"] = hashes[row_slice], weights[row_slice]
        samples = consistent_samples(
            hashes[row_slice], weights[row_slice], config.bands * config.band_rows
        )
        bands = (
            arrays.hash_combine(samples, np.arange(len(samples)))
            .reshape(config.bands, -1)
            .sum(axis=1)
        )
        yield {
            "node": texts["node"][row].as_py(),
            "weight": total_weight[row],
            "reach": max_match_weight[row],
            "entries": entries.compress(doc_frequencies[row_slice] > 1).tobytes(),
            "bands": bands.view(np.int64),
        }
