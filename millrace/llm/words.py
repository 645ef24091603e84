"""Vectorized tokenization and hashing for batches of texts, without creating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm import arrays

# The two sets of word separators.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The Spark type of a text's spans: zero-based word positions, end exclusive.
SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"

# Approximate amount of text that a task processes at a time. Memory usage is roughly 30 times this size.
CHUNK_BYTES = 4 * 2**20

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def iter_chunk_slices(sizes: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split rows of the given byte ``sizes`` into slices that exceed ``target_bytes`` by less than their last row."""
    starts, counts = arrays.find_runs(
        arrays.sizes_to_offsets(sizes.to_numpy() + 1)[:-1] // target_bytes
    )
    return map(slice, starts.tolist(), (starts + counts).tolist())


def build_span_lists(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_texts: int
) -> pa.ListArray:
    """Group spans by text into a ``SPANS_TYPE`` column with ``num_texts`` rows."""
    fields = [pa.array(values, pa.int64()) for values in (starts, ends)]
    return arrays.collect_by_group(
        text_indices, pa.StructArray.from_arrays(fields, ["start", "end"]), num_texts
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    ``data`` holds the texts in UTF-8, each starting at its entry in ``offsets`` and followed by a space. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``first[t]`` up to ``first[t + 1]``.
    """

    data: bytes
    separators: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ) -> "Words":
        """Tokenize ``texts``, which must not contain nulls, on ``separators``. ``lower`` lowercases ASCII letters."""
        data = b" ".join([*texts.cast(pa.large_binary()).to_pylist(), b""])
        offsets = arrays.sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        boundaries = np.flatnonzero(
            np.diff(_byte_membership_mask(data, separators), prepend=True)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data.lower() if lower else data,
            separators,
            offsets,
            starts,
            ends,
            starts.searchsorted(offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map batch-level word indices to text indices."""
        return self.first.searchsorted(word_indices, side="right") - 1

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer ``values`` for each text."""
        return np.diff(arrays.sizes_to_offsets(values)[self.first])

    def count_characters(self, characters: bytes) -> np.ndarray:
        """Count occurrences of any of the ASCII ``characters`` in each text."""
        return np.diff(
            np.flatnonzero(_byte_membership_mask(self.data, characters)).searchsorted(
                self.offsets
            )
        )

    def letters(self) -> bytes:
        """Concatenate all words without separators."""
        return self.data.translate(None, self.separators)

    def strings(self) -> pa.Array:
        """Return an Arrow array with one word per row."""
        buffers = [
            None,
            pa.py_buffer(arrays.sizes_to_offsets(self.lengths)),
            pa.py_buffer(self.letters()),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        chunks = arrays.sliding_uint64(self.data)
        lengths = self.lengths

        def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            return arrays.hash_combine(
                arrays.hash64(
                    chunks[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
                ),
                bytes_left,
            )

        hashes = hash_chunks(self.starts, lengths)
        word_indices, chunk_indices = arrays.segment_indices((lengths - 1) >> 3)
        byte_offsets = 8 * (chunk_indices + 1)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + byte_offsets,
                lengths[word_indices] - byte_offsets,
            ),
        )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position in that text and hash of every n-gram of ``length`` words, in input order."""
        hashes, current_length = self.hashes(), 1
        while current_length < length:
            step = min(current_length, length - current_length)
            hashes = arrays.hash_combine(hashes[:-step], hashes[step:])
            current_length = current_length + step
        text_indices, positions = arrays.segment_indices(
            np.maximum(self.counts - length + 1, 0)
        )
        return text_indices, positions, hashes[self.first[text_indices] + positions]

    def count_repeated(self, length: int) -> np.ndarray:
        """Count the words in each text covered by an n-gram of ``length`` words that repeats within that text."""
        text_indices, positions, hashes = self.windows(length)
        duplicates = arrays.find_duplicate_indices(
            arrays.hash_combine(hashes, text_indices)
        )
        starts = self.first[text_indices[duplicates]] + positions[duplicates]
        return self.count_covered(*self.merge_spans(starts, starts + length))

    def count_covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the words in each text covered by the given disjoint spans of batch-level word indices."""
        return arrays.sum_by_group(
            self.text_of(starts), ends - starts, len(self.counts)
        )

    def read_spans(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert a ``SPANS_TYPE`` column to spans of batch-level word indices. Null is treated as an empty list."""
        base = np.repeat(self.first[:-1], spans.value_lengths().fill_null(0).to_numpy())
        starts, ends = spans.flatten().flatten()
        return base + starts.to_numpy(), base + ends.to_numpy()

    def merge_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent spans of batch-level word indices within each text."""
        # Insert a one-word gap between texts so that spans don't merge across text boundaries.
        text_indices = self.text_of(starts)
        starts, ends = arrays.merge_spans(starts + text_indices, ends + text_indices)
        text_indices = (self.first + np.arange(len(self.first))).searchsorted(
            starts, side="right"
        ) - 1
        return starts - text_indices, ends - text_indices

    def write_spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Merge spans of batch-level word indices and convert them to a ``SPANS_TYPE`` column."""
        starts, ends = self.merge_spans(starts, ends)
        text_indices = self.text_of(starts)
        return build_span_lists(
            text_indices,
            starts - self.first[text_indices],
            ends - self.first[text_indices],
            len(self.counts),
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Remove sorted, disjoint spans of batch-level word indices, and their trailing separators, from the texts."""
        text_indices = self.text_of(starts)
        text_ends = self.offsets[1:] - 1
        byte_starts = self.starts[starts]
        byte_ends = np.minimum(
            np.append(self.starts, len(self.data))[ends], text_ends[text_indices]
        )
        sizes = (
            np.diff(self.offsets)
            - 1
            - arrays.sum_by_group(
                text_indices, byte_ends - byte_starts, len(self.counts)
            )
        )
        boundaries = np.sort(
            np.concatenate([self.offsets[:-1], byte_starts, byte_ends, text_ends])
        ).tolist()
        output_data = b"".join(
            self.data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        )
        buffers = [
            None,
            pa.py_buffer(arrays.sizes_to_offsets(sizes)),
            pa.py_buffer(output_data),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(sizes), buffers)


def _byte_membership_mask(data: bytes, characters: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(code in characters for code in range(256))), bool
    )
