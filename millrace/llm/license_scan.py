"""Find licence texts and notices in documents, even when they are reflowed, commented out or lightly edited.

Templates and documents are reduced to winnowed fingerprints (Schleimer, Wilkerson and Aiken, 2003). An inverted
index of template fingerprints yields candidate start positions, and word-level alignment runs only on those
candidates. Each task scans its own documents, so no shuffle is needed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.llm import arrays
from millrace.llm.frames import Fields, pack_rows, map_texts, unpack_rows, with_fields
from millrace.llm.license_templates import TEMPLATES, Template
from millrace.llm.words import NOT_ALPHANUMERIC, Words

# A fingerprint is the minimum of 6 consecutive 12-gram hashes, so any shared run of 17 letters yields a common one.
_GRAM, _WINDOW = 12, 6

# Fraction of a template's fingerprints, scaled by its ``min_coverage``, that must match before alignment runs.
_MIN_FINGERPRINT_SHARE = 0.3

# Alignment score for a matching word, and penalty for a substitution, insertion or deletion.
_MATCH, _EDIT = 2, 1

# The index is serialized with every task, so the total size of the templates is capped.
MAX_TEMPLATE_CHARACTERS = 8 * 2**20

_CHUNK_BYTES = 2**20
_FINDING = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
    }
)


class Alignment(NamedTuple):
    """An alignment's ``score``, number of ``matched`` words and word span in the document."""

    score: int
    matched: int
    start: int
    end: int


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, band: int = 16
) -> DataFrame:
    """Add ``licenses``, an array of (``license``, ``start``, ``end``, ``coverage``) structs sorted by start.

    Matching ignores case, whitespace and ASCII punctuation. Spans are zero-based, end-exclusive code point offsets;
    coverage is the fraction of template words matched in order. An alignment may drift in either direction by a
    quarter of the template's length, capped at ``band`` words. Overlapping matches are resolved by highest alignment
    score, then highest coverage, then template order.

    Null or empty text yields an empty array. Each row is scanned independently and in full, regardless of ``doc_id``.
    Empty input yields an empty DataFrame, and ``licenses`` replaces any input column of the same name.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_CHARACTERS} characters of templates at a time."
        )
    index = _Index.of(templates, band)
    schema = (
        "licenses array<struct<license:string,start:bigint,end:bigint,coverage:double>>"
    )
    return unpack_rows(
        with_fields(
            pack_rows(docs), map_texts(index.scan, schema, piece_bytes=_CHUNK_BYTES)
        ),
        "licenses",
    )


def compute_fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the winnowed n-gram hashes of the texts and their start offsets in ``words.letters()``."""
    letters = words.letters()
    chunks = arrays.sliding_uint64(letters)
    hashes = arrays.hash_combine(
        arrays.hash64(chunks[: 8 - _GRAM]), chunks[_GRAM - 8 :]
    )
    n_windows = max(len(letters) - _GRAM - _WINDOW + 2, 0)
    shifted = [hashes[shift : shift + n_windows] for shift in range(_WINDOW)]
    min_hashes = shifted[0].copy()
    for next_hashes in shifted[1:]:
        np.minimum(min_hashes, next_hashes, out=min_hashes)

    is_within_text = np.ones(n_windows, bool)
    boundary_windows = arrays.sizes_to_offsets(words.lengths)[words.first][
        :, None
    ] - np.arange(1, _GRAM + _WINDOW - 1)
    is_within_text[
        boundary_windows[(boundary_windows >= 0) & (boundary_windows < n_windows)]
    ] = False
    is_selected = np.zeros(len(hashes), bool)
    for shift, candidates in enumerate(shifted):
        is_selected[shift : shift + n_windows] |= (
            candidates == min_hashes
        ) & is_within_text
    positions = np.flatnonzero(is_selected)
    return hashes[positions], positions


def align(template: Sequence, passage: Sequence, offset: int, band: int) -> Alignment:
    """Return the best Smith-Waterman local alignment with template word ``i`` within ``band`` of ``offset + i``."""
    best, prev_row = Alignment(0, 0, 0, 0), {}
    for i, word in enumerate(template):
        # Store only cells with a positive score, as (score, matched word count, start position in the passage).
        row = {}
        for j in range(
            max(offset + i - band, 0), min(offset + i + band + 1, len(passage))
        ):
            score, matched, start = prev_row.get(j - 1, (0, 0, j))
            if word == passage[j]:
                row[j] = (score + _MATCH, matched + 1, start)
                if row[j][0] > best.score:
                    best = Alignment(*row[j], j + 1)
            else:
                score, matched, start = max(
                    (score, matched, start), prev_row.get(j, ()), row.get(j - 1, ())
                )
                if score > _EDIT:
                    row[j] = (score - _EDIT, matched, start)
        prev_row = row
    return best


@dataclass(frozen=True)
class _Index:
    """An inverted index from each distinct template fingerprint to its (template, start word) postings."""

    templates: Sequence[Template]
    words: list[list[bytes]]
    bands: np.ndarray
    min_votes: np.ndarray
    keys: pa.Array
    posting_bounds: np.ndarray
    posted_template: np.ndarray
    posted_word: np.ndarray

    @classmethod
    def of(cls, templates: Sequence[Template], band: int) -> "_Index":
        words = Words.of(
            pa.array([t.text for t in templates], pa.string()),
            NOT_ALPHANUMERIC,
            lower=True,
        )
        hashes, positions = compute_fingerprints(words)
        order = hashes.argsort()
        hashes = hashes[order]
        starts = _word_index_at(words, positions[order])
        template_ids = words.text_of(starts)
        fingerprint_counts = np.bincount(template_ids, minlength=len(templates))
        if not fingerprint_counts.all():
            raise ValueError(
                f"A template needs at least {_GRAM + _WINDOW - 1} letters and digits."
            )
        run_starts, run_lengths = arrays.find_runs(hashes)
        tokens = words.strings().to_pylist()
        return cls(
            templates=templates,
            words=[
                tokens[start:end] for start, end in zip(words.first, words.first[1:])
            ],
            bands=np.minimum(words.counts // 4, band),
            min_votes=fingerprint_counts
            * _MIN_FINGERPRINT_SHARE
            * np.array([t.min_coverage for t in templates]),
            keys=pa.array(hashes[run_starts]),
            posting_bounds=arrays.sizes_to_offsets(run_lengths),
            posted_template=template_ids,
            posted_word=starts - words.first[template_ids],
        )

    def scan(self, texts: pa.Array) -> Fields:
        words = Words.of(texts, NOT_ALPHANUMERIC, lower=True)
        is_covered = np.zeros(len(words.starts), bool)
        selected_matches = []
        for _, coverage, neg_template_id, start, end in sorted(
            self._matches(words), reverse=True
        ):
            if not is_covered[start:end].any():
                is_covered[start:end] = True
                selected_matches.append(
                    (start, end, self.templates[-neg_template_id].name, coverage)
                )

        starts, ends, names, coverages = (
            zip(*sorted(selected_matches)) if selected_matches else ([],) * 4
        )
        starts = np.array(starts, int)
        ends = np.array(ends, int)
        rows, bounds = words.text_of(starts), (
            words.starts[starts],
            words.ends[ends - 1],
        )
        utf8_continuations = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) >> 6 == 0b10
        )
        text_starts, *bounds = (
            pos - utf8_continuations.searchsorted(pos)
            for pos in (words.offsets[rows], *bounds)
        )
        columns = (names, bounds[0] - text_starts, bounds[1] - text_starts, coverages)
        fields = [
            pa.array(column, field.type) for column, field in zip(columns, _FINDING)
        ]
        return {
            "licenses": arrays.collect_by_group(
                rows,
                pa.StructArray.from_arrays(fields, fields=list(_FINDING)),
                len(texts),
            )
        }

    def _matches(self, words: Words) -> Iterator[tuple[int, float, int, int, int]]:
        """Yield (score, coverage, negated template index, start word index, end word index) for each match."""
        tokens = None
        for template_id, row, offset in self._candidates(words):
            tokens = words.strings() if tokens is None else tokens
            pattern, band = self.words[template_id], int(self.bands[template_id])
            base = int(max(offset - band, words.first[row]))
            passage = tokens[
                base : min(offset + len(pattern) + band, words.first[row + 1])
            ].to_pylist()
            min_matched, passage_vocab = self.templates[template_id].min_coverage * len(
                pattern
            ), set(passage)
            if sum(word in passage_vocab for word in pattern) >= min_matched:
                best = align(pattern, passage, offset - base, band)
                if best.matched >= max(min_matched, 1):
                    yield best.score, best.matched / len(
                        pattern
                    ), -template_id, base + best.start, base + best.end

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Return (template index, text index, approximate start word) for candidates with enough fingerprint votes."""
        hashes, positions = compute_fingerprints(words)
        key_ids = pc.index_in(hashes, self.keys).fill_null(-1).to_numpy()
        starts = _word_index_at(words, positions[key_ids >= 0])
        key_ids = key_ids[key_ids >= 0]
        hit_ids, posting_offsets = arrays.segment_indices(
            np.diff(self.posting_bounds)[key_ids]
        )
        postings = self.posting_bounds[key_ids[hit_ids]] + posting_offsets
        pair_ids = self.posted_template[postings] * len(words.counts) + words.text_of(
            starts[hit_ids]
        )

        # Pack each vote into one integer key that sorts by template, text and offset.
        votes = np.sort(
            (pair_ids << 32) + 2**31 + starts[hit_ids] - self.posted_word[postings]
        )
        candidates = votes[arrays.find_runs(votes)[0]]
        template_ids, rows = np.divmod(candidates >> 32, len(words.counts))
        bands = self.bands[template_ids]
        votes_in_band = votes.searchsorted(
            candidates + bands, side="right"
        ) - votes.searchsorted(candidates - bands)
        mask = votes_in_band >= self.min_votes[template_ids]
        return zip(
            template_ids[mask].tolist(),
            rows[mask].tolist(),
            (candidates[mask] % 2**32 - 2**31).tolist(),
        )


def _word_index_at(words: Words, letter_offsets: np.ndarray) -> np.ndarray:
    return np.cumsum(words.lengths).searchsorted(letter_offsets, side="right")
