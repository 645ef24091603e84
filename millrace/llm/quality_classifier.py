"""Score document quality with a Bradley-Terry model trained on pairwise preferences.

A document's strength is a linear function of its text features, and the probability that it is preferred to another
is the logistic function of their difference in strength. Pairwise preferences do not define a boundary between good
and bad, so the pass threshold is a quantile of the strengths across the corpus.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, exp, floor

from millrace.llm import arrays
from millrace.llm.expressions import SYMBOLS
from millrace.llm.frames import (
    DOC_KEY,
    Fields,
    pack_rows,
    doc_key_columns,
    map_texts,
    unpack_rows,
    with_fields,
    join_findings,
)
from millrace.llm.sampling import bounded_sample
from millrace.llm.words import Words
from millrace.sources.workspace import materialize

# Score of a document whose strength is exactly at the pass threshold.
PASS_SCORE = 0.7

_CHARACTER_SETS = (SYMBOLS, string.ascii_uppercase, string.digits, ".,;:", "!?", "\n")

# Features are clipped to this many standard deviations, which bounds the strengths and thus their histogram size.
_MAX_DEVIATIONS = 10
_STEPS_PER_UNIT = 64


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model with ``weights`` over features standardised by ``centre`` and ``scale``.

    ``good`` and ``bad`` hold the sorted strengths of the positive and negative training examples.
    """

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        num_pairs: int = 100_000,
        l2: float = 1e-3,
    ) -> "Ranker":
        """Fit on at most ``max_rows`` of ``labels`` (``doc_id``, ``quality``), ignoring qualities other than 0 or 1.

        Samples ``num_pairs`` positive/negative pairs, deterministically for a given set of examples.
        If either class has no examples, all documents get the same strength.
        """
        valid_labels = (
            labels.select("doc_id", col("quality").cast("int"))
            .filter("quality IN (0, 1)")
            .distinct()
        )
        sample = bounded_sample(
            valid_labels.join(docs.select("doc_id"), "doc_id", "semi"),
            col("doc_id"),
            max_rows,
        )
        examples = pack_rows(
            docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
        )
        with_features = with_fields(
            examples, map_texts(_extract_feature_lists, "features array<double>")
        )
        rows = (
            with_features.groupBy("row.doc_id", "row.quality")
            .agg(F.min("features").alias("features"))
            .collect()
        )
        rows.sort(key=lambda row: (row["features"], row["quality"]))

        is_positive = np.array([row["quality"] == 1 for row in rows], bool)
        if is_positive.all() or not is_positive.any():
            return cls(np.zeros(1), np.ones(1), np.zeros(1), np.zeros(0), np.zeros(0))
        features = np.array([row["features"] for row in rows])
        centre = features.mean(axis=0)
        scale = features.std(axis=0) + 1e-6
        features = _standardise(features, centre, scale)
        rng = np.random.default_rng(0)
        positives = features[is_positive]
        negatives = features[~is_positive]
        weights = fit_pairwise_weights(
            rng.choice(positives, num_pairs) - rng.choice(negatives, num_pairs), l2
        )
        return cls(
            centre,
            scale,
            weights,
            np.sort(positives @ weights),
            np.sort(negatives @ weights),
        )

    def strengths(self, texts: pa.Array) -> np.ndarray:
        """Return the Bradley-Terry strength of each text."""
        return (
            _standardise(_extract_features(texts), self.centre, self.scale)
            * self.weights
        ).sum(axis=1)


def fit_pairwise_weights(
    differences: np.ndarray, l2: float, max_iter: int = 50
) -> np.ndarray:
    """Fit weights by minimising logistic loss on winner-minus-loser feature differences with Newton's method."""
    num_pairs, num_features = differences.shape
    weights = np.zeros(num_features)
    for _ in range(max_iter):
        error_prob = (1 - np.tanh(differences @ weights / 2)) / 2
        gradient = l2 * weights - differences.T @ error_prob / num_pairs
        hessian = (
            l2 * np.eye(num_features)
            + (differences.T * (error_prob * (1 - error_prob)))
            @ differences
            / num_pairs
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def classify_quality(
    docs: DataFrame, ranker: Ranker, drop_share: float | None = None
) -> DataFrame:
    """Add ``strength``, a ``score`` from 0 to 1, and ``predicted`` (1 if the score is at least ``PASS_SCORE``, else 0).

    The score is the logistic function of the strength, shifted so that the ``drop_share`` quantile of all strengths
    just passes. By default, the quantile is chosen to minimise errors on the ranker's training examples.
    Documents that tie with that quantile, to within 1/64 in strength, pass.

    Null text is scored as an empty string. Identical texts get the same score regardless of id, and every row counts
    towards the quantile. Empty input produces empty output. Output columns overwrite input columns of the same name.
    """
    if drop_share is not None and not 0 <= drop_share < 1:
        raise ValueError("The share to drop must be at least 0 and below 1.")
    rows = pack_rows(docs).select("row", *doc_key_columns())
    strength = map_texts(
        lambda texts: {"strength": ranker.strengths(texts)}, "strength double"
    )
    grouped_by_doc = with_fields(rows, strength).groupBy(DOC_KEY)
    strengths = materialize(
        grouped_by_doc.agg(
            F.min("strength").alias("strength"), count("*").alias("copies")
        )
    )

    intercept = (
        math.log(PASS_SCORE / (1 - PASS_SCORE))
        - _find_pass_threshold(strengths, ranker, drop_share)
        + 1e-9
    )
    score = 1 / (1 + exp(-(col("strength") + intercept)))
    output_columns = {"score": score, "predicted": (score >= PASS_SCORE).cast("int")}
    return unpack_rows(
        join_findings(rows, strengths).withColumns(output_columns),
        "strength",
        *output_columns,
    )


def _find_pass_threshold(
    strengths: DataFrame, ranker: Ranker, drop_share: float | None
) -> float:
    """Compute the minimum passing strength from a histogram of all strengths."""
    histogram = (
        strengths.groupBy(floor(col("strength") * _STEPS_PER_UNIT))
        .agg(F.sum("copies"))
        .collect()
    )
    if not histogram:
        return 0.0
    bins, counts = np.array(sorted(histogram)).T
    quantiles = bins / _STEPS_PER_UNIT
    if drop_share is not None:
        return float(
            quantiles[
                counts.cumsum().searchsorted(drop_share * counts.sum(), side="right")
            ]
        )
    # Place candidate thresholds midway between consecutive non-empty bins to maximise the margin across any gap.
    thresholds = np.append(
        quantiles[0], (quantiles[1:] + quantiles[:-1] + 1 / _STEPS_PER_UNIT) / 2
    )
    errors = ranker.good.searchsorted(thresholds) - ranker.bad.searchsorted(thresholds)
    best_thresholds = thresholds[errors == errors.min()]
    return float(best_thresholds[len(best_thresholds) // 2])


def _standardise(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return np.clip((features - centre) / scale, -_MAX_DEVIATIONS, _MAX_DEVIATIONS)


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, covering length, lexical diversity, word lengths and character classes."""
    words = Words.of(texts)
    word_lengths = words.lengths
    word_counts = np.maximum(words.counts, 1)
    text_sizes = np.diff(words.offsets)
    text_indices, _, hashes = words.windows(1)
    # Pack the text index into the key's high bits, so a single sort groups identical words within each text.
    index_bits = len(texts).bit_length()
    keys = np.sort(
        (text_indices.astype(np.uint64) << (64 - index_bits)) | (hashes >> index_bits)
    )
    run_starts, occurrences = arrays.find_runs(keys)
    distinct_counts = np.bincount(text_indices[run_starts], minlength=len(texts))
    return np.column_stack(
        [
            np.log(word_counts),
            *(np.minimum(words.counts / cap, 1) for cap in (10, 25, 50)),
            np.log1p(distinct_counts) / np.log1p(word_counts),
            np.sqrt(
                arrays.sum_by_group(
                    text_indices[run_starts],
                    occurrences * (occurrences - 1),
                    len(texts),
                )
            )
            / word_counts,
            words.count_repeated(5) / word_counts,
            np.log1p(words.sum_per_text(word_lengths) / word_counts),
            *(
                words.sum_per_text(word_lengths <= max_length) / word_counts
                for max_length in (1, 3, 12)
            ),
            *(
                words.count_characters(characters.encode()) / text_sizes
                for characters in _CHARACTER_SETS
            ),
        ]
    )


def _extract_feature_lists(texts: pa.Array) -> Fields:
    return {"features": pa.array(list(_extract_features(texts)))}
