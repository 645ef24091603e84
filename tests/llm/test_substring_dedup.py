"""Test substring deduplication against a brute-force search. All texts are synthetic."""

import random
from collections import Counter

import pytest

from millrace.llm import exchange
from millrace.llm.substring_dedup import dedup_substrings, count_repeats_by_length
from tests.building import create_df
from tests.llm.corpus import (
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    words,
)


def windows(text, length):
    tokens = words(text)
    return [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]


def brute_force_substring_dedup(rows, length):
    """Yield each row's ID and text after removing word windows that occur in a document with a lower ID (nulls last)."""
    ranked = [
        (float("inf") if doc_id is None else doc_id, doc_id, text)
        for doc_id, text in rows
    ]
    for rank, doc_id, text in ranked:
        seen = {
            window
            for other_rank, _, other_text in ranked
            if other_rank < rank
            for window in windows(other_text, length)
        }
        removed_positions = {
            start + n
            for start, window in enumerate(windows(text, length))
            if window in seen
            for n in range(length)
        }
        yield doc_id, " ".join(
            word
            for position, word in enumerate(words(text))
            if position not in removed_positions
        )


@pytest.mark.parametrize(
    ("min_words", "seed_words", "fan_out"), [(13, 4, 1024), (7, 2, 3), (3, 4, 1024)]
)
def test_results_match_brute_force_regardless_of_partitioning(
    spark, monkeypatch, min_words, seed_words, fan_out
):
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    rng = random.Random(min_words)
    phrases = [generate_text(n, 2 * n + 1) for n in range(8)] + ["la la la la la"]
    ids = [*range(-5, 25), 3, 3, None, None]
    rows = [
        (doc_id, " ".join(rng.choices(phrases, k=rng.randint(0, 9)))) for doc_id in ids
    ]
    rows = rng.sample(rows + rows[:3], len(rows) + 3)

    result_df = dedup_substrings(
        create_df(spark, "doc_id long, text string", rows),
        min_words,
        seed_words,
        piece_bytes=800,
    )
    actual = Counter(
        (row.doc_id, " ".join(words(row.text))) for row in result_df.collect()
    )
    assert (
        actual == Counter(brute_force_substring_dedup(rows, min_words)) != Counter(rows)
    )


def test_removes_only_duplicate_spans_and_preserves_surrounding_formatting(spark):
    passage = generate_text("passage", 13)
    texts = [
        f"{passage} {passage}",
        f"Title\n\n{passage} end.\n{passage}",
        generate_text("passage", 12),
        None,
    ]
    results = collect_sorted_by_id(dedup_substrings(create_documents_df(spark, texts)))
    assert [row.text for row in results] == [texts[0], "Title\n\nend.\n", texts[2], ""]
    assert (results[1].n_words, results[1].n_removed, results[1].removed_spans) == (
        28,
        26,
        [(1, 14), (15, 28)],
    )


def test_window_length_doubles_until_no_repeats_remain(spark):
    docs = create_documents_df(
        spark,
        [f"{generate_text(n, 9)} {generate_text('passage', 20)}" for n in range(2)],
    )
    assert count_repeats_by_length(docs) == {4: 34, 8: 26, 16: 10}
