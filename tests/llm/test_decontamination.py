"""Test benchmark decontamination on synthetic documents and benchmark items."""

import random
from collections import Counter

import pytest

from millrace.llm.decontamination import remove_contamination, find_contamination
from millrace.llm.tables import BENCHMARK
from tests.building import create_df
from tests.llm.corpus import (
    collect_sorted_by_id,
    collect_column,
    create_documents_df,
    generate_text,
)

QUESTION = "one two three four five six seven eight nine ten eleven twelve"


@pytest.mark.parametrize(
    "limits", [{}, {"shard_bytes": 50, "block_bytes": 20}], ids=["at once", "in blocks"]
)
def test_matching_ngrams_are_merged_and_attributed_to_benchmark_items(spark, limits):
    items = [
        (9, QUESTION),
        (9, QUESTION),
        (10, "Twelve, thirteen!"),
        (None, "unnamed"),
        (11, None),
        (12, "..."),
    ]
    texts = [
        f"Zero: {QUESTION.upper().replace(' ', '-')} thirteen, fourteen unnamed",
        QUESTION.replace("ten", "10"),
        "thirteen",
        "two three four five six seven eight nine ten eleven",
        None,
    ]
    results = collect_sorted_by_id(
        find_contamination(
            create_documents_df(spark, texts),
            create_df(spark, BENCHMARK.schema, items),
            **limits,
        )
    )
    assert [
        (row.n_words, row.n_hit, row.hit_spans, row["items"], row.contaminated)
        for row in results
    ] == [
        (16, 14, [(1, 14), (15, 16)], ["10", "9"], True),
        (12, 0, [], [], False),
        (1, 0, [], [], False),
        (10, 10, [(0, 10)], ["9"], True),
        (0, 0, [], [], False),
    ]


def test_multi_pass_scan_matches_single_pass_and_stores_no_text(spark):
    rng = random.Random(0)
    passages = [generate_text(n, 7) for n in range(6)]
    benchmark_df = create_df(
        spark,
        BENCHMARK.schema,
        [(n % 4, " ".join(rng.choices(passages, k=3))) for n in range(6)],
    )
    rows = [
        (doc_id, " ".join(rng.choices(passages, k=5)))
        for doc_id in [*range(20), 3, 3, None, None]
    ]
    docs = create_df(spark, "doc_id long, text string", [*rows, *rows[:3], (30, None)])

    single_pass_df = find_contamination(docs, benchmark_df)
    multi_pass_df = find_contamination(docs, benchmark_df, block_bytes=250)
    assert Counter(map(repr, multi_pass_df.collect())) == Counter(
        map(repr, single_pass_df.collect())
    )
    assert spark.read.parquet(*multi_pass_df.inputFiles()).columns == [
        "doc",
        "variant",
        "hit_spans",
        "items",
    ]


def test_removes_only_contaminated_spans(spark):
    docs = create_documents_df(
        spark, [f"Voilà:\n{QUESTION}? Yes.", generate_text(0, 30)]
    )
    cleaned_df = remove_contamination(
        docs, create_df(spark, BENCHMARK.schema, [(1, QUESTION)])
    )
    assert collect_column(cleaned_df, "text") == ["Voilà:\nYes.", generate_text(0, 30)]


def test_empty_benchmark_reports_no_contamination(spark):
    (row,) = find_contamination(
        create_documents_df(spark, [QUESTION]), create_df(spark, BENCHMARK.schema, [])
    ).collect()
    assert (row.n_words, row.contaminated) == (12, False)
