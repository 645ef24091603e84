"""Test source mixing: compare targets with an iterative reference allocation and check sampling properties."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, get, lit, when

from millrace.llm import queries
from millrace.llm.mixing import _with_sampling_keys, expand_mix, plan_mix
from millrace.llm.tables import DOCUMENTS
from tests.building import create_df, read_table_rows
from tests.llm.corpus import (
    SCHEMA,
    collect_sorted_by_id,
    collect_column,
    create_documents_df,
    generate_text,
    words,
)


def reference_word_allocation(sizes, weights):
    """Allocate the total word count by weight, redistributing the excess until no source exceeds three epochs."""
    capped = set()
    while True:
        remaining_words = sum(sizes.values()) - 3 * sum(
            sizes[source] for source in capped
        )
        words_per_weight = remaining_words / sum(
            weights[source] for source in sizes.keys() - capped
        )
        over_cap = {
            source
            for source in sizes.keys() - capped
            if weights[source] * words_per_weight > 3 * sizes[source]
        }
        if not over_cap:
            return {
                source: (
                    3 * sizes[source]
                    if source in capped
                    else weights[source] * words_per_weight
                )
                for source in sizes
            }
        capped |= over_cap


def test_each_source_is_within_half_a_document_of_target(spark, corpus_dir):
    results = collect_sorted_by_id(queries.source_mix(spark, corpus_dir))
    rows_by_source = defaultdict(list)
    for row, (_, text, _, source, _) in zip(
        results, sorted(read_table_rows(corpus_dir, DOCUMENTS)), strict=True
    ):
        assert (
            row.size == len(words(text))
            and row.taken == row.size * row.copies <= 3 * row.size
        )
        rows_by_source[source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_word_allocation(
        sizes, {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    )

    for source, rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2 + 0.5
        )
        copies = [row.copies for row in rows if row.size]
        assert max(copies) - min(copies) <= 1
    repartitioned_plan = plan_mix(
        DOCUMENTS.read(spark, corpus_dir).repartition(5), queries.source_weight()
    )
    assert collect_column(repartitioned_plan, "taken") == [row.taken for row in results]


def test_excess_is_redistributed_until_no_source_exceeds_epoch_cap(spark):
    rows = [
        (0, generate_text(0, 2), "a"),
        (1, generate_text(1, 14), "b"),
        (2, generate_text(2, 84), "c"),
        (3, None, "d"),
    ]
    results = collect_sorted_by_id(plan_mix(create_df(spark, SCHEMA, rows), lit(1)))
    assert [(row.target, row.copies) for row in results] == [
        (6, 3),
        (42, 3),
        (52, 1),
        (0, 0),
    ]


def test_mix_excludes_null_weight_sources_and_repeats_full_epochs(spark):
    docs = create_df(
        spark,
        SCHEMA,
        [(0, "a b", "wanted"), (1, "c d", "wanted"), (2, "e f g h", "other")],
    )
    mix_df = expand_mix(plan_mix(docs, when(col("source") == "wanted", 1)))
    assert sorted(mix_df.select("doc_id", "epoch").collect()) == [
        (0, 1),
        (0, 2),
        (1, 1),
        (1, 2),
    ]


def test_documents_are_sampled_in_proportion_to_quality(spark, no_broadcasts):
    quality = get(array(lit(4), lit(1), lit(None)), (col("doc_id") % 3).cast("int"))
    copies = collect_column(
        plan_mix(
            create_documents_df(spark, ["word"] * 9000),
            lit(1),
            budget=0.06,
            quality=quality,
        ),
        "copies",
    )
    sample_counts = Counter(
        doc_id % 3 for doc_id, n_copies in enumerate(copies) if n_copies
    )
    assert (
        sum(copies) == 540
        and sample_counts[2] == 0
        and 3 < sample_counts[0] / sample_counts[1] < 5
    )


def test_mix_is_invariant_to_quality_scale(spark):
    docs = create_documents_df(spark, ["word " * (1 + n % 7) for n in range(3000)])
    small_scale_plan, large_scale_plan = (
        plan_mix(docs, lit(1), budget=0.5, quality=lit(2.0**power))
        for power in (-20, 60)
    )
    assert collect_column(small_scale_plan, "taken") == collect_column(
        large_scale_plan, "taken"
    )
    assert sum(collect_column(large_scale_plan, "taken")) == pytest.approx(
        large_scale_plan.first().target, abs=4
    )


def test_histogram_cutoff_matches_full_sort_for_each_source(spark):
    docs = create_df(
        spark,
        SCHEMA,
        [
            (n, generate_text(n, 1 + n % 9), "hot" if n % 3 else f"site{n % 4}")
            for n in range(6000)
        ],
    )
    plan_rows = collect_sorted_by_id(plan_mix(docs, lit(1), budget=0.3))
    cumulative_words = Counter()
    for keyed_row in _with_sampling_keys(docs, None, 0).orderBy("key").collect():
        row = plan_rows[keyed_row.row.doc_id]
        assert row.copies == (
            cumulative_words[row.source] + row.size / 2 <= round(row.target)
        )
        cumulative_words[row.source] += row.size
