"""Test line deduplication and quality rules on synthetic documents with hand-computed expected results."""

from millrace.llm.line_dedup import dedup_lines
from millrace.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.building import create_df
from tests.llm.corpus import (
    SCHEMA,
    collect_sorted_by_id,
    collect_column,
    create_documents_df,
    generate_text,
)

FOOTER = "Follow us online"


def test_duplicate_line_is_kept_only_in_first_document(spark):
    texts = [
        f"{FOOTER}\nshort\n{FOOTER}",
        f"own line\n {FOOTER.upper()}\r\nshort\n",
        FOOTER,
        None,
    ]
    results = collect_sorted_by_id(dedup_lines(create_documents_df(spark, texts)))
    expected = [(texts[0], 3, 0), ("own line\nshort\n", 4, 1), ("", 1, 1), ("", 1, 0)]
    assert [(row.text, row.n_lines, row.n_dropped) for row in results] == expected


def test_drops_all_copies_above_document_frequency_threshold_without_keep_first(spark):
    docs = create_documents_df(
        spark,
        [
            f"{FOOTER}\nseen in just two\nseen in just two",
            f"seen in just two\n{FOOTER}",
            FOOTER,
        ],
    )
    assert collect_column(
        dedup_lines(docs, max_documents=2, keep_first=False), "n_dropped"
    ) == [1, 1, 1]


def test_rows_with_same_id_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        (None, FOOTER),
        (5, FOOTER),
        (5, FOOTER),
        (6, f"a\n{FOOTER}"),
        (6, f"{FOOTER}\nb"),
    ]
    results = (
        dedup_lines(create_df(spark, "doc_id long, text string", rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(map(tuple, results), key=str) == [
        (5, FOOTER),
        (5, FOOTER),
        (6, "a"),
        (6, "b"),
        (None, ""),
    ]


def test_deduplicates_skewed_line_split_across_tasks(spark, no_broadcasts):
    docs = create_documents_df(spark, [f"{n}\n{FOOTER}" for n in range(600)])
    assert collect_column(dedup_lines(docs), "text") == [
        f"0\n{FOOTER}",
        *map(str, range(1, 600)),
    ]


def test_quality_metrics_are_computed_on_original_text(spark):
    (row,) = apply_quality_rules(
        create_documents_df(spark, ["é #1 b c d\n \n \né #1 b c d\né #1 b c d \n<x>"])
    ).collect()
    assert (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    ) == (16, 21, 5, 1, 15)


def test_quality_thresholds_are_inclusive(spark):
    repeated = f"{generate_text('refrain', 5)} and {generate_text('refrain', 5)}"
    docs = create_documents_df(
        spark,
        [
            generate_text(0, 10),
            generate_text(1, 9),
            f"{repeated} {generate_text(2, 39)}",
            f"{repeated} {generate_text(3, 38)}",
            None,
        ],
    )
    assert collect_column(apply_quality_rules(docs), "kept") == [
        True,
        False,
        True,
        False,
        False,
    ]


def test_detects_boilerplate_per_host_and_rejects_depleted_documents(spark):
    banner = f"{generate_text('banner', 20)} page {{}}"
    pages = [
        (n, f"{banner.format(n)}\n{generate_text(n, size)}", None)
        for n, size in enumerate((40, 10, 9))
    ]
    other_host_page = (3, pages[0][1], "other")
    duplicate_pages = [(n, generate_text("mirror", 30), None) for n in (4, 5, 6)]
    docs = create_df(spark, SCHEMA, [*pages, other_host_page, *duplicate_pages])

    results = collect_sorted_by_id(
        apply_quality_rules(docs, limits=QualityThresholds(max_line_documents=2))
    )
    assert [row.n_boilerplate_words for row in results] == [22, 22, 22, 0, 0, 0, 0]
    assert (
        [row.doc_id for row in results if row.depleted]
        == [row.doc_id for row in results if not row.kept]
        == [2]
    )
    assert (results[0].text, results[3].text) == (
        generate_text(0, 40),
        other_host_page[1],
    )
    lenient_limits = QualityThresholds(max_line_documents=2, max_line_share=0.75)
    assert not any(
        collect_column(
            apply_quality_rules(docs, limits=lenient_limits), "n_boilerplate_lines"
        )
    )
