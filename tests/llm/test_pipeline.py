"""Test the corpus pipeline on synthetic documents, each designed to exercise a specific stage."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from millrace.llm.tables import BENCHMARK, DOCUMENTS
from millrace.sources.workspace import materialize
from tests.building import append_rows, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    replace_words,
    generate_text,
)

QUESTION = generate_text("question", 15)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    footer = generate_text("footer", 6)
    texts = [
        f"{generate_text(0, 200)}\n{footer}",
        "buy now " * 50,
        f"{generate_text(2, 100)}\n{footer}",
        f"{replace_words(generate_text(0, 200), 50)} {footer}",
        f"{generate_text(4, 100)} {QUESTION}",
        generate_text(5, 40),
    ]
    append_rows(tmp_path, BENCHMARK, [(1, QUESTION)])
    append_rows(
        tmp_path,
        DOCUMENTS,
        [
            (n, text, "en", "b" if n == 5 else "a", len(text))
            for n, text in enumerate(texts)
        ],
    )
    mix_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.schema == DOCUMENTS.schema for df in stage_outputs)
    stage_outputs = [collect_sorted_by_id(df) for df in stage_outputs]
    assert [[row.doc_id for row in rows] for rows in stage_outputs] == [
        [0, 2, 3, 4, 5]
    ] * 2 + [[0, 2, 4, 5], [0, 2, 5]]
    assert stage_outputs[-1][1] == (
        2,
        generate_text(2, 100),
        "en",
        "a",
        len(generate_text(2, 100)),
    )
    # Source "b" would get two thirds of the 346-word budget, but is capped at three epochs of its 40 words.
    assert sorted(row.epoch for row in mix_df.collect() if row.source == "b") == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_passthrough_columns(
    spark, tmp_path, name, stage
):
    rows = [
        (n, text, None, None, None)
        for n, text in enumerate((*EDGE_CASE_TEXTS, generate_text("long", 30_000)))
    ]
    rows += [(None, generate_text(0, 30), "en", "web", 0)] * 2
    passthrough_columns = ["kept", "contaminated", "copies", "others", "row", "a.b"]
    docs = create_df(spark, DOCUMENTS.schema, rows).select(
        "*", *(lit(column).alias(column) for column in passthrough_columns)
    )

    result_df = materialize(
        stage(spark, docs, append_rows(tmp_path, BENCHMARK, [(1, QUESTION)]))
    )
    results = result_df.collect()
    assert result_df.drop("epoch").columns == docs.columns
    assert all(
        row[column] == column for row in results for column in passthrough_columns
    )
    assert Counter(row.doc_id for row in results)[None] == {
        "near_dedup": 1,
        "source_mix": 6,
    }.get(name, 2)


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    append_rows(tmp_path, BENCHMARK, [])
    assert (
        corpus_pipeline.run(spark, append_rows(tmp_path, DOCUMENTS, [])).collect() == []
    )


def test_run_resumes_only_from_completed_stage(spark, tmp_path):
    checkpoint_df = create_df(
        spark, DOCUMENTS.schema, [(7, generate_text(7, 30), "en", "web", 0)]
    )
    checkpoint_df.write.parquet(f"{tmp_path}/decontamination")
    checkpoint_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(f"{tmp_path}/line_dedup")

    mix_df = corpus_pipeline.run(
        spark, f"{tmp_path}/unread", str(tmp_path), after="decontamination"
    )
    assert mix_df.select("doc_id", "epoch").collect() == [(7, 1)]
    with pytest.raises(ValueError, match="no finished stage"):
        corpus_pipeline.run(
            spark, f"{tmp_path}/unread", str(tmp_path), after="line_dedup"
        )
