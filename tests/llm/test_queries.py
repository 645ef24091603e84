"""Test exact queries against reference SQL, and all operators on edge-case rows and passthrough columns."""

import pickle
import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import concat, lit

from millrace.llm import queries, sql
from millrace.llm.decontamination import find_contamination
from millrace.llm.license_scan import scan_licenses
from millrace.llm.line_dedup import dedup_lines
from millrace.llm.mixing import plan_mix
from millrace.llm.near_dedup import find_near_duplicates
from millrace.llm.quality_classifier import Ranker, classify_quality
from millrace.llm.quality_rules import apply_quality_rules
from millrace.llm.secret_scan import scan_secrets
from millrace.llm.substring_dedup import dedup_substrings
from millrace.llm.url_filter import UrlModel, filter_urls, generate_weak_labels
from tests.building import create_df
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMA, generate_text

REFERENCE_SQL = {
    queries.line_dedup: sql.DEDUPLICATED_LINES,
    queries.substring_dedup: sql.DEDUPLICATED_SUBSTRINGS,
    queries.decontamination: sql.CONTAMINATION,
    queries.quality_rules: sql.QUALITY_VERDICTS,
}


def urls(docs):
    pages_df = docs.withColumn("url", concat(lit("http://example.com/"), "text"))
    return filter_urls(
        pages_df,
        queries.URL_RULES,
        UrlModel.fit(generate_weak_labels(pages_df, queries.URL_RULES)),
    )


def quality(docs):
    return classify_quality(
        docs, Ranker.fit(docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality"))
    )


def contamination(docs):
    return find_contamination(docs, docs.selectExpr("doc_id AS item_id", "text"))


def mix(docs):
    return plan_mix(docs, lit(1))


# Maps each operator to one of its output columns.
OPERATORS = {
    urls: "verdict",
    mix: "taken",
    dedup_substrings: "n_removed",
    quality: "score",
    contamination: "n_hit",
    scan_secrets: "secrets",
    scan_licenses: "licenses",
    find_near_duplicates: "kept",
    apply_quality_rules: "kept",
    dedup_lines: "n_dropped",
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = [
    "row",
    "doc",
    "variant",
    "id",
    "hash",
    "key",
    "digest",
    "spans",
    "count",
    "origin",
    "_slice",
    "a.b `c`",
]

# Broadcast values exist only on executors, so this script stubs them with their IDs.
LOAD_WITHOUT_LIBRARY = """
import pickle, sys, pyspark.core.broadcast
sys.modules["millrace"], pyspark.core.broadcast._from_id = None, int
for code in pickle.load(sys.stdin.buffer):
    pickle.loads(code)
"""


@pytest.fixture
def bare_executors(monkeypatch):
    """Check that all task closures can be deserialized on executors without the library installed."""
    payloads, original_dumps = [], cloudpickle.dumps
    monkeypatch.setattr(
        cloudpickle,
        "dumps",
        lambda *args: payloads.append(original_dumps(*args)) or payloads[-1],
    )
    yield
    subprocess.run(
        [sys.executable, "-c", LOAD_WITHOUT_LIBRARY],
        input=pickle.dumps(payloads),
        check=True,
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    assert_matches_sql(query(spark, corpus_dir), REFERENCE_SQL[query], corpus_dir)


@pytest.mark.parametrize("operator", OPERATORS)
def test_operator_handles_edge_case_rows_and_preserves_passthrough_columns(
    spark, no_broadcasts, bare_executors, operator
):
    long_text = generate_text("long", 30_000).replace("a ", "a\n") + " " + "z" * 20_000
    rows = [
        (n, text, None if n % 2 else "web")
        for n, text in enumerate((*EDGE_CASE_TEXTS, long_text))
    ]
    rows += [(20, generate_text(1, 30), "web")] * 2 + [
        (20, generate_text(2, 30), "web"),
        (None, generate_text(3, 30), None),
        (None,) * 3,
    ]
    output_column = OPERATORS[operator]
    docs = create_df(spark, SCHEMA, rows).select(
        "*",
        *(
            lit(name).alias(name)
            for name in [*PASSTHROUGH_COLUMNS, output_column.upper()]
        ),
    )

    results = operator(docs).collect()
    assert Counter((row["doc_id"], row["source"]) for row in results) == Counter(
        (row[0], row[2]) for row in rows
    )
    assert all(row[name] == name for row in results for name in PASSTHROUGH_COLUMNS)
    assert all(
        row[output_column] not in (None, output_column.upper())
        and output_column.upper() not in row
        for row in results
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_produces_empty_output(spark, operator):
    result_df = operator(create_df(spark, SCHEMA, []))
    assert OPERATORS[operator] in result_df.columns and result_df.collect() == []


@pytest.mark.parametrize(
    "query", [queries.url_filter, queries.source_mix, queries.secret_scan]
)
def test_sql_only_queries_avoid_python_udfs_and_prune_unused_columns(
    spark, corpus_dir, query
):
    plan = get_physical_plan(query(spark, corpus_dir))
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Pandas", "html", "lang", "hashpartitioning")
    )


@pytest.mark.parametrize("query", [queries.decontamination, queries.license_scan])
def test_scans_do_not_shuffle(spark, corpus_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, corpus_dir))
