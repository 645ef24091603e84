"""Shared fixtures for the corpus tests."""

import pytest

from millrace.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from millrace.session import configured
from tests.building import append_rows, get_sample_dir, read_table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Reduce the partition count, since task startup overhead dominates the operators' many small stages."""
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        },
    ):
        yield


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    """Create a data directory with the sample corpus and edge-case rows."""
    base_dir = tmp_path_factory.mktemp("corpus")
    source_dir = get_sample_dir("sf0.01")
    edge_case_rows = {
        DOCUMENTS: [
            (-n, text, None, None, None)
            for n, text in enumerate(EDGE_CASE_TEXTS, start=1)
        ],
        BENCHMARK: [
            (100, None),
            (101, "?!"),
            (102, "A line, that RECURS"),
            (None, "one"),
            (102, generate_text("shared", 12)),
        ],
        LABELS: [(-1, None, None), (10**9, 1, 0)],
        PAGES: [
            (-1, None, None),
            (-2, "no scheme", ""),
            (-3, "x://WWW.Example.COM/en/?a#b", ""),
        ],
    }
    for table, rows in edge_case_rows.items():
        append_rows(base_dir, table, read_table_rows(source_dir, table))
        append_rows(base_dir, table, rows)
    return str(base_dir)
