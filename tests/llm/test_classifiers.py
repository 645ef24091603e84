"""Test the URL filter and quality classifier using hand-computed rule matches and accuracy on held-out rows."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from millrace.llm import queries
from millrace.llm.quality_classifier import (
    Ranker,
    classify_quality,
    fit_pairwise_weights,
)
from millrace.llm.sampling import bounded_sample
from millrace.llm.tables import DOCUMENTS, LABELS, PAGES
from millrace.llm.url_filter import ALLOW, BLOCK, Rule, UrlModel, filter_urls
from tests.building import append_rows, create_df, read_table_rows
from tests.llm.corpus import (
    collect_sorted_by_id,
    collect_column,
    create_documents_df,
    generate_text,
)


def generate_url(rng: random.Random, blocked: bool) -> str:
    """Generate a URL with 2% label noise. Blocked URLs have a numbered host, many parameters or a suspicious TLD."""
    spam_signal = rng.randrange(3) if blocked != (rng.random() < 0.02) else None
    name, *path = generate_text(rng.random(), rng.randint(1, 4)).split()
    host = f"{name}{rng.randrange(10**6) if spam_signal == 0 else ''}.{'invalid' if spam_signal == 1 else 'example'}"
    query = "&".join(
        f"p{n}={n}"
        for n in range(rng.randint(5, 9) if spam_signal == 2 else rng.randint(0, 2))
    )
    return f"https://{host}/{'/'.join(path)}?{query}"


def test_longest_matching_rule_applies_and_untrained_model_allows(spark):
    expected = {
        "http://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "https://example.com/EN/\n": ("example.com", "/EN/\n", "com/", ALLOW),
        "ftp://net/es/://org/": ("net", "/es/://org/", "net/es/", BLOCK),
        "http://É.com?/en/": ("É.com", "", None, ALLOW),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    model = UrlModel.fit(
        create_df(
            spark, "url string, blocked boolean", [("http://unlabelled.example", None)]
        )
    )
    rules = [Rule(ALLOW, "net", "/es/"), *queries.URL_RULES]
    results = filter_urls(
        create_df(spark, "url string", zip(expected)), rules, model
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == expected


def test_url_model_trained_on_bounded_sample_classifies_unseen_urls(spark):
    rng = random.Random(0)
    examples = [(generate_url(rng, n % 2 == 0), n % 2 == 0) for n in range(3000)]
    train_df, test_df = (
        create_df(spark, "url string, blocked boolean", split)
        for split in (examples[:2000], examples[2000:])
    )
    predictions = filter_urls(
        test_df, [], UrlModel.fit(train_df, max_rows=1000)
    ).collect()
    assert (
        np.mean([(row.verdict == BLOCK) == row.blocked for row in predictions]) > 0.95
    )


def test_blocks_spam_hosts_and_allows_others_when_no_rule_matches(
    spark, corpus_dir, tmp_path
):
    spam_pages = [
        (-n, f"http://casino-{generate_text(n, 1)}.example.org/en/{n}", "")
        for n in range(10, 50)
    ]
    data_dir = append_rows(
        tmp_path, PAGES, read_table_rows(corpus_dir, PAGES) + spam_pages
    )
    unmatched_rows = (
        queries.url_filter(spark, data_dir).filter("rule IS NULL").collect()
    )
    assert [row.verdict for row in unmatched_rows if row.page_id <= -10] == [
        BLOCK
    ] * len(spam_pages)
    assert (
        np.mean([row.verdict == ALLOW for row in unmatched_rows if "-" not in row.host])
        > 0.95
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 5000, 1, partitions), col("id"), 100).collect()
        for partitions in (1, 4)
    )
    assert len(first) == 100 and first == second


def test_pairwise_fit_recovers_true_weights():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(50_000, 3))
    first_wins = rng.random(50_000) < 1 / (1 + np.exp(-differences @ weights))
    assert fit_pairwise_weights(
        differences * np.where(first_wins, 1, -1)[:, None], 1e-6
    ) == pytest.approx(weights, abs=0.06)


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    labels = {
        doc_id: quality
        for doc_id, quality, _ in read_table_rows(corpus_dir, LABELS)
        if quality is not None
    }
    results = collect_sorted_by_id(queries.quality_classifier(spark, corpus_dir))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in results
    )
    for quality in (0, 1):
        predictions = [
            row.predicted
            for row in results
            if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert predictions.count(quality) >= 0.85 * len(predictions) > 0

    held_out_ids = {row.doc_id for row in results if row.held_out}
    append_rows(tmp_path, DOCUMENTS, read_table_rows(corpus_dir, DOCUMENTS))
    append_rows(
        tmp_path,
        LABELS,
        [
            (n, 1 - label if n in held_out_ids else label, 0)
            for n, label in labels.items()
        ],
    )
    assert (
        collect_sorted_by_id(queries.quality_classifier(spark, str(tmp_path)))
        == results
    )


def test_quantile_threshold_drops_requested_fraction(spark, corpus_dir):
    docs = DOCUMENTS.read(spark, corpus_dir)
    ranker = Ranker.fit(docs, LABELS.read(spark, corpus_dir), max_rows=200)
    assert len(ranker.good) + len(ranker.bad) == 200
    assert (
        0.6
        <= np.mean(
            collect_column(classify_quality(docs, ranker, drop_share=0.4), "predicted")
        )
        < 0.63
    )


def test_all_documents_tie_and_pass_without_training_pairs(spark):
    docs = create_documents_df(spark, [generate_text(0, 50), "###", None])
    ranker = Ranker.fit(
        docs, create_df(spark, LABELS.schema, [(0, 1, 0), (1, None, 0)])
    )
    assert collect_column(classify_quality(docs, ranker), "predicted") == [1, 1, 1]
