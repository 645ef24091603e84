"""Test near-duplicate clustering against a brute-force pairwise comparison. All texts are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from millrace.llm import arrays, exchange, queries, weighted_minhash
from millrace.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from millrace.llm.tables import DOCUMENTS
from millrace.llm.weighted_minhash import (
    SimilarityConfig,
    consistent_samples,
    build_minhash_vectors,
)
from tests.building import create_df, read_table_rows
from tests.llm.corpus import (
    collect_sorted_by_id,
    collect_column,
    create_documents_df,
    replace_words,
    generate_text,
    words,
)


def count_shingles(text):
    tokens = words(text.encode().lower().decode())
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def idf(doc_frequency, n_docs):
    return 1 + math.log((1 + n_docs) / (1 + doc_frequency + (1 + n_docs) / 1000))


def brute_force_near_dedup(texts):
    """Return, for each text, the index of the first text in its near-duplicate cluster."""
    counts = {text: count_shingles(text) for text in texts}
    doc_frequency = Counter(
        shingle for shingles in counts.values() for shingle in shingles
    )
    shingle_idf = {shingle: idf(n, len(counts)) for shingle, n in doc_frequency.items()}
    weights = {
        text: sum(n * shingle_idf[shingle] for shingle, n in shingles.items())
        for text, shingles in counts.items()
    }
    labels = {text: texts.index(text) for text in counts}
    for a, b in combinations(counts, 2):
        intersection = sum(
            min(counts[a][s], counts[b][s]) * shingle_idf[s]
            for s in counts[a].keys() & counts[b].keys()
        )
        if intersection >= 0.8 * (weights[a] + weights[b] - intersection):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                text: low if label == high else label for text, label in labels.items()
            }
    return [labels[text] for text in texts]


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    hashes = arrays.hash64(np.arange(700))
    a = rng.uniform(0.1, 9, 700)
    b = rng.uniform(0.1, 9, 700)
    collision_rate = (
        consistent_samples(hashes, a, 4000)
        == consistent_samples(hashes[100:], b[100:], 4000)
    ).mean()
    b[:100] = 0
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.025
    )


def test_idf_weights_are_stable_across_corpus_sizes():
    small_corpus_idf, large_corpus_idf = (
        SimilarityConfig().rarity(np.array([1, 2, n_docs // 100, n_docs // 3]), n_docs)
        for n_docs in (10**6, 10**11)
    )
    assert small_corpus_idf == pytest.approx(large_corpus_idf, rel=0.001)
    assert (np.diff(small_corpus_idf) < 0).all()


def test_sample_corpus_clusters_match_brute_force(spark, corpus_dir):
    ids, texts = zip(
        *sorted(
            (row[0], row[1] or "") for row in read_table_rows(corpus_dir, DOCUMENTS)
        )
    )
    expected = [
        (doc_id, ids[first], doc_id == ids[first])
        for doc_id, first in zip(ids, brute_force_near_dedup(texts))
    ]
    assert collect_sorted_by_id(queries.near_dedup(spark, corpus_dir)) == expected


def test_clusters_match_brute_force_when_variants_span_many_tiles(spark, no_broadcasts):
    rng = random.Random(0)
    variants = [generate_text("original", 150)]
    for variant_id in range(150):
        variants.append(
            replace_words(
                rng.choice(variants),
                *rng.sample(range(150), rng.randint(1, 4)),
                mark=variant_id,
            )
        )
    texts = [
        *rng.sample(variants, len(variants)),
        *variants[:1] * 300,
        *(generate_text(n, 20) for n in range(200)),
    ]
    expected = brute_force_near_dedup(texts)
    assert 10 < len(set(expected[:151])) < 140
    result_df = find_near_duplicates(
        create_documents_df(spark, texts),
        SimilarityConfig(band_rows=3),
        block_bytes=40_000,
    )
    assert collect_column(result_df, "class_id") == expected


def test_clusters_match_brute_force_with_removed_repeated_and_added_passages(spark):
    rng = random.Random(1)
    passages = [generate_text(n, 14) for n in range(18)]
    variant_passages = [
        passages[rng.randint(0, 3) : 12]
        + rng.choices(passages[8:], k=rng.randint(0, 4))
        for _ in range(120)
    ]
    texts = [
        *map(" ".join, variant_passages),
        *(generate_text(-n, 20) for n in range(1, 100)),
    ]
    expected = brute_force_near_dedup(texts)
    assert 10 < len(set(expected[:120])) < len(set(texts[:120])) - 10
    result_df = find_near_duplicates(
        create_documents_df(spark, texts),
        SimilarityConfig(band_rows=3),
        block_bytes=20_000,
    )
    assert collect_column(result_df, "class_id") == expected


@pytest.mark.parametrize("district_blocks", [3, 100])
def test_shingle_frequencies_are_global_regardless_of_partitioning(
    spark, monkeypatch, district_blocks
):
    monkeypatch.setattr(weighted_minhash, "DISTRICT_BLOCKS", district_blocks)
    monkeypatch.setattr(exchange, "FAN_OUT", 4)
    texts = [
        f"{generate_text('everywhere', 40)} {generate_text(n % 17, 20)} page{n}"
        for n in range(50)
    ]
    doc_frequency = Counter(
        shingle for text in texts for shingle in count_shingles(text)
    )
    expected = [
        sum(idf(doc_frequency[shingle], len(texts)) for shingle in count_shingles(text))
        for text in texts
    ]

    nodes_df = create_df(
        spark,
        "node long, stretch long, text string",
        [(n, n, text) for n, text in enumerate(texts)],
    )
    weights = dict(
        build_minhash_vectors(nodes_df, len(texts), 11, SimilarityConfig())
        .select("node", "weight")
        .collect()
    )
    assert weights == pytest.approx(dict(enumerate(expected)))


def test_short_and_empty_texts_match_only_when_equal_after_normalization(spark):
    docs = create_documents_df(
        spark, ["Two words", "two\nWORDS ", "words two", None, "", " \n", "two"]
    )
    assert collect_column(find_near_duplicates(docs), "class_id") == [
        0,
        0,
        2,
        3,
        3,
        3,
        6,
    ]


def test_keeps_exactly_one_row_per_cluster(spark):
    text = generate_text(0, 200)
    other_text = generate_text(1, 200)
    rows = [
        (None, text),
        (7, replace_words(text, 9)),
        (7, replace_words(text, 9)),
        (8, text),
        (None, other_text),
        (None, other_text),
    ]
    results = collect_sorted_by_id(
        drop_near_duplicates(create_df(spark, "doc_id long, text string", rows))
    )
    assert [(row.doc_id, row.class_id, row.text) for row in results] == [
        (7, 7, replace_words(text, 9)),
        (None, None, other_text),
    ]
