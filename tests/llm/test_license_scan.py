"""Test the license scan on license texts embedded in synthetic documents."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.license_scan import align, compute_fingerprints, scan_licenses
from millrace.llm.license_templates import TEMPLATES, Template
from millrace.llm.tables import DOCUMENTS
from millrace.llm.words import Words
from tests.building import read_table_rows
from tests.llm.corpus import (
    collect_column,
    create_documents_df,
    replace_words,
    generate_text,
)

MIT = " ".join(TEMPLATES[0].text.split())
LETTERS = st.text("abc", max_size=25)


@settings(deadline=None, database=None)
@given(LETTERS, LETTERS)
def test_wide_band_alignment_matches_full_alignment_score(template, passage):
    scores = {}
    for i, a in enumerate(template):
        for j, b in enumerate(passage):
            gap_score = max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) - 1
            scores[i, j] = max(
                0, gap_score, scores.get((i - 1, j - 1), 0) + (2 if a == b else -1)
            )
    assert align(template, passage, 0, 25).score == max(scores.values(), default=0)


@settings(deadline=None, database=None)
@given(LETTERS, st.text("abc", min_size=17, max_size=40), LETTERS)
def test_text_fingerprints_include_substring_fingerprints(prefix, substring, suffix):
    substring_hashes, text_hashes = (
        set(compute_fingerprints(Words.of(pa.array([text])))[0])
        for text in (substring, prefix + substring + suffix)
    )
    assert substring_hashes and substring_hashes <= text_hashes


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{generate_text(n, 9)}. {template.text} {generate_text(-n, 9)}"
        for n, template in enumerate(TEMPLATES, start=1)
    ]
    results = collect_column(
        scan_licenses(create_documents_df(spark, texts)), "licenses"
    )
    assert [[(m.license, m.coverage) for m in matches] for matches in results] == [
        [(t.name, 1.0)] for t in TEMPLATES
    ]


def test_edits_reduce_coverage_until_license_no_longer_matches(spark):
    commented = MIT.upper().replace(", ", ",\n * ")
    reworded = replace_words(MIT, 20).replace(
        "without restriction", "without any kind of restriction"
    )
    texts = [
        f"é {commented}",
        reworded,
        MIT[: len(MIT) // 2],
        "Released under the XYZ License.",
        None,
    ]
    expected = [
        [("MIT", 2, len(commented) + 1, 1.0)],
        [("MIT", 0, len(reworded) - 1, 86 / 87)],
        [],
        [],
        [],
    ]
    assert (
        collect_column(scan_licenses(create_documents_df(spark, texts)), "licenses")
        == expected
    )


def test_consecutive_notices_are_reported_separately(spark):
    (matches,) = collect_column(
        scan_licenses(create_documents_df(spark, ["All rights reserved. " * 3])),
        "licenses",
    )
    assert [(match.start, match.end) for match in matches] == [
        (0, 19),
        (21, 40),
        (42, 61),
    ]


def test_detects_exactly_the_declared_licenses_in_sample_corpus(spark, corpus_dir):
    license_by_notice = {
        "All rights reserved": "All-Rights-Reserved",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Released under the MIT License": "MIT",
    }
    texts = [row[1] or "" for row in sorted(read_table_rows(corpus_dir, DOCUMENTS))]
    expected = [
        ",".join(name for notice, name in license_by_notice.items() if notice in text)
        for text in texts
    ]
    assert (
        any(expected)
        and collect_column(queries.license_scan(spark, corpus_dir), "licenses")
        == expected
    )


def test_rejects_template_too_short_to_fingerprint(spark):
    with pytest.raises(ValueError, match="17 letters"):
        scan_licenses(
            create_documents_df(spark, []), [*TEMPLATES, Template("MIT", "MIT License")]
        )
