"""Test the secret scan against a plain Python reference. All credentials in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from millrace.llm import queries
from millrace.llm.secret_scan import ALLOWLIST, max_window_entropy, scan_secrets
from millrace.llm.tables import DOCUMENTS
from tests.building import append_rows, evaluate, read_table_rows
from tests.llm.corpus import collect_sorted_by_id, collect_column, create_documents_df

SECRET_TYPES = ["assign", "access", "hex"]
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def random_string(alphabet: str, length: int) -> str:
    return "".join(random.Random(length).choices(alphabet, k=length))


def reference_secret_spans(text):
    matches = [
        (m.start(), 0, m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    matches += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [
        f"{SECRET_TYPES[type_index]}:{start}:{end}"
        for start, type_index, end in sorted(matches)
    ]


def entropy(text):
    return -sum(
        n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
    )


def test_known_pattern_spans_match_python_reference(spark, corpus_dir, tmp_path):
    texts = [row[1] for row in read_table_rows(corpus_dir, DOCUMENTS)] + [
        '\U0001f600 é API_KEY\' :  "abcdef" secret:token: abcdefg passwd=short',
        f"AKIA{'X' * 15} AKIA{'1' * 24} {'a' * 23} token={'0' * 24}",
        "Token=made-up " * 700,
    ]
    data_dir = append_rows(
        tmp_path,
        DOCUMENTS,
        [(n, text, None, None, None) for n, text in enumerate(texts)],
    )
    for row, text in zip(
        collect_sorted_by_id(queries.secret_scan(spark, data_dir)), texts, strict=True
    ):
        expected = reference_secret_spans(text or "")
        assert [
            span for span in row.spans.split(",") if span.split(":")[0] in SECRET_TYPES
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(s.startswith(k) for s in expected) for k in SECRET_TYPES
        ]


@pytest.mark.parametrize("window", [1, 20, 127])
def test_max_window_entropy_matches_brute_force(spark, window):
    alphabet = string.ascii_letters + string.digits + "+/_-"
    candidates = [
        "+z" * window,
        *(character * (window + extra) for character in alphabet for extra in (0, 2)),
    ]
    candidates += [
        random_string(alphabet[: 6 + extra // 2], window + extra)
        for extra in range(0, 120, 7)
    ]
    expected = [
        max(
            entropy(text[start : start + window])
            for start in range(len(text) - window + 1)
        )
        for text in candidates
    ]
    assert evaluate(
        spark, lambda text: max_window_entropy(text, window), candidates
    ) == pytest.approx(expected, abs=1e-9)


def test_high_entropy_strings_are_flagged_by_charset_unless_allowlisted(spark):
    key = random_string(string.ascii_letters + string.digits, 40)
    expected_types = {
        random_string("0123456789ABCDEF", 32): ["entropy_hex"],
        random_string(string.ascii_uppercase + string.digits, 30): ["entropy_base36"],
        f"{key}==": ["entropy_base64"],
        "A1" * 60 + key: ["entropy_base64"],
        "A1b2" * 10: [],
        "theQuickBrownFoxJumpsOverLazyDogs": [],
        "123e4567-e89b-12d3-a456-426614174000": [],
        f"{key}EXAMPLE": [],
    }
    results = collect_column(
        scan_secrets(
            create_documents_df(spark, [f"é {text}." for text in expected_types])
        ),
        "secrets",
    )
    assert results == [
        [(kind, 2, 2 + len(text)) for kind in kinds]
        for text, kinds in expected_types.items()
    ]
    assert collect_column(
        scan_secrets(create_documents_df(spark, [key]), allowed=[*ALLOWLIST, key]),
        "secrets",
    ) == [[]]
