"""Test tokenization, the FM-index, prefix sums and the record exchange against plain Python references."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import arrays, exchange
from millrace.llm.exchange import PACKED_BATCH_SCHEMA, Exchange
from millrace.llm.expressions import ascii_lower, sums_before
from millrace.llm.fm_index import NOTHING, UNKNOWN, FMIndex, build_suffix_array
from millrace.llm.words import Words
from tests.building import evaluate
from tests.llm.corpus import words

no_deadline_settings = settings(deadline=None, database=None)
TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "é", "\x00", "abcdefgh", " ", " ", "\n"])).map(
        "".join
    ),
    max_size=5,
)
SYMBOLS = st.lists(st.integers(1, 5), max_size=200)


@no_deadline_settings
@given(TEXTS, st.integers(1, 6))
def test_window_hashes_match_iff_words_match(texts, length):
    rows, positions, hashes = Words.of(pa.array(texts, pa.string())).windows(length)
    ngrams = [
        tuple(words(texts[row])[start : start + length])
        for row, start in zip(rows, positions)
    ]
    assert len(ngrams) == sum(max(len(words(text)) - length + 1, 0) for text in texts)
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@no_deadline_settings
@given(TEXTS, st.randoms())
def test_removing_spans_preserves_other_words(texts, rng):
    tokens = Words.of(pa.array(texts, pa.string()))
    drop_mask = [rng.random() < 0.5 for _ in tokens.starts]
    spans = tokens.write_spans(np.flatnonzero(drop_mask), np.flatnonzero(drop_mask) + 1)
    drop_flags = iter(drop_mask)
    remaining = tokens.cut(*tokens.read_spans(spans)).to_pylist()
    assert [words(text) for text in remaining] == [
        [word for word in words(text) if not next(drop_flags)] for text in texts
    ]


@no_deadline_settings
@given(SYMBOLS)
def test_suffix_array_is_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@no_deadline_settings
@given(
    SYMBOLS,
    st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=4), min_size=1),
    st.integers(1, 40),
)
def test_fm_index_finds_all_occurrences(symbols, patterns, sample_rate):
    padded = [
        [s if s in symbols else UNKNOWN for s in pattern]
        + [NOTHING] * (4 - len(pattern))
        for pattern in patterns
    ]
    matches = FMIndex(np.array(symbols, int), sample_rate).find(np.array(padded))
    starts = range(len(symbols))
    expected = [
        (n, start)
        for n, pattern in enumerate(patterns)
        for start in starts
        if symbols[start:][: len(pattern)] == pattern
    ]
    assert sorted(zip(*matches)) == expected


def test_prefix_sums_carry_across_blocks(spark):
    numbers = [[7], list(range(256)), list(range(1000))]
    assert evaluate(spark, sums_before, numbers, "array<int>") == [
        [0, *accumulate(row)][:-1] for row in numbers
    ]


def test_ascii_lower_changes_only_ascii_letters(spark):
    assert evaluate(spark, ascii_lower, ["TITLE I", "ÉCOLE İ", ""]) == [
        "title i",
        "École İ",
        "",
    ]


def test_multi_round_exchange_routes_records_to_their_buckets(spark, monkeypatch):
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    record_dtype = np.dtype([("key", "u8")])
    shuffle = Exchange(
        record_dtype, lambda records: arrays.hash64(records["key"]), buckets=20
    )

    def pack_batches(batches):
        for batch in batches:
            yield from shuffle.pack(
                (batch["id"].to_numpy() % 101).view(record_dtype)
            ).to_batches()

    def count_by_key(records):
        keys, counts = np.unique(records["key"].astype(int), return_counts=True)
        return pa.table({"key": keys, "n": counts})

    counts_df = shuffle.reduce(
        spark.range(1000).mapInArrow(pack_batches, PACKED_BATCH_SCHEMA),
        count_by_key,
        "key long, n long",
    )
    assert sorted(counts_df.collect()) == sorted(
        Counter(n % 101 for n in range(1000)).items()
    )


def test_retried_task_packs_identical_batches_regardless_of_input_order():
    record_dtype = np.dtype([("key", "u8")])
    shuffle = Exchange(record_dtype, lambda records: records["key"], buckets=3)
    batches = [
        shuffle.pack(np.arange(start, start + 50).view(record_dtype))
        for start in (0, 30, 60)
    ]
    first_attempt, retry = (
        shuffle.pack(shuffle.unpack(pa.concat_tables(inputs)))
        for inputs in (batches, batches[::-1])
    )
    assert first_attempt == retry
