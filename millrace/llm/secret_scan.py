"""Detect credentials in text using known patterns and the entropy of key-like strings.

The scan is a single SQL expression per document, so there is no shuffle and no Python runs on the executors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    coalesce,
    concat,
    flatten,
    get,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from millrace.llm.expressions import let, sums_before
from millrace.llm.frames import pack_rows, text, unpack_rows, with_fields


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. A match is reported if its capture ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule: candidates that fully match ``regex`` are secrets if any window reaches ``min_bits``."""

    kind: str
    regex: str
    min_bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Ordered narrowest first. Random 20-character strings of these classes have about 3.4, 3.8 and 4.0 bits per character.
CLASSES = (
    CharacterClass("entropy_hex", "[0-9a-fA-F]+", 3.0),
    CharacterClass("entropy_base36", "[A-Z0-9]+=*|[a-z0-9]+", 3.5),
    CharacterClass("entropy_base64", ".+", 3.7),
)

# False positives that can look random: numbers, words and identifiers, constants, UUIDs and placeholders.
ALLOWLIST = (
    "[0-9+/_-]+",
    "(?:[A-Z]?[a-z]{2,}+|[/_-])++",
    "[A-Z_]+",
    "(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    "(?i).*(?:example|placeholder|0123456789|abcdefghij).*",
)

# Candidates consist of these characters, whose ASCII codes all fall between "+" and "z".
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_LOWEST_CODE = ord("+")
_CODES = ord("z") - ord("+") + 1


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CLASSES,
    allowed: Sequence[str] = ALLOWLIST,
    window: int = 20,
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) spans in zero-based code points, end exclusive.

    Each of ``patterns`` contributes its leftmost non-overlapping matches. In addition, every run of at least
    ``window`` letters, digits and ``+/_-`` is a candidate, unless it fully matches a regex in ``allowed``. The entire
    candidate is reported if any ``window`` consecutive characters meet the entropy threshold of its first match in
    ``classes``. Spans of different kinds may overlap. They are sorted by start, then by kind in the order given.

    Null or empty text yields an empty array. Each row is scanned independently and in full, regardless of ``doc_id``.
    Empty input produces empty output. An existing ``secrets`` column is overwritten.
    """
    if window < 1:
        raise ValueError("A window needs at least one character.")
    kinds = array(*(lit(detector.kind) for detector in (*patterns, *classes)))

    def resolve_kind(span: Column) -> Column:
        return _named_struct(
            kind=get(kinds, span["rank"]), start=span["start"], end=span["end"]
        )

    pattern_spans = (
        _find_pattern_spans(text(), pattern, rank)
        for rank, pattern in enumerate(patterns)
    )
    spans = concat(
        *pattern_spans,
        _find_entropy_spans(text(), classes, len(patterns), allowed, window),
    )
    secrets = transform(sort_array(spans), resolve_kind)
    return unpack_rows(
        with_fields(pack_rows(docs), _named_struct(secrets=secrets)), "secrets"
    )


def max_window_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of ``window`` characters.

    Entropy is ``log2(window) - mass / window``, where ``mass`` is the sum of ``n * log2(n)`` over the character counts.
    Each step updates only the counts of the characters entering and leaving the window. Because every step has to
    copy the counts array, the counts are packed as digits of a few 64-bit integers.
    """
    mass_by_count = lit([n * math.log2(max(n, 1)) for n in range(window + 1)])
    base = window + 1
    digits_per_slot = 63 // window.bit_length()
    slot_indices = lit([code // digits_per_slot for code in range(_CODES)])
    place_values = lit(
        [base ** (code % digits_per_slot) for code in range(_CODES)]
    ).cast("array<bigint>")

    def locate_counter(character: Column) -> Column:
        code = F.ascii(character) - _LOWEST_CODE
        return _named_struct(
            number=get(slot_indices, code), unit=get(place_values, code)
        )

    def compute_mass_delta(counts: Column, counter: Column, count_delta: int) -> Column:
        count = (
            call_function("div", get(counts, counter["number"]), counter["unit"]) % base
        ).cast("int")
        return coalesce(
            get(mass_by_count, count + count_delta) - get(mass_by_count, count),
            lit(0.0),
        )

    def get_increment(slot: Column, counter: Column) -> Column:
        return when(slot == counter["number"], counter["unit"]).otherwise(0)

    def slide_window(state: Column, step: Column) -> Column:
        entering = step["entering"]
        leaving = step["leaving"]
        counts = state["counts"]
        mass_delta = compute_mass_delta(counts, entering, 1) + compute_mass_delta(
            counts, leaving, -1
        )
        mass = state["mass"] + when(entering == leaving, 0.0).otherwise(mass_delta)
        counts = transform(
            counts,
            lambda packed, slot: packed
            - get_increment(slot, leaving)
            + get_increment(slot, entering),
        )
        return _named_struct(
            counts=counts,
            mass=mass,
            least=least(state["least"], when(leaving.isNotNull(), state["mass"])),
        )

    def find_min_mass(counters: Column) -> Column:
        steps = transform(
            counters,
            lambda counter, index: _named_struct(
                entering=counter, leaving=get(counters, index - window)
            ),
        )
        zeros = array_repeat(lit(0).cast("bigint"), math.ceil(_CODES / digits_per_slot))
        initial_state = _named_struct(counts=zeros, mass=lit(0.0), least=lit(math.inf))
        return aggregate(
            steps,
            initial_state,
            slide_window,
            lambda state: least(state["least"], state["mass"]),
        )

    return (
        math.log2(window)
        - let(transform(split(candidate, ""), locate_counter), find_min_mass) / window
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _matches(content: Column, regex: str) -> Column:
    """Return the ``start`` and ``value`` of each regex match, deriving starts from cumulative match and gap lengths."""

    def add_offsets(values: Column) -> Column:
        def get_lengths(gap: Column, value: Column) -> Column:
            return array(length(gap), coalesce(length(value), lit(0)))

        def zip_with_starts(starts: Column) -> Column:
            return transform(
                values,
                lambda value, index: _named_struct(
                    start=get(starts, 2 * index + 1), value=value
                ),
            )

        offsets = sums_before(
            flatten(zip_with(split(content, regex), values, get_lengths))
        )
        return let(when(size(values) > 0, offsets), zip_with_starts)

    return let(regexp_extract_all(content, lit(regex), 0), add_offsets)


def _match_to_span(match: Column, rank: Column) -> Column:
    return _named_struct(
        start=match["start"], rank=rank, end=match["start"] + length(match["value"])
    )


def _find_pattern_spans(content: Column, pattern: SecretPattern, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        value = (
            regexp_extract(match["value"], pattern.regex, pattern.group)
            if pattern.group
            else match["value"]
        )
        return length(value) >= pattern.min_length

    return transform(
        F.filter(_matches(content, pattern.regex), meets_min_length),
        lambda match: _match_to_span(match, lit(rank)),
    )


def _find_entropy_spans(
    content: Column,
    classes: Sequence[CharacterClass],
    first_rank: int,
    allowed: Sequence[str],
    window: int,
) -> Column:
    def rank_if_secret(value: Column) -> Column:
        def classify(entropy: Column) -> Column:
            matched_rank = lit(None).cast("int")
            for rank, char_class in reversed(list(enumerate(classes, first_rank))):
                matched_rank = when(
                    _matches_any(value, [char_class.regex]),
                    when(entropy >= char_class.min_bits, rank),
                ).otherwise(matched_rank)
            return matched_rank

        return when(
            ~_matches_any(value, allowed),
            let(max_window_entropy(value, window), classify),
        )

    candidates = _matches(
        content, f"(?<!{_KEY_CHARACTER}){_KEY_CHARACTER}{{{window},}}=*"
    )
    candidate_spans = transform(
        candidates, lambda match: _match_to_span(match, rank_if_secret(match["value"]))
    )
    return F.filter(candidate_spans, lambda span: span["rank"].isNotNull())


def _matches_any(value: Column, regexes: Sequence[str]) -> Column:
    return value.rlike("^(?:" + "|".join(f"(?:{regex})" for regex in regexes) + ")$")
