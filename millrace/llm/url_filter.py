"""Allow or block URLs by rule, falling back to gradient-boosted trees on lexical URL features.

Parsing, features, suffix statistics and the trees are all SQL expressions, so no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    exists,
    explode,
    get,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    try_divide,
    when,
)

from millrace.llm.boosting import GradientBoosting, Split, predict_probability
from millrace.llm.expressions import ascii_lower
from millrace.llm.frames import pack_rows, unpack_rows, with_fields
from millrace.llm.sampling import bounded_sample
from millrace.operators.joins import Lookup

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate gambling, pharma and adult sites when they appear as whole words in a hostname.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "slots",
    "viagra",
    "xxx",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SUFFIXES = ("top_level", "domain", "extension")

# Pseudo-count for smoothing each suffix's block rate towards the global rate.
_PRIOR_URLS = 20

# Suffix statistics are computed out of fold to prevent target leakage. If they included a URL's own label, the trees
# would learn only to recover that label from rare suffixes.
_FOLDS = 5


@dataclass(frozen=True)
class Rule:
    """A ``verdict`` for URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is '{ALLOW}' or '{BLOCK}', not '{self.verdict}'."
            )


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted ``trees`` with a ``suffixes`` lookup of out-of-fold labelled and blocked URL counts."""

    trees: Sequence[Split | float]
    suffixes: Lookup

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        max_rows: int = 20_000,
        boosting: GradientBoosting = GradientBoosting(),
    ) -> "UrlModel":
        """Train on rows of ``url`` and ``blocked``, dropping null labels and duplicate rows.

        Suffix statistics use all examples; the trees are fitted on a sample of at most ``max_rows``.
        """
        examples = (
            labelled_urls.select("url", col("blocked").cast("int"))
            .filter("blocked IS NOT NULL")
            .distinct()
        )
        url_counts, blocked_counts = (
            array(
                *(count_if(condition & (col("fold") != fold)) for fold in range(_FOLDS))
            )
            for condition in (lit(True), col("blocked") == 1)
        )
        suffix_stats = Lookup.of(
            _parse_urls(examples)
            .select(
                explode(array(*_extract_suffixes())).alias("suffix"),
                "fold",
                "row.blocked",
            )
            .groupBy("suffix")
            .agg(url_counts.alias("urls"), blocked_counts.alias("blocked")),
            blocked_share=try_divide(F.sum(get("blocked", 0)), F.sum(get("urls", 0))),
        )
        features_df, feature_names = _with_features(
            _parse_urls(bounded_sample(examples, col("url"), max_rows)), suffix_stats
        )
        sample = np.array(
            features_df.select("row.blocked", *feature_names).collect(), float
        ).reshape(-1, len(feature_names) + 1)
        return cls(
            boosting.fit(feature_names, sample[:, 1:], sample[:, 0]), suffix_stats
        )


def generate_weak_labels(
    pages: DataFrame, rules: Sequence[Rule], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return each page's ``url`` with a heuristic ``blocked`` label, for ``UrlModel.fit`` when no manual labels exist.

    The label is the matching rule's verdict. If no rule matches, it is whether any word of the host is in ``spam_words``.
    """
    is_spam = exists(split("host", "[^a-z]+"), lambda word: word.isin(*spam_words))
    is_blocked = coalesce(col("ruled") == BLOCK, is_spam)
    return with_fields(_parse_urls(pages), _match_rule(rules)).select(
        "url", is_blocked.alias("blocked")
    )


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score`` from 0 to 1.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; the path follows up to
    ``?`` or ``#``. The longest matching rule takes precedence, with ties broken by longer host, then block over allow.
    If no rule matches, ``rule`` is null and the URL is blocked when its score exceeds ``threshold``.

    A null URL or one without ``://`` has an empty host and path. A model trained on no examples allows everything.
    Rows are evaluated independently, without truncation. Empty input produces empty output, and output columns
    overwrite input columns of the same name.
    """
    rows, _ = _with_features(
        with_fields(_parse_urls(pages), _match_rule(rules)), model.suffixes
    )
    rows = rows.withColumn("block_score", predict_probability(model.trees))
    verdict = coalesce(
        "ruled", when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    )
    return unpack_rows(
        rows.withColumn("verdict", verdict),
        "host",
        "path",
        "rule",
        "verdict",
        "block_score",
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    rows = pack_rows(pages, url=coalesce("url", lit("")))
    host, path = (regexp_extract("url", _HOST_AND_PATH, group) for group in (1, 2))
    fold = pmod(F.hash("url"), lit(_FOLDS))
    return with_fields(
        rows,
        struct(ascii_lower(host).alias("host"), path.alias("path"), fold.alias("fold")),
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct of the highest-priority matching ``rule`` and its verdict (``ruled``), both null if none match."""

    def build_result(name: str | None, verdict: str | None) -> Column:
        return struct(
            lit(name).cast("string").alias("rule"),
            lit(verdict).cast("string").alias("ruled"),
        )

    def matches(rule: Rule) -> Column:
        host = col("host")
        return ((host == rule.host) | host.endswith(f".{rule.host}")) & col(
            "path"
        ).startswith(rule.path)

    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict == ALLOW,
        ),
    )
    match_exprs = (
        when(matches(rule), build_result(rule.host + rule.path, rule.verdict))
        for rule in sorted_rules
    )
    return coalesce(*match_exprs, build_result(None, None))


def _extract_suffixes() -> list[Column]:
    """Return the top-level domain, the last two host labels and the file extension, each prefixed with its kind."""
    file_name = substring_index("path", "/", -1)
    extension = when(
        file_name.contains("."), substring_index(file_name, ".", -1)
    ).otherwise("")
    values = (
        substring_index("host", ".", -1),
        substring_index("host", ".", -2),
        extension,
    )
    return [concat(lit(f"{kind}:"), value) for kind, value in zip(_SUFFIXES, values)]


def _with_features(
    rows: DataFrame, suffix_stats: Lookup
) -> tuple[DataFrame, list[str]]:
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    features = {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": regexp_count(host, lit("[^.]+")),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "parameters": regexp_count(query, lit("[^&]+")),
        "host_hyphens": regexp_count(host, lit("-")),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "path_entropy": _entropy(path),
    }
    prior = _PRIOR_URLS * (suffix_stats.measured["blocked_share"] or 0.0)
    for kind, suffix in zip(_SUFFIXES, _extract_suffixes()):
        count_columns = (f"{kind}_urls", f"{kind}_blocked")
        rows = suffix_stats.named(kind, *count_columns).join_to(
            rows.withColumn(kind, suffix), [kind], "left"
        )
        url_count, blocked_count = (
            coalesce(get(column, "fold"), lit(0)) for column in count_columns
        )
        features |= {
            f"{kind}_frequency": url_count,
            f"{kind}_blocked_share": (blocked_count + prior)
            / (url_count + _PRIOR_URLS),
        }
    feature_struct = struct(
        *(value.cast("double").alias(name) for name, value in features.items())
    )
    return with_fields(rows, feature_struct), list(features)


def _digit_ratio(text: Column) -> Column:
    return regexp_count(text, lit("[0-9]")) / greatest(length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    return when(text == "", 0.0).otherwise(
        aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term)
    )
