"""Report queries that run each corpus operator with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    row_number,
    sha2,
    size,
    transform,
)

from millrace.llm.decontamination import find_contamination
from millrace.llm.expressions import split_words
from millrace.llm.license_scan import scan_licenses
from millrace.llm.line_dedup import dedup_lines
from millrace.llm.mixing import plan_mix
from millrace.llm.near_dedup import find_near_duplicates
from millrace.llm.quality_classifier import Ranker, classify_quality
from millrace.llm.quality_rules import apply_quality_rules
from millrace.llm.secret_scan import PATTERNS, scan_secrets
from millrace.llm.substring_dedup import dedup_substrings
from millrace.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from millrace.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    filter_urls,
    generate_weak_labels,
)

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def source_weight() -> Column:
    """Return mixing weights that cycle through 1, 2, 3 over the sources sorted by name, nulls last."""
    return (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % 3 + 1


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on weakly labelled URLs."""
    pages = PAGES.read(spark, data_dir).select("page_id", "url")
    classified_pages = filter_urls(
        pages, URL_RULES, UrlModel.fit(generate_weak_labels(pages, URL_RULES))
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix, capped at three epochs per source."""
    mix_plan = plan_mix(DOCUMENTS.read(spark, data_dir), source_weight())
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in spans of 13+ words seen in earlier documents, and hash the remaining text."""
    kept_digest = sha2(array_join(split_words(col("text")), " "), 256).alias(
        "kept_sha256"
    )
    return dedup_substrings(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", kept_digest
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a quarter of the labels from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    ranker = Ranker.fit(docs, LABELS.read(spark, data_dir).filter(~held_out))
    return classify_quality(docs, ranker).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    contamination = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    n_items = size("items").cast("bigint").alias("n_items")
    digest = sha2(array_join("items", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, with counts and a digest of those matching known patterns."""
    kinds = [pattern.kind for pattern in PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    return scan_secrets(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(_format_spans(filter_by_kind(*kinds), "kind"), 256).alias("base_sha256"),
        _format_spans(col("secrets"), "kind").alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document, their spans, and the coverage of the best-matching template."""
    return scan_licenses(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        size("licenses").cast("bigint").alias("n_matches"),
        array_join(array_sort(array_distinct("licenses.license")), ",").alias(
            "licenses"
        ),
        coalesce(array_max("licenses.coverage"), lit(0.0)).alias("coverage"),
        _format_spans(col("licenses"), "license").alias("spans"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether it is the one to keep."""
    return find_near_duplicates(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", "class_id", "kept"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word and line counts, and whether it is kept after per-source boilerplate removal."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    checked_docs = apply_quality_rules(DOCUMENTS.read(spark, data_dir))
    return checked_docs.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "n_boilerplate_lines",
        "n_boilerplate_words",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates from earlier documents, and hash the remaining text."""
    kept_digest = sha2("text", 256).alias("kept_sha256")
    return dedup_lines(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", kept_digest
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated string of ``label:start:end`` entries."""
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )
