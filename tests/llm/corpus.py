"""Synthetic documents for testing the corpus operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from tests.building import create_df

SCHEMA = "doc_id bigint, text string, source string"


def generate_text(seed: object, num_words: int) -> str:
    """Generate a deterministic text of ``num_words`` random words, distinct for each seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeioulnrsté", k=rng.randint(3, 11)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Return ``text`` with ``x`` and ``mark`` appended to the words at ``positions``."""
    return " ".join(
        f"{word}x{mark}" if index in positions else word
        for index, word in enumerate(text.split(" "))
    )


def words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], source: str | None = "web"
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_df(
        spark, SCHEMA, [(doc_id, text, source) for doc_id, text in enumerate(texts)]
    )


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect the rows sorted by ``doc_id``, nulls last."""
    return sorted(df.collect(), key=lambda row: (row["doc_id"] is None, row["doc_id"]))


def collect_column(df: DataFrame, col_name: str) -> list:
    """Collect one column's values, sorted by ``doc_id``."""
    return [
        row[col_name] for row in collect_sorted_by_id(df.select("doc_id", col_name))
    ]


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c\n",
    "one",
    f"ÉCOLE \U0001f600 {generate_text('shared', 30)}\r\n\nA  line that\trecurs\nnul\x00byte no\xa0break\u2028here",
    f"école \U0001f600 {generate_text('shared', 30).replace(' ', '  ')}\n  A  LINE that\trecurs \x0b\n",
    "again " * 40,
)
