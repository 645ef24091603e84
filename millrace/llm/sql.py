"""DuckDB reference queries for testing the exact corpus reports, over the ``documents`` and ``benchmark`` views."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _alphanumeric_words(table: str) -> str:
    words = rf"""regexp_extract_all({_lower("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
    return f"SELECT *, {words} AS words FROM {table}"


def _windows(table: str, key: str, length: str | int) -> str:
    return f"""
    SELECT {key}, start, length, array_to_string(words[start:start + length - 1], ' ') AS phrase
    FROM (SELECT {key}, words, {length} AS length, unnest(range(1, len(words) - {length} + 2)) AS start FROM {table})
    """


DOCUMENT_WORDS = (
    f"SELECT *, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words FROM documents"
)

DOCUMENT_LINES = f"""
SELECT *, trim(line, {_WHITESPACE}) AS stripped
FROM (SELECT doc_id, source, md5(text) AS page, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
      FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents))
"""

DEDUPLICATED_LINES = f"""
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM (SELECT *, length(stripped) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY {_lower("stripped")}) AS dropped
      FROM ({DOCUMENT_LINES}))
GROUP BY doc_id
"""

DEDUPLICATED_SUBSTRINGS = f"""
WITH worded AS ({DOCUMENT_WORDS}),
copied AS (SELECT * FROM ({_windows("worded", "doc_id", 13)}) QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + length)) AS place FROM copied),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

CONTAMINATION = f"""
WITH worded AS ({_alphanumeric_words("documents")}),
items AS (SELECT * FROM ({_alphanumeric_words("benchmark")}) WHERE len(words) > 0),
wanted AS ({_windows("items", "item_id", "least(len(words), 10)")}),
sized AS (SELECT doc_id, words, unnest((SELECT list(DISTINCT length) FROM wanted)) AS size FROM worded),
hits AS (
    SELECT doc_id, item_id, unnest(range(found.start, found.start + found.length)) AS place
    FROM ({_windows("sized", "doc_id", "size")}) found JOIN wanted USING (phrase)
),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list(DISTINCT CAST(item_id AS VARCHAR)) AS ids FROM hits GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(list_count(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(ids), ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM worded LEFT JOIN totals USING (doc_id)
"""

QUALITY_VERDICTS = f"""
WITH worded AS ({DOCUMENT_WORDS}),
repeated AS (SELECT * FROM ({_windows("worded", "doc_id", 5)}) QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS in_repeats
    FROM (SELECT doc_id, unnest(range(start, start + length)) AS place FROM repeated)
    GROUP BY doc_id
),
judged AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, {_lower("regexp_replace(stripped, '[0-9]+', '0', 'g')")})
              > greatest(5, 0.005 * count(DISTINCT page) OVER (PARTITION BY source)) AS frequent
    FROM ({DOCUMENT_LINES})
    WHERE stripped <> ''
),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (frequent) AS lost_lines,
           CAST(sum(len(regexp_extract_all(line, {_WORD}))) FILTER (frequent) AS BIGINT) AS lost_words
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
       coalesce(in_repeats, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND n_words - coalesce(lost_words, 0) >= greatest(10, 0.3 * n_words) AS kept,
       coalesce(lost_lines, 0) AS n_boilerplate_lines, coalesce(lost_words, 0) AS n_boilerplate_words
FROM worded LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
"""
