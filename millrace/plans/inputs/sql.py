"""Reference DuckDB SQL for the loads and checks, over views of all tables. Tests compare each query with its SQL."""

from pyspark.sql.types import DataType, DoubleType, StringType

from millrace.functions.sql import (
    parse_integer,
    nan_to_null,
    parse_number,
    parse_timestamp,
)
from millrace.plans.inputs import deliveries
from millrace.plans.logs.sql import PARSED_LINES
from millrace.plans.taxi.sql import START_TIME

_FIELD_AND_COMMA = """("(?:[^"]|"")*"|[^",][^,]*|),"""

SPLIT_LINES = f"""
SELECT *, CASE WHEN regexp_full_match(line || ',', '(?:{_FIELD_AND_COMMA})*') THEN list_transform(
              regexp_extract_all(line || ',', '{_FIELD_AND_COMMA}', 1),
              lambda f: nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
          ) END AS fields
FROM csv_lines
"""


def _typed(field_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return field_sql
    return (
        parse_number(field_sql)
        if isinstance(data_type, DoubleType)
        else parse_integer(field_sql, data_type.simpleString())
    )


def _build_load_sql(feed: deliveries.Feed) -> str:
    schema = feed.table.schema
    conditions = [f"len(fields) = {len(schema)}"]
    columns = []
    for position, column in enumerate(schema, start=1):
        value = _typed(f"fields[{position}]", column.dataType)
        nullable_clause = (
            "" if column.name in feed.ids else f"fields[{position}] IS NULL OR "
        )
        conditions.append(f"({nullable_clause}{value} IS NOT NULL)")
        columns.append(f"CASE WHEN accepted THEN {value} END AS {column.name}")
    return f"""
SELECT file_id, line_no, coalesce({" AND ".join(conditions)}, false) AS accepted, {", ".join(columns)}
FROM ({SPLIT_LINES})
WHERE feed = '{feed.name}' AND line_no <> 1 AND line <> ''
"""


LOADED_TWEETS = _build_load_sql(deliveries.TWEET_FEED)
LOADED_TRIPS = _build_load_sql(deliveries.TRIP_FEED)

MERGED_RATINGS = f"""
SELECT *
FROM (
    SELECT user_id, movie_id, {nan_to_null("rating")} AS rating, rated_at FROM ratings
    UNION ALL
    SELECT user_id, movie_id, rating, rated_at FROM ({_build_load_sql(deliveries.RATING_FEED)}) WHERE accepted
)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC NULLS LAST) = 1
"""

UPSERTED_MOVIES = f"""
WITH latest AS (
    SELECT movie_id, title, genres
    FROM ({_build_load_sql(deliveries.MOVIE_FEED)})
    WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS status FROM movies ANTI JOIN latest USING (movie_id)
UNION ALL SELECT *, 'updated' FROM latest SEMI JOIN movies USING (movie_id)
UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN movies USING (movie_id)
"""

INFERRED_COLUMNS = f"""
WITH lines AS ({SPLIT_LINES}),
headers AS (
    SELECT feed, len(fields) AS width, unnest(range(1, len(fields) + 1)) AS place, unnest(fields) AS column_name
    FROM (SELECT * FROM lines WHERE line_no = 1 QUALIFY file_id = min(file_id) OVER (PARTITION BY feed))
),
cells AS (
    SELECT headers.*, line_no, fields[place] AS cell
    FROM headers LEFT JOIN lines ON lines.feed = headers.feed AND len(fields) = width AND line_no <> 1 AND line <> ''
)
SELECT feed, CAST(place AS INTEGER) AS position, column_name,
       CASE count(cell) WHEN 0 THEN 'string'
                        WHEN count({parse_integer("cell", "INTEGER")}) THEN 'int'
                        WHEN count({parse_integer("cell")}) THEN 'bigint'
                        WHEN count({parse_number("cell")}) THEN 'double'
                        ELSE 'string' END AS data_type,
       count(line_no) - count(cell) AS null_count
FROM cells
GROUP BY feed, place, column_name
"""


def _build_checks_sql(table_name: str, relation: str, **checks: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table_name}' AS table_name, '{name}' AS check_name, {count_expr} AS n FROM {relation}\n"
        for name, count_expr in {"rows": "count(*)", **checks}.items()
    )


INPUT_QUALITY = " UNION ALL ".join(
    [
        _build_checks_sql(
            "tweets",
            "tweets",
            bad_timezone=f"count(*) - count({parse_integer('timezone', 'INTEGER')})",
            bad_time=f"count(*) - count({parse_timestamp('local_time', '%Y%m%d%H%M%S')})",
            bad_position=f"count(*) FILTER ({parse_number('longitude')} IS NULL OR {parse_number('latitude')} IS NULL)",
        ),
        _build_checks_sql(
            "ratings",
            "ratings",
            off_scale="count(*) - count(*) FILTER (rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2))",
            no_time="count(*) - count(rated_at)",
            unlisted_movie="count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies))",
            repeated_key="count(*) - count(DISTINCT (user_id, movie_id))",
        ),
        _build_checks_sql(
            "taxi_trips",
            "taxi_trips",
            no_area="count(*) FILTER (pickup_area IS NULL OR dropoff_area IS NULL)",
            bad_time=f"count(*) - count({START_TIME})",
            no_measure="count(*) - count(trip_seconds) FILTER (NOT isnan(fare) AND NOT isnan(trip_miles))",
            repeated_key="count(*) - count(DISTINCT trip_id)",
        ),
        _build_checks_sql(
            "log_lines",
            f"({PARSED_LINES})",
            bad_time="count(*) - count(event_time)",
            no_host="count(*) FILTER (hostname = '')",
            no_block="count(*) FILTER (block_id = '')",
        ),
    ]
)
