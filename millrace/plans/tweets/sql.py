"""The tweet reports in DuckDB SQL over a view ``tweets``. The tests compare each query with its statement."""

from millrace.functions.sql import parse_integer, parse_number, parse_timestamp


def _round_coordinate(coordinate: str) -> str:
    return f"CAST(round({parse_number(coordinate, 'DECIMAL(38, 24)')}, 1) AS DOUBLE)"


def _build_period_index_sql(timestamp: str) -> str:
    return f"""CASE WHEN hour({timestamp}) BETWEEN 5 AND 11 THEN 1 WHEN hour({timestamp}) BETWEEN 12 AND 16 THEN 2
                    WHEN hour({timestamp}) BETWEEN 17 AND 21 THEN 3 ELSE 4 END"""


POSTS = f"""
SELECT longitude, latitude, local_time, {parse_integer("timezone", "INTEGER")} AS zone,
       {parse_timestamp("local_time", "%Y%m%d%H%M%S")} AS local_clock, local_clock - to_hours(zone) AS utc,
       {_round_coordinate("longitude")} AS longitude_rounded, {_round_coordinate("latitude")} AS latitude_rounded
FROM tweets
WHERE zone IS NOT NULL
"""

GEOLOCATED_POSTS = f"SELECT * FROM ({POSTS}) WHERE longitude_rounded IS NOT NULL AND latitude_rounded IS NOT NULL"

POSITIONS = f"""
SELECT {parse_number("longitude")} AS x, {parse_number("latitude")} AS y FROM ({POSTS}) WHERE abs(x) <= 180 AND abs(y) <= 90
"""

WEEKDAY_ROWS = f"""
SELECT longitude, latitude, local_time, zone AS timezone, strftime(utc, '%Y-%m-%d %H:%M:%S') AS utc_time,
       strftime(utc, '%Y-%m-%d') AS tweet_date, dayname(utc) AS weekday
FROM ({POSTS})
WHERE dayname(utc) NOT IN ('Saturday', 'Sunday')
"""

PERIOD_ROWS = f"""
SELECT local_time, zone AS timezone, printf('(%.1f, %.1f)', longitude_rounded, latitude_rounded) AS location,
       CAST(hour(utc) AS INTEGER) AS hour_of_day, dayname(utc) AS weekday,
       ['Morning', 'Afternoon', 'Evening', 'Night'][{_build_period_index_sql("utc")}] AS time_period
FROM ({POSTS})
"""

GRID_COUNTS = f"SELECT longitude_rounded, latitude_rounded, count(*) AS tweet_count FROM ({POSTS}) GROUP BY ALL"

LOCATION_COUNTS = (
    f"SELECT location, count(*) AS num_tweets FROM ({PERIOD_ROWS}) GROUP BY ALL"
)

TOP_LOCATIONS = f"""
SELECT CAST(row_number() OVER (ORDER BY num_tweets DESC, location NULLS LAST) AS INTEGER) AS place, *
FROM ({LOCATION_COUNTS})
QUALIFY place <= 10
"""

TIME_OF_DAY_COUNTS = f"""
SELECT ['Morning', 'Afternoon', 'Evening', 'Night'][period_index] AS time_period, period_index,
       count(*) AS tweet_count
FROM (SELECT {_build_period_index_sql("utc")} AS period_index FROM ({POSTS}))
GROUP BY ALL
"""

WEEKDAY_TOTALS = f"""
SELECT dayname(utc) AS weekday, count(*) AS total_tweets, CAST(count(*) // 1000 AS INTEGER) AS tweets_k,
       CAST(isodow(utc) AS INTEGER) AS day_index
FROM ({POSTS})
GROUP BY ALL
"""

ABOVE_AVERAGE_DAYS = f"""
SELECT *, avg(total_tweets) OVER () AS avg_tweets
FROM ({WEEKDAY_TOTALS})
WHERE weekday IS NOT NULL
QUALIFY total_tweets > avg_tweets
"""

CELL_LOCAL_PERIODS = f"""
SELECT *, CASE greatest(morning, afternoon, evening, night)
              WHEN morning THEN 'Morning' WHEN afternoon THEN 'Afternoon' WHEN evening THEN 'Evening' ELSE 'Night'
          END AS peak_period
FROM (
    SELECT longitude_rounded, latitude_rounded,
           count(*) FILTER (part = 1) AS morning, count(*) FILTER (part = 2) AS afternoon,
           count(*) FILTER (part = 3) AS evening, count(*) FILTER (part = 4) AS night
    FROM (SELECT *, {_build_period_index_sql("local_clock")} AS part FROM ({GEOLOCATED_POSTS}) WHERE local_clock IS NOT NULL)
    GROUP BY ALL
)
"""

TIMEZONE_CONFLICTS = f"""
SELECT longitude_rounded, latitude_rounded, zone AS usual_timezone,
       CAST(sum(n) OVER cell AS BIGINT) AS tweet_count, tweet_count - n AS other_zone_count
FROM (SELECT longitude_rounded, latitude_rounded, zone, count(*) AS n FROM ({GEOLOCATED_POSTS}) GROUP BY ALL)
WINDOW cell AS (PARTITION BY longitude_rounded, latitude_rounded)
QUALIFY row_number() OVER (cell ORDER BY n DESC, zone) = 1 AND other_zone_count > 0
"""

DAILY_TOP_CELLS = f"""
SELECT tweet_date,
       CAST(row_number() OVER (
           PARTITION BY tweet_date ORDER BY tweet_count DESC, longitude_rounded, latitude_rounded
       ) AS INTEGER) AS place,
       longitude_rounded, latitude_rounded, tweet_count,
       100 * tweet_count / sum(tweet_count) OVER (PARTITION BY tweet_date) AS percentage
FROM (
    SELECT CAST(utc AS DATE) AS tweet_date, longitude_rounded, latitude_rounded, count(*) AS tweet_count
    FROM ({GEOLOCATED_POSTS})
    WHERE utc IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
"""

CELL_HOUR_COUNTS = f"""
SELECT date_trunc('hour', utc) AS hour_start, longitude_rounded, latitude_rounded, count(*) AS tweet_count
FROM ({GEOLOCATED_POSTS})
WHERE utc IS NOT NULL
GROUP BY ALL
"""

CELL_BURSTS = f"""
SELECT longitude_rounded, latitude_rounded, hour_start, tweet_count,
       sum(tweet_count) OVER (PARTITION BY longitude_rounded, latitude_rounded)
           / count(DISTINCT hour_start) OVER () AS hourly_mean
FROM ({CELL_HOUR_COUNTS})
QUALIFY tweet_count >= 5 AND tweet_count > 4 * hourly_mean
"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE busy AS MATERIALIZED (
    SELECT *, CAST(longitude_rounded * 10 AS INTEGER) AS x, CAST(latitude_rounded * 10 AS INTEGER) AS y,
           row_number() OVER (ORDER BY longitude_rounded, latitude_rounded) AS cell
    FROM ({GRID_COUNTS})
    WHERE abs(longitude_rounded) <= 180 AND abs(latitude_rounded) <= 90
    QUALIFY tweet_count > avg(tweet_count) OVER ()
),
touching AS MATERIALIZED (
    SELECT a.cell AS here, b.cell AS there
    FROM busy a JOIN busy b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
),
reached(origin, cell) AS (
    SELECT here, here FROM touching GROUP BY here HAVING min(there) = here
    UNION
    SELECT origin, there FROM reached JOIN touching ON cell = here
)
SELECT arg_min(longitude_rounded, cell) AS longitude_rounded, arg_min(latitude_rounded, cell) AS latitude_rounded,
       count(*) AS cell_count, CAST(sum(tweet_count) AS BIGINT) AS tweet_count
FROM busy JOIN (SELECT cell, min(origin) AS region FROM reached GROUP BY cell) USING (cell)
GROUP BY region
"""

TWEET_ANALYSIS = f"""
SELECT 'entries' AS report, 'all' AS label, count(*) AS n FROM tweets
UNION ALL SELECT 'location', location, num_tweets FROM ({LOCATION_COUNTS})
UNION ALL SELECT 'top_location', location, num_tweets FROM ({TOP_LOCATIONS})
UNION ALL SELECT 'time_period', time_period, tweet_count FROM ({TIME_OF_DAY_COUNTS})
UNION ALL SELECT 'weekday', weekday, total_tweets FROM ({WEEKDAY_TOTALS})
UNION ALL SELECT 'above_average', weekday, total_tweets FROM ({ABOVE_AVERAGE_DAYS})
UNION ALL SELECT 'workday', tweet_date, count(*) FROM ({WEEKDAY_ROWS}) GROUP BY tweet_date
"""
