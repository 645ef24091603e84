"""DuckDB reference SQL for the ratings reports, run on the ``ratings`` and ``movies`` views to test the queries."""

from millrace.functions.genres import GENRES
from millrace.functions.sql import nan_to_null

_USER_CATEGORY = (
    "CASE WHEN count(*) > 50 THEN 'Frequent Rater' ELSE 'Infrequent Rater' END"
)
_RANKING_ORDER = "average_rating DESC NULLS LAST, num_ratings DESC, movie_id"

DATED_RATINGS = """
SELECT *, CAST(make_timestamp(rated_at * 1000000) AS DATE) AS rating_date,
       CAST(year(rating_date) AS INTEGER) AS year, CAST(month(rating_date) AS INTEGER) AS month,
       CASE WHEN month(rating_date) BETWEEN 1 AND 6 THEN 'Early Year' ELSE 'Late Year' END AS time_of_year
FROM ratings
"""

CLASSIFIED_RATINGS = f"""
SELECT *, {nan_to_null("rating")} AS stars,
       CASE WHEN stars BETWEEN 0.5 AND 2.5 THEN 'Low' WHEN stars BETWEEN 3 AND 4.5 THEN 'Medium'
            WHEN stars > 4.5 THEN 'High' ELSE 'Unknown' END AS rating_group
FROM ({DATED_RATINGS})
"""

GENRE_MENTIONS = f"""
SELECT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) WHERE genre IN {GENRES}
"""

MOVIE_GENRES = f"SELECT DISTINCT * FROM ({GENRE_MENTIONS})"

RATING_AND_USER_COUNT = "SELECT count(*) AS rating_count, count(DISTINCT user_id) AS user_count FROM ratings"

BAND_COUNTS = f"SELECT rating_group, count(*) AS rating_count FROM ({CLASSIFIED_RATINGS}) GROUP BY ALL"

HALF_YEAR_COUNTS = (
    f"SELECT time_of_year, count(*) AS rating_count FROM ({DATED_RATINGS}) GROUP BY ALL"
)

YEARLY_SHARE = f"""
SELECT year, count(*) AS rating_count, 100 * count(*) / (SELECT count(*) FROM ratings) AS percentage
FROM ({DATED_RATINGS})
GROUP BY year
"""

GENRE_TOTALS = f"""
SELECT genre, count(*) AS rating_count, avg(stars) AS avg_rating
FROM ({CLASSIFIED_RATINGS}) JOIN ({GENRE_MENTIONS}) USING (movie_id)
GROUP BY ALL
"""

GENRE_COUNTS = f"SELECT genre, rating_count FROM ({GENRE_TOTALS})"

MOVIES_WITH_MIN_RATINGS = f"""
SELECT movie_id, title,
       sign(sum(stars)) * floor((200 * abs(sum(stars)) + count(stars)) / (2 * count(stars))) / 100 AS average_rating,
       count(*) AS num_ratings
FROM ({CLASSIFIED_RATINGS}) JOIN movies USING (movie_id)
GROUP BY movie_id, title
HAVING count(*) >= 100
"""

TOP_MOVIES = f"""
SELECT CAST(row_number() OVER (ORDER BY {_RANKING_ORDER}) AS INTEGER) AS place, *
FROM ({MOVIES_WITH_MIN_RATINGS})
QUALIFY place <= 10
"""

TOP_MOVIES_PER_GENRE = f"""
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY {_RANKING_ORDER}) AS INTEGER) AS place,
       movie_id, title, average_rating, num_ratings
FROM ({MOVIES_WITH_MIN_RATINGS}) JOIN ({MOVIE_GENRES}) USING (movie_id)
QUALIFY place <= 10
"""

WEIGHTED_TOP_MOVIES = f"""
WITH rated AS ({CLASSIFIED_RATINGS}),
scored AS (
    SELECT movie_id, title,
           (sum(stars) + 100 * (SELECT avg(stars) FROM rated)) / (count(stars) + 100) AS weighted_rating,
           count(*) AS num_ratings
    FROM rated JOIN movies USING (movie_id)
    GROUP BY movie_id, title
    HAVING count(stars) > 0
)
SELECT CAST(row_number() OVER (ORDER BY weighted_rating DESC, movie_id) AS INTEGER) AS place, *
FROM scored
QUALIFY place <= 10
"""

REVISIONS = f"""
WITH moves AS (
    SELECT lag(rating_group) OVER pair AS from_group, rating_group AS to_group, stars - lag(stars) OVER pair AS change
    FROM (SELECT DISTINCT * FROM ({CLASSIFIED_RATINGS}))
    WHERE rated_at IS NOT NULL AND stars IS NOT NULL
    WINDOW pair AS (PARTITION BY user_id, movie_id ORDER BY rated_at, stars)
)
SELECT from_group, to_group, count(*) AS revision_count, avg(change) AS avg_change
FROM moves
WHERE from_group IS NOT NULL
GROUP BY ALL
"""

USER_TOTALS = f"""
SELECT user_id, count(*) AS rating_count, {_USER_CATEGORY} AS user_category FROM ratings GROUP BY user_id
"""

TOP_USERS = f"""
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, user_id) AS INTEGER) AS place, *
FROM ({USER_TOTALS})
QUALIFY place <= 10
"""

USER_CLASS_COUNTS = (
    f"SELECT user_category, count(*) AS user_count FROM ({USER_TOTALS}) GROUP BY ALL"
)

GENRE_TRENDS = f"""
WITH timed AS (SELECT * FROM ({CLASSIFIED_RATINGS}) WHERE rated_at IS NOT NULL),
counts AS (
    SELECT year, genre, count(*) AS rating_count, avg(stars) AS avg_rating
    FROM timed JOIN ({MOVIE_GENRES}) USING (movie_id)
    GROUP BY ALL
)
SELECT counts.*, 100 * counts.rating_count / years.total AS percentage,
       counts.rating_count - earlier.rating_count AS count_change
FROM counts
JOIN (SELECT year, count(*) AS total FROM timed GROUP BY year) years ON years.year = counts.year
LEFT JOIN counts earlier ON earlier.genre = counts.genre AND earlier.year = counts.year - 1
"""

RATERS_BY_GENRE_AND_YEAR = f"""
SELECT genre, year, count(DISTINCT user_id) AS users
FROM ({DATED_RATINGS}) JOIN ({MOVIE_GENRES}) USING (movie_id)
WHERE rated_at IS NOT NULL
GROUP BY GROUPING SETS ((genre, year), (genre))
"""

USER_PROFILES = f"""
WITH favourites AS (
    SELECT user_id, genre AS top_genre
    FROM ratings JOIN ({MOVIE_GENRES}) USING (movie_id)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
)
SELECT user_id, count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count, avg(stars) AS avg_rating,
       min(rating_date) AS first_date, max(rating_date) AS last_date, {_USER_CATEGORY} AS user_category, top_genre
FROM ({CLASSIFIED_RATINGS}) LEFT JOIN favourites USING (user_id)
GROUP BY user_id, top_genre
"""

COHORT_ACTIVITY = f"""
WITH timed AS (
    SELECT *, min(year) OVER (PARTITION BY user_id) AS cohort_year FROM ({DATED_RATINGS}) WHERE rated_at IS NOT NULL
)
SELECT cohort_year, year AS active_year, count(DISTINCT user_id) AS active_users, count(*) AS rating_count,
       100 * active_users / members AS percentage
FROM timed JOIN (SELECT cohort_year, count(DISTINCT user_id) AS members FROM timed GROUP BY ALL) USING (cohort_year)
GROUP BY cohort_year, year, members
"""

CALENDAR_CUBE = f"""
SELECT coalesce(year_text, 'All') AS year, coalesce(half, 'All') AS time_of_year, coalesce(band, 'All') AS rating_group,
       count(*) AS rating_count, count(DISTINCT user_id) AS user_count
FROM (
    SELECT user_id, coalesce(CAST(year AS VARCHAR), 'Unknown') AS year_text, time_of_year AS half, rating_group AS band
    FROM ({CLASSIFIED_RATINGS})
)
GROUP BY CUBE (year_text, half, band)
HAVING count(*) > 0
"""

SIMILAR_MOVIES = """
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience
    FROM (SELECT DISTINCT movie_id, user_id FROM ratings)
    QUALIFY audience >= 100
),
compared AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS common_users,
           count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.audience, b.audience
)
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS INTEGER) AS place,
       similar_movie_id, common_users, similarity
FROM compared
QUALIFY place <= 10
"""

RATING_ANALYSIS = f"""
SELECT 'users' AS report, 'all' AS label, user_count AS n, NULL::DOUBLE AS measure FROM ({RATING_AND_USER_COUNT})
UNION ALL SELECT 'band', rating_group, rating_count, NULL FROM ({BAND_COUNTS})
UNION ALL SELECT 'half_year', time_of_year, rating_count, NULL FROM ({HALF_YEAR_COUNTS})
UNION ALL SELECT 'year', CAST(year AS VARCHAR), rating_count, percentage FROM ({YEARLY_SHARE})
UNION ALL SELECT 'genre', genre, rating_count, NULL FROM ({GENRE_COUNTS})
UNION ALL SELECT 'top_movie', CAST(movie_id AS VARCHAR), num_ratings, average_rating FROM ({TOP_MOVIES})
UNION ALL SELECT 'top_user', CAST(user_id AS VARCHAR), rating_count, NULL FROM ({TOP_USERS})
UNION ALL SELECT 'user_class', user_category, user_count, NULL FROM ({USER_CLASS_COUNTS})
"""
