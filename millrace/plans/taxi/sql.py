"""The taxi reports in DuckDB SQL over a view ``taxi_trips``. The tests compare each query with its statement."""

from millrace.functions.sql import nan_to_null, parse_timestamp
from millrace.operators.graph.sql import pagerank

START_TIME = parse_timestamp("trip_start", "%m/%d/%Y %I:%M:%S %p")

VERTICES = """
SELECT id, latitude, longitude, CAST(tract AS VARCHAR) AS census_tract
FROM (
    SELECT pickup_area, pickup_latitude, pickup_longitude, pickup_tract FROM taxi_trips
    UNION ALL
    SELECT dropoff_area, dropoff_latitude, dropoff_longitude, dropoff_tract FROM taxi_trips
) ends(id, latitude, longitude, tract)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY latitude DESC, longitude DESC, tract DESC) = 1
"""

AREAS = f"SELECT id FROM ({VERTICES})"

EDGES = """
SELECT pickup_area AS src, dropoff_area AS dst, trip_miles, trip_seconds, fare
FROM taxi_trips
WHERE pickup_area IS NOT NULL AND dropoff_area IS NOT NULL
"""

ENRICHED_PAIRS = f"""
SELECT edge.*, a.latitude AS src_latitude, a.longitude AS src_longitude, a.census_tract AS src_census_tract,
       b.latitude AS dst_latitude, b.longitude AS dst_longitude, b.census_tract AS dst_census_tract
FROM ({EDGES}) edge JOIN ({VERTICES}) a ON a.id = src JOIN ({VERTICES}) b ON b.id = dst
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY trip_miles DESC, trip_seconds DESC, fare DESC) = 1
"""

SAME_AREA_COUNTS = f"""
SELECT src AS area, count(*) AS trip_count, CAST(sum(count(*)) OVER () AS BIGINT) AS total_trips
FROM ({EDGES})
WHERE src = dst
GROUP BY src
"""

SAME_AREA_EDGES = f"SELECT * FROM ({EDGES}) WHERE src = dst"

PAIR_FARES = f"SELECT src, dst, count(*) AS trip_count, sum({nan_to_null('fare')}) AS weight FROM ({EDGES}) GROUP BY ALL"

DISTINCT_TRIP_TOTALS = f"""
SELECT pickup_area AS src, dropoff_area AS dst, count(*) AS trip_count, sum({nan_to_null("fare")}) AS total_fare
FROM (SELECT DISTINCT * FROM taxi_trips)
WHERE pickup_area IS NOT NULL AND dropoff_area IS NOT NULL
GROUP BY ALL
"""

FLOW_BALANCE = f"""
SELECT id, coalesce(leaving.trips, 0) AS trips_out, coalesce(entering.trips, 0) AS trips_in,
       trips_in - trips_out AS net_in, coalesce(leaving.others, 0) AS destinations,
       coalesce(entering.others, 0) AS origins, fare_out
FROM ({AREAS})
LEFT JOIN (
    SELECT src AS id, count(*) AS trips, count(DISTINCT dst) AS others, sum({nan_to_null("fare")}) AS fare_out
    FROM ({EDGES}) GROUP BY ALL
) leaving USING (id)
LEFT JOIN (
    SELECT dst AS id, count(*) AS trips, count(DISTINCT src) AS others FROM ({EDGES}) GROUP BY ALL
) entering USING (id)
"""

LANDMARK_PATHS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({PAIR_FARES}),
walks(id, distance, path) AS (
    SELECT 49::BIGINT, 0, [49::BIGINT]
    UNION ALL
    SELECT src, distance + 1, list_prepend(src, min(path))
    FROM walks JOIN pairs ON dst = id
    WHERE distance < 10
    GROUP BY src, distance
)
SELECT * FROM walks WHERE id <> 49 QUALIFY distance = min(distance) OVER (PARTITION BY id)
"""

LANDMARK_DISTANCES = (
    f"SELECT id, 49::BIGINT AS landmark, distance FROM ({LANDMARK_PATHS})"
)

NEAREST_TO_LANDMARK = (
    f"SELECT * FROM ({LANDMARK_DISTANCES}) QUALIFY distance = min(distance) OVER ()"
)

CHEAPEST_ROUTES = f"""
WITH RECURSIVE legs AS MATERIALIZED (
    SELECT src, dst, avg(fare) AS price FROM ({EDGES}) WHERE src <> dst AND {nan_to_null("fare")} > 0 GROUP BY ALL
),
walks(id, length, total) AS (
    SELECT 49::BIGINT, 0, 0::DOUBLE
    UNION ALL
    SELECT src, length + 1, min(total + price) FROM walks JOIN legs ON dst = id WHERE length < 10 GROUP BY src, length
)
SELECT id, min(total) AS total_fare FROM walks WHERE id <> 49 GROUP BY id
"""


def _build_pagerank_sql(weight: str, **until: float) -> str:
    ranks = pagerank(
        AREAS, f"SELECT src, dst, {weight} AS weight FROM ({PAIR_FARES})", **until
    )
    return f"SELECT *, row_number() OVER (ORDER BY round(pagerank, 6) DESC, id) <= 5 AS top_five FROM ({ranks})"


PAGERANK_BY_TRIPS = _build_pagerank_sql("trip_count", tolerance=0.01)
PAGERANK_BY_CONNECTIONS = _build_pagerank_sql("1", iterations=10)
PAGERANK_BY_FARES = _build_pagerank_sql("weight", iterations=10)

RANK_COMPARISON = f"""
SELECT id, a.pagerank AS rank_by_trips, rank() OVER (ORDER BY round(a.pagerank, 6) DESC) AS place_by_trips,
       b.pagerank AS rank_by_fares, rank() OVER (ORDER BY round(b.pagerank, 6) DESC) AS place_by_fares,
       place_by_trips - place_by_fares AS places_gained
FROM ({PAGERANK_BY_TRIPS}) a JOIN ({PAGERANK_BY_FARES}) b USING (id)
"""

UNDIRECTED_EDGES = f"""
SELECT src, dst, trip_count AS votes FROM ({PAIR_FARES})
UNION ALL SELECT dst, src, trip_count FROM ({PAIR_FARES}) WHERE src <> dst
UNION ALL SELECT id, id, 0 FROM ({AREAS})
"""

COMPONENTS = f"""
WITH RECURSIVE links AS MATERIALIZED ({UNDIRECTED_EDGES}),
reached(origin, id) AS (
    SELECT src, src FROM links GROUP BY src HAVING min(dst) = src
    UNION
    SELECT origin, dst FROM reached JOIN links ON id = src WHERE dst > origin
)
SELECT id, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY id
"""

COMMUNITIES = f"""
WITH RECURSIVE links AS MATERIALIZED ({UNDIRECTED_EDGES}),
labelled(step, id, community) AS (
    SELECT 0, id, id FROM ({AREAS})
    UNION ALL
    SELECT step + 1, dst, community
    FROM labelled JOIN links ON id = src
    WHERE step < 10
    GROUP BY step, dst, community
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY sum(votes) DESC, community) = 1
)
SELECT id, community, count(*) OVER (PARTITION BY community) AS community_size FROM labelled WHERE step = 10
"""

STRONGLY_CONNECTED_ZONES = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({PAIR_FARES}),
reached(origin, id) AS (SELECT id, id FROM ({AREAS}) UNION SELECT origin, dst FROM reached JOIN pairs ON id = src),
zones AS MATERIALIZED (
    SELECT there.id, min(there.origin) AS zone, count(*) AS zone_size
    FROM reached there JOIN reached back ON back.origin = there.id AND back.id = there.origin
    GROUP BY ALL
),
crossings AS (
    SELECT a.zone AS left_zone, b.zone AS entered_zone
    FROM ({EDGES}) JOIN zones a ON a.id = src JOIN zones b ON b.id = dst
    WHERE a.zone <> b.zone
)
SELECT *, (SELECT count(*) FROM crossings WHERE entered_zone = zone) AS zone_trips_in,
       (SELECT count(*) FROM crossings WHERE left_zone = zone) AS zone_trips_out
FROM zones
"""

TRIANGLES = f"""
WITH links AS MATERIALIZED (SELECT DISTINCT src, dst FROM ({UNDIRECTED_EDGES}) WHERE src <> dst),
corners AS (SELECT a.src FROM links a JOIN links b USING (src) JOIN links c ON c.src = a.dst AND c.dst = b.dst)
SELECT id, (SELECT count(*) FROM links WHERE src = id) AS neighbour_count,
       (SELECT count(*) // 2 FROM corners WHERE src = id) AS triangle_count
FROM ({AREAS})
"""

CLUSTERING = f"""
SELECT *, 2 * triangle_count / nullif(neighbour_count * (neighbour_count - 1), 0) AS clustering FROM ({TRIANGLES})
"""

IMPUTED_AREAS = """
WITH ends(trip_id, trip_end, area, x, y) AS (
    SELECT trip_id, 'pickup', pickup_area, pickup_longitude, pickup_latitude FROM taxi_trips
    UNION
    SELECT trip_id, 'dropoff', dropoff_area, dropoff_longitude, dropoff_latitude FROM taxi_trips
),
placed AS (SELECT * FROM ends WHERE x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90),
known AS (SELECT DISTINCT area, x, y FROM placed WHERE area IS NOT NULL)
SELECT trip_id, trip_end, known.area, sqrt((placed.x - known.x) ** 2 + (placed.y - known.y) ** 2) AS distance
FROM placed, known
WHERE placed.area IS NULL
QUALIFY row_number() OVER (PARTITION BY trip_id, trip_end ORDER BY round(distance, 12), known.area, distance) = 1
"""

ACTIVE_TRIPS = f"""
WITH timed AS (
    SELECT DISTINCT trip_id, trip_seconds, {START_TIME} AS began FROM taxi_trips WHERE trip_seconds >= 0
),
events(moment, started, ended) AS (
    SELECT began, 1, NULL FROM timed UNION ALL SELECT began + to_seconds(trip_seconds), NULL, 1 FROM timed
),
changes AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, moment) AS quarter, count(started) AS starts, count(ended) AS ends,
           CAST(sum(starts - ends) OVER (ORDER BY quarter) AS BIGINT) AS under_way,
           CASE WHEN under_way > 0 THEN lead(quarter) OVER (ORDER BY quarter) END AS next_change
    FROM events
    WHERE moment IS NOT NULL
    GROUP BY quarter
)
SELECT strftime(shown, '%Y-%m-%d %H:%M:%S') AS interval_start, if(shown = quarter, starts, 0) AS started,
       if(shown = quarter, ends, 0) AS ended, under_way
FROM (SELECT *, unnest(coalesce(range(quarter, next_change, INTERVAL 15 MINUTE), [quarter])) AS shown FROM changes)
"""

DAILY_PICKUPS = f"""
SELECT pickup_area AS area, CAST({START_TIME} AS DATE) AS trip_date, count(DISTINCT trip_id) AS pickups
FROM taxi_trips
WHERE area IS NOT NULL AND trip_date IS NOT NULL
GROUP BY ALL
"""

FARE_METRICS = f"""
SELECT fare, trip_miles, trip_seconds, CAST(hour({START_TIME}) AS INTEGER) AS hour_of_day
FROM taxi_trips
WHERE NOT isnan(fare) AND NOT isnan(trip_miles) AND trip_seconds IS NOT NULL AND hour_of_day IS NOT NULL
"""

PAID_TRIPS = f"""
SELECT DISTINCT trip_id, fare, day({START_TIME}) AS day_of_month
FROM taxi_trips
WHERE {nan_to_null("fare")} > 0 AND {nan_to_null("trip_miles")} >= 0 AND trip_seconds >= 0 AND day_of_month IS NOT NULL
"""

FARE_SUMMARY = " UNION ALL ".join(f"""
SELECT '{name}' AS metric, count(*) AS n, avg({name}) AS mean, stddev_samp({name}) AS stddev,
       CAST(min({name}) AS DOUBLE) AS min_value, CAST(max({name}) AS DOUBLE) AS max_value
FROM ({FARE_METRICS})
""" for name in ("fare", "trip_miles", "trip_seconds"))

MEAN_FARE_BY_MILES = (
    f"SELECT trip_miles, avg(fare) AS avg_fare FROM ({FARE_METRICS}) GROUP BY ALL"
)
MEAN_FARE_BY_SECONDS = (
    f"SELECT trip_seconds, avg(fare) AS avg_fare FROM ({FARE_METRICS}) GROUP BY ALL"
)
MEAN_FARE_BY_HOUR = (
    f"SELECT hour_of_day, avg(fare) AS avg_fare FROM ({FARE_METRICS}) GROUP BY ALL"
)

FARE_BINS = " UNION ALL ".join(
    f"""
SELECT '{name}' AS dimension, CAST(edge AS INTEGER) AS bin_start, CAST(edge + {width} AS INTEGER) AS bin_end,
       count(*) AS trip_count, avg(fare) AS avg_fare
FROM ({FARE_METRICS}) JOIN range(0, {stop}, {width}) bins(edge) ON {value} >= edge AND {value} < edge + {width}
GROUP BY edge
"""
    for name, value, width, stop in (
        ("miles", "trip_miles", 10, 100),
        ("minutes", "trip_seconds / 60", 15, 120),
    )
)

FARE_OUTLIERS = f"""
SELECT *, median(fare) OVER pair AS median_fare
FROM (
    SELECT DISTINCT trip_id, pickup_area AS src, dropoff_area AS dst, fare
    FROM taxi_trips
    WHERE pickup_area IS NOT NULL AND dropoff_area IS NOT NULL AND {nan_to_null("fare")} > 0
)
WINDOW pair AS (PARTITION BY src, dst)
QUALIFY count(*) OVER pair >= 5 AND fare > 4 * median_fare
"""

FARE_ANALYSIS = f"""
SELECT unnest(['mean', 'stddev', 'min', 'max']) AS report, metric, CAST(NULL AS DOUBLE) AS value, n,
       unnest([mean, stddev, min_value, max_value]) AS measure
FROM ({FARE_SUMMARY})
UNION ALL SELECT 'fare_by_value', 'trip_miles', trip_miles, count(*), avg(fare) FROM ({FARE_METRICS}) GROUP BY ALL
UNION ALL SELECT 'fare_by_value', 'trip_seconds', trip_seconds, count(*), avg(fare) FROM ({FARE_METRICS}) GROUP BY ALL
UNION ALL SELECT 'fare_by_value', 'hour_of_day', hour_of_day, count(*), avg(fare) FROM ({FARE_METRICS}) GROUP BY ALL
UNION ALL SELECT 'fare_by_bin', 'trip_' || dimension, bin_start, trip_count, avg_fare FROM ({FARE_BINS})
"""

TAXI_ANALYSIS = f"""
SELECT 'count' AS report, 'trips' AS label, CAST(count(*) AS DOUBLE) AS measure FROM taxi_trips
UNION ALL SELECT 'count', 'areas', count(*) FROM ({AREAS})
UNION ALL SELECT 'count', 'edges', count(*) FROM ({EDGES})
UNION ALL SELECT 'count', 'pairs', count(*) FROM ({PAIR_FARES})
UNION ALL SELECT 'count', 'same_area', count(*) FROM ({EDGES}) WHERE src = dst
UNION ALL SELECT 'distance', CAST(id AS VARCHAR), distance FROM ({LANDMARK_DISTANCES})
UNION ALL SELECT 'rank_trips', CAST(id AS VARCHAR), pagerank FROM ({PAGERANK_BY_TRIPS}) WHERE top_five
UNION ALL SELECT 'rank_fares', CAST(id AS VARCHAR), pagerank FROM ({PAGERANK_BY_FARES}) WHERE top_five
UNION ALL SELECT 'fare_by_hour', CAST(hour_of_day AS VARCHAR), avg_fare FROM ({MEAN_FARE_BY_HOUR})
"""
