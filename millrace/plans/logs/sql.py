"""DuckDB reference SQL for the log reports, over the ``log_lines`` view. Tests compare each query with its reference.

For streaming queries, the SQL gives the expected output when all lines arrive in a single batch.
"""

from millrace.functions import logtext
from millrace.functions.sql import parse_timestamp
from millrace.operators.graph.sql import pagerank


def _regexp_extract(pattern: str, group: int = 1) -> str:
    return f"regexp_extract(line, '{pattern}', {group})"


_TIME_DIGITS = f"'20' || {_regexp_extract(logtext.DATE_AND_TIME)} || {_regexp_extract(logtext.DATE_AND_TIME, 2)}"

PARSED_LINES = f"""
SELECT *, {parse_timestamp(_TIME_DIGITS, "%Y%m%d%H%M%S")} AS event_time, {_regexp_extract(logtext.LEVEL)} AS log_level,
       {_regexp_extract(logtext.COMPONENT)} AS component, {_regexp_extract(logtext.BLOCK)} AS block_id,
       {_regexp_extract(logtext.SOURCE)} AS source, split_part(ltrim(source, '/'), ':', 1) AS hostname,
       TRY_CAST({_regexp_extract(logtext.SIZE)} AS BIGINT) AS block_size
FROM log_lines
"""

TIMESTAMPED_LINES = f"SELECT * FROM ({PARSED_LINES}) WHERE event_time IS NOT NULL"

FIELD_TABLE = f"SELECT * EXCLUDE (received_at, line) FROM ({PARSED_LINES})"

LINES_WITH_EVENT_TIME = f"SELECT line_id, line, event_time FROM ({PARSED_LINES})"

DISTINCT_LINES = f"SELECT DISTINCT line, event_time FROM ({TIMESTAMPED_LINES})"

DATANODE_LINE_WINDOWS = f"""
SELECT received_at, event_time, time_bucket(INTERVAL 30 SECOND, event_time) - to_seconds(earlier) AS window_start,
       window_start + INTERVAL 60 SECOND AS window_end
FROM (SELECT *, unnest([0, 30]) AS earlier FROM ({TIMESTAMPED_LINES}) WHERE contains(component, 'DataNode'))
"""

DATANODE_WINDOWS = f"""
SELECT window_start, window_end, count(*) AS datanode_count FROM ({DATANODE_LINE_WINDOWS}) GROUP BY ALL
"""

CLOSED_DATANODE_WINDOWS = f"""
SELECT * FROM ({DATANODE_WINDOWS})
WHERE window_end <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM ({DATANODE_LINE_WINDOWS}))
"""

HOST_BYTES = f"SELECT hostname, TRY_CAST(sum(block_size) AS BIGINT) AS total_bytes FROM ({PARSED_LINES}) GROUP BY ALL"

INFO_BLOCK_COUNTS = f"""
SELECT hostname, count(*) AS entry_count FROM ({PARSED_LINES}) WHERE log_level = 'INFO' AND block_id <> '' GROUP BY ALL
"""

HOST_TRAFFIC = f"""
SELECT hostname, date_trunc('minute', event_time) AS window_start, count(*) AS line_count,
       TRY_CAST(sum(block_size) AS BIGINT) AS total_bytes,
       count(*) FILTER (log_level IN ('WARN', 'ERROR', 'FATAL')) AS problem_count
FROM ({TIMESTAMPED_LINES})
GROUP BY ALL
"""

ACTIVE_BLOCKS = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, count(*) AS line_count,
       count(DISTINCT nullif(block_id, '')) AS blocks, count(DISTINCT nullif(hostname, '')) AS hosts
FROM ({TIMESTAMPED_LINES})
GROUP BY ALL
"""

HOST_SESSIONS = f"""
WITH gaps AS (
    SELECT hostname, event_time, event_time - lag(event_time) OVER (PARTITION BY hostname ORDER BY event_time) AS gap
    FROM ({TIMESTAMPED_LINES})
    WHERE hostname <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 SECOND) OVER (PARTITION BY hostname ORDER BY event_time) AS spell
    FROM gaps
)
SELECT hostname, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS line_count
FROM numbered
GROUP BY hostname, spell
"""

BLOCK_WRITE_TIMES = f"""
WITH named AS (SELECT * FROM ({TIMESTAMPED_LINES}) WHERE block_id <> '' AND hostname <> '')
SELECT DISTINCT block_id, hostname, a.event_time AS opened_at, b.event_time AS sealed_at,
       date_diff('second', a.event_time, b.event_time) AS seconds
FROM named a JOIN named b USING (block_id, hostname)
WHERE contains(a.line, ' opening blk_') AND contains(b.line, ' sealed blk_')
  AND b.event_time BETWEEN a.event_time AND a.event_time + INTERVAL 600 SECOND
"""

BLOCK_LINE_COUNTS = f"SELECT block_id, count(*) AS line_count FROM ({PARSED_LINES}) WHERE block_id <> '' GROUP BY ALL"

UNFINISHED_BLOCKS = f"""
SELECT block_id, count(DISTINCT line) FILTER (contains(line, ' opening blk_')) AS opened,
       count(DISTINCT line) FILTER (contains(line, ' sealed blk_')) AS sealed
FROM ({PARSED_LINES})
WHERE block_id <> ''
GROUP BY block_id
HAVING opened > sealed
"""

LATE_LINES = f"""
SELECT line_id, event_time,
       max(event_time) OVER (
           ORDER BY time_bucket(INTERVAL 15 SECOND, received_at)
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
       ) - INTERVAL 5 SECOND AS cutoff,
       date_diff('second', event_time, cutoff) AS seconds_late
FROM ({TIMESTAMPED_LINES})
QUALIFY event_time < cutoff
"""

LATE_LINES_BY_THRESHOLD = f"""
SELECT lateness_seconds, count(line_id) AS late_count,
       100 * late_count / (SELECT nullif(count(*), 0) FROM ({TIMESTAMPED_LINES})) AS percentage
FROM unnest([5, 30, 60, 300, 900, 1800, 3600]) limits(lateness_seconds)
LEFT JOIN ({LATE_LINES}) ON seconds_late + 5 > lateness_seconds
GROUP BY lateness_seconds
"""

HOST_ACTIVITY_GAPS = f"""
SELECT hostname, lag(event_time) OVER (PARTITION BY hostname ORDER BY event_time) AS last_heard,
       event_time AS heard_again, date_diff('second', last_heard, event_time) AS seconds
FROM (SELECT event_time, unnest(regexp_extract_all(line, '{logtext.HOST}')) AS hostname FROM ({TIMESTAMPED_LINES}))
QUALIFY seconds > 600
"""

UNHEALTHY_BLOCKS = f"""
SELECT block_id, count(DISTINCT line) FILTER (seals) AS sealed_copies,
       min(block_size) FILTER (seals) AS min_size, max(block_size) FILTER (seals) AS max_size
FROM (SELECT *, contains(line, ' sealed blk_') AS seals FROM ({PARSED_LINES}))
WHERE block_id <> '' AND (seals OR contains(line, ' opening blk_'))
GROUP BY block_id
HAVING sealed_copies < 3 OR min_size <> max_size
"""

BLOCK_HISTORIES = f"""
SELECT block_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS line_count,
       len(list_distinct(flatten(list(regexp_extract_all(line, '{logtext.HOST}'))))) AS host_count,
       list({_regexp_extract(logtext.ACTION)} ORDER BY event_time, line) AS actions
FROM (SELECT DISTINCT *, unnest(regexp_extract_all(line, '{logtext.BLOCK}')) AS block_id FROM ({DISTINCT_LINES}))
GROUP BY block_id
"""

TRANSFERS = f"""
SELECT {_regexp_extract(logtext.TRANSFER)} AS src, {_regexp_extract(logtext.TRANSFER, 2)} AS dst, count(*) AS weight
FROM log_lines
WHERE src <> ''
GROUP BY ALL
"""

HOST_PAGERANK = f"""
SELECT id AS hostname, pagerank
FROM ({pagerank(f"SELECT DISTINCT unnest([src, dst]) AS id FROM ({TRANSFERS})", TRANSFERS, iterations=10)})
"""

LOG_MONITOR = f"""
SELECT 'lines' AS report, CASE WHEN event_time IS NULL THEN 'untimed' ELSE 'timed' END AS label, count(*) AS n
FROM ({LINES_WITH_EVENT_TIME}) GROUP BY label
UNION ALL
SELECT 'datanode_window', strftime(window_start, '%Y-%m-%d %H:%M:%S'), datanode_count FROM ({DATANODE_WINDOWS})
UNION ALL SELECT 'host_bytes', * FROM ({HOST_BYTES})
UNION ALL SELECT 'info_blocks', * FROM ({INFO_BLOCK_COUNTS})
"""
