"""DuckDB reference queries for :mod:`blotter.plans.samples`."""

from blotter.plans.shared_sql import (
    DISTINCT_INCIDENTS,
    DISTINCT_TIMED_INCIDENTS,
    bucket,
    priority,
    windowed,
)

TABLE_SAMPLE = f"""
SELECT row_number() OVER (ORDER BY {priority("pdid")}, pdid)::INT AS slot,
    pdid, event_time, pddistrict, category, location
FROM {DISTINCT_INCIDENTS} QUALIFY slot <= 5
"""

RATE_SAMPLE = f"""
SELECT pdid, event_time, pddistrict, category FROM incidents WHERE {bucket("pdid")} < 10
"""

DISTRICT_WINDOW_SAMPLE = f"""
SELECT pddistrict, window_start, window_end,
    row_number() OVER (w ORDER BY {priority("pdid")}, pdid)::INT AS slot, count(*) OVER w AS n_seen,
    pdid, event_time, category
FROM {windowed(DISTINCT_TIMED_INCIDENTS, 60)}
WINDOW w AS (PARTITION BY pddistrict, window_start) QUALIFY slot <= 3
"""

MERGED_DISTRICT_SAMPLE = f"""
SELECT pddistrict, week_start,
    row_number() OVER (w ORDER BY {priority("pdid")}, pdid)::INT AS slot, pdid,
    count(*) OVER w AS n_seen, count(DISTINCT event_time::DATE) OVER w AS days_merged
FROM (SELECT *, date_trunc('week', event_time)::DATE AS week_start FROM {DISTINCT_TIMED_INCIDENTS})
WINDOW w AS (PARTITION BY pddistrict, week_start) QUALIFY slot <= 3
"""

SAMPLE_ESTIMATED_COUNTS = f"""
WITH drawn AS (SELECT * FROM {DISTINCT_INCIDENTS} ORDER BY {priority("pdid")}, pdid LIMIT 5000)
SELECT dimension, dimension_value, count(*) AS sampled,
    count(*) * (SELECT count(DISTINCT pdid) FROM incidents) / (SELECT count(*) FROM drawn)
        AS estimate
FROM (
    SELECT unnest(['pddistrict', 'dayofweek', 'category']) AS dimension,
        unnest([pddistrict, dayofweek, category]) AS dimension_value
    FROM drawn
) GROUP BY dimension, dimension_value
"""
