"""DuckDB reference queries for :mod:`blotter.plans.counts`."""

from blotter.plans.shared_sql import (
    TIMED_INCIDENTS,
    DISTINCT_TIMED_INCIDENTS,
    located,
    windowed,
)

DISTRICT_COUNTS = "SELECT pddistrict, count(*) AS count FROM incidents GROUP BY ALL"

WEEKDAY_COUNTS = "SELECT dayofweek, count(*) AS count FROM incidents GROUP BY ALL"

CATEGORY_COUNTS = "SELECT category, count(*) AS count FROM incidents GROUP BY ALL"

COUNTS_BY_EACH = " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, {name} AS dimension_value, count(*) AS count
    FROM incidents GROUP BY {name}"""
    for name in ("pddistrict", "dayofweek", "category")
)

DISTRICT_COUNTS_DAILY = f"""
SELECT pddistrict, count(*) AS count, window_start, window_end
FROM {windowed("incidents", 86400)} GROUP BY ALL
"""


def _backfill_counts_sql(key: str) -> str:
    return f"""
    SELECT {key}, count(*)::DOUBLE AS value, window_start, window_end,
        window_end - INTERVAL 1 MICROSECOND AS watermark, false AS late, 0 AS pane_index
    FROM {windowed("incidents", 10)} GROUP BY {key}, window_start, window_end
    """


DISTRICT_COUNTS_10S_BACKFILL = _backfill_counts_sql("pddistrict")

CATEGORY_COUNTS_10S_BACKFILL = _backfill_counts_sql("category")

DISTRICT_COUNTS_60S_BACKFILL = f"""
SELECT pddistrict, count(*) AS count, window_start, window_end, 0 AS pane_index
FROM {windowed("incidents", 60)} GROUP BY pddistrict, window_start, window_end
"""

_INCIDENTS_BY_WINDOW_SIZE = (
    "(SELECT *, unnest([60, 3600, 86400]) AS window_seconds FROM incidents)"
)

MULTI_RESOLUTION_COUNTS = f"""
SELECT window_seconds,
    ['both', 'district', 'category', 'city'][grouping(pddistrict, category) + 1] AS breakdown,
    window_start, pddistrict, category, count(*) AS count
FROM {windowed(_INCIDENTS_BY_WINDOW_SIZE, "window_seconds")}
GROUP BY window_seconds, window_start, CUBE (pddistrict, category)
"""

TOP_CATEGORIES_DAILY = f"""
WITH shares AS (
    SELECT pddistrict, event_time::DATE AS event_date, category, count(*) AS count,
        count(*) / sum(count(*)) OVER (PARTITION BY pddistrict, event_time::DATE) AS share
    FROM {TIMED_INCIDENTS} GROUP BY pddistrict, event_time::DATE, category
)
SELECT pddistrict, event_date,
    row_number() OVER (PARTITION BY pddistrict, event_date ORDER BY count DESC, category)::INT
        AS place,
    category, count, share
FROM shares WHERE category IS NOT NULL QUALIFY place <= 3
"""

WEEKDAY_HOUR_PROFILE = f"""
WITH hours AS (
    SELECT pddistrict, event_time::DATE AS day, isodow(event_time)::INT AS weekday,
        hour(event_time)::INT AS hour_of_day, count(*) AS n
    FROM {DISTINCT_TIMED_INCIDENTS} GROUP BY ALL
), covered AS (SELECT weekday, count(DISTINCT day) AS days FROM hours GROUP BY ALL)
SELECT pddistrict, weekday, hour_of_day, sum(n)::BIGINT AS incidents,
    sum(n) / max(days) AS mean_per_day, max(n) AS peak, first(day ORDER BY n DESC, day) AS peak_date
FROM hours JOIN covered USING (weekday) GROUP BY ALL
"""

HOURLY_COUNT_SERIES = f"""
WITH hours AS (
    SELECT day + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT event_time::DATE AS day FROM {TIMED_INCIDENTS})
), counts AS (
    SELECT pddistrict, window_start, count(*) AS n FROM {windowed("incidents", 3600)} GROUP BY ALL
), series AS (
    SELECT d.pddistrict, hour_start, coalesce(n, 0) AS count
    FROM (SELECT DISTINCT pddistrict FROM {TIMED_INCIDENTS}) d CROSS JOIN hours
    LEFT JOIN counts c ON c.pddistrict IS NOT DISTINCT FROM d.pddistrict
        AND window_start = hour_start
)
SELECT *,
    sum(count) OVER (w RANGE INTERVAL 23 HOUR PRECEDING)::BIGINT AS trailing_24h,
    max(count) OVER (w RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 168 HOUR PRECEDING)
        AS week_before
FROM series WINDOW w AS (PARTITION BY pddistrict ORDER BY hour_start)
"""

WINDOW_RECORDS = f"""
SELECT pddistrict, window_start, window_end, count(*) AS records,
    list(pdid ORDER BY pdid) AS pdids, list(location ORDER BY pdid) AS locations
FROM {windowed("incidents", 10)} GROUP BY ALL
"""

CUSTOM_WINDOW_AGGREGATE = f"""
SELECT pddistrict, window_start, window_end, count(*) AS points,
    min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon,
    avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM {windowed(located("incidents"), 3600)} GROUP BY ALL
"""
