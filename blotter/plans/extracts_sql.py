"""DuckDB reference queries for :mod:`blotter.plans.extracts`."""

from blotter.plans.shared_sql import DISTINCT_TIMED_INCIDENTS, bucket, millis, windowed

FILTERED_EXTRACT = """
SELECT pdid, event_time, pddistrict, category, resolution FROM incidents
WHERE resolution <> 'NONE' AND epoch(event_time) >= 1706745600 AND epoch(event_time) < 1709251200
"""

INCIDENTS_IN_TIME_ORDER = """
SELECT row_number() OVER (ORDER BY event_time NULLS FIRST, pdid) AS row_position,
    pdid, event_time, pddistrict
FROM incidents
"""

REQUESTED_BACKFILLS = f"""
WITH slices AS (
    SELECT *, as_of - to_seconds(coalesce(offset_seconds, 0)) AS slice_end,
        slice_end - to_seconds(coalesce(lookback_seconds, 86400)) AS slice_start
    FROM backfill_requests
)
SELECT request_id, pdid, ({millis("event_time")})::VARCHAR AS time_attribute
FROM slices r JOIN {DISTINCT_TIMED_INCIDENTS} i ON event_time >= slice_start AND event_time < slice_end
WHERE {bucket("pdid")} < coalesce(sample_rate, 100)
    AND (r.pddistrict IS NULL OR r.pddistrict = i.pddistrict)
    AND (r.category IS NULL OR r.category = i.category)
"""

EXPORT_THEN_STREAM_COUNTS = f"""
SELECT pddistrict, window_start, window_end, count(*) AS count FROM {windowed("incidents", 60)}
WHERE {millis("event_time")} BETWEEN 0 AND 9999999999999 GROUP BY ALL
"""

# The ordered feed reconciliation report without chunk numbers, which depend on how the feed is split.
FEED_ACCOUNTS = f"""
SELECT event_time::DATE AS event_date, count(*) AS exported,
    count(*) FILTER (NOT readable) AS quarantined, count(*) FILTER (readable) AS counted,
    count(DISTINCT (pddistrict, window_start)) FILTER (readable) AS panes, 0::BIGINT AS late_panes
FROM (
    SELECT *, {millis("event_time")} BETWEEN 0 AND 9999999999999 AS readable
    FROM {windowed("incidents", 10)}
) GROUP BY ALL
"""
