"""DuckDB SQL equivalents of :mod:`blotter.plans.streams`, run in batch over the full log."""

from blotter.plans.shared_sql import (
    DISTINCT_INCIDENTS,
    DISTINCT_TIMED_INCIDENTS,
    drop_expired,
    top_k_closest_pairs,
    deliveries,
    with_group_id,
    with_pane_index,
    with_lateness_flags,
    located,
    messages,
    join_pairs,
    priority,
)


def _ten_second_counts_sql(key: str, pane_size: int) -> str:
    return f"""
    SELECT {key}, count(*)::DOUBLE AS value, window_start, window_end,
        window_end - INTERVAL 1 MICROSECOND AS watermark, is_late AS late, pane_index
    FROM {with_pane_index(drop_expired(messages(), 10), key, pane_size)} GROUP BY ALL
    """


STREAM_DISTRICT_COUNTS_10S = _ten_second_counts_sql("pddistrict", 1)

STREAM_CATEGORY_COUNTS_10S = _ten_second_counts_sql("category", 5)

STREAM_FANOUT_COUNTS = f"""
SELECT branch, window_start::DATE AS window_date, count(*) AS panes,
    count(*) FILTER (late) AS late_panes, sum(value)::BIGINT AS messages
FROM (
    SELECT 'pddistrict' AS branch, * FROM ({STREAM_DISTRICT_COUNTS_10S})
    UNION ALL SELECT 'category', * FROM ({STREAM_CATEGORY_COUNTS_10S})
) GROUP BY ALL
"""

STREAM_DISTRICT_COUNTS_60S = f"""
WITH RECURSIVE kept AS MATERIALIZED
    {with_group_id(drop_expired(messages("ts"), 60, "7 DAY"), "pddistrict, window_start")},
openers(grp, pane_index, opened_at) AS (
    SELECT grp, 1, min(publish_time) FROM kept WHERE is_late GROUP BY grp
    UNION ALL
    SELECT grp, pane_index + 1, min(publish_time) FROM openers JOIN kept USING (grp)
    WHERE publish_time >= opened_at + INTERVAL 60 SECOND GROUP BY grp, pane_index
)
SELECT pddistrict, count(*) AS count, window_start, window_end,
    coalesce(pane_index, 0) AS pane_index
FROM kept LEFT JOIN openers ON kept.grp = openers.grp
    AND publish_time >= opened_at AND publish_time < opened_at + INTERVAL 60 SECOND
GROUP BY ALL
"""

# Late pane boundaries depend on processing time, but these totals do not.
WALL_CLOCK_TOTALS = f"""
SELECT pddistrict, window_start, window_end, is_late, count(*) AS count
FROM {drop_expired(messages("ts"), 60, "7 DAY")} GROUP BY ALL
"""

STREAM_CUSTOM_AGGREGATE = f"""
SELECT pddistrict, window_start, window_end, pane_index, count(*) OVER w AS points,
    min(lat) OVER w AS min_lat, max(lat) OVER w AS max_lat,
    min(lon) OVER w AS min_lon, max(lon) OVER w AS max_lon,
    avg(lat) OVER w AS mean_lat, avg(lon) OVER w AS mean_lon,
    avg((epoch_us(event_time) - epoch_us(window_start)) / 1e6) OVER w AS mean_offset,
    max(message_id) OVER w AS max_id
FROM {with_pane_index(drop_expired(located(messages("Text.timestamp")), 60), "pddistrict", 5)}
WINDOW w AS (PARTITION BY pddistrict, window_start ORDER BY pane_index)
QUALIFY row_number() OVER (PARTITION BY pddistrict, window_start, pane_index) = 1
"""

STREAM_ACCUMULATING_COUNTS = f"""
SELECT DISTINCT pddistrict, window_start, window_end, pane_index,
    if(is_late, 'LATE', 'ON_TIME') AS pane_timing,
    count(*) OVER (PARTITION BY pddistrict, window_start ORDER BY pane_index) AS total
FROM {with_pane_index(drop_expired(messages(), 60), "pddistrict", 5)}
"""

STREAM_DAILY_FINAL_COUNTS = f"""
SELECT pddistrict, count(*) AS count, window_start, window_end
FROM {drop_expired(messages(), 86400, "0 SECOND")} GROUP BY ALL
"""

_SAMPLE_PANES = with_pane_index(
    drop_expired(messages("Text.timestamp", once=True), 60), "pddistrict", 5
)

STREAM_DISTRICT_SAMPLE_60S = f"""
WITH kept AS {with_group_id(_SAMPLE_PANES, "pddistrict, window_start")}
SELECT pddistrict, window_start, window_end, pane.pane_index,
    row_number() OVER (w ORDER BY {priority("message_id")})::INT AS slot, count(*) OVER w AS n_seen,
    message_id, pdid
FROM (SELECT DISTINCT grp, pane_index FROM kept) pane
JOIN kept ON kept.grp = pane.grp AND kept.pane_index <= pane.pane_index
WINDOW w AS (PARTITION BY pane.grp, pane.pane_index) QUALIFY slot <= 3
"""

STREAM_RUNNING_SAMPLE = f"""
SELECT DISTINCT category,
    dense_rank() OVER (w ORDER BY {priority("message_id")}, message_id)::INT AS slot,
    message_id, pdid, count(*) OVER w AS n_seen
FROM {deliveries()} WHERE readable WINDOW w AS (PARTITION BY category) QUALIFY slot <= 5
"""

_POINTS = located(messages("Text.timestamp", once=True))
_PAIR_PANES = with_pane_index(drop_expired(_POINTS, 10), "pddistrict", 10)

STREAM_CLOSEST_PAIR_10S = f"""
WITH points AS {with_group_id(_PAIR_PANES, "pddistrict, window_start, pane_index")}
SELECT pddistrict, window_start, window_end, pane_index, first_id, second_id, km AS min_distance
FROM (SELECT DISTINCT grp, pddistrict, window_start, window_end, pane_index FROM points)
LEFT JOIN {top_k_closest_pairs("points", "message_id")} USING (grp)
"""

STREAM_CLOSEST_PAIR_RESTATED = f"""
WITH points AS {with_group_id(drop_expired(_POINTS, 60), "pddistrict, window_start")}
SELECT pddistrict, window_start, window_end, messages, first_id, second_id, km AS min_distance
FROM (
    SELECT grp, pddistrict, window_start, window_end, count(*) AS messages FROM points GROUP BY ALL
)
LEFT JOIN {top_k_closest_pairs("points", "message_id", "coalesce(a.pdid <> b.pdid, true)")} USING (grp)
"""

_PUBLISHED_WITHIN_A_DAY = f"""(
    SELECT * FROM {messages(once=True)} WHERE publish_time <= event_time + INTERVAL 1 DAY
)"""
_PAIRS_WITHIN_A_MINUTE = join_pairs(
    "points",
    "message_id",
    """b.event_time >= a.event_time - INTERVAL 60 SECOND
    AND b.event_time <= a.event_time + INTERVAL 60 SECOND
    AND a.message_id - b.message_id < 0 AND a.pdid <> b.pdid""",
    "abs(epoch_us(a.event_time) - epoch_us(b.event_time)) / 1e6 AS gap_seconds",
)

STREAM_PROXIMITY_ALERTS = f"""
WITH points AS {located(_PUBLISHED_WITHIN_A_DAY)}
SELECT first_id, second_id, km, gap_seconds FROM {_PAIRS_WITHIN_A_MINUTE} WHERE km <= 0.05
"""

STREAM_RUNNING_COUNT_UPSERT = f"""
SELECT pddistrict, window_start, window_end, count(*) AS count, max(publish_time) AS updated_at
FROM {drop_expired(messages("ts"), 60, "7 DAY")} GROUP BY ALL
"""

STREAM_SLIDING_COUNTS = f"""
SELECT pddistrict, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS count
FROM (
    SELECT pddistrict,
        date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM {messages()} WHERE publish_time <= event_time + INTERVAL 1 DAY
) GROUP BY ALL
"""

STREAM_DISTINCT_INCIDENT_COUNTS = f"""
SELECT pddistrict, window_start, window_end, count(DISTINCT pdid) AS incidents
FROM {drop_expired(messages(), 60)} WHERE pdid IS NOT NULL GROUP BY ALL
"""

_CURRENT_VERSIONS = f"""(
    SELECT * FROM {messages()} WHERE pdid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pdid ORDER BY publish_time DESC, message_id DESC) = 1
)"""

STREAM_REVISED_COUNTS = f"""
SELECT pddistrict, event_time::DATE AS event_date, count(*) AS incidents,
    count(*) FILTER (resolution = 'NONE') AS unresolved
FROM {_CURRENT_VERSIONS} GROUP BY ALL
"""

STREAM_INCIDENT_UPSERT = f"""
WITH sent AS {_CURRENT_VERSIONS}
SELECT pdid, event_time, pddistrict, category, resolution, location, message_id FROM sent
UNION ALL
SELECT pdid, event_time, pddistrict, category, resolution, location, NULL
FROM {DISTINCT_INCIDENTS} ANTI JOIN sent USING (pdid)
"""

STREAM_ADDRESS_SESSIONS = f"""
WITH gaps AS (
    SELECT address, event_time,
        event_time > lag(event_time) OVER (PARTITION BY address ORDER BY event_time)
            + INTERVAL 10 MINUTE AS after_pause
    FROM {_PUBLISHED_WITHIN_A_DAY} WHERE address <> ''
), runs AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY address ORDER BY event_time) AS run
    FROM gaps
)
SELECT address, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS messages
FROM runs GROUP BY address, run
"""

STREAM_SPIKE_ALERTS = f"""
WITH usual AS (
    SELECT pddistrict, hour(event_time) AS hour,
        count(*) / (SELECT count(DISTINCT event_time::DATE) FROM incidents) AS mean
    FROM {DISTINCT_TIMED_INCIDENTS} GROUP BY pddistrict, hour(event_time)
), hours AS (
    SELECT pddistrict, window_start, window_end, hour(window_start) AS hour, count(*) AS count
    FROM {drop_expired(messages(once=True), 3600)} WHERE pddistrict IS NOT NULL GROUP BY ALL
)
SELECT pddistrict, window_start, window_end, count, coalesce(mean, 0) AS expected
FROM hours LEFT JOIN usual USING (pddistrict, hour)
WHERE count >= 5 AND count > expected + 3 * sqrt(expected)
"""

STREAM_FEED_HEALTH = f"""
WITH outcomes AS (
    SELECT publish_time, if(readable, 'bad_time', 'bad_payload') AS outcome
    FROM {deliveries()} WHERE NOT readable OR event_time IS NULL
    UNION ALL
    SELECT publish_time,
        CASE WHEN is_dropped THEN 'dropped' WHEN is_late THEN 'late' ELSE 'on_time' END
    FROM {with_lateness_flags(messages(), 10, "1 DAY")}
)
SELECT date_trunc('hour', publish_time) AS hour_start, count(*) AS received,
    count(*) FILTER (outcome = 'bad_payload') AS bad_payload,
    count(*) FILTER (outcome = 'bad_time') AS bad_time,
    count(*) FILTER (outcome = 'dropped') AS dropped,
    count(*) FILTER (outcome = 'late') AS late,
    count(*) FILTER (outcome = 'on_time') AS on_time
FROM outcomes GROUP BY ALL
"""

STREAM_MESSAGE_ARCHIVE = f"""
SELECT event_time::DATE AS event_date, count(*) AS messages, count(DISTINCT pdid) AS incidents,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM {messages(once=True)} GROUP BY ALL
"""
