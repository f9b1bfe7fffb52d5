"""DuckDB reference queries for :mod:`blotter.plans.late_data`."""

from blotter.plans.shared_sql import (
    drop_expired,
    with_group_id,
    with_pane_index,
    with_lateness_flags,
    located,
    messages,
    join_pairs,
)


def _with_observed_watermark(relation: str) -> str:
    return f"""(SELECT *, max(event_time) OVER (
        ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ) AS watermark FROM (SELECT *, date_trunc('minute', publish_time) AS batch FROM {relation}))"""


ARRIVAL_TIMING = f"""
SELECT message_id, event_time, window_end, watermark,
    CASE WHEN is_dropped THEN 'DROPPED' WHEN is_late THEN 'LATE' ELSE 'ON_TIME' END AS timing
FROM {with_lateness_flags(_with_observed_watermark(messages(once=True)), 10, "1 DAY", "watermark")}
"""

REPLAYED_COUNT_PANES = f"""
WITH panes AS (
    SELECT pddistrict, window_start, window_end, is_late, if(is_late, batch, NULL) AS late_batch,
        count(*) AS delta
    FROM {with_lateness_flags(_with_observed_watermark(messages()), 60, "7 DAY", "watermark")}
    WHERE NOT is_dropped GROUP BY ALL
)
SELECT pddistrict, window_start, window_end, sum(is_late::INT) OVER w::INT AS pane_index,
    if(is_late, 'LATE', 'ON_TIME') AS pane_timing, delta, sum(delta) OVER w::BIGINT AS total
FROM panes WINDOW w AS (PARTITION BY pddistrict, window_start ORDER BY late_batch NULLS FIRST)
"""

EXPIRED_MESSAGE_CORRECTIONS = f"""
SELECT pddistrict, window_start, window_end, count(*) FILTER (NOT is_dropped) AS streamed,
    count(*) FILTER (is_dropped) AS dropped, count(*) AS corrected,
    max(publish_time) AS last_arrival
FROM {with_lateness_flags(messages(), 10, "1 DAY")} GROUP BY ALL HAVING dropped > 0
"""

_MESSAGES_BY_POLICY = f"(SELECT * FROM policies, {messages()})"

LATENESS_POLICY_SWEEP = f"""
WITH policies AS (
    SELECT * FROM unnest([10, 60, 86400]) w(window_seconds),
        unnest([0, 60, 3600, 86400, 604800]) l(lateness_seconds)
)
SELECT window_seconds, lateness_seconds, count(*) FILTER (NOT is_late) AS on_time,
    count(*) FILTER (is_late AND NOT is_dropped) AS late, count(*) FILTER (is_dropped) AS dropped,
    count(DISTINCT (pddistrict, window_start)) FILTER (is_dropped) AS short_groups
FROM policies
LEFT JOIN {with_lateness_flags(_MESSAGES_BY_POLICY, "window_seconds", "(lateness_seconds) SECOND")}
    USING (window_seconds, lateness_seconds)
GROUP BY ALL
"""

DAILY_COUNT_COMPLETENESS = f"""
SELECT pddistrict, event_time::DATE AS event_date, days_after,
    count(*) FILTER (publish_time::DATE <= event_time::DATE + days_after) AS known,
    count(*) AS final_count, known / final_count AS share
FROM (SELECT *, unnest(range(8))::INT AS days_after FROM {messages(once=True)})
GROUP BY pddistrict, event_time::DATE, days_after
"""

INCREMENTAL_COUNT_MERGE = f"""
SELECT pddistrict, event_date, sum(n)::BIGINT AS count, arg_min(n, load) AS first_count,
    count(*) - 1 AS corrections, max(load) AS last_load
FROM (
    SELECT pddistrict, event_time::DATE AS event_date,
        date_trunc('week', publish_time)::DATE AS load, count(*) AS n
    FROM {messages()} GROUP BY ALL
) GROUP BY ALL
"""

_POINTS = located(messages("Text.timestamp", once=True))
_PAIR_PANES = with_pane_index(drop_expired(_POINTS, 10), "pddistrict", 10)
_PAIRS_IN_WINDOW = join_pairs(
    "points",
    "message_id",
    "a.grp = b.grp AND a.message_id < b.message_id",
    "a.pddistrict, a.window_start, a.window_end, a.pane_index = b.pane_index AS same_pane",
)

CLOSEST_PAIR_PANE_MISSES = f"""
WITH points AS {with_group_id(_PAIR_PANES, "pddistrict, window_start")}
SELECT pddistrict, window_start, window_end, min(km) AS window_km,
    min(km) FILTER (same_pane) AS pane_km
FROM {_PAIRS_IN_WINDOW} GROUP BY ALL HAVING pane_km IS NULL OR pane_km - window_km > 0.000001
"""
