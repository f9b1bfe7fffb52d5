"""DuckDB reference queries for :mod:`blotter.plans.quality`."""

from blotter.plans.shared_sql import (
    DISTINCT_INCIDENTS,
    MILLIS_PATTERN,
    deliveries,
    messages,
    millis,
    parse_time,
    with_coordinates,
)

MESSAGE_DECODE = f"""
SELECT message_id, event_time, pdid, category, descript, dayofweek, pddistrict, resolution, address,
    longitude, latitude, location
FROM {messages(once=True)}
"""

MESSAGE_REJECTS = f"""
SELECT message_id, publish_time,
    CASE WHEN NOT readable THEN 'bad_payload' WHEN event_time IS NULL THEN 'bad_time'
        ELSE 'bad_point' END AS reason,
    count(*) AS deliveries, payload
FROM {with_coordinates(deliveries())}
WHERE NOT (readable AND event_time IS NOT NULL AND valid) GROUP BY ALL
"""

TIME_ATTRIBUTE_AUDIT = f"""
WITH named AS (
    SELECT *, unnest(['timestamp', 'ts', 'Text.timestamp']) AS attribute
    FROM (SELECT DISTINCT ON (message_id) * FROM incident_messages)
), parsed AS (
    SELECT *, {parse_time("text")} AS time
    FROM (SELECT *, attributes[attribute] AS text FROM named)
), compared AS (SELECT *, count(DISTINCT time) OVER (PARTITION BY message_id) AS times FROM parsed)
SELECT publish_time::DATE AS publish_date, attribute,
    count(*) FILTER (text IS NULL) AS missing,
    count(time) FILTER (regexp_full_match(text, '{MILLIS_PATTERN}')) AS as_millis,
    count(time) FILTER (NOT regexp_full_match(text, '{MILLIS_PATTERN}')) AS as_text,
    count(text) FILTER (time IS NULL) AS unreadable,
    count(time) FILTER (times > 1) AS disagreeing
FROM compared GROUP BY ALL
"""

PARSED_LOCATIONS = f"""
SELECT pdid,
    CASE WHEN coalesce(regexp_full_match(location, ' *'), true) THEN 'missing'
        WHEN i.lat IS NULL THEN 'malformed' WHEN valid THEN 'ok' ELSE 'out_of_range' END AS status,
    if(valid, i.lat, NULL) AS lat, if(valid, i.lon, NULL) AS lon
FROM {with_coordinates(DISTINCT_INCIDENTS)} i
"""

INCIDENT_QUALITY_REPORT = f"""
SELECT pddistrict, count(*) AS total_rows, count(*) - count(DISTINCT pdid) AS repeated,
    count(*) FILTER (event_time IS NULL) AS no_time,
    count(*) FILTER (coalesce(category, '') = '') AS no_category,
    count(event_time) FILTER (dayofweek IS DISTINCT FROM dayname(event_time)) AS wrong_weekday,
    count(*) FILTER (NOT valid) AS bad_point,
    count(*) FILTER (valid AND (latitude IS DISTINCT FROM lat OR longitude IS DISTINCT FROM lon))
        AS point_mismatch
FROM {with_coordinates("incidents")} GROUP BY ALL
"""

_VERSION_STRUCT = (
    f"[pddistrict, category, resolution, location, ({millis('event_time')})::VARCHAR]"
)

FEED_TABLE_RECONCILIATION = f"""
WITH stored AS (SELECT pdid, event_time, to_json({_VERSION_STRUCT}) AS version FROM {DISTINCT_INCIDENTS}),
sent AS (
    SELECT pdid, event_time, to_json({_VERSION_STRUCT}) AS version FROM {messages()} WHERE pdid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pdid ORDER BY publish_time DESC, message_id DESC) = 1
)
SELECT if(stored.pdid IS NULL, sent.event_time, stored.event_time)::DATE AS event_date,
    count(*) FILTER (sent.pdid IS NULL) AS table_only,
    count(*) FILTER (stored.pdid IS NULL) AS feed_only,
    count(*) FILTER (stored.version = sent.version) AS unchanged,
    count(*) FILTER (stored.version <> sent.version) AS changed
FROM stored FULL JOIN sent ON stored.pdid = sent.pdid GROUP BY ALL
"""

QUARANTINE_RECOVERY = f"""
SELECT DISTINCT message_id, m.publish_time, m.pdid,
    CASE WHEN NOT m.readable THEN 'bad_payload' WHEN a.event_time IS NOT NULL THEN 'ts'
        WHEN b.event_time IS NOT NULL THEN 'Text.timestamp'
        WHEN i.event_time IS NOT NULL THEN 'table' ELSE 'no_time' END AS outcome,
    CASE WHEN m.readable
        THEN epoch_ms({millis("coalesce(a.event_time, b.event_time, i.event_time)")})
    END AS event_time
FROM {deliveries()} m
JOIN {deliveries("ts")} a USING (message_id)
JOIN {deliveries("Text.timestamp")} b USING (message_id)
LEFT JOIN (
    SELECT * FROM incidents WHERE {millis("event_time")} BETWEEN 0 AND 9999999999999
) i ON i.pdid = m.pdid
WHERE NOT m.readable OR m.event_time IS NULL
"""

_VERSION_STRUCT = f"""struct_pack(
    event_time := epoch_ms({millis("event_time")}), pddistrict, category, resolution, location
)"""

INCIDENT_REVISION_HISTORY = f"""
WITH records AS (
    SELECT pdid, {_VERSION_STRUCT} AS fields, message_id, publish_time AS valid_from
    FROM {messages()} WHERE pdid IS NOT NULL
    UNION SELECT pdid, {_VERSION_STRUCT}, NULL, NULL FROM incidents
), openers AS (
    SELECT * FROM records QUALIFY fields IS DISTINCT FROM
        lag(fields) OVER (PARTITION BY pdid ORDER BY valid_from NULLS FIRST, message_id)
)
SELECT pdid, row_number() OVER w::INT AS version, unnest(fields), message_id, valid_from,
    lead(valid_from) OVER w AS valid_to
FROM openers WINDOW w AS (PARTITION BY pdid ORDER BY valid_from NULLS FIRST, message_id)
"""
