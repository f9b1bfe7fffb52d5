"""DuckDB reference queries for :mod:`blotter.plans.geography`, using brute-force pairwise distances."""

from blotter.plans.shared_sql import (
    DISTINCT_INCIDENTS,
    DISTINCT_TIMED_INCIDENTS,
    top_k_closest_pairs,
    with_group_id,
    located,
    with_distance,
    join_pairs,
    windowed,
)

_DATED_POINTS = f"(SELECT *, event_time::DATE AS event_date FROM {located(DISTINCT_TIMED_INCIDENTS)})"
_HOURLY_POINTS = windowed(_DATED_POINTS, 3600)

CLOSEST_PAIR_HOURLY = f"""
WITH points AS {with_group_id(_HOURLY_POINTS, "pddistrict, window_start")}
SELECT g.pddistrict, g.window_start, g.window_end, incidents, first_id AS first_pdid,
    second_id AS second_pdid, km AS min_distance, a.location AS first_location,
    b.location AS second_location
FROM (
    SELECT grp, pddistrict, window_start, window_end, count(*) AS incidents FROM points GROUP BY ALL
) g
LEFT JOIN {top_k_closest_pairs("points", "pdid")} USING (grp)
LEFT JOIN points a ON a.pdid = first_id LEFT JOIN points b ON b.pdid = second_id
"""

CROSS_DISTRICT_CLOSEST_PAIR = f"""
WITH points AS {with_group_id(_HOURLY_POINTS, "window_start")}
SELECT a.window_start AS hour_start, first_id AS first_pdid, second_id AS second_pdid,
    a.pddistrict AS first_district, b.pddistrict AS second_district, km
FROM {top_k_closest_pairs("points", "pdid", "a.pddistrict <> b.pddistrict")}
JOIN points a ON a.pdid = first_id JOIN points b ON b.pdid = second_id
"""

CLOSEST_PLACES_MAP = f"""
WITH places AS (
    SELECT pddistrict, event_date, lat, lon, min(pdid) AS pdid FROM {_DATED_POINTS} GROUP BY ALL
), points AS {with_group_id("places", "pddistrict, event_date")}
SELECT pddistrict, event_date, first_id AS first_pdid, second_id AS second_pdid, km,
    (lat1 + lat2) / 2 AS mid_lat, (lon1 + lon2) / 2 AS mid_lon,
    printf('distance:%.2fkilometer', km) AS label
FROM {top_k_closest_pairs("points", "pdid")} JOIN places ON pdid = first_id
"""

TOP_CLOSEST_PAIRS = f"""
WITH places AS (
    SELECT category, lat, lon, min(pdid) AS pdid FROM {located("incidents")} GROUP BY ALL
), points AS {with_group_id("places", "category")}
SELECT category, pair_rank, first_id AS first_pdid, second_id AS second_pdid, km
FROM {top_k_closest_pairs("points", "pdid", k=5)} JOIN places ON pdid = first_id
"""

NEAREST_INCIDENT = f"""
WITH points AS {_DATED_POINTS}, nearest AS (
    SELECT first_id AS pdid, second_id AS nearest_pdid, km
    FROM {join_pairs("points", "pdid", "a.event_date = b.event_date AND a.pdid <> b.pdid", "a.pdid")}
    QUALIFY row_number() OVER (PARTITION BY first_id ORDER BY km, second_id) = 1
)
SELECT pdid, event_date, nearest_pdid, km FROM points LEFT JOIN nearest USING (pdid)
"""

# 0.01 degrees of latitude is over 1 km, so this prefilter keeps every pair within the radii used below.
_SAME_LATITUDE_BAND = "abs(a.lat - b.lat) < 0.01"

_PRECEDING_HOUR_PAIRS = join_pairs(
    "points",
    "pdid",
    f"""b.event_time < a.event_time AND b.event_time >= a.event_time - INTERVAL 1 HOUR
    AND {_SAME_LATITUDE_BAND}""",
    "a.category = b.category AS alike, b.event_time AS earlier",
)

NEAR_REPEAT_COUNTS = f"""
WITH points AS {_DATED_POINTS}, near AS (SELECT * FROM {_PRECEDING_HOUR_PAIRS} WHERE km <= 0.2)
SELECT pdid, count(second_id) AS forerunners, count(*) FILTER (alike) AS same_category,
    first(second_id ORDER BY earlier DESC, second_id) AS latest_pdid
FROM points LEFT JOIN near ON pdid = first_id GROUP BY ALL
"""

_WITHIN_TEN_MINUTES = f"""b.event_time >= a.event_time - INTERVAL 10 MINUTE
    AND b.event_time <= a.event_time + INTERVAL 10 MINUTE AND {_SAME_LATITUDE_BAND}"""


def _connected_components_sql(edges: str) -> str:
    """Build SQL that labels each node with the minimum id in its connected component.

    Labels propagate along ``edges``, starting from the nodes that have no neighbour with a lower id.
    """
    return f"""(
        WITH RECURSIVE reached(pdid, origin) AS (
            SELECT first_id, first_id FROM {edges} GROUP BY ALL HAVING min(second_id) = first_id
            UNION SELECT second_id, origin FROM reached JOIN {edges} ON first_id = pdid
        )
        SELECT pdid, min(origin) AS lowest FROM reached GROUP BY ALL
    )"""


INCIDENT_CHAINS = f"""
WITH points AS {_DATED_POINTS}, links AS MATERIALIZED (
    SELECT first_id, second_id FROM {join_pairs("points", "pdid", _WITHIN_TEN_MINUTES, "a.pdid")}
    WHERE km <= 0.2
)
SELECT pdid, lowest AS chain_id, count(*) OVER (PARTITION BY lowest) AS chain_size
FROM {_connected_components_sql("links")}
"""

DAILY_DENSITY_CLUSTERS = f"""
WITH points AS {_DATED_POINTS}, near AS MATERIALIZED (
    SELECT first_id, second_id
    FROM {join_pairs("points", "pdid", f"a.event_date = b.event_date AND {_SAME_LATITUDE_BAND}", "a.pdid")}
    WHERE km <= 0.1
), core AS (SELECT first_id FROM near GROUP BY ALL HAVING count(*) >= 5),
links AS MATERIALIZED (
    SELECT * FROM near WHERE first_id IN (FROM core) AND second_id IN (FROM core)
), joined AS (
    SELECT first_id AS pdid, min(lowest) AS cluster_id
    FROM near JOIN {_connected_components_sql("links")} c ON c.pdid = second_id GROUP BY first_id
)
SELECT pdid, event_date,
    CASE WHEN pdid IN (FROM core) THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END
        AS role,
    cluster_id
FROM points LEFT JOIN joined USING (pdid)
"""

WEEKLY_HEAT_MAP = f"""
WITH cells AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, floor(lat * 256)::INT AS cell_row,
        floor(lon * 256)::INT AS cell_col, count(*) AS incidents
    FROM {_DATED_POINTS} GROUP BY ALL
)
SELECT a.*, sum(b.incidents)::BIGINT AS around
FROM cells a JOIN cells b ON a.week_start = b.week_start
    AND abs(a.cell_row - b.cell_row) <= 1 AND abs(a.cell_col - b.cell_col) <= 1
GROUP BY ALL
"""

LOCATION_OUTLIERS = f"""
WITH spans AS (
    SELECT pdid, pddistrict, lat AS lat1, lon AS lon1,
        quantile_disc(lat, 0.5) OVER w AS lat2, quantile_disc(lon, 0.5) OVER w AS lon2
    FROM {located(DISTINCT_INCIDENTS)} WHERE pddistrict <> '' WINDOW w AS (PARTITION BY pddistrict)
)
SELECT pdid, pddistrict, lat2 AS middle_lat, lon2 AS middle_lon, km
FROM {with_distance("spans")} WHERE km > 10
"""
