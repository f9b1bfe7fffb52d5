"""Shared SQL fragments for the DuckDB reference queries.

The SQL validates results on small inputs. It favours obvious correctness over performance, uses
brute force where that is simplest, and shares no code with the Spark implementation.
"""

_NUMBER_PATTERN = r"([+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)"
LOCATION_PATTERN = rf"^ *\( *{_NUMBER_PATTERN} *, *{_NUMBER_PATTERN} *\) *$"
MILLIS_PATTERN = r"\d{1,13}"
_RFC_3339_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"

DISTINCT_INCIDENTS = "(SELECT DISTINCT * FROM incidents)"
TIMED_INCIDENTS = "(SELECT * FROM incidents WHERE event_time IS NOT NULL)"
DISTINCT_TIMED_INCIDENTS = f"(SELECT DISTINCT * FROM {TIMED_INCIDENTS})"


def priority(id_column: str) -> str:
    return f"md5('42:' || {id_column})"


def bucket(id_column: str) -> str:
    return f"('0x' || left({priority(id_column)}, 8))::BIGINT % 100"


def millis(timestamp: str) -> str:
    return f"(epoch_us({timestamp}) - (epoch_us({timestamp}) % 1000 + 1000) % 1000) // 1000"


def parse_time(text: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({text}, '{MILLIS_PATTERN}') THEN epoch_ms(try_cast({text} AS BIGINT))
        WHEN regexp_full_match({text}, '{_RFC_3339_PATTERN}')
            THEN make_timestamp(epoch_us(try_cast({text} AS TIMESTAMPTZ)))
    END"""


def with_coordinates(relation: str) -> str:
    """Add ``lat`` and ``lon`` parsed from the location string, and a ``valid`` flag."""
    return f"""(SELECT *,
        try_cast(regexp_extract(location, '{LOCATION_PATTERN}', 1) AS DOUBLE) AS lat,
        try_cast(regexp_extract(location, '{LOCATION_PATTERN}', 2) AS DOUBLE) AS lon,
        coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS valid
    FROM {relation})"""


def located(relation: str) -> str:
    return f"(SELECT * FROM {with_coordinates(relation)} WHERE valid)"


def windowed(relation: str, window_seconds: int | str) -> str:
    window_micros = f"({window_seconds} * 1000000::BIGINT)"
    return f"""(SELECT *,
        event_time - to_microseconds((epoch_us(event_time) % {window_micros} + {window_micros}) % {window_micros})
            AS window_start,
        window_start + to_microseconds({window_micros}) AS window_end
    FROM {relation} WHERE event_time IS NOT NULL)"""


def deliveries(time_attribute: str = "timestamp") -> str:
    """Select every delivery with its payload fields, ``event_time`` and a ``readable`` flag."""
    string_fields = (
        "category",
        "descript",
        "dayofweek",
        "pddistrict",
        "resolution",
        "address",
        "location",
    )
    return f"""(SELECT message_id, publish_time, payload, body IS NOT NULL AS readable,
        {parse_time("time_text")} AS event_time,
        try_cast(body ->> 'pdid' AS BIGINT) AS pdid,
        try_cast(body ->> 'longitude' AS DOUBLE) AS longitude,
        try_cast(body ->> 'latitude' AS DOUBLE) AS latitude,
        {", ".join(f"body ->> '{name}' AS {name}" for name in string_fields)}
    FROM (
        SELECT *, attributes['{time_attribute}'] AS time_text,
            CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]') THEN payload END
                AS body
        FROM incident_messages
    ))"""


def messages(time_attribute: str = "timestamp", once: bool = False) -> str:
    return f"""(SELECT {"DISTINCT" * once} * FROM {deliveries(time_attribute)}
        WHERE readable AND event_time IS NOT NULL)"""


def with_lateness_flags(
    relation: str,
    window_seconds: int | str,
    lateness: str,
    watermark: str = "publish_time - INTERVAL 3 SECOND",
) -> str:
    """Add window bounds and flags for whether the watermark has reached the end or the expiry."""
    return f"""(SELECT *,
        coalesce({watermark} >= window_end, false) AS is_late,
        coalesce({watermark} >= window_end + INTERVAL {lateness}, false) AS is_dropped
    FROM {windowed(relation, window_seconds)})"""


def drop_expired(relation: str, window_seconds: int, lateness: str = "1 DAY") -> str:
    return f"(SELECT * FROM {with_lateness_flags(relation, window_seconds, lateness)} WHERE NOT is_dropped)"


def with_pane_index(relation: str, key: str, pane_size: int) -> str:
    return f"""(SELECT *, CASE WHEN is_late THEN (
            row_number() OVER (
                PARTITION BY {key}, window_start, is_late ORDER BY publish_time, message_id
            ) - 1) // {pane_size} + 1
        ELSE 0 END::INT AS pane_index
    FROM {relation})"""


def with_distance(pairs: str) -> str:
    """Add the Vincenty distance ``km`` between ``(lat1, lon1)`` and ``(lat2, lon2)``.

    The iteration does not converge for nearly antipodal points. Each iteration ends in ``unnest``
    so that DuckDB does not inline the steps into one expression of exponential size.
    """
    f = "(1 / 298.257223563::DOUBLE)"
    relation = f"""(SELECT *,
        atan((1 - {f}) * tan(radians(least(lat1, lat2)))) AS u1,
        atan((1 - {f}) * tan(radians(greatest(lat1, lat2)))) AS u2,
        radians(least(abs(lon1 - lon2), 360 - abs(lon1 - lon2))) AS apart, apart AS lam,
        0 AS sin_s, 0 AS cos_s, 0 AS s, 0 AS sin_a, 0 AS cos2_a, 0 AS cos_m, 0 AS c
    FROM {pairs})"""
    steps = [
        """sqrt(pow(cos(u2) * sin(lam), 2)
                + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS sin_s,
            sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cos_s""",
        """atan2(sin_s, cos_s) AS s,
            if(sin_s = 0, 0, cos(u1) * cos(u2) * sin(lam) / sin_s) AS sin_a""",
        "1 - sin_a * sin_a AS cos2_a",
        f"""if(cos2_a = 0, 0, cos_s - 2 * sin(u1) * sin(u2) / cos2_a) AS cos_m,
            {f} / 16 * cos2_a * (4 + {f} * (4 - 3 * cos2_a)) AS c""",
        f"""unnest([apart + (1 - c) * {f} * sin_a
            * (s + c * sin_s * (cos_m + c * cos_s * (2 * cos_m * cos_m - 1)))]) AS lam""",
    ]
    for step in steps * 6:
        relation = f"(SELECT * REPLACE ({step}) FROM {relation})"
    return f"""(SELECT *,
        cos2_a * (1 / pow(1 - {f}, 2) - 1) AS w,
        w / 1024 * (256 + w * (-128 + w * (74 - 47 * w))) AS b,
        6378.137 * (1 - {f}) * (1 + w / 16384 * (4096 + w * (-768 + w * (320 - 175 * w))))
            * (s - b * sin_s * (cos_m + b / 4 * (cos_s * (2 * cos_m * cos_m - 1)
                - b / 6 * cos_m * (4 * sin_s * sin_s - 3) * (4 * cos_m * cos_m - 3)))) AS km
    FROM {relation})"""


def join_pairs(table: str, id_column: str, on: str, columns: str) -> str:
    """Self-join a table as ``a`` and ``b`` on a condition and compute each pair's distance."""
    return with_distance(
        f"""(SELECT {columns}, a.{id_column} AS first_id, b.{id_column} AS second_id,
            a.lat AS lat1, a.lon AS lon1, b.lat AS lat2, b.lon AS lon2
        FROM {table} a JOIN {table} b ON {on})"""
    )


def top_k_closest_pairs(
    table: str, id_column: str, on: str = "true", k: int = 1
) -> str:
    """Select the ``k`` closest pairs within each ``grp`` of a table, with their ``pair_rank``."""
    condition = f"a.grp = b.grp AND a.{id_column} < b.{id_column} AND {on}"
    return f"""(SELECT grp, first_id, second_id, km, lat1, lon1, lat2, lon2,
        row_number() OVER (PARTITION BY grp ORDER BY km, first_id, second_id)::INT AS pair_rank
    FROM {join_pairs(table, id_column, condition, "a.grp")} QUALIFY pair_rank <= {k})"""


def with_group_id(relation: str, keys: str) -> str:
    """Add a numeric group ID ``grp``, so that joins need no null-safe key comparison."""
    return f"(SELECT *, dense_rank() OVER (ORDER BY {keys}) AS grp FROM {relation})"
