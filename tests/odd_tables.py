"""Generate small edge-case tables. All rows, including the malformed ones, are synthetic test data.

Timestamps fall on and near window, lateness and session gap boundaries. A third of the rows share
one district, address and location to create key skew. The data also includes nulls, duplicates,
updated records and timestamps far in the past and future.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from blotter import schemas
from tests.feeds import write_table

EPOCH = datetime(1970, 1, 1)
PLACEHOLDER_TIMES = [None, EPOCH, EPOCH - timedelta(microseconds=1)]

# A leap day, an hour skipped by daylight saving in the test time zone, and a week boundary.
CLUSTER_BASE_TIMES = [
    datetime(2024, 2, 29),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 25),
]
EVENT_OFFSETS_SECONDS = [
    -60,
    -0.001,
    0,
    0,
    0,
    1,
    2,
    9.999,
    10,
    59.999,
    60,
    600,
    660,
    1260.001,
    3600,
]
PUBLISH_DELAYS_SECONDS = [
    -100,
    0,
    1,
    12.999,
    13,
    62.999,
    63,
    64,
    123,
    124,
    86400,
    86413,
    86463,
    604863,
]
EDGE_CASE_LOCATIONS = [
    None,
    "",
    " ",
    "n/a",
    "(95, 0)",
    "(0.0, 0.0)",
    "(90, 7)",
    " ( +41.3 ,-1415e-1 ) ",
]
INVALID_PAYLOADS = [None, "", "null", "[{}]", '{"pdid": 1', "{'pdid': 1}", "{}"]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "-1000",
    "2024-02-30T00:00:00Z",
    "0",
    "2031-01-01T05:30:00+05:30",
]


def _generate_incident(rng: random.Random, pdid: int) -> dict:
    lat = 41.3 + rng.uniform(0, 0.004)
    lon = -141.5 + rng.uniform(0, 0.004)
    event_time = rng.choice(CLUSTER_BASE_TIMES) + timedelta(
        seconds=rng.choice(EVENT_OFFSETS_SECONDS)
    )
    row = {
        "pdid": pdid,
        "event_time": rng.choices([event_time, *PLACEHOLDER_TIMES], [40, 1, 1, 1])[0],
        "category": rng.choice(
            ["THEFT", "THEFT", "theft", "", None, "ÄRGER", "🚲", "Ａ"]
        ),
        "descript": rng.choice(['said "stop"\nand left \\', "", None, "BAG TAKEN"]),
        "dayofweek": rng.choice([event_time.strftime("%A"), "Mon", None]),
        "pddistrict": rng.choice(["NORTH", "north", "NORTH ", "", None]),
        "resolution": rng.choice(["NONE", "none", "ARREST", None]),
        "address": rng.choice(["1 HIGH ST", "2 LOW ST", "", None]),
        "longitude": rng.choice([lon, lon, None, float("nan"), float("inf")]),
        "latitude": lat,
        "location": (
            rng.choice(EDGE_CASE_LOCATIONS)
            if rng.random() < 0.15
            else f"({lat}, {lon})"
        ),
    }
    if rng.random() < 1 / 3:
        row.update(pddistrict="HOT", address="3 HOT ST", location="(41.301, -141.499)")
    return row


def _generate_message(rng: random.Random, incident: dict) -> dict:
    event_time = rng.choice(CLUSTER_BASE_TIMES)
    if rng.random() < 0.9:
        event_time = max(
            incident["event_time"] or event_time,
            CLUSTER_BASE_TIMES[0] - timedelta(days=1),
        )
    fields = {
        name: incident[name] for name in schemas.PAYLOAD_FIELDS if rng.random() < 0.97
    }
    fields["longitude"] = rng.choice([-141.5, "-141.5", "unknown", None])
    timestamp_strings = [
        str((event_time - EPOCH) // timedelta(milliseconds=1)),
        f"{event_time.isoformat()}Z",
    ]
    attributes = {
        name: rng.choice(
            EDGE_CASE_TIMESTAMPS if rng.random() < 0.03 else timestamp_strings
        )
        for name in schemas.TIME_ATTRIBUTES
    }
    delay = (
        rng.choice(PUBLISH_DELAYS_SECONDS) if rng.random() < 0.7 else rng.randrange(400)
    )
    return {
        "message_id": 2**53 + rng.getrandbits(60),
        "publish_time": event_time + timedelta(seconds=delay),
        "attributes": None if rng.random() < 0.01 else attributes,
        "payload": (
            rng.choice(INVALID_PAYLOADS) if rng.random() < 0.04 else json.dumps(fields)
        ),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 50
    return rng.sample(rows, len(rows))


def write_edge_case_tables(folder: Path, incidents: int = 700, seed: int = 0) -> str:
    """Write all tables to `folder` and return its path. The tables are empty if `incidents` is 0."""
    rng = random.Random(seed)
    incident_rows = [_generate_incident(rng, pdid) for pdid in range(-5, incidents - 5)]
    message_rows = [
        _generate_message(rng, incident)
        for incident in rng.choices(incident_rows, k=incidents * 2)
    ]
    request_rows = [
        {
            "request_id": request_id,
            "as_of": rng.choice([*CLUSTER_BASE_TIMES, EPOCH, None]),
            "offset_seconds": rng.choice([None, 0, -60, 86400]),
            "lookback_seconds": rng.choice([None, 0, -5, 60, 2**31 - 1]),
            "sample_rate": rng.choice([None, 0, 50, 101]),
            "pddistrict": rng.choice([None, None, "HOT", "NOWHERE"]),
            "category": rng.choice([None, None, "THEFT"]),
        }
        for request_id in range(incidents // 10)
    ]
    tables = {
        "incidents": (_add_duplicates(rng, incident_rows[20:]), schemas.INCIDENTS),
        "incident_messages": (_add_duplicates(rng, message_rows), schemas.MESSAGES),
        "backfill_requests": (request_rows, schemas.BACKFILL_REQUESTS),
        "spring_incidents": (incident_rows, schemas.INCIDENTS),
        "point_pairs": ([], schemas.POINT_PAIRS),
    }
    for name, (rows, schema) in tables.items():
        write_table(folder / f"{name}.parquet", rows, schema)
    return str(folder)
