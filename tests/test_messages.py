"""Tests for message decoding and encoding. All payloads, including malformed ones, are synthetic."""

from __future__ import annotations

import json
import math
from datetime import datetime

import pytest

from blotter import schemas
from blotter.functions.times import parse_timestamp
from blotter.operators.quality import classify_locations
from blotter.plans.extracts import message_export
from blotter.sources.export import export_requests, export_table
from blotter.sources.messages import MessageDecoder, from_kafka
from blotter.sources.tables import (
    incidents_path,
    read_backfill_requests,
    read_incidents,
)
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows
from tests.feeds import BASE_TIME, at, create_df, make_message
from tests.odd_tables import write_edge_case_tables


def inspect(spark, payloads, *fields) -> list[tuple]:
    rows = [
        {**make_message(n, 0, 0), "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    inspected_df = MessageDecoder().inspect(create_df(spark, rows, schemas.MESSAGES))
    return collect_rows(inspected_df.sort("message_id").select(*fields))


def test_payload_must_be_single_valid_json_object(spark):
    valid = [
        "{}",
        ' \n{ "a" : [1, {"b": null}] }\t',
        '{"_end": 1}',
        '{"a": "\\u00e9 ]"}',
    ]
    invalid = [
        *(None, "", "null", "17", '"text"', "[]", "[{}]", "{", '{"a": "cut'),
        *(
            "{'a': 1}",
            "{a: 1}",
            '{"a": 1,}',
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": +1}',
            '{"a": .5}',
        ),
        *(
            '{"a": "tab\t"}',
            '{"a": "\\q"}',
            "{} x",
            "{}{}",
            "{},{}",
            "{}]",
            '{},{"_end":""}]',
        ),
        *('],"items":[{"pdid":6}', '{"pdid":6}],"items":[{}', "{} // note", "﻿{}"),
    ]
    reasons = [reason for (reason,) in inspect(spark, valid + invalid, "reason")]
    assert reasons == [None] * len(valid) + ["bad_payload"] * len(invalid)


def _is_strict_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_validation_of_mutated_payloads_matches_strict_json_parser(spark):
    original = '{"pdid":-1.5e3,"unit":{"a":[true,"x"]},"address":"a\\u00e9","category":"b\\"c"}'
    spans = [
        (start, end)
        for start in range(len(original))
        for end in (start, start + 1, len(original))
    ]
    mutated = [
        original[:a] + char + original[b:]
        for a, b in spans
        for char in ["", *'\t\\",:{}[]0e ']
    ]
    is_valid = [reason is None for (reason,) in inspect(spark, mutated, "reason")]
    assert [
        text
        for text, ok in zip(mutated, is_valid)
        if ok != _is_strict_json_object(text)
    ] == []


def test_decodes_string_fields(spark):
    cases = {
        '{"category": " a\\"b\\n\\u00e9\\ud83d\\udeb2 "}': ' a"b\né🚲 ',
        '{"category": "first", "category": "last"}': "last",
        '{"category": "first", "category": null}': None,
        '{"Category": "x", "unit": {"category": "nested"}}': None,
        '{"c\\u0061tegory": "escaped name"}': "escaped name",
        '{"category": true}': "true",
        '{"descript": "2 \\" 3.0", "category": 1.50}': "1.50",
        '{"category": -0}': "-0",
        '{"category": 1e3, "rest": [1, true, -2.0E+1]}': "1e3",
        '{"category": 1e999}': "1e999",
        json.dumps({"descript": 'long "text" ' * 5000, "category": 7}): "7",
    }
    assert inspect(spark, cases, "category") == [(text,) for text in cases.values()]


def test_numeric_fields_accept_quoted_numbers_and_are_null_when_invalid(spark):
    cases = {
        '{"pdid": 9007199254740993, "latitude": 41.5}': (9007199254740993, 41.5),
        '{"pdid": "-2", "latitude": "-4.15e1"}': (-2, -41.5),
        '{"pdid": 9223372036854775808, "latitude": "NaN"}': (None, None),
        '{"pdid": 1.5, "latitude": "1d"}': (None, None),
        '{"pdid": "pending", "latitude": ""}': (None, None),
        '{"pdid": true, "latitude": [1]}': (None, None),
    }
    actual = inspect(spark, cases, "pdid", "latitude", "reason")
    assert actual == [(*numbers, None) for numbers in cases.values()]


def test_parses_timestamp_attributes(spark):
    cases = {
        "1704067201000": at(1),
        "0": datetime(1970, 1, 1),
        "1704067201": datetime(1970, 1, 20, 17, 21, 7, 201000),
        "2024-01-01T00:00:01.000001Z": at(1.000001),
        "2024-01-01T05:30:00+05:30": BASE_TIME,
        "2023-12-31T23:30:00.5-00:30": at(0.5),
        "2024-01-01T23:59:00+23:59": BASE_TIME,
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        *(
            None,
            "",
            "-1000",
            "17040672010000",
            " 1704067201000",
            "1704067201000\n",
            "١٢٣",
        ),
        *(
            "2024-01-01T00:00:00",
            "2024-01-01 00:00:00Z",
            "2024-01-01t00:00:00z",
            "2024-01-01",
        ),
        *(
            "2023-02-29T00:00:00Z",
            "2024-01-01T24:00:00Z",
            "2024-01-01T00:00:00.1234567Z",
        ),
        *("2024-01-01T00:00:00+24:00", "2024-01-01T00:00:00+0100"),
    ]
    df = create_df(spark, [(text,) for text in [*cases, *invalid]], "text string")
    timestamps = [
        timestamp for (timestamp,) in collect_rows(df.select(parse_timestamp("text")))
    ]
    assert timestamps == [*cases.values(), *[None] * len(invalid)]


def test_classifies_locations(spark):
    malformed = ["(1, 2)\n", "\t(1, 2)", "\t"]
    malformed += ["(1., 2)", "(.5, 2)", "(1, 2, 3)", "1, 2", "(nan, 2)"]
    cases = {
        " ( +41.5 ,-1.415E2 ) ": ("ok", 41.5, -141.5),
        "(-90,180)": ("ok", -90.0, 180.0),
        **dict.fromkeys(
            ["(90.0001, 0)", "(0, -181)", "(1e999, 0)"], ("out_of_range", None, None)
        ),
        **dict.fromkeys([None, "", "  "], ("missing", None, None)),
        **dict.fromkeys(malformed, ("malformed", None, None)),
    }
    classified_df = classify_locations(
        create_df(spark, [(text,) for text in cases], "location string")
    )
    assert collect_rows(classified_df) == [
        (text, *expected) for text, expected in cases.items()
    ]


def test_reports_first_validation_error_without_time_attribute_fallback(spark):
    other_attrs = {"timestamp": "0", "text.timestamp": "0"}
    rows = [
        {**make_message(1, 0, 0), "payload": "{", "attributes": None},
        {**make_message(2, 0, 0, location="n/a"), "attributes": other_attrs},
        make_message(3, 0, 0, location="(95, 0)", pdid=None),
        make_message(4, 0, 0, pdid=None),
        make_message(5, 0, 0, pddistrict=None),
    ]
    decoder = MessageDecoder([], "Text.timestamp", located=True, identified=True)
    inspected_rows = decoder.inspect(create_df(spark, rows, schemas.MESSAGES)).collect()
    expected_reasons = ["bad_payload", "bad_time", "bad_point", "no_pdid", None]
    assert [row.reason for row in inspected_rows] == expected_reasons


def test_converts_kafka_records_to_messages(spark):
    kafka_df = spark.sql("""SELECT 'incidents' AS topic, 0 AS partition, id AS offset,
            binary('{"pdid": 7}') AS value,
            timestamp_seconds(1704067205) AS timestamp,
            if(id = 0, NULL, array(
                named_struct('key', 'ts', 'value', binary('0')),
                named_struct('key', 'ts', 'value', binary('1704067201000'))
            )) AS headers
        FROM range(2)""")
    messages_df = from_kafka(kafka_df)
    assert messages_df.schema.simpleString() == schemas.MESSAGES.simpleString()
    assert messages_df.select("message_id").distinct().count() == 2
    decoded_df = MessageDecoder(["pdid"], "ts").decode(messages_df).drop("message_id")
    assert collect_rows(decoded_df) == [(at(5), at(1), 7)]


def _finite_or_none(value):
    return None if isinstance(value, float) and not math.isfinite(value) else value


def test_export_and_decode_round_trip(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path)
    messages_df = export_table(
        spark, incidents_path(data_dir), str(tmp_path / "messages")
    )
    assert messages_df.select("message_id").distinct().count() == messages_df.count()
    source_rows = connect_duckdb(data_dir).sql(
        "SELECT * FROM incidents WHERE year(event_time) >= 1970"
    )
    expected = [tuple(map(_finite_or_none, row)) for row in source_rows.fetchall()]
    for attribute in schemas.TIME_ATTRIBUTES:
        decoded_df = (
            MessageDecoder(time_attribute=attribute)
            .decode(messages_df)
            .select(schemas.INCIDENTS.names)
        )
        assert_same_rows(decoded_df, expected)


@pytest.mark.parametrize("percent, expected", [(100, [30, 32, 34, 36, 38]), (0, [])])
def test_export_applies_time_range_filter_projection_and_sampling(
    spark, tmp_path, percent, expected
):
    df = spark.range(60).selectExpr(
        "id", "timestamp_seconds(1704067200 + id) AS seen", "1 AS x"
    )
    df.createOrReplaceTempView("sightings")
    exported_df = export_table(
        spark,
        "sightings",
        str(tmp_path / "messages"),
        time="seen",
        columns=["id"],
        where="id % 2 = 0",
        as_of=at(50),
        offset_seconds=10,
        lookback_seconds=10,
        percent=percent,
        id_column="id",
    )
    assert_same_rows(
        exported_df.select("publish_time", "payload"),
        [(at(n), f'{{"id":{n}}}') for n in expected],
    )


def test_message_export_matches_source_rows_for_export_date(spark, sample_tables):
    fields = ", ".join(schemas.PAYLOAD_FIELDS)
    source_rows = connect_duckdb(sample_tables(0.01)).sql(
        f"""SELECT pdid, epoch_ms(date_trunc('millisecond', event_time))::VARCHAR, {fields}
        FROM incidents WHERE event_time::DATE = '2024-02-29'"""
    )
    exported_rows = collect_rows(message_export(spark, sample_tables(0.01)))
    assert_same_rows(
        [
            (pdid, timestamp, *json.loads(payload).values())
            for pdid, timestamp, payload in exported_rows
        ],
        [tuple(map(_finite_or_none, row)) for row in source_rows.fetchall()],
    )


def test_export_requests_partitions_output_by_request_id(
    spark, sample_tables, tmp_path
):
    incidents_df = read_incidents(spark, sample_tables(0.001))
    requests_df = read_backfill_requests(spark, sample_tables(0.001))
    exported_df = export_requests(incidents_df, requests_df, str(tmp_path / "out"))
    request_id, count = exported_df.groupBy("request_id").count().first()
    partition_df = spark.read.parquet(
        str(tmp_path / "out" / f"request_id={request_id}")
    )
    assert partition_df.schema.simpleString() == schemas.MESSAGES.simpleString()
    assert MessageDecoder().decode(partition_df).count() == count
