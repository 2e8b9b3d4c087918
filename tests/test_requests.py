"""Tests for JSON parsing edge cases in request bodies. All requests are synthetic."""

import json

import pytest

from callfirst.plans.frames import create_local_dataframe
from callfirst.sources.requests import (
    LEAD_INPUT_FEATURES,
    parse_requests,
    extract_typed_records,
)
from tests.support import settings

TIMESTAMP_JSON_FIELD = '"assignment_ts": "2025-01-01 00:00:00"'


def parse_bodies(spark, bodies):
    rows = [(request_id, None, body) for request_id, body in enumerate(bodies)]
    return parse_requests(
        create_local_dataframe(
            spark, rows, "request_id long, received_ts timestamp_ntz, body string"
        )
    )


def request(fields):
    return f'{{"records": [{{"lead_id": "a", {fields}, {TIMESTAMP_JSON_FIELD}}}]}}'


def collect_regions(spark, bodies):
    records = extract_typed_records(
        parse_bodies(spark, bodies), LEAD_INPUT_FEATURES.only(["region"])
    )
    return [row.region for row in records.orderBy("request_id").collect()]


def test_numeric_category_preserves_original_text(spark):
    numbers = ["0.0001", "12345678.5", "1.50", "1e2", "-0", "3"]
    assert (
        collect_regions(spark, [request(f'"region" :\n{number}') for number in numbers])
        == numbers
    )
    edge_cases = [
        '"reg\\u0069on": 1.50',
        '"region": "\\"region\\": 1.50"',
        '"region": true',
        '"region": [1, "a"]',
    ]
    assert collect_regions(spark, map(request, edge_cases)) == [
        "1.50",
        '"region": 1.50',
        "true",
        '[1,"a"]',
    ]


def test_oversized_extra_fields_are_ignored(spark):
    region = '["{' * 20_000
    extra_fields = [
        f'"note": "{"x" * 21_000_000}"',
        f'"deep": {"[" * 1200}"]"{"]" * 1200}, "deeper": {'{"a": ' * 1500}1{"}" * 1500}',
        f'"{"k" * 60_000}": 1',
    ]
    assert (
        collect_regions(
            spark,
            [
                request(f'{field}, "region": {json.dumps(region)}')
                for field in extra_fields
            ],
        )
        == [region] * 3
    )


def test_malformed_or_over_limit_bodies_are_marked_bad_json(spark):
    nested_body = request(f'"deep": {"[" * 1200}{"]" * 1200}')
    malformed = [
        nested_body[:-1],
        nested_body[:700],
        nested_body + "]",
        request(f'"note": "{"x" * 50_000}\\q"'),
    ]
    over_parser_limits = [
        request(f'"digits": {"1" * 1100}'),
        request(f'"region": "{"x" * 21_000_000}"'),
    ]
    assert {
        row.status
        for row in parse_bodies(spark, malformed + over_parser_limits)
        .select("status")
        .collect()
    } == {"bad_json"}


def test_parse_requests_raises_instead_of_changing_session_config(spark):
    with settings(
        spark, {"spark.sql.variant.allowDuplicateKeys": "false"}
    ), pytest.raises(ValueError, match="Set"):
        parse_bodies(spark, [])
