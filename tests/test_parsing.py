"""Tests for parsing payloads into typed columns. All payloads, including the corrupt ones, are synthetic."""

import math
from datetime import UTC, datetime

import pytest

from gaugehouse.layers.quarantine import find_corrupt_messages
from gaugehouse.operators.parsing import explode_fields, parse_payloads
from gaugehouse.schemas import EVENT_COLUMNS, MESSAGE
from tests.support import (
    assert_same_rows,
    create_df,
    make_message,
    collect_records,
    values,
)

NOON = datetime(2025, 10, 30, 12, tzinfo=UTC)

# Maps each payload to its expected non-null event columns after parsing.
PARSEABLE_PAYLOADS = {
    '{"sensor_id": "a", "ph": 7}': {"sensor_id": "a", "ph": 7.0},
    ' {"sensor_id": "a"}\n': {"sensor_id": "a"},
    '{"Sensor_Id": "a", "pH": 7, "other": {"ph": 1}}': {},
    '{"humidity": "50", "ph": true, "pressure": [1], "status": "ok"}': {"status": "ok"},
    '{"temperature": NaN, "ph": "NaN"}': {"temperature": math.nan, "ph": math.nan},
    '{"temperature": -Infinity, "ph": "Infinity"}': {
        "temperature": -math.inf,
        "ph": math.inf,
    },
    '{"temperature": 1e999, "ph": "+INF"}': {"temperature": math.inf},
    '{"sensor_id": 17, "status": false}': {"sensor_id": "17", "status": "false"},
    '{"location": {"hall":1}}': {"location": '{"hall":1}'},
    '{"location": " \\"}\\n\\u00e9 "}': {"location": ' "}\né '},
    '{"timestamp": "2025-10-30T12:00:00.000001Z"}': {
        "timestamp": NOON.replace(microsecond=1)
    },
    '{"timestamp": "2025-10-30T17:30:00+05:30"}': {"timestamp": NOON},
    '{"timestamp": "2025-10-30T12:00:00"}': {"timestamp": NOON},
    '{"timestamp": "20251030T1200Z"}': {"timestamp": NOON},
    '{"timestamp": 1761825600}': {"timestamp": NOON},
    '{"timestamp": "1761825600", "ph": 1}': {"ph": 1.0},
    '{"timestamp": 1761825600.5, "ph": 1}': {"ph": 1.0},
    '{"timestamp": 1761825600000000000, "ph": 1}': {"ph": 1.0},
    '{"timestamp": "2025-02-30T00:00:00Z", "ph": 1}': {"ph": 1.0},
    '{"timestamp": "1761825600", "meta": {"timestamp": 1}}': {},
    '{"temperature": "Infinity", "m": {"temperature": "+INF"}}': {
        "temperature": math.inf
    },
    '{"sensor_id": 1.50, "location": 1e3, "status": NaN}': {
        "sensor_id": "1.50",
        "location": "1e3",
        "status": "NaN",
    },
    '{"sensor_id": "1.50", "location": "[1|", "status": -0}': {
        "sensor_id": "1.50",
        "location": "[1|",
        "status": "-0",
    },
    '{"location": [1.50,"|2|",{"":1e-9},true], "status": 1e-9}': {
        "location": '[1.50,"|2|",{"":1e-9},true]',
        "status": "1e-9",
    },
    '{"timestamp": "now", "ph": 1}': {"ph": 1.0},
}
# Maps each payload that is not a single JSON object to its quarantine reason.
CORRUPT_PAYLOADS = {
    None: "tombstone",
    b"": "empty",
    " \t\r\n": "empty",
    b'{"sensor_id": "\xff"}': "not_utf8",
    '{"sensor_id": "a", "ph": 7': "not_json",
    '{"sensor_id": "a"} more': "not_json",
    '{"sensor_id": "a"}{"sensor_id": "b"}': "not_json",
    '{"sensor_id": "a"}]': "not_json",
    "{'sensor_id': 'a'}": "not_json",
    '{"ph": +INF}': "not_json",
    '[{"sensor_id": "a"}]': "not_object",
    "NaN": "not_object",
    "null": "not_object",
}
PAYLOADS = [*PARSEABLE_PAYLOADS, *CORRUPT_PAYLOADS]


@pytest.fixture(scope="module")
def messages(spark):
    return create_df(
        spark,
        MESSAGE,
        (make_message(offset, value) for offset, value in enumerate(PAYLOADS)),
    )


@pytest.fixture(scope="module")
def parsed(messages):
    return {
        PAYLOADS[row["msg_offset"]]: row
        for row in collect_records(parse_payloads(messages))
    }


@pytest.mark.parametrize("payload", PAYLOADS, ids=repr)
def test_invalid_field_nulls_one_column_and_corrupt_payload_nulls_all(parsed, payload):
    event = {name: parsed[payload][name] for name in EVENT_COLUMNS}
    assert_same_rows(
        [event], [dict.fromkeys(EVENT_COLUMNS) | PARSEABLE_PAYLOADS.get(payload, {})]
    )


def test_quarantine_records_raw_bytes_and_reason(messages):
    quarantined = {
        row["msg_value"]: row["reason"]
        for row in collect_records(find_corrupt_messages(messages))
    }
    assert quarantined == {
        make_message(0, payload)["msg_value"]: reason
        for payload, reason in CORRUPT_PAYLOADS.items()
    }


def test_explode_fields_reports_json_types_and_keeps_last_duplicate_key(spark):
    payload = (
        '{"a": "1", "b": 1, "c": null, "d": [1], "e": {"f": 1}, "g": 1, "g": true}'
    )
    fields_df = explode_fields(
        create_df(spark, MESSAGE, [make_message(0, payload)]), [], expected=["a", "z"]
    )
    assert dict(values(fields_df, "field", "json_type")) == {
        "a": "string",
        "b": "number",
        "c": "null",
        "d": "array",
        "e": "object",
        "g": "boolean",
        "z": "missing",
    }
