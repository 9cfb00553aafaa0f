"""Generate a small, fully synthetic test snapshot with ties, boundary values and dirty data."""

import math
import random
from datetime import UTC, datetime, timedelta

from gaugehouse.schemas import EVENT_COLUMNS, MEASURES
from tests.support import (
    at,
    make_event,
    make_dead_letter,
    make_message,
    payload,
    make_silver_row,
)

NAN, INF = math.nan, math.inf
TICK = timedelta(microseconds=1)
SENSORS = ["busy", "a", "A", " a", "", "b", "c", "é", "￿", "\U0001f321"]
LOCATION_NAMES = [
    "hall",
    "hall",
    "hall",
    "yard",
    "Hall",
    " hall ",
    "",
    None,
    "loop-1",
    'quote "and"\nbreak',
]
STATUSES = ["active"] * 5 + ["degraded", "degraded", "offline", "Active", "", None]
# Intervals exactly at, and just above, the session, hold and inactivity thresholds.
TIME_STEPS = [
    *[
        timedelta(minutes=minutes)
        for minutes in (0.5, 1, 5, 5, 10, 15, 15, 20, 30, 55, 60, 65, 120)
    ],
    *[timedelta(seconds=1)] * 6,
    timedelta(hours=2, seconds=1),
    timedelta(hours=3),
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" \t\r\n",
    b"\xc3(",
    b'{"sensor_id": "\xff"}',
    "garbage",
    '{"sensor_id": "a", "humidity": 5',
    '{"sensor_id": "a"} trailing',
    '{"sensor_id": "a"}{"sensor_id": "b"}',
    "{'sensor_id': 'a'}",
    '[{"sensor_id": "a"}]',
    "42",
    "NaN",
    "null",
    '"text"',
    "{}",
    ' {"": 1, "nested": {"ph": 3, "x": [1, "}"]}, "flag": true, "list": []}\n',
    '{"extra": 1, "extra": "twice", "sensor_id": 7, "status": false}',
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    silver = [
        row for sensor in SENSORS for row in _generate_sensor_readings(rng, sensor)
    ]
    return {
        "sensor_clean": silver + _generate_degenerate_readings(),
        "sensor_raw": _generate_bronze_rows(rng, silver),
        "sensor_messages": _generate_messages(rng, silver),
        "dead_letters": _generate_dead_letters(rng, silver),
        "sensor_metrics_1min": _generate_gold_rows(rng, silver),
        "sensor_registry": _generate_registry(rng),
        "sensor_locations": _generate_locations(),
        "sensor_calibrations": _generate_calibrations(rng, silver),
    }


def _generate_sensor_readings(rng: random.Random, sensor: str) -> list[dict]:
    timestamps = [at(minutes=rng.randrange(-60, 60))]
    while timestamps[-1] < at(hours=rng.choice([68, 68, 64]) if sensor != "c" else 3):
        step = rng.choice(TIME_STEPS)
        timestamps.append(timestamps[-1] + (step / 6 if sensor == "busy" else step))
    timestamps += [ts + TICK for ts in rng.sample(timestamps, 3)]
    timestamps += [
        datetime(1969, 12, 31, 23, 58, 30, tzinfo=UTC),
        datetime(2036, 2, 7, tzinfo=UTC),
    ]
    rows = []
    state = make_event(location=rng.choice(LOCATION_NAMES))
    for ts in sorted(timestamps):
        if rng.random() < 0.6:
            state |= _generate_measurements(rng, (ts - at()) / timedelta(days=1))
        if rng.random() < 0.25:
            state["status"] = rng.choice(STATUSES)
        if rng.random() < 0.08:
            state["location"] = rng.choice(LOCATION_NAMES)
        delay = timedelta(
            minutes=rng.choice([0, 1, 1, 2, 3, 3, 5, -5, -6, 900, 7 * 1440, 8 * 1440])
        )
        processed_at = ts + delay if ts.year == 2025 else at(hours=rng.randrange(60))
        rows.append(
            make_silver_row(
                **state | {"sensor_id": sensor, "timestamp": ts},
                _processed_at=processed_at,
            )
        )
    return rows


def _generate_degenerate_readings() -> list[dict]:
    """Generate readings for sensors with too few samples or too little variance for most statistics."""
    hourly_timestamps = [at(hours=hour) for hour in range(60)]
    return [
        make_silver_row("lone", at(hours=50), location="cellar"),
        *(
            make_silver_row("pair", at(minutes=n), temperature=20.0 + n)
            for n in range(2)
        ),
        *(
            make_silver_row("frozen", ts, temperature=0.1, humidity=0.3, ph=7.1)
            for ts in hourly_timestamps
        ),
        *(
            make_silver_row("blind", ts, temperature=None, humidity=float(ts.hour))
            for ts in hourly_timestamps
        ),
    ]


def _generate_measurements(rng: random.Random, day: float) -> dict:
    daily_variation = 6 * math.sin(2 * math.pi * day)
    measurements = {
        "temperature": round(daily_variation + rng.gauss(0, 0.4), 3),
        "humidity": round(50 - 2 * daily_variation + rng.gauss(0, 1), 2),
        "pressure": round(rng.gauss(1000, 2), 2),
        "ph": round(7 + 0.3 * (1 < day < 2) - 0.3 * (day > 2) + rng.gauss(0, 0.05), 2),
    }
    if rng.random() < 0.1:
        measurements["temperature"] = rng.choice(
            [None, NAN, INF, -INF, -999.0, 6553.5, -0.0, 0.005, -1.005]
        )
    if rng.random() < 0.04:
        measurements[rng.choice(MEASURES[1:])] = rng.choice([NAN, INF, 0.0, -0.0])
    return measurements


def _generate_incoming_event(rng: random.Random, silver: list[dict]) -> dict:
    """Copy a silver reading, randomly shifting its timestamp and injecting invalid or boundary values."""
    source_row = rng.choice(silver[::9])
    event = {name: source_row[name] for name in EVENT_COLUMNS}
    event["timestamp"] += rng.choice([0, 0, 1, 1000, 500_000]) * TICK
    edge_cases = {
        "sensor_id": [None],
        "timestamp": [None],
        "temperature": [None, NAN, 0.0, -0.0],
        "humidity": [None, NAN, -0.01, 0.0, 100.0, 100.01],
        "pressure": [None, 101.3, 699.99, 700.0, 799.99, 800.0, 1100.0, 1100.01],
        "ph": [None, INF, -0.01, 14.0, 14.01],
        "status": [None, "unknown"],
    }
    return event | {
        name: rng.choice(values)
        for name, values in edge_cases.items()
        if rng.random() < 0.12
    }


def _generate_bronze_rows(rng: random.Random, silver: list[dict]) -> list[dict]:
    rows, offset = [], 65_000
    for _ in range(900):
        offset += rng.choice([1] * 30 + [2, 64, 70_000, 5_000_000_000])
        row = _generate_incoming_event(rng, silver)
        event_time = (
            row["timestamp"]
            if row["timestamp"] and row["timestamp"].year == 2025
            else at()
        )
        event_hour = event_time.replace(minute=0, second=0, microsecond=0)
        row["_ingested_at"] = rng.choice(
            [event_time, event_hour + timedelta(hours=rng.choice([0, 1, 7, 40]))]
        )
        row["_kafka_topic"] = rng.choice(["readings"] * 8 + ["legacy", None])
        row["_kafka_partition"] = rng.choice([0] * 8 + [1, None])
        row["_kafka_offset"] = offset
        rows += [row] * rng.choice([1, 1, 1, 2])
        if rng.random() < 0.05 and row["timestamp"]:
            overrides = {"timestamp": row["timestamp"] - len(rows) * TICK}
            rows.append(row | overrides | {"_kafka_offset": rng.choice([offset, None])})
    return rows


def _generate_messages(rng: random.Random, silver: list[dict]) -> list[dict]:
    edge_cases = [
        {"humidity": "50"},
        {"ph": "NaN"},
        {"temperature": "-Infinity"},
        {"pressure": {"raw": 1000}},
        {"pressure": 1000},
        {"temperature": True},
        {"timestamp": 1761782400},
        {"timestamp": "1761782400"},
        {"timestamp": "2025-10-30T05:30:00.5+05:30"},
        {"timestamp": "2025-11-02T01:30:00"},
        {"timestamp": "2025-02-30T00:00:00Z"},
        {"co2_ppm": 420.5},
        {"co2_ppm": NAN},
        {"co2_ppm": "warming up"},
        {"pH": 7},
        {"location": "brace } INF"},
    ]
    events = [_generate_incoming_event(rng, silver) for _ in range(400)]
    bodies = [
        *MALFORMED_PAYLOADS,
        *(row | rng.choice([{}] * 30 + edge_cases) for row in events),
    ]
    return [
        make_message(
            rng.choice([0, 10**13]) + offset,
            body,
            msg_partition=rng.choice([0, 0, 1, 2]),
            msg_time=at(hours=70, seconds=offset // 3),
            msg_key=rng.choice(
                [b"busy", b"busy", None, b"", b"\xff", str(offset).encode()]
            ),
        )
        for offset, body in enumerate(bodies)
    ]


def _generate_dead_letters(rng: random.Random, silver: list[dict]) -> list[dict]:
    def stringify_non_finite(value):
        return (
            payload(value)
            if isinstance(value, float) and not math.isfinite(value)
            else value
        )

    events = [_generate_incoming_event(rng, silver) for _ in range(400)]
    wrong_unit_pressures = [
        80.0,
        101.3,
        110.0,
        110.01,
        79_999.0,
        101_300.0,
        29.9,
        14.7,
        1.013,
    ]
    events += [
        make_event("b", at(seconds=n // 12), pressure=value)
        for n, value in enumerate(wrong_unit_pressures * 3)
    ]
    bodies = [
        {name: stringify_non_finite(v) for name, v in row.items() if v is not None}
        for row in events
    ]
    bodies += [*bodies[:40], "not json", '{"sensor_id": "a"', "{}", "[]"]
    return [
        make_dead_letter(
            offset,
            body,
            msg_partition=offset % 2,
            msg_time=at(hours=rng.randrange(66, 72)),
        )
        for offset, body in enumerate(bodies)
    ]


def _generate_gold_rows(rng: random.Random, silver: list[dict]) -> list[dict]:
    rows = {}
    for reading in silver[::2]:
        start = reading["timestamp"].replace(second=0, microsecond=0)
        start += timedelta(minutes=rng.choice([0, 0, 1]))
        counts = [rng.randrange(3) for _ in range(4)]
        rows[start, reading["sensor_id"], reading["location"]] = {
            "window_start": start,
            "window_end": start + timedelta(minutes=1),
            "sensor_id": reading["sensor_id"],
            "location": reading["location"],
            **{f"avg_{name}": reading[name] for name in MEASURES},
            "min_temperature": reading["temperature"],
            "max_temperature": rng.choice([reading["temperature"], NAN]),
            "event_count": sum(counts),
            **dict(
                zip(
                    ("active_count", "degraded_count", "offline_count"),
                    counts,
                    strict=False,
                )
            ),
            "_processed_at": at(hours=rng.choice([40, 60])),
        }
    return list(rows.values())


def _generate_registry(rng: random.Random) -> list[dict]:
    return [
        {
            "sensor_id": sensor,
            "model": rng.choice(["m1", "m1", "m2", None]),
            "firmware": rng.choice(["1.0", None]),
            "home_location": rng.choice(["hall"] * 5 + ["", None]),
            "installed_at": rng.choice(
                [None, at(days=-9), at(hours=5), at(hours=5.5), at(days=9)]
            ),
            "retired_at": rng.choice(
                [None, None, at(hours=5.75), at(hours=30), at(days=-1)]
            ),
        }
        for sensor in [*SENSORS[:2], *SENSORS[3:], "silent", "frozen", "blind"]
    ]


def _generate_locations() -> list[dict]:
    limits = {
        "hall": (-2.0, 3.0),
        "yard": (NAN, 0.0),
        "": (1.0, -1.0),
        "loop-1": (-INF, None),
    }
    parents = {
        "hall": "floor-0",
        "yard": "unlisted",
        "": "loop-2",
        "self": "self",
        "floor-9": None,
    }
    parents |= {f"floor-{level}": f"floor-{level + 1}" for level in range(9)}
    parents |= {f"loop-{i}": f"loop-{(i + 1) % 3}" for i in range(3)}
    columns = ("location", "parent_location", "kind", "low_limit", "high_limit")
    return [
        dict(
            zip(
                columns,
                (name, parent, "room", *limits.get(name, (None, None))),
                strict=True,
            )
        )
        for name, parent in parents.items()
    ]


def _generate_calibrations(rng: random.Random, silver: list[dict]) -> list[dict]:
    sampled_readings = [rng.choice(silver[::9]) for _ in range(25)]
    return [
        {
            "calibration_id": calibration_id,
            "sensor_id": reading["sensor_id"],
            "metric": rng.choice([*MEASURES, "pressure", "co2_ppm"]),
            "valid_from": reading["timestamp"],
            "gain": rng.choice([None, 1.01, 0.99, 10.0, 0.0]),
            "shift": rng.choice([None, 0.5, -0.5]),
        }
        for calibration_id, reading in zip(
            rng.sample(range(500), 75), sampled_readings * 3, strict=True
        )
    ]
