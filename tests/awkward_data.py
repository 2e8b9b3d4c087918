"""Generators for a small edge-case dataset.

All data is synthetic, and the malformed JSON and CSV are intentional.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from callfirst.operators.event_spec import CONTEXTS, EVENT_TYPES
from callfirst.schema import (
    CONTEXT_COLUMNS,
    DELIVERY_SCHEMA,
    EVENT_SCHEMA,
    LABELLED_LEAD_SCHEMA,
    LEAD_SCHEMA,
    NUMERIC_COLUMNS,
    REQUEST_SCHEMA,
)
from tests.support import write_parquet

SCHEMAS = {
    "train_leads": LABELLED_LEAD_SCHEMA,
    "test_leads": LEAD_SCHEMA,
    "lead_events": EVENT_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
    "lead_files": DELIVERY_SCHEMA,
    "event_files": DELIVERY_SCHEMA,
}

SKEWED_LEAD_ID = "lead7"
START_TS = datetime(2025, 3, 24)

CATEGORY_VALUES = [
    "a",
    "a",
    "a",
    "b",
    "B",
    "b ",
    "",
    "missing",
    None,
    "é",
    "é",
    'x,"y"',
    "it's \\ ${z}",
    "～",
    "😀",
]
EDGE_CASE_NUMBERS = [
    "",
    "NaN",
    "12,5",
    " 3.5 ",
    "1e-3",
    "+7",
    ".5",
    "5.",
    "1e999",
    "Infinity",
    "1d",
    "0x1p3",
    "true",
    "--",
]
MALFORMED_TIMESTAMPS = [
    "2025-02-30 10:00:00",
    "2025-03-30 24:00:00",
    "2025-03-30T10:00:00",
    "2025-03-30",
    "2025-3-3 1:2:3",
    "",
]


def write_empty_tables(output_dir):
    for name, schema in SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", [], schema)
    return str(output_dir)


def write_edge_case_tables(output_dir, seed=1):
    rng = random.Random(seed)
    train = [_make_lead(rng, f"lead{i}", day=i % 11) for i in range(120)]
    train += [
        _make_lead(rng, lead_id, day=3)
        for lead_id in ("", " padded ", 'with,"marks"', "LEAD1")
    ]
    for lead in train:
        # One validation date has no positive labels.
        lead["target"] = int(rng.random() < 0.3 and lead["assignment_date"].day != 1)
    test = [_make_lead(rng, f"lead{i}", day=11 + i % 3) for i in range(115, 150)]
    test += [
        _make_lead(rng, lead_id, day=12) for lead_id in ("", 'two\nlines, "quoted" ')
    ]
    test[0]["region"] = "only in test"
    leads = train + test
    tables = {
        "train_leads": train,
        "test_leads": test,
        "lead_events": _events(rng, leads, 1500),
        "score_requests": _make_requests(rng, test, train[7]),
        "lead_files": _make_csv_files(
            rng, LABELLED_LEAD_SCHEMA.names, lambda: _make_lead_versions(rng)
        ),
        "event_files": _make_csv_files(
            rng, EVENT_SCHEMA.names, lambda: _events(rng, leads, 30)
        ),
    }
    for name, rows in tables.items():
        write_parquet(output_dir / f"{name}.parquet", rows, SCHEMAS[name])
    return str(output_dir)


def _make_lead(rng, lead_id, day):
    assignment_ts = START_TS + timedelta(
        days=day, minutes=rng.choice([0, 150, 720, 1439])
    )
    lead = {
        "lead_id": lead_id,
        "user_id": rng.choice(
            [None, "", "regular", "regular", f"user{rng.randrange(60)}"]
        ),
        "assignment_ts": assignment_ts,
        "assignment_date": assignment_ts.date(),
        **{name: rng.choice(CATEGORY_VALUES) for name in CONTEXT_COLUMNS},
        **{
            name: rng.choice([None, -1.0, 0.0, 0.0, 2.0, round(rng.uniform(-2, 20), 2)])
            for name in NUMERIC_COLUMNS
        },
    }
    if rng.random() < 0.05:
        lead |= dict.fromkeys(NUMERIC_COLUMNS)
    return lead | {"chat_opens_1d": None, "call_clicks_1d": 1.0}


def _events(rng, leads, num_events):
    """Generate events, a third for one lead and many exactly on assignment, window or session boundaries."""
    events = []
    for _ in range(num_events):
        lead = (
            leads[7]
            if rng.random() < 1 / 3
            else rng.choice(leads[10 : rng.randrange(11, len(leads) + 1)])
        )
        hours = rng.choice(
            [
                -5,
                0,
                6,
                12,
                18,
                24,
                72,
                168,
                336,
                720,
                600_000,
                rng.randrange(40_000) / 64,
            ]
        )
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        event = {
            "lead_id": rng.choices([lead["lead_id"], None, "stranger"], [30, 1, 1])[0],
            "event_ts": (
                lead["assignment_ts"] - timedelta(hours=hours) + jitter
                if rng.random() > 0.03
                else None
            ),
            "event_type": rng.choice(
                [*EVENT_TYPES, None, "missing", "Search", "a.b", "x" * 1200]
            ),
            "ctx_seq": rng.choice(
                [*CONTEXTS, None, None, None, "", "missing", "Feed_Card", "～", "😀"]
            ),
            "src_slot": rng.choice([None, None, 0.0, 1.0, 2.0, 12.0, -1.0, 2.5, 1e6]),
            "item_price_log": rng.choice(
                [None, 14.0, 14.000001, round(rng.uniform(10, 17), 6)]
            ),
        }
        events += [event] * rng.choice([1, 1, 1, 1, 2])
    return events


def _stringify_datetimes(row):
    timestamps = {
        name: value.strftime("%Y-%m-%d %H:%M:%S")
        for name, value in row.items()
        if isinstance(value, datetime)
    }
    return (
        row
        | timestamps
        | (
            {"assignment_date": str(row["assignment_date"])}
            if "assignment_date" in row
            else {}
        )
    )


def _make_request_record(rng, lead, omitted_fields):
    record = {
        name: value
        for name, value in _stringify_datetimes(lead).items()
        if name not in omitted_fields
    }
    for name in rng.sample([*NUMERIC_COLUMNS, *["item_price_log"] * 10], 6):
        record[name] = rng.choice([*EDGE_CASE_NUMBERS, True, False, 7, [1], {"a": 1}])
    record[rng.choice(CONTEXT_COLUMNS)] = rng.choice(
        [11, 3.0, True, [1, "a"], {"k": None}, "new"]
    )
    record.pop(rng.choice([*CONTEXT_COLUMNS, "item_price_log"]), None)
    return record | rng.choice(
        [{}, {"Region": "other case", "extra": {"deep": [1, 2]}}]
    )


def _make_requests(rng, leads, skewed_lead):
    bodies = []
    for _ in range(24):
        omitted_fields = rng.sample(
            ["region", "item_price_log", "user_age_days", "user_id"], rng.randrange(3)
        )
        # Request the skewed lead with many different assignment timestamps, some decades apart.
        offset = timedelta(
            hours=rng.choice(
                [-900_000, -24, -12, 0, 0, 6, 12, rng.randrange(-700, 700), 700_000]
            )
        )
        request_leads = [
            skewed_lead | {"assignment_ts": skewed_lead["assignment_ts"] + offset},
            *rng.sample(leads, rng.randrange(6)),
        ]
        records = [
            _make_request_record(rng, lead, omitted_fields) for lead in request_leads
        ]
        bodies.append(
            json.dumps(
                {"records": records},
                indent=rng.choice([None, 1]),
                ensure_ascii=rng.random() < 0.5,
            )
        )
    valid = {"lead_id": "a", "assignment_ts": "2025-03-30 02:30:00"}
    invalid_records = [
        None,
        3,
        json.dumps(valid),
        [valid],
        {},
        valid | {"lead_id": 5},
        valid | {"lead_id": None},
        valid,
    ]
    invalid_records += [
        {"lead_id": "b", "assignment_ts": ts}
        for ts in [*MALFORMED_TIMESTAMPS, 20250330, None]
    ]
    bodies += [json.dumps({"records": [valid, invalid]}) for invalid in invalid_records]
    bodies += [
        bodies[0],
        bodies[1][:-9],
        bodies[2] + " x",
        bodies[2] + "]",
        bodies[2] + ",1",
    ]
    bodies += [None, "", " ", "null", "7"]
    bodies += [
        '{"records": []}',
        '{"records": {}}',
        '{"records": null}',
        '{"records": "[]"}',
        '{"Records": []}',
        "[]",
    ]
    bodies.append(
        '{"records": [{"lead_id": 1, "lead_id": "twice", "assignment_ts": "2025-04-01 00:00:00"}]}'
    )
    requests = [
        (i, START_TS + timedelta(hours=rng.randrange(5)), body)
        for i, body in enumerate(bodies)
    ]
    return rng.sample(requests + requests[::4], len(requests) + len(requests[::4]))


def _make_lead_versions(rng):
    lead_ids = [SKEWED_LEAD_ID, *(f"lead{rng.randrange(100, 170)}" for _ in range(7))]
    targets = [0, 1, 1.0, 0, 1, 2, None]
    return [
        _make_lead(rng, lead_id, rng.randrange(14)) | {"target": rng.choice(targets)}
        for lead_id in lead_ids
    ]


def _make_csv_files(rng, columns, make_rows):
    contents = [None, "", ",".join(columns), ",".join(columns) + "\r\n"]
    for _ in range(16):
        header = rng.sample(
            [*columns, "note, free"], len(columns) + rng.choice([0, 1, 1])
        )
        lines = [header]
        for row in make_rows():
            record = _stringify_datetimes(row) | {
                "note, free": 'said "call me", ' * rng.choice([1, 400])
            }
            line = [
                (
                    rng.choice(["", "NA", "NaN", "null"])
                    if record[name] is None
                    else record[name]
                )
                for name in header
            ]
            line[rng.randrange(len(line))] = (
                rng.choice([*EDGE_CASE_NUMBERS, *MALFORMED_TIMESTAMPS])
                if rng.random() < 0.4
                else line[0]
            )
            lines += rng.choices(
                [[line], [line, line], [[], line], [line[:-1]], [[*line, ""]]],
                [12, 1, 1, 1, 1],
            )[0]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        ).writerows(lines)
        contents.append(
            buffer.getvalue().rstrip("\r\n")
            if rng.random() < 0.3
            else buffer.getvalue()
        )
    return [
        (i, START_TS + timedelta(days=rng.randrange(3)), content)
        for i, content in enumerate(contents)
    ]
