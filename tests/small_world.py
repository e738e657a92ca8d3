"""Small input tables with a known daily wait curve and a wide range of edge cases.

All data, including the malformed files, is synthetic.

* ``AA1`` is a standby queue in New York that accounts for about half of all readings.
* ``BB1``, in Los Angeles, has only posted waits; ``BB2`` is a priority queue that sells out in the evening.
* ``CC1`` is in a Tokyo park with no published hours, so it cannot be modelled.
* ``AA2`` closed in the summer, ``AA3`` opened last week, and ``AA9`` has readings but no row in ``entities``.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from queuecast.schemas import INPUT_SCHEMAS
from tests.support import day, instant

PARK_TIME_ZONES = {
    "AA": "America/New_York",
    "BB": "America/Los_Angeles",
    "CC": "Asia/Tokyo",
}
WAIT_HEADER = "entity_code,observed_at,wait_time_minutes,wait_time_type"

EDGE_CASE_READINGS = [
    # The same timestamp in three formats, with two conflicting waits and a null.
    ("AA1", "2025-11-10T12:00:00-05:00", 40, "POSTED"),
    ("aa1", "2025-11-10T17:00:00.000Z", 35, "POSTED"),
    ("AA1", "2025-11-11T02:00:00+0900", None, "POSTED"),
    # Both occurrences of the ambiguous DST hour, and the operating-day and midday boundaries.
    ("AA1", "2025-11-02T01:30:00-04:00", 5, "ACTUAL"),
    ("AA1", "2025-11-02T01:30:00-05:00", 6, "ACTUAL"),
    ("AA1", "2025-11-10T05:59:59.9999-05:00", 0, "POSTED"),
    ("AA1", "2025-11-10T17:00:59-05:00", 1500, "POSTED"),
    ("AA1", "2025-11-10T23:53:00-05:00", -3, "POSTED"),
    # Multiple readings within one minute on the latest day.
    ("AA1", "2025-11-11T15:01:10-05:00", 20, "ACTUAL"),
    ("AA1", "2025-11-11T15:01:30-05:00", 60, "ACTUAL"),
    ("AA1", "2025-11-11T15:02:00-05:00", 61, "ACTUAL"),
    # Bad source clocks: future slots with and without a wait, outside the slot grid, and far in the past.
    ("AA1", "2025-11-13T10:15:00-05:00", 25, "POSTED"),
    ("AA1", "2025-11-13T10:30:00-05:00", None, "POSTED"),
    ("AA1", "2025-11-13T04:00:00-05:00", None, "POSTED"),
    ("AA1", "2025-11-07T10:30:00-05:00", None, "POSTED"),
    ("AA1", "2001-01-01T12:00:00-05:00", 15, "POSTED"),
    ("AA1", "1969-12-31T23:59:59.9995Z", 15, "ACTUAL"),
    # Boundary wait values.
    *[
        ("BB1", f"2025-11-09T12:0{i}:00-08:00", wait, "POSTED")
        for i, wait in enumerate([-101, -100, 7001, 8888, 9999])
    ],
    ("BB2", "2025-11-11T12:00:01-08:00", 8000, "PRIORITY"),
    # Invalid rows: bad timestamps, wait types or entity codes.
    *[
        ("AA1", timestamp, 10, "POSTED")
        for timestamp in [None, "", "2025-11-10T12:00:00", "2025-02-30T12:00:00Z"]
    ],
    *[
        ("AA1", "2025-11-10T13:00:00Z", 10, wait_type)
        for wait_type in [None, "", "posted", "POSTED ", "PRIORITY"]
    ],
    *[
        (code, "2025-11-10T13:00:00Z", 10, "POSTED")
        for code in [None, "", " AA1", "ZZ1", "AA9", "aa9"]
    ],
    (None, None, None, None),
]


def ground_truth_wait(hour: float, date: dt.date) -> float:
    """Return the noise-free wait: low at opening, peaking at 14:00, and 50% higher on weekends."""
    return (10 + 50 * math.exp(-(((hour - 14) / 3) ** 2))) * (
        1.5 if date.weekday() >= 5 else 1
    )


def _date_range(start: str, end: str, step: int = 1) -> list[dt.date]:
    return [
        day(start) + dt.timedelta(days=n)
        for n in range(0, (day(end) - day(start)).days + 1, step)
    ]


def _park_local_datetime(park: str, date: dt.date, hours: float) -> dt.datetime:
    return dt.datetime.combine(
        date, dt.time(), ZoneInfo(PARK_TIME_ZONES[park])
    ) + dt.timedelta(seconds=round(hours * 3600))


def _generate_readings(
    rng: random.Random, code: str, wait_type: str, dates: list[dt.date], per_day: int
) -> list[tuple]:
    rows = []
    for date in dates:
        for hour in (rng.uniform(9, 21) for _ in range(per_day)):
            wait = round(
                ground_truth_wait(hour, date)
                * rng.gauss(0.5 if wait_type == "ACTUAL" else 1, 0.06)
            )
            sold_out = wait_type == "PRIORITY" and hour > rng.gauss(18, 0.5)
            rows.append(
                (
                    code,
                    _park_local_datetime(code[:2], date, hour).isoformat(),
                    8888 if sold_out else wait,
                    wait_type,
                )
            )
    return rows


def _generate_facts(rng: random.Random) -> list[tuple]:
    observed_dates = _date_range("2025-05-01", "2025-10-27", 3) + _date_range(
        "2025-10-28", "2025-11-11"
    )
    return [
        *_generate_readings(rng, "AA1", "POSTED", observed_dates, 30),
        *_generate_readings(rng, "AA1", "ACTUAL", observed_dates, 8),
        *_generate_readings(rng, "BB1", "POSTED", observed_dates, 12),
        *_generate_readings(rng, "BB2", "PRIORITY", observed_dates, 14),
        *_generate_readings(rng, "CC1", "POSTED", observed_dates[-12:], 11),
        *_generate_readings(
            rng, "AA2", "POSTED", _date_range("2024-06-01", "2025-07-01", 30), 12
        ),
        *_generate_readings(rng, "AA3", "POSTED", observed_dates[-5:], 6),
        *EDGE_CASE_READINGS,
        *[EDGE_CASE_READINGS[0]] * 200,
    ]


def _generate_arrivals(rng: random.Random, facts: list[tuple]) -> list[tuple]:
    recent_dates = _date_range("2025-10-31", "2025-11-11")
    readings = [
        *_generate_readings(
            rng, "AA1", "POSTED", [day("2024-11-20"), *recent_dates], 10
        ),
        *_generate_readings(rng, "BB2", "PRIORITY", recent_dates, 14),
        *rng.sample(facts, 40),
        *EDGE_CASE_READINGS * 2,
        ("AA1", "2025-11-10T09:00:00-08:00", 20, "POSTED"),
        ("AA2", "2025-11-11T12:00:00-05:00", 30, "POSTED"),
        ("BB7", "2025-01-01T12:00:00-08:00", 30, "POSTED"),
        # Readings spaced exactly at the gap threshold, then just over it.
        *[
            ("BB2", f"2025-10-01T{time}Z", 8888, "PRIORITY")
            for time in ["23:30:00", "22:30:00", "21:29:59.999"]
        ],
    ]
    rng.shuffle(readings)
    delivery_times = [
        instant("2025-11-11T00:00:00Z") + dt.timedelta(hours=i % 5)
        for i in range(len(readings))
    ]
    return [
        (*row, f"delivery_{delivered_at.hour}.csv", delivered_at)
        for row, delivered_at in zip(readings, delivery_times)
    ]


def _make_hours_row(
    park: str, date: dt.date, opening_hour: float, closing_hour: float, extra: int = 0
) -> tuple:
    times = (
        _park_local_datetime(park.upper(), date, hours).isoformat()
        for hours in (
            opening_hour,
            opening_hour - extra,
            closing_hour,
            closing_hour + extra,
        )
    )
    return date, park, *times, extra, extra


def _generate_park_hours() -> list[tuple]:
    regular_rows = [
        _make_hours_row(
            park,
            date,
            9,
            22 if date.weekday() >= 5 else 21,
            extra=int(date.weekday() == 2),
        )
        for park in ("AA", "BB")
        for date in _date_range("2024-09-01", "2025-11-20")
        if date.day % 9
    ]
    edge_cases = [
        _make_hours_row("AA", day("2004-06-01"), 10, 20),
        # Donor days whose late closing time falls in the DST gap or overlap when imputed to later years.
        _make_hours_row("AA", day("2023-03-11"), 8.5, 25.5, extra=1),
        _make_hours_row("AA", day("2020-03-14"), 8.5, 26.5),
        _make_hours_row("bb", day("2020-03-14"), 8.5, 26.5),
        _make_hours_row("AA", day("2025-10-25"), 9 + 30 / 3600, 25.5),
        # A revision, an early opening, an afternoon close and an after-midnight close dated on the opening day.
        _make_hours_row("AA", day("2025-11-10"), 10, 20),
        _make_hours_row("AA", day("2025-11-13"), 7, 22),
        _make_hours_row("BB", day("2025-11-13"), 9, 16),
        _make_hours_row("BB", day("2025-11-11"), 9, 1),
        (
            day("2025-11-10"),
            "AA",
            "9am",
            *_make_hours_row("AA", day("2025-11-10"), 9, 21)[3:],
        ),
        (None, *regular_rows[0][1:]),
        (regular_rows[0][0], "ZZ", *regular_rows[0][2:]),
        (*regular_rows[1][:-1], None),
    ]
    return [(row_no, *row) for row_no, row in enumerate(regular_rows + edge_cases, 1)]


def _generate_slots(
    code: str, wait_type: str, start_date: str, end_date: str
) -> list[tuple]:
    """Return one row per 15-minute slot with its key columns and a wait derived from the ground truth."""
    park, rows = code[:2], []
    for date in _date_range(start_date, end_date):
        start, end = (
            _park_local_datetime(park, date, hours).astimezone(dt.UTC)
            for hours in (6, 27)
        )
        for n in range((end - start) // dt.timedelta(minutes=15) + 1):
            slot = start + dt.timedelta(minutes=15 * n)
            rows.append(
                (
                    code,
                    date,
                    park,
                    slot,
                    wait_type,
                    ground_truth_wait(6 + n / 4, date) + date.day,
                )
            )
    return rows


def _generate_forecast_log(rng: random.Random) -> list[tuple]:
    series = [
        ("AA1", "POSTED"),
        ("AA1", "ACTUAL"),
        ("BB1", "POSTED"),
        ("BB2", "PRIORITY"),
        ("CC1", "POSTED"),
    ]
    slots = [
        row
        for code, wait_type in series
        for row in _generate_slots(code, wait_type, "2025-10-30", "2025-11-14")
    ]
    slots += _generate_slots(
        "AA2", "POSTED", "2025-11-12", "2025-11-13"
    ) + _generate_slots("AA9", "POSTED", "2025-11-12", "2025-11-12")
    slots += _generate_slots("AA1", "", "2025-11-12", "2025-11-12")
    return [
        (
            *key,
            None if rng.random() < 0.03 else round(wait),
            "earlier",
            day(f"2025-11-{12 if 'BB1' in key else 10}"),
        )
        for *key, wait in slots
        if rng.random() > 0.01 and key[1] != day("2025-11-05")
    ]


def _generate_model_scores(rng: random.Random) -> list[tuple]:
    series = [
        ("AA1", "POSTED"),
        ("AA1", "ACTUAL"),
        ("BB1", "POSTED"),
        ("BB2", "PRIORITY"),
        ("CC1", "ACTUAL"),
    ]
    edge_case_scores = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        2e9,
        -7.0,
        0.0,
        2.5,
        3.5,
        76.0,
        95.1,
        100.0,
    ]
    return [
        (*key, rng.choice(edge_case_scores) if rng.random() < 0.2 else wait, "tonight")
        for code, wait_type in [*series, ("AA3", "posted")]
        for *key, wait in _generate_slots(code, wait_type, "2025-11-13", "2025-11-15")
    ]


def _generate_crowd_calendar() -> list[tuple]:
    base_thresholds = [10.0 * level for level in range(1, 10)]
    versions = [
        ("AA1", "2025-10-27", base_thresholds),
        ("AA1", "2025-11-03", [threshold + 1 for threshold in base_thresholds]),
        ("AA1", "2025-11-12", [threshold + 2 for threshold in base_thresholds]),
        ("AA2", "2025-11-03", base_thresholds),
        ("BB1", "2025-11-03", [999.0] * 9),
        ("CC1", "2025-11-03", [*base_thresholds[:-1], None]),
    ]
    return [
        (
            code,
            date,
            None if date.day == 7 else 5.0 * (date.day % 10),
            day(effective_date),
            *thresholds,
            date.day % 10 or None,
        )
        for code, effective_date, thresholds in versions
        for date in _date_range("2025-11-01", "2025-11-13")
    ]


def _generate_feed_files(facts: list[tuple]) -> list[tuple]:
    existing_fact_line = ",".join(map(str, facts[0]))
    hours_line = ",".join(map(str, _make_hours_row("AA", day("2026-01-05"), 9, 21)))
    hours_header = "date,park," + ",".join(INPUT_SCHEMAS["park_hours"].names[3:])
    contents_by_path = {
        "waits/east/plain.csv": f"{WAIT_HEADER}\n{existing_fact_line}\n\nAA1,2025-11-11T20:00:00Z,,\nAA1,2025-11-11T20:00:00Z,,\n",
        "waits/east/a b+c%20é.csv": (
            f'\ufeff\r\n{WAIT_HEADER.upper()}\r\n"AA1",2019-01-01T00:00:00Z,-5,"A ""B"", C"\r\n'
        ),
        "waits/east/cut.csv": f"{WAIT_HEADER}\r\nAA1,2025-11-11T21:00:00Z,5,POSTED\r",
        "waits/west/bad_lines.csv": (
            "wait_time_type,note,wait_time_minutes,observed_at,entity_code,ENTITY_CODE\n"
            'POSTED,"",7,2025-11-11T22:00:00Z,BB1,other\nPOSTED,x"y,7,2025-11-11T22:00:00Z,BB1,\nPOSTED,,7\n'
            "POSTED,,7.5,2025-11-11T22:00:00Z,BB1,\nPOSTED,,7,noon,BB1,\nPOSTED,,7,2025-11-11T22:00:00Z,,BB1"
        ),
        "waits/west/empty.csv": "",
        "waits/west/blank.csv": "\ufeff\n\r\n",
        "waits/west/header_only.csv": WAIT_HEADER,
        "waits/west/broken_header.csv": f'"{WAIT_HEADER}\n{existing_fact_line}\n',
        "waits/west/upper.CSV": f"{WAIT_HEADER}\nBB1,2025-11-11T23:00:00Z,5,POSTED\n",
        "entities/current_east_entities.csv": (
            "code,name,fastpass_booth,extinct_on,min.height,line_no\n"
            'AA1," Loop, the ",TRUE,2024-02-29,120,x\n,,yes,2023-02-29,,\nAA2,short\n'
        ),
        "entities/current_west_entities.csv": "LAND,Code,crowd_calendar_group,single_rider,\n007,BB1,-2,False,\n",
        "entities/draft_west_entities.csv": "code\nBB9\n",
        "park_hours/aa.csv": f"{hours_header}\n{hours_line}\n{hours_line.replace('2026-01-05,', '20260105,')}\n{hours_line}\n",
        "park_hours/bb.csv": "date,park\n2026-01-05,BB\n",
        "metatable/notes.csv": '\ufeffday,share\r\n2026-01-01,007%\n"unclosed\r',
        "metatable/old/empty.csv": "",
        "loose.csv": "a\n",
    }
    latest_mtime = instant("2025-11-12T07:00:00Z")
    return [
        (path, latest_mtime - dt.timedelta(hours=i // 2), text)
        for i, (path, text) in enumerate(contents_by_path.items())
    ]


def generate_test_dataset() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    facts = _generate_facts(rng)
    free_text_times = [
        "7pm",
        " 12 AM ",
        "12:30pm",
        "930",
        "9.30",
        "19:30:15",
        "13pm",
        "25:00",
        "7",
        "NA",
        "",
        None,
        "7:5",
    ]
    return {
        "parks": [
            ("AA", "east", PARK_TIME_ZONES["AA"]),
            ("BB", "west", PARK_TIME_ZONES["BB"]),
            ("CC", "west", PARK_TIME_ZONES["CC"]),
        ],
        "entities": [
            (1, "AA1", "Loop", "North", False, 1, None, True),
            (2, "aa1", "Loop again", None, True, 0, None, None),
            (3, "AA2", "Swings", None, None, 2, day("2025-07-01"), False),
            (4, "AA3", "Flume", None, False, None, None, False),
            (5, "bb1", "Drop", None, False, 1, None, False),
            (6, "BB2", "Drop return", None, True, 1, None, False),
            (7, "CC1", None, None, False, 1, None, False),
            (8, "CC2", "Shop", None, False, 0, None, False),
            (9, "ZZ1", "Elsewhere", None, False, 1, None, False),
            (10, None, "Nameless", None, None, None, None, None),
        ],
        "wait_facts": facts,
        "wait_arrivals": _generate_arrivals(rng, facts),
        "park_hours": _generate_park_hours(),
        "park_events": [
            (1, "GALA", "Old gala", "west", 0),
            (2, "GALA", "Gala", "EAST", 1),
            (3, "RUN", "Fun run", "west", 2),
            (4, "LOST", "Lost", "north", None),
            (5, None, "Unnamed", "east", 1),
        ],
        "event_days": [
            *[
                (
                    "2025-10-29",
                    "GALA",
                    "2025-10-29T23:00:00Z",
                    "2025-10-30T00:30:00.5-0400",
                )
            ]
            * 2,
            ("20251028", "RUN", "2025-10-28T05:00:00", "2025-02-30T05:00:00"),
            *[("2025-10-31", "RUN", text, text) for text in free_text_times],
            *[
                (date_key, "GALA", None, None)
                for date_key in [
                    "2025-02-29",
                    "00000101",
                    " 20251028",
                    "2025-1-2",
                    "",
                    None,
                ]
            ],
            *[("2025-10-28", code, None, None) for code in ["gala", "LOST", None]],
        ],
        "stored_forecasts": _generate_forecast_log(rng),
        "model_scores": _generate_model_scores(rng),
        "stored_calendar": _generate_crowd_calendar(),
        "feed_files": _generate_feed_files(facts),
    }


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the input schema for ``table_name``."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_test_dataset(folder: Path, **overrides: list[tuple]) -> str:
    """Write all input tables to ``folder``. Keyword arguments override the rows of the named tables."""
    for table_name, rows in (generate_test_dataset() | overrides).items():
        write_table(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)
