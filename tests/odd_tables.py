"""Generate a small dataset covering the edge cases that the table schemas allow.

All data is synthetic, including the deliberately malformed lines.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelpulse.sources.tables import TABLE_SCHEMAS, table_path

_ARROW_TYPES = {
    "timestamp": pa.timestamp("us", "UTC"),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
}
_START = datetime(2023, 5, 20, tzinfo=UTC)
_WINDOW = 30 * 86_400
_MOVIES = [*range(2, 14), 0, -7, 2**62, 404, None]
_USERS = [
    *(f"u{number}" for number in range(25)),
    "",
    " u1",
    "U1",
    "gość",
    "🎬",
    "￮",
    None,
]
_RATING_VALUES = [1, 2, 3, 4, 5] * 8 + [None, None, 0, -1, 55]

_MALFORMED_LINES = [
    "",
    "   ",
    ",,,",
    "date,movie,user,rating",
    "2023-06-01",
    "2023-06-01,3",
    "2023-06-01,3,,",
    "2023-06-01, 3 ,\tu1 ,\t+4 ",
    "2023-06-01,003,u1,4,tv,extra",
    "2023-06-01,3,u1,4.0",
    "2023-06-01,3,u1,2147483648",
    "2023-06-02,4,u1,2147483647",
    "2023-06-02,4,u2,2147483646",
    "2023-06-01,9223372036854775808,u1,4",
    "2023-06-01,٣,u1,٤",
    "2023-6-1,3,u1,4",
    "2023-02-30,3,u1,4",
    " 2023-06-01,3,u1,4",
    "2023-06-01 10:00:00,3,u1,4",
    '"2023-06-01","3","u1","4"',
    "2023-06-01;3;u1;4",
    "2023-06-01,3,u\r1,4",
]

_CATALOG_LINES = [
    "1,2001,Hot",
    "1,2001,Hot",
    '2,1999,"Beta, Part Two"',
    "3,NULL,Gamma, The Return",
    '4,19??,"The \\"Fourth\\""',
    "5,2005,",
    "6,2006",
    ' 07, 2007, Spaced "out"  ',
    "8,1988,🎬",
    "8,1987,￮",
    '9,2009,""',
    f"10,2010,{'ö' * 129}",
    "x11,2011,No id",
    "#12,2012,No comment",
    "404,2024,Newly listed",
    "",
    " \t",
]

_STORED_MOVIES = [
    (1, 2001, "Hot"),
    (1, 1995, "Hot again"),
    (2, 1999, "Beta, Part Two"),
    (3, None, 'Two\nlines, "quoted"'),
    (4, -5, "  padded  "),
    (5, 2005, None),
    (6, None, None),
    (6, 2006, ""),
    (8, 1988, "🎬"),
    (8, 1987, "￮"),
    (9, 2009, "🎬" * 128),
    (10, 2010, "ö" * 40_000),
    (11, 2011, "Hot"),
    (99, 1999, "Only null ratings"),
    (100, 2000, "Never rated"),
    (-7, 1970, "Negative"),
    (2**62, 2020, "Huge"),
    (None, 2000, "No id"),
]

_ALERT_LINES = [
    "2022-01-31 00:00:00,2022-02-01 00:00:00,Alpha,2,4.0",
    "2022-01-31 00:00:00,2022-02-01 00:00:00,Alpha,2,4.0",
    "2022-01-02 00:00:00,2022-02-28 23:59:59,Alpha,070,3.3333333333333335",
    '2022-03-12 00:00:00,2022-03-13 02:30:00, A, "B",7,1.5 ,3,2.5',
    "2022-03-12 00:00:00,2022-03-13 00:00:00,,999999999999999999,2.5",
    "2022-03-12 00:00:00,2022-03-13 00:00:00,Two\nlines,3,2.5",
    "2022-03-12 00:00:00,2022-03-13 00:00:00,Alpha,1000000000000000000,2.5",
    "2022-03-12 00:00:00,2022-03-13 00:00:00,Alpha,3,2.5\n",
    "2022-03-12 00:00:00,2022-03-13 00:00:00,Alpha,3,2",
    "2022-03-12 00:00:00,2022-03-13 00:00:00,3,2.5",
    "2022-02-30 00:00:00,2022-03-13 00:00:00,Alpha,3,2.5",
    "2022-03-12 24:00:00,2022-03-13 00:00:00,Alpha,3,2.5",
    "2022-03-12 00:00:00,2022-03-12 23:59:60,Alpha,3,2.5",
    "2022-03-12,2022-03-13,Alpha,3,2.5",
    "",
    None,
]


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        columns = dict(column.split() for column in schema.split(","))
        arrow_schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path) -> str:
    """Write deterministic edge-case data for all tables and return the directory."""
    rng = random.Random(7)
    feed_lines = [
        _format_line(*event) for event in _generate_events(rng)
    ] + _MALFORMED_LINES * 2
    # The latest event has no movie ID but still determines which windows close.
    feed_lines.append("2023-12-27,,u1,3")
    files = {
        "b.csv": [
            "\N{BYTE ORDER MARK}date",
            *feed_lines[:300],
            "2023-06-03,3,never sent,1",
        ],
        "a.csv": ["", *feed_lines[280:]],
        "_only a header+%.gz": ["date,movie,user,rating"],
        "ü/no header.txt": _MALFORMED_LINES[::-1],
    }
    first_window = int(_START.timestamp()) // _WINDOW * _WINDOW
    return write_tables(
        output_dir,
        ratings=_generate_archive(rng),
        rating_records=_generate_records(rng, [None, *feed_lines, *feed_lines[:40]]),
        rating_lines=[
            (name, 5 + 2 * index, line)
            for name, lines in files.items()
            for index, line in reversed(list(enumerate(lines)))
        ],
        movies=_STORED_MOVIES,
        movie_lines=list(enumerate(_CATALOG_LINES)),
        movie_ratings=[
            (
                first_window + step * _WINDOW,
                movie,
                rng.choice(["Hot", " Old, title"]),
                *measures,
            )
            for step in (-9, -3, -2, -1, 0, 1, 3)
            for movie in ("1", "2", "02", "9", "10", "-7", "tt5", "", "9" * 32)
            for measures in [
                rng.choice([(0, 0, 0), (3, 10, 2), (2**31 - 1, 2**31 - 1, 5)])
            ]
        ]
        + [(first_window + 86_400, "1", "Off the grid", 1, 1, 1)],
        alert_records=_generate_records(rng, _ALERT_LINES),
        club_ratings=_generate_archive(rng),
    )


def _generate_events(rng: random.Random) -> list[tuple]:
    """Generate roughly time-ordered ratings with movie and user skew, bursts and late arrivals."""
    events = []
    for _ in range(1500):
        event_time = _START + timedelta(
            days=rng.randrange(200), seconds=rng.choice([0, 0, 86_399])
        )
        user = "bot" if rng.random() < 0.3 else rng.choice(_USERS)
        is_hot_key = rng.random() < 0.4
        movie, stars = (
            (1, [3, 4, 5, 5, None])
            if is_hot_key
            else (rng.choice(_MOVIES), _RATING_VALUES)
        )
        events.append((event_time, movie, user, rng.choice(stars)))
    for day, movie, stars in (
        (30, 2, 1),
        (70, 3, 2),
        (71, 404, 1),
        (110, 5, 5),
        (150, 3, 5),
    ):
        burst_users = [f"crowd{day // 40 * 20 + i}" for i in range(24)]
        events += [
            (_START + timedelta(days=day), movie, user, stars) for user in burst_users
        ]
    events += [(_START + timedelta(days=50), 8, "copier", 1)] * 30
    events += [(_START + timedelta(days=100), 99, "u1", None)] * 25
    delays = [timedelta(days=days) for days in [0] * 8 + [1, 50]]
    return sorted(events, key=lambda event: event[0] + rng.choice(delays))


def _generate_archive(rng: random.Random) -> list[tuple]:
    events = _generate_events(rng)
    rows = [
        (*event, (-2, 4, 10)[3 * index // len(events)])
        for index, event in enumerate(events)
    ]
    burst_outlier = [(_START + timedelta(days=110), 5, "u1", -100, 11)]
    boundary_rows = [(_START, 11, "u2", 2**31 - 1, -2)] * 2 + [
        (_START, 9, "u2", -(2**31), -2)
    ] * 2
    latest_with_null_movie = [(_START + timedelta(days=221), None, None, 3, 11)]
    null_timestamp_batch = [(None, 3, "u1", 4, -5), (None, None, "user", None, -5)]
    return (
        rows
        + burst_outlier
        + boundary_rows
        + latest_with_null_movie
        + null_timestamp_batch
    )


def _format_line(event_time: datetime, *fields: object) -> str:
    return ",".join(
        "" if field is None else str(field) for field in (event_time.date(), *fields)
    )


def _generate_records(rng: random.Random, values: list[str | None]) -> list[tuple]:
    offsets, records = {0: -3, 5: 65_500}, []
    for index, value in enumerate(values):
        partition = rng.choice([0, 5, 5])
        offsets[partition] += rng.choice([1] * 40 + [2, 9, 200_000])
        appended_at = _START + timedelta(days=205 * index / len(values))
        payload = None if value is None else value.encode()
        records.append((partition, offsets[partition], appended_at, None, payload))
    return records
