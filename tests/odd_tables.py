"""Copy a data directory and add edge-case rows. All added rows are synthetic test data."""

from __future__ import annotations

import random
from datetime import date, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_NUMBERS = [
    None,
    "",
    " ",
    "-",
    "0",
    "-0.5",
    ".25",
    "7.",
    "2.5 days",
    "3-5 DAYS",
    "1,200",
    "1e3",
    "８ days",
    "12\xa0days",
    "approx. 9 años",
    "28.75",
    "29",
    "85",
    "1999",
    "5'11\"",
    "4\nweeks",
    " 21 ",
    "a-8b",
]
_LABELS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "total",
    "Keeper",
    "keeper ",
    "Ankle sprain",
    "ÉLAN",
    "ｚ",
    "😀",
    'a "b", c',
    "x=y",
    "back\\slash",
    "two\r\nlines",
    "cr\ronly",
    "TURF toe",
    "\ttab",
]
_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2021, 3, 14, 2, 30),
    datetime(2022, 3, 14, 2, 30),
    datetime(2022, 3, 14, 2, 30, 0, 1),
    datetime(2024, 12, 29, 23, 59, 59),
]
_FLOATS = [None, nan, inf, -inf, 0.0, -1.5, 1e6]

_CSV_BODIES = [
    None,
    "",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
    "\r\n\n",
    "Days,Player Age",
    "Days,days \n1,2\n",
    "Days,days \n1,2\n",
    '\n\n"Player\tAge","DAYS",Record ID,Notes\r\n"NA","",x1,"a\r\nb"\r\n\r\n'
    '3 years,4,-7,""""\n,,,\n \n',
    'Record ID,"Player\nAge",Days,Injury,\n1.5,20,"1,5 days", padded ,\n2,,2,"\\",\n3,4\n',
]
_JSON_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "17",
    '"text"',
    "[]",
    "{}",
    '{"player_age": 1} x',
    "{}{}",
    "{}]",
    '{"player_age": 2.5e1, "injury": 7}',
    '{"player_age": true, "injury": ["Ankle sprain"]}',
    '{"player_age": {"years": 3}}',
    '{"player_age": "[26]"}',
    '{"Player_Age": 30}',
    ' {"player_age": 1999, "injury": "Ankle\\u0020sprain"} ',
    '{"player_age": -4}',
]

# Table name -> (key column, whether duplicate rows are allowed, edge-case values by column).
_EDGE_CASES_BY_TABLE = {
    "injury_records": (
        "record_id",
        True,
        {
            **dict.fromkeys(["player_age", "days", "weight", "height"], _NUMBERS),
            **dict.fromkeys(
                ["player_name", "club", "player_position", "injury", "notes"], _LABELS
            ),
            **dict.fromkeys(["league", "season"], [None, "", "total"]),
            "player_id": [None, -1, 1],
            "injured_on": [
                None,
                date(2016, 2, 29),
                date(2020, 1, 31),
                date(2026, 1, 1),
            ],
            "reported_at": _TIMESTAMPS,
            "minutes_played": _FLOATS,
        },
    ),
    "injury_revisions": (
        "revision_id",
        True,
        {
            "record_id": [-5, -1, 1000, 1001, 1002, 99_999_999],
            "revised_at": _TIMESTAMPS,
            "withdrawn": [True, False],
            "days": _NUMBERS,
            "injury": _LABELS,
        },
    ),
    "open_cases": (
        "case_id",
        False,
        {
            **dict.fromkeys(["club", "player_position", "injury"], _LABELS),
            "player_age": [None, -3, 0, 25, 2001],
            "weight": _NUMBERS,
            "minutes_played": _FLOATS,
        },
    ),
    "screenings": (
        "screening_id",
        True,
        {
            **dict.fromkeys(["mass_change", "jump_cm", "recovery_hours"], _FLOATS),
            "station": _LABELS,
            "sore_areas": [None, [], [None], ["knee", None]],
            "protocol_no": [None],
        },
    ),
    "dose_log": (
        "dose_id",
        False,
        {
            **dict.fromkeys(
                ["amount", "body_mass", "course"], [*_NUMBERS, "1.250,5 mg", ",5"]
            ),
            "decimal_mark": [None, "", ",", ".", ";"],
            "lab_value": _FLOATS,
        },
    ),
    "score_requests": ("request_id", True, {"payload": _JSON_PAYLOADS}),
    "dataset_files": ("file_id", False, {"dataset": ["injuries"], "body": _CSV_BODIES}),
    "events": ("event_id", True, {"value": [*_FLOATS, -0.0], "event_type": _LABELS}),
}
_UNCHANGED_TABLES = ("risk_factors", "model_weights", "lineitem", "orders")


def write_edge_case_tables(
    source_dir: str, target_dir: Path, n_added: int = 120
) -> str:
    """Copy the tables, adding rows that cover every edge-case value, plus some duplicates."""
    rng = random.Random(7)
    for name in (*_EDGE_CASES_BY_TABLE, *_UNCHANGED_TABLES):
        original = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = original.to_pylist()
        if name in _EDGE_CASES_BY_TABLE:
            key_column, allow_duplicates, values_by_column = _EDGE_CASES_BY_TABLE[name]
            new_rows = [
                {**rng.choice(rows), key_column: -i} for i in range(1, n_added + 1)
            ]
            for column, values in values_by_column.items():
                for index, row in enumerate(rng.sample(new_rows, n_added)):
                    row[column] = values[index % len(values)]
            rows += new_rows + (new_rows[:10] * 2 if allow_duplicates else [])
            rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
