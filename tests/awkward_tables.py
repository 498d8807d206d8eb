"""Generate a small edge-case dataset, with each table split across several files.

All data is synthetic, and much of the text is deliberately malformed.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_SIDE_TABLE_COLUMNS = "row_id bigint, country string, district string, crop_year int, "
SCHEMAS = {
    "record_lines": "file_name string, line_no bigint, line_text string, landed_at timestamp",
    "crop_csv_lines": "file_name string, line_no bigint, line_text string",
    "crop_data": "doc_id bigint, country string, crop string, crop_year int, area double,"
    " production double, rainfall double, temperature double, pesticide double, yield double",
    "crop_documents": "document_id bigint, body string",
    "yield_requests": "request_id bigint, requested_at timestamp, country string, crop string,"
    " production double, area double, temperature double",
    "yield_reports": _SIDE_TABLE_COLUMNS
    + "crop string, area double, production double, yield double",
    "rainfall_readings": _SIDE_TABLE_COLUMNS + "average_rain_fall_mm_per_year string",
    "temperature_readings": _SIDE_TABLE_COLUMNS + "avg_temp double, temp_error double",
    "pesticide_use": _SIDE_TABLE_COLUMNS
    + "domain_name string, substance string, unit string, use_value double",
}

NUMERIC_STRINGS = [
    "12",
    "+3.",
    "-.5",
    "1E3",
    " 7 ",
    "0",
    "-0",
    "007",
    "2.50",
    "1e-400",
    "3000000000",
]
NUMERIC_STRINGS += ["9223372036854775807", "9223372036854775808"]
NON_NUMERIC_STRINGS = [
    "",
    " ",
    "..",
    ".",
    "1d",
    "1f",
    "0x1A",
    "1_0",
    "1e",
    "e5",
    "- 1",
    "1 2",
    "+-1",
]
NON_NUMERIC_STRINGS += [
    "1e999",
    "NaN",
    "Infinity",
    "-inf",
    "NA",
    "na",
    "\t5",
    "5\xa0",
    "５",
    "5\x85",
    "5 ",
]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "NA",
    " NA",
    "null",
    "Ava",
    "ava",
    "Ava ",
    "É",
    "É",
    "Ｚ",
    "𠮷",
    "a,b",
]
EDGE_CASE_NAMES += [
    'say "hi"',
    '"',
    '""',
    "back\\slash",
    'end\\"',
    "two\nlines",
    "cr\rlf\r\n",
    "#note",
    "\0",
]

DOCUMENT_BODIES = [
    '{"Country":"Ava","Crop":"Rye","Year":2001,"Area":1,"Production":2.5,"Rainfall":"3",'
    '"Temperature":" -4e1 ","Pesticide":null,"Yield":6.0}',
    ' { "Yield" : 1 , "yield" : 2 , "Crop" : 17 , "Country" : true } ',
    '{"\\u0043ountry":" \\u00c9\\t\\"x\\\\","Plot.No":1,"a b":"1","":0,"s":"s"}',
    '{"Yield":1,"Year":1,"Yield":"two","Year":2002,"Area":5,"Area":null}',
    '{"Year":"2001","Area":"1,2","Production":true,"Rainfall":[1],"Yield":{"Yield":1}}',
    '{"Country":["a",{"b":"c"}],"Crop":{"k":1},"Notes":{"Area":3}}',
    '{"Year":2001.0,"Area":1E2,"Irrigated":true,"Checked":null,"Area2":"NaN"}',
    '{"Year":2e3,"Irrigated":false,"Temperature":"Infinity","Mixed":1}',
    '{"Year":2147483648,"Mixed":true,"Plot.No":123456789012345678901234567890}',
    '{"Year":-2147483648,"Country":"","Crop":"null","body":1,"closed":true,"corrupt":"x"}',
    '{"Year":true,"Country":"NA"}',
    '{"Year":[2001],"Crop":1.5}',
    "{}",
    "",
    "null",
    "7",
    '"Country"',
    '[{"Country":"Ava"}]',
    '{"Country":"Ava"',
    '{"Country":"Ava"} and more',
    '{"Country":"Ava"}}',
    '{"Country":"Ava"}]}',
    '{"Country":"Ava"},"Crop":"Rye"',
    '{"Country":"Ava"},{"Crop":"Rye"}',
    '{"Country":"Ava"}{"Crop":"Rye"}',
    '{"Crop":"Rye","Country":"bad \\q escape"}',
    "{'Country':'Ava'}",
    '{"Country":"Ava","Area":01}',
]

_START_TIME = datetime(2024, 1, 1, 23, 59, 59, 999_999, tzinfo=UTC)


def write_tables(data_dir: Path, empty: bool = False) -> str:
    for name, rows in make_tables().items():
        for part in range(3):
            write_part(data_dir, name, [] if empty else rows[part::3], part)
    return str(data_dir)


def write_part(data_dir: Path, name: str, rows: list[tuple], part: int = 0) -> None:
    """Write one Parquet part file for the table `name` in `data_dir`."""
    columns = [column_ddl.split() for column_ddl in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in columns]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")


def make_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    choice = rng.choice

    def make_side_table(*generators) -> list[tuple]:
        years = [2001, 2001, 2002, None]
        return [
            (
                row_id,
                _random_name(rng),
                _random_name(rng),
                choice(years),
                *(generate() for generate in generators),
            )
            for row_id in _ids(rng, 400)
        ]

    def make_measure() -> float | None:
        return _random_measure(rng)

    def make_name() -> str | None:
        return _random_name(rng)

    return {
        "record_lines": _make_record_lines(rng),
        "crop_csv_lines": _make_csv_lines(rng),
        "crop_data": _make_crop_data(rng),
        "crop_documents": list(
            zip(_ids(rng, 2 * len(DOCUMENT_BODIES)), DOCUMENT_BODIES * 2)
        ),
        "yield_requests": _make_requests(rng),
        "yield_reports": make_side_table(
            make_name, make_measure, make_measure, lambda: choice([1e-300, 0.1, 2e22])
        ),
        "rainfall_readings": make_side_table(
            lambda: choice([None, *NUMERIC_STRINGS[:10], *NON_NUMERIC_STRINGS, "5\n"])
        ),
        "temperature_readings": make_side_table(
            lambda: choice([None, make_measure()]), lambda: None
        ),
        "pesticide_use": make_side_table(
            make_name,
            make_name,
            lambda: choice(["tonnes", "tonnes", "kg", "Tonnes", "kg ", "", None]),
            lambda: choice([make_measure(), make_measure(), 2.7, -2.7, 5e9]),
        ),
    }


def _ids(rng: random.Random, n: int) -> list[int]:
    return [2**40, *rng.sample(range(-50, 20 * n), n - 1)]


def _random_name(rng: random.Random) -> str | None:
    return rng.choice(["Ava", "Bel", rng.choice(EDGE_CASE_NAMES)])


def _random_measure(rng: random.Random) -> float | None:
    if rng.random() < 0.12:
        return rng.choice([None, NAN, 0.0, -0.0, -1.0, 5.0, 5.0, 400.0])
    return rng.lognormvariate(1.5, 0.7)


def _make_record_lines(rng: random.Random) -> list[tuple]:
    def add_padding(text: str) -> str:
        padding = ["", "", "", "", "", " ", "\t", "\x1f ", "\0", "\xa0"]
        return rng.choice(padding) + text + rng.choice(padding)

    def make_line() -> str:
        key_fields = [
            rng.choice(["A", "A B", "a", "New State", "", "Ｚ", "𠮷"]),
            rng.choice(["d", "d", '"d"', ""]),
            rng.choice(["2001", "2001", "0999", "2003-04", "２００１", "99"]),
            "Rye",
        ]
        measures = [
            rng.choice(["1", "1.0", "", *NUMERIC_STRINGS[:5], *NON_NUMERIC_STRINGS[:6]])
            for _ in range(5)
        ]
        text = ",".join(map(add_padding, key_fields + measures))
        edge_cases = [
            "",
            ",,,,,,,,,,",
            " ",
            "a;b",
            text + ",,",
            text + ",x",
            text + ", ",
            text[:12],
        ]
        return rng.choice(
            [text, text, "A,d,2001,Rye,1,2,3,4,5", rng.choice(edge_cases)]
        )

    first_lines = [
        "State,D,Y,C,A,P,R,T,X",
        "state,D,Y,C,A,P,R,T,X",
        "State",
        "",
        make_line(),
        None,
    ]
    file_names = ["b.csv", "a.csv", "Ｚ.csv", "𠮷.csv", "_c d.csv", "e/f.csv"]
    return [
        (
            file_name,
            2 * line_no,
            text,
            _START_TIME + timedelta(hours=100 * (file_no // 2)),
        )
        for file_no, (file_name, first_line) in enumerate(zip(file_names, first_lines))
        for line_no, text in enumerate(
            [first_line, first_lines[0], *(make_line() for _ in range(120))]
        )
        if text is not None
    ]


def _make_csv_lines(rng: random.Random) -> list[tuple]:
    single_line_names = [
        name for name in EDGE_CASE_NAMES if name is not None and "\n" not in name
    ]

    def make_field(default: str, edge_cases: list[str]) -> str:
        text = rng.choice(edge_cases) if rng.random() < 0.15 else default
        return '"' + text.replace('"', '""') + '"' if rng.random() < 0.3 else text

    def make_line() -> str:
        names = [make_field(default, single_line_names) for default in ("Ava", "Rye")]
        numeric_defaults = ["2001", *(f"{rng.uniform(1, 9):.2f}" for _ in range(6))]
        fields = names + [
            make_field(text, NUMERIC_STRINGS * 3 + NON_NUMERIC_STRINGS)
            for text in numeric_defaults
        ]
        text = ",".join(fields)
        truncated = ",".join(fields[: rng.randrange(1, 9)])
        edge_cases = [
            "",
            " ",
            '""',
            ",",
            truncated,
            text + ",",
            text + '"',
            '"a"b,c',
            ' "a",b',
            'a"b,c',
        ]
        return rng.choice([text, text, text, rng.choice(edge_cases)])

    first_lines = ["Country,Crop,Year", "Ava,Rye,2001,1,2,3,4,5,6", "", None]
    return [
        (f"{file_no}.csv", line_no, text)
        for file_no, first_line in enumerate(first_lines)
        for line_no, text in enumerate(
            [first_line, *first_lines[:2], *(make_line() for _ in range(200))]
        )
        if text is not None
    ]


def _make_crop_data(rng: random.Random) -> list[tuple]:
    rows = [
        (_random_name(rng), _random_name(rng), rng.choice([2001, 2002, 2003, None]))
        + tuple(_random_measure(rng) for _ in range(6))
        for _ in range(900)
    ]
    # Cover tied labels that sort differently in UTF-8 and UTF-16, and a constant yield and feature.
    rows += [
        (f"{label}!", f"{label}!", 1990, 1.0, 2.0, 3.0, 4.0, 5.0, 0.1)
        for label in "𠮷Ｚ" * 20
    ]
    rows += [
        ("Bel", "Flat", 2001, 0.1, _random_measure(rng), 3.0, 4.0, 5.0, n / 7)
        for n in range(30)
    ]
    rows += [("Bel", "Lone", 2001, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0)]
    return [(doc_id, *row) for doc_id, row in zip(_ids(rng, len(rows)), rows)]


def _make_requests(rng: random.Random) -> list[tuple]:
    def make_label() -> str | None:
        return rng.choice(
            [_random_name(rng), _random_name(rng), _random_name(rng), "Never seen"]
        )

    def make_measure() -> float | None:
        return float("inf") if rng.random() < 0.02 else _random_measure(rng)

    timestamps = [
        None,
        *(
            _START_TIME + timedelta(days=d, microseconds=m)
            for d in (0, 30)
            for m in (0, 1)
        ),
    ]
    rows = [
        (
            request_id,
            rng.choice(timestamps),
            make_label(),
            make_label(),
            make_measure(),
            make_measure(),
            make_measure(),
        )
        for request_id in _ids(rng, 200)
    ]
    hot_key_row = (10**6, _START_TIME, "Ava", "Ava", 1.0, 2.0, 3.0)
    return rows + rng.choices(rows, k=60) + [hot_key_row] * 130
