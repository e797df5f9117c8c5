"""Edge-case test dataset. All rows, including the corrupted text, are synthetic."""

import json
import random
import zipfile
from datetime import date, timedelta
from pathlib import Path

from streetledger.defaults import STREET_FILE_SUFFIX
from streetledger.schemas import CRIME_COLUMNS
from tests.builders import (
    HEADER,
    utc_datetime,
    make_crime,
    make_entry_path,
    append_to_tables,
    make_street_file,
    make_street_line,
    make_zip,
)

NAN = float("nan")
MONTHS = [f"{2021 + n // 12}-{n % 12 + 1:02}" for n in range(5, 42)]

IDS = [None, "", " \t", " a", "a", "A"]
CATEGORIES = ["burglary", "drugs", "Drugs", "", "-other--theft-", "misuse-of-CCTV"]
FIRST_LOAD = utc_datetime("2024-03-30T23:00:00.000001")

TEXTS = [
    "High Street",
    "HIGH STREET",
    " padded ",
    "",
    "\t",
    'Mill Lane, "Rear"',
    '"',
    '""',
    "O'Neill\\",
    '\\"',
    "two\nlines",
    "two\r\nlines\r",
    "#hash",
    "\x00nul\x00\x1a",
    "\ufeffmark\uffff",
    "Dégât",
    "\U0001f3e0 Row",
    "\uff5e Row",
    "long " * 2000,
]

# Neighbouring points in a town, on both sides of the antimeridian, near a pole and on the equator.
VALID_COORDINATES = [
    *[
        (54.6 + 0.0011 * row, -5.93 + 0.0017 * column)
        for row in range(5)
        for column in range(3)
    ],
    (10.0, 179.9995),
    (10.0004, -179.9996),
    (10.0009, 180.0),
    (89.9995, 10.0),
    (89.9996, -171.0),
    (0.0, 0.0),
    (-0.0007, 0.0004),
]
INVALID_COORDINATES = [
    (None, -5.93),
    (54.6, None),
    (None, None),
    (546.0, -5.93),
    (54.6, 354.07),
]

INVALID_NUMBERS = ["", "west", "NaN", "Infinity", "1e999", "5d", "0x1p3", "."]
BAD_LINES = [
    ",2024-01,F,F,-5.93,54.6,Eight fields,",
    HEADER,
    ',2024-01,F,F,-5.93,54.6,"Open quote,,,Drugs,,',
    *[make_street_line(lng=value) for value in INVALID_NUMBERS],
]
EDGE_CASE_LINES = [
    make_street_line(),
    make_street_line(),
    make_street_line(street='"Mill Lane, ""Rear"""', kind='"Theft, other & unknown"'),
    make_street_line(street='Mid"dle, quo"te', kind="(Dégât léger)"),
    make_street_line(month="", street="", lng=" -5.93\t", lat='"+5.46e1"'),
    make_street_line(month="2024-13", street=" kept "),
    make_street_line(month="2024-1", lng="-.5", lat="546."),
    make_street_line(month="2023-12", kind="Drugs"),
    ",2024-01,F,F,-5.93,54.6,Nine fields,,",
    make_street_line() + ",extra,fields," + "note " * 5000,
]
MESSY_FILE = ["", " \t", "\ufeff" + HEADER, *EDGE_CASE_LINES, "", " ", *BAD_LINES, ""]


def crimes() -> list[dict]:
    """Build skewed crime rows, a third of which share the same ID, point and district."""
    choice = random.Random(1).choice
    rows = []
    for i in range(420):
        month = choice(MONTHS + MONTHS[-14:] + ["2024-01"] * 8)
        is_hot_key = i % 3 == 0
        latitude, longitude = (
            VALID_COORDINATES[1]
            if is_hot_key
            else choice(VALID_COORDINATES + INVALID_COORDINATES)
        )
        rows.append(
            make_crime(
                month,
                persistent_id="hot" if is_hot_key else choice([*IDS, f"p{i % 40}"]),
                api_id=choice([None, 1, 2, 2**63 - 1]),
                category=choice(CATEGORIES),
                category_name=choice(
                    ["Burglary", "Drugs", "", "Dégât léger", "(Other  theft)"]
                ),
                postcode_district=(
                    "QX1" if is_hot_key else choice(["QX1", "qx1", "NI", "NI", ""])
                ),
                street_name=choice([None, *TEXTS]),
                latitude=latitude,
                longitude=longitude,
                outcome_category=choice(
                    [None, "", "Still under review", "No suspect found", "Fine"]
                ),
                outcome_date=choice([None, "2024-02", "2021-01", "2024-2", "soon"]),
                scraped_at=FIRST_LOAD + timedelta(hours=choice(range(0, 99, 3))),
                source_endpoint=choice([None, "/feed", f"bulk-csv-archive/{month}"]),
            )
        )
    return [
        *rows,
        *rows[:20],
        make_crime(
            crime_month="unknown", crime_date=date(1970, 1, 1), outcome_date="2024-01"
        ),
        *[
            make_crime(crime_date=date(y, 6, day))
            for y in (2022, 2023, 2024)
            for day in (14, 15, 16)
        ],
        make_crime(
            "2019-05",
            postcode_district="OLD",
            source_endpoint="bulk-csv-archive/2024-01",
        ),
        make_crime(latitude=-5.93, longitude=54.6),
        make_crime(longitude=5.93),
        make_crime(longitude=-59.3),
        make_crime(latitude=546.0),
        make_crime(source_endpoint="bulk-csv-archive/"),
        make_crime(source_endpoint="bulk-csv-archive/z/*%é="),
    ]


def postcodes() -> list[tuple]:
    return [
        ("QX1 1AA", 54.6, -5.93),
        ("qx11aa", 10.0, 10.0),
        ("QX1  1AA", None, None),
        *[(f"QX1 2A{letter}", 54.6021, -5.9283) for letter in "ABCDEF"],
        ("QX2 1AA", 54.607, -5.925),
        ("QX2 1AB", 54.617, -5.925),
        ("DL1 1AA", 10.0002, -179.9999),
        ("NP1 1AA", 89.9999, 100.0),
        ("EQ", 0.0001, -0.0002),
        (" LEAD", 30.0, 30.0),
        ("BAD 1", 99.0, 0.0),
        ("BAD 2", NAN, 0.0),
        ("BAD 3", 54.6, None),
    ]


def search_requests() -> list[tuple]:
    choice = random.Random(2).choice
    known_postcodes = [
        " qx1 1aa\t",
        "QX11AA",
        "QX1 1AA",
        "qx1 2ab",
        "DL1 1AA",
        "np11aa",
        "eq",
        "LEAD",
    ]
    invalid_postcodes = [None, "", " ", "QX1-1AA", "QX1 1AA", "BAD 1"]
    rows = [
        (
            request_id,
            utc_datetime(
                choice(
                    [
                        "2024-03-31T23:59:59",
                        "2024-04-01",
                        "2024-06-01T23:00",
                        "2024-06-15T13:00",
                    ]
                )
            ),
            choice(["summary", "summary", "hotspots", "Summary"]),
            choice(known_postcodes + known_postcodes + invalid_postcodes),
            choice([None, None, 0, -50, 130, 5000, 20_000, 7_000_000, 2**31 - 1]),
            choice([None, 0, -1, 1, 3, 24, 720]),
        )
        for request_id in range(160)
    ]
    return rows + rows[:25]


def scrape_runs() -> list[tuple]:
    choice = random.Random(3).choice
    rows = []
    for i in range(150):
        started_at = utc_datetime("2024-06-01") + timedelta(
            seconds=choice(range(0, 400, 10))
        )
        duration_s = choice(
            [None, -5, 0, 0.000001, 0.5, 10, 10, 20, 35.25, 86_400 * 400]
        )
        rows.append(
            (
                f"run-{choice('abc')}{i}",
                choice(["2024-01", "2024-01", "2024-02", "2023-09", "2024-05", "bad"]),
                choice(["ALL_BT", "ALL_BT", "QX1", "qx1", ""]),
                started_at,
                (
                    None
                    if duration_s is None
                    else started_at + timedelta(seconds=duration_s)
                ),
                choice(["SUCCESS", "FAILED", "FAILED", "FAILED", "RUNNING", "success"]),
                7,
                choice([0, 1, 2**31 - 1]),
                None,
            )
        )
    return [
        *rows,
        (
            "never",
            "2020-01",
            "DOWN",
            utc_datetime("2024-01-01"),
            None,
            "FAILED",
            0,
            0,
            "a\nb",
        ),
    ]


def archive_lines() -> list[tuple]:
    old = "2024-04-15"
    new = "2024-05-15"
    newest = "2024-06-15T02:00:00.000001"
    files = [
        *[
            (1, old, make_entry_path(month), [HEADER, make_street_line(month)])
            for month in MONTHS[:-1]
        ],
        (
            2,
            new,
            make_entry_path("2024-01"),
            [HEADER, make_street_line(), make_street_line(kind="Robbery")],
        ),
        (3, newest, make_entry_path("2024-01"), MESSY_FILE),
        (
            4,
            newest,
            f"2023-02/2024-01{STREET_FILE_SUFFIX}",
            [make_street_line(), make_street_line()],
        ),
        (4, newest, f"2024-02{STREET_FILE_SUFFIX}", [HEADER]),
        (4, newest, make_entry_path("2024-03"), [" "]),
        (4, newest, make_entry_path("2024-04"), [HEADER, *BAD_LINES]),
        (
            4,
            newest,
            make_entry_path("late & 100% *é+"),
            [HEADER, make_street_line(month="")],
        ),
        (4, newest, STREET_FILE_SUFFIX, [HEADER, make_street_line(month="")]),
        (
            4,
            newest,
            "2025-01/2025-01-elsewhere-street.csv",
            [HEADER, make_street_line()],
        ),
        (4, newest, make_entry_path("2025-02").upper(), [HEADER, make_street_line()]),
    ]
    rows = [row for file in files for row in make_street_file(*file)]
    random.Random(4).shuffle(rows)
    return rows


def archive_zips() -> list[tuple]:
    single_row_csv = f"{HEADER}\n{make_street_line('2024-05')}"
    readable_entries = {
        "2024-01/": "",
        make_entry_path("2024-01"): "\r\n".join(MESSY_FILE),
        make_entry_path(
            "2024-05"
        ): f"{HEADER}\r{make_street_line(street='Dégât')}\r".encode("latin-1"),
        f"2024-02{STREET_FILE_SUFFIX}": HEADER,
        make_entry_path("2024-03"): "",
        "2025-01/2025-01-elsewhere-street.csv": single_row_csv,
    }
    uncompressed_zip = make_zip(
        {make_entry_path("2025-03"): single_row_csv, "notes.txt": "intact"},
        zipfile.ZIP_STORED,
    )
    contents = [
        make_zip(readable_entries),
        make_zip(
            {
                make_entry_path("2024-05"): single_row_csv
                + "\x0b\x85\u2028 is no line end"
            }
        ),
        uncompressed_zip.replace(b"intact", b"broken"),
        make_zip({make_entry_path("2025-04"): single_row_csv})[:-30],
        make_zip({}),
        b"",
        b"<html>Busy</html>",
        None,
    ]
    older_zip = make_zip(
        {make_entry_path(m): f"{HEADER}\n{make_street_line(m)}\n" for m in MONTHS[:-1]}
    )
    newer_rows = [
        (zip_id, utc_datetime("2024-06-15"), content)
        for zip_id, content in enumerate(contents, 1)
    ]
    return [(0, utc_datetime("2024-05-15"), older_zip), *newer_rows]


def api_responses() -> list[tuple]:
    def make_incident(persistent_id, api_id, **overrides) -> dict:
        location = {
            "latitude": " 54.6\t",
            "longitude": "-5.93",
            "street": {"id": 2**62, "name": " "},
        }
        defaults = {
            "category": "-misuse--of-CCTV",
            "month": "2024-01",
            "location": location,
        }
        return defaults | {"persistent_id": persistent_id, "id": api_id} | overrides

    incidents = [
        make_incident("hot", 5, outcome_status={"category": "Fine", "date": "2024-02"}),
        make_incident("hot", 6, month="2022-08"),
        make_incident(
            "new", 1, unknown={"month": "1999-01", "deep": [1, {"id": None}]}
        ),
        make_incident("new", 1),
        make_incident(
            "p7",
            None,
            month="2024-1",
            location={"latitude": "n/a", "longitude": "1e999"},
        ),
        make_incident(" ", 2, location=None, category="dégât-léger"),
        make_incident(None, 3, category=None, month=None),
        {},
    ]
    valid_body = json.dumps(incidents)
    bodies = [
        *(valid_body, valid_body, json.dumps(incidents[:3], indent=2)),
        *(None, "", " \n\x01", "null", " [ ] "),
        *(
            valid_body[:-1],
            valid_body[:200],
            valid_body + "]",
            valid_body + " x",
            valid_body + valid_body,
        ),
        *("{}", "[1]", "[null]", "[{}, []]", "[{'id': 1}]", '"[]"', "[],[]"),
    ]
    responses = [(200, body) for body in bodies] + [
        (status, valid_body) for status in (404, 500, None)
    ]
    timestamps = ["2024-03-01", "2024-06-01", "2024-06-01"]
    return [
        (
            n,
            utc_datetime(timestamps[n % 3]),
            f"QX{n % 2 + 1}",
            "/feed" if n else None,
            status,
            body,
        )
        for n, (status, body) in enumerate(responses)
    ]


def month_catalogues() -> list[tuple]:
    responses = [
        (200, '[{"date": "2024-02", "stop-and-search": ["a"]}, {"date": "2024-02"}]'),
        (
            200,
            '[{"date": "soon", "other": 1}, {"date": null}, {}, {"date": "2024-01"}]',
        ),
        (200, '[{"date": "2030-01"}, {"date": "2030-0'),
        (200, '{"date": "2030-02"}'),
        (200, "[]"),
        (200, "[{}]"),
        (200, None),
        (503, '[{"date": "2030-03"}]'),
        (None, '[{"date": "2030-04"}]'),
    ]
    base_time = utc_datetime("2024-01-31T23:30")
    return [
        (n, base_time + timedelta(days=30 * (n % 4)), *response)
        for n, response in enumerate(responses)
    ]


def postcode_lookups() -> list[tuple]:
    def make_response(latitude, longitude) -> tuple:
        return 200, json.dumps(
            {"result": {"latitude": latitude, "longitude": longitude, "x": []}}
        )

    lookups = [
        ("qx1 1aa", "2024-01-01", *make_response(54.6, -5.93)),
        ("QX11AA", "2024-01-02", 500, None),
        ("qx2 1aa", "2024-01-01", *make_response(1, 2)),
        ("QX2 1AA ", "2024-01-01", *make_response(3, 4)),
        ("qx21ab", "2024-01-01", *make_response(1, 2)),
        ("qx21ab", "2024-01-02", 404, None),
        ("eq", "2024-01-01", 404, "gone"),
        ("eq", "2024-01-02", *make_response(-90, 180)),
        ("BAD 3", "2024-01-01", *make_response(54.6, 0)),
        ("NEW 1", "2024-01-01", *make_response(0, 0)),
        ("NEW 1", "2024-01-02", *make_response(None, 0)),
        ("NEW 2", "2024-01-01", *make_response(90.1, 0)),
        ("NEW 3", "2024-01-01", *make_response("54.6", 0)),
        ("NEW 4", "2024-01-01", 200, make_response(1, 1)[1][:-1]),
        ("NEW 5", "2024-01-01", 200, make_response(1, 1)[1] + "}"),
        ("NEW 6", "2024-01-01", 200, f"[{make_response(1, 1)[1]}]"),
        ("NEW 7", "2024-01-01", 200, '{"result": null}'),
        ("NEW 8", "2024-01-01", None, make_response(1, 1)[1]),
        ("NEW 9", "2024-01-01", 404, None),
        (" \t", "2024-01-01", *make_response(1, 1)),
    ]
    return [
        (n, utc_datetime(timestamp), postcode, *response)
        for n, (postcode, timestamp, *response) in enumerate(lookups)
    ]


def district_boundaries() -> list[tuple]:
    polygons = [
        "54.6,-5.93:54.6,-5.9283:54.603,-5.9283:54.603,-5.93",
        " 54.59 , -5.94 :54.61,-5.94:54.6005,-5.9291:54.61,-5.92:54.59,-5.92:54.59,-5.94",
        "54.599,-5.931:54.605,-5.926:54.599,-5.926:54.605,-5.931",
        "-1e3,-1e3:-1e3,1e3:20,1e3:20,-1e3",
        "0,0:0,1:0,2",
        "95,0:96,1:97,0",
        *[
            None,
            "",
            "0,0:9,9",
            "0,0:9,9:9,0:",
            "0,0:9,9:9,0,1",
            "0,0:9,9:NaN,0",
            "0,0:9,9:9",
        ],
    ]
    return [
        (n, "NI" if n == 2 else f"B{n}", polygon) for n, polygon in enumerate(polygons)
    ]


def export_record(**overrides: str) -> str:
    """Build one CSV export record."""
    row = make_crime(scraped_at="2024-03-15T02:00:07.123456") | overrides
    fields = ("" if value is None else str(value) for value in row.values())
    return ",".join('"' + field.replace('"', '""') + '"' for field in fields)


def export_files() -> list[tuple]:
    header = ",".join(f'"{name}"' for name in CRIME_COLUMNS)
    values_by_column = {
        "api_id": ["-7", "1.0", " 1", "9223372036854775808"],
        "latitude": ["1e1", "NaN", "1e999", "5d", " 1"],
        "crime_date": ["", "2024-02-30", "2024-1-1", "2024-01"],
        "scraped_at": [
            "",
            *[f"2024-03-15{t}" for t in ("T02:00", "T02:00:07", "", "T24:00")],
        ],
        "category": [""],
        "street_name": TEXTS,
    }
    records = [
        export_record(**{name: value})
        for name, values in values_by_column.items()
        for value in values
    ]
    valid_record = export_record()
    contents = [
        "\n".join([header, *records, "", header, valid_record, valid_record, ""]),
        "\r\n".join(
            [
                valid_record,
                "",
                valid_record + ',"17th"',
                valid_record.partition(",")[2],
                *records[-8:],
            ]
        ),
        f"{valid_record}\n{valid_record[:-3]}",
        header,
        "",
    ]
    return [
        (n, "crimes_QX1_2024-01.csv", csv_text) for n, csv_text in enumerate(contents)
    ]


def write_all(data_dir: Path) -> str:
    """Write every table to a data directory."""
    return append_to_tables(
        data_dir,
        crimes=crimes(),
        postcodes=postcodes(),
        search_requests=search_requests(),
        scrape_runs=scrape_runs(),
        archive_lines=archive_lines(),
        archive_zips=archive_zips(),
        api_responses=api_responses(),
        month_catalogues=month_catalogues(),
        postcode_lookups=postcode_lookups(),
        district_boundaries=district_boundaries(),
        export_files=export_files(),
    )
