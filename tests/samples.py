"""Sample tables and test data builders. All names, texts and response bodies are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import starmap, zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playledger.schema import TABLES
from playledger.sources.tables import create_local_dataframe
from playledger.star import Star

FIRST_FETCH_TIME = datetime(2026, 2, 2, 23, 59, tzinfo=UTC)

# Sample rows use strings for date, timestamp_ntz and decimal values, and seconds since
# FIRST_FETCH_TIME for timestamp values.
_CONVERTERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "timestamp": lambda seconds: FIRST_FETCH_TIME + timedelta(seconds=seconds),
    "decimal": Decimal,
}


def cast_rows(name, rows):
    """Cast rows to the table's schema, filling missing trailing columns with nulls."""

    def convert(field, value):
        converter = _CONVERTERS.get(field.kind)
        return converter(value) if converter and value is not None else value

    return [
        tuple(starmap(convert, zip_longest(TABLES[name].fields, row))) for row in rows
    ]


def make_dataframe(spark, name, rows):
    return create_local_dataframe(spark, cast_rows(name, rows), TABLES[name].ddl)


def make_star(spark, **tables):
    return Star(spark, lambda name: make_dataframe(spark, name, tables.get(name, [])))


def write_file(path, name, rows):
    schema = to_arrow_schema(StructType.fromDDL(TABLES[name].ddl))
    records = [dict(zip(schema.names, row)) for row in cast_rows(name, rows)]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(output_dir, tables):
    for name in TABLES:
        write_file(f"{output_dir}/{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def make_details_body(
    appid, name="Some Game", genres=None, cents=None, released=None, **fields
):
    data = {"type": "game", "name": name, **fields}
    if genres is not None:
        data["genres"] = [{"id": "1", "description": genre} for genre in genres]
    if cents is not None:
        data["price_overview"] = {"initial": cents}
    if released is not None:
        data["release_date"] = {"date": released}
    return json.dumps({str(appid): {"success": True, "data": data}})


def make_details_response(response_id, appid, seconds=0, **fields):
    return response_id, appid, seconds, 200, make_details_body(appid, **fields)


def review(response_id, appid, seconds, positive, total):
    body = {"query_summary": {"total_positive": positive, "total_reviews": total}}
    return response_id, appid, seconds, 200, json.dumps(body)


# A warehouse small enough to compute expected results by hand.
SMALL_DATASET = {
    "publishers": [(1, "Acme"), (2, "Bolt"), (3, "Cove")],
    "developers": [(1, "Dune", "Avalon")],
    "genres": [(1, "Action"), (3, "RPG"), (7, "Racing"), (12, "Indie")],
    "platforms": [
        (1, "Vapor", "Vapor Inc", 2003, "30"),
        (2, "Saga", "Saga Inc", 2018, "12"),
        (3, "Retro"),
        (4, "Unopened"),
    ],
    "countries": [
        (1, "Avalon", "XA", "West"),
        (2, "Brigadoon", "XB", "West"),
        (3, "Camelot"),
    ],
    "games": [
        (1, 100, "Alpha", 1, 1, "2023-01-31", "59.99", "95", False),
        (2, 200, "Beta", 1, 1, None, "14.99", "90", True),
        (3, None, "Alpha", 2, 1, "2022-06-15", "0", None, None),
        (4, None, "Delta", None, 1, "2023-02-01", "30", "60", False),
        (5, 500, "Echo", 3, 1, "2026-01-01", "50", "80", True),
    ],
    "game_genres": [(1, 1), (1, 3), (2, 3), (2, 7), (2, 12), (5, 12)],
    "game_sales": [
        (1, 1, 1, 1, "2023-01-31", 2, "100"),
        (2, 1, 1, 2, "2023-02-10", 1, "50"),
        (3, 2, 1, 1, "2023-02-28", 4, "50"),
        (4, 1, 2, 1, "2023-04-01", 2, "2.01"),
        (5, 3, 3, 2, "2023-04-15", 0, "0"),
        (6, 4, 1, 3, "2026-01-05", 1, "30"),
    ],
    "market_weights": [("Vapor", "platform", "0.45"), ("Saga", "platform", "0.03")],
}

LARGE_ID = 2**53 + 1
MOST_UNITS = 2**31 - 1
MOST_REVENUE = "999999999999.99"

# Strings that break naive quoting, splitting or trimming.
ADVERSARIAL_STRINGS = [
    "",
    "NULL",
    "O'Neil ''twice'' '",
    "back\\slash\\",
    "semi;\n-- games (7 rows)\n",
    "x'),\n(9, 'y');\nINSERT INTO genres (genre_id, name) VALUES\n(1, 'z');"
    "\nINSERT INTO INSERT INTO ",
    " padded\t",
    "line\r\nbreak\r",
    '"double", comma',
    "\U0001f3ae game",
    "～ wave",
    "acme",
    "Acme",
    "Unknown",
]


def _make_edge_case_games():
    prices = [
        None,
        "0",
        "0.01",
        "14.99",
        "15",
        "29.99",
        "30",
        "49.99",
        "50",
        "99999999.99",
        "-1",
    ]
    scores = [
        "90",
        None,
        "0",
        "59.99",
        "60",
        "69.99",
        "70",
        "80",
        "89.99",
        "100",
        "95",
        "91",
        "92",
    ]
    release_dates = [
        None,
        "2022-12-31",
        "2023-01-01",
        "2024-02-29",
        "2025-12-31",
        "2026-01-01",
        "2021-06-30",
    ]
    load_times = [
        None,
        "2018-11-04T00:30:00",
        "2024-12-31T23:59:59.999999",
        "2025-01-01T00:00:00.250",
    ]
    games = [
        (
            n,
            None if n % 5 == 0 else 1000 + n,
            ADVERSARIAL_STRINGS[n % 14],
            None if n == 6 else 1 + n % 16,
            None if n == 7 else 1 + n % 15,
            release_dates[n % 7],
            prices[n % 11],
            scores[n % 13],
            [True, False, None][n % 3],
            load_times[n % 4],
        )
        for n in range(1, 41)
    ]
    duplicates = [
        (game_id, None, "Twin", 13, 1, None, None, None, True)
        for game_id in (-65, 63, 64)
    ]
    return [
        *games,
        *duplicates,
        (LARGE_ID, LARGE_ID, "Far", LARGE_ID, LARGE_ID, "2023-03-15", "5", "99", False),
    ]


def _make_edge_case_sales():
    sale_dates = [
        "2022-12-31",
        "2023-01-01",
        "2023-03-31",
        "2024-02-29",
        "2024-12-31",
        "2025-01-01",
    ]
    sale_dates += ["2025-03-15", "2025-09-30", "2025-10-01", "2025-12-31", "2026-01-01"]
    game_ids = [*range(1, 31), -65, 63, 64, LARGE_ID, 777, 1, 1]
    sales = [
        (
            game_ids[n % 37],
            [1, 2, LARGE_ID, 9, 1][n % 5],
            [1, 2, 65, 9][n % 4],
            sale_dates[n % 11],
            n % 7,
            n % 3 * 5,
        )
        for n in range(300)
    ]
    sales += [(1, 1, 1, "2024-06-01", MOST_UNITS, MOST_REVENUE)] * 3
    sales += [(2, 4, 1, "2023-04-10", 0, "0"), (31, 4, 2, "2023-04-11", 0, "0")]
    sales += [(3, 2, 2, "2023-05-01", 2, "2.01"), (3, 2, 2, "2023-05-09", 0, "0")]
    return [(3 * row_number, *sale) for row_number, sale in enumerate(sales, 1)]


def _make_edge_case_feed():
    valid_rows = [
        (
            [1, 2, 3, LARGE_ID, 63][n % 5] if n < 20 else n - 15,
            1 + n % 2,
            1,
            f"2024-{1 + n % 7:02}-28",
            n % 4,
            n % 3,
        )
        for n in range(50)
    ]
    rows = [
        *valid_rows,
        (1, 1, 1, "2024-06-30", MOST_UNITS, MOST_REVENUE),
        (1, 1, 1, "2024-06-30", MOST_UNITS, MOST_REVENUE),
        (1, 1, 1, "1999-12-31", 0, "0"),
        (1, 1, 1, "2024-01-01", MOST_UNITS + 1, "1"),
        (1, 1, 1, "2024-01-01", 1, "1000000000000"),
        (1, 1, 1, "2024-01-01", -MOST_UNITS - 2, "-1000000000000"),
        (1, 1, 1, None, 1, "1"),
        (777, 9, 9, None, -1, "9999999999999999.99"),
        (None, None, None, None, None, None),
    ]
    feed = [
        (7 * row_number, row_number, *row) for row_number, row in enumerate(rows, 1)
    ]
    return (feed + feed[::4] + feed[-3:])[::-1]


def _make_edge_case_details():
    valid_body = make_details_body(20)
    # Deliberately malformed or unusual response bodies.
    bodies = [
        None,
        "",
        " ",
        "<html>",
        "null",
        "[]",
        "{}",
        "7",
        '""',
        valid_body[:-1],
        valid_body[:40],
    ]
    bodies += [
        valid_body + "}",
        valid_body + " x",
        valid_body + valid_body,
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
    ]
    bodies += [
        make_details_body(21),
        '{"20": null}',
        '{"20": []}',
        '{"error": "slow down"}',
    ]
    bodies += ['{"20": {"success": true}}', '{"20": {"success": true, "data": []}}']
    bodies += [
        '{"20": {"success": true, "data": {}}}',
        valid_body.replace("true", "false"),
    ]
    bodies += [
        valid_body.replace("true", "tru"),
        valid_body.replace("Some Game", "bad \\q escape"),
    ]
    date_strings = [
        "9 Dec, 2020",
        "09 DEC,  2020",
        "dec\t9, 2020",
        "29 Feb, 2024",
        "29 Feb, 2023",
        "",
    ]
    date_strings += [
        "Dec 9,2020",
        "9 December, 2020",
        "9 Dec, 20",
        " 9 Dec, 2020",
        "9 Dec, 2020\n",
    ]
    date_strings += [
        "0 Dec, 2020",
        "1 Jan, 0000",
        "Q1 2025",
        "9\xa0Dec, 2020",
        "1 Foo, 2020",
    ]
    rows = [(100 + n, 20, n, 200, body) for n, body in enumerate(bodies)]
    rows += [
        make_details_response(200 + n, 200 + n, 500, released=text)
        for n, text in enumerate(date_strings)
    ]
    rows += [
        (1, 20, 0, None, valid_body),
        (2, 20, 0, 400, valid_body),
        (3, 22, 0, 399, '{"note": 1, ' + make_details_body(22)[1:] + " \n"),
        make_details_response(
            4, 30, 90_000, name="Later", publishers=["Late Ltd"], genres=["Late"]
        ),
        make_details_response(6, 30, 59, name="Second", publishers=["Second Ltd"]),
        make_details_response(
            5, 30, 59, name="　\tFirst \xa0", genres=["New", "Indie", None, "New", ""]
        ),
        make_details_response(7, 30, 1, name="x" * 256),
        make_details_response(
            8, 31, 60, name="\U0001f3ae" * 255, publishers=["", "B"], cents=10**10 - 1
        ),
        make_details_response(9, 32, cents=10**10),
        make_details_response(10, 33, publishers=["p" * 151]),
        make_details_response(11, 34, developers=["d" * 151]),
        make_details_response(12, 35, genres=["Indie", "g" * 101]),
        make_details_response(13, 36, type="Game"),
        make_details_response(14, 37, name=" \n"),
        make_details_response(15, 38, name=None),
        make_details_response(
            16,
            39,
            publishers=[],
            developers=[None, "Second"],
            genres=["Newer", "New"],
            cents=0,
        ),
        make_details_response(
            17,
            40,
            90_000,
            publishers=["ACME"],
            developers=["Acme"],
            genres=["indie", "Kart"],
        ),
        make_details_response(18, 1001, 5, name="Renamed", cents=10**13),
        make_details_response(19, 1001, 4, name="Old name", publishers=["NULL"]),
        make_details_response(20, 1012, name="Acme", publishers=["Acme"]),
        make_details_response(21, LARGE_ID + 2, genres=["Far"]),
    ]
    return rows + rows[::5]


def _make_edge_case_reviews():
    rows = [
        review(1, 30, 58, 1, 1),
        review(3, 30, 59, 2, 3),
        review(2, 30, 119, 1, 32),
        review(4, 30, 119.000001, 0, 0),
        review(5, 31, 60, 0, 0),
        review(6, 31, 61.9, 0, 5),
        review(8, 1001, 7, 2**62, 2**62 + 1),
        review(7, 1001, 7, 1, 2),
        review(9, 1002, 0, None, 4),
        review(10, 999, 0, 3, None),
        (11, 20, 30, 200, "<html>"),
        (12, 20, 30, 200, "{}"),
        (13, 20, 31, 200, "[]"),
        (14, 39, 1, 500, review(0, 0, 0, 1, 1)[-1]),
        (15, 39, 2, None, None),
        (16, 39, 3, 200, review(0, 0, 0, 1, 1)[-1][:-1]),
    ]
    return rows + rows[::3]


# Tables with nulls, orphaned rows, ties, extreme values, duplicate records and adversarial strings.
EDGE_CASE_DATASET = {
    "publishers": [
        *((n, text) for n, text in enumerate(ADVERSARIAL_STRINGS, 1)),
        (LARGE_ID, "Far", "", 1999),
    ],
    "developers": [
        *((n, text, text) for n, text in enumerate(ADVERSARIAL_STRINGS, 1)),
        (LARGE_ID, "Far"),
    ],
    "genres": [
        (2, "Indie"),
        (4, "Brawler"),
        (5, "Kart"),
        (6, "～"),
        (7, "\U0001f3ae"),
        (9, "Pinball"),
    ],
    "platforms": [
        (LARGE_ID, "total", None, None, None),
        (1, "Overall", "Same Inc", 2014, "33.33"),
        (2, "It's `odd`.", "Same Inc", 2015, "0"),
        (4, "Free", "", 2000, "100"),
        (5, "Unopened"),
    ],
    "countries": [
        (1, "Avalon", "XA", "West"),
        (2, "", "XA", None),
        (65, "Far", None, "West"),
        (3, "Idle"),
    ],
    "games": _make_edge_case_games(),
    "game_genres": [
        *(
            (n, genre)
            for n in range(1, 36)
            for genre in (2, 4, 5, 6, 7, 8)
            if (n + genre) % genre < 2
        ),
        *((game_id, 4) for game_id in (-65, 63, 777, LARGE_ID + 2, LARGE_ID + 3)),
        (LARGE_ID + 2, 2),
    ],
    "game_sales": _make_edge_case_sales(),
    "sales_feed": _make_edge_case_feed(),
    "app_details": _make_edge_case_details(),
    "app_reviews": _make_edge_case_reviews(),
    "market_weights": [
        ("Overall", "platform", "99.9999"),
        ("Total", "platform", "0.5"),
        ("Free", "platform", "0.0001"),
        ("Avalon", "platform", "0.3"),
        ("", "country", "0.25"),
        ("Far", "country", "0.1"),
    ],
}
