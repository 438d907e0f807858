import pytest
from playledger.operators import quality
from playledger.schema import WAREHOUSE_TABLES
from playledger.sources.layout import write_sales_layout
from tests.samples import make_dataframe

SALES_FEED_ROWS = [
    (30, 0, 1, 1, 2, "2023-02-01", 3, "9"),
    (10, 0, 1, 1, 2, "2023-02-01", 3, "9"),
    (10, 0, 1, 1, 2, "2023-02-01", 3, "9"),
    (20, 0, 5, 4, 3, "2026-02-01", 0, "0"),
    (40, 0, 1, 1, 1, "2023-01-05", -1, "9"),
    (50, 0, 9, None, 9, "2023-01-05", 2**31, "9"),
]


@pytest.fixture
def feed(spark):
    return make_dataframe(spark, "sales_feed", SALES_FEED_ROWS)


def test_detects_all_injected_constraint_violations(spark, small):
    invalid_rows = {
        "countries": [(3, "Avalon", "XYZ"), (4, None)],
        "game_genres": [(1, 1), (1, 99)],
        "game_sales": [(7, 1, 1, 1, "2023-01-01", -1, "0")],
    }
    tables = {
        t.name: small[t.name].union(
            make_dataframe(spark, t.name, invalid_rows.get(t.name, []))
        )
        for t in WAREHOUSE_TABLES
    }
    assert sorted(quality.find_constraint_violations(tables).collect()) == [
        ("countries", "country_id", "unique", 1),
        ("countries", "iso_code", "max_length", 1),
        ("countries", "name", "not_null", 1),
        ("countries", "name", "unique", 1),
        ("game_genres", "game_id,genre_id", "unique", 1),
        ("game_genres", "genre_id", "foreign_key", 1),
        ("game_sales", "units_sold", "non_negative", 1),
    ]
    assert sorted(row[2:] for row in quality.find_duplicate_keys(tables).collect()) == [
        ("1,1", 2),
        ("3", 2),
        ("Avalon", 2),
    ]
