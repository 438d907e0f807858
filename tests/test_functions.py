import random
import sys
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import regex

from playledger.functions.arithmetic import (
    divide_and_round,
    sum_narrow_money,
    allocate_by_weight,
)
from playledger.functions.dates import (
    format_iso_timestamp,
    calendar_months_between,
    parse_release_date,
)
from playledger.functions.text import WHITESPACE, strip_whitespace
from playledger.sources.tables import create_local_dataframe


def evaluate_column(spark, column, ddl, rows):
    return [
        value
        for (value,) in create_local_dataframe(spark, rows, ddl)
        .select(column)
        .collect()
    ]


def test_division_rounds_half_away_from_zero_without_double_rounding(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal("2.01"), 2),
        (Decimal("-2.01"), 2),
        (Decimal("0"), 3),
        (Decimal("0.01"), 3),
    ]
    # This quotient is below half a cent by less than the precision of decimal division.
    pairs.append((Decimal(10**16), 2 * 10**18 + 1))
    pairs += [
        (Decimal(rng.randrange(10**14)) / 100, rng.randrange(1, 999))
        for _ in range(200)
    ]

    def compute_expected_quotient(amount, divisor):
        cents = int(abs(Fraction(amount)) * 100 / divisor + Fraction(1, 2))
        return (Decimal(cents) / 100).copy_sign(amount)

    quotients = evaluate_column(
        spark, divide_and_round("a", "b"), "a decimal(24,2), b bigint", pairs
    )
    assert quotients == [compute_expected_quotient(*pair) for pair in pairs]


def test_division_by_zero_or_null_returns_null(spark):
    rows = [(1, 0), (1, None), (None, 1)]
    assert (
        evaluate_column(spark, divide_and_round("a", "b"), "a int, b int", rows)
        == [None] * 3
    )


def test_money_sums_stay_exact_beyond_64_bits(spark):
    amounts_df = spark.range(200_000).selectExpr(
        "CAST(999999999999.99 - id * 0.01 AS decimal(14,2)) a"
    )
    expected = Decimal(sum(10**14 - 1 - i for i in range(200_000))) / 100
    assert expected * 100 > 2**63
    assert amounts_df.select(sum_narrow_money("a")).first()[0] == expected


def test_money_sums_handle_signs_and_nulls(spark):
    rows = [(Decimal("-1310.73"),), (None,), (Decimal("0.29"),)]
    assert evaluate_column(spark, sum_narrow_money("a"), "a decimal(14,2)", rows) == [
        Decimal("-1310.44")
    ]
    assert evaluate_column(spark, sum_narrow_money("a"), "a decimal(14,2)", []) == [
        None
    ]


def test_weighted_allocations_are_exact_and_at_least_one(spark):
    rows = [(100, 45, 48), (100, 3, 48), (1, 3, 48), (2**62, 10**9, 3 * 10**9)]
    allocations = evaluate_column(
        spark, allocate_by_weight("t", "w", "s"), "t bigint, w bigint, s bigint", rows
    )
    assert allocations == [93, 6, 1, 2**62 // 3]


def test_whitespace_matches_unicode_white_space_property(spark):
    all_characters = "".join(map(chr, range(sys.maxunicode + 1)))
    assert list(WHITESPACE) == regex.findall(r"\p{White_Space}", all_characters)
    rows = [(f"{WHITESPACE}a b{WHITESPACE}",), ("\N{ZERO WIDTH SPACE}a",), (None,)]
    stripped = evaluate_column(spark, strip_whitespace("t"), "t string", rows)
    assert stripped == ["a b", "\N{ZERO WIDTH SPACE}a", None]


def test_parses_day_first_and_month_first_release_dates(spark):
    texts = ["9 Dec, 2020", "09 Dec, 2020", "dec 9, 2020", "9  DEC,\t2020"]
    dates = evaluate_column(
        spark, parse_release_date("t"), "t string", [(text,) for text in texts]
    )
    assert dates == [date(2020, 12, 9)] * 4


def test_invalid_or_unsupported_release_dates_parse_to_null(spark):
    texts = [
        "Q1 2025",
        "Dec 2020",
        "31 Feb, 2021",
        "9 December, 2020",
        "9 Dec, 20",
        "",
        None,
    ]
    texts += ["Dec 9,2020", "9 Dec, 2020\n", "1 Jan, 0000", "2020-12-09"]
    dates = evaluate_column(
        spark, parse_release_date("t"), "t string", [(text,) for text in texts]
    )
    assert dates == [None] * len(texts)


def test_month_differences_ignore_days(spark):
    rows = [
        (date(2023, 1, 31), date(2023, 2, 1)),
        (date(2024, 1, 1), date(2023, 12, 31)),
    ]
    assert evaluate_column(
        spark, calendar_months_between("a", "b"), "a date, b date", rows
    ) == [1, -1]


def test_formats_timestamps_as_iso_8601(spark):
    timestamps = [
        datetime(2024, 3, 9, 10, 5, 0, micros) for micros in (0, 1, 250_000, 999_999)
    ]
    formatted = evaluate_column(
        spark,
        format_iso_timestamp("t"),
        "t timestamp_ntz",
        [(ts,) for ts in timestamps],
    )
    assert formatted == [ts.isoformat() for ts in timestamps]
