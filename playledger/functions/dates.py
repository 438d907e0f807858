"""Date expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Month names by report language, January first.
MONTH_NAMES = {
    "pt": (
        "janeiro fevereiro março abril maio junho julho agosto setembro outubro novembro dezembro"
    ).split(),
    "en": (
        "January February March April May June July August September October November December"
    ).split(),
}

_MONTH_ABBREVIATIONS = [name[:3].lower() for name in MONTH_NAMES["en"]]
_MONTH_PATTERN = f"(?i:{'|'.join(_MONTH_ABBREVIATIONS)})"
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}+"

# The store's two release date formats: "9 Dec, 2020" and "Dec 9, 2020".
DAY_FIRST_PATTERN = (
    rf"\A\d{{1,2}}{_WHITESPACE_PATTERN}{_MONTH_PATTERN},{_WHITESPACE_PATTERN}\d{{4}}\z"
)
MONTH_FIRST_PATTERN = (
    rf"\A{_MONTH_PATTERN}{_WHITESPACE_PATTERN}\d{{1,2}},{_WHITESPACE_PATTERN}\d{{4}}\z"
)


def parse_release_date(text: str) -> Column:
    """Parse a release date string, returning null for an unsupported format or invalid date."""
    year = rf"nullif(regexp_substr({text}, r'\d{{4}}'), '0000')"
    month = f"find_in_set(lower(regexp_substr({text}, '[A-Za-z]+')), '{','.join(_MONTH_ABBREVIATIONS)}')"
    day = rf"regexp_substr({text}, r'\d+')"
    return expr(
        f"CASE WHEN {text} RLIKE r'{DAY_FIRST_PATTERN}|{MONTH_FIRST_PATTERN}' "
        f"THEN try_cast(concat({year}, '-', {month}, '-', {day}) AS date) END"
    )


def calendar_months_between(start: str, end: str) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return expr(f"(year({end}) - year({start})) * 12 + month({end}) - month({start})")


def month_name(date: str, language: str) -> Column:
    names = ", ".join(f"'{name}'" for name in MONTH_NAMES[language])
    return expr(f"element_at(array({names}), month({date}))")


def to_utc_date(timestamp: str) -> Column:
    return expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS int))"
    )


def format_iso_timestamp(timestamp: str) -> Column:
    """Format a ``timestamp_ntz`` as ``2024-03-09T10:05:00.250000``, omitting a zero fraction."""
    text = f"replace(CAST({timestamp} AS string), ' ', 'T')"
    return expr(
        f"IF(contains({text}, '.'), rpad({text}, instr({text}, '.') + 6, '0'), {text})"
    )
