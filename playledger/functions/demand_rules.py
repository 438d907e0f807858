"""Heuristics for estimating a game's demand from price, reviews, age and seasonality."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

Bands = tuple[tuple[str, float], ...]


@dataclass(frozen=True)
class DemandRules:
    """Each rule lists bands as (SQL condition, factor); the first matching band applies."""

    # Units per month by list price.
    price: Bands = (
        ("base_price_usd IS NULL OR base_price_usd <= 0", 8000),
        ("base_price_usd < 15", 6000),
        ("base_price_usd < 30", 4000),
        ("base_price_usd < 50", 2500),
        ("true", 1500),
    )
    # Multiplier by percentage of positive reviews.
    review: Bands = (
        ("positive_review_pct IS NULL", 0.7),
        ("positive_review_pct >= 90", 1.6),
        ("positive_review_pct >= 80", 1.3),
        ("positive_review_pct >= 70", 1.0),
        ("positive_review_pct >= 60", 0.7),
        ("true", 0.4),
    )
    # Multiplier by calendar months since release.
    age: Bands = (
        ("age_months IS NULL", 0.5),
        ("age_months = 0", 3.0),
        ("age_months <= 2", 1.8),
        ("age_months <= 6", 1.0),
        ("age_months <= 18", 0.5),
        ("true", 0.25),
    )
    # Multiplier for the summer and holiday sales.
    season: Bands = (
        ("month(month) = 6", 1.25),
        ("month(month) = 7", 1.30),
        ("month(month) = 11", 1.40),
        ("month(month) = 12", 1.60),
        ("true", 1.0),
    )


def _build_case_when(cases: Iterable[tuple[str, object]]) -> Column:
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return expr(f"CASE {branches} END")


def get_band_factor(bands: Bands) -> Column:
    """Return the factor of the first matching band as a full-precision decimal."""
    return _build_case_when(
        (condition, f"{Decimal(str(factor)):f}BD") for condition, factor in bands
    )


def band_number(bands: Bands) -> Column:
    """Return the 1-based index of the first matching band."""
    return _build_case_when((band[0], index) for index, band in enumerate(bands, 1))
