"""Seed data for bootstrapping a warehouse that has no existing dimension tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from playledger.schema import MARKET_WEIGHTS, TABLES
from playledger.sources.tables import create_local_dataframe
from playledger.star import Star

# Storefronts: name, company, launch year, revenue cut percentage, and market weight.
PLATFORMS = (
    ("Steam", "Valve", 2003, Decimal("30.00"), "0.45"),
    ("Epic Games Store", "Epic Games", 2018, Decimal("12.00"), "0.10"),
    ("GOG", "CD Projekt", 2008, Decimal("30.00"), "0.03"),
    ("PlayStation Store", "Sony", 2006, Decimal("30.00"), "0.20"),
    ("Xbox Store", "Microsoft", 2005, Decimal("30.00"), "0.14"),
    ("Nintendo eShop", "Nintendo", 2011, Decimal("30.00"), "0.08"),
)

# Countries: name, ISO code, region, and market weight.
COUNTRIES = (
    ("United States", "US", "North America", "0.30"),
    ("Brazil", "BR", "South America", "0.06"),
    ("Germany", "DE", "Europe", "0.08"),
    ("United Kingdom", "GB", "Europe", "0.07"),
    ("France", "FR", "Europe", "0.05"),
    ("Japan", "JP", "Asia", "0.10"),
    ("South Korea", "KR", "Asia", "0.04"),
    ("China", "CN", "Asia", "0.12"),
    ("Canada", "CA", "North America", "0.05"),
    ("Australia", "AU", "Oceania", "0.03"),
    ("Mexico", "MX", "North America", "0.03"),
    ("Poland", "PL", "Europe", "0.03"),
    ("Russia", "RU", "Europe", "0.01"),
    ("India", "IN", "Asia", "0.01"),
    ("Spain", "ES", "Europe", "0.02"),
)

# Genre names.
GENRES = (
    "Action",
    "Adventure",
    "RPG",
    "Strategy",
    "Simulation",
    "Sports",
    "Racing",
    "FPS",
    "Survival",
    "Horror",
    "Puzzle",
    "Indie",
    "Massively Multiplayer",
    "Sandbox",
    "Platformer",
)


def seed_dimensions(spark: SparkSession) -> Star:
    """Return a warehouse containing only the seed data, with IDs assigned in order from 1."""
    seed_rows = {
        "platforms": [entry[:-1] for entry in PLATFORMS],
        "countries": [entry[:-1] for entry in COUNTRIES],
        "genres": [(name,) for name in GENRES],
    }

    def build_table(name: str) -> DataFrame:
        rows = [
            (row_id, *values)
            for row_id, values in enumerate(seed_rows.get(name, ()), 1)
        ]
        return create_local_dataframe(spark, rows, TABLES[name].ddl)

    return Star(spark, build_table)


def seed_market_weights(spark: SparkSession) -> DataFrame:
    """Return the ``market_weights`` table for the seed platforms and countries."""
    seed_rows = {"platform": PLATFORMS, "country": COUNTRIES}
    rows = [
        (row[0], dimension, Decimal(row[-1]))
        for dimension in seed_rows
        for row in seed_rows[dimension]
    ]
    return create_local_dataframe(spark, rows, MARKET_WEIGHTS.ddl)
