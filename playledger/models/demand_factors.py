"""Fit the demand rule factors to actual sales."""

from __future__ import annotations

from statistics import geometric_mean

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, month

from playledger.functions.dates import calendar_months_between
from playledger.functions.demand_rules import Bands, DemandRules, band_number
from playledger.models.margins import fit_multiplicative
from playledger.operators.frames import collect_at_most
from playledger.operators.rollups import SALE_MONTH, sales_totals
from playledger.sources.tables import create_local_dataframe
from playledger.star import Star

AXES = ("price_band", "review_band", "age_band", "month_number")

# The default bands give at most 5 * 6 * 6 * 12 cells.
_MAX_CELLS = 100_000


def aggregate_demand_cells(star: Star, rules: DemandRules = DemandRules()) -> DataFrame:
    """Count game-months with positive sales and sum their units for each combination of bands."""
    bands = map(band_number, (rules.price, rules.review, rules.age))
    return (
        sales_totals(star.game_sales, "game_id", SALE_MONTH)
        .where("units_sold > 0")
        .join(star.games, "game_id")
        .withColumn("age_months", calendar_months_between("release_date", "month"))
        .where("age_months IS NULL OR age_months >= 0")
        .withColumns(dict(zip(AXES, [*bands, month("month")])))
        .groupBy(*AXES)
        .agg(expr("count(*) AS observations"), expr("sum(units_sold) AS actual_units"))
    )


def fit_factors(cells: DataFrame) -> DataFrame:
    """Fit a ``factor`` per ``axis`` and ``band``: base units for price, otherwise a multiplier."""
    rows = sorted(collect_at_most(cells, _MAX_CELLS, "combinations of bands"))
    columns = (
        [row[name] for row in rows] for name in ("observations", "actual_units", *AXES)
    )
    fitted = zip(AXES, fit_multiplicative(*columns))
    factors = [
        (axis, band, factor) for axis, bands in fitted for band, factor in bands.items()
    ]
    return create_local_dataframe(
        cells.sparkSession, factors, "axis string, band int, factor double"
    )


def build_fitted_rules(
    factors: DataFrame, rules: DemandRules = DemandRules()
) -> DemandRules:
    """Build demand rules from the bands in ``rules`` and the output of ``fit_factors``.

    Bands with no training sales default to the geometric mean of their axis.
    """
    rows = collect_at_most(factors, _MAX_CELLS, "factors")
    month_bands = tuple((f"month(month) = {number}", 1.0) for number in range(1, 13))

    def apply_factors(axis: str, bands: Bands) -> Bands:
        fitted = {row.band: row.factor for row in rows if row.axis == axis}
        default = geometric_mean(fitted.values())
        return tuple(
            (band[0], fitted.get(number, default))
            for number, band in enumerate(bands, 1)
        )

    if not rows:
        return rules
    return DemandRules(
        *map(apply_factors, AXES, (rules.price, rules.review, rules.age, month_bands))
    )


def with_fitted_units(cells: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``fitted_units``, the units per game-month that ``factors`` predict for each cell."""
    factor_map = factors.selectExpr(
        "map_from_entries(collect_list((axis || band, factor)))"
    ).scalar()
    product = expr(" * ".join(f"_factors['{axis}' || {axis}]" for axis in AXES))
    return cells.withColumn("_factors", factor_map).select(
        *cells.columns, product.alias("fitted_units")
    )
