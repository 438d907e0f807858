"""Forecast monthly units as the product of a per-game level, an age curve and a seasonal curve.

Games released in the same month share the same ages and seasons, so both curves can be fitted on
release cohorts, a table whose size depends only on the date range. A game's level is then the
ratio of its recent units to the curves' expected values for those months.
"""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod

from playledger.functions.dates import calendar_months_between
from playledger.models.margins import fit_multiplicative
from playledger.operators.joins import broadcast_if_small
from playledger.operators.rollups import SALE_MONTH, sales_totals
from playledger.sources.scratch import materialize
from playledger.sources.tables import create_local_dataframe
from playledger.star import Star

# Age in months from which the age curve is flat. Games without a release date count as mature.
MATURE_AGE = 24
# Monthly exponential decay factor for weighting past sales in a game's level.
RECENCY_DECAY = 0.9


def _project_cohorts(
    units: dict[tuple[int, int, int], int], steps: list[int], horizon: int
) -> list[tuple[int, list[float]]]:
    """Return each cohort's per-step multipliers from recency-weighted units to forecast units.

    Steps are month offsets from the first forecast month, so historical ``steps`` are negative.
    ``units`` maps (cohort, age, season) to units sold.
    """
    cohorts = sorted({cohort for cohort, _, _ in units})

    def capped_age(cohort: int, step: int) -> int:
        return min(step - cohort, MATURE_AGE)

    # Include the month before release (age -1) to account for pre-orders.
    month_counts = Counter(
        (cohort, capped_age(cohort, step), step % 12)
        for cohort in cohorts
        for step in steps
        if capped_age(cohort, step) >= -1
    )
    _, age_factors, season_factors = fit_multiplicative(
        list(month_counts.values()),
        [units.get(cell, 0) + 0.5 * count for cell, count in month_counts.items()],
        [cohort for cohort, _, _ in month_counts],
        [age for _, age, _ in month_counts],
        # Separating seasonality from age effects requires more than a year of history.
        [season if len(steps) > 12 else 0 for _, _, season in month_counts],
    )

    def demand_factor(cohort: int, step: int) -> float:
        if capped_age(cohort, step) < -1:
            return 0.0
        nearest_age = min(
            age_factors,
            key=lambda age: abs(age - capped_age(cohort, step)),
            default=None,
        )
        return age_factors.get(nearest_age, 1.0) * season_factors.get(step % 12, 1.0)

    projections = []
    for cohort in cohorts:
        exposure = sum(
            demand_factor(cohort, step) * RECENCY_DECAY**-step for step in steps
        )
        if exposure:
            projections.append(
                (
                    cohort,
                    [demand_factor(cohort, step) / exposure for step in range(horizon)],
                )
            )
    return projections


def forecast_game_units(star: Star, first_month: date, horizon: int = 3) -> DataFrame:
    """Forecast ``horizon`` months per game from all sales before ``first_month``.

    Games with no earlier sales are omitted. ``actual_units`` and the ``naive_units`` baseline (the
    last historical month's units) are included for evaluation.
    """
    start = f"DATE '{first_month.replace(day=1)}'"
    releases = star.games.select(
        "game_id", calendar_months_between(start, "release_date").alias("released")
    )
    monthly = materialize(
        sales_totals(star.game_sales, "game_id", SALE_MONTH)
        .where(f"month < add_months({start}, {horizon})")
        .join(releases, "game_id")
        .select(
            "game_id",
            "released",
            calendar_months_between(start, "month").alias("step"),
            "units_sold",
        )
    )

    # Both collects return at most a few rows per calendar month, regardless of the number of games.
    steps = sorted(
        step
        for (step,) in monthly.where("step < 0").select("step").distinct().collect()
    )
    mature_cohort = min(steps, default=0) - MATURE_AGE
    cohort = expr(f"least(greatest(released, {mature_cohort}), {horizon + 1})")
    monthly = monthly.withColumn("cohort", cohort)
    age = expr(f"greatest(least(step - cohort, {MATURE_AGE}), -2)")
    cells = monthly.where("step < 0").groupBy("cohort", age, pmod("step", lit(12)))
    units = {tuple(cell): total for *cell, total in cells.sum("units_sold").collect()}
    projections = _project_cohorts(units, steps, horizon)
    projections = create_local_dataframe(
        star.spark, projections, "cohort int, promise array<double>"
    )

    # Sum integer thousandths so forecasts are deterministic regardless of summation order.
    weighted_units = f"CAST(1000 * units_sold * pow({RECENCY_DECAY}, -step) AS bigint)"
    step_totals = ", ".join(
        f"sum(IF(step = {step}, units_sold, 0))" for step in range(-1, horizon)
    )
    return (
        monthly.groupBy("game_id", "cohort")
        .agg(
            expr("min(step) AS first_step"),
            expr(f"sum(IF(step < 0, {weighted_units}, 0)) / 1000 AS recent_units"),
            expr(f"array({step_totals}) AS sold"),
        )
        .where("first_step < 0")
        .join(broadcast_if_small(projections), "cohort", "left")
        .selectExpr("*", f"explode(sequence(0, {horizon - 1})) AS step")
        .selectExpr(
            "game_id",
            f"add_months({start}, step) AS month",
            "coalesce(recent_units * promise[step], 0) AS forecast_units",
            "sold[step + 1] AS actual_units",
            "sold[0] AS naive_units",
        )
    )
