"""Build a market plan that matches the market weights while preserving observed sales patterns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, lit

from playledger.models import margins
from playledger.operators.frames import union_all
from playledger.operators.markets import filter_known_markets, build_market_dimensions
from playledger.operators.rollups import SALE_QUARTER, sales_totals
from playledger.sources.scratch import materialize
from playledger.star import Star

# Pickle the solver by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(margins)

_PLAN_SCHEMA = "quarter date, platform_id long, country_id long, actual_units long, balanced_units double"


def balance_market_plan(star: Star, weights: DataFrame) -> DataFrame:
    """Rescale each quarter's units to match the target share of every platform and country.

    Add-one smoothing lets markets without sales receive an allocation. Each quarter is solved in
    its own task, which receives that quarter's market totals and the dimension members.
    """

    def balance_quarter(group: pa.Table) -> pa.Table:
        def filter_by_kind(kind: str) -> pa.Table:
            return group.filter(pc.field("kind") == kind)

        axes = [
            filter_by_kind(name).sort_by("place") for name in ("platform", "country")
        ]
        ids = [axis["member_id"].to_numpy() for axis in axes]
        shares = [
            axis["weight"].to_numpy() / axis["weight"].to_numpy().sum() for axis in axes
        ]
        sales = filter_by_kind("sold")
        grid = np.zeros((len(ids[0]), len(ids[1])), dtype=np.int64)
        indices = sales["platform"].to_numpy(), sales["country"].to_numpy()
        grid[indices] = sales["units_sold"].to_numpy()
        actual = grid.ravel()
        levels = np.indices(grid.shape).reshape(2, -1)
        balanced_shares, _ = margins.fit_margins(actual + 1.0, levels, shares)
        return pa.table(
            {
                "quarter": pa.repeat(sales["quarter"][0], len(actual)),
                "platform_id": ids[0][levels[0]],
                "country_id": ids[1][levels[1]],
                "actual_units": actual,
                "balanced_units": balanced_shares * actual.sum(),
            }
        )

    dimensions = build_market_dimensions(star, weights)
    market_totals = sales_totals(
        star.game_sales, SALE_QUARTER, "platform_id", "country_id"
    )
    columns = ("'sold' AS kind", "quarter", "platform", "country", "units_sold")
    sales_df = materialize(
        filter_known_markets(market_totals, dimensions).selectExpr(*columns)
    )
    quarters = sales_df.select(collect_set("quarter")).scalar()
    member_dfs = [
        dim.table.withColumns(
            {"kind": lit(dim.dimension), "quarter": quarters}
        ).withColumn("quarter", explode("quarter"))
        for dim in dimensions
    ]
    return (
        union_all([sales_df, *member_dfs])
        .groupBy("quarter")
        .applyInArrow(balance_quarter, _PLAN_SCHEMA)
    )
