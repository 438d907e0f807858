"""SCD Type 2 history of each app's store listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from playledger.operators.catalog import filter_valid_games
from playledger.operators.numbering import compute_range_bounds, with_range_id

TRACKED_COLUMNS = ("title", "publisher", "price_cents")


def extract_observations(details: DataFrame) -> DataFrame:
    """Extract the tracked values of each distinct valid game response, ignoring length limits."""
    price_cents = "try_cast(base_price_usd * 100 AS bigint) AS price_cents"
    columns = ("response_id", "appid", "fetched_at", "title", "publisher", price_cents)
    return filter_valid_games(details).selectExpr(*columns).distinct()


def build_versions(observations: DataFrame) -> DataFrame:
    """Collapse each app's consecutive identical observations into versions.

    ``observations`` should be the materialized output of ``extract_observations``. Rows are ordered
    by fetch time, then response id. Time is split into ranges that are processed independently and
    merged using one summary row each, so a skewed app never overloads a single task.
    """
    fetched_micros = "unix_micros(fetched_at)"
    order_by = "fetched_at, response_id"
    range_window = f"PARTITION BY appid, _range ORDER BY {order_by}"
    # Gaps and islands: number each run by the cumulative count of changes within its range.
    runs = (
        with_range_id(
            observations,
            fetched_micros,
            compute_range_bounds(observations, fetched_micros),
        )
        .withColumn("shown", struct(*TRACKED_COLUMNS))
        .withColumn("changes", expr(f"shown <> lag(shown) OVER ({range_window})"))
        .withColumn(
            "run",
            expr(f"count_if(changes) OVER ({range_window} ROWS UNBOUNDED PRECEDING)"),
        )
        .groupBy("appid", "_range", "run", "shown")
        .agg(expr("count(*) AS responses"), expr("min(fetched_at) AS valid_from"))
    )
    app_window = "PARTITION BY appid ORDER BY _range"
    new_version_count = (
        f"last_run + IF(opening <=> lag(closing) OVER ({app_window}), 0, 1)"
    )
    offsets = (
        runs.groupBy("appid", "_range")
        .agg(
            expr("min_by(shown, run) AS opening"),
            expr("max_by(shown, run) AS closing"),
            expr("max(run) AS last_run"),
        )
        .withColumn("opened", expr(new_version_count))
        .selectExpr(
            "appid", "_range", f"sum(opened) OVER ({app_window}) - last_run AS first_no"
        )
    )
    # Each run also emits its start time as a candidate valid_to for the previous version.
    version_rows = """stack(2,
        int(first_no + run), shown, responses, valid_from, NULL,
        int(first_no + run - 1), NULL, NULL, NULL, valid_from
    ) AS (version_no, shown, responses, valid_from, valid_to)"""
    return (
        runs.join(offsets, ["appid", "_range"])
        .selectExpr("appid", version_rows)
        .where("version_no > 0")
        .groupBy("appid", "version_no")
        .agg(
            *(expr(f"max(shown.{column}) AS {column}") for column in TRACKED_COLUMNS),
            expr("sum(responses) AS responses"),
            *(expr(f"min({bound}) AS {bound}") for bound in ("valid_from", "valid_to")),
        )
    )
