"""Tests for model invariants across datasets and accuracy on held-out data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playledger import read_star
from playledger.models.forecast import forecast_game_units
from playledger.models.indie import classify_indie_games
from playledger.models.margins import fit_margins, fit_multiplicative
from playledger.models.recommendations import recommend_markets
from playledger.models.segments import segment_games
from playledger.operators.frames import WriteMetrics
from playledger.queries import models
from playledger.queries.plain_sql import render_statement
from tests.compare import assert_matches_sql, connect_duckdb, collect_rows
from tests.samples import SMALL_DATASET, make_star

WIDE_SALES_SQL = render_statement("wide_sales")
KNOWN_SALES_FROM_CLAUSE = f"FROM ({WIDE_SALES_SQL}) WHERE known_game AND platform IS NOT NULL AND country IS NOT NULL"
OCTOBER = date(2025, 10, 1)
NEW_YEAR = date(2025, 1, 1)


@pytest.fixture(scope="module")
def generated(spark, data_dir):
    return read_star(spark, str(data_dir / "sf0.01"))


def is_large_dataset(conn):
    return conn.sql("SELECT count(*) >= 500 FROM games").fetchall()[0][0]


def shuffle_rows(df):
    return df.repartition(5).sortWithinPartitions(F.hash(*df.columns))


def test_fit_margins_converges_on_nearly_diagonal_matrix():
    rng = np.random.default_rng(5)
    for _ in range(50):
        seed_matrix = np.where(
            rng.random((5, 7)) < 0.2, 10 ** rng.uniform(3, 13, (5, 7)), 1.0
        )
        target_shares = [
            weights / weights.sum()
            for weights in (10 ** rng.uniform(-4, 2, n) for n in (5, 7))
        ]
        cells, _ = fit_margins(
            seed_matrix.ravel(), np.indices((5, 7)).reshape(2, -1), target_shares
        )
        assert np.allclose(
            cells.reshape(5, 7).sum(axis=1), target_shares[0], rtol=1e-10, atol=0
        )
        assert np.allclose(
            cells.reshape(5, 7).sum(axis=0), target_shares[1], rtol=1e-10, atol=0
        )


def test_fit_multiplicative_recovers_true_factors_from_incomplete_table():
    rows = [1, 1, 2, 2, 3]
    columns = ["a", "b", "a", "b", "b"]
    exposure = [1, 2, 3, 4, 5]
    true_factors = [{1: 10, 2: 30, 3: 5}, {"a": 0.5, "b": 2}]
    observed = [
        n * true_factors[0][r] * true_factors[1][c]
        for n, r, c in zip(exposure, rows, columns)
    ]
    fitted_factors = fit_multiplicative(exposure, observed, rows, columns)
    assert fitted_factors == list(map(pytest.approx, true_factors))


def test_balanced_plan_matches_both_margins_and_preserves_odds_ratios(
    spark, any_folder
):
    plan_df = models.balance_market_plan(spark, any_folder)
    conn = connect_duckdb(any_folder)
    expected_sql = f"""
        WITH sales AS (FROM ({WIDE_SALES_SQL}) WHERE platform IS NOT NULL AND country IS NOT NULL)
        SELECT quarter, platform_id, country_id,
               coalesce(sum(units_sold), 0)::BIGINT AS actual_units
        FROM (SELECT quarter, platform_id, country_id
              FROM (SELECT DISTINCT quarter FROM sales), platforms, countries)
        LEFT JOIN sales USING (quarter, platform_id, country_id) GROUP BY ALL
    """
    assert_matches_sql(plan_df.drop("balanced_units"), conn, expected_sql)
    target_shares = {
        row[:2]: row[-1]
        for row in conn.sql(render_statement("normalize_weights")).fetchall()
    }
    for _, quarter_pdf in plan_df.toPandas().groupby("quarter"):
        total = quarter_pdf.actual_units.sum()
        for dimension in ("platform", "country"):
            for member_id, units in (
                quarter_pdf.groupby(f"{dimension}_id").balanced_units.sum().items()
            ):
                assert units == pytest.approx(
                    target_shares[dimension, member_id] * total, rel=1e-9
                )
        scaled_pdf = quarter_pdf.assign(
            factor=quarter_pdf.balanced_units / (quarter_pdf.actual_units + 1)
        )
        factors = scaled_pdf.pivot(
            index="platform_id", columns="country_id", values="factor"
        ).to_numpy()
        assert np.allclose(
            factors * factors[0, 0], np.outer(factors[:, 0], factors[0]), atol=0
        )


def test_fitted_demand_matches_observed_total_per_band(spark, any_folder):
    fitted_df = models.fit_demand_factors(spark, any_folder)
    expected_sql = f"""
        SELECT 1 + len([1 FOR p IN [0.01, 15, 30, 50] IF price >= p])::INT AS price_band,
               if(score IS NULL, 1, 2 + len([1 FOR s IN [90, 80, 70, 60] IF score < s]))::INT
                   AS review_band,
               1 + len([1 FOR a IN [0, 1, 3, 7, 19] IF age >= a])::INT AS age_band,
               month(month)::INT AS month_number,
               count(*) AS observations, sum(units)::BIGINT AS actual_units
        FROM (SELECT game_id, month, base_price_usd AS price, positive_review_pct AS score,
                     datediff('month', date_trunc('month', release_date), month) AS age,
                     sum(units_sold) AS units
              FROM ({WIDE_SALES_SQL}) WHERE known_game GROUP BY ALL)
        WHERE units > 0 AND coalesce(age, 0) >= 0 GROUP BY 1, 2, 3, 4
    """
    assert_matches_sql(
        fitted_df.drop("fitted_units"), connect_duckdb(any_folder), expected_sql
    )
    cells_pdf = fitted_df.selectExpr(
        "*", "observations * fitted_units AS expected"
    ).toPandas()
    for band_column in fitted_df.columns[:4]:
        for _, band_pdf in cells_pdf.groupby(band_column):
            assert band_pdf.expected.sum() == pytest.approx(
                band_pdf.actual_units.sum(), rel=1e-9
            )


def test_forecasts_cover_all_games_with_sales_and_beat_naive_baseline(
    spark, any_folder
):
    forecasts_df = models.forecast_game_units(spark, any_folder)
    conn = connect_duckdb(any_folder)
    expected_sql = f"""
        SELECT game_id, target::DATE AS month,
               coalesce(sum(units_sold) FILTER (s.month = target), 0)::BIGINT AS actual_units,
               coalesce(sum(units_sold) FILTER (s.month = '2025-09-01'), 0)::BIGINT AS naive_units
        FROM ({WIDE_SALES_SQL}) s, range(DATE '2025-10-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(target)
        WHERE known_game GROUP BY 1, 2 HAVING min(sale_date) < '2025-10-01'
    """
    assert_matches_sql(forecasts_df.drop("forecast_units"), conn, expected_sql)
    forecasts_pdf = forecasts_df.toPandas()
    assert all(0 <= units < np.inf for units in forecasts_pdf.forecast_units)
    if is_large_dataset(conn):
        abs_errors = (
            forecasts_pdf[["forecast_units", "naive_units"]]
            .sub(forecasts_pdf.actual_units, axis=0)
            .abs()
            .sum()
        )
        assert abs_errors.forecast_units <= 0.9 * abs_errors.naive_units


def test_forecasts_ignore_future_sales_and_row_order(generated):
    training_star = generated.replace(
        game_sales=shuffle_rows(generated.game_sales.where(f"sale_date < '{OCTOBER}'"))
    )
    expected, actual = (
        sorted(row[:3] for row in collect_rows(forecast_game_units(star, OCTOBER)))
        for star in (generated, training_star)
    )
    assert expected == actual


def test_oldest_sales_affect_forecasts(generated):
    scaled_units = expr("IF(sale_date < '2023-04-01', 100 * units_sold, units_sold)")
    modified_star = generated.replace(
        game_sales=generated.game_sales.withColumn("units_sold", scaled_units)
    )
    original_rows, modified_rows = (
        sorted(collect_rows(forecast_game_units(s, OCTOBER)))
        for s in (generated, modified_star)
    )
    assert original_rows != modified_rows


def test_classifier_scores_all_games_and_meets_holdout_auc_threshold(spark, any_folder):
    predictions_df = models.classify_indie_games(spark, any_folder)
    conn = connect_duckdb(any_folder)
    expected_sql = """
        SELECT game_id, is_indie,
               if(is_indie IS NULL, 'unlabeled', if(year(created_at) >= 2025, 'test', 'train'))
                   AS split
        FROM games
    """
    assert_matches_sql(
        predictions_df.select("game_id", "split", "is_indie"), conn, expected_sql
    )
    rows = predictions_df.collect()
    assert all(0 <= row.indie_probability <= 1 for row in rows)
    assert all(row.predicted_indie == (row.indie_probability >= 0.5) for row in rows)
    if is_large_dataset(conn):
        holdout_rows = [row for row in rows if row.split == "test"]
        indie_scores, non_indie_scores = (
            np.array(
                [row.indie_probability for row in holdout_rows if row.is_indie == label]
            )
            for label in (True, False)
        )
        assert (indie_scores[:, None] > non_indie_scores).mean() >= 0.75


def test_classifier_ignores_holdout_labels_and_indie_genre(generated):
    flipped_label = expr(f"IF(created_at >= '{NEW_YEAR}', NOT is_indie, is_indie)")
    indie_genre_df = generated.genres.where("name = 'Indie'")
    modified_star = generated.replace(
        games=shuffle_rows(generated.games.withColumn("is_indie", flipped_label)),
        game_genres=generated.game_genres.join(indie_genre_df, "genre_id", "left_anti"),
    )
    expected, actual = (
        {row[0]: row[3] for row in collect_rows(classify_indie_games(star, NEW_YEAR))}
        for star in (generated, modified_star)
    )
    assert expected == actual


def test_classifier_handles_single_class(small):
    games_df = small.games.where("is_indie IS NOT FALSE")
    assert all(
        row.predicted_indie
        for row in classify_indie_games(
            small.replace(games=games_df), NEW_YEAR
        ).collect()
    )


def test_models_run_in_session_with_observed_metrics(spark, generated):
    metrics = WriteMetrics(expr("count(*) AS rows"))
    metrics.watch(spark.range(3)).collect()
    assert metrics.result().rows == 3
    assert (
        len(classify_indie_games(generated, NEW_YEAR).collect())
        == generated.games.count()
    )
    assert {row.segment for row in segment_games(generated).collect()} == {
        1,
        2,
        3,
        4,
        5,
    }


def test_segments_have_low_inertia_and_correct_centroid_distances(spark, any_folder):
    segments_df = models.segment_games(spark, any_folder)
    conn = connect_duckdb(any_folder)
    totals_sql = f"SELECT game_id, sum(units_sold)::BIGINT AS total_units {KNOWN_SALES_FROM_CLAUSE} GROUP BY 1"
    assert_matches_sql(
        segments_df.select("game_id", "total_units"),
        conn,
        f"{totals_sql} HAVING total_units > 0",
    )
    games_pdf = segments_df.toPandas().set_index("game_id")
    if games_pdf.empty:
        return
    member_expr = "unnest(['p' || platform, 'c' || country]) AS member"
    sales = conn.sql(
        f"SELECT game_id, {member_expr}, units_sold {KNOWN_SALES_FROM_CLAUSE}"
    )
    units_pdf = sales.df().pivot_table(
        "units_sold", "game_id", "member", "sum", fill_value=0
    )
    profiles_pdf = units_pdf.loc[games_pdf.index].div(games_pdf.total_units, axis=0)
    residuals_pdf = profiles_pdf - profiles_pdf.groupby(games_pdf.segment).transform(
        "mean"
    )
    assert set(games_pdf.segment) == {1, 2, 3, 4, 5}
    assert np.allclose(
        np.linalg.norm(residuals_pdf, axis=1), games_pdf.distance, rtol=0, atol=1e-9
    )
    if is_large_dataset(conn):
        total_sum_of_squares = (
            ((profiles_pdf - profiles_pdf.mean()) ** 2).to_numpy().sum()
        )
        assert (games_pdf.distance**2).sum() <= 0.6 * total_sum_of_squares


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_assigns_one_segment_per_profile_for_up_to_five_profiles(spark, profiles):
    markets = [(1, 1), (1, 2), (2, 1), (2, 2), (3, 3)][:profiles]
    market_by_game = {
        game_id: markets[min(game_id, profiles - 1)] for game_id in range(300)
    }
    star = make_star(
        spark,
        platforms=SMALL_DATASET["platforms"],
        countries=SMALL_DATASET["countries"],
        games=[(game_id, None, "Some Game") for game_id in market_by_game],
        game_sales=[
            (g, g, *market, "2024-01-01", 1 + g, "0")
            for g, market in market_by_game.items()
        ],
    )
    assignments = {
        (market_by_game[row.game_id], row.segment)
        for row in segment_games(star).collect()
    }
    assert sorted(segment for _, segment in assignments) == list(range(1, profiles + 1))


def test_segments_ignore_row_order(generated):
    shuffled_star = generated.replace(game_sales=shuffle_rows(generated.game_sales))
    expected, actual = (
        sorted(row[:3] for row in collect_rows(segment_games(s)))
        for s in (generated, shuffled_star)
    )
    assert expected == actual


def test_recommendations_exclude_seen_markets_and_beat_popularity_baseline(
    spark, any_folder
):
    conn = connect_duckdb(any_folder)
    all_markets = conn.sql(
        "SELECT platform_id, country_id FROM platforms, countries"
    ).fetchall()
    seen_markets, holdout_pairs = {}, set()
    sales_sql = f"SELECT game_id, (platform_id, country_id), year(sale_date) < 2025 {KNOWN_SALES_FROM_CLAUSE}"
    for game_id, market, is_training in conn.sql(sales_sql).fetchall():
        if is_training:
            seen_markets.setdefault(game_id, set()).add(market)
        else:
            holdout_pairs.add((game_id, market))

    recs_by_game = {game_id: [] for game_id in seen_markets}
    for game_id, *recommendation in sorted(
        collect_rows(models.recommend_markets(spark, any_folder))
    ):
        recs_by_game[game_id].append(recommendation)
    for game_id, rows in recs_by_game.items():
        markets, scores = [tuple(row[1:3]) for row in rows], [row[3] for row in rows]
        assert [row[0] for row in rows] == [1, 2, 3][
            : len(all_markets) - len(seen_markets[game_id])
        ]
        assert len(set(markets) & (set(all_markets) - seen_markets[game_id])) == len(
            rows
        )
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
        assert [row[4] for row in rows] == [
            (game_id, market) in holdout_pairs for market in markets
        ]

    if is_large_dataset(conn):
        popular_markets = sorted(
            all_markets,
            key=lambda m: (-sum(m in markets for markets in seen_markets.values()), m),
        )
        baseline_pairs = {
            (g, m)
            for g in seen_markets
            for m in [m for m in popular_markets if m not in seen_markets[g]][:3]
        }
        assert sum(
            row[4] for rows in recs_by_game.values() for row in rows
        ) >= 1.1 * len(baseline_pairs & holdout_pairs)


def test_recommendations_ignore_future_sales_and_row_order(generated):
    training_star = generated.replace(
        game_sales=shuffle_rows(generated.game_sales.where(f"sale_date < '{NEW_YEAR}'"))
    )
    expected, actual = (
        sorted(row[:5] for row in collect_rows(recommend_markets(star, NEW_YEAR)))
        for star in (generated, training_star)
    )
    assert expected == actual
