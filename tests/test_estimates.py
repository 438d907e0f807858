"""Samples and sketches must stay within their stated error bounds."""

from collections import Counter
from itertools import permutations
from math import prod, sqrt

import pytest

from playledger import read_star, read_table
from playledger.operators.markets import (
    MarketDimension,
    weighted_market_sample,
    weighted_sample_per_group,
)
from playledger.queries import planning
from playledger.queries.plain_sql import render_statement
from playledger.sources.tables import create_local_dataframe
from tests.compare import connect_duckdb, collect_rows

WIDE_SALES_SQL = render_statement("wide_sales")
WEIGHTS_DDL = "member_id bigint, weight bigint"


def assert_near_expectation(counts, probabilities):
    assert counts.keys() <= probabilities.keys()
    for outcome, probability in probabilities.items():
        expected = counts.total() * probability
        assert abs(counts[outcome] - expected) <= 5 * sqrt(expected) + 5, outcome


def test_draw_order_frequencies_match_weighted_probabilities(spark):
    weights = {10: 1, 20: 7, 30: 2, 40: 10}
    members = MarketDimension.of(
        "platform", create_local_dataframe(spark, list(weights.items()), WEIGHTS_DDL)
    )
    rows = sorted(
        collect_rows(
            weighted_sample_per_group(spark.range(40_000), members, 3, 3, seed=1)
        )
    )
    sampled_ids = [row[-1] for row in rows]
    probabilities = {
        order: prod(
            weights[m] / (20 - sum(map(weights.get, order[:i])))
            for i, m in enumerate(order)
        )
        for order in permutations(weights, 3)
    }
    assert_near_expectation(
        Counter(zip(sampled_ids[0::3], sampled_ids[1::3], sampled_ids[2::3])),
        probabilities,
    )


@pytest.mark.parametrize("page", [4096, 25])
def test_large_sample_follows_weights_without_growing_query_plan(
    spark, monkeypatch, page
):
    monkeypatch.setattr("playledger.operators.markets.MEMBERS_PER_PAGE", page)
    weights = [(member, 1 + 3 * (member % 2)) for member in range(60)]
    members = MarketDimension.of(
        "platform", create_local_dataframe(spark, weights, WEIGHTS_DDL)
    )
    small_sample, large_sample = (
        weighted_sample_per_group(spark.range(3000), members, k, k, 1) for k in (3, 50)
    )
    plans = (
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in (small_sample, large_sample)
    )
    assert len({plan.count("\n") for plan in plans}) == 1
    rows = collect_rows(large_sample)
    assert len({(group, member) for group, _, member in rows}) == len(rows) == 3000 * 50

    # Probability distribution of the number of high-weight members drawn so far.
    state_probs = {0: 1.0}
    for draw in range(50):
        high_weight_probs = {
            n: 4 * (30 - n) / (4 * (30 - n) + 30 - draw + n) for n in state_probs
        }
        probability = sum(state_probs[n] * high_weight_probs[n] for n in state_probs)
        counts = Counter(
            member % 2 for _, draw_number, member in rows if draw_number == draw + 1
        )
        assert_near_expectation(counts, {0: 1 - probability, 1: probability})
        state_probs = Counter(
            {n: p * (1 - high_weight_probs[n]) for n, p in state_probs.items()}
        ) + Counter({n + 1: p * high_weight_probs[n] for n, p in state_probs.items()})


@pytest.mark.parametrize("ids", [(), (5,), (5, 6)])
def test_sample_size_is_capped_at_population_size(spark, ids):
    members = MarketDimension.of(
        "country",
        create_local_dataframe(spark, [(member, 1) for member in ids], WEIGHTS_DDL),
    )
    rows = collect_rows(
        weighted_sample_per_group(spark.range(50), members, 3, 6, seed=1)
    )
    assert sorted((row[0], row[-1]) for row in rows) == [
        (g, m) for g in range(50) for m in ids
    ]


def test_market_sample_covers_all_planned_months_with_uniformly_distributed_sizes(
    spark, data_dir
):
    dataset_dir = str(data_dir / "sf0.001")
    rows = collect_rows(planning.weighted_market_sample(spark, dataset_dir))
    connection = connect_duckdb(dataset_dir)
    platforms = [row for row in rows if row[3] == 1]
    planned_months = connection.sql(
        f"SELECT game_id, month FROM ({render_statement('lifecycle_factors')})"
    ).fetchall()
    assert {row[:2] for row in rows} == set(planned_months)
    assert len({row[:2] + row[4:] for row in rows}) == len(rows)
    assert len({(*row[:2], row[4]) for row in platforms}) == len(platforms)
    platform_sizes = Counter(Counter(row[:2] for row in platforms).values())
    assert_near_expectation(platform_sizes, dict.fromkeys((2, 3, 4), 1 / 3))
    country_sizes = Counter(Counter(row[:3] for row in rows).values())
    assert_near_expectation(country_sizes, dict.fromkeys((3, 4, 5, 6), 1 / 4))

    normalized_weights = connection.sql(
        render_statement("normalize_weights")
    ).fetchall()
    first_draws = {
        "platform": Counter(row[4] for row in platforms if row[2] == 1),
        "country": Counter(row[5] for row in platforms),
    }
    for dimension, counts in first_draws.items():
        assert_near_expectation(
            counts,
            {row[1]: row[-1] for row in normalized_weights if row[0] == dimension},
        )


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_folder):
    star = read_star(spark, awkward_folder)
    weights = read_table(spark, awkward_folder, "market_weights")
    reordered_star = star.replace(
        games=star.games.repartition(5), platforms=star.platforms.orderBy("name")
    )
    sample = sorted(collect_rows(weighted_market_sample(star, weights)))
    assert (
        sorted(collect_rows(weighted_market_sample(reordered_star, weights))) == sample
    )
    assert (
        sorted(collect_rows(weighted_market_sample(star, weights, seed=43))) != sample
    )
