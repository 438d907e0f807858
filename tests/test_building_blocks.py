"""Check row numbering, skew-safe joins, rollups and connected components against brute force."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import spark_partition_id

from playledger.operators import joins
from playledger.operators.frames import collect_at_most
from playledger.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join
from playledger.operators.networks import connected_components
from playledger.operators.numbering import (
    assign_next_ids,
    compute_range_bounds,
    with_row_numbers,
    with_running_totals,
)
from playledger.operators.rollups import game_set_totals, totals_with_games
from playledger.sources.scratch import ScratchSpace
from playledger.sources.tables import create_local_dataframe
from tests.samples import make_dataframe


@pytest.fixture
def shuffling(spark):
    """Return a session with broadcast joins and adaptive partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_key_order_regardless_of_partitioning(spark, partitions):
    keys = random.Random(1).sample(range(-500, 5000), 900) + [
        2**62 + offset for offset in range(9)
    ]
    df = create_local_dataframe(
        spark, [(key,) for key in keys], "key bigint"
    ).repartition(partitions)
    row_numbers = dict(with_row_numbers(df, "n", ["key"]).collect())
    assert row_numbers == {
        key: row_number for row_number, key in enumerate(sorted(keys), 1)
    }


def test_running_totals_reset_per_partition(spark):
    df = spark.range(300).selectExpr(
        "id % 3 AS part", "id DIV 10 AS major", "id AS minor"
    )
    totals = with_running_totals(df, {"total": "minor"}, ["-major", "minor"], ["part"])
    actual = {row.minor: row.total for row in totals.collect()}
    for partition in range(3):
        sorted_values = sorted(
            range(partition, 300, 3), key=lambda value: (-(value // 10), value)
        )
        assert [actual[value] for value in sorted_values] == list(
            accumulate(sorted_values)
        )


def test_new_ids_start_after_max_id_or_at_one(spark):
    new_df = create_local_dataframe(spark, [(30,), (10,)], "key int")
    existing_df = create_local_dataframe(spark, [(2,), (2**40,)], "id bigint")
    assert (
        dict(assign_next_ids(new_df, existing_df, "id", ["key"]).collect())[10]
        == 2**40 + 1
    )
    assert dict(
        assign_next_ids(new_df, existing_df.limit(0), "id", ["key"]).collect()
    ) == {10: 1, 30: 2}


def test_range_bounds_of_large_input_are_balanced_despite_outlier(spark):
    df = spark.range(20_000_000).selectExpr("IF(id = 0, 1e18, id) AS key")
    bounds = [0, *compute_range_bounds(df, "key"), 20_000_000]
    assert max(high - low for low, high in zip(bounds, bounds[1:])) < 20_000_000 / 16


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(shuffling, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id % 200 END AS key"
    df = shuffling.range(6000).selectExpr("id", key_expr)
    lookup_df = shuffling.range(100).selectExpr("id AS key", "-id AS value")
    salted_df = lookup_join(df, lookup_df, "key", how, spread_by="id")
    assert Counter(salted_df.collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )


def test_lookup_join_distributes_hot_key_across_partitions(shuffling):
    df = shuffling.range(80_000).selectExpr("id", "IF(id % 2 = 0, 7, id) AS key")
    lookup_df = shuffling.range(80_000).selectExpr("id AS key")
    partition_sizes = (
        lookup_join(df, lookup_df, "key", spread_by="id")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < 80_000 / 4


def test_game_set_rollup_gives_exact_distinct_counts(spark):
    rng = random.Random(2)
    game_ids = [-65, -64, -1, 0, 1, 63, 64, 127, 2**40, 2**40 + 64]
    sales = [
        (
            n,
            rng.choice(game_ids),
            rng.randrange(3),
            rng.randrange(4),
            "2024-01-01",
            1,
            "1",
        )
        for n in range(40)
    ]
    game_sets = game_set_totals(
        make_dataframe(spark, "game_sales", sales), "platform_id", "country_id"
    )
    counts = totals_with_games(game_sets, "platform_id").select(
        "platform_id", "distinct_games"
    )
    assert dict(counts.collect()) == {
        p: len({s[1] for s in sales if s[2] == p}) for p in range(3)
    }


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path_nodes = rng.sample(range(1000, 1400), 400)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2999, leaf) for leaf in range(2000, 2200)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(-100, 100), rng.randrange(-100, 100)) for _ in range(120)]

    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    actual = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (n, min(component))
        for n, component in components.items()
        if n != min(component)
    )


def test_collect_at_most_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")


def test_many_to_many_join_distributes_hot_keys_on_either_side(spark, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_TILE", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    left = session.range(1010).selectExpr(
        "id AS one", "IF(id < 1000, 0, id - 999) AS key"
    )
    right = session.range(1005).selectExpr(
        "id AS other", "IF(id < 1000, 1, id % 1000 * 3) AS key"
    )
    with ScratchSpace(session) as scratch:
        joined_df = joins.join_many_to_many(left, right, ["key"], scratch)
        assert sorted(joined_df.collect()) == sorted(left.join(right, "key").collect())
        partition_sizes = Counter(joined_df.select(spark_partition_id()).collect())
    assert max(partition_sizes.values()) < 500
