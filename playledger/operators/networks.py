"""Find connected components of publishers and developers linked by shared games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from playledger.functions.arithmetic import sum_money
from playledger.operators.catalog import UNKNOWN_STUDIO
from playledger.operators.joins import lookup_join
from playledger.operators.rollups import sales_totals
from playledger.sources.scratch import materialize
from playledger.star import Star


def _with_lowest_neighbor(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbor via aggregate and join, avoiding skew on hub nodes."""
    min_neighbors = edges.groupBy("node").agg(expr("min(neighbor) AS lowest"))
    return lookup_join(edges, min_neighbors, "node", spread_by="neighbor")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbor, neighbor, node) AS (node, neighbor)"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbor has degree one."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) AS edges"), expr("min(neighbor) AS lowest"))
    )
    return degrees.where("lowest < node AND edges > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum node id reachable from it.

    ``edges`` has two numeric columns. Each component's minimum node is omitted from the result.
    The algorithm alternates large-star and small-star steps (Kiveris et al., 2014). The edge count
    never grows, and the number of iterations is logarithmic rather than linear in path length.
    """
    pairs = edges.toDF("a", "b").where("a <> b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbor").distinct()
    )
    while not _is_star_forest(edges):
        large_star_edges = materialize(
            _with_lowest_neighbor(_symmetrize_edges(edges))
            .where("neighbor > node")
            .selectExpr("neighbor AS node", "least(node, lowest) AS neighbor")
        )
        edges = materialize(
            _with_lowest_neighbor(large_star_edges)
            .selectExpr(
                "IF(neighbor = lowest, node, neighbor) AS node", "lowest AS neighbor"
            )
            .distinct()
        )
    return edges.withColumnRenamed("neighbor", "component")


def studio_networks(star: Star) -> DataFrame:
    """Return each linked publisher and developer with its network's id, size and revenue.

    The placeholder studio is excluded because it would connect unrelated studios.
    """
    games = star.games.join(sales_totals(star.game_sales, "game_id"), "game_id", "left")
    for table, join_key in (
        ("publishers", "publisher_id"),
        ("developers", "developer_id"),
    ):
        known_studios = (
            star[table].where(col("name") != UNKNOWN_STUDIO).select(join_key)
        )
        games = lookup_join(
            games, known_studios, join_key, "left_semi", "game_id", keys_like=star.games
        )
    studio_pairs = materialize(
        games.groupBy("publisher_id", "developer_id").agg(
            expr("count(*) AS games"), sum_money("revenue_usd").alias("revenue")
        )
    )

    # Represent each developer by its minimum publisher id, reducing the graph to publishers.
    min_publishers = studio_pairs.groupBy("developer_id").agg(
        expr("min(publisher_id) AS node")
    )
    edges = lookup_join(studio_pairs, min_publishers, "developer_id").select(
        "publisher_id", "node"
    )
    publishers = studio_pairs.groupBy(expr("publisher_id AS node")).agg(
        expr("sum(games) AS games"), sum_money("revenue").alias("revenue")
    )
    members = publishers.selectExpr(
        "'publisher' AS role", "node AS member_id", "*"
    ).unionByName(
        min_publishers.selectExpr(
            "'developer' AS role", "developer_id AS member_id", "node"
        ),
        allowMissingColumns=True,
    )
    members = lookup_join(
        members, connected_components(edges), "node", "left", "member_id"
    )
    members = materialize(
        members.withColumn("network_id", coalesce("component", "node"))
    )
    networks = members.groupBy("network_id").agg(
        expr("count(*) AS network_members"),
        expr("sum(games) AS network_games"),
        sum_money("coalesce(revenue, 0)").alias("network_revenue"),
    )
    return lookup_join(members, networks, "network_id", spread_by="member_id").select(
        "role", "member_id", *networks.columns
    )
