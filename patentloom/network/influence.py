"""Weighted PageRank of inventors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode_outer,
    lit,
    pmod,
    posexplode,
    sequence,
)

from patentloom.network.graph import (
    LARGE_TEAM_THRESHOLD,
    Network,
    to_directed_edges,
    with_partner_sums,
    team_edges,
)
from patentloom.operators.joins import lookup_join
from patentloom.operators.running import in_blocks
from patentloom.operators.scratch import materialize
from patentloom.store.tables import Store

# Approximate maximum adjacency list size, so a hub's edges are spread across many tasks.
LIST_SIZE = 2000
# Iterations in one query plan reuse a single shuffle of the adjacency lists. Scores are
# materialized between plans.
ITERATIONS_PER_PLAN = 5


def pagerank(
    store: Store,
    iterations: int = 20,
    damping: float = 0.85,
    crowd_size: int = LARGE_TEAM_THRESHOLD,
) -> DataFrame:
    """Compute the weighted PageRank of each non-isolated inventor. The scores sum to 1.

    Each iteration distributes an inventor's score to their partners in proportion to their shared
    patents. Contributions are scaled by `damping`, and the remainder is distributed uniformly.
    """
    network = Network.of(store)
    small_teams, large_teams = network.teams_and_crowds(crowd_size)
    directed_edges = to_directed_edges(materialize(team_edges(small_teams), "edges"))
    if large_teams is not None:
        large_teams = in_blocks(large_teams, ["patent_id", "node"])
    nodes = materialize(_connected_nodes(directed_edges, large_teams), "strengths")
    adjacency_lists = materialize(
        _build_adjacency_lists(directed_edges, nodes), "arc-lists"
    )

    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.withColumn("pagerank", lit(uniform_score))
    checkpoint = None
    for iteration in range(1, iterations + 1):
        scores = (
            _compute_contributions(scores, adjacency_lists, large_teams)
            .unionByName(nodes, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("strength").alias("strength"),
                F.max("lists").alias("lists"),
                ((1 - damping) * uniform_score + damping * F.sum("received")).alias(
                    "pagerank"
                ),
            )
        )
        # With large teams the scores are read several times, so materialize every iteration.
        if large_teams is not None or iteration % ITERATIONS_PER_PLAN == 0:
            scores = checkpoint = materialize(scores, "scores", replacing=checkpoint)
    return network.named(scores).select("inventor_id", "pagerank")


def _connected_nodes(
    directed_edges: DataFrame, large_teams: DataFrame | None
) -> DataFrame:
    """Return non-isolated nodes with weighted degree (`strength`) and adjacency `lists` count."""
    node_weights = directed_edges.select(
        col("src").alias("node"), "weight", lit(1).alias("arcs")
    )
    if large_teams is not None:
        partner_counts = with_partner_sums(
            large_teams.withColumn("value", lit(1)), "patent_id"
        )
        node_weights = node_weights.union(
            partner_counts.select("node", "received", lit(0))
        )
    list_count = (F.sum("arcs") / LIST_SIZE).cast("int") + 1
    nodes = node_weights.groupBy("node").agg(
        F.sum("weight").alias("strength"), list_count.alias("lists")
    )
    return nodes.filter(col("strength") > 0)


def _build_adjacency_lists(directed_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return (
        lookup_join(
            directed_edges.withColumnRenamed("src", "node"),
            nodes,
            "node",
            spread_by="dst",
        )
        .select("node", pmod(F.hash("dst"), "lists").alias("list"), "dst", "weight")
        .repartition("node", "list")
        .groupBy("node", "list")
        .agg(
            collect_list("dst").alias("partners"),
            collect_list("weight").alias("weights"),
        )
    )


def _compute_contributions(
    scores: DataFrame, adjacency_lists: DataFrame, large_teams: DataFrame | None
) -> DataFrame:
    """Return the unaggregated PageRank contributions (`received`) for each `node`."""
    normalized_scores = scores.select(
        "node", "lists", (col("pagerank") / col("strength")).alias("value")
    )
    edge_contributions = (
        normalized_scores.withColumn(
            "list", explode_outer(sequence(lit(0), col("lists") - 1))
        )
        .join(adjacency_lists, ["node", "list"])
        .select("value", "weights", posexplode("partners").alias("place", "node"))
        .select("node", (col("value") * col("weights")[col("place")]).alias("received"))
    )
    if large_teams is None:
        return edge_contributions
    team_contributions = with_partner_sums(
        lookup_join(large_teams, normalized_scores, "node", spread_by="patent_id"),
        "patent_id",
    )
    return edge_contributions.union(team_contributions.select("node", "received"))
