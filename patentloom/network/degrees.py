"""Node degrees: the number of distinct partners of each inventor."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    max_by,
    struct,
    xxhash64,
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


def degrees(store: Store, crowd_size: int = LARGE_TEAM_THRESHOLD) -> DataFrame:
    """Return each non-isolated inventor's degree, with the network's node and edge counts."""
    network = Network.of(store)
    small_teams, large_teams = network.teams_and_crowds(crowd_size)
    directed_edges = to_directed_edges(team_edges(small_teams))
    increments = (
        _degree_increments(directed_edges)
        if large_teams is None
        else _degrees_with_large_teams(directed_edges, large_teams)
    )
    node_degrees = materialize(
        increments.groupBy("node")
        .agg(F.sum("partners").alias("degree"))
        .filter("degree > 0"),
        "degrees",
    )
    node_count, degree_sum = node_degrees.agg(
        count("*"), coalesce(F.sum("degree"), lit(0))
    ).first()
    return network.named(node_degrees).select(
        "inventor_id",
        "degree",
        lit(node_count).cast("bigint").alias("node_count"),
        lit(degree_sum // 2).cast("bigint").alias("edge_count"),
    )


def _degree_increments(directed_edges: DataFrame) -> DataFrame:
    return directed_edges.select(col("src").alias("node"), lit(1).alias("partners"))


def _degrees_with_large_teams(
    directed_edges: DataFrame, large_teams: DataFrame
) -> DataFrame:
    """Count large-team partners without generating pairs, and add the rest from `directed_edges`.

    Partners in an inventor's largest team, the primary team (`home`), are only counted. For their
    other large teams, only members outside the primary team are enumerated, and only once per
    cohort (`circle`): the inventors who belong to exactly the same large teams.
    """
    team_sizes = large_teams.groupBy("patent_id").count()
    fingerprint = [bit_xor(xxhash64(lit(seed), "patent_id")) for seed in (1, 2)]
    cohorts = materialize(
        lookup_join(large_teams, team_sizes, "patent_id", spread_by="node")
        .groupBy("node", "known")
        .agg(
            concat_ws(":", *fingerprint).alias("circle"),
            max_by("patent_id", struct("count", "patent_id")).alias("home"),
        ),
        "circles",
    )
    team_members = large_teams.withColumnRenamed("patent_id", "home").withColumn(
        "value", lit(1)
    )
    primary_sums = with_partner_sums(in_blocks(team_members, ["home", "node"]), "home")

    secondary_teams = (
        lookup_join(large_teams.drop("known"), cohorts, "node", spread_by="patent_id")
        .filter(col("patent_id") != col("home"))
        .select(
            "circle",
            "home",
            "patent_id",
            xxhash64("home", "patent_id").alias("overlap"),
        )
        .distinct()
    )
    secondary_members = lookup_join(
        large_teams,
        secondary_teams.drop("circle").distinct(),
        "patent_id",
        spread_by="node",
    )
    non_primary_members = materialize(
        secondary_members.join(team_members, ["home", "node"], "left_anti"), "outsiders"
    )
    candidate_partners = (
        lookup_join(non_primary_members, secondary_teams, "overlap", spread_by="node")
        .select("circle", "node", "known", lit(1).alias("value"))
        .distinct()
    )
    cohort_members = cohorts.drop("home").withColumn("value", lit(0))
    neighbourhoods = in_blocks(
        candidate_partners.unionByName(cohort_members), ["circle", "node"]
    )
    large_team_increments = [
        sums.join(cohorts, [group_col, "node"], "left_semi").selectExpr(
            "node", "received AS partners"
        )
        for group_col, sums in (
            ("home", primary_sums),
            ("circle", with_partner_sums(neighbourhoods, "circle")),
        )
    ]

    uncounted_edges = (
        lookup_join(
            directed_edges,
            cohorts.withColumnRenamed("node", "src"),
            "src",
            "left",
            spread_by="dst",
        )
        .join(
            team_members.withColumnRenamed("node", "dst"), ["home", "dst"], "left_anti"
        )
        .join(
            neighbourhoods.withColumnRenamed("node", "dst"),
            ["circle", "dst"],
            "left_anti",
        )
    )
    return reduce(
        DataFrame.unionByName,
        [*large_team_increments, _degree_increments(uncounted_edges)],
    )
