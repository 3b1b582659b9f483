"""The representation of the co-inventor network used by the graph algorithms.

Two inventors of a patent are partners if the one with the smaller id is `known`, i.e. present in
the inventors table. Inventor ids are mapped to order-preserving integer `node` ids, which are far
cheaper to shuffle.

Only teams of up to `LARGE_TEAM_THRESHOLD` members are expanded into pairs. Larger teams are kept as
membership rows, from which `with_partner_sums` computes the same results in linear time.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from patentloom.operators.joins import lookup_join
from patentloom.operators.pairs import bounded_pairs, large_groups
from patentloom.operators.running import with_running_sums
from patentloom.operators.scratch import materialize, materialize_if_needed
from patentloom.store.tables import Store

LARGE_TEAM_THRESHOLD = 200


@dataclass(frozen=True)
class Network:
    """Patent-inventor `links`, and `nodes` mapping each linked inventor to `node` and `known`."""

    links: DataFrame
    nodes: DataFrame

    @classmethod
    def of(cls, store: Store) -> Self:
        known_inventors = store.inventors.select(
            "inventor_id", lit(True).alias("known")
        )
        nodes = (
            store.patent_inventors.select("inventor_id")
            .distinct()
            .join(known_inventors, "inventor_id", "left")
            .fillna({"known": False})
            .orderBy("inventor_id")
            .withColumn("node", monotonically_increasing_id())
        )
        return cls(store.patent_inventors, materialize(nodes, "nodes"))

    def members(self) -> DataFrame:
        """Return the members of all teams as `patent_id`, `node` and `known`."""
        return self._numbered(self.links)

    def teams_and_crowds(
        self, size_threshold: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the members of small teams and of large teams (None if no team is large)."""
        large_team_ids = large_groups(self.links, "patent_id", size_threshold)
        if large_team_ids.isEmpty():
            return self.members(), None
        small_teams, large_teams = (
            self._numbered(
                lookup_join(
                    self.links,
                    large_team_ids,
                    "patent_id",
                    how,
                    spread_by="inventor_id",
                )
            )
            for how in ("left_anti", "left_semi")
        )
        return small_teams, materialize(large_teams.distinct(), "crowds")

    def named(
        self, df: DataFrame, node_col: str = "node", output_col: str = "inventor_id"
    ) -> DataFrame:
        """Look up the inventor id for each node id in `node_col` and add it as `output_col`."""
        id_lookup = self.nodes.select(
            col("node").alias(node_col), col("inventor_id").alias(output_col)
        )
        return df.join(id_lookup, node_col)

    def describe_groups(self, labels: DataFrame, prefix: str) -> DataFrame:
        """Map `node` and `label` to the inventor id and its group's smallest id and size."""
        labels = materialize_if_needed(labels, "labels")
        group_stats = labels.groupBy("label").agg(
            F.min("node").alias("first"), count("*").alias(f"{prefix}_size")
        )
        labels_with_stats = lookup_join(
            labels,
            self.named(group_stats, "first", f"{prefix}_id"),
            "label",
            spread_by="node",
        )
        return self.named(labels_with_stats).select(
            "inventor_id", f"{prefix}_id", f"{prefix}_size"
        )

    def _numbered(self, links: DataFrame) -> DataFrame:
        return lookup_join(
            links, self.nodes, "inventor_id", spread_by="patent_id"
        ).drop("inventor_id")


def team_edges(teams: DataFrame) -> DataFrame:
    """Build edges (`src` < `dst`) within bounded-size teams; `weight` counts shared patents."""
    return (
        bounded_pairs(teams, "patent_id", "node")
        .filter("low.known")
        .groupBy(col("low.node").alias("src"), col("high.node").alias("dst"))
        .agg(count("*").alias("weight"))
    )


def filter_members_with_partners(members: DataFrame) -> DataFrame:
    """Keep members with a partner in their team, adding its smallest known node as `src`."""
    members = materialize_if_needed(members, "members")
    star_centres = (
        members.groupBy("patent_id")
        .agg(
            F.min(when(col("known"), col("node"))).alias("src"),
            F.max("node").alias("last"),
        )
        .filter(col("src") < col("last"))
    )
    return (
        lookup_join(members, star_centres, "patent_id", spread_by="node")
        .filter("node >= src")
        .drop("last")
    )


def star_edges(members: DataFrame) -> DataFrame:
    """Build edges from each team's smallest known node to every other member that has a partner.

    This preserves the connectivity of the team's full edge set with only one edge per member.
    """
    return (
        filter_members_with_partners(members)
        .filter(col("node") > col("src"))
        .groupBy("src", col("node").alias("dst"))
        .agg(count("*").alias("weight"))
    )


def to_directed_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed edges, one in each direction."""
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    endpoints = inline(array(struct("src", "dst"), reversed_edge))
    return edges.select(endpoints, *edges.drop("src", "dst").columns)


def with_partner_sums(members: DataFrame, team_col: str) -> DataFrame:
    """Add `received`: the sum of `value` over the member's partners in the team.

    Partners are the known members with a smaller node id and, if the member itself is known, all
    members with a larger one.

    Args:
        members: rows with `node`, `known`, `value`, and a `block` assigned in team and node order.
    """
    value, is_known = col("value"), col("known")
    known_value = when(is_known, value).otherwise(0)
    running_sums = with_running_sums(
        members, {"known_sum": known_value, "sum": value}, ["node"], [team_col]
    )
    preceding_sum = col("known_sum") - known_value
    following_sum = when(is_known, col("sum_total") - col("sum")).otherwise(0)
    return running_sums.select(
        *members.columns, (preceding_sum + following_sum).alias("received")
    )
