"""Connected components of the network, computed by iterative graph contraction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    xxhash64,
)

from patentloom.network.contraction import resolve_final_labels, relabel
from patentloom.network.graph import Network, to_directed_edges, star_edges
from patentloom.operators.joins import hot_keys, salted_join
from patentloom.operators.scratch import materialize
from patentloom.store.tables import Store

_TIE_BREAK_RANGE = 1 << 20


def components(store: Store) -> DataFrame:
    """Return each non-isolated inventor's component id (its smallest inventor id) and size."""
    network = Network.of(store)
    return network.describe_groups(
        label_connected_components(star_edges(network.members())), "component"
    )


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` in the edge list a `label` that identifies its connected component.

    Each iteration merges the nodes that choose the same representative. A hub's whole neighbourhood
    is merged at once and a path shrinks by a constant factor, so few iterations are needed and each
    processes a smaller graph than the last.
    """
    edges = materialize(edges.select("src", "dst"), "edges")
    label_mappings: list[DataFrame] = []
    while not label_mappings or not edges.isEmpty():
        directed_edges = to_directed_edges(edges)
        hubs = hot_keys(directed_edges, "src")
        label_mappings.append(
            materialize(
                _choose_representatives(directed_edges, hubs, len(label_mappings)),
                "leaders",
            )
        )
        contracted = relabel(edges, label_mappings[-1], hubs).filter(
            col("src") != col("dst")
        )
        endpoints = [
            least("src", "dst").alias("src"),
            greatest("src", "dst").alias("dst"),
        ]
        edges = materialize(
            contracted.select(*endpoints).distinct(), "edges", replacing=edges
        )
    return resolve_final_labels(label_mappings)


def _choose_representatives(
    directed_edges: DataFrame, hubs: Sequence[int], iteration: int
) -> DataFrame:
    """Label each node with the highest-degree of itself and its neighbours; break ties randomly."""
    tie_breaker = pmod(xxhash64("dst", lit(iteration)), lit(_TIE_BREAK_RANGE))
    priorities = directed_edges.groupBy("dst").agg(
        (count("*") * _TIE_BREAK_RANGE + tie_breaker).alias("standing")
    )
    return (
        salted_join(directed_edges, priorities, "dst", hot=hubs, spread_by="src")
        .unionByName(priorities.withColumn("src", col("dst")))
        .groupBy(col("src").alias("node"))
        .agg(max_by("dst", "standing").alias("label"))
    )
