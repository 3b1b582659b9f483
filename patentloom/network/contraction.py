"""Graph contraction: merge groups of nodes and map the original nodes to their final labels.

Each iteration produces a mapping from `node` to `label`. Its labels are the next iteration's nodes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from patentloom.operators.joins import lookup_join, salted_join


def relabel(
    edges: DataFrame, label_mapping: DataFrame, hubs: Sequence[int]
) -> DataFrame:
    """Replace both endpoints of each edge with their labels."""
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        labels = label_mapping.select(
            col("node").alias(endpoint), col("label").alias(f"{endpoint}_label")
        )
        edges = salted_join(edges, labels, endpoint, hot=hubs, spread_by=other_endpoint)
    return edges.drop("src", "dst").withColumnsRenamed(
        {"src_label": "src", "dst_label": "dst"}
    )


def resolve_final_labels(label_mappings: Sequence[DataFrame]) -> DataFrame:
    """Resolve each original node's final label, joining the mappings in reverse, smallest first."""
    labels = label_mappings[-1].select("node", "label")
    for mapping in reversed(label_mappings[:-1]):
        later_labels = labels.toDF("label", "later_label")
        labels = lookup_join(
            mapping, later_labels, "label", "left", spread_by="node"
        ).select("node", coalesce("later_label", "label").alias("label"))
    return labels
