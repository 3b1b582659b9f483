"""Predefined co-inventor network queries over the store in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.network import partnerships
from patentloom.network.components import components
from patentloom.network.degrees import degrees
from patentloom.network.influence import pagerank
from patentloom.store.selection import DEFAULT_SELECTION, Selection
from patentloom.store.tables import open_store


def collab_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of co-inventors with their shared patent count."""
    return partnerships.build_inventor_edges(open_store(spark, data_dir))


def country_collaboration(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return yearly joint patent counts for each pair of collaborating countries."""
    return partnerships.count_country_collaborations(
        open_store(spark, data_dir), selection
    )


def collab_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventor's degree, with the network's node and edge counts."""
    return degrees(open_store(spark, data_dir))


def collab_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the co-inventor network."""
    return components(open_store(spark, data_dir))


def collab_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventor's influence as a weighted PageRank score."""
    return pagerank(open_store(spark, data_dir))
