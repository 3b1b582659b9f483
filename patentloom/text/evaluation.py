"""Evaluate the section classifier on held-out abstracts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    map_from_entries,
    struct,
    try_element_at,
)

from patentloom.text.model import SectionModel, predict


def confusion_matrix(model: SectionModel | None, examples: DataFrame) -> DataFrame:
    """Compute the confusion matrix and accuracy on the 'test' split, including zero-count cells.

    The data is aggregated to one row per section before the unpartitioned window is applied.
    """
    test_predictions = predict(
        model, examples.filter(col("split") == "test"), "abstract_text"
    )
    counts_by_section = (
        test_predictions.groupBy("cpc_section", "predicted_section")
        .count()
        .groupBy("cpc_section")
        .agg(
            map_from_entries(collect_list(struct("predicted_section", "count"))).alias(
                "row"
            ),
            F.sum("count").alias("actual_total"),
        )
    )
    global_window = Window.partitionBy()
    correct_count = F.sum(try_element_at("row", "cpc_section")).over(global_window)
    return (
        examples.select("cpc_section")
        .distinct()
        .join(counts_by_section, "cpc_section", "left")
        .withColumns(
            {
                "sections": collect_list("cpc_section").over(global_window),
                "accuracy": correct_count / F.sum("actual_total").over(global_window),
            }
        )
        .withColumn("predicted_section", explode("sections"))
        .select(
            col("cpc_section").alias("actual_section"),
            "predicted_section",
            try_element_at("row", "predicted_section").alias("count"),
            "actual_total",
            "accuracy",
        )
        .fillna(0)
    )
