"""Citation-based impact scores for stored patents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    datediff,
    exists,
    explode,
    sort_array,
    when,
)

from patentloom.functions.aggregates import sum_if
from patentloom.functions.dates import compact_date
from patentloom.grants.fixed import (
    PUBLICATION,
    get_publication_field,
    find_elements,
    with_bibliography,
)
from patentloom.grants.records import assign_record_numbers
from patentloom.operators.sizes import repartition_if_small

FIVE_YEARS_IN_DAYS = 1826
# The physics and electricity CPC sections receive a score bonus.
BONUS_SECTIONS = ("G", "H")
SECTION_BONUS = 4
_CITED_DOC_PATH = "us-references-cited/us-citation/patcit/document-id/doc-number"


def compute_impact_scores(patents: DataFrame, records: DataFrame) -> DataFrame:
    """Count the grants citing each patent within five years of filing and compute its score.

    A citing grant counts once if any of its issue dates falls in that window. Grants with the same
    issue dates are pre-aggregated before the join to limit skew, so a heavily cited patent
    contributes one row per set of dates rather than one per citation.
    """
    citations = (
        _parse_citations(records)
        .select("doc_number", compact_date("date_publ").alias("issued"), "cited")
        .filter((col("doc_number") != "") & col("issued").isNotNull())
        .select("doc_number", "issued", explode("cited").alias("patent_id"))
    )
    citation_counts = (
        citations.groupBy("patent_id", "doc_number")
        .agg(sort_array(collect_set("issued")).alias("issue_dates"))
        .groupBy("patent_id", "issue_dates")
        .count()
    )
    in_citation_window = exists(
        "issue_dates",
        lambda issue_date: datediff(issue_date, "filing_date").between(
            0, FIVE_YEARS_IN_DAYS
        ),
    )
    bonus = when(col("cpc_section").isin(*BONUS_SECTIONS), SECTION_BONUS).otherwise(0)
    return (
        patents.join(citation_counts, "patent_id", "left")
        .groupBy("patent_id", "filing_date", "cpc_section")
        .agg(sum_if(in_citation_window, "count").alias("citations_5yr"))
        .withColumn("score", col("citations_5yr") + bonus)
    )


def _parse_citations(records: DataFrame) -> DataFrame:
    """Extract `doc_number`, `date_publ` and the `cited` numbers from each well-formed record."""
    paths = (f"{PUBLICATION}/doc-number", f"{PUBLICATION}/date", _CITED_DOC_PATH)
    parsed = with_bibliography(repartition_if_small(records), *paths).select(
        *records.drop("record_xml").columns,
        get_publication_field("doc-number").alias("doc_number"),
        get_publication_field("date").alias("date_publ"),
        find_elements(col("bibliography"), _CITED_DOC_PATH).alias("cited"),
    )
    return assign_record_numbers(parsed)
