"""Build normalised tables of the inventors and companies named in grants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat_ws,
    create_map,
    explode,
    lit,
    sha2,
    transform,
)

from patentloom import schemas
from patentloom.functions.dates import compact_date
from patentloom.functions.names import UNKNOWN_COUNTRY
from patentloom.functions.text import squeeze
from patentloom.grants.parse import parse_bibliographies, get_latest_issues
from patentloom.schemas import Table


def get_latest_grants(records: DataFrame) -> DataFrame:
    """Return the latest issue per non-empty `doc_number`, with inventor and assignee names."""
    grant_fields = ("doc_number", "title", "application_date", "date_publ")
    parsed = parse_bibliographies(
        records, *grant_fields, "inventor_names", "assignee_names"
    )
    return get_latest_issues(parsed.filter(col("doc_number") != ""))


def build_party_links(grants: DataFrame) -> DataFrame:
    """Return one row per grant, role and distinct name.

    The records have no party IDs, so `party_id` is a hash of role and name. This surrogate key
    needs no ID assignment step and is deterministic across runs.
    """

    def deduplicate_names(column: str) -> Column:
        return array_remove(array_distinct(transform(column, squeeze)), "")

    names_by_role = create_map(
        lit("inventor"),
        deduplicate_names("inventor_names"),
        lit("company"),
        deduplicate_names("assignee_names"),
    )
    return (
        grants.select("doc_number", explode(names_by_role).alias("role", "names"))
        .select("doc_number", "role", explode("names").alias("party_name"))
        .withColumn("party_id", sha2(concat_ws(":", "role", "party_name"), 256))
    )


def build_normalised_tables(grants: DataFrame) -> dict[Table, DataFrame]:
    """Build patent, party and link tables in the store's schema, with referential integrity."""

    def select_parties(role: str, id_column: str, name_column: str) -> DataFrame:
        links = build_party_links(grants).filter(col("role") == role)
        return links.select("doc_number", "party_id", "party_name").toDF(
            "patent_id", id_column, name_column
        )

    patent_columns = dict.fromkeys(
        schemas.PATENTS.columns, lit(None).cast("string")
    ) | {
        "patent_id": col("doc_number"),
        "title": col("title"),
        "filing_date": compact_date("application_date"),
        "publication_date": compact_date("date_publ"),
    }
    inventors = select_parties("inventor", "inventor_id", "full_name")
    companies = select_parties("company", "company_id", "company_name")
    distinct_inventors = inventors.drop("patent_id").distinct()
    return {
        schemas.PATENTS: grants.select(
            *[expr.alias(name) for name, expr in patent_columns.items()]
        ),
        schemas.INVENTORS: distinct_inventors.withColumn(
            "country", lit(UNKNOWN_COUNTRY)
        ),
        schemas.COMPANIES: companies.drop("patent_id").distinct(),
        schemas.PATENT_INVENTORS: inventors.drop("full_name"),
        schemas.PATENT_COMPANIES: companies.drop("company_name"),
    }
