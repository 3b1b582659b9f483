"""Denormalized patent records with their inventors, owners and abstracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc_nulls_last,
    lit,
    lower,
    sort_array,
    struct,
)

from patentloom.operators.joins import limited, lookup_join
from patentloom.store.tables import Store


def build_wide_records(store: Store) -> DataFrame:
    """Return one row per patent, with its abstract and arrays of inventors, countries and owners.

    Inventors and owners are aggregated separately to avoid join fan-out.
    """
    inventors = (
        lookup_join(
            store.patent_inventors,
            store.inventors,
            "inventor_id",
            spread_by="patent_id",
        )
        .groupBy("patent_id")
        .agg(
            _collect_sorted("inventor_id", "full_name").alias("inventor_names"),
            sort_array(collect_set("country")).alias("countries"),
        )
    )
    owners = (
        lookup_join(
            store.patent_companies, store.companies, "company_id", spread_by="patent_id"
        )
        .groupBy("patent_id")
        .agg(_collect_sorted("company_id", "company_name").alias("company_names"))
    )
    array_columns = ("inventor_names", "countries", "company_names")
    return (
        store.patents.select("patent_id", "title", "filing_date", "cpc_section")
        .join(store.abstracts, "patent_id", "left")
        .join(inventors, "patent_id", "left")
        .join(owners, "patent_id", "left")
        .withColumns({name: coalesce(name, array()) for name in array_columns})
    )


def get_latest_details(store: Store, limit: int = 100) -> DataFrame:
    """Return the most recent (patent, inventor, owner) combinations.

    Every patent and every link yields at least one combination, so only the first `limit` of each
    can reach the result. Limiting them early gives the same result without shuffling a large table.
    """
    sort_order = [desc_nulls_last("filing_date"), "patent_id"]
    columns = ("patent_id", "title", "filing_date", "main_classification")
    patents = store.patents.select(*columns).orderBy(*sort_order).limit(limit)
    filing_dates = limited(
        store.patents.select("patent_id", "filing_date").orderBy(*sort_order), limit
    )

    def get_latest_links(
        links: DataFrame, parties: DataFrame, party_key: str
    ) -> DataFrame:
        sorted_links = (
            links.join(filing_dates, "patent_id")
            .distinct()
            .orderBy(*sort_order, party_key)
        )
        # Ids are unique, so no more than `limit` parties match.
        matched_parties = limited(
            parties.join(limited(sorted_links, limit), party_key, "left_semi"), limit
        )
        return (
            sorted_links.limit(limit)
            .drop("filing_date")
            .join(matched_parties, party_key, "left")
        )

    inventors = get_latest_links(store.patent_inventors, store.inventors, "inventor_id")
    owners = get_latest_links(store.patent_companies, store.companies, "company_id")
    return (
        patents.join(inventors, "patent_id", "left")
        .join(owners, "patent_id", "left")
        .withColumnsRenamed(
            {"full_name": "inventor_name", "country": "inventor_country"}
        )
        .orderBy(*sort_order, "inventor_id", "company_id")
        .limit(limit)
    )


def search(store: Store, text: str) -> DataFrame:
    """Return patents whose title or abstract contains `text` as a case-insensitive literal.

    Abstracts are filtered during the scan, so only the matching ids are shuffled.
    """

    def contains_text(column: str) -> Column:
        return coalesce(lower(column).contains(lower(lit(text))), lit(False))

    abstract_matches = store.abstracts.filter(contains_text("abstract_text")).select(
        "patent_id", lit(True).alias("in_abstract")
    )
    return (
        store.patents.select("patent_id", "title", "filing_date", "cpc_section")
        .withColumn("in_title", contains_text("title"))
        .join(abstract_matches, "patent_id", "left")
        .fillna({"in_abstract": False})
        .filter(col("in_title") | col("in_abstract"))
    )


def _collect_sorted(sort_column: str, value_column: str) -> Column:
    return sort_array(collect_set(struct(sort_column, value_column)))[value_column]
