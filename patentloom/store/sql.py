"""DuckDB SQL reference implementations of the store queries, used to verify results in tests."""

from patentloom.delivery.sql import (
    CLEAN_ABSTRACTS,
    CLEAN_COMPANIES,
    CLEAN_INVENTORS,
    CLEAN_PATENTS,
)


def build_yearly_summary_sql(patents: str, links: str, inventors: str) -> str:
    """Build the yearly summary query over three tables or subqueries."""
    return f"""
    SELECT year(filing_date)::INT AS year, cpc_section, country, count(DISTINCT patent_id) AS count
    FROM {patents} JOIN {links} USING (patent_id) JOIN {inventors} USING (inventor_id)
    WHERE filing_date IS NOT NULL AND cpc_section <> '' AND country <> 'ALL'
    GROUP BY ALL
    UNION ALL
    SELECT year(filing_date)::INT, cpc_section, 'ALL', count(*)
    FROM {patents} WHERE filing_date IS NOT NULL AND cpc_section <> ''
    GROUP BY ALL
    """


PATENT_YEARLY_SUMMARY = build_yearly_summary_sql(
    "patents", "patent_inventors", "inventors"
)

COMPANY_YEARLY_SUMMARY = """
SELECT year(filing_date)::INT AS year, company_id, count(DISTINCT patent_id) AS count,
       CASE WHEN regexp_matches(company_name, 'univ|college|institute', 'i') THEN 'University'
            WHEN regexp_matches(company_name, 'gov|national|department', 'i') THEN 'Government'
            ELSE 'Corporate' END AS type
FROM patents JOIN patent_companies USING (patent_id) JOIN companies USING (company_id)
WHERE filing_date IS NOT NULL
GROUP BY ALL
"""

MONTHLY_VOLUME_SUMMARY = """
SELECT date_trunc('month', filing_date)::DATE AS month, count(*) AS count
FROM patents WHERE filing_date IS NOT NULL GROUP BY ALL
"""

STORE_INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, {key} AS missing_id,
           count(*) AS row_count
    FROM {table} WHERE {key} NOT IN (SELECT {key} FROM {parent}) GROUP BY {key}
    """
    for table, key, parent in [
        ("patent_inventors", "patent_id", "patents"),
        ("patent_inventors", "inventor_id", "inventors"),
        ("patent_companies", "patent_id", "patents"),
        ("patent_companies", "company_id", "companies"),
        ("g_abstract", "patent_id", "patents"),
    ]
)

DELIVERY_CONFLICTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS record_id, '{column}' AS column_name,
           nullif({table}.{column}::VARCHAR, '') AS stored_value,
           nullif(delivered.{column}::VARCHAR, '') AS delivered_value
    FROM {table} JOIN ({delivered}) AS delivered USING ({key})
    WHERE stored_value IS DISTINCT FROM delivered_value
    """
    for table, key, delivered, columns in [
        (
            "patents",
            "patent_id",
            CLEAN_PATENTS,
            ["title", "filing_date", "cpc_section"],
        ),
        ("inventors", "inventor_id", CLEAN_INVENTORS, ["full_name", "country"]),
        ("companies", "company_id", CLEAN_COMPANIES, ["company_name"]),
        ("g_abstract", "patent_id", CLEAN_ABSTRACTS, ["abstract_text"]),
    ]
    for column in columns
)

LATEST_FILING_DETAILS = """
SELECT DISTINCT p.patent_id, title, filing_date, main_classification, pi.inventor_id,
       full_name AS inventor_name, country AS inventor_country, pc.company_id, company_name
FROM patents p
LEFT JOIN patent_inventors pi ON pi.patent_id = p.patent_id
LEFT JOIN inventors i ON i.inventor_id = pi.inventor_id
LEFT JOIN patent_companies pc ON pc.patent_id = p.patent_id
LEFT JOIN companies c ON c.company_id = pc.company_id
ORDER BY filing_date DESC NULLS LAST, p.patent_id, pi.inventor_id, pc.company_id
LIMIT 100
"""

PATENT_SEARCH = """
SELECT patent_id, title, filing_date, cpc_section,
       coalesce(contains(lower(title), 'battery'), false) AS in_title,
       coalesce(contains(lower(abstract_text), 'battery'), false) AS in_abstract
FROM patents LEFT JOIN g_abstract USING (patent_id)
WHERE in_title OR in_abstract
"""
