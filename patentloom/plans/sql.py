"""DuckDB reference queries that the tests use to cross-check job results."""

from patentloom import schemas
from patentloom.delivery import sql as delivery
from patentloom.grants.sql import GRANT_RECORDS
from patentloom.store import sql as store

_NULL_MARKERS = (
    "('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'nan', 'NaN', '<NA>', '#N/A')"
)


def after_load_sql(table: str, incoming_sql: str, join_key: str) -> str:
    """Build a subquery that unions a store table with the incoming rows that have new keys."""
    return f"""(
        SELECT * FROM {table} UNION ALL SELECT * FROM ({incoming_sql}) ANTI JOIN {table} USING ({join_key})
    )"""


EXTRACTED_LINES = {"raw_patents": delivery.DATED_PATENT_LINES} | {
    extract.name: delivery.kept(extract.name) for extract in schemas.DEPENDENT_EXTRACTS
}

# Each entry is (store table, cleaning query, source extract, predicate for rows with an empty key).
_INVENTOR_LINES = ("raw_inventors", "inventor_id = ''")
_ASSIGNEE_LINES = ("raw_assignees", "assignee_id = ''")
CLEANED_TABLES = [
    (
        schemas.PATENTS,
        delivery.CLEAN_PATENTS,
        "raw_patents",
        "coalesce(patent_id, '') = ''",
    ),
    (schemas.INVENTORS, delivery.CLEAN_INVENTORS, *_INVENTOR_LINES),
    (schemas.COMPANIES, delivery.CLEAN_COMPANIES, *_ASSIGNEE_LINES),
    (schemas.PATENT_INVENTORS, delivery.CLEAN_PATENT_INVENTORS, *_INVENTOR_LINES),
    (schemas.PATENT_COMPANIES, delivery.CLEAN_PATENT_COMPANIES, *_ASSIGNEE_LINES),
    (schemas.ABSTRACTS, delivery.CLEAN_ABSTRACTS, "raw_abstracts", "false"),
]

CLEAN_DELIVERY = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, input_rows, empty_key_rows,
           input_rows - empty_key_rows - final_rows AS duplicate_rows, final_rows
    FROM (
        SELECT count(*) AS input_rows, count(*) FILTER ({empty_key_predicate}) AS empty_key_rows,
               (SELECT count(*) FROM ({cleaned_sql})) AS final_rows
        FROM {EXTRACTED_LINES[extract]}
    )
    """ for table, cleaned_sql, extract, empty_key_predicate in CLEANED_TABLES)

NULL_MARKER_COLLAPSE = " UNION ALL ".join(f"""
    SELECT '{extract.name}' AS table_name, '{field}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({field} IS NULL) AS null_count,
           count(*) FILTER ({field} = '') AS empty_count,
           count(*) FILTER ({field} IN {_NULL_MARKERS}) AS marker_count,
           count(*) FILTER ({field} <> '' AND {field} NOT IN {_NULL_MARKERS}) AS kept_count
    FROM {delivery.unquote_sql(extract.name)}
    """ for extract in schemas.EXTRACTS for field in extract.columns[1:])

APPEND_NEW_PATENTS = f"""
SELECT *, patent_id NOT IN (SELECT patent_id FROM patents) AS is_new
FROM {after_load_sql("patents", delivery.CLEAN_PATENTS, "patent_id")}
"""

APPEND_NEW_INVENTOR_LINKS = f"""
({delivery.CLEAN_PATENT_INVENTORS}) EXCEPT SELECT patent_id, inventor_id FROM patent_inventors
"""

UPSERT_PATENT_CORRECTIONS = f"""
WITH delivered AS ({delivery.deduplicate_patents_sql("DESC")})
SELECT *, CASE WHEN patent_id IN (SELECT patent_id FROM patents) THEN 'replaced'
               ELSE 'inserted' END AS action
FROM delivered
UNION ALL
SELECT *, 'kept' FROM patents ANTI JOIN delivered USING (patent_id)
"""

_SUMMARY_AFTER = store.build_yearly_summary_sql(
    after_load_sql("patents", delivery.CLEAN_PATENTS, "patent_id"),
    after_load_sql(
        "patent_inventors", delivery.CLEAN_PATENT_INVENTORS, "patent_id, inventor_id"
    ),
    after_load_sql("inventors", delivery.CLEAN_INVENTORS, "inventor_id"),
)
SUMMARY_AFTER_LOAD = f"""
SELECT year, cpc_section, country, coalesce(earlier.count, 0) AS count_before,
       later.count AS count_after
FROM ({_SUMMARY_AFTER}) AS later
LEFT JOIN ({store.PATENT_YEARLY_SUMMARY}) AS earlier USING (year, cpc_section, country)
"""

REFRESH_SUMMARIES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {year_expr}::INT AS year, count(*) AS row_count,
           sum(count)::BIGINT AS count_sum
    FROM ({summary_sql}) GROUP BY ALL
    """
    for table, year_expr, summary_sql in [
        ("patent_yearly_summary", "year", store.PATENT_YEARLY_SUMMARY),
        ("company_yearly_summary", "year", store.COMPANY_YEARLY_SUMMARY),
        ("monthly_volume_summary", "year(month)", store.MONTHLY_VOLUME_SUMMARY),
    ]
)

PATENT_FLAT_EXPORT = """
WITH teams AS (
    SELECT patent_id, list(full_name ORDER BY inventor_id) AS names,
           list(DISTINCT country ORDER BY country) AS countries
    FROM (SELECT DISTINCT * FROM patent_inventors) JOIN inventors USING (inventor_id)
    GROUP BY patent_id
), owners AS (
    SELECT patent_id, list(company_name ORDER BY company_id) AS names
    FROM (SELECT DISTINCT * FROM patent_companies) JOIN companies USING (company_id)
    GROUP BY patent_id
)
SELECT patent_id, title, filing_date, cpc_section, abstract_text,
       coalesce(teams.names, []) AS inventor_names, coalesce(teams.countries, []) AS countries,
       coalesce(owners.names, []) AS company_names
FROM patents
LEFT JOIN g_abstract USING (patent_id)
LEFT JOIN teams USING (patent_id)
LEFT JOIN owners USING (patent_id)
"""

XML_SAMPLE_FIRST = (
    f"SELECT * FROM ({GRANT_RECORDS}) ORDER BY file_no, record_no LIMIT 100"
)

STORE_CASCADE_DELETE = """
WITH expired AS (SELECT patent_id FROM patents WHERE year(filing_date) NOT BETWEEN 2004 AND 2024),
     person AS (SELECT inventor_id FROM inventors WHERE inventor_id = 'unknown_inv'),
     owner AS (SELECT company_id FROM companies WHERE company_id = 'unknown_comp')
SELECT 'patents' AS table_name, patent_id, NULL::VARCHAR AS party_id FROM expired
UNION SELECT 'inventors', NULL, inventor_id FROM person
UNION SELECT 'companies', NULL, company_id FROM owner
UNION SELECT 'g_abstract', patent_id, NULL FROM g_abstract SEMI JOIN expired USING (patent_id)
UNION SELECT 'patent_inventors', patent_id, inventor_id FROM patent_inventors
      WHERE patent_id IN (FROM expired) OR inventor_id IN (FROM person)
UNION SELECT 'patent_companies', patent_id, company_id FROM patent_companies
      WHERE patent_id IN (FROM expired) OR company_id IN (FROM owner)
"""
