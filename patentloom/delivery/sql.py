"""DuckDB SQL equivalents of the delivery queries, used as a reference implementation in tests."""

_SPACE = r"[\t-\r\x{85}\p{Z}]"
_NON_WORD = r"[^\p{L}\p{N}_]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def unquote_sql(table: str) -> str:
    """Build a subquery that trims a raw table's fields and removes matching outer quotes."""
    field = "COLUMNS(* EXCLUDE (line_no))"
    max_trimmed_length = (
        f"""greatest(length(ltrim({field}, '"')), length(rtrim({field}, '"')))"""
    )
    quote_pairs = f"(length({field}) - {max_trimmed_length})"
    return f"""(
        SELECT line_no, substr({field}, {quote_pairs} + 1, greatest(length({field}) - 2 * {quote_pairs}, 0))
        FROM (SELECT line_no, {strip_sql(field)} FROM {table})
    )"""


DATED_PATENT_LINES = rf"""(
    SELECT *, try_cast(patent_date AS DATE) AS day FROM {unquote_sql("raw_patents")}
    WHERE regexp_full_match(patent_date, '\d\d\d\d-\d\d-\d\d')
      AND year(try_cast(patent_date AS DATE)) BETWEEN 2004 AND 2024
)"""


def kept(table: str) -> str:
    """Build a subquery for the unquoted rows of a child table that reference a valid patent."""
    return f"""(
        SELECT * FROM {unquote_sql(table)}
        WHERE patent_id <> '' AND patent_id IN (SELECT patent_id FROM {DATED_PATENT_LINES})
    )"""


def deduplicate_patents_sql(direction: str) -> str:
    """Build a query that keeps the first ('ASC') or last ('DESC') valid row per patent."""
    return f"""
    WITH chosen AS (
        SELECT * FROM {DATED_PATENT_LINES} WHERE patent_id <> ''
        QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no {direction}) = 1
    ), sections AS (
        SELECT * FROM {unquote_sql("raw_cpc")} WHERE cpc_section IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1
    )
    SELECT patent_id, coalesce({strip_sql("patent_title")}, 'Unknown Title') AS title,
           NULL::VARCHAR AS description, day AS filing_date, day AS publication_date,
           NULL::VARCHAR AS main_classification, NULL::VARCHAR AS locarno_classification,
           nullif(cpc_section, '') AS cpc_section
    FROM chosen LEFT JOIN sections USING (patent_id)
    """


CLEAN_PATENTS = deduplicate_patents_sql("ASC")

_INVENTOR_NAME = (
    "concat(disambig_inventor_name_first, ' ', disambig_inventor_name_last)"
)
CLEAN_INVENTORS = f"""
SELECT id AS inventor_id,
       coalesce(nullif({strip_sql(_INVENTOR_NAME)}, ''), 'Unknown Inventor') AS full_name,
       CASE WHEN coalesce(location_id, '') = '' THEN 'Unknown'
            WHEN place IN ('U.S.', 'USA', 'UNITED STATES') THEN 'US'
            ELSE place END AS country
FROM (
    SELECT *, coalesce(inventor_id, 'unknown_inv') AS id, upper({strip_sql("location_id")}) AS place
    FROM {kept("raw_inventors")}
)
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
"""

# RE2 has no lookarounds, so tokenise the name into words and single non-word characters instead.
CLEAN_COMPANIES = rf"""
WITH named AS (
    SELECT company_id,
           regexp_extract_all(
               coalesce(nullif(disambig_assignee_organization, ''),
                        concat(disambig_assignee_individual_name_first, ' ',
                               disambig_assignee_individual_name_last)),
               '{_NON_WORD}|[\p{{L}}\p{{N}}_]+') AS parts
    FROM (
        SELECT *, coalesce(assignee_id, 'unknown_comp') AS company_id FROM {kept("raw_assignees")}
    )
    WHERE company_id <> ''
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY line_no) = 1
), shortened AS (
    SELECT company_id, array_to_string(list_filter(parts, lambda part, place:
               lower(part) NOT IN ('ltd', 'inc', 'corp', 'llc', 'corporation', 'limited')
               AND NOT coalesce(part = '.'
                                AND lower(parts[place - 1]) IN ('ltd', 'inc', 'corp', 'llc')
                                AND NOT regexp_matches(parts[place + 1], '{_NON_WORD}'), false)
           ), '') AS name
    FROM named
)
SELECT company_id,
       coalesce(nullif(trim(regexp_replace(name, '{_SPACE}+', ' ', 'g')), ''), 'Unknown Company')
           AS company_name
FROM shortened
"""

CLEAN_PATENT_INVENTORS = f"""
SELECT DISTINCT patent_id, coalesce(inventor_id, 'unknown_inv') AS inventor_id
FROM {kept("raw_inventors")} WHERE inventor_id IS DISTINCT FROM ''
"""

CLEAN_PATENT_COMPANIES = f"""
SELECT DISTINCT patent_id, coalesce(assignee_id, 'unknown_comp') AS company_id
FROM {kept("raw_assignees")} WHERE assignee_id IS DISTINCT FROM ''
"""

CLEAN_ABSTRACTS = f"""
SELECT patent_id, nullif({strip_sql("patent_abstract")}, '') AS abstract_text
FROM {kept("raw_abstracts")}
QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1
"""

DELIVERY_COUNTRY_TRENDS = f"""
SELECT country, year(filing_date)::INT AS year, count(DISTINCT patent_id) AS count
FROM ({CLEAN_PATENTS})
JOIN ({CLEAN_PATENT_INVENTORS}) USING (patent_id)
JOIN ({CLEAN_INVENTORS}) USING (inventor_id)
GROUP BY ALL
"""

DELIVERY_CPC_BREAKDOWN = f"""
SELECT year(filing_date)::INT AS year, codes.cpc_section, cpc_class, cpc_subclass,
       count(DISTINCT patent_id) AS patent_count
FROM ({CLEAN_PATENTS}) JOIN {unquote_sql("raw_cpc")} AS codes USING (patent_id)
WHERE codes.cpc_section <> '' AND cpc_class <> '' AND cpc_subclass <> ''
GROUP BY ALL
"""

DELIVERY_DATE_AUDIT = rf"""
SELECT CASE WHEN coalesce(patent_date, '') = '' THEN 'no date'
            WHEN day IS NULL OR NOT regexp_full_match(patent_date, '\d\d\d\d-\d\d-\d\d')
                THEN 'unreadable date'
            WHEN year(day) < 2004 THEN 'too early'
            WHEN year(day) > 2024 THEN 'too late'
            ELSE 'kept' END AS outcome,
       count(*) AS line_count, count(DISTINCT nullif(patent_id, '')) AS patent_count,
       min(patent_date) AS example
FROM (SELECT *, try_cast(patent_date AS DATE) AS day FROM {unquote_sql("raw_patents")})
GROUP BY outcome
"""
