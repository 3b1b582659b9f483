"""DuckDB SQL equivalents of the term queries, used as reference results in tests."""

from patentloom.text.stop_words import ENGLISH_STOP_WORDS


def _build_keyword_trends_sql(condition: str) -> str:
    return rf"""
    WITH documents AS (
        SELECT patent_id, year(filing_date)::INT AS year, lower(abstract_text) AS text,
               count(*) OVER (PARTITION BY year(filing_date)) AS n
        FROM patents JOIN g_abstract USING (patent_id)
        WHERE abstract_text IS NOT NULL AND {condition}
    ), frequencies AS (
        SELECT year, n, patent_id, keyword, count(*) AS tf
        FROM (
            SELECT *, unnest(regexp_extract_all(text, '[\p{{L}}\p{{N}}_]{{2,}}')) AS keyword
            FROM documents
        )
        WHERE keyword NOT IN ('an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'from', 'in', 'is',
                              'of', 'on', 'or', 'that', 'the', 'to', 'which', 'with')
        GROUP BY ALL
    ), keywords AS (
        SELECT year, keyword, count(*) AS df FROM frequencies GROUP BY year, keyword
        QUALIFY row_number() OVER (PARTITION BY year ORDER BY sum(tf) DESC, keyword) <= 10
    ), weights AS (
        SELECT year, patent_id, keyword, tf * (1 + ln((1 + n) / (1 + df))) AS weight
        FROM frequencies JOIN keywords USING (year, keyword)
    )
    SELECT year, keyword, sum(weight / length) AS score
    FROM (SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY patent_id)) AS length FROM weights)
    GROUP BY year, keyword
    """


KEYWORD_TRENDS = _build_keyword_trends_sql("year(filing_date) BETWEEN 2004 AND 2024")

KEYWORD_TRENDS_FILTERED = _build_keyword_trends_sql("""
    year(filing_date) BETWEEN 2010 AND 2020 AND cpc_section IN ('G', 'H', 'Y') AND patent_id IN (
        SELECT patent_id FROM patent_inventors JOIN inventors USING (inventor_id)
        WHERE country IN ('US', 'CN', 'JP')
    )
    """)

ABSTRACT_VOCABULARY = rf"""
SELECT term, count(*) AS occurrences, count(DISTINCT document) AS document_count,
       term IN {ENGLISH_STOP_WORDS} AS is_stop_word
FROM (
    SELECT document, unnest(regexp_extract_all(text, '[\p{{L}}\p{{N}}_]{{2,}}')) AS term
    FROM (SELECT row_number() OVER () AS document, lower(abstract_text) AS text FROM g_abstract)
)
GROUP BY term
"""
