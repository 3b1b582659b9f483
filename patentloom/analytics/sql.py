"""DuckDB SQL equivalents of the analytics queries, used as a reference in tests."""

FILED_PATENTS = """(
    SELECT *, year(filing_date)::INT AS year FROM patents
    WHERE year(filing_date) BETWEEN 2004 AND 2024
)"""
PATENTS_WITH_INVENTORS = f"""(
    SELECT * FROM {FILED_PATENTS} JOIN patent_inventors USING (patent_id) JOIN inventors USING (inventor_id)
)"""
_PATENTS_WITH_COMPANIES = f"""(
    SELECT * FROM {FILED_PATENTS} JOIN patent_companies USING (patent_id) JOIN companies USING (company_id)
)"""
_INVENTOR_COUNTS = """(
    SELECT inventor_id, full_name, country, count(DISTINCT patent_id) AS patent_count
    FROM inventors JOIN patent_inventors USING (inventor_id) GROUP BY ALL
)"""
_YOY_GROWTH = "100.0::DOUBLE * (count - lag(count) OVER years) / lag(count) OVER years AS yoy_growth"

TABLE_TOTALS = """
SELECT (SELECT count(*) FROM patents) AS total_patents,
       (SELECT count(*) FROM inventors) AS total_inventors,
       (SELECT count(*) FROM companies) AS total_companies
"""

YEARLY_TREND = """
SELECT year(filing_date)::INT AS filing_year, count(*) AS patent_count
FROM patents WHERE filing_date IS NOT NULL GROUP BY ALL
"""

VOLUME_ANNUAL = f"""
SELECT year, count, {_YOY_GROWTH}
FROM (SELECT year, count(*) AS count FROM {FILED_PATENTS} WHERE cpc_section <> '' GROUP BY year)
WINDOW years AS (ORDER BY year)
"""

VOLUME_ANNUAL_FILTERED = f"""
SELECT year, count, {_YOY_GROWTH}
FROM (
    SELECT year, count(DISTINCT (patent_id, country)) AS count FROM {PATENTS_WITH_INVENTORS}
    WHERE cpc_section IN ('G', 'H') AND country IN ('US', 'CN', 'JP') GROUP BY year
)
WINDOW years AS (ORDER BY year)
"""

VOLUME_MONTHLY = f"""
SELECT date_trunc('month', filing_date)::DATE AS month, count(*) AS count FROM {FILED_PATENTS} GROUP BY ALL
"""

TECH_BREAKDOWN = f"""
SELECT year, cpc_section, count(*) AS count FROM {FILED_PATENTS} WHERE cpc_section <> '' GROUP BY ALL
"""

US_CN_TREND = f"""
SELECT year, count(DISTINCT patent_id) FILTER (country = 'US') AS us_count,
       count(DISTINCT patent_id) FILTER (country = 'CN') AS cn_count
FROM {PATENTS_WITH_INVENTORS} WHERE cpc_section <> '' AND country IN ('US', 'CN') GROUP BY year
"""

GREEN_TREND = f"""
SELECT year, count(*) AS green_count, (28000 + 400 * (year - 2004))::BIGINT AS co2_emissions_mt
FROM {FILED_PATENTS} WHERE cpc_section = 'Y' GROUP BY year
"""

TOP_INVENTORS = (
    f"SELECT * FROM {_INVENTOR_COUNTS} ORDER BY patent_count DESC, inventor_id LIMIT 10"
)

INVENTOR_RANKS = f"""
SELECT inventor_id, rank() OVER (ORDER BY patent_count DESC) AS inventor_rank, full_name, country,
       patent_count, rank() OVER (PARTITION BY country ORDER BY patent_count DESC) AS country_rank
FROM {_INVENTOR_COUNTS} ORDER BY inventor_rank, inventor_id LIMIT 20
"""

INVENTOR_RUNNING_TOTAL = f"""
SELECT inventor_id, patent_count, rank() OVER (ORDER BY patent_count DESC) AS inventor_rank,
       (sum(patent_count) OVER (ORDER BY patent_count DESC, inventor_id))::BIGINT AS running_total
FROM {_INVENTOR_COUNTS}
"""

INVENTOR_RANKING = """
SELECT inventor_id, full_name, country, count(DISTINCT patent_id) AS patent_count,
       min(year(filing_date))::INT AS first_year, max(year(filing_date))::INT AS last_year,
       max(cpc_section) AS top_cpc
FROM inventors JOIN patent_inventors USING (inventor_id) JOIN patents USING (patent_id)
GROUP BY ALL ORDER BY patent_count DESC, inventor_id LIMIT 50
"""

INVENTOR_COMPANY_SUMMARY = """
SELECT year(filing_date)::INT AS filing_year, count(*) AS total_patents,
       ((200 * sum(team) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS avg_inventors,
       count(*) FILTER (owned) AS patents_with_company,
       count(*) FILTER (NOT owned) AS patents_without_company
FROM (
    SELECT filing_date,
           (SELECT count(*) FROM patent_inventors l WHERE l.patent_id = p.patent_id) AS team,
           patent_id IN (SELECT patent_id FROM patent_companies) AS owned
    FROM patents p
)
GROUP BY filing_year
"""

TOP_COMPANIES = """
SELECT company_id, company_name, count(DISTINCT patent_id) AS patent_count
FROM companies LEFT JOIN patent_companies USING (company_id)
GROUP BY ALL ORDER BY patent_count DESC, company_id LIMIT 10
"""

COMPANY_MARKET_SHARE = f"""
SELECT *, 100.0::DOUBLE * total_count / sum(total_count) OVER () AS market_share,
       CASE WHEN count_2000s = 0 THEN 0
            ELSE 100.0::DOUBLE * (count_2010s - count_2000s) / count_2000s END AS decade_change_pct
FROM (
    SELECT min(owned.company_name) AS company_name, count(*) FILTER (year <= 2013) AS count_2000s,
           count(*) FILTER (year >= 2014) AS count_2010s, count(*) AS total_count
    FROM {_PATENTS_WITH_COMPANIES} AS owned
    GROUP BY lower(owned.company_name) ORDER BY total_count DESC, lower(owned.company_name) LIMIT 50
)
"""


def _links_by_type_sql(condition: str) -> str:
    return f"""
    SELECT year, unnest(['University', 'Government', 'Corporate']) AS type,
           unnest([count(*) FILTER (academic), count(*) FILTER (public),
                   count(*) FILTER (NOT academic AND NOT public)]) AS count
    FROM (
        SELECT year, regexp_matches(company_name, 'univ|college|institute', 'i') AS academic,
               regexp_matches(company_name, 'gov|national|department', 'i') AS public
        FROM {_PATENTS_WITH_COMPANIES} WHERE {condition}
    )
    GROUP BY year
    """


ASSIGNEE_TYPE_TREND = _links_by_type_sql("true")

ENTITY_PATENT_COUNTS = """
SELECT 'inventor' AS entity_type, inventor_id AS entity_id, full_name AS entity_name,
       count(DISTINCT patent_id) AS patent_count
FROM inventors LEFT JOIN patent_inventors USING (inventor_id) GROUP BY ALL
UNION ALL
SELECT 'company', company_id, company_name, count(DISTINCT patent_id)
FROM companies LEFT JOIN patent_companies USING (company_id) GROUP BY ALL
"""

COUNTRY_INVENTORS_AND_PATENTS = """
SELECT country, count(DISTINCT inventor_id) AS inventor_count,
       count(DISTINCT patent_id) AS patent_count
FROM inventors LEFT JOIN patent_inventors USING (inventor_id) GROUP BY country
"""

COUNTRY_OUTPUT = f"""
SELECT country, year, count(DISTINCT patent_id) AS count,
       (sum(count(DISTINCT patent_id)) OVER (PARTITION BY country))::BIGINT AS country_total
FROM {PATENTS_WITH_INVENTORS} GROUP BY country, year
"""

COUNTRY_TOTALS = f"SELECT country, count(DISTINCT patent_id) AS count FROM {PATENTS_WITH_INVENTORS} GROUP BY ALL"

COUNTRY_SECTION_COUNTS = f"""
SELECT country, cpc_section, count(DISTINCT patent_id) AS count
FROM {PATENTS_WITH_INVENTORS} WHERE cpc_section <> '' GROUP BY ALL
"""

_SECTION_PIVOT_COLUMNS = ", ".join(
    f"count(DISTINCT patent_id) FILTER (cpc_section = '{section}') AS section_{section.lower()}"
    for section in "ABCDEFGHY"
)
COUNTRY_TECH_HEATMAP = f"""
SELECT country, {_SECTION_PIVOT_COLUMNS}, count(DISTINCT patent_id) AS total
FROM {PATENTS_WITH_INVENTORS} WHERE cpc_section <> '' GROUP BY country ORDER BY total DESC, country LIMIT 15
"""

GRANT_DELAY = f"""
SELECT country, cpc_section, count(*) AS observations,
       avg(publication_date - filing_date) / 30.4375 AS grant_delay_months
FROM {PATENTS_WITH_INVENTORS} WHERE cpc_section <> '' AND publication_date IS NOT NULL GROUP BY ALL
"""

DASHBOARD_REFRESH = f"""
WITH any_section AS (
    SELECT DISTINCT patent_id, year, cpc_section, country FROM {PATENTS_WITH_INVENTORS}
    WHERE year BETWEEN 2010 AND 2020 AND country IN ('US', 'CN', 'JP')
), hits AS (
    SELECT * FROM any_section WHERE cpc_section IN ('G', 'H', 'Y')
)
SELECT 'volume' AS panel, year, NULL::VARCHAR AS country, NULL::VARCHAR AS category,
       count(*) AS count
FROM hits GROUP BY year
UNION ALL SELECT 'technology', year, NULL, cpc_section, count(*) FROM hits GROUP BY ALL
UNION ALL SELECT 'heatmap', NULL, country, cpc_section, count(*) FROM hits GROUP BY ALL
UNION ALL SELECT 'countries', NULL, country, NULL, count(*) FROM any_section GROUP BY country
UNION ALL
SELECT 'green', year, NULL, NULL, count(DISTINCT patent_id)
FROM hits WHERE cpc_section = 'Y' GROUP BY year
UNION ALL
SELECT 'assignee_type', year, NULL, type, count
FROM ({_links_by_type_sql("patent_id IN (SELECT patent_id FROM hits)")})
"""

_LINEAR_FIT = """coalesce(nullif(regr_slope(count, year), 'NaN'::DOUBLE), 0) AS slope,
           avg(year) AS mean_year, avg(count) AS mean_count"""
_FORECAST_YEARS = "unnest(range(max(year) + 1, max(year) + 6))::INT AS ahead"

FORECAST_VOLUME = f"""
SELECT ahead AS year, mean_count + slope * (ahead - mean_year) AS predicted_count,
       0.9 * predicted_count AS lower_ci, 1.1 * predicted_count AS upper_ci
FROM (SELECT {_LINEAR_FIT}, {_FORECAST_YEARS} FROM ({VOLUME_ANNUAL}))
"""

FORECAST_BY_COUNTRY_SECTION = f"""
WITH history AS (
    SELECT country, cpc_section, year, count(DISTINCT patent_id) AS count
    FROM {PATENTS_WITH_INVENTORS} WHERE cpc_section <> '' GROUP BY ALL
), extended AS (
    SELECT *, mean_count + slope * (ahead - mean_year) AS value
    FROM (
        SELECT country, cpc_section, count(*)::INT AS history_years, {_LINEAR_FIT}, {_FORECAST_YEARS}
        FROM history GROUP BY country, cpc_section
    )
)
SELECT country, cpc_section, ahead AS year, history_years,
       CASE WHEN abs(value) <= 0.000001 THEN 0 ELSE value END AS predicted_count,
       0.9 * predicted_count AS lower_ci, 1.1 * predicted_count AS upper_ci
FROM extended
"""

SECTOR_GROWTH_LINEAR = f"""
SELECT cpc_section, arg_max(count, year) AS last_count,
       avg(count) + regr_slope(count, year) * (2027 - avg(year)) AS predicted_count,
       100 * (predicted_count - last_count) / (last_count + 0.00001) AS predicted_3yr_growth_pct
FROM ({TECH_BREAKDOWN}) GROUP BY cpc_section HAVING count(*) >= 5
"""

COUNTRY_TRAJECTORY_FEATURES = f"""
WITH counts AS ({COUNTRY_OUTPUT}), means AS (
    SELECT country,
           coalesce(sum(count) FILTER (year < 2015), 0)
               / (SELECT nullif(count(DISTINCT year), 0) FROM counts WHERE year < 2015) AS early,
           coalesce(sum(count) FILTER (year >= 2015), 0)
               / (SELECT nullif(count(DISTINCT year), 0) FROM counts WHERE year >= 2015) AS late
    FROM counts GROUP BY country
)
SELECT country, coalesce(late, 0) AS volume, coalesce((late - early) / (early + 1), 0) AS growth
FROM means WHERE (SELECT count(DISTINCT year) FROM counts) >= 2
"""

MONTHLY_ANOMALIES = f"""
WITH series AS (
    SELECT *, 12 * year(month) + month(month) AS x FROM ({VOLUME_MONTHLY})
), expectations AS (
    SELECT 'mean' AS baseline, month, count, avg(count) OVER () AS expected FROM series
    UNION ALL
    SELECT 'trend', month, count, avg(count) OVER ()
           + coalesce(nullif(regr_slope(count, x) OVER (), 'NaN'::DOUBLE), 0) * (x - avg(x) OVER ())
    FROM series
    UNION ALL
    SELECT 'seasonal', month, count, avg(count) OVER (PARTITION BY month(month)) FROM series
)
SELECT *, anomaly_score - threshold > 0.000001 AS is_anomaly
FROM (
    SELECT *, abs(count - expected) AS anomaly_score,
           quantile_cont(abs(count - expected), 0.95) OVER (PARTITION BY baseline) AS threshold
    FROM expectations
)
"""

ANOMALOUS_MONTHS = (
    f"SELECT * EXCLUDE (is_anomaly) FROM ({MONTHLY_ANOMALIES}) WHERE is_anomaly"
)
