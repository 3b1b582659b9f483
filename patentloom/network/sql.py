"""DuckDB SQL reference implementations of the network queries, used to verify results in tests."""

from patentloom.analytics.sql import PATENTS_WITH_INVENTORS

COLLAB_EDGES = """
SELECT a.inventor_id AS inv1, b.inventor_id AS inv2, i.country,
       count(DISTINCT a.patent_id) AS shared_patents
FROM patent_inventors a
JOIN patent_inventors b ON a.patent_id = b.patent_id AND a.inventor_id < b.inventor_id
JOIN inventors i ON i.inventor_id = a.inventor_id
GROUP BY ALL
"""

COUNTRY_COLLABORATION = f"""
SELECT a.year, a.country AS country_a, b.country AS country_b,
       count(DISTINCT a.patent_id) AS patent_count
FROM {PATENTS_WITH_INVENTORS} a JOIN {PATENTS_WITH_INVENTORS} b ON a.patent_id = b.patent_id AND a.country < b.country
GROUP BY ALL
"""

COLLAB_DEGREES = f"""
WITH edges AS ({COLLAB_EDGES})
SELECT inventor_id, count(*) AS degree, count(*) OVER () AS node_count,
       (SELECT count(*) FROM edges) AS edge_count
FROM (SELECT unnest([inv1, inv2]) AS inventor_id FROM edges)
GROUP BY inventor_id
"""

COLLAB_COMPONENTS = f"""
WITH RECURSIVE arcs AS MATERIALIZED (
    SELECT unnest([inv1, inv2]) AS src, unnest([inv2, inv1]) AS dst FROM ({COLLAB_EDGES})
), labels (inventor_id, component_id) USING KEY (inventor_id) AS (
    SELECT DISTINCT src, src FROM arcs
    UNION ALL
    SELECT dst, min(changed.component_id)
    FROM labels AS changed
    JOIN arcs ON src = changed.inventor_id
    JOIN recurring.labels AS present ON present.inventor_id = dst
    WHERE changed.component_id < present.component_id
    GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
"""

COLLAB_PAGERANK = f"""
WITH RECURSIVE arcs AS MATERIALIZED (
    SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS share
    FROM (
        SELECT unnest([inv1, inv2]) AS src, unnest([inv2, inv1]) AS dst, shared_patents AS weight
        FROM ({COLLAB_EDGES})
    )
), scores AS (
    SELECT 0 AS iteration, src AS inventor_id, count(*) OVER () AS n, 1 / n AS pagerank
    FROM arcs GROUP BY src
    UNION ALL
    SELECT iteration + 1, dst, n, 0.15 / n + 0.85 * sum(pagerank * share)
    FROM scores JOIN arcs ON src = inventor_id WHERE iteration < 20
    GROUP BY iteration, dst, n
)
SELECT inventor_id, pagerank FROM scores WHERE iteration = 20
"""
