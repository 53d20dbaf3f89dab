-- Distinct non-null values per dimension over all rows of the newest active fill, and their product.
WITH latest AS (
    SELECT fill_id FROM fills
    WHERE json_extract_string(detail, '$.active') = 'true'
    ORDER BY fill_date DESC
    LIMIT 1
),
persons AS (
    SELECT h.fill_id, h.qid,
           max(h.gender) AS gender,
           max(h.year_of_birth) AS year_of_birth,
           max(h.year_of_death) AS year_of_death,
           max(h.sitelink_count) AS sitelink_count
    FROM humans h JOIN latest l ON h.fill_id = l.fill_id
    GROUP BY h.fill_id, h.qid
),
populations AS (
    SELECT 1 AS population_id UNION ALL SELECT 2
),
eligible AS (
    SELECT p.fill_id, p.qid, p.gender, p.sitelink_count, pop.population_id
    FROM persons p CROSS JOIN populations pop
    WHERE p.gender IS NOT NULL
      AND (pop.population_id = 1 OR p.sitelink_count > 0)
),
values_0 AS (
    SELECT DISTINCT s.human_id AS qid, s.sitelink AS v
    FROM human_sitelink s JOIN latest l ON s.fill_id = l.fill_id
),
values_27 AS (
    SELECT DISTINCT c.human_id AS qid, CAST(c.country AS VARCHAR) AS v
    FROM human_country c JOIN latest l ON c.fill_id = l.fill_id
),
values_106 AS (
    SELECT DISTINCT o.human_id AS qid, CAST(o.occupation AS VARCHAR) AS v
    FROM human_occupation o JOIN latest l ON o.fill_id = l.fill_id
    WHERE o.superclass IS NULL OR o.superclass % 2 <> 0
),
values_569 AS (
    SELECT qid, CAST(year_of_birth AS VARCHAR) AS v FROM persons WHERE year_of_birth IS NOT NULL
),
values_570 AS (
    SELECT qid, CAST(year_of_death AS VARCHAR) AS v FROM persons WHERE year_of_death IS NOT NULL
),
counts AS (
    SELECT 0 AS property, count(DISTINCT s.sitelink) AS n FROM human_sitelink s JOIN latest l ON s.fill_id = l.fill_id
    UNION ALL
    SELECT 27, count(DISTINCT c.country) FROM human_country c JOIN latest l ON c.fill_id = l.fill_id
    UNION ALL
    SELECT 106, count(DISTINCT o.occupation) FROM human_occupation o JOIN latest l ON o.fill_id = l.fill_id
        WHERE o.superclass IS NULL OR o.superclass % 2 <> 0
    UNION ALL
    SELECT 569, count(DISTINCT h.year_of_birth) FROM humans h JOIN latest l ON h.fill_id = l.fill_id
    UNION ALL
    SELECT 570, count(DISTINCT h.year_of_death) FROM humans h JOIN latest l ON h.fill_id = l.fill_id
)
SELECT CAST(property AS INTEGER) AS property, CAST(n AS BIGINT) AS distinct_values FROM counts
UNION ALL
SELECT -1, CAST(product(n) AS BIGINT) FROM counts
