-- Citizenship cells of the newest active fill with English gender and country labels.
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
first_labels AS (
    SELECT qid, lang, label, fill_id FROM (
        SELECT qid, lang, label, fill_id,
               row_number() OVER (PARTITION BY qid, lang ORDER BY fill_id ASC NULLS FIRST, label ASC) AS rn
        FROM entity_labels WHERE label IS NOT NULL
    ) WHERE rn = 1
),
cells AS (
    SELECT e.population_id, e.gender AS bias_value, CAST(v.v AS BIGINT) AS country, count(*) AS total
    FROM eligible e JOIN values_27 v ON v.qid = e.qid GROUP BY ALL
)
SELECT c.population_id, c.bias_value, c.country, g.label AS gender_label, n.label AS country_label, c.total
FROM cells c
LEFT JOIN first_labels g ON g.qid = c.bias_value AND g.lang = 'en'
LEFT JOIN first_labels n ON n.qid = c.country AND n.lang = 'en'
