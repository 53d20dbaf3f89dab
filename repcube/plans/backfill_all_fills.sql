-- The shipped cube for every active fill with person rows.
WITH active AS (
    SELECT fill_id FROM fills WHERE json_extract_string(detail, '$.active') = 'true'
),
persons AS (
    SELECT h.fill_id, h.qid, max(h.gender) AS gender, max(h.year_of_birth) AS year_of_birth,
           max(h.sitelink_count) AS sitelink_count
    FROM humans h JOIN active a ON a.fill_id = h.fill_id GROUP BY h.fill_id, h.qid
),
populations AS (SELECT 1 AS population_id UNION ALL SELECT 2),
eligible AS (
    SELECT p.fill_id, p.qid, p.gender, pop.population_id
    FROM persons p CROSS JOIN populations pop
    WHERE p.gender IS NOT NULL AND (pop.population_id = 1 OR p.sitelink_count > 0)
),
values_0 AS (SELECT DISTINCT fill_id, human_id AS qid, sitelink AS v FROM human_sitelink),
values_27 AS (SELECT DISTINCT fill_id, human_id AS qid, CAST(country AS VARCHAR) AS v FROM human_country),
values_569 AS (SELECT fill_id, qid, CAST(year_of_birth AS VARCHAR) AS v FROM persons WHERE year_of_birth IS NOT NULL),
cells AS (
    SELECT e.fill_id, e.population_id, []::INTEGER[] AS properties, e.gender AS bias_value, []::VARCHAR[] AS dim_values, count(*) AS total
    FROM eligible e GROUP BY ALL
    UNION ALL
    SELECT e.fill_id, e.population_id, [0]::INTEGER[], e.gender, [a.v]::VARCHAR[], count(*)
    FROM eligible e JOIN values_0 a ON a.fill_id = e.fill_id AND a.qid = e.qid GROUP BY ALL
    UNION ALL
    SELECT e.fill_id, e.population_id, [27]::INTEGER[], e.gender, [a.v]::VARCHAR[], count(*)
    FROM eligible e JOIN values_27 a ON a.fill_id = e.fill_id AND a.qid = e.qid GROUP BY ALL
    UNION ALL
    SELECT e.fill_id, e.population_id, [569]::INTEGER[], e.gender, [a.v]::VARCHAR[], count(*)
    FROM eligible e JOIN values_569 a ON a.fill_id = e.fill_id AND a.qid = e.qid GROUP BY ALL
    UNION ALL
    SELECT e.fill_id, e.population_id, [0, 27]::INTEGER[], e.gender, [a.v, b.v]::VARCHAR[], count(*)
    FROM eligible e JOIN values_0 a ON a.fill_id = e.fill_id AND a.qid = e.qid
    JOIN values_27 b ON b.fill_id = e.fill_id AND b.qid = e.qid GROUP BY ALL HAVING count(*) >= 5
    UNION ALL
    SELECT e.fill_id, e.population_id, [0, 569]::INTEGER[], e.gender, [a.v, b.v]::VARCHAR[], count(*)
    FROM eligible e JOIN values_0 a ON a.fill_id = e.fill_id AND a.qid = e.qid
    JOIN values_569 b ON b.fill_id = e.fill_id AND b.qid = e.qid GROUP BY ALL HAVING count(*) >= 5
    UNION ALL
    SELECT e.fill_id, e.population_id, [27, 569]::INTEGER[], e.gender, [a.v, b.v]::VARCHAR[], count(*)
    FROM eligible e JOIN values_27 a ON a.fill_id = e.fill_id AND a.qid = e.qid
    JOIN values_569 b ON b.fill_id = e.fill_id AND b.qid = e.qid GROUP BY ALL HAVING count(*) >= 5
)
SELECT fill_id, population_id, properties, bias_value, dim_values, total FROM cells
