-- People by gender and occupation, occupations inherited one edge up included.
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
direct AS (
    SELECT DISTINCT o.fill_id, o.human_id, o.occupation
    FROM human_occupation o JOIN latest l ON o.fill_id = l.fill_id
    WHERE o.superclass IS NULL OR o.superclass % 2 <> 0
),
edges AS (
    SELECT DISTINCT e.fill_id, e.occupation, e.parent
    FROM occupation_parent e JOIN latest l ON e.fill_id = l.fill_id
),
levels AS (
    SELECT fill_id, human_id, occupation, 1 AS level FROM direct
    UNION ALL
    SELECT d.fill_id, d.human_id, e.parent, 2 FROM direct d
    JOIN edges e ON e.fill_id = d.fill_id AND e.occupation = d.occupation
),
rolled AS (
    SELECT fill_id, human_id, occupation, CAST(bit_or(level) AS SMALLINT) AS superclass
    FROM levels GROUP BY fill_id, human_id, occupation
)
SELECT e.fill_id, e.population_id, [106]::INTEGER[] AS properties, e.gender AS bias_value,
       [CAST(r.occupation AS VARCHAR)]::VARCHAR[] AS dim_values, count(*) AS total
FROM eligible e JOIN rolled r ON r.human_id = e.qid
GROUP BY ALL
