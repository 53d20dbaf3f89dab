-- Unbroken runs of fills that hold a fact, with their first and last fill.
WITH ordered AS (
    SELECT fill_id, fill_date, row_number() OVER (ORDER BY fill_date, fill_id) AS n
    FROM fills
    WHERE json_extract_string(detail, '$.active') = 'true' AND fill_id IN (SELECT fill_id FROM humans)
),
persons AS (
    SELECT o.n, h.fill_id, h.qid, max(h.gender) AS gender, max(h.year_of_birth) AS year_of_birth,
           max(h.year_of_death) AS year_of_death, max(h.sitelink_count) AS sitelink_count
    FROM humans h JOIN ordered o USING (fill_id) GROUP BY ALL
),
facts AS (
    SELECT n, qid, 'gender' AS attribute, CAST(gender AS VARCHAR) AS value FROM persons
    UNION SELECT n, qid, 'date_of_birth', CAST(year_of_birth AS VARCHAR) FROM persons
    UNION SELECT n, qid, 'date_of_death', CAST(year_of_death AS VARCHAR) FROM persons
    UNION SELECT n, qid, 'sitelink_count', CAST(sitelink_count AS VARCHAR) FROM persons
    UNION SELECT n, human_id, 'citizenship', CAST(country AS VARCHAR) FROM human_country JOIN ordered USING (fill_id)
    UNION SELECT n, human_id, 'occupation', CAST(occupation AS VARCHAR) FROM human_occupation JOIN ordered USING (fill_id)
          WHERE superclass IS NULL OR superclass % 2 <> 0
    UNION SELECT n, human_id, 'project', sitelink FROM human_sitelink JOIN ordered USING (fill_id)
),
islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY qid, attribute, value ORDER BY n) AS island
    FROM facts WHERE value IS NOT NULL
),
runs AS (SELECT qid, attribute, value, min(n) AS a, max(n) AS b FROM islands GROUP BY qid, attribute, value, island)
SELECT qid, attribute, value, f.fill_id AS first_fill, l.fill_id AS last_fill
FROM runs JOIN ordered f ON f.n = a JOIN ordered l ON l.n = b
