-- Links gained and lost per project and gender between consecutive fills.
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
links AS (
    SELECT DISTINCT p.n, p.qid, p.gender, s.sitelink
    FROM persons p JOIN human_sitelink s ON s.fill_id = p.fill_id AND s.human_id = p.qid
),
changes AS (
    SELECT l.n, l.sitelink, l.gender, 1 AS gained, 0 AS lost,
           CAST(NOT EXISTS (SELECT 1 FROM links b WHERE b.n = l.n - 1 AND b.qid = l.qid) AS INTEGER) AS gained_new
    FROM links l
    WHERE l.n > 1 AND NOT EXISTS (SELECT 1 FROM links b WHERE b.n = l.n - 1 AND b.qid = l.qid AND b.sitelink = l.sitelink)
    UNION ALL
    SELECT l.n + 1, l.sitelink, l.gender, 0, 1, 0
    FROM links l
    WHERE l.n < (SELECT max(n) FROM ordered)
      AND NOT EXISTS (SELECT 1 FROM links b WHERE b.n = l.n + 1 AND b.qid = l.qid AND b.sitelink = l.sitelink)
)
SELECT o.fill_id, b.fill_id AS previous_fill_id, sitelink AS project, gender AS bias_value,
       sum(gained) AS gained, sum(gained_new) AS gained_new, sum(lost) AS lost
FROM changes c JOIN ordered o ON o.n = c.n JOIN ordered b ON b.n = c.n - 1
WHERE gender IS NOT NULL GROUP BY ALL
