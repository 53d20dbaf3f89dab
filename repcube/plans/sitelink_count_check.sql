-- People whose stored link count is null or differs from their distinct link codes, per fill.
WITH persons AS (
    SELECT fill_id, qid, max(sitelink_count) AS sitelink_count FROM humans GROUP BY fill_id, qid
),
links AS (
    SELECT fill_id, human_id, count(DISTINCT sitelink) AS n FROM human_sitelink GROUP BY fill_id, human_id
)
SELECT p.fill_id, p.qid, p.sitelink_count, coalesce(l.n, 0) AS links
FROM persons p LEFT JOIN links l ON l.fill_id = p.fill_id AND l.human_id = p.qid
WHERE p.sitelink_count IS NULL OR p.sitelink_count <> coalesce(l.n, 0)
