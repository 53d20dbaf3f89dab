-- The catalog after releasing the pending fill of 2021-02-22 and purging as of 2021-04-01 (90 days, at most 5).
WITH stored AS (
    SELECT fill_id, fill_date, detail, coalesce(json_extract(detail, '$.active')::VARCHAR, 'missing') AS active FROM fills
),
released AS (
    SELECT fill_id, fill_date, coalesce(json_type(detail, '$.deleted') = 'OBJECT', false) AS purged,
           CASE WHEN fill_date = DATE '2021-02-22' AND active = 'null' THEN 'active'
                WHEN fill_date = DATE '2021-02-22' AND active = 'true' THEN 'superseded'
                ELSE CASE active WHEN 'true' THEN 'active' WHEN 'false' THEN 'superseded' WHEN 'null' THEN 'pending' ELSE 'unknown' END
           END AS status
    FROM stored
),
latest AS (SELECT fill_id FROM released WHERE status = 'active' ORDER BY fill_date DESC LIMIT 1),
expired AS (
    SELECT fill_id FROM released
    WHERE fill_id IN (SELECT fill_id FROM humans) AND fill_id NOT IN (FROM latest) AND fill_date < DATE '2021-04-01' - INTERVAL 90 DAY
    ORDER BY fill_date, fill_id LIMIT 5
),
facts AS (
    SELECT fill_id FROM humans UNION ALL SELECT fill_id FROM human_country
    UNION ALL SELECT fill_id FROM human_occupation UNION ALL SELECT fill_id FROM human_sitelink
)
SELECT fill_id, fill_date, status, fill_id IN (FROM latest) AS is_latest, purged OR fill_id IN (FROM expired) AS purged,
       (SELECT count(*) FROM facts f WHERE f.fill_id = r.fill_id AND f.fill_id NOT IN (FROM expired)) AS fact_rows
FROM released r
