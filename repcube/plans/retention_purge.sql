-- Fills a retention run as of 2021-03-01 (90 days, at most 5) purges, with their person rows.
WITH latest AS (
    SELECT fill_id FROM fills WHERE json_extract_string(detail, '$.active') = 'true'
    ORDER BY fill_date DESC LIMIT 1
),
chosen AS (
    SELECT fill_id, fill_date FROM fills
    WHERE fill_id IN (SELECT fill_id FROM humans)
      AND fill_date < DATE '2021-03-01' - INTERVAL 90 DAY
      AND fill_id <> (SELECT fill_id FROM latest)
    ORDER BY fill_date, fill_id LIMIT 5
)
SELECT c.fill_id, c.fill_date, (SELECT count(*) FROM humans h WHERE h.fill_id = c.fill_id) AS human_rows
FROM chosen c
