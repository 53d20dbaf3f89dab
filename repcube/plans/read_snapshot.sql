-- Fills dated 2020-12-28 that are active or pending.
WITH catalog AS (
    SELECT fill_id, fill_date, CASE WHEN NOT coalesce(json_exists(detail, '$.active'), false) THEN 'unknown'
                WHEN json_extract(detail, '$.active')::VARCHAR = 'true' THEN 'active'
                WHEN json_extract(detail, '$.active')::VARCHAR = 'false' THEN 'superseded'
                WHEN json_extract(detail, '$.active')::VARCHAR = 'null' THEN 'pending'
                ELSE 'unknown' END AS status
    FROM fills
)
SELECT fill_id, fill_date, status FROM catalog
WHERE fill_date = DATE '2020-12-28' AND status IN ('active', 'pending')
