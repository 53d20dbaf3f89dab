-- The catalog after republishing the newest active fill's date with overwrite (type 1).
WITH catalog AS (
    SELECT fill_id, fill_date, fill_type,
           CASE WHEN NOT coalesce(json_exists(detail, '$.active'), false) THEN 'unknown'
                WHEN json_extract(detail, '$.active')::VARCHAR = 'true' THEN 'active'
                WHEN json_extract(detail, '$.active')::VARCHAR = 'false' THEN 'superseded'
                WHEN json_extract(detail, '$.active')::VARCHAR = 'null' THEN 'pending'
                ELSE 'unknown' END AS status
    FROM fills
),
d AS (SELECT max(fill_date) AS day FROM catalog WHERE status = 'active')
SELECT fill_id, fill_date, fill_type,
       CASE WHEN status = 'active' AND fill_date = (SELECT day FROM d) THEN 'superseded' ELSE status END AS status
FROM catalog
UNION ALL
SELECT (SELECT max(fill_id) + 1 FROM fills), (SELECT day FROM d), CAST(1 AS TINYINT), 'active'
