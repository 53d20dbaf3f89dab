-- The catalog with readable type and status names and YYYYMMDD dates.
SELECT fill_id, strftime(fill_date, '%Y%m%d') AS date_text,
       CASE fill_type WHEN 1 THEN 'dump' WHEN 2 THEN 'recent_changes' END AS type_name,
       CASE WHEN NOT coalesce(json_exists(detail, '$.active'), false) THEN 'unknown'
                WHEN json_extract(detail, '$.active')::VARCHAR = 'true' THEN 'active'
                WHEN json_extract(detail, '$.active')::VARCHAR = 'false' THEN 'superseded'
                WHEN json_extract(detail, '$.active')::VARCHAR = 'null' THEN 'pending'
                ELSE 'unknown' END AS status,
       coalesce(json_type(detail, '$.deleted') = 'OBJECT', false) AS purged
FROM fills
