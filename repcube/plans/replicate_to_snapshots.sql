-- ISO country codes repeated for every active fill.
SELECT f.fill_id, TRY_CAST(m.src AS BIGINT) AS country, m.label AS iso_code
FROM label_misc m
CROSS JOIN (SELECT fill_id FROM fills WHERE json_extract_string(detail, '$.active') = 'true') f
WHERE m.type = 'iso_3166' AND m.lang = 'iso_3166_1' AND TRY_CAST(m.src AS BIGINT) IS NOT NULL
