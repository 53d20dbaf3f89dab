-- The active fill with the newest date.
WITH active AS (
    SELECT fill_id, fill_date FROM fills WHERE json_extract_string(detail, '$.active') = 'true'
)
SELECT fill_id, fill_date FROM active WHERE fill_date = (SELECT max(fill_date) FROM active)
