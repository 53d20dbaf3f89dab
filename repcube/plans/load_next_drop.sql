-- The earliest valid full dump dated after the newest active fill (2012-01-01 without one).
WITH ref AS (
    SELECT coalesce(max(fill_date), DATE '2012-01-01') AS d FROM fills
    WHERE json_extract_string(detail, '$.active') = 'true'
),
dumps AS (
    SELECT path, CAST(try_strptime(regexp_extract(path, '^dumps/([^/]+)-([0-9]{8})-all\.json\.gz$', 2), '%Y%m%d') AS DATE) AS dump_date
    FROM dump_listing WHERE regexp_matches(path, '^dumps/([^/]+)-([0-9]{8})-all\.json\.gz$')
)
SELECT dump_date, path FROM dumps, ref
WHERE dump_date IS NOT NULL AND dump_date > ref.d
ORDER BY dump_date, path LIMIT 1
