-- Cells of the newest active fill and of the newest complete drop, both counted in full, where they differ.
WITH files AS (
    SELECT regexp_extract(path, '^csv/(.*)/([^/]*)$', 1) AS folder,
           regexp_extract(path, '^csv/(.*)/([^/]*)$', 2) AS file
    FROM dump_listing WHERE starts_with(path, 'csv/')
),
folders AS (
    SELECT folder,
           CASE WHEN regexp_matches(split_part(folder, '/', 1), '^[0-9]{8}$')
                THEN CAST(try_strptime(split_part(folder, '/', 1), '%Y%m%d') AS DATE) END AS drop_date,
           CAST(count(DISTINCT CASE WHEN file IN ('human.csv', 'human_country.csv', 'human_occupation.csv',
                'human_sitelink.csv', 'label.csv', 'occupation_parent.csv') THEN file END) AS INTEGER) AS n_files
    FROM files WHERE folder <> '' GROUP BY folder
),
folder_summary AS (
    SELECT folder, drop_date, n_files,
           (drop_date IS NOT NULL AND position('/' IN folder) = 0 AND n_files = 6) AS complete
    FROM folders
),
chosen AS (
    SELECT folder, drop_date FROM folder_summary WHERE complete ORDER BY drop_date DESC LIMIT 1
),
latest AS (
    SELECT fill_id, fill_date FROM fills
    WHERE json_extract_string(detail, '$.active') = 'true'
    ORDER BY fill_date DESC
    LIMIT 1
),
person_lines AS (
    SELECT l.path, l.line_no, l.line, regexp_replace(l.line, '\r$', '') AS clean
    FROM drop_lines l JOIN chosen c ON l.path = 'csv/' || c.folder || '/human.csv'
),
person_fields AS (
    SELECT *, list_transform(string_split(clean, ','), lambda x: trim(x)) AS f FROM person_lines
),
person_typed AS (
    SELECT path, line_no, line,
           CASE WHEN f[1] <> '\N' AND regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END AS qid,
           CASE WHEN f[2] <> '\N' AND regexp_matches(f[2], '^[+-]?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END AS gender,
           CASE WHEN f[3] <> '\N' AND regexp_matches(f[3], '^[+-]?[0-9]+$') THEN TRY_CAST(f[3] AS SMALLINT) END AS year_of_birth,
           CASE WHEN f[4] <> '\N' AND regexp_matches(f[4], '^[+-]?[0-9]+$') THEN TRY_CAST(f[4] AS SMALLINT) END AS sitelink_count,
           f, clean
    FROM person_fields
),
person_good AS (
    SELECT * FROM person_typed
    WHERE trim(clean) <> '' AND len(f) = 4 AND qid IS NOT NULL
      AND (f[2] = '\N' OR gender IS NOT NULL)
      AND (f[3] = '\N' OR year_of_birth IS NOT NULL)
      AND (f[4] = '\N' OR sitelink_count IS NOT NULL)
),
pair_lines AS (
    SELECT l.path, l.line_no, l.line, regexp_replace(l.line, '\r$', '') AS clean,
           CASE regexp_extract(l.path, '[^/]*$')
               WHEN 'human_country.csv' THEN 27 WHEN 'human_occupation.csv' THEN 106
               WHEN 'human_sitelink.csv' THEN 0 WHEN 'occupation_parent.csv' THEN -1 END AS property
    FROM drop_lines l JOIN chosen c ON l.path IN (
        'csv/' || c.folder || '/human_country.csv', 'csv/' || c.folder || '/human_occupation.csv',
        'csv/' || c.folder || '/human_sitelink.csv', 'csv/' || c.folder || '/occupation_parent.csv')
),
pair_fields AS (
    SELECT *, list_transform(string_split(clean, ','), lambda x: trim(x)) AS f FROM pair_lines
),
pair_typed AS (
    SELECT path, line_no, line, property, f, clean,
           CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
           CASE WHEN property = 0 THEN f[2]
                WHEN regexp_matches(f[2], '^[+-]?[0-9]+$') THEN CAST(TRY_CAST(f[2] AS BIGINT) AS VARCHAR) END AS value
    FROM pair_fields
),
pair_good AS (
    SELECT * FROM pair_typed
    WHERE trim(clean) <> '' AND len(f) = 2 AND id IS NOT NULL AND f[2] <> '' AND value IS NOT NULL
),
persons AS (
    SELECT 'old' AS side, h.qid, max(h.gender) AS gender, max(h.year_of_birth) AS year_of_birth, max(h.sitelink_count) AS sitelink_count
    FROM humans h JOIN latest l ON h.fill_id = l.fill_id
    GROUP BY h.qid
    UNION ALL
    SELECT 'new', qid, arg_min_null(gender, line_no), arg_min_null(year_of_birth, line_no), arg_min_null(sitelink_count, line_no)
    FROM person_good GROUP BY qid
),
held AS (
    SELECT 'old' AS side, s.human_id AS qid, 0 AS property, s.sitelink AS v FROM human_sitelink s JOIN latest l ON s.fill_id = l.fill_id
    UNION
    SELECT 'old', c.human_id, 27, CAST(c.country AS VARCHAR) FROM human_country c JOIN latest l ON c.fill_id = l.fill_id
    UNION
    SELECT 'new', id, property, value FROM pair_good WHERE property IN (0, 27)
    UNION
    SELECT side, qid, 569, CAST(year_of_birth AS VARCHAR) FROM persons WHERE year_of_birth IS NOT NULL
),
eligible AS (
    SELECT p.side, p.qid, p.gender, pop.population_id
    FROM persons p CROSS JOIN (SELECT 1 AS population_id UNION ALL SELECT 2) pop
    WHERE p.gender IS NOT NULL AND (pop.population_id = 1 OR p.sitelink_count > 0)
),
cells AS (
    SELECT side, population_id, []::INTEGER[] AS properties, gender AS bias_value, []::VARCHAR[] AS dim_values, count(*) AS total
    FROM eligible GROUP BY ALL
    UNION ALL
    SELECT e.side, e.population_id, [a.property]::INTEGER[], e.gender, [a.v]::VARCHAR[], count(*)
    FROM eligible e JOIN held a ON a.side = e.side AND a.qid = e.qid
    GROUP BY ALL
    UNION ALL
    SELECT e.side, e.population_id, [a.property, b.property]::INTEGER[], e.gender, [a.v, b.v]::VARCHAR[], count(*)
    FROM eligible e JOIN held a ON a.side = e.side AND a.qid = e.qid JOIN held b ON b.side = e.side AND b.qid = e.qid AND b.property > a.property
    GROUP BY ALL
    HAVING count(*) >= 5
),
effect AS (
    SELECT population_id, properties, bias_value, dim_values,
           CAST(coalesce(sum(total) FILTER (WHERE side = 'old'), 0) AS BIGINT) AS old_total,
           CAST(coalesce(sum(total) FILTER (WHERE side = 'new'), 0) AS BIGINT) AS new_total
    FROM cells GROUP BY ALL
)
SELECT * FROM effect
WHERE old_total <> new_total AND (SELECT drop_date FROM chosen) > (SELECT fill_date FROM latest)
