-- Every line of the newest complete drop's six files that cannot be loaded.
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
label_lines AS (
    SELECT l.path, l.line_no, l.line, regexp_replace(l.line, '\r$', '') AS clean
    FROM drop_lines l JOIN chosen c ON l.path = 'csv/' || c.folder || '/label.csv'
),
label_parsed AS (
    SELECT path, line_no, line, clean,
           regexp_matches(clean, '(?s)^([^,]*),("(?:[^"\\]|\\.)*"|(?:[^,"\\]|\\.)(?:[^,\\]|\\.)*|)$') AS shaped,
           trim(regexp_extract(clean, '(?s)^([^,]*),', 1)) AS qid_text,
           regexp_extract(clean, '(?s)^[^,]*,(.*)$', 1) AS raw
    FROM label_lines
),
label_typed AS (
    SELECT path, line_no, line, clean, shaped,
           CASE WHEN regexp_matches(qid_text, '^[+-]?[0-9]+$') THEN TRY_CAST(qid_text AS BIGINT) END AS qid,
           CASE WHEN starts_with(raw, '"') THEN regexp_replace(raw[2:len(raw) - 1], '(?s)\\(.)', '\1', 'g')
                WHEN raw = '\N' THEN NULL
                ELSE regexp_replace(raw, '(?s)\\(.)', '\1', 'g') END AS label
    FROM label_parsed
),
label_good AS (
    SELECT * FROM label_typed WHERE trim(clean) <> '' AND shaped AND qid IS NOT NULL
),
edge_lines AS (
    SELECT l.path, l.line_no, l.line FROM drop_lines l JOIN chosen c ON l.path = 'csv/' || c.folder || '/occupation_parent.csv'
)
SELECT path, line_no, line FROM person_typed
EXCEPT ALL SELECT path, line_no, line FROM person_good
UNION ALL
(SELECT path, line_no, line FROM pair_typed EXCEPT ALL SELECT path, line_no, line FROM pair_good)
UNION ALL
(SELECT path, line_no, line FROM label_typed EXCEPT ALL SELECT path, line_no, line FROM label_good)
