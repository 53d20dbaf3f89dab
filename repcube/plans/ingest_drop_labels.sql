-- New English labels of the newest complete drop (lowest line per qid) whose key is not stored yet.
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
firsts AS (
    SELECT qid, arg_min_null(label, line_no) AS label FROM label_good GROUP BY qid
)
SELECT f.qid, 'en' AS lang, f.label FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM entity_labels e WHERE e.qid = f.qid AND e.lang = 'en')
