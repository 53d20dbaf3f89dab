-- Each folder under csv/ with its date, expected files, completeness, and whether a load picks it.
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
)
SELECT s.folder, s.drop_date, s.n_files, s.complete, (c.folder IS NOT NULL) AS chosen
FROM folder_summary s LEFT JOIN chosen c ON c.folder = s.folder
