-- Rows, distinct keys, exact repeats and conflicting keys per fact table and fill.
WITH h AS (
    SELECT 'humans' AS table_name, fill_id, count(*) AS rows, count(DISTINCT (qid)) AS distinct_keys,
           count(*) - count(DISTINCT (qid, gender, year_of_birth, year_of_death, sitelink_count)) AS exact_repeats
    FROM humans GROUP BY fill_id
),
hc AS (
    SELECT fill_id, qid, count(DISTINCT (gender, year_of_birth, year_of_death, sitelink_count)) AS v
    FROM humans GROUP BY fill_id, qid
),
o AS (
    SELECT 'human_occupation' AS table_name, fill_id, count(*) AS rows,
           count(DISTINCT (human_id, occupation)) AS distinct_keys,
           count(*) - count(DISTINCT (human_id, occupation, superclass)) AS exact_repeats
    FROM human_occupation GROUP BY fill_id
),
oc AS (
    SELECT fill_id, human_id, occupation, count(DISTINCT (superclass,)) AS v
    FROM human_occupation GROUP BY fill_id, human_id, occupation
)
SELECT h.table_name, h.fill_id, h.rows, h.distinct_keys, h.exact_repeats,
       (SELECT count(*) FROM hc WHERE hc.fill_id = h.fill_id AND hc.v > 1) AS conflicting_keys
FROM h
UNION ALL
SELECT o.table_name, o.fill_id, o.rows, o.distinct_keys, o.exact_repeats,
       (SELECT count(*) FROM oc WHERE oc.fill_id = o.fill_id AND oc.v > 1)
FROM o
UNION ALL
SELECT 'human_country', fill_id, count(*), count(DISTINCT (human_id, country)),
       count(*) - count(DISTINCT (human_id, country)), 0
FROM human_country GROUP BY fill_id
UNION ALL
SELECT 'human_sitelink', fill_id, count(*), count(DISTINCT (human_id, sitelink)),
       count(*) - count(DISTINCT (human_id, sitelink)), 0
FROM human_sitelink GROUP BY fill_id
UNION ALL
SELECT 'occupation_parent', fill_id, count(*), count(DISTINCT (occupation, parent)),
       count(*) - count(DISTINCT (occupation, parent)), 0
FROM occupation_parent GROUP BY fill_id
