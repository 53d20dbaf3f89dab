-- People of each project by gender, beside the number that their birth years alone lead one to expect.
WITH latest AS (
    SELECT fill_id FROM fills
    WHERE json_extract_string(detail, '$.active') = 'true'
    ORDER BY fill_date DESC
    LIMIT 1
),
persons AS (
    SELECT qid, max(gender) AS gender, max(year_of_birth) AS year
    FROM humans WHERE fill_id = (SELECT fill_id FROM latest) GROUP BY qid HAVING max(gender) IS NOT NULL
),
shares AS (
    SELECT year, gender, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share FROM persons GROUP BY year, gender
),
links AS (
    SELECT DISTINCT s.sitelink AS project, p.qid, p.gender, p.year
    FROM human_sitelink s JOIN persons p ON p.qid = s.human_id WHERE s.fill_id = (SELECT fill_id FROM latest)
),
expected AS (
    SELECT l.project, s.gender, sum(s.share) AS expected FROM links l JOIN shares s ON s.year IS NOT DISTINCT FROM l.year GROUP BY ALL
)
SELECT e.project, e.gender AS bias_value,
       (SELECT count(*) FROM links l WHERE l.project = e.project AND l.gender = e.gender) AS observed, e.expected
FROM expected e
