-- People that two projects share, per gender.
WITH latest AS (
    SELECT fill_id FROM fills
    WHERE json_extract_string(detail, '$.active') = 'true'
    ORDER BY fill_date DESC
    LIMIT 1
),
persons AS (
    SELECT qid, max(gender) AS gender FROM humans WHERE fill_id = (SELECT fill_id FROM latest) GROUP BY qid HAVING max(gender) IS NOT NULL
),
links AS (
    SELECT DISTINCT s.human_id AS qid, s.sitelink AS code, p.gender
    FROM human_sitelink s JOIN persons p ON p.qid = s.human_id
    WHERE s.fill_id = (SELECT fill_id FROM latest)
),
totals AS (SELECT code, gender, count(*) AS n FROM links GROUP BY ALL),
pairs AS (
    SELECT a.code AS project_a, b.code AS project_b, a.gender AS bias_value, count(*) AS shared
    FROM links a JOIN links b ON a.qid = b.qid AND encode(a.code) < encode(b.code)
    GROUP BY ALL
)
SELECT project_a, project_b, bias_value, shared, shared / ta.n AS share_of_a, shared / tb.n AS share_of_b
FROM pairs
JOIN totals ta ON ta.code = project_a AND ta.gender = bias_value
JOIN totals tb ON tb.code = project_b AND tb.gender = bias_value
