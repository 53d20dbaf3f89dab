-- The shipped cube of the newest active fill with occupations and their parents as a fourth dimension.
WITH every_fill AS (
    SELECT fill_id, fill_date, row_number() OVER (ORDER BY fill_date, fill_id) AS n
    FROM fills
    WHERE json_extract_string(detail, '$.active') = 'true' AND fill_id IN (SELECT fill_id FROM humans)
),
ordered AS (FROM every_fill ORDER BY n DESC LIMIT 1),
persons AS (
    SELECT o.n, h.fill_id, h.qid, max(h.gender) AS gender, max(h.year_of_birth) AS year_of_birth,
           max(h.year_of_death) AS year_of_death, max(h.sitelink_count) AS sitelink_count
    FROM humans h JOIN ordered o USING (fill_id) GROUP BY ALL
),
direct AS (
    SELECT DISTINCT n, fill_id, human_id, occupation FROM human_occupation JOIN ordered USING (fill_id)
    WHERE superclass IS NULL OR superclass % 2 <> 0
),
held AS (
    SELECT n, qid, NULL::INTEGER AS property, NULL::VARCHAR AS v, true AS direct FROM persons
    UNION SELECT n, human_id, 0, sitelink, true FROM human_sitelink JOIN ordered USING (fill_id)
    UNION SELECT n, human_id, 27, CAST(country AS VARCHAR), true FROM human_country JOIN ordered USING (fill_id)
    UNION SELECT n, qid, 569, CAST(year_of_birth AS VARCHAR), true FROM persons WHERE year_of_birth IS NOT NULL
    UNION SELECT n, human_id, 106, CAST(occupation AS VARCHAR), bool_or(direct) FROM (
        SELECT n, fill_id, human_id, occupation, true AS direct FROM direct
        UNION SELECT n, fill_id, human_id, parent, false FROM direct JOIN occupation_parent USING (fill_id, occupation)
    ) GROUP BY ALL
),
-- A person's pairs of values; an absent value stands for the smaller cuboids.
pairs AS (
    SELECT a.n, a.qid, list_filter([a.property, b.property], lambda x: x IS NOT NULL) AS properties,
           list_filter([a.v, b.v], lambda x: x IS NOT NULL) AS dim_values, a.direct AND b.direct AS direct
    FROM held a JOIN held b USING (n, qid)
    WHERE (a.property IS NULL) OR (a.property < b.property)
)
SELECT fill_id, population_id, properties, gender AS bias_value, dim_values, count(*) AS total,
       count(*) FILTER (WHERE direct) AS direct_total
FROM persons JOIN pairs USING (n, qid) CROSS JOIN (SELECT unnest([1, 2]) AS population_id)
WHERE gender IS NOT NULL AND (population_id = 1 OR sitelink_count > 0)
GROUP BY ALL HAVING len(properties) < 2 OR count(*) >= 5
