-- Shares of each gender by fill and group, beside those of the fill before.
WITH ordered AS (
    SELECT fill_id, fill_date, row_number() OVER (ORDER BY fill_date, fill_id) AS n
    FROM fills
    WHERE json_extract_string(detail, '$.active') = 'true' AND fill_id IN (SELECT fill_id FROM humans)
),
persons AS (
    SELECT o.n, h.fill_id, h.qid, max(h.gender) AS gender, max(h.year_of_birth) AS year_of_birth,
           max(h.year_of_death) AS year_of_death, max(h.sitelink_count) AS sitelink_count
    FROM humans h JOIN ordered o USING (fill_id) GROUP BY ALL
),
members AS (
    SELECT n, qid, []::INTEGER[] AS properties, []::VARCHAR[] AS dim_values FROM persons
    UNION SELECT n, human_id, [0], [sitelink] FROM human_sitelink JOIN ordered USING (fill_id)
    UNION SELECT n, human_id, [27], [CAST(country AS VARCHAR)] FROM human_country JOIN ordered USING (fill_id)
    UNION SELECT n, qid, [569], [CAST(year_of_birth AS VARCHAR)] FROM persons WHERE year_of_birth IS NOT NULL
),
cells AS (
    SELECT n, population_id, properties, dim_values, gender, count(*) AS total
    FROM persons JOIN members USING (n, qid) CROSS JOIN (SELECT unnest([1, 2]) AS population_id)
    WHERE gender IS NOT NULL AND (population_id = 1 OR sitelink_count > 0) GROUP BY ALL
),
groups AS (SELECT n, population_id, properties, dim_values, sum(total) AS people FROM cells GROUP BY ALL)
SELECT o.fill_id, c.population_id, c.properties, c.dim_values, c.gender AS bias_value, c.total, c.total / g.people AS share,
       coalesce(b.total, 0) / h.people AS previous_share
FROM cells c JOIN ordered o USING (n)
JOIN groups g USING (n, population_id, properties, dim_values)
LEFT JOIN groups h ON h.n = c.n - 1 AND h.population_id = c.population_id AND h.properties = c.properties AND h.dim_values = c.dim_values
LEFT JOIN cells b ON b.n = c.n - 1 AND b.population_id = c.population_id AND b.properties = c.properties
     AND b.dim_values = c.dim_values AND b.gender = c.gender
