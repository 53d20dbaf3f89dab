-- Direct occupations of the newest active fill plus parents one edge up, with masks 1, 2 or 3.
WITH latest AS (
    SELECT fill_id FROM fills WHERE json_extract_string(detail, '$.active') = 'true'
    ORDER BY fill_date DESC LIMIT 1
),
direct AS (
    SELECT DISTINCT o.fill_id, o.human_id, o.occupation
    FROM human_occupation o JOIN latest l ON o.fill_id = l.fill_id
    WHERE o.superclass IS NULL OR o.superclass % 2 <> 0
),
edges AS (
    SELECT DISTINCT e.fill_id, e.occupation, e.parent
    FROM occupation_parent e JOIN latest l ON e.fill_id = l.fill_id
),
levels AS (
    SELECT fill_id, human_id, occupation, 1 AS level FROM direct
    UNION ALL
    SELECT d.fill_id, d.human_id, e.parent, 2 FROM direct d
    JOIN edges e ON e.fill_id = d.fill_id AND e.occupation = d.occupation
),
rolled AS (
    SELECT fill_id, human_id, occupation, CAST(bit_or(level) AS SMALLINT) AS superclass
    FROM levels GROUP BY fill_id, human_id, occupation
)
SELECT fill_id, human_id, occupation, superclass FROM rolled
