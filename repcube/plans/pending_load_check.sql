-- Distinct keys per table in the newest active fill, the newest pending one, and both.
WITH l AS (
    SELECT fill_id FROM fills WHERE json_extract(detail, '$.active')::VARCHAR = 'true' ORDER BY fill_date DESC, fill_id DESC LIMIT 1
),
p AS (
    SELECT fill_id FROM fills WHERE json_extract(detail, '$.active')::VARCHAR = 'null' ORDER BY fill_date DESC, fill_id DESC LIMIT 1
),
keys AS (
    SELECT 'humans' AS table_name, fill_id, CAST(qid AS VARCHAR) AS a, '' AS b FROM humans
    UNION SELECT 'human_country', fill_id, CAST(human_id AS VARCHAR), CAST(country AS VARCHAR) FROM human_country
    UNION SELECT 'human_occupation', fill_id, CAST(human_id AS VARCHAR), CAST(occupation AS VARCHAR) FROM human_occupation
          WHERE superclass IS NULL OR superclass % 2 <> 0
    UNION SELECT 'human_sitelink', fill_id, CAST(human_id AS VARCHAR), sitelink FROM human_sitelink
    UNION SELECT 'occupation_parent', fill_id, CAST(occupation AS VARCHAR), CAST(parent AS VARCHAR) FROM occupation_parent
),
latest AS (SELECT table_name, a, b FROM keys WHERE fill_id IN (FROM l)),
pending AS (SELECT table_name, a, b FROM keys WHERE fill_id IN (FROM p))
SELECT t AS table_name, (SELECT count(*) FROM latest WHERE table_name = t) AS latest_keys,
       (SELECT count(*) FROM pending WHERE table_name = t) AS pending_keys,
       (SELECT count(*) FROM (FROM latest INTERSECT FROM pending) WHERE table_name = t) AS kept_keys
FROM (SELECT unnest(['humans', 'human_country', 'human_occupation', 'human_sitelink', 'occupation_parent']) AS t)
