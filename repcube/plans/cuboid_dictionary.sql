-- Shipped cuboids (subsets of up to two of 0, 27, 569) with their id: the first 15 hex
-- digits of the MD5 of the JSON text {"b":21,"p":[...]}, read as a bigint.
WITH cuboids(properties) AS (
    VALUES ([]::INTEGER[]), ([0]::INTEGER[]), ([27]::INTEGER[]), ([569]::INTEGER[]),
           ([0, 27]::INTEGER[]), ([0, 569]::INTEGER[]), ([27, 569]::INTEGER[])
)
SELECT CAST(('0x' || substr(md5('{"b":21,"p":' || to_json(properties) || '}'), 1, 15)) AS BIGINT) AS cuboid_id, 21 AS bias_property, properties, CAST(len(properties) AS INTEGER) AS properties_len
FROM cuboids
