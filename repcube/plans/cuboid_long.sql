-- Shipped cuboids (subsets of up to two of 0, 27, 569), one row per position, bias 21 first.
WITH cuboids(properties) AS (
    VALUES ([]::INTEGER[]), ([0]::INTEGER[]), ([27]::INTEGER[]), ([569]::INTEGER[]),
           ([0, 27]::INTEGER[]), ([0, 569]::INTEGER[]), ([27, 569]::INTEGER[])
)
SELECT properties, 0 AS position, 21 AS property FROM cuboids
UNION ALL
SELECT properties, CAST(i AS INTEGER), properties[i] FROM cuboids, range(1, 3) r(i) WHERE i <= len(properties)
