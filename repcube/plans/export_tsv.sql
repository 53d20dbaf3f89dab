-- Rows of the per-language country label files.
WITH normalized AS (
    SELECT DISTINCT id, label, lang FROM (
        SELECT CAST(qid AS BIGINT) AS id, label, lang FROM entity_labels WHERE property = 27
        UNION ALL
        SELECT TRY_CAST(src AS BIGINT), label, lang FROM label_misc WHERE type = 'iso_3166'
    ) WHERE id IS NOT NULL AND label IS NOT NULL
)
SELECT lang, id, label FROM normalized
