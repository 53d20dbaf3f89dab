-- First delivered label per (qid, lang): smallest fill id (null first), then smallest label.
WITH first_labels AS (
    SELECT qid, lang, label, fill_id FROM (
        SELECT qid, lang, label, fill_id,
               row_number() OVER (PARTITION BY qid, lang ORDER BY fill_id ASC NULLS FIRST, label ASC) AS rn
        FROM entity_labels WHERE label IS NOT NULL
    ) WHERE rn = 1
)
SELECT qid, lang, label, fill_id FROM first_labels
