-- Item and miscellaneous labels in one layout, every row kept.
SELECT 'item' AS source, fill_id, qid, NULL::VARCHAR AS src, lang, label, NULL::VARCHAR AS type, property
FROM entity_labels
UNION ALL
SELECT 'misc', NULL::INTEGER, NULL::BIGINT, src, lang, label, type, NULL::INTEGER
FROM label_misc
