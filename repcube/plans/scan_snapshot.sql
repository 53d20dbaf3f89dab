-- Stored person rows of fill 5, unchanged.
SELECT fill_id, qid, gender, year_of_birth, year_of_death, sitelink_count
FROM humans WHERE fill_id = 5
