"""Sketches of people over ranges of fills."""

import oracle
from repcube.plans import reach, retention
from repcube.sources.tables import KnowledgeBase

EXACT = """
WITH f AS (
    SELECT fill_id, row_number() OVER (ORDER BY fill_date, fill_id) AS n FROM fills
    WHERE json_extract_string(detail, '$.active') = 'true' AND fill_id IN (SELECT fill_id FROM humans)
),
p AS (SELECT fill_id, qid, max(gender) AS g FROM humans GROUP BY ALL HAVING max(gender) IS NOT NULL),
l AS (SELECT DISTINCT n, qid, g, sitelink FROM p JOIN f USING (fill_id) JOIN human_sitelink s ON s.fill_id = p.fill_id AND s.human_id = p.qid)
SELECT a.fill_id, b.fill_id, sitelink, g, count(DISTINCT qid) FROM f a JOIN f b ON a.n <= b.n JOIN l ON l.n BETWEEN a.n AND b.n GROUP BY ALL
"""


def test_estimates_stay_within_five_percent_also_after_a_purge(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    exact = {r[:4]: r[4] for r in oracle.duck(root).execute(EXACT).fetchall()}
    purged = None
    for _ in range(2):
        rows = reach.people_over_fill_ranges(spark, scratch if purged else root, scratch).collect()
        assert {tuple(r[:4]) for r in rows} == set(exact)
        assert all(abs(r.people - exact[tuple(r[:4])]) <= 0.05 * exact[tuple(r[:4])] for r in rows)
        purged = purged or [r.fill_id for r in retention.retention_purge(spark, root, store_root=scratch).collect()]
    assert purged and KnowledgeBase(spark, scratch).of_fills("humans", purged).count() == 0
