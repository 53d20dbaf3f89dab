"""Fills stored as changes of another fill; all people and drops are made up for the tests."""

import pytest
from pyspark.sql import functions as F

import handmade
from repcube.model import DROP_FILES, SHIPPED
from repcube.plans import cells, metrics_run, recent_changes, retention
from repcube.plans.store import Store
from repcube.sources.tables import CHANGES, KnowledgeBase

# Person: gender, birth year, links, countries, projects. Of the six people of the older fill, 1 and 6 stay as they are.
SAME = {1: (1, 1952, 2, [30, 145], ["a", "b"]), 6: (1, -44, None, [], [])}
FIRST = SAME | {2: (2, 1952, 1, [145], ["a"]), 4: (2, 1970, 1, [145], ["a"]), 5: (2, None, 2, [], ["new", "b"]), 7: (1, 1990, 1, [30], ["a"])}
SECOND = SAME | {2: (2, 1952, 1, [145], ["a"]), 4: (None, 1970, 1, [145], ["a"]), 7: (1, 1990, 0, [], []), 8: (3, 2000, 1, [30], ["b"])}


def deliver(spark, store, day, people):
    """Add a complete drop with these people, a repeated line and a bad one to what the store's folder holds."""
    text = lambda *fields: ",".join("\\N" if f is None else str(f) for f in fields)
    lines = {
        "human.csv": [text(k, *p[:3]) for k, p in people.items()] * 2 + ["9,x,1,1"],
        "human_country.csv": [text(k, c) for k, p in people.items() for c in p[3]],
        "human_sitelink.csv": [text(k, c) for k, p in people.items() for c in p[4]] + ["99,a"],
    }
    rows = [(f"csv/{day}/{f}", n, line) for f, some in lines.items() for n, line in enumerate(some)]
    store.append(spark.createDataFrame(rows, "path string, line_no bigint, line string"), "drop_lines")
    store.append(spark.createDataFrame([(f"csv/{day}/{f}",) for f in DROP_FILES], "path string"), "dump_listing")


def held(kb, fill):
    found = {r.qid: ((r.gender, r.year_of_birth, r.sitelink_count), set(), set()) for r in kb.of_fills("humans", [fill]).collect()}
    for place, table, column in ((1, "human_country", "country"), (2, "human_sitelink", "sitelink")):
        for r in kb.of_fills(table, [fill]).collect():
            if r.human_id in found:
                found[r.human_id][place].add(r[column])
    return found


@pytest.fixture()
def tables(spark, scratch):
    root = handmade.write_tables(spark, f"{scratch}/tables")
    nothing = spark.createDataFrame([], "path string, line_no bigint, line string")
    nothing.write.parquet(f"{root}/drop_lines.parquet")
    nothing.select("path").write.parquet(f"{root}/dump_listing.parquet")
    return root, f"{scratch}/store"


def test_changes_follow_each_other(spark, tables):
    root, folder = tables
    store = Store(spark, folder)
    assert recent_changes.recent_changes_run(spark, root, folder).count() == 0
    before = held(KnowledgeBase(spark, folder), 1)
    for fill, day, people, changed in ((2, "20210301", FIRST, {2, 3, 4, 5, 7}), (3, "20210308", SECOND, {4, 5, 7, 8})):
        old = {r[1:5]: r.total for r in map(keyed, cells.snapshot_metrics_cells(spark, folder).collect())}
        deliver(spark, store, day, people)
        effect = recent_changes.recent_changes_run(spark, root, folder).collect()
        kb = KnowledgeBase(spark, folder)
        assert held(kb, fill) == {k: (p[:3], set(p[3]), set(p[4])) for k, p in people.items()}
        assert {r.qid for r in store.read(CHANGES).where(F.col("fill_id") == fill).collect()} == changed
        assert [r.status for r in kb.table("fills").where(F.col("fill_id") == fill).selectExpr("get_json_object(detail, '$.active') AS status").collect()] == ["true"]
        # A full count of the merged people gives the stored cells, and the old ones with the effect applied.
        full = sorted(cells.snapshot_metrics_cells(spark, folder).collect())
        assert full and full == sorted(metrics_run.stored_cells(store, fill).collect())
        for r in effect:
            key = (r.population_id, tuple(r.properties), r.bias_value, tuple(r.dim_values))
            assert old.pop(key, 0) == r.old_total
            old |= {key: r.new_total} if r.new_total else {}
        assert old == {r[1:5]: r.total for r in map(keyed, full)}
        assert store.read("quarantine").where(F.col("fill_id") == fill).count() == 1
    assert held(KnowledgeBase(spark, folder), 1) == before
    assert recent_changes.recent_changes_run(spark, root, folder).count() == 0
    # The fill that changes build on stays, however old it is.
    assert retention.retention_purge(spark, root, "2030-01-01", store_root=folder).count() == 0


def keyed(row):
    """The row with its lists as tuples, so that they can be keys."""
    from collections import namedtuple

    return namedtuple("Cell", row.__fields__)(*[tuple(v) if isinstance(v, list) else v for v in row])


def test_thresholds_hide_what_changes_lift(spark):
    assert SHIPPED.thresholds[2] == 5
    schema = "population_id int, properties array<int>, bias_value bigint, dim_values array<string>, total bigint, before bigint"
    rows = [(1, [0, 27], 1, ["a", "30"], 5, 4), (1, [0, 27], 1, ["b", "30"], 3, 4), (1, [0], 1, ["a"], 1, 0)]
    moved = spark.createDataFrame(rows, schema).select(recent_changes.published("before"), recent_changes.published("total"))
    assert [tuple(r) for r in moved.collect()] == [(0, 5), (0, 0), (0, 1)]


def test_the_effect_is_read_from_the_stored_counts(spark, tables):
    root, folder = tables
    recent_changes.recent_changes_run(spark, root, folder)
    deliver(spark, Store(spark, folder), "20210301", FIRST)
    effect = recent_changes.recent_changes_run(spark, root, folder)
    assert effect.count() > 0
    assert all(f"{folder}/{recent_changes.COUNTS}.parquet/" in f for f in effect.inputFiles())
