"""Partition-replacing writes: only the written fills' partitions change."""

from repcube.plans.store import Store

SCHEMA = "fill_id int, key string, total bigint"


def rows(df):
    return sorted(tuple(r) for r in df.select("fill_id", "key", "total").collect())


def test_replace_touches_only_written_partitions(spark, scratch):
    store = Store(spark, scratch)
    assert not store.exists("cells")
    store.replace_partitions(spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA), "cells", ["fill_id"], [])
    store.replace_partitions(spark.createDataFrame([(2, "c", 3)], SCHEMA), "cells", ["fill_id"], [(2,)])
    assert rows(store.read("cells")) == [(1, "a", 1), (2, "c", 3)]
    store.replace_partitions(spark.createDataFrame([(2, "c", 3)], SCHEMA), "cells", ["fill_id"], [(2,)])
    assert rows(store.read("cells")) == [(1, "a", 1), (2, "c", 3)]


def test_a_replaced_fill_leaves_the_others(spark, scratch):
    store = Store(spark, scratch)
    for fill, key in ((1, "a"), (2, "b"), (2, "c")):
        store.replace_fill(spark.createDataFrame([(fill, key, 1)], SCHEMA), "cells", fill)
    assert rows(store.read("cells")) == [(1, "a", 1), (2, "c", 1)]
    store.replace_fill(spark.createDataFrame([], SCHEMA), "cells", 2)
    assert rows(store.read("cells")) == [(1, "a", 1)]


def test_append_and_empty_reads(spark, scratch):
    store = Store(spark, scratch)
    like = spark.createDataFrame([(1, "a", 1)], SCHEMA)
    assert store.read_or_empty("keys", like).count() == 0
    store.append(like, "keys")
    store.append(like, "keys")
    assert store.read("keys").count() == 2


def test_a_lower_threshold_recomputes_the_cells(spark, data_dir, scratch):
    from dataclasses import replace

    from repcube.model import SHIPPED
    from repcube.operators.catalog import resolve_latest
    from repcube.plans import metrics_run as M
    from repcube.sources.tables import KnowledgeBase

    kb, store = KnowledgeBase(spark, f"{data_dir}/sf0.001"), Store(spark, f"{scratch}/metrics")
    fill = resolve_latest(kb.table("fills")).fill_id
    pair = [next(c for c in SHIPPED.cuboids() if len(c) == 2)]
    counts = []
    for threshold in (5, 2, 2):
        M.run_metrics(kb, store, fill, replace(SHIPPED, thresholds={2: threshold}), only=pair)
        counts.append(M.stored_cells(store, fill).count())
    assert counts[0] < counts[1] == counts[2]
    assert M.audit(store, fill).where("long_rows != long_rows_found").count() == 0


def test_a_stop_between_the_key_tables_is_made_good(spark, data_dir, scratch):
    from repcube.plans import metrics_run as M

    root, whole, stopped = f"{data_dir}/sf0.001", Store(spark, f"{scratch}/whole"), Store(spark, f"{scratch}/stopped")
    M.snapshot_metrics_run(spark, root, whole.root)
    # The keys are there, their long rows and the marks are not.
    stopped.append(whole.read(M.KEYS), M.KEYS)
    M.snapshot_metrics_run(spark, root, stopped.root)
    for name in (M.KEYS, M.KEYS_LONG):
        assert stopped.read(name).count() == whole.read(name).count() > 0
