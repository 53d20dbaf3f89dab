"""Loads, purges and rewrites that follow each other on one store."""

import pytest
from pyspark.sql import functions as F
from repcube.plans import catalog, cells, metrics_run, retention
from repcube.plans.keys import audit_counts, metric_lookup_service
from repcube.plans.store import Store
from repcube.sources.tables import KnowledgeBase


@pytest.fixture()
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_a_partition_without_new_rows_ends_up_empty(spark, scratch):
    store, schema = Store(spark, scratch), "fill_id int, key string, total bigint"
    store.replace_partitions(spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "c", 3)], schema), "cells", ["fill_id"], [])
    store.replace_partitions(spark.createDataFrame([(2, "d", 4)], schema), "cells", ["fill_id"], [(1,), (2,)])
    assert sorted(tuple(r) for r in store.read("cells").select("fill_id", "key").collect()) == [(2, "d"), (3, "c")]


def test_a_purge_hides_facts_and_shows_in_the_catalog(spark, root, scratch):
    purged = [r.fill_id for r in retention.retention_purge(spark, root, store_root=scratch).collect()]
    kb = KnowledgeBase(spark, scratch)
    assert purged and kb.of_fills("humans", purged).count() == 0
    others = ~F.col("fill_id").isin(purged)
    assert kb.table("humans").count() == KnowledgeBase(spark, root).table("humans").where(others).count() > 0
    assert {r.fill_id for r in catalog.decode_fills(spark, scratch).where("purged").collect()} >= set(purged)


def test_an_audit_counts_what_the_store_holds(spark, root, scratch):
    metrics_run.snapshot_metrics_run(spark, root, scratch)
    columns = ["properties", "cells", "distinct_keys", "long_rows"]
    stored = audit_counts(spark, root, scratch)
    assert sorted(stored.select(*columns).collect()) == sorted(audit_counts(spark, root).select(*columns).collect())
    Store(spark, scratch).append(Store(spark, scratch).read("cells").limit(1).withColumn("key_id", F.lit(-1).cast("bigint")), "cells", ["fill_id", "cuboid_id"])
    assert audit_counts(spark, root, scratch).where("long_rows != long_rows_found").count() == 1


def test_a_backfill_leaves_the_store_fit_for_lookups(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"  # the smallest copy has no cell that the lookup asks for
    metrics_run.snapshot_metrics_run(spark, root, scratch)
    metrics_run.backfill_all_fills(spark, root, scratch)
    store = Store(spark, scratch)
    fills = {r.fill_id for r in store.read(metrics_run.CELLS).select("fill_id").distinct().collect()}
    assert {r.fill_id for r in store.read(metrics_run.COVERAGE).select("fill_id").distinct().collect()} == fills
    assert all(len(metrics_run.completed(store, f)) == 7 for f in fills)
    assert metric_lookup_service(spark, root, store_root=scratch).count() > 0
