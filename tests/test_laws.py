"""Laws the results obey, checked on the generated tables."""

import pytest
from pyspark.sql import functions as F

from repcube.model import ALL_PAIRS, DATE_OF_BIRTH, SHIPPED
from repcube.operators import keys as K
from repcube.plans import cells, keys, metrics_run


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def rows(df):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_one_pass_cube_equals_union_of_single_cuboids(spark, root):
    together = cells.latest_cube(spark, root, ALL_PAIRS)
    apart = None
    for c in ALL_PAIRS.cuboids():
        part = cells.latest_cells(spark, root, [c], ALL_PAIRS.thresholds)
        apart = part if apart is None else apart.unionByName(part)
    assert rows(together) == rows(apart)


def test_population_two_never_exceeds_population_one(spark, root):
    all_cells = cells.latest_cells(spark, root, SHIPPED.cuboids())
    one = all_cells.where("population_id = 1").select("properties", "bias_value", "dim_values", F.col("total").alias("t1"))
    two = all_cells.where("population_id = 2").select("properties", "bias_value", "dim_values", F.col("total").alias("t2"))
    joined = two.join(one, ["properties", "bias_value", "dim_values"], "left")
    assert joined.where(F.col("t1").isNull() | (F.col("t2") > F.col("t1"))).count() == 0


def test_coverage_bounded_by_cells_and_equal_for_scalar_dimension(spark, root):
    unthresholded = cells.latest_cells(spark, root, SHIPPED.cuboids())
    sums = {tuple(r.properties) + (r.population_id,): r.s for r in
            unthresholded.groupBy("properties", "population_id").agg(F.sum("total").alias("s")).collect()}
    for r in cells.snapshot_coverage(spark, root).collect():
        key = tuple(r.properties) + (r.population_id,)
        assert r.entities <= sums.get(key, 0)
        if list(r.properties) in ([], [DATE_OF_BIRTH]):
            assert r.entities == sums.get(key, 0)


def test_long_to_wide_round_trip(spark, root):
    original = keys.shipped_cells(spark, root).where("properties = array(0, 27)").select(
        "bias_value", F.col("dim_values")[0].alias("val_1"), F.col("dim_values")[1].alias("val_2")
    ).distinct()
    assert rows(keys.keys_to_wide(spark, root)) == rows(original)


def test_key_ids_are_stable_unique_and_recover_each_cell(spark, root):
    first = keys.cell_key_dictionary(spark, root)
    second = keys.cell_key_dictionary(spark, root)
    assert rows(first) == rows(second)
    assert K.id_collisions(first).count() == 0
    stored = keys.attach_key_ids(spark, root)
    back = stored.join(first, "key_id").join(keys.cuboid_dictionary(spark, root), "cuboid_id")
    assert back.count() == stored.count() == keys.shipped_cells(spark, root).count()


def test_rerun_of_a_finished_fill_changes_nothing(spark, root, scratch):
    first = rows(metrics_run.snapshot_metrics_run(spark, root, scratch))
    from repcube.plans.store import Store
    store = Store(spark, scratch)
    sizes = [store.read(t).count() for t in (metrics_run.KEYS, metrics_run.KEYS_LONG, metrics_run.CUBOIDS)]
    again = rows(metrics_run.snapshot_metrics_run(spark, root, scratch))
    assert first == again
    assert sizes == [store.read(t).count() for t in (metrics_run.KEYS, metrics_run.KEYS_LONG, metrics_run.CUBOIDS)]
    audit = metrics_run.audit(store, metrics_run.resolve_latest(spark.read.parquet(f"{root}/fills.parquet")).fill_id)
    assert audit.where("long_rows <> long_rows_found").count() == 0


def test_rewriting_one_fill_replaces_only_its_partition(spark, root, scratch):
    from repcube.plans.store import Store
    store = Store(spark, scratch)
    written = metrics_run.write_metrics(spark, root, scratch)
    before = rows(written)
    fills = sorted({r[0] for r in before})
    one = spark.read.parquet(store.path("project_cells")).where(F.col("fill_id") == fills[-1])
    metrics_run.write_fill_cells(store, "project_cells", spark.createDataFrame(one.collect(), one.schema), fills[-1:])
    metrics_run.write_fill_cells(store, "project_cells", one.limit(0), [])
    assert rows(store.read("project_cells").select(*metrics_run.CELL_OUTPUT)) == before


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approximate_cardinality_within_five_percent(spark, data_dir, folder):
    from repcube.plans import people

    exact = {r.property: r.distinct_values for r in people.dimension_cardinality(spark, f"{data_dir}/{folder}").collect()}
    for r in people.dimension_cardinality_approx(spark, f"{data_dir}/{folder}").collect():
        assert abs(r.estimate - exact[r.property]) <= 0.05 * exact[r.property]
