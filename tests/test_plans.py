"""Shape of the physical plans: pushed filters, no Python in the hot path, no pairwise joins."""

import pytest

from repcube.model import ALL_PAIRS, FULL_LATTICE, PROJECT
from repcube.operators.catalog import resolve_latest
from repcube.operators.cube import bias_cells
from repcube.operators.dimensions import dimension_sets
from repcube.plans import cells, hierarchy, keys, people
from repcube.sources.tables import KnowledgeBase


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_fill_filter_and_columns_reach_the_scan(spark, root):
    text = plan(cells.bias_counts_project(spark, root))
    assert "PushedFilters: [IsNotNull(fill_id), EqualTo(fill_id," in text
    assert "ReadSchema: struct<fill_id:int,human_id:bigint,sitelink:string>" in text


def test_number_of_shuffles_does_not_grow_with_cuboids(spark, root):
    kb = KnowledgeBase(spark, root)
    fill = resolve_latest(kb.table("fills")).fill_id
    sets = dimension_sets(kb, [fill], FULL_LATTICE.dimensions)
    one = plan(bias_cells(sets, [(PROJECT,)]))
    many = plan(bias_cells(sets, FULL_LATTICE.cuboids(), thresholds=FULL_LATTICE.thresholds))
    assert one.count("Exchange hashpartitioning") == many.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("query", [
    cells.bias_cube, people.multi_bridge_join, keys.keys_to_long, hierarchy.upsert, people.dimension_cardinality,
])
def test_no_python_and_no_pairwise_joins(spark, root, query):
    text = plan(query(spark, root))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text


def test_pairs_cube_is_two_aggregates(spark, root):
    """Partial and final aggregate for the people's sets, and for all cells at once."""
    text = plan(cells.latest_cube(spark, root, ALL_PAIRS))
    aggregates = text.count("HashAggregate") + text.count("SortAggregate")  # ObjectHashAggregate included
    assert aggregates == 4


def test_labelled_cells_compute_the_cells_once(spark, root):
    from repcube.plans import labels

    text = plan(labels.cells_with_labels(spark, root))
    assert text.count("Exchange hashpartitioning(fill_id#") == 2  # the people's sets, then the cells


def test_birth_year_lookup_reads_no_bridge(spark, root):
    text = plan(keys.lookup_by_predicate(spark, root))
    assert "human_sitelink" not in text and "human_country" not in text
    assert "humans.parquet" in text
