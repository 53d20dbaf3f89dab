"""Value-level checks of the counting rules on the hand-made six-person base."""

import pytest

import handmade
from repcube.model import CITIZENSHIP, DATE_OF_BIRTH, DATE_OF_DEATH, PROJECT
from repcube.plans import cells, hierarchy


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return handmade.write_tables(spark, str(tmp_path_factory.mktemp("handmade")))


def cell_map(df):
    return {(r.population_id, r.bias_value, tuple(r.dim_values)): r.total for r in df.collect()}


def coverage_map(df):
    return {(r.population_id, tuple(r.properties)): (r.entities, r.link_total) for r in df.collect()}


def test_no_dimensions(spark, base):
    got = cell_map(cells.latest_cells(spark, base, [()]))
    assert got == {(1, 1, ()): 3, (1, 2, ()): 2, (2, 1, ()): 1, (2, 2, ()): 2}


def test_project_fan_out_and_unknown_code(spark, base):
    got = cell_map(cells.latest_cells(spark, base, [(PROJECT,)], populations=[1]))
    assert got == {(1, 1, ("a",)): 1, (1, 1, ("b",)): 1, (1, 2, ("a",)): 1, (1, 2, ("new",)): 1}


def test_citizenship_and_threshold(spark, base):
    got = cell_map(cells.latest_cells(spark, base, [(CITIZENSHIP,)], populations=[1]))
    assert got == {(1, 1, ("30",)): 2, (1, 1, ("145",)): 1, (1, 2, ("30",)): 1}
    kept = cell_map(cells.latest_cells(spark, base, [(CITIZENSHIP,)], {1: 2}, populations=[1]))
    assert kept == {(1, 1, ("30",)): 2}


def test_two_multi_valued_dimensions_count_each_person_once_per_cell(spark, base):
    got = cell_map(cells.latest_cells(spark, base, [(PROJECT, CITIZENSHIP)], populations=[1]))
    assert got == {
        (1, 1, ("a", "30")): 1, (1, 1, ("a", "145")): 1, (1, 1, ("b", "30")): 1,
        (1, 1, ("b", "145")): 1, (1, 2, ("a", "30")): 1,
    }


def test_years_negative_and_equal_to_other_dimension_values(spark, base):
    births = cell_map(cells.latest_cells(spark, base, [(DATE_OF_BIRTH,)], populations=[1]))
    assert births == {(1, 1, ("-44",)): 1, (1, 1, ("30",)): 1, (1, 1, ("1952",)): 1, (1, 2, ("1952",)): 1}
    deaths = cell_map(cells.latest_cells(spark, base, [(DATE_OF_DEATH,)], populations=[1]))
    assert deaths == {(1, 1, ("1952",)): 1, (1, 1, ("2001",)): 1}


def test_coverage(spark, base):
    got = coverage_map(cells.latest_coverage(
        spark, base, [(), (PROJECT,), (CITIZENSHIP,), (PROJECT, CITIZENSHIP), (DATE_OF_BIRTH,), (DATE_OF_DEATH,)]
    ))
    assert got[(1, ())] == (5, 4)
    assert got[(2, ())] == (3, 4)
    assert got[(1, (0,))] == (3, 4)
    assert got[(1, (27,))] == (3, 3)
    assert got[(1, (0, 27))] == (2, 3)
    assert got[(1, (569,))] == (4, 3)
    assert got[(1, (570,))] == (2, 2)


def test_one_level_rollup_masks(spark, base):
    got = {(r.human_id, r.occupation, r.superclass) for r in hierarchy.occupation_rollup(spark, base).collect()}
    assert got == {(1, 10, 1), (1, 20, 2), (2, 10, 1), (2, 20, 3), (3, 10, 1), (3, 11, 1), (3, 20, 2), (5, 20, 1)}


def test_rolled_up_counts_hold_each_person_once(spark, base):
    got = cell_map(hierarchy.bias_cube_occupation_rollup(spark, base).where("population_id = 1"))
    assert got == {(1, 1, ("10",)): 2, (1, 1, ("11",)): 1, (1, 1, ("20",)): 2, (1, 2, ("10",)): 1, (1, 2, ("20",)): 2}
