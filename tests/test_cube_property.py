"""The cube against a brute-force count on random small bases (made up for the test)."""

import itertools
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from repcube.model import ALL_DIMENSIONS, cuboids_up_to
from repcube.operators.cube import bias_cells, coverage

person = st.fixed_dictionaries({
    "gender": st.one_of(st.none(), st.sampled_from([1, 2, 3])),
    "birth": st.one_of(st.none(), st.integers(-50, 60)),
    "death": st.one_of(st.none(), st.integers(-50, 60)),
    "links": st.one_of(st.none(), st.integers(0, 3)),
    "projects": st.lists(st.sampled_from(["a", "b", "c"]), max_size=3),
    "countries": st.lists(st.integers(1, 60), max_size=3),
    "occupations": st.lists(st.integers(1, 4), max_size=3),
})

SCHEMA = ("fill_id int, qid bigint, gender bigint, year_of_birth smallint, year_of_death smallint, "
          "sitelink_count smallint, projects array<string>, countries array<bigint>, occupations array<bigint>")


def values(p, d):
    return {0: set(p["projects"]), 27: {str(c) for c in p["countries"]}, 106: {str(o) for o in p["occupations"]},
            569: set() if p["birth"] is None else {str(p["birth"])},
            570: set() if p["death"] is None else {str(p["death"])}}[d]


def brute(people, cuboids, thresholds):
    cells = Counter()
    for p in people:
        if p["gender"] is None:
            continue
        pops = [1] + ([2] if (p["links"] or 0) > 0 else [])
        for c in cuboids:
            for combo in itertools.product(*[sorted(values(p, d)) for d in c]):
                for pop in pops:
                    cells[(pop, c, p["gender"], combo)] += 1
    return {k: v for k, v in cells.items() if v >= thresholds.get(len(k[1]), 0)}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(person, max_size=12))
def test_cells_and_coverage_match_brute_force(spark, people):
    rows = [(1, i, p["gender"], p["birth"], p["death"], p["links"], sorted(set(p["projects"])),
             sorted(set(p["countries"])), sorted(set(p["occupations"]))) for i, p in enumerate(people)]
    sets = spark.createDataFrame(rows, SCHEMA)
    cuboids = cuboids_up_to(ALL_DIMENSIONS, 3)
    thresholds = {2: 2}
    got = {(r.population_id, tuple(r.properties), r.bias_value, tuple(r.dim_values)): r.total
           for r in bias_cells(sets, cuboids, thresholds=thresholds).collect()}
    assert got == brute(people, cuboids, thresholds)
    cov = {(r.population_id, tuple(r.properties)): (r.entities, r.link_total)
           for r in coverage(sets, cuboids, fill_id=1).collect()}
    for c in cuboids:
        for pop in (1, 2):
            members = [p for p in people if p["gender"] is not None and all(values(p, d) for d in c)
                       and (pop == 1 or (p["links"] or 0) > 0)]
            links = [p["links"] for p in members if p["links"] is not None]
            assert cov[(pop, c)] == (len(members), sum(links) if links else None)
