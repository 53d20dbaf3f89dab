"""Specs of what is counted: dimensions, populations, cube configurations.

The engine counts entities (people of a knowledge base) by a bias attribute
(gender) crossed with every subset of a set of dimensions, separately for each
named population.  A dimension gives every person a *set* of values; a person
counts once in every cell whose values all lie in its sets.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from typing import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Property ids of the knowledge base (project is not a real property, it is
# given the id 0 so that it can stand in the same lists as the others).
GENDER = 21
PROJECT = 0
CITIZENSHIP = 27
OCCUPATION = 106
DATE_OF_BIRTH = 569
DATE_OF_DEATH = 570

ALL_DIMENSIONS = (PROJECT, CITIZENSHIP, OCCUPATION, DATE_OF_BIRTH, DATE_OF_DEATH)

# Population ids.
ALL_PEOPLE = 1
GTE_ONE_SITELINK = 2


@dataclass(frozen=True)
class Dimension:
    """How a person's value set for one property is derived.

    ``kind`` is ``"bridge"`` for a multi-valued property stored in a bridge
    table (one row per person and value) or ``"scalar"`` for a nullable column
    of the person table (a null is the empty set).
    """

    property_id: int
    name: str
    kind: str
    column: str  # name of the set column on the person table
    table: str | None = None  # bridge table
    value_column: str | None = None  # value column in the bridge table
    value_type: str = "bigint"


DIMENSIONS: dict[int, Dimension] = {
    PROJECT: Dimension(PROJECT, "project", "bridge", "projects", "human_sitelink", "sitelink", "string"),
    CITIZENSHIP: Dimension(CITIZENSHIP, "citizenship", "bridge", "countries", "human_country", "country"),
    OCCUPATION: Dimension(OCCUPATION, "occupation", "bridge", "occupations", "human_occupation", "occupation"),
    DATE_OF_BIRTH: Dimension(DATE_OF_BIRTH, "date_of_birth", "scalar", "year_of_birth", value_type="smallint"),
    DATE_OF_DEATH: Dimension(DATE_OF_DEATH, "date_of_death", "scalar", "year_of_death", value_type="smallint"),
}


@dataclass(frozen=True)
class Population:
    population_id: int
    name: str
    predicate: Callable[[], Column]


POPULATIONS: dict[int, Population] = {
    ALL_PEOPLE: Population(ALL_PEOPLE, "all", lambda: F.lit(True)),
    # The stored link count decides, not the link bridge; a null count is not > 0.
    GTE_ONE_SITELINK: Population(GTE_ONE_SITELINK, "gte_one_sitelink", lambda: F.col("sitelink_count") > 0),
}


def population_by_name(name: str) -> Population:
    for pop in POPULATIONS.values():
        if pop.name == name:
            return pop
    raise KeyError(f"unknown population {name!r}")


Cuboid = tuple[int, ...]


def cuboids_up_to(dimensions: tuple[int, ...], max_size: int, min_size: int = 0) -> list[Cuboid]:
    """Every subset of ``dimensions`` with ``min_size..max_size`` members, ids ascending."""
    dims = tuple(sorted(set(dimensions)))
    out: list[Cuboid] = []
    for size in range(min_size, min(max_size, len(dims)) + 1):
        out.extend(tuple(c) for c in combinations(dims, size))
    return out


@dataclass(frozen=True)
class CubeSpec:
    """A metrics run: bias, dimensions, largest cuboid size, thresholds, populations.

    ``thresholds`` maps a cuboid size (number of dimensions) to the smallest
    total a cell of that size must reach; sizes without an entry (or with a
    null or zero entry) keep every cell.
    """

    dimensions: tuple[int, ...]
    max_size: int
    thresholds: Mapping[int, int] = field(default_factory=dict)
    populations: tuple[int, ...] = (ALL_PEOPLE, GTE_ONE_SITELINK)
    bias_property: int = GENDER
    min_size: int = 0

    def cuboids(self) -> list[Cuboid]:
        return cuboids_up_to(self.dimensions, self.max_size, self.min_size)


# The configuration the service ships with: project, citizenship and birth
# year, every subset of up to two of them, both populations, and a threshold of
# 5 for two-dimension cells (100 for three, which this size limit never reaches).
SHIPPED = CubeSpec(
    dimensions=(PROJECT, CITIZENSHIP, DATE_OF_BIRTH),
    max_size=2,
    thresholds={2: 5, 3: 100},
)

# Up to two of all five dimensions.
ALL_PAIRS = CubeSpec(dimensions=ALL_DIMENSIONS, max_size=2, thresholds={2: 5})

# The whole lattice of the five dimensions.
FULL_LATTICE = CubeSpec(dimensions=ALL_DIMENSIONS, max_size=5, thresholds={2: 5, 3: 100})

# Fill types of the catalog.
FILL_TYPES = {1: "dump", 2: "recent_changes"}

# Tables that hold a full copy of the facts per fill; retention purges these.
FACT_TABLES = ("humans", "human_country", "human_occupation", "human_sitelink")

# File names a complete CSV drop must hold, and the table each one loads.
DROP_FILES = {
    "human.csv": "humans",
    "human_country.csv": "human_country",
    "human_occupation.csv": "human_occupation",
    "human_sitelink.csv": "human_sitelink",
    "label.csv": "entity_labels",
    "occupation_parent.csv": "occupation_parent",
}

# Bridge files of a drop: property id of the value (−1 marks hierarchy edges)
# and whether the value must be an integer.
DROP_BRIDGES = {
    "human_country.csv": (CITIZENSHIP, True),
    "human_occupation.csv": (OCCUPATION, True),
    "human_sitelink.csv": (PROJECT, False),
    "occupation_parent.csv": (-1, True),
}
