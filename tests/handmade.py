"""A six-person knowledge base with the edge cases the counting rules must handle.

All people, codes and ids are made up for the tests.

| id | bias | birth | death | links | projects | countries | occupations |
|----|------|-------|-------|-------|----------|-----------|-------------|
| 1  | 1    | 1952  | 2001  | 2     | a, b     | 30, 145   | 10          |
| 2  | 2    | 1952  |       | 1     | a        | 30        | 10, 20      |
| 3  | 1    | 30    | 1952  | 0     |          | 30        | 10, 11      |
| 4  |      | 1970  |       | 1     | a        | 145       |             |
| 5  | 2    |       |       | 1     | new      |           | 20          |
| 6  | 1    | -44   |       |       |          |           |             |

Known projects are ``a`` and ``b``; hierarchy edges are 10 -> 20 and 11 -> 20.
Person 3's birth year equals a country id, person 1's bridge rows are
repeated, and person 1 appears twice in the person table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

FILL = 1

PEOPLE = [
    (FILL, 1, 1, 1952, 2001, 2),
    (FILL, 1, 1, 1952, 2001, 2),
    (FILL, 2, 2, 1952, None, 1),
    (FILL, 3, 1, 30, 1952, 0),
    (FILL, 4, None, 1970, None, 1),
    (FILL, 5, 2, None, None, 1),
    (FILL, 6, 1, -44, None, None),
]
LINKS = [(FILL, 1, "a"), (FILL, 1, "b"), (FILL, 1, "a"), (FILL, 2, "a"), (FILL, 4, "a"), (FILL, 5, "new")]
COUNTRIES = [(FILL, 1, 30), (FILL, 1, 145), (FILL, 2, 30), (FILL, 3, 30), (FILL, 4, 145), (FILL, 1, 30)]
OCCUPATIONS = [(FILL, 1, 10, None), (FILL, 2, 10, None), (FILL, 2, 20, None), (FILL, 3, 10, None),
               (FILL, 3, 11, None), (FILL, 5, 20, None)]
EDGES = [(FILL, 10, 20), (FILL, 11, 20)]
PROJECTS = [(1, "a", "pedia", "A Pedia", "https://a.example"), (2, "b", "quote", "B Quote", "https://b.example")]

SCHEMAS = {
    "fills": ("fill_id int, fill_date date, fill_type tinyint, detail string",
              [(FILL, dt.date(2021, 1, 25), 1, '{"active": true}')]),
    "humans": ("fill_id int, qid bigint, gender bigint, year_of_birth smallint, year_of_death smallint, "
               "sitelink_count smallint", PEOPLE),
    "human_sitelink": ("fill_id int, human_id bigint, sitelink string", LINKS),
    "human_country": ("fill_id int, human_id bigint, country bigint", COUNTRIES),
    "human_occupation": ("fill_id int, human_id bigint, occupation bigint, superclass smallint", OCCUPATIONS),
    "occupation_parent": ("fill_id int, occupation bigint, parent bigint", EDGES),
    "projects": ("id int, code string, type string, label string, url string", PROJECTS),
}


def write_tables(spark: SparkSession, folder: str) -> str:
    for name, (schema, rows) in SCHEMAS.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
