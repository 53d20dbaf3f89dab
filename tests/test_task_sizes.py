"""Jobs that aggregate or sort a table's rows deal them over more tasks as the table grows."""

import datetime as dt
import re

import pytest

from repcube.functions import sizing
from repcube.operators.audit import duplicate_keys
from repcube.operators.dimensions import dimension_sets
from repcube.plans.hierarchy import occupation_rollup_job
from repcube.sources.tables import KnowledgeBase


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50)


def dealt_over(df) -> set[int]:
    """The numbers of tasks over which the plan deals rows, other than by the session's setting."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(r"hashpartitioning\([^\n]*, (\d+)\), REPARTITION_BY_NUM", plan)}


def test_duplicate_keys_hold_a_bounded_share_of_rows_per_task(spark, small_tasks):
    rows = [(3, q, 1) for q in range(990)] + [(3, 1, 1)] * 8 + [(3, 2, 5), (3, 4, None)]
    table = spark.createDataFrame(rows, "fill_id int, qid bigint, gender bigint")
    found = duplicate_keys(table, "humans", ("fill_id", "qid"))
    assert dealt_over(found) == {20}
    assert [tuple(r) for r in found.collect()] == [("humans", 3, 1000, 990, 8, 2)]
    keyed = duplicate_keys(table.drop("gender"), "pairs", ("fill_id", "qid"))
    assert [tuple(r) for r in keyed.collect()] == [("pairs", 3, 1000, 990, 10, 0)]


def test_stored_roll_up_is_written_in_bounded_shares(spark, small_tasks, scratch):
    tables = {
        "fills": spark.sql("select 3 fill_id, date'2021-01-01' fill_date, 1Y fill_type, '{\"active\": true}' detail"),
        "human_occupation": spark.range(500).selectExpr("3 fill_id", "id human_id", "1L occupation", "1S superclass"),
        "occupation_parent": spark.sql("select 3 fill_id, 1L occupation, 2L parent"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    stored = occupation_rollup_job(spark, scratch)
    assert stored.count() == 1000
    assert len(stored.inputFiles()) == 20


def test_value_sets_are_built_once_a_persons_rows_are_together(spark, data_dir):
    plan = dimension_sets(KnowledgeBase(spark, f"{data_dir}/sf0.001"), [6], [0, 27])._jdf.queryExecution().executedPlan().toString()
    # The plan lists later steps first.
    assert plan.count("Exchange") == 1
    assert plan.rindex("partial_collect_set") < plan.index("Exchange")
