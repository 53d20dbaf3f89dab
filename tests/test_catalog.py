"""Catalog statuses, the newest active fill, and the order of publishing."""

import datetime as dt

import pytest

from repcube.operators import catalog as C

SCHEMA = "fill_id int, fill_date date, fill_type tinyint, detail string"
D1, D2 = dt.date(2021, 1, 4), dt.date(2021, 1, 11)


def fills(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_statuses_tell_null_from_missing(spark):
    df = fills(spark, [(1, D1, 1, '{"active": true}'), (2, D1, 1, '{"active": false}'),
                       (3, D1, 1, '{"active": null}'), (4, D1, 2, "{}"), (5, D1, 3, "not json"),
                       (6, D1, 1, '{"active": true, "deleted": {"humans": "ok"}, "deleted_date": "20210301"}')])
    got = {r.fill_id: (r.status, r.type_name, r.purged, r.date_text) for r in C.decode(df).collect()}
    assert got == {
        1: ("active", "dump", False, "20210104"), 2: ("superseded", "dump", False, "20210104"),
        3: ("pending", "dump", False, "20210104"), 4: ("unknown", "recent_changes", False, "20210104"),
        5: ("unknown", None, False, "20210104"), 6: ("active", "dump", True, "20210104"),
    }


def test_latest_active_fill_and_its_failures(spark):
    ok = fills(spark, [(1, D1, 1, '{"active": true}'), (2, D2, 1, '{"active": false}'), (3, D2, 1, "{}")])
    assert C.resolve_latest(ok) == C.Fill(1, D1)
    tie = fills(spark, [(1, D2, 1, '{"active": true}'), (2, D2, 1, '{"active": true}')])
    with pytest.raises(C.CatalogError):
        C.read_latest(tie)
    with pytest.raises(C.CatalogError):
        C.resolve_latest(fills(spark, [(1, D1, 1, '{"active": null}')]))


def test_by_date_and_by_id(spark):
    df = fills(spark, [(1, D1, 1, '{"active": true}'), (2, D1, 1, '{"active": false}'), (3, D1, 1, '{"active": null}')])
    assert sorted(r.fill_id for r in C.by_date(df, D1).collect()) == [1, 3]
    assert C.by_date(df, D2).count() == 0
    assert [r.status for r in C.by_id(df, 2).collect()] == ["superseded"]
