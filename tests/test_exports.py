"""Sinks written and read back: JSON maps, per-language TSV files, replaced reference tables."""

import glob
import json
import os

from repcube.plans import labels


def read_json_maps(folder):
    out = {}
    for path in glob.glob(f"{folder}/map=*/*.txt"):
        name = os.path.basename(os.path.dirname(path))[len("map="):]
        with open(path, encoding="utf-8") as fh:
            for line in fh:
                out[name] = json.loads(line)
    return out


def test_json_maps_round_trip_and_repeat_exactly(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    entries = labels.export_json_map(spark, root, f"{scratch}/a")
    labels.export_json_map(spark, root, f"{scratch}/b")
    maps = read_json_maps(f"{scratch}/a")
    want = {}
    for r in entries.collect():
        want.setdefault(r.map, {})[r.code] = r.label
    assert maps == want
    texts = [sorted(open(p, encoding="utf-8").read() for p in glob.glob(f"{scratch}/{x}/map=*/*.txt")) for x in "ab"]
    assert texts[0] == texts[1]


def test_tsv_per_language_round_trip(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    rows = labels.export_tsv(spark, root, f"{scratch}/tsv")
    languages = sorted(os.path.basename(p)[len("language="):] for p in glob.glob(f"{scratch}/tsv/language=*"))
    assert languages == sorted({r.lang for r in rows.collect()})
    back = (
        spark.read.option("sep", "\t").option("header", True).option("multiLine", True)
        .schema("id bigint, label string, lang string").csv(f"{scratch}/tsv")
        .select("lang", "id", "label")
    )
    assert sorted(back.collect()) == sorted(rows.collect())
    first = sorted(glob.glob(f"{scratch}/tsv/language=*/*.csv"))[0]
    assert open(first, encoding="utf-8").readline().rstrip("\n") == "id\tlabel\tlang"


def test_reference_tables_are_replaced_whole(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    once = labels.refresh_reference_tables(spark, root, scratch).collect()
    twice = labels.refresh_reference_tables(spark, root, scratch).collect()
    assert sorted(once) == sorted(twice)
    assert spark.read.parquet(f"{scratch}/label_misc").count() == len(once)
