"""The pipeline's stages and repeated rows, on small made-up documents with odd ones among them."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from repcube.llm import exact_dedup, html_text, language_id, mixing, packing, quality, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, _doc_id long"
WORDS = "where the old mills stand near river stones green reeds bend under slow autumn rain and barges pass".split()


def rows():
    draw = random.Random(4)
    line = lambda n: " ".join(draw.choice(WORDS) for _ in range(n))
    copied = line(200)
    texts = [line(draw.randrange(5, 80)) for _ in range(40)] + [copied, copied.upper(), copied + " end", None, "", "12 ½", "wort " * 3000]
    return [(k, t, "en", ["a", "b", None][k % 3], len(t or ""), "x", 1) for k, t in enumerate(texts)]


def test_every_stage_works_on_what_the_last_one_kept(spark, scratch):
    docs = spark.createDataFrame(rows(), SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    columns = docs.columns
    left = {"language": 44, "exact copies": 43, "near copies": None, "source mix": None, "packing": None}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        assert name == "packing" or docs.columns == columns
        assert docs.count() == (left[name] or docs.count()) > 0
    whole = corpus_pipeline.run(spark, scratch)
    assert whole.columns == docs.columns and whole.count() == docs.count()
    assert whole.where(F.col("offset") + F.col("length") > 2048).count() == 0


def test_the_pipeline_takes_an_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


OPERATORS = {
    "exact": exact_dedup.exact_groups,
    "simhash": simhash.simhash_groups,
    "language": lambda d: language_id.identify(d, language_id.train(d)),
    "mixing": mixing.mix_report,
    "packing": lambda d: packing.pack(d).select("doc_id", "length"),
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.train(d, d.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))),
    "quality": lambda d: quality.score_quality(d, quality.train(d, d.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")))),
    "pages": lambda d: html_text.extract_text(d.select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.col("text").alias("html"))).withColumnRenamed("page_id", "doc_id"),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_repeated_rows_get_the_same_result(spark, name):
    docs = spark.createDataFrame(rows()[:12] + rows()[3:5] * 2, SCHEMA)
    found = OPERATORS[name](docs)
    assert found.where("doc_id = 3").count() == 3 and found.where("doc_id = 3").distinct().count() == 1
    assert OPERATORS[name](docs.limit(0)).count() == 0
