"""Projects compared with each other and with what their people would lead one to expect.

All jobs read the newest active fill and group its links by person once.  The
numbers of projects, genders and birth years are bounded, so what is counted by
them is small however many people there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..model import PROJECT
from ..operators.catalog import resolve_latest
from ..operators.dimensions import dimension_sets
from ..operators.labels import labels_in
from ..operators.ranking import numbered
from ..session import work_folder
from ..sources.tables import KnowledgeBase

# People that are looked through together for those that a project lacks.
BUCKET = 1000


def linked_people(kb: KnowledgeBase) -> DataFrame:
    """``qid, bias_value, year, projects`` of the people with a gender; ``projects`` can be empty."""
    fill = resolve_latest(kb.table("fills"))
    people = dimension_sets(kb, [fill.fill_id], [PROJECT]).where("gender is not null")
    return people.select("qid", F.col("gender").cast("bigint").alias("bias_value"), F.col("year_of_birth").alias("year"), "projects")


def project_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For every two projects and gender, the people that both cover, also as shares of each project's own.

    People with the same projects are counted together before pairs are made.
    """
    alike = linked_people(KnowledgeBase(spark, root)).where(F.size("projects") > 0).groupBy(
        "bias_value", F.array_sort("projects").alias("projects")
    ).agg(F.count("*").alias("n"))
    each = alike.select("bias_value", "n", "projects", F.posexplode("projects").alias("at", "project_a"))
    # A project is also paired with itself, which counts its people.
    rest = F.slice("projects", F.col("at") + 1, F.size("projects"))
    pairs = each.select("bias_value", "n", "project_a", F.explode(rest).alias("project_b")).groupBy("project_a", "project_b", "bias_value").agg(
        F.sum("n").alias("shared")
    )
    folder = work_folder(spark, "project-pairs")
    pairs.write.parquet(folder)
    pairs = spark.read.parquet(folder)
    own = pairs.where("project_a = project_b")
    a, b = (own.select(F.col("project_a").alias(p), "bias_value", F.col("shared").alias(n)) for p, n in (("project_a", "_a"), ("project_b", "_b")))
    shared = pairs.where("project_a != project_b").join(a, ["project_a", "bias_value"]).join(b, ["project_b", "bias_value"])
    return shared.select(
        "project_a", "project_b", "bias_value", "shared", (F.col("shared") / F.col("_a")).alias("share_of_a"), (F.col("shared") / F.col("_b")).alias("share_of_b")
    )


def expected_gender_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each project's people by gender, beside the number expected if only their birth years mattered.

    People without a birth year form a group of their own.
    """
    people = linked_people(KnowledgeBase(spark, root))
    # The empty code stands for all people, linked or not, so that one pass counts both.
    counted = people.select("bias_value", "year", F.explode(F.concat(F.array(F.struct(F.lit(True).alias("everyone"), F.lit("").alias("project"))), F.transform(
        "projects", lambda p: F.struct(F.lit(False).alias("everyone"), p.alias("project"))
    ))).alias("of")).groupBy("of.everyone", "of.project", "year", "bias_value").agg(F.count("*").alias("n"))
    folder = work_folder(spark, "project-years")
    counted.write.parquet(folder)
    counted = spark.read.parquet(folder)
    share = F.col("n") / F.sum("n").over(Window.partitionBy("year"))
    shares = counted.where("everyone").select(F.col("year").alias("_year"), "bias_value", share.alias("share"))
    projects = counted.where("not everyone")
    years = projects.groupBy("project", "year").agg(F.sum("n").alias("people"))
    expected = years.join(shares, F.col("year").eqNullSafe(F.col("_year"))).groupBy("project", "bias_value").agg(
        F.sum(F.col("people") * F.col("share")).alias("expected")
    )
    observed = projects.groupBy("project", "bias_value").agg(F.sum("n").alias("observed"))
    return expected.join(observed, ["project", "bias_value"], "left").select(
        "project", "bias_value", F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"), "expected"
    )


def missing_biographies(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """Per project and gender, the ``limit`` people with the most links elsewhere whom the project lacks.

    People are numbered by their links and looked at in buckets.  How many
    people of a bucket a project has tells how many it lacks, so only the first
    buckets that yield enough are searched, for each project its own.
    """
    kb = KnowledgeBase(spark, root)
    size = max(BUCKET, limit)
    people = linked_people(kb).where(F.size("projects") > 0).select("qid", "bias_value", "projects", F.size("projects").cast("bigint").alias("links"))
    placed = numbered(people, "bias_value", F.desc("links"), F.col("qid")).withColumn("bucket", F.floor(F.col("number") / size))
    held = placed.select("bias_value", "bucket", F.explode("projects").alias("project")).groupBy("project", "bias_value", "bucket").agg(F.count("*").alias("held"))
    # Every project is looked at for every gender from the first bucket on; both are few. Some projects have only people without a gender.
    genders = [r.bias_value for r in placed.select("bias_value").distinct().collect()]
    codes = kb.of_fills("human_sitelink", [resolve_latest(kb.table("fills")).fill_id]).select(F.col("sitelink").alias("project")).distinct()
    first = codes.select("project", F.explode(F.array(*map(F.lit, genders)).cast("array<bigint>")).alias("bias_value"), F.lit(0).cast("bigint").alias("bucket"))
    so_far = Window.partitionBy("project", "bias_value").orderBy("bucket")
    lacked = (F.col("bucket") + 1) * size - F.sum("held").over(so_far)
    looked = held.withColumn("lacked", lacked).where(F.col("lacked") - size + F.col("held") < limit)
    # A bucket that doesn't yield enough leads to the next one, which can be one of which the project has nobody.
    further = F.when(F.col("lacked") < limit, F.array("bucket", F.col("bucket") + 1)).otherwise(F.array("bucket"))
    wanted = looked.select("project", "bias_value", F.explode(further).alias("bucket")).unionByName(first).distinct()
    found = placed.join(wanted, ["bias_value", "bucket"]).where(~F.array_contains("projects", F.col("project")))
    place = F.row_number().over(Window.partitionBy("project", "bias_value").orderBy("number"))
    worklist = found.withColumn("position", place).where(F.col("position") <= limit).select("project", "bias_value", "position", "qid", "links")
    folder = work_folder(spark, "worklists")
    worklist.write.parquet(folder)
    worklist = spark.read.parquet(folder)
    return worklist.join(labels_in(kb.table("entity_labels"), "en", worklist.select("qid")), "qid", "left").select(*worklist.columns, "label")
