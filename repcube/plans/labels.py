"""Label queries: the first-wins store, labelled cells, normalised tables, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import CITIZENSHIP
from ..operators import labels as L
from ..operators.catalog import active_fill_ids, resolve_latest
from ..operators.dimensions import bridge_pairs
from ..session import work_folder
from ..sources.tables import KnowledgeBase
from .cells import latest_cells


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """The label store keyed by (item, language): the first delivered label wins."""
    return L.first_labels(KnowledgeBase(spark, root).table("entity_labels"))


def _used_countries(kb: KnowledgeBase) -> DataFrame:
    fid = resolve_latest(kb.table("fills")).fill_id
    return bridge_pairs(kb, CITIZENSHIP, [fid]).select(F.col("value").alias("country")).distinct()


def label_used_values(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """Countries used by the newest active fill with their label in one language, by id."""
    kb = KnowledgeBase(spark, root)
    used = _used_countries(kb)
    names = L.labels_in(kb.table("entity_labels"), lang, used).withColumnRenamed("qid", "country")
    return used.join(names, "country").select("country", "label").orderBy("country")


def cells_with_labels(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """Citizenship cells with the gender's and the country's label; missing labels are null."""
    kb = KnowledgeBase(spark, root)
    fid = resolve_latest(kb.table("fills")).fill_id
    cells = latest_cells(spark, root, [(CITIZENSHIP,)]).select(
        "population_id", "bias_value", F.col("dim_values")[0].cast("bigint").alias("country"), "total"
    )
    # Ids that can need a name: the fill's genders and countries, read straight
    # from its scans (a few hundred values), not from the cells.
    wanted = kb.of_fills("humans", [fid]).select(F.col("gender").alias("id")).unionByName(
        bridge_pairs(kb, CITIZENSHIP, [fid]).select(F.col("value").alias("id"))
    ).where(F.col("id").isNotNull())
    names = L.labels_in(kb.table("entity_labels"), lang, wanted)
    genders = names.select(F.col("qid").alias("bias_value"), F.col("label").alias("gender_label"))
    countries = names.select(F.col("qid").alias("country"), F.col("label").alias("country_label"))
    return cells.join(genders, "bias_value", "left").join(countries, "country", "left").select(
        "population_id", "bias_value", "country", "gender_label", "country_label", "total"
    )


def export_entries(kb: KnowledgeBase, lang: str = "en") -> DataFrame:
    used = _used_countries(kb)
    names = L.labels_in(kb.table("entity_labels"), lang, used).withColumnRenamed("qid", "country")
    citizenship = used.join(names, "country").select(
        F.lit("citizenship").alias("map"), F.col("country").cast("string").alias("code"), "label"
    )
    projects = L.project_labels(kb.table("label_misc"), kb.table("projects"), lang).select(
        F.lit("project").alias("map"), "code", "label"
    )
    return citizenship.unionByName(projects)


def write_json_maps(entries: DataFrame, out: str) -> None:
    """One JSON object per map under ``out/map=<name>/``, the same text for the same input."""
    L.json_object_per_map(entries).select("map", "json").write.mode("errorifexists").partitionBy("map").text(out)


def export_json_map(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Code-to-label maps for the front end (countries in use, known projects), written as JSON."""
    kb = KnowledgeBase(spark, root)
    entries = export_entries(kb)
    write_json_maps(entries, out or work_folder(spark, "json-maps"))
    return entries


def normalize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Country names and ISO codes as one (id, label, lang) table."""
    kb = KnowledgeBase(spark, root)
    return L.normalize_country_labels(kb.table("entity_labels"), kb.table("label_misc")).select("id", "label", "lang")


def write_tsv_per_language(rows: DataFrame, out: str) -> None:
    """One tab-separated file with header ``id, label, lang`` per language under ``out/language=<lang>/``."""
    (
        rows.select("id", "label", "lang", F.col("lang").alias("language"))
        .repartition("language")
        .sortWithinPartitions("id", "label")
        .write.mode("errorifexists")
        .partitionBy("language")
        .option("sep", "\t")
        .option("header", True)
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out)
    )


def export_tsv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Country labels written as one TSV per language; returns the written rows."""
    rows = normalize_labels(spark, root)
    write_tsv_per_language(rows, out or work_folder(spark, "label-tsv"))
    return rows.select("lang", "id", "label")


def stack_labels(spark: SparkSession, root: str) -> DataFrame:
    """Item and miscellaneous labels in one table, every row kept."""
    kb = KnowledgeBase(spark, root)
    return L.stack(kb.table("entity_labels"), kb.table("label_misc"))


def refresh_reference_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The miscellaneous label table rebuilt in full (one label per type, source, language).

    The rebuilt table and the project directory replace their stored copies
    under ``out`` (overwritten whole, never appended).
    """
    kb = KnowledgeBase(spark, root)
    refreshed = L.refreshed_misc(kb.table("label_misc"), kb.table("projects"))
    target = out or work_folder(spark, "reference-tables")
    refreshed.write.mode("overwrite").parquet(f"{target}/label_misc")
    kb.table("projects").write.mode("overwrite").parquet(f"{target}/projects")
    return spark.read.parquet(f"{target}/label_misc")


def load_mapped_tsv(spark: SparkSession, root: str) -> DataFrame:
    """The project directory mapped onto the miscellaneous-label layout."""
    return L.projects_as_misc(KnowledgeBase(spark, root).table("projects"))


def replicate_to_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The static ISO country codes copied into every active fill.

    The active fills come from the small catalog; each source row is repeated
    once per fill by exploding that bounded list, so no join is needed.
    """
    kb = KnowledgeBase(spark, root)
    fills = active_fill_ids(kb.table("fills"))
    iso = kb.table("label_misc").where((F.col("type") == "iso_3166") & (F.col("lang") == "iso_3166_1"))
    iso = iso.select(F.col("src").try_cast("bigint").alias("country"), F.col("label").alias("iso_code")).where(
        F.col("country").isNotNull()
    )
    ids = F.array(*[F.lit(i).cast("int") for i in fills]) if fills else F.array().cast("array<int>")
    return iso.select(F.explode(ids).alias("fill_id"), "country", "iso_code")
