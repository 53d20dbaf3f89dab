"""Key dictionaries, long and wide key forms, id-based cells, lookups, project codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sizing import broadcast_if_small
from ..model import CITIZENSHIP, DATE_OF_BIRTH, GENDER, GTE_ONE_SITELINK, PROJECT, SHIPPED
from ..operators import keys as K
from ..operators.catalog import resolve_latest
from ..operators.cube import bias_cells
from ..operators.dimensions import bridge_pairs, dimension_sets
from ..operators.lookup import by_position, by_predicate, numeric_range
from ..session import work_folder
from ..sources.tables import KnowledgeBase
from .cells import fills_cube, latest_cells, latest_cube
from .metrics_run import KEYS, append_new_keys, audit, read_metrics
from .store import Store


def shipped_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the shipped configuration for the newest active fill."""
    return latest_cube(spark, root, SHIPPED)


def cuboid_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Stable ids of the shipped run's cuboids (bias property plus sorted dimensions).

    The run's settings name its cuboids, also those without any cell that
    reaches the threshold, so no table is read.
    """
    cuboids = spark.createDataFrame([(list(c),) for c in SHIPPED.cuboids()], "properties array<int>")
    return K.cuboid_dictionary(cuboids, GENDER)


def cuboid_long(spark: SparkSession, root: str) -> DataFrame:
    """The shipped cuboids unnested to one row per position, bias first."""
    return K.cuboid_long(cuboid_dictionary(spark, root))


def cell_key_dictionary(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Every key of the shipped run's cells over all fills with person rows, with a stable id.

    The keys of all fills come from one pass over the facts; only keys the
    stored dictionary lacks are appended, and shared ids are counted (a
    collision raises).  Returns the stored dictionary.
    """
    kb = KnowledgeBase(spark, root)
    store = Store(spark, store_root or work_folder(spark, "key-dictionary"))
    collisions = append_new_keys(store, K.cell_keys(fills_cube(kb, SHIPPED)), kb.table("projects"))
    if collisions:
        raise RuntimeError(f"{collisions} key ids are shared by different keys")
    return store.read(KEYS).select(*K.KEY_COLUMNS, "key_id")


def keys_to_long(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the shipped run unnested by position, project codes stored as ids."""
    kb = KnowledgeBase(spark, root)
    return K.keys_to_long(K.cell_keys(shipped_cells(spark, root)), kb.table("projects"))


def keys_to_wide(spark: SparkSession, root: str) -> DataFrame:
    """Project-by-citizenship keys rebuilt from the long form, project ids decoded."""
    kb = KnowledgeBase(spark, root)
    projects = kb.table("projects")
    long_rows = K.keys_to_long(K.cell_keys(shipped_cells(spark, root)), projects)
    long_rows = long_rows.select(
        K.key_id(F.col("properties"), F.col("bias_value"), F.col("dim_values")).alias("key_id"),
        "position", "property", "value",
    )
    wide = K.long_to_wide(long_rows, [GENDER, PROJECT, CITIZENSHIP], projects)
    return wide.select(F.col("val_0").cast("bigint"), "val_1", "val_2")


def attach_key_ids(spark: SparkSession, root: str) -> DataFrame:
    """The shipped run's cells stored by cuboid id and key id."""
    return K.attach_ids(shipped_cells(spark, root))


def new_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the newest active fill's cells that no fill dated earlier has."""
    kb = KnowledgeBase(spark, root)
    fills = kb.table("fills")
    latest = resolve_latest(fills)
    earlier_ids = [
        int(r.fill_id) for r in fills.where(F.col("fill_date") < F.lit(latest.fill_date)).select("fill_id").collect()
    ]
    cells = fills_cube(kb, SHIPPED, earlier_ids + [latest.fill_id])
    earlier = cells.where(F.col("fill_id") != latest.fill_id)
    current = cells.where(F.col("fill_id") == latest.fill_id)
    return K.new_keys(K.cell_keys(current), K.cell_keys(earlier))


def audit_counts(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Per shipped cuboid: cell rows, distinct keys, and the long rows those keys need.

    With a store, its tables are counted as they are for the newest active
    fill, and ``long_rows_found`` says how many long rows they hold.
    """
    if store_root:
        return audit(Store(spark, store_root), resolve_latest(KnowledgeBase(spark, root).table("fills")).fill_id)
    cells = shipped_cells(spark, root)
    per_cuboid = cells.groupBy("properties").agg(
        F.count("*").alias("cells"),
        F.count_distinct(F.struct("bias_value", "dim_values")).alias("distinct_keys"),
    )
    return per_cuboid.select(
        "properties",
        F.col("cells").cast("bigint"),
        F.col("distinct_keys").cast("bigint"),
        (F.col("distinct_keys") * (F.size("properties") + 1)).cast("bigint").alias("long_rows"),
    )


def requested_cuboid(spark: SparkSession, root: str, cuboid: tuple[int, ...]) -> DataFrame:
    """The shipped run's cells of one cuboid, computed alone.

    Cuboids are counted independently, so the cells of one cuboid equal that
    cuboid's share of the whole run; computing it alone reads only the
    columns and bridges its dimensions need.
    """
    if tuple(sorted(cuboid)) not in SHIPPED.cuboids():
        raise ValueError(f"{cuboid} is not a cuboid of the shipped run")
    return latest_cells(spark, root, [cuboid], SHIPPED.thresholds, SHIPPED.populations)


def most_common_country(kb: KnowledgeBase, fill_id: int) -> str:
    """The country held by the most people of a fill (smallest id on ties), as text."""
    pairs = bridge_pairs(kb, CITIZENSHIP, [fill_id]).distinct()
    row = pairs.groupBy("value").count().orderBy(F.desc("count"), "value").select("value").first()
    return str(row.value) if row else "0"


def lookup_by_position(spark: SparkSession, root: str, country: str | None = None) -> DataFrame:
    """Citizenship-by-birth-year cells of population 1 for one country, any year and gender.

    Without a country, the one held by the most people of the fill is used.
    """
    kb = KnowledgeBase(spark, root)
    if country is None:
        country = most_common_country(kb, resolve_latest(kb.table("fills")).fill_id)
    cuboid = (CITIZENSHIP, DATE_OF_BIRTH)
    cells = requested_cuboid(spark, root, cuboid)
    return by_position(cells, cuboid, [country, "all"], population_id=1)


def lookup_by_predicate(spark: SparkSession, root: str) -> DataFrame:
    """Birth-year cells with 1900 <= year < 1950, compared as integers, both populations."""
    cells = requested_cuboid(spark, root, (DATE_OF_BIRTH,))
    return by_predicate(cells, [DATE_OF_BIRTH], {DATE_OF_BIRTH: numeric_range(1900, 1950)})


def metric_lookup_service(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Population-2 citizenship-by-birth-year cells (threshold 5) with 1900 <= year <= 1950.

    The fill and the cuboid are resolved first (the cuboid id is computed from
    its property list); then only that fill's and cuboid's partition of the
    stored cells is read.  A store without the run gets it made first.
    """
    cuboid = (CITIZENSHIP, DATE_OF_BIRTH)
    cells = read_metrics(spark, root, cuboid, store_root).where(F.col("population_id") == GTE_ONE_SITELINK)
    hits = by_predicate(cells, cuboid, {DATE_OF_BIRTH: numeric_range(1900, 1950, high_inclusive=True)})
    return hits.select(
        "bias_value",
        F.col("dim_values")[0].alias("country"),
        F.col("dim_values")[1].alias("birth_year"),
        "total",
    )


def encode_project(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct link code of the newest active fill with its project id (null if unknown)."""
    kb = KnowledgeBase(spark, root)
    fill = resolve_latest(kb.table("fills"))
    codes = bridge_pairs(kb, PROJECT, [fill.fill_id]).select(F.col("value").alias("sitelink")).distinct()
    return K.encode_projects(codes, kb.table("projects")).select("sitelink", F.col("project_id").cast("int"))


def decode_project(spark: SparkSession, root: str) -> DataFrame:
    """Project cells with the stored project id and the code it decodes to."""
    kb = KnowledgeBase(spark, root)
    cells = latest_cells(spark, root, [(PROJECT,)]).select(
        "population_id", "bias_value", F.col("dim_values")[0].alias("sitelink"), "total"
    )
    projects = kb.table("projects")
    encoded = K.encode_projects(cells, projects)
    codes = broadcast_if_small(projects.select(F.col("id").alias("_pid"), F.col("code").alias("_code")))
    decoded = encoded.join(codes, F.col("project_id") == F.col("_pid"), "left")
    return decoded.select(
        "population_id", "bias_value", F.col("project_id").cast("int"),
        F.coalesce(F.col("_code"), F.col("sitelink")).alias("code"), "total",
    )


def project_type_filter(spark: SparkSession, root: str, project_type: str = "pedia") -> DataFrame:
    """Population-2 people per gender and code, counting only links to projects of one type."""
    kb = KnowledgeBase(spark, root)
    fill = resolve_latest(kb.table("fills"))
    wanted = broadcast_if_small(
        kb.table("projects").where(F.col("type") == F.lit(project_type)).select(F.col("code").alias("value"))
    )
    links = bridge_pairs(kb, PROJECT, [fill.fill_id]).join(wanted, "value", "left_semi")
    sets = dimension_sets(kb, [fill.fill_id], [PROJECT], bridges={PROJECT: links})
    cells = bias_cells(sets, [(PROJECT,)], [GTE_ONE_SITELINK])
    return cells.select("fill_id", "bias_value", F.col("dim_values")[0].alias("sitelink"), "total")


