"""A Spark session for running the jobs on one machine, and shared-folder helpers."""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "repcube", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session tuned for small tables: few shuffle partitions, AQE on, UTC, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It comes from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).
    Jobs that cut lineage or keep state need it: on a cluster they refuse to
    run without it; a single-machine session (``local`` master) without one
    gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not found and sc.master.startswith("local"):
            import tempfile

            found = tempfile.mkdtemp(prefix="repcube-checkpoints-")
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return found


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the shared checkpoint folder for one run's tables."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
