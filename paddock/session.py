"""Session helpers: a local session for tests and tools, and shared scratch folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SPLIT_CONF = "spark.sql.files.maxPartitionBytes"
# A task reads at most so many bytes of compressed columns. Event rows take some twenty times that in memory.
SPLIT_BYTES = 16 << 20


def local_session(cores: int = 8, app_name: str = "paddock") -> SparkSession:
    """A local session sized for tests: few shuffle partitions, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Small local inputs: a low open cost lets one file's row groups spread over all cores.
        .config("spark.sql.files.openCostInBytes", str(256 * 1024))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def scan_session(spark: SparkSession) -> SparkSession:
    """A new session with the settings of ``spark`` whose tasks each read a small part of a table.

    With Spark's own limit, a task's input grows with the table up to 128 MB, and what it aggregates, sorts
    or shuffles in memory grows to gigabytes. A lower limit set by the caller stays."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    limit = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    session.conf.set(SPLIT_CONF, str(min(limit, SPLIT_BYTES)))
    return session


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    return current.get() if current.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder; set a fresh one only when none is configured and
    the session runs in local mode (a cluster must name a shared folder itself)."""
    root = checkpoint_root(spark)
    if root:
        if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints and scratch tables"
        )
    root = tempfile.mkdtemp(prefix="paddock-checkpoint-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run's outputs."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas UDFs, mapInPandas).

    When the package is not installed on the executors, a zip of it is added to the
    session like ``--py-files``; done once per application.
    """
    import importlib.util
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    spec = importlib.util.find_spec("paddock")
    if spec is not None and "site-packages" in (spec.origin or ""):
        _SHIPPED.add(app)
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="paddock-pyfiles-"), "paddock.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
