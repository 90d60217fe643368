"""Session helpers: the shared folder jobs write intermediate tables to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder under the cluster's shared ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local session without it
    gets a private temporary folder; on a cluster the setting is required,
    because a machine-local folder is not visible to every executor.
    With ``fresh`` a new unique sub-folder is returned for every call.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="lading-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    path = os.path.join(base, *parts)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path


def stored(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write rows to a new Parquet table in the shared folder and read them
    back: later steps neither repeat the work nor depend on one executor."""
    path = shared_dir(spark, "stored")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def local_session(app: str = "lading", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the jobs expect (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers that run
    ``mapInPandas`` and ``foreachPartition`` code.

    The package is zipped on the driver and added with ``addPyFile``, which
    Spark copies to every executor.  Set ``lading.shipPackage`` to ``false``
    where the package is installed on the executors already.
    """
    if spark.conf.get("lading.shipPackage", "true").lower() == "false":
        return
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import zipfile

    import lading

    pkg_dir = os.path.dirname(os.path.abspath(lading.__file__))
    parent = os.path.dirname(pkg_dir)
    zip_path = os.path.join(tempfile.mkdtemp(prefix="lading-pyfiles-"), "lading.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(zip_path)
    _SHIPPED.add(key)
