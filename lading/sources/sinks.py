"""Sinks: named text files and tables.

``write_text_files`` writes one file per row from the executors through
``pyarrow.fs`` (local disk, HDFS or object stores alike).  Each file is first
written under a temporary name in its target folder and then moved into
place, so a retried task or a rerun after a failure rewrites the same file
instead of leaving a partial one, and files the run does not name are never
touched.

``write_table`` overwrites a table and admits new columns while keeping the
old columns in the schema.  Tables partitioned by source can have single
sources replaced.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lading.session import ship_package


class PathCollision(ValueError):
    """Raised when two texts would be written to the same file."""


def _fs_and_path(uri: str):
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" in uri:
        # only the store is parsed as a URI: file names may hold spaces or %
        scheme, rest = uri.split("://", 1)
        host, _, path = rest.partition("/")
        filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{host}/")
        return filesystem, f"{root.rstrip('/')}/{path}"
    return fs.LocalFileSystem(), uri


def _write_partition(rows):
    for row in rows:
        filesystem, target = _fs_and_path(row["path"])
        folder = os.path.dirname(target)
        filesystem.create_dir(folder, recursive=True)
        tmp = f"{folder}/.{os.path.basename(target)}.{uuid.uuid4().hex}.tmp"
        with filesystem.open_output_stream(tmp) as out:
            out.write(row["text"].encode("utf-8"))
        filesystem.move(tmp, target)


def write_text_files(df: DataFrame, path_col: str = "text_path", text_col: str = "text",
                     root: str = "", written_root: str = "") -> None:
    """Write each row's text as a UTF-8 file at its path; rows with a null
    path or text are skipped.  Folders are created as needed.

    Paths that begin with ``root`` are written below ``written_root`` instead.
    If two different texts have the same path, :class:`PathCollision` is
    raised and nothing is written.
    """
    path = F.col(path_col)
    moved = F.when(path.startswith(root), F.concat(F.lit(written_root), F.substr(path, F.lit(len(root) + 1))))
    files = df.select(F.coalesce(moved, path).alias("path"), F.col(text_col).alias("text")).where(
        "path is not null and text is not null")
    hashed = F.xxhash64("text")
    clash = files.groupBy("path").agg(F.min(hashed).alias("a"), F.max(hashed).alias("b")).where("a != b").first()
    if clash:
        raise PathCollision(f"different texts for {clash['path']}")
    ship_package(df.sparkSession)
    files.foreachPartition(_write_partition)


def stored_schema(spark: SparkSession, target: str, fmt: str = "parquet") -> StructType | None:
    """The schema of the table at a path or of that name; None if there is none."""
    if "/" not in target:
        return spark.table(target).schema if spark.catalog.tableExists(target) else None
    try:
        return spark.read.format(fmt).load(target).schema
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "DELTA_TABLE_NOT_FOUND"):
            return None
        raise


def write_table(df: DataFrame, target: str, fmt: str = "parquet", merge_schema: bool = True,
                partition_by: list[str] | None = None) -> None:
    """Replace every row of a table: a path, or the name of a catalog table
    (a target without a slash).

    With ``merge_schema`` the old table's columns stay in the schema (first,
    in their order, null where the new rows lack them) and new columns are
    appended.  A Delta table overwrites atomically; a Parquet overwrite is
    not atomic.
    """
    old = stored_schema(df.sparkSession, target, fmt) if merge_schema else None
    if old is not None:
        df = df.sparkSession.createDataFrame([], old).unionByName(df, allowMissingColumns=True)
    writer = df.write.format(fmt).mode("overwrite")
    if fmt == "delta":
        writer = writer.option("mergeSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if "/" in target:
        writer.save(target)
    else:
        writer.saveAsTable(target)


def overwrite_partitions(df: DataFrame, location: str, partition_by: list[str],
                         fmt: str = "parquet") -> None:
    """Replace only the partitions that ``df`` has rows for."""
    (df.write.format(fmt).mode("overwrite").partitionBy(*partition_by)
     .option("partitionOverwriteMode", "dynamic").save(location))


def overwrite_source(df: DataFrame, location: str, source: str) -> None:
    """Replace one source of a Parquet table partitioned by ``source`` with
    ``df``, also if that has no rows."""
    # characters that partition folders hold percent-encoded
    name = re.sub(r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", source)
    df.drop("source").write.mode("overwrite").parquet(
        f"{location.rstrip('/')}/source={name or '__HIVE_DEFAULT_PARTITION__'}")


def replace_sources(df: DataFrame, table: str) -> None:
    """Replace the sources that ``df`` has rows for in a catalog table partitioned
    by ``source``, which is created if it doesn't exist.  Other sources stay."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        df.write.partitionBy("source").saveAsTable(table)
        return
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        df.select(*spark.table(table).columns).write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(mode, before)


def read_partitioned(spark: SparkSession, location: str, column: str) -> DataFrame:
    """A Parquet table partitioned by a text column, whose values stay text even
    if all of them look like numbers or times."""
    fields = [f for f in spark.read.parquet(location).schema if f.name != column]
    return spark.read.schema(StructType([*fields, StructField(column, StringType())])).parquet(location)


def read_by_source(spark: SparkSession, location: str) -> DataFrame:
    """A Parquet table partitioned by ``source``."""
    return read_partitioned(spark, location, "source").fillna("", "source")


def with_source_column(df: DataFrame) -> DataFrame:
    """Add the ``source`` named by the ``source=<name>`` folder of
    ``source_file``: the partition column of a loads table."""
    return df.withColumn("source", F.coalesce(F.regexp_extract("source_file", r"/source=([^/]+)/", 1), F.lit("")))
