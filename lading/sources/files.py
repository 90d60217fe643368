"""Sources: file scans, catalog tables and expected-record tables.

All scans use Spark's file sources with a fixed schema, so a listing is done
once by the cluster and partitions are packed by
``spark.sql.files.maxPartitionBytes``; nothing is listed on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal rows to ``partitions`` tasks for heavy work on each row.

    Without a number the session's ``lading.inputPartitions`` counts, and
    without that the scan's own splits are kept.  Set it where a table is one
    file that Spark can't split.
    """
    partitions = partitions or int(df.sparkSession.conf.get("lading.inputPartitions", "0"))
    return df.repartition(partitions) if partitions else df


def open_table(spark: SparkSession, target: str) -> DataFrame:
    """A Parquet table at a path, or a catalog table (a name without a slash)."""
    return spark.read.parquet(target) if "/" in target else spark.table(target)


def file_uri(path_col) -> F.Column:
    """A scan's percent-encoded file path in the ``file:///x`` URI form
    (local paths come back as ``file:/x``)."""
    return F.regexp_replace(path_col, r"^file:/(?!/)", "file:///")


def source_of(path_col) -> F.Column:
    """The ``source=<name>`` folder named in a path, or ``""``."""
    return F.regexp_extract(path_col, r"/source=([^/]+)/", 1)


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Binary files under ``root`` at any depth whose name ends in ``.pdf`` in
    any letter case: ``(path, source, modificationTime, length, content)``.

    The listing skips empty files and names starting with ``_`` or ``.``.
    """
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.[pP][dD][fF]")
        .load(root)
    )
    return df.select("path", source_of(F.col("path")).alias("source"), "modificationTime",
                     "length", "content")


def scan_texts(spark: SparkSession, path: str, recursive: bool = False,
               glob: str = "*.txt") -> DataFrame:
    """One row per text file: ``(source_file, source, modification_time,
    text)``.  ``source_file`` is the percent-encoded URI the scan reports;
    content is read as UTF-8 with invalid bytes replaced."""
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .option("pathGlobFilter", glob)
        .load(path)
    )
    return df.select(
        file_uri(F.col("_metadata.file_path")).alias("source_file"),
        source_of(F.col("path")).alias("source"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("text"),
    )


def scan_source(spark: SparkSession, base: str, kind: str, source: str,
                recursive: bool = True) -> DataFrame:
    """The files of one ``<base>/<kind>/source=<name>/`` folder."""
    root = f"{base.rstrip('/')}/{kind}/source={source}/"
    if kind == "pdf":
        return scan_documents(spark, root)
    return scan_texts(spark, root, recursive=recursive)


def truth_table(spark: SparkSession, records: Iterable[Mapping[str, str | None]],
                fields: Sequence[str]) -> DataFrame:
    """Expected records under an explicit all-string schema."""
    schema = StructType([StructField(f, StringType(), True) for f in fields])
    rows = [tuple(r.get(f) for f in fields) for r in records]
    return spark.createDataFrame(rows, schema)
