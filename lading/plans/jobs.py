"""End-to-end jobs: texts to a loads table, table maintenance, and the
convert-extract-validate entry point for one source.

Each job is a few Spark actions over lazily composed DataFrames.  Counts are
taken with ``observe`` on the write itself instead of separate ``count()``
actions, so the extraction runs once per job.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lading.operators.convert import (
    PAGE_TEXT, conversion_failures, convert_pdfs, decode, mirror_path, one_text_per_path, select_pdfs, text_file_uri,
)
from lading.operators.extract import RECORD_COLUMNS, extract_loads, flatten_loads, nest_loads
from lading.operators.validate import MISMATCH, MISSING, assert_valid, validation_report
from lading.plans.template import FREIGHT, Template
from lading.session import stored
from lading.sources.files import open_table, scan_source, source_of
from lading.sources.sinks import (
    overwrite_partitions, overwrite_source, read_by_source, replace_sources, stored_schema, with_source_column,
    write_table, write_text_files,
)


class NoFilesConverted(RuntimeError):
    """Raised when a conversion run converted no file at all."""


def run_time(ts: datetime | None = None) -> str:
    """One processing time per run, UTC, to the second."""
    ts = ts or datetime.now(timezone.utc)
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts.strftime("%Y-%m-%dT%H:%M:%S")


def text_files_of(texts: DataFrame, source: str | None = None) -> DataFrame:
    """Text files an extraction reads: lower-case ``.txt`` names, optionally
    of one source."""
    out = texts.where(F.col("source_file").endswith(".txt"))
    if source is not None:
        out = out.where(F.col("source") == source)
    return out


def loads_batch(texts: DataFrame, processed_at: str, template: Template = FREIGHT) -> DataFrame:
    """Records of every given text with one processing time for all rows."""
    return extract_loads(texts, template).withColumn("processed_at", F.lit(processed_at))


def texts_to_loads_table(texts: DataFrame, location: str, processed_at: str,
                         source: str | None = None, template: Template = FREIGHT,
                         fmt: str = "parquet") -> dict:
    """Extract every text file of ``source`` and overwrite the loads table.

    Returns ``{"files_read": n, "records_written": n}`` measured on the write.
    """
    seen, written = Observation("files_read"), Observation("records_written")
    files = text_files_of(texts, source).observe(seen, F.count(F.lit(1)).alias("n"))
    batch = loads_batch(files, processed_at, template)
    table = flatten_loads(batch).observe(written, F.count(F.lit(1)).alias("n"))
    write_table(table, location, fmt=fmt)
    return {"files_read": seen.get["n"], "records_written": written.get["n"]}


def source_to_loads_table(spark: SparkSession, base: str, source: str, location: str, processed_at: str,
                          template: Template = FREIGHT) -> dict:
    """:func:`texts_to_loads_table` for the text files of one source, read from
    ``<base>/txt/source=<name>/`` at any depth."""
    return texts_to_loads_table(scan_source(spark, base, "txt", source), location, processed_at, template=template)


def replace_source(batch: DataFrame, location: str, source: str) -> None:
    """Replace one source's rows in a table partitioned by source.  None of its
    earlier rows stay, even if the batch is empty; other sources aren't touched."""
    overwrite_source(flatten_loads(batch), location, source)


def merge_by_file(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert by ``source_file``: batch rows replace every target row of
    their file; target rows of other files stay, repeats kept."""
    untouched = table.join(batch.select("source_file"), "source_file", "left_anti")
    return untouched.unionByName(batch)


def merge_into_partitioned(spark: SparkSession, batch: DataFrame, location: str,
                           staging: str) -> None:
    """Apply :func:`merge_by_file` to a source-partitioned Parquet table,
    rewriting only the partitions the batch touches.

    The merged partitions are staged first, because Spark cannot overwrite a
    path it is reading.  ``staging`` belongs to this merge alone.  If a run
    stops, repeat it with the same folder: once staging is complete, a rerun
    only copies it and does not read the table, which may lack a partition.
    """
    rows, complete = f"{staging}/rows", f"{staging}/complete"
    if stored_schema(spark, complete) is None:
        flat = with_source_column(flatten_loads(batch))
        old = read_by_source(spark, location).join(flat.select("source").distinct(), "source", "left_semi")
        merge_by_file(old, flat).write.mode("overwrite").partitionBy("source").parquet(rows)
        spark.range(1).write.mode("overwrite").parquet(complete)
    overwrite_partitions(read_by_source(spark, rows), location, ["source"])


def with_schema_merge(batch: DataFrame, extra: dict[str, str]) -> DataFrame:
    """The batch with constant extra columns (such as an extractor version)."""
    for name, value in extra.items():
        batch = batch.withColumn(name, F.lit(value))
    return batch


def pdf_files_to_loads(docs: DataFrame, in_root: str, out_root: str, processed_at: str,
                       template: Template = FREIGHT, decoder=PAGE_TEXT) -> DataFrame:
    """Records straight from PDF bytes, no intermediate text files.

    Each readable file gives one record whose ``source_file`` is the URI its
    text file would have; unreadable files give none.
    """
    converted = decode(select_pdfs(docs).select("path", "content"), decoder)
    ok = converted.where(F.col("error").isNull()).select(
        text_file_uri(mirror_path(F.col("path"), in_root, out_root)).alias("source_file"), "text"
    )
    return loads_batch(ok, processed_at, template)


def convert_source(docs: DataFrame, source: str, in_root: str, out_root: str,
                   decoder=PAGE_TEXT, written_root: str | None = None) -> DataFrame:
    """Convert one source's PDFs, write the text files and return the
    conversion rows, failures included.  Raises :class:`NoFilesConverted` when
    no file converted.

    ``text_path`` names files under ``out_root``; ``written_root`` is where
    they are written if that is another folder."""
    result = one_text_per_path(stored(docs.sparkSession, convert_pdfs(docs, in_root, out_root, source, decoder)))
    if result.where(F.col("error").isNull()).isEmpty():
        raise NoFilesConverted(f"no PDF of source {source} converted ({result.count()} failed)")
    write_text_files(result, root=out_root, written_root=written_root or out_root)
    return result


def validate_table(spark: SparkSession, table: str, truth: DataFrame, report: str) -> DataFrame:
    """Compare a stored loads table with expected records: store the report, then
    raise :class:`ValidationError` with the number of non-matching fields if
    there are any.  ``table`` and ``report`` are paths or catalog names."""
    write_table(validation_report(open_table(spark, table), truth), report, merge_schema=False)
    found = open_table(spark, report)
    assert_valid(found)
    return found


def run_pipeline(spark: SparkSession, docs: DataFrame, truth: DataFrame, base: str,
                 source: str, table: str, processed_at: str, report: str,
                 template: Template = FREIGHT, decoder=PAGE_TEXT,
                 written_base: str | None = None) -> DataFrame:
    """Convert, extract, write and validate one source, stopping at the first
    failed step.

    Only texts that this run converted are extracted, not files that earlier
    runs left.  The loads table and then the validation report (``table`` and
    ``report``: paths or catalog names) are written before the outcome is
    judged, so both exist when :class:`ValidationError` is raised.  Returns the
    report.  Files are named under ``base`` and written there, or under
    ``written_base``."""
    base = base.rstrip("/")
    in_root, out_root = f"{base}/pdf/source={source}/", f"{base}/txt/source={source}/"
    written_root = f"{(written_base or base).rstrip('/')}/txt/source={source}/"
    converted = convert_source(docs, source, in_root, out_root, decoder, written_root)
    texts = converted.where(F.col("error").isNull()).select(
        text_file_uri(F.col("text_path")).alias("source_file"), "text")
    texts_to_loads_table(texts, table, processed_at, template=template)
    expected = truth.where(F.col("source_file").startswith(text_file_uri(F.lit(out_root))))
    return validate_table(spark, table, expected, report)


def run_all_sources(spark: SparkSession, docs: DataFrame, truth: DataFrame, base: str, table: str, processed_at: str,
                    location: str, template: Template = FREIGHT, decoder=PAGE_TEXT,
                    written_base: str | None = None) -> DataFrame:
    """Convert, extract, store and validate all sources in one run.

    Every step works on all sources at once and keeps their rows apart, so none
    waits for another or stops it.  A source of which no file converts is neither
    extracted nor validated.  Extracted sources replace their rows in the
    catalog table ``table``.  Below ``location``, the run stores ``conversions``
    (failures with their messages), ``report`` (every field checked) and
    ``verdicts`` (one row per source, returned).  At the end it raises
    :class:`ValidationError` if any field of any source doesn't match.
    """
    base = base.rstrip("/")
    pdfs = decode(select_pdfs(docs).select("path", "source", "content"), decoder)
    path = mirror_path(F.col("path"), f"{base}/pdf/", f"{base}/txt/")
    converted = one_text_per_path(stored(spark, pdfs.withColumn("text_path", path)))
    write_text_files(converted, root=base, written_root=written_base or base)
    write_table(converted.drop("text"), f"{location}/conversions", merge_schema=False)

    texts = converted.where("error is null").select("source", text_file_uri(F.col("text_path")).alias("source_file"), "text")
    records = extract_loads(texts, template, keep=("source_file", "source")).withColumn("processed_at", F.lit(processed_at))
    replace_sources(flatten_loads(records), table)

    sources = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n_files")).select("source")
    files = spark.read.parquet(f"{location}/conversions").groupBy("source").agg(
        F.count(F.lit(1)).alias("n_pdfs"), F.count_if(F.isnull("error")).alias("n_converted"),
        F.count_if(F.isnotnull("error")).alias("n_failed"))
    extracted = stored(spark, files.where("n_converted > 0").select("source"))
    loads = spark.table(table).join(extracted, "source", "left_semi")
    own = text_file_uri(F.lit(f"{base}/txt/source="))
    expected = truth.where(F.col("source_file").startswith(own)).withColumn("source", source_of(F.col("source_file"))).join(
        extracted, "source", "left_semi")
    write_table(validation_report(loads, expected.select(*truth.columns, "source"), within="source"), f"{location}/report",
                merge_schema=False)

    report = spark.read.parquet(f"{location}/report")
    checks = report.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_checked"), F.count_if(F.col("status") == MISMATCH).alias("n_mismatch"),
        F.count_if(F.col("status") == MISSING).alias("n_missing"))
    counts = loads.groupBy("source").agg(F.count(F.lit(1)).alias("n_records"))
    verdicts = sources.join(files, "source", "left").join(counts, "source", "left").join(checks, "source", "left").fillna(0)
    verdicts = verdicts.select(
        "source", "n_pdfs", "n_converted", "n_failed", "n_records", "n_checked", "n_mismatch", "n_missing",
        F.when(F.col("n_converted") == 0, "not_converted").when(F.col("n_mismatch") + F.col("n_missing") > 0, "failed")
        .otherwise("passed").alias("verdict"))
    write_table(verdicts, f"{location}/verdicts", merge_schema=False)
    assert_valid(report)
    return spark.read.parquet(f"{location}/verdicts")


__all__ = [
    "NoFilesConverted", "run_time", "text_files_of", "loads_batch", "texts_to_loads_table", "source_to_loads_table",
    "replace_source", "merge_by_file", "merge_into_partitioned",
    "with_schema_merge", "pdf_files_to_loads", "convert_source", "validate_table", "run_pipeline", "run_all_sources",
    "conversion_failures", "nest_loads", "RECORD_COLUMNS",
]
