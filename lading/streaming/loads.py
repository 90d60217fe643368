"""Structured Streaming jobs: texts to loads, PDFs to texts, and the latest
record per trip number.

Every job keeps its progress in a checkpoint folder and writes in a way that
a replayed micro-batch reproduces instead of duplicating:

* records go to a Parquet file sink, whose metadata log commits each batch
  exactly once;
* conversion results and per-trip upserts are written by ``foreachBatch``
  into a ``batch_id=<n>`` partition with overwrite, so a batch that is
  retried after a failure replaces its own output;
* ``upsert_latest_loads`` merges the new batches of trips into one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lading.operators.analytics import newest_first
from lading.operators.convert import PAGE_TEXT, convert_pdfs, one_text_per_path
from lading.operators.extract import extract_loads, flatten_loads, nest_loads
from lading.plans.jobs import text_files_of
from lading.plans.template import FREIGHT, Template
from lading.sources.files import file_uri
from lading.sources.sinks import write_text_files
from lading.sources.versions import replace_table, versions

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
# The binary-file source's fixed schema, which a stream must state.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def parquet_stream(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def text_file_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream text files arriving anywhere under ``root`` (lower-case
    ``.txt``), with the binary-file source's fixed schema."""
    df = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.txt")
        .load(root)
    )
    return df.select(
        file_uri(F.col("_metadata.file_path")).alias("source_file"),
        F.regexp_extract("path", r"/source=([^/]+)/", 1).alias("source"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("text"),
    )


def _batch_time() -> F.Column:
    # current_timestamp() is fixed per micro-batch; render it in UTC
    return F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                         TIME_FORMAT)


def start_texts_to_loads(texts: DataFrame, table_path: str, checkpoint: str,
                         template: Template = FREIGHT, available_now: bool = True) -> StreamingQuery:
    """Append one record per arriving text file to the loads table."""
    records = extract_loads(text_files_of(texts), template).withColumn("processed_at", _batch_time())
    writer = (
        flatten_loads(records).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table_path)


def loads_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The loads table a stream wrote, in the nested record layout."""
    return nest_loads(spark.read.parquet(table_path))


def start_latest_load_per_trip(texts: DataFrame, table_path: str, checkpoint: str,
                               template: Template = FREIGHT,
                               available_now: bool = True) -> StreamingQuery:
    """Keep the newest record per trip number as files stream in.

    A stateful aggregation holds, per trip number, the best record so far
    (newest file, ties to the lowest name) and the file count; each batch
    upserts the changed trip numbers.  State lives in the checkpoint, so a
    late, back-dated file never replaces a newer record.
    """
    rec = extract_loads(text_files_of(texts), template,
                        keep=("source_file", "modification_time"))
    rec = rec.where(F.col("loadConfirmationNumber") != "")
    best = rec.groupBy("loadConfirmationNumber").agg(
        F.min(F.struct(
            newest_first().alias("order"), F.col("source_file"), F.col("modification_time"),
            F.col("totalCarrierPay"), F.col("carrier_mc"),
        )).alias("best"),
        F.count(F.lit(1)).alias("n_files"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "loadConfirmationNumber", "best.source_file", "best.modification_time",
            "best.totalCarrierPay", "best.carrier_mc", "n_files",
        )
        out.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    writer = (
        best.writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _last_written(batches: DataFrame) -> DataFrame:
    """The row of the newest batch per trip number."""
    row = F.struct("source_file", "modification_time", "totalCarrierPay", "carrier_mc", "n_files")
    best = batches.groupBy("loadConfirmationNumber").agg(F.max_by(row, F.col("batch_id")).alias("r"))
    return best.select("loadConfirmationNumber", "r.*")


def latest_load_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current latest record per trip number, from all batches."""
    return _last_written(spark.read.parquet(table_path))


def upsert_latest_loads(spark: SparkSession, batches_path: str, table: str, root: str) -> int:
    """Bring the catalog table ``table``, one row per trip number, up to the last
    batch that the stream wrote to ``batches_path``; returns that batch's number,
    or -1 if no trip has arrived yet.

    Only batches since the last call are read, beside the table itself.  The table is
    replaced in one step and its versions are kept under ``root``, so readers never see
    a part, and a call that was stopped or has nothing new can be repeated.  The
    stream may go on meanwhile.
    """
    batches = spark.read.parquet(batches_path).withColumn("batch_id", F.col("batch_id").cast("long"))
    newest = batches.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    stored = versions(spark, root).orderBy(F.desc("version")).first()
    if stored is None:
        changed = batches.where(F.col("batch_id") <= newest)
    else:
        changed = batches.where(F.col("batch_id").between(int(stored["label"]) + 1, newest)).unionByName(
            spark.read.parquet(stored["location"]).withColumn("batch_id", F.lit(-1).cast("long")))
    replace_table(_last_written(changed), table, root, str(newest))
    return newest


def start_pdfs_to_texts(docs: DataFrame, in_root: str, out_root: str, results_path: str,
                        checkpoint: str, decoder=PAGE_TEXT, written_root: str | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Convert PDFs as they land: write their text files and record every
    conversion row (failures included) per micro-batch.  A batch without any
    success does not stop the stream.  Texts are written under
    ``written_root`` if that is not ``out_root``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = one_text_per_path(convert_pdfs(batch, in_root, out_root, None, decoder)).persist()
        try:
            write_text_files(rows, root=out_root, written_root=written_root or out_root)
            rows.write.mode("overwrite").parquet(f"{results_path}/batch_id={batch_id}")
        finally:
            rows.unpersist()

    writer = docs.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def conversion_results(spark: SparkSession, results_path: str) -> DataFrame:
    """All conversion rows a PDF stream recorded."""
    return spark.read.parquet(results_path).select("path", "text_path", "text", "error")
