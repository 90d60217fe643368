"""Ready-to-run reports and jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input
Parquet tables (``load_texts``, ``pdf_files``, ``page_extracts``,
``expected_loads``, ``loads_snapshot``, ``layout_labels``, ``documents``)
and returns a DataFrame.  Jobs that write (tables, text files, streams) write
under the session's shared ``spark.checkpoint.dir`` and return what they
wrote, read back.

Documents live under a store root with ``pdf/source=<name>/`` and
``txt/source=<name>/`` folders; :data:`STORE` is that root as the input
tables name it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.functions import text as TX
from lading.operators import analytics as A
from lading.operators import brokers as B
from lading.operators import convert as CV
from lading.operators import extract as EX
from lading.operators import similarity as SIM
from lading.operators import validate as VA
from lading.operators import whole_loads as W
from lading.operators.carrier_sheets import carrier_near_misses
from lading.operators.layout import classify_layouts
from lading.operators.learned_fields import learn_places, read_places
from lading.operators.new_layouts import unknown_layouts
from lading.plans import jobs as J
from lading.plans import upkeep as U
from lading.plans.template import FREIGHT, freight_template
from lading.session import shared_dir, stored
from lading.sources.files import read_table, spread
from lading.sources.sinks import (
    read_by_source, read_partitioned, with_source_column, write_table, write_text_files,
)
from lading.sources.versions import replace_table
from lading.streaming import loads as ST

STORE = "file:/data/loads"
PDF_ROOT = f"{STORE}/pdf/"
TXT_ROOT = f"{STORE}/txt/"
# Another broker's confirmations follow the same layout under its own name.
OTHER_BROKER = "Copperline Transport Solutions"


def _texts(spark, d):
    return spread(read_table(spark, d, "load_texts"))


def _records(spark, d):
    return A.loads_with_time(_texts(spark, d))


def _latest_loads(spark, d, *fields):
    """Newest record per trip number, carrying only ``fields`` so that the
    extraction of every other field is pruned away."""
    keep = ("loadConfirmationNumber", "source_file", "modification_time", *fields)
    return A.latest_load_per_trip(_records(spark, d).select(*keep))


_LANE = ("totalCarrierPay", "pickup_1", "delivery_1")


def _busiest_source(df: DataFrame) -> str:
    """The source with the most rows (ties to the lowest name)."""
    row = df.groupBy("source").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n"), "source").select("source").first()
    return row["source"] if row else ""


def _report(spark, d):
    return VA.validation_report(read_table(spark, d, "loads_snapshot"),
                                read_table(spark, d, "expected_loads"))


def _text_op(fn):
    def run(spark: SparkSession, d: str) -> DataFrame:
        return _texts(spark, d).select("source_file", fn(F.col("text")).alias("text_out"))
    run.__doc__ = f"``(source_file, text_out)``: {fn.__doc__}"
    return run


# ------------------------------------------------------------ text clean-up
strip_emphasis = _text_op(TX.strip_emphasis)
canonicalize_labels = _text_op(TX.canonicalize_labels)
collapse_whitespace = _text_op(TX.collapse_whitespace)
unwrap_lines = _text_op(TX.unwrap_lines)
compact_lines = _text_op(TX.compact_lines)


def normalize_text(spark, d):
    return EX.normalized_texts(_texts(spark, d))


def normalize_documents(spark, d):
    """The confirmation clean-up over a general document corpus."""
    docs = spread(read_table(spark, d, "documents"))
    n = TX.normalize_text(F.col("text"))
    out = docs.select("doc_id", n.alias("normalized"))
    lines = F.when(F.col("normalized") == "", 0).otherwise(
        F.size(F.split("normalized", "\n", -1)))
    return out.select("doc_id", "normalized", lines.cast("int").alias("n_lines"))


# ----------------------------------------------------------- field readers
def broker_section(spark, d):
    return EX.broker_sections(_texts(spark, d))


def broker_name_and_phones(spark, d):
    return EX.broker_fields(_texts(spark, d), ("broker_name", "broker_phone", "broker_fax"))


def broker_emails(spark, d):
    return EX.broker_fields(_texts(spark, d), ("broker_email",))


def broker_postal_address(spark, d):
    return EX.broker_fields(_texts(spark, d), ("broker_address", "broker_city", "broker_state",
                                               "broker_zipcode"))


def carrier_pay_per_load(spark, d):
    return EX.pay_per_load(_texts(spark, d))


def extract_carrier_block(spark, d):
    return EX.carrier_blocks(_texts(spark, d))


def numbered_stop_blocks(spark, d):
    return EX.numbered_stop_blocks(_texts(spark, d))


def keyword_stop_blocks(spark, d):
    return EX.keyword_stop_blocks(_texts(spark, d))


def stop_blocks(spark, d):
    return EX.kept_stop_blocks(_texts(spark, d))


def stop_records(spark, d):
    return EX.stop_records(_texts(spark, d))


def stop_customers(spark, d):
    return stop_records(spark, d).select("source_file", "kind", "slot", "customer")


def stop_addresses(spark, d):
    return stop_records(spark, d).select("source_file", "kind", "slot", "address")


def stop_places(spark, d):
    return stop_records(spark, d).select("source_file", "kind", "slot", "city", "state", "zipcode")


def stop_time_windows(spark, d):
    return stop_records(spark, d).select("source_file", "kind", "slot", "start_datetime",
                                         "end_datetime")


def extract_loads(spark, d):
    return EX.extract_loads(_texts(spark, d))


def extract_with_custom_template(spark, d):
    """Extraction with the same layout rules under another broker's name."""
    return EX.extract_loads(_texts(spark, d), freight_template(OTHER_BROKER))


# ---------------------------------------------------------------- reports
def pay_by_lane(spark, d):
    return A.pay_by_lane(_latest_loads(spark, d, *_LANE))


def approx_pay_quantiles_by_lane(spark, d):
    return A.approx_pay_quantiles_by_lane(_latest_loads(spark, d, *_LANE))


def carrier_load_counts(spark, d):
    return A.carrier_load_counts(
        _latest_loads(spark, d, "carrier_mc", "carrier_name", "totalCarrierPay"))


def approx_distinct_carriers_per_source(spark, d):
    return A.approx_distinct_carriers_per_source(_records(spark, d))


def field_fill_rates(spark, d):
    return A.field_fill_rates(_records(spark, d))


def duplicate_trip_numbers(spark, d):
    return A.duplicate_trip_numbers(_records(spark, d))


def resent_documents(spark, d):
    return A.resent_documents(_texts(spark, d))


def appointment_window_checks(spark, d):
    return A.appointment_window_checks(stop_records(spark, d))


def quarantine_unreadable_texts(spark, d):
    """Quarantined files, written to their own table and read back."""
    out = A.quarantine_unreadable_texts(_texts(spark, d))
    location = shared_dir(spark, "quarantine")
    write_table(out, location, merge_schema=False)
    return spark.read.parquet(location)


def customer_stop_counts(spark, d):
    return A.customer_stop_counts(stop_records(spark, d))


def snapshot_field_changes(spark, d):
    return A.snapshot_field_changes(read_table(spark, d, "loads_snapshot"),
                                    EX.extract_loads(_texts(spark, d)))


def late_files_by_source(spark, d):
    return A.late_files_by_source(_texts(spark, d))


def review_sample_by_source(spark, d):
    return A.review_sample_by_source(_texts(spark, d))


def extraction_counts(spark, d):
    return A.extraction_counts(_texts(spark, d))


def near_duplicate_texts(spark, d):
    return SIM.near_duplicate_texts(_texts(spark, d))


def carrier_identity_clusters(spark, d):
    return SIM.carrier_identity_clusters(EX.extract_loads(_texts(spark, d)))


def layout_classifier(spark, d):
    return classify_layouts(_texts(spark, d), read_table(spark, d, "layout_labels"))


def learn_fields_from_expected_loads(spark, d):
    """Learn from hand-keyed records where fields stand, and read them from all texts."""
    texts = _texts(spark, d)
    return read_places(texts, learn_places(texts, read_table(spark, d, "expected_loads")))


def best_record_per_load(spark, d):
    """One complete record per load, put together from all its confirmations."""
    return W.best_record_per_load(A.loads_with_time(_texts(spark, d)))


def carrier_peak_loads(spark, d):
    """The most loads every carrier had under way at once."""
    return W.carrier_peak_loads(best_record_per_load(spark, d))


def follow_on_loads(spark, d):
    """The loads that a truck could carry next, after each load."""
    best = W.best_record_per_load(A.loads_with_time(_texts(spark, d)), ("state", "start_datetime", "end_datetime"))
    return W.follow_on_loads(stored(spark, W.load_ends(best)))


def carrier_block_near_miss(spark, d):
    """Carrier sheets that extraction can't read, with the values at fault."""
    return carrier_near_misses(spread(read_table(spark, d, "mixed_texts")))


# ---------------------------------------------------------- several brokers
def _mixed(spark, d):
    return spread(read_table(spark, d, "mixed_texts")), read_table(spark, d, "broker_templates")


def broker_template_per_file(spark, d):
    """The broker layout that every text follows."""
    return B.broker_templates(*_mixed(spark, d))


def unknown_broker_layouts(spark, d):
    """The layouts that recur among texts without a template."""
    return unknown_layouts(*_mixed(spark, d))


def mixed_broker_texts_to_loads(spark, d):
    """Read every text by its own broker's labels.  Records go to a loads table, texts
    without a known layout to a review table; both are returned."""
    rows, location = stored(spark, B.loads_by_template(*_mixed(spark, d))), shared_dir(spark, "mixed")
    write_table(rows.where("template != ''"), f"{location}/loads", merge_schema=False)
    write_table(rows.where("template = ''"), f"{location}/review", merge_schema=False)
    return spark.read.parquet(f"{location}/loads").unionByName(spark.read.parquet(f"{location}/review"))


def bundled_confirmations_to_loads(spark, d):
    """Write one record for every confirmation, also of files that bundle several."""
    parts = EX.split_bundles(spread(read_table(spark, d, "mixed_texts")))
    location = shared_dir(spark, "loads")
    write_table(EX.extract_loads(parts, keep=("source_file", "part_no")), location, merge_schema=False)
    return spark.read.parquet(location)


# ------------------------------------------------------------- validation
def normalize_strings(spark, d):
    return VA.normalize_strings(read_table(spark, d, "expected_loads"))


def lookup_records(spark, d):
    return VA.lookup_records(read_table(spark, d, "loads_snapshot"),
                             read_table(spark, d, "expected_loads"))


def validate_loads_table(spark, d):
    """Validate the loads table, read by name, and show the stored report, also when
    the job ends with a failed validation."""
    read_table(spark, d, "loads_snapshot").createOrReplaceTempView("loads_snapshot")
    report = shared_dir(spark, "report")
    _logging_failure(J.validate_table, spark, "loads_snapshot", read_table(spark, d, "expected_loads"), report)
    return spark.read.parquet(report)


def _logging_failure(job, *args, **options) -> None:
    """Run a job whose tables count even if its validation fails."""
    try:
        job(*args, **options)
    except VA.ValidationError as e:
        logging.getLogger(__name__).warning("%s", e)


def missing_records(spark, d):
    return VA.missing_records(_report(spark, d))


def compare_fields(spark, d):
    return VA.compare_fields(_report(spark, d))


def validation_failures(spark, d):
    return VA.validation_failures(_report(spark, d))


def validation_gate(spark, d):
    return VA.validation_gate(_report(spark, d))


def validation_accuracy_by_field(spark, d):
    return VA.validation_accuracy_by_field(_report(spark, d))


# ------------------------------------------------------------- conversion
def _pdfs(spark, d):
    return spread(read_table(spark, d, "pdf_files"))


def scan_pdf_listing(spark, d):
    return CV.pdf_listing(_pdfs(spark, d))


def mirror_text_paths(spark, d):
    return CV.mirror_text_paths(_pdfs(spark, d), PDF_ROOT, TXT_ROOT)


def conversion_failures(spark, d):
    return CV.conversion_failures(_pdfs(spark, d))


def conversion_summary(spark, d):
    return CV.conversion_summary(CV.conversion_failures(_pdfs(spark, d)))


def pdf_to_markdown_texts(spark, d):
    """Convert the busiest source and write its text files to the shared folder."""
    docs = _pdfs(spark, d)
    s = _busiest_source(docs)
    return J.convert_source(docs, s, f"{PDF_ROOT}source={s}/", f"{TXT_ROOT}source={s}/",
                            written_root=f"{shared_dir(spark, 'texts')}/source={s}/")


def pdf_pages_to_plain_texts(spark, d):
    """Join the pages of every document and write the text files to the shared
    folder.  Documents that failed are reported only."""
    out = CV.one_text_per_path(CV.pages_to_plain_texts(read_table(spark, d, "page_extracts")))
    write_text_files(out, root=STORE, written_root=shared_dir(spark, "texts"))
    return out


def pdf_files_to_loads(spark, d):
    """Write the loads of all readable PDFs to one table and the unreadable
    files to another; read the loads back."""
    docs, location = _pdfs(spark, d), shared_dir(spark, "loads")
    write_table(EX.flatten_loads(J.pdf_files_to_loads(docs, PDF_ROOT, TXT_ROOT, J.run_time())), f"{location}/table")
    write_table(CV.unreadable_files(docs), f"{location}/unreadable")
    return EX.nest_loads(spark.read.parquet(f"{location}/table"))


def pdf_markdown_real_decoder(spark, d):
    """Markdown from the layout-aware PDF library, per file; a missing
    library or an unreadable file shows up in that file's ``error``."""
    out = CV.decode(CV.select_pdfs(_pdfs(spark, d)).select("path", "content"),
                    CV.library_decoder(CV.pymupdf_markdown, "pymupdf4llm"))
    return out.select("path", "text", "error")


def pdf_pages_real_decoder(spark, d):
    """Page texts from the plain-text PDF library, per file, in page order."""
    return CV.decode_pages(CV.select_pdfs(_pdfs(spark, d)).select("path", "content"),
                           CV.pdfplumber_pages)


# ------------------------------------------------------------------ jobs
def texts_to_loads_table(spark, d):
    """Extract the busiest source into a fresh loads table; read it back."""
    texts = _texts(spark, d)
    location = shared_dir(spark, "loads")
    counts = J.texts_to_loads_table(texts, location, J.run_time(), _busiest_source(texts))
    logging.getLogger(__name__).warning("%(files_read)d files read, %(records_written)d records written", counts)
    return EX.nest_loads(spark.read.parquet(location))


def write_loads_table_schema_merge(spark, d):
    """Overwrite a copy of the stored loads table with a new batch carrying
    an extra ``extractor_version`` column; read it back."""
    location = shared_dir(spark, "loads")
    write_table(read_table(spark, d, "loads_snapshot"), location, merge_schema=False)
    batch = J.with_schema_merge(J.loads_batch(_texts(spark, d), J.run_time()),
                                {"extractor_version": "2"})
    write_table(EX.flatten_loads(batch), location)
    return EX.nest_loads(spark.read.parquet(location))


def _partitioned_loads(spark, d) -> str:
    """A copy of the stored loads table, partitioned by source."""
    location = shared_dir(spark, "loads")
    write_table(with_source_column(read_table(spark, d, "loads_snapshot")), location, partition_by=["source"])
    return location


def replace_source_partition(spark, d):
    """Extract the busiest source anew and replace its part of the loads table."""
    texts, location = _texts(spark, d), _partitioned_loads(spark, d)
    s = _busiest_source(texts)
    J.replace_source(J.loads_batch(J.text_files_of(texts, s), J.run_time()), location, s)
    return EX.nest_loads(read_by_source(spark, location).drop("source"))


def merge_loads_by_file(spark, d):
    """Extract all texts and merge them into the loads table by file."""
    location = _partitioned_loads(spark, d)
    batch = J.loads_batch(J.text_files_of(_texts(spark, d)), J.run_time())
    J.merge_into_partitioned(spark, batch, location, shared_dir(spark, "staging"))
    return EX.nest_loads(read_by_source(spark, location).drop("source"))


def convert_extract_validate_source(spark, d):
    """Run the whole job for the busiest source and show its stored report,
    also when the job ends with a failed validation."""
    docs, out = _pdfs(spark, d), shared_dir(spark, "job")
    _logging_failure(J.run_pipeline, spark, docs, read_table(spark, d, "expected_loads"), STORE, _busiest_source(docs),
                     f"{out}/loads", J.run_time(), f"{out}/report", written_base=out)
    return spark.read.parquet(f"{out}/report")


def all_sources_to_validated_loads(spark, d):
    """Run the whole job for all sources at once and show every source's verdict."""
    out = shared_dir(spark, "job")
    _logging_failure(J.run_all_sources, spark, _pdfs(spark, d), read_table(spark, d, "expected_loads"), STORE,
                     _table_name(out), J.run_time(), out, written_base=out)
    return spark.read.parquet(f"{out}/verdicts")


def _table_name(folder: str) -> str:
    """A catalog name of its own for a job that writes to ``folder``."""
    return f"loads_{folder.rsplit('/', 1)[1]}"


def refresh_changed_files(spark, d):
    """Bring a copy of the stored loads table up to date with the text files."""
    root = shared_dir(spark, "refresh")
    replace_table(read_table(spark, d, "loads_snapshot"), _table_name(root), root, "")
    return U.refresh_loads(spark, _table_name(root), root, _texts(spark, d), J.run_time())


def loads_table_history(spark, d):
    """Add all processing runs to a history table and report what changed between them."""
    root = shared_dir(spark, "history")
    U.add_runs(spark, read_table(spark, d, "loads_runs"), f"{root}/table", f"{root}/staging")
    return U.history_changes(read_partitioned(spark, f"{root}/table", "processed_at"))


def loads_table_versions(spark, d):
    """Let every run replace the loads table in one step and report all versions."""
    root = shared_dir(spark, "versions")
    return U.keep_run_versions(spark, read_table(spark, d, "loads_runs"), _table_name(root), root)


# ------------------------------------------------------------- streaming
def _stream_path(d: str, name: str) -> str:
    """A table's file as a glob, which the streaming file source accepts
    (it rejects a plain file path)."""
    return f"{d.rstrip('/')}/{name}.parque[t]"


def stream_texts_to_loads(spark, d):
    texts = read_table(spark, d, "load_texts")
    path = _stream_path(d, "load_texts")
    out = shared_dir(spark, "stream-loads")
    q = ST.start_texts_to_loads(ST.parquet_stream(spark, path, texts.schema),
                                f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return ST.loads_table(spark, f"{out}/table")


def stream_latest_load_per_trip(spark, d):
    """Follow arriving texts and keep the newest record of each trip in a table."""
    texts = read_table(spark, d, "load_texts")
    path = _stream_path(d, "load_texts")
    out = shared_dir(spark, "stream-latest")
    q = ST.start_latest_load_per_trip(ST.parquet_stream(spark, path, texts.schema),
                                      f"{out}/batches", f"{out}/checkpoint")
    q.awaitTermination()
    ST.upsert_latest_loads(spark, f"{out}/batches", _table_name(out), f"{out}/versions")
    return spark.table(_table_name(out))


def stream_pdfs_to_texts(spark, d):
    """Convert PDFs as they arrive and write their text files to the shared folder."""
    docs = _pdfs(spark, d)
    path = _stream_path(d, "pdf_files")
    out = shared_dir(spark, "stream-pdfs")
    q = ST.start_pdfs_to_texts(ST.parquet_stream(spark, path, docs.schema), PDF_ROOT, TXT_ROOT,
                               f"{out}/results", f"{out}/checkpoint", written_root=f"{out}/txt/")
    q.awaitTermination()
    return ST.conversion_results(spark, f"{out}/results")
