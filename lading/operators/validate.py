"""Field-by-field validation of a loads table against expected records.

The check runs on the cluster for any number of expected records: the target
is reduced to one row per normalized key with a partial aggregation (so a
trip number repeated in many rows costs one row per task before the shuffle),
joined to the expected records, and every checked field becomes one report
row through an unpivot.  Only the pass/fail summary row reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lading.functions.regex import strip

MATCH, MISMATCH, MISSING = "match", "mismatch", "missing_record"
REPORT_COLUMNS = ("key", "truth_source_file", "field_pos", "field", "status", "expected", "actual")


class ValidationError(ValueError):
    """Raised when a validation run has mismatched fields or missing records."""


def norm(col: Column) -> Column:
    """Comparison form of a value: outer whitespace stripped, lower-cased,
    empty as null."""
    return F.nullif(F.lower(strip(col)), F.lit(""))


def normalize_strings(df: DataFrame) -> DataFrame:
    """Lower-case and space-trim every string column; other columns, names,
    order and nulls stay as they are."""
    return df.select(*[
        F.trim(F.lower(F.col(f.name))).alias(f.name) if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def _target_value(target: DataFrame, field: str) -> Column:
    if field in target.columns:
        return F.col(f"t.{field}").cast("string")
    return F.lit(None).cast("string")


def lookup_records(target: DataFrame, truth: DataFrame, key: str = "loadConfirmationNumber",
                   file_col: str = "source_file") -> DataFrame:
    """For every distinct normalized expected key: how many target rows carry
    it and the lowest raw ``source_file`` among them."""
    keys = truth.select(norm(F.col(key)).alias("key_norm")).where(F.col("key_norm").isNotNull())
    per_key = (
        target.select(norm(F.col(key)).alias("key_norm"), F.col(file_col).alias("file"))
        .where(F.col("key_norm").isNotNull())
        .groupBy("key_norm")
        .agg(F.count(F.lit(1)).alias("n_candidates"), F.min("file").alias(file_col))
    )
    return keys.distinct().join(per_key, "key_norm", "left").select(
        "key_norm",
        F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
        file_col,
    )


def validation_report(target: DataFrame, truth: DataFrame, key: str = "loadConfirmationNumber",
                      fields: Sequence[str] | None = None,
                      file_col: str = "source_file", within: str | None = None) -> DataFrame:
    """Every checked field of every distinct expected record, with its status.

    ``fields`` defaults to all truth columns, numbered 1.. in column order.
    The target row checked is, among rows whose normalized key equals the
    expected one, the one with the lowest raw ``source_file``; without one
    every field is ``missing_record``.

    With ``within``, a column that both tables have, only target rows with the
    same value there are candidates; the report carries that column.
    """
    group = [within] if within else []
    fields = list(fields or [c for c in truth.columns if c != within])
    truth = truth.select(*[F.col(f).cast("string").alias(f) for f in fields], *group).dropDuplicates()
    present = [f for f in fields if f in target.columns]
    tgt_cols = list(dict.fromkeys([file_col] + present))
    # One row per normalized key: the lowest source_file (ties between copies
    # resolve to the smallest full row, so the choice is repeatable).
    best = (
        target.select(norm(F.col(key).cast("string")).alias("_k"),
                      *[F.col(c).cast("string").alias(c) for c in tgt_cols], *group)
        .where(F.col("_k").isNotNull())
        .groupBy("_k", *group)
        .agg(F.min(F.struct(*tgt_cols)).alias("row"))
        .select("_k", *group, "row.*")
    )
    joined = truth.withColumn("_k", norm(F.col(key))).alias("e").join(
        best.alias("t"), ["_k", *group], "left"
    )
    # Unpivot first with raw values only, then write the comparison once:
    # the per-field expressions stay small however many fields are checked.
    cells = F.array(*[
        F.struct(F.lit(pos).alias("field_pos"), F.lit(f).alias("field"),
                 F.col(f"e.{f}").alias("expected"), _target_value(best, f).alias("raw"))
        for pos, f in enumerate(fields, start=1)
    ])
    truth_file = F.col(f"e.{file_col}") if file_col in fields else F.lit(None).cast("string")
    long = joined.select(
        F.col(f"e.{key}").alias("key"), truth_file.alias("truth_source_file"),
        F.col("t._k").isNotNull().alias("found"), *group, F.explode(cells).alias("c"),
    ).select("key", "truth_source_file", "found", *group, "c.*")
    status = (
        F.when(~F.col("found"), F.lit(MISSING))
        .when(norm(F.col("expected")).eqNullSafe(norm(F.col("raw"))), F.lit(MATCH))
        .otherwise(F.lit(MISMATCH))
    )
    return long.select(
        "key", "truth_source_file", "field_pos", "field", status.alias("status"), "expected",
        F.when(F.col("found"), F.trim(F.lower(F.col("raw")))).alias("actual"), *group,
    )


def missing_records(report: DataFrame) -> DataFrame:
    return report.where(F.col("status") == MISSING)


def compare_fields(report: DataFrame) -> DataFrame:
    return report.where(F.col("status") != MISSING)


def validation_failures(report: DataFrame) -> DataFrame:
    """Only the failed checks, ordered by key then field position."""
    return report.where(F.col("status") != MATCH).orderBy("key", "field_pos")


def validation_gate(report: DataFrame) -> DataFrame:
    """One summary row: checks, mismatches, missing, failures and pass/fail."""
    s = report.agg(
        F.count(F.lit(1)).alias("n_checked"),
        F.count_if(F.col("status") == MISMATCH).alias("n_mismatch"),
        F.count_if(F.col("status") == MISSING).alias("n_missing"),
    )
    return s.select(
        "n_checked", "n_mismatch", "n_missing",
        (F.col("n_mismatch") + F.col("n_missing")).alias("n_failed"),
        ((F.col("n_mismatch") + F.col("n_missing")) == 0).alias("passed"),
    )


def assert_valid(report: DataFrame) -> DataFrame:
    """Raise :class:`ValidationError` stating the failure count when any check
    failed; otherwise return the one-row summary."""
    gate = validation_gate(report)
    row = gate.first()
    if not row["passed"]:
        raise ValidationError(f"{row['n_failed']} fields don't match: {row['n_mismatch']} differ, "
                              f"{row['n_missing']} belong to records that the table lacks")
    return gate


def validation_accuracy_by_field(report: DataFrame) -> DataFrame:
    """Per field: checks, matches, mismatches, missing and the match rate."""
    out = report.groupBy("field_pos", "field").agg(
        F.count(F.lit(1)).alias("n_checked"),
        F.count_if(F.col("status") == MATCH).alias("n_match"),
        F.count_if(F.col("status") == MISMATCH).alias("n_mismatch"),
        F.count_if(F.col("status") == MISSING).alias("n_missing"),
    )
    return out.withColumn("match_rate", (F.col("n_match") / F.col("n_checked")).cast("double"))
