"""DuckDB SQL that states what some queries return, written independently of
the Spark code, over the same input tables registered as views under their
names.  Tests compare the Spark queries with these statements.

DuckDB's regular expressions (RE2) have no lookaround, so only queries whose
results can be stated without it appear here.
"""

from __future__ import annotations

# Unicode whitespace, as an RE2 character class.
_WS = r"[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# The 41 columns of an expected record, in order.
TRUTH_FIELDS = (
    "source_file", "broker_name", "broker_phone", "broker_fax", "broker_address", "broker_city",
    "broker_state", "broker_zipcode", "broker_email", "loadConfirmationNumber",
    "totalCarrierPay", "carrier_name", "carrier_mc", "carrier_address", "carrier_city",
    "carrier_state", "carrier_zipcode", "carrier_phone", "carrier_fax", "carrier_contact",
    *[f"pickup_{a}_1" for a in ("customer", "address", "city", "state", "zipcode",
                                 "start_datetime", "end_datetime")],
    *[f"delivery_{a}_{i}" for i in (1, 2) for a in ("customer", "address", "city", "state",
                                                     "zipcode", "start_datetime", "end_datetime")],
)


def _norm(x: str) -> str:
    return f"nullif(lower(regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')), '')"


SCAN_PDF_LISTING = r"""
SELECT path, source,
       CAST(len(string_split(regexp_extract(path, '/source=[^/]*/(.*)$', 1), '/')) - 1 AS INTEGER)
         AS depth,
       length
FROM pdf_files
WHERE lower(regexp_extract(path, '[^/]*$', 0)) LIKE '%.pdf'
"""

MIRROR_TEXT_PATHS = r"""
WITH p AS (
  SELECT path,
         regexp_replace('file:/data/loads/txt/' || substr(path, length('file:/data/loads/pdf/') + 1),
                        '\.[^./]*$', '.txt') AS text_path
  FROM pdf_files
  WHERE lower(regexp_extract(path, '[^/]*$', 0)) LIKE '%.pdf'
)
SELECT path, text_path, count(*) OVER (PARTITION BY text_path) > 1 AS collision FROM p
"""

LATE_FILES_BY_SOURCE = r"""
WITH f AS (
  SELECT source, modification_time,
         regexp_extract(source_file, '/([0-9]{4})/([0-9]{2})/', 1) AS y,
         regexp_extract(source_file, '/([0-9]{4})/([0-9]{2})/', 2) AS m
  FROM load_texts
), g AS (
  SELECT source, modification_time,
         coalesce(TRY_CAST(m AS INTEGER) BETWEEN 1 AND 12
                  AND modification_time < make_timestamp(TRY_CAST(y AS BIGINT), TRY_CAST(m AS BIGINT), 1, 0, 0, 0),
                  false) AS late
  FROM f
)
SELECT source, count(*) AS n_files, count(*) FILTER (WHERE late) AS n_late,
       min(modification_time) FILTER (WHERE late) AS earliest_late
FROM g GROUP BY source
"""

STRIP_EMPHASIS = r"""
SELECT source_file, regexp_replace(text, '\*{2,}', '', 'g') AS text_out FROM load_texts
"""

COLLAPSE_WHITESPACE = r"""
SELECT source_file,
       regexp_replace(regexp_replace(regexp_replace(text, '[ \t\x{A0}]+', ' ', 'g'),
                                     '\r\n?', chr(10), 'g'),
                      '\n{3,}', chr(10) || chr(10), 'g') AS text_out
FROM load_texts
"""

EXTRACTION_COUNTS = r"""
SELECT source, count(*) AS files_read, count(*) AS records_written
FROM load_texts WHERE source_file LIKE '%.txt' GROUP BY source
"""

PDF_PAGES_TO_PLAIN_TEXTS = r"""
SELECT path,
       regexp_replace(regexp_replace(path, '^(.*?)/pdf/', '\1/txt/'), '\.[^./]*$', '.txt') AS text_path,
       CASE WHEN error IS NOT NULL THEN NULL
            ELSE coalesce(array_to_string(list_transform(list_filter(pages, lambda p: p IS NOT NULL AND p <> ''),
                                                         lambda p: p || chr(10)), ''), '') END AS text,
       error
FROM page_extracts
"""

NORMALIZE_STRINGS = "SELECT " + ", ".join(
    f"rtrim(ltrim(lower({c}), ' '), ' ') AS {c}" for c in TRUTH_FIELDS
) + " FROM expected_loads"

LOOKUP_RECORDS = f"""
WITH k AS (SELECT DISTINCT {_norm('loadConfirmationNumber')} AS key_norm FROM expected_loads),
t AS (SELECT {_norm('loadConfirmationNumber')} AS key_norm, source_file FROM loads_snapshot)
SELECT k.key_norm, count(t.key_norm) AS n_candidates, min(t.source_file) AS source_file
FROM k LEFT JOIN t ON k.key_norm = t.key_norm
WHERE k.key_norm IS NOT NULL
GROUP BY k.key_norm
"""

_target_cols = ", ".join(TRUTH_FIELDS)

VALIDATION_REPORT = f"""
WITH truth AS (SELECT DISTINCT * FROM expected_loads),
target AS (
  SELECT {_norm('loadConfirmationNumber')} AS k, {_target_cols},
         row_number() OVER (PARTITION BY {_norm('loadConfirmationNumber')}
                            ORDER BY source_file, {_target_cols}) AS rn
  FROM loads_snapshot
),
best AS (SELECT * FROM target WHERE k IS NOT NULL AND rn = 1),
joined AS (
  SELECT e.*, t.k AS found_key, {", ".join(f"t.{f} AS t_{f}" for f in TRUTH_FIELDS)}
  FROM truth e LEFT JOIN best t ON {_norm('e.loadConfirmationNumber')} = t.k
),
cells AS (
  SELECT loadConfirmationNumber AS key, source_file AS truth_source_file,
         found_key IS NOT NULL AS found,
         unnest([{", ".join(f"{{'pos': {i}, 'field': '{f}', 'expected': {f}, 'raw': t_{f}}}"
                             for i, f in enumerate(TRUTH_FIELDS, start=1))}]) AS c
  FROM joined
)
SELECT key, truth_source_file, CAST(c.pos AS INTEGER) AS field_pos, c.field AS field,
       CASE WHEN NOT found THEN 'missing_record'
            WHEN {_norm('c.expected')} IS NOT DISTINCT FROM {_norm('c.raw')} THEN 'match'
            ELSE 'mismatch' END AS status,
       c.expected AS expected,
       CASE WHEN found THEN rtrim(ltrim(lower(c.raw), ' '), ' ') END AS actual
FROM cells
"""

ORACLE_SQL: dict[str, str] = {
    "scan_pdf_listing": SCAN_PDF_LISTING,
    "mirror_text_paths": MIRROR_TEXT_PATHS,
    "late_files_by_source": LATE_FILES_BY_SOURCE,
    "strip_emphasis": STRIP_EMPHASIS,
    "collapse_whitespace": COLLAPSE_WHITESPACE,
    "extraction_counts": EXTRACTION_COUNTS,
    "pdf_pages_to_plain_texts": PDF_PAGES_TO_PLAIN_TEXTS,
    "normalize_strings": NORMALIZE_STRINGS,
    "lookup_records": LOOKUP_RECORDS,
    "validate_loads_table": VALIDATION_REPORT,
    "missing_records": f"SELECT * FROM ({VALIDATION_REPORT}) WHERE status = 'missing_record'",
    "compare_fields": f"SELECT * FROM ({VALIDATION_REPORT}) WHERE status <> 'missing_record'",
    "validation_failures": f"SELECT * FROM ({VALIDATION_REPORT}) WHERE status <> 'match'",
    "validation_gate": f"""
        SELECT count(*) AS n_checked,
               count(*) FILTER (WHERE status = 'mismatch') AS n_mismatch,
               count(*) FILTER (WHERE status = 'missing_record') AS n_missing,
               count(*) FILTER (WHERE status <> 'match') AS n_failed,
               count(*) FILTER (WHERE status <> 'match') = 0 AS passed
        FROM ({VALIDATION_REPORT})""",
    "validation_accuracy_by_field": f"""
        SELECT field_pos, field, count(*) AS n_checked,
               count(*) FILTER (WHERE status = 'match') AS n_match,
               count(*) FILTER (WHERE status = 'mismatch') AS n_mismatch,
               count(*) FILTER (WHERE status = 'missing_record') AS n_missing,
               count(*) FILTER (WHERE status = 'match') / count(*) AS match_rate
        FROM ({VALIDATION_REPORT}) GROUP BY field_pos, field""",
}

