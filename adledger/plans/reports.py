"""Report-cleaning and mail jobs over a folder of tables, each ``job(spark, folder)``.

Folder jobs read the ``input_manual/`` drop folder of the ``report_files`` table; mail jobs
select report attachments of the ``messages`` table. Runs that write cleaned files put them
under the session's checkpoint folder, keyed by source (``folder`` or ``mail``) and a fresh
run id, so no run overwrites another.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators import accounts, cleaning, mail
from adledger.plans.common import read
from adledger.session import cut_lineage, work_dir
from adledger.sources import reports, sinks

DROP_FOLDER = "input_manual/"
AS_OF = dt.datetime(2024, 6, 30, 0, 0, 0)
LOOKBACK_DAYS = 10
SUBJECT_KEYWORDS = ("scheduled report: active accounts (eu)", "weekly signup export")
SENDER_KEYWORDS = ("reports@crm-mailer.example", "exports@bi-hub.example")

CELL_OUTPUT = ["path", "row_number", "column_index", "column_name", "value", "clean_value"]


def _report_files(spark, folder):
    return read(spark, folder, "report_files")


def _messages(spark, folder):
    return read(spark, folder, "messages")


# ---------------------------------------------------------------- reusable pipeline pieces

def clean_folder_reports(report_files: DataFrame, out_root: str, run_id: str,
                         folder: str = DROP_FOLDER, csv_only: bool = False) -> dict:
    """Parse, clean and write every report directly in ``folder``; a bad file never stops it.

    Returns the manifest with status, the cleaned cells and the written location.
    """
    manifest = reports.list_report_files(report_files, folder)
    if csv_only:
        manifest = manifest.where(F.col("format") == "csv")
    files = report_files.join(manifest.select("path"), "path", "left_semi")
    parsed = cut_lineage(reports.parse_reports(files))
    status = reports.file_status(parsed)
    cleaned = cleaning.clean_report_cells(reports.cells(parsed))
    ok = status.where(F.col("status") == "ok")
    keyed_cells = cleaned.join(manifest.select("path", F.col("file_name").alias("file")), "path")
    keyed_heads = ok.join(manifest.select("path", F.col("file_name").alias("file")), "path")
    target = sinks.run_folder(out_root, "folder", run_id)
    sinks.sink_csv_files(sinks.csv_lines(keyed_cells, keyed_heads, ["file"]), target, ["file"])
    result = (manifest.join(status, "path", "left")
              .select("path", "file_name", "status",
                      F.when(F.col("status") == "ok", F.col("rows")).alias("rows"), "error"))
    return {"result": result, "cleaned": cleaned, "location": target}


def _selected(spark, folder):
    return mail.select_report_messages(_messages(spark, folder), AS_OF, LOOKBACK_DAYS,
                                       SUBJECT_KEYWORDS, SENDER_KEYWORDS)


def _versions(spark, folder):
    return mail.version_attachments(mail.message_attachments(_selected(spark, folder)))


def clean_mail_attachments(versions: DataFrame, report_files: DataFrame, out_root: str,
                           run_id: str) -> dict:
    """Clean the stored files of versioned attachments and write one output per attachment.

    Attachments whose file is missing, unsupported or unreadable produce no cells; their
    outcome stands in the status table, which is written beside the cleaned files.
    """
    stored = report_files.join(versions.select("path").distinct(), "path", "left_semi")
    parsed = cut_lineage(reports.parse_reports(stored))
    status = (versions.join(reports.file_status(parsed), "path", "left")
              .select("message_id", "position", "version", "file_name", "path",
                      F.coalesce("status", F.lit("missing")).alias("status"), "rows", "error"))
    cleaned = cleaning.clean_report_cells(reports.cells(parsed))
    keys = versions.select("message_id", "version", "file_name", "path")
    out_cells = keys.join(cleaned, "path")
    heads = keys.join(reports.file_status(parsed).where(F.col("status") == "ok"), "path")
    target = sinks.run_folder(out_root, "mail", run_id)
    lines = sinks.csv_lines(out_cells.withColumnRenamed("file_name", "file"),
                            heads.withColumnRenamed("file_name", "file"), ["file", "version"])
    sinks.sink_csv_files(lines, target, ["file", "version"])
    outcomes = sinks.run_folder(out_root, "mail_outcomes", run_id)
    status.write.mode("errorifexists").parquet(outcomes)
    cells_out = out_cells.select("message_id", "version", "file_name", "path", "row_number",
                                 "column_index", "column_name", "value", "clean_value")
    return {"cells": cells_out, "status": status, "location": target, "outcomes": outcomes}


# ---------------------------------------------------------------- jobs: files

LIST_REPORT_FILES_SQL = """
SELECT path, file_name, lower(regexp_extract(file_name, '[^.]*$')) AS format, length, modified_time
FROM report_files
WHERE starts_with(path, 'input_manual/') AND strpos(substr(path, 14), '/') = 0
  AND lower(regexp_extract(file_name, '[^.]*$')) IN ('csv', 'xlsx', 'xls')
"""


def list_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of report files directly in the drop folder."""
    return reports.list_report_files(_report_files(spark, folder), DROP_FOLDER)


def report_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of every CSV report, as written."""
    return reports.report_cells(_report_files(spark, folder))


def workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of the first sheet of every workbook report."""
    return reports.workbook_cells(_report_files(spark, folder))


def report_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header of each readable report file."""
    return reports.report_headers(_report_files(spark, folder))


def clean_report_cells(spark: SparkSession, folder: str) -> DataFrame:
    """CSV report cells with their cleaned values."""
    return cleaning.clean_report_cells(reports.report_cells(_report_files(spark, folder)))


def changed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of each CSV report that cleaning alters."""
    return cleaning.changed_columns(
        cleaning.clean_report_cells(reports.report_cells(_report_files(spark, folder))))


def date_cell_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per CSV report column: null, date, date-time, invalid-date and other cells."""
    return cleaning.date_cell_profile(reports.report_cells(_report_files(spark, folder)))


def clean_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every report in the drop folder, write each, and return a status per file."""
    run = clean_folder_reports(_report_files(spark, folder), work_dir(spark, "reports"),
                               uuid.uuid4().hex)
    return run["result"]


def export_clean_reports_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write each cleaned CSV report with header and byte-order mark; rows written per file."""
    run = clean_folder_reports(_report_files(spark, folder), work_dir(spark, "reports"),
                               uuid.uuid4().hex, csv_only=True)
    return (run["result"].where(F.col("status") == "ok")
            .select("path", F.col("rows").alias("output_rows")))


# ---------------------------------------------------------------- jobs: mail

def _keyword_sql(column: str, keywords) -> str:
    tests = " OR ".join(f"contains(lower({column}), '{k.lower()}')" for k in keywords)
    return f"({tests})"


SELECT_REPORT_MESSAGES_SQL = f"""
SELECT * FROM messages
WHERE received_time >= TIMESTAMP '{AS_OF:%Y-%m-%d %H:%M:%S}' - INTERVAL {LOOKBACK_DAYS} DAY
  AND {_keyword_sql('subject', SUBJECT_KEYWORDS)} AND {_keyword_sql('sender', SENDER_KEYWORDS)}
"""

MESSAGE_ATTACHMENTS_SQL = f"""
WITH s AS ({SELECT_REPORT_MESSAGES_SQL}),
e AS (SELECT message_id, received_time, CAST(generate_subscripts(attachments, 1) AS INTEGER)
             AS position, unnest(attachments) AS path FROM s)
SELECT message_id, received_time, position, path, regexp_extract(path, '[^/]*$') AS file_name
FROM e
WHERE path IS NOT NULL AND (suffix(regexp_extract(path, '[^/]*$'), '.csv')
   OR suffix(regexp_extract(path, '[^/]*$'), '.xlsx')
   OR suffix(regexp_extract(path, '[^/]*$'), '.xls'))
"""

ATTACHMENT_VERSIONS_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY file_name
          ORDER BY received_time DESC, message_id, position) AS INTEGER) AS version
FROM ({MESSAGE_ATTACHMENTS_SQL}) a
"""


def select_report_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Recent messages whose subject and sender match the report keywords."""
    return _selected(spark, folder)


def message_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Report attachments of the selected messages."""
    return mail.message_attachments(_selected(spark, folder))


def attachment_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Selected attachments numbered newest first within each file name."""
    return _versions(spark, folder)


def clean_mail_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned cells of the selected attachments, with message and version; files written."""
    run = clean_mail_attachments(_versions(spark, folder), _report_files(spark, folder),
                                 work_dir(spark, "reports"), uuid.uuid4().hex)
    return run["cells"]


def mail_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all report attachments of the selected mail; the stored outcome of every attachment.

    Each readable attachment is written under source ``mail`` and the run's id. One that is missing,
    unsupported or broken is recorded and stops no other.
    """
    run = clean_mail_attachments(_versions(spark, folder), _report_files(spark, folder),
                                 work_dir(spark, "mail_report_run"), uuid.uuid4().hex)
    return spark.read.schema(run["status"].schema).parquet(run["outcomes"])


def current_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The latest state of each account over all CSV reports that list accounts, as a typed table."""
    files = _report_files(spark, folder)
    target = work_dir(spark, "current_accounts")
    accounts.current_accounts(reports.report_cells(files), files).write.parquet(target)
    return spark.read.parquet(target)
