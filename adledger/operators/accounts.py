"""Account reports with different headers, merged into one typed table of current accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.functions.dates import with_clean_value

ACCOUNT_ID = "Account ID"
#: Columns of the merged table, with the report column each comes from. Dates are typed.
TEXT_COLUMNS = {"account_name": "Account Name", "owner": "Owner", "status": "Status",
                "account_code": "Account Code"}
DATE_COLUMNS = {"created_date": "Created Date", "last_activity": "Last Activity"}
OUTPUT = ["account_id", "account_name", "owner", "created_date", "last_activity", "status",
          "account_code", "path"]


def account_records(cells: DataFrame) -> DataFrame:
    """One row per report record that has an account id: ``path``, ``row_number`` and the columns.

    Values are cleaned. A column that a report lacks is null, as is a date cell that holds no valid
    month-first date; of columns with one name the first counts.
    """
    names = {"account_id": ACCOUNT_ID, **TEXT_COLUMNS, **DATE_COLUMNS}
    wanted = cells.where(F.col("column_name").isin(*names.values()))
    clean = with_clean_value(wanted, "value", "clean", kind="kind")
    # A cleaned date or date-time begins with dd/mm/yyyy.
    day = F.when(F.col("kind").isin("date", "datetime"), F.make_date(
        *[F.substring("clean", start, length).cast("int") for start, length in ((7, 4), (4, 2), (1, 2))]))
    cell = F.struct("column_index", "clean", day.alias("day"))
    records = clean.groupBy("path", "row_number").agg(
        *[F.min(F.when(F.col("column_name") == source, cell)).alias(name)
          for name, source in names.items()])
    return records.select(
        "path", "row_number",
        *[F.col(name)["clean"].alias(name) for name in ("account_id", *TEXT_COLUMNS)],
        *[F.col(name)["day"].alias(name) for name in DATE_COLUMNS]).where("account_id <> ''")


def current_accounts(cells: DataFrame, report_files: DataFrame) -> DataFrame:
    """The latest record of each account over all reports.

    The file with the latest ``modified_time`` decides, then the greatest path and the last record in
    it. The record is taken as it is: what it lacks is not filled from older ones. Finding it is a
    maximum, so it combines before the shuffle, and an account in every file is no hot spot.
    """
    times = report_files.select("path", "modified_time")
    order = ["modified_time", "path", "row_number"]
    values = [name for name in OUTPUT if name not in ("account_id", "path")]
    newest = (account_records(cells).join(times, "path").groupBy("account_id")
              .agg(F.max(F.struct(*order, *values)).alias("newest")))
    return newest.select("account_id", "newest.*").select(*OUTPUT)
