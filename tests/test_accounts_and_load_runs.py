"""Merged account reports by worked cases and a plain reading of all files; counts of load runs."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re

import pytest

from adledger.operators.accounts import current_accounts
from adledger.plans import loads
from adledger.sources import loaders
from compare import assert_same_rows
from sample_tables import duck, scale_dir


def report(path: str, day: int, text: str):
    content = text.encode()
    return path, path.rsplit("/", 1)[-1], dt.datetime(2024, 3, day), len(content), content


# Made-up account reports.
REPORTS = [
    report("a/old.csv", 1, "Account ID,Account Name,Owner,Created Date\n007,Old name,Ann,1/2/2024\n8,Only here,,"),
    report("b/new.csv", 2, "Owner,Account ID,Account Name,Account Name,Last Activity\n"
           "Bo, 007 ,First,Second,12/31/2023 1:05 pm\nCy,007,Later,x,13/31/2023\n,,No id,,\nDi"),
    report("c/tie.csv", 2, "Account ID,Status\n9,open\n"),
    report("d/tie.CSV", 2, "Account ID,Status,Created Date\n9,closed,2-29-2024\n"),
    report("e/other.csv", 9, "account id,Status\n7,never\n"),
    report("f/broken.csv", 9, "Account ID\n9,surplus\n"),
]


def cleaned(text: str | None) -> tuple[str | None, dt.date | None]:
    """The cleaned cell, and its date if it holds one in month-first form."""
    if text is None:
        return None, None
    form = re.fullmatch(r"([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})"
                        r"(?:[,\s]+([0-9]{1,2}):([0-9]{2})\s*([ap]m))?", text.strip(), re.I)
    try:
        day = dt.date(int(form[3]), int(form[1]), int(form[2]))
        time = form[4] and dt.datetime.strptime(f"{form[4]}:{form[5]} {form[6]}", "%I:%M %p")
    except (TypeError, ValueError):
        return text.strip(), None
    return f"{day:%d/%m}/{form[3]}" + (f", {time:%I:%M %p}" if time else ""), day


def test_load_counts_equal_their_sql_and_stay(spark, scratch):
    folder = scale_dir("odd")
    found = loads.load_run_counts(spark, folder)
    expected = duck(folder).execute(loads.LOAD_RUN_COUNTS_SQL).fetchall()
    assert_same_rows(found.collect(), expected)
    tables = {name: spark.read.parquet(os.path.join(folder, f"{name}.parquet")).limit(20)
              for name in ("orders_refunds", "ga4_traffic", "impressions", "channels")}
    counts = os.path.join(scratch, "counts")
    for run in ("one", "two"):
        loaders.load_run(tables, os.path.join(scratch, run), counts, run)
    with pytest.raises(FileExistsError):
        loaders.load_run(tables, os.path.join(scratch, "three"), counts, "two")
    assert spark.read.parquet(counts).groupBy("run_id").count().count() == 2
