"""Report parsing, cleaning and writing, checked against a brute-force reader and round trips."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import duckdb
import pytest
from adledger.plans import reports as jobs
from adledger.sources.tables import REPORT_FILES
from sample_tables import scale_dir


def brute_force_csv(content: bytes):
    """Character-by-character reader of the headed-CSV rules, independent of ``csv``."""
    if not content:
        return None
    text = content.decode("utf-8", errors="replace")
    if text.startswith("﻿"):
        text = text[1:]
    records, record, field, quoted, i, touched = [], [], [], False, 0, False
    while i < len(text):
        ch = text[i]
        if quoted:
            if ch == '"' and i + 1 < len(text) and text[i + 1] == '"':
                field.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                field.append(ch)
        elif ch == '"':
            quoted, touched = True, True
        elif ch == ",":
            record.append("".join(field))
            field, touched = [], True
        elif ch == "\n" or (ch == "\r" and text[i + 1:i + 2] == "\n"):
            if ch == "\r":
                i += 1
            if record or field or touched:
                record.append("".join(field))
                records.append(record)
            record, field, touched = [], [], False
        else:
            field.append(ch)
            touched = True
        i += 1
    if record or field or touched:
        record.append("".join(field))
        records.append(record)
    if not records:
        return None
    header, cells = records[0], []
    for n, rec in enumerate(records[1:], start=1):
        if len(rec) > len(header):
            return None
        for c, name in enumerate(header, start=1):
            cells.append((n, c, name, rec[c - 1] if c <= len(rec) else None))
    return cells


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_cells_match_brute_force_reader(spark, scale):
    folder = scale_dir(scale)
    files = duckdb.sql(f"SELECT path, file_name, content FROM "
                       f"read_parquet('{folder}/report_files.parquet')").fetchall()
    expected = []
    for path, name, content in files:
        if name.lower().endswith(".csv"):
            for cell in brute_force_csv(bytes(content)) or []:
                expected.append((path, *cell))
    got = [tuple(r) for r in jobs.report_cells(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def _report_row(path, content: bytes):
    return (path, path.rsplit("/", 1)[-1], dt.datetime(2024, 6, 1), len(content), content)


def _workbook(sheets: list[list[list[str | None]]]) -> bytes:
    """A minimal workbook with inline-string cells, one sheet per list of rows."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as book:
        sheet_list = "".join(f'<sheet name="S{i}" sheetId="{i}" r:id="rId{i}"/>'
                             for i in range(1, len(sheets) + 1))
        book.writestr("xl/workbook.xml",
                      f'<workbook {ns} {rel_ns}><sheets>{sheet_list}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" '
                       f'Type="worksheet"/>' for i in range(1, len(sheets) + 1))
        book.writestr("xl/_rels/workbook.xml.rels",
                      '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                      f'relationships">{rels}</Relationships>')
        for i, rows in enumerate(sheets, start=1):
            body = ""
            for r, row in enumerate(rows, start=1):
                cells = "".join(
                    f'<c r="{chr(64 + c)}{r}" t="inlineStr"><is><t>{v}</t></is></c>'
                    for c, v in enumerate(row, start=1) if v is not None)
                body += f'<row r="{r}">{cells}</row>'
            book.writestr(f"xl/worksheets/sheet{i}.xml",
                          f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
    return buffer.getvalue()


def test_folder_status_isolates_bad_files(spark, scratch):
    good = b"a,b\n3/4/2024, x \n"
    rows = [
        _report_row("input_manual/good.csv", good),
        _report_row("input_manual/long.csv", b"a,b\n1,2,3\n"),
        _report_row("input_manual/broken.xlsx", b"PK\x03\x04 not a workbook"),
        _report_row("input_manual/old.xls", b"\xd0\xcf\x11\xe0"),
        _report_row("input_manual/notes.txt", b"hello"),
        _report_row("input_manual/archive/old.csv", good),
    ]
    files = spark.createDataFrame(rows, REPORT_FILES)
    run = jobs.clean_folder_reports(files, scratch, "run1")
    status = {r.path: (r.status, r.rows) for r in run["result"].collect()}
    assert status == {
        "input_manual/good.csv": ("ok", 1),
        "input_manual/long.csv": ("failed", None),
        "input_manual/broken.xlsx": ("failed", None),
        "input_manual/old.xls": ("unsupported", None),
    }
    second = jobs.clean_folder_reports(files, scratch, "run2")
    assert second["location"] != run["location"]
    assert os.path.isdir(run["location"]) and os.path.isdir(second["location"])
    with pytest.raises(Exception):
        jobs.clean_folder_reports(files, scratch, "run1")


def test_written_csv_reads_back_as_clean_values(spark, scratch):
    folder = scale_dir("sf0.01")
    files = spark.read.parquet(os.path.join(folder, "report_files.parquet"))
    run = jobs.clean_folder_reports(files, scratch, "rt", csv_only=True)
    cleaned = {}
    for r in run["cleaned"].collect():
        cleaned[(r.path.rsplit("/", 1)[-1], r.row_number, r.column_index)] = r.clean_value
    written = {}
    for name in os.listdir(run["location"]):
        if not name.startswith("file="):
            continue
        part_dir = os.path.join(run["location"], name)
        parts = [p for p in os.listdir(part_dir) if p.startswith("part-")]
        assert len(parts) == 1
        with open(os.path.join(part_dir, parts[0]), "rb") as fh:
            content = fh.read()
        assert content.startswith("﻿".encode())
        file_name = name[len("file="):]
        for n, c, _, value in brute_force_csv(content):
            written[(file_name, n, c)] = value
    assert written == {k: ("" if v is None else v) for k, v in cleaned.items()}
