"""Spreadsheet rows: one row per sheet row with its cells as ``array<string>``.

:func:`read_workbooks` decodes ``.xlsx`` files in parallel (one file per task) into
that shape and :func:`write_workbooks` writes such rows as files; the other helpers work on
it, whichever way it was produced.
"""

from __future__ import annotations

import io
import re
import zipfile
from functools import partial
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), False),
        T.StructField("sheet_name", T.StringType(), False),
        T.StructField("row_no", T.IntegerType(), False),
        T.StructField("cells", T.ArrayType(T.StringType()), False),
        T.StructField("modified_at", T.TimestampType(), False),
    ]
)


def distinct_rows(workbook_row: DataFrame) -> DataFrame:
    """Collapse repeated copies of one (file, sheet, row)."""
    return workbook_row.dropDuplicates(["file_path", "sheet_name", "row_no"])


def sheet_rows(workbook_row: DataFrame, sheet: str) -> DataFrame:
    """Data rows (``row_no >= 1``) of ``sheet`` in every file, each with its header.

    ``header`` is the cells of row 0 of the same file and sheet, NULL when absent.
    Headers are one row per file, so the join meets a small side.
    """
    rows = distinct_rows(workbook_row.where(F.col("sheet_name") == F.lit(sheet)))
    headers = rows.where(F.col("row_no") == 0).select(
        F.col("file_path").alias("h_file_path"), F.col("cells").alias("header")
    )
    data = rows.where(F.col("row_no") >= 1)
    return data.join(headers, data["file_path"] == headers["h_file_path"], "left").drop("h_file_path")


def header_widths(workbook_row: DataFrame, sheets: list[str]) -> DataFrame:
    """Per file and sheet: the number of header cells (NULL without a header row)."""
    rows = distinct_rows(workbook_row.where(F.col("sheet_name").isin(sheets)))
    return rows.groupBy("file_path", "sheet_name").agg(
        F.max(F.when(F.col("row_no") == 0, F.size("cells"))).alias("actual")
    )


def blank_row(cells) -> F.Column:
    """True when every cell is NULL or only spaces."""
    return F.forall(cells, lambda c: c.isNull() | (F.trim(c) == F.lit("")))


# ---------------------------------------------------------------------------
# Decoding .xlsx files
# ---------------------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


# characters that XML cannot hold stand in sheets as their code, _x0007_ for example
_coded = re.compile(r"_x([0-9A-Fa-f]{4})_")
_to_code = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")


def _text(element) -> str:
    return _coded.sub(lambda m: chr(int(m[1], 16)), "".join(t.text or "" for t in element.iter(f"{{{_NS['m']}}}t")))


def _cell_text(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return _text(cell)
    value = cell.find("m:v", _NS)
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    return value.text


def decode_xlsx(content: bytes, sheets: list[str] | None = None) -> list[tuple[str, int, list[str | None]]]:
    """``(sheet, row_no, cells)`` for every row of the named sheets (all when None).

    Row numbers start at 0 and skipped rows and cells come back as empty rows and
    NULL cells, so positions stay those of the sheet.
    """
    out: list[tuple[str, int, list[str | None]]] = []
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append(_text(si))
        book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall(f"{{{_PKG_REL_NS}}}Relationship")}
        for sheet in book.find("m:sheets", _NS).findall("m:sheet", _NS):
            name = sheet.get("name")
            if sheets is not None and name not in sheets:
                continue
            target = targets[sheet.get(f"{{{_REL_NS}}}id")].lstrip("/")
            part = target if target.startswith("xl/") else f"xl/{target}"
            root = ElementTree.fromstring(zf.read(part))
            rows = root.find("m:sheetData", _NS)
            next_row = 0
            for row in rows.findall("m:row", _NS):
                row_no = int(row.get("r", next_row + 1)) - 1
                while next_row < row_no:
                    out.append((name, next_row, []))
                    next_row += 1
                cells: list[str | None] = []
                for cell in row.findall("m:c", _NS):
                    ref = cell.get("r")
                    position = _column_index(ref) if ref else len(cells)
                    cells.extend([None] * (position - len(cells)))
                    cells.append(_cell_text(cell, shared))
                out.append((name, row_no, cells))
                next_row = row_no + 1
    return out


def _column_name(index: int) -> str:
    name = ""
    while index >= 0:
        index, letter = divmod(index, 26)
        name, index = chr(65 + letter) + name, index - 1
    return name


def _sheet_xml(rows: list[tuple[int, list[str | None]]]) -> str:
    lines = []
    for row_no, cells in sorted(rows):
        line = []
        for k, text in enumerate(cells):
            place = f'<c r="{_column_name(k)}{row_no + 1}"'
            if text is None:
                line.append(f"{place}/>")
            else:
                coded = escape(_to_code.sub(lambda m: f"_x{ord(m[0]):04X}_", text))
                line.append(f'{place} t="inlineStr"><is><t xml:space="preserve">{coded}</t></is></c>')
        lines.append(f'<row r="{row_no + 1}">{"".join(line)}</row>')
    return f'<worksheet xmlns="{_NS["m"]}"><sheetData>{"".join(lines)}</sheetData></worksheet>'


def encode_xlsx(sheets: dict[str, list[tuple[int, list[str | None]]]]) -> bytes:
    """A workbook of text cells: per sheet its (row_no, cells). NULL is an empty cell."""
    names = list(sheets)
    kinds = "application/vnd.openxmlformats-officedocument.spreadsheetml"
    package = "http://schemas.openxmlformats.org/package/2006"
    parts = "".join(f'<Override PartName="/xl/worksheets/sheet{k}.xml" ContentType="{kinds}.worksheet+xml"/>' for k, _ in enumerate(names, 1))
    listed = "".join(f'<sheet name={quoteattr(name)} sheetId="{k}" r:id="rId{k}"/>' for k, name in enumerate(names, 1))
    links = "".join(f'<Relationship Id="rId{k}" Type="{_REL_NS}/worksheet" Target="worksheets/sheet{k}.xml"/>' for k, _ in enumerate(names, 1))
    files = {
        "[Content_Types].xml": f'<Types xmlns="{package}/content-types"><Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{kinds}.sheet.main+xml"/>{parts}</Types>',
        "_rels/.rels": f'<Relationships xmlns="{_PKG_REL_NS}"><Relationship Id="rId1" Type="{_REL_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'<workbook xmlns="{_NS["m"]}" xmlns:r="{_REL_NS}"><sheets>{listed}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PKG_REL_NS}">{links}</Relationships>',
        **{f"xl/worksheets/sheet{k}.xml": _sheet_xml(sheets[name]) for k, name in enumerate(names, 1)},
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in files.items():
            zf.writestr(name, f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n{text}')
    return out.getvalue()


def _write_file(rows: pa.Table, folder: str) -> pa.Table:
    sheets: dict[str, list] = {}
    for row in rows.select(["sheet_name", "row_no", "cells"]).to_pylist():
        sheets.setdefault(row["sheet_name"], []).append((row["row_no"], row["cells"] or []))
    name = rows.column("file_path")[0].as_py()
    # Arrow writes file:/ and s3a:// another way than Spark does
    store, inner = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", re.sub("^file:/+", "file:///", folder)))
    path = f"{inner}/{name}"
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    content = encode_xlsx(sheets)
    with store.open_output_stream(path, compression=None) as file:
        file.write(content)
    return pa.table({"file_path": [name], "size": pa.array([len(content)], pa.int64())})


def write_workbooks(workbook_row: DataFrame, folder: str) -> list[tuple[str, int]]:
    """Write every file of sheet rows as an ``.xlsx`` file below ``folder``, one file per task.

    Returns the (file_path, size) written.
    """
    write = partial(_write_file, folder=folder)
    files = distinct_rows(workbook_row).select("file_path", "sheet_name", "row_no", "cells").groupBy("file_path")
    return [tuple(r) for r in files.applyInArrow(lambda rows: write(rows), "file_path string, size long").collect()]


def read_workbooks(spark: SparkSession, path: str, sheets: list[str] | None = None) -> DataFrame:
    """Decode every ``.xlsx`` file below ``path`` into sheet rows, one file per task."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(path)

    def decode(batches):
        for batch in batches:
            records = []
            for file_path, modified, content in zip(batch["path"], batch["modificationTime"], batch["content"]):
                for sheet, row_no, cells in decode_xlsx(bytes(content), sheets):
                    records.append((file_path, sheet, row_no, cells, modified))
            yield pd.DataFrame(records, columns=[f.name for f in ROW_SCHEMA.fields])

    return files.select("path", "modificationTime", "content").mapInPandas(decode, ROW_SCHEMA)
