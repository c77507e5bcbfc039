"""Sheet loads: integer coercion, file verdicts, the crawl work list and .xlsx decoding."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from martkit.functions.numbers import cell_int, cell_long_truncated
from martkit.plans import sheets
from martkit.sources.workbooks import decode_xlsx, encode_xlsx, read_workbooks, write_workbooks

ROW_SCHEMA = "file_path string, sheet_name string, row_no int, cells array<string>, modified_at timestamp"
T = dt.datetime(2026, 11, 1, 9, 0)


def test_cell_int(spark):
    cases = [
        ("3.0", 3, "ok"), (" 4 ", 4, "ok"), ("1e2", 100, "ok"), ("-7", -7, "ok"), ("2147483647", 2147483647, "ok"),
        ("95%", None, "null"), ("n/a", None, "null"), ("", None, "null"), ("  ", None, "null"), (None, None, "null"),
        ("0.95", None, "reject"), ("2147483648", None, "reject"), ("1e400", None, "reject"), ("NaN", None, "null"), ("+5", 5, "ok"), ("1,000", None, "null"),
    ]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "c string").select(cell_int(F.col("c")).alias("v"))
    got = [(r.v.value, r.v.outcome) for r in df.collect()]
    assert got == [(v, o) for _, v, o in cases]


def test_cell_long_truncated(spark):
    df = spark.createDataFrame([("7000001.0",), (" 12 ",), ("3.9",), ("-3.9",), ("x",), (None,)], "c string")
    got = [r[0] for r in df.select(cell_long_truncated(F.col("c"))).collect()]
    assert got == [7000001, 12, 3, -3, None, None]


def mapping_rows():
    """Sheet rows made up for the tests, with junk and blank cells on purpose."""
    good, bad, wide = "good.xlsx", "bad.xlsx", "wide.xlsx"
    header = ["PSA Project ID", "PSA Project Name", "SNOW Account ID", " Test Project ID "]
    return [
        (good, "Sheet1", 0, header, T),
        (good, "Sheet1", 1, ["p1", "Name 1", "acc1", "12.0"], T),
        (good, "Sheet1", 1, ["p1", "Name 1", "acc1", "12.0"], T),
        (good, "Sheet1", 2, ["p2", "", "acc2", "n/a"], T),
        (good, "Sheet1", 3, [None, None, None, None], T),
        (good, "Sheet1", 4, ["", " ", "", ""], T),
        (good, "Sheet1", 5, ["p3", " padded ", "acc3", " 7 "], T),
        (good, "Notes", 0, ["just notes"], T),
        (bad, "Sheet1", 0, header, T),
        (bad, "Sheet1", 1, ["p4", "Name 4", "acc4", "1.5"], T),
        (wide, "Sheet1", 0, header + ["Extra"], T),
        (wide, "Sheet1", 1, ["p5", "Name 5", "acc5", "5", "x"], T),
    ]


def test_mapping_load_rules(spark):
    rows = spark.createDataFrame(mapping_rows(), ROW_SCHEMA)
    got = sorted(
        tuple(r) for r in sheets.mapping_rows(rows).select("file_path", "row_no", *sheets.MAPPING_COLUMNS).collect()
    )
    assert got == [
        ("good.xlsx", 1, "p1", "Name 1", "acc1", 12),
        ("good.xlsx", 2, "p2", None, "acc2", None),
        ("good.xlsx", 5, "p3", " padded ", "acc3", 7),
    ]


def test_work_list_reads_header_by_name(spark):
    rows = spark.createDataFrame(mapping_rows(), ROW_SCHEMA)
    got = sorted(r[0] for r in sheets.work_list(rows).collect())
    assert got == [1, 5, 7, 12]


def test_threshold_width_and_fraction_reject(spark):
    header = [f"h{i}" for i in range(22)]
    ok_row = [str(i) for i in range(22)]
    rows = [
        ("a.xlsx", "Thresholds", 0, header, T),
        ("a.xlsx", "Thresholds", 1, ok_row, T),
        ("a.xlsx", "Thresholds", 2, ["95%"] + ok_row[1:], T),
        ("b.xlsx", "Thresholds", 0, header[:21], T),
        ("b.xlsx", "Thresholds", 1, ok_row[:21], T),
        ("c.xlsx", "Thresholds", 0, header, T + dt.timedelta(days=1)),
        ("c.xlsx", "Thresholds", 1, ["0.95"] + ok_row[1:], T + dt.timedelta(days=1)),
    ]
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    loaded = sheets.threshold_rows(df).collect()
    assert sorted((r.file_path, r.row_no) for r in loaded) == [("a.xlsx", 1), ("a.xlsx", 2)]
    row2 = [r for r in loaded if r.row_no == 2][0]
    assert row2.high_risk_projects is None and row2.sow == 1


def _xlsx(sheets_cells: dict[str, list[list[str | None]]]) -> bytes:
    """A minimal workbook with shared strings, inline strings and a skipped row."""
    shared: list[str] = []
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        book = ['<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>']
        rels = ['<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">']
        for i, (name, rows) in enumerate(sheets_cells.items(), start=1):
            book.append(f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>')
            rels.append(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" '
                        'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/>')
            body = ['<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']
            for r, cells in enumerate(rows, start=1):
                if cells is None:
                    continue
                body.append(f'<row r="{r}">')
                for c, v in enumerate(cells):
                    ref = f"{chr(ord('A') + c)}{r}"
                    if v is None:
                        continue
                    if v.replace(".", "", 1).isdigit():
                        body.append(f'<c r="{ref}"><v>{v}</v></c>')
                    elif c % 2:
                        body.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
                    else:
                        shared.append(v)
                        body.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                body.append("</row>")
            body.append("</sheetData></worksheet>")
            zf.writestr(f"xl/worksheets/sheet{i}.xml", "".join(body))
        book.append("</sheets></workbook>")
        rels.append("</Relationships>")
        zf.writestr("xl/workbook.xml", "".join(book))
        zf.writestr("xl/_rels/workbook.xml.rels", "".join(rels))
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        zf.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{sst}</sst>',
        )
    return buf.getvalue()


def test_decode_xlsx_round_trip():
    content = _xlsx({"Sheet1": [["PSA Project ID", "Name", "Acc", "Test Project ID"], ["p1", None, "a1", "12"], None, ["p2", "N2", "a2", "7.5"]], "Notes": [["hello"]]})
    got = decode_xlsx(content, ["Sheet1"])
    assert got == [
        ("Sheet1", 0, ["PSA Project ID", "Name", "Acc", "Test Project ID"]),
        ("Sheet1", 1, ["p1", None, "a1", "12"]),
        ("Sheet1", 2, []),
        ("Sheet1", 3, ["p2", "N2", "a2", "7.5"]),
    ]


def test_read_workbooks_in_parallel(spark, tmp_path):
    for i in range(3):
        (tmp_path / f"map_{i}.xlsx").write_bytes(
            _xlsx({"Sheet1": [["A", "B", "C", "Test Project ID"], [f"p{i}", "n", "a", str(10 + i)]]})
        )
    rows = read_workbooks(spark, str(tmp_path))
    assert rows.count() == 6
    assert sorted(r[0] for r in sheets.work_list(rows).collect()) == [10, 11, 12]


def test_unreadable_workbook_fails_the_load(spark, tmp_path):
    import pytest

    (tmp_path / "good.xlsx").write_bytes(_xlsx({"Sheet1": [["A", "B", "C", "Test Project ID"], ["p", "n", "a", "1"]]}))
    # a deliberately corrupted file, made up for the test
    (tmp_path / "broken.xlsx").write_bytes(b"PK\x03\x04 not really a workbook")
    with pytest.raises(Exception):
        read_workbooks(spark, str(tmp_path)).collect()


def test_encoded_workbook_keeps_every_text():
    cells = ["  a  ", "", None, "<&>\"'", "line\nline\r\n\ttab", "\x00\x07\x1f", "_x0041_", "é🙂", "_x", None]
    rows = [(0, ["h"] * 30), (3, cells), (5, [])]
    kept = decode_xlsx(encode_xlsx({"A & B": rows, "Sheet1": [(0, ["x"])]}), ["A & B"])
    assert [(row, held) for _, row, held in kept] == [(0, ["h"] * 30), (1, []), (2, []), (3, cells), (4, []), (5, [])]


def test_folder_load_appends_all_or_nothing(spark, tmp_path):
    folder, mapping, thresholds = (str(tmp_path / name) for name in ("files", "mapping", "thresholds"))
    header, wide = ["A", "B", "C", "Test Project ID"], [str(k) for k in range(22)]
    files = [("maps/one.xlsx", "Sheet1", 0, header), ("maps/one.xlsx", "Sheet1", 1, ["p", None, "", "12.0"]), ("maps/one.xlsx", "Notes", 0, ["x"])]
    files += [("maps/bad.xlsx", "Sheet1", 0, header), ("maps/bad.xlsx", "Sheet1", 1, ["p", "n", "a", "0.5"])]
    files += [("kpi.xlsx", "Thresholds", 0, wide), ("kpi.xlsx", "Thresholds", 1, wide)]
    write_workbooks(spark.createDataFrame(files, "file_path string, sheet_name string, row_no int, cells array<string>"), folder)
    want = [("account_mapping", "maps/one.xlsx", 1, ["p", None, None, "12"]), ("kpi_thresholds", "kpi.xlsx", 1, wide)]
    for loads in (1, 2):
        assert sorted(tuple(r) for r in sheets.load_workbook_folder(spark, folder, mapping, thresholds).collect()) == want
        assert spark.read.parquet(mapping).count() == loads == spark.read.parquet(thresholds).count()
    # a deliberately corrupted file, made up for the test
    (tmp_path / "files" / "broken.xlsx").write_bytes(b"PK\x03\x04 not really a workbook")
    with pytest.raises(Exception, match="(?i)zip"):
        sheets.load_workbook_folder(spark, folder, mapping, thresholds)
    assert spark.read.parquet(mapping).count() == 2 == spark.read.parquet(thresholds).count()
