"""Spreadsheet loads: project-to-account mappings and KPI thresholds.

Sheets are read by position below one header row. A file is accepted or rejected
as a whole: by its header width, and by any cell that cannot be an integer where an
integer is required. File-level verdicts are computed with one partial aggregate
per file and joined back, so a file holding many rows never lands in one task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.numbers import cell_int, cell_long_truncated
from martkit.operators.history import latest_per_key
from martkit.plans.delivery import scoped_projects
from martkit.session import new_run_dir
from martkit.sources.tables import append_table, input_table, overwrite_table, scan_table
from martkit.sources.workbooks import blank_row, header_widths, read_workbooks, sheet_rows

MAPPING_SHEET = "Sheet1"
THRESHOLD_SHEET = "Thresholds"
MAPPING_TEXT_COLUMNS = ["psa_project_id", "psa_project_name", "snow_account_id"]
MAPPING_COLUMNS = MAPPING_TEXT_COLUMNS + ["test_project_id"]
# The 22 KPI thresholds, in sheet column order.
THRESHOLD_COLUMNS = [
    "high_risk_projects", "sow", "high_value_projects_dasb", "htd_lead_time", "htd_rework",
    "htd_completion", "htd_readiness", "htd_not_ready", "uat_pass_rate", "uat_completion",
    "uat_rework", "uat_at_risk", "gld_ticket_threshold_p1", "gld_ticket_threshold_p2",
    "go_live_success_ratio", "hypercare_incident_p1", "hypercare_incident_p2", "tts_lead_time",
    "tts_completion", "billable_utilization", "nps", "extended_hypercare_cases",
]
SHEET_WIDTHS = {MAPPING_SHEET: len(MAPPING_COLUMNS), THRESHOLD_SHEET: len(THRESHOLD_COLUMNS)}
WORK_LIST_HEADER = "Test Project ID"


def rows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return input_table(spark, data_dir, "workbook_row")


def _cell(i: int) -> F.Column:
    return F.try_element_at(F.col("cells"), F.lit(i + 1))


def typed_sheet(
    workbook_row: DataFrame, sheet: str, text_columns: list[str], int_columns: list[str]
) -> DataFrame:
    """Positional typed rows of ``sheet`` from every accepted file.

    Text cells are copied unchanged (an empty cell gives NULL); integer cells go
    through :func:`cell_int`. A file is rejected when its header width is not the
    column count or any integer cell is a fraction or out of range. Blank rows are
    skipped. Output: ``file_path, row_no, modified_at`` and the named columns.
    """
    names = text_columns + int_columns
    rows = sheet_rows(workbook_row, sheet)
    width = len(names)
    first_int = len(text_columns)
    # every integer cell is read once, as one array of (value, outcome) structs
    read = F.transform(
        F.slice(F.col("cells"), first_int + 1, len(int_columns)), lambda c: cell_int(c)
    )
    typed = rows.select(
        "file_path",
        "row_no",
        "modified_at",
        F.size("header").alias("_width"),
        blank_row(F.col("cells")).alias("_blank"),
        *[F.nullif(_cell(i), F.lit("")).alias(n) for i, n in enumerate(text_columns)],
        read.alias("_ints"),
    )
    any_reject = F.exists(F.col("_ints"), lambda x: x["outcome"] == F.lit("reject"))
    verdict = typed.groupBy(F.col("file_path").alias("v_file_path")).agg(
        F.max(F.coalesce(F.col("_width"), F.lit(-1))).alias("v_width"),
        F.max(any_reject.cast("int")).alias("v_reject"),
        F.max("modified_at").alias("v_modified_at"),
    )
    accepted = verdict.where((F.col("v_width") == width) & (F.col("v_reject") == 0))
    kept = typed.join(accepted, typed["file_path"] == accepted["v_file_path"], "inner").where(~F.col("_blank"))
    return kept.select(
        "file_path",
        "row_no",
        F.col("v_modified_at").alias("modified_at"),
        *text_columns,
        *[F.try_element_at(F.col("_ints"), F.lit(j + 1))["value"].alias(n) for j, n in enumerate(int_columns)],
    )


def mapping_rows(workbook_row: DataFrame) -> DataFrame:
    return typed_sheet(workbook_row, MAPPING_SHEET, MAPPING_TEXT_COLUMNS, ["test_project_id"])


def threshold_rows(workbook_row: DataFrame) -> DataFrame:
    return typed_sheet(workbook_row, THRESHOLD_SHEET, [], THRESHOLD_COLUMNS)


def _append_and_read(spark: SparkSession, df: DataFrame, job: str, target: str | None) -> DataFrame:
    target = target or f"{new_run_dir(spark, job)}/{job}"
    append_table(df, target)
    return scan_table(spark, target)


# ---------------------------------------------------------------------------
# Jobs of (spark, data_dir)
# ---------------------------------------------------------------------------


def workbook_sheet_rows(spark: SparkSession, data_dir: str, sheet: str = MAPPING_SHEET) -> DataFrame:
    """Data rows of one sheet from every workbook, paired with that sheet's header."""
    return sheet_rows(rows_table(spark, data_dir), sheet).select("file_path", "row_no", "header", "cells")


def account_mapping_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append every accepted mapping sheet to the typed mapping table ``target``."""
    rows = mapping_rows(rows_table(spark, data_dir)).select("file_path", "row_no", *MAPPING_COLUMNS)
    return _append_and_read(spark, rows, "account_mapping", target)


def kpi_threshold_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append every accepted threshold sheet to the 22-integer threshold table ``target``."""
    rows = threshold_rows(rows_table(spark, data_dir)).select("file_path", "row_no", *THRESHOLD_COLUMNS)
    return _append_and_read(spark, rows, "kpi_thresholds", target)


def load_workbook_folder(spark: SparkSession, folder: str, mapping: str | None = None, thresholds: str | None = None) -> DataFrame:
    """Load a folder of ``.xlsx`` files into the mapping and the threshold table.

    All files are read and stored before anything is appended, so an unreadable one stops
    the load and leaves both tables as they were. Returns the appended rows: target,
    file_path below the folder, row_no, and the loaded values as text.
    """
    staged = f"{new_run_dir(spark, 'workbooks')}/workbook_row"
    overwrite_table(read_workbooks(spark, folder, list(SHEET_WIDTHS)), staged)
    # Spark names local files file:/..., whichever way the folder is written
    plain = re.sub("^file:/+", "/", folder).rstrip("/")
    rows = scan_table(spark, staged).withColumn("file_path", F.substring_index("file_path", f"{plain}/", -1))
    appended = None
    loads = {"account_mapping": (mapping_rows(rows), MAPPING_COLUMNS, mapping), "kpi_thresholds": (threshold_rows(rows), THRESHOLD_COLUMNS, thresholds)}
    for name, (typed, columns, target) in loads.items():
        typed = typed.select("file_path", "row_no", *columns)
        _append_and_read(spark, typed, name, target)
        loaded = typed.select(F.lit(name).alias("target"), "file_path", "row_no", F.array(*(F.col(c).cast("string") for c in columns)).alias("loaded"))
        appended = loaded if appended is None else appended.union(loaded)
    return appended


def threshold_cell_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every threshold cell reads as an integer: ok, null or reject."""
    rows = rows_table(spark, data_dir)
    data = rows.where((F.col("sheet_name") == THRESHOLD_SHEET) & (F.col("row_no") >= 1)).dropDuplicates(
        ["file_path", "sheet_name", "row_no"]
    )
    cells = data.select("file_path", "row_no", F.posexplode("cells").alias("pos", "cell"))
    read = cell_int(F.col("cell"))
    return cells.select(
        "file_path",
        "row_no",
        (F.col("pos") + 1).cast("int").alias("position"),
        "cell",
        read.value.alias("value"),
        read.outcome.alias("outcome"),
    )


def sheet_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header width of every mapping and threshold sheet against the expected width."""
    widths = header_widths(rows_table(spark, data_dir), list(SHEET_WIDTHS))
    expected = F.when(F.col("sheet_name") == MAPPING_SHEET, F.lit(SHEET_WIDTHS[MAPPING_SHEET])).otherwise(
        F.lit(SHEET_WIDTHS[THRESHOLD_SHEET])
    )
    return widths.select(
        "file_path",
        "sheet_name",
        expected.alias("expected"),
        F.col("actual").cast("int").alias("actual"),
        F.coalesce(F.col("actual") == expected, F.lit(False)).alias("accepted"),
    )


def work_list(workbook_row: DataFrame) -> DataFrame:
    """Distinct API project ids from the mapping sheets' ``Test Project ID`` column."""
    rows = sheet_rows(workbook_row, MAPPING_SHEET)
    position = F.array_position(F.transform(F.col("header"), lambda h: F.trim(h)), F.lit(WORK_LIST_HEADER))
    ids = rows.where(position > 0).select(
        cell_long_truncated(F.try_element_at(F.col("cells"), position.cast("int"))).alias("project_id")
    )
    return ids.where(F.col("project_id").isNotNull()).distinct()


def crawl_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """API project ids named in the mapping sheets, which the test crawl walks."""
    return work_list(rows_table(spark, data_dir))


def mapping_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct project-to-account mappings over all mapping sheets."""
    return account_mapping_load(spark, data_dir).select(*MAPPING_COLUMNS).distinct()


def account_mapping_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mapping of every delivery project from its newest file."""
    rows = mapping_rows(rows_table(spark, data_dir)).where(F.col("psa_project_id").isNotNull())
    order = [F.col("modified_at").desc(), F.col("file_path").desc(), F.col("row_no").desc()]
    return latest_per_key(rows, ["psa_project_id"], order).select(
        *MAPPING_COLUMNS, "file_path", "row_no", "modified_at"
    )


def kpi_thresholds_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold row in force: the last row of the newest accepted file."""
    rows = threshold_rows(rows_table(spark, data_dir))
    order = [F.col("modified_at").desc(), F.col("file_path").desc(), F.col("row_no").desc()]
    return rows.orderBy(*order).limit(1).select("file_path", "modified_at", *THRESHOLD_COLUMNS)


def unmapped_delivery_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each in-scope project: is it mapped, and to which accounts and test projects."""
    project, opportunity, region, practice = (
        input_table(spark, data_dir, n) for n in ("project", "opportunity", "region_hierarchy", "practice")
    )
    scoped = scoped_projects(project, opportunity, region, practice).select("project_id")
    mappings = mapping_rows(rows_table(spark, data_dir))
    per_project = mappings.groupBy(F.col("psa_project_id").alias("m_project_id")).agg(
        F.array_sort(F.collect_set("snow_account_id")).alias("account_ids"),
        F.array_sort(F.collect_set("test_project_id")).alias("test_project_ids"),
    )
    joined = scoped.join(per_project, scoped["project_id"] == per_project["m_project_id"], "left")
    return joined.select(
        "project_id",
        F.col("m_project_id").isNotNull().alias("mapped"),
        F.coalesce("account_ids", F.array().cast("array<string>")).alias("account_ids"),
        F.coalesce("test_project_ids", F.array().cast("array<int>")).alias("test_project_ids"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw input tables
# ---------------------------------------------------------------------------

SHEET_WIDTH_SQL = """
SELECT file_path, sheet_name,
       CASE WHEN sheet_name = 'Sheet1' THEN 4 ELSE 22 END AS expected,
       CAST(MAX(CASE WHEN row_no = 0 THEN len(cells) END) AS INTEGER) AS actual,
       COALESCE(MAX(CASE WHEN row_no = 0 THEN len(cells) END) = CASE WHEN sheet_name = 'Sheet1' THEN 4 ELSE 22 END,
                false) AS accepted
FROM workbook_row WHERE sheet_name IN ('Sheet1', 'Thresholds')
GROUP BY file_path, sheet_name
"""

WORKBOOK_SHEET_ROWS_SQL = """
WITH r AS (SELECT DISTINCT file_path, row_no, cells FROM workbook_row WHERE sheet_name = 'Sheet1')
SELECT d.file_path, d.row_no, h.cells AS header, d.cells
FROM r d LEFT JOIN (SELECT file_path, cells FROM r WHERE row_no = 0) h ON h.file_path = d.file_path
WHERE d.row_no >= 1
"""

CRAWL_WORK_LIST_SQL = """
WITH r AS (SELECT DISTINCT file_path, row_no, cells FROM workbook_row WHERE sheet_name = 'Sheet1'),
h AS (SELECT file_path, COALESCE(list_position(list_transform(cells, lambda x: trim(x)), 'Test Project ID'), 0) AS pos
      FROM r WHERE row_no = 0),
c AS (SELECT trim(d.cells[h.pos]) AS t FROM r d JOIN h ON d.file_path = h.file_path WHERE d.row_no >= 1 AND h.pos > 0)
SELECT DISTINCT CAST(trunc(TRY_CAST(t AS DOUBLE)) AS BIGINT) AS project_id FROM c
WHERE regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
"""

_NUMBER_SQL = "regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
_OK_SQL = (
    "COALESCE(" + _NUMBER_SQL + " AND TRY_CAST(trim({c}) AS DOUBLE) = floor(TRY_CAST(trim({c}) AS DOUBLE))"
    " AND TRY_CAST(trim({c}) AS DOUBLE) BETWEEN -2147483648 AND 2147483647, false)"
)
_VALUE_SQL = "CASE WHEN " + _OK_SQL + " THEN CAST(TRY_CAST(trim({c}) AS DOUBLE) AS INTEGER) END"
_REJECT_SQL = "(COALESCE(" + _NUMBER_SQL + ", false) AND NOT " + _OK_SQL + ")"


def _typed_sheet_sql(sheet: str, text_columns: list[str], int_columns: list[str]) -> str:
    width = len(text_columns) + len(int_columns)
    def cell(i: int) -> str:
        return f"d.cells[{i + 1}]"  # DuckDB lists start at 1

    texts = [f"NULLIF({cell(i)}, '') AS {n}" for i, n in enumerate(text_columns)]
    ints = [_VALUE_SQL.format(c=cell(len(text_columns) + j)) + f" AS {n}" for j, n in enumerate(int_columns)]
    rejects = " OR ".join(_REJECT_SQL.format(c=cell(len(text_columns) + j)) for j in range(len(int_columns)))
    return f"""
WITH r AS (SELECT DISTINCT file_path, row_no, cells, modified_at FROM workbook_row WHERE sheet_name = '{sheet}'),
h AS (SELECT file_path, len(cells) AS width FROM r WHERE row_no = 0),
d AS (SELECT r.*, h.width FROM r LEFT JOIN h ON h.file_path = r.file_path WHERE r.row_no >= 1),
verdict AS (
    SELECT file_path, MAX(COALESCE(width, -1)) AS width, MAX(CASE WHEN {rejects} THEN 1 ELSE 0 END) AS reject,
           MAX(modified_at) AS modified_at
    FROM d GROUP BY file_path
)
SELECT d.file_path, d.row_no, v.modified_at, {", ".join(texts + ints)}
FROM d JOIN verdict v ON v.file_path = d.file_path
WHERE v.width = {width} AND v.reject = 0
  AND NOT list_bool_and(list_transform(d.cells, lambda c: c IS NULL OR trim(c) = ''))
"""


_MAPPING_SQL = _typed_sheet_sql(MAPPING_SHEET, MAPPING_TEXT_COLUMNS, ["test_project_id"])
_THRESHOLD_SQL = _typed_sheet_sql(THRESHOLD_SHEET, [], THRESHOLD_COLUMNS)

ACCOUNT_MAPPING_LOAD_SQL = f"SELECT file_path, row_no, {', '.join(MAPPING_COLUMNS)} FROM ({_MAPPING_SQL})"
KPI_THRESHOLD_LOAD_SQL = f"SELECT file_path, row_no, {', '.join(THRESHOLD_COLUMNS)} FROM ({_THRESHOLD_SQL})"
MAPPING_DISTINCT_ROWS_SQL = f"SELECT DISTINCT {', '.join(MAPPING_COLUMNS)} FROM ({_MAPPING_SQL})"
ACCOUNT_MAPPING_LATEST_SQL = f"""
SELECT {', '.join(MAPPING_COLUMNS)}, file_path, row_no, modified_at FROM (
    SELECT *, row_number() OVER (PARTITION BY psa_project_id
                                 ORDER BY modified_at DESC, file_path DESC, row_no DESC) AS rn
    FROM ({_MAPPING_SQL}) WHERE psa_project_id IS NOT NULL)
WHERE rn = 1
"""
KPI_THRESHOLDS_LATEST_SQL = f"""
SELECT file_path, modified_at, {', '.join(THRESHOLD_COLUMNS)} FROM ({_THRESHOLD_SQL})
ORDER BY modified_at DESC, file_path DESC, row_no DESC LIMIT 1
"""
THRESHOLD_CELL_COERCION_SQL = f"""
WITH r AS (SELECT DISTINCT file_path, row_no, cells FROM workbook_row WHERE sheet_name = 'Thresholds' AND row_no >= 1),
c AS (SELECT file_path, row_no, unnest(range(1, len(cells) + 1)) AS position, cells FROM r)
SELECT file_path, row_no, CAST(position AS INTEGER) AS position, cells[position] AS cell,
       {_VALUE_SQL.format(c="cells[position]")} AS value,
       CASE WHEN {_OK_SQL.format(c="cells[position]")} THEN 'ok'
            WHEN COALESCE({_NUMBER_SQL.format(c="cells[position]")}, false) THEN 'reject' ELSE 'null' END AS outcome
FROM c
"""

UNMAPPED_DELIVERY_PROJECTS_SQL = f"""
WITH scoped AS (
    SELECT p.project_id FROM project p
    JOIN opportunity o ON p.opportunity_id = o.OpportunityID
    JOIN region_hierarchy r ON p.region_id = r.region_id
    JOIN practice pr ON p.practice_id = pr.practice_id
    WHERE pr.Practice_Name IN ('RI', 'HCIS') AND suffix(r.Region_ID_Chain, 'RGN00000EUROPE01,RGN0000000ROOT01')
      AND o.StageName = 'Order Booked' AND p.solid_complexity_level IN ('Advanced', 'Integrated')
), m AS (
    SELECT psa_project_id,
           COALESCE(list_sort(list_distinct(list(snow_account_id) FILTER (WHERE snow_account_id IS NOT NULL))),
                    CAST([] AS VARCHAR[])) AS account_ids,
           COALESCE(list_sort(list_distinct(list(test_project_id) FILTER (WHERE test_project_id IS NOT NULL))),
                    CAST([] AS INTEGER[])) AS test_project_ids
    FROM ({_MAPPING_SQL}) GROUP BY psa_project_id
)
SELECT s.project_id, m.psa_project_id IS NOT NULL AS mapped,
       COALESCE(m.account_ids, CAST([] AS VARCHAR[])) AS account_ids,
       COALESCE(m.test_project_ids, CAST([] AS INTEGER[])) AS test_project_ids
FROM scoped s LEFT JOIN m ON m.psa_project_id = s.project_id
"""
